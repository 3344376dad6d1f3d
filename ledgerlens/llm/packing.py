"""Best-fit packing of tokenised documents into sequences of fixed capacity.

Bulk-synchronous best fit: items are range-sorted by length, longest first.
Each superstep takes all items of one length, moves them into the successor
gaps (the smallest gap that still holds one, then the next larger), updates
those gaps and goes on to the next length; what finds no gap opens new
sequences.  Items of one length are interchangeable, and so are sequences
with equal gaps, so a superstep needs only their counts: conflicts over a gap
are resolved by rank, and the sweep's decisions are ranges of ranks.  There
are at most ``capacity`` lengths and gaps, however large the table.  Every
task then places its own rows by looking up their ranks.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.encoding import PieceMemory, batches_of_bytes
from ledgerlens.operators.ordering import with_position
from ledgerlens.tables import checkpoint_root

CAPACITY = 4096


def best_fit_sweeps(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where each range of ranks goes, given how many items have each length.

    Ranks count from 0 over all items, longest first.  A range is ``(first
    rank, length, first sequence, items per sequence, offset)``: the item of
    rank r lies in sequence ``first + (r - first rank) // items``, behind
    ``offset`` tokens and the earlier items of its range.
    """
    gaps = defaultdict(list)  # gap -> ranges [first, end) of sequences that have it
    ranges, rank, opened = [], 0, 0
    for length in sorted(counts, reverse=True):
        left = counts[length]

        def fill(first: int, end: int, gap: int) -> int:
            """Put items into sequences ``first`` to ``end``; returns the first one not touched."""
            nonlocal rank, left
            each = gap // length
            full = min(end - first, left // each)
            for n, items in ((full, each), (min(end - first - full, 1), min(left - full * each, each))):
                if n and items:
                    ranges.append((rank, length, first, items, capacity - gap))
                    gaps[gap - items * length].append((first, first + n))
                    rank, left, first = rank + n * items, left - n * items, first + n
            return first

        for gap in sorted(g for g in gaps if g >= length):
            if not left:
                break
            waiting, gaps[gap] = gaps[gap], []
            for first, end in waiting:
                first = fill(first, end, gap) if left else first
                if first < end:
                    gaps[gap].append((first, end))
            if not gaps[gap]:
                del gaps[gap]
        if left:
            needed = -(-left // (capacity // length))
            fill(opened, opened + needed, capacity)
            opened += needed
    return ranges


def pack_best_fit(items: DataFrame, length: str = "length", capacity: int = CAPACITY,
                  tie_break: tuple[str, ...] = ()) -> DataFrame:
    """``items`` plus ``sequence_id`` and ``offset`` (bigint): no sequence exceeds ``capacity``.

    Every length must be from 1 to ``capacity``; rows with other or null
    lengths raise an error.  ``tie_break`` names columns that order items of
    one length, so that repeated runs agree and a length shared by very many
    rows is still spread over tasks.  An empty table gives an empty result.
    Input columns named like the two new ones are replaced.
    """
    checkpoint_root(items.sparkSession)
    items = items.drop("sequence_id", "offset").checkpoint()  # sorting by range reads its input twice
    ranked = with_position(items, [F.col(length).desc(), *map(F.col, tie_break)], name="_rank")
    counts = {row[0]: row[1] for row in ranked.groupBy(length).count().collect()}
    if any(size is None or not 1 <= size <= capacity for size in counts):
        raise ValueError(f"every {length} must be from 1 to {capacity}")
    sweeps = np.array(best_fit_sweeps(counts, capacity), np.int64).reshape(-1, 5)
    fields = [f for f in ranked.schema if f.name != "_rank"]

    def placed(batches):
        start, size, sequence, each, offset = sweeps.T
        for batch in batches:
            rank = batch.column("_rank").to_numpy(zero_copy_only=False) - 1
            at = np.searchsorted(start, rank, side="right") - 1
            nth = rank - start[at]
            columns = [batch.column(f.name) for f in fields]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sequence[at] + nth // each[at]), pa.array(offset[at] + nth % each[at] * size[at])],
                [*(f.name for f in fields), "sequence_id", "offset"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in fields),
                        "sequence_id long", "offset long"])
    return ranked.mapInArrow(placed, schema)


def document_pieces(docs: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = CAPACITY,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``capacity`` tokens.

    A document is its text's ids followed by ``end_id``; a null text is empty
    and has ``end_id`` alone.  Only longer documents are cut, and only their
    last piece may be short.  Rows: ``key, piece`` (from 0), ``start`` (ids of
    the document before the piece), ``length, ids`` (little-endian unsigned
    32-bit).  The tokenizer must be
    byte-level, lower-case texts and drop white space between words.
    """
    last = np.array([end_id], "<u4").tobytes()
    width = 4 * capacity
    names = [key, "piece", "start", "length", "ids"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]

    def pieces(batches):
        known = PieceMemory(tokenizer_path, lambda ids: np.array(ids, "<u4").tobytes(), lower=True)
        for batch in batches:
            row = 0
            for texts in batches_of_bytes(t.as_py() or "" for t in batch.column(1)):
                words = [t.replace("\n", " ").split(" ") for t in texts]
                cut = []
                for own in words:
                    ids = b"".join([*map(known.__getitem__, own), last])
                    for piece, at in enumerate(range(0, len(ids), width)):
                        cut.append((row, piece, at // 4, len(ids[at:at + width]) // 4, ids[at:at + width]))
                    row += 1
                of, *columns = (pa.array(c, kind) for c, kind in zip(zip(*cut), types))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(of), *columns], names)

    rows = docs.select(docs[key].alias(key), docs[text].cast("string").alias("text"))
    return rows.mapInArrow(pieces, f"`{key}` {docs.schema[key].dataType.simpleString()}, piece int, start long, length long, ids binary")
