"""Token counts: how many tokens a tokenizer makes of every text.

An Arrow function encodes texts in batches balanced by bytes and returns
lengths only, so neither token ids nor texts leave the task.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.llm.encoding import PieceMemory, batches_of_bytes, safe_pieces


def _counts(texts: list[str], lengths: PieceMemory) -> list[int]:
    cut = [safe_pieces(text) for text in texts]
    pieces = list(chain.from_iterable(cut))
    running = np.concatenate([[0], np.cumsum(np.fromiter(map(lengths.__getitem__, pieces), np.int64, len(pieces)))])
    ends = np.cumsum([len(p) for p in cut])
    return np.diff(running[np.concatenate([[0], ends])]).tolist()


def count_tokens(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_bytes, n_tokens`` for every row of ``docs``.

    Counts are those of the ``tokenizers`` library for the byte-level model
    at ``tokenizer_path`` (present on every machine), without begin, end or
    padding tokens and without truncation.  A null text counts as empty: 0
    bytes, 0 tokens.  Repeated and null keys keep their own rows; other
    columns are ignored.
    """
    kind = docs.schema[key].dataType.simpleString()

    def counted(batches):
        lengths = PieceMemory(tokenizer_path, len, lower=False)
        for batch in batches:
            done = 0
            for texts in batches_of_bytes(t.as_py() or "" for t in batch.column(1)):
                sizes = [len(t.encode("utf-8", "surrogatepass")) for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(texts)), pa.array(sizes, pa.int64()),
                     pa.array(_counts(texts, lengths), pa.int64())], ["key", "n_bytes", "n_tokens"])
                done += len(texts)

    rows = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
    return rows.mapInArrow(counted, f"key {kind}, n_bytes long, n_tokens long").withColumnRenamed("key", key)
