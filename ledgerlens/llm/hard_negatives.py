"""Hard negatives for contrastive training: rows of another label that lie almost as near as an anchor's own kind.

Scores are exact inner products of integer components.  Most are never
computed: every vector is stored with the mean and deviation of each of its
segments, and for two vectors the products of the means, plus or minus those
of the deviations, bound the score.  Coarse segments rule rows out first, finer
ones look at what is left, and only the rest is scored.

Anchors and rows meet in blocks of bounded size, so a task's memory does not
depend on the table; each block returns its few best rows per anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.sinks import write_table
from ledgerlens.tables import scratch_dir

#: Components of a fine segment, and fine segments of a coarse one.
SEGMENT, COARSER = 4, 4
#: Rows and anchors that meet in one task, and anchors scored at once.
BLOCK_ROWS, BLOCK_ANCHORS, _AT_ONCE = 10_000, 20_000, 256
#: Means and deviations are stored as 32-bit floats; bounds are widened by this share of both vectors' lengths.
_ROUNDING = 1e-5


def summarised_vectors(vectors: DataFrame, key: str, vector: str, label: str, scale: int) -> DataFrame:
    """``id, label, parts, means, deviations``: integer components and the summary of every segment of them."""
    scaled = F.transform(F.col(vector).cast("array<double>"), lambda x: x * scale)
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), scaled.alias("scaled"))
    # Two vectors shorter than 2^31 have a score below 2^62.
    length = F.aggregate("scaled", F.lit(0.0), lambda total, x: total + x * x)
    fits = F.forall("scaled", lambda x: x.isNotNull() & ~F.isnan(x)) & (length < 2.0 ** 61)
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("scaled") > 0)).where(fits)
    parts = rows.select("id", "label", F.transform("scaled", lambda x: F.floor(x).cast("int")).alias("parts"))
    starts = F.sequence(F.lit(1), F.size("parts"), F.lit(SEGMENT))
    cut = parts.withColumn("cut", F.transform(starts, lambda at: F.slice("parts", at, SEGMENT)))

    def mean(segment: Column, power: int) -> Column:
        return F.aggregate(segment, F.lit(0.0), lambda total, x: total + x.cast("double") ** power) / F.size(segment)

    means = cut.withColumn("exact", F.transform("cut", lambda s: mean(s, 1)))
    spread = F.zip_with("cut", "exact", lambda s, m: F.sqrt(F.greatest(F.lit(0.0), mean(s, 2) - m * m)))
    return means.select("id", "label", "parts", F.col("exact").cast("array<float>").alias("means"),
                        spread.cast("array<float>").alias("deviations"))


class Block:
    """Rows of one block as arrays, ordered by id; an id that repeats counts once."""

    def __init__(self, table: pa.Table, rows: np.ndarray | None = None):
        ids = table["id"].to_numpy()
        parts = self._matrix(table["parts"], len(ids))
        order = np.lexsort([*parts.T[::-1], table["label"].to_numpy(), ids]) if len(set(ids)) < len(ids) else np.argsort(ids)
        self.order = order[np.unique(ids[order], return_index=True)[1]]
        self.ids, self.labels = ids[self.order], table["label"].to_numpy()[self.order]
        self.parts = parts[self.order]
        sizes = np.diff(np.append(np.arange(0, parts.shape[1], SEGMENT), parts.shape[1]))
        fine = [self._matrix(table[name], len(ids))[self.order].astype(float) for name in ("means", "deviations")]
        #: Per level, coarse first: means and deviations, each times the root of its segment's size.
        self.levels = [self._merged(sizes, *fine, COARSER), self._merged(sizes, *fine, 1)]
        self.lengths = np.sqrt((self.parts.astype(float) ** 2).sum(axis=1))

    @staticmethod
    def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
        return column.combine_chunks().flatten().to_numpy().reshape(rows, -1)

    @staticmethod
    def _merged(sizes: np.ndarray, means: np.ndarray, deviations: np.ndarray, by: int) -> tuple[np.ndarray, np.ndarray]:
        at = np.arange(0, len(sizes), by)
        root = np.sqrt(np.add.reduceat(sizes, at))
        centre = np.add.reduceat(means * sizes, at, axis=1) / root
        squares = np.add.reduceat((means ** 2 + deviations ** 2) * sizes, at, axis=1)
        return centre, np.sqrt(np.maximum(squares - centre ** 2, 0))


def score_bounds(anchors: Block, chosen: slice, rows: Block, kept: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest possible score of every chosen anchor with every kept row."""
    (means, deviations), (row_means, row_deviations) = anchors.levels[level], rows.levels[level]
    centre = means[chosen] @ row_means[kept].T
    spread = deviations[chosen] @ row_deviations[kept].T + _ROUNDING * np.outer(anchors.lengths[chosen], rows.lengths[kept])
    return centre - spread, centre + spread


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products; in floating point only where that is exact."""
    largest = int(np.abs(a.astype(np.int64)).max(initial=0)) * int(np.abs(b.astype(np.int64)).max(initial=0)) * a.shape[1]
    if largest < 2 ** 53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def best_first(scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores, ties to the smaller id."""
    near = np.arange(len(scores))
    if len(scores) > most:
        near = np.flatnonzero(scores >= np.partition(scores, -most)[-most])
    return near[np.lexsort((ids[near], -scores[near]))][:most]


def _table(columns: dict[str, list], schema: pa.Schema) -> pa.Table:
    joined = [np.concatenate(parts) if parts else np.zeros(0, np.int64) for parts in columns.values()]
    return pa.table([pa.array(c, f.type) for c, f in zip(joined, schema)], schema=schema)


POSITIVES = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.int64())])
NEGATIVES = pa.schema([*POSITIVES, ("negative_id", pa.int64()), ("negative_score", pa.int64())])


def _positives_of_block(most: int):
    """Each anchor's best rows of its own label within one block."""

    def search(anchor_table: pa.Table, row_table: pa.Table) -> pa.Table:
        found = {name: [] for name in POSITIVES.names}
        if anchor_table.num_rows and row_table.num_rows:
            anchors, rows = Block(anchor_table), Block(row_table)
            for start in range(0, len(anchors.ids), _AT_ONCE):
                chosen = slice(start, start + _AT_ONCE)
                kept = np.flatnonzero(np.isin(rows.labels, anchors.labels[chosen]))

                def others(kept):
                    return ((anchors.labels[chosen, None] == rows.labels[kept])
                            & (anchors.ids[chosen, None] != rows.ids[kept]))

                for level in range(len(rows.levels)):
                    if len(kept) <= most:
                        break
                    low, high = score_bounds(anchors, chosen, rows, kept, level)
                    own = others(kept)
                    # At least ``most`` rows score this much, so a row that cannot is not among the best.
                    sure = np.partition(np.where(own, low, -np.inf), -most, axis=1)[:, -most]
                    kept = kept[(own & (high >= sure[:, None])).any(axis=0)]
                scores, own = exact_scores(anchors.parts[chosen], rows.parts[kept]), others(kept)
                for anchor, line, mine in zip(anchors.ids[chosen], scores, own):
                    at = np.flatnonzero(mine)
                    best = at[best_first(line[at], rows.ids[kept[at]], most)]
                    for name, values in zip(found, (np.full(len(best), anchor), rows.ids[kept[best]], line[best])):
                        found[name].append(values)
        return _table(found, POSITIVES)

    return search


def _negatives_of_block(most: int, low_percent: int, high_percent: int):
    """For each anchor and positive, the best rows of other labels whose score lies in the positive's window."""

    def search(anchor_table: pa.Table, row_table: pa.Table) -> pa.Table:
        found = {name: [] for name in NEGATIVES.names}
        if anchor_table.num_rows and row_table.num_rows:
            anchors, rows = Block(anchor_table), Block(row_table)
            all_positives = anchor_table["positives"].to_pylist()
            # Python's integers: a window's ends are exact at any size.
            windows = [[(-(-low_percent * p["score"] // 100), high_percent * p["score"] // 100, p)
                        for p in all_positives[at]] for at in anchors.order]
            ends = np.array([(min(w[0] for w in own), max(w[1] for w in own)) for own in windows], float)
            for start in range(0, len(anchors.ids), _AT_ONCE):
                chosen, kept = slice(start, start + _AT_ONCE), np.arange(len(rows.ids))
                lowest, highest = ends[chosen].T[:, :, None]
                for level in range(len(rows.levels)):
                    low, high = score_bounds(anchors, chosen, rows, kept, level)
                    kept = kept[((high >= lowest) & (low <= highest)
                                 & (anchors.labels[chosen, None] != rows.labels[kept])).any(axis=0)]
                scores = exact_scores(anchors.parts[chosen], rows.parts[kept])
                other = anchors.labels[chosen, None] != rows.labels[kept]
                for anchor, line, mine, own in zip(anchors.ids[chosen], scores, other, windows[chosen]):
                    for lowest_score, highest_score, positive in own:
                        at = np.flatnonzero(mine & (line >= lowest_score) & (line <= highest_score))
                        best = at[best_first(line[at], rows.ids[kept[at]], most)]
                        same = [np.full(len(best), v) for v in (anchor, positive["id"], positive["score"])]
                        for name, values in zip(found, (*same, rows.ids[kept[best]], line[best])):
                            found[name].append(values)
        return _table(found, NEGATIVES)

    return search


def _meet(anchors: DataFrame, rows: DataFrame, anchor_count: int, row_count: int, search, found: pa.Schema) -> DataFrame:
    """``search`` applied to every block of anchors with every block of rows of the same vector length."""
    blocks = {"anchor_block": max(1, -(-anchor_count // BLOCK_ANCHORS)), "row_block": max(1, -(-row_count // BLOCK_ROWS))}

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        return df.select("*", F.size("parts").alias("size"), F.pmod(F.xxhash64("id"), F.lit(blocks[own])).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(blocks[other] - 1))).alias(other))

    at = ["size", "anchor_block", "row_block"]
    return dealt(anchors, "anchor_block", "row_block").groupBy(*at).cogroup(
        dealt(rows, "row_block", "anchor_block").groupBy(*at)).applyInArrow(
            search, ", ".join(f"{name} long" for name in found.names))


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                        low_percent: int = 30, high_percent: int = 90, scale: int = 256, key: str = "vec_id",
                        vector: str = "embedding", label: str = "label") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the rows of ``anchors``.

    A score is the inner product of components ``floor(scale * x)``, highest
    first, ties to the smaller id.  An anchor's positives are its best
    ``positives`` other rows of the same label.  For each of them the result
    lists the best ``negatives`` rows of other labels that score between
    ``low_percent`` and ``high_percent`` of the positive's score, ranked from 1.

    Both tables have an integer ``key``, ``vector`` and ``label``; other
    columns are ignored.  Rows with a null key or label take no part, nor do
    vectors that are null or empty, hold a null or non-finite component, or
    are so long that a score might not fit 64 bits.  Vectors of different
    lengths never meet.  A key that repeats counts once, with its smallest
    label and vector.  An anchor without positives, or a positive without
    negatives in its window, gives no rows; neither does an empty table.
    """
    folder = scratch_dir(vectors.sparkSession, "hard-negatives")
    rows = write_table(summarised_vectors(vectors, key, vector, label, scale), f"{folder}/rows")
    asked = write_table(summarised_vectors(anchors, key, vector, label, scale), f"{folder}/anchors")
    counts = asked.count(), rows.count()

    def ranked(found: DataFrame, of: list[str], name: str) -> DataFrame:
        order = Window.partitionBy(*of).orderBy(F.col(f"{name}_score").desc(), f"{name}_id")
        return found.withColumn("rank", F.row_number().over(order))

    near = _meet(asked, rows, *counts, _positives_of_block(positives), POSITIVES)
    own = ranked(near, ["anchor_id"], "positive").where(F.col("rank") <= positives).groupBy("anchor_id").agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    paired = write_table(asked.join(own, asked.id == own.anchor_id).drop("anchor_id"), f"{folder}/positives")
    hard = _meet(paired, rows, *counts, _negatives_of_block(negatives, low_percent, high_percent), NEGATIVES)
    return ranked(hard, ["anchor_id", "positive_id"], "negative").where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
