"""Sharding by proportional stratified interleaving.

Rows are shuffled by a seeded hash within their source and ranked there; a
row's fractional rank says how far down its source it lies.  Sorted by that
fraction, all sources advance at the same pace, so any cut of the order into
equal parts holds every source in its overall proportion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ordering import with_position
from ledgerlens.tables import checkpoint_root


def interleave_shards(rows: DataFrame, shards: int, keys: tuple[str, ...] = ("doc_id",), source: str = "source",
                      seed: int = 17) -> DataFrame:
    """``rows`` plus ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in each shard).

    Shard sizes differ by one row at most, and each shard holds every source
    in proportion, give or take the rows that do not divide evenly.  A null
    source is a source of its own.  ``keys`` identify a row: they seed the
    shuffle and keep runs reproducible; rows that repeat them stay separate
    rows.  An empty table gives an empty result.  Pass narrow rows (keys,
    source, sizes) and join the shards to the texts, as both sorts move them.
    Input columns named like the new ones are replaced.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    shuffled = rows.select(*kept, F.xxhash64(F.lit(seed), *keys).alias("_shuffle"))
    checkpoint_root(rows.sparkSession)
    shuffled = shuffled.checkpoint()  # sorting by range reads its input twice
    order = [F.col("_shuffle"), *map(F.col, keys)]
    ranked = with_position(shuffled, [F.col(source), *order], name="_rank")
    sources = ranked.groupBy(F.col(source).alias("_source")).agg(F.min("_rank").alias("_first"),
                                                                 F.count(F.lit(1)).alias("_size"))
    total = ranked.count()
    fraction = (F.col("_rank") - F.col("_first") + F.lit(0.5)) / F.col("_size")
    paced = ranked.join(sources, F.col(source).eqNullSafe(F.col("_source"))).withColumn("_fraction", fraction)
    placed = with_position(paced, [F.col("_fraction"), *order], name="_place")
    # Shard s holds the places from ceil(s * total / shards) up to the next shard's first.
    shard = F.expr(f"((_place - 1) * {shards}) div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).select(*kept, F.col("shard").cast("int").alias("shard"),
                                                    (F.col("_place") - 1 - first).alias("slot"))
