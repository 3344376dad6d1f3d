"""Approximate nearest neighbours: a navigable small-world graph per shard, shard results merged.

Vectors are dealt into shards by a hash of their id, so a shard is a random
sample of bounded size whatever the data.  Each shard's graph is built in one
task and stored as flat neighbour arrays; every query visits every shard, and
its best results over all shards are kept.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.small_world import build, nearest
from ledgerlens.tables import scratch_dir

#: Rows of a shard, and queries that visit it together.
SHARD_ROWS, QUERY_BLOCK = 10_000, 20_000


def usable_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id, vector`` (doubles) without null ids and vectors that are null, zero or hold null or non-finite parts."""
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull()).where(
        finite & F.exists("vector", lambda x: x != 0))


def build_index(rows: DataFrame, shards: int, path: str) -> DataFrame:
    """One graph per shard and vector length, stored under the new folder ``path``.

    Equal vectors share one node, so any number of copies leaves the graph
    sound.  ``ids`` are the rows' ids by node, ``first`` each node's place in
    them; ``sizes`` and ``neighbours`` hold the layers one after the other.
    """

    def graph(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        vectors, node = np.unique(np.stack(group.vector), axis=0, return_inverse=True)
        mixed = np.random.default_rng(0).permutation(len(vectors))
        node = np.argsort(mixed)[node.ravel()]
        layers = build(vectors[mixed])
        by_node = np.argsort(node, kind="stable")
        return pd.DataFrame({
            "size": [vectors.shape[1]], "shard": [group["shard"].iloc[0]],
            "vectors": [vectors[mixed].tobytes()], "ids": [group["id"].to_numpy(np.int64)[by_node].tobytes()],
            "first": [np.searchsorted(node[by_node], np.arange(len(vectors) + 1)).astype(np.int64).tobytes()],
            "sizes": [[len(layer) for layer in layers]],
            "neighbours": [np.concatenate(layers).astype(np.int32).tobytes()]})

    dealt = rows.select("id", "vector", F.size("vector").alias("size"),
                        F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"))
    dealt.groupBy("size", "shard").applyInPandas(
        graph, "size int, shard int, vectors binary, ids binary, first binary, sizes array<int>, neighbours binary"
    ).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _visit(k: int, width: int):
    """Search of one shard by a block of queries: up to ``k`` rows per query."""

    def search(index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query_id": np.int64([]), "vec_id": np.int64([]), "score": np.float64([])})
        if index.empty or queries.empty:
            return empty
        shard, asked = index.iloc[0], np.stack(queries.vector)
        vectors = np.frombuffer(shard.vectors).reshape(-1, asked.shape[1])
        ids, first = np.frombuffer(shard.ids, np.int64), np.frombuffer(shard["first"], np.int64)
        flat = np.frombuffer(shard.neighbours, np.int32).reshape(sum(shard.sizes), -1)
        layers = np.split(flat, np.cumsum(shard.sizes)[:-1])
        found = nearest(layers, vectors, asked, width)
        parts = [empty]
        for query, vector, nodes in zip(queries.id, asked, found):
            nodes = nodes[nodes >= 0]
            # Summed row by row: equal vectors get equal scores in every shard, so ties go by id.
            scores = (vectors[nodes] * vector).sum(axis=1)
            # The smallest ids of each node are enough: one may be the query itself.
            own = [ids[first[n]:min(first[n + 1], first[n] + k + 1)] for n in nodes]
            part = pd.DataFrame({"query_id": query, "vec_id": np.concatenate(own),
                                 "score": np.repeat(scores, [len(o) for o in own])})
            parts.append(part[part.vec_id != query].sort_values(["score", "vec_id"], ascending=[False, True]).head(k))
        return pd.concat(parts)

    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id",
                       vector: str = "embedding", width: int = 100, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows of ``vectors`` found nearest to each row of ``queries``.

    Nearness is the inner product in double precision, largest first, ties to
    the smaller id; a row is never its own neighbour.  ``width`` is how many
    candidates a search keeps: more find more.  Rows with null ids and
    vectors that are null, zero or not finite take no part; vectors of
    different lengths never meet.  Ids must be integers, and a query id names
    one vector.  Empty tables give an empty result.
    """
    rows, asked = usable_vectors(vectors, key, vector), usable_vectors(queries, key, vector)
    shards = max(1, -(-rows.count() // shard_rows))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    index = build_index(rows, shards, scratch_dir(vectors.sparkSession, "vector-index"))

    def each_of(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    visits = asked.select("id", "vector", F.size("vector").alias("size"), each_of(shards).alias("shard"),
                          F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))
    at = ["size", "shard", "block"]
    found = index.withColumn("block", each_of(blocks)).groupBy(*at).cogroup(visits.groupBy(*at)).applyInPandas(
        _visit(k, width), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
