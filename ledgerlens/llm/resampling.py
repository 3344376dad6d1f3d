"""Resampling towards a target distribution by importance.

Words, or runs of words, are hashed into buckets.  A bucket that is more
frequent in the target texts than in the documents has a positive gain, and a
document's weight is the sum of the gains of everything in it.  Random noise
is added and the highest scores are drawn: a sample without replacement whose
chances follow the weights.

The scores are stored once.  The lowest drawn score, and the last key drawn
among those that share it, are found by bisection: every step is an exact
count over one stored column, and only numbers return to the driver.
"""

from __future__ import annotations

import math
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ordering import with_position
from ledgerlens.sinks import write_table
from ledgerlens.tables import scratch_dir

#: Every byte of a word in lower case: digits, letters and all signs beyond ASCII; a blank for any other.
_IN_WORDS = bytes(c if chr(c) in "0123456789abcdefghijklmnopqrstuvwxyz" or c > 127 else 32 for c in
                  bytes(range(256)).lower())
LAST_KEY = 2 ** 63 - 1


def words_of(text: str | None) -> list[bytes]:
    """Words of ``text`` in UTF-8, with only A-Z turned to lower case; none for null."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_IN_WORDS).split()


def feature_buckets(words: list[bytes], longest: int, buckets: int) -> np.ndarray:
    """The bucket of every run of 1 to ``longest`` consecutive words, joined by one space, repeats included."""
    runs = chain(words, *(map(b" ".join, zip(*(words[n:] for n in range(length)))) for length in range(2, longest + 1)))
    return np.fromiter(map(crc32, runs), np.int64) % buckets


def bucket_counts(texts: DataFrame, text: str, longest: int, buckets: int) -> list[int]:
    """How many features of all ``texts`` fall into each bucket.

    Every task adds its own texts up first; the driver receives one number per bucket.
    """

    def counted(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += np.bincount(feature_buckets(words_of(value.as_py()), longest, buckets), minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "features"])

    found = texts.select(F.col(text).cast("string")).mapInArrow(counted, "bucket long, features long")
    counts = [0] * buckets
    for bucket, count in found.groupBy("bucket").agg(F.sum("features")).collect():
        counts[bucket] = count
    return counts


def document_weights(docs: DataFrame, key: str, text: str, gains: list[int], longest: int) -> DataFrame:
    """``key, n_words, n_features, weight``: the gains of everything in each document added up."""
    kind = docs.schema[key].dataType.simpleString()
    gain_of = np.array(gains, np.int64)

    def weighed(batches):
        for batch in batches:
            rows = []
            for value in batch.column(1):
                words = words_of(value.as_py())
                found = feature_buckets(words, longest, len(gain_of))
                rows.append((len(words), len(found), int(gain_of[found].sum())))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)],
                                             ["key", "n_words", "n_features", "weight"])

    rows = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
    return rows.mapInArrow(weighed, f"key {kind}, n_words long, n_features long, weight long").withColumnRenamed("key", key)


def bucket_gains(documents: list[int], target: list[int]) -> list[int]:
    """Thousandths of the log ratio of each bucket's smoothed shares in the target and in the documents."""
    buckets, all_documents, all_target = len(documents), sum(documents), sum(target)
    return [math.floor(1000 * math.log(float((t + 1) * (all_documents + buckets)) / float((s + 1) * (all_target + buckets))))
            for s, t in zip(documents, target)]


def nth_smallest(rows: DataFrame, value: Column, n: int, ways: int = 16) -> int:
    """The ``n``-th smallest (from 1) of the integers ``value``, by exact counts below ever closer bounds.

    Each job counts at ``ways - 1`` bounds at once, so 16 ways need a quarter
    of the jobs that halving would.
    """
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        step = -(-(high - low + 1) // ways)
        bounds = list(range(low + step - 1, high, step))
        counts = rows.agg(*[F.count_if(value <= F.lit(b)) for b in bounds]).first()
        low, high = next(((b - step + 1, b) for b, count in zip(bounds, counts) if count >= n), (bounds[-1] + 1, high))
    return low


def importance_resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest_run: int = 1,
                        buckets: int = 10_000, least_words: int = 20, seed: int = 2024, key: str = "doc_id",
                        text: str = "text") -> DataFrame:
    """``key, n_features, weight, score, rank`` for every row of ``docs``; ``rank`` (from 1) is null where not drawn.

    Of the rows with at least ``least_words`` words, ``percent`` of a hundred
    are drawn, rounded down: those with the highest scores, ties to the
    smaller key.  ``key`` must be an integer column.  The noise depends on
    ``seed`` and the key only.

    A null text has no words.  Rows with a null key take part and come last
    among equal scores; repeated rows are drawn one by one.  An empty target
    has no preferences beyond its smoothing, and empty ``docs`` give no rows.
    Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, text, longest_run, buckets),
                         bucket_counts(target, text, longest_run, buckets))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    drawn = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2 ** 32
    noise = F.floor(-1000 * F.ln(-F.ln(drawn)))
    scored = write_table(document_weights(docs, key, text, gains, longest_run).select(
        key, "n_features", "weight", (F.col("weight") + noise).alias("score"),
        (F.col("n_words") >= least_words).alias("_able")), scratch_dir(docs.sparkSession, "resampling"))

    able = scored.where("_able")
    wanted = able.count() * percent // 100
    blank = F.lit(None).cast("long").alias("rank")
    if not wanted:
        return scored.select(key, "n_features", "weight", "score", blank)
    place = F.coalesce(F.col(key).cast("long"), F.lit(LAST_KEY))
    lowest = -nth_smallest(able.select("score"), -F.col("score"), wanted)
    above = able.where(F.col("score") > lowest).count()
    last = nth_smallest(able.where(F.col("score") == lowest).select(key), place, wanted - above)
    chosen = F.col("_able") & ((F.col("score") > lowest) | ((F.col("score") == lowest) & (place <= last)))
    ranked = with_position(scored.where(chosen), [F.col("score").desc(), place, F.col("weight")], name="rank")
    # Rows that share the last key and score may be one too many; equal places are as good as each other.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    columns = [key, "n_features", "weight", "score", "rank"]
    return ranked.select(columns).unionByName(scored.where(~chosen).withColumn("rank", blank).select(columns))
