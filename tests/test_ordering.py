"""Distributed positions equal a brute-force ranking, whatever the partitioning."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.operators.ordering import _add_offsets, with_position


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(-5, 5), st.text(alphabet="ab ", max_size=3)), max_size=60, unique=True),
       st.integers(1, 7))
def test_positions_match_brute_force(spark, rows, parts):
    df = spark.createDataFrame(rows, "v int, k string").repartition(3)
    got = sorted(tuple(r) for r in with_position(df, [F.col("v").desc(), F.col("k").asc()],
                                                 partitions=parts).collect())
    want = sorted((i + 1, v, k) for i, (v, k) in enumerate(sorted(rows, key=lambda r: (-r[0], r[1].encode()))))
    assert got == want


def test_positions_with_adaptive_partitioning(spark):
    rows = [(i % 17, str(i)) for i in range(500)]
    df = spark.createDataFrame(rows, "v int, k string").repartition(6)
    got = sorted(tuple(r) for r in with_position(df, [F.col("v").asc(), F.col("k").asc()]).collect())
    want = sorted((i + 1, v, k) for i, (v, k) in enumerate(sorted(rows, key=lambda r: (r[0], r[1]))))
    assert got == want


def test_positions_restart_per_group(spark):
    random.seed(7)
    rows = [(g, random.random()) for g in range(5) for _ in range(40)]
    df = spark.createDataFrame(rows, "g int, x double")
    got = with_position(df, [F.col("x").asc()], partition_by=["g"])
    brute = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy("x")))
    assert sorted(map(tuple, got.select("g", "x", "position").collect())) == \
        sorted(map(tuple, brute.select("g", "x", "position").collect()))


def test_positions_count_past_two_to_the_31(spark):
    sizes = spark.createDataFrame([(0, 2_000_000_000), (1, 2_000_000_000), (2, 5)], "_part int, _size long")
    last = spark.createDataFrame([(2, 4)], "_part int, _local long")
    assert _add_offsets(last, sizes, "position").first().position == 4_000_000_005
