"""Global 1-based positions without funnelling rows through one task.

``row_number()`` over a window without ``partitionBy`` moves every row into a
single partition.  Instead the rows are range-partitioned on the sort key,
sorted inside each partition and materialised once under the checkpoint
folder (``spark.checkpoint.dir``), so both uses below read the same rows in
the same partitions.  A row's position is the number of rows in the
partitions before it plus its index inside its own partition.  Only one
count per partition is broadcast: a table bounded by the partition count,
not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.tables import checkpoint_root


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  partitions: int | None = None, partition_by: list[str] | None = None) -> DataFrame:
    """``df`` plus ``name`` (bigint): 1 for the first row in ``order``, counting up without gaps.

    ``order`` must be a total order over the rows (for reports, the sort
    measure followed by the report's key) so that positions are reproducible.
    With ``partition_by``, positions restart at 1 within each group: the rows
    are ranked globally by group then ``order``, and each group's first
    global position is subtracted.
    """
    if partition_by:
        keys = [F.col(c).asc() for c in partition_by]
        ranked = with_position(df, [*keys, *order], name="_global", partitions=partitions)
        firsts = ranked.groupBy(*partition_by).agg(F.min("_global").alias("_first"))
        return ranked.join(firsts, partition_by).select(
            (F.col("_global") - F.col("_first") + 1).alias(name), *df.columns)
    spark = df.sparkSession
    checkpoint_root(spark)
    # Without an explicit count, adaptive execution sizes the range exchange
    # from the data: a 30-row report lands in one partition, a replay of
    # every statement line in many.  Merged neighbours keep the order.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ranged = ranged.sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = ranged.select("*", F.spark_partition_id().alias("_part"),
                           F.monotonically_increasing_id().alias("_mid"))
    # monotonically_increasing_id() is (partition index << 33) + row index.
    local = tagged.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33))
    return _add_offsets(local, _partition_sizes(tagged), name).select(name, *df.columns)


def _partition_sizes(tagged: DataFrame) -> DataFrame:
    return tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))


def _add_offsets(local: DataFrame, sizes: DataFrame, name: str) -> DataFrame:
    """``name``: rows in the partitions before ``_part``, plus the row's own index ``_local``, plus 1."""
    before = F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    return local.join(F.broadcast(offsets), "_part").withColumn(name, F.col("_before") + F.col("_local") + 1)


def report_position() -> Column:
    """A report's ``position`` as its readers store it: int, since a report is ranked groups, not raw rows."""
    return F.col("position").cast("int").alias("position")
