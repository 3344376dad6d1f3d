"""Table loading and per-session scratch locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def load_table(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None,
               partitions: int | None = None) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``, keeping ``columns``.

    ``partitions`` deals the rows out anew before anything else happens to
    them: worth its shuffle only for a table stored in too few row groups to
    use the cluster.
    """
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    if columns is not None:
        df = df.select(*columns)
    return df.repartition(partitions) if partitions else df


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this must be storage every executor can reach, so a missing
    setting is an error there.  Only a local-mode session without the setting
    gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-"))
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """The path of a new, unique folder under the checkpoint root; Spark creates it on the first write."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def empty_frame(spark: SparkSession, schema) -> DataFrame:
    """An empty DataFrame of ``schema``, planned on the JVM side."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def one_row(spark: SparkSession, schema, values: tuple) -> DataFrame:
    """A one-row DataFrame of literal ``values``, without shipping Python rows to executors."""
    return spark.range(1).select(*[F.lit(v).cast(f.dataType).alias(f.name) for f, v in zip(schema.fields, values)])
