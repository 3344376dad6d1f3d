"""From raw documents to packed training sequences, one stored table per stage.

Each stage takes ``(spark, docs, base_dir)`` and returns the documents it
keeps with their columns; the last returns the packed pieces.  ``run`` writes
every stage's result under ``spark.checkpoint.dir`` and reads it again, so a
lost executor repeats one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import jobs
from ledgerlens.llm.language import UNKNOWN, learn_languages, predict_language
from ledgerlens.llm.simhash import near_duplicate_groups
from ledgerlens.tables import load_table, scratch_dir


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with letters, ``lang`` being the predicted language.

    Where no document has a ``lang`` to learn from, it becomes ``und`` for all.
    """
    model = learn_languages(docs, jobs.tokenizer_file("piece_bpe_32k.model"))
    lettered = F.col("_predicted") != UNKNOWN if model.languages else F.col("text").rlike(r"\p{L}")
    named = predict_language(docs, model, name="_predicted", score="_likely").where(lettered)
    return named.withColumn("lang", F.col("_predicted")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group.

    Rows that share an id count as one document and stay or go together.
    """
    groups = near_duplicate_groups(docs)
    return docs.join(groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id"), "doc_id", "left_anti")


def mixed_to_weights(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents sampled at their mixing rates, each at most once.

    Clean text has the largest weight and a rate of 1, so clean documents
    stay and low-quality and toxic ones are thinned out.
    """
    rates = jobs.mixing_rates(docs, jobs.labelled_domains(spark, base_dir))
    drawn = F.pmod(F.xxhash64(F.lit(7), "doc_id"), F.lit(1_000_000)) / 1_000_000
    # The fit meets its targets within a thousandth, so a rate of 1 may come out a little lower.
    dropped = rates.where((F.col("rate") < 0.98) & (drawn >= F.col("rate")))
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti")


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Every document's token ids, packed into sequences of 4096."""
    return jobs.packed_documents(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("mixing", mixed_to_weights),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = load_table(spark, base_dir, "documents")
    folder = scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
