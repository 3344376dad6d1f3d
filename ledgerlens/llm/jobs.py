"""The operators applied to stored tables: each job takes ``(spark, base_dir)`` and returns its whole result.

``base_dir`` holds the tables as ``<name>.parquet``.  Tokenizer files are
read from the folder named by the environment variable ``TOKENIZER_DIR`` on
every machine, or from ``tokenizers``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.language import learn_languages, predict_language
from ledgerlens.llm.licenses import known_licenses, scan_licenses
from ledgerlens.llm.mixing import fit_rates, learn_domains, rate_after, token_count
from ledgerlens.llm.neighbours import nearest_neighbours
from ledgerlens.llm.packing import document_pieces, pack_best_fit
from ledgerlens.llm.quality import learn_quality, score_quality
from ledgerlens.llm.resampling import importance_resample
from ledgerlens.llm.sharding import interleave_shards
from ledgerlens.llm.simhash import near_duplicate_groups
from ledgerlens.llm.token_counts import count_tokens
from ledgerlens.sinks import write_table
from ledgerlens.tables import checkpoint_root, load_table, scratch_dir

SHARDS = 16
CONTEXT_TOKENS = 1024
#: Documents from this score on count as good.
GOOD_SCORE = 0.3
#: Share of all training tokens that each domain should have.
DOMAIN_WEIGHTS = {"clean": 0.9, "low_quality": 0.05, "toxic": 0.05}


def tokenizer_file(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """A fifth of all documents, chosen by id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones; the rest is ``held_out``."""
    docs = load_table(spark, base_dir, "documents", ["doc_id", "text", "lang"])
    held_out = is_held_out()
    model = learn_languages(docs.where(~held_out), tokenizer_file("piece_bpe_32k.model", tokenizers))
    return predict_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in 16 shards of equal row counts that all hold the sources in proportion."""
    docs = load_table(spark, base_dir, "documents", ["doc_id", "text", "source"]).select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long").alias("text_crc32"))
    return interleave_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_token_counts(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 1024 tokens."""
    docs = load_table(spark, base_dir, "documents", ["doc_id", "text"])
    counts = count_tokens(docs, tokenizer_file("byte_bpe_50k.json", tokenizers))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known licences and licence notices in every document."""
    return scan_licenses(load_table(spark, base_dir, "documents", ["doc_id", "text"]), known_licenses(spark))


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors to every vector whose id is divisible by 20."""
    vectors = load_table(spark, base_dir, "embeddings", ["vec_id", "embedding"])
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def labelled_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """``doc_id, domain`` of the labelled documents: toxic, low_quality or clean."""
    labels = load_table(spark, base_dir, "labels", ["doc_id", "quality", "toxic"])
    domain = (F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low_quality")
              .when(F.col("quality") == 1, "clean"))
    return labels.select("doc_id", domain.alias("domain"))


def mixing_rates(docs: DataFrame, labelled: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``doc_id, tokens, posteriors, rate`` for every row of ``docs``.

    The targets keep ``weights`` and use all tokens of the domain with the
    largest weight, so a document of that domain has a rate of about 1.
    Domains that are unknown or have no labelled document are left out.
    """
    weights = weights or DOMAIN_WEIGHTS
    classifier = learn_domains(docs, labelled.where(F.col("domain").isin(*weights)))
    names = classifier.domains
    checkpoint_root(docs.sparkSession)
    counted = docs.select("doc_id", token_count(F.col("text")).alias("tokens"), "text")
    scored = classifier.posteriors(counted).drop("text").checkpoint()
    have = scored.agg(*[F.coalesce(F.sum(F.col("tokens") * F.get("posteriors", F.lit(k))), F.lit(0.0))
                        for k in range(len(names))] or [F.lit(0)]).first()
    scale = max(((weights[name], tokens / weights[name]) for name, tokens in zip(names, have)), default=(0, 0.0))[1]
    steps = fit_rates(scored, [weights[name] * scale for name in names]) if scale else []
    return scored.withColumn("rate", rate_after(F.col("posteriors"), steps))


def document_mixing_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often to use each document so that clean, low-quality and toxic text meet their target shares."""
    docs = load_table(spark, base_dir, "documents", ["doc_id", "text"])
    return mixing_rates(docs, labelled_domains(spark, base_dir))


def packed_documents(docs: DataFrame, tokenizers: str | None = None, with_ids: bool = True) -> DataFrame:
    """Pieces of ``docs`` packed into sequences of 4096 tokens, each piece with the checksum of its ids.

    ``with_ids`` adds ``ids``, the tokens themselves (little-endian unsigned
    32-bit): a sequence is its pieces' ids by ``offset``.  They are stored
    once and only their sizes are sorted and packed.
    """
    pieces = document_pieces(docs, tokenizer_file("word_bpe_49k.json", tokenizers))
    columns = ["doc_id", "piece", "start", "length"]
    if not with_ids:
        return pack_best_fit(pieces.select(*columns, F.crc32("ids").alias("ids_crc32")), tie_break=("doc_id", "piece"))
    stored = write_table(pieces.withColumn("_row", F.monotonically_increasing_id()), scratch_dir(docs.sparkSession, "pieces"))
    packed = pack_best_fit(stored.select(*columns, F.crc32("ids").alias("ids_crc32"), "_row"), tie_break=("doc_id", "piece"))
    return packed.join(stored.select("_row", "ids"), "_row").drop("_row")


def document_packing(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into as few sequences of 4096 tokens as best fit finds."""
    return packed_documents(load_table(spark, base_dir, "documents", ["doc_id", "text"]), tokenizers, with_ids=False)


def document_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(load_table(spark, base_dir, "documents", ["doc_id", "text"]))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones; the rest is ``held_out``."""
    docs = load_table(spark, base_dir, "documents", ["doc_id", "text"])
    labels = load_table(spark, base_dir, "labels", ["doc_id", "quality"])
    scores = score_quality(docs, learn_quality(docs, labels.where(~is_held_out())))
    return scores.select("doc_id", is_held_out().alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def benchmark_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words are distributed more like the benchmark's."""
    return importance_resample(load_table(spark, base_dir, "documents", ["doc_id", "text"]),
                               load_table(spark, base_dir, "benchmark", ["text"]))
