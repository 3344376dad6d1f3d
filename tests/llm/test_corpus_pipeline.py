"""Stages of the corpus pipeline on small tables."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline

DOC_ROWS = "doc_id long, text string, lang string"


def test_unlabelled_texts_stay(spark):
    rows = [(1, "some words", None), (2, "日本", None), (3, "12 !", None), (4, None, None), (5, "", None)]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, DOC_ROWS), "")
    assert {r.doc_id for r in kept.collect()} == {1, 2}


def test_thinned_documents_keep_their_rate(spark, monkeypatch):
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"))
    rate = F.element_at(F.array(*map(F.lit, (0.0, 0.1, 0.985, 1.2))), (F.col("doc_id") % 4 + 1).cast("int"))
    monkeypatch.setattr(corpus_pipeline.jobs, "labelled_domains", lambda *_: None)
    monkeypatch.setattr(corpus_pipeline.jobs, "mixing_rates", lambda docs, _: docs.withColumn("rate", rate))
    kept = corpus_pipeline.mixed_to_weights(spark, docs, "").groupBy(F.col("doc_id") % 4).count().collect()
    counts = dict(map(tuple, kept))
    assert 0 not in counts and 900 < counts[1] < 1_100 and counts[2] == counts[3] == 10_000


def test_wrong_languages_are_corrected(spark):
    words = {"en": "the thing with other words and", "de": "nicht eine schule und das wort"}
    rows = [(n, f"{words[lang]} {n}", lang) for n, lang in enumerate(["en", "de"] * 100)]
    rows += [(1_000, words["en"], "de"), (1_001, words["de"], None)]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, DOC_ROWS), "")
    got = {r.doc_id: r.lang for r in kept.collect()}
    assert len(got) == len(rows) and got[1_000] == "en" and got[1_001] == "de"


def test_other_columns_pass_through_unchanged(spark):
    rows = [(n, f"some words of text {n}", "en", 7.5, "kept") for n in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, lang_pred string")
    for stage in (corpus_pipeline.known_language, corpus_pipeline.one_of_each_group):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        assert {(r.score, r.lang_pred) for r in kept.collect()} == {(7.5, "kept")}


def test_packed_sequences_hold_the_texts(spark):
    from tokenizers import Tokenizer

    # Made up for the test: repeated ids, a null, an empty and a very long text.
    rows = [(1, "first text"), (1, "another text"), (2, None), (3, ""), (4, "long words " * 6_000)]
    packed = corpus_pipeline.packed(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    sequences = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        own = sequences.setdefault(r.sequence_id, [])
        assert r.offset == len(own)
        own.extend(np.frombuffer(r.ids, "<u4").tolist())
    assert max(map(len, sequences.values())) <= 4096
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = sorted((r.doc_id, r.start, bytes(r.ids)) for r in packed if r.doc_id == 4)
    ids = np.frombuffer(b"".join(p[2] for p in pieces), "<u4").tolist()
    assert ids == [*model.encode(rows[4][1], add_special_tokens=False).ids, 1]
    short = [np.frombuffer(r.ids, "<u4").tolist() for r in packed if r.doc_id < 4]
    assert sorted(short) == sorted([*model.encode(t or "", add_special_tokens=False).ids, 1] for _, t in rows[:4])


def test_all_stages_in_a_row(spark, tmp_path):
    made = random.Random(4)
    words = ["river", "stone", "walks", "under", "light", "and", "the", "seven", "green", "house", "north", "window"]
    rows = [(n, " ".join(made.choices(words, k=40)), "en", "s", 1) for n in range(60)]
    rows += [(100 + n, rows[0][1], "en", "s", 1) for n in range(5)] + [(200, None, None, None, None), (201, "12 !", "en", "s", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(n, 1, 0) for n in range(0, 60, 2)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert kept == set(range(60))  # copies, a null and a text without letters go; clean text stays

    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    labels.limit(0).write.parquet(f"{tmp_path}/none/labels.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
