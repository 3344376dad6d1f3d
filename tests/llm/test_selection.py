"""Hard negatives, quality scores and importance resampling against brute-force versions, with odd rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import hard_negatives
from ledgerlens.llm.columns import hash_sample
from ledgerlens.llm.hard_negatives import mine_hard_negatives
from ledgerlens.llm.quality import QualityModel, fit_quality, learn_quality, passages, score_quality
from ledgerlens.llm.resampling import importance_resample, nth_smallest

VECTOR_ROWS = "vec_id long, embedding array<double>, label int, rank string, size string"


def hardest(rows, is_anchor, positives, negatives):
    """The same search over all pairs, in plain Python."""
    rows = sorted((i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
                  if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v))
    found = set()
    for anchor, label, a in filter(lambda r: is_anchor(r[0]), rows):
        scored = sorted((-sum(x * y for x, y in zip(a, b)), i, other) for i, other, b in rows
                        if i != anchor and len(b) == len(a))
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            window = [(n, i) for n, i, other in scored if other != label and 30 * -p <= 100 * -n <= 90 * -p]
            found |= {(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(window[:negatives], 1)}
    return found


@pytest.mark.parametrize("spread", [0.1, 40_000.0])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    made = random.Random(3)
    centres = [[made.gauss(0, spread) for _ in range(18)] for _ in range(4)]
    rows = [(n, [x + made.gauss(0, spread / 3) for x in centres[n % 4]], made.randrange(3)) for n in range(200)]
    rows += [(n, rows[3][1], n % 3) for n in range(200, 240)]  # many copies of one vector
    # Made up for the test: vectors, labels and ids that are missing, broken or of another length.
    rows += [(300, None, 1), (301, [], 1), (310, [1.0, None], 1), (311, [math.nan] * 18, 1), (312, [math.inf] * 18, 1),
             (313, [0.0] * 18, 1), (320, [0.5, 0.5], 1), (321, [0.5, 0.25], 1), (322, [0.5, 0.2], 2), (330, rows[0][1], None),
             (None, rows[0][1], 1)]
    table = spark.createDataFrame([(*r, "clash", "clash") for r in rows + rows[:20]], VECTOR_ROWS)
    got = mine_hard_negatives(table, table.where(F.col("vec_id") % 10 == 0), positives=3, negatives=4)
    assert {tuple(r) for r in got.collect()} == hardest(rows, lambda i: i % 10 == 0, 3, 4)
    assert got.count() == len(set(got.collect()))


def test_hard_negatives_of_nothing(spark):
    empty = spark.createDataFrame([], VECTOR_ROWS)
    assert mine_hard_negatives(empty, empty).count() == 0


def weighed(docs, target, longest, least, percent):
    """The same draw in plain Python: ``(key, features, weight, score)`` of all rows, and of those drawn in order."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def read(text):
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
        runs = [" ".join(words[at:at + n]) for n in range(1, longest + 1) for at in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]

    seen = Counter(b for _, text in docs for b in read(text)[1])
    wanted = Counter(b for text in target for b in read(text)[1])
    rows = []
    for key, text in docs:
        words, found = read(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (seen.total() + 10_000) / (
            (seen[b] + 1) * (wanted.total() + 10_000)))) for b in found)
        digest = hashlib.sha256(f"2024:{'' if key is None else key}".encode()).hexdigest()
        noise = math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2 ** 32)))
        rows.append((words >= least, (key, len(found), weight, weight + noise)))
    able = sorted((r for fit, r in rows if fit), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    return [r for _, r in rows], able[:percent * len(able) // 100]


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_equals_a_plain_sort(spark, longest):
    made = random.Random(5)
    words = ["Alpha", "beta", "ÉTÉ", "x1", "it's", "日本", "gamma", "DELTA"]
    docs = [(n * 2 ** 55, " ".join(made.choices(words, k=made.randrange(9)))) for n in range(-60, 60)]
    docs += [(None, "alpha beta gamma x1"), (7, None), (8, ""), (9, "...")] + [(5, "beta beta beta beta")] * 30
    target = ["alpha, ALPHA été", None, "x1 gamma"]
    table = spark.createDataFrame([(*d, "clash", 1) for d in docs], "doc_id long, text string, score string, rank int")
    got = importance_resample(table, spark.createDataFrame([(t,) for t in target], "text string"), percent=35,
                              least_words=3, longest_run=longest).collect()
    rows, drawn = weighed(docs, target, longest, 3, 35)
    assert Counter(tuple(r)[:4] for r in got) == Counter(rows)
    assert [tuple(r)[:4] for r in sorted((r for r in got if r.rank), key=lambda r: r.rank)] == drawn
    assert sorted(r.rank for r in got if r.rank) == list(range(1, len(drawn) + 1))


def test_resampling_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert importance_resample(empty, some).count() == 0
    assert [tuple(r) for r in importance_resample(some, empty, percent=100, least_words=3).select("rank").collect()] == [(1,)]


def test_nth_smallest_of_any_integers(spark):
    values = [-2 ** 63, -5, -5, -5, 0, 3, 3, 2 ** 62, 2 ** 63 - 1]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    assert [nth_smallest(rows, F.col("v"), n) for n in (1, 2, 4, 5, 7, 8, 9)] == [values[n] for n in (0, 1, 3, 4, 6, 7, 8)]


# Made up for the test: plain prose, and the same with one passage of junk in it.
def prose(made, junk):
    words = [made.choice(["river", "stone", "walks", "under", "light", "and", "the", "seven"]) for _ in range(made.randrange(30, 900))]
    if junk:
        at = made.randrange(len(words))
        words[at:at] = ["BUY!! $$$ now!!!"] * 30
    return " ".join(words)


def test_quality_is_learned_from_whole_documents(spark):
    made = random.Random(1)
    rows = [(n, prose(made, n % 3 == 0), "clash") for n in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(n, int(n % 3 != 0)) for n in range(400)] + [(None, 1), (3, None), (10 ** 6, 0)],
                                   "doc_id long, quality int")
    model = learn_quality(docs, labels)
    scores = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    held = range(400, 600)
    assert sum((scores[n] >= 0.5) == (n % 3 != 0) for n in held) >= 0.95 * len(held)


def test_quality_of_odd_texts(spark):
    made = random.Random(2)
    docs = spark.createDataFrame([(n, prose(made, n % 2 == 0)) for n in range(40)], "doc_id long, text string")
    model = learn_quality(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("quality")))
    odd = spark.createDataFrame([(1, None), (1, ""), (None, "x" * 2_500_000), (2, "é " * 900_000), (3, "same"), (4, "same")],
                                "doc_id long, text string")
    got = score_quality(odd, model).collect()
    assert len(got) == 6 and all(0 <= r.score <= 1 for r in got)
    assert len({r.score for r in got if r.doc_id == 1}) == 1 == len({r.score for r in got if r.doc_id in (3, 4)})
    assert learn_quality(docs.limit(0), docs.select("doc_id", F.lit(1).alias("quality"))) is None
    assert [r.score for r in score_quality(docs.limit(1), None).collect()] == [0.5]
    assert score_quality(docs.limit(0), model).count() == 0


def test_passages_join_to_the_text():
    for text in ["", "a", "word " * 5_000, "x" * 10_000, "é " * 999]:
        assert b"".join(passages(text)) == text.encode()


def test_gradients_match_measured_slopes():
    made = np.random.default_rng(0)
    features, starts, labels = made.normal(size=(9, 5)), np.array([0, 4, 5]), np.array([1.0, 0.0, 1.0])
    model = fit_quality(features, starts, labels, size=6, rounds=1)

    def loss(weights):
        own = QualityModel(model.centre, model.spread, weights)
        seen = own.encode(features)
        score = own.judge(seen["encoded"], seen["wish"], starts)["score"]
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    seen = model.encode(features)
    slopes = model.gradients(seen | model.judge(seen["encoded"], seen["wish"], starts), starts, labels)
    for name, value in model.weights.items():
        for at in np.ndindex(value.shape):
            moved = [np.array(value), np.array(value)]
            moved[0][at] += 1e-5
            moved[1][at] -= 1e-5
            measured = (loss(model.weights | {name: moved[0]}) - loss(model.weights | {name: moved[1]})) / 2e-5
            assert abs(measured - slopes[name][at]) < 1e-6, (name, at)


def test_samples_of_huge_tables_are_not_empty(spark):
    rule = hash_sample(F.col("id"), 1_000, 10 ** 11)
    assert 1 <= spark.range(10 ** 9).where(rule).count() <= 30  # 10 expected of a hundredth of the table
    assert spark.range(200).where(hash_sample(F.col("id"), 5, 5)).count() == 200
