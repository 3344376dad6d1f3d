"""Document quality by attention-based multiple-instance learning.

Only whole documents have labels, but a document may be spoilt by a few of its
passages.  Every passage is encoded on its own; a gated attention network
learns from the documents' labels how much each passage counts, and the
weighted sum of the encoded passages is scored.

A passage is described by how kinds of signs follow each other (letters,
capitals, digits, punctuation, blanks), by how much it repeats itself and by
which words it holds.  Nothing but the text is used.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import chain
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.columns import hash_sample
from ledgerlens.llm.encoding import batches_of_bytes

#: Bytes of a passage, which ends at the next blank, and buckets that words are hashed into.
PASSAGE_BYTES, WORD_BUCKETS = 1_000, 256
#: Passages described at once.
_AT_ONCE = 2_000
#: Kinds of signs; bytes that none names are control characters (0), parts of other letters (1) or lower case (2).
_KINDS = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".,;:", "!?", "'\"()", "-_/", "#$%&*@", "|<>{}[]=+\\^~`"]
KIND_COUNT = len(_KINDS) + 3


def _kind_of_byte() -> np.ndarray:
    kinds = np.zeros(256, np.int64)
    kinds[128:], kinds[ord("a"):ord("z") + 1] = 1, 2
    for kind, signs in enumerate(_KINDS, 3):
        kinds[list(signs.encode())] = kind
    return kinds


KIND_OF_BYTE = _kind_of_byte()
SHAPES = KIND_COUNT ** 2 + 4
FEATURES = SHAPES + WORD_BUCKETS


def passages(text: str | None) -> list[bytes]:
    """The whole text in UTF-8, cut at blanks into passages; one empty passage for null or empty text."""
    data, at, cut = (text or "").encode("utf-8", "surrogatepass"), 0, []
    while len(data) - at > PASSAGE_BYTES:
        end = data.find(b" ", at + PASSAGE_BYTES, at + 2 * PASSAGE_BYTES)
        end = end + 1 if end >= 0 else at + 2 * PASSAGE_BYTES
        cut.append(data[at:end])
        at = end
    # A short rest says little on its own.
    if cut and len(data) - at < PASSAGE_BYTES // 4:
        cut[-1] += data[at:]
    else:
        cut.append(data[at:])
    return cut


def describe(cut: list[bytes]) -> np.ndarray:
    """One row of features for every passage."""
    rows = np.zeros((len(cut), FEATURES), np.float32)
    for row, passage in zip(rows, cut):
        kinds = KIND_OF_BYTE[np.frombuffer(passage, np.uint8)]
        if len(kinds) > 1:
            pairs = np.bincount(kinds[:-1] * KIND_COUNT + kinds[1:], minlength=KIND_COUNT ** 2)
            row[:KIND_COUNT ** 2] = np.sqrt(pairs / (len(kinds) - 1))
        words = passage.lower().split()
        if words:
            distinct, again = set(words), sum(map(eq, words, words[1:]))
            row[KIND_COUNT ** 2:SHAPES] = (
                1, len(distinct) / len(words), again / len(words), min(len(passage) / len(words), 40) / 40)
            buckets = np.fromiter(map(crc32, distinct), np.int64) % WORD_BUCKETS
            row[SHAPES:] = np.sqrt(np.bincount(buckets, minlength=WORD_BUCKETS) / len(distinct))
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def first_of_each(counts: Iterable[int]) -> np.ndarray:
    """Where each group starts if groups of these sizes follow each other."""
    return np.concatenate([[0], np.cumsum(list(counts))[:-1]]).astype(np.int64)


@dataclass
class QualityModel:
    """Weights of the network; ``centre`` and ``spread`` bring features to one scale."""

    centre: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    def encode(self, features: np.ndarray) -> dict[str, np.ndarray]:
        """Every passage on its own: ``encoded``, and ``wish``, how much attention it asks for."""
        w = self.weights
        x = (features - self.centre) / self.spread
        encoded = np.tanh(x @ w["encode"] + w["encode_bias"])
        content, gate = np.tanh(encoded @ w["content"]), _sigmoid(encoded @ w["gate"])
        return {"x": x, "encoded": encoded, "content": content, "gate": gate, "wish": (content * gate) @ w["attend"]}

    def judge(self, encoded: np.ndarray, wish: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """``score`` of every document and what leads to it; ``starts`` is each one's first passage."""
        counts = np.diff(np.append(starts, len(wish)))
        raised = np.exp(wish - np.repeat(np.maximum.reduceat(wish, starts), counts))
        attention = raised / np.repeat(np.add.reduceat(raised, starts), counts)
        summary = np.add.reduceat(attention[:, None] * encoded, starts)
        return {"attention": attention, "counts": counts, "summary": summary,
                "score": _sigmoid(summary @ self.weights["score"] + self.weights["score_bias"])}

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Score of every whole text; only a few passages' features are held at a time."""
        cut = [passages(text) for text in texts]
        rows = list(chain.from_iterable(cut))
        parts = [self.encode(describe(rows[at:at + _AT_ONCE])) for at in range(0, len(rows), _AT_ONCE)]
        encoded, wish = (np.concatenate([part[name] for part in parts]) for name in ("encoded", "wish"))
        return self.judge(encoded, wish, first_of_each(map(len, cut)))["score"]

    def gradients(self, seen: dict[str, np.ndarray], starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Slope of the mean log loss in every weight."""
        w, encoded, attention = self.weights, seen["encoded"], seen["attention"]
        missed = (seen["score"] - labels) / len(labels)
        to_summary = np.repeat(np.outer(missed, w["score"]), seen["counts"], axis=0)
        worth = (to_summary * encoded).sum(axis=1)
        to_wish = attention * (worth - np.repeat(np.add.reduceat(attention * worth, starts), seen["counts"]))
        to_gated = np.outer(to_wish, w["attend"])
        to_content = to_gated * seen["gate"] * (1 - seen["content"] ** 2)
        to_gate = to_gated * seen["content"] * seen["gate"] * (1 - seen["gate"])
        to_encoded = attention[:, None] * to_summary + to_content @ w["content"].T + to_gate @ w["gate"].T
        to_encoded *= 1 - encoded ** 2
        return {"encode": seen["x"].T @ to_encoded, "encode_bias": to_encoded.sum(axis=0),
                "content": encoded.T @ to_content, "gate": encoded.T @ to_gate,
                "attend": (seen["content"] * seen["gate"]).T @ to_wish,
                "score": seen["summary"].T @ missed, "score_bias": missed.sum()}


def fit_quality(features: np.ndarray, starts: np.ndarray, labels: np.ndarray, size: int = 32, rounds: int = 60,
                batch: int = 256, step: float = 0.003, decay: float = 0.01, seed: int = 0) -> QualityModel:
    """Fit the network by gradient descent with per-weight step lengths (Adam), ``batch`` documents at a time."""
    random = np.random.default_rng(seed)
    shapes = {"encode": (features.shape[1], size), "encode_bias": (size,), "content": (size, size // 2),
              "gate": (size, size // 2), "attend": (size // 2,), "score": (size,), "score_bias": ()}
    weights = {name: random.normal(0, shape[0] ** -0.5, shape) if len(shape) == 2 or name in ("attend", "score")
               else np.zeros(shape) for name, shape in shapes.items()}
    model = QualityModel(features.mean(axis=0), features.std(axis=0) + 0.01, weights)
    first, second = ({name: np.zeros_like(value) for name, value in weights.items()} for _ in range(2))
    ends, done = np.append(starts[1:], len(features)), 0
    for _ in range(rounds):
        for chosen in np.array_split(random.permutation(len(starts)), -(-len(starts) // batch)):
            rows = np.concatenate([np.arange(starts[d], ends[d]) for d in chosen])
            own = first_of_each((ends - starts)[chosen])
            seen = model.encode(features[rows])
            slopes = model.gradients(seen | model.judge(seen["encoded"], seen["wish"], own), own, labels[chosen])
            done += 1
            for name, slope in slopes.items():
                first[name] = 0.9 * first[name] + 0.1 * slope
                second[name] = 0.999 * second[name] + 0.001 * slope ** 2
                move = first[name] / (1 - 0.9 ** done) / (np.sqrt(second[name] / (1 - 0.999 ** done)) + 1e-8)
                weights[name] = weights[name] - step * (move + decay * weights[name])
    return model


def learn_quality(docs: DataFrame, labelled: DataFrame, sample: int = 8_000, longest: int = 30_000, key: str = "doc_id",
                  text: str = "text", label: str = "quality") -> QualityModel | None:
    """Fit the network to about ``sample`` documents that ``labelled`` (``key``, ``label`` 0 or 1) names.

    They are chosen by a hash of the key.  Texts of more than ``longest``
    characters are not learned from, which bounds what the driver receives.
    Rows with a null key or label, or without a document, are not used.
    Returns None if nothing is left to learn from.
    """
    usable = labelled.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(key, F.col(label).alias("_label"))
    chosen = usable.where(hash_sample(F.col(key), sample, usable.count())).limit(2 * sample)
    texts = docs.select(key, F.col(text).cast("string").alias("_text")).join(F.broadcast(chosen), key)
    texts = texts.where(F.coalesce(F.length("_text"), F.lit(0)) <= longest)

    def described(batches):
        for batch in batches:
            rows = [describe(passages(t.as_py())).astype(np.float16).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["label", "features"])

    seen = texts.select(F.col("_label").cast("double"), "_text").mapInArrow(
        described, "label double, features binary").toArrow().sort_by([("label", "ascending"), ("features", "ascending")])
    if not seen.num_rows:
        return None
    rows = [np.frombuffer(f.as_py(), np.float16).reshape(-1, FEATURES) for f in seen["features"]]
    return fit_quality(np.concatenate(rows).astype(np.float32), first_of_each(map(len, rows)), seen["label"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, score`` for every row of ``docs``: how likely its whole text is to be labelled 1, from 0 to 1.

    A null text counts as empty, and an empty one as a single empty passage.
    Equal texts have equal scores; repeated and null keys keep their own rows.
    Without a model every score is 0.5.  Other columns are ignored.
    """
    kind = docs.schema[key].dataType.simpleString()

    def scored(batches):
        for batch in batches:
            done = 0
            for texts in batches_of_bytes(t.as_py() or "" for t in batch.column(1)):
                scores = model.scores(texts) if model else np.full(len(texts), 0.5)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(texts)), pa.array(scores, pa.float64())],
                                                 ["key", "score"])
                done += len(texts)

    rows = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
    return rows.mapInArrow(scored, f"key {kind}, score double").withColumnRenamed("key", key)
