"""Language identification with segmentation-marginalised unigrams.

Every language has a probability for each piece of a fixed public vocabulary.
A word's probability is the sum over all ways to cut it into pieces, computed
by a forward pass over its letters; a text's is the product over its words.
Piece probabilities are learned by expectation maximisation, where the same
pass, run from both ends, says how often each piece is expected in a word.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.columns import hash_sample
from ledgerlens.llm.encoding import batches_of_bytes

UNKNOWN = "und"

_WORD = re.compile(r"[^\W\d_]+")
_START = "▁"  # how the vocabulary marks the start of a word
#: Longer words are scored in parts; texts are read in slices of about this many characters.
_LONGEST_WORD, _SLICE = 40, 1_000_000
#: No piece is less likely: even the longest word of unseen pieces then stays within floating-point range.
_LEAST_CHANCE = 1e-8
#: Words looked up again are scored once per task, up to this many.
_REMEMBERED_WORDS = 500_000


def vocabulary_pieces(model_path: str) -> list[str]:
    """Lower-case, letters-only pieces of a sentencepiece model; the first entry stands for any other letter."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    return ["", *sorted({p for p in pieces if p.removeprefix(_START).isalpha() and p == p.lower()}), _START]


def words_of(text: str):
    """Runs of letters in lower case, parts of at most 40 letters of longer ones."""
    at = 0
    while at < len(text):
        end = at + _SLICE
        if end < len(text):  # end the slice behind a word
            gap = re.compile(r"[\W\d_]").search(text, end)
            end = gap.start() if gap else len(text)
        part = unicodedata.normalize("NFC", text[at:end]).lower()
        for word in _WORD.findall(part):
            if len(word) <= _LONGEST_WORD:
                yield word
            else:
                yield from (word[i:i + _LONGEST_WORD] for i in range(0, len(word), _LONGEST_WORD))
        at = end


@dataclass
class PieceLanguages:
    """Piece probabilities by language: ``weights[piece, language]`` and how common each language is."""

    pieces: list[str]
    languages: list[str]
    weights: np.ndarray
    priors: np.ndarray

    @cached_property
    def _ids(self) -> dict[str, int]:
        """Piece -> id, and -1 for strings that only begin longer pieces."""
        begun = {piece[:n]: -1 for piece in self.pieces for n in range(1, len(piece))}
        return begun | {piece: n for n, piece in enumerate(self.pieces) if piece}

    @cached_property
    def _scale(self) -> np.ndarray:
        """Keeps the probabilities of long words within floating-point range: 32 per letter."""
        return 32.0 ** np.maximum([len(p) for p in self.pieces], 1)

    def _edges(self, words: list[str]) -> np.ndarray:
        """Every piece found in the words: columns word, start, end, piece."""
        ids, edges = self._ids, []
        for n, word in enumerate(words):
            word = _START + word
            for start in range(len(word)):
                single = ids.get(word[start], -1)
                edges.append((n, start, start + 1, max(single, 0)))
                for end in range(start + 2, len(word) + 1):
                    piece = ids.get(word[start:end])
                    if piece is None:
                        break
                    if piece >= 0:
                        edges.append((n, start, end, piece))
        return np.array(edges, np.int64).reshape(-1, 4)

    def _forward(self, edges: np.ndarray, count: int) -> np.ndarray:
        """``[word, position, language]``: summed probability of all segmentations up to each position."""
        sums = np.zeros((count, _LONGEST_WORD + 2, len(self.languages)))
        sums[:, 0] = 1
        edges = edges[np.argsort(edges[:, 1], kind="stable")]
        chances = self.weights * self._scale[:, None]
        for group in np.split(edges, np.flatnonzero(np.diff(edges[:, 1])) + 1):
            word, start, end, piece = group.T
            sums[word, end] += sums[word, start] * chances[piece]
        return sums

    def log_chances(self, words: list[str]) -> np.ndarray:
        """``[word, language]``: log probability of each word."""
        if not words:
            return np.zeros((0, len(self.languages)))
        lengths = np.array([len(w) + 1 for w in words])
        sums = self._forward(self._edges(words), len(words))
        return np.log(sums[np.arange(len(words)), lengths]) - lengths[:, None] * np.log(32.0)

    def expected_pieces(self, words: list[str], counts: np.ndarray) -> np.ndarray:
        """``[piece, language]``: how often each piece is expected in words seen ``counts[word, language]`` times."""
        edges, lengths = self._edges(words), np.array([len(w) + 1 for w in words])
        word, start, end, piece = edges.T
        backwards = np.column_stack([word, lengths[word] - end, lengths[word] - start, piece])
        before, after = self._forward(edges, len(words)), self._forward(backwards, len(words))
        whole = before[np.arange(len(words)), lengths]
        share = before[word, start] * after[word, lengths[word] - end] * (self.weights * self._scale[:, None])[piece]
        expected = np.zeros_like(self.weights)
        np.add.at(expected, piece, share / whole[word] * counts[word])
        return expected


def _in_parts(words: list, size: int = 5_000):
    return (words[i:i + size] for i in range(0, len(words), size))


def learn_languages(labelled: DataFrame, model_path: str, text: str = "text", lang: str = "lang",
                    key: str = "doc_id", sample: int = 4_000, rounds: int = 3) -> PieceLanguages:
    """Learn piece probabilities from the texts of ``labelled`` with a non-null text and language.

    About ``sample`` rows are used, chosen by a hash of ``key`` and shared
    evenly among the languages, so learning costs the same at every size; a
    smaller table is used whole.  ``model_path`` is a sentencepiece model
    file.  Without any labelled row the result knows no language.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    sizes = {row[0]: row[1] for row in rows.groupBy(lang).count().collect()}
    languages = sorted(sizes)
    pieces = vocabulary_pieces(model_path)
    model = PieceLanguages(pieces, languages, np.full((len(pieces), len(languages)), 1 / len(pieces)),
                           np.array([sizes[name] for name in languages], float))
    if not languages:
        return model
    at = {name: n for n, name in enumerate(languages)}
    chosen = F.lit(False)
    for name in languages:
        chosen = chosen | ((F.col(lang) == name) & hash_sample(F.col(key), -(-sample // len(languages)), sizes[name]))

    def counted(batches):
        for batch in batches:
            seen = Counter((name, word) for name, text in zip(*map(pa.Array.to_pylist, batch.columns))
                           for word in words_of(text))
            names, words = zip(*seen) if seen else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(words, pa.string()),
                                              pa.array(seen.values(), pa.int64())], ["lang", "word", "n"])

    words = (rows.where(chosen).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
             .mapInArrow(counted, "lang string, word string, n long")
             .groupBy("lang", "word").agg(F.sum("n").alias("n")).persist())
    for _ in range(rounds):
        def expected(batches, model=model):
            total = 0
            for batch in batches:
                names, found, n = map(pa.Array.to_pylist, batch.columns)
                for part in _in_parts(list(zip(names, found, n))):
                    counts = np.zeros((len(part), len(at)))
                    counts[np.arange(len(part)), [at[name] for name, _, _ in part]] = [n for _, _, n in part]
                    total = total + model.expected_pieces([word for _, word, _ in part], counts)
            piece, language = np.nonzero(total) if isinstance(total, np.ndarray) else ([], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(piece, pa.int32()), pa.array(language, pa.int32()),
                 pa.array(total[piece, language] if len(piece) else [], pa.float64())], ["piece", "language", "n"])

        sums = (words.mapInArrow(expected, "piece int, language int, n double")
                .groupBy("piece", "language").agg(F.sum("n").alias("n")).toPandas())
        counts = np.full_like(model.weights, 0.01)  # unseen pieces stay possible
        counts[sums.piece, sums.language] += sums.n
        model = PieceLanguages(pieces, languages, np.maximum(counts / counts.sum(axis=0), _LEAST_CHANCE), model.priors)
    words.unpersist()
    return model


class _WordScores(dict):
    """Word -> row of its log chances, scored once per task."""

    def __init__(self, model: PieceLanguages):
        super().__init__()
        self._model, self._rows = model, np.zeros((0, len(model.languages)))

    def sums(self, texts: list[list[str]]) -> np.ndarray:
        """``[text, language]``: log chances of all words of each text."""
        words = list(chain.from_iterable(texts))
        new = list(set(words).difference(self))
        if len(self) + len(new) > _REMEMBERED_WORDS:
            self.clear()
            self._rows, new = self._rows[:0], list(set(words))
        self._rows = np.concatenate([self._rows, *map(self._model.log_chances, _in_parts(new))])
        self.update(zip(new, range(len(self), len(self) + len(new))))
        rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        ends = np.cumsum([0, *map(len, texts)])
        running = np.concatenate([np.zeros((1, self._rows.shape[1])), np.cumsum(self._rows[rows], axis=0)])
        return running[ends[1:]] - running[ends[:-1]]


def predict_language(docs: DataFrame, model: PieceLanguages, text: str = "text", name: str = "lang_pred",
                     score: str = "score") -> DataFrame:
    """``docs`` plus ``name`` and ``score``: the likeliest language of every row and its probability.

    Whole texts are scored.  A text that is null or has no letters, or any
    text under a model without languages, gives ``und`` with score 0.  Equal
    probabilities go to the language first in alphabetical order.  Input
    columns named like the two new ones are replaced.
    """
    docs = docs.drop(name, score)
    column = docs.columns.index(text)

    def predicted(batches):
        known, start = _WordScores(model), np.log(model.priors / max(model.priors.sum(), 1))
        for batch in batches:
            names, scores = [], []
            for texts in batches_of_bytes(t.as_py() or "" for t in batch.column(column)):
                sums = start + known.sums([list(words_of(t)) for t in texts])
                for text, chances in zip(texts, sums):
                    lettered = len(chances) > 0 and any(map(str.isalpha, text))
                    best = int(chances.argmax()) if lettered else None
                    names.append(model.languages[best] if lettered else UNKNOWN)
                    scores.append(float(1 / np.exp(chances - chances[best]).sum()) if lettered else 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()),
                                              pa.array(scores, pa.float64())],
                                             [*batch.schema.names, name, score])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(predicted, f"{schema}, `{name}` string, `{score}` double")
