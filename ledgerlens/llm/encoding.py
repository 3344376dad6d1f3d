"""Exact subword encoding inside tasks, word by word.

Both tokenizers used here split a text at white space before merging
subwords, so a text's tokens are the tokens of its pieces, as long as it is
cut only at *safe boundaries*.  Natural text repeats its words, so each task
encodes a piece once and looks up the rest, and a text of any length is never
handed to the tokenizer whole.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

#: UTF-8 bytes of text encoded together, and the most pieces remembered by a task.
BATCH_BYTES = 2_000_000
REMEMBERED_PIECES = 800_000

# A space inside a longer run of white space: byte-level encodings may merge such runs.
_INNER_SPACE = re.compile(r"\s (?:\s|\Z)")
_BEFORE_WORD = re.compile(r"(?= \S)")
# A word of Latin letters, perhaps with a space before it and punctuation behind it.
_PLAIN_WORD = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([-.,;:!?*$%&#|()]*)")
# Byte-level models spell bytes as characters: printable ones stay, the others take the code points from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_ALPHABET = {byte: 256 + n for n, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def safe_pieces(text: str) -> list[str]:
    """``text`` cut before single spaces that lead a word; joined, the pieces give it back."""
    if _INNER_SPACE.search(text):
        return [piece for piece in _BEFORE_WORD.split(text) if piece]
    first, *rest = text.split(" ")
    return [first, *map(" ".__add__, rest)]


def batches_of_bytes(texts: Iterable[str], limit: int = BATCH_BYTES) -> Iterator[list[str]]:
    """``texts`` in order, in lists of about ``limit`` bytes; a longer text has its own list."""
    batch, held = [], 0
    for text in texts:
        size = len(text) if text.isascii() else len(text.encode("utf-8", "surrogatepass"))
        if batch and held + size > limit:
            yield batch
            batch, held = [], 0
        batch.append(text)
        held += size
    if batch:
        yield batch


class PieceMemory(dict):
    """What ``of_ids`` makes of each piece's token ids, computed once per piece.

    The tokenizer must be byte-level; ``lower`` says whether it lower-cases.
    Words of Latin letters, by far the most common pieces, go straight to its
    model; all others take its full path.
    """

    def __init__(self, tokenizer_path: str, of_ids: Callable[[list[int]], object], lower: bool):
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model, self._of_ids, self._lower, self._stops = self._tokenizer.model, of_ids, lower, {"": []}

    def _ids(self, piece: str) -> list[int]:
        if not (plain := _PLAIN_WORD.fullmatch(piece)):
            return self._tokenizer.encode(piece, add_special_tokens=False).ids
        word, stop = plain.groups()
        if stop not in self._stops:
            self._stops[stop] = self._tokenizer.encode(stop, add_special_tokens=False).ids
        spelt = (word.lower() if self._lower else word).encode().decode("latin-1").translate(_BYTE_ALPHABET)
        return [token.id for token in self._model.tokenize(spelt)] + self._stops[stop]

    def __missing__(self, piece: str):
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        made = self[piece] = self._of_ids(self._ids(piece))
        return made
