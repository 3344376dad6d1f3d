"""Document fingerprints: threshold-scaled sketches of word shingles.

A sketch keeps every shingle hash below a fixed fraction of the hash range.
Which hashes are kept depends on each hash alone, so sketches of any two
documents, however unequal in length, are samples by the same rule: the
sketch of a union is the union of the sketches, and the share of common
hashes estimates how much of the shorter document the longer one contains.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.llm.columns import once

SHINGLE_WORDS = 5
FRACTION = 1 / 2  # so large that even texts of a dozen words nearly always have a hash there


def shingle_hashes(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """One 64-bit hash per run of ``words`` lower-cased words; of all words if there are fewer."""

    def hashes(found: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(found) - words),
                           lambda i: F.xxhash64(*[F.get(found, i + n) for n in range(words)]))
        return F.when(F.size(found) < words, F.array(F.xxhash64(F.array_join(found, " ")))).otherwise(runs)

    return once(F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"\s+", " ")), " "), hashes)


def _kept(hashes: Column, fraction: float) -> Column:
    highest = -2 ** 63 + int(fraction * 2 ** 64) - 1

    def lowest(found: Column) -> Column:
        low = F.filter(found, lambda h: h <= F.lit(highest))
        return F.when(F.size(low) > 0, F.array_sort(F.array_distinct(low))).otherwise(F.array(F.array_min(found)))

    return once(hashes, lowest)


def scaled_sketch(text: Column, fraction: float = FRACTION, words: int = SHINGLE_WORDS) -> Column:
    """Sorted distinct shingle hashes of ``text`` in the lowest ``fraction`` of the hash range.

    A text with none there keeps its smallest hash, so that every text has a
    sketch; only equal short texts have that hash in common.  With the default
    fraction this happens to one in 2^n texts of n shingles.  Null counts as empty.  Equal texts have equal sketches.
    """
    return _kept(shingle_hashes(text, words), fraction)


def merged(left: Column, right: Column, fraction: float = FRACTION) -> Column:
    """Sketch of two documents together: the one that all their shingles would have, given sketches of ``fraction``."""
    return _kept(F.array_union(left, right), fraction)


def contained(left: Column, right: Column) -> Column:
    """Estimated share of the smaller document's shingles that the other has too, 0 to 1."""
    return F.size(F.array_intersect(left, right)) / F.least(F.size(left), F.size(right))


def as_text(sketch: Column) -> Column:
    """A sketch as a string: 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")
