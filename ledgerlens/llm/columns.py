"""Column helpers shared by the operators that use Spark expressions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often and wherever ``use`` refers to it.

    Spark copies an expression to every place that refers to it, also into
    functions that run per array element.
    """
    return F.element_at(F.transform(F.array(value), use), 1)


def hash_sample(key: Column, wanted: int, rows: int) -> Column:
    """True for about ``wanted`` of ``rows`` rows, chosen by a hash of ``key``: the same rows in every run.

    The share is taken of the whole 64-bit range, so it never rounds to
    nothing, however many rows there are.
    """
    if wanted >= rows:
        return F.lit(True)
    return F.xxhash64(key) < F.lit(-2 ** 63 + (wanted << 64) // rows)
