"""Amount text: Brazilian-format normalisation and exact decimal casting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.schemas import AMOUNT

# An optionally signed decimal numeral with at most one '.', at least one
# digit and an optional exponent, surrounded by optional blanks.
DECIMAL_NUMERAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def normalize_brazilian_amount(text: Column) -> Column:
    """Drop every '.', then turn every ',' into '.': ``1.234,56`` -> ``1234.56``.

    ``translate`` applies both rules in one pass: ',' maps to '.', and '.' has
    no replacement character, so it is removed.  Nothing else changes, so
    ``12.50`` becomes ``1250`` and ``R$ 1,00`` becomes ``R$ 1.00``.
    """
    return F.translate(text, ",.", ".")


def parse_amount(text: Column) -> Column:
    """Exact ``decimal(18,2)`` value of plain decimal text, else null.

    Rounds half away from zero; letters, currency signs, thousands separators,
    ``NaN``, ``Infinity``, a lone sign and magnitudes of 10^16 or more give
    null.  The pattern guard keeps the result independent of the session's
    ANSI mode and of the cast's leniency.
    """
    return F.when(text.rlike(DECIMAL_NUMERAL), F.trim(text, F.lit(" \t\n\r\f\u000b")).try_cast(AMOUNT))
