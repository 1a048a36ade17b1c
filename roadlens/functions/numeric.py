"""Numeric conversions with the feeds' precision rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# A decimal number with or without an exponent, or one of the special values, with spaces around it.
_NUMBER = r"^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN|[+-]?Infinity)\s*\z"


def number_from_text(c) -> Column:
    """Read text as a double. Null stays null; text that is not a number, the empty text included, fails the job."""
    c = F.col(c) if isinstance(c, str) else c
    wrong = F.raise_error(F.concat(F.lit("not a number: '"), c, F.lit("'"))).cast("double")
    return F.when(c.rlike(_NUMBER), F.regexp_extract(c, _NUMBER, 1).cast("double")).when(c.isNotNull(), wrong)


def narrow_float(c) -> Column:
    """Narrow a double to a 32-bit float; null stays null, NaN stays NaN."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("float")


def round_half_away(c, scale: int = 2) -> Column:
    """Round to ``scale`` decimals, halves away from zero on the shortest decimal text.

    Spark's ``round`` reads a double through its shortest decimal form, so
    2.675 becomes 2.68 and 0.125 becomes 0.13.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c, scale)
