"""Numeric expressions that keep the table semantics under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An integer field as delivered: an optional minus sign and ASCII digits.
INTEGER_TEXT_PATTERN = r"^-?[0-9]+\z"

_INTEGER_TYPES = {"bigint": T.LongType(), "int": T.IntegerType()}


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(numerator, denominator) -> Column:
    """numerator / denominator as a double; null for a null or zero divisor."""
    return F.try_divide(_as_col(numerator).cast("double"), _as_col(denominator).cast("double"))


def parse_integer(text, type_name: str) -> Column:
    """Parse delivered text as ``bigint`` or ``int``.

    Only an optional minus sign followed by digits that fit the type parse;
    everything else (spaces, '+', decimals, exponents, overflow) is null.
    """
    t = _INTEGER_TYPES[type_name]
    c = _as_col(text)
    return F.when(c.rlike(INTEGER_TEXT_PATTERN), c.try_cast(t))


def integer_text_ok(text, type_name: str) -> Column:
    """True when non-empty text is a well-formed integer of the type."""
    c = _as_col(text)
    return F.coalesce(parse_integer(c, type_name).isNotNull(), F.lit(False))
