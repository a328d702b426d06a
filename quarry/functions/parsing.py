"""Strict text-to-number parsing: malformed text becomes null instead of raising.

Spark's ANSI mode makes a plain ``cast`` of dirty text ('NA', '?', '') fail
the job; these helpers validate the text with a pattern first and use
``try_cast`` so an out-of-range value also becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^-?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove surrounding white space of any kind (``trim`` only removes blanks)."""
    return F.regexp_replace(_as_col(c).cast("string"), r"^\s+|\s+$", "")


def parse_int(c: Column | str) -> Column:
    """Trimmed text of an optional minus sign and digits -> INT, anything else -> null."""
    t = strip_space(c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def parse_decimal(c: Column | str) -> Column:
    """Trimmed text of an optional sign, digits and optional decimal part -> DOUBLE."""
    t = strip_space(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def is_missing(c: Column, is_floating: bool) -> Column:
    """True for null, and for NaN in floating columns."""
    return (c.isNull() | F.isnan(c)) if is_floating else c.isNull()
