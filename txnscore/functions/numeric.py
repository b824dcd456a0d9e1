"""Number parsing and NaN handling as column expressions (all JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed decimal integer.
INT_PATTERN = r"^[+-]?[0-9]+$"
# A decimal number with optional fraction and exponent, or NaN / Infinity
# (any case, optional sign), as a float parser accepts them.
DOUBLE_PATTERN = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))$"


def strip_space(c: Column) -> Column:
    """Remove surrounding white space (space, tab, CR, LF, FF, VT)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_int(text: Column, trim: bool = True) -> Column:
    """32-bit integer from text; null when the text is not an integer in range."""
    t = strip_space(text) if trim else text
    return F.when(t.rlike(INT_PATTERN), t.try_cast("int"))


def parse_long(text: Column) -> Column:
    """64-bit integer from text without trimming; null when out of range."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("bigint"))


def parse_double(text: Column, trim: bool = True) -> Column:
    """Double from decimal or exponent text, NaN or Infinity; null otherwise.

    The pattern guard matters: a bare cast would also accept Java suffixes
    such as ``1d`` or ``2f``.
    """
    t = strip_space(text) if trim else text
    return F.when(t.rlike(DOUBLE_PATTERN), t.try_cast("double"))


def nan_to_null(c: Column) -> Column:
    """NaN becomes null, so that aggregates skip it like a missing value."""
    return F.nanvl(c, F.lit(None).cast("double"))


def is_finite(c: Column) -> Column:
    """True for a number that is neither null, NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
