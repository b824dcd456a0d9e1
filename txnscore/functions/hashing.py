"""Repeatable, partitioning-independent randomness from a seeded hash.

A row's draw is the md5 digest of ``"<seed>:<id>"``.  The digest orders rows
for exact draws, and its first 16 hex digits, read as an unsigned 64-bit
integer over 2**64, give a uniform number in [0, 1) for Bernoulli draws.
The same text gives the same rows in any engine and under any partitioning.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_digest(id_col: str | Column, seed: int) -> Column:
    """32 lower-case hex digits of md5('<seed>:' || id)."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.md5(F.concat(F.lit(f"{seed}:"), c.cast("string")))


def fraction_threshold_hex(fraction: float) -> str:
    """16 hex digits H such that u < fraction exactly when digest[:16] < H."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    bound = ceil(Fraction(fraction) * 2**64)
    if bound >= 2**64:
        return "g" * 16  # above every hex string: every row is drawn
    return format(bound, "016x")


def unit_draw_below(id_col: str | Column, seed: int, fraction: float) -> Column:
    """True when the row's uniform draw u is below ``fraction``.

    Compared as fixed-width hex text, so the test is exact and runs inside
    whole-stage code generation.
    """
    return F.substring(seeded_digest(id_col, seed), 1, 16) < F.lit(fraction_threshold_hex(fraction))
