"""Integer parsing and the curated integer ranges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Curated integer ranges: unsigned 32-bit ids and counts, and signed 32-bit
# for the team-season league (which holds -1 for "no league").
U32_MAX = 4294967295
I32_MIN = -2147483648
I32_MAX = 2147483647


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal_int(text: Column | str) -> Column:
    """Text of decimal digits to bigint; anything else (signs, spaces, '2.0') is null."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("bigint"))


def parse_signed_int(text: Column | str) -> Column:
    """Text of an optionally signed decimal integer to bigint, else null."""
    t = _col(text)
    return F.when(t.rlike(r"^-?[0-9]+\z"), t.try_cast("bigint"))


def out_of_range(value: Column | str, low: int, high: int) -> Column:
    """True where a non-null value lies outside [low, high]; null stays null."""
    v = _col(value)
    return (v < F.lit(low)) | (v > F.lit(high))
