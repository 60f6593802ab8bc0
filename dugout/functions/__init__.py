"""Column expressions shared by the operators: links, numbers, dates, JSON and text."""

from dugout.functions.dates import parse_iso_date, text_cast_failed
from dugout.functions.links import LINK_PATTERN, link_matches
from dugout.functions.numbers import (
    I32_MAX,
    I32_MIN,
    U32_MAX,
    parse_decimal_int,
)

__all__ = [
    "I32_MAX",
    "I32_MIN",
    "LINK_PATTERN",
    "U32_MAX",
    "link_matches",
    "parse_decimal_int",
    "parse_iso_date",
    "text_cast_failed",
]
