"""Strict calendar-date parsing with a failure flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(text: Column | str) -> Column:
    """Exactly ``yyyy-MM-dd`` naming a real calendar date, else null.

    A plain cast would accept '2020-1-1' or a time suffix; the shape check and
    the strict formatter reject those, and '2021-02-30' as well.
    """
    t = _col(text)
    return F.when(t.rlike(ISO_DATE_SHAPE), F.try_to_date(t, "yyyy-MM-dd"))


def text_cast_failed(text: Column | str, parsed: Column | str) -> Column:
    """True where non-null text did not parse; false otherwise (never null)."""
    return _col(text).isNotNull() & _col(parsed).isNull()
