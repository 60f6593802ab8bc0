"""The API link format that curated link columns must follow."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# API link format: '/api/v', one digit, optionally '.' and one digit, then '/'
# and an ASCII letter or digit.  Case-sensitive and unanchored, so the link may
# carry text before and after.  Stating only the first path character (rather
# than a repeated segment group) accepts the same strings and keeps the regex
# engine linear on very long links.
LINK_PATTERN = r"/api/v[0-9](\.[0-9])?/[A-Za-z0-9]"


def link_matches(col: Column | str) -> Column:
    """True where the link holds the API link format; null for a null link."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(LINK_PATTERN)
