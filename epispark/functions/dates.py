"""Report-date parsing with one ordered list of formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted report-date layouts, tried in this order; the first that reads the
# whole text as a real calendar date wins. Each has a shape guard so that the
# year is always four digits.
DATE_FORMATS: list[tuple[str, str]] = [
    ("yyyy-M-d", r"^\d{4}-\d{1,2}-\d{1,2}$"),
    ("yyyy/M/d", r"^\d{4}/\d{1,2}/\d{1,2}$"),
    ("d/M/yyyy", r"^\d{1,2}/\d{1,2}/\d{4}$"),
    ("M/d/yyyy", r"^\d{1,2}/\d{1,2}/\d{4}$"),
    ("d-M-yyyy", r"^\d{1,2}-\d{1,2}-\d{4}$"),
    ("yyyy.M.d", r"^\d{4}\.\d{1,2}\.\d{1,2}$"),
    ("yyyyMMdd", r"^\d{8}$"),
]


def _strip_date_text(col: Column) -> Column:
    """Drop brackets, quotes and all white space."""
    return F.regexp_replace(col, r"""[\[\]{}()"'`\s]""", "")


def _attempts(col: Column, formats):
    s = _strip_date_text(col)
    return [(fmt, F.when(s.rlike(guard), F.try_to_date(s, fmt))) for fmt, guard in formats]


def parse_date(col: Column | str, formats=None) -> Column:
    """Parse a raw date by the first matching format; null when none matches."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(*[d for _, d in _attempts(c, formats or DATE_FORMATS)])


def parse_date_with_format(col: Column | str, formats=None) -> tuple[Column, Column]:
    """Return ``(date, winning_format)`` columns for a raw date."""
    c = F.col(col) if isinstance(col, str) else col
    tries = _attempts(c, formats or DATE_FORMATS)
    date = F.coalesce(*[d for _, d in tries])
    fmt = F.lit(None).cast("string")
    for name, d in reversed(tries):
        fmt = F.when(d.isNotNull(), F.lit(name)).otherwise(fmt)
    return date, fmt
