"""Parsing of counts typed as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from epispark.functions.text import strip_ws

# A plain decimal number: optional sign, digits with an optional point, and an
# optional exponent. 'NaN', 'inf', '1,234' and '17-' are not numbers.
PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def plain_number(col: Column | str) -> Column:
    """The trimmed text as a double when it is a plain decimal number, else null."""
    c = F.col(col) if isinstance(col, str) else col
    s = strip_ws(c)
    return F.when(s.rlike(PLAIN_NUMBER), s.try_cast("double"))


def split_numeric(col: Column | str) -> tuple[Column, Column]:
    """Split a raw value into ``(value_numeric, value_text)``.

    Commas are thousands separators. A non-number keeps its trimmed text;
    blank gives two nulls.
    """
    c = F.col(col) if isinstance(col, str) else col
    trimmed = strip_ws(c)
    numeric = plain_number(F.replace(trimmed, F.lit(","), F.lit("")))
    text = F.when(numeric.isNull() & (trimmed != ""), trimmed)
    return numeric, text
