"""Column expressions shared by the jobs: text folding, name cleaning, date and
number parsing. Everything here stays on the JVM (no Python UDFs)."""

from epispark.functions.text import (
    strip_accents,
    title_case,
    clean_zone,
    collapse_ws,
    strip_ws,
)
from epispark.functions.dates import parse_date, parse_date_with_format, DATE_FORMATS
from epispark.functions.numbers import plain_number, split_numeric, PLAIN_NUMBER

__all__ = [
    "strip_accents", "title_case", "clean_zone", "collapse_ws", "strip_ws",
    "parse_date", "parse_date_with_format", "DATE_FORMATS",
    "plain_number", "split_numeric", "PLAIN_NUMBER",
]
