"""Column expressions: name cleaning, dates and numbers."""

import datetime as dt

from pyspark.sql import functions as F

from epispark.functions import clean_zone, parse_date, parse_date_with_format, plain_number, split_numeric, title_case


def _one(spark, values, expr, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_clean_zone_rules(spark):
    raw = ["Zone de santé Vinyalô", "ZONE DE SANTÉ nord-kivu", "  Béni  ", "NA", "", "  ", None, "Nia-Nia",
           "Sapo (Tulasa-Rinya)", "kamïka-nyapo", "na"]
    got = _one(spark, raw, clean_zone)
    assert got == ["Vinyalo", "Nord-Kivu", "Beni", None, None, None, None, "Nia-Nia", "Sapo (Tulasa-Rinya)",
                   "Kamika-Nyapo", None]


def test_clean_zone_is_idempotent(spark):
    raw = ["Zone de santé Vinyalô", "ru-téri", "Labéka tupo (zibubu-lula)", "d'avoine"]
    once = _one(spark, raw, clean_zone)
    twice = _one(spark, once, clean_zone)
    assert once == twice


def test_title_case_matches_python(spark):
    raw = ["nord-kivu", "MASE TUGO", "a1b c'd", "x(y)z"]
    assert _one(spark, raw, title_case) == [s.title() for s in raw]


def test_parse_dates_first_format_wins(spark):
    raw = ["05/06/2026", "05/16/2026", "20261345", "2026-06-25]", "'2026-03-02'", "2026/3/2", "7-3-2026",
           "20260306", "2026.3.9", "semaine 23", "ND", "", "2026-02-30"]
    got = _one(spark, raw, parse_date)
    assert got == [dt.date(2026, 6, 5), dt.date(2026, 5, 16), None, dt.date(2026, 6, 25), dt.date(2026, 3, 2),
                   dt.date(2026, 3, 2), dt.date(2026, 3, 7), dt.date(2026, 3, 6), dt.date(2026, 3, 9), None, None,
                   None, None]


def test_parse_date_reports_format(spark):
    df = spark.createDataFrame([("05/16/2026",), ("bad",)], "s string")
    d, f = parse_date_with_format("s")
    rows = df.select(d, f).collect()
    assert rows[0][1] == "M/d/yyyy" and rows[1][1] is None


def test_plain_number(spark):
    raw = [" 12 ", "12.0", "1,234", "17-", "ND", "NaN", "inf", "9.118e-06", "", None, "-3"]
    assert _one(spark, raw, plain_number) == [12.0, 12.0, None, None, None, None, None, 9.118e-06, None, None, -3.0]


def test_split_numeric(spark):
    df = spark.createDataFrame([("1,200",), ("<15",), ("",), (" ND ",)], "s string")
    num, text = split_numeric("s")
    assert [tuple(r) for r in df.select(num, text).collect()] == [(1200.0, None), (None, "<15"), (None, None), (None, "ND")]
