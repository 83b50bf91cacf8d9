"""Window operators on small hand-made series, including gaps and ties."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from epispark.operators import timeseries as ts
from epispark.operators.timeseries import series_window


def D(day):
    return dt.date(2026, 5, day)


def test_forward_fill_and_leading(spark):
    df = spark.createDataFrame([("A", D(1), None), ("A", D(2), 2.0), ("A", D(3), None), ("A", D(4), 5.0)],
                               "zone string, date date, v double")
    got = [r.v for r in ts.forward_fill(df, ["v"]).orderBy("date").collect()]
    assert got == [None, 2.0, 2.0, 5.0]
    got0 = [r.v for r in ts.forward_fill(df, ["v"], leading=0.0).orderBy("date").collect()]
    assert got0 == [0.0, 2.0, 2.0, 5.0]


def test_fill_static_stays_within_zone(spark):
    df = spark.createDataFrame([("A", D(1), None), ("A", D(2), None), ("B", D(1), None), ("B", D(2), 7.0)],
                               "zone string, date date, v double")
    got = {(r.zone, r.date.day): r.v for r in ts.fill_static(df, ["v"]).collect()}
    assert got == {("A", 1): None, ("A", 2): None, ("B", 1): 7.0, ("B", 2): 7.0}


def test_increments_clipped_and_not(spark):
    df = spark.createDataFrame([("A", D(i + 1), v) for i, v in enumerate([5.0, 8.0, 6.0, 9.0])],
                               "zone string, date date, v double")
    w = series_window(["zone"])
    rows = df.select("date", ts.increments("v", w).alias("c"), ts.increments("v", w, clip=False).alias("u")) \
        .orderBy("date").collect()
    assert [r.c for r in rows] == [0.0, 3.0, 0.0, 3.0]
    assert [r.u for r in rows] == [0.0, 3.0, -2.0, 3.0]


def test_days_since_first_case(spark):
    df = spark.createDataFrame([("A", D(1), 0.0), ("A", D(3), 2.0), ("A", D(7), 0.0), ("B", D(1), None)],
                               "zone string, date date, value double")
    got = {(r.zone, r.date.day): r.days_since_first_case for r in ts.days_since_first(df, "value").collect()}
    assert got == {("A", 1): 0, ("A", 3): 0, ("A", 7): 4, ("B", 1): 0}


def test_rt_proxy_cumulative_worked_example(spark):
    # one zone in May: a gap, a flat day and a downward revision
    cum = {15: 8, 18: 61, 19: 90, 20: 125, 21: 166, 22: 227, 23: 249, 24: 249, 25: 270, 26: 279, 27: 249,
           28: 268, 29: 268}
    df = spark.createDataFrame([("Z", D(d), float(v)) for d, v in cum.items()],
                               "zone string, date date, cumulative_suspected_cases double")
    out = {r.date.day: r.rt_proxy for r in ts.rt_proxy_cumulative(df, "cumulative_suspected_cases", 4).collect()}
    expected = {22: 3.1321, 23: 1.9390, 24: 1.0598, 25: 0.6582, 26: 0.3133, 27: 0.1887, 28: 0.3952, 29: 0.2692}
    for day in range(15, 22):
        assert out[day] is None
    for day, v in expected.items():
        assert out[day] == pytest.approx(v, abs=1e-4)


def test_rt_proxy_incidence_full_windows(spark):
    rows = [("A", dt.date(2026, 3, 1) + dt.timedelta(days=i), 1.0 if i < 7 else 2.0) for i in range(14)]
    df = spark.createDataFrame(rows, "zone string, date date, new_cases double")
    out = ts.rt_proxy_incidence(df, "new_cases", 7).orderBy("date").collect()
    assert all(r.rt_proxy == 1.0 and r.rt_imputed for r in out[:13])
    assert out[13].rt_proxy == 2.0 and not out[13].rt_imputed


def test_label_next_days_and_censoring(spark):
    rows = [("A", dt.date(2026, 3, 1) + dt.timedelta(days=i), 1.0 if i == 8 else 0.0) for i in range(10)]
    df = spark.createDataFrame(rows, "zone string, date date, new_cases double")
    out = ts.label_next_days(df, "new_cases", 7).orderBy("date").collect()
    assert [r.label for r in out] == [0, 1, 1, 1, 1, 1, 1, 1, 0, 0]
    assert [r.censored for r in out] == [False] * 3 + [True] * 7


def test_label_next_rows(spark):
    vals = [0, 0, 1, 1, 1, 1, 1, 1, 1, 1]
    df = spark.createDataFrame([("A", D(i + 1), float(v)) for i, v in enumerate(vals)],
                               "zone string, date date, value double")
    out = ts.label_next_rows(df, "value", 7).orderBy("date").collect()
    assert len(out) == 9
    assert [r.target for r in out] == [1, 1, 0, 0, 0, 0, 0, 0, 0]


def test_revisions_flag_and_repair(spark):
    df = spark.createDataFrame([("A", "m", D(i + 1), v) for i, v in enumerate([10.0, 8.0, 8.0, 12.0])] +
                               [("A", "m", D(9), None)],
                               "zone string, metric string, date date, value double")
    flagged = ts.flag_revisions(df).orderBy("date").collect()
    assert [r.revised for r in flagged] == [False, True, False, False, False]
    assert flagged[1].drop == 2.0
    repaired = ts.repair_revisions(df).orderBy("date").collect()
    assert [r.repaired for r in repaired] == [10.0, 10.0, 10.0, 12.0, 12.0]
    again = ts.repair_revisions(ts.repair_revisions(df).select("zone", "metric", "date", F.col("repaired").alias("value")))
    assert [r.repaired for r in again.orderBy("date").collect()] == [10.0, 10.0, 10.0, 12.0, 12.0]


def test_resample_daily_keeps_leading_gap(spark):
    df = spark.createDataFrame([("a", D(1), 1.0), ("a", D(3), None), ("b", D(2), 5.0), ("b", D(4), 6.0)],
                               "metric string, date date, value double")
    out = {(r.metric, r.date.day): (r.value, r.observed) for r in ts.resample_daily(df).collect()}
    assert out[("b", 1)] == (None, False)
    assert out[("a", 3)] == (1.0, True)
    assert out[("a", 4)] == (1.0, False)
    assert len(out) == 8


def test_missing_dates(spark):
    df = spark.createDataFrame([(D(1),), (D(2),), (D(5),)], "date date")
    assert sorted(r.date.day for r in ts.missing_dates(df).collect()) == [3, 4]


def test_persistence_forecast(spark):
    df = spark.createDataFrame([("A", D(1), 4.0, None), ("A", D(2), 2.0, 4.0), ("B", D(2), None, None)],
                               "zone string, date date, a double, b double")
    out = ts.persistence_forecast(df, ["a", "b"], 7).collect()
    assert {r.zone for r in out} == {"A"}
    assert len(out) == 7 and all(r.predicted_cases == 3.0 for r in out)
    assert sorted(r.date.day for r in out) == list(range(3, 10))
