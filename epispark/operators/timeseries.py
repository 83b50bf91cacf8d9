"""Per-series window operators: fills, differences, growth ratios, labels,
revisions and calendars.

Series are partitioned by their zone (and metric) keys and ordered by date;
a partition holds one series, whose length is bounded by the number of days,
not by the number of reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def series_window(keys, order="date"):
    return Window.partitionBy(*keys).orderBy(order)


def forward_fill(df: DataFrame, cols: list[str], keys=("zone",), order="date", leading=None) -> DataFrame:
    """Carry the last non-null value forward within each series; ``leading``
    (if given) fills what precedes the first value."""
    w = series_window(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    for c in cols:
        filled = F.last(c, ignorenulls=True).over(w)
        df = df.withColumn(c, filled if leading is None else F.coalesce(filled, F.lit(leading)))
    return df


def fill_static(df: DataFrame, cols: list[str], keys=("zone",), order="date") -> DataFrame:
    """Fill forward, then backward, within each zone only."""
    w = series_window(keys, order)
    fwd = w.rowsBetween(Window.unboundedPreceding, 0)
    bwd = w.rowsBetween(0, Window.unboundedFollowing)
    for c in cols:
        df = df.withColumn(c, F.coalesce(F.last(c, True).over(fwd), F.first(c, True).over(bwd)))
    return df


def increments(value: Column | str, w: Window, clip: bool = True) -> Column:
    """Difference from the previous row; 0 for the first row or beside a null.
    With ``clip`` negative differences become 0."""
    v = F.col(value) if isinstance(value, str) else value
    d = F.coalesce(v - F.lag(v).over(w), F.lit(0.0))
    return F.greatest(d, F.lit(0.0)) if clip else d


def days_since_first(df: DataFrame, value: str, keys=("zone",), order="date") -> DataFrame:
    """Add ``first_case_date`` and ``days_since_first_case``.

    The test value is the value with nulls as 0, truncated toward zero; the
    first case is the earliest date with a test value above 0.
    """
    test = F.coalesce(F.col(value), F.lit(0.0)).cast("long")
    w = Window.partitionBy(*keys)
    first = F.min(F.when(test > 0, F.col(order))).over(w)
    return df.withColumn("first_case_date", first).withColumn(
        "days_since_first_case",
        F.coalesce(F.greatest(F.datediff(F.col(order), F.col("first_case_date")), F.lit(0)), F.lit(0)).cast("int"),
    )


def rt_proxy_cumulative(panel: DataFrame, col: str, tau: int = 4, min_dates: int | None = None) -> DataFrame:
    """Growth ratio from a sparse cumulative series, on each zone's own range.

    Rows with a value are kept; zones need ``2*tau`` dated values. Each zone
    gets every day from its first to last such date with the value carried
    forward, a clipped daily increase, ``S(t)`` = trailing ``tau``-day sum
    (partial at the start) and ``rt = S(t) / S(t - tau)`` when that day is in
    range and its sum is positive.
    """
    min_dates = min_dates if min_dates is not None else 2 * tau
    obs = panel.where(F.col(col).isNotNull()).select("zone", "date", F.col(col).alias("cumulative"))
    per_zone = obs.groupBy("zone").agg(
        F.min("date").alias("lo"), F.max("date").alias("hi"), F.count(F.lit(1)).alias("n")
    ).where(F.col("n") >= min_dates)
    days = per_zone.select("zone", F.explode(F.sequence("lo", "hi")).alias("date"))
    dense = days.join(obs, ["zone", "date"], "left")
    w = series_window(["zone"])
    dense = forward_fill(dense, ["cumulative"])
    dense = dense.withColumn("_daily", increments("cumulative", w))
    dense = dense.withColumn("_s", F.sum("_daily").over(w.rowsBetween(1 - tau, 0)))
    prev = F.lag("_s", tau).over(w)
    return dense.withColumn(
        "rt_proxy", F.when(prev > 0, F.col("_s") / prev)
    ).select("zone", "date", "cumulative", "rt_proxy")


def rt_proxy_incidence(spine: DataFrame, col: str = "new_cases", days: int = 7) -> DataFrame:
    """Last ``days`` days over the ``days`` before, on a dense daily spine.

    Both windows must be complete; a short history or a zero divisor gives
    1.0 with ``rt_imputed``.
    """
    w = series_window(["zone"])
    a = F.sum(col).over(w.rowsBetween(-(days - 1), 0))
    b = F.sum(col).over(w.rowsBetween(-(2 * days - 1), -days))
    n = F.count(F.lit(1)).over(w.rowsBetween(-(2 * days - 1), 0))
    ok = (n == 2 * days) & (b > 0)
    return spine.withColumn("rt_proxy", F.when(ok, a / b).otherwise(F.lit(1.0))).withColumn(
        "rt_imputed", ~F.coalesce(ok, F.lit(False))
    )


def label_next_days(spine: DataFrame, col: str = "new_cases", days: int = 7, last_date=None) -> DataFrame:
    """``label`` = 1 when ``col`` summed over the next ``days`` rows of the
    dense spine is above 0; ``censored`` when t + days is after the last date."""
    w = series_window(["zone"])
    ahead = F.sum(col).over(w.rowsBetween(1, days))
    if last_date is None:
        last_date = spine.agg(F.max("date")).scalar()
    last = last_date if isinstance(last_date, Column) else F.lit(last_date)
    return spine.withColumn("label", F.when(F.coalesce(ahead, F.lit(0.0)) > 0, 1).otherwise(0).cast("int")).withColumn(
        "censored", F.date_add("date", days) > last
    )


def label_next_rows(df: DataFrame, value: str, n: int = 7, keys=("zone",), order="date") -> DataFrame:
    """Label over the next ``n`` rows of a sparse cumulative series: clipped
    increases summed over rows t+1..t+n above 0. Rows with nothing ahead are
    dropped."""
    w = series_window(keys, order)
    inc = increments(value, w)
    df = df.withColumn("_inc", inc)
    ahead = F.sum("_inc").over(w.rowsBetween(1, n))
    has_next = F.lead(F.col(order)).over(w).isNotNull()
    return (
        df.withColumn("target", F.when(F.coalesce(ahead, F.lit(0.0)) > 0, 1).otherwise(0).cast("int"))
        .withColumn("_has_next", has_next)
        .where("_has_next")
        .drop("_inc", "_has_next")
    )


def flag_revisions(series: DataFrame, keys=("zone", "metric"), order="date") -> DataFrame:
    """``revised`` when a value is below the previous row's; ``drop`` is the size."""
    w = series_window(keys, order)
    prev = F.lag("value").over(w)
    revised = F.coalesce(F.col("value") < prev, F.lit(False))
    return series.withColumn("revised", revised).withColumn("drop", F.when(revised, prev - F.col("value")))


def repair_revisions(series: DataFrame, keys=("zone", "metric"), order="date") -> DataFrame:
    """Running maximum of the non-null values (non-decreasing, idempotent)."""
    w = series_window(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    return series.withColumn("repaired", F.max("value").over(w))


def resample_daily(series: DataFrame, key: str = "metric") -> DataFrame:
    """Every series on the global daily calendar, values carried forward;
    leading gaps stay null; ``observed`` marks days with a row."""
    first, last = series.agg(F.min("date")).scalar(), series.agg(F.max("date")).scalar()
    keys = series.select(key).distinct()
    cal = keys.select(key, F.explode(F.sequence(first, last)).alias("date"))
    obs = series.select(key, "date", "value", F.lit(True).alias("observed"))
    out = cal.join(obs, [key, "date"], "left")
    out = forward_fill(out, ["value"], keys=(key,))
    return out.withColumn("observed", F.coalesce("observed", F.lit(False)))


def missing_dates(dates: DataFrame, col: str = "date") -> DataFrame:
    """Calendar days between the first and last date on which nothing exists."""
    first, last = dates.agg(F.min(col)).scalar(), dates.agg(F.max(col)).scalar()
    cal = dates.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("date"))
    present = dates.select(F.col(col).alias("date")).distinct()
    return cal.join(present, "date", "left_anti")


def case_level(values: list[Column]) -> Column:
    """Mean of the non-null ``values``, floored at 0; null without any."""
    n = sum((F.when(v.isNotNull(), 1).otherwise(0) for v in values), F.lit(0))
    total = sum((F.coalesce(v, F.lit(0.0)) for v in values), F.lit(0.0))
    return F.when(n > 0, F.greatest(total / n, F.lit(0.0)))


def forecast_errors(panel: DataFrame, cols: list[str], days: int = 7) -> DataFrame:
    """How far each day's level was from the zone's level 1 to ``days`` days later."""
    levels = panel.select("zone", "date", case_level([F.col(c) for c in cols]).alias("level")).where("level IS NOT NULL")
    issued = levels.select("zone", F.col("level").alias("forecast"), F.explode(F.sequence(F.lit(1), F.lit(days))).alias("horizon"), "date")
    error = F.col("forecast") - F.col("level")
    scored = issued.withColumn("date", F.date_add("date", F.col("horizon"))).join(levels, ["zone", "date"])
    found = scored.groupBy("horizon").agg(F.count("*").alias("n_scored"), F.avg(F.abs(error)).alias("mean_abs_error"), F.avg(error).alias("mean_error"))
    horizons = panel.sparkSession.range(1, days + 1).select(F.col("id").cast("int").alias("horizon"))
    return horizons.join(found, "horizon", "left").select("horizon", F.coalesce("n_scored", F.lit(0)).alias("n_scored"), "mean_abs_error", "mean_error")


def persistence_forecast(panel: DataFrame, cols: list[str], days: int = 7) -> DataFrame:
    """Each zone's last row: mean of its non-null ``cols``, floored at 0,
    repeated for the next ``days`` dates. Zones with no value give no rows."""
    last = panel.groupBy("zone").agg(F.max_by(F.struct(*cols), "date").alias("r"), F.max("date").alias("last_date"))
    level = case_level([F.col(f"r.{c}") for c in cols])
    return (
        last.withColumn("level", level)
        .where(F.col("level").isNotNull())
        .select("zone", "last_date", "level", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("horizon"))
        .select(
            "zone",
            F.date_add("last_date", F.col("horizon")).alias("date"),
            F.col("horizon").cast("int").alias("horizon"),
            F.col("level").alias("predicted_cases"),
        )
    )
