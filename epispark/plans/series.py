"""Time-series jobs: spine, growth ratios, labels, incidence, revisions,
national series and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epispark.operators import cleaning, panel, timeseries as ts
from epispark.operators.timeseries import series_window
from epispark.plans import inputs, sqlparts
from epispark.session import job_dir
from epispark.sources.sinks import write_table

CUMULATIVE_METRICS = [
    "cumulative_suspected_cases", "cumulative_confirmed_cases",
    "cumulative_suspected_deaths", "cumulative_confirmed_deaths",
]


def spine(spark: SparkSession, data_dir: str) -> tuple[DataFrame, object]:
    """Dense spine with cum_confirmed (filled, leading 0) and new_cases (0 for
    gaps); returns it with the global last date."""
    p = inputs.zone_panel(spark, data_dir).select("zone", "date", "cumulative_confirmed_cases", "new_confirmed_cases")
    lo, hi = panel.date_bounds(p)
    dense = panel.dense_spine(p)
    dense = ts.forward_fill(dense, ["cumulative_confirmed_cases"], leading=0.0)
    dense = dense.select(
        "zone", "date",
        F.col("cumulative_confirmed_cases").alias("cum_confirmed"),
        F.coalesce("new_confirmed_cases", F.lit(0.0)).alias("new_cases"),
    )
    return dense, hi


def dense_spine_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored spine as a plan, not yet written."""
    dense, hi = spine(spark, data_dir)
    out = ts.rt_proxy_incidence(dense, "new_cases", 7)
    out = ts.label_next_days(out, "new_cases", 7, last_date=hi)
    return out.select("zone", "date", "cum_confirmed", "new_cases", "rt_proxy", "rt_imputed", "label", "censored")


def build_dense_spine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every panel zone x day with filled counts, the 7-over-7 growth ratio
    and the censored seven-day onset label. Writes the spine, and beside it
    the censored and usable row counts by label."""
    out = out_dir or job_dir(spark, "build_dense_spine", data_dir)
    stored = write_table(dense_spine_plan(spark, data_dir), f"{out}/spine")
    write_table(balance(stored), f"{out}/label_counts")
    return stored


def balance(s: DataFrame) -> DataFrame:
    """Rows per (censored, label) and each usable group's share of the
    usable rows."""
    counts = s.groupBy("censored", "label").agg(F.count(F.lit(1)).alias("n_rows"))
    # at most four (censored, label) groups, so one window over them is tiny
    usable = F.sum(F.when(~F.col("censored"), F.col("n_rows"))).over(Window.partitionBy())
    return counts.select(
        "censored", "label", "n_rows",
        F.when(~F.col("censored"), F.try_divide(F.col("n_rows").cast("double"), usable)).alias("share"),
    )


def rt_proxy_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day over previous seven-day growth of new confirmed cases."""
    dense, _ = spine(spark, data_dir)
    return ts.rt_proxy_incidence(dense, "new_cases", 7).select("zone", "date", "rt_proxy", "rt_imputed")


def label_next_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Onset label over the next seven days of the spine, with censoring."""
    dense, hi = spine(spark, data_dir)
    return ts.label_next_days(dense, "new_cases", 7, last_date=hi).select("zone", "date", "label", "censored")


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Censored and usable row counts of the spine, and class shares."""
    return balance(dense_spine_plan(spark, data_dir))


def rt_proxy_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-day growth ratio of suspected cases on each zone's own range."""
    return ts.rt_proxy_cumulative(inputs.zone_panel(spark, data_dir), "cumulative_suspected_cases", tau=4)


def daily_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily new confirmed cases from cumulative series: zones clipped at 0,
    the national series unclipped."""
    w = series_window(["zone"])
    zone_rows = inputs.zone_panel(spark, data_dir).where(F.col("cumulative_confirmed_cases").isNotNull()).select(
        "zone", "date", F.col("cumulative_confirmed_cases").alias("value")
    )
    zone_rows = zone_rows.withColumn("incidence", ts.increments("value", w, clip=True)).withColumn("level", F.lit("zone"))
    nat = national_series(spark, data_dir).where(
        (F.col("metric") == "cumulative_confirmed_cases") & F.col("value").isNotNull()
    ).select("zone", "date", "value")
    nat = nat.withColumn("incidence", ts.increments("value", w, clip=False)).withColumn("level", F.lit("national"))
    cols = ["level", "zone", "date", "value", "incidence"]
    return zone_rows.select(*cols).unionByName(nat.select(*cols))


def days_since_first_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since each zone's first positive cumulative confirmed count."""
    p = inputs.zone_panel(spark, data_dir).select("zone", "date", F.col("cumulative_confirmed_cases").alias("value"))
    return ts.days_since_first(p, "value").select("zone", "date", "value", "first_case_date", "days_since_first_case")


def label_next_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Onset label over the next seven reports of each zone's series."""
    p = inputs.zone_panel(spark, data_dir).where(F.col("cumulative_confirmed_cases").isNotNull()).select(
        "zone", "date", F.col("cumulative_confirmed_cases").alias("value")
    )
    return ts.label_next_rows(p, "value", 7).select("zone", "date", "value", "target")


def national_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean national rows: one value per (metric, date), zone ``NATIONAL``."""
    clean = inputs.clean_reports(spark, data_dir)
    nat = clean.where((F.col("route") == cleaning.ROUTE_NATIONAL) & F.col("date").isNotNull())
    return cleaning.latest_per_key(nat)


def cumulative_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone and national series of the four cumulative metrics, nulls kept."""
    clean = inputs.clean_reports(spark, data_dir)
    keep = clean.where(
        F.col("metric").isin(CUMULATIVE_METRICS)
        & ((F.col("route") == cleaning.ROUTE_VALID) | ((F.col("route") == cleaning.ROUTE_NATIONAL) & F.col("date").isNotNull()))
    )
    return cleaning.latest_per_key(keep).select("zone", "metric", "date", "value")


def flag_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downward revisions of cumulative series and their size."""
    return ts.flag_revisions(cumulative_series(spark, data_dir)).select("zone", "metric", "date", "value", "revised", "drop")


def repair_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative series made non-decreasing by their running maximum."""
    return ts.repair_revisions(cumulative_series(spark, data_dir)).select("zone", "metric", "date", "value", "repaired")


def stack_national_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """All national series in one long table."""
    return national_series(spark, data_dir).select(
        F.lit(cleaning.NATIONAL_ZONE).alias("country"), "metric", "date", "value"
    )


def resample_national_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """National series on the global daily calendar, carried forward."""
    s = stack_national_metrics(spark, data_dir).select("metric", "date", "value")
    return ts.resample_daily(s, "metric").select("metric", "date", "value", "observed")


def missing_report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days in the reporting range without any valid zone report."""
    clean = inputs.clean_reports(spark, data_dir).where(F.col("route") == cleaning.ROUTE_VALID)
    return ts.missing_dates(clean.select("date"))


FORECAST_INPUTS = ["cumulative_suspected_cases", "cumulative_confirmed_cases", "new_suspected_cases", "new_confirmed_cases"]


def forecast_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The persistence forecast as a plan, not yet written."""
    return ts.persistence_forecast(inputs.zone_panel(spark, data_dir), FORECAST_INPUTS, 7)


def fallback_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Persistence forecast of each zone's last case level for seven days,
    written to the predictions table by full refresh."""
    out = out_dir or job_dir(spark, "fallback_forecast", data_dir)
    return write_table(forecast_plan(spark, data_dir), f"{out}/predictions")


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the persistence forecast against later reports, by horizon."""
    return ts.forecast_errors(inputs.zone_panel(spark, data_dir), FORECAST_INPUTS)


# Reference SQL (DuckDB, over the tables as views of the same names).

BUILD_DENSE_SPINE_SQL = f"""{sqlparts.with_ctes("spine_scored")}
SELECT * FROM spine_scored"""

RT_PROXY_INCIDENCE_SQL = f"""{sqlparts.with_ctes("spine_scored")}
SELECT zone, date, rt_proxy, rt_imputed FROM spine_scored"""

LABEL_NEXT_DAYS_SQL = f"""{sqlparts.with_ctes("spine_scored")}
SELECT zone, date, label, censored FROM spine_scored"""

LABEL_BALANCE_SQL = f"""{sqlparts.with_ctes("spine_scored")},
g AS (SELECT censored, label, count(*) AS n_rows FROM spine_scored GROUP BY censored, label)
SELECT censored, label, n_rows,
       CASE WHEN NOT censored THEN n_rows / (SELECT sum(n_rows) FROM g WHERE NOT censored) END AS share
FROM g"""

RT_PROXY_CUMULATIVE_SQL = f"""{sqlparts.with_ctes("zone_panel")},
obs AS (SELECT zone, date, cumulative_suspected_cases AS v FROM zone_panel WHERE cumulative_suspected_cases IS NOT NULL),
rng AS (SELECT zone, min(date) AS lo, max(date) AS hi FROM obs GROUP BY zone HAVING count(*) >= 8),
days AS (SELECT zone, lo, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date
         FROM rng),
filled AS (SELECT d.zone, d.date, d.lo, last_value(o.v IGNORE NULLS) OVER (
             PARTITION BY d.zone ORDER BY d.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative
           FROM days d LEFT JOIN obs o USING (zone, date)),
daily AS (SELECT *, coalesce(greatest(cumulative - lag(cumulative) OVER (PARTITION BY zone ORDER BY date), 0), 0) AS inc
          FROM filled),
sums AS (SELECT *, sum(inc) OVER (PARTITION BY zone ORDER BY date ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS s
         FROM daily),
lagged AS (SELECT *, lag(s, 4) OVER (PARTITION BY zone ORDER BY date) AS s4 FROM sums)
SELECT zone, date, cumulative, CASE WHEN date - lo >= 4 AND s4 > 0 THEN s / s4 END AS rt_proxy FROM lagged"""

DAILY_INCIDENCE_SQL = f"""{sqlparts.with_ctes("zone_panel", "national_long")},
z AS (SELECT 'zone' AS level, zone, date, cumulative_confirmed_cases AS value,
             coalesce(greatest(cumulative_confirmed_cases - lag(cumulative_confirmed_cases) OVER (
               PARTITION BY zone ORDER BY date), 0), 0) AS incidence
      FROM zone_panel WHERE cumulative_confirmed_cases IS NOT NULL),
n AS (SELECT 'national' AS level, zone, date, value,
             coalesce(value - lag(value) OVER (ORDER BY date), 0) AS incidence
      FROM national_long WHERE metric = 'cumulative_confirmed_cases' AND value IS NOT NULL)
SELECT * FROM z UNION ALL SELECT * FROM n"""

DAYS_SINCE_FIRST_CASE_SQL = f"""{sqlparts.with_ctes("zone_panel")},
t AS (SELECT zone, date, cumulative_confirmed_cases AS value,
             min(date) FILTER (WHERE trunc(coalesce(cumulative_confirmed_cases, 0)) > 0) OVER (PARTITION BY zone) AS first_case_date
      FROM zone_panel)
SELECT zone, date, value, first_case_date,
       CAST(CASE WHEN first_case_date IS NULL THEN 0 ELSE greatest(date - first_case_date, 0) END AS INTEGER)
         AS days_since_first_case
FROM t"""

LABEL_NEXT_REPORTS_SQL = f"""{sqlparts.with_ctes("zone_panel")},
r AS (SELECT zone, date, cumulative_confirmed_cases AS value,
             coalesce(greatest(cumulative_confirmed_cases - lag(cumulative_confirmed_cases) OVER w, 0), 0) AS inc,
             lead(date) OVER w AS next_date
      FROM zone_panel WHERE cumulative_confirmed_cases IS NOT NULL
      WINDOW w AS (PARTITION BY zone ORDER BY date)),
s AS (SELECT *, sum(inc) OVER (PARTITION BY zone ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING) AS ahead FROM r)
SELECT zone, date, value, CASE WHEN coalesce(ahead, 0) > 0 THEN 1 ELSE 0 END AS target
FROM s WHERE next_date IS NOT NULL"""

CUMULATIVE_SERIES = f"""cum_series AS (
  SELECT zone, metric, date, value FROM clean_long WHERE metric IN ({", ".join(f"'{m}'" for m in CUMULATIVE_METRICS)})
  UNION ALL
  SELECT zone, metric, date, value FROM national_long WHERE metric IN ({", ".join(f"'{m}'" for m in CUMULATIVE_METRICS)}))"""

FLAG_REVISIONS_SQL = f"""{sqlparts.with_ctes("clean_long", "national_long")}, {CUMULATIVE_SERIES},
p AS (SELECT *, lag(value) OVER (PARTITION BY zone, metric ORDER BY date) AS prev FROM cum_series)
SELECT zone, metric, date, value, coalesce(value < prev, false) AS revised,
       CASE WHEN value < prev THEN prev - value END AS "drop"
FROM p"""

REPAIR_REVISIONS_SQL = f"""{sqlparts.with_ctes("clean_long", "national_long")}, {CUMULATIVE_SERIES}
SELECT zone, metric, date, value,
       max(value) OVER (PARTITION BY zone, metric ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS repaired
FROM cum_series"""

STACK_NATIONAL_METRICS_SQL = f"""{sqlparts.with_ctes("national_long")}
SELECT zone AS country, metric, date, value FROM national_long"""

RESAMPLE_NATIONAL_SERIES_SQL = f"""{sqlparts.with_ctes("national_long")},
cal AS (SELECT CAST(unnest(generate_series(CAST(min(date) AS TIMESTAMP), CAST(max(date) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date
        FROM national_long),
grid AS (SELECT m.metric, c.date FROM (SELECT DISTINCT metric FROM national_long) m, cal c)
SELECT g.metric, g.date,
       last_value(n.value IGNORE NULLS) OVER (PARTITION BY g.metric ORDER BY g.date
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value,
       n.date IS NOT NULL AS observed
FROM grid g LEFT JOIN national_long n ON n.metric = g.metric AND n.date = g.date"""

MISSING_REPORT_DATES_SQL = f"""{sqlparts.with_ctes("clean_long")},
cal AS (SELECT CAST(unnest(generate_series(CAST(min(date) AS TIMESTAMP), CAST(max(date) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date
        FROM clean_long)
SELECT date FROM cal WHERE date NOT IN (SELECT date FROM clean_long)"""

FALLBACK_FORECAST_SQL = f"""{sqlparts.with_ctes("zone_panel")},
last_rows AS (SELECT * FROM zone_panel QUALIFY row_number() OVER (PARTITION BY zone ORDER BY date DESC) = 1),
lv AS (SELECT zone, date,
              (coalesce(cumulative_suspected_cases, 0) + coalesce(cumulative_confirmed_cases, 0)
               + coalesce(new_suspected_cases, 0) + coalesce(new_confirmed_cases, 0))
              / nullif((cumulative_suspected_cases IS NOT NULL)::INT + (cumulative_confirmed_cases IS NOT NULL)::INT
                       + (new_suspected_cases IS NOT NULL)::INT + (new_confirmed_cases IS NOT NULL)::INT, 0) AS level
       FROM last_rows)
SELECT zone, CAST(date + CAST(h AS INTEGER) AS DATE) AS date, CAST(h AS INTEGER) AS horizon, greatest(level, 0.0) AS predicted_cases
FROM lv, range(1, 8) t(h) WHERE level IS NOT NULL"""

FORECAST_BACKTEST_SQL = f"""{sqlparts.with_ctes("zone_panel")},
levels AS (SELECT zone, date, greatest(list_avg(list_filter([cumulative_suspected_cases, cumulative_confirmed_cases,
                  new_suspected_cases, new_confirmed_cases], lambda x: x IS NOT NULL)), 0.0) AS level
           FROM zone_panel
           WHERE coalesce(cumulative_suspected_cases, cumulative_confirmed_cases, new_suspected_cases, new_confirmed_cases) IS NOT NULL),
scored AS (SELECT date_diff('day', f.date, a.date) AS horizon, f.level - a.level AS error
           FROM levels f JOIN levels a ON a.zone = f.zone AND a.date > f.date AND a.date <= f.date + 7)
SELECT CAST(h AS INTEGER) AS horizon, count(error) AS n_scored, avg(abs(error)) AS mean_abs_error, avg(error) AS mean_error
FROM range(1, 8) t(h) LEFT JOIN scored ON horizon = h GROUP BY h"""
