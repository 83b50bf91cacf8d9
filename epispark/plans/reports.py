"""Jobs over the situation reports: cleaning, routing, the clean long table
and the zone panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epispark.functions import parse_date_with_format, split_numeric
from epispark.operators import cleaning
from epispark.operators.cleaning import ZONE_METRICS
from epispark.plans import inputs, sqlparts
from epispark.session import job_dir
from epispark.sources import read_table
from epispark.sources.sinks import write_table


def clean_zone_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw zone spelling of reports and notes with its cleaned
    and canonical name and whether an alias applied."""
    reports = read_table(spark, data_dir, "case_reports", ["zone_raw"])
    notes = read_table(spark, data_dir, "narratives", ["zone_raw"])
    names = reports.union(notes)
    return cleaning.zone_name_map(names, inputs.aliases(spark, data_dir))


def parse_report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw report date, its parsed date, the winning format and
    how many report lines carry it."""
    raw = read_table(spark, data_dir, "case_reports", ["report_date_raw"])
    counted = raw.groupBy("report_date_raw").agg(F.count(F.lit(1)).alias("n_rows"))
    date, fmt = parse_date_with_format("report_date_raw")
    return counted.select("report_date_raw", date.alias("date"), fmt.alias("format"), "n_rows")


def split_numeric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct non-null raw value split into a number or a text token."""
    raw = read_table(spark, data_dir, "case_reports", ["value_raw"]).where(F.col("value_raw").isNotNull())
    counted = raw.groupBy("value_raw").agg(F.count(F.lit(1)).alias("n_rows"))
    num, text = split_numeric("value_raw")
    return counted.select("value_raw", num.alias("value_numeric"), text.alias("value_text"), "n_rows")


ROUTED_COLUMNS = inputs.REPORT_COLUMNS + ["zone", "date", "metric", "value", "route"]


def land_routed_lines(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Clean and route every report line once and write them partitioned by
    route: ``route=valid``, the quarantined ``route=no_zone`` and
    ``route=no_date`` lines with their raw columns, and ``route=national``
    apart. Returns the stored lines.

    A task keeps a file open for each of the four routes. Otherwise Spark
    would sort all lines of a task by route, and hold them in memory for it.
    """
    clean = inputs.clean_reports(spark, data_dir).select(*ROUTED_COLUMNS)
    writers = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(writers)
    spark.conf.set(writers, 4)
    try:
        return write_table(clean, f"{out}/report_lines", ["route"])
    finally:
        spark.conf.set(writers, before)


def land_reports(spark: SparkSession, data_dir: str, out: str) -> dict[str, DataFrame]:
    """Write the routed lines, then from the stored lines the clean long
    table, the national series and the row counts per route."""
    lines = land_routed_lines(spark, data_dir, out)
    valid = lines.where(F.col("route") == cleaning.ROUTE_VALID)
    national = lines.where((F.col("route") == cleaning.ROUTE_NATIONAL) & F.col("date").isNotNull())
    return {
        "report_lines": lines,
        "clean_reports": write_table(cleaning.latest_per_key(valid), f"{out}/clean_reports"),
        "national_reports": write_table(cleaning.latest_per_key(national), f"{out}/national_reports"),
        "route_counts": write_table(cleaning.route_counts(lines), f"{out}/route_counts"),
    }


def route_report_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Report lines and distinct ids per source file and route; each route's
    lines are written to their own folder of the routed table."""
    out = out_dir or job_dir(spark, "route_report_rows", data_dir)
    lines = land_routed_lines(spark, data_dir, out)
    return write_table(cleaning.route_counts(lines), f"{out}/route_counts")


def ingest_case_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The clean long table: one value per (zone, date, metric) of valid
    lines, written with the quarantined, national and per-route tables."""
    out = out_dir or job_dir(spark, "ingest_case_reports", data_dir)
    return land_reports(spark, data_dir, out)["clean_reports"]


def route_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines without a zone or a date, with their raw columns; copies count once."""
    routed = inputs.clean_reports(spark, data_dir).where(F.col("route").isin(cleaning.ROUTE_NO_ZONE, cleaning.ROUTE_NO_DATE))
    return routed.select("report_id", "route", "source_file", "zone_raw", "province_raw", "report_date_raw", "value_raw",
                         "ingested_at").dropDuplicates(["report_id"])


def build_zone_panel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sparse zone x day panel with a nullable column per report metric,
    written partitioned by date."""
    out = out_dir or job_dir(spark, "build_zone_panel", data_dir)
    return write_table(by_date(inputs.zone_panel(spark, data_dir)), f"{out}/zone_panel", ["date"])


def by_date(panel: DataFrame) -> DataFrame:
    """The panel hash-partitioned by date, so a write partitioned by date
    makes one file per day instead of one per task and day. A day holds at
    most one row per zone, so no task gets an outsized share."""
    return panel.repartition("date")


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null share of each panel metric and whether it survives the 70% rule."""
    return cleaning.null_shares(inputs.zone_panel(spark, data_dir), ZONE_METRICS, 0.70)


def static_zone_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Static per-zone files merged into one row per zone."""
    return inputs.static_panel(spark, data_dir)


def impute_density_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone population densities with gaps and negatives filled by the median."""
    from epispark.operators.panel import static_lines

    static = read_table(spark, data_dir, "static_metrics", ["source_file", "zone_label", "value_raw"])
    lines = static_lines(static.where(F.col("source_file") == "population__pop_density.csv"), inputs.aliases(spark, data_dir))
    per_zone = lines.where(F.col("zone").isNotNull()).groupBy("zone").agg(F.max("value").alias("density"))
    return cleaning.median_impute(per_zone, "density", "imputed").select("zone", "density", "imputed")


def per_capita_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case and death counts per 100,000 inhabitants for each zone-day."""
    cols = ["cumulative_confirmed_cases", "cumulative_suspected_cases", "cumulative_confirmed_deaths", "new_confirmed_cases"]
    pop = inputs.static_panel(spark, data_dir).select("zone", "pop_count")
    joined = inputs.zone_panel(spark, data_dir).select("zone", "date", *cols).join(pop, "zone", "inner")
    rated = cleaning.per_capita(joined, cols, "pop_count")
    return rated.select("zone", "date", "pop_count", *[f"{c}_rate" for c in cols])


def translate_status_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report text columns with French status words translated to English.

    Every text column of the raw reports is profiled; a column that holds a
    status word anywhere is folded, translated and title-cased as a whole.
    """
    return cleaning.translate_status_columns(inputs.raw_reports(spark, data_dir))[0]


# Reference SQL (DuckDB, over the tables as views of the same names): an
# independent statement of what each job above returns.

CLEAN_ZONE_NAMES_SQL = f"""{sqlparts.with_ctes("alias_lookup")},
names AS (SELECT DISTINCT zone_raw FROM (SELECT zone_raw FROM case_reports UNION ALL SELECT zone_raw FROM narratives)
          WHERE zone_raw IS NOT NULL),
cleaned AS (SELECT zone_raw, {sqlparts.clean_zone('zone_raw')} AS cleaned FROM names)
SELECT c.zone_raw, c.cleaned, coalesce(a.alias_canonical, c.cleaned) AS canonical,
       a.alias_canonical IS NOT NULL AS via_alias
FROM cleaned c LEFT JOIN alias_lookup a ON a.alias_key = c.cleaned"""

PARSE_REPORT_DATES_SQL = f"""SELECT report_date_raw, {sqlparts.parse_date('report_date_raw')} AS date,
       {sqlparts.date_format('report_date_raw')} AS format, count(*) AS n_rows
FROM case_reports GROUP BY report_date_raw"""

SPLIT_NUMERIC_VALUES_SQL = f"""SELECT value_raw, value_numeric,
       CASE WHEN value_numeric IS NULL AND trimmed <> '' THEN trimmed END AS value_text, n_rows
FROM (SELECT value_raw, {sqlparts.trim_ws('value_raw')} AS trimmed,
             {sqlparts.plain_number(f"replace({sqlparts.trim_ws('value_raw')}, ',', '')")} AS value_numeric,
             count(*) AS n_rows
      FROM case_reports WHERE value_raw IS NOT NULL GROUP BY value_raw)"""

ROUTE_REPORT_ROWS_SQL = f"""{sqlparts.with_ctes("clean_reports")}
SELECT source_file, route, count(*) AS n_rows, count(DISTINCT report_id) AS n_distinct_ids
FROM clean_reports GROUP BY source_file, route"""

INGEST_CASE_REPORTS_SQL = f"""{sqlparts.with_ctes("clean_long")}
SELECT zone, date, metric, value, report_id, ingested_at, n_reports FROM clean_long"""

ROUTE_QUARANTINE_SQL = f"""{sqlparts.with_ctes("clean_reports")}
SELECT DISTINCT r.report_id, c.route, r.source_file, r.zone_raw, r.province_raw, r.report_date_raw, r.value_raw, r.ingested_at
FROM case_reports r JOIN (SELECT DISTINCT report_id, route FROM clean_reports) c USING (report_id)
WHERE c.route IN ('no_zone', 'no_date')"""

BUILD_ZONE_PANEL_SQL = f"""{sqlparts.with_ctes("zone_panel")}
SELECT * FROM zone_panel"""

DROP_SPARSE_COLUMNS_SQL = f"""{sqlparts.with_ctes("zone_panel")},
shares AS (UNPIVOT (SELECT {", ".join(f"avg(CASE WHEN {m} IS NULL THEN 1.0 ELSE 0.0 END) AS {m}" for m in ZONE_METRICS)}
                    FROM zone_panel) ON {", ".join(ZONE_METRICS)} INTO NAME "column" VALUE null_share)
SELECT "column", null_share, null_share <= 0.70 AS kept FROM shares"""

STATIC_ZONE_PANEL_SQL = f"""{sqlparts.with_ctes("static_panel")}
SELECT * FROM static_panel"""

IMPUTE_DENSITY_MEDIAN_SQL = f"""{sqlparts.with_ctes("static_lines")},
dens AS (SELECT zone, CASE WHEN max(value) >= 0 THEN max(value) END AS density
         FROM static_lines WHERE source_file = 'population__pop_density.csv' AND zone IS NOT NULL GROUP BY zone),
med AS (SELECT median(density) AS m FROM dens)
SELECT zone, coalesce(density, m, 0.0) AS density, density IS NULL AS imputed FROM dens, med"""

PER_CAPITA_RATES_SQL = f"""{sqlparts.with_ctes("zone_panel", "static_panel")}
SELECT p.zone, p.date, s.pop_count,
       {", ".join(f"p.{c} / nullif(s.pop_count, 0) * 100000 AS {c}_rate" for c in
                  ["cumulative_confirmed_cases", "cumulative_suspected_cases", "cumulative_confirmed_deaths", "new_confirmed_cases"])}
FROM zone_panel p JOIN static_panel s ON s.zone = p.zone"""
