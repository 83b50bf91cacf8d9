"""Jobs over outbreak bulletins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epispark.operators import bulletins as bl
from epispark.sources import read_table


def _bulletins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bulletins", ["bulletin_id", "file_name", "body"])


def _zone_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gazetteer: map feature names, one row per mapped zone."""
    return read_table(spark, data_dir, "health_zones", ["zone_name"])


def bulletin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed cases and deaths stated in each bulletin and their ratio."""
    return bl.bulletin_counts(_bulletins(spark, data_dir)).select(
        "bulletin_id", "file_name", "total_cases", "total_deaths", "case_fatality_ratio"
    )


def tag_bulletin_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones, severity terms and border terms mentioned in each bulletin."""
    return bl.tag_terms(_bulletins(spark, data_dir), _zone_names(spark, data_dir)).select(
        "bulletin_id", "zones", "severity", "border"
    )


def latest_bulletin(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bulletin with the greatest file name, with its counts."""
    b = _bulletins(spark, data_dir)
    last = b.agg(F.max_by(F.struct("bulletin_id", "file_name", "body"), "file_name").alias("b")).select("b.*")
    last = last.where(F.col("bulletin_id").isNotNull())
    return bl.bulletin_counts(last).select("bulletin_id", "file_name", "total_cases", "total_deaths", "case_fatality_ratio")


def bulletin_briefing(spark: SparkSession, data_dir: str) -> DataFrame:
    """A briefing record per bulletin: counts, zones, flags and a sentence."""
    b = bl.bulletin_counts(_bulletins(spark, data_dir))
    b = bl.tag_terms(b, _zone_names(spark, data_dir))
    b = b.withColumnRenamed("zones", "affected_zones").withColumnRenamed("severity", "severity_flags") \
        .withColumnRenamed("border", "cross_border")
    return b.select(
        "bulletin_id", "total_cases", "total_deaths", "case_fatality_ratio", "affected_zones", "severity_flags",
        "cross_border", bl.briefing_summary().alias("summary"),
    )


# Reference SQL (DuckDB, over the tables as views of the same names).

_COUNT = r"(?:^|[^\d.,])(\d{1,3}(?:[, ]\d{3})+|\d+) "


def _stated_count_sql(phrase: str) -> str:
    raw = f"regexp_extract(body_ws, '(?i){_COUNT}{phrase}', 1)"
    return f"(CASE WHEN {raw} <> '' THEN TRY_CAST(regexp_replace({raw}, '[, ]', '', 'g') AS BIGINT) END)"


BULLETIN_COUNTS_SQL = f"""WITH b AS (SELECT bulletin_id, file_name, regexp_replace(body, '\\s+', ' ', 'g') AS body_ws FROM bulletins),
c AS (SELECT bulletin_id, file_name, {_stated_count_sql('confirmed cases')} AS total_cases,
             {_stated_count_sql('deaths')} AS total_deaths FROM b)
SELECT bulletin_id, file_name, total_cases, total_deaths,
       CASE WHEN total_cases <> 0 AND total_deaths <> 0 THEN round_even(total_deaths * 100.0 / total_cases, 1) END
         AS case_fatality_ratio
FROM c"""

LATEST_BULLETIN_SQL = f"""WITH counts AS ({BULLETIN_COUNTS_SQL})
SELECT * FROM counts ORDER BY file_name DESC LIMIT 1"""


def _terms_sql(terms: list[str]) -> str:
    listed = ", ".join(f"'{t}'" for t in sorted(set(terms)))
    return f"list_filter([{listed}], lambda t: contains(low, t))"


TAG_BULLETIN_TERMS_SQL = f"""WITH b AS (SELECT bulletin_id, lower(regexp_replace(body, '\\s+', ' ', 'g')) AS low FROM bulletins),
z AS (SELECT DISTINCT zone_name FROM health_zones WHERE zone_name IS NOT NULL AND zone_name <> ''),
hits AS (SELECT b.bulletin_id, list_sort(list_distinct(list(z.zone_name))) AS zones
         FROM b JOIN z ON contains(b.low, lower(z.zone_name)) GROUP BY b.bulletin_id)
SELECT b.bulletin_id, coalesce(h.zones, []) AS zones, {_terms_sql(bl.SEVERITY_TERMS)} AS severity,
       {_terms_sql(bl.BORDER_TERMS)} AS border
FROM b LEFT JOIN hits h USING (bulletin_id)"""
