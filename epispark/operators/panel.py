"""Zone-by-day panels: the sparse report panel, the static per-zone panel and
the dense zone x day spine.

The report panel has at most (zones x days) rows, so everything computed
from it is small next to the raw reports; the one heavy step is the single
aggregation that builds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epispark.functions import clean_zone, plain_number
from epispark.operators.cleaning import ROUTE_VALID, ZONE_METRICS, arrival_order, canonicalize

STATIC_METRICS = [
    "pop_count",
    "pop_density",
    "outflow_20260524__static",
    "inflow_20260524__static",
    "healthsites",
    "deprivation_index",
]


def zone_panel(clean: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """Pivot cleaned reports into one row per (zone, date), a column per metric.

    Takes ``clean_reports`` output. For each metric the value of the latest
    delivered line wins (``ingested_at``, then ``report_id``), exactly as the
    long clean table keeps it; an unparsable winning value stays null.
    De-duplication and pivot share one hash aggregate, so the reports are
    shuffled once, on (zone, date).
    """
    metrics = metrics or ZONE_METRICS
    valid = clean.where(F.col("route") == ROUTE_VALID)
    order = arrival_order(valid)
    aggs = [F.max_by("value", F.when(F.col("metric") == m, order)).alias(m) for m in metrics]
    # rows of metrics outside the list still make a (zone, date) row
    return valid.groupBy("zone", "date").agg(*aggs)


def panel_from_long(long: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """Pivot a clean long table (one value per zone, date and metric) into
    the zone panel; the same rows as ``zone_panel`` over the lines it came
    from."""
    metrics = metrics or ZONE_METRICS
    aggs = [F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in metrics]
    return long.groupBy("zone", "date").agg(*aggs)


def static_lines(static: DataFrame, aliases: DataFrame) -> DataFrame:
    """Static file lines as (zone, metric, value), leaked header lines dropped.

    The metric is the file name without ``.csv`` and without the text up to
    the first ``__``.
    """
    body = static.where(F.lower(F.trim("zone_label")) != "nom")
    body = body.withColumn("_cleaned", clean_zone("zone_label"))
    body = canonicalize(body, "_cleaned", aliases, "zone")
    return body.select(
        "zone",
        F.regexp_extract("source_file", r"^.*?__(.*?)(\.csv)?$", 1).alias("metric"),
        plain_number("value_raw").alias("value"),
        "source_file",
        "zone_label",
        "value_raw",
    )


def static_panel(static: DataFrame, aliases: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """One row per zone seen in any static file, a double column per metric
    (greatest non-null value; missing stays null)."""
    metrics = metrics or STATIC_METRICS
    lines = static_lines(static, aliases).where(F.col("zone").isNotNull())
    aggs = [F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in metrics]
    return lines.groupBy("zone").agg(*aggs)


def date_bounds(panel: DataFrame, col: str = "date"):
    """Global first and last date of a table as scalar-subquery columns."""
    return panel.agg(F.min(col)).scalar(), panel.agg(F.max(col)).scalar()


def dense_spine(panel: DataFrame, zone_col: str = "zone", date_col: str = "date") -> DataFrame:
    """Every panel zone x every day between the global first and last date,
    with the panel left-joined on (panel columns null on days without a row).

    The first and last date are scalar subqueries of one aggregate; each
    zone row is expanded with ``sequence`` locally, so no pairing join is
    needed and nothing passes through the driver.
    """
    first = panel.agg(F.min(date_col)).scalar()
    last = panel.agg(F.max(date_col)).scalar()
    zones = panel.select(zone_col).distinct()
    days = zones.select(zone_col, F.explode(F.sequence(first, last)).alias(date_col))
    return days.join(panel, [zone_col, date_col], "left")
