"""The daily surveillance run and table publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epispark.operators import geo
from epispark.operators.cleaning import ZONE_METRICS
from epispark.operators.panel import panel_from_long
from epispark.operators.timeseries import persistence_forecast
from epispark.plans import features, geography, inputs, mobility, narratives, reports, series
from epispark.session import job_dir
from epispark.sources.sinks import export_csv, publish_table, write_table

PANEL_SCHEMA = "zone string, date date, " + ", ".join(f"{m} double" for m in ZONE_METRICS)


def export_panel_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the zone panel as a headed CSV folder sorted by zone and date,
    and return it read back."""
    out = out_dir or f"{job_dir(spark, 'export_panel_csv', data_dir)}/zone_panel_csv"
    export_csv(inputs.zone_panel(spark, data_dir), out, ["zone", "date"])
    return spark.read.schema(PANEL_SCHEMA).option("header", True).csv(out)


def daily_surveillance_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write every table of the daily job, then report them.

    Tables: routed report lines (quarantined and national lines apart), the
    clean long table, national series, route counts, the
    zone panel (partitioned by date), proximity to active zones, mobility
    edges, the static population panel, the training table, the model table,
    seven-day forecasts and enriched notes. The raw reports are read and
    cleaned once: the routed lines are written, the clean and national
    tables are built from them, the panel from the stored clean table, and
    every later stage reads the stored panel.
    """
    out = (out_dir or job_dir(spark, "daily_surveillance_run", data_dir)).rstrip("/")
    landed = reports.land_reports(spark, data_dir, out)
    written = {name: df for name, df in landed.items()}

    def put(name, df, part=None):
        written[name] = write_table(df, f"{out}/{name}", part)

    put("zone_panel", reports.by_date(panel_from_long(landed["clean_reports"])), ["date"])
    panel = written["zone_panel"]
    edges = inputs.travel_edges(spark, data_dir)
    put("nearest_active_zone", geo.nearest_active_zone(edges, geo.active_zones(panel)))
    put("mobility_daily_edges", mobility.mobility_daily_edges(spark, data_dir))
    put("static_zone_panel", reports.static_zone_panel(spark, data_dir))
    put("training_table", features.build_training_table(spark, data_dir, panel=panel))
    put("model_table", features.model_table_from_panel(spark, data_dir, panel))
    put("predictions", persistence_forecast(panel, series.FORECAST_INPUTS, 7))
    put("narrative_enrichment", narratives.narrative_enrichment(spark, data_dir))
    report = None
    for name, df in written.items():
        one = df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table"), "n_rows", F.lit(f"{out}/{name}").alias("path"))
        report = one if report is None else report.unionByName(one)
    return report


def serving_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The tables the serving side reads, keyed by ``(health_zone, date)``:
    the training table, the onset-model table and the seven-day predictions."""
    panel = inputs.stored_panel(spark, data_dir)
    tables = {
        "training_table_final": features.build_training_table(spark, data_dir, panel=panel),
        "model_data": features.model_table_from_panel(spark, data_dir, panel),
        "model_predictions": persistence_forecast(panel, series.FORECAST_INPUTS, 7),
    }
    return {name: df.withColumnRenamed("zone", "health_zone") for name, df in tables.items()}


def sync_serving_tables(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Publish the serving tables to the serving store by full refresh.

    Each table is truncated and refilled when its stored columns match,
    else recreated (see ``publish_table``). Returns one row per table with
    the action taken, the stored row count and the path.
    """
    store = store_dir or f"{job_dir(spark, 'sync_serving_tables', data_dir)}/serving"
    return publish_tables(spark, serving_tables(spark, data_dir), store)


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], store_dir: str) -> DataFrame:
    """Refresh each table of a serving store; a row per table says what was done to it."""
    report = None
    for name, df in tables.items():
        path = f"{store_dir.rstrip('/')}/{name}"
        action = publish_table(df, path)
        one = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table"), F.lit(action).alias("action"), "n_rows", F.lit(path).alias("path"))
        report = one if report is None else report.unionByName(one)
    return report
