"""Shared derived inputs of the jobs: cleaned reports, the zone panel, the
static panel and the repaired travel-time edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epispark.operators import cleaning, panel
from epispark.session import run_dir
from epispark.sources import read_table
from epispark.sources.sinks import write_table

REPORT_COLUMNS = ["report_id", "source_file", "zone_raw", "province_raw", "report_date_raw", "value_raw", "ingested_at"]


def aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zone_aliases", ["alias_row", "observed_name", "canonical_name"])


def raw_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "case_reports", REPORT_COLUMNS)


def clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_reports(raw_reports(spark, data_dir), aliases(spark, data_dir))


def zone_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.zone_panel(clean_reports(spark, data_dir))


def stored_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone panel, written once. For jobs that read it several times: each
    reading of the plan would clean all reports again."""
    return write_table(zone_panel(spark, data_dir), f"{run_dir(spark, 'stored_panel')}/zone_panel")


def static_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    static = read_table(spark, data_dir, "static_metrics", ["source_file", "zone_label", "value_raw"])
    return panel.static_panel(static, aliases(spark, data_dir))


def travel_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    from epispark.operators import geo

    travel = read_table(spark, data_dir, "travel_times",
                        ["origin_pos", "destination_pos", "origin_label", "destination_label", "minutes"])
    return geo.repair_travel_labels(travel, aliases(spark, data_dir))


def geography(spark: SparkSession, data_dir: str) -> DataFrame:
    from epispark.operators import geo

    return geo.dim_geography(read_table(spark, data_dir, "health_zones", ["zscode", "feature_pos", "zone_name", "province"]))


def default_epicenter(spark: SparkSession, data_dir: str) -> str | None:
    """The zone with the most report lines, ties to the smallest name. Lines are
    counted per spelling first, so names are cleaned once per spelling."""
    lines = read_table(spark, data_dir, "case_reports", ["source_file", "zone_raw"])
    lines = lines.where(~F.startswith(F.col("source_file"), F.lit(cleaning.NATIONAL_FILE_PREFIX)) & F.col("zone_raw").isNotNull())
    spellings = lines.groupBy("zone_raw").agg(F.count("*").alias("n"))
    zones = cleaning.zone_name_map(spellings, aliases(spark, data_dir)).join(spellings, "zone_raw").where("canonical IS NOT NULL")
    first = zones.groupBy("canonical").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "canonical").first()
    return first["canonical"] if first else None
