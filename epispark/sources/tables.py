"""Parquet tables of the surveillance store.

Each table is one Parquet dataset named ``<name>.parquet`` under a data folder.
Readers select only the columns a job needs, so the scan's ReadSchema stays
narrow and Catalyst can push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "case_reports", "mobility_flows", "narratives", "bulletins", "zone_lookups",
    "health_zones", "zone_aliases", "travel_times", "static_metrics", "zone_watch",
    "source_manifest",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one table, optionally projected to ``columns``."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df
