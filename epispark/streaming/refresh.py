"""Serving-table refresh after each streamed batch of reports.

For the zones touched by a batch, the zone panel is rebuilt from the stored
clean table, the onset model table rows of those zones are recomputed and
scored with the saved onset model, and the serving table is republished
with fresh probabilities for them (other zones keep their row). Rewriting
the same batch gives the same serving table.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epispark.functions import clean_zone
from epispark.operators import models, panel as panel_ops
from epispark.operators.cleaning import canonicalize
from epispark.sources.sinks import path_exists, replace_table


def panel_from_clean(clean_long: DataFrame) -> DataFrame:
    """Zone panel from the clean long table (one value per key already)."""
    return panel_ops.panel_from_long(clean_long)


def refresh_serving(spark: SparkSession, affected_zones: DataFrame, clean_long: DataFrame, serving: DataFrame,
                    aliases: DataFrame, model, features_fn, serving_path: str) -> DataFrame:
    """Rescore the affected zones and republish the serving table.

    ``features_fn(panel)`` turns a zone panel into model features;
    the newest row of each affected zone is scored with ``model``.
    """
    zones = affected_zones.select("zone").distinct()
    p = panel_from_clean(clean_long.join(zones, "zone", "left_semi"))
    rows = features_fn(p)
    newest = F.max("date").over(Window.partitionBy("zone"))
    latest_rows = rows.withColumn("_newest", newest).where(F.col("date") == F.col("_newest")).drop("_newest")
    scored = models.score_onset(model, latest_rows).select("zone", F.col("probability").alias("p"))
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    s = canonicalize(serving.withColumn("_c", clean_zone("zone")), "_c", aliases, "_canon")
    s = s.join(scored, s["_canon"] == scored["zone"], "left").drop(scored["zone"])
    out = s.select(
        *[c for c in serving.columns if c not in ("warning_score", "next7d_prob", "updated")],
        F.coalesce(F.col("p"), F.col("warning_score")).alias("warning_score"),
        F.coalesce(F.col("p"), F.col("next7d_prob")).alias("next7d_prob"),
        F.when(F.col("p").isNotNull(), F.lit(now).cast("timestamp_ntz")).otherwise(F.col("updated").cast("timestamp_ntz")).alias("updated"),
    )
    replace_table(spark, out.select(*serving.columns), serving_path)
    return spark.read.parquet(serving_path)
