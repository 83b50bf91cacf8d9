"""Onset models: random forest and feed-forward network on the model table,
scoring with a saved model, and their evaluation tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epispark.operators import models
from epispark.operators.cleaning import attach_canonical_zone
from epispark.plans import inputs
from epispark.plans.features import MODEL_FEATURES, TRAIN_CUTOFF, build_model_table, model_features
from epispark.session import job_dir, work_dir
from epispark.sources import read_table
from epispark.sources.sinks import path_exists, write_table


def _split(t: DataFrame):
    cut = F.lit(TRAIN_CUTOFF).cast("date")
    return t.where(F.col("date") < cut), t.where(F.col("date") >= cut)


def forest_path(spark: SparkSession, data_dir: str) -> str:
    tag = data_dir.rstrip("/").replace("/", "_").replace(":", "_")
    return f"{work_dir(spark)}/models/onset_forest/{tag}"


def train_onset_forest(spark: SparkSession, data_dir: str, path: str | None = None,
                       table: DataFrame | None = None):
    """Fit the balanced forest on the train period of the model table (built
    and written when not given) and save it."""
    t = table if table is not None else build_model_table(spark, data_dir)
    train, _ = _split(t)
    model = models.fit_onset_forest(models.with_class_weights(train, "target"), MODEL_FEATURES)
    model.write().overwrite().save(path or forest_path(spark, data_dir))
    return model


def onset_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the onset forest, save it and score the test period.

    The scores and their evaluation (per-class precision, recall and F1, and
    average precision) are written into one folder of the run.
    """
    return _trained(spark, data_dir)["scores"]


def _trained(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Trains once and stores the scores and both evaluation tables."""
    table = build_model_table(spark, data_dir)
    model = train_onset_forest(spark, data_dir, table=table)
    _, test = _split(table)
    out = job_dir(spark, "onset_model_training", data_dir)
    scores = models.score_onset(model, test).select("zone", "date", "target", "probability", "prediction")
    stored = {"scores": write_table(scores, f"{out}/scores")}
    stored["report"] = write_table(models.classification_report(stored["scores"]), f"{out}/classification_report")
    stored["average_precision"] = write_table(models.average_precision(stored["scores"]), f"{out}/average_precision")
    return stored


def saved_forest(spark: SparkSession, data_dir: str, table: DataFrame | None = None):
    """The saved onset forest of ``data_dir``; trained and saved first when
    none is stored (on ``table``, or on a freshly built model table)."""
    from pyspark.ml import PipelineModel

    path = forest_path(spark, data_dir)
    if not path_exists(spark, f"{path}/metadata"):
        train_onset_forest(spark, data_dir, path, table)
    return PipelineModel.load(path)


def onset_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every model-table row with the saved onset model."""
    table = build_model_table(spark, data_dir)
    model = saved_forest(spark, data_dir, table)
    scored = models.score_onset(model, table)
    return scored.select(
        "zone", "date", "probability",
        F.concat(F.format_number(F.col("probability") * 100, 1), F.lit("%")).alias("probability_text"),
        F.when(F.col("probability") >= 0.5, "HIGH").otherwise("LOW").alias("risk"),
    )


def zone_risk(spark: SparkSession, zones: DataFrame, features: DataFrame, model, aliases: DataFrame) -> DataFrame:
    """Each mapped zone with the features and onset probability of its newest report.

    ``features`` holds model features per zone and date (``model_features``).
    Zones without a name or report keep null values; zones that share a
    canonical name share the values.
    """
    newest = features.groupBy("zone").agg(F.max_by(F.struct("date", *MODEL_FEATURES), "date").alias("newest")).select("zone", "newest.*")
    scored = models.score_onset(model, newest).select("zone", F.col("date").alias("as_of"), *MODEL_FEATURES, F.col("probability").alias("next7d_prob"))
    named = attach_canonical_zone(zones.select("zscode", "zone_name", "province"), "zone_name", aliases, "zone")
    return named.join(scored, "zone", "left").select("zscode", "zone_name", "province", "as_of", *MODEL_FEATURES, "next7d_prob")


def zone_risk_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuilds the serving table of zones in one batch with the saved onset model."""
    out = out_dir or job_dir(spark, "zone_risk_table", data_dir)
    features = model_features(spark, data_dir, inputs.zone_panel(spark, data_dir))
    zones = read_table(spark, data_dir, "health_zones", ["zscode", "zone_name", "province"])
    return write_table(zone_risk(spark, zones, features, saved_forest(spark, data_dir), inputs.aliases(spark, data_dir)), f"{out}/zone_risk")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall and F1 of the forest on the test period."""
    return _trained(spark, data_dir)["report"]


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision of the forest's test probabilities."""
    return _trained(spark, data_dir)["average_precision"]


def onset_network_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the class-balanced feed-forward network and score the test period."""
    t = build_model_table(spark, data_dir)
    train, test = _split(t)
    model = models.fit_onset_network(train, MODEL_FEATURES)
    model.write().overwrite().save(f"{work_dir(spark)}/models/onset_network/" + data_dir.rstrip("/").replace("/", "_"))
    return models.score_network(model, test).select("zone", "date", "target", "probability", "prediction")
