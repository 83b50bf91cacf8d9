"""Anomaly detection over zone-days of the dense spine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epispark.operators import anomaly, geo, models, panel, timeseries as ts
from epispark.operators.ranking import running_counts
from epispark.plans import inputs
from epispark.plans.features import TRAIN_CUTOFF
from epispark.session import job_dir, work_dir
from epispark.sources.sinks import write_table

ANOMALY_FEATURES = ["cum_confirmed_rate", "new_cases_rate", "cum_suspected_rate", "rt_proxy", "min_minutes"]


def anomaly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spine zone-days of zones with a population: per-capita counts, the
    growth ratio and the time to the nearest active zone (-1 if none)."""
    p = inputs.stored_panel(spark, data_dir)
    sp = panel.dense_spine(p.select("zone", "date", "cumulative_confirmed_cases", "cumulative_suspected_cases",
                                    "new_confirmed_cases"))
    sp = ts.forward_fill(sp, ["cumulative_confirmed_cases", "cumulative_suspected_cases"], leading=0.0)
    sp = sp.withColumn("new_cases", F.coalesce("new_confirmed_cases", F.lit(0.0)))
    sp = ts.rt_proxy_incidence(sp, "new_cases", 7)
    pop = inputs.static_panel(spark, data_dir).where(F.col("pop_count") > 0).select("zone", "pop_count")
    near = geo.nearest_active_zone(inputs.travel_edges(spark, data_dir), geo.active_zones(p)).select(
        F.col("origin").alias("zone"), "date", F.col("min_minutes_to_active_zone").alias("min_minutes")
    )
    j = sp.join(pop, "zone", "inner").join(near, ["zone", "date"], "left")
    per = 100000.0 / F.col("pop_count")
    return j.select(
        "zone", "date",
        (F.col("cumulative_confirmed_cases") * per).alias("cum_confirmed_rate"),
        (F.col("new_cases") * per).alias("new_cases_rate"),
        (F.col("cumulative_suspected_cases") * per).alias("cum_suspected_rate"),
        "rt_proxy",
        F.coalesce("min_minutes", F.lit(-1.0)).alias("min_minutes"),
        F.when(F.col("date") < F.lit(TRAIN_CUTOFF).cast("date"), "train").otherwise("test").alias("split"),
    )


def anomaly_detection_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the one-class model on early zone-days of standardised features,
    save scaler and model, and score every zone-day."""
    base = job_dir(spark, "anomaly_detection_run", data_dir)
    feats = write_table(anomaly_features(spark, data_dir), f"{base}/features")
    train = F.col("split") == "train"
    params = models.scaler_params(feats, ANOMALY_FEATURES, train)
    z = feats
    for c, (m, s) in params.items():
        z = z.withColumn(f"z_{c}", (F.col(c) - F.lit(m)) / F.lit(s))
    zcols = [f"z_{c}" for c in ANOMALY_FEATURES]
    work_dir(spark)  # makes sure a checkpoint folder is set for the fit
    model = anomaly.fit_one_class(z.where(train), zcols, nu=0.05, gamma=0.005)
    spark.createDataFrame([(c, m, s) for c, (m, s) in params.items()], "feature string, mean double, sd double") \
        .write.mode("overwrite").parquet(f"{base}/scaler")
    spark.createDataFrame([(model.to_json(),)], "model string").write.mode("overwrite").json(f"{base}/model")
    scored = anomaly.score_one_class(z.select("zone", "date", "split", *zcols), model)
    stored = write_table(scored.select("zone", "date", "split", "prediction", "anomaly_score"), f"{base}/scored")
    flagged = stored.where((F.col("split") == "test") & (F.col("prediction") == -1))
    # a global sort: part files hold ascending score ranges, most negative first
    flagged.orderBy("anomaly_score", "zone", "date").write.mode("overwrite").parquet(f"{base}/flagged_test_rows")
    return stored


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged test zone-days, most anomalous first, with flagged counts."""
    scored = anomaly_detection_run(spark, data_dir)
    n_train = scored.agg(F.count_if((F.col("split") == "train") & (F.col("prediction") == -1))).scalar()
    n_test = scored.agg(F.count_if((F.col("split") == "test") & (F.col("prediction") == -1))).scalar()
    flagged = scored.where((F.col("split") == "test") & (F.col("prediction") == -1))
    ranked = running_counts(flagged, [F.col("anomaly_score"), F.col("zone"), F.col("date")], {"rank": F.lit(1)})
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "zone", "date", "anomaly_score",
        n_train.cast("long").alias("n_flagged_train"),
        n_test.cast("long").alias("n_flagged_test"),
    )
