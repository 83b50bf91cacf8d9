"""The model jobs on the smallest tables: the rules their outputs must obey
whatever the fitted model."""

import re

from pyspark.sql import functions as F

from epispark.plans import anomalies, features, onset


def test_onset_training_thresholds_and_consistency(spark, small_dir):
    scored = onset.onset_model_training(spark, small_dir).cache()
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert scored.where((F.col("prediction") == 1) != (F.col("probability") >= 0.5)).count() == 0
    table = features.build_model_table(spark, small_dir)
    j = scored.join(table, ["zone", "date"])
    spread = j.groupBy(*features.MODEL_FEATURES).agg(
        (F.max("probability") - F.min("probability")).alias("d"))
    assert spread.where(F.col("d") > 1e-12).count() == 0


def test_risk_scoring_format_and_repeatable(spark, small_dir):
    first = {(r.zone, r.date): r for r in onset.onset_risk_scoring(spark, small_dir).collect()}
    again = {(r.zone, r.date): r.probability for r in onset.onset_risk_scoring(spark, small_dir).collect()}
    assert first and {k: r.probability for k, r in first.items()} == again
    for r in first.values():
        assert re.fullmatch(r"\d{1,3}(,\d{3})*\.\d%", r.probability_text)
        assert r.risk == ("HIGH" if r.probability >= 0.5 else "LOW")


def test_anomaly_flags_follow_scores(spark, small_dir):
    s = anomalies.anomaly_detection_run(spark, small_dir)
    assert s.where((F.col("prediction") == -1) != (F.col("anomaly_score") < 0)).count() == 0
    share = s.where(F.col("split") == "train").agg(F.avg((F.col("prediction") == -1).cast("double"))).first()[0]
    assert 0.02 <= share <= 0.10
