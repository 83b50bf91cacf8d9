"""Model jobs: scaling, weights, evaluation tables, forest and anomaly model."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from epispark.operators import anomaly, models


def test_standardize_uses_train_rows(spark):
    df = spark.createDataFrame([(1.0, True), (3.0, True), (5.0, False)], "x double, train boolean")
    out = models.standardize(df, ["x"], F.col("train")).orderBy("x").collect()
    assert [r.z_x for r in out] == [-1.0, 1.0, 3.0]


def test_standardize_zero_deviation(spark):
    df = spark.createDataFrame([(2.0, True), (2.0, True), (4.0, False)], "x double, train boolean")
    assert [r.z_x for r in models.standardize(df, ["x"], F.col("train")).orderBy("x").collect()] == [0.0, 0.0, 2.0]


def test_class_weights(spark):
    df = spark.createDataFrame([(0,), (0,), (0,), (1,)], "target int")
    out = {r.target: r.weight for r in models.class_weights(df, "target").collect()}
    assert out == {0: pytest.approx(4 / 6), 1: pytest.approx(2.0)}


def test_average_precision_example(spark):
    df = spark.createDataFrame([(1, 0.9), (0, 0.8), (1, 0.7)], "target int, probability double")
    r = models.average_precision(df).first()
    assert r.average_precision == pytest.approx(0.8333, abs=1e-4) and r.n_rows == 3 and r.n_positive == 2


def test_average_precision_ties_and_no_positive(spark):
    df = spark.createDataFrame([(1, 0.5), (0, 0.5)], "target int, probability double")
    assert models.average_precision(df).first().average_precision == pytest.approx(0.5)
    none = spark.createDataFrame([(0, 0.5)], "target int, probability double")
    assert models.average_precision(none).first().average_precision is None


def test_classification_report(spark):
    df = spark.createDataFrame([(1, 1), (1, 0), (0, 0), (0, 0)], "target int, prediction int")
    rep = {r["class"]: r for r in models.classification_report(df).collect()}
    assert rep["1"].precision == 1.0 and rep["1"].recall == 0.5 and rep["1"].support == 2
    assert rep["0"].precision == pytest.approx(2 / 3) and rep["accuracy"].precision == 0.75
    assert rep["macro avg"].recall == pytest.approx(0.75)


def test_forest_learns_planted_signal_and_round_trips(spark, scratch):
    rng = np.random.default_rng(0)
    rows = []
    for i in range(400):
        x = float(rng.normal())
        rows.append((x, float(rng.normal()), int(x > 0.3)))
    df = spark.createDataFrame(rows, "a double, b double, target int")
    model = models.fit_onset_forest(models.with_class_weights(df, "target"), ["a", "b"], trees=20)
    scored = models.score_onset(model, df)
    ap = models.average_precision(scored).first().average_precision
    assert ap > df.where("target = 1").count() / df.count() + 0.3
    model.write().overwrite().save(f"{scratch}/forest")
    from pyspark.ml import PipelineModel

    again = models.score_onset(PipelineModel.load(f"{scratch}/forest"), df)
    a = [r.probability for r in scored.orderBy("a", "b").collect()]
    b = [r.probability for r in again.orderBy("a", "b").collect()]
    assert a == b


def test_one_class_flags_planted_outlier(spark):
    rng = np.random.default_rng(1)
    train = [(float(x), float(y)) for x, y in rng.normal(size=(400, 2))]
    df = spark.createDataFrame(train, "a double, b double")
    model = anomaly.fit_one_class(df, ["a", "b"], nu=0.05, gamma=0.005)
    scored = anomaly.score_one_class(df, model)
    rate = scored.where("prediction = -1").count() / df.count()
    assert 0.02 <= rate <= 0.10
    far = spark.createDataFrame([(60.0, -60.0), (0.0, 0.0)], "a double, b double")
    out = anomaly.score_one_class(far, model).collect()
    assert out[0].prediction == -1 and out[0].anomaly_score < 0
    assert all((r.prediction == -1) == (r.anomaly_score < 0) for r in scored.collect())
    again = anomaly.OneClassModel.from_json(model.to_json())
    assert again.rho == model.rho and np.allclose(again.w, model.w)
