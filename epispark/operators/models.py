"""Model fitting and evaluation on Spark: standardisation, class weights,
MLlib classifiers, evaluation tables and a distributed one-class anomaly
model.

Fitting statistics are aggregates over the training rows; only model
parameters (a few numbers per feature) reach the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epispark.operators.ranking import running_counts


def standardize(df: DataFrame, cols: list[str], train: Column, prefix: str = "z_") -> DataFrame:
    """``z = (x - mean) / sd`` with the train rows' mean and population
    deviation; a zero (or undefined) deviation counts as 1."""
    stats = df.where(train).agg(
        *[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]
    ).first()
    for c in cols:
        m = stats[f"m_{c}"] if stats else None
        s = stats[f"s_{c}"] if stats else None
        m = 0.0 if m is None else float(m)
        s = 1.0 if (s is None or s == 0 or math.isnan(s)) else float(s)
        df = df.withColumn(f"{prefix}{c}", (F.col(c) - F.lit(m)) / F.lit(s))
    return df


def scaler_params(df: DataFrame, cols: list[str], train: Column) -> dict[str, tuple[float, float]]:
    stats = df.where(train).agg(
        *[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]
    ).first()
    out = {}
    for c in cols:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        out[c] = (0.0 if m is None else float(m), 1.0 if (s is None or s == 0 or math.isnan(s)) else float(s))
    return out


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """``weight = n / (2 * n_class)`` per class present."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_class"))
    # one row per class: the total is a window over two rows
    n = F.sum("n_class").over(Window.partitionBy())
    return counts.select(F.col(label).cast("int").alias(label), "n_class",
                         (n / (2.0 * F.col("n_class"))).alias("weight"))


def classification_report(scored: DataFrame, label: str = "target", pred: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support; accuracy; macro and
    weighted means. Undefined ratios count as 0."""
    r = scored.agg(
        *[F.count_if((F.col(label) == k) & (F.col(pred) == k)).alias(f"tp{k}") for k in (0, 1)],
        *[F.count_if(F.col(pred) == k).alias(f"pp{k}") for k in (0, 1)],
        *[F.count_if(F.col(label) == k).alias(f"s{k}") for k in (0, 1)],
        F.count(F.lit(1)).alias("n"),
    ).first()
    rows = []
    per = {}
    for k in (0, 1):
        tp, pp, s = r[f"tp{k}"], r[f"pp{k}"], r[f"s{k}"]
        p = tp / pp if pp else 0.0
        rc = tp / s if s else 0.0
        f1 = 2 * p * rc / (p + rc) if (p + rc) else 0.0
        per[k] = (p, rc, f1, s)
        rows.append((str(k), p, rc, f1, s))
    n = r["n"]
    acc = (r["tp0"] + r["tp1"]) / n if n else 0.0
    rows.append(("accuracy", acc, acc, acc, n))
    rows.append(("macro avg", *[(per[0][i] + per[1][i]) / 2 for i in range(3)], n))
    tot = per[0][3] + per[1][3]
    rows.append(("weighted avg", *[((per[0][i] * per[0][3] + per[1][i] * per[1][3]) / tot) if tot else 0.0 for i in range(3)], n))
    spark = scored.sparkSession
    return spark.createDataFrame(
        [(c, float(p), float(rc), float(f), int(s)) for c, p, rc, f, s in rows],
        "class string, precision double, recall double, f1 double, support bigint",
    )


def average_precision(scored: DataFrame, label: str = "target", prob: str = "probability") -> DataFrame:
    """Step-wise average precision over distinct thresholds, descending.

    Rows are first aggregated per distinct score; the running sums over these
    are worked out range by range.
    """
    by_score = scored.groupBy(prob).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("pos")
    )
    cum = running_counts(by_score, [F.desc(prob)], {"cn": F.col("n"), "cp": F.col("pos")})
    totals = scored.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(label) == 1).alias("n_positive"))
    ap = cum.agg(F.sum(F.col("cp") / F.col("cn") * F.col("pos")).alias("s"))
    t = totals.first()
    s = ap.first()["s"]
    val = (float(s) / t["n_positive"]) if t["n_positive"] else None
    return scored.sparkSession.createDataFrame(
        [(val, int(t["n_rows"]), int(t["n_positive"]))], "average_precision double, n_rows bigint, n_positive bigint"
    )


def _probability_of_one(col: str = "probability") -> Column:
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col(col))[1]


def fit_onset_forest(train: DataFrame, features: list[str], label: str = "target", weight: str = "weight",
                     trees: int = 100, seed: int = 42, max_depth: int = 10):
    """Random forest with per-row class weights, as a saved-able pipeline."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler

    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(
        featuresCol="features", labelCol=label, weightCol=weight, numTrees=trees, seed=seed, maxDepth=max_depth,
        probabilityCol="probability_vec", rawPredictionCol="raw_vec", predictionCol="raw_prediction",
    )
    return Pipeline(stages=[assembler, forest]).fit(train.withColumn(label, F.col(label).cast("double")))


def score_onset(model, df: DataFrame) -> DataFrame:
    """Probability of onset and a 0/1 prediction at 0.5."""
    out = model.transform(df).withColumn("probability", _probability_of_one("probability_vec"))
    return out.withColumn("prediction", (F.col("probability") >= 0.5).cast("int")).drop(
        "features", "probability_vec", "raw_vec", "raw_prediction"
    )


def with_class_weights(df: DataFrame, label: str = "target", weight: str = "weight") -> DataFrame:
    """Attach balanced class weights (a two-row table) to every row."""
    w = class_weights(df, label).select(F.col(label), F.col("weight").alias(weight))
    return df.join(F.broadcast(w), label, "left")


def fit_onset_network(train: DataFrame, features: list[str], label: str = "target", seed: int = 42,
                      max_iter: int = 200):
    """Feed-forward network 4-16-8-2 on standardised features.

    MLlib's perceptron has no row weights, so the minority class is
    replicated to balance the classes (a deterministic resample).
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import MultilayerPerceptronClassifier
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    counts = {r[label]: r["n"] for r in train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n0, n1 = counts.get(0, 0), counts.get(1, 0)
    reps = F.lit(1)
    if n0 and n1:
        if n1 < n0:
            reps = F.when(F.col(label) == 1, F.lit(max(1, round(n0 / n1)))).otherwise(1)
        else:
            reps = F.when(F.col(label) == 0, F.lit(max(1, round(n1 / n0)))).otherwise(1)
    balanced = train.withColumn("_rep", F.explode(F.array_repeat(F.lit(1), reps))).drop("_rep")
    assembler = VectorAssembler(inputCols=features, outputCol="raw_features", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    mlp = MultilayerPerceptronClassifier(
        layers=[len(features), 16, 8, 2], seed=seed, maxIter=max_iter, featuresCol="features", labelCol=label,
        probabilityCol="probability_vec", rawPredictionCol="raw_vec", predictionCol="raw_prediction",
    )
    return Pipeline(stages=[assembler, scaler, mlp]).fit(balanced.withColumn(label, F.col(label).cast("double")))


def score_network(model, df: DataFrame) -> DataFrame:
    out = model.transform(df).withColumn("probability", _probability_of_one("probability_vec"))
    return out.withColumn("prediction", (F.col("probability") >= 0.5).cast("int")).drop(
        "raw_features", "features", "probability_vec", "raw_vec", "raw_prediction"
    )
