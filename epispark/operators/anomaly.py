"""Distributed one-class anomaly model with a radial kernel.

The radial kernel ``exp(-gamma * |x - y|^2)`` is approximated by random
Fourier features ``z(x) = sqrt(2/D) cos(W x + b)`` with ``W ~ N(0, 2 gamma)``
and ``b ~ U(0, 2 pi)`` (Rahimi and Recht, 2007). In that feature space the
one-class objective of Schölkopf et al. (2001),

    1/2 |w|^2 - rho + 1/(nu n) sum_i max(0, rho - w . z_i),

is minimised by subgradient steps. Each step is one pass over the training
rows in Arrow batches that returns per-partition gradient sums, so only the
D-dimensional parameters ever reach the driver. Finally ``rho`` is set to
the ``nu``-quantile of the training margins, so about ``nu`` of the training
rows fall outside; ``anomaly_score = w . z - rho`` is negative for anomalies.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class OneClassModel:
    features: list[str]
    gamma: float
    nu: float
    W: np.ndarray
    b: np.ndarray
    w: np.ndarray
    rho: float
    history: list[float] = field(default_factory=list)

    def to_json(self) -> str:
        return json.dumps({
            "features": self.features, "gamma": self.gamma, "nu": self.nu, "W": self.W.tolist(),
            "b": self.b.tolist(), "w": self.w.tolist(), "rho": self.rho,
        })

    @staticmethod
    def from_json(text: str) -> "OneClassModel":
        d = json.loads(text)
        return OneClassModel(d["features"], d["gamma"], d["nu"], np.array(d["W"]), np.array(d["b"]),
                             np.array(d["w"]), float(d["rho"]))


def _featurize(x: np.ndarray, W: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(2.0 / W.shape[0]) * np.cos(x @ W.T + b)


def _partial_sums(df: DataFrame, cols: list[str], W, b, w, rho) -> tuple[int, int, np.ndarray]:
    """Rows, margin violations and the sum of violating feature vectors."""
    # the task closure is self-contained so workers need not import this package
    Wb, bb, wb = W, b, w
    scale = float(np.sqrt(2.0 / W.shape[0]))

    def part(it):
        import numpy as np
        import pandas as pd

        n, nv, g = 0, 0, np.zeros(Wb.shape[0])
        for pdf in it:
            x = pdf[cols].to_numpy(dtype=float)
            if len(x) == 0:
                continue
            z = scale * np.cos(x @ Wb.T + bb)
            viol = z @ wb < rho
            n += len(x)
            nv += int(viol.sum())
            g += z[viol].sum(axis=0)
        yield pd.DataFrame({"n": [n], "nv": [nv], "g": [g.tolist()]})

    rows = df.select(*cols).mapInPandas(part, "n long, nv long, g array<double>").collect()
    n = sum(r["n"] for r in rows)
    nv = sum(r["nv"] for r in rows)
    g = np.sum([np.array(r["g"]) for r in rows], axis=0) if rows else np.zeros(W.shape[0])
    return n, nv, g


def _margins(df: DataFrame, cols: list[str], model: OneClassModel, out: str = "_margin") -> DataFrame:
    W, b, w = model.W, model.b, model.w
    names = df.columns
    scale = float(np.sqrt(2.0 / W.shape[0]))

    def part(it):
        import numpy as np

        for pdf in it:
            x = pdf[cols].to_numpy(dtype=float)
            pdf[out] = (scale * np.cos(x @ W.T + b)) @ w if len(x) else np.zeros(0)
            yield pdf

    schema = df.schema.add(out, "double")
    return df.select(*names).mapInPandas(part, schema)


def fit_one_class(train: DataFrame, cols: list[str], nu: float = 0.05, gamma: float = 0.005,
                  n_features: int = 200, iterations: int = 15, seed: int = 42) -> OneClassModel:
    """Fit the kernel one-class model on the (already standardised) rows."""
    rng = np.random.default_rng(seed)
    W = rng.normal(0.0, np.sqrt(2.0 * gamma), size=(n_features, len(cols)))
    b = rng.uniform(0.0, 2.0 * np.pi, size=n_features)
    # the passes re-read a checkpointed copy of the training matrix, so a lost
    # executor costs a re-read, not a recomputation of the features
    data = train.select(*cols).checkpoint(eager=True)
    # start from the kernel mean embedding: every row weighted equally
    n, _, total = _partial_sums(data, cols, W, b, np.zeros(n_features), np.inf)
    if n == 0:
        raise ValueError("no training rows for the one-class model")
    w = total / n
    rho = float(np.dot(w, w))
    history = []
    for t in range(1, iterations + 1):
        _, nv, g = _partial_sums(data, cols, W, b, w, rho)
        grad_w = w - g / (nu * n)
        grad_rho = -1.0 + nv / (nu * n)
        step = 0.5 / np.sqrt(t)
        w = w - step * grad_w
        rho = rho - step * grad_rho * max(abs(rho), 1e-3)
        history.append(float(nv) / n)
    model = OneClassModel(cols, gamma, nu, W, b, w, rho, history)
    m = _margins(data, cols, model)
    q = m.agg(F.percentile("_margin", F.lit(nu)).alias("q")).first()["q"]
    model.rho = float(q)
    return model


def score_one_class(df: DataFrame, model: OneClassModel) -> DataFrame:
    """Add ``anomaly_score`` (negative is anomalous) and ``prediction`` (-1 or 1)."""
    m = _margins(df, model.features, model)
    return m.withColumn("anomaly_score", F.col("_margin") - F.lit(model.rho)).withColumn(
        "prediction", F.when(F.col("anomaly_score") < 0, -1).otherwise(1).cast("int")
    ).drop("_margin")
