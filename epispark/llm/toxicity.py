"""Toxicity scores from character n-grams scaled by naive Bayes ratios.

Every n-gram present in a text is a feature whose value is the logarithm of
how much likelier the n-gram is in toxic than in other texts. A logistic
regression weighs these features. One task fits the model on a bounded number
of labelled rows; every document is then scored where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epispark.llm.columns import number_column
from epispark.llm.training import fit_in_one_task, held_out, labelled_sample
from epispark.llm.words import distinct
from epispark.sources.tables import read_table

ORDERS = (3, 4, 5, 6)
BITS = 21
MAX_TRAINING_ROWS = 12_000


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Hash buckets of a text's lower-cased n-grams, an array for each order."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4")
    rolled = chars * np.uint32(0x9E3779B1)
    for n in range(2, max(ORDERS) + 1):
        if len(chars) < n:
            return
        rolled = (rolled[:-1] ^ (rolled[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + chars[n - 1:]
        if n in ORDERS:
            yield (rolled * np.uint32(0xC2B2AE35)) >> np.uint32(32 - BITS)


def present_buckets(text: str | None) -> np.ndarray:
    """The distinct buckets of a text's n-grams."""
    found = list(ngram_buckets(text or ""))
    return distinct(np.concatenate(found)) if found else np.empty(0, np.uint32)


def _feature_blocks(texts: list[str | None], place: np.ndarray, size: int = 1_000_000) -> Iterator[tuple[int, list]]:
    """Blocks of texts: the first one's position, and the features of each,
    as numbers that ``place`` gives the buckets it keeps. A block holds about
    ``size`` features, so that a step over it needs little memory."""
    kind = np.uint16 if place.max() < 1 << 16 else np.int32
    first, cols, held = 0, [], 0
    for i, text in enumerate(texts):
        found = place[present_buckets(text)]
        cols.append(found[found >= 0].astype(kind))
        held += len(cols[-1])
        if held >= size or i + 1 == len(texts):
            yield first, cols
            first, cols, held = i + 1, [], 0


def _row_sums(values: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``; run i has ``n[i]`` of them, maybe none."""
    sums, some = np.zeros(len(n)), n > 0
    if some.any():
        sums[some] = np.add.reduceat(values, (np.cumsum(n) - n)[some])
    return sums


@dataclass
class NgramModel:
    """A linear model: a weight for each n-gram bucket, and an intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, text: str | None) -> float:
        found = [b[self.weights[b] != 0] for b in ngram_buckets(text or "")]
        total = self.weights[distinct(np.concatenate(found))].sum() if found else 0.0
        return float(1 / (1 + np.exp(-np.clip(self.intercept + total, -500, 500))))

    def pack(self) -> bytes:
        """The model as bytes, without its zero weights."""
        used = np.flatnonzero(self.weights)
        return np.array([self.intercept, len(used)]).tobytes() + used.astype("<u4").tobytes() + self.weights[used].tobytes()

    @staticmethod
    def unpack(raw: bytes) -> NgramModel:
        intercept, n = np.frombuffer(raw, "<f8", 2)
        weights = np.zeros(1 << BITS, np.float32)
        weights[np.frombuffer(raw, "<u4", int(n), 16)] = np.frombuffer(raw, "<f4", int(n), 16 + 4 * int(n))
        return NgramModel(weights, float(intercept))


def fit_ngram_model(texts: list[str | None], labels: list[int], n_features: int = 30_000, smooth: float = 0.5,
                    penalty: float = 1e-4, steps: int = 300) -> NgramModel:
    """Fits the ratios, keeps the ``n_features`` n-grams that tell most, and
    weighs them by logistic regression. Without both labels, every score is
    the share of label 1 (one half without any row)."""
    toxic = np.array(labels, bool)
    size = 1 << BITS
    if toxic.all() or not toxic.any():
        share = (toxic.sum() + 0.5) / (len(toxic) + 1)
        return NgramModel(np.zeros(size, np.float32), float(np.log(share / (1 - share))))
    # Each text's n-grams are worked out twice, so that only those of one text are held at a time.
    yes, no = np.zeros(size, np.int32), np.zeros(size, np.int32)
    for text, side in zip(texts, toxic):
        (yes if side else no)[present_buckets(text)] += 1
    n_yes, n_no = toxic.sum(), (~toxic).sum()
    told = np.abs(yes / n_yes - no / n_no) / np.sqrt((yes + no + 1) / len(toxic))
    told[yes + no < 3] = 0
    best = np.argsort(-told)[:n_features]
    ratio = np.log((yes[best] + smooth) / (n_yes + 2 * smooth)) - np.log((no[best] + smooth) / (n_no + 2 * smooth))
    del told, yes, no
    place = np.full(size, -1, np.int32)
    place[best] = np.arange(len(best))
    blocks = [(np.concatenate(cols), np.array([len(c) for c in cols]), first) for first, cols in _feature_blocks(texts, place)]
    length = np.concatenate([_row_sums(ratio[col] ** 2, n) for col, n, _ in blocks])
    # Accelerated gradient steps; both classes count alike.
    target, weight = toxic.astype(float), np.where(toxic, 0.5 / n_yes, 0.5 / n_no)
    spread = length.max() / 4 + 1
    w, b = np.zeros(len(best)), 0.0
    ahead_w, ahead_b, t = w, b, 1.0
    for _ in range(steps):
        scaled, slope, slope_b = ratio * ahead_w, np.zeros(len(best)), 0.0
        for col, n, first in blocks:
            rows = slice(first, first + len(n))
            p = 1 / (1 + np.exp(-np.clip(_row_sums(scaled[col], n) + ahead_b, -30, 30)))
            error = weight[rows] * (p - target[rows])
            slope += np.bincount(col, np.repeat(error, n), len(best))
            slope_b += error.sum()
        new_w = ahead_w - (ratio * slope + penalty * ahead_w) / spread * 4
        new_b = ahead_b - slope_b
        t, before = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        ahead_w, ahead_b = new_w + (before - 1) / t * (new_w - w), new_b + (before - 1) / t * (new_b - b)
        w, b = new_w, new_b
    weights = np.zeros(size, np.float32)
    weights[best] = w * ratio
    return NgramModel(weights, float(b))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> bytes:
    """Fits the model on at most about ``max_rows`` labelled documents.

    ``docs`` holds doc_id and text, ``labels`` doc_id and toxic (0 or 1); rows
    without a label do not count. Returns the packed model.
    """
    rows = labelled_sample(docs, labels, "toxic", max_rows)
    return fit_in_one_task(rows, lambda texts, marks: fit_ngram_model(texts, marks).pack())


def toxicity_score(text: Column, model: bytes) -> Column:
    """Score between 0 and 1 of each whole text; null counts as empty."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fitted = NgramModel.unpack(model)
        for texts in batches:
            yield number_column(np.array([fitted.score(text.as_py()) for text in texts], np.float64))

    return score(text)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that learns from two thirds of
    the labels; the other third is marked ``held_out``."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, data_dir, "labels", ["doc_id", "toxic"])
    model = fit_toxicity(docs, labels.filter(~held_out("doc_id", 3, 1)))
    scored = docs.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
