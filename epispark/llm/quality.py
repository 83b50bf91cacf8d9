"""Quality scores by the votes of the nearest labelled documents.

A text becomes a bag of style terms: the shapes of its words, their endings
and signs, and how far it repeats words and phrases. A singular value
decomposition of labelled texts turns such bags into short latent vectors. The
labelled vectors go to every task, which compares all its documents with all
of them in blocks and weighs the labels of the nearest by their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epispark.llm.training import fit_in_one_task, held_out, labelled_sample
from epispark.llm.words import mix, shingles, word_bounds, word_hashes
from epispark.sources.tables import read_table

TERMS = 4096
MAX_TRAINING_ROWS = 6_000

# Classes of bytes: 1 lower case, 2 upper case, 3 digit, 4 beyond ASCII; signs stand for themselves.
_SHAPE = np.arange(256, dtype=np.uint64)
_SHAPE[ord("a"):ord("z") + 1], _SHAPE[ord("A"):ord("Z") + 1], _SHAPE[ord("0"):ord("9") + 1], _SHAPE[128:] = 1, 2, 3, 4


def style_terms(text: str) -> np.ndarray:
    """Counts of a text's style terms, in ``TERMS`` buckets."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    starts, ends = word_bounds(raw)
    if not len(starts):
        return np.bincount([0], minlength=TERMS).astype(np.float32)
    shape = _SHAPE[raw]
    first, last = shape[starts], shape[ends - 1]
    inner, before = shape[(starts + ends) // 2], shape[np.maximum(ends - 2, starts)]
    length = np.minimum(np.log2(ends - starts), 5).astype(np.uint64)
    words = word_hashes(raw, starts, ends)
    same = np.concatenate(([False], words[1:] == words[:-1]))
    runs = shingles(words, 3)
    _, at = np.unique(runs, return_index=True)
    again = np.ones(len(runs), bool)
    again[at] = False
    families = [first * 7 + last * 1009 + inner * 65537, last * 3 + before * 509 + length * 131071, length + 17, same + np.uint64(2), again + np.uint64(4)]
    counts = np.zeros(TERMS, np.float32)
    for i, family in enumerate(families):
        bucket = mix(family.astype(np.uint64) + np.uint64(i << 40)) >> np.uint64(52)
        # Each family counts alike, whatever the length of the text.
        counts += np.bincount(bucket.astype(np.int64), minlength=TERMS) / len(family)
    return np.sqrt(counts)


@dataclass
class NeighbourModel:
    """Latent vectors of labelled texts, and the way from terms to them."""

    weight: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int = 15

    def latent(self, terms: np.ndarray) -> np.ndarray:
        v = (terms * self.weight) @ self.basis
        return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-12)

    def score(self, texts: list[str | None], block: int = 256) -> np.ndarray:
        """Share of label 1 among each text's neighbours, by similarity."""
        out = np.full(len(texts), 0.5)
        if not len(self.labels):
            return out
        k = min(self.neighbours, len(self.labels))
        for i in range(0, len(texts), block):
            near = self.latent(np.stack([style_terms(t or "") for t in texts[i:i + block]])) @ self.vectors.T
            best = np.argpartition(-near, k - 1, axis=1)[:, :k]
            vote = np.maximum(np.take_along_axis(near, best, 1).astype(float), 1e-6) ** 8
            out[i:i + block] = (vote * self.labels[best]).sum(1) / vote.sum(1)
        return out

    def pack(self) -> bytes:
        out = BytesIO()
        np.savez(out, weight=self.weight, basis=self.basis, vectors=self.vectors, labels=self.labels)
        return out.getvalue()

    @staticmethod
    def unpack(raw: bytes) -> NeighbourModel:
        with np.load(BytesIO(raw)) as parts:
            return NeighbourModel(parts["weight"], parts["basis"], parts["vectors"], parts["labels"])


def fit_neighbours(texts: list[str | None], labels: list[int], size: int = 48) -> NeighbourModel:
    """Latent vectors of ``size`` numbers from labelled texts; without any, all scores are one half."""
    terms = np.stack([style_terms(t or "") for t in texts]) if texts else np.zeros((0, TERMS), np.float32)
    weight = np.log((1 + len(texts)) / (1 + (terms > 0).sum(0))).astype(np.float32) + 1
    # Eigenvectors of the terms' products are the right singular vectors.
    used = np.flatnonzero(terms.any(0))
    scaled = terms[:, used] * weight[used]
    _, found = np.linalg.eigh(scaled.T @ scaled) if len(used) else (None, np.zeros((0, 0)))
    basis = np.zeros((TERMS, min(size, len(used))), np.float32)
    basis[used] = found[:, ::-1][:, :size]
    model = NeighbourModel(weight, basis, np.zeros((0, size), np.float32), np.array(labels, np.float32))
    model.vectors = model.latent(terms)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> bytes:
    """Fits the model on at most about ``max_rows`` labelled documents.

    ``docs`` holds doc_id and text, ``labels`` doc_id and quality (0 or 1);
    rows without a label do not count. Returns the packed model, whose size
    ``max_rows`` bounds.
    """
    rows = labelled_sample(docs, labels, "quality", max_rows)
    return fit_in_one_task(rows, lambda texts, marks: fit_neighbours(texts, marks).pack())


def quality_score(text: Column, model: bytes) -> Column:
    """Score between 0 and 1 of each whole text; null counts as empty."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fitted = NeighbourModel.unpack(shared.value)
        for texts in batches:
            yield pd.Series(fitted.score(texts.tolist()))

    return score(text)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a model that learns from four fifths of
    the labels; the other fifth is marked ``held_out``."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, data_dir, "labels", ["doc_id", "quality"])
    model = fit_quality(docs, labels.filter(~held_out("doc_id", 5, 0)))
    scored = docs.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
