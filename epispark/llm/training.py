"""Fitting small text models on a bounded number of labelled documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epispark.llm.wordbpe import column


def held_out(key: str, parts: int, part: int) -> Column:
    """Whether a key's checksum falls into one of ``parts`` equal parts."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts == part, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Texts and labels of about ``max_rows`` labelled documents at most.

    The choice depends on the ids alone, so that it is the same in every run.
    The chosen ids are few enough to send to every task; no text is shuffled
    to find them.
    """
    marked = labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    share = min(1.0, max_rows / max(1, marked.count()))
    chosen = marked.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    chosen = chosen.select("doc_id", F.col(label).cast("int").alias("label"))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")


def fit_in_one_task(rows: DataFrame, fit: Callable[[list, list], bytes]) -> bytes:
    """Runs ``fit(texts, labels)`` on an executor and returns the model's bytes.

    ``rows`` must be bounded, since one task holds them all. Without any row
    no task runs, and ``fit`` gets two empty lists.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sorted((r["doc_id"], r["text"] or "", r["label"]) for b in batches for r in b.to_pylist())
        yield pa.record_batch({"model": column([fit([r[1] for r in found], [r[2] for r in found])], pa.binary())})

    fitted = rows.repartition(1).mapInArrow(run, "model binary").first()
    return bytes(fitted["model"]) if fitted else fit([], [])
