"""Cleans a document table for training, in stages that write what they keep.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame. All but the
last return the columns of the documents they got; ``run`` writes each result
as Parquet below the session's shared work folder and reads it for the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epispark.llm import exact_dedup, ngram_join, packing, pii, toxicity
from epispark.llm.wordbpe import default_tokenizer
from epispark.session import run_dir
from epispark.sources.sinks import write_table
from epispark.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents whose toxicity is below 0.7, by a model fitted on all labels."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels", ["doc_id", "toxic"]))
    return docs.filter(toxicity.toxicity_score(F.col("text"), model) < 0.7)


def _one_of_each(docs: DataFrame, out_dir: str, group: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """One row of each group: the one with the smallest id, any one of several.

    Rows get numbers of their own, since ids may be null or repeat. ``group``
    takes these as doc_id, with the texts, and returns doc_id and group_id.
    """
    number = "row"
    while number in docs.columns:
        number += "_"
    numbered = write_table(docs.withColumn(number, F.monotonically_increasing_id()), f"{out_dir}/numbered")
    groups = group(numbered.select(F.col(number).alias("doc_id"), "text")).withColumnRenamed("doc_id", "at")
    ids = groups.join(numbered.select(F.col(number).alias("at"), F.col("doc_id").cast("long").alias("id")), "at")
    first = ids.groupBy("group_id").agg(F.min_by("at", F.coalesce("id", F.lit(2**63 - 1))).alias(number))
    # The others are few and stored, so Spark knows their size and need not shuffle the texts to leave them out.
    others = write_table(ids.join(first, "group_id").filter(F.col("at") != F.col(number)).select(F.col("at").alias(number)), f"{out_dir}/others")
    return numbered.join(others, number, "left_anti").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the smallest id of all documents with the same text."""
    out = run_dir(spark, "drop_copies")
    return _one_of_each(docs, out, lambda rows: exact_dedup.exact_duplicates(rows, out).select("doc_id", F.col("keep_id").alias("group_id")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the smallest id of each group of near copies."""
    out = run_dir(spark, "drop_near_copies")
    return _one_of_each(docs, out, lambda rows: ngram_join.near_copies(rows, out).select("doc_id", F.col("component_id").alias("group_id")))


def redact_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces private data in the texts by its kind in brackets."""
    # The columns travel in a struct, out of the way of those that the search adds.
    given = docs.select("text", F.struct(*docs.columns).alias("given"))
    found = pii.find_private(given, pii.fit_spans(docs, run_dir(spark, "redact_private_data")))
    columns = [pii.redact(F.col("text"), F.col("spans")).alias("text") if c == "text" else F.col("given")[c].alias(c) for c in docs.columns]
    redacted = found.select(*columns)
    return redacted.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else redacted


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into windows of 2048."""
    return packing.pack_documents(docs, default_tokenizer(), end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_copies", drop_near_copies),
    ("private_data", redact_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    out = run_dir(spark, "corpus_pipeline")
    for i, (name, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{out}/{i}_{name}")
    return docs
