"""Exact de-duplication of texts by sorting their content.

Sampled splitters range-partition the normalised texts. Each task sorts its
range on disk if need be, so equal texts become neighbours, and comparing
neighbours in full tells where a run of copies begins. Texts with the same
first bytes are spread by a part of their digest, and copies of one text by
slots, so that neither has to fit into one task. Runs of one text in several
slots are joined afterwards, a row each. Everything runs in built-in functions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epispark.session import run_dir
from epispark.sources.sinks import write_table
from epispark.sources.tables import read_table

SLOTS = 64


def lower_ascii(text: Column) -> Column:
    """Lower-cases A-Z only. ``lower`` does that by itself in plain ASCII texts, and faster."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def exact_duplicates(docs: DataFrame, out_dir: str, keep: str = "smallest") -> DataFrame:
    """Groups of equal texts among ``docs`` (doc_id, text).

    Texts are equal when they are the same after lower-casing A-Z; a null text
    is empty. Returns a row per input row: doc_id, keep_id (the ``smallest`` or
    ``largest`` doc_id of its group), group_size, kept and text_sha256 of the
    normalised text. Rows that repeat an id count each; all of them are kept
    if their id is. Null ids lose to others and are kept only in a group that
    has no other. Other columns are ignored; an empty table gives no rows.
    Intermediate tables are written below ``out_dir``.
    """
    text = lower_ascii(F.coalesce(F.col("text").cast("string"), F.lit("")))
    rows = docs.select("doc_id", text.alias("norm")).select(
        "doc_id", "norm", F.sha2("norm", 256).alias("text_sha256"), F.substring("norm", 1, 16).alias("head"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).alias("slot")).withColumn("part", F.substring("text_sha256", 1, 4))
    # The window's keys are those of the ranges, so the sort follows without another shuffle.
    ranges = ["head", "part", "slot"]
    in_order = Window.partitionBy(*ranges).orderBy("norm")
    placed = rows.repartitionByRange(*ranges).withColumn("at", F.monotonically_increasing_id())
    begins = placed.withColumn("begins", ~F.col("norm").eqNullSafe(F.lag("norm").over(in_order)))
    # A run is named by the place of its first row.
    run = F.last(F.when(F.col("begins"), F.col("at")), ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    members = write_table(begins.select("doc_id", "text_sha256", run.alias("run")), f"{out_dir}/members")
    best = {"smallest": F.min, "largest": F.max}[keep]
    runs = members.groupBy("run", "text_sha256").agg(best("doc_id").alias("keep_id"), F.count("*").alias("n"))
    # A text has a run in each slot at most.
    groups = runs.groupBy("text_sha256").agg(best("keep_id").alias("keep_id"), F.sum("n").alias("group_size"), F.collect_list("run").alias("runs"))
    groups = write_table(groups.select(F.explode("runs").alias("run"), "keep_id", "group_size"), f"{out_dir}/groups")
    return members.join(groups, "run").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays, the newest id."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return exact_duplicates(docs, run_dir(spark, "document_copies"), keep="largest")


DOCUMENT_COPIES_SQL = """
WITH texts AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS norm
  FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(norm) AS text_sha256
FROM texts
WINDOW same AS (PARTITION BY norm)
"""
