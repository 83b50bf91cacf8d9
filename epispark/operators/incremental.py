"""Incremental maintenance of the clean report table.

A batch of raw report lines is cleaned exactly like a full build and merged
into the stored clean table by key: a batch value wins when it arrived later
(ties to the greater report id), even for dates before the stored latest
date, so late corrections are not lost. Merging the same batch twice gives
the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epispark.operators.cleaning import ROUTE_VALID, clean_reports, latest_per_key

KEYS = ["zone", "date", "metric"]
VALUE_COLS = ["value", "report_id", "ingested_at"]


def clean_batch(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Valid batch lines reduced to their latest value per key."""
    return latest_valid(clean_reports(raw, aliases))


def latest_valid(clean: DataFrame) -> DataFrame:
    """Valid lines of ``clean_reports`` output reduced to their latest value per key."""
    return latest_per_key(clean.where(F.col("route") == ROUTE_VALID)).select(*KEYS, *VALUE_COLS)


def upsert(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a cleaned batch into the stored table; adds ``status``:
    ``inserted``, ``updated`` or ``unchanged``.

    Both hold a key once at most, so a key's two rows meet in one aggregate. A
    day's rows come out in one task, ready to be written as one file.
    """
    def side(df: DataFrame, own: str) -> DataFrame:
        return df.select(*KEYS, *[(F.col(c) if p == own else F.lit(None).cast(stored.schema[c].dataType)).alias(f"{p}_{c}") for p in "sb" for c in VALUE_COLS])

    both = side(stored, "s").union(side(batch, "b")).repartition("date")
    j = both.groupBy(*KEYS).agg(*[F.max(f"{p}_{c}").alias(f"{p}_{c}") for p in "sb" for c in VALUE_COLS])
    in_stored = F.col("s_report_id").isNotNull()
    in_batch = F.col("b_report_id").isNotNull()
    batch_wins = in_batch & (~in_stored | (F.struct("b_ingested_at", "b_report_id") > F.struct("s_ingested_at", "s_report_id")))
    def pick(c: str):
        return F.when(batch_wins, F.col(f"b_{c}")).otherwise(F.col(f"s_{c}")).alias(c)

    status = F.when(~in_stored, "inserted").when(batch_wins, "updated").otherwise("unchanged")
    return j.select(*KEYS, *[pick(c) for c in VALUE_COLS], status.alias("status"))


def new_since(stored: DataFrame, incoming: DataFrame, mode: str = "changed") -> DataFrame:
    """Incoming clean rows that change the stored table.

    ``high_water``: rows dated after the stored latest date only.
    ``changed``: rows whose key is new or whose value differs (null-safe),
    whatever their date.
    """
    if mode == "high_water":
        last = stored.agg(F.max("date")).scalar()
        return incoming.where(F.when(last.isNull(), F.lit(True)).otherwise(F.col("date") > last))
    cond = [incoming[k].eqNullSafe(stored[k]) for k in KEYS] + [incoming["value"].eqNullSafe(stored["value"])]
    return incoming.join(stored, cond, "left_anti")


def changed_records(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """What clean ``incoming`` rows would change in the stored table.

    One row per key that is ``new``, or ``modified`` to another value; a null
    differs from a number but not from another null. Rows of any date count.
    """
    old = stored.select(*KEYS, F.col("value").alias("old_value"), F.lit(True).alias("known"))
    both = incoming.select(*KEYS, F.col("value").alias("new_value")).join(old, KEYS, "left")
    changed = both.where(F.col("known").isNull() | ~F.col("old_value").eqNullSafe(F.col("new_value")))
    return changed.select(*KEYS, F.when(F.col("known"), "modified").otherwise("new").alias("change"), "old_value", "new_value")
