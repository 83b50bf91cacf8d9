"""Incremental merge of new report lines into a stored clean table.

The clean table is stored partitioned by report date. A batch usually
touches a few days (late corrections may touch old ones), so a merge reads
only the stored days the batch touches (a semi join on the batch's dates,
which Spark turns into partition pruning) and replaces only those days with
a dynamic partition overwrite. The cost of a merge follows the batch, not
the size of the stored table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epispark.operators import incremental
from epispark.sources.sinks import path_exists, remove_own_path


def merge_days(spark: SparkSession, table_path: str, batch_clean: DataFrame, work: str) -> DataFrame:
    """Merge clean batch rows (one per zone, date and metric) into the
    date-partitioned table at ``table_path`` and return the merged rows of
    the touched days with their ``status``.

    The batch and the merged days are first written under ``work`` (a
    folder this call owns), so the overwrite never reads the table it
    replaces. Merging the same batch again rewrites the same rows.
    """
    table = table_path.rstrip("/")
    staged_batch, staged_result = f"{work}/batch", f"{work}/merged"
    batch_clean.write.mode("overwrite").parquet(staged_batch)
    batch = spark.read.schema(batch_clean.schema).parquet(staged_batch)
    if path_exists(spark, table):
        stored = spark.read.schema(batch_clean.schema).parquet(table)
        touched = stored.join(batch.select("date").distinct(), "date", "left_semi")
        merged = incremental.upsert(touched, batch)
    else:
        merged = batch.repartition("date").withColumn("status", F.lit("inserted"))
    merged.write.mode("overwrite").partitionBy("date").parquet(staged_result)
    result = spark.read.schema(merged.schema).parquet(staged_result).select(*merged.columns)
    (result.drop("status").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(table))
    remove_own_path(spark, staged_batch)
    return result


def merge_batch(spark: SparkSession, table_path: str, batch_raw: DataFrame, aliases: DataFrame,
                work_path: str | None = None) -> DataFrame:
    """Merge raw batch lines into the clean table stored at ``table_path``
    (partitioned by date), replacing only the days the batch touches.

    Returns the whole merged table with a ``status`` per key: ``inserted``
    or ``updated`` where the batch won, else ``unchanged``. Rerunning the
    same batch leaves the table unchanged.
    """
    work = work_path or f"{table_path.rstrip('/')}__merge_{uuid.uuid4().hex}"
    batch = incremental.clean_batch(batch_raw, aliases)
    changed = merge_days(spark, table_path, batch, work).select(*incremental.KEYS, "status")
    table = spark.read.schema(batch.schema).parquet(table_path).select(*batch.columns)
    return table.join(changed, incremental.KEYS, "left").withColumn(
        "status", F.coalesce("status", F.lit("unchanged")))
