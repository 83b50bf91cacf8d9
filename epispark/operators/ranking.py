"""Positions and running sums over a whole table, worked out range by range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epispark.session import run_dir
from epispark.sources.sinks import write_table


def running_counts(df: DataFrame, order: list[Column], counts: dict[str, Column]) -> DataFrame:
    """Adds running sums of whole numbers over all rows in ``order``.

    ``counts`` gives each new column the number that a row adds to it; a null
    adds nothing. A column that adds 1 holds the row's position, from 1. Rows
    are dealt to tasks by ranges of the order and each range starts from the
    sums of the earlier ones, so no task sorts the whole table. Rows that tie
    get sums in any order among themselves. An empty table stays empty.
    """
    spark = df.sparkSession
    ranged = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    # Stored, so that a repeated task can't deal the rows out differently.
    stored = write_table(ranged, run_dir(spark, "running_counts"))
    # One short row for each range.
    sums = stored.groupBy("_range").agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(n) for n, c in counts.items())).orderBy("_range").collect()
    before, starts = [0] * len(counts), []
    for number, *own in sums:
        starts.append((number, before))
        before = [a + b for a, b in zip(before, own)]
    starts = F.broadcast(spark.createDataFrame(starts, "_range int, _before array<long>"))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    running = [(F.col("_before")[i] + F.coalesce(F.sum(c).over(within), F.lit(0))).cast("long").alias(n) for i, (n, c) in enumerate(counts.items())]
    return stored.join(starts, "_range").select(*df.columns, *running)
