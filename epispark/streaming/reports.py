"""Streaming report ingest.

Raw report files are read as a stream. Each micro-batch, in
``foreachBatch``:

1. appends to the raw sink the lines whose ``report_id`` it does not hold
   yet (a re-delivered line is applied once, also after a restart);
2. appends lines without a zone or date to a quarantine table;
3. merges the valid lines into the clean table (latest arrival wins per
   zone, date and metric, late corrections included).

Every step is idempotent, so replaying a micro-batch after a failure gives
the same tables; the checkpoint makes progress survive a stop and restart.
The only stream state is the checkpoint offset log; de-duplication uses the
raw sink itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epispark.operators import incremental
from epispark.operators.cleaning import ROUTE_NO_DATE, ROUTE_NO_ZONE, clean_reports
from epispark.plans.incremental import merge_days
from epispark.sources.sinks import path_exists, write_table

REPORT_SCHEMA = (
    "report_id bigint, source_file string, zone_raw string, province_raw string, report_date_raw string, "
    "value_raw string, ingested_at timestamp_ntz"
)


@dataclass
class ReportTables:
    """Locations of the tables the stream maintains."""

    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/raw_reports"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def clean(self) -> str:
        return f"{self.root}/clean_reports"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def already_held(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The batch's report ids that ``stored`` already holds.

    The batch is normally the small side. Staged as files, its measured
    size is known to the planner, which broadcasts its ids as the build side
    of a semi join that streams the stored ids once (the stored table is not
    shuffled) when they fit the broadcast threshold, and falls back to a
    shuffle join otherwise. The result is at most the batch's size, and
    the batch is then anti-joined with it.
    """
    ids = batch.select("report_id").distinct()
    return stored.select("report_id").join(ids, "report_id", "left_semi").distinct()


def apply_batch(spark: SparkSession, batch: DataFrame, aliases: DataFrame, tables: ReportTables,
                on_clean=None, batch_id: int | None = None) -> None:
    """Apply one batch of raw lines to the raw, quarantine and clean tables.

    The batch is staged first (so its size is measured), then the lines
    not yet in the raw sink are cleaned, stored under the batch id and read
    back, so every later step sees the same rows. The raw sink is
    appended last: a replay after a failure finds the lines still missing
    there and repeats the (idempotent) quarantine and clean merges.
    """
    staged = f"{tables.root}/_batches/{batch_id if batch_id is not None else 'adhoc'}"
    batch.dropDuplicates(["report_id"]).write.mode("overwrite").parquet(f"{staged}_in")
    batch = spark.read.parquet(f"{staged}_in")
    clean = clean_reports(batch, aliases)
    if path_exists(spark, tables.raw):
        clean = clean.join(already_held(spark.read.parquet(tables.raw), batch), "report_id", "left_anti")
    clean = write_table(clean, staged)
    if clean.isEmpty():
        return
    held = clean.where(F.col("route").isin(ROUTE_NO_ZONE, ROUTE_NO_DATE)).select(
        "report_id", "source_file", "zone_raw", "province_raw", "report_date_raw", "value_raw", "ingested_at", "route"
    )
    if path_exists(spark, tables.quarantine):
        held = held.join(already_held(spark.read.parquet(tables.quarantine), held), "report_id", "left_anti")
    held.write.mode("append").parquet(tables.quarantine)
    new_clean = incremental.latest_valid(clean)
    # only the days this batch touches are read and replaced in the clean table
    merge_days(spark, tables.clean, new_clean, f"{staged}_merge")
    if on_clean is not None:
        on_clean(spark, new_clean, tables)
    clean.select(*batch.columns).write.mode("append").parquet(tables.raw)


def start_report_stream(spark: SparkSession, source_dir: str, aliases: DataFrame, tables: ReportTables,
                        files_per_batch: int = 1, on_clean=None):
    """Start the ingest stream over Parquet files in ``source_dir`` and
    process what is there now (``availableNow``); returns the query."""
    stream = (
        spark.readStream.schema(REPORT_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    )
    return (
        stream.writeStream.foreachBatch(lambda df, i: apply_batch(spark, df, aliases, tables, on_clean, i))
        .option("checkpointLocation", tables.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
