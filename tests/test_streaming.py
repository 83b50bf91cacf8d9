"""Stream ingest equals the batch build, across a restart and re-deliveries."""

import datetime as dt

from pyspark.sql import functions as F

from epispark.operators import cleaning, incremental
from epispark.streaming.reports import REPORT_SCHEMA, ReportTables, start_report_stream

F_CUM = "sitrep__cumulative_confirmed_cases.csv"


def _rows():
    def t(d, h=0):
        return dt.datetime(2026, 5, d, h)

    return [
        (1, F_CUM, "Beni", None, "2026-05-01", "5", t(1)),
        (2, F_CUM, "beni", None, "2026-05-02", "6", t(2)),
        (3, F_CUM, "NA", None, "2026-05-02", "1", t(2)),
        (4, F_CUM, "Goma", None, "bad date", "1", t(3)),
        (5, F_CUM, "Beni", None, "2026-05-01", "8", t(9)),   # late correction of an old date
        (6, F_CUM, "Goma", None, "2026-05-03", "2", t(10)),
    ]


def test_stream_matches_batch_after_restart(spark, scratch):
    aliases = spark.createDataFrame([], "alias_row int, observed_name string, canonical_name string")
    rows = _rows()
    src = f"{scratch}/incoming"
    tables = ReportTables(f"{scratch}/tables")
    spark.createDataFrame(rows[:3], REPORT_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    spark.createDataFrame(rows[3:4], REPORT_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    start_report_stream(spark, src, aliases, tables).awaitTermination()
    # restart: a re-delivered line and the late ones
    spark.createDataFrame(rows[1:2] + rows[4:], REPORT_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    start_report_stream(spark, src, aliases, tables).awaitTermination()

    streamed = {(r.zone, r.date, r.metric): (r.value, r.report_id)
                for r in spark.read.parquet(tables.clean).collect()}
    batch = {(r.zone, r.date, r.metric): (r.value, r.report_id)
             for r in cleaning.ingest_reports(spark.createDataFrame(rows, REPORT_SCHEMA), aliases).collect()}
    assert streamed == batch
    assert streamed[("Beni", dt.date(2026, 5, 1), "cumulative_confirmed_cases")] == (8.0, 5)
    raw_ids = [r.report_id for r in spark.read.parquet(tables.raw).collect()]
    assert sorted(raw_ids) == [1, 2, 3, 4, 5, 6]
    held = {r.report_id: r.route for r in spark.read.parquet(tables.quarantine).collect()}
    assert held == {3: "no_zone", 4: "no_date"}


def test_upsert_status_and_rerun(spark):
    aliases = spark.createDataFrame([], "alias_row int, observed_name string, canonical_name string")
    rows = _rows()
    stored = cleaning.ingest_reports(spark.createDataFrame(rows[:4], REPORT_SCHEMA), aliases).drop("n_reports")
    batch = incremental.clean_batch(spark.createDataFrame(rows[4:], REPORT_SCHEMA), aliases)
    merged = incremental.upsert(stored, batch)
    status = {(r.zone, r.date.day): r.status for r in merged.collect()}
    assert status == {("Beni", 1): "updated", ("Beni", 2): "unchanged", ("Goma", 3): "inserted"}
    again = incremental.upsert(merged.drop("status"), batch)
    assert {r.status for r in again.collect()} == {"unchanged"}
    changed = incremental.new_since(stored, batch.select("zone", "date", "metric", "value"), "changed")
    assert changed.count() == 2
    late = incremental.new_since(stored, batch.select("zone", "date", "metric", "value"), "high_water")
    assert late.count() == 1


def test_merged_days_are_one_file_each(spark, scratch):
    from pathlib import Path

    from epispark.plans.incremental import merge_days

    # made-up clean rows: 40 zones on three days, delivered twice
    rows = spark.range(120).selectExpr("concat('Z', id DIV 3) AS zone", "date_add(DATE'2026-05-01', CAST(id % 3 AS INT)) AS date", "'m' AS metric",
                                       "CAST(id AS DOUBLE) AS value", "id AS report_id", "TIMESTAMP_NTZ'2026-05-09' AS ingested_at").repartition(4)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, False)
    try:
        merge_days(spark, f"{scratch}/clean", rows, f"{scratch}/work_1")
        merged = merge_days(spark, f"{scratch}/clean", rows.withColumn("report_id", F.col("report_id") + 1000), f"{scratch}/work_2")
    finally:
        spark.conf.unset(coalesce)
    assert {(r.status, r["count"]) for r in merged.groupBy("status").count().collect()} == {("updated", 120)}
    assert [len(list(day.glob("*.parquet"))) for day in Path(scratch, "clean").glob("date=*")] == [1, 1, 1]


def test_merge_replaces_only_touched_days_and_rerun_changes_nothing(spark, scratch):
    import datetime as dt
    import pathlib

    from epispark.plans.incremental import merge_batch

    # made-up report lines: two stored days, a batch correcting one old day and adding a new one
    schema = ("report_id bigint, source_file string, zone_raw string, province_raw string, report_date_raw string, "
              "value_raw string, ingested_at timestamp_ntz")
    aliases = spark.createDataFrame([], "alias_row int, observed_name string, canonical_name string")
    f = "sitrep__cumulative_confirmed_cases.csv"
    old = [(1, f, "Beni", None, "2026-05-01", "3", dt.datetime(2026, 5, 2)),
           (2, f, "Goma", None, "2026-05-02", "7", dt.datetime(2026, 5, 3))]
    new = [(3, f, "Beni", None, "2026-05-01", "4", dt.datetime(2026, 6, 1)),
           (4, f, "Beni", None, "2026-05-09", "9", dt.datetime(2026, 5, 10))]
    from epispark.operators.cleaning import ingest_reports

    table = f"{scratch}/clean"
    ingest_reports(spark.createDataFrame(old, schema), aliases).drop("n_reports") \
        .write.partitionBy("date").parquet(table)
    untouched_files = sorted(p.name for p in pathlib.Path(table, "date=2026-05-02").iterdir())
    first = {(r.zone, str(r.date)): (r.value, r.status) for r in
             merge_batch(spark, table, spark.createDataFrame(new, schema), aliases).collect()}
    assert first == {("Beni", "2026-05-01"): (4.0, "updated"), ("Goma", "2026-05-02"): (7.0, "unchanged"),
                     ("Beni", "2026-05-09"): (9.0, "inserted")}
    # the day the batch did not touch keeps its files
    assert sorted(p.name for p in pathlib.Path(table, "date=2026-05-02").iterdir()) == untouched_files
    again = {(r.zone, str(r.date)): (r.value, r.status) for r in
             merge_batch(spark, table, spark.createDataFrame(new, schema), aliases).collect()}
    assert {k: v for k, (v, _) in again.items()} == {k: v for k, (v, _) in first.items()}
    assert {s for _, s in again.values()} == {"unchanged"}
