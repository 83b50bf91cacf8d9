"""Sinks: headed CSV export, versioned table replacement and database sync."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Full refresh of the Parquet table at ``path``; returns the stored table.

    The table is read back with the schema it was written with, so an empty
    result (no data files) still reads, and columns keep their order when
    some are partition columns.
    """
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def export_csv(df: DataFrame, path: str, order: list[str]) -> None:
    """Headed CSV folder with rows globally sorted by ``order``.

    A range-partitioned sort keeps the order across part files (part
    ``i`` holds smaller keys than part ``i+1``); nulls are empty fields.
    """
    df.orderBy(*order).write.mode("overwrite").option("header", True).option("nullValue", "") \
        .option("emptyValue", "").csv(path)


def replace_table(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet table at ``path`` with ``df``, which may read it.

    The new rows are first written to a staging folder, then copied over the
    table, so the table is never read while it is overwritten.
    """
    staging = f"{path.rstrip('/')}__staging_{uuid.uuid4().hex}"
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(staging)
    fresh = spark.read.parquet(staging)
    w2 = fresh.write.mode("overwrite")
    if partition_by:
        w2 = w2.partitionBy(*partition_by)
    w2.parquet(path)
    remove_own_path(spark, staging)


def publish_table(df: DataFrame, path: str, key_prefix: tuple[str, ...] = ("health_zone", "date")) -> str:
    """Full refresh of a serving table kept as Parquet at ``path``.

    When a table exists whose column names equal the frame's and start with
    the key columns, it is truncated and refilled: the rows are replaced and
    the stored column types are kept (the new rows are cast to them).
    Otherwise the table is created, or recreated with the frame's schema.
    Only the stored schema is read, never its rows, so the overwrite does
    not read the path it replaces. Returns ``created``, ``truncated`` or
    ``recreated``.
    """
    spark = df.sparkSession
    cols = [c.lower() for c in df.columns]
    stored = spark.read.parquet(path).schema if path_exists(spark, path) else None
    same = (stored is not None and [f.name.lower() for f in stored.fields] == cols
            and tuple(cols[: len(key_prefix)]) == key_prefix)
    if same:
        df = df.select(*[df[c].cast(f.dataType).alias(f.name) for c, f in zip(df.columns, stored.fields)])
    df.write.mode("overwrite").parquet(path)
    return "created" if stored is None else ("truncated" if same else "recreated")


def sync_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
               key_prefix: tuple[str, ...] = ("health_zone", "date")) -> str:
    """Full refresh of a database table over JDBC.

    When the existing table's column list equals the frame's (and starts with
    the key columns) it is truncated and refilled, keeping its definition;
    otherwise it is dropped and recreated. Spark's JDBC overwrite is not
    atomic: readers can see an empty table during the refresh. Returns the
    action taken: ``created``, ``truncated`` or ``recreated``.
    """
    spark = df.sparkSession
    props = dict(properties or {})
    try:
        existing = spark.read.jdbc(url, table, properties=props).columns
    except Exception:
        existing = None
    cols = [c.lower() for c in df.columns]
    same = existing is not None and [c.lower() for c in existing] == cols and tuple(cols[: len(key_prefix)]) == key_prefix
    action = "created" if existing is None else ("truncated" if same else "recreated")
    w = df.write.mode("overwrite").option("batchsize", 10000)
    if same:
        w = w.option("truncate", "true")
    w.jdbc(url, table, properties=props)
    return action
