"""Bulk landing of discovered CSV files as all-text Parquet tables."""

from __future__ import annotations

import csv
import io
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def discover_csv(spark: SparkSession, roots: list[str]) -> list[str]:
    """Every ``*.csv`` file under the roots (recursive), sorted."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for root in roots:
        p = jvm.org.apache.hadoop.fs.Path(root)
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            continue
        it = fs.listFiles(p, True)
        while it.hasNext():
            st = it.next()
            name = st.getPath().toString()
            if name.lower().endswith(".csv") and not st.getPath().getName().startswith(("_", ".")):
                found.append(name)
    return sorted(found)


def repair_header(cells: list[str]) -> list[str]:
    """Blank first header -> ``row_name``, other blanks -> ``column_N``
    (1-based position); repeated names get ``_2``, ``_3``..."""
    out, seen = [], {}
    for i, c in enumerate(cells):
        name = (c or "").strip().lstrip("﻿")
        if not name:
            name = "row_name" if i == 0 else f"column_{i + 1}"
        base, k = name, seen.get(name.lower(), 0)
        if k:
            name = f"{base}_{k + 1}"
            while name.lower() in seen:
                k += 1
                name = f"{base}_{k + 1}"
        seen[base.lower()] = k + 1
        seen.setdefault(name.lower(), 1)
        out.append(name)
    return out


def table_name(path: str, root: str) -> str:
    """Table name from the path below the root: lower case, non-alphanumerics
    as underscores, without the ``.csv`` suffix."""
    rel = path[len(root):] if path.startswith(root) else path.rsplit("/", 1)[-1]
    rel = re.sub(r"\.csv$", "", rel.strip("/"), flags=re.IGNORECASE)
    return re.sub(r"[^0-9a-z]+", "_", rel.lower()).strip("_") or "table"


def land_csv(spark: SparkSession, path: str) -> DataFrame:
    """One CSV file as an all-text DataFrame with a repaired header."""
    first = spark.read.text(path).first()
    line = first[0] if first else ""
    cells = next(csv.reader(io.StringIO(line))) if line else []
    names = repair_header(cells)
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return spark.read.schema(schema).option("header", True).option("enforceSchema", True) \
        .option("multiLine", True).option("escape", '"').csv(path)


def _strip_scheme(path: str) -> str:
    return re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:", "", path).replace("//", "/")


def bulk_import_csv(spark: SparkSession, roots: list[str], out_dir: str) -> DataFrame:
    """Land every discovered CSV under ``roots`` as a Parquet table in
    ``out_dir`` and return the catalogue: table, source path, row and column
    counts and column names. Each file is one distributed read and write."""
    rows = []
    for root in roots:
        base = _strip_scheme(root.rstrip("/"))
        for path in discover_csv(spark, [root]):
            name = table_name(_strip_scheme(path), base)
            df = land_csv(spark, path)
            target = f"{out_dir.rstrip('/')}/{name}"
            df.write.mode("overwrite").parquet(target)
            n = spark.read.parquet(target).count()
            rows.append((name, path, n, len(df.columns), df.columns))
    schema = "table_name string, source_path string, n_rows bigint, n_cols int, columns array<string>"
    return spark.createDataFrame(rows, schema)
