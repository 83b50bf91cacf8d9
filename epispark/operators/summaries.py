"""Column profiles and report tables: missingness, descriptive statistics,
correlations, histograms, coverage and ranked lists.

Wide profiles are computed in one aggregate pass over the table and then
unpivoted with ``stack``; per-column work is grouped by column name after an
unpivot, so every column is profiled in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unpivot_values(df: DataFrame, cols: list[str], keep_nulls: bool = False) -> DataFrame:
    """(column, value) rows for the numeric columns ``cols``."""
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols])).alias("cv")
    ).select("cv.column", "cv.value")
    return long if keep_nulls else long.where(F.col("value").isNotNull())


def missingness(df: DataFrame, cols: list[str]) -> DataFrame:
    """Null count, percentage (1 decimal) and rank (most nulls first)."""
    n = F.count(F.lit(1))
    wide = df.agg(n.alias("_n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stack = "stack({}, {})".format(len(cols), ", ".join(f"'{c}', `{c}`" for c in cols))
    long = wide.select("_n", F.expr(stack).alias("column", "n_null"))
    pct = F.round(F.try_divide(F.col("n_null") * 100.0, F.col("_n")), 1)
    # one row per column: the ranking window covers a handful of rows
    rank = F.row_number().over(Window.orderBy(F.desc("n_null"), "column"))
    return long.select("column", F.col("n_null").cast("long").alias("n_null"), pct.alias("pct_null"), rank.cast("int").alias("rank"))


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max."""
    long = unpivot_values(df, cols)
    stats = long.groupBy("column").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"),
        F.max("value").alias("max"),
    )
    base = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    out = base.join(stats, "column", "left")
    return out.select(
        "column", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean", "std", "min",
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"), "max",
    )


def describe_approx(df: DataFrame, cols: list[str], accuracy: int = 10000) -> DataFrame:
    """Exact count, min and max with sketch-based quartiles (bounded memory
    per column, mergeable across tasks)."""
    long = unpivot_values(df, cols)
    stats = long.groupBy("column").agg(
        F.count("value").alias("count"),
        F.min("value").alias("min"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("q"),
        F.max("value").alias("max"),
    )
    base = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    out = base.join(stats, "column", "left")
    return out.select(
        "column", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "min",
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"), "max",
    )


def correlations(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r of every ordered pair over rows where both are present.

    One aggregate computes the co-moments of each unordered pair; the
    mirrored pair reuses the same number so r(a, b) = r(b, a) exactly.
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        aggs += [
            F.regr_count(y, x).alias(f"n{i}"), F.regr_sxy(y, x).alias(f"sxy{i}"),
            F.regr_sxx(y, x).alias(f"sxx{i}"), F.regr_syy(y, x).alias(f"syy{i}"),
        ]
    wide = df.agg(*aggs)
    rows = []
    for i, (a, b) in enumerate(pairs):
        n = F.coalesce(F.col(f"n{i}"), F.lit(0)).cast("long")
        sxx, syy, sxy = F.col(f"sxx{i}"), F.col(f"syy{i}"), F.col(f"sxy{i}")
        r = F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
        rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r.alias("r"), n.alias("n_pairs")))
        if a != b:
            rows.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), r.alias("r"), n.alias("n_pairs")))
    return wide.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


def collinear_pairs(corr: DataFrame, limit: float = 0.9) -> DataFrame:
    """Upper-triangle pairs with |r| above ``limit``, strongest first."""
    strong = corr.where((F.col("col_a") < F.col("col_b")) & (F.abs("r") > limit))
    rank = F.row_number().over(Window.orderBy(F.desc(F.abs("r")), "col_a", "col_b"))
    return strong.select("col_a", "col_b", F.round("r", 3).alias("r_rounded"), rank.cast("int").alias("rank"))


def histograms(df: DataFrame, cols: list[str], bins: int = 15) -> DataFrame:
    """Equal-width bin counts per column, empty bins included; the max falls
    in the last bin and a constant column puts everything in bin 1."""
    long = unpivot_values(df, cols)
    stats = long.groupBy("column").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    stats = stats.withColumn("width", (F.col("hi") - F.col("lo")) / bins)
    # one row per column: the broadcast side is bounded by the column list
    binned = long.join(F.broadcast(stats), "column").withColumn(
        "bin",
        F.when(F.col("width") == 0, F.lit(1)).otherwise(
            F.least(F.floor((F.col("value") - F.col("lo")) / F.col("width")) + 1, F.lit(bins))
        ).cast("int"),
    )
    counts = binned.groupBy("column", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select("column", "lo", "width", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, ["column", "bin"], "left")
    lower = F.col("lo") + (F.col("bin") - 1) * F.col("width")
    return out.select(
        "column", F.col("bin").cast("int").alias("bin"), lower.alias("lower"), (lower + F.col("width")).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def top_k_latest(panel: DataFrame, col: str, k: int = 15) -> DataFrame:
    """The k zones with the largest latest non-null value, ties by zone."""
    latest = panel.where(F.col(col).isNotNull()).groupBy("zone").agg(
        F.max("date").alias("latest_date"), F.max_by(col, "date").alias("latest_value")
    )
    top = latest.orderBy(F.desc("latest_value"), "zone").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("latest_value"), "zone"))
    return top.select(rank.cast("int").alias("rank"), "zone", "latest_date", "latest_value")


def within_unit_interval(df: DataFrame, cols: list[str]) -> None:
    """Fail when a non-null value of ``cols`` lies outside [0, 1]."""
    bad = df.where(F.exists(F.array(*[F.col(c) for c in cols]), lambda v: (v < 0) | (v > 1))).limit(1).count()
    if bad:
        raise ValueError(f"a value of {cols} lies outside [0, 1]")
