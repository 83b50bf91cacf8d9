"""Results that must not depend on how tables are stored or on other runs."""

from pyspark.sql import functions as F

from epispark.plans import mobility


def test_twins_agree_whatever_the_file_layout(spark, small_dir, scratch):
    for name in ("zone_aliases", "mobility_flows"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{scratch}/a/{name}.parquet")
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{scratch}/b/{name}.parquet")
    static = spark.read.parquet(f"{small_dir}/static_metrics.parquet")
    # One zone with four made-up values, of which one is missing.
    twins = static.limit(1).drop("source_file", "zone_label", "value_raw").crossJoin(spark.createDataFrame(
        [("mobility__made_up__static.csv", "Beni", v) for v in ("13", "10", None, "11")], "source_file string, zone_label string, value_raw string"))
    rows = static.unionByName(twins.select(static.columns)).withColumn("value_raw", F.col("value_raw").cast("string"))
    rows.coalesce(1).orderBy("value_raw").write.parquet(f"{scratch}/a/static_metrics.parquet")
    rows.coalesce(1).orderBy(F.desc("value_raw")).write.parquet(f"{scratch}/b/static_metrics.parquet")
    found = [sorted(mobility.duplicate_column_check(spark, f"{scratch}/{order}").collect()) for order in "ab"]
    assert found[0] == found[1]
    made_up = next(r for r in found[0] if "made_up" in r.source)
    assert (made_up.n_compared, made_up.n_disagree, made_up.max_abs_diff) == (2, 2, 3.0)
