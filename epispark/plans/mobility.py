"""Jobs over the mobility matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epispark.functions import plain_number
from epispark.operators import mobility
from epispark.operators.panel import static_lines
from epispark.plans import inputs, sqlparts
from epispark.sources import read_table

FLOW_COLUMNS = ["flow_id", "matrix_file", "flow_date", "row_pos", "col_pos", "origin_label", "destination_label", "cell_raw"]


def flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mobility_flows", FLOW_COLUMNS)


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape and completeness of every mobility matrix file."""
    return mobility.source_coverage(flows(spark, data_dir))


def mobility_daily_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated mobility edges with parsed values and canonical zone names."""
    return mobility.daily_edges(flows(spark, data_dir), inputs.aliases(spark, data_dir))


def inflow_from_active_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travellers into each zone per day, in all and from zones with active cases."""
    panel = inputs.zone_panel(spark, data_dir).where("cumulative_suspected_cases > 0")
    active = panel.select(F.col("date").alias("flow_date"), F.col("zone").alias("origin"), F.lit(True).alias("active"))
    edges = mobility_daily_edges(spark, data_dir).where("flow_date IS NOT NULL AND origin != destination")
    joined = edges.join(active, ["flow_date", "origin"], "left")
    found = joined.groupBy("flow_date", "kind", "destination").agg(
        F.sum("value").alias("total_inflow"), F.coalesce(F.sum(F.when(F.col("active"), F.col("value"))), F.lit(0.0)).alias("active_inflow"),
        F.count_distinct(F.when(F.col("active"), F.col("origin"))).alias("n_active_origins"))
    share = F.when(F.col("total_inflow") != 0, F.col("active_inflow") / F.col("total_inflow"))
    return found.select("flow_date", "kind", "destination", "total_inflow", "active_inflow", share.alias("active_share"), "n_active_origins")


def duplicate_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of twin copies of mobility values.

    Two kinds of twins are checked: the repeated lines of one zone in a
    static mobility file (compared with the zone's least value), and the cells
    of one static matrix whose origin and destination labels name the same
    pair of zones once copy markers are removed (compared with the first
    such cell). Each row reports the comparisons made, disagreements under
    NumPy's default closeness, and the largest difference.
    """
    from pyspark.sql import Window

    static = read_table(spark, data_dir, "static_metrics", ["source_file", "zone_label", "value_raw"])
    lines = static_lines(static.where(F.col("source_file").startswith("mobility__")), inputs.aliases(spark, data_dir))
    # Lines carry no position, so the least value stands for the zone, however the file is stored.
    w = Window.partitionBy("source_file", "zone").orderBy(F.col("value").asc_nulls_last())
    vec = lines.withColumn("b", F.first("value").over(w)).withColumn("_n", F.row_number().over(w)).where("_n > 1")
    vec = vec.select(F.col("source_file").alias("source"), F.lit("vector").alias("kind"), F.col("value").alias("a"), "b")
    cells = flows(spark, data_dir).where(F.col("matrix_file").contains("__static")).select(
        "matrix_file", "row_pos", "col_pos", mobility.label_name("origin_label").alias("o"),
        mobility.label_name("destination_label").alias("d"), plain_number("cell_raw").alias("value"),
    )
    wm = Window.partitionBy("matrix_file", "o", "d").orderBy("row_pos", "col_pos")
    mat = cells.withColumn("b", F.first("value").over(wm)).withColumn("_n", F.row_number().over(wm)).where("_n > 1")
    mat = mat.select(F.col("matrix_file").alias("source"), F.lit("matrix").alias("kind"), F.col("value").alias("a"), "b")
    checked = mobility.twin_agreement(vec.unionByName(mat), ["source", "kind"])
    sources = lines.select(F.col("source_file").alias("source"), F.lit("vector").alias("kind")).distinct().unionByName(
        cells.select(F.col("matrix_file").alias("source"), F.lit("matrix").alias("kind")).distinct()
    )
    out = sources.join(checked, ["source", "kind"], "left")
    return out.select(
        "source", "kind", F.coalesce("n_compared", F.lit(0)).alias("n_compared"),
        F.coalesce("n_disagree", F.lit(0)).alias("n_disagree"), "max_abs_diff",
        F.coalesce("agree", F.lit(True)).alias("agree"),
    )


# Reference SQL (DuckDB, over the tables as views of the same names).

SOURCE_COVERAGE_SQL = f"""WITH f AS (
  SELECT matrix_file, row_pos, col_pos, {sqlparts.plain_number('cell_raw')} IS NULL AS missing,
         {sqlparts.trim_ws('origin_label')} AS o, {sqlparts.trim_ws('destination_label')} AS d
  FROM mobility_flows),
per AS (SELECT matrix_file, count(DISTINCT row_pos) AS n_rows, count(DISTINCT col_pos) AS n_cols, count(*) AS n_cells,
               count(*) FILTER (WHERE missing) AS n_missing, count(DISTINCT o) AS n_origins,
               count(DISTINCT d) AS n_destinations
        FROM f GROUP BY matrix_file),
os AS (SELECT DISTINCT matrix_file, o AS l FROM f),
ds AS (SELECT DISTINCT matrix_file, d AS l FROM f),
diff AS (SELECT matrix_file, count(*) AS n FROM (
           (SELECT * FROM os EXCEPT SELECT * FROM ds) UNION ALL (SELECT * FROM ds EXCEPT SELECT * FROM os))
         GROUP BY matrix_file)
SELECT per.*, n_rows = n_cols AND coalesce(diff.n, 0) = 0 AS square, contains(matrix_file, '__static') AS is_static
FROM per LEFT JOIN diff USING (matrix_file)"""

MOBILITY_DAILY_EDGES_SQL = f"""{sqlparts.with_ctes("alias_lookup")},
valid AS (SELECT * FROM (
            SELECT flow_date, regexp_extract(matrix_file, 'mobility__(.*?)__', 1) AS kind, origin_label,
                   destination_label, {sqlparts.plain_number('cell_raw')} AS value
            FROM mobility_flows WHERE NOT contains(matrix_file, '__static'))
          WHERE value IS NOT NULL),
labels AS (SELECT DISTINCT l FROM (SELECT origin_label AS l FROM valid UNION ALL SELECT destination_label FROM valid)),
names AS (SELECT c.l, coalesce(a.alias_canonical, c.cleaned) AS name
          FROM (SELECT l, {sqlparts.clean_zone(sqlparts.label_name('l'))} AS cleaned FROM labels) c
          LEFT JOIN alias_lookup a ON a.alias_key = c.cleaned)
SELECT v.flow_date, v.kind, o.name AS origin, d.name AS destination, sum(v.value) AS value, count(*) AS n_cells
FROM valid v JOIN names o ON o.l = v.origin_label JOIN names d ON d.l = v.destination_label
GROUP BY v.flow_date, v.kind, o.name, d.name"""

INFLOW_FROM_ACTIVE_ZONES_SQL = f"""WITH edges AS ({MOBILITY_DAILY_EDGES_SQL}),
active AS (SELECT zone, date FROM ({sqlparts.with_ctes("zone_panel")} SELECT * FROM zone_panel) WHERE cumulative_suspected_cases > 0)
SELECT flow_date, kind, destination, sum(value) AS total_inflow, coalesce(sum(value) FILTER (zone IS NOT NULL), 0.0) AS active_inflow,
       coalesce(sum(value) FILTER (zone IS NOT NULL), 0.0) / nullif(sum(value), 0) AS active_share, count(DISTINCT zone) AS n_active_origins
FROM edges LEFT JOIN active ON zone = origin AND date = flow_date
WHERE flow_date IS NOT NULL AND origin <> destination GROUP BY ALL"""
