"""Report tables over the zone panel and the serving tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epispark.operators import cleaning, geo, summaries
from epispark.operators.cleaning import ZONE_METRICS
from epispark.plans import geography, inputs, sqlparts
from epispark.sources import read_table


def epidemic_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """New confirmed and suspected cases summed over zones per date."""
    return inputs.zone_panel(spark, data_dir).groupBy("date").agg(
        F.sum("new_confirmed_cases").alias("new_confirmed"),
        F.sum("new_suspected_cases").alias("new_suspected"),
        F.count(F.lit(1)).alias("n_zones"),
    )


def cfr_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-fatality ratio per date from that day's reported cumulative counts."""
    agg = inputs.zone_panel(spark, data_dir).groupBy("date").agg(
        F.sum("cumulative_confirmed_deaths").alias("deaths"), F.sum("cumulative_confirmed_cases").alias("cases")
    )
    return agg.withColumn("cfr_pct", F.when(F.col("cases") != 0, 100.0 * F.col("deaths") / F.col("cases")))


def missingness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and share of every panel column, most missing first."""
    return summaries.missingness(inputs.zone_panel(spark, data_dir), ["zone", "date", *ZONE_METRICS])


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics of every panel metric."""
    return summaries.describe(inputs.zone_panel(spark, data_dir), ZONE_METRICS)


def describe_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quartiles of every panel metric, for very large panels."""
    return summaries.describe_approx(inputs.zone_panel(spark, data_dir), ZONE_METRICS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of panel metrics."""
    return summaries.correlations(inputs.zone_panel(spark, data_dir), ZONE_METRICS)


def collinear_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel metric pairs with |r| above 0.9, strongest first."""
    return summaries.collinear_pairs(correlation_matrix(spark, data_dir), 0.9)


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen equal-width bins per panel metric."""
    return summaries.histograms(inputs.zone_panel(spark, data_dir), ZONE_METRICS, 15)


def daily_mean_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean across zones per date of the main case and contact measures."""
    cols = ["cumulative_confirmed_cases", "new_confirmed_cases", "contacts_seen"]
    return inputs.zone_panel(spark, data_dir).groupBy("date").agg(*[F.avg(c).alias(f"mean_{c}") for c in cols])


def panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, date range and target coverage of the zone panel."""
    p = inputs.zone_panel(spark, data_dir)
    return p.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("zone").alias("n_zones"),
        F.count_distinct("date").alias("n_dates"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.avg(F.col("cumulative_confirmed_cases").isNotNull().cast("double")).alias("target_coverage"),
    )


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows left without proximity, mobility or population values, and
    zones that got at least one value from each."""
    p = inputs.zone_panel(spark, data_dir).select("zone", "date")
    edges = inputs.travel_edges(spark, data_dir)
    near = geo.nearest_active_zone(edges, geo.active_zones(inputs.zone_panel(spark, data_dir)))
    near = near.select(F.col("origin").alias("zone"), "date", "min_minutes_to_active_zone")
    static = inputs.static_panel(spark, data_dir)
    j = p.join(near, ["zone", "date"], "left").join(static, "zone", "left")
    groups = {
        "proximity": ["min_minutes_to_active_zone"],
        "mobility": ["outflow_20260524__static", "inflow_20260524__static"],
        "population": ["pop_count", "pop_density"],
    }
    aggs = []
    for name, cols in groups.items():
        has = F.coalesce(*[F.col(c) for c in cols]).isNotNull()
        aggs += [F.count_if(~has).alias(f"{name}_rows"), F.count_distinct(F.when(has, F.col("zone"))).alias(f"{name}_zones")]
    wide = j.agg(*aggs)
    stack = "stack(3, " + ", ".join(f"'{n}', {n}_rows, {n}_zones" for n in groups) + ")"
    return wide.select(F.expr(stack).alias("source", "rows_without", "zones_with")).select(
        "source", F.col("rows_without").cast("long"), F.col("zones_with").cast("long")
    )


def top_zones(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The zones with the highest latest cumulative confirmed count."""
    return summaries.top_k_latest(inputs.zone_panel(spark, data_dir), "cumulative_confirmed_cases", k)


def watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """All served zones by warning score with totals; fails on a score
    outside [0, 1]. The serving table has one row per zone, so the global
    ranking sorts a zone-sized table."""
    z = read_table(spark, data_dir, "zone_watch",
                   ["zscode", "zone", "province", "warning_score", "next7d_prob", "borders_neighbour", "updated"])
    summaries.within_unit_interval(z, ["warning_score", "next7d_prob"])
    w = Window.orderBy(F.desc_nulls_last("warning_score"), "zscode")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = z.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "zscode", "zone", "province", "warning_score", "next7d_prob", "borders_neighbour",
        F.count(F.lit(1)).over(whole).alias("n_zones"),
        F.first("updated").over(whole).alias("top_updated"),
    )
    return ranked


def lookup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lookup request answered with the matching served zone, ignoring
    case and padding; the smallest zscode wins several matches."""
    req = read_table(spark, data_dir, "zone_lookups", ["request_id", "requested_name"])
    z = read_table(spark, data_dir, "zone_watch",
                   ["zscode", "zone", "province", "next7d_prob", "warning_score", "pop_density", "healthsites"])
    best = z.groupBy(F.lower("zone").alias("_key")).agg(
        F.min_by(F.struct("zscode", "zone", "province", "next7d_prob", "warning_score", "pop_density", "healthsites"), "zscode").alias("m")
    )
    key = F.lower(F.regexp_replace("requested_name", r"^\s+|\s+$", ""))
    j = req.join(best, key == best["_key"], "left")
    return j.select(
        "request_id", "requested_name", F.col("m").isNotNull().alias("found"),
        "m.zscode", "m.zone", "m.province", "m.next7d_prob", "m.warning_score", "m.pop_density", "m.healthsites",
    )


def risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each served zone's warning band and the zone count per band."""
    z = read_table(spark, data_dir, "zone_watch", ["zscode", "zone", "warning_score"])
    banded = z.select("zscode", "zone", F.coalesce("warning_score", F.lit(0.0)).alias("score"),
                      cleaning.risk_band("warning_score").alias("band"))
    counts = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n_in_band"))
    return banded.join(counts, "band").select("zscode", "zone", "score", "band", "n_in_band")


# Reference SQL (DuckDB, over the tables as views of the same names).

EPIDEMIC_CURVE_SQL = f"""{sqlparts.with_ctes("zone_panel")}
SELECT date, sum(new_confirmed_cases) AS new_confirmed, sum(new_suspected_cases) AS new_suspected,
       count(*) AS n_zones
FROM zone_panel GROUP BY date"""

CFR_TREND_SQL = f"""{sqlparts.with_ctes("zone_panel")}
SELECT date, deaths, cases, 100.0 * deaths / nullif(cases, 0) AS cfr_pct
FROM (SELECT date, sum(cumulative_confirmed_deaths) AS deaths, sum(cumulative_confirmed_cases) AS cases
      FROM zone_panel GROUP BY date)"""

_PROFILE_COLUMNS = ["zone", "date"] + ZONE_METRICS

MISSINGNESS_PROFILE_SQL = f"""{sqlparts.with_ctes("zone_panel")},
n AS (SELECT {", ".join(f"count(*) - count({c}) AS {c}" for c in _PROFILE_COLUMNS)}, count(*) AS total
      FROM zone_panel),
u AS (UNPIVOT n ON {", ".join(_PROFILE_COLUMNS)} INTO NAME "column" VALUE n_null)
SELECT "column", n_null, round(100.0 * n_null / nullif(total, 0), 1) AS pct_null,
       CAST(row_number() OVER (ORDER BY n_null DESC, "column") AS INTEGER) AS rank
FROM u"""

DESCRIBE_COLUMNS_SQL = "\nUNION ALL\n".join(
    (f"{sqlparts.with_ctes('zone_panel')}\n" if i == 0 else "")
    + f"""SELECT '{c}' AS "column", count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, min({c}) AS min,
       quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75,
       max({c}) AS max FROM zone_panel"""
    for i, c in enumerate(ZONE_METRICS))

_PAIR_STATS = "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b, regr_count({b}, {a}) AS n_pairs, regr_sxy({b}, {a}) AS sxy,
       regr_sxx({b}, {a}) AS sxx, regr_syy({b}, {a}) AS syy FROM zone_panel"""
    for a in ZONE_METRICS for b in ZONE_METRICS)

CORRELATION_MATRIX_SQL = f"""{sqlparts.with_ctes("zone_panel")},
pairs AS ({_PAIR_STATS})
SELECT col_a, col_b, CASE WHEN n_pairs >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS r, n_pairs
FROM pairs"""

COLLINEAR_PAIRS_SQL = f"""{sqlparts.with_ctes("zone_panel")},
pairs AS ({_PAIR_STATS}),
corr AS (SELECT col_a, col_b, CASE WHEN n_pairs >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS r
         FROM pairs)
SELECT col_a, col_b, round(r, 3) AS r_rounded,
       CAST(row_number() OVER (ORDER BY abs(r) DESC, col_a, col_b) AS INTEGER) AS rank
FROM corr WHERE col_a < col_b AND abs(r) > 0.9"""

FEATURE_HISTOGRAMS_SQL = f"""{sqlparts.with_ctes("zone_panel")},
vals AS (UNPIVOT (SELECT {", ".join(ZONE_METRICS)} FROM zone_panel) ON {", ".join(ZONE_METRICS)}
         INTO NAME "column" VALUE v),
rng AS (SELECT "column", min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 15.0 AS width FROM vals GROUP BY 1),
binned AS (SELECT v."column", CASE WHEN r.hi = r.lo THEN 1 WHEN v.v = r.hi THEN 15
                                   ELSE least(CAST(floor((v.v - r.lo) / r.width) AS INTEGER) + 1, 15) END AS bin
           FROM vals v JOIN rng r USING ("column")),
counts AS (SELECT "column", bin, count(*) AS n FROM binned GROUP BY ALL)
SELECT r."column", CAST(b.bin AS INTEGER) AS bin, r.lo + (b.bin - 1) * r.width AS lower,
       r.lo + (b.bin - 1) * r.width + r.width AS upper, coalesce(c.n, 0) AS count
FROM rng r CROSS JOIN range(1, 16) b(bin) LEFT JOIN counts c ON c."column" = r."column" AND c.bin = b.bin"""

DAILY_MEAN_TREND_SQL = f"""{sqlparts.with_ctes("zone_panel")}
SELECT date, avg(cumulative_confirmed_cases) AS mean_cumulative_confirmed_cases,
       avg(new_confirmed_cases) AS mean_new_confirmed_cases, avg(contacts_seen) AS mean_contacts_seen
FROM zone_panel GROUP BY date"""

PANEL_SUMMARY_SQL = f"""{sqlparts.with_ctes("zone_panel")}
SELECT count(*) AS n_rows, count(DISTINCT zone) AS n_zones, count(DISTINCT date) AS n_dates,
       min(date) AS first_date, max(date) AS last_date,
       count(cumulative_confirmed_cases) / nullif(count(*), 0) AS target_coverage
FROM zone_panel"""

JOIN_COVERAGE_SQL = f"""{sqlparts.with_ctes("zone_panel", "static_panel")},
near AS ({geography.NEAREST_ACTIVE_ZONE_SQL}),
j AS (SELECT p.zone, n.min_minutes_to_active_zone AS prox, s.outflow_20260524__static AS outflow,
             s.inflow_20260524__static AS inflow, s.pop_count, s.pop_density
      FROM zone_panel p LEFT JOIN near n ON n.origin = p.zone AND n.date = p.date
      LEFT JOIN static_panel s ON s.zone = p.zone)
SELECT 'proximity' AS source, count(*) FILTER (WHERE prox IS NULL) AS rows_without,
       count(DISTINCT zone) FILTER (WHERE prox IS NOT NULL) AS zones_with FROM j
UNION ALL
SELECT 'mobility', count(*) FILTER (WHERE outflow IS NULL AND inflow IS NULL),
       count(DISTINCT zone) FILTER (WHERE outflow IS NOT NULL OR inflow IS NOT NULL) FROM j
UNION ALL
SELECT 'population', count(*) FILTER (WHERE pop_count IS NULL AND pop_density IS NULL),
       count(DISTINCT zone) FILTER (WHERE pop_count IS NOT NULL OR pop_density IS NOT NULL) FROM j"""

TOP_ZONES_SQL = f"""{sqlparts.with_ctes("zone_panel")},
latest AS (SELECT zone, date AS latest_date, cumulative_confirmed_cases AS latest_value
           FROM zone_panel WHERE cumulative_confirmed_cases IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY zone ORDER BY date DESC) = 1)
SELECT CAST(row_number() OVER (ORDER BY latest_value DESC, zone) AS INTEGER) AS rank, zone, latest_date, latest_value
FROM latest ORDER BY latest_value DESC, zone LIMIT 15"""

WATCHLIST_SQL = """WITH r AS (
  SELECT CAST(row_number() OVER (ORDER BY warning_score DESC NULLS LAST, zscode) AS INTEGER) AS rank, *
  FROM zone_watch)
SELECT rank, zscode, zone, province, warning_score, next7d_prob, borders_neighbour,
       (SELECT count(*) FROM zone_watch) AS n_zones, (SELECT updated FROM r WHERE rank = 1) AS top_updated
FROM r"""

LOOKUP_ZONES_SQL = f"""WITH m AS (
  SELECT l.request_id, w.zscode, w.zone, w.province, w.next7d_prob, w.warning_score, w.pop_density, w.healthsites
  FROM zone_lookups l JOIN zone_watch w ON lower({sqlparts.trim_ws('l.requested_name')}) = lower(w.zone)
  QUALIFY row_number() OVER (PARTITION BY l.request_id ORDER BY w.zscode) = 1)
SELECT l.request_id, l.requested_name, m.request_id IS NOT NULL AS found, m.zscode, m.zone, m.province,
       m.next7d_prob, m.warning_score, m.pop_density, m.healthsites
FROM zone_lookups l LEFT JOIN m USING (request_id)"""

RISK_BANDS_SQL = """WITH b AS (
  SELECT zscode, zone, coalesce(warning_score, 0.0) AS score,
         CASE WHEN coalesce(warning_score, 0.0) >= 0.8 THEN 4 WHEN coalesce(warning_score, 0.0) >= 0.6 THEN 3
              WHEN coalesce(warning_score, 0.0) >= 0.4 THEN 2 WHEN coalesce(warning_score, 0.0) >= 0.2 THEN 1
              ELSE 0 END AS band
  FROM zone_watch)
SELECT zscode, zone, score, band, count(*) OVER (PARTITION BY band) AS n_in_band FROM b"""
