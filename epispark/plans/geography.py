"""Jobs over travel times, proximity and the geography."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epispark.operators import cleaning, geo
from epispark.plans import inputs, sqlparts
from epispark.sources import read_table


def repair_travel_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travel-time cells labelled by canonical row names, duplicates dropped."""
    return inputs.travel_edges(spark, data_dir)


def nearest_active_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and matrix zone, the shortest time to another active zone."""
    edges = inputs.travel_edges(spark, data_dir)
    active = geo.active_zones(inputs.zone_panel(spark, data_dir))
    return geo.nearest_active_zone(edges, active)


def travel_time_to_epicenter(spark: SparkSession, data_dir: str, epicenter: str | None = None) -> DataFrame:
    """Minutes from every zone to the epicenter (default: the zone with the
    most report lines)."""
    edges = inputs.travel_edges(spark, data_dir)
    epicenter = epicenter or inputs.default_epicenter(spark, data_dir)
    return geo.travel_time_to(edges, epicenter)


def unmatched_active_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active zones per day that the travel-time matrix lacks."""
    edges = inputs.travel_edges(spark, data_dir)
    active = geo.active_zones(inputs.zone_panel(spark, data_dir))
    return geo.unmatched_active_zones(edges, active)


def build_alias_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known spellings of zones and provinces, from the alias table and the map."""
    places = read_table(spark, data_dir, "health_zones", ["zone_name", "province"])
    return cleaning.combined_aliases(inputs.aliases(spark, data_dir), places)


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geography dimension from the map features."""
    return inputs.geography(spark, data_dir)


def resolve_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct trimmed report place name resolved to a geography id."""
    keys = geo.geography_keys(inputs.geography(spark, data_dir), prefer="province")
    raw = read_table(spark, data_dir, "case_reports", ["zone_raw"]).where(F.col("zone_raw").isNotNull())
    places = raw.select(F.regexp_replace("zone_raw", r"^\s+|\s+$", "").alias("place")).groupBy("place").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    out = geo.resolve_names(places, "place", keys, "geog_id", "matched")
    return out.select("place", "geog_id", "matched", "n_rows")


def enrich_zone_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map features with their served score, probability, border flag and
    density, plus a JSON properties object; geometry passed through."""
    feats = read_table(spark, data_dir, "health_zones", ["zscode", "zone_name", "province", "geometry_json"])
    watch = read_table(spark, data_dir, "zone_watch",
                       ["zscode", "warning_score", "next7d_prob", "borders_neighbour", "pop_density"])
    j = feats.join(watch, "zscode", "left")
    props = F.to_json(
        F.struct("zone_name", "province", "warning_score", "next7d_prob", "borders_neighbour", "pop_density"),
        {"ignoreNullFields": "false"},
    )
    return j.select(
        "zscode", "zone_name", "warning_score", "next7d_prob", "borders_neighbour", "pop_density",
        props.alias("properties_json"), "geometry_json",
    )


def province_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily province and national new confirmed totals copied to each zone."""
    feats = read_table(spark, data_dir, "health_zones", ["zone_name", "province", "feature_pos"])
    zp = geo.zone_provinces(feats, inputs.aliases(spark, data_dir))
    return geo.province_rollup(inputs.zone_panel(spark, data_dir), zp)


# Reference SQL (DuckDB, over the tables as views of the same names).

REPAIR_TRAVEL_LABELS_SQL = f"""{sqlparts.with_ctes("travel_edges")}
SELECT * FROM travel_edges"""

NEAREST_ACTIVE_ZONE_SQL = f"""{sqlparts.with_ctes("travel_edges", "active_zones")},
origins AS (SELECT DISTINCT origin FROM travel_edges),
act AS (SELECT date, zone FROM active_zones WHERE zone IN (SELECT origin FROM origins)),
n_act AS (SELECT date, count(*) AS n_active FROM act GROUP BY date),
best AS (SELECT a.date, e.origin, min(e.minutes) AS m FROM travel_edges e JOIN act a ON a.zone = e.destination
         WHERE e.minutes >= 0 AND e.origin <> e.destination GROUP BY a.date, e.origin)
SELECT n.date, o.origin, b.m AS min_minutes_to_active_zone, n.n_active
FROM n_act n CROSS JOIN origins o LEFT JOIN best b ON b.date = n.date AND b.origin = o.origin"""

EPICENTER_SQL = """(SELECT zone FROM clean_reports WHERE zone IS NOT NULL AND route <> 'national'
                    GROUP BY zone ORDER BY count(*) DESC, zone LIMIT 1)"""

TRAVEL_TIME_TO_EPICENTER_SQL = f"""{sqlparts.with_ctes("travel_edges", "clean_reports")}
SELECT origin, destination AS epicenter, minutes FROM travel_edges WHERE destination = {EPICENTER_SQL}"""

UNMATCHED_ACTIVE_ZONES_SQL = f"""{sqlparts.with_ctes("travel_edges", "active_zones")},
matched AS (SELECT date, count(*) AS n FROM active_zones WHERE zone IN (SELECT origin FROM travel_edges) GROUP BY date)
SELECT a.date, a.zone, coalesce(m.n, 0) AS n_matched
FROM active_zones a LEFT JOIN matched m USING (date)
WHERE a.zone NOT IN (SELECT origin FROM travel_edges)"""

DIM_GEOGRAPHY_SQL = f"""WITH f AS (
  SELECT {sqlparts.trim_ws('zone_name')} AS name, {sqlparts.trim_ws('province')} AS prov,
         {sqlparts.trim_ws('zscode')} AS code, feature_pos
  FROM health_zones),
ok AS (SELECT * FROM f WHERE name <> '' AND prov <> '' AND code <> '')
SELECT 'national:NATIONAL' AS geog_id, 'national' AS geog_level, 'NATIONAL' AS geog_name, '' AS province_name,
       '' AS zscode, '' AS parent_geog_id, 1 AS sort_order
UNION ALL
SELECT 'province:' || prov, 'province', prov, prov, '', 'national:NATIONAL',
       CAST(row_number() OVER (ORDER BY min(feature_pos), prov) AS INTEGER)
FROM ok GROUP BY prov
UNION ALL
SELECT 'zone:' || code, 'zone', name, prov, code, 'province:' || prov, CAST(feature_pos AS INTEGER) FROM ok"""

def geography_keys_sql(prefer: str = "province") -> str:
    """CTEs ``exact_keys`` and ``nocase_keys``: name keys of the geography
    resolved to one id, national first, then the preferred level."""
    prov, zone = (1, 2) if prefer == "province" else (2, 1)
    return f"""geography AS ({DIM_GEOGRAPHY_SQL}),
geo_keys AS (
  SELECT geog_name AS key, geog_id, 0 AS tier, 0 AS ord FROM geography WHERE geog_level = 'national'
  UNION ALL SELECT geog_name, geog_id, {prov}, sort_order FROM geography WHERE geog_level = 'province'
  UNION ALL SELECT geog_name || ' (province)', geog_id, {prov}, sort_order FROM geography WHERE geog_level = 'province'
  UNION ALL SELECT geog_name, geog_id, {zone}, sort_order FROM geography WHERE geog_level = 'zone'
  UNION ALL SELECT geog_name || ' (' || province_name || ')', geog_id, {zone}, sort_order FROM geography
            WHERE geog_level = 'zone'),
exact_keys AS (SELECT key, arg_min(geog_id, (tier, ord)) AS geog_id FROM geo_keys GROUP BY key),
nocase_keys AS (SELECT lower(key) AS lkey, arg_min(geog_id, (tier, ord)) AS geog_id FROM geo_keys GROUP BY lower(key))"""


GEOGRAPHY_KEYS_SQL = geography_keys_sql("province")

RESOLVE_GEOGRAPHY_SQL = f"""WITH {GEOGRAPHY_KEYS_SQL},
places AS (SELECT {sqlparts.trim_ws('zone_raw')} AS place, count(*) AS n_rows FROM case_reports
           WHERE zone_raw IS NOT NULL GROUP BY 1)
SELECT p.place, coalesce(e.geog_id, n.geog_id) AS geog_id,
       CASE WHEN e.geog_id IS NOT NULL THEN 'exact' WHEN n.geog_id IS NOT NULL THEN 'nocase' ELSE 'none' END AS matched,
       p.n_rows
FROM places p LEFT JOIN exact_keys e ON e.key = p.place LEFT JOIN nocase_keys n ON n.lkey = lower(p.place)"""

ENRICH_ZONE_FEATURES_SQL = """SELECT h.zscode, h.zone_name, w.warning_score, w.next7d_prob, w.borders_neighbour, w.pop_density,
       to_json({'zone_name': h.zone_name, 'province': h.province, 'warning_score': w.warning_score,
                'next7d_prob': w.next7d_prob, 'borders_neighbour': w.borders_neighbour,
                'pop_density': w.pop_density}) AS properties_json,
       h.geometry_json
FROM health_zones h LEFT JOIN zone_watch w USING (zscode)"""

PROVINCE_ROLLUP_SQL = f"""{sqlparts.with_ctes("zone_panel", "alias_lookup")},
zone_prov AS (
  SELECT zone, arg_min(province, feature_pos) AS province FROM (
    SELECT coalesce(a.alias_canonical, c.cleaned) AS zone, c.province, c.feature_pos
    FROM (SELECT {sqlparts.clean_zone('zone_name')} AS cleaned, province, feature_pos FROM health_zones
          WHERE zone_name IS NOT NULL AND province IS NOT NULL) c
    LEFT JOIN alias_lookup a ON a.alias_key = c.cleaned)
  WHERE zone IS NOT NULL GROUP BY zone),
mapped AS (SELECT p.zone, p.date, p.new_confirmed_cases AS v, z.province FROM zone_panel p JOIN zone_prov z USING (zone))
SELECT zone, date, province, sum(v) OVER (PARTITION BY province, date) AS province_new_confirmed,
       sum(v) OVER (PARTITION BY date) AS national_new_confirmed
FROM mapped"""
