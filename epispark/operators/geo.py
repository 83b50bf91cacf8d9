"""Geography: travel-time edges, proximity to active zones, the geography
dimension with its name keys, and roll-ups to provinces.

Edge and geography tables are sized by the zone count. The joins that touch
report-sized data (proximity, roll-ups) aggregate before they widen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epispark.functions import clean_zone, strip_ws
from epispark.operators.cleaning import canonicalize

NATIONAL_TOKEN = "NATIONAL"


class DataCheckError(ValueError):
    """An input violates a rule the job depends on."""


def repair_travel_labels(travel: DataFrame, aliases: DataFrame) -> DataFrame:
    """Label matrix cells by their row headers and drop duplicate labels.

    Fails if a diagonal cell is not exactly 0. Position p is labelled with the
    cleaned, canonical ``origin_label`` of row p (mangled column headers are
    ignored). Among positions sharing a label only the smallest is kept, as
    origin and as destination. Minutes pass through unchanged.
    """
    bad = travel.where(
        (F.col("origin_pos") == F.col("destination_pos")) & F.coalesce(F.col("minutes") != 0, F.lit(True))
    ).limit(1).count()
    if bad:
        raise DataCheckError("travel-time matrix has a diagonal cell that is not 0")
    cells = travel.dropDuplicates(["origin_pos", "destination_pos"])
    rows = cells.groupBy("origin_pos").agg(F.min("origin_label").alias("label_raw"))
    rows = canonicalize(rows.withColumn("_cleaned", clean_zone("label_raw")), "_cleaned", aliases, "label")
    kept = rows.where(F.col("label").isNotNull()).groupBy("label").agg(F.min("origin_pos").alias("pos"))
    o = kept.select(F.col("pos").alias("origin_pos"), F.col("label").alias("origin"))
    d = kept.select(F.col("pos").alias("destination_pos"), F.col("label").alias("destination"))
    return cells.join(o, "origin_pos").join(d, "destination_pos").select(
        "origin_pos", "destination_pos", "origin", "destination", "minutes"
    )


def active_zones(panel: DataFrame, col: str = "cumulative_suspected_cases") -> DataFrame:
    """(date, zone) pairs with a positive value reported on that very date."""
    return panel.where(F.col(col) > 0).select("date", "zone").distinct()


def nearest_active_zone(edges: DataFrame, active: DataFrame) -> DataFrame:
    """For every date with an active matrix zone and every matrix origin, the
    least travel time to another active zone; null when none is reachable.

    Active zones absent from the matrix are ignored. The edge join is an
    equi-join on the destination followed by a partial/final ``min``. The
    output grid expands each origin over the calendar between the first and
    last active date (scalar subqueries, so nothing passes through the
    driver) and keeps the active dates by joining the per-date counts, a
    table bounded by the calendar.
    """
    origins = edges.select("origin").distinct()
    matrix_zones = origins.withColumnRenamed("origin", "zone")
    act = active.join(matrix_zones, "zone", "left_semi")
    n_active = act.groupBy("date").agg(F.count(F.lit(1)).alias("n_active"))
    routes = edges.where((F.col("minutes") >= 0) & (F.col("origin") != F.col("destination")))
    best = (
        routes.join(act, routes["destination"] == act["zone"])
        .groupBy("date", "origin")
        .agg(F.min("minutes").alias("min_minutes_to_active_zone"))
    )
    first, last = n_active.agg(F.min("date")).scalar(), n_active.agg(F.max("date")).scalar()
    grid = origins.select(F.explode(F.sequence(first, last)).alias("date"), "origin").join(n_active, "date")
    return grid.join(best, ["date", "origin"], "left").select(
        "date", "origin", "min_minutes_to_active_zone", "n_active"
    )


def unmatched_active_zones(edges: DataFrame, active: DataFrame) -> DataFrame:
    """Active (date, zone) rows the matrix does not know, with the number of
    active zones it does know that date."""
    matrix_zones = edges.select(F.col("origin").alias("zone")).distinct()
    matched = active.join(matrix_zones, "zone", "left_semi").groupBy("date").agg(F.count(F.lit(1)).alias("n_matched"))
    missing = active.join(matrix_zones, "zone", "left_anti")
    return missing.join(matched, "date", "left").select(
        "date", "zone", F.coalesce("n_matched", F.lit(0)).cast("long").alias("n_matched")
    )


def travel_time_to(edges: DataFrame, epicenter: str) -> DataFrame:
    """Minutes from every origin with an edge to ``epicenter``; fails when the
    epicenter is not a destination of the matrix."""
    to_epi = edges.where(F.col("destination") == epicenter)
    if to_epi.limit(1).count() == 0:
        raise DataCheckError(f"epicenter {epicenter!r} is not a destination of the travel-time matrix")
    return to_epi.select("origin", F.lit(epicenter).alias("epicenter"), "minutes")


def busiest_zone(clean_reports: DataFrame) -> str | None:
    """The cleaned zone with the most report lines, ties to the smallest name."""
    row = (
        clean_reports.where(F.col("zone").isNotNull() & (F.col("route") != "national"))
        .groupBy("zone")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "zone")
        .first()
    )
    return row["zone"] if row else None


def dim_geography(features: DataFrame) -> DataFrame:
    """Geography dimension: national, province and zone rows with parent ids.

    Features lacking a trimmed name, province or code are skipped. Zones sort
    by feature position, provinces by their first feature.
    """
    f = features.select(
        strip_ws("zone_name").alias("name"), strip_ws("province").alias("prov"),
        strip_ws("zscode").alias("code"), "feature_pos",
    ).where((F.col("name") != "") & (F.col("prov") != "") & (F.col("code") != ""))
    zones = f.select(
        F.concat(F.lit("zone:"), "code").alias("geog_id"),
        F.lit("zone").alias("geog_level"),
        F.col("name").alias("geog_name"),
        F.col("prov").alias("province_name"),
        F.col("code").alias("zscode"),
        F.concat(F.lit("province:"), "prov").alias("parent_geog_id"),
        F.col("feature_pos").cast("int").alias("sort_order"),
    )
    firsts = f.groupBy("prov").agg(F.min("feature_pos").alias("first_pos"))
    provs = firsts.select(
        F.concat(F.lit("province:"), "prov").alias("geog_id"),
        F.lit("province").alias("geog_level"),
        F.col("prov").alias("geog_name"),
        F.col("prov").alias("province_name"),
        F.lit("").alias("zscode"),
        F.lit(f"national:{NATIONAL_TOKEN}").alias("parent_geog_id"),
        F.row_number().over(Window.orderBy("first_pos", "prov")).cast("int").alias("sort_order"),
    )
    spark = features.sparkSession
    national = spark.createDataFrame(
        [(f"national:{NATIONAL_TOKEN}", "national", NATIONAL_TOKEN, "", "", "", 1)],
        "geog_id string, geog_level string, geog_name string, province_name string, zscode string, "
        "parent_geog_id string, sort_order int",
    )
    return national.unionByName(provs).unionByName(zones)


def geography_keys(geography: DataFrame, prefer: str = "province") -> DataFrame:
    """Name keys of the geography: zone name and ``Name (Province)`` to the
    zone with the smallest position, province name and ``Province (province)``
    to the province, the national token to the national row.

    Returns ``(key, geog_id, priority)``; a lower priority wins a clash.
    ``prefer`` decides whether a province or a zone wins a shared key.
    """
    zone_rank = 1 if prefer == "zone" else 2
    prov_rank = 2 if prefer == "zone" else 1
    z = geography.where(F.col("geog_level") == "zone")
    p = geography.where(F.col("geog_level") == "province")
    n = geography.where(F.col("geog_level") == "national")
    zone_keys = z.select(F.col("geog_name").alias("key"), "geog_id", "sort_order").unionByName(
        z.select(F.concat("geog_name", F.lit(" ("), "province_name", F.lit(")")).alias("key"), "geog_id", "sort_order")
    ).select("key", "geog_id", (F.lit(zone_rank * 1_000_000_000) + F.col("sort_order").cast("long")).alias("priority"))
    prov_keys = p.select(F.col("geog_name").alias("key"), "geog_id", "sort_order").unionByName(
        p.select(F.concat("geog_name", F.lit(" (province)")).alias("key"), "geog_id", "sort_order")
    ).select("key", "geog_id", (F.lit(prov_rank * 1_000_000_000) + F.col("sort_order").cast("long")).alias("priority"))
    nat_keys = n.select(F.col("geog_name").alias("key"), "geog_id", F.lit(0).cast("long").alias("priority"))
    return zone_keys.unionByName(prov_keys).unionByName(nat_keys)


def resolve_names(df: DataFrame, name_col: str, keys: DataFrame, out: str = "geog_id",
                  how_col: str | None = None) -> DataFrame:
    """Resolve a trimmed name column to a geography id: exact key first, then
    the key ignoring case; unresolved names get null. The key tables are
    sized by the geography, not by the facts."""
    exact = keys.groupBy("key").agg(F.min_by("geog_id", "priority").alias("_exact"))
    nocase = keys.groupBy(F.lower("key").alias("_lkey")).agg(F.min_by("geog_id", "priority").alias("_nocase"))
    name = strip_ws(F.col(name_col))
    t = df.withColumn("_name", name)
    t = t.join(exact, t["_name"] == exact["key"], "left").drop("key")
    t = t.join(nocase, F.lower(t["_name"]) == nocase["_lkey"], "left").drop("_lkey")
    t = t.withColumn(out, F.coalesce("_exact", "_nocase"))
    if how_col:
        t = t.withColumn(
            how_col,
            F.when(F.col("_exact").isNotNull(), "exact").when(F.col("_nocase").isNotNull(), "nocase").otherwise("none"),
        )
    return t.drop("_exact", "_nocase", "_name")


def zone_provinces(features: DataFrame, aliases: DataFrame) -> DataFrame:
    """Canonical zone name -> province (smallest feature position wins)."""
    z = features.where(F.col("zone_name").isNotNull() & F.col("province").isNotNull()).select(
        clean_zone("zone_name").alias("_cleaned"), "province", "feature_pos"
    )
    z = canonicalize(z, "_cleaned", aliases, "zone").where(F.col("zone").isNotNull())
    return z.groupBy("zone").agg(F.min_by("province", "feature_pos").alias("province"))


def province_rollup(panel: DataFrame, zone_prov: DataFrame, col: str = "new_confirmed_cases") -> DataFrame:
    """Daily province and national totals copied down to every mapped zone.

    Totals are aggregated first (one row per province-day and per day) and
    joined back, so no zone row is duplicated.
    """
    mapped = panel.select("zone", "date", col).join(zone_prov, "zone", "inner")
    prov = mapped.groupBy("province", "date").agg(F.sum(col).alias("province_new_confirmed"))
    nat = mapped.groupBy("date").agg(F.sum(col).alias("national_new_confirmed"))
    return mapped.join(prov, ["province", "date"]).join(nat, "date").select(
        "zone", "date", "province", "province_new_confirmed", "national_new_confirmed"
    )
