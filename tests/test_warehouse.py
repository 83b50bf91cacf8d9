"""Warehouse dimensions and facts on small hand-made inputs."""

import datetime as dt

from epispark.operators import geo

FEATURES = "zscode string, feature_pos int, zone_name string, province string"


def _geography(spark):
    feats = spark.createDataFrame(
        [("Z1", 1, "Beni", "Nord"), ("Z2", 2, "Nord", "Sud"), ("Z3", 3, "Goma", "Nord"), ("Z4", 4, " ", "Nord")],
        FEATURES)
    return geo.dim_geography(feats)


def test_dim_geography(spark):
    g = {r.geog_id: r for r in _geography(spark).collect()}
    assert set(g) == {"national:NATIONAL", "province:Nord", "province:Sud", "zone:Z1", "zone:Z2", "zone:Z3"}
    assert g["province:Nord"].sort_order == 1 and g["province:Sud"].sort_order == 2
    assert g["zone:Z3"].parent_geog_id == "province:Nord" and g["national:NATIONAL"].parent_geog_id == ""


def test_resolution_prefers_province_or_zone(spark):
    g = _geography(spark)
    names = spark.createDataFrame([("Nord",), ("beni",), (" Goma (Nord) ",), ("NATIONAL",), ("Mars",)], "n string")
    prov = {r.n: (r.geog_id, r.how) for r in geo.resolve_names(names, "n", geo.geography_keys(g, "province"), "geog_id", "how").collect()}
    assert prov["Nord"] == ("province:Nord", "exact")
    assert prov["beni"] == ("zone:Z1", "nocase")
    assert prov[" Goma (Nord) "] == ("zone:Z3", "exact")
    assert prov["NATIONAL"] == ("national:NATIONAL", "exact")
    assert prov["Mars"] == (None, "none")
    zone = {r.n: r.geog_id for r in geo.resolve_names(names, "n", geo.geography_keys(g, "zone"), "geog_id").collect()}
    assert zone["Nord"] == "zone:Z2"


def test_publish_table_truncates_matching_and_recreates_changed(spark, scratch):
    from epispark.sources.sinks import publish_table

    path = f"{scratch}/serving/model_table"
    first = spark.createDataFrame([("Beni", "2026-05-01", 1)], "health_zone string, date string, value int")
    assert publish_table(first, path) == "created"
    # same columns, wider type: rows replaced, stored column type kept
    again = spark.createDataFrame([("Goma", "2026-05-02", 2.0)], "health_zone string, date string, value double")
    assert publish_table(again, path) == "truncated"
    stored = spark.read.parquet(path)
    assert dict(stored.dtypes)["value"] == "int"
    assert [tuple(r) for r in stored.collect()] == [("Goma", "2026-05-02", 2)]
    changed = spark.createDataFrame([("Goma", "2026-05-02", 2.0, "x")],
                                    "health_zone string, date string, value double, note string")
    assert publish_table(changed, path) == "recreated"
    assert spark.read.parquet(path).columns == ["health_zone", "date", "value", "note"]
