"""Report cleaning, de-duplication, aliases and table-level cleaning jobs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from epispark.operators import cleaning, geo, panel
from epispark.plans import reports

ALIAS_SCHEMA = "alias_row int, observed_name string, canonical_name string"
REPORT_SCHEMA = ("report_id long, source_file string, zone_raw string, province_raw string, report_date_raw string, "
                 "value_raw string, ingested_at timestamp")


def _ts(day, hour=0):
    return dt.datetime(2026, 5, day, hour)


@pytest.fixture()
def aliases(spark):
    return spark.createDataFrame([(1, "Nia-Nia", "Nia Nia"), (2, "Powa (Tulasa)", "Powa"), (3, "Powa (Tulasa)", "Tube")],
                                 ALIAS_SCHEMA)


def test_alias_last_row_wins_one_hop(spark, aliases):
    df = spark.createDataFrame([("Nia-nia",), ("Powa (tulasa)",), ("Nia Nia",), ("Unknown",)], "zone_raw string")
    got = {r.zone_raw: (r.canonical, r.via_alias) for r in cleaning.zone_name_map(df, aliases).collect()}
    assert got == {"Nia-nia": ("Nia Nia", True), "Powa (tulasa)": ("Tube", True), "Nia Nia": ("Nia Nia", False),
                   "Unknown": ("Unknown", False)}


def test_ingest_keeps_latest_arrival(spark, aliases):
    f = "sitrep__cumulative_confirmed_cases.csv"
    rows = [
        (1, f, "Beni", None, "2026-05-01", "5", _ts(1)),
        (2, f, " beni ", None, "01/05/2026", "7", _ts(3)),      # later arrival wins
        (2, f, " beni ", None, "01/05/2026", "7", _ts(3)),      # exact copy counts once
        (3, f, "Beni", None, "2026-05-02", "ND", _ts(2)),
        (4, f, "Beni", None, "2026-05-02", "9", _ts(2)),        # tie on arrival: greater id wins
        (5, f, "NA", None, "2026-05-02", "1", _ts(2)),          # no zone
        (6, f, "Beni", None, "semaine 3", "1", _ts(2)),         # no date
        (7, "sitrep__national_cumulative_confirmed_cases.csv", "NATIONAL", None, "2026-05-02", "40", _ts(2)),
    ]
    reports = spark.createDataFrame(rows, REPORT_SCHEMA)
    out = {(r.zone, r.date.day): (r.value, r.report_id, r.n_reports)
           for r in cleaning.ingest_reports(reports, aliases).collect()}
    assert out == {("Beni", 1): (7.0, 2, 2), ("Beni", 2): (9.0, 4, 2)}
    routes = {(r.route, r.n_rows) for r in cleaning.route_counts(cleaning.clean_reports(reports, aliases)).collect()}
    assert routes == {("valid", 5), ("no_zone", 1), ("no_date", 1), ("national", 1)}
    nat = cleaning.national_reports(reports, aliases).collect()
    assert [(r.zone, r.metric, r.value) for r in nat] == [("NATIONAL", "cumulative_confirmed_cases", 40.0)]


def test_panel_pivots_winning_values(spark, aliases):
    rows = [
        (1, "sitrep__new_confirmed_cases.csv", "Beni", None, "2026-05-01", "3", _ts(1)),
        (2, "sitrep__new_confirmed_cases.csv", "Beni", None, "2026-05-01", "17-", _ts(2)),
        (3, "sitrep__contacts_seen.csv", "Beni", None, "2026-05-01", "4", _ts(1)),
    ]
    p = panel.zone_panel(cleaning.clean_reports(spark.createDataFrame(rows, REPORT_SCHEMA), aliases)).collect()
    assert len(p) == 1
    assert p[0].new_confirmed_cases is None  # the later, unparsable line wins
    assert p[0].contacts_seen == 4.0 and p[0].cumulative_suspected_cases is None


def test_null_shares_and_sparse_drop(spark):
    rows = [(i, None if i < 7 else 1.0, None if i < 8 else 1.0) for i in range(10)]
    df = spark.createDataFrame(rows, "k int, a double, b double")
    shares = {r.column: r.kept for r in cleaning.null_shares(df, ["a", "b"]).collect()}
    assert shares == {"a": True, "b": False}
    assert cleaning.drop_sparse_columns(df, ["a", "b"]).columns == ["k", "a"]


def test_median_impute(spark):
    df = spark.createDataFrame([("a", 10.0), ("b", -1.0), ("c", 30.0), ("d", None)], "zone string, density double")
    out = {r.zone: (r.density, r.imputed) for r in cleaning.median_impute(df, "density").collect()}
    assert out == {"a": (10.0, False), "b": (20.0, True), "c": (30.0, False), "d": (20.0, True)}


def test_per_capita(spark):
    df = spark.createDataFrame([(53.0, 509059.964558102), (1.0, 0.0), (None, 10.0)], "c double, pop double")
    got = [r.c_rate for r in cleaning.per_capita(df, ["c"], "pop").collect()]
    assert got[0] == pytest.approx(10.411347, abs=1e-6) and got[1] is None and got[2] is None


def test_risk_band_edges(spark):
    df = spark.createDataFrame([(None,), (0.19,), (0.2,), (0.4,), (0.6,), (0.8,), (1.0,)], "s double")
    assert [r[0] for r in df.select(cleaning.risk_band("s")).collect()] == [0, 0, 1, 2, 3, 4, 4]


def test_translate_status_columns(spark):
    df = spark.createDataFrame([("Oui", "x"), ("non", "y"), ("décédé", "z")], "a string, b string")
    out, hits = cleaning.translate_status_columns(df, ["a", "b"])
    assert hits == ["a"]
    assert [r.a for r in out.collect()] == ["Yes", "No", "Deceased"]


def test_nearest_active_zone_rules(spark):
    edges = spark.createDataFrame(
        [("A", "A", 0.0), ("B", "A", 30.0), ("C", "A", -1.0), ("B", "B", 0.0), ("C", "C", 0.0), ("A", "B", 5.0)],
        "origin string, destination string, minutes double")
    active = spark.createDataFrame([(dt.date(2026, 5, 1), "A"), (dt.date(2026, 5, 1), "Q")], "date date, zone string")
    out = {r.origin: (r.min_minutes_to_active_zone, r.n_active) for r in geo.nearest_active_zone(edges, active).collect()}
    assert out == {"A": (None, 1), "B": (30.0, 1), "C": (None, 1)}
    missing = geo.unmatched_active_zones(edges, active).collect()
    assert [(r.zone, r.n_matched) for r in missing] == [("Q", 1)]


def test_travel_labels_fail_on_bad_diagonal(spark, aliases):
    travel = spark.createDataFrame([(1, 1, "A", "A", 0.0), (2, 2, "B", "B", 3.0)],
                                   "origin_pos int, destination_pos int, origin_label string, destination_label string, minutes double")
    with pytest.raises(geo.DataCheckError):
        geo.repair_travel_labels(travel, aliases)


def test_travel_labels_keep_first_duplicate(spark, aliases):
    cells = [(o, d, n, n, 0.0 if o == d else float(10 * o + d)) for o, n in [(1, "Beni"), (2, "Nia-Nia"), (3, "beni")]
             for d in (1, 2, 3)]
    travel = spark.createDataFrame(cells, "origin_pos int, destination_pos int, origin_label string, destination_label string, minutes double")
    out = geo.repair_travel_labels(travel, aliases).collect()
    assert {(r.origin_pos, r.destination_pos) for r in out} == {(1, 1), (1, 2), (2, 1), (2, 2)}
    assert {r.origin for r in out} == {"Beni", "Nia Nia"}


def test_arrival_order_is_exact_and_zone_free(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from epispark.operators.cleaning import arrival_order

    # made-up arrivals: equal times with different ids, sub-second gaps,
    # times before 1970 and negative ids
    rows = [
        (1, dt.datetime(2026, 5, 1, 10, 0, 0, 1), 5),
        (2, dt.datetime(2026, 5, 1, 10, 0, 0, 1), 7),
        (3, dt.datetime(2026, 5, 1, 10, 0, 0, 0), 9),
        (4, dt.datetime(1969, 12, 31, 23, 59, 59, 999999), 2**62),
        (5, dt.datetime(1969, 12, 31, 23, 59, 59, 999999), -3),
        (6, dt.datetime(2026, 3, 29, 2, 30), 1),
    ]
    df = spark.createDataFrame(rows, "k int, ingested_at timestamp_ntz, report_id long")
    expected = [k for k, ts, rid in sorted(rows, key=lambda r: (r[1], r[2]))]
    for zone in ("UTC", "Europe/Paris"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = [r.k for r in df.withColumn("o", arrival_order(df)).orderBy("o").collect()]
        assert got == expected
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    latest = df.agg(F.max_by("k", arrival_order(df)).alias("k")).first().k
    assert latest == 2


def test_combined_aliases_tag_zones_and_provinces(spark):
    aliases = spark.createDataFrame([(1, "Po-wa", "Powa"), (2, "po-wa", "Lôzi"), (3, "Nord Walango", "Walangô"), (4, "Sami", "Sami"), (5, " ", "Powa"), (6, "Far", "Unmapped")],
                                    "alias_row int, observed_name string, canonical_name string")
    places = spark.createDataFrame([("Powa", "Walangô"), ("Lôzi", "Walangô"), ("Sami", "Sami"), (None, None)], "zone_name string, province string")
    found = {(r.kind, r.alias_key): (r.canonical_name, r.listed) for r in cleaning.combined_aliases(aliases, places).collect()}
    assert found == {
        ("zone", "Po-Wa"): ("Lôzi", True), ("zone", "Powa"): ("Powa", False), ("zone", "Lozi"): ("Lôzi", False), ("zone", "Sami"): ("Sami", True),
        ("zone", "Far"): ("Unmapped", True), ("province", "Nord Walango"): ("Walangô", True), ("province", "Walango"): ("Walangô", False),
        ("province", "Sami"): ("Sami", False)}


def test_large_tables_are_not_shuffled_for_lookups(spark, monkeypatch):
    rows = [(i, t) for i, t in enumerate(["2026-05-01", "02/05/2026", None, "soon"] * 5)]
    lines = spark.createDataFrame(rows, "id long, day string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the table were too large for Spark's own guess
    try:
        sent = cleaning.attach_parsed_date(lines, "day")
        assert "SortMergeJoin" not in sent._jdf.queryExecution().executedPlan().toString()
        monkeypatch.setattr(cleaning, "MAX_SENT_SPELLINGS", 2)
        joined = cleaning.attach_parsed_date(lines, "day")
        assert "SortMergeJoin" in joined._jdf.queryExecution().executedPlan().toString()
        assert sorted(sent.collect()) == sorted(joined.collect()) and sent.count() == 20
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_lines_are_written_by_route_without_a_sort(spark, small_dir, scratch, monkeypatch):
    writers = "spark.sql.maxConcurrentOutputFileWriters"
    before, seen = spark.conf.get(writers), []
    monkeypatch.setattr(reports, "write_table", lambda df, path, by: seen.append((int(spark.conf.get(writers)), by)))
    reports.land_routed_lines(spark, small_dir, scratch)
    # With as many open files as routes, Spark needs no sort.
    assert seen == [(4, ["route"])] and spark.conf.get(writers) == before
