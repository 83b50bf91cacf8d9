"""Missing-value steps, record changes and note merging on rows made up for the tests."""

from datetime import date

from epispark.operators import bulletins, cleaning, incremental, narratives
from epispark.plans.daily import publish_tables
from epispark.plans import onset


def day(n):
    return date(2026, 3, n)


def test_steps_close_gaps_in_order(spark):
    rows = [  # target, cumulative, flow, other, sparse
        ("A", day(1), None, 5.0, None, 1.0, None),  # only hands its total on
        ("A", day(2), 1.0, None, None, 2.0, None),
        ("A", day(3), 2.0, 7.0, 3.0, None, None),  # lacks ``other``
        ("B", day(1), 3.0, None, 4.0, 1.0, 9.0),  # no earlier total in its own zone
        ("B", day(2), 4.0, 8.0, 4.0, 1.0, None)]
    df = spark.createDataFrame(rows, "zone string, date date, target double, total double, flow double, other double, sparse double")
    found = cleaning.complete_rows(df, "target", ["total"], ["flow"]).orderBy("zone", "date").collect()
    assert [tuple(r) for r in found] == [("A", day(2), 1.0, 5.0, 0.0, 2.0, None), ("B", day(2), 4.0, 8.0, 4.0, 1.0, None)]
    given_up = cleaning.complete_rows(df, "target", ["total", "sparse"], ["sparse", "flow"])
    assert [r.sparse for r in given_up.collect()] == [None, None]


def test_date_window_holds_both_ends(spark):
    df = spark.createDataFrame([(day(n),) for n in range(1, 6)], "date date")
    assert cleaning.within_dates(df, "2026-03-02", "2026-03-04").count() == 3
    assert cleaning.within_dates(df, end="2026-03-02").count() == 2 and cleaning.within_dates(df).count() == 5


def test_changes_are_null_safe_and_end_after_the_merge(spark):
    kind = "zone string, date date, metric string, value double"
    stored = spark.createDataFrame([("A", day(1), "m", 1.0), ("A", day(2), "m", None), ("A", day(3), "m", 3.0), ("A", day(4), "m", None)], kind)
    incoming = spark.createDataFrame([("A", day(1), "m", 1.0), ("A", day(2), "m", None), ("A", day(3), "m", None), ("A", day(4), "m", 4.0), ("B", day(1), "m", None)], kind)
    found = {(r.zone, r.date.day, r.change, r.old_value, r.new_value) for r in incremental.changed_records(stored, incoming).collect()}
    assert found == {("A", 3, "modified", 3.0, None), ("A", 4, "modified", None, 4.0), ("B", 1, "new", None, None)}
    assert incremental.changed_records(incoming, incoming).count() == 0


def test_every_note_occurs_once(spark):
    rows = [(3, "A", day(1), "security", "late"), (1, "A", day(1), "security", "early"), (2, "A", day(1), None, "loose"),
            (4, None, None, "logistics", "nowhere"), (5, None, None, "logistics", "nowhere")]
    notes = spark.createDataFrame(rows, "narrative_id long, zone string, date date, pillar string, raw_text string")
    found = {r.zone: r for r in narratives.merge_notes(notes).collect()}
    assert found["A"].response_security_en__daily == "early\nlate" and found["A"].other_files == "loose"
    assert found[None].response_logistics_en__daily == "nowhere\nnowhere" and found["A"].response_logistics_en__daily is None


def test_labels_are_the_words_of_a_pillar(spark):
    rows = [("security", f"attack near road {i}") for i in range(5)] + [("logistics", f"trucks on the road {i}") for i in range(5)]
    found = narratives.distinctive_terms(spark.createDataFrame(rows, "pillar string, raw_text string"), k=1)
    assert found["security"] == ["attack"] and found["logistics"] == ["trucks"] and found["laboratory"] == ["laboratory"]


def test_briefing_of_a_very_low_ratio(spark):
    record = spark.createDataFrame([(3000, 1, 0.0, ["Goma"], [], [])], "total_cases long, total_deaths long, case_fatality_ratio double, "
                                   "affected_zones array<string>, severity_flags array<string>, cross_border array<string>")
    assert "3000" in record.select(bulletins.briefing_summary().alias("s")).first().s


def test_second_refresh_truncates_or_recreates(spark, scratch):
    df = spark.createDataFrame([("A", day(1), 1)], "health_zone string, date date, target int")
    runs = [publish_tables(spark, tables, scratch).collect() for tables in ({"a": df, "b": df}, {"a": df, "b": df.withColumnRenamed("target", "onset")})]
    assert [[(r.table, r.action, r.n_rows) for r in run] for run in runs] == [[("a", "created", 1), ("b", "created", 1)], [("a", "truncated", 1), ("b", "recreated", 1)]]


def test_newest_report_is_scored(spark, small_dir):
    found = onset.zone_risk_table(spark, small_dir).collect()
    panel = spark.read.parquet(f"{small_dir}/health_zones.parquet")
    assert len(found) == panel.count() and all((r.as_of is None) == (r.next7d_prob is None) for r in found)
    assert any(r.next7d_prob is not None and 0 <= r.next7d_prob <= 1 for r in found)
