"""Bulletin parsing and note enrichment with the lexicon models."""

import datetime as dt
import os

from pyspark.sql import functions as F

from epispark.operators import bulletins as bl, narratives as nv


def test_bulletin_counts(spark):
    # bulletin texts are made up for the test
    rows = [
        (1, "b_1.txt", "As of today 1,250 confirmed cases and 400 deaths."),
        (2, "b_2.txt", "A total of 1 250\n  Confirmed   Cases and 0 DEATHS were reported."),
        (3, "b_3.txt", "No totals are given here."),
        (4, "b_4.txt", "Since 2026 there were 5046 confirmed cases, including 1209 deaths."),
    ]
    df = spark.createDataFrame(rows, "bulletin_id long, file_name string, body string")
    out = {r.bulletin_id: (r.total_cases, r.total_deaths, r.case_fatality_ratio) for r in bl.bulletin_counts(df).collect()}
    assert out[1] == (1250, 400, 32.0)
    assert out[2] == (1250, 0, None)
    assert out[3] == (None, None, None)
    assert out[4] == (5046, 1209, 24.0)


def _names(spark, names):
    return spark.createDataFrame([(n,) for n in names], "zone_name string")


def test_tag_terms(spark):
    # made-up bulletin text
    df = spark.createDataFrame([(1, "f", "Cases in BÉNI and\nButembo; PHEIC declared near the Rwanda border.")],
                               "bulletin_id long, file_name string, body string")
    out = bl.tag_terms(df, _names(spark, ["Béni", "Butembo", "Goma", "Beni", None])).first()
    assert out.zones == ["Butembo", "Béni"]
    assert out.severity == ["pheic"] and out.border == ["border", "rwanda"]
    empty = bl.tag_terms(spark.createDataFrame([(2, "f", "nothing")], "bulletin_id long, file_name string, body string"),
                         _names(spark, ["Goma"])).first()
    assert empty.zones == [] and empty.severity == [] and empty.border == []


def test_names_of_any_length_are_found(spark):
    # made-up bulletins: repeated, overlapping and short names, one text shorter than a piece
    rows = [(1, "f", "Outbreak in Mase Tugo and TUGO; also Bé."), (2, "f", "no"), (3, "f", "Goma, goma, GOMA-Ouest"),
            (4, "f", "")]
    df = spark.createDataFrame(rows, "bulletin_id long, file_name string, body string")
    for short in (["Bé", "x", "n"], []):
        names = _names(spark, ["Mase Tugo", "Tugo", "Goma", "Goma-Ouest", "Ouest", *short])
        found = {r.bulletin_id: r.zones for r in bl.tag_terms(df, names).collect()}
        assert [z for z in found[1] if z not in short] == ["Mase Tugo", "Tugo"] and ("Bé" in found[1]) == bool(short)
        assert found[2] == [n for n in short if n == "n"] and found[4] == []
        assert found[3] == ["Goma", "Goma-Ouest", "Ouest"]


def test_long_notes_are_read_to_the_end(spark):
    # made-up note: what tells its subject stands after 4,000 characters
    text = "Nothing else was said. " * 200 + "Laboratory samples, laboratory results and laboratory tests."
    notes = spark.createDataFrame([(1, "monitoring", text)], "narrative_id long, pillar string, raw_text string")
    assert nv.rank_pillars(notes).orderBy("rank").first().pillar_label == "laboratory"


def test_model_is_built_once_per_task(spark, scratch):
    class Counted:
        def __init__(self):
            open(f"{scratch}/{os.urandom(8).hex()}", "w").close()

        def classify(self, text):
            return "calm", 1.0

    rows = spark.range(50).selectExpr("id AS narrative_id", "'text' AS raw_text").coalesce(1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    try:
        assert [r.emotion for r in nv.classify_emotion(rows, Counted).collect()] == ["calm"] * 50
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(os.listdir(scratch)) == 1


def _notes(spark):
    # made-up response notes
    rows = [
        (1, "response_logistics_en__daily.csv", "Zone de santé Béni", "03-05-2026", "﻿  Trucks delivered medical supplies to the depot.  "),
        (2, "response_misc_en__daily.csv", "Beni", "03-05-2026", "No pillar in this file name."),
        (3, "response_security_en__daily.csv", None, "2026-05-04", "   "),
        (4, "response_security_en__daily.csv", None, "2026-05-04", "An armed attack blocked the road near Beni. Teams waited."),
    ]
    return spark.createDataFrame(rows, "narrative_id long, source_file string, zone_raw string, date_raw string, text string")


def test_ingest_notes(spark):
    aliases = spark.createDataFrame([], "alias_row int, observed_name string, canonical_name string")
    out = {r.narrative_id: r for r in nv.ingest_notes(_notes(spark), aliases).collect()}
    assert set(out) == {1, 4}
    assert out[1].zone == "Beni" and out[1].pillar == "logistics" and out[1].date == dt.date(2026, 5, 3)
    assert out[1].raw_text == "Trucks delivered medical supplies to the depot."
    assert out[4].zone is None and out[4].date == dt.date(2026, 5, 4)


def test_summary_passes_short_text_through(spark):
    df = spark.createDataFrame([(1, "short note only"), (2, " ".join(["word"] * 30) + ". Second sentence here.")],
                               "narrative_id long, raw_text string")
    out = {r.narrative_id: r.summary for r in nv.summarize(df).collect()}
    assert out[1] == "short note only"
    assert out[2] and len(out[2].split()) <= 60


def test_enrichment_isolates_failing_rows(spark):
    aliases = spark.createDataFrame([], "alias_row int, observed_name string, canonical_name string")
    notes = nv.ingest_notes(_notes(spark), aliases)

    class Fragile:
        def classify(self, text):
            if "armed" in text:
                raise RuntimeError("model failure")
            return "neutral", 1.0

    out = {r.narrative_id: r for r in nv.enrich(notes, emotion=Fragile).collect()}
    assert '"error"' in out[4].emotion_json and '"error"' not in out[1].emotion_json
    assert '"class"' in out[4].zeroshot_json


def test_daily_digest(spark):
    notes = spark.createDataFrame(
        [(2, "B", dt.date(2026, 5, 1), "two"), (1, None, dt.date(2026, 5, 1), "one"), (3, "A", None, "x")],
        "narrative_id long, zone string, date date, raw_text string")
    out = nv.daily_digest(notes).collect()
    assert len(out) == 1 and out[0].n_events == 2
    assert out[0].digest == "In B: two\nIn unknown: one" and out[0].summary == out[0].digest
