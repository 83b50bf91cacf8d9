"""Readers of source files over small files that the tests write themselves."""

import json
from pathlib import Path

import pytest

from epispark.operators.cleaning import clean_delivered_table, translate_headers


def put(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8", newline="")


def test_delivered_table_gets_published_names(spark):
    rows = [(1, " zone de santé béni", "05/03/2026", "12", "Confirmé", "x"), (2, "NA", "?", "ND", None, None), (3, None, None, None, " SUSPECT ", "y")]
    df = spark.createDataFrame(rows, "` Autre Info ` int, ` NOM_Zone ` string, Date_Rapport string, Deces string, Statut string, Lieu string")
    found = clean_delivered_table(df)
    assert found.columns == ["health_zone", "date", "autre info", "deaths", "statut", "lieu"]
    assert [(r[0], str(r[1]), *r[2:]) for r in found.orderBy("autre info").collect()] == [
        ("Beni", "2026-03-05", 1, 12.0, "Confirmed", "x"), (None, "None", 2, None, None, None), (None, "None", 3, None, "Suspected", "y")]
    # Places, dates and status words are looked up by distinct text, not worked out on every line.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter") == 3
    with pytest.raises(ValueError):
        translate_headers(df.withColumnRenamed("Lieu", "statut "))
