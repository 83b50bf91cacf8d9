"""Jobs over daily response notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epispark.operators import narratives as nv
from epispark.plans import inputs, sqlparts
from epispark.session import job_dir
from epispark.sources import read_table
from epispark.sources.sinks import write_table


def narrative_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notes with their pillar, canonical zone, date and trimmed text."""
    notes = read_table(spark, data_dir, "narratives", ["narrative_id", "source_file", "zone_raw", "date_raw", "text"])
    return nv.ingest_notes(notes, inputs.aliases(spark, data_dir))


def merge_response_notes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All notes merged into one row per zone and day, a text column per pillar."""
    notes = read_table(spark, data_dir, "narratives", ["narrative_id", "source_file", "zone_raw", "date_raw", "text"])
    out = out_dir or job_dir(spark, "merge_response_notes", data_dir)
    return write_table(nv.merge_notes(nv.ingest_notes(notes, inputs.aliases(spark, data_dir), unnamed=True)), f"{out}/response_notes")


def classify_by_pillar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best candidate activity label of each note within its pillar."""
    out = nv.classify_by_pillar(narrative_ingest(spark, data_dir))
    return out.select("narrative_id", "pillar", "label", "score")


def rank_pillars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three pillars each note matches best, scored independently."""
    return nv.rank_pillars(narrative_ingest(spark, data_dir))


def summarize_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summaries of notes of 20 words or more; shorter notes pass through."""
    n = narrative_ingest(spark, data_dir)
    out = nv.summarize(n)
    return out.select("narrative_id", nv.word_count("raw_text").alias("n_words"), "summary")


def extract_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named entities of each note, one row per entity."""
    out = nv.extract_entities(narrative_ingest(spark, data_dir))
    return out.select("narrative_id", F.inline_outer("entities"))


def classify_emotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top emotion of each note."""
    return nv.classify_emotion(narrative_ingest(spark, data_dir)).select("narrative_id", "emotion", "score")


def narrative_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every note enriched with label, summary, entities and emotion JSON."""
    out = nv.enrich(narrative_ingest(spark, data_dir))
    return out.select(F.col("zone").alias("health_zone"), "date", "pillar", "source_file", "raw_text",
                      "zeroshot_json", "summary_json", "ner_json", "emotion_json", "narrative_id")


def daily_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date: all notes as zone lines, the count and a summary."""
    return nv.daily_digest(narrative_ingest(spark, data_dir)).select("date", "n_events", "digest", "summary")


# Reference SQL (DuckDB, over the tables as views of the same names).

_PILLAR_SQL = "(CASE " + " ".join(f"WHEN contains(source_file, '{p}') THEN '{p}'" for p in nv.PILLARS) + " END)"
_DATE_TEXT = f"replace({sqlparts.trim_ws('date_raw')}, chr(65279), '')"

NARRATIVE_INGEST_SQL = f"""{sqlparts.with_ctes("alias_lookup")},
n AS (SELECT narrative_id, source_file, zone_raw, {_PILLAR_SQL} AS pillar,
             {sqlparts.trim_ws("replace(text, chr(65279), '')")} AS raw_text,
             coalesce(CASE WHEN regexp_matches({_DATE_TEXT}, '^\\d{{1,2}}-\\d{{1,2}}-\\d{{4}}$')
                           THEN CAST(try_strptime({_DATE_TEXT}, '%d-%m-%Y') AS DATE) END,
                      CASE WHEN regexp_matches({_DATE_TEXT}, '^\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}$')
                           THEN CAST(try_strptime({_DATE_TEXT}, '%Y-%m-%d') AS DATE) END) AS date
      FROM narratives),
kept AS (SELECT *, {sqlparts.clean_zone('zone_raw')} AS cleaned FROM n
         WHERE pillar IS NOT NULL AND raw_text IS NOT NULL AND raw_text <> '')
SELECT k.narrative_id, coalesce(a.alias_canonical, k.cleaned) AS zone, k.date, k.pillar, k.source_file, k.raw_text
FROM kept k LEFT JOIN alias_lookup a ON a.alias_key = k.cleaned"""

_ALL_NOTES_SQL = NARRATIVE_INGEST_SQL.replace("pillar IS NOT NULL AND ", "")


def _joined(condition: str) -> str:
    return f"string_agg(raw_text, chr(10) ORDER BY narrative_id) FILTER (WHERE {condition})"


MERGE_RESPONSE_NOTES_SQL = f"""SELECT zone, date, {", ".join(f"{_joined(f"pillar = '{p}'")} AS response_{p}_en__daily" for p in nv.PILLARS)},
       {_joined("pillar IS NULL")} AS other_files
FROM ({_ALL_NOTES_SQL}) GROUP BY zone, date"""
