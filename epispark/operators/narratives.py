"""Daily response notes: ingest, digest and model-based enrichment.

Model calls run in iterator pandas UDFs: a model is built once per task from
a caller-supplied factory and applied to whole Arrow batches. Word counts,
prefixes and length bounds are native expressions, computed before the
batch reaches Python.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

import epispark.functions.lexicon as lexicon
from epispark.functions import strip_ws
from epispark.operators.cleaning import attach_canonical_zone

# models and their helpers travel to Python workers by value
cloudpickle.register_pickle_by_value(lexicon)

# The nine response pillars, in the order they are looked for in file names.
PILLARS = [
    "community_engagement", "coordination", "infection_prevention_controle", "laboratory", "logistics",
    "management", "monitoring", "protection_sexual_exploitation_abuse", "security",
]

PREFIX_CHARS = 1500


def pillar_of(source_file: Column | str) -> Column:
    """First pillar key contained in the file name, else null."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    out = F.lit(None).cast("string")
    for p in reversed(PILLARS):
        out = F.when(c.contains(p), F.lit(p)).otherwise(out)
    return out


def ingest_notes(notes: DataFrame, aliases: DataFrame, unnamed: bool = False) -> DataFrame:
    """Notes with a pillar and non-blank text: canonical zone, parsed date
    (``dd-MM-yyyy``, else ISO) and the trimmed text. With ``unnamed``, notes
    whose file names no pillar stay too."""
    text = strip_ws(F.regexp_replace("text", "﻿", ""))
    d = F.regexp_replace(strip_ws("date_raw"), "﻿", "")
    date = F.coalesce(
        F.when(d.rlike(r"^\d{1,2}-\d{1,2}-\d{4}$"), F.try_to_date(d, "d-M-yyyy")),
        F.when(d.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"), F.try_to_date(d, "yyyy-M-d")),
    )
    base = notes.select(
        "narrative_id", "source_file", "zone_raw", pillar_of("source_file").alias("pillar"),
        date.alias("date"), text.alias("raw_text"),
    ).where((F.col("pillar").isNotNull() | F.lit(unnamed)) & F.col("raw_text").isNotNull() & (F.col("raw_text") != ""))
    base = attach_canonical_zone(base, "zone_raw", aliases, "zone")
    return base.select("narrative_id", "zone", "date", "pillar", "source_file", "raw_text")


def merge_notes(notes: DataFrame) -> DataFrame:
    """One row per zone and day with the notes of each pillar side by side.

    Takes ``ingest_notes`` output. Several notes of one zone, day and pillar
    are joined by a line break in the order of their ids. Notes without a
    pillar stand in ``other_files``; a null zone or date is a group of its own,
    so that every note occurs exactly once.
    """
    def joined(belongs: Column) -> Column:
        own = F.array_sort(F.collect_list(F.when(belongs, F.struct("narrative_id", "raw_text"))))
        return F.when(F.size(own) > 0, F.array_join(own["raw_text"], "\n"))

    columns = [joined(F.col("pillar") == p).alias(f"response_{p}_en__daily") for p in PILLARS]
    return notes.groupBy("zone", "date").agg(*columns, joined(F.col("pillar").isNull()).alias("other_files"))


def distinctive_terms(notes: DataFrame, k: int = 4) -> dict[str, list[str]]:
    """The ``k`` words that set each pillar's notes apart from all others.

    A word counts once per note. It ranks by the share of the pillar's notes
    that hold it, times how much likelier it is there than in all notes. Only
    the ``k`` best words of the nine pillars leave the executors. A pillar
    without words is known by its own name.
    """
    held = notes.select("pillar", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("raw_text"), F.lit(r"\p{L}{4,}"), 0))).alias("word"))
    counts = held.groupBy("pillar", "word").agg(F.count("*").alias("n"))
    everywhere = counts.groupBy("word").agg(F.sum("n").alias("n_all"))
    sizes = notes.groupBy("pillar").agg(F.count("*").alias("size"))
    share, overall = F.col("n") / F.col("size"), F.col("n_all") / notes.agg(F.count("*")).scalar()
    ranked = counts.join(everywhere, "word").join(sizes, "pillar").withColumn("weight", share * F.log(share / overall))
    place = F.row_number().over(Window.partitionBy("pillar").orderBy(F.desc("weight"), "word"))
    best = ranked.withColumn("place", place).filter(F.col("place") <= k).orderBy("pillar", "place").select("pillar", "word").collect()
    return {p: [r["word"] for r in best if r["pillar"] == p] or [p.replace("_", " ")] for p in PILLARS}


def word_count(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.size(F.split(strip_ws(c), r"\s+")), F.lit(0)) * F.when(strip_ws(c) != "", 1).otherwise(0)


def _zero_shot_udf(factory):
    @F.pandas_udf("struct<label:string, score:double>")
    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        model = factory()
        for texts, labels in batches:
            out = [model.classify(t, list(ls)) for t, ls in zip(texts, labels)]
            yield pd.DataFrame({"label": [o[0] for o in out], "score": [round(float(o[1]), 4) for o in out]})

    return run


def _labels_of(activities: dict[str, list[str]]) -> Column:
    """Candidate labels of each note's pillar."""
    by_pillar = F.create_map(*[x for p, ls in activities.items() for x in (F.lit(p), F.lit(ls))])
    return by_pillar[F.col("pillar")]


def classify_by_pillar(notes: DataFrame, factory=lexicon.LexiconZeroShot, activities: dict[str, list[str]] | None = None) -> DataFrame:
    """Best of the note's pillar's candidate labels for its first 1,500
    characters, with the score to 4 decimals. By default the labels are the
    pillar's most distinctive words."""
    run = _zero_shot_udf(factory)
    out = notes.withColumn("_labels", _labels_of(activities or distinctive_terms(notes))).withColumn(
        "_c", run(F.substring("raw_text", 1, PREFIX_CHARS), F.col("_labels"))
    )
    return out.select("*", F.col("_c.label").alias("label"), F.col("_c.score").alias("score")).drop("_c", "_labels")


def rank_pillars(notes: DataFrame, factory=lexicon.LexiconZeroShot, k: int = 3) -> DataFrame:
    """Score the whole note against all nine pillars independently; keep the top k
    as (rank, pillar, score) rows."""
    names = [p.replace("_", " ") for p in PILLARS]

    @F.pandas_udf("array<double>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = factory()
        for texts in batches:
            yield pd.Series([[round(float(s), 4) for s in model.multi_label(t, names)] for t in texts])

    scored = notes.withColumn("_s", run(F.col("raw_text")))
    pairs = F.arrays_zip(F.col("_s").alias("score"), F.array(*[F.lit(n) for n in names]).alias("pillar_label"))
    ranked = F.slice(F.array_sort(pairs, lambda a, b: F.when(a["score"] > b["score"], -1)
                                  .when(a["score"] < b["score"], 1)
                                  .when(a["pillar_label"] < b["pillar_label"], -1)
                                  .when(a["pillar_label"] > b["pillar_label"], 1).otherwise(0)), 1, k)
    return scored.select("*", F.posexplode(ranked).alias("_pos", "_r")).select(
        "narrative_id", (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_r.pillar_label").alias("pillar_label"), F.col("_r.score").alias("score"),
    )


def summary_bounds(text: Column) -> tuple[Column, Column]:
    """Word bounds of a summary: 10 and min(60, max(20, floor(0.6 * words)))."""
    n = word_count(text)
    return F.lit(10), F.least(F.lit(60), F.greatest(F.lit(20), F.floor(n * 0.6).cast("int")))


def _summary_udf(factory):
    @F.pandas_udf("string")
    def run(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        model = factory()
        for texts, lo, hi in batches:
            yield pd.Series([model.summarize(t, int(a), int(b)) for t, a, b in zip(texts, lo, hi)])

    return run


def summarize(notes: DataFrame, text_col: str = "raw_text", factory=lexicon.FrequencySummarizer,
              min_words: int = 20, out: str = "summary") -> DataFrame:
    """Summaries of whole texts with at least ``min_words`` words; shorter texts pass through."""
    lo, hi = summary_bounds(F.col(text_col))
    run = _summary_udf(factory)
    short = word_count(text_col) < min_words
    return notes.withColumn(out, F.when(short, F.col(text_col)).otherwise(
        run(F.col(text_col), lo, hi)))


def extract_entities(notes: DataFrame, factory=lexicon.CapitalisedEntities) -> DataFrame:
    """Entities of the first 1,500 characters as a list of (type, value, score)."""

    @F.pandas_udf("array<struct<entity_type:string, value:string, score:double>>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = factory()
        for texts in batches:
            yield pd.Series([[{"entity_type": a, "value": b, "score": round(float(c), 4)} for a, b, c in model.entities(t)]
                             for t in texts])

    return notes.withColumn("entities", run(F.substring("raw_text", 1, PREFIX_CHARS)))


def classify_emotion(notes: DataFrame, factory=lexicon.EmotionLexicon) -> DataFrame:
    """Top emotion label and score of the first 1,500 characters."""

    @F.pandas_udf("struct<emotion:string, score:double>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = factory()
        for texts in batches:
            out = [model.classify(t) for t in texts]
            yield pd.DataFrame({"emotion": [o[0] for o in out], "score": [round(float(o[1]), 4) for o in out]})

    c = notes.withColumn("_e", run(F.substring("raw_text", 1, PREFIX_CHARS)))
    return c.select("*", "_e.emotion", "_e.score").drop("_e")


def enrich(notes: DataFrame, zero_shot=lexicon.LexiconZeroShot, summarizer=lexicon.FrequencySummarizer,
           ner=lexicon.CapitalisedEntities, emotion=lexicon.EmotionLexicon,
           activities: dict[str, list[str]] | None = None) -> DataFrame:
    """Pillar label, summary, entities and emotion of every whole note as four JSON
    columns in one Python pass. A row whose model call fails gets an
    ``{"error": ...}`` value in that column only; the batch carries on."""
    lo, hi = summary_bounds(F.col("raw_text"))
    staged = notes.withColumn("_labels", _labels_of(activities or distinctive_terms(notes))).withColumn("_lo", lo).withColumn("_hi", hi).withColumn(
        "_short", word_count("raw_text") < 20
    )
    cols = staged.columns
    out_schema = staged.schema.add("zeroshot_json", "string").add("summary_json", "string") \
        .add("ner_json", "string").add("emotion_json", "string")

    def part(it):
        import json as _json

        zs, sm, nr, em = zero_shot(), summarizer(), ner(), emotion()

        def guard(fn):
            try:
                return _json.dumps(fn())
            except Exception as exc:
                return _json.dumps({"error": str(exc)})

        for pdf in it:
            z, s, n, e = [], [], [], []
            for text, labs, a, b, short in zip(pdf["raw_text"], pdf["_labels"], pdf["_lo"], pdf["_hi"], pdf["_short"]):
                z.append(guard(lambda: dict(zip(("class", "score"), (lambda r: (r[0], round(float(r[1]), 4)))(
                    zs.classify(text, list(labs)))))))
                s.append(guard(lambda: {"summary": text if short else sm.summarize(text, int(a), int(b))}))
                n.append(guard(lambda: [{"entity_group": t, "word": v, "score": round(float(sc), 4)}
                                        for t, v, sc in nr.entities(text)]))
                e.append(guard(lambda: dict(zip(("label", "score"), (lambda r: (r[0], round(float(r[1]), 4)))(
                    em.classify(text))))))
            pdf = pdf.assign(zeroshot_json=z, summary_json=s, ner_json=n, emotion_json=e)
            yield pdf

    return staged.select(*cols).mapInPandas(part, out_schema).drop("_labels", "_lo", "_hi", "_short")


def daily_digest(notes: DataFrame, factory=lexicon.FrequencySummarizer, min_words: int = 15) -> DataFrame:
    """Per date: the notes as 'In <zone>: <text>' lines ordered by zone and
    id, the event count, and a summary of the joined text (the text itself
    when it has fewer than ``min_words`` words)."""
    dated = notes.where(F.col("date").isNotNull()).withColumn("_zone", F.coalesce("zone", F.lit("unknown")))
    line = F.struct(F.col("_zone").alias("z"), F.col("narrative_id").alias("i"),
                    F.concat(F.lit("In "), F.col("_zone"), F.lit(": "), F.col("raw_text")).alias("t"))
    g = dated.groupBy("date").agg(F.count(F.lit(1)).alias("n_events"), F.array_sort(F.collect_list(line)).alias("_lines"))
    g = g.withColumn("digest", F.array_join(F.transform("_lines", lambda x: x["t"]), "\n")).drop("_lines")
    lo, hi = F.lit(10), F.lit(60)
    run = _summary_udf(factory)
    short = word_count("digest") < min_words
    return g.withColumn("summary", F.when(short, F.col("digest")).otherwise(run(F.col("digest"), lo, hi)))
