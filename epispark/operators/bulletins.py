"""Outbreak bulletins: stated totals, mentioned zones and terms, briefings.

All of it is native expressions. Zone names come from the map gazetteer and are
matched by a join on their rarest short pieces, so neither the names nor the
texts have to fit into one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epispark.functions import collapse_ws

# Severity phrases and border terms looked for in bulletins.
SEVERITY_TERMS = [
    "public health emergency", "pheic", "cross-border", "no licensed vaccine",
    "no approved treatment", "healthcare worker", "nosocomial", "case fatality",
    "insecurity", "conflict", "displacement", "under-reporting",
]
BORDER_TERMS = ["rwanda", "uganda", "burundi", "goma", "rubavu", "gisenyi", "border"]

# a count: plain digits, or digits in well-formed thousands groups (',' or ' ')
_NUMBER = r"(\d{1,3}(?:[, ]\d{3})+|\d+)"


def stated_count(text: Column, phrase: str) -> Column:
    """The first number written right before ``phrase`` (any case), as a long."""
    pattern = r"(?i)(?<![\d.,])" + _NUMBER + " " + phrase
    raw = F.regexp_extract(text, pattern, 1)
    return F.when(raw != "", F.regexp_replace(raw, "[, ]", "").try_cast("long"))


def bulletin_counts(bulletins: DataFrame) -> DataFrame:
    """Confirmed cases, deaths and their ratio (1 decimal, half-even)."""
    body = collapse_ws("body")
    out = bulletins.withColumn("_body", body).withColumn(
        "total_cases", stated_count(F.col("_body"), "confirmed cases")
    ).withColumn("total_deaths", stated_count(F.col("_body"), "deaths"))
    cfr = F.when(
        (F.col("total_cases") != 0) & (F.col("total_deaths") != 0),
        F.bround(F.col("total_deaths") * 100.0 / F.col("total_cases"), 1),
    )
    return out.withColumn("case_fatality_ratio", cfr).drop("_body")


def terms_in(text: Column, terms: list[str]) -> Column:
    """Sorted distinct ``terms`` occurring in ``text`` as substrings."""
    lit = F.array(*[F.lit(t) for t in sorted(set(terms))])
    return F.filter(lit, lambda t: F.contains(text, t))


PIECE = 3


def _pieces(text: Column, sizes: range) -> Column:
    """Distinct substrings of ``text`` with a length in ``sizes``."""
    # A look-ahead matches at every position without using up the text.
    return F.array_distinct(F.flatten(F.array(*[F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))"), 1) for n in sizes])))


def names_in_texts(texts: DataFrame, names: DataFrame) -> DataFrame:
    """``bulletin_id`` and ``zones``: sorted distinct names within each text.

    ``texts`` holds bulletin_id and the lower-cased text ``_low``, ``names``
    the gazetteer (``zone_name``). Each name stands behind its piece of up to
    three characters that the fewest texts hold. Texts meet names by these
    pieces alone; only the pairs found so are compared in full. Texts without
    a name have no row.
    """
    listed = names.select("zone_name", F.lower("zone_name").alias("name")).where(F.length("name") > 0).distinct()
    of_name = F.when(F.length("name") < PIECE, F.array("name")).otherwise(_pieces(F.col("name"), range(PIECE, PIECE + 1)))
    of_name = listed.select("zone_name", "name", F.explode(of_name).alias("piece"))
    # Only pieces of names matter: a broadcast or shuffled join, by their measured size.
    held = texts.select("bulletin_id", F.explode(_pieces(F.col("_low"), range(1, PIECE + 1))).alias("piece"))
    held = held.join(of_name.select("piece").distinct(), "piece", "left_semi")
    counts = held.groupBy("piece").agg(F.count("*").alias("n"))
    rarest = of_name.join(counts, "piece", "left").groupBy("zone_name", "name").agg(F.min_by("piece", F.struct(F.coalesce("n", F.lit(0)), "piece")).alias("piece"))
    pairs = held.join(rarest, "piece").select("bulletin_id", "zone_name", "name")
    found = pairs.join(texts, "bulletin_id").where(F.contains("_low", "name"))
    return found.groupBy("bulletin_id").agg(F.array_sort(F.collect_set("zone_name")).alias("zones"))


def tag_terms(bulletins: DataFrame, names: DataFrame) -> DataFrame:
    """Zones, severity terms and border terms mentioned in each bulletin.

    ``names`` holds the gazetteer (``zone_name``), one row per mapped zone.
    """
    with_low = bulletins.withColumn("_low", F.lower(collapse_ws("body")))
    found = names_in_texts(with_low.select("bulletin_id", "_low"), names)
    return with_low.join(found, "bulletin_id", "left").select(
        *bulletins.columns,
        F.coalesce("zones", F.array().cast("array<string>")).alias("zones"),
        terms_in(F.col("_low"), SEVERITY_TERMS).alias("severity"),
        terms_in(F.col("_low"), BORDER_TERMS).alias("border"),
    )


def briefing_summary() -> Column:
    """The record in plain words: how many places are affected and how badly,
    every place by name, then the warnings found in the text."""
    def known(column: str, words: str) -> Column:
        return F.concat(F.coalesce(F.col(column).cast("string"), F.lit("an unknown number of")), F.lit(words))

    toll = F.concat(known("total_cases", " people with a confirmed infection and "), known("total_deaths", " who died"))
    rate = F.coalesce(F.concat(F.lit(", one in "), F.round(F.try_divide(F.col("total_cases"), F.col("total_deaths"))).cast("long").cast("string"), F.lit(" of them")), F.lit(""))
    places = F.when(F.size("affected_zones") == 0, "No mapped zone is mentioned").otherwise(
        F.concat(F.size("affected_zones").cast("string"), F.lit(" mapped zone(s) mentioned: "), F.array_join("affected_zones", ", ")))
    warnings = F.array_distinct(F.concat("severity_flags", "cross_border"))
    watch = F.when(F.size(warnings) > 0, F.concat(F.lit("\nWatch for: "), F.array_join(warnings, ", "))).otherwise("")
    return F.concat(toll, rate, F.lit(".\n"), places, F.lit("."), watch)
