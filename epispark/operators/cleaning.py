"""Cleaning of raw situation reports and other typed-in inputs.

The per-value parsers of ``epispark.functions`` are applied as whole-table
projections; the only joins are to the alias table, which is sized by the
number of zone spellings rather than by the number of reports.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epispark.functions import clean_zone, parse_date, plain_number, strip_ws, strip_accents, title_case

# The ten per-zone metrics of the situation reports, in panel column order.
ZONE_METRICS = [
    "cumulative_suspected_cases",
    "cumulative_confirmed_cases",
    "cumulative_suspected_deaths",
    "cumulative_confirmed_deaths",
    "new_suspected_cases",
    "new_confirmed_cases",
    "contacts_seen",
    "contacts_followed",
    "hospitalised_active",
    "alerts_investigated",
]

NATIONAL_FILE_PREFIX = "sitrep__national_"
NATIONAL_ZONE = "NATIONAL"

#: Lookups of up to so many spellings (about 100 bytes each) go to every task; longer ones are joined by a shuffle.
MAX_SENT_SPELLINGS = 200_000

ROUTE_NATIONAL, ROUTE_NO_ZONE, ROUTE_NO_DATE, ROUTE_VALID = "national", "no_zone", "no_date", "valid"


def alias_lookup(aliases: DataFrame) -> DataFrame:
    """One row per cleaned observed name with its canonical name.

    Observed names are cleaned like report zones; when several rows clean to
    the same key the highest ``alias_row`` wins (later rows override).
    """
    return (
        aliases.select(clean_zone("observed_name").alias("alias_key"), "canonical_name", "alias_row")
        .where(F.col("alias_key").isNotNull())
        .groupBy("alias_key")
        .agg(F.max_by("canonical_name", "alias_row").alias("alias_canonical"))
    )


def combined_aliases(aliases: DataFrame, places: DataFrame) -> DataFrame:
    """All known spellings of zones and provinces in one lookup table.

    ``aliases`` holds alias_row, observed_name and canonical_name; ``places``
    the map's zone_name and province. Returns a row per kind (``zone`` or
    ``province``) and cleaned spelling (``alias_key``): canonical_name and
    ``listed``, whether an alias row decided it rather than the map. The last
    alias row wins over earlier ones and over the map. An alias counts as a
    province if it leads to one and to no zone of that name. Rows without a
    spelling are left out.
    """
    named = F.explode(F.array(F.struct(F.lit("zone").alias("kind"), F.col("zone_name").alias("name")),
                              F.struct(F.lit("province").alias("kind"), F.col("province").alias("name"))))
    official = places.select(named.alias("place")).select("place.*").distinct().withColumn("key", clean_zone("name")).where("key IS NOT NULL")
    kinds = official.groupBy(F.col("key").alias("goal")).agg(F.max("kind").alias("kind"))  # "zone" comes after "province"
    listed = aliases.withColumn("goal", clean_zone("canonical_name")).join(kinds, "goal", "left").select(
        F.coalesce("kind", F.lit("zone")).alias("kind"), clean_zone("observed_name").alias("alias_key"), "canonical_name", "alias_row")
    known = official.select("kind", F.col("key").alias("alias_key"), F.col("name").alias("canonical_name"), F.lit(None).cast("int").alias("alias_row"))
    last = F.max(F.struct(F.col("alias_row").alias("row"), "canonical_name"))
    return listed.union(known).where("alias_key IS NOT NULL").groupBy("kind", "alias_key").agg(last.alias("last")).select(
        "kind", "alias_key", "last.canonical_name", F.col("last.row").isNotNull().alias("listed"))


def canonicalize(df: DataFrame, cleaned_col: str, aliases: DataFrame, out_col: str,
                 flag_col: str | None = None) -> DataFrame:
    """Map an already cleaned name column to canonical names, one hop.

    Unknown names pass through unchanged. The alias table is a dimension of
    bounded size; Spark broadcasts it when its measured size is under the
    broadcast threshold and falls back to a shuffle join otherwise.
    """
    lookup = alias_lookup(aliases)
    joined = df.join(lookup, df[cleaned_col] == lookup["alias_key"], "left")
    out = joined.withColumn(out_col, F.coalesce(F.col("alias_canonical"), F.col(cleaned_col)))
    if flag_col:
        out = out.withColumn(flag_col, F.col("alias_canonical").isNotNull())
    return out.drop("alias_key", "alias_canonical")


def spellings(df: DataFrame, col: str) -> tuple[DataFrame, bool]:
    """Distinct texts of ``col``, and whether they are few enough to send to every task.

    Spark guesses their number from the size of the whole table, and would
    shuffle all lines of a large one to look up a few thousand spellings. So
    they are counted.
    """
    texts = df.select(col).where(F.col(col).isNotNull()).distinct()
    return texts, texts.limit(MAX_SENT_SPELLINGS + 1).count() <= MAX_SENT_SPELLINGS


def attach_canonical_zone(df: DataFrame, col: str, aliases: DataFrame, out: str) -> DataFrame:
    """Add ``out``, the canonical zone of the raw name in ``col``.

    The name rules run once per distinct spelling, and the resulting lookup
    (sized by the spellings, not the rows) is joined back, without a shuffle
    of the rows unless there are very many spellings.
    """
    names, few = spellings(df, col)
    names = canonicalize(names.withColumn("_cleaned", clean_zone(col)), "_cleaned", aliases, out)
    names = names.select(F.col(col).alias("_spelling"), out)
    return df.join(F.broadcast(names) if few else names, df[col] == names["_spelling"], "left").drop("_spelling")


def attach_parsed(df: DataFrame, col: str, out: str, parse: Callable[[str], Column]) -> DataFrame:
    """Add ``out``, what ``parse`` makes of the text in ``col``, worked out
    once per distinct text and joined back. Null texts give null."""
    texts, few = spellings(df, col)
    texts = texts.select(F.col(col).alias("_text"), parse(col).alias("_parsed"))
    joined = df.join(F.broadcast(texts) if few else texts, df[col] == texts["_text"], "left")
    return joined.withColumn(out, F.col("_parsed")).drop("_text", "_parsed")


def attach_parsed_date(df: DataFrame, col: str, out: str = "date") -> DataFrame:
    """Add ``out``, the date read from the raw text in ``col``, by a lookup
    sized by the calendar and the formats."""
    return attach_parsed(df, col, out, parse_date)


def metric_of(source_file: Column | str) -> Column:
    """Metric named by a report file: the text between the first ``__`` and ``.csv``."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.regexp_extract(c, r"^.*?__(.*?)(\.csv)?$", 1)


def clean_reports(reports: DataFrame, aliases: DataFrame) -> DataFrame:
    """Clean every report line and give it a route.

    Adds ``zone`` (canonical name, ``NATIONAL`` for national files), ``date``,
    ``metric`` (national files lose their ``national_`` prefix), ``value`` and
    ``route``: ``national``, ``no_zone``, ``no_date`` or ``valid``.

    The text rules run once per distinct zone spelling and per distinct date
    text, not once per line: both lookups are sized by the vocabulary of
    the sources (thousands of entries), so they are counted and sent to every
    task (very long ones are shuffle-joined), and the report lines only pay a
    hash lookup. A hot zone therefore costs nothing extra.
    """
    is_national = F.startswith(F.col("source_file"), F.lit(NATIONAL_FILE_PREFIX))
    out = attach_parsed_date(attach_canonical_zone(reports, "zone_raw", aliases, "_zone"), "report_date_raw")
    metric = metric_of("source_file")
    return (
        out.withColumn("is_national", is_national)
        .withColumn("zone", F.when(F.col("is_national"), F.lit(NATIONAL_ZONE)).otherwise(F.col("_zone")))
        .withColumn("metric", F.when(F.col("is_national"), F.regexp_replace(metric, "^national_", "")).otherwise(metric))
        .withColumn("value", plain_number("value_raw"))
        .withColumn(
            "route",
            F.when(F.col("is_national"), F.lit(ROUTE_NATIONAL))
            .when(F.col("zone").isNull(), F.lit(ROUTE_NO_ZONE))
            .when(F.col("date").isNull(), F.lit(ROUTE_NO_DATE))
            .otherwise(F.lit(ROUTE_VALID)),
        )
        .drop("_zone", "is_national")
    )


_DEC = "decimal(38,0)"


def _dec(value) -> Column:
    return F.lit(str(value)).cast(_DEC)


def arrival_order(df: DataFrame, ts_col: str = "ingested_at", id_col: str = "report_id") -> Column:
    """One exact number that orders lines by ``(ingested_at, report_id)``.

    ``micros * 10^20 + (report_id + 2^63)`` as ``decimal(38,0)``: strictly
    monotone in the pair, and fixed-width, so ``max``/``max_by`` over it stay
    in Spark's hash aggregate (a struct ordering key forces a sort-based
    aggregate). A timestamp without time zone is read by its calendar
    fields, so the key never depends on the session time zone.
    """
    ts = F.col(ts_col)
    if dict(df.dtypes)[ts_col] == "timestamp_ntz":
        day_micros = (F.hour(ts) * 3600 + F.minute(ts) * 60).cast(_DEC) * _dec(10**6) + (
            F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast(_DEC)
        micros = F.unix_date(F.to_date(ts)).cast(_DEC) * _dec(86_400 * 10**6) + day_micros
    else:
        micros = F.unix_micros(ts).cast(_DEC)
    return (micros * _dec(10**20) + (F.col(id_col).cast(_DEC) + _dec(2**63))).cast(_DEC)


def latest_per_key(clean: DataFrame, keys=("zone", "date", "metric")) -> DataFrame:
    """Keep one value per key: the line with the latest ``ingested_at``, ties
    to the greater ``report_id``. Re-delivered copies count once in
    ``n_reports``.

    Hash aggregates keyed by an exact arrival number; ``max_by`` combines
    map-side, so a hot zone never lands whole in one task before the
    partial aggregate.
    """
    order = arrival_order(clean)
    return clean.groupBy(*keys).agg(
        F.max_by("value", order).alias("value"),
        F.max_by("report_id", order).alias("report_id"),
        F.max_by("ingested_at", order).alias("ingested_at"),
        F.count_distinct("report_id").alias("n_reports"),
    )


def ingest_reports(reports: DataFrame, aliases: DataFrame) -> DataFrame:
    """Clean long table of valid zone reports: one row per (zone, date, metric)."""
    clean = clean_reports(reports, aliases)
    return latest_per_key(clean.where(F.col("route") == ROUTE_VALID))


def national_reports(reports: DataFrame, aliases: DataFrame) -> DataFrame:
    """Clean national series: one row per (metric, date), zone ``NATIONAL``."""
    clean = clean_reports(reports, aliases)
    return latest_per_key(clean.where((F.col("route") == ROUTE_NATIONAL) & F.col("date").isNotNull()))


def route_counts(clean: DataFrame) -> DataFrame:
    """Rows and distinct report ids per (source_file, route)."""
    return clean.groupBy("source_file", "route").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("report_id").alias("n_distinct_ids")
    )


def zone_name_map(raw_names: DataFrame, aliases: DataFrame, col: str = "zone_raw") -> DataFrame:
    """Distinct raw spellings with their cleaned and canonical names."""
    distinct = raw_names.select(col).where(F.col(col).isNotNull()).distinct()
    cleaned = distinct.withColumn("cleaned", clean_zone(col))
    out = canonicalize(cleaned, "cleaned", aliases, "canonical", "via_alias")
    return out.select(col, "cleaned", "canonical", F.coalesce("via_alias", F.lit(False)).alias("via_alias"))


def null_shares(df: DataFrame, cols: list[str], max_null: float = 0.70) -> DataFrame:
    """Null share of each column in one pass, and whether it survives the
    sparsity rule (dropped only when strictly above ``max_null``)."""
    n = F.count(F.lit(1))
    aggs = [F.try_divide(F.count_if(F.col(c).isNull()).cast("double"), n).alias(c) for c in cols]
    wide = df.agg(*aggs)
    stack = "stack({}, {})".format(len(cols), ", ".join(f"'{c}', `{c}`" for c in cols))
    long = wide.select(F.expr(stack).alias("column", "null_share"))
    return long.withColumn("kept", F.coalesce(F.col("null_share") <= F.lit(max_null), F.lit(True)))


def drop_sparse_columns(df: DataFrame, cols: list[str], max_null: float = 0.70) -> DataFrame:
    """Drop the columns of ``cols`` whose null share is strictly above the limit.

    Needs one profiling pass: the surviving schema depends on the data.
    """
    shares = null_shares(df, cols, max_null).where(~F.col("kept")).collect()
    return df.drop(*[r["column"] for r in shares])


def median_impute(df: DataFrame, col: str, flag_col: str = "imputed") -> DataFrame:
    """Negatives become null; nulls take the exact median of the valid values
    (mean of the two middle ones for an even count), or 0 when there are none.

    The median is one global aggregate used as a scalar subquery. The exact
    median holds the column's values in one task, so this is meant for
    dimension-sized tables (one row per zone), not for fact tables.
    """
    cleaned = df.withColumn(col, F.when(F.col(col) >= 0, F.col(col)))
    med = cleaned.agg(F.median(col)).scalar()
    return cleaned.withColumn(flag_col, F.col(col).isNull()).withColumn(
        col, F.coalesce(F.col(col), med, F.lit(0.0)))


def per_capita(df: DataFrame, cols: list[str], pop_col: str, per: float = 100000.0) -> DataFrame:
    """``<col>_rate = col / pop * per``; null for a null or zero population."""
    for c in cols:
        df = df.withColumn(f"{c}_rate", F.try_divide(F.col(c), F.col(pop_col)) * F.lit(per))
    return df


def risk_band(score: Column | str) -> Column:
    """Five warning bands cut at 0.2, 0.4, 0.6 and 0.8; a null score counts as 0."""
    s = F.coalesce(F.col(score) if isinstance(score, str) else score, F.lit(0.0))
    return (
        F.when(s >= 0.8, 4).when(s >= 0.6, 3).when(s >= 0.4, 2).when(s >= 0.2, 1).otherwise(0).cast("int")
    )


# French status words and their English translations.
STATUS_TRANSLATIONS = {
    "oui": "yes", "non": "no", "vrai": "true", "faux": "false",
    "suspect": "suspected", "confirme": "confirmed", "decede": "deceased",
}


def translate_status_columns(df: DataFrame, cols: list[str] | None = None) -> tuple[DataFrame, list[str]]:
    """Translate text columns that hold French status words.

    A column qualifies when any of its values, lower-cased, trimmed and
    accent-folded, is a status word. Qualifying columns are folded, mapped
    through the word list (other values kept) and title-cased. All of this
    runs once per distinct text of a column.
    """
    cols = cols or [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    words = F.array(*[F.lit(w) for w in STATUS_TRANSLATIONS])
    mapping = F.create_map(*[F.lit(x) for kv in STATUS_TRANSLATIONS.items() for x in kv])

    def folded(c: str) -> Column:
        return strip_accents(strip_ws(F.lower(F.col(c))))

    def translated(c: str) -> Column:
        return title_case(F.coalesce(F.try_element_at(mapping, folded(c)), folded(c)))

    hits = [c for c in cols if not df.select(F.col(c)).distinct().where(F.array_contains(words, folded(c))).isEmpty()]
    out = df
    for c in hits:
        out = attach_parsed(out, c, c, translated)
    return out.select(*[F.col(f"`{c}`") for c in df.columns]), hits


def within_dates(df: DataFrame, start: str | None = None, end: str | None = None, col: str = "date") -> DataFrame:
    """Rows from ``start`` to ``end``, both included; an end left out is open."""
    for limit, keep in ((start, F.col(col) >= F.lit(start).cast("date")), (end, F.col(col) <= F.lit(end).cast("date"))):
        df = df.where(keep) if limit else df
    return df


def complete_rows(df: DataFrame, target: str, carried: list[str], zeroed: list[str], max_null: float = 0.70) -> DataFrame:
    """Zone-days without gaps. In this order:

    1. a column that lacks more than ``max_null`` of its values is given up:
       it stays, all null, and no later step looks at it (never the target);
    2. ``carried`` columns keep their last value within a zone;
    3. rows without the target go;
    4. gaps in ``zeroed`` columns become 0;
    5. rows with any other gap go.
    """
    from epispark.operators.timeseries import forward_fill

    features = [c for c in df.columns if c not in ("zone", "date", target)]
    sparse = {r["column"] for r in null_shares(df, features, max_null).where(~F.col("kept")).collect()}
    df = df.withColumns({c: F.lit(None).cast(df.schema[c].dataType) for c in sparse}) if sparse else df
    df = forward_fill(df, [c for c in carried if c not in sparse]).where(F.col(target).isNotNull())
    used = [c for c in features if c not in sparse]
    return df.fillna(0.0, subset=[c for c in zeroed if c in used]).dropna(subset=[*used, target]).select("zone", "date", target, *features)


# French headers of delivered tables and their published names.
HEADER_TRANSLATIONS = {
    "nom_zone": "health_zone", "zone_sante": "health_zone", "province": "province", "date_rapport": "date",
    "cas_confirmes": "confirmed_cases", "cas_suspects": "suspected_cases", "deces": "deaths",
}


def translate_headers(df: DataFrame) -> DataFrame:
    """Headers in their published English form, whatever their case and outer
    spaces; an unknown one is trimmed and lower-cased. Fails when two columns
    would get the same name."""
    names = [HEADER_TRANSLATIONS.get(c.strip().lower(), c.strip().lower()) for c in df.columns]
    repeated = sorted({n for n in names if names.count(n) > 1})
    if repeated:
        raise ValueError(f"several columns mean {', '.join(repeated)}")
    return df.toDF(*names)


def clean_delivered_table(df: DataFrame) -> DataFrame:
    """A delivered table with French headers in the published English form.

    Places are cleaned (without aliases), dates and counts parsed, and text
    columns that hold status words translated. ``health_zone`` and ``date``
    come first; other columns keep their order. Works on any columns. The rules
    for places and dates run once per distinct text.
    """
    df = translate_headers(df)
    parsers = {"health_zone": clean_zone, "province": clean_zone, "date": parse_date,
               "confirmed_cases": plain_number, "suspected_cases": plain_number, "deaths": plain_number}
    text = [f.name for f in df.schema.fields if f.name not in parsers and f.dataType.simpleString() == "string"]
    df = translate_status_columns(df, text)[0] if text else df
    columns = df.columns
    df = df.withColumns({c: parse(c) for c, parse in parsers.items() if c in columns and parse is plain_number})
    for c, parse in parsers.items():
        if c in columns and parse is not plain_number:
            df = attach_parsed(df, c, c, parse)
    first = [c for c in ("health_zone", "date") if c in df.columns]
    return df.select(*first, *[c for c in df.columns if c not in first])
