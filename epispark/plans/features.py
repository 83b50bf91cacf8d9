"""Feature tables for the models: the onset model table, the training table
and the accelerating-zones report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epispark.operators import cleaning, geo, timeseries as ts
from epispark.operators.cleaning import ZONE_METRICS
from epispark.plans import geography, inputs, reports, series, sqlparts
from epispark.session import job_dir
from epispark.sources.sinks import write_table

TRAIN_CUTOFF = "2026-06-15"
MODEL_FEATURES = ["value", "days_since_first_case", "pop_density", "travel_time_to_epicenter"]


def model_table_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The onset-model table as a plan, not yet written."""
    return model_table_from_panel(spark, data_dir, inputs.zone_panel(spark, data_dir))


def build_model_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Onset-model rows: cumulative confirmed cases, days since the first
    case, population density, travel time to the epicenter and the label over
    the next seven reports. Writes the model table and returns it."""
    out = out_dir or job_dir(spark, "build_model_table", data_dir)
    return write_table(model_table_plan(spark, data_dir), f"{out}/model_table")


def model_table_from_panel(spark: SparkSession, data_dir: str, panel: DataFrame) -> DataFrame:
    """Model-table rows of a given zone panel: features and label."""
    labelled = ts.label_next_rows(model_features(spark, data_dir, panel), "value", 7)
    return labelled.select("zone", "date", *MODEL_FEATURES, "target")


def model_features(spark: SparkSession, data_dir: str, panel: DataFrame, epicenter: str | None = None) -> DataFrame:
    """Model features of every zone-day with a cumulative confirmed count, the
    newest included. Density and travel time come from the static tables of
    ``data_dir``; the epicenter is the zone with the most report lines there
    unless given."""
    p = panel.where(F.col("cumulative_confirmed_cases").isNotNull()).select(
        "zone", "date", F.col("cumulative_confirmed_cases").alias("value")
    )
    first = F.min(F.when(F.col("value") > 0, F.col("date"))).over(ts.Window.partitionBy("zone"))
    p = p.withColumn(
        "days_since_first_case",
        F.coalesce(F.greatest(F.datediff("date", first), F.lit(0)), F.lit(0)).cast("int"),
    )
    density = reports.impute_density_median(spark, data_dir)
    median = density.where(~F.col("imputed")).agg(F.median("density")).scalar()
    p = p.join(density.select("zone", F.col("density").alias("pop_density")), "zone", "left").withColumn(
        "pop_density", F.coalesce("pop_density", median, F.lit(0.0))
    )
    epi = epicenter or inputs.default_epicenter(spark, data_dir)
    travel = geo.travel_time_to(inputs.travel_edges(spark, data_dir), epi).select(
        F.col("origin").alias("zone"), F.col("minutes").alias("travel_time_to_epicenter")
    )
    return p.join(travel, "zone", "left").select(
        "zone", "date", "value", "days_since_first_case", "pop_density",
        F.coalesce("travel_time_to_epicenter", F.lit(-1.0)).alias("travel_time_to_epicenter"))


def accelerating_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones with a real growth ratio on the last day, ranked by it, with
    the distance to the nearest other active zone and the case rate."""
    spine = series.dense_spine_plan(spark, data_dir)
    last = spine.agg(F.max("date")).scalar()
    today = spine.where((F.col("date") == last) & ~F.col("rt_imputed"))
    edges = inputs.travel_edges(spark, data_dir)
    near = geo.nearest_active_zone(edges, geo.active_zones(inputs.zone_panel(spark, data_dir)))
    near = near.where(F.col("date") == last).select(F.col("origin").alias("zone"), "min_minutes_to_active_zone")
    pop = inputs.static_panel(spark, data_dir).select("zone", "pop_count")
    j = today.join(near, "zone", "left").join(pop, "zone", "left")
    rate = F.try_divide(F.col("cum_confirmed"), F.col("pop_count")) * F.lit(100000.0)
    rank = F.row_number().over(ts.Window.orderBy(F.desc("rt_proxy"), "zone"))
    return j.select(
        rank.cast("int").alias("rank"), "zone", "date", "rt_proxy", "cum_confirmed", "min_minutes_to_active_zone",
        rate.alias("cum_confirmed_rate"),
    )


def build_training_table(spark: SparkSession, data_dir: str, target: str = "new_suspected_cases",
                         panel: DataFrame | None = None) -> DataFrame:
    """Model-ready zone-day table.

    The panel is left-joined with proximity to active zones on (zone, date)
    and with static mobility and population on zone. Then, in order: metric
    columns above 70% missing are dropped (keys and the target are kept),
    cumulative counts are carried forward per zone, rows without the target
    are dropped, secondary columns go, mobility gaps become 0 and rows still
    incomplete are dropped. ``panel`` is a stored zone panel to start from;
    by default the panel is built from the reports.
    """
    panel = panel if panel is not None else inputs.stored_panel(spark, data_dir)
    edges = inputs.travel_edges(spark, data_dir)
    near = geo.nearest_active_zone(edges, geo.active_zones(panel)).select(
        F.col("origin").alias("zone"), "date", "min_minutes_to_active_zone"
    )
    static = inputs.static_panel(spark, data_dir).select(
        "zone", "outflow_20260524__static", "inflow_20260524__static", "pop_count", "pop_density"
    )
    t = panel.join(near, ["zone", "date"], "left").join(static, "zone", "left")
    candidates = [c for c in ZONE_METRICS if c != target]
    t = cleaning.drop_sparse_columns(t, candidates, 0.70)
    cumulative = [c for c in t.columns if c.startswith("cumulative_")]
    t = ts.forward_fill(t, cumulative)
    t = t.where(F.col(target).isNotNull())
    secondary = ["cumulative_confirmed_deaths", "cumulative_suspected_deaths"]
    t = t.drop(*[c for c in secondary if c in t.columns])
    t = t.fillna(0.0, subset=["outflow_20260524__static", "inflow_20260524__static"])
    t = t.fillna(-1.0, subset=["min_minutes_to_active_zone"])
    return t.dropna()


MOBILITY = ["outflow_20260524__static", "inflow_20260524__static"]
GROWTH_FEATURES = [
    "new_suspected_cases", "new_confirmed_cases", "cumulative_suspected_cases", "cumulative_confirmed_cases", "cumulative_suspected_deaths",
    "contacts_seen", "contacts_followed", "hospitalised_active", "alerts_investigated", "min_minutes_to_active_zone", *MOBILITY, "pop_count", "pop_density",
]


def growth_training_table(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Training rows without gaps, each with its zone's growth ratio.

    The panel meets proximity to active zones and the static metrics, gaps are
    closed as in ``cleaning.complete_rows``, and the four-day growth ratio of
    suspected cases is attached; 1.0 stands for an unknown one. ``start`` and
    ``end`` (ISO dates, both included) limit the days that are cleaned; growth
    and proximity always follow from all reports.
    """
    out = out_dir or job_dir(spark, "growth_training_table", data_dir)
    panel = write_table(inputs.zone_panel(spark, data_dir), f"{out}/zone_panel")
    near = geo.nearest_active_zone(inputs.travel_edges(spark, data_dir), geo.active_zones(panel))
    near = near.select(F.col("origin").alias("zone"), "date", "min_minutes_to_active_zone")
    static = inputs.static_panel(spark, data_dir).select("zone", *MOBILITY, "pop_count", "pop_density")
    joined = cleaning.within_dates(panel, start, end).join(near, ["zone", "date"], "left").join(static, "zone", "left")
    joined = write_table(joined.select("zone", "date", *GROWTH_FEATURES), f"{out}/joined")
    rows = cleaning.complete_rows(joined, "new_suspected_cases", [c for c in GROWTH_FEATURES if c.startswith("cumulative_")], MOBILITY)
    growth = ts.rt_proxy_cumulative(panel, "cumulative_suspected_cases").select("zone", "date", "rt_proxy")
    rows = rows.join(growth, ["zone", "date"], "left").withColumn("rt_proxy_is_imputed", F.col("rt_proxy").isNull())
    return write_table(rows.withColumn("rt_proxy", F.coalesce("rt_proxy", F.lit(1.0))), f"{out}/growth_training_table")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features z-scored with the train period's mean and population
    deviation, for train and test rows."""
    from epispark.operators import models

    t = build_model_table(spark, data_dir).withColumn(
        "split", F.when(F.col("date") < F.lit(TRAIN_CUTOFF).cast("date"), "train").otherwise("test")
    )
    z = models.standardize(t, MODEL_FEATURES, F.col("split") == "train")
    return z.select("zone", "date", "split", *[f"z_{c}" for c in MODEL_FEATURES])


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights of the onset label over training rows."""
    from epispark.operators import models

    train = build_model_table(spark, data_dir).where(F.col("date") < F.lit(TRAIN_CUTOFF).cast("date"))
    return models.class_weights(train, "target")


# Reference SQL (DuckDB, over the tables as views of the same names).

BUILD_MODEL_TABLE_SQL = f"""{sqlparts.with_ctes("zone_panel")},
dens AS ({reports.IMPUTE_DENSITY_MEDIAN_SQL}),
tte AS ({geography.TRAVEL_TIME_TO_EPICENTER_SQL}),
base AS (SELECT zone, date, cumulative_confirmed_cases AS value FROM zone_panel WHERE cumulative_confirmed_cases IS NOT NULL),
f AS (SELECT *, min(date) FILTER (WHERE value > 0) OVER (PARTITION BY zone) AS first_date,
             coalesce(greatest(value - lag(value) OVER w, 0), 0) AS inc, lead(date) OVER w AS next_date
      FROM base WINDOW w AS (PARTITION BY zone ORDER BY date)),
s AS (SELECT *, sum(inc) OVER (PARTITION BY zone ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING) AS ahead FROM f)
SELECT s.zone, s.date, s.value,
       CAST(CASE WHEN first_date IS NULL THEN 0 ELSE greatest(s.date - first_date, 0) END AS INTEGER) AS days_since_first_case,
       coalesce(d.density, (SELECT median(density) FROM dens), 0.0) AS pop_density,
       coalesce(t.minutes, -1.0) AS travel_time_to_epicenter,
       CASE WHEN coalesce(ahead, 0) > 0 THEN 1 ELSE 0 END AS target
FROM s LEFT JOIN dens d USING (zone) LEFT JOIN tte t ON t.origin = s.zone
WHERE next_date IS NOT NULL"""

ACCELERATING_ZONES_SQL = f"""{sqlparts.with_ctes("spine_scored", "static_panel")},
near AS ({geography.NEAREST_ACTIVE_ZONE_SQL}),
today AS (SELECT * FROM spine_scored WHERE date = (SELECT max(date) FROM spine_scored) AND NOT rt_imputed)
SELECT CAST(row_number() OVER (ORDER BY t.rt_proxy DESC, t.zone) AS INTEGER) AS rank, t.zone, t.date, t.rt_proxy,
       t.cum_confirmed, n.min_minutes_to_active_zone, t.cum_confirmed / nullif(p.pop_count, 0) * 100000 AS cum_confirmed_rate
FROM today t LEFT JOIN near n ON n.origin = t.zone AND n.date = t.date LEFT JOIN static_panel p ON p.zone = t.zone"""

_MODEL_TABLE = f"model_table AS ({BUILD_MODEL_TABLE_SQL})"

STANDARDIZE_FEATURES_SQL = f"""WITH {_MODEL_TABLE},
t AS (SELECT *, CASE WHEN date < DATE '{TRAIN_CUTOFF}' THEN 'train' ELSE 'test' END AS split FROM model_table),
m AS (SELECT {", ".join(f"avg({c}) FILTER (WHERE split = 'train') AS mean_{c}, "
                        f"stddev_pop({c}) FILTER (WHERE split = 'train') AS dev_{c}" for c in MODEL_FEATURES)} FROM t)
SELECT zone, date, split,
       {", ".join(f"({c} - mean_{c}) / CASE WHEN dev_{c} = 0 THEN 1 ELSE dev_{c} END AS z_{c}" for c in MODEL_FEATURES)}
FROM t, m"""

BALANCED_CLASS_WEIGHTS_SQL = f"""WITH {_MODEL_TABLE},
t AS (SELECT target FROM model_table WHERE date < DATE '{TRAIN_CUTOFF}')
SELECT target, count(*) AS n_class, (SELECT count(*) FROM t) / (2.0 * count(*)) AS weight FROM t GROUP BY target"""

_GAPS = [c for c in GROWTH_FEATURES if c != "new_suspected_cases"]


def _filled(c: str) -> str:
    """A column after the missing-value steps that come before rows are dropped."""
    if c.startswith("cumulative_"):
        return f"last_value({c} IGNORE NULLS) OVER (PARTITION BY zone ORDER BY date)"
    return f"coalesce({c}, 0.0)" if c in MOBILITY else c


GROWTH_TRAINING_TABLE_SQL = f"""{sqlparts.with_ctes("zone_panel", "static_panel")},
near AS ({geography.NEAREST_ACTIVE_ZONE_SQL}),
growth AS ({series.RT_PROXY_CUMULATIVE_SQL}),
joined AS (SELECT p.zone, p.date, {", ".join(GROWTH_FEATURES)}
           FROM zone_panel p LEFT JOIN near n ON n.origin = p.zone AND n.date = p.date LEFT JOIN static_panel s ON s.zone = p.zone),
sparse AS (SELECT {", ".join(f"avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END) > 0.70 AS no_{c}" for c in _GAPS)} FROM joined),
filled AS (SELECT zone, date, new_suspected_cases, {", ".join(f"CASE WHEN NOT no_{c} THEN {_filled(c)} END AS {c}, no_{c}" for c in _GAPS)}
           FROM joined, sparse)
SELECT f.zone, f.date, {", ".join(f"f.{c}" for c in GROWTH_FEATURES)}, coalesce(g.rt_proxy, 1.0) AS rt_proxy, g.rt_proxy IS NULL AS rt_proxy_is_imputed
FROM filled f LEFT JOIN growth g ON g.zone = f.zone AND g.date = f.date
WHERE f.new_suspected_cases IS NOT NULL AND {" AND ".join(f"(no_{c} OR f.{c} IS NOT NULL)" for c in _GAPS)}"""
