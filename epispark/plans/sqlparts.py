"""DuckDB SQL fragments behind the jobs' reference SQL.

The reference SQL restates each job's rules in plain SQL over the same
tables, so a job can be checked against an independent statement of what it
returns. These helpers build the shared pieces: name cleaning, date and
number parsing, the alias lookup, the cleaned report lines, the clean long
table, the zone panel and the static panel.
"""

from __future__ import annotations

from epispark.operators.cleaning import ZONE_METRICS
from epispark.operators.panel import STATIC_METRICS


def trim_ws(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def title_case(x: str) -> str:
    """Upper-case the first letter of every letter run, lower-case the rest
    (input is ASCII)."""
    return (f"array_to_string(list_transform(regexp_extract_all(lower({x}), '[a-z]+|[^a-z]+'), "
            f"lambda p: upper(p[1]) || p[2:]), '')")


def fold_name(x: str) -> str:
    """Drop a leading 'Zone de santé', fold accents to ASCII and trim."""
    no_prefix = rf"regexp_replace({x}, '^\s*(?i:zone\s+de\s+sant[eé])(\s+|$)', '')"
    return trim_ws(rf"regexp_replace(strip_accents({no_prefix}), '[^\x00-\x7F]', '', 'g')")


def clean_zone(x: str) -> str:
    t = fold_name(x)
    return f"(CASE WHEN {t} = '' OR upper({t}) = 'NA' THEN NULL ELSE {title_case(t)} END)"


PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def plain_number(x: str) -> str:
    t = trim_ws(x)
    return f"(CASE WHEN regexp_matches({t}, '{PLAIN_NUMBER}') THEN TRY_CAST({t} AS DOUBLE) END)"


# Accepted report-date layouts in the order they are tried, with the shape
# each must have and the matching strptime pattern.
DATE_FORMATS = [
    ("yyyy-M-d", r"^\d{4}-\d{1,2}-\d{1,2}$", "%Y-%m-%d"),
    ("yyyy/M/d", r"^\d{4}/\d{1,2}/\d{1,2}$", "%Y/%m/%d"),
    ("d/M/yyyy", r"^\d{1,2}/\d{1,2}/\d{4}$", "%d/%m/%Y"),
    ("M/d/yyyy", r"^\d{1,2}/\d{1,2}/\d{4}$", "%m/%d/%Y"),
    ("d-M-yyyy", r"^\d{1,2}-\d{1,2}-\d{4}$", "%d-%m-%Y"),
    ("yyyy.M.d", r"^\d{4}\.\d{1,2}\.\d{1,2}$", "%Y.%m.%d"),
    ("yyyyMMdd", r"^\d{8}$", "%Y%m%d"),
]


def _date_text(x: str) -> str:
    return rf"""regexp_replace({x}, '[\[\]{{}}()"''`\s]', '', 'g')"""


def _date_tries(x: str) -> list[tuple[str, str]]:
    s = _date_text(x)
    return [(name, f"(CASE WHEN regexp_matches({s}, '{guard}') THEN CAST(try_strptime({s}, '{fmt}') AS DATE) END)")
            for name, guard, fmt in DATE_FORMATS]


def parse_date(x: str) -> str:
    return "coalesce(" + ", ".join(d for _, d in _date_tries(x)) + ")"


def date_format(x: str) -> str:
    return "(CASE " + " ".join(f"WHEN {d} IS NOT NULL THEN '{n}'" for n, d in _date_tries(x)) + " END)"


def label_name(x: str) -> str:
    """A matrix header without a trailing '(...)' or '.<digits>' copy
    marker, underscores read as spaces."""
    c = trim_ws(x)
    c = rf"regexp_replace({c}, '\.\d+$', '')"
    c = rf"regexp_replace({c}, '\s*\([^()]*\)$', '')"
    c = rf"regexp_replace({c}, '\.\d+$', '')"
    return f"replace({c}, '_', ' ')"


def split_numeric(x: str) -> tuple[str, str]:
    """``(value_numeric, value_text)`` of a trimmed raw value: commas are
    thousands separators; a non-number keeps its text; blank gives nulls."""
    num = plain_number(f"replace({x}, ',', '')")
    return num, f"(CASE WHEN {num} IS NULL AND {x} <> '' THEN {x} END)"


def metric_of(x: str) -> str:
    return rf"regexp_extract({x}, '^.*?__(.*?)(\.csv)?$', 1)"


_CTES: dict[str, tuple[tuple[str, ...], str]] = {}


def define(name: str, deps: tuple[str, ...], body: str) -> None:
    """Register a named common table expression and the ones it reads."""
    _CTES[name] = (deps, body)


def with_ctes(*names: str) -> str:
    """A ``WITH`` clause defining ``names`` and everything they read, each
    once, dependencies first. More CTEs can follow after a comma."""
    order: list[str] = []

    def visit(n: str) -> None:
        if n in order:
            return
        for d in _CTES[n][0]:
            visit(d)
        order.append(n)

    for n in names:
        visit(n)
    return "WITH " + ",\n".join(f"{n} AS ({_CTES[n][1]})" for n in order)


define("alias_lookup", (), f"""
  SELECT alias_key, arg_max(canonical_name, alias_row) AS alias_canonical
  FROM (SELECT {clean_zone('observed_name')} AS alias_key, canonical_name, alias_row FROM zone_aliases)
  WHERE alias_key IS NOT NULL GROUP BY alias_key""")

# Every report line with zone, date, metric, value and route.
define("report_lines", (), f"""
  SELECT r.*, starts_with(source_file, 'sitrep__national_') AS is_national,
         {clean_zone('zone_raw')} AS cleaned, {parse_date('report_date_raw')} AS date,
         {metric_of('source_file')} AS metric, {plain_number('value_raw')} AS value
  FROM case_reports r""")

define("clean_reports", ("alias_lookup", "report_lines"), """
  SELECT l.*, coalesce(a.alias_canonical, l.cleaned) AS zone,
         CASE WHEN is_national THEN 'national'
              WHEN coalesce(a.alias_canonical, l.cleaned) IS NULL THEN 'no_zone'
              WHEN l.date IS NULL THEN 'no_date' ELSE 'valid' END AS route
  FROM report_lines l LEFT JOIN alias_lookup a ON a.alias_key = l.cleaned""")

# One row per (zone, date, metric) of valid lines: the latest delivered line.
define("valid_ranked", ("clean_reports",), """
  SELECT zone, date, metric, value, report_id, ingested_at,
         row_number() OVER (PARTITION BY zone, date, metric ORDER BY ingested_at DESC, report_id DESC) AS rn
  FROM clean_reports WHERE route = 'valid'""")

define("valid_counts", ("clean_reports",), """
  SELECT zone, date, metric, count(DISTINCT report_id) AS n_reports
  FROM clean_reports WHERE route = 'valid' GROUP BY ALL""")

define("clean_long", ("valid_ranked", "valid_counts"), """
  SELECT v.zone, v.date, v.metric, v.value, v.report_id, v.ingested_at, c.n_reports
  FROM valid_ranked v JOIN valid_counts c USING (zone, date, metric) WHERE v.rn = 1""")

PANEL_COLUMNS = ", ".join(f"max(value) FILTER (WHERE metric = '{m}') AS {m}" for m in ZONE_METRICS)

define("zone_panel", ("clean_long",), f"""
  SELECT zone, date, {PANEL_COLUMNS} FROM clean_long GROUP BY zone, date""")

STATIC_PANEL_COLUMNS = ", ".join(f"max(value) FILTER (WHERE metric = '{m}') AS {m}" for m in STATIC_METRICS)

# Static file lines with canonical zone, metric and value, header lines dropped.
define("static_raw", (), f"""
  SELECT s.*, {clean_zone('zone_label')} AS cleaned, {metric_of('source_file')} AS metric,
         {plain_number('value_raw')} AS value
  FROM static_metrics s WHERE lower(trim(zone_label)) <> 'nom'""")

define("static_lines", ("alias_lookup", "static_raw"), """
  SELECT coalesce(a.alias_canonical, s.cleaned) AS zone, s.metric, s.value, s.source_file
  FROM static_raw s LEFT JOIN alias_lookup a ON a.alias_key = s.cleaned""")

define("static_panel", ("static_lines",), f"""
  SELECT zone, {STATIC_PANEL_COLUMNS} FROM static_lines WHERE zone IS NOT NULL GROUP BY zone""")

# Travel-time cells labelled by canonical row names; repeated labels keep the
# smallest position.
define("travel_cells", (), """
  SELECT DISTINCT origin_pos, destination_pos, origin_label, destination_label, minutes FROM travel_times""")

define("travel_labels", ("alias_lookup", "travel_cells"), f"""
  SELECT label, min(pos) AS pos FROM (
    SELECT c.pos, coalesce(a.alias_canonical, c.cleaned) AS label
    FROM (SELECT origin_pos AS pos, {clean_zone('min(origin_label)')} AS cleaned FROM travel_cells GROUP BY origin_pos) c
    LEFT JOIN alias_lookup a ON a.alias_key = c.cleaned)
  WHERE label IS NOT NULL GROUP BY label""")

define("travel_edges", ("travel_cells", "travel_labels"), """
  SELECT c.origin_pos, c.destination_pos, o.label AS origin, d.label AS destination, c.minutes
  FROM travel_cells c JOIN travel_labels o ON o.pos = c.origin_pos JOIN travel_labels d ON d.pos = c.destination_pos""")

# (date, zone) with positive cumulative suspected cases reported that day.
define("active_zones", ("zone_panel",), """
  SELECT DISTINCT date, zone FROM zone_panel WHERE cumulative_suspected_cases > 0""")

# The dense spine: every panel zone x every day of the panel's range, with
# filled cumulative confirmed cases and new cases (0 where missing).
define("panel_bounds", ("zone_panel",), "SELECT min(date) AS lo, max(date) AS hi FROM zone_panel")

define("spine_days", ("zone_panel", "panel_bounds"), """
  SELECT z.zone, CAST(unnest(generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date
  FROM (SELECT DISTINCT zone FROM zone_panel) z, panel_bounds b""")

define("spine", ("spine_days",), """
  SELECT s.zone, s.date,
         coalesce(last_value(p.cumulative_confirmed_cases IGNORE NULLS) OVER (
           PARTITION BY s.zone ORDER BY s.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) AS cum_confirmed,
         coalesce(p.new_confirmed_cases, 0.0) AS new_cases
  FROM spine_days s LEFT JOIN zone_panel p USING (zone, date)""")

define("spine_scored", ("spine", "panel_bounds"), """
  SELECT zone, date, cum_confirmed, new_cases,
         CASE WHEN complete AND b_sum > 0 THEN a_sum / b_sum ELSE 1.0 END AS rt_proxy,
         NOT (complete AND b_sum > 0) AS rt_imputed,
         CASE WHEN coalesce(ahead, 0) > 0 THEN 1 ELSE 0 END AS label,
         date + 7 > hi AS censored
  FROM (SELECT s.*, b.hi, s.date - b.lo >= 13 AS complete,
               sum(new_cases) OVER (PARTITION BY zone ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS a_sum,
               sum(new_cases) OVER (PARTITION BY zone ORDER BY date ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING) AS b_sum,
               sum(new_cases) OVER (PARTITION BY zone ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING) AS ahead
        FROM spine s, panel_bounds b)""")

# National series: national-route lines, latest delivered line per (metric,
# date), metric without its 'national_' prefix.
define("national_long", ("clean_reports",), """
  SELECT 'NATIONAL' AS zone, regexp_replace(metric, '^national_', '') AS metric, date, value
  FROM (SELECT *, row_number() OVER (PARTITION BY metric, date ORDER BY ingested_at DESC, report_id DESC) AS rn
        FROM clean_reports WHERE route = 'national' AND date IS NOT NULL)
  WHERE rn = 1""")
