"""Reference SQL (DuckDB dialect) stating the result of a job over the injury tables.

Each statement reads the tables as views under their own names and gives what the
job of the same name returns; tests compare the Spark job with it.  They are
written for the injury export's known schema (18 columns, four unit columns).
"""

from __future__ import annotations

# The raw export's columns and whether each is text ("s"), an integer ("i"),
# a timestamp ("t") or floating ("f").
RAW_COLUMNS = (
    ("case_id", "i"), ("player_id", "i"), ("player_name", "s"), ("club_id", "i"),
    ("season", "s"), ("player_age", "s"), ("player_position", "s"), ("injury", "s"),
    ("injured_from", "s"), ("injured_until", "s"), ("days", "s"), ("games_missed", "s"),
    ("weight_kg", "s"), ("height", "s"), ("notes", "s"), ("source_file", "s"),
    ("loaded_at", "t"), ("empty", "f"),
)
UNIT_COLUMNS = ("player_age", "days", "weight_kg", "height")
CLEANED_NUMERIC = ("case_id", "player_id", "club_id", "player_age", "days", "weight_kg", "height", "empty")
NAMES = [c for c, _ in RAW_COLUMNS]


def _num(x: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({x}, '-?[0-9]+(\\.[0-9]+)?', 0), '') AS DOUBLE)"


def _norm(x: str) -> str:
    return f"lower(trim(regexp_replace({x}, '\\s+', ' ', 'g')))"


def _date(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST(TRY_STRPTIME({x}, '%Y-%m-%d') AS DATE) END")


def _season(x: str) -> str:
    return f"regexp_replace({x}, '^([0-9]{{4}})-[0-9]{{2}}([0-9]{{2}})$', '\\1/\\2')"


def _missing(c: str, kind: str, rel: str = "") -> str:
    ref = f"{rel}{c}"
    return f"({ref} IS NULL OR isnan({ref}))" if kind == "f" else f"({ref} IS NULL)"


CLEANED = "cleaned AS (SELECT " + ", ".join(
    f"{_num(c)} AS {c}" if c in UNIT_COLUMNS else c for c in NAMES) + " FROM injury_records)"
CLEANED_WITH_RAW = "cleaned_raw AS (SELECT " + ", ".join(
    f"{_num(c)} AS {c}" if c in UNIT_COLUMNS else c for c in NAMES) + ", " + ", ".join(
    f"{c} AS raw_{c}" for c in UNIT_COLUMNS) + " FROM injury_records)"
# Current version: latest loaded_at, then most days; remaining ties go to the largest
# value of the other columns in table order (nulls lowest), as the Spark job does.
TIE_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in NAMES if c not in ("case_id", "loaded_at", "days"))
CURRENT = ("current AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, count(*) OVER (PARTITION BY case_id) AS n_versions, "
           "row_number() OVER (PARTITION BY case_id ORDER BY loaded_at DESC NULLS LAST, days DESC NULLS LAST, "
           f"{TIE_ORDER}) AS _rn FROM cleaned) WHERE _rn = 1)")
DICTIONARY = ("dict AS (SELECT DISTINCT ON (norm) norm, injury_type_id, injury_name, body_part, category FROM ("
              f"SELECT {_norm('s')} AS norm, injury_type_id, injury_name, body_part, category FROM ("
              "SELECT injury_type_id, injury_name, body_part, category, "
              "unnest(list_prepend(injury_name, aliases)) AS s FROM injury_types)))")
MATCHED = (f"matched AS (SELECT c.*, d.injury_type_id, d.injury_name, d.body_part, d.category "
           f"FROM current c LEFT JOIN dict d ON {_norm('c.injury')} = d.norm)")
BASE = f"WITH {CLEANED}, {CURRENT}, {DICTIONARY}, {MATCHED} "
RISK_LABEL = ("CASE WHEN days <= 14 THEN 'Low' WHEN days <= 28 THEN 'Medium' "
              "WHEN days <= 60 THEN 'High' ELSE 'Critical' END")
CATEGORY_WEIGHT = ("CASE category WHEN 'ligament' THEN 3 WHEN 'tendon' THEN 3 WHEN 'bone' THEN 2 "
                   "WHEN 'cartilage' THEN 2 WHEN 'surgery' THEN 2 WHEN 'muscle' THEN 1 WHEN 'joint' THEN 1 "
                   "WHEN 'overuse' THEN 1 WHEN 'head' THEN 1 WHEN 'contusion' THEN 0.5 ELSE 0 END")
BUCKET = "CAST(CAST(('0x' || substr(md5('42:' || CAST(player_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 AS INTEGER)"


def _union(parts: list[str]) -> str:
    return " UNION ALL ".join(parts)


TABLE_SHAPE_SQL = ("SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(18 AS INTEGER) AS n_columns, "
                   "count(*) = 0 AS is_empty FROM injury_records")

NULL_COUNTS_SQL = _union([
    f"SELECT '{c}' AS column_name, CAST(count_if({_missing(c, k)}) AS BIGINT) AS n_null, "
    f"CASE WHEN count(*) = 0 THEN NULL ELSE count_if({_missing(c, k)}) / count(*) END AS null_share "
    "FROM injury_records" for c, k in RAW_COLUMNS])

DUPLICATE_ROWS_SQL = ("SELECT CAST(count(*) AS BIGINT) AS n_rows, "
                      "CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM injury_records)) AS BIGINT) AS n_distinct, "
                      "CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM injury_records)) AS BIGINT) "
                      "AS n_duplicate FROM injury_records")

QUALITY_REPORT_SQL = (
    "WITH n AS (SELECT * FROM (" + NULL_COUNTS_SQL + ")), d AS (" + DUPLICATE_ROWS_SQL + ") "
    "SELECT n.column_name, n.n_null, n.null_share, d.n_rows, CAST(18 AS INTEGER) AS n_columns, d.n_duplicate "
    "FROM n CROSS JOIN d")

DISTINCT_COUNTS_SQL = _union([
    f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS n_values, "
    f"CAST(count(DISTINCT {c}) AS BIGINT) AS n_distinct FROM injury_records" for c, _ in RAW_COLUMNS])

DETECT_UNIT_COLUMNS_SQL = "SELECT column_name, n_values, n_matches, " \
    "CASE WHEN n_values = 0 THEN NULL ELSE n_matches / n_values END AS match_share, " \
    "coalesce(CASE WHEN n_values = 0 THEN NULL ELSE n_matches / n_values END >= 0.5, false) AS converted FROM (" + \
    _union([f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS n_values, "
            f"CAST(count_if(regexp_matches({c}, '[0-9]\\s*(day|year|kg|cm)', 'i')) AS BIGINT) AS n_matches "
            "FROM injury_records" for c, k in RAW_COLUMNS if k == "s"]) + ")"

EXTRACT_NUMERIC_SQL = _union([
    f"SELECT '{c}' AS column_name, {c} AS raw_value, {_num(c)} AS value, CAST(count(*) AS BIGINT) AS n_rows "
    f"FROM injury_records GROUP BY {c}" for c in UNIT_COLUMNS])

COERCE_MISSING_SQL = _union([
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, "
    f"CAST(count_if({c} IS NULL) AS BIGINT) AS n_raw_null, "
    f"CAST(count_if({c} IS NOT NULL AND {_num(c)} IS NULL) AS BIGINT) AS n_coerced, "
    f"CAST(count_if({_num(c)} IS NOT NULL) AS BIGINT) AS n_numeric FROM injury_records" for c in UNIT_COLUMNS])

CATEGORY_FREQUENCIES_SQL = _union([
    f"SELECT '{c}' AS column_name, {c} AS value, CAST(count(*) AS BIGINT) AS n_rows, "
    f"count(*) / (SELECT count(*) FROM injury_records) AS share FROM injury_records GROUP BY {c}"
    for c in ("player_position", "injury", "season")])

NULL_SHARE_BY_SOURCE_SQL = _union([
    f"SELECT source_file, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, "
    f"CAST(count_if({_missing(c, k)}) AS BIGINT) AS n_null, count_if({_missing(c, k)}) / count(*) AS null_share "
    "FROM injury_records GROUP BY source_file" for c, k in RAW_COLUMNS])

CANONICAL_INJURIES_SQL = (
    f"WITH {DICTIONARY}, raw AS (SELECT injury AS raw_injury, CAST(count(*) AS BIGINT) AS n_rows "
    "FROM injury_records GROUP BY injury) "
    f"SELECT r.raw_injury, d.injury_type_id, d.injury_name, r.n_rows FROM raw r "
    f"LEFT JOIN dict d ON {_norm('r.raw_injury')} = d.norm")

CLEAN_INJURY_RECORDS_SQL = f"WITH {CLEANED} SELECT * FROM cleaned"

DEDUPE_INJURY_RECORDS_SQL = f"WITH {CLEANED}, {CURRENT} SELECT * FROM current"

KPIS_SQL = (
    f"WITH {CLEANED}, p AS (SELECT {_norm('player_position')} AS position, days FROM cleaned) "
    "SELECT position, GROUPING(position) = 1 AS is_total, CAST(count(*) AS BIGINT) AS n_rows, "
    "CAST(count(days) AS BIGINT) AS n_days, sum(days) AS sum_days, avg(days) AS mean_days, "
    "max(days) AS max_days FROM p GROUP BY ROLLUP (position)")

HOLDOUT_SPLIT_SQL = (
    f"WITH {CLEANED}, {CURRENT} SELECT case_id, player_id, {BUCKET} AS bucket, "
    f"coalesce({BUCKET} < 80, false) AS is_training FROM current")

RISK_CATEGORY_SQL = (
    f"WITH {CLEANED}, {CURRENT} SELECT case_id, days, CAST(CASE WHEN days <= 14 THEN 0 WHEN days <= 28 THEN 1 "
    f"WHEN days <= 60 THEN 2 ELSE 3 END AS INTEGER) AS class_id, {RISK_LABEL} AS risk_category "
    "FROM current WHERE days IS NOT NULL")

RISK_INDEX_SQL = (BASE + f"SELECT case_id, category, 0.05 * player_age + {CATEGORY_WEIGHT} AS composite_risk_index "
                  "FROM matched")

AGE_BAND_SEVERITY_SQL = (
    f"WITH {CLEANED}, {CURRENT}, g AS (SELECT CASE WHEN player_age IS NULL THEN 'unknown' "
    "WHEN player_age < 21 THEN 'under 21' WHEN player_age < 25 THEN '21-24' WHEN player_age < 29 THEN '25-28' "
    f"WHEN player_age < 33 THEN '29-32' ELSE '33+' END AS age_band, {RISK_LABEL} AS risk_class "
    "FROM current WHERE days IS NOT NULL) "
    "SELECT age_band, risk_class, CAST(count(*) AS BIGINT) AS n_cases, "
    "count(*) / sum(count(*)) OVER (PARTITION BY age_band) AS share_of_band FROM g GROUP BY age_band, risk_class")

MONTHLY_DAYS_LOST_SQL = (
    f"WITH {CLEANED}, {CURRENT}, m AS (SELECT date_trunc('month', {_date('injured_from')}) AS month, days, "
    "injured_until FROM current) "
    "SELECT CAST(month AS DATE) AS month, CAST(count(*) AS BIGINT) AS n_cases, CAST(count(days) AS BIGINT) AS n_with_days, "
    "sum(days) AS days_lost, CAST(count_if(injured_until IS NULL) AS BIGINT) AS n_ongoing "
    "FROM m WHERE month IS NOT NULL GROUP BY month")

TOP_PLAYERS_BY_DAYS_LOST_SQL = (
    f"WITH {CLEANED}, {CURRENT}, p AS (SELECT club_id, player_id, sum(coalesce(days, 0)) AS days_lost, "
    "CAST(count(*) AS BIGINT) AS n_cases FROM current WHERE club_id IS NOT NULL AND player_id IS NOT NULL "
    "GROUP BY club_id, player_id), r AS (SELECT *, CAST(row_number() OVER (PARTITION BY club_id "
    "ORDER BY days_lost DESC, player_id ASC) AS INTEGER) AS rank FROM p) "
    "SELECT club_id, rank, player_id, days_lost, n_cases FROM r WHERE rank <= 3")

PLAYER_INJURY_HISTORY_SQL = (
    f"WITH {CLEANED}, {CURRENT}, c AS (SELECT case_id, player_id, {_date('injured_from')} AS injured_from, days "
    "FROM current) SELECT case_id, player_id, injured_from, "
    "CAST(row_number() OVER w AS INTEGER) AS case_number, "
    "sum(coalesce(days, 0)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_days, "
    "CAST(injured_from - lag(injured_from) OVER w AS INTEGER) AS days_since_previous FROM c "
    "WHERE player_id IS NOT NULL AND injured_from IS NOT NULL "
    "WINDOW w AS (PARTITION BY player_id ORDER BY injured_from, case_id)")

DURATION_MISMATCH_SQL = (
    f"WITH {CLEANED}, {CURRENT}, c AS (SELECT case_id, days, "
    f"CAST({_date('injured_until')} - {_date('injured_from')} + 1 AS BIGINT) AS span_days FROM current) "
    "SELECT case_id, days, span_days, days - span_days AS diff FROM c "
    "WHERE days IS NOT NULL AND span_days IS NOT NULL AND days <> span_days")

OUT_OF_RANGE_VALUES_SQL = (
    f"WITH {CLEANED_WITH_RAW}, cur AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER "
    "(PARTITION BY case_id ORDER BY loaded_at DESC NULLS LAST, days DESC NULLS LAST, "
    f"{TIE_ORDER}, " + ", ".join(f"raw_{c} DESC NULLS LAST" for c in UNIT_COLUMNS) +
    ") AS _rn FROM cleaned_raw) WHERE _rn = 1) " +
    _union([f"SELECT case_id, '{c}' AS column_name, {c} AS value, raw_{c} AS raw_value FROM cur "
            f"WHERE {c} < {lo} OR {c} > {hi}"
            for c, lo, hi in (("player_age", 15, 45), ("days", 1, 1000), ("weight_kg", 45, 130),
                              ("height", 150, 215))]))

ORPHAN_INJURY_RECORDS_SQL = (
    f"WITH {CLEANED}, {CURRENT}, j AS (SELECT c.case_id, c.player_id, c.club_id, "
    "c.player_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM players p WHERE p.player_id = c.player_id) AS unknown_player, "
    "c.club_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clubs k WHERE k.club_id = c.club_id) AS unknown_club "
    "FROM current c) " + _union([
        "SELECT case_id, 'no_player' AS reason, player_id, club_id FROM j WHERE player_id IS NULL",
        "SELECT case_id, 'unknown_player' AS reason, player_id, club_id FROM j WHERE unknown_player",
        "SELECT case_id, 'no_club' AS reason, player_id, club_id FROM j WHERE club_id IS NULL",
        "SELECT case_id, 'unknown_club' AS reason, player_id, club_id FROM j WHERE unknown_club"]))

INCIDENCE_PER_1000_HOURS_SQL = (
    f"WITH {CLEANED}, {CURRENT}, cs AS (SELECT club_id, {_season('season')} AS season, count(*) AS n_cases "
    "FROM current WHERE club_id IS NOT NULL AND season IS NOT NULL GROUP BY 1, 2), "
    "ap AS (SELECT club_id, CASE WHEN month(match_date) >= 7 THEN year(match_date) ELSE year(match_date) - 1 END AS y, "
    "minutes FROM appearances WHERE minutes BETWEEN 1 AND 120), "
    "ex AS (SELECT club_id, CAST(y AS VARCHAR) || '/' || lpad(CAST((y + 1) % 100 AS VARCHAR), 2, '0') AS season, "
    "sum(minutes) AS minutes FROM ap GROUP BY 1, 2) "
    "SELECT coalesce(cs.club_id, ex.club_id) AS club_id, coalesce(cs.season, ex.season) AS season, "
    "CAST(coalesce(n_cases, 0) AS BIGINT) AS n_cases, CAST(coalesce(minutes, 0) AS BIGINT) AS minutes, "
    "CASE WHEN coalesce(minutes, 0) > 0 THEN coalesce(n_cases, 0) * 1000.0 / (minutes / 60.0) END AS incidence "
    "FROM cs FULL OUTER JOIN ex ON cs.club_id = ex.club_id AND cs.season = ex.season")

REFRESH_DASHBOARD_KPIS_SQL = (
    f"WITH {CLEANED}, {CURRENT}, s AS (SELECT {_season('season')} AS season, club_id, days FROM current "
    "WHERE season IS NOT NULL), r AS (SELECT season, club_id, GROUPING(season, club_id) AS g, "
    "CAST(count(*) AS BIGINT) AS n_cases, CAST(count(days) AS BIGINT) AS n_with_days, sum(days) AS days_lost, "
    "avg(days) AS mean_days, max(days) AS max_days FROM s GROUP BY ROLLUP (season, club_id)) "
    "SELECT CASE g WHEN 0 THEN 'club' WHEN 1 THEN 'season' ELSE 'all' END AS level, r.season, r.club_id, "
    "CASE WHEN g = 0 THEN k.club_name END AS club_name, n_cases, n_with_days, days_lost, mean_days, max_days "
    "FROM r LEFT JOIN clubs k ON r.club_id = k.club_id WHERE NOT (g = 0 AND r.club_id IS NULL)")

SEASON_TREND_BY_TYPE_SQL = (
    BASE + f", t AS (SELECT injury_type_id, {_season('season')} AS season, CAST(count(*) AS BIGINT) AS n_cases "
    "FROM matched WHERE season IS NOT NULL AND injury_type_id IS NOT NULL GROUP BY 1, 2) "
    "SELECT a.injury_type_id, a.season, a.n_cases, CAST(coalesce(b.n_cases, 0) AS BIGINT) AS prev_cases, "
    "CAST(a.n_cases - coalesce(b.n_cases, 0) AS BIGINT) AS change FROM t a LEFT JOIN t b "
    "ON a.injury_type_id = b.injury_type_id AND regexp_matches(a.season, '^[0-9]{4}') "
    "AND regexp_matches(b.season, '^[0-9]{4}') "
    "AND CAST(substr(b.season, 1, 4) AS INTEGER) + 1 = CAST(substr(a.season, 1, 4) AS INTEGER)")

INJURY_BURDEN_BY_TYPE_SQL = (
    BASE + "SELECT injury_type_id, injury_name, body_part, category, CAST(count(*) AS BIGINT) AS n_cases, "
    "CAST(count(days) AS BIGINT) AS n_with_days, sum(days) AS days_lost, avg(days) AS mean_days, "
    "quantile_cont(days, 0.5) AS median_days FROM matched GROUP BY 1, 2, 3, 4")

INJURY_BURDEN_BY_POSITION_SQL = (
    BASE + f", g AS (SELECT {_norm('player_position')} AS position, body_part, CAST(count(*) AS BIGINT) AS n_cases, "
    "CAST(count(days) AS BIGINT) AS n_with_days, avg(days) AS mean_days FROM matched GROUP BY 1, 2) "
    "SELECT *, n_cases / sum(n_cases) OVER (PARTITION BY position) AS share_of_position FROM g")

ENRICH_INJURY_RECORDS_SQL = (
    BASE + "SELECT m.case_id, m.player_id, m.club_id, m.season, m.player_age, m.days, p.birth_date, p.nationality, "
    "p.position, k.club_name, k.league, m.injury_type_id, m.body_part, m.category FROM matched m "
    "LEFT JOIN players p ON m.player_id = p.player_id LEFT JOIN clubs k ON m.club_id = k.club_id")

CONFLICTING_CASE_VERSIONS_SQL = (
    "WITH v AS (SELECT *, count(*) AS copies FROM injury_records GROUP BY ALL) "
    "SELECT case_id, CAST(sum(copies) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_versions, "
    "CAST(count(DISTINCT days) AS BIGINT) AS n_days_values, min(loaded_at) AS first_loaded_at, "
    "max(loaded_at) AS last_loaded_at FROM v GROUP BY case_id HAVING count(*) >= 2")

NEAR_DUPLICATE_INJURIES_SQL = (
    BASE + f", c AS (SELECT case_id, player_id, injury_type_id, {_date('injured_from')} AS injured_from FROM matched) "
    "SELECT player_id, injury_type_id, injured_from, CAST(count(*) AS BIGINT) AS n_cases, "
    "list_sort(list(case_id)) AS case_ids FROM c WHERE player_id IS NOT NULL AND injury_type_id IS NOT NULL "
    "AND injured_from IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) >= 2")

PREVIEW_SQL = (f"WITH {CLEANED} SELECT * FROM cleaned ORDER BY case_id ASC, loaded_at ASC, days ASC NULLS FIRST "
               "LIMIT 5")

BROWSE_SQL = (f"WITH {CLEANED} SELECT * FROM cleaned WHERE club_id = 418 AND days > 28 AND "
              f"{_norm('player_position')} = 'centre back' ORDER BY days DESC, case_id ASC, loaded_at ASC "
              "LIMIT 20 OFFSET 20")

HISTOGRAM_COLUMNS = CLEANED_NUMERIC
HISTOGRAMS_SQL = (
    f"WITH {CLEANED}, v AS (" + _union([
        f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS x FROM cleaned WHERE {c} IS NOT NULL "
        f"AND NOT isnan(CAST({c} AS DOUBLE)) AND NOT isinf(CAST({c} AS DOUBLE))" for c in HISTOGRAM_COLUMNS]) + "), "
    "b AS (SELECT column_name, min(x) AS lo, max(x) AS hi FROM v GROUP BY 1), "
    "grid AS (SELECT b.column_name, CAST(g.bin AS INTEGER) AS bin, lo, hi FROM b, range(10) g(bin) "
    "WHERE (hi > lo) OR g.bin = 0), "
    "n AS (SELECT v.column_name, CAST(CASE WHEN hi = lo THEN 0 ELSE least(floor((x - lo) * 10 / (hi - lo)), 9) END "
    "AS INTEGER) AS bin, count(*) AS n FROM v JOIN b USING (column_name) GROUP BY 1, 2) "
    "SELECT grid.column_name, grid.bin, CASE WHEN hi = lo THEN lo ELSE lo + grid.bin * (hi - lo) / 10 END AS lower, "
    "CASE WHEN hi = lo THEN lo ELSE lo + (grid.bin + 1) * (hi - lo) / 10 END AS upper, "
    "CAST(coalesce(n.n, 0) AS BIGINT) AS n FROM grid LEFT JOIN n USING (column_name, bin)")

NUMERIC_SUMMARY_SQL = (
    f"WITH {CLEANED} " + _union([
        f"SELECT '{c}' AS column_name, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS std, "
        "min(x) AS min, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, "
        f"quantile_cont(x, 0.75) AS p75, max(x) AS max FROM (SELECT CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL "
        f"ELSE CAST({c} AS DOUBLE) END AS x FROM cleaned)" for c in CLEANED_NUMERIC]))

_PAIRS = [(a, b) for i, a in enumerate(CLEANED_NUMERIC) for b in CLEANED_NUMERIC[i + 1:]]
CORRELATION_MATRIX_SQL = (
    f"WITH {CLEANED}, d AS (SELECT " + ", ".join(
        f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END AS {c}"
        for c in CLEANED_NUMERIC) + " FROM cleaned) " + _union([
        f"SELECT '{a}' AS column_a, '{b}' AS column_b, CAST(regr_count({a}, {b}) AS BIGINT) AS n_pairs, "
        f"CASE WHEN regr_count({a}, {b}) >= 2 AND regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0 "
        f"THEN greatest(-1.0, least(1.0, regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})))) "
        f"END AS r FROM d" for a, b in _PAIRS]))

MISSING_MATRIX_SQL = (
    f"WITH {CLEANED}, k AS (SELECT min(case_id) AS lo, max(case_id) AS hi FROM cleaned), "
    "b AS (SELECT c.*, CAST(CASE WHEN hi = lo THEN 0 ELSE least(floor((case_id - lo) * 100 / (hi - lo)), 99) END "
    "AS INTEGER) AS bucket FROM cleaned c, k) " + _union([
        f"SELECT bucket, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, "
        f"CAST(count_if({_missing(c, 'f' if c in ('player_age', 'days', 'weight_kg', 'height', 'empty') else k)}) "
        "AS BIGINT) AS n_null FROM b GROUP BY bucket" for c, k in RAW_COLUMNS]))


APPLY_RECORD_UPDATES_SQL = (
    f"WITH {CLEANED}, {CURRENT}, "
    "ch AS (SELECT DISTINCT change_id, case_id, lower(op) AS op, changed_at, days, injured_until, injury "
    "FROM record_updates), "
    "l AS (SELECT case_id, op, changed_at FROM (SELECT *, row_number() OVER (PARTITION BY case_id "
    "ORDER BY changed_at DESC, change_id DESC) AS rn FROM ch) WHERE rn = 1), " + ", ".join(
        f"u_{f} AS (SELECT case_id, {f} AS v FROM (SELECT *, row_number() OVER (PARTITION BY case_id "
        f"ORDER BY changed_at DESC, change_id DESC) AS rn FROM ch WHERE op = 'upsert' AND {f} IS NOT NULL) "
        "WHERE rn = 1)" for f in ("injury", "injured_until", "days")) +
    " SELECT " + ", ".join(
        "c.case_id" if n == "case_id" else
        f"coalesce(u_{n}.v, c.{n}) AS {n}" if n in ("injury", "injured_until") else
        f"CASE WHEN u_days.v IS NOT NULL THEN {_num('u_days.v')} ELSE c.days END AS days" if n == "days" else
        f"c.{n}" for n in NAMES) +
    ", l.changed_at AS updated_at FROM current c LEFT JOIN l ON c.case_id = l.case_id "
    "LEFT JOIN u_injury ON c.case_id = u_injury.case_id "
    "LEFT JOIN u_injured_until ON c.case_id = u_injured_until.case_id "
    "LEFT JOIN u_days ON c.case_id = u_days.case_id WHERE l.op IS DISTINCT FROM 'delete'")

UNAVAILABLE_PLAYERS_BY_DATE_SQL = (
    f"WITH {CLEANED}, {CURRENT}, a AS (SELECT club_id, player_id, {_date('injured_from')} AS s, "
    f"{_date('injured_until')} AS e, injured_until IS NULL AS open FROM current), "
    "v AS (SELECT * FROM a WHERE player_id IS NOT NULL AND club_id IS NOT NULL AND s IS NOT NULL "
    "AND (open OR e IS NOT NULL)), d AS (SELECT DISTINCT club_id, match_date FROM appearances) "
    "SELECT d.club_id, d.match_date, CAST(count(DISTINCT v.player_id) AS BIGINT) AS n_unavailable, "
    "CAST(count(v.player_id) AS BIGINT) AS n_cases FROM d LEFT JOIN v ON v.club_id = d.club_id "
    "AND d.match_date >= v.s AND (v.open OR d.match_date <= v.e) GROUP BY d.club_id, d.match_date")

REINJURY_WITHIN_DAYS_SQL = (
    BASE + f", m AS (SELECT case_id, player_id, body_part, {_date('injured_from')} AS s, "
    f"{_date('injured_until')} AS e FROM matched), q AS (SELECT * FROM m WHERE player_id IS NOT NULL "
    "AND s IS NOT NULL AND body_part IS NOT NULL AND body_part <> 'none'), "
    "p AS (SELECT x.case_id, x.player_id, x.body_part, y.case_id AS previous_case_id, "
    "CAST(x.s - y.e AS INTEGER) AS gap_days, row_number() OVER (PARTITION BY x.case_id "
    "ORDER BY y.e DESC, y.case_id DESC) AS rn FROM q x JOIN q y ON x.player_id = y.player_id "
    "AND x.body_part = y.body_part AND x.case_id <> y.case_id AND y.e IS NOT NULL "
    "AND x.s - y.e BETWEEN 0 AND 60) "
    "SELECT case_id, player_id, body_part, previous_case_id, gap_days FROM p WHERE rn = 1")


DAYS_LOST_BY_LEAGUE_SQL = (
    f"WITH {CLEANED}, {CURRENT}, c AS (SELECT club_id, {_season('season')} AS season, days FROM current "
    "WHERE club_id IS NOT NULL AND season IS NOT NULL) "
    "SELECT k.league, c.season, CAST(count(DISTINCT c.club_id) AS BIGINT) AS n_clubs, "
    "CAST(count(*) AS BIGINT) AS n_cases, CAST(count(c.days) AS BIGINT) AS n_with_days, sum(c.days) AS days_lost, "
    "sum(c.days) / count(DISTINCT c.club_id) AS days_lost_per_club "
    "FROM c LEFT JOIN clubs k ON c.club_id = k.club_id GROUP BY k.league, c.season")

LOAD_LATENCY_BY_SOURCE_SQL = (
    f"WITH d AS (SELECT source_file, CAST(CAST(loaded_at AS DATE) - {_date('injured_from')} AS BIGINT) AS delay "
    "FROM injury_records) SELECT source_file, CAST(count(*) AS BIGINT) AS n_rows, "
    "CAST(count(delay) AS BIGINT) AS n_dated, quantile_cont(delay, 0.5) AS median_delay_days, "
    "max(delay) AS max_delay_days, CAST(count_if(delay > 365) AS BIGINT) AS n_over_a_year "
    "FROM d GROUP BY source_file")


def _quality_report_of(rel: str, kinds: dict[str, str]) -> str:
    nulls = _union([
        f"SELECT {i} AS pos, '{c}' AS column_name, CAST(count_if({_missing(c, kinds[c])}) AS BIGINT) AS n_null, "
        f"CASE WHEN count(*) = 0 THEN NULL ELSE count_if({_missing(c, kinds[c])}) / count(*) END AS null_share "
        f"FROM {rel}" for i, c in enumerate(kinds)])
    return (f"SELECT n.column_name, n.n_null, n.null_share, CAST((SELECT count(*) FROM {rel}) AS BIGINT) AS n_rows, "
            f"CAST({len(kinds)} AS INTEGER) AS n_columns, CAST((SELECT count(*) FROM {rel}) - "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {rel})) AS BIGINT) AS n_duplicate FROM ({nulls}) n")


_CLEANED_KINDS = {c: ("f" if c in UNIT_COLUMNS or k == "f" else k) for c, k in RAW_COLUMNS}
EDA_REPORT_SQL = f"WITH {CLEANED} " + _quality_report_of("cleaned", _CLEANED_KINDS)


STANDARDIZE_COLUMNS_SQL = (
    "SELECT CAST(ordinal_position AS INTEGER) AS position, column_name AS original_name, "
    "regexp_replace(lower(trim(column_name)), '\\s', '_', 'g') AS standard_name "
    "FROM information_schema.columns WHERE table_name = 'injury_records'")

_UNIT_LIST = "(" + ", ".join(f"'{c}'" for c in UNIT_COLUMNS) + ")"
_CLEANED_TYPE = (f"CASE WHEN column_name IN {_UNIT_LIST} THEN 'double' WHEN data_type = 'BIGINT' THEN 'bigint' "
                 "WHEN data_type = 'DOUBLE' THEN 'double' WHEN data_type = 'VARCHAR' THEN 'string' "
                 "WHEN data_type = 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END")
COLUMN_TYPES_SQL = (
    f"SELECT column_name, {_CLEANED_TYPE} AS data_type, "
    f"{_CLEANED_TYPE} IN ('bigint', 'double', 'int', 'smallint', 'tinyint', 'float') "
    "OR starts_with(" + _CLEANED_TYPE + ", 'decimal') AS is_numeric "
    "FROM information_schema.columns WHERE table_name = 'injury_records'")


BUILD_CASE_HISTORY_SQL = (
    f"WITH {CLEANED}, {CURRENT}, "
    "ch AS (SELECT DISTINCT r.* REPLACE (lower(r.op) AS op) FROM record_updates r SEMI JOIN current USING (case_id)), "
    "w AS (SELECT case_id, changed_at, change_id, op, " + ", ".join(
        f"last_value(CASE WHEN op = 'upsert' THEN {f} END IGNORE NULLS) OVER (PARTITION BY case_id "
        f"ORDER BY changed_at, change_id ROWS UNBOUNDED PRECEDING) AS {f}" for f in ("injury", "injured_until", "days")) +
    " FROM ch), l AS (SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY case_id, changed_at "
    "ORDER BY change_id DESC) = 1), "
    "m AS (SELECT *, lead(changed_at) OVER (PARTITION BY case_id ORDER BY changed_at) AS valid_to FROM l) "
    "SELECT case_id, m.changed_at AS valid_from, m.valid_to, coalesce(m.injury, c.injury) AS injury, "
    "coalesce(m.injured_until, c.injured_until) AS injured_until, "
    f"CASE WHEN m.days IS NULL THEN c.days ELSE {_num('m.days')} END AS days "
    "FROM m JOIN current c USING (case_id) WHERE m.op = 'upsert' UNION ALL "
    "SELECT case_id, NULL, (SELECT min(changed_at) FROM ch WHERE ch.case_id = c.case_id), injury, injured_until, days "
    "FROM current c")

RETURN_TO_PLAY_CURVE_SQL = (
    BASE + f", a AS (SELECT injury_type_id, {_date('injured_from')} AS s, {_date('injured_until')} AS e, "
    "injured_until IS NULL AS open, (SELECT CAST(max(loaded_at) AS DATE) FROM injury_records) AS seen FROM matched), "
    "t AS (SELECT injury_type_id, date_diff('day', s, CASE WHEN open THEN seen ELSE e END) + 1 AS len, open FROM a "
    "WHERE injury_type_id IS NOT NULL AND s IS NOT NULL AND (open OR e IS NOT NULL)), "
    "v AS (SELECT * FROM t WHERE len >= 1), "
    "k AS (SELECT injury_type_id, len, count(*) AS n FROM v WHERE NOT open GROUP BY ALL), "
    "r AS (SELECT k.injury_type_id, k.len, k.n, count(*) AS at_risk FROM k JOIN v ON v.injury_type_id = k.injury_type_id "
    "AND v.len >= k.len GROUP BY ALL) SELECT injury_type_id, CAST(len AS INTEGER) AS days_out, at_risk AS n_at_risk, "
    "n AS n_ended, product(1 - n / at_risk) OVER (PARTITION BY injury_type_id ORDER BY len) AS share_still_out FROM r")

SQUAD_AVAILABILITY_SHARE_SQL = (
    f"WITH {CLEANED}, {CURRENT}, a AS (SELECT player_id, {_date('injured_from')} AS s, {_date('injured_until')} AS e, "
    "injured_until IS NULL AS open FROM current WHERE player_id IS NOT NULL), "
    "v AS (SELECT * FROM a WHERE s IS NOT NULL AND (open OR e IS NOT NULL)), "
    "d AS (SELECT DISTINCT unnest([home_club_id, away_club_id]) AS club_id, match_date FROM fixtures), "
    "q AS (SELECT DISTINCT d.club_id, d.match_date, m.player_id FROM d JOIN club_memberships m ON m.club_id = d.club_id "
    "AND d.match_date >= m.valid_from AND (m.valid_to IS NULL OR d.match_date <= m.valid_to)), "
    "o AS (SELECT DISTINCT q.* FROM q JOIN v ON v.player_id = q.player_id AND q.match_date >= v.s "
    "AND (v.open OR q.match_date <= v.e)), "
    "n AS (SELECT d.club_id, d.match_date, (count(q.player_id)) AS squad_size, count(o.player_id) AS n_unavailable "
    "FROM d LEFT JOIN q USING (club_id, match_date) LEFT JOIN o USING (club_id, match_date, player_id) "
    "WHERE d.club_id IS NOT NULL GROUP BY ALL) SELECT *, CASE WHEN squad_size > 0 THEN n_unavailable / squad_size END "
    "AS share_unavailable FROM n")

GAMES_MISSED_CONSISTENCY_SQL = (
    f"WITH {CLEANED}, {CURRENT}, c AS (SELECT case_id, club_id, CAST(games_missed AS BIGINT) AS games_missed, "
    f"{_date('injured_from')} AS s, {_date('injured_until')} AS e FROM current WHERE club_id IS NOT NULL "
    "AND regexp_full_match(games_missed, '[0-9]+')), "
    "v AS (SELECT * FROM c WHERE s IS NOT NULL AND e <= (SELECT max(match_date) FROM fixtures)), "
    "n AS (SELECT case_id, v.club_id, games_missed, count(f.match_id) AS n_matches FROM v LEFT JOIN fixtures f "
    "ON (f.home_club_id = v.club_id OR f.away_club_id = v.club_id) AND f.match_date BETWEEN v.s AND v.e GROUP BY ALL) "
    "SELECT *, games_missed - n_matches AS diff FROM n WHERE games_missed <> n_matches")

REINJURY_RATE_BY_TYPE_SQL = (
    BASE + f", m AS (SELECT case_id, player_id, body_part, injury_type_id, injury_name, {_date('injured_from')} AS s, "
    f"{_date('injured_until')} AS e FROM matched), q AS (SELECT * FROM m WHERE player_id IS NOT NULL "
    "AND s IS NOT NULL AND body_part IS NOT NULL AND body_part <> 'none'), "
    "r AS (SELECT x.injury_type_id, x.injury_name, EXISTS (SELECT 1 FROM q y WHERE y.player_id = x.player_id "
    "AND y.body_part = x.body_part AND y.case_id <> x.case_id AND y.s - x.e BETWEEN 0 AND 60) AS followed "
    "FROM q x WHERE x.e IS NOT NULL) "
    "SELECT injury_type_id, injury_name, CAST(count(*) AS BIGINT) AS n_at_risk, "
    "CAST(count_if(followed) AS BIGINT) AS n_followed, count_if(followed) / count(*) AS reinjury_rate "
    "FROM r GROUP BY injury_type_id, injury_name")

REFERENCE_SQL: dict[str, str] = {
    "build_case_history": BUILD_CASE_HISTORY_SQL,
    "return_to_play_curve": RETURN_TO_PLAY_CURVE_SQL,
    "squad_availability_share": SQUAD_AVAILABILITY_SHARE_SQL,
    "games_missed_consistency": GAMES_MISSED_CONSISTENCY_SQL,
    "table_shape": TABLE_SHAPE_SQL,
    "null_counts": NULL_COUNTS_SQL,
    "duplicate_rows": DUPLICATE_ROWS_SQL,
    "quality_report": QUALITY_REPORT_SQL,
    "distinct_counts": DISTINCT_COUNTS_SQL,
    "detect_unit_columns": DETECT_UNIT_COLUMNS_SQL,
    "extract_numeric": EXTRACT_NUMERIC_SQL,
    "coerce_missing": COERCE_MISSING_SQL,
    "category_frequencies": CATEGORY_FREQUENCIES_SQL,
    "null_share_by_source": NULL_SHARE_BY_SOURCE_SQL,
    "canonical_injuries": CANONICAL_INJURIES_SQL,
    "clean_injury_records": CLEAN_INJURY_RECORDS_SQL,
    "dedupe_injury_records": DEDUPE_INJURY_RECORDS_SQL,
    "kpis": KPIS_SQL,
    "holdout_split": HOLDOUT_SPLIT_SQL,
    "risk_category": RISK_CATEGORY_SQL,
    "risk_index": RISK_INDEX_SQL,
    "age_band_severity": AGE_BAND_SEVERITY_SQL,
    "monthly_days_lost": MONTHLY_DAYS_LOST_SQL,
    "top_players_by_days_lost": TOP_PLAYERS_BY_DAYS_LOST_SQL,
    "player_injury_history": PLAYER_INJURY_HISTORY_SQL,
    "duration_mismatch": DURATION_MISMATCH_SQL,
    "out_of_range_values": OUT_OF_RANGE_VALUES_SQL,
    "orphan_injury_records": ORPHAN_INJURY_RECORDS_SQL,
    "incidence_per_1000_hours": INCIDENCE_PER_1000_HOURS_SQL,
    "refresh_dashboard_kpis": REFRESH_DASHBOARD_KPIS_SQL,
    "season_trend_by_type": SEASON_TREND_BY_TYPE_SQL,
    "injury_burden_by_type": INJURY_BURDEN_BY_TYPE_SQL,
    "injury_burden_by_position": INJURY_BURDEN_BY_POSITION_SQL,
    "enrich_injury_records": ENRICH_INJURY_RECORDS_SQL,
    "conflicting_case_versions": CONFLICTING_CASE_VERSIONS_SQL,
    "near_duplicate_injuries": NEAR_DUPLICATE_INJURIES_SQL,
    "preview": PREVIEW_SQL,
    "browse": BROWSE_SQL,
    "histograms": HISTOGRAMS_SQL,
    "numeric_summary": NUMERIC_SUMMARY_SQL,
    "correlation_matrix": CORRELATION_MATRIX_SQL,
    "missing_matrix": MISSING_MATRIX_SQL,
    "apply_record_updates": APPLY_RECORD_UPDATES_SQL,
    "unavailable_players_by_date": UNAVAILABLE_PLAYERS_BY_DATE_SQL,
    "reinjury_within_days": REINJURY_WITHIN_DAYS_SQL,
    "days_lost_by_league": DAYS_LOST_BY_LEAGUE_SQL,
    "load_latency_by_source": LOAD_LATENCY_BY_SOURCE_SQL,
    "eda_report": EDA_REPORT_SQL,
    "standardize_columns": STANDARDIZE_COLUMNS_SQL,
    "column_types": COLUMN_TYPES_SQL,
    "reinjury_rate_by_type": REINJURY_RATE_BY_TYPE_SQL,
}


INJURIES_BY_REST_DAYS_SQL = (
    f"WITH {CLEANED}, {CURRENT}, hurt AS (SELECT club_id, {_date('injured_from')} AS day FROM current), "
    "days AS (SELECT DISTINCT club_id, match_date AS day FROM (SELECT home_club_id AS club_id, match_date FROM fixtures "
    "UNION ALL SELECT away_club_id, match_date FROM fixtures) WHERE club_id IS NOT NULL "
    "AND match_date <= (SELECT max(day) FROM hurt)), "
    "rested AS (SELECT *, day - lag(day) OVER (PARTITION BY club_id ORDER BY day) AS rest_days FROM days), "
    "n AS (SELECT r.club_id, r.day, any_value(rest_days) AS rest_days, count(h.day) AS n FROM rested r "
    "LEFT JOIN hurt h ON h.club_id = r.club_id AND h.day = r.day WHERE rest_days IS NOT NULL GROUP BY ALL) "
    "SELECT rest_days, count(*) AS n_match_days, sum(n) AS n_injuries, sum(n) / count(*) AS injuries_per_match_day "
    "FROM n GROUP BY rest_days")

# Every case against every earlier case and appearance of its player.
BUILD_CASE_FEATURES_SQL = (
    f"WITH {CLEANED}, {CURRENT}, c AS (SELECT case_id, player_id, {_date('injured_from')} AS d, {_date('injured_until')} AS u "
    "FROM current WHERE player_id IS NOT NULL AND d IS NOT NULL), "
    "i AS (SELECT c.case_id, count(*) AS n FROM c JOIN c e ON e.player_id = c.player_id AND e.d BETWEEN c.d - 365 AND c.d - 1 "
    "GROUP BY 1), past AS (SELECT c.case_id, c.d AS eve, e.d, e.u FROM c JOIN c e ON e.player_id = c.player_id AND e.u < c.d "
    "AND e.u >= e.d), s AS (SELECT case_id, any_value(eve) - max(u) AS n FROM past GROUP BY 1), "
    "o AS (SELECT case_id, count(DISTINCT x) AS n FROM (SELECT case_id, unnest(generate_series("
    "CAST(greatest(d, eve - 365) AS TIMESTAMP), CAST(u AS TIMESTAMP), INTERVAL 1 DAY)) AS x FROM past WHERE u >= eve - 365) GROUP BY 1), "
    "m AS (SELECT c.case_id, sum(minutes) FILTER (match_date >= c.d - 28) AS m28, sum(minutes) AS m365 FROM c JOIN appearances a "
    "ON a.player_id = c.player_id AND a.match_date BETWEEN c.d - 365 AND c.d - 1 WHERE minutes BETWEEN 1 AND 120 GROUP BY 1) "
    "SELECT c.case_id, player_id, d AS injured_from, coalesce(i.n, 0) AS n_injuries_365, coalesce(o.n, 0) AS days_out_365, "
    "s.n AS days_since_out, coalesce(m28, 0) AS minutes_28, coalesce(m365, 0) AS minutes_365 "
    "FROM c LEFT JOIN i USING (case_id) LEFT JOIN o USING (case_id) LEFT JOIN s USING (case_id) LEFT JOIN m USING (case_id)")

PUBLISH_ANONYMOUS_CASES_SQL = (
    f"{BASE}, c AS (SELECT player_id, {_season('season')} AS season, CASE WHEN player_age IS NULL THEN 'unknown' "
    "WHEN player_age < 21 THEN 'under 21' WHEN player_age < 25 THEN '21-24' WHEN player_age < 29 THEN '25-28' "
    f"WHEN player_age < 33 THEN '29-32' ELSE '33+' END AS age_band, {_norm('player_position')} AS position, injury_name, days "
    "FROM matched WHERE player_id IS NOT NULL AND season IS NOT NULL), "
    "w AS (SELECT * REPLACE (CASE WHEN (SELECT count(DISTINCT player_id) FROM c o WHERE o.season = c.season "
    "AND o.age_band = c.age_band AND o.position = c.position) >= 5 THEN position END AS position) FROM c), "
    "g AS (SELECT season, age_band, position FROM w GROUP BY ALL HAVING count(DISTINCT player_id) >= 5) "
    "SELECT w.season, w.age_band, w.position, injury_name, days FROM w JOIN g ON w.season = g.season "
    "AND w.age_band = g.age_band AND w.position IS NOT DISTINCT FROM g.position")

REFERENCE_SQL |= {
    "injuries_by_rest_days": INJURIES_BY_REST_DAYS_SQL,
    "build_case_features": BUILD_CASE_FEATURES_SQL,
    "publish_anonymous_cases": PUBLISH_ANONYMOUS_CASES_SQL,
}


# CSV drops: one field is quoted (with "" inside) or unquoted without quotes or commas.
_FIELD = '(?:"(?:[^"]|"")*"|[^",]*)'
_WELL_QUOTED = f"^{_FIELD}(?:,{_FIELD})*$"
_EXPECTED = ["case id", "player id", "player name", "club id", "season", "player age", "player position",
             "injury", "injured from", "injured until", "days", "games missed", "weight (kg)", "height"]
_EXPECTED_LIST = "[" + ", ".join(f"'{n}'" for n in _EXPECTED) + "]"


def _fields(x: str) -> str:
    """Unquoted fields of a well-quoted line: each match is a field and its separator."""
    return (f"list_transform(regexp_extract_all({x} || ',', '({_FIELD}),', 1), "
            "lambda f: CASE WHEN starts_with(f, '\"') THEN replace(f[2:-2], '\"\"', '\"') ELSE f END)")


def _folded(x: str) -> str:
    return f"list_transform({_fields(x)}, lambda f: lower(trim(f)))"


_HEADERS = (f"heads AS (SELECT file_name, line AS header, {_folded('line')} AS names FROM csv_drops "
            "WHERE line_no = 1)")

HEADER_VARIANTS_SQL = (
    f"WITH {_HEADERS} SELECT header, CAST(count(*) AS BIGINT) AS n_files, "
    f"len(names) = 14 AND list_sort(names) = list_sort({_EXPECTED_LIST}) "
    "AND len(list_distinct(names)) = len(names) AS names_match, "
    f"names = {_EXPECTED_LIST} AS order_match, min(file_name) AS first_file FROM heads GROUP BY header, names")

CSV_QUARANTINE_REPORT_SQL = (
    f"WITH {_HEADERS}, d AS (SELECT l.file_name, l.line_no, l.line, h.names, "
    f"regexp_full_match(l.line, '{_WELL_QUOTED}') AS ok FROM csv_drops l JOIN heads h USING (file_name) "
    "WHERE l.line_no > 1 AND trim(l.line) <> ''), "
    f"f AS (SELECT *, CASE WHEN ok THEN {_fields('line')} END AS fields FROM d), "
    "c AS (SELECT *, fields[list_position(names, 'case id')] AS case_field FROM f), "
    "r AS (SELECT file_name, line_no, line, CASE "
    "WHEN NOT ok THEN 'malformed_quote' "
    "WHEN len(fields) <> len(names) THEN 'field_count' "
    "WHEN list_transform(fields, lambda x: lower(trim(x))) = names THEN 'header_repeat' "
    "WHEN case_field IS NULL OR NOT regexp_full_match(case_field, '[+-]?[0-9]+') "
    "OR TRY_CAST(case_field AS BIGINT) IS NULL THEN 'bad_case_id' "
    f"WHEN NOT (len(names) = 14 AND list_sort(names) = list_sort({_EXPECTED_LIST}) "
    "AND len(list_distinct(names)) = len(names)) THEN 'bad_header' END AS reason FROM c) "
    "SELECT file_name, line_no, reason, line FROM r WHERE reason IS NOT NULL")

_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
           "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")
_TARGETS = ("case_id", "player_id", "player_name", "club_id", "season", "player_age", "player_position",
            "injury", "injured_from", "injured_until", "days", "games_missed", "weight_kg", "height")
_TOKEN_LIST = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in _TOKENS) + ")"


def _typed(name: str, target: str) -> str:
    v = f"fields[list_position(names, '{name}')]"
    value = f"CASE WHEN {v} IN {_TOKEN_LIST} THEN NULL ELSE {v} END"
    if target in ("case_id", "player_id", "club_id"):
        return f"CASE WHEN regexp_full_match({value}, '[+-]?[0-9]+') THEN TRY_CAST({value} AS BIGINT) END AS {target}"
    return f"{value} AS {target}"


INGEST_CSV_DROPS_SQL = (
    CSV_QUARANTINE_REPORT_SQL.replace(
        "SELECT file_name, line_no, reason, line FROM r WHERE reason IS NOT NULL",
        "SELECT " + ", ".join(_typed(n, t) for n, t in zip(_EXPECTED, _TARGETS)) +
        ", file_name AS source_file FROM r JOIN c USING (file_name, line_no) WHERE reason IS NULL")
    .replace("r AS (SELECT file_name, line_no, line, CASE", "r AS (SELECT file_name, line_no, CASE"))

# The last line of each case in the drops replaces the case or adds it.
_NEW_CASES = (INGEST_CSV_DROPS_SQL.replace(", file_name AS source_file FROM", ", file_name AS source_file, line_no FROM"))
MERGE_CSV_DROPS_SQL = (
    f"WITH {CLEANED}, {CURRENT}, new AS (SELECT * FROM ({_NEW_CASES}) QUALIFY row_number() OVER "
    "(PARTITION BY case_id ORDER BY source_file DESC, line_no DESC) = 1) "
    "SELECT * EXCLUDE (n_versions) FROM current WHERE case_id NOT IN (SELECT case_id FROM new) UNION ALL BY NAME SELECT " +
    ", ".join(f"{_num(c)} AS {c}" if c in UNIT_COLUMNS else c for c in (*_TARGETS, "source_file")) + " FROM new")

REFERENCE_SQL["merge_csv_drops"] = MERGE_CSV_DROPS_SQL
REFERENCE_SQL["header_variants"] = HEADER_VARIANTS_SQL
REFERENCE_SQL["csv_quarantine_report"] = CSV_QUARANTINE_REPORT_SQL

# Jobs whose input is the drop lines landed as files: the typed rows they load.
_CSV_TYPES = {"case_id": "BIGINT", "player_id": "BIGINT", "club_id": "BIGINT", "empty": "DOUBLE"}
LOAD_CSV_SQL = "SELECT " + ", ".join(
    f"CAST({c} AS {_CSV_TYPES[c]}) AS {c}" if c in _CSV_TYPES else
    f"CASE WHEN {c} IN {_TOKEN_LIST} THEN NULL ELSE {c} END AS {c}"
    for c in NAMES if c != "loaded_at") + " FROM injury_records"

LANDED_FILES_SQL = {
    "ingest_csv_drops": INGEST_CSV_DROPS_SQL,
    "load_csv": LOAD_CSV_SQL,
    "open_dataset": QUALITY_REPORT_SQL,
}
