"""Analyses of current injury cases: dictionary, burden, timelines, quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.functions.dates import iso_date, normalize_season, season_of_date
from tablewise.functions.text import normal_form
from tablewise.operators import cleaning, features, intervals, scans, versions
from tablewise.operators.dictionary import canonical_injuries as match_table
from tablewise.operators.dictionary import match_injuries
from tablewise.operators.profiling import exact_quantiles
from tablewise.plans.records import (CASE_KEY, UNIT_WORDS, check_cleaned, cleaned_records,
                                     current_cases, raw_records, unit_columns)
from tablewise.session import broadcast_if_small, cut_lineage, fresh_path
from tablewise.sources.tables import (APPEARANCES, CLUBS, INJURY_TYPES, PLAYERS, RECORD_UPDATES,
                                      read_table)

BROWSE_PAGE = 20
REINJURY_WINDOW_DAYS = 60
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 42
# Published cases share season, age band and position with cases of at least so many players.
LEAST_PLAYERS = 5
# Default filter of the raw-data explorer page: the club holding the most cases.
BROWSE_CLUB = 418

# Plausible ranges (inclusive) for a professional player; values outside are quarantined.
PLAUSIBLE_RANGES = {
    "player_age": (15.0, 45.0),
    "days": (1.0, 1000.0),
    "weight_kg": (45.0, 130.0),
    "height": (150.0, 215.0),
}

# Age bands, lower bounds inclusive: (label, lower bound).
AGE_BANDS = (("under 21", None), ("21-24", 21), ("25-28", 25), ("29-32", 29), ("33+", 33))


def _types(spark, data_dir):
    return read_table(spark, data_dir, INJURY_TYPES)


def _position(c="player_position"):
    return normal_form(F.col(c))


def canonical_injuries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw injury text with its dictionary entry and row count."""
    return match_table(raw_records(spark, data_dir), _types(spark, data_dir), "injury")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training or held-out side of every current case, by a seeded hash of its player."""
    cases = current_cases(spark, data_dir, columns=("player_id",))
    bucket = features.split_bucket(F.col("player_id"))
    return cases.select(CASE_KEY, "player_id", bucket.alias("bucket"),
                        features.is_training(bucket).alias("is_training"))


def risk_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four-class risk target of every current case with days."""
    cases = current_cases(spark, data_dir, columns=("days",)).where(F.col("days").isNotNull())
    cid = features.risk_class_id(F.col("days"))
    return cases.select(CASE_KEY, "days", cid.alias("class_id"), features.risk_label(cid).alias("risk_category"))


def risk_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Composite risk index of every current case from its age and injury category."""
    matched = match_injuries(current_cases(spark, data_dir, columns=("player_age", "injury")),
                             _types(spark, data_dir), "injury", ["category"])
    return matched.select(CASE_KEY, "category",
                          features.risk_index(F.col("player_age"), F.col("category")).alias("composite_risk_index"))


def enrich_injury_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cases with player, club and dictionary attributes; unmatched stay, with nulls."""
    cases = current_cases(spark, data_dir, columns=("player_id", "club_id", "season", "player_age", "days",
                                                   "injury"))
    players = read_table(spark, data_dir, PLAYERS).select(
        "player_id", "birth_date", "nationality", "position")
    clubs = read_table(spark, data_dir, CLUBS).select("club_id", "club_name", "league")
    joined = (cases.join(players, "player_id", "left")
              .join(broadcast_if_small(clubs), "club_id", "left"))
    joined = match_injuries(joined, _types(spark, data_dir), "injury", ["injury_type_id", "body_part", "category"])
    return joined.select(CASE_KEY, "player_id", "club_id", "season", "player_age", "days", "birth_date",
                         "nationality", "position", "club_name", "league", "injury_type_id", "body_part",
                         "category")


def injury_burden_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases, days lost and exact median absence per dictionary entry (plus unmatched)."""
    matched = match_injuries(current_cases(spark, data_dir, columns=("injury", "days")),
                             _types(spark, data_dir), "injury")
    keys = ["injury_type_id", "injury_name", "body_part", "category"]
    totals = matched.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_cases"), F.count("days").alias("n_with_days"),
        F.sum("days").alias("days_lost"), F.avg("days").alias("mean_days"))
    medians = exact_quantiles(matched.where(F.col("days").isNotNull()).select("injury_type_id", F.col("days").alias("x")),
                              ["injury_type_id"], [0.5])
    medians = medians.select(F.col("injury_type_id").alias("_t"), F.col("q0").alias("median_days"))
    joined = totals.join(medians, totals["injury_type_id"].eqNullSafe(medians["_t"]), "left")
    return joined.select(*keys, "n_cases", "n_with_days", "days_lost", "mean_days", "median_days")


def injury_burden_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases and mean absence per (position, body part), with each body part's share."""
    matched = match_injuries(current_cases(spark, data_dir, columns=("player_position", "injury", "days")),
                             _types(spark, data_dir), "injury", ["body_part"])
    grouped = matched.groupBy(_position().alias("position"), "body_part").agg(
        F.count(F.lit(1)).alias("n_cases"), F.count("days").alias("n_with_days"),
        F.avg("days").alias("mean_days"))
    per_position = F.sum("n_cases").over(Window.partitionBy("position"))
    return grouped.withColumn("share_of_position", F.col("n_cases") / per_position)


def _age_band(age):
    expr = F.when(age.isNull(), F.lit("unknown"))
    for (label, _), (_, upper) in zip(AGE_BANDS, AGE_BANDS[1:]):
        expr = expr.when(age < upper, F.lit(label))
    return expr.otherwise(F.lit(AGE_BANDS[-1][0]))


def age_band_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk-class mix of cases within each age band."""
    cases = current_cases(spark, data_dir, columns=("player_age", "days")).where(F.col("days").isNotNull())
    grouped = cases.groupBy(
        _age_band(F.col("player_age")).alias("age_band"),
        features.risk_label(features.risk_class_id(F.col("days"))).alias("risk_class"),
    ).agg(F.count(F.lit(1)).alias("n_cases"))
    band = F.sum("n_cases").over(Window.partitionBy("age_band"))
    return grouped.withColumn("share_of_band", F.col("n_cases") / band)


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases and days per normalised position, with a total row (rows include repeats)."""
    cleaned = cleaned_records(spark, data_dir).withColumn("position", _position())
    rolled = cleaned.rollup("position").agg(
        F.grouping("position").alias("_g"),
        F.count(F.lit(1)).alias("n_rows"), F.count("days").alias("n_days"),
        F.sum("days").alias("sum_days"), F.avg("days").alias("mean_days"), F.max("days").alias("max_days"))
    return rolled.select("position", (F.col("_g") == 1).alias("is_total"), "n_rows", "n_days",
                         "sum_days", "mean_days", "max_days")


def dashboard_kpis(cases: DataFrame, clubs: DataFrame) -> DataFrame:
    """KPI rows per (season, club), per season and overall from current cases."""
    seasoned = cases.where(F.col("season").isNotNull()).withColumn("season", normalize_season(F.col("season")))
    rolled = seasoned.rollup("season", "club_id").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("n_cases"), F.count("days").alias("n_with_days"),
        F.sum("days").alias("days_lost"), F.avg("days").alias("mean_days"), F.max("days").alias("max_days"))
    level = (F.when(F.col("_gid") == 0, "club").when(F.col("_gid") == 1, "season").otherwise("all"))
    rows = (rolled.where(~((F.col("_gid") == 0) & F.col("club_id").isNull()))
            .withColumn("level", level))
    names = clubs.select(F.col("club_id").alias("_cid"), "club_name")
    joined = rows.join(broadcast_if_small(names),
                       (F.col("level") == "club") & (F.col("club_id") == F.col("_cid")), "left")
    return joined.select("level", "season", "club_id", "club_name", "n_cases", "n_with_days",
                         "days_lost", "mean_days", "max_days")


def refresh_dashboard_kpis(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Rebuild and overwrite the KPI table the dashboard reads."""
    output = output or fresh_path(spark, "dashboard_kpis")
    cases = current_cases(spark, data_dir, columns=("season", "club_id", "days"))
    table = dashboard_kpis(cases, read_table(spark, data_dir, CLUBS))
    table.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def monthly_days_lost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases, days lost and ongoing cases per calendar month of injury start."""
    cases = current_cases(spark, data_dir, columns=("injured_from", "injured_until", "days")).withColumn(
        "_from", iso_date(F.col("injured_from")))
    return (cases.where(F.col("_from").isNotNull())
            .groupBy(F.trunc("_from", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_cases"), F.count("days").alias("n_with_days"),
                 F.sum("days").alias("days_lost"),
                 F.count_if(F.col("injured_until").isNull()).alias("n_ongoing")))


def season_trend_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per injury type and season against the season before."""
    matched = match_injuries(current_cases(spark, data_dir, columns=("season", "injury")),
                             _types(spark, data_dir), "injury", ["injury_type_id"])
    counts = (matched.where(F.col("season").isNotNull() & F.col("injury_type_id").isNotNull())
              .groupBy("injury_type_id", normalize_season(F.col("season")).alias("season"))
              .agg(F.count(F.lit(1)).alias("n_cases")))
    start = F.when(F.col("season").rlike(r"^[0-9]{4}"), F.substring("season", 1, 4).cast("int"))
    keyed = counts.withColumn("_start", start)
    before = keyed.select(F.col("injury_type_id").alias("_t"), (F.col("_start") + 1).alias("_next"),
                          F.col("n_cases").alias("prev_cases"))
    joined = keyed.join(before, (F.col("injury_type_id") == F.col("_t")) & (F.col("_start") == F.col("_next")),
                        "left")
    prev = F.coalesce(F.col("prev_cases"), F.lit(0)).cast("bigint")
    return joined.select("injury_type_id", "season", "n_cases", prev.alias("prev_cases"),
                         (F.col("n_cases") - prev).alias("change"))


def top_players_by_days_lost(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """The three players per club with the most days lost (null days count 0)."""
    cases = current_cases(spark, data_dir, columns=("club_id", "player_id", "days")).where(
        F.col("club_id").isNotNull() & F.col("player_id").isNotNull())
    per_player = cases.groupBy("club_id", "player_id").agg(
        F.sum(F.coalesce(F.col("days"), F.lit(0.0))).alias("days_lost"), F.count(F.lit(1)).alias("n_cases"))
    w = Window.partitionBy("club_id").orderBy(F.desc("days_lost"), F.asc("player_id"))
    ranked = per_player.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("club_id", F.col("rank").cast("int"), "player_id", "days_lost", "n_cases")


def player_injury_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's injuries numbered in time order, with running days and gaps.

    An ordered scan per player (see :func:`tablewise.operators.scans.ordered_scan`),
    which stays distributed even if one player holds a large share of the cases.
    """
    cases = (current_cases(spark, data_dir, columns=("player_id", "injured_from", "days"))
             .withColumn("_from", iso_date(F.col("injured_from")))
             .where(F.col("player_id").isNotNull() & F.col("_from").isNotNull()))
    scanned = scans.ordered_scan(cases, ["player_id"], ["_from", CASE_KEY], {
        "case_number": ("row_number", None),
        "cumulative_days": ("sum", F.coalesce(F.col("days"), F.lit(0.0))),
        "_previous": ("lag", "_from"),
    })
    return scanned.select(
        CASE_KEY, "player_id", F.col("_from").alias("injured_from"),
        F.col("case_number").cast("int"), "cumulative_days",
        F.datediff(F.col("_from"), F.col("_previous")).cast("int").alias("days_since_previous"))


def reinjury_within_days(spark: SparkSession, data_dir: str, window_days: int = REINJURY_WINDOW_DAYS) -> DataFrame:
    """Cases starting within ``window_days`` after the same player's same-body-part case ended."""
    cases = current_cases(spark, data_dir, columns=("player_id", "injury", "injured_from", "injured_until"))
    matched = match_injuries(cases, _types(spark, data_dir), "injury", ["body_part"])
    cases = (matched.select(CASE_KEY, "player_id", "body_part",
                            iso_date(F.col("injured_from")).alias("start"),
                            iso_date(F.col("injured_until")).alias("end"))
             .where(F.col("player_id").isNotNull() & F.col("start").isNotNull()
                    & F.col("body_part").isNotNull() & (F.col("body_part") != "none")))
    found = intervals.previous_within(cases, ["player_id", "body_part"], window_days)
    return found.select(CASE_KEY, "player_id", "body_part", "previous_case_id",
                        F.col("gap_days").cast("int"))


def duration_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases whose stated days differ from their first-to-last-day span."""
    cases = current_cases(spark, data_dir, columns=("days", "injured_from", "injured_until"))
    start, end = iso_date(F.col("injured_from")), iso_date(F.col("injured_until"))
    span = (F.datediff(end, start) + 1).cast("bigint")
    checked = cases.select(CASE_KEY, "days", span.alias("span_days")).where(
        F.col("days").isNotNull() & F.col("span_days").isNotNull())
    return (checked.where(F.col("days") != F.col("span_days"))
            .select(CASE_KEY, "days", "span_days", (F.col("days") - F.col("span_days")).alias("diff")))


def out_of_range_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned values outside plausible ranges, with the raw text they came from."""
    renamed = cleaning.standardize_columns(raw_records(spark, data_dir))
    columns = unit_columns(spark, data_dir)
    with_raw = renamed.select(CASE_KEY, "loaded_at", *PLAUSIBLE_RANGES,
                              *[F.col(c).alias(f"_raw_{c}") for c in PLAUSIBLE_RANGES])
    cleaned = check_cleaned(cleaning.convert_columns(with_raw, [c for c in columns if c in PLAUSIBLE_RANGES],
                                                     UNIT_WORDS))
    current = versions.current_versions(cleaned, CASE_KEY, ("loaded_at", "days"), None)
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"),
                        F.col(f"_raw_{c}").cast("string").alias("raw_value"),
                        ((F.col(c) < lo) | (F.col(c) > hi)).alias("_out"))
               for c, (lo, hi) in PLAUSIBLE_RANGES.items()]
    long = current.select(CASE_KEY, F.explode(F.array(*structs)).alias("_v"))
    return (long.where(F.col("_v._out"))
            .select(CASE_KEY, "_v.column_name", "_v.value", "_v.raw_value"))


def orphan_injury_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cases with a missing or unknown player or club, one row per reason."""
    cases = current_cases(spark, data_dir, columns=("player_id", "club_id"))
    players = read_table(spark, data_dir, PLAYERS).select(F.col("player_id").alias("_pid")).distinct()
    clubs = read_table(spark, data_dir, CLUBS).select(F.col("club_id").alias("_cid"))
    joined = (cases.join(players, F.col("player_id") == F.col("_pid"), "left")
              .join(broadcast_if_small(clubs), F.col("club_id") == F.col("_cid"), "left"))
    reasons = F.array(
        F.when(F.col("player_id").isNull(), F.lit("no_player")),
        F.when(F.col("player_id").isNotNull() & F.col("_pid").isNull(), F.lit("unknown_player")),
        F.when(F.col("club_id").isNull(), F.lit("no_club")),
        F.when(F.col("club_id").isNotNull() & F.col("_cid").isNull(), F.lit("unknown_club")))
    return (joined.select(CASE_KEY, F.explode(reasons).alias("reason"), "player_id", "club_id")
            .where(F.col("reason").isNotNull()))


def near_duplicate_injuries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of distinct cases with the same player, injury type and start day."""
    cases = current_cases(spark, data_dir, columns=("player_id", "injury", "injured_from"))
    matched = match_injuries(cases, _types(spark, data_dir), "injury", ["injury_type_id"])
    cases = matched.select(CASE_KEY, "player_id", "injury_type_id",
                           iso_date(F.col("injured_from")).alias("injured_from")).where(
        F.col("player_id").isNotNull() & F.col("injury_type_id").isNotNull() & F.col("injured_from").isNotNull())
    groups = cases.groupBy("player_id", "injury_type_id", "injured_from").agg(
        F.count(F.lit(1)).alias("n_cases"), F.sort_array(F.collect_list(CASE_KEY)).alias("case_ids"))
    return groups.where(F.col("n_cases") >= 2)


def incidence_per_1000_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Injury incidence per 1000 hours played for every (club, season)."""
    cases = (current_cases(spark, data_dir, columns=("club_id", "season")).where(F.col("club_id").isNotNull() & F.col("season").isNotNull())
             .groupBy("club_id", normalize_season(F.col("season")).alias("season"))
             .agg(F.count(F.lit(1)).alias("n_cases")))
    apps = read_table(spark, data_dir, APPEARANCES)
    exposure = (apps.where((F.col("minutes") >= 1) & (F.col("minutes") <= 120))
                .groupBy("club_id", season_of_date(F.col("match_date")).alias("season"))
                .agg(F.sum("minutes").cast("bigint").alias("minutes")))
    joined = cases.join(exposure, ["club_id", "season"], "full_outer")
    n = F.coalesce(F.col("n_cases"), F.lit(0)).cast("bigint")
    minutes = F.coalesce(F.col("minutes"), F.lit(0)).cast("bigint")
    return joined.select("club_id", "season", n.alias("n_cases"), minutes.alias("minutes"),
                         F.when(minutes > 0, n * 1000.0 / (minutes / 60.0)).alias("incidence"))


def unavailable_players_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every club match day, players of the club out injured that day and their cases."""
    cases = current_cases(spark, data_dir, columns=("club_id", "player_id", "injured_from", "injured_until"))
    until_text = F.col("injured_until")
    absences = (cases.select("club_id", "player_id",
                             iso_date(F.col("injured_from")).alias("start"),
                             iso_date(until_text).alias("end"), until_text.isNull().alias("_open"))
                .where(F.col("player_id").isNotNull() & F.col("club_id").isNotNull() & F.col("start").isNotNull()
                       & (F.col("_open") | F.col("end").isNotNull()))
                .where(F.col("_open") | (F.col("end") >= F.col("start")))
                .drop("_open"))
    days = (read_table(spark, data_dir, APPEARANCES)
            .select("club_id", F.col("match_date").alias("date")).distinct())
    players = intervals.merge_overlaps(absences, ["club_id", "player_id"])
    counted = intervals.count_covering(days, "club_id", [
        (intervals.coverage_deltas(players, "club_id", "n_unavailable"), "n_unavailable"),
        (intervals.coverage_deltas(absences, "club_id", "n_cases"), "n_cases"),
    ])
    return counted.select("club_id", F.col("date").alias("match_date"),
                          F.col("n_unavailable").cast("bigint"), F.col("n_cases").cast("bigint"))


def stratified_sample(spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION,
                      seed: int = SAMPLE_SEED) -> DataFrame:
    """A reproducible Bernoulli sample of current cases within each position.

    Each case is kept by a seeded hash of its id, so the sample does not depend on
    partitioning or row order and every stratum is sampled at the same rate.
    """
    cases = current_cases(spark, data_dir, columns=("player_position", "days"))
    scale = 1_000_000
    keep = F.pmod(F.xxhash64(F.lit(seed), F.col(CASE_KEY)), F.lit(scale)) < F.lit(int(fraction * scale))
    return cases.where(keep).select(CASE_KEY, _position().alias("position"), "days")


def preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first rows of the cleaned table in a stable order (top-k, no full sort)."""
    cleaned = cleaned_records(spark, data_dir)
    return cleaned.orderBy(F.asc(CASE_KEY), F.asc("loaded_at"), F.asc_nulls_first("days")).limit(n)


def browse(spark: SparkSession, data_dir: str, club_id: int = BROWSE_CLUB, min_days: float = 28,
           position: str = "centre back", page: int = 1, page_size: int = BROWSE_PAGE) -> DataFrame:
    """One page of a filtered, sorted view of the cleaned table (the raw-data explorer)."""
    cleaned = cleaned_records(spark, data_dir)
    rows = cleaned.where((F.col("club_id") == club_id) & (F.col("days") > min_days)
                         & (_position() == position))
    ordered = rows.orderBy(F.desc("days"), F.asc(CASE_KEY), F.asc("loaded_at"))
    return ordered.offset(page * page_size).limit(page_size)


def conflicting_case_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases delivered in two or more differing versions."""
    return versions.conflicting_versions(raw_records(spark, data_dir), CASE_KEY)


def apply_record_updates(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Merge the change feed into current cases and replace the current-case table."""
    output = output or fresh_path(spark, "current_cases")
    merged = versions.apply_changes(current_cases(spark, data_dir),
                                    read_table(spark, data_dir, RECORD_UPDATES), CASE_KEY)
    merged.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def build_case_history(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write every past state of each case with its period of validity.

    The states still open are those of :func:`apply_record_updates`; any earlier date is
    rebuilt by the states whose period contains it.
    """
    output = output or fresh_path(spark, "case_history")
    # Whole rows decide between versions that tie, as in apply_record_updates.
    cases = current_cases(spark, data_dir)
    history = versions.case_history(cases, read_table(spark, data_dir, RECORD_UPDATES), CASE_KEY)
    history.select(CASE_KEY, "valid_from", "valid_to", "injury", "injured_until", "days").write.parquet(output)
    return spark.read.parquet(output)


def days_lost_by_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days lost per league and season, also per club with cases, to compare competitions.

    Current cases with a club and a season (normalised); the league comes from the
    club table (broadcast after a size check); cases of unknown clubs form a group
    with a null league.
    """
    cases = (current_cases(spark, data_dir, columns=("club_id", "season", "days"))
             .where(F.col("club_id").isNotNull() & F.col("season").isNotNull())
             .withColumn("season", normalize_season(F.col("season"))))
    clubs = read_table(spark, data_dir, CLUBS).select("club_id", "league")
    joined = cases.join(broadcast_if_small(clubs), "club_id", "left")
    grouped = joined.groupBy("league", "season").agg(
        F.countDistinct("club_id").alias("n_clubs"), F.count(F.lit(1)).alias("n_cases"),
        F.count("days").alias("n_with_days"), F.sum("days").alias("days_lost"))
    return grouped.withColumn("days_lost_per_club", F.col("days_lost") / F.col("n_clubs"))


def load_latency_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late each CSV drop delivered its cases: days from injury start to load.

    Per ``source_file`` over all delivered rows: rows with a valid start date, the
    exact median and maximum delay in days, and how many arrived more than a year
    after the injury began.
    """
    raw = raw_records(spark, data_dir).select(
        "source_file", F.datediff(F.to_date("loaded_at"), iso_date(F.col("injured_from"))).alias("delay"))
    totals = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("delay").alias("n_dated"),
        F.max("delay").alias("max_delay_days"), F.count_if(F.col("delay") > 365).alias("n_over_a_year"))
    medians = exact_quantiles(raw.where(F.col("delay").isNotNull())
                              .select("source_file", F.col("delay").cast("double").alias("x")),
                              ["source_file"], [0.5])
    return (totals.join(medians.select("source_file", F.col("q0").alias("median_delay_days")), "source_file", "left")
            .select("source_file", "n_rows", "n_dated", "median_delay_days",
                    F.col("max_delay_days").cast("bigint"), "n_over_a_year"))


def reinjury_rate_by_type(spark: SparkSession, data_dir: str, window_days: int = REINJURY_WINDOW_DAYS) -> DataFrame:
    """Per injury type, the share of finished cases followed by a same-body-part re-injury.

    A case is at risk when it has a player, valid first and last days and a body part
    other than none; it is followed when the same player's next case in that body part
    starts within ``window_days`` after it ended.  Cases whose injury matches no
    dictionary entry form a group with a null type.
    """
    cases = current_cases(spark, data_dir, columns=("player_id", "injury", "injured_from", "injured_until"))
    matched = match_injuries(cases, _types(spark, data_dir), "injury", ["injury_type_id", "injury_name", "body_part"])
    events = (matched.select(CASE_KEY, "player_id", "body_part", "injury_type_id", "injury_name",
                             iso_date(F.col("injured_from")).alias("start"),
                             iso_date(F.col("injured_until")).alias("end"))
              .where(F.col("player_id").isNotNull() & F.col("start").isNotNull()
                     & F.col("body_part").isNotNull() & (F.col("body_part") != "none")))
    followed = intervals.next_within(events.select(CASE_KEY, "player_id", "body_part", "start", "end"),
                                     ["player_id", "body_part"], window_days).select(
        CASE_KEY, F.lit(True).alias("_followed"))
    at_risk = events.where(F.col("end").isNotNull()).join(followed, CASE_KEY, "left")
    grouped = at_risk.groupBy("injury_type_id", "injury_name").agg(
        F.count(F.lit(1)).alias("n_at_risk"), F.count("_followed").alias("n_followed"))
    return grouped.withColumn("reinjury_rate", F.col("n_followed") / F.col("n_at_risk"))


def publish_anonymous_cases(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the cases for research without letting season, age and position single out a player.

    Where few players share all three, the position is withheld; where even then too few
    share the rest, the cases are left out.
    """
    output = output or fresh_path(spark, "anonymous_cases")
    cases = current_cases(spark, data_dir, columns=("player_id", "season", "player_age", "player_position", "injury", "days"))
    cases = match_injuries(cases.where(F.col("player_id").isNotNull() & F.col("season").isNotNull()),
                           _types(spark, data_dir), "injury", ["injury_name"])
    traits = ["season", "age_band", "position"]
    cases = cut_lineage(cases.select("player_id", normalize_season(F.col("season")).alias("season"),
                                     _age_band(F.col("player_age")).alias("age_band"), _position().alias("position"),
                                     "injury_name", "days"))
    players = cases.select(*traits, "player_id").distinct()
    common = (players.where(F.col("position").isNotNull()).groupBy(*traits).count().where(F.col("count") >= LEAST_PLAYERS)
              .select(*traits, F.col("position").alias("shown")))
    common = broadcast_if_small(cut_lineage(common))
    shown = players.join(common, traits, "left")
    groups = (shown.select("season", "age_band", "shown", "player_id").distinct().groupBy("season", "age_band", "shown").count()
              .where(F.col("count") >= LEAST_PLAYERS)
              .select("season", "age_band", F.col("shown").alias("_shown")))
    safe = broadcast_if_small(cut_lineage(groups))
    kept = cases.join(common, traits, "left").join(
        safe, (cases["season"] == safe["season"]) & (cases["age_band"] == safe["age_band"])
        & F.col("shown").eqNullSafe(F.col("_shown")), "left_semi")
    # In an order of their own, as that of the export could tell whose cases they are.
    published = kept.select("season", "age_band", F.col("shown").alias("position"), "injury_name", "days")
    published.sort(*published.columns).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)
