"""How long injuries last and whom they keep from playing: survival, squads, missed matches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.functions.dates import iso_date
from tablewise.operators import intervals
from tablewise.operators.dictionary import match_injuries
from tablewise.plans.records import CASE_KEY, current_cases, raw_records
from tablewise.session import broadcast_if_small, materialize
from tablewise.sources.tables import CLUB_MEMBERSHIPS, FIXTURES, INJURY_TYPES, read_table

DIGITS = r"\A[0-9]+\z"


def absences(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Current cases with a first day: ``start``, ``end`` (null while ongoing) and ``columns``.

    Cases whose last day is given but is no date are left out.
    """
    cases = current_cases(spark, data_dir, columns=(*columns, "injured_from", "injured_until"))
    until = F.col("injured_until")
    return (cases.select(CASE_KEY, *columns, iso_date(F.col("injured_from")).alias("start"), iso_date(until).alias("end"),
                         until.isNull().alias("_ongoing"))
            .where(F.col("start").isNotNull() & (F.col("_ongoing") | F.col("end").isNotNull())).drop("_ongoing"))


def survival(durations: DataFrame, group: str) -> DataFrame:
    """Kaplan-Meier estimate per ``group`` from ``length`` and ``ended`` of every absence.

    One row for each length at which an absence ended: how many lasted that long or longer
    (``n_at_risk``), how many ended then, and the share expected to last beyond it.  Absences
    that have not ended count as long as they have been seen.  Rows are summed up by length
    first, so the windows are as short as the longest absence in days.
    """
    by_length = durations.groupBy(group, "length").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("ended").alias("n_ended"))
    longer = Window.partitionBy(group).orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, 0)
    at_risk = by_length.withColumn("n_at_risk", F.sum("n").over(longer)).where(F.col("n_ended") > 0)
    shorter = Window.partitionBy(group).orderBy("length").rowsBetween(Window.unboundedPreceding, 0)
    share = F.product(1 - F.col("n_ended") / F.col("n_at_risk")).over(shorter)
    return at_risk.select(group, "length", "n_at_risk", "n_ended", share.alias("share_still_out"))


def return_to_play_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per injury type, the share of players still out after a number of days.

    Ongoing absences have lasted until the last load of the export and count as not ended.
    """
    last_load = raw_records(spark, data_dir).agg(F.to_date(F.max("loaded_at"))).first()[0]
    cases = match_injuries(absences(spark, data_dir, "injury"), read_table(spark, data_dir, INJURY_TYPES),
                           "injury", ["injury_type_id"]).where(F.col("injury_type_id").isNotNull())
    lengths = cases.select(
        "injury_type_id", (F.datediff(F.coalesce("end", F.lit(last_load).cast("date")), "start") + 1).alias("length"),
        F.col("end").isNotNull().alias("ended"))
    curve = survival(lengths.where(F.col("length") >= 1), "injury_type_id")
    return curve.withColumnRenamed("length", "days_out")


def match_days(fixtures: DataFrame) -> DataFrame:
    """``club_id, date`` for every match of every club; one row per match, home or away."""
    clubs = F.explode(F.array_distinct(F.array("home_club_id", "away_club_id")))
    return fixtures.select(clubs.alias("club_id"), F.col("match_date").alias("date")).where(F.col("club_id").isNotNull())


def squad_availability(days: DataFrame, squads: DataFrame, out: DataFrame) -> DataFrame:
    """``squad_size`` and ``n_unavailable`` for every ``club_id, date`` of ``days``.

    ``squads`` has ``club_id, player_id, start, end`` and ``out`` has ``player_id, start, end``;
    both may overlap.  Members who are out are counted without pairing periods: on any day they
    are the members plus the players out minus those who are either.  The players out are taken
    once for each club a player was ever with.
    """
    members = materialize(intervals.merge_overlaps(squads, ["club_id", "player_id"]), days.sparkSession, "squads")
    away = intervals.merge_overlaps(out.where(F.col("player_id").isNotNull()), ["player_id"])
    away = materialize(members.select("club_id", "player_id").distinct().join(away, "player_id")
                       .select("club_id", "player_id", "start", "end"), days.sparkSession, "players_out")
    either = intervals.merge_overlaps(members.unionByName(away), ["club_id", "player_id"])
    counted = intervals.count_covering(days.distinct(), "club_id", [
        (intervals.coverage_deltas(rows, "club_id", name), name)
        for name, rows in (("members", members), ("away", away), ("either", either))])
    return counted.select("club_id", "date", F.col("members").alias("squad_size"),
                          F.expr("members + away - either").alias("n_unavailable"))


def squad_availability_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every match day of a club, the share of its registered players who were injured."""
    squads = read_table(spark, data_dir, CLUB_MEMBERSHIPS).select(
        "club_id", "player_id", F.col("valid_from").alias("start"), F.col("valid_to").alias("end"))
    counted = squad_availability(match_days(read_table(spark, data_dir, FIXTURES)), squads,
                                 absences(spark, data_dir, "player_id").select("player_id", "start", "end"))
    return counted.select("club_id", F.col("date").alias("match_date"), "squad_size", "n_unavailable",
                          F.expr("try_divide(n_unavailable, squad_size)").alias("share_unavailable"))


def matches_played(days: DataFrame) -> DataFrame:
    """Per club its first match day, and how many matches it had played by the end of each day since.

    ``days`` has a ``club_id, date`` row for every match.  One row per club, as long as the
    calendar, answers how many matches lie in a period by two look-ups.
    """
    span = days.groupBy("club_id").agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"))
    empty = span.select("club_id", F.explode(F.sequence("first_day", "last_day")).alias("date"), F.lit(0).alias("n"))
    per_day = days.withColumn("n", F.lit(1)).unionByName(empty).groupBy("club_id", "date").agg(F.sum("n").alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("club_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0))
    return (per_day.select("club_id", "date", so_far.alias("played")).groupBy("club_id")
            .agg(F.min("date").alias("first_day"), F.array_sort(F.collect_list("played")).alias("played")))


def matches_until(day: Column | str) -> Column:
    """Matches played up to ``day`` by the columns of :func:`matches_played`."""
    at = F.least(F.datediff(day, "first_day"), F.size("played") - 1)
    return F.when(at >= 0, F.get("played", at)).otherwise(0)


def games_missed_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases whose ``games_missed`` differs from the matches their club played meanwhile.

    Checked are cases with a club, a whole number of missed games and both days, that ended
    before the match calendar does.
    """
    fixtures = read_table(spark, data_dir, FIXTURES)
    calendar_end = fixtures.agg(F.max("match_date")).first()[0]
    cases = current_cases(spark, data_dir, columns=("club_id", "games_missed", "injured_from", "injured_until"))
    checked = (cases.where(F.col("club_id").isNotNull() & F.col("games_missed").rlike(DIGITS))
               .select(CASE_KEY, "club_id", F.col("games_missed").try_cast("bigint").alias("games_missed"),
                       iso_date(F.col("injured_from")).alias("start"), iso_date(F.col("injured_until")).alias("end"))
               .where(F.col("start").isNotNull() & (F.col("end") <= F.lit(calendar_end).cast("date"))))
    played = broadcast_if_small(matches_played(match_days(fixtures)), 10_000)
    n = F.when(F.col("end") < F.col("start"), 0).otherwise(matches_until("end") - matches_until(F.date_sub("start", 1)))
    counted = checked.join(played, "club_id", "left").withColumn("n_matches", F.coalesce(n, F.lit(0)).cast("bigint"))
    return counted.where(F.col("games_missed") != F.col("n_matches")).select(
        CASE_KEY, "club_id", "games_missed", "n_matches", (F.col("games_missed") - F.col("n_matches")).alias("diff"))
