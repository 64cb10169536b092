"""What lay behind players when they were hurt: rest, past injuries and match load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.functions.dates import iso_date
from tablewise.plans.availability import match_days
from tablewise.plans.records import CASE_KEY, current_cases
from tablewise.session import cut_lineage, fresh_path
from tablewise.sources.tables import APPEARANCES, FIXTURES, read_table

YEAR, MONTH = 365, 28
MOST_MINUTES = 120


def injuries_by_rest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Injuries per match day by how many days after its last match the club played.

    Match days after the last injury of the export are left out, as nothing is known of them.
    """
    cases = current_cases(spark, data_dir, columns=("club_id", "injured_from"))
    injuries = cut_lineage(cases.groupBy("club_id", iso_date(F.col("injured_from")).alias("date"))
                           .agg(F.count(F.lit(1)).alias("n")))
    last_day = injuries.agg(F.max("date")).first()[0]
    days = match_days(read_table(spark, data_dir, FIXTURES)).where(F.col("date") <= F.lit(last_day).cast("date")).distinct()
    before = F.lag("date").over(Window.partitionBy("club_id").orderBy("date"))
    rested = days.withColumn("rest_days", F.datediff("date", before)).where(F.col("rest_days").isNotNull())
    counted = rested.join(injuries, ["club_id", "date"], "left").groupBy("rest_days").agg(
        F.count(F.lit(1)).alias("n_match_days"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_injuries"))
    return counted.withColumn("injuries_per_match_day", F.col("n_injuries") / F.col("n_match_days"))


def counted_from(rows: DataFrame, first: Column, last: Column, **amounts: Column) -> DataFrame:
    """Changes that let ``amounts`` count for a player from the day ``first`` through ``last``."""
    changes = F.array(F.struct(first.alias("date"), F.lit(1).alias("sign")),
                      F.struct(F.date_add(last, 1).alias("date"), F.lit(-1).alias("sign")))
    return (rows.select("player_id", *[a.cast("bigint").alias(n) for n, a in amounts.items()], F.explode(changes).alias("_c"))
            .select("player_id", "_c.date", *[(F.col(n) * F.col("_c.sign")).alias(n) for n in amounts]))


def known_before(cases: DataFrame, appearances: DataFrame) -> DataFrame:
    """What was known of a player's past on the eve of every day on which a case of theirs starts.

    ``cases`` has ``player_id, start, end`` and ``appearances`` has ``player_id, date, minutes``.
    Nothing is paired: whatever happens on a day counts for all questions of the days that look
    back on it, so each fact is an amount that sets in and ends.  Summed up by player and day,
    a running sum answers every question, and a player has no more rows than the calendar days.
    """
    over = cases.where(F.col("end") >= F.col("start"))
    # An absence is known once it is over.  A day of several absences is known when the first of them is;
    # days more than a year before the end of an absence are too old by then.
    days = over.select("player_id", "end", F.explode(F.sequence(
        F.greatest("start", F.date_sub("end", YEAR - 1)), "end")).alias("date"))
    days = days.groupBy("player_id", "date").agg(F.min("end").alias("end"))
    day = F.col("date")
    changes = [
        counted_from(cases, F.date_add("start", 1), F.date_add("start", YEAR), n_injuries_365=F.lit(1)),
        counted_from(days, F.date_add("end", 1), F.date_add(day, YEAR), days_out_365=F.lit(1)),
        counted_from(appearances, F.date_add(day, 1), F.date_add(day, MONTH), minutes_28=F.col("minutes")),
        counted_from(appearances, F.date_add(day, 1), F.date_add(day, YEAR), minutes_365=F.col("minutes")),
        over.select("player_id", F.date_add("end", 1).alias("date"), F.col("end").alias("last_out")),
        cases.select("player_id", F.col("start").alias("date"), F.lit(True).alias("asked")),
    ]
    events = changes[0]
    for more in changes[1:]:
        events = events.unionByName(more, allowMissingColumns=True)
    sums = ("n_injuries_365", "days_out_365", "minutes_28", "minutes_365")
    by_day = events.groupBy("player_id", "date").agg(
        *[F.sum(c).alias(c) for c in sums], F.max("last_out").alias("last_out"), F.max("asked").alias("asked"))
    so_far = Window.partitionBy("player_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    known = by_day.select("player_id", "date", "asked", F.max("last_out").over(so_far).alias("last_out"),
                          *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in sums])
    return known.where("asked").select(
        "player_id", F.col("date").alias("start"), "n_injuries_365", "days_out_365",
        F.datediff("date", "last_out").alias("days_since_out"), "minutes_28", "minutes_365")


def build_case_features(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the training table of injury models: each player's past as known on the eve of every case."""
    output = output or fresh_path(spark, "case_features")
    cases = current_cases(spark, data_dir, columns=("player_id", "injured_from", "injured_until"))
    cases = cut_lineage(cases.select(CASE_KEY, "player_id", iso_date(F.col("injured_from")).alias("start"),
                                     iso_date(F.col("injured_until")).alias("end"))
                        .where(F.col("player_id").isNotNull() & F.col("start").isNotNull()))
    played = (read_table(spark, data_dir, APPEARANCES).where(F.col("minutes").between(1, MOST_MINUTES))
              .select("player_id", F.col("match_date").alias("date"), "minutes"))
    features = cases.drop("end").join(known_before(cases, played), ["player_id", "start"])
    (features.select(CASE_KEY, "player_id", F.col("start").alias("injured_from"), "n_injuries_365", "days_out_365",
                     "days_since_out", "minutes_28", "minutes_365").write.mode("overwrite").parquet(output))
    return spark.read.parquet(output)
