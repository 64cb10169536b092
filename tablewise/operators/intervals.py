"""Absence intervals: coverage of dates and re-injuries.

Both avoid range joins.  Coverage is a sweep: +1 at an interval's first day, -1
after its last, summed per (group, date) before a running sum, so the windowed
table has at most one row per group and date whatever the number of intervals.
Re-injuries use ordered scans per (player, body part) instead of pairing every
case with every other case of the player; the scans stay distributed for a hot
player (see :mod:`tablewise.operators.scans`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewise.operators.scans import ordered_scan


def merge_overlaps(intervals: DataFrame, keys: list[str]) -> DataFrame:
    """Union of ``[start, end]`` date intervals per group of ``keys`` (gaps and islands).

    Intervals that overlap or touch merge; ``end`` null means open-ended; one that ends
    before it starts covers nothing.  The intervals are first summed up to one row per
    group and date, so a window over a group sees no more rows than the calendar has
    days, however many intervals the group holds.
    """
    valid = intervals.where(F.col("end").isNull() | (F.col("end") >= F.col("start")))
    changes = coverage_deltas(valid, keys, "_change")
    by_date = Window.partitionBy(*keys).orderBy("date")
    running = changes.withColumn("_open", F.sum("_change").over(by_date.rowsBetween(Window.unboundedPreceding, 0)))
    opens = (F.col("_open") > 0) & (F.col("_open") == F.col("_change"))
    borders = running.where(opens | ((F.col("_open") == 0) & (F.col("_change") < 0)))
    return (borders.withColumn("end", F.date_sub(F.lead("date").over(by_date), 1)).where(opens)
            .select(*keys, F.col("date").alias("start"), "end"))


def coverage_deltas(intervals: DataFrame, group: str | list[str], value: str) -> DataFrame:
    """``group, date, value``: +1 on each start, -1 the day after each end, summed."""
    keys = [group] if isinstance(group, str) else group
    steps = F.array(F.struct(F.col("start").alias("date"), F.lit(1).alias("d")),
                    F.struct(F.date_add(F.col("end"), 1).alias("date"), F.lit(-1).alias("d")))
    return (intervals.select(*keys, F.explode(steps).alias("_s")).where(F.col("_s.date").isNotNull())
            .groupBy(*keys, F.col("_s.date").alias("date")).agg(F.sum("_s.d").cast("bigint").alias(value)))


def count_covering(days: DataFrame, group: str, deltas: list[tuple[DataFrame, str]]) -> DataFrame:
    """For each ``(group, date)`` row of ``days``, how many intervals cover the date.

    ``deltas`` are outputs of :func:`coverage_deltas`, one per counted measure.
    """
    names = [name for _, name in deltas]
    events = days.select(group, "date", F.lit(1).alias("_is_day"),
                         *[F.lit(0).cast("bigint").alias(n) for n in names])
    for d, name in deltas:
        events = events.unionByName(
            d.select(group, "date", F.lit(0).alias("_is_day"),
                     *[F.col(name) if n == name else F.lit(0).cast("bigint").alias(n) for n in names]))
    per_day = events.groupBy(group, "date").agg(F.max("_is_day").alias("_is_day"),
                                                 *[F.sum(n).alias(n) for n in names])
    w = Window.partitionBy(group).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    running = per_day.select(group, "date", "_is_day", *[F.sum(n).over(w).alias(n) for n in names])
    return running.where(F.col("_is_day") == 1).drop("_is_day")


def previous_within(cases: DataFrame, keys: list[str], max_gap: int) -> DataFrame:
    """For each case, the other case of its group that ended last on or before its start.

    ``cases`` has ``case_id, start, end`` (end may be null: no end event).  Returns
    ``case_id, keys..., previous_case_id, gap_days`` where ``0 <= start - end <= max_gap``;
    among candidates the latest end wins, ties to the larger case id.  Ends and starts
    form one event stream per group; an ordered scan carries the latest end seen, and
    each end also remembers the end before it, used when the latest end is the case's own.
    """
    ends = (cases.where(F.col("end").isNotNull())
            .select(*keys, F.col("end").alias("date"), F.lit(0).alias("kind"), "case_id"))
    mark = F.struct(F.col("case_id").alias("id"), F.col("date").alias("at"))
    ends = ordered_scan(ends.withColumn("_mark", mark), keys, ["date", "case_id"], {"_prev": ("lag", "_mark")})
    ends = ends.select(*keys, "date", "kind", "case_id",
                       F.struct(F.col("case_id").alias("id"), F.col("date").alias("at"),
                                F.col("_prev").alias("prev")).alias("_end"))
    starts = cases.select(*keys, F.col("start").alias("date"), F.lit(1).alias("kind"), "case_id",
                          F.lit(None).cast(ends.schema["_end"].dataType).alias("_end"))
    events = ends.unionByName(starts)
    seen = ordered_scan(events, keys, ["date", "kind", "case_id"], {"_last": ("last_nonnull", "_end")})
    seen = seen.where(F.col("kind") == 1)
    own = F.col("_last.id") == F.col("case_id")
    prev_id = F.when(own, F.col("_last.prev.id")).otherwise(F.col("_last.id"))
    prev_at = F.when(own, F.col("_last.prev.at")).otherwise(F.col("_last.at"))
    out = seen.select("case_id", *keys, prev_id.alias("previous_case_id"),
                      F.datediff(F.col("date"), prev_at).alias("gap_days"))
    return out.where(F.col("previous_case_id").isNotNull()
                     & (F.col("gap_days") >= 0) & (F.col("gap_days") <= max_gap))


def next_within(cases: DataFrame, keys: list[str], max_gap: int) -> DataFrame:
    """For each case with an end, the other case of its group that starts first on or after it.

    Returns ``case_id, keys..., next_case_id, gap_days`` where ``0 <= start - end <= max_gap``.
    The mirror of :func:`previous_within`: the same event stream scanned backwards in
    time (starts before ends on a shared day), carrying the earliest later start seen;
    each start also remembers the start seen before it, used when that start is the
    case's own.
    """
    back = -F.unix_date(F.col("date"))
    starts = cases.select(*keys, F.col("start").alias("date"), F.lit(0).alias("kind"), "case_id")
    starts = starts.withColumn("_back", back).withColumn(
        "_mark", F.struct(F.col("case_id").alias("id"), F.col("date").alias("at")))
    starts = ordered_scan(starts, keys, ["_back", "case_id"], {"_prev": ("lag", "_mark")})
    starts = starts.select(*keys, "date", "kind", "case_id", "_back",
                           F.struct(F.col("case_id").alias("id"), F.col("date").alias("at"),
                                    F.col("_prev").alias("prev")).alias("_start"))
    ends = (cases.where(F.col("end").isNotNull())
            .select(*keys, F.col("end").alias("date"), F.lit(1).alias("kind"), "case_id")
            .withColumn("_back", back)
            .withColumn("_start", F.lit(None).cast(starts.schema["_start"].dataType)))
    events = starts.unionByName(ends)
    seen = ordered_scan(events, keys, ["_back", "kind", "case_id"], {"_next": ("last_nonnull", "_start")})
    seen = seen.where(F.col("kind") == 1)
    own = F.col("_next.id") == F.col("case_id")
    next_id = F.when(own, F.col("_next.prev.id")).otherwise(F.col("_next.id"))
    next_at = F.when(own, F.col("_next.prev.at")).otherwise(F.col("_next.at"))
    out = seen.select("case_id", *keys, next_id.alias("next_case_id"),
                      F.datediff(next_at, F.col("date")).alias("gap_days"))
    return out.where(F.col("next_case_id").isNotNull()
                     & (F.col("gap_days") >= 0) & (F.col("gap_days") <= max_gap))
