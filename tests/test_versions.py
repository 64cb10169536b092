"""Current versions and change feeds."""

import datetime as dt
import random

from tablewise.operators import versions

T = dt.datetime


def test_current_version_prefers_latest_load_then_most_days(spark):
    rows = [
        (1, T(2020, 1, 1), 5.0, "a"), (1, T(2020, 1, 2), 3.0, "b"),          # later load wins
        (2, T(2020, 1, 1), None, "c"), (2, T(2020, 1, 1), 4.0, "d"),         # more days wins, null lowest
        (3, T(2020, 1, 1), 1.0, "e"), (3, T(2020, 1, 1), 1.0, "e"),          # copies
    ]
    df = spark.createDataFrame(rows, "case_id bigint, loaded_at timestamp, days double, tag string")
    got = {r.case_id: (r.tag, r.n_versions) for r in versions.current_versions(df).collect()}
    assert got == {1: ("b", 2), 2: ("d", 2), 3: ("e", 2)}


def test_conflicting_versions(spark):
    rows = [(1, T(2020, 1, 1), "5 days"), (1, T(2020, 1, 1), "5 days"), (1, T(2020, 2, 1), "6 days"),
            (2, T(2020, 1, 1), "1 day"), (2, T(2020, 1, 1), "1 day")]
    df = spark.createDataFrame(rows, "case_id bigint, loaded_at timestamp, days string")
    got = [tuple(r) for r in versions.conflicting_versions(df).collect()]
    assert got == [(1, 3, 2, 2, T(2020, 1, 1), T(2020, 2, 1))]


# made-up cases and change feed for the test
CASES = [(1, "Knee injury", "2020-01-10", 10.0), (2, "Bruise", None, 3.0), (3, "Flu", None, None),
         (4, "Cold", None, 2.0)]
CHANGES = [
    (10, 1, "upsert", T(2021, 1, 1), "12 days", None, None),
    (11, 1, "UPSERT", T(2021, 1, 3), None, "2020-01-20", None),
    (12, 1, "upsert", T(2021, 1, 2), "99 days", None, "Knee surgery"),   # latest days and injury
    (13, 2, "delete", T(2021, 1, 1), None, None, None),
    (14, 3, "delete", T(2021, 1, 1), None, None, None),
    (15, 3, "upsert", T(2021, 1, 2), "7 days", None, None),              # delete then upsert: kept
    (16, 9, "upsert", T(2021, 1, 2), "7 days", None, None),              # unknown case: ignored
    (15, 3, "upsert", T(2021, 1, 2), "7 days", None, None),              # repeated change
]


def _merge(spark, changes):
    cases = spark.createDataFrame(CASES, "case_id bigint, injury string, injured_until string, days double")
    feed = spark.createDataFrame(changes, "change_id bigint, case_id bigint, op string, changed_at timestamp, "
                                          "days string, injured_until string, injury string")
    return cases, feed, versions.apply_changes(cases, feed)


def test_apply_changes(spark):
    _, _, merged = _merge(spark, CHANGES)
    got = {r.case_id: (r.injury, r.injured_until, r.days, r.updated_at) for r in merged.collect()}
    assert got == {
        1: ("Knee surgery", "2020-01-20", 99.0, T(2021, 1, 3)),
        3: ("Flu", None, 7.0, T(2021, 1, 2)),
        4: ("Cold", None, 2.0, None),
    }


def test_apply_changes_ignores_arrival_order_and_reruns(spark):
    _, feed, merged = _merge(spark, CHANGES)
    shuffled = list(CHANGES)
    random.Random(1).shuffle(shuffled)
    _, _, again = _merge(spark, shuffled)
    assert sorted(merged.collect()) == sorted(again.collect())
    rerun = versions.apply_changes(merged, feed)
    assert sorted(rerun.collect()) == sorted(merged.collect())


def test_summaries_combine_batch_by_batch(spark):
    _, feed, merged = _merge(spark, CHANGES)
    cases = spark.createDataFrame(CASES, "case_id bigint, injury string, injured_until string, days double")
    first = versions.summarize_changes(feed.where("change_id % 2 = 0"))
    second = versions.summarize_changes(feed.where("change_id % 2 = 1"))
    combined = versions.summarize_changes(first.unionByName(second), combine=True)
    assert sorted(versions.apply_summary(cases, combined).collect()) == sorted(merged.collect())


def test_history_through_deletes_and_revivals(spark, many_ranges):
    changes = [  # made up, in no order
        (5, 1, "upsert", T(2021, 1, 3), None, "2021-02-01", None),
        (2, 1, "DELETE", T(2021, 1, 1), None, None, None),
        (1, 1, "upsert", T(2021, 1, 1), "9 days", None, None),       # same moment, before the delete
        (3, 1, "upsert", T(2021, 1, 2), None, None, "Knee surgery"),  # revived with the nine days
        (4, 1, "delete", T(2021, 1, 3), None, None, None),           # undone within its moment
        (6, 2, "upsert", T(2021, 1, 5), "unclear", None, None),      # text without a number
        (6, 2, "upsert", T(2021, 1, 5), "unclear", None, None),
        (7, 3, "delete", T(2021, 1, 5), None, None, None),
        (8, 99, "upsert", T(2021, 1, 5), "3 days", None, None),
    ]
    cases, feed, _ = _merge(spark, changes)
    found = sorted(map(tuple, versions.case_history(cases, feed).collect()), key=str)
    assert found == sorted([
        (1, None, T(2021, 1, 1), "Knee injury", "2020-01-10", 10.0),
        (1, T(2021, 1, 2), T(2021, 1, 3), "Knee surgery", "2020-01-10", 9.0),
        (1, T(2021, 1, 3), None, "Knee surgery", "2021-02-01", 9.0),
        (2, None, T(2021, 1, 5), "Bruise", None, 3.0), (2, T(2021, 1, 5), None, "Bruise", None, None),
        (3, None, T(2021, 1, 5), "Flu", None, None),
        (4, None, None, "Cold", None, 2.0),
    ], key=str)
