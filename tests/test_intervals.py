"""Coverage counting and re-injury search against brute force."""

import datetime as dt
import random

import pytest

from tablewise.operators import intervals

D = dt.date


def _random_absences(seed, n=120):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        start = D(2020, 1, 1) + dt.timedelta(days=rng.randint(0, 80))
        kind = rng.random()
        end = None if kind < 0.1 else start + dt.timedelta(days=rng.randint(0, 20))
        rows.append((rng.randint(1, 3), rng.randint(1, 8), start, end))
    return rows


def test_coverage_matches_brute_force(spark):
    rows = _random_absences(11)
    absences = spark.createDataFrame(rows, "club_id bigint, player_id bigint, start date, end date")
    days = [(c, D(2020, 1, 1) + dt.timedelta(days=k)) for c in (1, 2, 3, 4) for k in range(0, 110, 3)]
    day_df = spark.createDataFrame(days, "club_id bigint, date date")
    merged = intervals.merge_overlaps(absences, ["club_id", "player_id"])
    got = intervals.count_covering(day_df, "club_id", [
        (intervals.coverage_deltas(merged, "club_id", "players"), "players"),
        (intervals.coverage_deltas(absences, "club_id", "cases"), "cases"),
    ])
    got = {(r.club_id, r.date): (r.players, r.cases) for r in got.collect()}
    for club, day in days:
        covering = [r for r in rows if r[0] == club and r[2] <= day and (r[3] is None or day <= r[3])]
        assert got[(club, day)] == (len({r[1] for r in covering}), len(covering)), (club, day)


def test_previous_within_matches_brute_force(spark):
    rng = random.Random(4)
    rows = []
    for case in range(200):
        start = D(2020, 1, 1) + dt.timedelta(days=rng.randint(0, 300))
        end = None if rng.random() < 0.15 else start + dt.timedelta(days=rng.randint(-1, 30))
        rows.append((case, rng.randint(1, 4), rng.choice(["knee", "ankle"]), start, end))
    df = spark.createDataFrame(rows, "case_id bigint, player_id bigint, body_part string, start date, end date")
    got = {r.case_id: (r.previous_case_id, r.gap_days)
           for r in intervals.previous_within(df, ["player_id", "body_part"], 60).collect()}
    expected = {}
    for c, p, b, s, e in rows:
        cands = [(e2, c2) for c2, p2, b2, s2, e2 in rows
                 if c2 != c and p2 == p and b2 == b and e2 is not None and 0 <= (s - e2).days <= 60]
        if cands:
            e2, c2 = max(cands)
            expected[c] = (c2, (s - e2).days)
    assert got == expected


def test_same_day_injury_does_not_follow_itself(spark):
    rows = [(1, 1, "knee", D(2020, 1, 5), D(2020, 1, 5))]
    df = spark.createDataFrame(rows, "case_id bigint, player_id bigint, body_part string, start date, end date")
    assert intervals.previous_within(df, ["player_id", "body_part"], 60).count() == 0


def test_hot_player_matches_brute_force(spark, many_ranges):
    rng = random.Random(8)
    rows = []
    for case in range(500):
        player = 1 if rng.random() < 0.8 else rng.randint(2, 6)
        start = D(2020, 1, 1) + dt.timedelta(days=rng.randint(0, 900))
        end = None if rng.random() < 0.1 else start + dt.timedelta(days=rng.randint(0, 25))
        rows.append((case, player, "knee", start, end))
    df = spark.createDataFrame(rows, "case_id bigint, player_id bigint, body_part string, start date, end date")
    got = {r.case_id: (r.previous_case_id, r.gap_days)
           for r in intervals.previous_within(df, ["player_id", "body_part"], 60).collect()}
    expected = {}
    for c, p, b, s, e in rows:
        cands = [(e2, c2) for c2, p2, b2, s2, e2 in rows
                 if c2 != c and p2 == p and b2 == b and e2 is not None and 0 <= (s - e2).days <= 60]
        if cands:
            e2, c2 = max(cands)
            expected[c] = (c2, (s - e2).days)
    assert got == expected

    absences = spark.createDataFrame([(7, p, s, e) for _, p, _, s, e in rows],
                                     "club_id bigint, player_id bigint, start date, end date")
    merged = intervals.merge_overlaps(absences, ["club_id", "player_id"]).collect()
    for day in (D(2020, 1, 1) + dt.timedelta(days=k) for k in range(0, 960, 7)):
        for player in range(1, 7):
            covered = any(r[3] <= day and (r[4] is None or day <= r[4]) for r in rows if r[1] == player)
            hits = [m for m in merged if m.player_id == player and m.start <= day and (m.end is None or day <= m.end)]
            assert len(hits) == (1 if covered else 0)


@pytest.mark.parametrize("hot", [False, True])
def test_next_within_matches_brute_force(spark, many_ranges, hot):
    rng = random.Random(12)
    rows = []
    for case in range(300):
        start = D(2020, 1, 1) + dt.timedelta(days=rng.randint(0, 400))
        end = None if rng.random() < 0.15 else start + dt.timedelta(days=rng.randint(-1, 30))
        player = 1 if hot and rng.random() < 0.8 else rng.randint(1, 4)
        rows.append((case, player, rng.choice(["knee", "ankle"]), start, end))
    rows.append((900, 9, "knee", D(2020, 5, 5), D(2020, 5, 5)))   # one-day injury alone
    df = spark.createDataFrame(rows, "case_id bigint, player_id bigint, body_part string, start date, end date")
    got = {r.case_id: (r.next_case_id, r.gap_days)
           for r in intervals.next_within(df, ["player_id", "body_part"], 60).collect()}
    expected = {}
    for c, p, b, s, e in rows:
        if e is None:
            continue
        cands = [(s2, -c2) for c2, p2, b2, s2, e2 in rows
                 if c2 != c and p2 == p and b2 == b and 0 <= (s2 - e).days <= 60]
        if cands:
            s2, neg = min(cands)
            expected[c] = (-neg, (s2 - e).days)
    assert {c: g for c, (n, g) in got.items()} == {c: g for c, (n, g) in expected.items()}
    for c, (n, g) in got.items():
        other = [r for r in rows if r[0] == n][0]
        assert (other[3] - [r for r in rows if r[0] == c][0][4]).days == g


def test_identical_intervals_merge(spark, many_ranges):
    rows = [(1, "2020-01-01", "2020-01-10")] * 40 + [(1, "2020-01-05", "2020-01-20"), (1, "2020-03-01", None)]
    df = spark.createDataFrame(rows, "k int, s string, e string").selectExpr(
        "k", "cast(s as date) as start", "cast(e as date) as end").repartition(7)
    merged = intervals.merge_overlaps(df, ["k"]).orderBy("start").collect()
    assert [(str(r.start), str(r.end)) for r in merged] == [("2020-01-01", "2020-01-20"), ("2020-03-01", "None")]
