"""Profiles on small tables built here, checked against brute force in Python."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewise.operators import profiling

NAN = float("nan")
INF = float("inf")


@pytest.fixture(scope="module")
def odd_rows(spark):
    rows = [
        (1, "a", 1.0), (1, "a", 1.0),          # exact copies
        (2, None, NAN), (2, None, NAN),        # copies holding null and NaN
        (3, "Unknown", None), (4, "", 5.0),   # placeholders are values
        (5, "b", INF),
    ]
    return spark.createDataFrame(rows, "k bigint, s string, x double")


def test_null_counts_treat_nan_as_missing(odd_rows):
    got = {r.column_name: (r.n_null, r.null_share) for r in profiling.null_counts(odd_rows).collect()}
    assert got["k"] == (0, 0.0)
    assert got["s"] == (2, 2 / 7)
    assert got["x"] == (3, 3 / 7)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "k bigint, s string")
    assert {r.column_name: r.null_share for r in profiling.null_counts(empty).collect()} == {"k": None, "s": None}
    assert tuple(profiling.duplicate_rows(empty).first()) == (0, 0, 0)
    assert tuple(profiling.table_shape(empty).first()) == (0, 2, True)


def test_duplicates_with_nulls_and_nan(odd_rows):
    assert tuple(profiling.duplicate_rows(odd_rows).first()) == (7, 5, 2)
    report = profiling.quality_report(odd_rows).collect()
    assert {r.n_duplicate for r in report} == {2} and {r.n_rows for r in report} == {7}
    assert {r.column_name: r.n_null for r in report} == {"k": 0, "s": 2, "x": 3}


def test_distinct_counts(odd_rows):
    got = {r.column_name: (r.n_values, r.n_distinct) for r in profiling.distinct_counts(odd_rows).collect()}
    assert got["k"] == (7, 5)
    assert got["s"] == (5, 4)
    assert got["x"] == (6, 4)   # 1.0, NaN, 5.0, inf


def test_approx_distinct_close_to_exact(spark):
    df = spark.range(0, 50000).select((F.col("id") % 12345).alias("a"), (F.col("id") % 7).cast("string").alias("b"))
    got = {r.column_name: r.estimated_distinct for r in profiling.approx_distinct_counts(df).collect()}
    assert abs(got["a"] - 12345) / 12345 < 0.05
    assert got["b"] == pytest.approx(7, rel=0.05)


def brute_histogram(values, bins=10):
    xs = [v for v in values if v is not None and not math.isnan(v) and not math.isinf(v)]
    if not xs:
        return {}
    lo, hi = min(xs), max(xs)
    if lo == hi:
        return {0: len(xs)}
    out = {b: 0 for b in range(bins)}
    for x in xs:
        out[min(math.floor((x - lo) * bins / (hi - lo)), bins - 1)] += 1
    return out


def test_histograms_match_brute_force(spark):
    rng = random.Random(7)
    values = [rng.uniform(-5, 20) for _ in range(500)] + [None, NAN, INF, -INF, 20.0, -5.0]
    df = spark.createDataFrame([(v, 3.0, None) for v in values], "x double, c double, e double")
    rows = profiling.histograms(df).collect()
    got = {}
    for r in rows:
        got.setdefault(r.column_name, {})[r.bin] = r.n
    assert got["x"] == brute_histogram(values)
    assert got["c"] == {0: len(values)}
    assert "e" not in got
    constant = [r for r in rows if r.column_name == "c"][0]
    assert constant.lower == constant.upper == 3.0
    assert sum(got["x"].values()) == 502


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(3)
    rows = [(g, float(rng.randint(0, 40))) for g in ("a", "b", None) for _ in range(rng.randint(1, 60))]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: r for r in profiling.exact_quantiles(df, ["g"], [0.25, 0.5, 0.75]).collect()}
    for g in ("a", "b", None):
        xs = [x for k, x in rows if k == g]
        for i, q in enumerate((0.25, 0.5, 0.75)):
            assert got[g][f"q{i}"] == pytest.approx(np.percentile(xs, q * 100))


def test_numeric_summary(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (NAN,), (None,)], "x double")
    r = profiling.numeric_summary(df).first()
    assert r.n == 4 and r.mean == 4.0 and r.min == 1.0 and r.max == 10.0
    assert r.p50 == 2.5
    assert r.std == pytest.approx(np.std([1, 2, 3, 10], ddof=1))
    one = profiling.numeric_summary(spark.createDataFrame([(5.0,)], "x double")).first()
    assert one.std is None and one.p25 == one.p75 == 5.0


def test_correlation(spark):
    rng = random.Random(5)
    rows = [(float(i), 2.0 * i + rng.random(), 1.0, None) for i in range(50)] + [(None, 1.0, 1.0, None)]
    df = spark.createDataFrame(rows, "a double, b double, c double, e double")
    got = {(r.column_a, r.column_b): r for r in profiling.correlation_matrix(df).collect()}
    assert len(got) == 6
    xs = [r[0] for r in rows[:50]]
    ys = [r[1] for r in rows[:50]]
    assert got[("a", "b")].r == pytest.approx(np.corrcoef(xs, ys)[0, 1])
    assert got[("a", "b")].n_pairs == 50
    assert got[("a", "c")].r is None        # constant side
    assert got[("a", "e")].n_pairs == 0 and got[("a", "e")].r is None


def test_missing_matrix_adds_up_to_null_counts(spark):
    rows = [(i, None if i % 3 == 0 else "v", float("nan") if i % 5 == 0 else 1.0) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "k bigint, s string, x double")
    mm = profiling.missing_matrix(df, "k")
    assert mm.select("bucket").distinct().count() <= 100
    per_col = {r.column_name: r.n for r in mm.groupBy("column_name").agg(F.sum("n_null").alias("n")).collect()}
    nulls = {r.column_name: r.n_null for r in profiling.null_counts(df).collect()}
    assert per_col == nulls


def test_category_shares_add_up(spark):
    df = spark.createDataFrame([("a",), ("a",), ("A",), (None,)], "p string")
    rows = profiling.category_frequencies(df, ["p"]).collect()
    assert {r.value: r.n_rows for r in rows} == {"a": 2, "A": 1, None: 1}
    assert sum(r.share for r in rows) == pytest.approx(1.0)


def test_top_values(spark):
    df = spark.createDataFrame([("x",)] * 30 + [("y",)] * 5 + [(None,)] * 40, "v string")
    rows = profiling.top_values(df, ["v"], k=1).collect()
    assert [(r.value, r.estimated_count) for r in rows] == [("x", 30)]


def test_column_types(spark):
    df = spark.createDataFrame([], "a bigint, b double, c string, d timestamp, e boolean, f decimal(10,2)")
    got = {r.column_name: r.is_numeric for r in profiling.column_types(df).collect()}
    assert got == {"a": True, "b": True, "c": False, "d": False, "e": False, "f": True}


def test_profiles_ignore_partitioning(spark):
    df = spark.createDataFrame([(i % 7, float(i % 11)) for i in range(300)], "a bigint, b double")
    one = sorted(profiling.histograms(df.coalesce(1)).collect())
    many = sorted(profiling.histograms(df.repartition(5)).collect())
    assert one == many


def test_exact_quantiles_for_a_group_spread_over_many_partitions(spark, many_ranges):
    rng = random.Random(9)
    big = [("big", float(rng.randint(0, 100000))) for _ in range(6000)]
    rows = big + [("tiny", 1.0), ("tiny", 4.0)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(7)
    got = {r.g: r for r in profiling.exact_quantiles(df, ["g"], [0.01, 0.5, 0.99]).collect()}
    xs = [x for _, x in big]
    for i, q in enumerate((0.01, 0.5, 0.99)):
        assert got["big"][f"q{i}"] == pytest.approx(np.percentile(xs, q * 100))
    assert got["tiny"].q1 == 2.5 and got["big"].n == 6000
