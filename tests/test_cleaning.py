"""Cleaning: standard names, unit detection, number extraction."""

import math

import pytest
from pyspark.sql import functions as F

from tablewise.functions.names import standard_name, standard_names
from tablewise.functions.text import first_number
from tablewise.operators import cleaning


def test_standard_names():
    assert standard_name("Age") == "age"
    assert standard_name("Complex Col name (Units)") == "complex_col_name_(units)"
    assert standard_name("  Weight (kg) ") == "weight_(kg)"
    assert standard_name("a.b") == "a.b"
    for name in ("Age", "Complex Col name (Units)", " x y "):
        assert standard_name(standard_name(name)) == standard_name(name)


def test_colliding_names_raise():
    with pytest.raises(ValueError):
        standard_names(["A b", "a_b"])


def test_quantities_become_numbers(spark):
    df = spark.createDataFrame([("20 years", "10 days"), ("25", "5 days"), ("30 years", "Unknown")],
                               "Age string, Duration string")
    out = cleaning.clean(df, ["year", "day"])
    assert out.columns == ["age", "duration"]
    rows = out.collect()
    assert [r.age for r in rows] == [20.0, 25.0, 30.0]
    assert rows[0].duration == 10.0 and rows[1].duration == 5.0
    assert rows[2].duration is None
    assert dict(out.dtypes) == {"age": "double", "duration": "double"}


def test_awkward_name_and_empty_column(spark):
    df = spark.createDataFrame([("100mg", float("nan")), ("200kg", float("nan")), ("none", float("nan"))],
                               "`Complex Col name (Units)` string, Empty double")
    out = cleaning.clean(df, ["mg", "kg"])
    assert out.columns == ["complex_col_name_(units)", "empty"]
    values = [r[0] for r in out.collect()]
    assert values == [100.0, 200.0, None]
    assert dict(out.dtypes)["empty"] == "double"
    assert out.count() == 3


@pytest.mark.parametrize("text,expected", [
    ("1.5 kg", 1.5), ("-3 days", -3.0), ("10-14 days", 10.0), ("1,200 days", 1.0), ("17days", 17.0),
    ("1,84 m", 1.0), ("78.4kg", 78.4), ("Unknown", None), ("?", None), (None, None), ("24", 24.0),
])
def test_first_number(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(first_number(F.col("t"))).first()[0]
    assert got == expected


def test_thousands_separator(spark):
    got = spark.createDataFrame([("1,200 days",)], "t string").select(
        first_number(F.col("t"), thousands=",")).first()[0]
    assert got == 1200.0


def test_free_text_with_one_quantity_stays_text(spark):
    # made-up medical notes for the test
    rows = [("rest advised, review in 3 days", "2 days"), ("player feels fine", "4 days"),
            ("no training", "9 days"), (None, None)]
    df = spark.createDataFrame(rows, "notes string, days string")
    stats = {r.column_name: r for r in cleaning.unit_match_stats(df, ["day"]).collect()}
    assert stats["notes"].n_values == 3 and stats["notes"].n_matches == 1
    assert not stats["notes"].converted
    assert stats["days"].converted and stats["days"].match_share == 1.0
    assert cleaning.detect_unit_columns(df, ["day"]) == ["days"]


def test_no_units_and_numeric_columns(spark):
    df = spark.createDataFrame([(1, "3 days")], "n bigint, t string")
    assert cleaning.detect_unit_columns(df, []) == []
    out = cleaning.clean(df, ["day"])
    assert dict(out.dtypes) == {"n": "bigint", "t": "double"}


def test_empty_column_never_converts(spark):
    df = spark.createDataFrame([(None,), (None,)], "t string")
    stats = cleaning.unit_match_stats(df, ["day"]).first()
    assert stats.n_values == 0 and stats.match_share is None and stats.converted is False


def test_cleaning_is_idempotent_and_keeps_rows(spark):
    df = spark.createDataFrame([("1 day", "a"), ("2 days", "a"), ("2 days", "a"), (None, None)],
                               "Days string, Tag string")
    once = cleaning.clean(df, ["day"])
    twice = cleaning.clean(once, ["day"])
    assert once.count() == df.count() == 4
    assert sorted(once.collect(), key=str) == sorted(twice.collect(), key=str)


def test_converted_columns_survive_a_parquet_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("1 day", "x")], "days string, other string")
    out = cleaning.clean(df, ["day"])
    path = str(tmp_path / "cleaned table")
    out.write.parquet(path)
    assert cleaning.converted_columns(spark.read.parquet(path)) == ["days"]


def test_number_review_and_coercion_counts(spark):
    df = spark.createDataFrame([("17 days",), ("17 Days",), ("17 days",), ("Unknown",), (None,)], "days string")
    review = {(r.raw_value): (r.value, r.n_rows) for r in cleaning.number_review(df, ["days"]).collect()}
    assert review == {"17 days": (17.0, 2), "17 Days": (17.0, 1), "Unknown": (None, 1), None: (None, 1)}
    counts = cleaning.coercion_counts(df, ["days"]).first()
    assert (counts.n_rows, counts.n_raw_null, counts.n_coerced, counts.n_numeric) == (5, 1, 1, 3)
    assert counts.n_raw_null + counts.n_coerced + counts.n_numeric == counts.n_rows


def test_cleaned_export_has_numeric_days_and_age(spark, small):
    from tablewise.plans.records import cleaned_records
    out = cleaned_records(spark, small)
    types = dict(out.dtypes)
    assert types["days"] == "double" and types["player_age"] == "double"
    assert types["games_missed"] == "string" and types["notes"] == "string"
    assert set(cleaning.converted_columns(out)) == {"player_age", "days", "weight_kg", "height"}


def test_missing_required_column_fails(spark):
    from tablewise.plans.records import clean_records
    df = spark.createDataFrame([("x",)], "player_age string")
    with pytest.raises(ValueError):
        clean_records(df)


def test_nan_is_not_a_number_after_extraction(spark):
    got = spark.createDataFrame([("NaN",)], "t string").select(first_number(F.col("t"))).first()[0]
    assert got is None or not math.isnan(got)
