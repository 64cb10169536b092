"""Replacing rows of a stored table, and merging CSV drops into the case table."""

import random

from pyspark.sql import functions as F

from tablewise.operators.keyed_table import KeyedTable
from tablewise.plans import drops
from tablewise.session import fresh_path

SCHEMA = "id long, value string, amount double"


def contents(df):
    return {r.id: (r.value, r.amount) for r in df.collect()}


def test_merges_equal_a_dictionary(spark):
    rng = random.Random(6)
    expected = {i: (f"v{i}", None if i % 5 == 0 else float(i)) for i in range(-20, 100)}
    table = KeyedTable(spark, fresh_path(spark, "table"), "id", keys_per_partition=25)
    table.create(spark.createDataFrame([(k, *v) for k, v in expected.items()], SCHEMA))
    states = [dict(expected)]
    for _ in range(3):
        new = {rng.randint(-30, 180): (rng.choice(["x", None]), rng.choice([1.0, None])) for _ in range(8)}
        assert table.merge(spark.createDataFrame([(k, *v) for k, v in new.items()], SCHEMA)) == sum(
            expected.get(k) != v for k, v in new.items())
        expected |= new
        states.append(dict(expected))
        assert contents(table.read()) == expected
    assert [contents(table.read(c)) for c in table.commits()] == states


def test_only_touched_partitions_are_written_and_reruns_write_nothing(spark):
    table = KeyedTable(spark, fresh_path(spark, "table"), "id", keys_per_partition=10)
    table.create(spark.range(50).select("id", F.lit("a").alias("value"), F.lit(1.0).alias("amount")))
    before = table._parts(table.commits()[-1])
    rows = spark.createDataFrame([(3, "b", 1.0), (14, "a", 1.0), (77, "c", None)], SCHEMA)  # 14 stays as it is
    assert table.merge(rows) == 2
    after = table._parts(table.commits()[-1])
    assert {p for p in after if after[p] != before.get(p)} == {0, 7}
    assert table.merge(rows) == 0 and len(table.commits()) == 2


def test_an_empty_table_takes_rows(spark):
    table = KeyedTable(spark, fresh_path(spark, "table"), "id")
    table.create(spark.createDataFrame([], SCHEMA))
    assert table.read().count() == 0 and table.merge(spark.createDataFrame([], SCHEMA)) == 0
    assert table.merge(spark.createDataFrame([(1, "a", None)], SCHEMA)) == 1 and contents(table.read()) == {1: ("a", None)}


def test_merging_the_same_drops_again_changes_nothing(spark, small):
    output = fresh_path(spark, "merged")
    first = drops.merge_csv_drops(spark, small, output)
    bad = spark.read.parquet(f"{output}/quarantine").count()
    again = drops.merge_csv_drops(spark, small, output)
    assert sorted(first.inputFiles()) == sorted(again.inputFiles())
    assert bad == spark.read.parquet(f"{output}/quarantine").count() == drops.csv_quarantine_report(spark, small).count()
