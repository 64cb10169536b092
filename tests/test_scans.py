"""Distributed ordered scans give what plain windows give, also for a hot key."""

import random

import pytest
from pyspark.sql import functions as F

from tablewise.operators.scans import ordered_scan

OUTPUTS = {
    "rn": ("row_number", None),
    "total": ("sum", "v"),
    "reach": ("max_before", "v"),
    "prev": ("lag", "v"),
    "next": ("lead", "v"),
    "last": ("last_nonnull", "w"),
}


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(2)
    rows = [(1, i, rng.choice([None, float(rng.randint(0, 50))]), rng.choice([None, i])) for i in range(3000)]
    rows += [(k, i, float(i), None if i % 2 else i) for k in range(2, 40) for i in range(rng.randint(1, 5))]
    rows += [(None, i, 1.0, i) for i in range(5)]
    return spark.createDataFrame(rows, "k bigint, t bigint, v double, w bigint").repartition(5)


def test_equals_plain_windows(skewed, many_ranges):
    by_time = "OVER (PARTITION BY k ORDER BY t"
    plain = skewed.selectExpr(
        "*", f"row_number() {by_time}) AS rn", f"sum(v) {by_time}) AS total",
        f"max(v) {by_time} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach",
        f"lag(v) {by_time}) AS prev", f"lead(v) {by_time}) AS next", f"last(w, true) {by_time}) AS last")
    dist = ordered_scan(skewed, ["k"], ["t"], OUTPUTS)
    cols = ["k", "t", "rn", "total", "reach", "prev", "next", "last"]
    a = plain.select(*cols).withColumn("rn", F.col("rn").cast("int"))
    b = dist.select(*cols)
    assert a.count() == b.count() == skewed.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    parts = skewed.sparkSession.conf.get("spark.sql.shuffle.partitions")
    assert int(parts) > 1


def test_hot_key_rows_span_several_partitions(skewed, many_ranges):
    from tablewise.session import checkpoint_dir
    checkpoint_dir(skewed.sparkSession)
    ranged = skewed.repartitionByRange("k", "t").withColumn("_p", F.spark_partition_id())
    assert ranged.where("k = 1").select("_p").distinct().count() > 1
