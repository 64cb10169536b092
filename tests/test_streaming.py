"""Streaming jobs over files landed batch by batch, restarted after every batch."""

import datetime as dt
import os

from tablewise.operators import versions
from tablewise.streaming.quality import start_quality_monitor
from tablewise.streaming.updates import start_change_merge

T = dt.datetime


def _land(spark, df, landing, tag, tmp_path):
    staging = str(tmp_path / f"staging-{tag}")
    df.coalesce(1).write.parquet(staging)
    os.makedirs(landing, exist_ok=True)
    for name in os.listdir(staging):
        if name.startswith("part-") and name.endswith(".parquet"):
            os.rename(os.path.join(staging, name), os.path.join(landing, f"{tag}-{name}"))


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_quality_monitor_keeps_totals_across_restarts(spark, tmp_path):
    schema = "k bigint, s string, x double"
    batches = [[(1, "a", 1.0), (2, None, float("nan"))], [(3, "Unknown", None)], [(4, None, 2.0), (4, None, 2.0)]]
    landing, output, ckpt = (str(tmp_path / n) for n in ("landing", "monitor", "ckpt"))
    seen = []
    for i, rows in enumerate(batches):
        _land(spark, spark.createDataFrame(rows, schema), landing, f"b{i}", tmp_path)
        df = spark.createDataFrame(rows, schema)
        _run(start_quality_monitor(spark, landing, df.schema, output, ckpt))
        seen += rows
        got = {r.column_name: (r.n_rows, r.n_null) for r in spark.read.parquet(output).collect()}
        assert got["k"] == (len(seen), 0)
        assert got["s"] == (len(seen), sum(1 for r in seen if r[1] is None))
        assert got["x"] == (len(seen), sum(1 for r in seen if r[2] is None or r[2] != r[2]))
    # a restart with nothing new changes nothing
    _run(start_quality_monitor(spark, landing, spark.createDataFrame([], schema).schema, output, ckpt))
    assert {r.column_name: r.n_rows for r in spark.read.parquet(output).collect()}["k"] == len(seen)


def test_change_merge_is_order_independent(spark, tmp_path):
    # made-up cases and changes for the test
    cases = spark.createDataFrame([(1, "Knee injury", None, 10.0), (2, "Bruise", None, 3.0), (3, "Flu", None, 1.0)],
                                  "case_id bigint, injury string, injured_until string, days double")
    schema = ("change_id bigint, case_id bigint, op string, changed_at timestamp, days string, "
              "injured_until string, injury string")
    changes = [
        (10, 1, "upsert", T(2021, 1, 2), "12 days", None, None),
        (11, 1, "upsert", T(2021, 1, 1), "99 days", "2020-02-01", "Knee surgery"),
        (12, 2, "delete", T(2021, 1, 3), None, None, None),
        (13, 2, "upsert", T(2021, 1, 1), "5 days", None, None),
        (14, 3, "UPSERT", T(2021, 1, 5), None, "2020-01-09", None),
        (14, 3, "UPSERT", T(2021, 1, 5), None, "2020-01-09", None),
    ]
    expected = versions.apply_changes(cases, spark.createDataFrame(changes, schema)).collect()
    landing, output, summaries, ckpt = (str(tmp_path / n) for n in ("landing", "out", "summaries", "ckpt"))
    # newest first, in three batches
    for i, rows in enumerate([changes[4:], changes[2:4], changes[:2]]):
        _land(spark, spark.createDataFrame(rows, schema), landing, f"b{i}", tmp_path)
        _run(start_change_merge(spark, landing, spark.createDataFrame(rows, schema).schema, cases, output,
                                summaries, ckpt))
    got = spark.read.parquet(output).collect()
    assert sorted(got) == sorted(expected)
    assert {r.case_id for r in got} == {1, 3}
