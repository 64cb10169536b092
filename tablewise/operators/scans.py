"""Ordered running computations per key that stay distributed when one key is hot.

``ordered_scan`` computes row numbers, running sums, running maxima, previous
values and last non-null values in a given order within each key.  A plain window
would run a hot key in a single task, so the rows are range-partitioned on
``(key, order)`` -- a hot key spans many partitions -- each partition computes its
local prefix, and per-(key, partition) summaries carry the running state across
partition boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewise.session import checkpoint_dir

KINDS = ("row_number", "sum", "max_before", "lag", "lead", "last_nonnull")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ordered_scan(df: DataFrame, keys: list[str], order: list[str], outputs: dict[str, tuple]) -> DataFrame:
    """Add running columns per key in ``order`` (which must order each key's rows totally).

    ``outputs`` maps a new column to ``(kind, column)``: ``row_number`` (1-based, no
    column), ``sum`` (running, this row included), ``max_before`` (earlier rows only),
    ``lag`` (previous row's value), ``lead`` (next row's value) or ``last_nonnull``
    (latest non-null, this row included).
    """
    unknown = {kind for kind, _ in outputs.values()} - set(KINDS)
    if unknown:
        raise ValueError(f"unknown scans {sorted(unknown)}; choose from {KINDS}")
    spark = df.sparkSession
    checkpoint_dir(spark)
    inputs = {name: _col(c) for name, (kind, c) in outputs.items() if c is not None}
    staged = df.select("*", *[e.alias(f"_in_{n}") for n, e in inputs.items()])
    # the range bounds are sampled once; the checkpoint fixes each row's partition
    ranged = (staged.repartitionByRange(*keys, *order)
              .withColumn("_part", F.spark_partition_id())).checkpoint(eager=True)
    pos = F.struct(*[_col(o) for o in order])
    summary_aggs = [F.count(F.lit(1)).alias("_cnt")]
    for name, (kind, _) in outputs.items():
        x = F.col(f"_in_{name}") if name in inputs else None
        if kind == "sum":
            summary_aggs.append(F.sum(x).alias(f"_s_{name}"))
        elif kind == "max_before":
            summary_aggs.append(F.max(x).alias(f"_s_{name}"))
        elif kind == "lag":
            summary_aggs.append(F.max_by(x, pos).alias(f"_s_{name}"))
        elif kind == "lead":
            summary_aggs.append(F.min_by(x, pos).alias(f"_s_{name}"))
        elif kind == "last_nonnull":
            summary_aggs.append(F.max_by(x, F.when(x.isNotNull(), pos)).alias(f"_s_{name}"))
    summary = ranged.groupBy(*keys, "_part").agg(*summary_aggs)
    by_part = Window.partitionBy(*keys).orderBy("_part")
    earlier = by_part.rowsBetween(Window.unboundedPreceding, -1)
    offsets = [F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_o_cnt")]
    for name, (kind, _) in outputs.items():
        s = F.col(f"_s_{name}")
        if kind in ("sum",):
            offsets.append(F.sum(s).over(earlier).alias(f"_o_{name}"))
        elif kind == "max_before":
            offsets.append(F.max(s).over(earlier).alias(f"_o_{name}"))
        elif kind == "lag":
            offsets.append(F.lag(s).over(by_part).alias(f"_o_{name}"))
        elif kind == "lead":
            offsets.append(F.lead(s).over(by_part).alias(f"_o_{name}"))
        elif kind == "last_nonnull":
            offsets.append(F.last(s, ignorenulls=True).over(earlier).alias(f"_o_{name}"))
    offs = summary.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                          F.col("_part").alias("_op"), *offsets)
    on = [ranged[k].eqNullSafe(offs[f"_k{i}"]) for i, k in enumerate(keys)] + [ranged["_part"] == offs["_op"]]
    joined = ranged.join(offs, on).drop(*[f"_k{i}" for i in range(len(keys))], "_op")
    w = Window.partitionBy(*keys, "_part").orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    local_rn = F.row_number().over(w)
    cols = []
    for name, (kind, _) in outputs.items():
        x, off = F.col(f"_in_{name}") if name in inputs else None, F.col(f"_o_{name}")
        if kind == "row_number":
            cols.append((F.col("_o_cnt") + local_rn).cast("int").alias(name))
        elif kind == "sum":
            local = F.sum(x).over(upto)
            cols.append(F.when(local.isNull(), off).otherwise(F.coalesce(off, F.lit(0)) + local).alias(name))
        elif kind == "max_before":
            cols.append(F.greatest(off, F.max(x).over(before)).alias(name))
        elif kind == "lag":
            cols.append(F.when(local_rn == 1, off).otherwise(F.lag(x).over(w)).alias(name))
        elif kind == "lead":
            is_last = F.lead(F.lit(1)).over(w).isNull()
            cols.append(F.when(is_last, off).otherwise(F.lead(x).over(w)).alias(name))
        elif kind == "last_nonnull":
            cols.append(F.coalesce(F.last(x, ignorenulls=True).over(upto), off).alias(name))
    drop = ["_part", "_o_cnt", *[f"_in_{n}" for n in inputs], *[f"_o_{n}" for n in outputs]]
    return joined.select("*", *cols).drop(*drop)
