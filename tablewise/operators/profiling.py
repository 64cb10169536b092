"""Profiling: shape, missing values, duplicates, distributions, correlations.

Every profile is computed for all columns at once: one global aggregation (whose
partial results are a single row per task) or one shuffle of partially aggregated
``(column, value)`` pairs.  Only schema-sized statistics ever reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewise.functions.missing import is_floating, is_missing, is_numeric, without_nan
from tablewise.functions.names import col
from tablewise.operators.reshape import rows_per_item
from tablewise.session import checkpoint_dir

HISTOGRAM_BINS = 10
MISSING_BUCKETS = 100


def numeric_columns(df: DataFrame) -> list[str]:
    """Integer, floating and decimal columns, in table order."""
    return [f.name for f in df.schema.fields if is_numeric(f.dataType)]


def column_types(df: DataFrame) -> DataFrame:
    """``column_name, data_type, is_numeric`` for every column (schema only, no job)."""
    rows = [(f.name, f.dataType.simpleString(), is_numeric(f.dataType)) for f in df.schema.fields]
    return df.sparkSession.createDataFrame(
        rows, "column_name string, data_type string, is_numeric boolean")


def table_shape(df: DataFrame) -> DataFrame:
    """``n_rows, n_columns, is_empty`` in one row."""
    n_cols = len(df.columns)
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(n_cols).cast("int").alias("n_columns"),
        (F.col("n_rows") == 0).alias("is_empty"))


def _null_aggs(df: DataFrame, weight: Column | None = None) -> list[Column]:
    aggs = []
    for i, f in enumerate(df.schema.fields):
        miss = is_missing(f.name, f.dataType)
        if weight is None:
            aggs.append(F.count_if(miss).alias(f"n{i}"))
        else:
            aggs.append(F.coalesce(F.sum(F.when(miss, weight)), F.lit(0)).cast("bigint").alias(f"n{i}"))
    return aggs


def null_counts(df: DataFrame) -> DataFrame:
    """``column_name, n_null, null_share``: null, or NaN in floating columns."""
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *_null_aggs(df))
    items = [(f.name, {"n_null": F.col(f"n{i}"),
                       "null_share": F.try_divide(F.col(f"n{i}"), F.col("_rows"))})
             for i, f in enumerate(df.schema.fields)]
    return rows_per_item(wide, items)


def _row_groups(df: DataFrame) -> DataFrame:
    """Groups of rows equal in every column (null equals null, NaN equals NaN).

    Copies collapse in the map-side partial aggregation, so a group holding a large
    share of all rows costs no more than a small one.
    """
    return df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """``n_rows, n_distinct, n_duplicate`` in one row."""
    groups = _row_groups(df)
    return groups.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
    ).select("n_rows", "n_distinct", (F.col("n_rows") - F.col("n_distinct")).alias("n_duplicate"))


def quality_report(df: DataFrame) -> DataFrame:
    """One row per column: nulls, and the table's rows, columns and duplicates.

    One shuffle (grouping equal rows), then one global aggregation weighted by
    group size gives the null counts as well.
    """
    groups = _row_groups(df)
    weight = F.col("_copies")
    wide = groups.agg(
        F.coalesce(F.sum(weight), F.lit(0)).cast("bigint").alias("_rows"),
        F.count(F.lit(1)).alias("_groups"),
        *_null_aggs(df, weight),
    )
    n_cols = len(df.columns)
    items = [(f.name, {
        "n_null": F.col(f"n{i}"),
        "null_share": F.try_divide(F.col(f"n{i}"), F.col("_rows")),
        "n_rows": F.col("_rows"),
        "n_columns": F.lit(n_cols).cast("int"),
        "n_duplicate": F.col("_rows") - F.col("_groups"),
    }) for i, f in enumerate(df.schema.fields)]
    return rows_per_item(wide, items)


def _as_text(name: str, data_type) -> Column:
    c = col(name)
    if is_floating(data_type):
        # one spelling for NaN and for both zeros, so they count once
        return F.when(F.isnan(c), F.lit("NaN")).otherwise((c + F.lit(0.0)).cast("string"))
    return c.cast("string")


def distinct_counts(df: DataFrame) -> DataFrame:
    """``column_name, n_values, n_distinct``, exact, nulls ignored.

    Each (column, value) pair is partially aggregated before one shuffle, instead of
    one distinct aggregation per column.
    """
    values = df.agg(*[F.count(col(f.name)).alias(f"v{i}") for i, f in enumerate(df.schema.fields)])
    value_items = [(f.name, {"n_values": F.col(f"v{i}")}) for i, f in enumerate(df.schema.fields)]
    n_values = rows_per_item(values, value_items)
    pairs = rows_per_item(df, [(f.name, {"value": _as_text(f.name, f.dataType)})
                               for f in df.schema.fields])
    n_distinct = (pairs.where(F.col("value").isNotNull()).distinct()
                  .groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct")))
    return (n_values.join(n_distinct, "column_name", "left")
            .select("column_name", "n_values",
                    F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct")))


def _sketch_input(name: str, data_type) -> Column:
    """Longs and strings go into the sketch as they are; other types as their text."""
    from pyspark.sql.types import IntegralType, StringType
    if isinstance(data_type, (IntegralType, StringType)):
        return col(name)
    return _as_text(name, data_type)


def approx_distinct_counts(df: DataFrame, lg_k: int = 14) -> DataFrame:
    """``column_name, estimated_distinct`` from HyperLogLog sketches (no shuffle of values).

    ``lg_k`` 14 gives a relative standard error near 0.8%.  Sketches are mergeable,
    so the estimate does not depend on row order or partitioning.
    """
    wide = df.agg(*[F.hll_sketch_agg(_sketch_input(f.name, f.dataType), lg_k).alias(f"d{i}")
                    for i, f in enumerate(df.schema.fields)])
    items = [(f.name, {"estimated_distinct":
                       F.coalesce(F.hll_sketch_estimate(F.col(f"d{i}")), F.lit(0)).cast("double")})
             for i, f in enumerate(df.schema.fields)]
    return rows_per_item(wide, items)


def _finite(c: Column) -> Column:
    x = c.cast("double")
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def histograms(df: DataFrame, columns: list[str] | None = None, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """``column_name, bin, lower, upper, n``: equal-width bins between min and max.

    Two scans: bounds first (one row to the driver), then every value's bin, with
    ``(column, bin)`` pairs partially aggregated before a shuffle of at most
    ``columns x bins`` keys per task.  Empty bins are kept; a constant column has the
    single bin 0; a column with no finite values has no rows.
    """
    spark = df.sparkSession
    columns = numeric_columns(df) if columns is None else columns
    schema = "column_name string, bin int, lower double, upper double, n bigint"
    if not columns:
        return spark.createDataFrame([], schema)
    bounds = df.agg(*[F.min(_finite(col(c))).alias(f"lo{i}") for i, c in enumerate(columns)],
                    *[F.max(_finite(col(c))).alias(f"hi{i}") for i, c in enumerate(columns)]).first()
    items, grid = [], []
    for i, c in enumerate(columns):
        lo, hi = bounds[f"lo{i}"], bounds[f"hi{i}"]
        if lo is None:
            continue
        x = _finite(col(c))
        if lo == hi:
            idx = F.when(x.isNotNull(), F.lit(0))
            grid.append((c, 0, float(lo), float(lo)))
        else:
            width = hi - lo
            # least() skips nulls, so guard it: a missing value belongs to no bin
            idx = F.when(x.isNotNull(), F.least(F.floor((x - F.lit(lo)) * F.lit(bins) / F.lit(width)),
                                                F.lit(bins - 1)))
            grid += [(c, b, lo + b * width / bins, lo + (b + 1) * width / bins) for b in range(bins)]
        items.append((c, {"bin": idx.cast("int")}))
    if not items:
        return spark.createDataFrame([], schema)
    counts = (rows_per_item(df, items).where(F.col("bin").isNotNull())
              .groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("n")))
    # the grid has columns x bins rows, fixed by the schema
    cells = spark.createDataFrame(grid, "column_name string, bin int, lower double, upper double")
    return (F.broadcast(cells).join(counts, ["column_name", "bin"], "left")
            .select("column_name", "bin", "lower", "upper",
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def long_values(df: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """``[keep...], column_name, x``: numeric values as doubles, NaN and null left out."""
    items = [(c, {"x": without_nan(col(c).cast("double"))}) for c in columns]
    return rows_per_item(df, items, keep=keep).where(F.col("x").isNotNull())


def exact_quantiles(values: DataFrame, keys: list[str], probabilities: list[float],
                    value: str = "x") -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group of ``keys``.

    Position ``q * (n - 1)`` in sorted order, interpolated linearly between the two
    nearest ranks (so the median of an even count is the mean of the middle two).
    Returns ``keys..., n, q0, q1, ...``.

    Distributed ranking: values are reduced to distinct ``(value, count)`` pairs, range
    partitioned on ``(keys, value)`` so one group's values spread over many tasks, and
    each range partition's running count is offset by the counts of the partitions
    before it (a table of groups x partitions).  No task holds a whole group.
    """
    spark = values.sparkSession
    counts = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_cnt"))
    # Partition ids come from the range bounds sampled for this one exchange (adaptive
    # execution may merge adjacent ranges); a reliable checkpoint fixes them, so both
    # uses below see the same assignment.
    checkpoint_dir(spark)
    ranged = (counts.repartitionByRange(*keys, value)
              .withColumn("_part", F.spark_partition_id())).checkpoint(eager=True)
    sizes = ranged.groupBy(*keys, "_part").agg(F.sum("_cnt").alias("_size"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_part",
                           F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
                           F.sum("_size").over(Window.partitionBy(*keys)).alias("_n"))
    offsets = offsets.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                             F.col("_part").alias("_op"), "_offset", "_n")
    on = [ranged[k].eqNullSafe(offsets[f"_k{i}"]) for i, k in enumerate(keys)] + \
        [ranged["_part"] == offsets["_op"]]
    joined = ranged.join(F.broadcast(offsets), on).drop(*[f"_k{i}" for i in range(len(keys))], "_op")
    w = Window.partitionBy(*keys, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = (joined
              .withColumn("_end", F.col("_offset") + F.sum("_cnt").over(w))
              .withColumn("_start", F.col("_end") - F.col("_cnt")))
    picks = []
    for i, q in enumerate(probabilities):
        pos = F.lit(q) * (F.col("_n") - 1)
        for tag, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            hit = (F.col("_start") <= rank) & (rank < F.col("_end"))
            picks.append(F.max(F.when(hit, F.col(value))).alias(f"_{tag}{i}"))
    found = ranked.groupBy(*keys).agg(F.max("_n").alias("n"), *picks)
    outs = []
    for i, q in enumerate(probabilities):
        pos = F.lit(q) * (F.col("n") - 1)
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        outs.append(F.when(frac == 0, lo).otherwise(lo + (hi - lo) * frac).alias(f"q{i}"))
    return found.select(*keys, "n", *outs)


def numeric_summary(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``column_name, n, mean, std, min, p25, p50, p75, max`` per numeric column.

    Moments come from one global aggregation; quartiles are exact (see
    :func:`exact_quantiles`).  NaN counts as missing.
    """
    spark = df.sparkSession
    columns = numeric_columns(df) if columns is None else columns
    schema = ("column_name string, n bigint, mean double, std double, min double, "
              "p25 double, p50 double, p75 double, max double")
    if not columns:
        return spark.createDataFrame([], schema)
    aggs = []
    for i, c in enumerate(columns):
        x = without_nan(col(c).cast("double"))
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"a{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    moments = rows_per_item(df.agg(*aggs), [
        (c, {"n": F.col(f"n{i}"), "mean": F.col(f"a{i}"), "std": F.col(f"s{i}"),
             "min": F.col(f"lo{i}"), "max": F.col(f"hi{i}")}) for i, c in enumerate(columns)])
    quarts = exact_quantiles(long_values(df, columns), ["column_name"], [0.25, 0.5, 0.75])
    return (moments.join(quarts.drop("n"), "column_name", "left")
            .select("column_name", "n", "mean", "std", "min",
                    F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75"),
                    "max"))


def approx_quantiles(df: DataFrame, columns: list[str] | None = None,
                     probabilities=(0.01, 0.25, 0.5, 0.75, 0.99), accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantiles (rank error about 1 / accuracy) in one aggregation."""
    columns = numeric_columns(df) if columns is None else columns
    aggs = []
    for i, c in enumerate(columns):
        x = without_nan(col(c).cast("double"))
        aggs += [F.count(x).alias(f"n{i}"),
                 F.percentile_approx(x, list(probabilities), accuracy).alias(f"q{i}")]
    wide = df.agg(*aggs)
    items = [(c, {"n": F.col(f"n{i}"), "q": F.col(f"q{i}")}) for i, c in enumerate(columns)]
    long = rows_per_item(wide, items).where(F.col("n") > 0)
    return long.select("column_name", *[F.col("q")[k].alias(f"q{k}") for k in range(len(probabilities))])


def correlation_matrix(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``column_a, column_b, n_pairs, r``: Pearson r over rows where both are present.

    The upper triangle only.  Each row yields one ``(pair, y, x)`` item per pair and
    a narrow grouped aggregation (numerically stable co-moments) reduces them per
    task before a shuffle of at most one row per pair per task.  r is null for fewer
    than two pairs or a side that is constant over them.
    """
    spark = df.sparkSession
    columns = numeric_columns(df) if columns is None else columns
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    schema = "column_a string, column_b string, n_pairs bigint, r double"
    if not pairs:
        return spark.createDataFrame([], schema)
    xs = {c: without_nan(col(c).cast("double")) for c in columns}
    items = [(f"{k}", {"y": xs[a], "x": xs[b]}) for k, (a, b) in enumerate(pairs)]
    moments = rows_per_item(df, items, key="pair").groupBy("pair").agg(
        F.regr_count("y", "x").alias("n"), F.regr_sxy("y", "x").alias("sxy"),
        F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"))
    names = spark.createDataFrame([(str(k), a, b) for k, (a, b) in enumerate(pairs)],
                                  "pair string, column_a string, column_b string")
    joined = F.broadcast(names).join(moments, "pair", "left")
    denom = F.sqrt(F.col("sxx") * F.col("syy"))
    r = F.when((F.col("n") >= 2) & (denom > 0),
               F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("sxy") / denom)))
    return joined.select("column_a", "column_b", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_pairs"),
                         r.alias("r"))


def missing_matrix(df: DataFrame, key: str, buckets: int = MISSING_BUCKETS) -> DataFrame:
    """``bucket, column_name, n_rows, n_null`` over equal ranges of a numeric key.

    The key's bounds come back as one row; then one aggregation grouped by bucket
    (at most ``buckets`` groups, whatever the table size).
    """
    spark = df.sparkSession
    bounds = df.agg(F.min(col(key)).alias("lo"), F.max(col(key)).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    schema = "bucket int, column_name string, n_rows bigint, n_null bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    if lo == hi:
        bucket = F.lit(0)
    else:
        bucket = F.when(col(key).isNotNull(),
                        F.least(F.floor((col(key) - F.lit(lo)) * F.lit(buckets) / F.lit(hi - lo)),
                                F.lit(buckets - 1)))
    grouped = df.groupBy(bucket.cast("int").alias("bucket")).agg(
        F.count(F.lit(1)).alias("_rows"), *_null_aggs(df))
    items = [(f.name, {"n_rows": F.col("_rows"), "n_null": F.col(f"n{i}")})
             for i, f in enumerate(df.schema.fields)]
    long = rows_per_item(grouped, items, keep=["bucket"])
    return long.select("bucket", "column_name", "n_rows", "n_null")


def category_frequencies(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column_name, value, n_rows, share``; null is a value of its own."""
    pairs = rows_per_item(df, [(c, {"value": col(c).cast("string")}) for c in columns])
    counted = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy("column_name"))
    return counted.select("column_name", "value", "n_rows", (F.col("n_rows") / total).alias("share"))


def null_share_by_group(df: DataFrame, group: str) -> DataFrame:
    """``group, column_name, n_rows, n_null, null_share`` for every column."""
    grouped = df.groupBy(col(group).alias("_g")).agg(F.count(F.lit(1)).alias("_rows"), *_null_aggs(df))
    items = [(f.name, {"n_rows": F.col("_rows"), "n_null": F.col(f"n{i}"),
                       "null_share": F.col(f"n{i}") / F.col("_rows")})
             for i, f in enumerate(df.schema.fields)]
    long = rows_per_item(grouped, items, keep=["_g"])
    return long.withColumnRenamed("_g", group)


def top_values(df: DataFrame, columns: list[str], k: int = 10, salts: int = 64) -> DataFrame:
    """``column_name, value, estimated_count``: the k most frequent non-null values.

    Counts are partially aggregated per task before one shuffle, so a value holding
    a large share of rows is summed map-side; the counts returned are exact.  The
    top k are taken in two steps, per (column, salt of the value) and then per column
    over at most ``k * salts`` candidates, so no task ranks a column's every value.
    """
    pairs = rows_per_item(df, [(c, {"value": col(c).cast("string")}) for c in columns])
    counted = (pairs.where(F.col("value").isNotNull())
               .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("estimated_count")))
    order = [F.desc("estimated_count"), F.asc("value")]
    salted = counted.withColumn("_salt", F.pmod(F.xxhash64("value"), F.lit(salts)))
    local = (salted.withColumn("_r", F.row_number().over(Window.partitionBy("column_name", "_salt").orderBy(*order)))
             .where(F.col("_r") <= k).drop("_r", "_salt"))
    best = local.withColumn("_r", F.row_number().over(Window.partitionBy("column_name").orderBy(*order)))
    return best.where(F.col("_r") <= k).drop("_r")
