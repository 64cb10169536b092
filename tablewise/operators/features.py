"""Features of injury cases: split, risk target, risk index, fitted preprocessing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.functions.text import normal_form
from tablewise.operators.dictionary import match_injuries
from tablewise.operators.profiling import exact_quantiles, long_values
from tablewise.operators.scans import ordered_scan

# Risk classes by days out, upper-inclusive edges: <=14 Low, <=28 Medium, <=60 High, above Critical.
RISK_LABELS = ("Low", "Medium", "High", "Critical")
RISK_EDGES = (14, 28, 60)

# Composite risk index: 0.05 per year of age plus a weight by injury category
# (unmatched or missing injuries weigh 0).
AGE_WEIGHT = 0.05
CATEGORY_WEIGHTS = {
    "ligament": 3.0, "tendon": 3.0,
    "bone": 2.0, "cartilage": 2.0, "surgery": 2.0,
    "muscle": 1.0, "joint": 1.0, "overuse": 1.0, "head": 1.0,
    "contusion": 0.5,
    "illness": 0.0,
}

# Train / held-out split by a seeded md5 of the player id: bucket = first 8 hex
# digits mod 100, training when below 80.
SPLIT_SEED = 42
SPLIT_BUCKETS = 100
TRAIN_BUCKETS = 80

NUMERIC_FEATURES = ("player_age", "weight_kg", "height", "composite_risk_index")
CATEGORY_FEATURES = ("position", "injury_name")


def split_bucket(player_id: Column, seed: int = SPLIT_SEED, buckets: int = SPLIT_BUCKETS) -> Column:
    """Bucket of a player: md5 of ``<seed>:<player_id>``, first 8 hex digits, mod ``buckets``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), player_id.cast("string")))
    value = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return F.when(player_id.isNotNull(), (value % buckets).cast("int"))


def is_training(bucket: Column, train_buckets: int = TRAIN_BUCKETS) -> Column:
    return F.coalesce(bucket < train_buckets, F.lit(False))


def risk_class_id(days: Column, edges=RISK_EDGES) -> Column:
    """0..3 by upper-inclusive edges; null without days."""
    expr = F.when(days.isNull(), F.lit(None))
    for i, edge in enumerate(edges):
        expr = expr.when(days <= edge, F.lit(i))
    return expr.otherwise(F.lit(len(edges))).cast("int")


def risk_label(class_id: Column, labels=RISK_LABELS) -> Column:
    return F.get(F.array(*[F.lit(x) for x in labels]), class_id)


def category_weight(category: Column) -> Column:
    weights = F.create_map(*[e for k, v in CATEGORY_WEIGHTS.items() for e in (F.lit(k), F.lit(v))])
    return F.coalesce(F.element_at(weights, category), F.lit(0.0))


def risk_index(age: Column, category: Column) -> Column:
    """``0.05 * age + weight(category)``; null when age is null; never uses days."""
    return F.lit(AGE_WEIGHT) * age + category_weight(category)


def case_features(cases: DataFrame, injury_types: DataFrame) -> DataFrame:
    """Cases with ``position``, dictionary columns, the risk index, split and target."""
    matched = match_injuries(cases, injury_types, "injury")
    bucket = split_bucket(F.col("player_id"))
    return matched.select(
        "*",
        normal_form(F.col("player_position")).alias("position"),
        risk_index(F.col("player_age"), F.col("category")).alias("composite_risk_index"),
        bucket.alias("bucket"),
        is_training(bucket).alias("is_training"),
        risk_class_id(F.col("days")).alias("class_id"),
    )


def fit_numeric(train: DataFrame, numeric=NUMERIC_FEATURES) -> dict[str, tuple[float, float, float]]:
    """Exact median, then mean and population deviation after filling, of each numeric feature.

    Features without values are left out.  Two small jobs; only the statistics reach the driver.
    """
    medians = exact_quantiles(long_values(train, list(numeric)), ["column_name"], [0.5]).collect()
    median = {r["column_name"]: r["q0"] for r in medians if r["n"] and r["n"] > 0}
    kept = [c for c in numeric if c in median]
    if not kept:
        return {}
    aggs = []
    for i, c in enumerate(kept):
        filled = F.coalesce(F.col(c).cast("double"), F.lit(median[c]))
        aggs += [F.avg(filled).alias(f"m{i}"), F.stddev_pop(filled).alias(f"s{i}")]
    moments = train.agg(*aggs).first()
    return {c: (float(median[c]), float(moments[f"m{i}"]), float(moments[f"s{i}"] or 1.0)) for i, c in enumerate(kept)}


def category_levels(train: DataFrame, categories=CATEGORY_FEATURES) -> DataFrame:
    """``feature, level, slot``: the levels of each category in code-point order.

    Levels are numbered where they are, so a category may have any number of them.
    """
    items = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("level")) for c in categories])
    levels = train.select(F.explode(items).alias("_l")).select("_l.*").where(F.col("level").isNotNull()).distinct()
    numbered = ordered_scan(levels, ["feature"], ["level"], {"slot": ("row_number", None)})
    return numbered.select("feature", "level", (F.col("slot") - 1).cast("int").alias("slot"))


def preprocessing(train: DataFrame, numeric=NUMERIC_FEATURES, categories=CATEGORY_FEATURES) -> DataFrame:
    """The preprocessing fitted on ``train``: ``feature, kind, level, slot, median, center, scale``."""
    none = F.lit(None)
    levels = category_levels(train, categories).select(
        "feature", F.lit("category").alias("kind"), "level", "slot",
        *[none.cast("double").alias(c) for c in ("median", "center", "scale")])
    numbers = train.sparkSession.createDataFrame(
        [(name, *values) for name, values in fit_numeric(train, numeric).items()],
        "feature string, median double, center double, scale double").select(
        "feature", F.lit("numeric").alias("kind"), none.cast("string").alias("level"), none.cast("int").alias("slot"),
        "median", "center", "scale")
    return numbers.unionByName(levels)
