"""Mixing sources of text to target weights, with a cap on how often a source is repeated.

Sources share the total size by weight.  A source whose share exceeds ``max_epochs`` times its
own size is clamped there and the excess is shared anew by weight, until no source is above its
cap.  Sorted by cap per weight, the clamped sources come first, so one running sum finds the
level at which this ends.  Whole repetitions then apply to every row of a source; for the
fractional one its rows are taken in a seeded random order until the target is met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewise.session import broadcast_if_small, cut_lineage

WORDS = r"[^\x20\x09-\x0D]+"
# A source's rows fall into this many ranges of their random order; only one is ranked row by row.
RANGES = 4096


def count_words(text: Column) -> Column:
    """Number of words separated by ASCII white space; 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORDS)).cast("long")


def water_fill(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Adds ``target`` to rows of ``source_size`` and ``weight`` (one row per source)."""
    cap = max_epochs * F.col("source_size")
    everything = Window.partitionBy()
    fuller = (Window.orderBy(cap / F.col("weight"), "weight", F.col("source").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    left = F.sum("source_size").over(everything) - F.sum(cap).over(fuller) + cap
    weight_left = F.sum("weight").over(everything) - F.sum("weight").over(fuller) + F.col("weight")
    return (sources.withColumn("_level", left / weight_left)
            .withColumn("_level", F.max("_level").over(everything))
            .withColumn("target", F.least(cap, F.col("_level") * F.col("weight")).cast("double"))
            .drop("_level"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: int = 3,
                seed: int = 17, text: str = "text", source: str = "source", key: str = "doc_id") -> DataFrame:
    """Adds ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` to every row.

    ``size`` counts a text's words (null: 0).  Sources in code point order, null last, take
    the ``weights`` in turn.  ``copies`` is how often the mix repeats the row and ``taken`` its
    words in the mix.  A null source is a source of its own; rows that repeat both key and text
    share one decision.  Columns of these names are replaced; all others stay.
    """
    order = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    reach = F.shiftright(order, 52)
    rows = docs.select(F.col(source).alias("source"), count_words(F.col(text)).alias("size"),
                       order.alias("order"), reach.alias("reach"))
    ranges = cut_lineage(rows.groupBy("source", "reach").agg(F.sum("size").alias("size")))

    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          (1 + (F.row_number().over(by_name) - 1) % len(weights)).cast("int"))
    sources = (water_fill(ranges.groupBy("source").agg(F.sum("size").alias("source_size"))
                          .withColumn("weight", weight), max_epochs)
               .withColumn("whole", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).cast("long"))
               .withColumn("part", F.col("target") - F.col("whole") * F.col("source_size")))

    # The range of the random order in which the fractional repetition ends.
    so_far = Window.partitionBy("source").orderBy("reach")
    cut = (ranges.withColumn("before", F.sum("size").over(so_far) - F.col("size"))
           .withColumnRenamed("source", "_source").join(sources, F.col("_source").eqNullSafe(F.col("source")))
           .where("before <= part").groupBy("source").agg(F.max_by(F.struct("reach", "before"), "reach").alias("cut")))
    sources = cut_lineage(sources.withColumnRenamed("source", "_source")
                          .join(cut, F.col("_source").eqNullSafe(F.col("source")), "left")
                          .select("_source", "source_size", "target", "whole", "part", "cut.reach", "cut.before"))

    # Within it, the last row that brings the sum nearer to the target.
    ranked = (rows.join(broadcast_if_small(sources.withColumnRenamed("reach", "_reach")),
                        F.col("source").eqNullSafe(F.col("_source")) & (F.col("reach") == F.col("_reach")))
              .groupBy("source", "order").agg(F.sum("size").alias("size"), F.first("part").alias("part"),
                                              F.first("before").alias("before")))
    in_order = Window.partitionBy("source").orderBy("order")
    last = (ranked.withColumn("middle", F.col("before") + F.sum("size").over(in_order) - F.col("size") / 2)
            .where("middle <= part").groupBy("source").agg(F.max("order").alias("last")))
    plan = cut_lineage(sources.join(last, F.col("_source").eqNullSafe(F.col("source")), "left").drop("source"))

    extra = (F.col("part") > 0) & ((F.col("_r") < F.col("reach")) | F.coalesce(F.col("_o") <= F.col("last"), F.lit(False)))
    added = ("size", "source_size", "target", "copies", "taken")
    kept = [c for c in docs.columns if c not in added]
    row = docs.select(F.struct(*kept).alias("_row"), count_words(F.col(text)).alias("size"),
                      order.alias("_o"), reach.alias("_r"))
    return (row.join(broadcast_if_small(plan), F.col(f"_row.{source}").eqNullSafe(F.col("_source")))
            .withColumn("copies", F.col("whole") + extra.cast("long"))
            .withColumn("taken", F.col("copies") * F.col("size"))
            .select("_row.*", *added))


def repeat_rows(mixed: DataFrame, copies: str = "copies") -> DataFrame:
    """Every row as often as its ``copies`` says, without that column."""
    return (mixed.where(F.col(copies) > 0)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col(copies).cast("int"))))
            .drop("_copy", copies))
