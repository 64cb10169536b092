"""Matching free injury texts to the injury dictionary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.functions.text import normal_form
from tablewise.session import broadcast_if_small

ENTRY_COLUMNS = ["injury_type_id", "injury_name", "body_part", "category"]


def dictionary_forms(injury_types: DataFrame) -> DataFrame:
    """``norm, injury_type_id, injury_name, body_part, category``: one row per spelling.

    Each entry contributes its canonical name and every alias, in normal form
    (trimmed, white-space runs collapsed, lower-cased).
    """
    spellings = injury_types.select(
        *ENTRY_COLUMNS,
        F.explode(F.array_union(F.array(F.col("injury_name")),
                                F.coalesce(F.col("aliases"), F.array().cast("array<string>"))))
        .alias("spelling"))
    return (spellings.select(normal_form(F.col("spelling")).alias("norm"), *ENTRY_COLUMNS)
            .where(F.col("norm").isNotNull()).dropDuplicates(["norm"]))


def match_injuries(df: DataFrame, injury_types: DataFrame, text: Column | str = "injury",
                   columns: list[str] = ENTRY_COLUMNS) -> DataFrame:
    """Left-join the matching dictionary entry's ``columns`` onto every row of ``df``.

    The dictionary is broadcast after its size is checked, so the join never
    shuffles the (large) left side and a hot injury text causes no skew.
    """
    text_col = F.col(text) if isinstance(text, str) else text
    forms = dictionary_forms(injury_types).select(F.col("norm").alias("_norm"), *columns)
    keyed = df.withColumn("_key", normal_form(text_col))
    joined = keyed.join(broadcast_if_small(forms), keyed["_key"] == forms["_norm"], "left")
    return joined.drop("_key", "_norm")


def canonical_injuries(records: DataFrame, injury_types: DataFrame, text: str = "injury") -> DataFrame:
    """``raw_injury, injury_type_id, injury_name, n_rows`` per distinct raw text, null included."""
    counted = records.groupBy(F.col(text).alias("raw_injury")).agg(F.count(F.lit(1)).alias("n_rows"))
    matched = match_injuries(counted, injury_types, "raw_injury", ["injury_type_id", "injury_name"])
    return matched.select("raw_injury", "injury_type_id", "injury_name", "n_rows")
