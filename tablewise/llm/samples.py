"""Held-out folds and bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(key: str) -> Column:
    """Whether a row is in the test fold: crc32 of its key as text is divisible by five."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % FOLDS == 0


def per_class(rows: DataFrame, label: str, key: str, limit: int) -> DataFrame:
    """About ``limit`` rows of every non-null class, chosen by a hash of the key.

    Classes with fewer rows are taken whole.  Only keys and classes are read to count.
    """
    rows = rows.where(F.col(label).isNotNull())
    sizes = rows.groupBy(label).agg(F.count("*").alias("_rows"))
    chance = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_003)) / 1_000_003
    return rows.join(sizes, label).where(chance * F.col("_rows") < limit).drop("_rows")
