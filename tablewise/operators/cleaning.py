"""Cleaning: standard names, unit detection, number extraction.

Cleaning is split into one detecting aggregation (which string columns hold
quantities with units) and one lazy projection (rename and convert), so a table of
any size is scanned once to decide and once to convert, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, IntegerType

from tablewise.functions.names import col, standard_names
from tablewise.functions.text import first_number, has_unit
from tablewise.operators.reshape import rows_per_item

# Metadata key set on every column that cleaning converted from text to number.
CONVERTED_KEY = "tablewise.converted_from_text"
UNITS_KEY = "tablewise.unit_words"


def standardize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its standard name (raises on collisions)."""
    new = standard_names(df.columns)
    return df.select(*[col(old).alias(n) for old, n in zip(df.columns, new)])


def column_names(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``position, original_name, standard_name`` for every column, in table order."""
    new = standard_names(df.columns)
    rows = [(i + 1, old, n) for i, (old, n) in enumerate(zip(df.columns, new))]
    schema = StructType([
        StructField("position", IntegerType(), False),
        StructField("original_name", StringType(), False),
        StructField("standard_name", StringType(), False),
    ])
    return spark.createDataFrame(rows, schema)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def unit_match_stats(df: DataFrame, units, min_share: float = 0.5) -> DataFrame:
    """One row per string column: how many values carry a number with a unit word.

    ``column_name, n_values, n_matches, match_share, converted``.  A single global
    aggregation computes every column at once.
    """
    names = string_columns(df)
    if not names:
        schema = "column_name string, n_values bigint, n_matches bigint, match_share double, converted boolean"
        return df.sparkSession.createDataFrame([], schema)
    aggs = []
    for i, name in enumerate(names):
        aggs.append(F.count(col(name)).alias(f"v{i}"))
        aggs.append(F.count_if(F.coalesce(has_unit(col(name), units), F.lit(False))).alias(f"m{i}"))
    wide = df.agg(*aggs)
    items = [(name, {"n_values": F.col(f"v{i}"), "n_matches": F.col(f"m{i}")})
             for i, name in enumerate(names)]
    long = rows_per_item(wide, items)
    share = F.try_divide(F.col("n_matches"), F.col("n_values"))
    return long.select(
        "column_name", "n_values", "n_matches", share.alias("match_share"),
        F.coalesce(share >= F.lit(min_share), F.lit(False)).alias("converted"),
    )


def detect_unit_columns(df: DataFrame, units, min_share: float = 0.5) -> list[str]:
    """Names of the string columns to convert, in table order (one Spark job)."""
    if not units:
        return []
    stats = unit_match_stats(df, units, min_share).collect()
    chosen = {r["column_name"] for r in stats if r["converted"]}
    return [c for c in df.columns if c in chosen]


def convert_columns(df: DataFrame, columns: list[str], units=(), thousands: str | None = None) -> DataFrame:
    """Replace each named string column by its first number (double), keeping order.

    Converted columns carry metadata recording the conversion, so a written table
    remembers which columns were text.
    """
    wanted = set(columns)
    out = []
    for field in df.schema.fields:
        if field.name in wanted:
            meta = dict(field.metadata or {})
            meta[CONVERTED_KEY] = True
            meta[UNITS_KEY] = list(units)
            out.append(first_number(col(field.name), thousands).alias(field.name, metadata=meta))
        else:
            out.append(col(field.name))
    return df.select(*out)


def clean(df: DataFrame, units, min_share: float = 0.5, columns: list[str] | None = None,
          thousands: str | None = None) -> DataFrame:
    """Standardise names, then convert unit-bearing text columns to numbers.

    Rows are never dropped; a text with no number becomes null.  ``columns`` (standard
    names) skips detection, which is how a frozen cleaning is replayed at scoring.
    """
    renamed = standardize_columns(df)
    chosen = columns if columns is not None else detect_unit_columns(renamed, units, min_share)
    return convert_columns(renamed, chosen, units, thousands)


def converted_columns(df: DataFrame) -> list[str]:
    """Columns that cleaning converted, read back from column metadata."""
    return [f.name for f in df.schema.fields if (f.metadata or {}).get(CONVERTED_KEY)]


def number_review(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column_name, raw_value, value, n_rows`` per distinct raw text of each column.

    One scan; the (column, raw text) pairs are partially aggregated before the shuffle.
    """
    items = [(c, {"raw_value": col(c).cast("string")}) for c in columns]
    long = rows_per_item(df, items)
    counted = long.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select(
        "column_name", "raw_value", first_number(F.col("raw_value")).alias("value"), "n_rows"
    )


def coercion_counts(df: DataFrame, columns: list[str], names: list[str] | None = None) -> DataFrame:
    """Per converted column: rows, raw nulls, texts without a number, numbers."""
    names = names or columns
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(columns):
        raw = col(c)
        num = first_number(raw)
        aggs += [
            F.count_if(raw.isNull()).alias(f"z{i}"),
            F.count_if(raw.isNotNull() & num.isNull()).alias(f"c{i}"),
            F.count_if(num.isNotNull()).alias(f"k{i}"),
        ]
    wide = df.agg(*aggs)
    items = [(names[i], {"n_rows": F.col("n"), "n_raw_null": F.col(f"z{i}"),
                         "n_coerced": F.col(f"c{i}"), "n_numeric": F.col(f"k{i}")})
             for i in range(len(columns))]
    return rows_per_item(wide, items)
