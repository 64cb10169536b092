"""Headed CSV files: missing tokens become null, column types are inferred."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.missing import MISSING_TOKENS, token_to_null
from tablewise.functions.names import col
from tablewise.session import exists

PLAIN_INTEGER = r"^[+-]?[0-9]+$"
PLAIN_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def read_csv_text(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Every column as text, standard quoting (``""`` inside quotes), no index column.

    ``multiline`` lets quoted fields span lines but makes each file one task.
    """
    if not exists(spark, path):
        raise FileNotFoundError(f"no such CSV file or folder: {path}")
    return (spark.read.option("header", True).option("quote", '"').option("escape", '"')
            .option("inferSchema", False).option("multiLine", multiline)
            .option("mode", "PERMISSIVE").csv(path))


def infer_types(df: DataFrame) -> dict[str, str]:
    """bigint when every value is a plain integer, double when every value is a plain
    number or there are no values, else string.  One aggregation over the table."""
    aggs = []
    for i, c in enumerate(df.columns):
        v = col(c)
        aggs += [F.count(v).alias(f"n{i}"),
                 F.count_if(v.rlike(PLAIN_INTEGER) & v.try_cast("bigint").isNotNull()).alias(f"i{i}"),
                 F.count_if(v.rlike(PLAIN_NUMBER) & v.try_cast("double").isNotNull()).alias(f"d{i}")]
    row = df.agg(*aggs).first()
    types = {}
    for i, c in enumerate(df.columns):
        n, ints, nums = row[f"n{i}"], row[f"i{i}"], row[f"d{i}"]
        if n == 0:
            types[c] = "double"
        elif ints == n:
            types[c] = "bigint"
        elif nums == n:
            types[c] = "double"
        else:
            types[c] = "string"
    return types


def load_csv(spark: SparkSession, path: str, schema: dict[str, str] | None = None,
             tokens=MISSING_TOKENS, multiline: bool = False) -> DataFrame:
    """Read a headed CSV file or folder into a typed table.

    Fields exactly equal to a missing token become null; then each column is typed
    bigint, double or string (or by ``schema``, which skips inference).  A path that
    does not exist raises :class:`FileNotFoundError` naming it.
    """
    text = read_csv_text(spark, path, multiline)
    nulled = text.select(*[token_to_null(col(c), tokens).alias(c) for c in text.columns])
    types = schema or infer_types(nulled)
    return nulled.select(*[col(c).cast(types.get(c, "string")).alias(c) for c in nulled.columns])
