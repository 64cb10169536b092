"""What counts as missing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, DecimalType

from tablewise.functions.names import col

# Texts a headed CSV reader treats as missing, matched exactly (these are the
# usual spreadsheet / pandas defaults).  "none", "Unknown" and "-" are values.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


def is_floating(data_type: DataType) -> bool:
    return isinstance(data_type, (DoubleType, FloatType))


def is_numeric(data_type: DataType) -> bool:
    """Integer, floating and decimal types; booleans and timestamps are not numeric."""
    return isinstance(data_type, (NumericType, DecimalType))


def is_missing(name: str, data_type: DataType) -> Column:
    """Null, or NaN in a floating column.  Placeholder texts are values."""
    c = col(name)
    if is_floating(data_type):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def without_nan(c: Column) -> Column:
    """Fold NaN into null so aggregates skip it."""
    return F.nanvl(c, F.lit(None).cast("double"))


def token_to_null(c: Column, tokens=MISSING_TOKENS) -> Column:
    """Null when the text equals one of the missing tokens exactly."""
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)
