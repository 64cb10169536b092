"""Loading and cleaning the raw injury export, and its current cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewise.functions.missing import is_numeric
from tablewise.operators.cleaning import (clean, convert_columns, converted_columns, detect_unit_columns,
                                         standardize_columns)
from tablewise.operators.versions import current_versions
from tablewise.session import file_signature, fresh_path
from tablewise.sources.tables import INJURY_RECORDS, read_table, table_path

# Unit words whose presence after a number marks a text column as a quantity.
UNIT_WORDS = ("day", "year", "kg", "cm")
UNIT_SHARE = 0.5
REQUIRED_NUMERIC = ("days", "player_age")
CASE_KEY = "case_id"


def raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The injury export exactly as delivered."""
    return read_table(spark, data_dir, INJURY_RECORDS)


def check_cleaned(df: DataFrame, required=REQUIRED_NUMERIC) -> DataFrame:
    """Fail when a column the analyses rely on is absent or not numeric after cleaning."""
    types = {f.name: f.dataType for f in df.schema.fields}
    for name in required:
        if name not in types:
            raise ValueError(f"cleaned table has no column {name!r}")
        if not is_numeric(types[name]):
            raise ValueError(f"column {name!r} is {types[name].simpleString()} after cleaning, not numeric")
    return df


def clean_records(records: DataFrame) -> DataFrame:
    """Standard names, unit columns converted to numbers; every row kept."""
    return check_cleaned(clean(records, UNIT_WORDS, UNIT_SHARE))


# Unit columns detected per export, keyed by the export's file listing (paths, sizes,
# modification times): detection scans every text value, so it runs once per version
# of the data in a process instead of once per job.
_DETECTED: dict[tuple, list[str]] = {}


def unit_columns(spark: SparkSession, data_dir: str) -> list[str]:
    """Standard names of the export's columns that hold quantities with units."""
    path = table_path(data_dir, INJURY_RECORDS)
    key = (file_signature(spark, path), UNIT_WORDS, UNIT_SHARE)
    if key not in _DETECTED:
        renamed = standardize_columns(raw_records(spark, data_dir))
        _DETECTED[key] = detect_unit_columns(renamed, UNIT_WORDS, UNIT_SHARE)
    return list(_DETECTED[key])


def cleaned_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export cleaned: standard names, unit columns as numbers, every row kept."""
    renamed = standardize_columns(raw_records(spark, data_dir))
    return check_cleaned(convert_columns(renamed, unit_columns(spark, data_dir), UNIT_WORDS))


def current_cases(spark: SparkSession, data_dir: str, with_versions: bool = False,
                  columns: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """The current version of each case (latest load, then most days).

    ``columns`` limits the output to the columns a job needs (plus ``case_id``), so the
    scan reads and the shuffle carries only those.  When versions of a case tie on load
    time and days, any of them is current; the tie is broken by the kept columns.
    """
    cleaned = cleaned_records(spark, data_dir)
    if columns is not None:
        keep = [c for c in cleaned.columns if c in set(columns) | {CASE_KEY, "loaded_at", "days"}]
        cleaned = cleaned.select(*keep)
    cases = current_versions(cleaned, CASE_KEY, ("loaded_at", "days"),
                             "n_versions" if with_versions else None)
    if columns is not None:
        cases = cases.select(CASE_KEY, *[c for c in cases.columns if c in set(columns) and c != CASE_KEY])
    return cases


def clean_injury_records(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Clean the raw export and write the cleaned table.

    The converted columns are recorded in the written table's column metadata
    (see :func:`tablewise.operators.cleaning.converted_columns`).
    """
    output = output or fresh_path(spark, "cleaned_injury_records")
    cleaned = cleaned_records(spark, data_dir)
    cleaned.write.mode("overwrite").parquet(output)
    written = spark.read.parquet(output)
    if set(converted_columns(written)) != set(converted_columns(cleaned)):
        raise RuntimeError("converted-column metadata was not preserved")
    return written


def dedupe_injury_records(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Reduce the cleaned export to current cases and write the current-case table."""
    output = output or fresh_path(spark, "current_cases")
    current_cases(spark, data_dir, with_versions=True).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)
