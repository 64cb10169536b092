"""Profiling jobs on the raw and the cleaned injury export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.operators import cleaning, profiling
from tablewise.plans.records import UNIT_SHARE, UNIT_WORDS, cleaned_records, raw_records, unit_columns
from tablewise.session import fresh_path

CATEGORICAL = ("player_position", "injury", "season")
TOP_VALUE_COLUMNS = ("club_id", "injury")


def standardize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard name of every column of the raw export (fails on collisions)."""
    return cleaning.column_names(spark, raw_records(spark, data_dir))


def detect_unit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per string column: values carrying a number with a unit, and whether it converts."""
    return cleaning.unit_match_stats(raw_records(spark, data_dir), UNIT_WORDS, UNIT_SHARE)


def _unit_columns(spark, data_dir):
    return raw_records(spark, data_dir), unit_columns(spark, data_dir)


def extract_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review dictionary: each distinct raw text of the unit columns and its number."""
    raw, columns = _unit_columns(spark, data_dir)
    return cleaning.number_review(cleaning.standardize_columns(raw), columns)


def coerce_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unit column: raw nulls, texts without a number, and numbers."""
    raw, columns = _unit_columns(spark, data_dir)
    return cleaning.coercion_counts(cleaning.standardize_columns(raw), columns)


def column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric or not, for every column of the cleaned table."""
    return profiling.column_types(cleaned_records(spark, data_dir))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.table_shape(raw_records(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_counts(raw_records(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_rows(raw_records(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.quality_report(raw_records(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.distinct_counts(raw_records(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_distinct_counts(raw_records(spark, data_dir))


def null_share_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_share_by_group(raw_records(spark, data_dir), "source_file")


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.histograms(cleaned_records(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.numeric_summary(cleaned_records(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.correlation_matrix(cleaned_records(spark, data_dir))


def missing_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.missing_matrix(cleaned_records(spark, data_dir), "case_id")


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.category_frequencies(cleaned_records(spark, data_dir), list(CATEGORICAL))


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    q = profiling.approx_quantiles(cleaned_records(spark, data_dir))
    return q.select("column_name", *[F.col(f"q{i}").alias(n) for i, n in
                                     enumerate(["p01", "p25", "p50", "p75", "p99"])])


def approx_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.top_values(cleaned_records(spark, data_dir), list(TOP_VALUE_COLUMNS))


def eda_report(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The exploration flow on the cleaned table.

    Writes the quality report, histograms, numeric summary, correlation matrix and
    missing-value matrix under ``output``; returns the quality report.  The cleaned
    table is written once first so every view reads it instead of re-cleaning.
    """
    output = output or fresh_path(spark, "eda_report")
    cleaned_path = f"{output}/cleaned"
    cleaned_records(spark, data_dir).write.mode("overwrite").parquet(cleaned_path)
    cleaned = spark.read.parquet(cleaned_path)
    views = {
        "histograms": profiling.histograms(cleaned),
        "numeric_summary": profiling.numeric_summary(cleaned),
        "correlation_matrix": profiling.correlation_matrix(cleaned),
        "missing_matrix": profiling.missing_matrix(cleaned, "case_id"),
    }
    for name, view in views.items():
        view.write.mode("overwrite").parquet(f"{output}/{name}")
    profiling.quality_report(cleaned).write.mode("overwrite").parquet(f"{output}/quality_report")
    return spark.read.parquet(f"{output}/quality_report")
