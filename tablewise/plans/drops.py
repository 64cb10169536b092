"""Jobs over the raw CSV drops: header catalogue, quarantine report, batch ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.text import first_number
from tablewise.operators.cleaning import converted_columns
from tablewise.operators.keyed_table import KeyedTable
from tablewise.operators.versions import current_versions
from tablewise.plans.records import CASE_KEY, clean_injury_records
from tablewise.session import exists, fresh_path, materialize
from tablewise.sources import csv_drops
from tablewise.sources.tables import CSV_DROPS, read_table


def drop_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``csv_drops`` table: one row per raw line of every drop file."""
    return read_table(spark, data_dir, CSV_DROPS).select("file_name", "line_no", "line")


def header_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct header lines of the drops and whether they name the expected columns."""
    return csv_drops.header_variants(drop_lines(spark, data_dir))


def csv_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every drop line that cannot be loaded, with the first reason that applies."""
    return csv_drops.quarantine(csv_drops.classify_lines(drop_lines(spark, data_dir)))


def ingest_lines(spark: SparkSession, lines: DataFrame, output: str) -> DataFrame:
    """Check headers, write good lines as typed rows and bad lines to a quarantine.

    ``output`` receives ``injuries`` (typed rows), ``quarantine`` and ``headers``.
    Returns the typed rows as written.
    """
    csv_drops.file_headers(lines).write.mode("overwrite").parquet(f"{output}/headers")
    classified = csv_drops.classify_lines(lines).persist()
    try:
        csv_drops.typed_rows(classified).write.mode("overwrite").parquet(f"{output}/injuries")
        csv_drops.quarantine(classified).write.mode("overwrite").parquet(f"{output}/quarantine")
    finally:
        classified.unpersist()
    return spark.read.parquet(f"{output}/injuries")


def ingest_csv_folder(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Load every CSV drop file in ``folder`` into the typed injury table."""
    output = output or fresh_path(spark, "csv_ingest")
    return ingest_lines(spark, csv_drops.read_drop_lines(spark, folder), output)


def cases_of_drops(classified: DataFrame, like: DataFrame) -> DataFrame:
    """The good lines of CSV drops as cases with the columns of ``like``, one row per case.

    Quantities become numbers in the columns that were converted when ``like`` was cleaned.
    Where lines share a case, the last file by name wins, then the last line.  Columns that
    the drops do not have are null.
    """
    rows = csv_drops.typed_rows(classified, keep=("line_no",))
    latest = current_versions(rows, CASE_KEY, ("source_file", "line_no"), None)
    converted, out = set(converted_columns(like)), []
    for field in like.schema.fields:
        value = F.col(field.name) if field.name in latest.columns else F.lit(None)
        out.append((first_number(value) if field.name in converted else value).cast(field.dataType).alias(field.name))
    return latest.select(*out)


def merge_drops(table: KeyedTable, lines: DataFrame, like: DataFrame, quarantine: str) -> int:
    """Merge drop lines into a stored case table; bad lines go to the ``quarantine`` table.

    Returns how many cases were new or different.  The same drops again change neither table.
    """
    spark = lines.sparkSession
    classified = materialize(csv_drops.classify_lines(lines), spark, "drop_lines")
    bad = csv_drops.quarantine(classified)
    if exists(spark, f"{quarantine}/_SUCCESS"):
        known = spark.read.parquet(quarantine).select("file_name", "line_no")
        bad = materialize(bad.join(known, ["file_name", "line_no"], "left_anti"), spark, "bad_lines")
    if not exists(spark, f"{quarantine}/_SUCCESS") or bad.take(1):
        bad.write.mode("append").parquet(quarantine)
    return table.merge(cases_of_drops(classified, like))


def merge_csv_drops(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Bring the CSV drops into the current-case table, cleaned like the export.

    ``output`` holds the case table (``cases``, created from the export if it is not there yet)
    and the lines that could not be loaded (``quarantine``).
    """
    output = output or fresh_path(spark, "merged_cases")
    cleaned = clean_injury_records(spark, data_dir)
    table = KeyedTable(spark, f"{output}/cases", CASE_KEY)
    if not table.commits():
        table.create(current_versions(cleaned, CASE_KEY, ("loaded_at", "days"), None))
    merge_drops(table, drop_lines(spark, data_dir), cleaned, f"{output}/quarantine")
    return table.read()
