"""Loading CSV drop files as they land, each file exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewise.session import exists
from tablewise.sources import csv_drops
from tablewise.streaming.common import MAX_FILE_AGE, start


def drop_files(spark: SparkSession, landing: str) -> DataFrame:
    """Whole drop files as they land; the file source remembers every path it has read."""
    return (spark.readStream.format("text").option("wholetext", True).option("latestFirst", False)
            .option("maxFileAge", MAX_FILE_AGE).load(landing).select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("text")))


def start_drop_ingest(spark: SparkSession, landing: str, output: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Append each batch's good lines to ``output/injuries`` and bad ones to ``output/quarantine``.

    Each batch writes under its own batch id, so a batch re-run after a failure
    replaces its own output instead of adding to it.  A file name that an earlier batch
    loaded is not loaded again, even when it is delivered anew.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        if exists(spark, f"{output}/headers"):
            loaded = spark.read.parquet(f"{output}/headers").where(F.col("batch_id") != batch_id)
            batch = batch.join(loaded.select("file_name").distinct(), "file_name", "left_anti")
        lines = csv_drops.lines_of_files(batch)
        classified = csv_drops.classify_lines(lines).persist()
        try:
            part = f"batch_id={batch_id}"
            csv_drops.file_headers(lines).write.mode("overwrite").parquet(f"{output}/headers/{part}")
            csv_drops.typed_rows(classified).write.mode("overwrite").parquet(f"{output}/injuries/{part}")
            csv_drops.quarantine(classified).write.mode("overwrite").parquet(f"{output}/quarantine/{part}")
        finally:
            classified.unpersist()

    writer = drop_files(spark, landing).writeStream.foreachBatch(load)
    return start(writer, checkpoint, available_now)


def loaded_injuries(spark: SparkSession, output: str) -> DataFrame:
    """All typed rows loaded so far."""
    return spark.read.parquet(f"{output}/injuries").drop("batch_id")
