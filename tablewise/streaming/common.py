"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType


# The file source skips files older than this against the newest one; late deliveries must load too.
MAX_FILE_AGE = "36500d"


def parquet_stream(spark: SparkSession, folder: str, schema: StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder``, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", False).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start(writer: DataStreamWriter, checkpoint: str, available_now: bool = True,
          interval: str = "1 minute") -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=interval)
    return writer.start()
