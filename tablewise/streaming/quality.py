"""Running missing-value counts per column while records stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablewise.functions.missing import is_missing
from tablewise.operators.reshape import rows_per_item
from tablewise.streaming.common import parquet_stream, start


def missing_flags(records: DataFrame) -> DataFrame:
    """``column_name, is_missing`` for every cell (null, or NaN in floating columns)."""
    items = [(f.name, {"is_missing": is_missing(f.name, f.dataType)}) for f in records.schema.fields]
    return rows_per_item(records, items)


def running_null_counts(records: DataFrame) -> DataFrame:
    """Streaming aggregation: rows seen and missing values per column (state: one row per column)."""
    return missing_flags(records).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if("is_missing").alias("n_null"))


def start_quality_monitor(spark: SparkSession, landing: str, schema: StructType, output: str,
                          checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``output`` holding the running counts, rewritten after every micro-batch.

    Counts live in the streaming state store, so a restart continues the totals and
    a re-run batch rewrites the same rows.
    """
    totals = running_null_counts(parquet_stream(spark, landing, schema))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(output)

    writer = totals.writeStream.outputMode("complete").foreachBatch(publish)
    return start(writer, checkpoint, available_now)
