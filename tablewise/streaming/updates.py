"""Applying the change feed to current cases continuously."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablewise.operators.versions import apply_summary, summarize_changes
from tablewise.streaming.common import parquet_stream, start


def merged_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Combine the per-batch summaries written so far into one row per case.

    Summaries are maxima over changes, so combining them with ``max`` again gives
    the same result whatever the batches and their order.
    """
    return summarize_changes(spark.read.parquet(folder), combine=True)


def start_change_merge(spark: SparkSession, landing: str, schema: StructType, cases: DataFrame,
                       output: str, summaries: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Merge every micro-batch of changes into the current-case table at ``output``.

    The streaming state keeps, per case, the last change and the latest upserted
    value of each field (maxima, so arrival order and repeats do not matter).  Each
    batch writes the updated summaries under its batch id and republishes the
    current-case table from ``cases`` and all summaries.
    """
    changes = parquet_stream(spark, landing, schema)
    state = summarize_changes(changes)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{summaries}/batch_id={batch_id}")
        merged = apply_summary(cases, merged_summaries(spark, summaries))
        merged.write.mode("overwrite").parquet(output)

    writer = state.writeStream.outputMode("update").foreachBatch(merge)
    return start(writer, checkpoint, available_now)
