"""Scoring requests as a stream: hourly counts and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablewise.operators.models import RiskModels
from tablewise.streaming.common import parquet_stream, start

LATE_AFTER = "6 hours"
WINDOW = "1 hour"


def first_deliveries(requests: DataFrame) -> DataFrame:
    """One row per request id: the first delivery seen.

    The ids seen are kept in the state store (no expiry), so copies and retries are
    dropped even when they arrive after a restart.  Files land in ``received_at``
    order, so the first delivery seen is the earliest.
    """
    arrival = F.col("received_at").cast("timestamp")  # watermarks need a zoned timestamp
    return (requests.withColumn("_arrival", arrival).withWatermark("_arrival", LATE_AFTER)
            .dropDuplicates(["request_id"]).drop("_arrival"))


def hourly_counts(requests: DataFrame) -> DataFrame:
    """Per event-time hour: on-time requests, their distinct players, late requests.

    A request is late when it was received more than six hours after its hour
    ended; late requests count only in ``n_late``.  The hour is final for on-time
    counts once the ``received_at`` watermark passes its end plus six hours.
    """
    first = first_deliveries(requests)
    hour = F.date_trunc("hour", F.col("event_time")).cast("timestamp_ntz")
    late = F.col("received_at") > hour + F.expr(f"INTERVAL {WINDOW}") + F.expr(f"INTERVAL {LATE_AFTER}")
    labelled = first.select(hour.alias("window_start"), late.alias("late"), "player_id")
    return labelled.groupBy("window_start").agg(
        F.count_if(~F.col("late")).alias("n_requests"),
        F.collect_set(F.when(~F.col("late"), F.col("player_id"))).alias("_players"),
        F.count_if(F.col("late")).alias("n_late"))


def hourly_counts_batch(requests: DataFrame) -> DataFrame:
    """The same hourly counts computed over a static table (backfills, checks).

    Each request's earliest delivery is a grouped minimum over ``received_at``, so it
    does not depend on the order rows are read in.
    """
    first = requests.groupBy("request_id").agg(
        F.min(F.struct("received_at", "event_time", "player_id")).alias("_f")).select("_f.*")
    hour = F.date_trunc("hour", F.col("event_time")).cast("timestamp_ntz")
    late = F.col("received_at") > hour + F.expr(f"INTERVAL {WINDOW}") + F.expr(f"INTERVAL {LATE_AFTER}")
    return first.select(hour.alias("window_start"), late.alias("late"), "player_id").groupBy("window_start").agg(
        F.count_if(~F.col("late")).alias("n_requests"),
        F.count_distinct(F.when(~F.col("late"), F.col("player_id"))).alias("n_players"),
        F.count_if(F.col("late")).alias("n_late"))


def start_requests_by_hour(spark: SparkSession, landing: str, schema: StructType, output: str,
                           checkpoint: str, available_now: bool = True,
                           max_files_per_trigger: int | None = 1) -> StreamingQuery:
    """Keep ``output`` holding one row per hour with requests; rewritten every batch."""
    counts = hourly_counts(parquet_stream(spark, landing, schema, max_files_per_trigger))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select("window_start", "n_requests", F.size("_players").cast("bigint").alias("n_players"),
                     "n_late").write.mode("overwrite").parquet(output)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish)
    return start(writer, checkpoint, available_now)


def scored_requests(requests: DataFrame, models: RiskModels) -> DataFrame:
    """First delivery of each request, scored; a projection after the de-duplication."""
    first = first_deliveries(requests).withColumnRenamed("weight", "weight_kg")
    return models.score(first, keep=["request_id", "event_time", "player_id"])


def start_request_scoring(spark: SparkSession, landing: str, schema: StructType, models: RiskModels,
                          output: str, checkpoint: str, available_now: bool = True,
                          max_files_per_trigger: int | None = 1) -> StreamingQuery:
    """Append each request's scores to ``output`` exactly once (file sink with a commit log)."""
    scored = scored_requests(parquet_stream(spark, landing, schema, max_files_per_trigger), models)
    writer = scored.writeStream.outputMode("append").format("parquet").option("path", output)
    return start(writer, checkpoint, available_now)
