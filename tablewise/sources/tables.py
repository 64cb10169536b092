"""Parquet tables of the injury domain, read from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INJURY_RECORDS = "injury_records"
CSV_DROPS = "csv_drops"
PLAYERS = "players"
CLUBS = "clubs"
INJURY_TYPES = "injury_types"
APPEARANCES = "appearances"
SCORE_REQUESTS = "score_requests"
RECORD_UPDATES = "record_updates"
FIXTURES = "fixtures"
CLUB_MEMBERSHIPS = "club_memberships"
REQUEST_OUTCOMES = "request_outcomes"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of the data folder; filters and projections push into the scan."""
    return spark.read.parquet(table_path(data_dir, name))
