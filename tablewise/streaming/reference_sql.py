"""Reference SQL (DuckDB dialect) for the final state of the streaming jobs.

After every landed file has been processed, each stream's output equals what these
statements compute over the whole tables.
"""

from __future__ import annotations

from tablewise.plans.reference_sql import (APPLY_RECORD_UPDATES_SQL, INGEST_CSV_DROPS_SQL, RAW_COLUMNS,
                                           _missing, _union)

STREAM_QUALITY_MONITOR_SQL = _union([
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, "
    f"CAST(count_if({_missing(c, k)}) AS BIGINT) AS n_null FROM injury_records" for c, k in RAW_COLUMNS])

STREAM_REQUESTS_BY_HOUR_SQL = (
    "WITH f AS (SELECT request_id, min(received_at) AS received_at, arg_min(event_time, received_at) AS event_time, "
    "arg_min(player_id, received_at) AS player_id FROM score_requests GROUP BY request_id), "
    "h AS (SELECT date_trunc('hour', event_time) AS window_start, player_id, "
    "received_at > date_trunc('hour', event_time) + INTERVAL 7 HOUR AS late FROM f) "
    "SELECT CAST(window_start AS TIMESTAMP) AS window_start, CAST(count_if(NOT late) AS BIGINT) AS n_requests, "
    "CAST(count(DISTINCT CASE WHEN NOT late THEN player_id END) AS BIGINT) AS n_players, "
    "CAST(count_if(late) AS BIGINT) AS n_late FROM h GROUP BY window_start")

STREAM_APPLY_RECORD_UPDATES_SQL = APPLY_RECORD_UPDATES_SQL

STREAM_REFERENCE_SQL = {
    "stream_quality_monitor": STREAM_QUALITY_MONITOR_SQL,
    "stream_requests_by_hour": STREAM_REQUESTS_BY_HOUR_SQL,
    "stream_apply_record_updates": STREAM_APPLY_RECORD_UPDATES_SQL,
    "ingest_csv_drops_incremental": INGEST_CSV_DROPS_SQL,
}
