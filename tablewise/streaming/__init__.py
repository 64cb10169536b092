"""Structured Streaming jobs.

Each ``start_*`` function starts a streaming query over a landing folder and
returns the :class:`~pyspark.sql.streaming.StreamingQuery`; progress and state live
in the checkpoint folder, so stopping and restarting resumes without loss or
repeats.  ``available_now=True`` processes what has landed and stops, which is how
a scheduled job runs.
"""
