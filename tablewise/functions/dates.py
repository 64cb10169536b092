"""Dates and seasons kept as text in the raw export."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_date(c: Column) -> Column:
    """Date from ``YYYY-MM-DD`` text; null for anything else or impossible dates."""
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def normalize_season(c: Column) -> Column:
    """``2019-2020`` becomes ``2019/20``; every other text is kept as it is."""
    return F.regexp_replace(c, r"^([0-9]{4})-[0-9]{2}([0-9]{2})$", "$1/$2")


def season_of_date(d: Column) -> Column:
    """Season label ``YYYY/YY`` of a date, seasons running 1 July to 30 June."""
    start = F.when(F.month(d) >= 7, F.year(d)).otherwise(F.year(d) - 1)
    return F.concat(
        start.cast("string"), F.lit("/"), F.lpad(((start + 1) % 100).cast("string"), 2, "0")
    )
