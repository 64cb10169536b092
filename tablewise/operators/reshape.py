"""Turning one wide aggregate row into one row per column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_per_item(df: DataFrame, items: list[tuple[str, dict[str, Column]]],
                  key: str = "column_name", keep: list[str] | None = None) -> DataFrame:
    """Explode an array of structs: one output row per ``(name, {field: expr})`` item.

    All items must give the same fields.  ``keep`` names columns of ``df`` copied to
    every output row (group keys, for instance).
    """
    keep = keep or []
    if not items:
        raise ValueError("no items to unpivot")
    structs = [
        F.struct(F.lit(name).alias(key), *[e.alias(f) for f, e in fields.items()])
        for name, fields in items
    ]
    fields = [key, *items[0][1].keys()]
    exploded = df.select(*[F.col(k) for k in keep], F.explode(F.array(*structs)).alias("_item"))
    return exploded.select(*[F.col(k) for k in keep], *[F.col("_item")[f].alias(f) for f in fields])
