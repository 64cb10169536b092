"""An exploration handle over one table: preview, quality report and views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewise.functions.names import col
from tablewise.operators import profiling
from tablewise.session import exists
from tablewise.sources.csv import load_csv

VIEWS = ("distributions", "correlation", "missing", "summary")


class Explorer:
    """A lazy handle over a table opened by path (spaces allowed) or given as a DataFrame."""

    def __init__(self, df: DataFrame, path: str | None = None):
        self.df = df
        self.path = path

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Explorer":
        """Open a Parquet table or a headed CSV file / folder."""
        if not exists(spark, path):
            raise FileNotFoundError(f"no such table: {path}")
        if path.lower().rstrip("/").endswith(".csv"):
            return cls(load_csv(spark, path), path)
        return cls(spark.read.parquet(path), path)

    def preview(self, n: int = 5, order: list[str] | None = None) -> DataFrame:
        """The first ``n`` rows; ordered by ``order`` (default: all columns) for a stable answer."""
        keys = order or self.df.columns
        return self.df.orderBy(*[col(k).asc_nulls_first() for k in keys]).limit(n)

    def report(self) -> DataFrame:
        """Nulls, duplicates and dimensions, one row per column."""
        return profiling.quality_report(self.df)

    def view(self, mode: str, key: str | None = None) -> DataFrame:
        """The table behind a chart: ``distributions``, ``correlation``, ``missing`` or ``summary``."""
        if mode == "distributions":
            return profiling.histograms(self.df)
        if mode == "correlation":
            return profiling.correlation_matrix(self.df)
        if mode == "summary":
            return profiling.numeric_summary(self.df)
        if mode == "missing":
            key = key or next(iter(profiling.numeric_columns(self.df)), None)
            if key is None:
                raise ValueError("the missing-value view needs a numeric key column")
            return profiling.missing_matrix(self.df, key)
        raise ValueError(f"unknown view {mode!r}; choose one of {VIEWS}")
