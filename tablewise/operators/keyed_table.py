"""A stored table with a unique integer key, in which single rows are replaced."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.names import col
from tablewise.session import completed_children, materialize

# Keys of one partition: few enough to rewrite it quickly, many enough for large files.
KEYS_PER_PARTITION = 1_000_000


class KeyedTable:
    """Rows under ``folder``, dealt to partitions by ranges of ``key``.

    ``merge`` rewrites only the partitions that hold a changed key.  Every change writes new
    files and then a commit, a list of the files that make up the table, so readers see the
    table before or after a change and a job that fails leaves it as it was.  Files of former
    states stay, and ``read`` can return to them.  Changes must come one after the other.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str, keys_per_partition: int = KEYS_PER_PARTITION):
        self.spark, self.folder, self.key, self.width = spark, folder.rstrip("/"), key, keys_per_partition

    def commits(self) -> list[str]:
        """The names of all completed changes, oldest first."""
        return completed_children(self.spark, f"{self.folder}/commits")

    def _parts(self, commit: str) -> dict[int, str]:
        """The folder of every partition; as many as the key has ranges."""
        rows = self.spark.read.parquet(f"{self.folder}/commits/{commit}").collect()
        return {r["part"]: r["path"] for r in rows}

    def read(self, commit: str | None = None) -> DataFrame:
        """The table as it is, or as it was after ``commit``."""
        return self._rows(self._parts(commit or self.commits()[-1]).values())

    def _rows(self, paths) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.folder}/{path}" for path in paths] or [f"{self.folder}/empty"])

    def _part(self) -> Column:
        return F.floor(col(self.key) / self.width).cast("long")

    def _write(self, rows: DataFrame, kept: dict[int, str]) -> None:
        name = f"data/{uuid.uuid4().hex}"
        by_part = rows.withColumn("key_range", self._part())
        by_part.repartition("key_range").write.partitionBy("key_range").parquet(f"{self.folder}/{name}")
        written = self.spark.read.schema(by_part.schema).parquet(f"{self.folder}/{name}").select("key_range").distinct().collect()
        parts = kept | {r["key_range"]: f"{name}/key_range={r['key_range']}" for r in written}
        commit = f"{len(self.commits()):09d}"
        (self.spark.createDataFrame(sorted(parts.items()), "part long, path string").coalesce(1)
         .write.parquet(f"{self.folder}/commits/{commit}"))

    def create(self, rows: DataFrame) -> None:
        """Stores ``rows``, which have each key once and none null, as the whole table."""
        rows.limit(0).write.parquet(f"{self.folder}/empty")
        self._write(rows, {})

    def merge(self, rows: DataFrame) -> int:
        """Puts ``rows`` (each key once) in place of the table's rows of those keys, or adds them.

        Returns how many rows were new or different.  If there are none, nothing is written.
        """
        parts = self._parts(self.commits()[-1])
        rows = materialize(rows.withColumn("key_range", self._part()), self.spark, "merged_rows")
        touched = [r["key_range"] for r in rows.select("key_range").distinct().collect()]
        rows = rows.drop("key_range")
        present = [parts[p] for p in touched if p in parts]
        old = self._rows(present).select(rows.columns)
        changed = materialize(rows.exceptAll(old), self.spark, "changed_rows")
        n = changed.count()
        if n:
            changing = {r["key_range"] for r in changed.select(self._part().alias("key_range")).distinct().collect()}
            before = [parts[p] for p in changing if p in parts]
            others = self._rows(before).select(rows.columns)
            self._write(others.join(changed.select(self.key), self.key, "left_anti").select(rows.columns).unionByName(changed),
                        {p: path for p, path in parts.items() if p not in changing})
        return n
