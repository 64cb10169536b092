"""Repeated lines of a corpus, in an index that takes documents in and gives them back.

``LineIndex`` keeps two tables in its folder.  ``holders`` is exact: which document holds which
line, one row for every reference gained or lost, so a line's reference count is a sum.
``filters`` has one cuckoo filter for each shard of the lines.  When documents come in, the
filters tell most of their lines to be new; only the others are looked up in the exact table,
which may be far larger than the delivery.  A document that leaves takes its references along,
and lines without references leave their filter.  Cleaning after any additions and removals
therefore gives the same texts as a new index of the documents that remain.
"""

from __future__ import annotations

import time
from hashlib import md5

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from tablewise.llm.cuckoo import CuckooFilter
from tablewise.session import exists, materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Lines of fewer code points are never dropped.
LEAST_CHARS = 10
# Distinct lines for which a shard is laid out; a shard may outgrow it.
SHARD_LINES = 500_000
LEAST_SHARDS = 16


def line_keys(text: Column, least_chars: int = LEAST_CHARS) -> Column:
    """Digests of the distinct lines of a text that are long enough.

    Lines are compared without white space at their ends and with A-Z in lower case.
    """
    plain = F.transform(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)))
    long_enough = F.filter(plain, lambda line: F.length(line) >= least_chars)
    return F.array_distinct(F.transform(long_enough, lambda line: F.unhex(F.md5(F.translate(line, UPPER, LOWER)))))


@F.pandas_udf(StructType().add("n_dropped", LongType()).add("kept", StringType()))
def without_lines(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
    """Every text without the lines whose digests are listed; null if none are."""
    rows = []
    for text, keys in zip(texts, dropped, strict=True):
        if text is None or keys is None:
            rows.append((0, None))
            continue
        keys, lines = set(map(bytes, keys)), text.split("\n")
        kept = [line for line in lines
                if md5(line.strip(WHITE_SPACE).encode("utf-8", "surrogatepass").lower()).digest() not in keys]
        rows.append((len(lines) - len(kept), "\n".join(kept)))
    return pd.DataFrame(rows, columns=["n_dropped", "kept"])


class LineIndex:
    """The lines of a corpus and the documents that hold them, stored under ``folder``.

    An index that exists in the folder is continued.  Changes must come one after the other.
    """

    def __init__(self, spark: SparkSession, folder: str, text: str = "text", key: str = "doc_id",
                 least_chars: int = LEAST_CHARS):
        self.spark, self.text, self.key, self.least_chars = spark, text, key, least_chars
        self.holders_path, self.filters_path = f"{folder}/holders", f"{folder}/filters"

    def _lines(self, docs: DataFrame) -> DataFrame:
        """``line, doc``: each long enough line of each document once."""
        return docs.select(F.explode(line_keys(F.col(self.text), self.least_chars)).alias("line"),
                           F.col(self.key).alias("doc"))

    def _held(self) -> DataFrame:
        """``line, doc, held``: the references that are left, counted exactly."""
        return (self.spark.read.parquet(self.holders_path).groupBy("line", "doc")
                .agg(F.sum("held").alias("held")).where("held > 0"))

    def _filters(self) -> DataFrame:
        """The latest filter of every shard."""
        return (self.spark.read.parquet(self.filters_path).groupBy("shard")
                .agg(F.max_by(F.struct("buckets", "marks"), "changed").alias("_f"), F.first("shards").alias("shards"))
                .select("shard", "shards", "_f.*"))

    def _change_filters(self, lines: DataFrame, shards: int, removing: bool) -> None:
        """Adds distinct lines to the filters of their shards or removes them, and stores those filters."""
        changed = time.time_ns()

        def change(ours: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
            if ours.empty:
                return pd.DataFrame({"shard": [], "buckets": [], "marks": []})
            known = CuckooFilter(len(ours)) if stored.empty else CuckooFilter(
                table=stored["marks"][0], buckets=int(stored["buckets"][0]))
            (known.remove if removing else known.add)(ours["hash"].to_numpy(np.int64).view(np.uint64))
            return pd.DataFrame({"shard": ours["shard"][:1], "buckets": known.buckets, "marks": [known.to_bytes()]})

        with_shard = self._sharded(lines, shards).groupBy("shard")
        stored = self._filters() if exists(self.spark, self.filters_path) else self.spark.createDataFrame(
            [], "shard int, shards int, buckets int, marks binary")
        (with_shard.cogroup(stored.groupBy("shard")).applyInPandas(change, "shard int, buckets int, marks binary")
         .select("shard", F.lit(shards).alias("shards"), "buckets", "marks", F.lit(changed).alias("changed"))
         .write.mode("append").parquet(self.filters_path))

    @staticmethod
    def _sharded(lines: DataFrame, shards: int) -> DataFrame:
        return lines.select("line", F.xxhash64("line").alias("hash")).withColumn(
            "shard", F.pmod("hash", F.lit(shards)).cast("int"))

    def _known(self, lines: DataFrame, shards: int) -> DataFrame:
        """Those of the distinct ``lines`` that a document of the index holds.

        Only lines that pass the filter of their shard are looked up in the exact table.
        """

        def passing(ours: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
            if ours.empty or stored.empty:
                return ours[["line"]].iloc[:0]
            known = CuckooFilter(table=stored["marks"][0], buckets=int(stored["buckets"][0]))
            return ours.loc[known.contains(ours["hash"].to_numpy(np.int64).view(np.uint64)), ["line"]]

        perhaps = (self._sharded(lines, shards).groupBy("shard").cogroup(self._filters().groupBy("shard"))
                   .applyInPandas(passing, "line binary"))
        holders = self.spark.read.parquet(self.holders_path)
        return (holders.join(perhaps, "line", "left_semi").groupBy("line", "doc").agg(F.sum("held").alias("held"))
                .where("held > 0").select("line").distinct())

    def add(self, docs: DataFrame) -> None:
        """Takes in documents; lines that are new to the index enter the filters."""
        references = materialize(self._lines(docs), self.spark, "references")
        lines = references.select("line").distinct()
        if exists(self.spark, self.filters_path) and exists(self.spark, self.holders_path):
            shards = self._filters().first()
            shards = shards.shards if shards else LEAST_SHARDS
            lines = materialize(lines.join(self._known(lines, shards), "line", "left_anti"), self.spark, "new_lines")
        else:
            shards = max(LEAST_SHARDS, references.count() // SHARD_LINES)
        # Filters first: if the job ends in between, they only know some lines too many.
        self._change_filters(lines, shards, removing=False)
        references.withColumn("held", F.lit(1)).write.mode("append").parquet(self.holders_path)

    def remove(self, docs: DataFrame) -> None:
        """Takes out documents by their keys; keys unknown to the index are ignored."""
        keys = docs.select(F.col(self.key).alias("_gone")).distinct()
        held = self._held()
        lost = materialize(held.join(keys, F.col("doc").eqNullSafe(F.col("_gone")), "left_semi"), self.spark, "lost")
        left = held.join(keys, F.col("doc").eqNullSafe(F.col("_gone")), "left_anti").select("line")
        free = materialize(lost.select("line").distinct().join(left, "line", "left_anti"), self.spark, "free_lines")
        lost.withColumn("held", -F.col("held")).select("line", "doc", F.col("held").cast("int").alias("held")) \
            .write.mode("append").parquet(self.holders_path)
        if free.take(1):
            self._change_filters(free, self._filters().first().shards, removing=True)

    def clean(self, docs: DataFrame) -> DataFrame:
        """Adds ``n_lines``, ``n_dropped`` and ``kept``, the text without its repeated lines.

        A line that two or more documents of the index hold stays in the one with the smallest
        key (null keys are last) and goes from all others, with every copy of it.  Rows of equal
        key are one document.  Null and empty texts are one empty line.  Columns of the new names
        are replaced.
        """
        repeated = (self._held().groupBy("line").agg(F.count("*").alias("n"), F.min("doc").alias("first"))
                    .where("n > 1").select("line", "first"))
        repeated = materialize(repeated, self.spark, "repeated_lines")
        dropped = (self._lines(docs).join(repeated, "line").where(~F.col("doc").eqNullSafe(F.col("first")))
                   .groupBy("doc").agg(F.collect_set("line").alias("_dropped")))
        text = F.coalesce(F.col(self.text), F.lit(""))
        joined = docs.join(dropped, F.col(self.key).eqNullSafe(F.col("doc")), "left").drop("doc")
        cleaned = joined.withColumn("_cleaned", without_lines(F.when(F.col("_dropped").isNotNull(), text), "_dropped"))
        return (cleaned.withColumn("n_lines", (F.length(text) - F.length(F.translate(text, "\n", "")) + 1).cast("long"))
                .withColumn("n_dropped", F.col("_cleaned.n_dropped"))
                .withColumn("kept", F.coalesce("_cleaned.kept", text)).drop("_cleaned", "_dropped"))
