"""Exact top-k inner products by reading sorted lists, without random access.

In a block of vectors every component is a sorted list.  A query reads all its lists from their
favourable end to the same depth.  What it has read gives each vector a lower and an upper bound
on its score: components not read yet lie between the list's far end and the last value read.
A vector whose upper bound is below the k-th best lower bound cannot qualify.  Reading stops when
few vectors are left, and their final scores are resolved.

Queries and vectors are packed into blocks of bounded size and every pair of blocks is one row of
work, so neither side has to fit into a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewise.session import cut_lineage

QUERY_ROWS = 2048
VECTOR_ROWS = 4096
# Vector blocks that meet the same copy of a query block.
BLOCKS_TOGETHER = 4
# Queries whose bounds are held at a time.
QUERIES_AT_ONCE = 512


def quantized(vector: Column, scale: int = 256) -> Column:
    """Components as ``floor(scale * x)``; null for a vector that is null or has an unusable component."""
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.when(usable & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def smallest_form(values: np.ndarray) -> np.ndarray:
    """The same whole numbers in the smallest type that holds them all."""
    low, high = values.min(initial=0), values.max(initial=0)
    return values.astype(next(t for t in ("<i1", "<i2", "<i4", "<i8") if np.iinfo(t).min <= low and high <= np.iinfo(t).max))


def unpacked(values: bytes, rows: int, length: int) -> np.ndarray:
    """Vectors as they were given to ``smallest_form``."""
    return np.frombuffer(values, f"<i{len(values) // (rows * length)}").reshape(rows, length).astype(float)


def numbered(blocks: DataFrame) -> DataFrame:
    """Adds ``block``, from 1 without gaps.  Only the number of rows of each partition is gathered."""
    placed = cut_lineage(blocks.withColumn("_part", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id()))
    counts = placed.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return (placed.join(F.broadcast(starts), "_part")  # one row for each partition
            .withColumn("block", (F.col("_at") - F.col("_first") + F.col("_before") + 1).cast("int"))
            .drop("_part", "_at", "_first", "_before"))


def packed(rows: DataFrame, limit: int) -> DataFrame:
    """Rows of ``id`` and ``vector`` as numbered blocks of up to ``limit`` vectors of one length."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, same in batch.groupby(batch["vector"].map(len)):
                for i in range(0, len(same), limit):
                    part = same.iloc[i:i + limit]
                    ids = part["id"].to_numpy(dtype=object)
                    known = np.array([x is not None and x == x for x in ids])
                    yield pd.DataFrame({
                        "length": [length], "known": [known.tobytes()],
                        "ids": [np.where(known, ids, 0).astype("<i8").tobytes()],
                        "values": [smallest_form(np.stack(part["vector"].to_numpy())).tobytes()]})

    return rows.mapInPandas(pack, "length int, known binary, ids binary, values binary")


def best_in_block(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For every query: its row, and rows and scores of all vectors that may be among its k best.

    ``own`` marks pairs of query and vector that do not count.
    """
    n = len(vectors)
    order = np.argsort(vectors, axis=0, kind="stable")
    rank = np.empty_like(order)
    np.put_along_axis(rank, order, np.broadcast_to(np.arange(n)[:, None], order.shape), axis=0)
    lists = np.take_along_axis(vectors, order, axis=0)
    todo, depth = np.arange(len(queries)), max(1, n // 8)
    while len(todo):
        rising, falling = np.maximum(queries[todo], 0), np.minimum(queries[todo], 0)
        lower = upper = 0
        for weights, read, last, far in ((rising, rank >= n - depth, lists[n - depth], lists[0]),
                                         (falling, rank < depth, lists[depth - 1], lists[-1])):
            known, unread = weights @ (vectors * read).T, (~read).T.astype(float)
            lower = lower + known + (weights * far) @ unread
            upper = upper + known + (weights * last) @ unread
        lower[own[todo]] = upper[own[todo]] = -np.inf
        bar = np.partition(lower, n - k, axis=1)[:, n - k] if n > k else np.full(len(todo), -np.inf)
        open_ = (upper >= bar[:, None]) & ~own[todo]
        done = (open_.sum(axis=1) <= max(4 * k, n // 8)) | (depth == n)
        for row, able in zip(todo[done], open_[done], strict=True):
            left = np.flatnonzero(able)
            yield row, left, vectors[left] @ queries[row]
        todo, depth = todo[~done], min(n, 2 * depth)


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The k vectors of highest inner product for every query: ``query_id, rank, vec_id, score``.

    Both tables have ``id`` (long) and ``vector`` (array of whole numbers); rows with a null
    vector take no part, and lengths that differ are not compared.  A vector with the query's own
    id is not its own result.  Ties go to the smaller id, null last.  A repeated query row is
    answered once for each copy.  Scores are exact below 2**53.
    """
    asked = numbered(packed(queries.where("vector is not null"), QUERY_ROWS))
    pool = cut_lineage(packed(vectors.where("vector is not null"), VECTOR_ROWS))
    # A grid of query blocks and groups of vector blocks, so that no task reads a whole side.
    blocks, groups = asked.count(), -(-pool.count() // BLOCKS_TOGETHER)

    def every(first: int, last: int) -> Column:
        return F.explode(F.sequence(F.lit(first), F.lit(last))) if last >= first else F.lit(0)

    work = (pool.withColumn("group", F.pmod(F.xxhash64("ids", "values"), F.lit(max(groups, 1))).cast("int"))
            .withColumn("block", every(1, blocks))
            .join(asked.select("block", "length", F.col("ids").alias("q_ids"), F.col("values").alias("q_values"))
                  .withColumn("group", every(0, groups - 1)), ["block", "group", "length"]))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids, q_ids = np.frombuffer(row.ids, "<i8"), np.frombuffer(row.q_ids, "<i8")
                known = np.frombuffer(row.known, bool)
                values = unpacked(row.values, len(ids), row.length)
                asked = unpacked(row.q_values, len(q_ids), row.length)
                found = []
                for start in range(0, len(q_ids), QUERIES_AT_ONCE):
                    some = slice(start, start + QUERIES_AT_ONCE)
                    for q, at, scores in best_in_block(asked[some], values, (q_ids[some, None] == ids) & known, k):
                        best = np.lexsort((ids[at], ~known[at], -scores))[:k]
                        found += [(row.block, start + q, q_ids[start + q], ids[i] if known[i] else None, s)
                                  for i, s in zip(at[best], scores[best], strict=True)]
                yield pd.DataFrame(found, columns=["block", "row", "query_id", "vec_id", "score"]).astype(
                    {"vec_id": "Int64", "score": "int64"})

    found = work.mapInPandas(search, "block int, row int, query_id long, vec_id long, score long")
    order = Window.partitionBy("block", "row").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
