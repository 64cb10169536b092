"""Packing indivisible groups of rows into shards of equal capacity.

Groups, largest first, each enter the shard with the least room that still holds them
(best-fit decreasing); shards are found in a balanced tree ordered by their room.  The smallest
capacity that needs no more than the wanted number of shards makes their sizes near equal.  Groups
larger than an equal share stand alone.

Only groups that are large against a shard are placed one by one: there can be no more than
``FINENESS`` of them a shard.  All smaller groups are first bundled by a hash into as many
bundles, so what is packed is bounded whatever the size of the table.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewise.session import cut_lineage

FINENESS = 1024
# Rows of a shard are numbered in this many parts side by side.
PARTS = 256


class RoomTree:
    """Shards ordered by room, in a tree of two levels whose leaves split when they are full."""

    LEAF = 512

    def __init__(self):
        self.leaves: list[list[tuple[int, int]]] = [[]]
        self.most: list[tuple[int, int]] = []  # the largest entry of every leaf but the last

    def add(self, room: int, shard: int) -> None:
        at = bisect_left(self.most, (room, shard))
        leaf = self.leaves[at]
        insort(leaf, (room, shard))
        if len(leaf) > self.LEAF:
            half = len(leaf) // 2
            self.leaves[at:at + 1] = [leaf[:half], leaf[half:]]
            self.most.insert(at, leaf[half - 1])

    def take(self, size: int) -> tuple[int, int] | None:
        """Removes and returns the shard with the least room of at least ``size``."""
        at = bisect_left(self.most, (size, -1))
        while at < len(self.leaves):
            leaf = self.leaves[at]
            i = bisect_left(leaf, (size, -1))
            if i < len(leaf):
                found = leaf.pop(i)
                if not leaf and len(self.leaves) > 1:
                    del self.leaves[at]
                    del self.most[min(at, len(self.most) - 1)]
                return found
            at += 1
        return None


def best_fit_decreasing(sizes: list[int], capacity: int) -> tuple[list[int], int]:
    """The shard of every group, and the number of shards; a group above capacity stands alone."""
    tree, shards, count = RoomTree(), [0] * len(sizes), 0
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        room, shard = tree.take(sizes[i]) or (max(capacity, sizes[i]), count)
        count = max(count, shard + 1)
        shards[i] = shard
        tree.add(room - sizes[i], shard)
    return shards, count


def pack_evenly(sizes: list[int], n_shards: int) -> list[int]:
    """Shards 0 to ``n_shards`` - 1 by best-fit decreasing at the least capacity that suffices.

    A group of more than an equal share of what is left gets a shard of its own, the largest
    first, so that it does not set the capacity for all others.
    """
    if not sizes:
        return []
    largest = max(range(len(sizes)), key=sizes.__getitem__)
    if n_shards > 1 and sizes[largest] * n_shards > sum(sizes):
        rest = pack_evenly(sizes[:largest] + sizes[largest + 1:], n_shards - 1)
        return [*rest[:largest], n_shards - 1, *rest[largest:]]
    low = max(max(sizes), -(-sum(sizes) // n_shards))
    high = low + max(sizes)  # then no shard can be left over
    while low < high:
        middle = (low + high) // 2
        if best_fit_decreasing(sizes, middle)[1] <= n_shards:
            high = middle
        else:
            low = middle + 1
    return best_fit_decreasing(sizes, high)[0]


def shard_rows(docs: DataFrame, n_shards: int = 16, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Assigns every row a ``shard`` and its ``slot`` there, counted from 0 without gaps.

    Returns the key with ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``, ``shard``
    and ``slot``.  Rows of equal text are a group and stay together; null counts as empty text.
    An empty table gives an empty result.
    """
    spark = docs.sparkSession
    content = F.coalesce(F.col(text), F.lit(""))
    rows = cut_lineage(docs.select(
        F.col(key), (F.octet_length(content) + 1).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"), F.unhex(F.md5(content.cast("binary"))).alias("_group")))
    n_bundles = n_shards * FINENESS
    bundle = F.pmod(F.xxhash64("_group"), F.lit(n_bundles)).alias("_bundle")
    groups = cut_lineage(rows.groupBy("_group").agg(F.sum("size").alias("size")))
    total = groups.agg(F.sum("size")).first()[0] or 0
    is_large = F.col("size") > total / n_bundles
    large = groups.where(is_large).select("_group", "size").orderBy("_group").collect()
    small = groups.where(~is_large).groupBy(bundle).agg(F.sum("size").alias("size")).orderBy("_bundle").collect()
    shards = pack_evenly([r["size"] for r in [*large, *small]], n_shards)
    of_large = spark.createDataFrame([(bytes(r["_group"]), s) for r, s in zip(large, shards)],
                                     "_group binary, _own int")
    of_small = spark.createDataFrame([(r["_bundle"], s) for r, s in zip(small, shards[len(large):])],
                                     "_bundle long, _shared int")
    part = F.pmod(F.xxhash64(F.col(key), "_group", F.lit(1)), F.lit(PARTS)).alias("_part")
    placed = (rows.select("*", bundle, part)
              .join(F.broadcast(of_large), "_group", "left").join(F.broadcast(of_small), "_bundle", "left")
              .withColumn("shard", F.coalesce("_own", "_shared")))
    before = Window.partitionBy("shard").orderBy("_part")
    starts = (placed.groupBy("shard", "_part").agg(F.count("*").alias("_n"))
              .select("shard", "_part", (F.sum("_n").over(before) - F.col("_n")).alias("_start")))
    within = Window.partitionBy("shard", "_part").orderBy(key, "text_crc32")
    return (placed.withColumn("_row", F.row_number().over(within) - 1)
            .join(F.broadcast(starts), ["shard", "_part"])  # at most PARTS rows a shard
            .select(key, "size", "text_crc32", "shard", (F.col("_start") + F.col("_row")).cast("long").alias("slot")))
