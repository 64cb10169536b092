"""Exact Jaccard join of documents on their word n-grams, reduced to linked groups.

Documents by n-grams form a sparse matrix, whose product with its transpose counts the n-grams
two documents share.  Only part of it is needed:

* Equal sets are one row of the matrix.
* If rare n-grams come first, two sets can only be similar enough when they share one of their
  first few (their prefix, whose length follows from the set's size and the threshold).
* Within a column, rows are first compared with one row chosen for all (a hub), which is linear
  in the column.  The hub has the largest share of common n-grams: of a text and its many edited
  copies that is the text itself, which is closer to every copy than they are to each other.
  Linked rows are one group from then on, and last only rows of different groups are multiplied
  with each other.
* The first n-grams that two sets share must leave enough n-grams behind them in both sets, so
  only such entries are multiplied.  Copies edited too much begin with n-grams of their own and
  meet nobody.
* The more texts there are, the more of them have some rare n-gram in common by chance.  Prefixes
  are therefore a few n-grams longer than needed to share one, and similar sets share several.
* The overlaps of a pair are added up over all columns, and pairs that cannot reach the
  size-derived bound any more are discarded.  So are pairs whose parity bitmaps differ in more
  places than two similar sets can: every n-gram in only one of them flips at most one bit.

Every pair that remains is compared on its whole sets, so no link between groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewise.llm.batches import blocks, smaller_batches
from tablewise.llm.components import components
from tablewise.llm.shingles import mixed, overlap, shingle_sets
from tablewise.session import broadcast_if_small, cut_lineage, materialize

# Bits of an n-gram's hash that are compared in columns; a chance match costs work, not exactness.
COLUMN_BITS = 44
# An n-gram in this many documents of a batch counts as common; so many of the most common are
# known to every task.  Both only order the n-grams and so never change the result.
COMMON_IN_BATCH = 4
MOST_COMMON = 500_000
# Similar sets share this many n-grams of their prefixes, or all they must share if that is fewer.
SHARED_IN_PREFIX = 4


def common_shingles(docs: DataFrame, text: str, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The most common n-grams (sorted) and about how many documents have them."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for texts in blocks(batch[text]):
                sets = shingle_sets(texts, width)
                found, n = np.unique(np.concatenate(sets), return_counts=True)
                often = n >= COMMON_IN_BATCH
                yield pd.DataFrame({"gram": found[often].view(np.int64), "n": n[often]})

    counts = docs.select(text).mapInPandas(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    rows = counts.orderBy(F.desc("n"), "gram").limit(MOST_COMMON).toPandas()
    grams = rows["gram"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(grams)
    return grams[order], rows["n"].to_numpy(np.int64)[order]


def prefix_length(size: int, percent: int) -> int:
    """Among how many of a set's first n-grams any set similar enough must share ``SHARED_IN_PREFIX``."""
    return size - -(-percent * size // 100) + SHARED_IN_PREFIX


def signatures(docs: DataFrame, text: str, width: int, percent: int) -> DataFrame:
    """Adds ``_set``: a set's size, its identity, how many of 1000 n-grams are common, and its prefix.

    The prefix and the set's parity bitmap are given where a task first meets the set.
    """
    known = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, text, width))

    @F.pandas_udf("size long, node long, common int, prefix array<long>, bits binary")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        common, counts = known.value
        met = set()
        for batch in batches:
            rows = []
            for texts in blocks(batch):
                for found in shingle_sets(texts, width):
                    node = identity(found)
                    prefix, bits, often = None, None, 0
                    if len(found) and node not in met:
                        met.add(node)
                        bits = parity_bits(found)
                        if len(common):
                            at = np.minimum(np.searchsorted(common, found), len(common) - 1)
                            documents = np.where(common[at] == found, counts[at], 0)
                            often = 1000 * np.count_nonzero(documents) // len(found)
                            found = found[np.argsort(documents, kind="stable")]
                        prefix = (found[:prefix_length(len(found), percent)] >> np.uint64(64 - COLUMN_BITS)).view(np.int64)
                    rows.append((len(found), node, often, prefix, bits))
            yield pd.DataFrame(rows, columns=["size", "node", "common", "prefix", "bits"])

    return docs.withColumn("_set", sign(F.col(text)))


def identity(grams: np.ndarray) -> int:
    """A 64-bit number for a whole set."""
    total = np.array([mixed(grams).sum(dtype=np.uint64), len(grams)], np.uint64)
    return int(mixed(mixed(total[:1]) + total[1:]).view(np.int64)[0])


def parity_bits(grams: np.ndarray) -> bytes:
    """A bitmap of about as many bits as the set has n-grams; each n-gram flips one bit."""
    width = max(64, 1 << (len(grams) - 1).bit_length())
    places = (mixed(grams) & np.uint64(width - 1)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=width) & 1).tobytes()


def differing(a: bytes, b: bytes) -> int:
    """In how many places two parity bitmaps differ; the longer one is folded to the other's length."""
    short, long = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    folded = np.bitwise_xor.reduce(long.reshape(-1, len(short)), axis=0)
    return int(np.bitwise_count(folded ^ short).sum())


def perhaps_linked(pairs: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """Pairs whose bitmaps allow them to be similar enough."""

    @F.pandas_udf("long")
    def distance(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([differing(a, b) for a, b in zip(left, right, strict=True)], dtype="int64")

    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    bits = cut_lineage(signed.where("bits is not null").select("node", "bits").join(nodes, "node", "left_semi")
                       .dropDuplicates(["node"]))
    return (pairs.join(bits.toDF("a", "_bits_a"), "a").join(bits.toDF("b", "_bits_b"), "b")
            .where((F.col("size_a") + F.col("size_b") - distance("_bits_a", "_bits_b")) * (100 + percent)
                   >= 2 * percent * (F.col("size_a") + F.col("size_b"))).select("a", "b"))


def linked(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs of nodes ``a`` and ``b`` whose whole sets are similar enough."""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        in_turn = pd.Series([t for pair in zip(left, right, strict=True) for t in pair], dtype=object)
        sets = (s for texts in blocks(in_turn) for s in shingle_sets(texts, width))
        found = []
        for x, y in zip(sets, sets, strict=True):
            both = overlap(x, y)
            found.append(100 * both >= percent * (len(x) + len(y) - both))
        return pd.Series(found, dtype=bool)

    return (pairs.join(texts.toDF("a", "_text_a"), "a").join(texts.toDF("b", "_text_b"), "b")
            .where(similar("_text_a", "_text_b")).select("a", "b"))


def enough_left(size: str, at: str, other: str, percent: int) -> str:
    """SQL for: from position ``at`` on, a set of ``size`` still holds what it must share with one of ``other``.

    All but one of the n-grams that they must share in their prefixes may come before.
    """
    return f"({size} - {at} + {SHARED_IN_PREFIX - 1}) * (100 + {percent}) >= {percent} * ({size} + {other})"


def possible(products: DataFrame, percent: int) -> DataFrame:
    """Pairs that share enough n-grams (``both``) to reach the threshold with those that follow.

    Beyond the n-grams counted, two sets can share no more than what follows the last of them.
    """
    return products.where(f"(both + least(size_a - last_a, size_b - last_b) - 1) * (100 + {percent}) "
                          f">= {percent} * (size_a + size_b)").select("a", "b", "size_a", "size_b")


def share_several(products: DataFrame, percent: int) -> DataFrame:
    """Pairs that share as many n-grams of their prefixes (``both``) as all similar sets do."""
    return products.where(f"both >= {SHARED_IN_PREFIX} or both * (100 + {percent}) >= {percent} * (size_a + size_b)")


def texts_of(nodes: DataFrame, signed: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """One text for every node, found by key and checked by its set (keys may repeat).

    Spark filters on the results of a deterministic function as early as it can, which would hash
    all texts once more before the few are found, with a second Python worker for each task.
    """

    @F.pandas_udf("long")
    def node(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([identity(s) for texts in blocks(batch) for s in shingle_sets(texts, width)], dtype="int64")

    node = node.asNondeterministic()
    keys = broadcast_if_small(signed.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("_id").alias("_first"))
                              .select("_first").distinct())
    return (docs.join(keys, F.col("_id").eqNullSafe(F.col("_first")), "left_semi")
            .select(node("_text").alias("node"), "_text").join(nodes, "node", "left_semi").dropDuplicates(["node"]))


def near_duplicates(docs: DataFrame, percent: int = 75, width: int = 5, text: str = "text",
                    key: str = "doc_id") -> DataFrame:
    """For every row its key, ``n_shingles`` and ``component_id``.

    Two documents are linked when their sets of n-grams (see ``shingle_sets``) have at least
    ``percent`` % of their union in common; ``component_id`` is the smallest key reachable by
    links.  Null and empty texts have no n-grams and no links, so they keep their own key.
    Repeated rows are linked with each other; null keys are never the smallest.  The key column
    may have any name and type that can be ordered.
    """
    spark = docs.sparkSession
    smaller_batches(spark)
    docs = docs.select(F.col(key).alias("_id"), F.col(text).alias("_text"))
    signed = materialize(signatures(docs, "_text", width, percent).select("_id", "_set.*"), spark, "signed")
    column = Window.partitionBy("gram")
    # Size, position and share of common n-grams travel as one number; most columns end here.
    entries = (signed.select("node", "size", "common", F.posexplode("prefix").alias("at", "gram"))
               .select("gram", "node", F.expr("shiftleft(size, 34) | shiftleft(cast(at as long), 10) | least(common, 1000)").alias("entry")))
    size, at = "shiftright(entry, 34)", "(shiftright(entry, 10) & 16777215)"
    shared = materialize(
        entries.withColumn("_least", F.min("node").over(column)).withColumn("_most", F.max("node").over(column))
        .withColumn("_early", F.max(F.expr(enough_left(size, at, size, percent))).over(column))
        .where("_least < _most and _early").select(
            "gram", "node", F.expr(size).alias("size"), F.expr(at).cast("int").alias("at"), F.expr("cast(entry & 1023 as int)").alias("common"))
        .distinct(), spark, "shared")
    near = F.expr(f"100 * least(size, other.size) >= {percent} * greatest(size, other.size) and "
                  + enough_left("size", "at", "other.size", percent) + " and "
                  + enough_left("other.size", "other.at", "size", percent))
    first_is_node = F.col("node") < F.col("other.node")

    def products(rows: DataFrame) -> DataFrame:
        """N-grams that rows share with their ``other``, for every pair of different groups."""
        pair = [F.when(first_is_node, F.struct("node", "size", "at")).otherwise(F.struct("other.node", "other.size", "other.at")),
                F.when(first_is_node, F.struct("other.node", "other.size", "other.at")).otherwise(F.struct("node", "size", "at"))]
        return (rows.where(near & F.expr("group <> other.group"))
                .select(*[part[f].alias(f"{f}_{name}") for part, name in zip(pair, "ab") for f in ("node", "size", "at")])
                .groupBy(F.col("node_a").alias("a"), F.col("node_b").alias("b"), "size_a", "size_b")
                .agg(F.count("*").alias("both"), F.max("at_a").alias("last_a"), F.max("at_b").alias("last_b")))

    groups = None
    for with_hub in (True, False):
        grouped = (shared.withColumn("group", F.col("node")) if groups is None else
                   shared.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component"))
        as_other = F.struct("node", "size", "at", "group")
        if with_hub:
            other = grouped.groupBy("gram").agg(F.max_by(as_other, F.struct("common", "node")).alias("other"))
            found = products(grouped.join(other, "gram"))
        else:
            # Only here are all columns of a pair counted.
            rows = grouped.join(grouped.select("gram", as_other.alias("other")), "gram").where(first_is_node)
            found = share_several(products(rows), percent)
        pairs = cut_lineage(perhaps_linked(cut_lineage(possible(found, percent)), signed, percent))
        nodes = cut_lineage(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
        if nodes.take(1):
            texts = cut_lineage(texts_of(nodes, signed, docs, width))
            links = linked(pairs, texts, width, percent)
            groups = components(links if groups is None else links.union(groups))
    if groups is None:
        groups = spark.createDataFrame([], "node long, component long")

    members = (signed.where("size > 0").join(groups, "node", "left")
               .select("_id", "size", F.coalesce("component", "node").alias("_group")))
    # Only groups of several rows are joined back, so that a large one is not gathered in a task.
    least = materialize(members.groupBy("_group").agg(F.min("_id").alias("component_id"), F.count("*").alias("n"))
                        .where("n > 1").drop("n"), spark, "group_keys")
    return (members.join(broadcast_if_small(least), "_group", "left")
            .select(F.col("_id").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component_id", "_id").alias("component_id"))
            .union(signed.where("size = 0").select("_id", "size", "_id")))
