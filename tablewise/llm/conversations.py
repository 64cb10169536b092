"""Conversations whose turns are missing, repeated, cut off or in the wrong role, and their repair.

A conversation should read ``system?, (user, assistant)+``.  Every turn is numbered and examined
for its first fault; then the turns are aligned to that grammar by edit distance (see
``turn_alignment``) and the cheapest edits applied.  Numbering, examining and applying are spread
by turn, so one conversation may hold any share of the rows; only one letter for each of its
turns comes together in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from tablewise.llm import turn_alignment
from tablewise.operators.scans import ordered_scan
from tablewise.session import materialize

WORD = r"[^\x20\x09-\x0D]"
COMPLETE_TEXT = rf"[.!?][\x20\x09-\x0D]*\z"
FAULTS = ("blank", "duplicate", "truncated")
# Turns aligned at once; longer conversations are put together from such blocks.
BLOCK_TURNS = 128
ROLES = {"u": "user", "a": "assistant"}


def examine(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` with the position ``at`` and the first ``fault`` of every turn.

    Turns are ordered by ``turn``, nulls first, and among equal ones by role and text.  A turn is
    ``blank`` without any character but white space, a ``duplicate`` if an earlier one has its role
    and text, and ``truncated`` if it does not end in one of ``.!?``.  Null roles and texts count as
    one space.  The result is stored, so later steps see the same order.
    """
    spark = turns.sparkSession
    known = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    known = known.withColumn("same", F.unhex(F.md5(F.concat_ws("\0", "role", "text"))))
    placed = ordered_scan(known, ["conv_id"], ["turn", "role", "same"], {
        "at": ("row_number", None),
        "previous": ("lag", F.struct("turn", F.substring("role", 1, 1).alias("initial")))})
    placed = materialize(placed, spark, "placed_turns")
    first = (placed.groupBy("conv_id", "same").agg(F.min("at").alias("first"), F.count("*").alias("n"))
             .where("n > 1").select(F.col("conv_id").alias("_conv"), F.col("same").alias("_same"), "first"))
    joined = placed.join(first, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("same") == F.col("_same")), "left")
    fault = (F.when(~F.col("text").rlike(WORD), "blank").when(F.col("at") > F.col("first"), "duplicate")
             .when(~F.col("text").rlike(COMPLETE_TEXT), "truncated"))
    return materialize(joined.select("conv_id", "turn", "role", "text", "at", "previous", fault.alias("fault")),
                       spark, "examined_turns")


@F.pandas_udf(StructType().add("cost", LongType()).add("audit", StringType()))
def _cheapest(blocks: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([turn_alignment.repair(list(b)) for b in blocks], columns=["cost", "audit"])


def audit(examined: DataFrame) -> DataFrame:
    """One row for each conversation: its faults and the cheapest edits that repair it.

    ``gaps`` counts the turn numbers missing between the first and the last, ``illegal`` the
    neighbours whose roles cannot follow each other.  ``audit`` has a letter for every edit in
    order: K(eep), R(erole, 2), D(elete, 3) or I(nsert an empty turn, 2).  Blank turns and
    duplicates must go; truncated turns that stay cost 1.  Of equally cheap repairs the first in
    ASCII order is taken.  ``letters`` has the turns as they were aligned.  A null ``conv_id`` is a
    conversation too; an empty table gives no rows.
    """
    initial = F.substring("role", 1, 1)
    sound = F.when(initial.isin("s", "u", "a"), initial).when(initial == "", "e").otherwise("x")
    letter = (F.when(F.col("fault").isin("blank", "duplicate"), "-")
              .when(F.col("fault") == "truncated", F.upper(sound)).otherwise(sound))
    has_previous = F.col("at") > 1
    pair = F.concat(F.col("previous.initial"), initial)
    new_turn = F.col("turn").isNotNull() & ~(has_previous & F.col("turn").eqNullSafe(F.col("previous.turn")))
    blocks = examined.groupBy("conv_id", F.floor((F.col("at") - 1) / BLOCK_TURNS).alias("block")).agg(
        F.min("turn").alias("low"), F.max("turn").alias("high"), F.count_if(new_turn).alias("turns"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in FAULTS],
        F.count_if(has_previous & ~pair.isin("su", "ua", "au")).alias("illegal"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", letter.alias("letter")))),
                                 lambda t: t["letter"]), "").alias("letters"))
    whole = blocks.groupBy("conv_id").agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).cast("long").alias("gaps"),
        *[F.sum(c).alias(c) for c in (*FAULTS, "illegal")],
        F.transform(F.array_sort(F.collect_list(F.struct("block", "letters"))), lambda b: b["letters"]).alias("_blocks"))
    return whole.withColumn("_best", _cheapest("_blocks")).select(
        "conv_id", "gaps", *FAULTS, "illegal", "_best.cost", "_best.audit", F.array_join("_blocks", "").alias("letters"))


@F.pandas_udf(ArrayType(StructType().add("place", LongType()).add("at", LongType()).add("role", StringType())))
def _plan(audits: pd.Series, letters: pd.Series) -> pd.Series:
    """For every turn of the repaired conversation where it comes from, and its role if that is new."""
    plans = []
    for edits, turns in zip(audits, letters, strict=True):
        plan, at, expected = [], 0, "u"
        for edit in edits:
            at += edit != "I"
            if edit == "D":
                continue
            plan.append((len(plan), None if edit == "I" else at, None if edit == "K" else ROLES[expected]))
            if edit != "K" or turns[at - 1] in "uaUA":
                expected = "a" if expected == "u" else "u"
        plans.append(plan)
    return pd.Series(plans, dtype=object)


def repaired(examined: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, place, role, text``, with ``place`` from 0."""
    plan = (audits.select("conv_id", F.explode(_plan("audit", "letters")).alias("_p"))
            .select("conv_id", F.col("_p.place").alias("place"), F.col("_p.at").alias("at"), F.col("_p.role").alias("new_role")))
    turns = examined.select(F.col("conv_id").alias("_conv"), F.col("at").cast("long").alias("_at"), "role", "text")
    joined = plan.join(turns, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("at") == F.col("_at")), "left")
    return joined.select("conv_id", "place", F.coalesce("new_role", "role").alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))


def digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation written as ``role:text`` lines.

    A digest needs its turns one after the other, so they stream through a task in order; no
    conversation is held in memory.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            done = []
            for conv, role, text in zip(batch["conv_id"], batch["role"], batch["text"], strict=True):
                if state is None or conv != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = conv, sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode("utf-8", "surrogatepass"))
            yield pd.DataFrame(done, columns=["conv_id", "sha256"])
        if state is not None:
            yield pd.DataFrame([(current, state.hexdigest())], columns=["conv_id", "sha256"])

    kind = turns.schema["conv_id"].dataType
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "place")
            .mapInPandas(digest, StructType().add("conv_id", kind).add("sha256", StringType())))
