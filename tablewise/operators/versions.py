"""Versions of cases: current version, conflicting versions, change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.functions.names import col
from tablewise.functions.text import first_number
from tablewise.operators.scans import ordered_scan

CHANGED_FIELDS = ("injury", "injured_until", "days")


def current_versions(df: DataFrame, key: str = "case_id", order: tuple[str, ...] = ("loaded_at", "days"),
                     count_as: str | None = "n_versions") -> DataFrame:
    """One row per ``key``: the row with the largest ``order`` values (nulls lowest).

    A grouped ``max`` over a struct whose leading fields are the ordering columns:
    the aggregation is partial per task, so a key repeated in a large share of rows
    is reduced before the shuffle instead of landing whole in one window partition.
    Remaining ties are broken by the other columns, deterministically.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    packed = F.struct(*[col(c) for c in order], *[col(c) for c in rest])
    aggs = [F.max(packed).alias("_v")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    grouped = df.groupBy(col(key)).agg(*aggs)
    out = [col(key) if c == key else F.col("_v")[c].alias(c) for c in df.columns]
    if count_as:
        out.append(F.col(count_as))
    return grouped.select(*out)


def conflicting_versions(df: DataFrame, key: str = "case_id") -> DataFrame:
    """Cases with at least two different rows (nulls equal), with how they differ."""
    distinct = df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    per_case = distinct.groupBy(key).agg(
        F.sum("_copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.count_distinct("days").alias("n_days_values"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return per_case.where(F.col("n_versions") >= 2)


def summarize_changes(changes: DataFrame, key: str = "case_id", combine: bool = False) -> DataFrame:
    """Per case: its last change, and the latest non-null upserted value of each field.

    ``key, _last, _<field>...``: ``_last`` is the largest ``(changed_at, change_id, op)``
    and each ``_<field>`` the largest ``(changed_at, change_id, value)`` among upserts
    carrying that field.  Maxima make the summary independent of arrival order and
    of repeated changes, and summaries combine with ``max`` again (``combine=True``),
    which is what lets a stream fold changes in batch by batch.
    """
    if combine:
        return changes.groupBy(key).agg(F.max("_last").alias("_last"),
                                        *[F.max(f"_{f}").alias(f"_{f}") for f in CHANGED_FIELDS])
    op = F.lower(F.col("op"))
    aggs = [F.max(F.struct("changed_at", "change_id", op.alias("op"))).alias("_last")]
    for f in CHANGED_FIELDS:
        carries = (op == "upsert") & F.col(f).isNotNull()
        aggs.append(F.max(F.when(carries, F.struct("changed_at", "change_id", F.col(f).alias("v"))))
                    .alias(f"_{f}"))
    return changes.groupBy(key).agg(*aggs)


def apply_summary(cases: DataFrame, summary: DataFrame, key: str = "case_id") -> DataFrame:
    """Apply change summaries (see :func:`summarize_changes`) to current cases.

    Cases whose last change is a delete are dropped; others take the latest upserted
    value of each changed field (``days`` as its first number) and ``updated_at``,
    the time of their last change.  Summaries for unknown cases are ignored.
    """
    base = cases.drop("updated_at") if "updated_at" in cases.columns else cases
    merged = base.join(summary, key, "left").where(
        ~F.coalesce(F.col("_last.op") == "delete", F.lit(False)))
    out = []
    for c in base.columns:
        if c == "days":
            new_days = F.col("_days.v")
            out.append(F.when(new_days.isNotNull(), first_number(new_days))
                       .otherwise(F.col("days")).alias("days"))
        elif c in CHANGED_FIELDS:
            out.append(F.coalesce(F.col(f"_{c}.v"), F.col(c)).alias(c))
        else:
            out.append(col(c))
    return merged.select(*out, F.col("_last.changed_at").alias("updated_at"))


def apply_changes(cases: DataFrame, changes: DataFrame, key: str = "case_id") -> DataFrame:
    """Merge a change feed into current cases; applying the same feed again changes nothing."""
    return apply_summary(cases, summarize_changes(changes, key), key)


def case_history(cases: DataFrame, changes: DataFrame, key: str = "case_id") -> DataFrame:
    """Every state a case has been in: ``key, valid_from, valid_to`` and the changed fields.

    The first state is the case as it stands in ``cases`` (``valid_from`` null).  Changes of one
    ``changed_at`` form one moment, of which only the state after its last change counts.  An
    upsert replaces the fields it carries; a delete ends the case until a later upsert, which
    builds on the values from before.  Changes of unknown cases are ignored, and neither repeated
    changes nor their order of arrival matter.  A case may have any share of the changes: moments
    are summed up first and then scanned in order across partitions.
    """
    op = F.lower(F.col("op"))
    aggs = [F.max(F.struct("change_id", op.alias("op")))["op"].alias("_kind")]
    for f in CHANGED_FIELDS:
        value = first_number(F.col(f)) if f == "days" else F.col(f)
        carries = (op == "upsert") & F.col(f).isNotNull()
        aggs.append(F.max_by(F.struct(value.alias("v")), F.when(carries, F.col("change_id"))).alias(f"_{f}"))
    moments = changes.groupBy(key, F.col("changed_at").alias("valid_from")).agg(*aggs)
    first = cases.select(key, F.lit(None).cast(changes.schema["changed_at"].dataType).alias("valid_from"),
                         F.lit("start").alias("_kind"), *[F.struct(F.col(f).alias("v")).alias(f"_{f}") for f in CHANGED_FIELDS])
    states = first.unionByName(moments)
    known = F.when(F.col("_kind") == "start", F.lit(True))
    scanned = ordered_scan(states, [key], ["valid_from"], {
        **{f: ("last_nonnull", f"_{f}") for f in CHANGED_FIELDS},
        "valid_to": ("lead", "valid_from"), "_known": ("last_nonnull", known)})
    return scanned.where(F.col("_known") & F.col("_kind").isin("start", "upsert")).select(
        key, "valid_from", "valid_to", *[F.col(f"{f}.v").alias(f) for f in CHANGED_FIELDS])
