"""Quality rules as a ledger: every rule is evaluated once, policies are bit masks over it.

``ledger`` stores a document's measurements and one failure bit for each rule.  A policy names
the rules that reject a document, so a new version of it needs no look at the texts, and
``ablations`` tells from the bits alone what each rule of a policy costs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

# Rules in bit order; a rule is true when the document fails it.  New rules go at the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_lines >= 4 and 100 * n_dup_lines > 60 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
}
# Versioned policies: the rules that reject a document.
POLICIES = {
    "base": ("few_words", "repeated_phrases"),
    "v1": tuple(RULES),
}


def mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(r) for r in rules)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the measurements that the rules need.

    ``n_repeat_words`` counts the words that lie in a window of three words found twice or more
    in the text.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(WORDS))
    words = (docs.withColumn("_words", F.regexp_extract_all(content, F.lit(WORDS), F.lit(0)))
             .withColumn("_lines", lines)
             .withColumn("n_words", F.size("_words").cast("long"))
             .withColumn("n_lines", F.size("_lines").cast("long"))
             .withColumn("n_dup_lines", F.col("n_lines") - F.size(F.array_distinct("_lines")))
             .withColumn("word_chars", F.length(F.translate(content, " \t\n\x0b\x0c\r", "")).cast("long"))
             .withColumn("n_symbols", (F.length(content) - F.length(F.translate(content, SYMBOLS, ""))).cast("long")))
    # A window is its hash with the low bits replaced by its position, so one sort of plain
    # numbers brings equal windows together.
    windows = F.expr("""sort_array(transform(sequence(1L, greatest(n_words - 2, 1L)), i ->
        (xxhash64(get(_words, cast(i as int) - 1), get(_words, cast(i as int)), get(_words, cast(i as int) + 1))
         & ~_low) | i))""")
    repeated = F.expr(f"""sort_array(transform(filter(_windows, (w, j) ->
        {_same_window("get(_windows, j - 1)")} or {_same_window("get(_windows, j + 1)")}), w -> w & _low))""")
    covered = F.expr("""aggregate(transform(_repeated, (w, j) -> least(3L, coalesce(get(_repeated, j + 1) - w, 3L))),
        0L, (n, more) -> n + more)""")
    return (words.withColumn("_low", F.expr("shiftleft(1L, length(bin(n_words))) - 1"))
            .withColumn("_windows", windows).withColumn("_repeated", repeated)
            .withColumn("n_repeat_words", covered).drop("_words", "_lines", "_low", "_windows", "_repeated"))


def _same_window(other: str) -> str:
    """SQL for: window ``w`` has the hash and the words of ``other``."""
    return (f"(coalesce((w & ~_low) = ({other} & ~_low), false) and "
            f"slice(_words, cast(w & _low as int), 3) = slice(_words, cast({other} & _low as int), 3))")


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the measurements and ``failed``, the bits of the rules that the document fails.

    Null and empty texts measure 0 and fail ``few_words``.  Columns of these names are
    replaced; all others stay.  Store the ledger before filtering by it: Spark would otherwise
    move the filter down and repeat the measurements inside it.
    """
    bits = F.lit(0)
    for i, rule in enumerate(RULES.values()):
        bits = bits.bitwiseOR(F.when(F.expr(rule), 1 << i).otherwise(0))
    return measure(docs, text).withColumn("failed", bits)


def fails(policy: str) -> Column:
    """Whether a ledger row fails any rule of the policy."""
    return F.col("failed").bitwiseAND(mask(POLICIES[policy])) != 0


def ablations(rows: DataFrame, policy: str) -> DataFrame:
    """For every rule of a policy: documents that fail it, and those that only it rejects."""
    rules, every = POLICIES[policy], mask(POLICIES[policy])
    counts = rows.groupBy(F.col("failed").bitwiseAND(every).alias("bits")).count()
    return (counts.crossJoin(F.broadcast(rows.sparkSession.createDataFrame(
                [(r, mask((r,))) for r in rules], "rule string, bit int")))
            .groupBy("rule").agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
                                 F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count")).otherwise(0)).alias("n_only_this")))
