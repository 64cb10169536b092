"""The line index against brute force, and against itself after removals.  All texts are made up."""

import random

import numpy as np
import pytest

from tablewise.llm.cuckoo import CuckooFilter
from tablewise.llm.line_dedup import LineIndex
from tablewise.session import fresh_path

SCHEMA = "doc_id long, text string, n_lines string, line string"
WHITE = " \t\n\x0b\x0c\r"


def expected(rows):
    """Texts without repeated lines, by looking at all lines of all documents."""
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE))
    holders = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                holders.setdefault(key(line), set()).add(doc)
    cleaned = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < 2
                or doc == min(d for d in holders[key(x)] if d is not None)]
        cleaned.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(cleaned, key=str)


def made_up_rows(n=90):
    rng = random.Random(3)
    lines = ["Read more about us", " read MORE about us\t", "short", "", "Éclair de minuit", "éclair de minuit",
             "漢字漢字漢字漢字漢字", *[f"line number {i} of many" for i in range(40)]]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randint(1, 12)))) for i in range(n)]
    return rows + [(n, None), (n + 1, ""), (n + 2, "\n\n"), (n + 3, "Read more about us\n" * 500), (3, "line number 1 of many"),
                   (None, "Read more about us\nonly without an id")]


def table(spark, rows):
    return spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA).repartition(5)


def cleaned(index, docs):
    return sorted(map(tuple, index.clean(docs).select("doc_id", "n_lines", "n_dropped", "kept").collect()), key=str)


def test_index_keeps_each_line_once(spark):
    rows = made_up_rows()
    index = LineIndex(spark, fresh_path(spark, "index"))
    index.add(table(spark, rows))
    assert cleaned(index, table(spark, rows)) == expected(rows)


def test_additions_and_removals_can_be_taken_back(spark):
    rows, folder = made_up_rows(), fresh_path(spark, "index")
    first, second = rows[:40], rows[40:]
    index = LineIndex(spark, folder)
    index.add(table(spark, first))
    LineIndex(spark, folder).add(table(spark, second))  # continued from its folder
    assert cleaned(index, table(spark, rows)) == expected(rows)
    index.remove(table(spark, first + [(12345, "unknown")]))
    rest = [r for r in second if r[0] != 3]
    assert cleaned(index, table(spark, rest)) == expected(rest)
    index.add(table(spark, first))
    again = first + rest
    assert cleaned(index, table(spark, again)) == expected(again)


def test_empty_table(spark):
    index = LineIndex(spark, fresh_path(spark, "index"))
    index.add(spark.createDataFrame([], SCHEMA))
    assert index.clean(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("expected_keys", [10, 4000, 100_000])
def test_cuckoo_filter_knows_its_keys(expected_keys):
    keys = np.random.default_rng(1).integers(0, 2**63, 60_000).astype(np.uint64)
    known = CuckooFilter(expected_keys)
    known.add(keys[:20_000])
    known.add(keys[20_000:40_000])
    known = CuckooFilter(table=known.to_bytes(), buckets=known.buckets)
    assert known.contains(keys[:40_000]).all()
    known.remove(keys[:20_000])
    assert known.contains(keys[20_000:40_000]).all()
    if expected_keys > 1000:
        assert known.contains(keys[:20_000]).mean() < 0.02 and known.contains(keys[40_000:]).mean() < 0.02
    with pytest.raises(KeyError):
        CuckooFilter(10).remove(keys[:1])
