"""Collocations against a plain count of all phrases.  All texts are made up."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tablewise.llm import phrase_trie, phrases


def expected(rows, least, top, longest=5):
    """All phrases counted and scored as they are defined."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang, *words[i:i + size]) for i in range(len(words) - size + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    covered = {(p[0], *p[i:j]) for p, a in frequent.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
               if j - i < len(p) - 1 and a >= counts[(p[0], *p[i:j])]}
    scored = {}
    for p, a in frequent.items():
        if p not in covered:
            n = totals[p[0]]
            cuts = [(counts[p[:k + 1]], counts[(p[0], *p[k + 1:])]) for k in range(1, len(p) - 1)]
            left, right = min(cuts, key=lambda c: 1000 * a * n // (c[0] * c[1]))
            scored.setdefault(p[0], []).append((-(1000 * a * n // (left * right)), -a, " ".join(p[1:]).encode(), left, right, n))
    return sorted((lang, rank, text.decode(), -a, left, right, n, -score) for lang, found in scored.items()
                  for rank, (score, a, text, left, right, n) in enumerate(sorted(found)[:top], 1))


def made_up_rows(n=300):
    rng = random.Random(4)
    words = ["the", "The", "of", "city", "new", "york", "École", "école", "漢字", "a b", "x-1", "it's"]
    rows = []
    for i in range(n):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\n"]) for _ in range(rng.randint(1, 60)))
        rows.append((rng.choice(["aa", "bb", None]), text + rng.choice(["", "once upon a time there was", "to be or not"])))
    return rows + [("aa", None), ("bb", ""), (None, " \n. "), ("cc", "once"), ("aa", "of the city " * 3000)]


@pytest.mark.parametrize("least, top", [(5, 2000), (12, 7)])
def test_collocations_equal_a_plain_count(spark, least, top):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "lang string, text string, phrase string, n int").repartition(4)
    found = phrases.collocations(docs, least=least, top=top)
    assert sorted(map(tuple, found.collect())) == expected(rows, least, top)


def test_trie_counts_through_bursts_and_spills():
    rng = np.random.default_rng(5)
    starts, ends = rng.integers(-30, 30, 20_000), rng.integers(-500, 500, 20_000)
    trie, counts = phrase_trie.PhraseTrie(burst=50, most=2_000), Counter()
    for i in range(0, 20_000, 1_000):
        trie.add(starts[i:i + 1_000], ends[i:i + 1_000])
        for run in [*trie.spill(), *(trie.spill(everything=True) if i == 19_000 else [])]:
            assert run["start"].is_monotonic_increasing
            for start, end, n in run.itertuples(index=False):
                counts[start, end] += n
        assert trie.entries == sum(len(c) for node in trie.nodes.values() for c in node) <= 2_000
    assert counts == Counter(zip(starts.tolist(), ends.tolist(), strict=True))


def test_scores_beyond_64_bits(spark):
    row = [(1, "aa", "x y", 4 * 10**12, [4 * 10**12], [5 * 10**12])]
    table = spark.createDataFrame(row, "id long, lang string, phrase string, a long, lefts array<bigint>, rights array<bigint>")
    table = table.selectExpr("*", "-1L as start", "-1L as end")
    totals = spark.createDataFrame([("aa", 9 * 10**15)], "lang string, n long")
    found = phrases.ranked(totals, [table], 10).first()
    assert found.score == 1000 * 9 * 10**15 // (5 * 10**12)


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
