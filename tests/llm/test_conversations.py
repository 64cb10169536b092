"""Conversation repair against exhaustive search.  All turns are made up."""

import heapq
import itertools
import random
from hashlib import sha256

import pytest

from tablewise.llm import conversations
from tablewise.llm.turn_alignment import repair, repair_block

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def exhaustive(turns):
    """Cheapest edits by trying them in order of cost and letters."""
    queue, settled = [(0, "", 0, "")], {}
    while queue:
        cost, edits, i, state = heapq.heappop(queue)
        if i == len(turns) and state in ("", "a"):
            return cost, edits
        if settled.setdefault((i, state), cost) < cost:
            continue
        turn = turns[i] if i < len(turns) else None
        ways = [(2, "I", i, r) for r in "ua"]
        if turn:
            cut = turn.isupper()
            heapq.heappush(queue, (cost + 3, edits + "D", i + 1, state))
            if turn in "eE":
                heapq.heappush(queue, (cost + cut, edits + "K", i + 1, state))
            if turn != "-":
                ways += [(cut, "K", i + 1, turn.lower())] + [(2 + cut, "R", i + 1, r) for r in "ua" if r != turn.lower()]
        for more, edit, j, role in ways:
            if (state, role) in NEXT:
                heapq.heappush(queue, (cost + more, edits + edit, j, NEXT[state, role]))
    return None


@pytest.mark.parametrize("size", range(4))
def test_short_conversations(size):
    for turns in map("".join, itertools.product("suaxe-SUAE", repeat=size)):
        assert repair_block(turns) == exhaustive(turns)


def test_blocks_give_the_same_repair():
    rng = random.Random(1)
    for _ in range(500):
        turns = "".join(rng.choices(rng.choice(["suaxe-SUAXE", "uuaa-UAs"]), k=rng.randint(3, 9)))
        width = rng.randint(1, 4)
        assert repair([turns[i:i + width] for i in range(0, len(turns), width)]) == repair_block(turns) == exhaustive(turns)


def expected(rows):
    """Faults and repaired text of one conversation, turn by turn."""
    rows = sorted(((t, r or " ", x or " ") if x is None or r is None else (t, r, x) for t, r, x in rows),
                  key=lambda row: (row[0] is not None, row[0] or 0, row[1]))
    seen, letters, counts = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        bare = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        letter = role[0] if role[:1] in ("s", "u", "a") and role else "x" if role else "e"
        letters += "-" if fault in ("blank", "duplicate") else letter.upper() if fault else letter
        if fault:
            counts[fault] += 1
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, edits = exhaustive(letters)
    written, i, expect = [], 0, 0
    for edit in edits:
        role, text = (None, "") if edit == "I" else rows[i][1:]
        i += edit != "I"
        if edit != "D":
            written.append(f"{role if edit == 'K' else ('user', 'assistant')[expect]}:{text}")
            expect ^= edit != "K" or role[:1] in ("u", "a") and role != ""
    return (gaps, *counts.values(), illegal, cost, edits), sha256("\n".join(written).encode()).hexdigest()


def test_repaired_conversations_equal_a_plain_computation(many_ranges):
    spark, rng, table = many_ranges, random.Random(2), {}
    for conv in range(150):
        turns = [(t, rng.choice(["user", "assistant", "assistant", "system", "tool", "", None]) if rng.random() < 0.3
                  else ("user", "assistant")[t % 2], f"Turn {t} of {conv}" + rng.choice([".", "!", " ?\n", ""]))
                 for t in range(rng.randint(1, 7)) if rng.random() < 0.9]
        turns += [(t, r, x) for t, r, x in turns if rng.random() < 0.1] + [(None, "user", " ")] * (rng.random() < 0.1)
        turns += [(20, "user", None)] * (rng.random() < 0.1) + [(21, "user", "\t\n")] * (rng.random() < 0.1)
        if turns:
            table[conv] = turns
    table[500] = [(t, ("user", "assistant")[t % 2 if t % 5 else 0], f"Turn {t % 90}.") for t in range(40)]
    rows = [(c, t, r, x, "clash") for c, turns in table.items() for t, r, x in turns]
    block, conversations.BLOCK_TURNS = conversations.BLOCK_TURNS, 11
    try:
        examined = conversations.examine(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, at string"))
        audits = conversations.audit(examined).cache()
        found = {r.conv_id: tuple(r)[1:8] for r in audits.collect()}
    finally:
        conversations.BLOCK_TURNS = block
    digests = {r.conv_id: r.sha256 for r in conversations.digests(conversations.repaired(examined, audits)).collect()}
    empty = sha256(b"").hexdigest()
    assert {c: (found[c], digests.get(c, empty)) for c in found} == {c: expected(turns) for c, turns in table.items()}


def test_empty_table(spark):
    examined = conversations.examine(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    audits = conversations.audit(examined)
    assert audits.count() == 0 and conversations.digests(conversations.repaired(examined, audits)).count() == 0
