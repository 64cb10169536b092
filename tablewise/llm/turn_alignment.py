"""Cheapest repair of a sequence of turns to the grammar ``(s?(ua)+)?``, by edit distance.

Turns are given as one letter each: ``s u a`` for the first letter of the role, ``x`` for any
other and ``e`` for an empty role, in upper case if the text is cut off, and ``-`` for turns that
must go.  Edits are written D(elete), I(nsert), K(eep) and R(erole).
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1
NEVER = 10**8
# What has been written so far: nothing, the system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (START, ASSISTANT)


def incumbent(turns: str) -> int:
    """The cost of one valid repair: roles are changed in turn, and a last answer is added."""
    cost, expected = 0, "u"
    for i, turn in enumerate(turns):
        if turn == "-":
            cost += DELETE
        elif turn in "eE":
            cost += turn == "E"
        elif not (turn in "sS" and i == 0):
            cost += REROLE * (turn.lower() != expected) + turn.isupper()
            expected = "a" if expected == "u" else "u"
        else:
            cost += turn.isupper()
    return cost + 2 * INSERT


class Alignment:
    """Turns against every length of an alternating string that ends in ``last``.

    ``rest[i, m]`` is the least cost of bringing the turns from ``i`` on to the last ``m`` letters;
    in ``before`` the system turn is still to come.  One table serves all lengths, since shorter
    strings are ends of longer ones.  Cells off the diagonal by more than ``bound`` pays for
    (Ukkonen's band) are left out.  ``open_end`` allows insertions after the last turn.
    """

    def __init__(self, turns: str, last: str, bound: int, open_end: bool):
        self.turns, self.last, n = turns, last, len(turns)
        longest = n + bound // INSERT
        letters = np.arange(longest + 1)
        self.rest = np.full((n + 1, longest + 1), NEVER, np.int64)
        self.before = np.full((n + 1, longest + 1), NEVER, np.int64)
        self.rest[n, :bound // INSERT + 1] = INSERT * letters[:bound // INSERT + 1] if open_end else NEVER
        self.rest[n, 0] = 0
        free = "e" in turns.lower()
        for i in range(n - 1, -1, -1):
            left = n - i
            low, high = 0 if free else max(0, left - 1 - bound // DELETE), left + bound // INSERT + 1
            after, turn, cut = self.rest[i + 1], turns[i], int(turns[i].isupper())
            best = after[low:high] + DELETE
            until = self.before[i + 1, low:high] + DELETE
            if turn in "eE":
                best, until = np.minimum(best, after[low:high] + cut), np.minimum(until, self.before[i + 1, low:high] + cut)
            if turn in "sS":
                until = np.minimum(until, after[low:high] + cut)
            if turn != "-":
                own = self._places(turn.lower(), letters[low:high])
                first = max(low, 1)
                best[first - low:] = np.minimum(best[first - low:], after[first - 1:high - 1] + cut + REROLE * ~own[first - low:])
            steps = INSERT * letters[low:high]
            self.rest[i, low:high] = np.minimum.accumulate(best - steps) + steps
            self.before[i, low:high] = until

    def _places(self, role: str, left: np.ndarray | int) -> np.ndarray | bool:
        """Whether the first of the last ``left`` letters is ``role``."""
        return (left % 2 == 1) == (role == self.last) if role in "ua" else left < 0

    def audit(self, length: int, system: bool) -> str:
        """The first in ASCII order of the cheapest edits to a target, read off forwards."""
        i, m, edits, turns = 0, length, [], self.turns
        while i < len(turns) or m or system:
            table = self.before if system else self.rest
            cost = table[i, m]
            if i < len(turns) and table[i + 1, m] + DELETE == cost:
                i, edit = i + 1, "D"
            elif not system and m and self.rest[i, m - 1] + INSERT == cost:
                m, edit = m - 1, "I"
            else:
                turn, cut = turns[i], int(turns[i].isupper())
                edit = "K"
                if turn in "eE" and table[i + 1, m] + cut == cost:
                    pass
                elif system:
                    system = False
                else:
                    edit = "K" if self._places(turn.lower(), m) else "R"
                    m -= 1
                i += 1
            edits.append(edit)
        return "".join(edits)


def align(turns: str, entries: tuple[int, ...], exits: tuple[int, ...], bound: int, open_end: bool) -> dict:
    """``(cost, audit)`` of the best repair for every pair of states before and after the turns."""
    found = {}

    def offer(pair: tuple[int, int], costs: np.ndarray, lengths: np.ndarray, table: Alignment, system: bool) -> None:
        least = costs[lengths].min(initial=NEVER)
        if least < NEVER and least <= found.get(pair, (NEVER,))[0]:
            audits = [table.audit(int(m), system) for m in lengths[costs[lengths] == least]]
            found[pair] = min([(int(least), min(audits)), *([found[pair]] if pair in found else [])])

    for last, leaving in (("a", ASSISTANT), ("u", USER)):
        if leaving not in exits and last == "u":
            continue
        table = Alignment(turns, last, bound, open_end)
        every = np.arange(table.rest.shape[1])
        for entry in entries:
            first = "a" if entry == USER else "u"
            fitting = every[1:][[table._places(first, int(m)) for m in every[1:]]]
            if leaving in exits:
                offer((entry, leaving), table.rest[0], fitting, table, False)
            if last == "a" and entry in exits:
                offer((entry, entry), table.rest[0], every[:1], table, False)
            if entry == START:
                fitting = every[1:][[table._places("u", int(m)) for m in every[1:]]]
                if leaving in exits:
                    offer((entry, leaving), table.before[0], fitting, table, True)
                if last == "a" and SYSTEM in exits:
                    offer((entry, SYSTEM), table.before[0], every[:1], table, True)
    return found


@lru_cache(maxsize=100_000)
def repair_block(turns: str) -> tuple[int, str]:
    """Cost and audit of the best repair of a short conversation."""
    return min(align(turns, (START,), COMPLETE, incumbent(turns), True).values())


def repair(blocks: list[str]) -> tuple[int, str]:
    """Cost and audit of the best repair of a conversation given in blocks of turns.

    Blocks are aligned between all states that can lie at their borders, and the best way
    through them is kept for each state.  Insertions belong to the block of the turn that
    follows them, so no audit of a block begins another one and their order decides the whole.
    """
    if len(blocks) == 1:
        return repair_block(blocks[0])
    ways = {START: (0, [])}
    for number, turns in enumerate(blocks):
        last = number == len(blocks) - 1
        steps = align(turns, tuple(ways), COMPLETE if last else (START, SYSTEM, USER, ASSISTANT),
                      DELETE * len(turns) + 2 * INSERT, last)
        reached = {}
        for (entry, leaving), (cost, audit) in steps.items():
            way = (ways[entry][0] + cost, [*ways[entry][1], audit])
            reached[leaving] = min(way, reached.get(leaving, (NEVER * len(blocks), [])))
        ways = reached
    cost, audits = min(ways.values())
    return cost, "".join(audits)
