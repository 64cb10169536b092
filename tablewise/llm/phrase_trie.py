"""Phrase counts in bounded memory: a shallow trie over word ids with hash containers below it."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd

# Entries of a container before it bursts, and the containers it bursts into.
BURST, CHILDREN = 65_536, 16
# Entries of the whole trie before subtrees are spilled; each takes some 150 bytes.
MOST_ENTRIES = 500_000


class PhraseTrie:
    """Counts phrases given as the ids of their beginning and their end (each all words but one).

    The trie has a node for every beginning.  Below it a hash container counts the ends; one that
    grows too large bursts into several, chosen by the end's id.
    """

    def __init__(self, burst: int = BURST, most: int = MOST_ENTRIES):
        self.burst, self.most, self.entries = burst, most, 0
        self.nodes: dict[int, list[Counter]] = {}

    def add(self, starts: np.ndarray, ends: np.ndarray) -> None:
        order = np.argsort(starts, kind="stable")
        starts, ends = starts[order], ends[order].tolist()
        borders = np.flatnonzero(np.diff(starts, prepend=starts[:1] - 1 if len(starts) else 0)).tolist()
        for first, last in zip(borders, [*borders[1:], len(ends)], strict=True):
            self._count(int(starts[first]), ends[first:last])

    def _count(self, start: int, ends: list[int]) -> None:
        containers = self.nodes.setdefault(start, [Counter()])
        if len(containers) > 1:
            for end in ends:
                child = containers[end % CHILDREN]
                self.entries += end not in child
                child[end] += 1
            return
        before = len(containers[0])
        containers[0].update(ends)
        self.entries += len(containers[0]) - before
        if len(containers[0]) > self.burst:
            children = [Counter() for _ in range(CHILDREN)]
            for end, n in containers[0].items():
                children[end % CHILDREN][end] = n
            self.nodes[start] = children

    def spill(self, everything: bool = False) -> Iterator[pd.DataFrame]:
        """Takes out whole subtrees, the largest first, until the trie is half empty; one sorted run."""
        if not everything and self.entries <= self.most:
            return
        by_size = sorted(self.nodes, key=lambda s: -sum(map(len, self.nodes[s])))
        chosen, left = [], self.entries
        for start in by_size:
            if not everything and 2 * left <= self.most:
                break
            chosen.append(start)
            left -= sum(map(len, self.nodes[start]))
        self.entries = left
        starts, ends, counts = [], [], []
        for start in sorted(chosen):
            for container in self.nodes.pop(start):
                starts.append(np.full(len(container), start, np.int64))
                ends.append(np.fromiter(container.keys(), np.int64, len(container)))
                counts.append(np.fromiter(container.values(), np.int64, len(container)))
        if starts:
            yield pd.DataFrame({"start": np.concatenate(starts), "end": np.concatenate(ends), "n": np.concatenate(counts)})
