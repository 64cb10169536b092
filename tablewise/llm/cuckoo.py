"""A cuckoo filter over 64-bit keys: membership that can also be taken back."""

from __future__ import annotations

import numpy as np

from tablewise.llm.shingles import mixed

SLOTS = 4
# Rounds of moving marks to their other bucket before a further layer is opened.
ROUNDS = 64
# Share of the slots that is filled before moving marks becomes slow.
LOAD = 0.85


class CuckooFilter:
    """Marks of keys in buckets of four; a key's mark lies in one of two buckets.

    ``contains`` is true for every key added and not removed, and for a few others (about one
    in 8,000 for each layer).  When the buckets are full, a layer of the same size is added, so
    no key is ever refused.  Add each distinct key once and remove only keys that were added.
    """

    def __init__(self, expected: int = 1024, table: bytes | None = None, buckets: int | None = None):
        self.buckets = buckets or 1 << max(4, int(np.ceil(np.log2(max(1, expected) / SLOTS / LOAD))))
        stored = np.frombuffer(table, np.uint16).copy() if table else np.zeros(self.buckets * SLOTS, np.uint16)
        self.layers = stored.reshape(-1, self.buckets, SLOTS)

    def to_bytes(self) -> bytes:
        return self.layers.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        spread = mixed(keys.astype(np.uint64, copy=False))
        marks = (spread >> np.uint64(48)).astype(np.uint16)
        return np.maximum(marks, 1), (spread & np.uint64(self.buckets - 1)).astype(np.int64)

    def _other(self, marks: np.ndarray, homes: np.ndarray) -> np.ndarray:
        """The second bucket of a mark; applied twice it leads back to the first."""
        return homes ^ (mixed(marks.astype(np.uint64)) & np.uint64(self.buckets - 1)).astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        marks, homes = self._places(keys)
        found = np.zeros(len(marks), bool)
        for layer in self.layers:
            for places in (homes, self._other(marks, homes)):
                found |= (layer[places] == marks[:, None]).any(axis=1)
        return found

    def add(self, keys: np.ndarray) -> None:
        marks, homes = self._places(keys)
        layer = len(self.layers) - 1
        while True:
            marks, homes = self._fill(self.layers[layer], marks, homes)
            if not len(marks):
                return
            self.layers = np.concatenate([self.layers, np.zeros((1, self.buckets, SLOTS), np.uint16)])
            layer += 1

    def _fill(self, table: np.ndarray, marks: np.ndarray, homes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places as many marks as possible; returns those left over, with a bucket of each."""
        for turn in range(ROUNDS):
            if not len(marks):
                break
            order = np.argsort(homes, kind="stable")
            marks, homes = marks[order], homes[order]
            rank = np.arange(len(homes)) - np.searchsorted(homes, homes)
            free = table[homes] == 0
            room = free.sum(axis=1)
            fits = np.flatnonzero(rank < room)
            slots = np.argsort(~free[fits], axis=1, kind="stable")[np.arange(len(fits)), rank[fits]]
            table[homes[fits], slots] = marks[fits]
            # One mark left over in each bucket takes a slot there; its former mark moves on.
            pushes = np.flatnonzero(rank == room)
            slot = turn % SLOTS
            pushed = table[homes[pushes], slot]
            table[homes[pushes], slot] = marks[pushes]
            marks[pushes] = pushed
            left = rank >= room
            marks, homes = marks[left], homes[left]
            homes = self._other(marks, homes)
        return marks, homes

    def remove(self, keys: np.ndarray) -> None:
        marks, homes = self._places(keys)
        flat = self.layers.reshape(-1)
        while len(marks):
            at = np.full(len(marks), -1, np.int64)
            for number in range(len(self.layers)):
                for places in (homes, self._other(marks, homes)):
                    same = self.layers[number][places] == marks[:, None]
                    hit = same.any(axis=1) & (at < 0)
                    at[hit] = ((number * self.buckets + places[hit]) * SLOTS + same[hit].argmax(axis=1))
            if (at < 0).any():
                raise KeyError("a key to be removed was never added")
            _, first = np.unique(at, return_index=True)
            flat[at[first]] = 0
            later = np.ones(len(marks), bool)  # equal marks of different keys go one at a time
            later[first] = False
            marks, homes = marks[later], homes[later]
