"""Sets of word n-grams as sorted 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from functools import lru_cache
from hashlib import blake2b

import numpy as np

WHITE_SPACE = b" \t\n\x0b\x0c\r"
BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 2**64)
# Bytes hashed at once; numpy work takes some tens of bytes for each.
PIECE_BYTES = 200_000


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    """A random-looking 64-bit value for every byte."""
    return np.array([int.from_bytes(blake2b(bytes([b]), digest_size=8).digest()) for b in range(256)], np.uint64)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all others."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        values = (values ^ (values >> np.uint64(32))) * np.uint64(factor)
    return values ^ (values >> np.uint64(32))


def word_hashes(raw: np.ndarray, separators: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a byte string start, and a 64-bit hash of each; the last byte is a separator.

    Hashing goes piece by piece, so memory follows the number of words and not of bytes.
    """
    edges = np.flatnonzero(np.diff(np.isin(np.arange(256), list(separators))[raw], prepend=True))
    first, last = edges[::2], edges[1::2]
    hashes = np.empty(len(first), np.uint64)
    done = 0
    while done < len(first):
        origin = first[done]
        end = max(done + 1, int(np.searchsorted(last, origin + PIECE_BYTES)))
        piece = raw[origin:last[end - 1]]
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_byte_values()[piece] * _powers(BASE, len(piece)), out=total[1:])
        starts, ends = first[done:end] - origin, last[done:end] - origin
        hashes[done:end] = mixed((total[ends] - total[starts]) * _powers(BASE_INVERSE, len(piece))[starts])
        done = end
    return first, hashes


def shingle_sets(texts: list[str], width: int = 5) -> list[np.ndarray]:
    """The distinct n-grams of every text, sorted.

    Words are separated by ASCII white space and compared with A-Z in lower case.  A text of
    fewer words than ``width`` has its whole sequence as its one n-gram, one without words none.
    """
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    raw = np.frombuffer(b"\n".join([*encoded, b""]).lower(), np.uint8)
    first, words = word_hashes(raw)  # a separator follows every text, so every word ends
    if not len(first):
        return [np.empty(0, np.uint64) for _ in texts]
    ends = np.searchsorted(first, np.cumsum([len(e) + 1 for e in encoded]))
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    grams = np.zeros(len(words), np.uint64)
    for i in range(width):
        grams = grams * np.uint64(BASE) + padded[i:len(words) + i]
    grams = mixed(grams)
    sets, start = [], 0
    for end in ends.tolist():
        if end - start >= width:
            found = np.sort(grams[start:end - width + 1])
            sets.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        elif end > start:
            sets.append(np.array([int.from_bytes(blake2b(words[start:end].tobytes(), digest_size=8).digest())], np.uint64))
        else:
            sets.append(np.empty(0, np.uint64))
        start = end
    return sets


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Number of values in both of two sorted sets."""
    both = np.sort(np.concatenate([a, b]), kind="stable")
    return int((both[1:] == both[:-1]).sum())
