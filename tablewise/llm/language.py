"""Language of every word by a linear-chain conditional random field, and of whole texts by it.

A word's features are its first and last bytes, all its three-byte pieces and the word itself
(the lexicon); hashed weights score each language.  Learned transitions connect neighbours, and
forward-backward gives every word's probabilities given all words around it, so code-switched
text changes language only where the words call for it.  Chains run over up to ``CHAIN`` words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.llm.batches import blocks
from tablewise.llm.samples import held_out, per_class

# Training texts of each language at most (about), and how many words of each are used.
FIT_ROWS = 400
FIT_WORDS = 400
CHAIN = 64
FEATURE_BITS = 18
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
# White space, digits and ASCII punctuation separate words; every other byte belongs to one.
SEPARATES = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def word_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features of all words of all texts.

    Returns a feature for every byte of the words, where each word starts in it, five rows of
    further features of the words, and how many words each text has.
    """
    encoded = [t.lower().encode("utf-8", "replace") for t in texts]
    raw = np.frombuffer(b"  " + b"  ".join([*encoded, b""]), np.uint8)
    apart = SEPARATES[raw]
    letters = np.where(apart, np.uint8(32), raw).astype(np.uint32)
    edges = np.flatnonzero(np.diff(apart, prepend=True))
    first, last = edges[::2], edges[1::2]
    ends = np.searchsorted(first, 2 + np.cumsum([len(e) + 2 for e in encoded]))
    pieces = letters * np.uint32(65536)
    pieces[1:] += letters[:-1] * np.uint32(256)
    pieces[:-1] += letters[1:]
    by_byte = hashed(pieces, 0)[~apart]
    start, end = (letters[first] * np.uint32(256) + letters[first + 1], letters[last - 2] * np.uint32(256) + letters[last - 1])
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(pieces * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20), dtype=np.uint64)])
    rows = np.stack([hashed((total[last] - total[first]).astype(np.uint32), 1), hashed(start, 2), hashed(end, 3),
                     hashed(start * np.uint32(256) + letters[np.minimum(first + 2, last)], 4),
                     hashed(end * np.uint32(256) + letters[np.maximum(last - 3, first - 1)], 5)])
    lengths = last - first
    return by_byte, np.cumsum(lengths) - lengths, rows, np.diff(ends, prepend=0)


def hashed(values: np.ndarray, kind: int) -> np.ndarray:
    """Places of feature values of one kind in the table of weights."""
    return ((values + np.uint32(kind * 0x3C6EF372 % 2**32)) * np.uint32(2654435761)) >> np.uint32(32 - FEATURE_BITS)


def chains(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Splits runs of words into chains: the place of every word's chain, and its step there."""
    step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    before = np.cumsum(-(-counts // CHAIN)) - -(-counts // CHAIN)
    return np.repeat(before, counts) + step // CHAIN, step % CHAIN


def forward_backward(scores: np.ndarray, moves: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each label, and the weight of what follows each step.

    ``scores``: steps x labels x chains, exponentiated; ``lengths``: steps of each chain.  Steps past a
    chain's end hold ones and have no say in those before.
    """
    ahead, behind = np.empty_like(scores), np.ones_like(scores)
    ahead[0] = scores[0]
    for t in range(1, len(scores)):
        state = (moves.T @ ahead[t - 1]) * scores[t]
        ahead[t] = state / state.sum(axis=0)
    for t in range(len(scores) - 2, -1, -1):
        state = moves @ (behind[t + 1] * scores[t + 1])
        behind[t] = np.where(t + 1 < lengths, state / state.sum(axis=0), 1)
    found = ahead * behind
    return found / found.sum(axis=1, keepdims=True), behind


@dataclass
class LanguageModel:
    """Feature weights (language x feature) and transition weights between languages."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def scores(self, features: tuple) -> np.ndarray:
        """Exponentiated score of every language for every word."""
        by_byte, first, rows, _ = features
        sums = np.stack([np.add.reduceat(w[by_byte], first) + w[rows].sum(axis=0) for w in self.weights])
        return np.exp(np.clip(sums - sums.max(axis=0), -30, 0))

    def word_probabilities(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of the languages for every word, and how many words each text has."""
        features = word_features(texts)
        counts = features[3]
        if not counts.sum() or not self.languages:
            return np.zeros((len(self.languages), 0), np.float32), counts
        chain, step = chains(counts)
        grid = np.ones((CHAIN, len(self.languages), chain[-1] + 1), np.float32)
        grid[step, :, chain] = self.scores(features).T
        return forward_backward(grid, np.exp(self.moves).astype(np.float32), np.bincount(chain))[0][step, :, chain].T, counts

    def identify(self, texts: list[str]) -> list[tuple[str, float]]:
        """Language of most words (by probability) and its share of them."""
        found, counts = self.word_probabilities(texts)
        total = np.concatenate([np.zeros((len(found), 1)), np.cumsum(found, axis=1, dtype=float)], axis=1)
        ends = np.minimum(np.cumsum(counts), found.shape[1])
        shares = ((total[:, ends] - total[:, ends - counts * (found.shape[1] > 0)]) / np.maximum(counts, 1)).T
        out = []
        for text, share in zip(texts, shares, strict=True):
            best = int(share.argmax()) if len(share) else -1
            known = best >= 0 and LETTER.search(text)
            out.append((self.languages[best], float(min(1.0, share[best]))) if known else (UNKNOWN, 0.0))
        return out


def fit(texts: list[str], languages: list[str], rounds: int = 150, seed: int = 5) -> LanguageModel:
    """Trains on texts of one language each, spliced into code-switched chains.

    Follows the gradient of the chains' likelihood: observed minus expected features and moves.
    """
    names = sorted(set(languages))
    k, rng = len(names), np.random.default_rng(seed)
    weights, moves = np.zeros((k, 2**FEATURE_BITS), np.float32), np.zeros((k, k))
    model = LanguageModel(names, weights, moves)
    words = [(w, names.index(name)) for text, name in zip(texts, languages, strict=True)
             if (w := [x for x in regex.split(r"[\s\d!-/:-@\[-`{-~]+", text)[:FIT_WORDS] if x])]
    if k < 2 or not words:
        return model
    squares, move_squares = np.full_like(weights, 1e-3), np.ones((k, k))
    for _ in range(rounds):
        spliced, labels = [], []
        for _ in range(64):
            parts = []
            while len(parts) < CHAIN:
                source, label = words[rng.integers(len(words))]
                start = rng.integers(len(source))
                parts += [(w, label) for w in source[start:start + rng.geometric(1 / 20)]]
            spliced.append(" ".join(w for w, _ in parts[:CHAIN]))
            labels += [label for _, label in parts[:CHAIN]]
        features = by_byte, first, rows, counts = word_features(spliced)
        right, (chain, step) = np.array(labels), chains(counts)
        grid = np.ones((CHAIN, k, len(spliced)))
        grid[step, :, chain] = model.scores(features).T
        change = np.exp(moves)
        found, behind = forward_backward(grid, change, np.bincount(chain))
        # Observed minus expected labels, for every feature of a word.
        error = (np.eye(k)[right] - found[step, :, chain]).T
        lengths = np.diff(first, append=len(by_byte))
        gradient = np.stack([np.bincount(np.concatenate([by_byte, *rows]), np.concatenate([np.repeat(e, lengths), *[e] * len(rows)]),
                                         2**FEATURE_BITS) for e in error])
        squares += gradient**2
        weights += 0.3 * gradient / np.sqrt(squares)
        # The same for moves between neighbours.
        after = behind[1:] * grid[1:]
        pairs = found[:-1, :, None] * change[:, :, None] * after[:, None]
        pairs /= (change[:, :, None] * after[:, None]).sum(axis=2, keepdims=True)
        seen = np.zeros((k, k))
        inside = np.flatnonzero(step[1:] > 0)
        np.add.at(seen, (right[inside], right[inside + 1]), 1)
        slope = seen - pairs.sum(axis=(0, 3))
        move_squares += slope**2
        moves += 0.3 * slope / np.sqrt(move_squares)
    return model


def fit_on(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang") -> LanguageModel:
    """Fits on a bounded sample of the rows with a known language outside the test fold."""
    known = docs.select(key, language).where(F.col(key).isNotNull() & ~held_out(key)).dropDuplicates([key])
    sample = per_class(known, language, key, FIT_ROWS)
    rows = (docs.select(key, F.substring(text, 1, 20 * FIT_WORDS).alias(text)).where(F.col(text).isNotNull())
            .join(F.broadcast(sample), key)  # FIT_ROWS a language by construction
            .orderBy(key, text).select(text, language).toPandas())
    return fit(rows[text].tolist(), rows[language].tolist())


def identified(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score`` for a text column.

    Null, empty and letterless texts are ``und`` with score 0.
    """

    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [x for texts in blocks(batch) for x in model.identify(texts)]
            yield pd.DataFrame(found, columns=["lang", "score"])

    return identify(text)
