"""Toxic documents by compression distance.

Two zstandard dictionaries are built, one of what sets toxic texts apart and one of what ordinary
texts are made of.  A window of text that the toxic dictionary compresses better by a calibrated
number of bytes counts against its document.  The windows cover the whole text: short words are
windows of their own, longer ones are cut into overlapping pieces, whose first also covers inflected
forms.  Compressed lengths are whole bytes, so a window is repeated to make its content outweigh
the format's own bytes.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.llm.samples import held_out, per_class

# Training texts of each class at most (about), and the longest that is used for training.
FIT_ROWS = 3000
FIT_CHARS = 20_000
# Scripts that leave no space between words (Thai to Khmer, kana, Han) have windows of few letters at
# every place; in others a window starts every few letters of a word.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\U00020000-\U0003ffff"
RUN = re.compile(rf"([{UNSPACED}]+)|[^\s{UNSPACED}]+")
WINDOW, STEP = 8, 4
UNSPACED_WINDOW, UNSPACED_STEP = 3, 1
REPEATS = 6
# A toxic window is this many times more frequent in toxic texts, and in so many of them, also as a
# share: among many texts, rare windows are toxic by chance.
CONTRAST = 20
SUPPORT = 4
SUPPORT_SHARE = 0.02
REMEMBERED_WINDOWS = 500_000


def windows(text: str) -> list[str]:
    """Windows that together hold every letter of a text, in lower case."""
    found = []
    for run in RUN.finditer(text.lower()):
        size, step = (UNSPACED_WINDOW, UNSPACED_STEP) if run[1] else (WINDOW, STEP)
        letters = run[0]
        if len(letters) > size:
            found += [letters[i:i + size] for i in range(0, len(letters) - size, step)]
        found.append(letters[-size:])
    return found


def _repeated(window: str) -> bytes:
    return ((window + " ") * REPEATS).encode("utf-8", "replace")


def _compressor(windows: list[str]) -> zstandard.ZstdCompressor:
    content = b"".join(map(_repeated, windows)) or b" " * 8
    return zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
        compression_params=zstandard.ZstdCompressionParameters.from_level(9, min_match=4))


@dataclass
class ToxicityModel:
    """Windows of both dictionaries, least important first, and the calibrated thresholds."""

    toxic: list[str]
    ordinary: list[str]
    gain: int = 4
    cut: float = 0.1

    def __post_init__(self):
        self._gains: dict[str, int] = {}
        self._pair = None

    def __getstate__(self):  # compressors are made where they are used
        return {**self.__dict__, "_gains": {}, "_pair": None}

    def gain_of(self, window: str) -> int:
        """Bytes that the toxic dictionary saves on a window against the ordinary one."""
        if window not in self._gains:
            if self._pair is None:
                self._pair = _compressor(self.ordinary), _compressor(self.toxic)
            if len(self._gains) >= REMEMBERED_WINDOWS:
                self._gains.clear()
            ordinary, toxic = (len(c.compress(_repeated(window))) for c in self._pair)
            self._gains[window] = ordinary - toxic
        return self._gains[window]

    def gains(self, text: str) -> list[int]:
        """What the toxic dictionary saves on each window of a text."""
        return [self.gain_of(w) for w in windows(text)]

    @staticmethod
    def density(hits: int, windows: int) -> float:
        """Toxic windows against the root of the text's length, as chance hits grow with it."""
        return hits / (windows + 100) ** 0.5

    def score(self, text: str) -> float:
        """0 without toxic windows, 0.5 at the calibrated density, towards 1 above it."""
        gains = self.gains(text)
        density = self.density(sum(g >= self.gain for g in gains), len(gains))
        return density / (density + self.cut)


def fit(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Builds the dictionaries and chooses the thresholds with the fewest errors.

    Without texts of both classes every text scores 0.
    """
    counts, sizes = (Counter(), Counter()), Counter(toxic)
    for text, label in zip(texts, toxic, strict=True):
        counts[label].update(set(windows(text)))
    apart = [w for w, n in counts[1].items()
             if n >= max(SUPPORT, SUPPORT_SHARE * sizes[1]) and n * max(1, sizes[0]) > CONTRAST * (counts[0][w] + 0.5) * sizes[1]]
    apart.sort(key=lambda w: (counts[1][w], w))
    common = sorted(counts[0], key=lambda w: (-counts[0][w], w))[:len(apart) + 200][::-1]
    model = ToxicityModel(apart, common)
    if not apart:
        return model
    labels, best = np.array(toxic), None
    gains = [np.array(model.gains(t), int) for t in texts]
    for gain in range(2, 8):
        density = np.array([model.density((g >= gain).sum(), len(g)) for g in gains])
        levels = np.unique(density)
        for low, high in zip(levels[:-1], levels[1:], strict=True):
            cut = (low + high) / 2
            errors = int(((density > cut) != labels).sum())
            if best is None or (errors, low - high) < best[:2]:
                best = errors, low - high, gain, cut
    if best:
        model.gain, model.cut = best[2:]
    return model


def fit_on(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
           label: str = "toxic") -> ToxicityModel:
    """Fits on a bounded sample of the labelled rows outside the test fold."""
    sample = per_class(labels.select(key, label).where(~held_out(key)).dropDuplicates([key]), label, key, FIT_ROWS)
    rows = (docs.select(key, text).where(F.length(text) <= FIT_CHARS)
            .join(F.broadcast(sample), key)  # a few thousand rows by construction
            .orderBy(key, text).select(text, label).toPandas())
    return fit(rows[text].tolist(), rows[label].astype(int).tolist())


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of a text column from 0 to 1; null counts as empty and scores 0."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t or "") for t in texts], dtype=float)

    return score(text)
