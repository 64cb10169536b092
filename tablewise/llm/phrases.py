"""Collocations: phrases whose words occur together more often than their parts explain.

Phrases are counted length by length.  A phrase can only be frequent if it is made of two frequent
ones, its words but the last and its words but the first, so each pass counts just those.  Tasks
count in a burst trie (``phrase_trie``) and spill whole subtrees as sorted runs, which Spark merges
by phrase.  Frequent phrases of one length reach the next pass as a bitmap of bounded size, which
may let some too many through but never too few; counts and results are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from pyspark.sql.window import Window

from tablewise.llm.batches import blocks, smaller_batches
from tablewise.llm.phrase_trie import MOST_ENTRIES, PhraseTrie
from tablewise.llm.shingles import BASE, mixed, word_hashes
from tablewise.session import materialize

# Phrases do not cross these; words are what lies between them, spaces and tabs.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
SEPARATORS = b" \t" + PIECE_ENDS
UNKNOWN = "und"
# Bits of the bitmap for each frequent phrase, and its largest size (32 MB).
BITS_PER_PHRASE, MOST_BITS = 64, 1 << 28


@lru_cache(maxsize=10_000)
def _language_number(lang: str) -> int:
    return int.from_bytes(blake2b(lang.encode("utf-8", "surrogatepass"), digest_size=8).digest())


def combined(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The id of every phrase from the ids of its words but the last and its words but the first."""
    return mixed(starts.astype(np.uint64, copy=False) * np.uint64(BASE) + ends.astype(np.uint64, copy=False))


class WordBlock:
    """The words of some texts: an id for each word in its language, and the piece it lies in."""

    def __init__(self, langs: list[str], texts: list[str]):
        encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
        self.raw = b"\n".join([*encoded, b""]).lower()
        codes = np.frombuffer(self.raw, np.uint8)
        self.first, ids = word_hashes(codes, SEPARATORS)
        counts = np.diff(np.searchsorted(self.first, np.cumsum([len(e) + 1 for e in encoded])), prepend=0)
        self.langs = np.repeat(np.arange(len(langs)), counts)
        self.ids = mixed(ids + np.repeat(np.array([_language_number(x) for x in langs], np.uint64), counts))
        self.pieces = np.searchsorted(np.flatnonzero(np.isin(np.arange(256), list(PIECE_ENDS))[codes]), self.first)

    def word(self, at: int) -> str:
        end = start = int(self.first[at])
        while self.raw[end] not in SEPARATORS:
            end += 1
        return self.raw[start:end].decode("utf-8", "surrogatepass")


def word_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list[str], WordBlock]]:
    for batch in batches:
        langs, done = batch["lang"].fillna(UNKNOWN).tolist(), 0
        for texts in blocks(batch["text"]):
            own = langs[done:done + len(texts)]
            done += len(texts)
            yield own, WordBlock(own, texts)


def count_words(docs: DataFrame) -> DataFrame:
    """``lang, id, word, n`` for every word; a language's total has neither id nor word."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, words, totals = Counter(), {}, Counter()

        def run() -> pd.DataFrame:
            rows = [(*words[i], i, n) for i, n in counts.items()]
            counts.clear()
            words.clear()
            return pd.DataFrame(rows, columns=["lang", "word", "id", "n"])

        for langs, block in word_blocks(batches):
            found, at, n = np.unique(block.ids.view(np.int64), return_index=True, return_counts=True)
            for i, place, times in zip(found.tolist(), at.tolist(), n.tolist(), strict=True):
                if i not in words:
                    words[i] = (langs[block.langs[place]], block.word(place))
                counts[i] += times
            for text, times in enumerate(np.bincount(block.langs, minlength=len(langs)).tolist()):
                totals[langs[text]] += times
            if len(counts) > MOST_ENTRIES // 2:
                yield run()
        yield run()
        yield pd.DataFrame([(lang, None, None, n) for lang, n in totals.items()], columns=["lang", "word", "id", "n"])

    return (docs.mapInPandas(count, "lang string, word string, id long, n long")
            .groupBy("lang", "word", "id").agg(F.sum("n").alias("n")))


def bitmap(frequent: DataFrame) -> np.ndarray:
    """A bit for every id of the table, at the id modulo the number of bits."""
    wanted = max(1 << 16, frequent.count() * BITS_PER_PHRASE)
    bits = min(MOST_BITS, 1 << int(wanted - 1).bit_length())
    parts = (frequent.groupBy(F.expr(f"shiftright(id & {bits - 1}L, 6)").alias("at"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(id & 63L as int))")).alias("bits")).toPandas())
    whole = np.zeros(bits // 64, np.uint64)
    whole[parts["at"].to_numpy(np.int64)] = parts["bits"].to_numpy(np.int64).view(np.uint64)
    return whole


def marked(ids: np.ndarray, bits: np.ndarray) -> np.ndarray:
    at = ids & np.uint64(len(bits) * 64 - 1)
    return (bits[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def count_phrases(docs: DataFrame, length: int, shorter: DataFrame) -> DataFrame:
    """``start, end, n`` for phrases of ``length`` words whose two shorter parts may be frequent."""
    known = docs.sparkSession.sparkContext.broadcast(bitmap(shorter))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie = PhraseTrie()
        for _, block in word_blocks(batches):
            ids = block.ids
            for _ in range(length - 2):
                ids = combined(ids[:-1], ids[1:])
            last = len(block.ids) - length + 1
            if last < 1:
                continue
            good = marked(ids, known.value)
            at = np.flatnonzero(good[:last] & good[1:last + 1] & (block.pieces[:last] == block.pieces[length - 1:]))
            trie.add(ids[at].view(np.int64), ids[at + 1].view(np.int64))
            yield from trie.spill()
        yield from trie.spill(everything=True)

    return (docs.mapInPandas(count, "start long, end long, n long")
            .groupBy("start", "end").agg(F.sum("n").alias("n")))


@F.pandas_udf(LongType())
def _phrase_id(starts: pd.Series, ends: pd.Series) -> pd.Series:
    return pd.Series(combined(starts.to_numpy(np.int64).view(np.uint64), ends.to_numpy(np.int64).view(np.uint64)).view(np.int64))


def frequent_phrases(docs: DataFrame, longest: int, least: int) -> tuple[DataFrame, list[DataFrame]]:
    """Word totals of the languages, and for each length the phrases found ``least`` times or more.

    ``lefts`` and ``rights`` hold the counts of both parts for every cut of a phrase.
    """
    spark = docs.sparkSession
    words = materialize(count_words(docs).where(f"word is null or n >= {least}"), spark, "frequent_words")
    none = F.array().cast("array<bigint>")
    tables = [words.where("word is not null").select(
        "id", "lang", F.col("n").alias("a"), F.col("word").alias("phrase"), F.col("word").alias("last"),
        none.alias("lefts"), none.alias("rights"))]
    for length in range(2, longest + 1):
        shorter = tables[-1]
        if not shorter.take(1):
            break
        counted = count_phrases(docs, length, shorter).where(F.col("n") >= least)
        start = shorter.select(F.col("id").alias("start"), "lang", F.col("phrase").alias("_most"), "lefts", F.col("a").alias("_left"))
        end = shorter.select(F.col("id").alias("end"), "last", "rights", F.col("a").alias("_right"))
        tables.append(materialize(counted.join(start, "start").join(end, "end").select(
            _phrase_id("start", "end").alias("id"), "start", "end", "lang", F.col("n").alias("a"),
            F.concat_ws(" ", "_most", "last").alias("phrase"), "last",
            F.concat("lefts", F.array("_left")).alias("lefts"), F.concat(F.array("_right"), "rights").alias("rights")),
            spark, f"phrases_{length}"))
    return words.where("word is null").select("lang", "n"), tables[1:]


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of every language: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` has ``lang`` (null counts as ``und``) and ``text``; A-Z count as lower case.  A phrase
    of 2 to ``longest`` words found ``a >= least`` times is cut in two so that the score
    floor(1000 * a * n / (l * r)) is least, earlier cuts first; ``l`` and ``r`` count its parts and
    ``n`` the words of the language.  A phrase that never occurs without a longer frequent one is
    left out.  Ties in score go to the more frequent phrase, then to the first in byte order.
    Null and empty texts have no phrases; repeated rows count each time; other columns are ignored.
    """
    smaller_batches(docs.sparkSession)
    return ranked(*frequent_phrases(docs.select("lang", "text"), longest, least), top)


def ranked(totals: DataFrame, tables: list[DataFrame], top: int) -> DataFrame:
    """Scores frequent phrases (see ``frequent_phrases``) and keeps the best of every language."""
    columns = ["id", "lang", "phrase", "a", "lefts", "rights"]
    none = totals.sparkSession.createDataFrame(
        [], "id long, lang string, phrase string, a long, lefts array<bigint>, rights array<bigint>")
    phrases, covered = none, none.select("id")
    for table in tables:
        phrases = phrases.union(table.select(columns))
        covered = covered.union(table.where("a = element_at(lefts, -1)").select("start")).union(
            table.where("a = rights[0]").select("end"))
    # Products reach beyond 64 bits, so they are decimals; their integer quotient is exact.
    cuts = F.expr("""array_min(transform(lefts, (l, i) -> struct(
        (cast(a as decimal(17, 0)) * cast(n as decimal(17, 0)) * cast(1000 as decimal(4, 0)))
         div (cast(l as decimal(17, 0)) * cast(rights[i] as decimal(17, 0))) as score, i as cut, l as l, rights[i] as r)))""")
    scored = (phrases.join(covered.distinct(), "id", "left_anti").join(totals, "lang")
              .withColumn("_cut", cuts).select("lang", "phrase", "a", "_cut.l", "_cut.r", "n", "_cut.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
