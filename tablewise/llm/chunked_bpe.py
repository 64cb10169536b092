"""Byte-level BPE encoding that reuses the encodings of chunks shared between texts.

A rolling hash over the characters cuts each text into chunks, so a passage that recurs in
other texts yields the same chunks there.  Every distinct chunk is encoded once per worker.
A chunk's tokens are only trusted between its first and last fixed boundary -- a place where
white space follows a visible character, which ends a token in any context.  What lies around
a joint of two chunks is encoded again as one piece, from the last fixed boundary before it to
the first one after it, however many chunks away that is; the parts then agree exactly with an
encoding of the whole text.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.llm.batches import blocks, smaller_batches
from tablewise.llm.transducer import byte_symbols

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FIXED_BOUNDARY = regex.compile(r"(?<=\S)(?=\s)")
LAST_FIXED_BOUNDARY = regex.compile(r"(?r)(?<=\S)(?=\s)")
# A chunk ends where the hash of the last 16 characters has this many low zero bits.
CHUNK_BITS = 10
# Characters of remembered chunks per worker; the oldest go first.
REMEMBERED_CHARS = 4_000_000


def chunk_ends(text: str, bits: int = CHUNK_BITS) -> list[int]:
    """Where the chunks of a text end, by a rolling hash over windows of 16 characters."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if len(codes) < 16:
        return [len(codes)]
    hashed = codes * np.uint32(2654435761)
    for width in (1, 2, 4, 8):  # each step doubles the window
        hashed = hashed[width:] * np.uint32(pow(16777619, width, 2**32)) + hashed[:-width]
    found = np.flatnonzero(hashed >> np.uint32(32 - bits) == 0) + 16
    return [*found[found < len(codes)].tolist(), len(codes)]


class ChunkedEncoder:
    """Encodes and decodes texts under a byte-level vocabulary file."""

    def __init__(self, path: str, bits: int = CHUNK_BITS, remembered: int = REMEMBERED_CHARS):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        byte_of = {c: b for b, c in enumerate(byte_symbols())}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"] if t["special"]}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in spec["model"]["vocab"].items()
                 if token not in self.special}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks,
                                          special_tokens=self.special)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.bits, self.remembered = bits, remembered
        self.chunks: dict[str, tuple[str, bytes, str]] = {}
        self.chars = 0

    def _ids(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes() if text else b""

    def _chunk(self, chunk: str) -> tuple[str, bytes, str] | None:
        """Text before the first fixed boundary, token ids up to the last one, text after it."""
        if chunk not in self.chunks:
            first, last = FIXED_BOUNDARY.search(chunk), LAST_FIXED_BOUNDARY.search(chunk)
            if first is None or first.start() == last.start():
                return None
            a, b = first.start(), last.start()
            self.chunks[chunk] = chunk[:a], self._ids(chunk[a:b]), chunk[b:]
            self.chars += len(chunk)
            while self.chars > self.remembered:
                oldest = next(iter(self.chunks))
                self.chars -= len(oldest)
                if oldest == chunk:
                    return self.chunks.pop(oldest)
                del self.chunks[oldest]
        return self.chunks[chunk]

    def _plain(self, text: str) -> Iterator[bytes]:
        start, joint = 0, []
        for end in chunk_ends(text, self.bits):
            chunk = text[start:end]
            start = end
            known = self._chunk(chunk)
            if known is None:
                joint.append(chunk)
                continue
            before, ids, after = known
            yield self._ids("".join([*joint, before]))
            yield ids
            joint = [after]
        yield self._ids("".join(joint))

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian 32-bit integers; special strings become their one token."""
        if not any(s in text for s in self.special):
            return b"".join(self._plain(text))
        parts = self.specials.split(text)
        return b"".join(self.special[p].to_bytes(4, "little") if p in self.special else b"".join(self._plain(p))
                        for p in parts)

    def decode(self, ids: bytes) -> str:
        """The text of token ids, special tokens included; broken characters are replaced."""
        return self.encoding.decode_bytes(np.frombuffer(ids, "<u4").tolist()).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(path: str) -> ChunkedEncoder:
    """One encoder per worker process and vocabulary, so chunks stay known between batches."""
    return ChunkedEncoder(path)


def token_ids(text: Column, vocabulary: str) -> Column:
    """Token ids of a text column, packed as little-endian 32-bit integers."""

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = encoder(vocabulary)
        for texts in batches:
            yield pd.Series([known.encode(t) for block in blocks(texts) for t in block], dtype=object)

    return encode(text)


def text_of_ids(ids: Column, vocabulary: str) -> Column:
    """Text of packed token ids."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = encoder(vocabulary)
        for packed in batches:
            yield pd.Series([known.decode(x or b"") for x in packed], dtype=object)

    return decode(ids)


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Adds ``token_ids`` (packed) and ``n_tokens`` to every row.

    Null and empty texts have no tokens.  Repeated rows are each encoded.  Columns of these
    names are replaced; all others stay.
    """
    return (docs.withColumn("token_ids", token_ids(F.col(text), vocabulary))
            .withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long")))


def decode_texts(encoded: DataFrame, vocabulary: str, ids: str = "token_ids") -> DataFrame:
    """Adds ``decoded``, the text of each row's packed token ids (null: empty)."""
    return encoded.withColumn("decoded", text_of_ids(F.col(ids), vocabulary))


def round_trip(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """What ``decode_texts`` gives for ``encode_texts``, with one set of workers for both.

    Each worker holds the vocabulary, so this takes half the memory of the two in turn.
    """

    @F.pandas_udf("token_ids binary, decoded string")
    def encode_and_decode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = encoder(vocabulary)
        for texts in batches:
            ids = [known.encode(t) for block in blocks(texts) for t in block]
            yield pd.DataFrame({"token_ids": pd.Series(ids, dtype=object),
                                "decoded": pd.Series([known.decode(x) for x in ids], dtype=object)})

    smaller_batches(docs.sparkSession)
    done = docs.withColumn("_coded", encode_and_decode(F.col(text)))
    return (done.withColumn("token_ids", F.col("_coded.token_ids")).withColumn("decoded", F.col("_coded.decoded"))
            .withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long")).drop("_coded"))
