"""Token counts of whole texts, by a tokenizer compiled to a transducer."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.llm.batches import blocks
from tablewise.llm.transducer import CountingTransducer


@lru_cache(maxsize=2)
def transducer(path: str) -> CountingTransducer:
    """One transducer per worker process and vocabulary; compiled states serve later batches."""
    return CountingTransducer(path)


def token_count(text: Column, vocabulary: str) -> Column:
    """Number of tokens of a text column, without begin or end tokens."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = transducer(vocabulary)
        for texts in batches:
            yield pd.Series(np.concatenate([[], *map(counter.count, blocks(texts))]).astype("int64"))

    return count(text)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 2048, text: str = "text") -> DataFrame:
    """Adds ``n_bytes``, ``n_tokens`` and ``over_limit`` to every row.

    Null texts count as empty (0 bytes, 0 tokens).  Repeated rows are each counted.  Columns
    of these names that the table already has are replaced; all others stay.
    """
    return (docs
            .withColumn("n_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("long"))
            .withColumn("n_tokens", token_count(F.col(text), vocabulary))
            .withColumn("over_limit", F.col("n_tokens") > limit))
