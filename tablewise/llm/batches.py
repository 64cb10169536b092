"""Working through the texts of one Arrow batch in pieces of bounded size."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import SparkSession

# Spark's setting for the size of the batches sent to Python workers, and its default.
BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", "67108864b")
# Characters handled at once; numpy work takes some tens of bytes for each.
BLOCK_CHARS = 1_000_000


def blocks(texts: pd.Series, limit: int = BLOCK_CHARS) -> Iterator[list[str]]:
    """Consecutive texts of about ``limit`` characters together; a longer text stands alone.

    Nulls become empty texts.
    """
    block, chars = [], 0
    for text in texts:
        text = text or ""
        if block and chars + len(text) > limit:
            yield block
            block, chars = [], 0
        block.append(text)
        chars += len(text)
    if block:
        yield block


def smaller_batches(spark: SparkSession, size: str = "8m") -> None:
    """Lowers the session's batch size for long texts, unless the user has chosen one.

    A batch exists several times over: in the executor, on its way and in the Python worker.
    """
    name, default = BATCH_BYTES
    if spark.conf.get(name) == default:
        spark.conf.set(name, size)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
