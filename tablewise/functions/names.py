"""Column names: quoting and standardisation."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Backtick-quote a column name so dots, spaces and brackets resolve literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """A column reference that never interprets dots or other punctuation."""
    return F.col(quote(name))


_WHITESPACE = re.compile(r"\s")


def standard_name(name: str) -> str:
    """Trim outer white space, lower-case, turn each remaining space into ``_``.

    Every other character is kept, so ``Weight (kg)`` becomes ``weight_(kg)``.
    Applying it twice gives the same result as applying it once.
    """
    return _WHITESPACE.sub("_", name.strip().lower())


def standard_names(names: list[str]) -> list[str]:
    """Standard names for a whole schema; raises when two names collide."""
    result = [standard_name(n) for n in names]
    seen: dict[str, str] = {}
    for original, new in zip(names, result):
        if new in seen:
            raise ValueError(
                f"columns {seen[new]!r} and {original!r} both standardise to {new!r}"
            )
        seen[new] = original
    return result
