"""Text rules: number extraction, unit detection and normal forms."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# First run of an optional minus, digits, then an optional point and digits.
NUMBER_PATTERN = r"(-?[0-9]+(?:\.[0-9]+)?)"


def first_number(c: Column, thousands: str | None = None) -> Column:
    """The first number in a text as double; null when there is none.

    ``thousands`` names a grouping character removed first (``1,200`` -> 1200);
    by default it is not removed, so ``1,84 m`` gives 1.
    """
    if thousands:
        c = F.regexp_replace(c, re.escape(thousands) + r"(?=[0-9]{3})", "")
    # no match extracts "", which try_cast turns into null
    return F.regexp_extract(c, NUMBER_PATTERN, 1).try_cast("double")


def unit_pattern(units: list[str] | tuple[str, ...]) -> str | None:
    """Java regex: a digit, optional white space, then one of the unit words.

    Case is ignored and plurals match because the word only has to start there.
    Returns None for an empty unit list (nothing can match).
    """
    words = [u for u in units if u]
    if not words:
        return None
    alternatives = "|".join(re.escape(u) for u in words)
    return r"(?i)[0-9]\s*(?:" + alternatives + ")"


def has_unit(c: Column, units) -> Column:
    pattern = unit_pattern(units)
    if pattern is None:
        return F.lit(False)
    return c.rlike(pattern)


def normal_form(c: Column) -> Column:
    """Trim, collapse white-space runs to one space, lower-case."""
    return F.lower(F.trim(F.regexp_replace(c, r"\s+", " ")))
