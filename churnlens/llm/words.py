"""Words and word windows as array columns, in built-in expressions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[ \t-\r]"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once per row however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{SPACE}+"), "")


def window_hashes(tokens: Column, size: int) -> Column:
    """A 64-bit hash of every run of ``size`` words, in order; none with fewer words."""

    def windows(h: Column) -> Column:
        last = F.size(h) - size + 1
        each = F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(h, i, size)))
        return F.when(last >= 1, each).otherwise(F.array().cast("array<bigint>"))

    return bind(F.transform(tokens, lambda w: F.xxhash64(w)), windows)
