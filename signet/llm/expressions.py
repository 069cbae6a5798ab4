"""Column expressions that several text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space: tab, line feed, vertical tab, form feed, carriage return, space.
BLANKS = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column, blanks: str = BLANKS) -> Column:
    """The non-empty parts of a text between separators; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), blanks), "")


def positions(first: int, last: Column) -> Column:
    """``first .. last`` as an array, empty when ``last`` is smaller."""
    return F.when(last >= first, F.sequence(F.lit(first), last)).otherwise(F.array().cast("array<int>"))


def window_hashes(parts: Column, size: int) -> Column:
    """64-bit hashes of every ``size`` consecutive elements of an array."""
    return F.transform(
        positions(0, F.size(parts) - size),
        lambda i: F.xxhash64(*(F.get(parts, i + k) for k in range(size))),
    )
