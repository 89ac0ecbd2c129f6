"""Code-to-label and range-to-band Column helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_of(code: Column, mapping: Iterable[tuple[int, str]], default: str | None = None) -> Column:
    """Label of a code from a small fixed mapping; ``default`` for unknown codes."""
    expr = None
    for key, label in mapping:
        cond = code == F.lit(key)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default)) if default is not None else expr


def in_band(code: Column, low: int, high: int) -> Column:
    """True when ``code`` lies in the inclusive range; NULL codes are in no band."""
    return code.between(F.lit(low), F.lit(high))


def band_of(code: Column, bands: Sequence[tuple[str, int, int]]) -> Column:
    """Name of the inclusive band holding ``code``, NULL when it is in none."""
    expr = None
    for name, low, high in bands:
        cond = in_band(code, low, high)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def count_in_band(ids: Column, low: int, high: int) -> Column:
    """Number of elements of an integer array inside the inclusive band."""
    return F.size(F.filter(ids, lambda x: x.between(F.lit(low), F.lit(high))))


def normalized(text: Column) -> Column:
    """Case-folded text without trailing spaces, as a case-insensitive collation compares it."""
    return F.lower(F.rtrim(text))
