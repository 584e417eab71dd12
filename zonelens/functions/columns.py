"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    explode,
    lit,
    transform,
    try_element_at,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a `Column`, passing an existing `Column` through unchanged."""
    return col(value) if isinstance(value, str) else value


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once regardless of how often `func` references it."""
    return transform(array(value), func)[0]


def with_optimizer_barrier(value: Column) -> Column:
    """Wrap an expensive expression in a generator so the optimizer won't inline it into downstream filters."""
    return explode(array(value))


def last_where(items: ColumnOrName, predicate: Callable[[Column], Column]) -> Column:
    """Return the last array element that matches `predicate`, or null if none does."""
    return try_element_at(F.filter(items, predicate), lit(-1))


def length_or_zero(items: ColumnOrName) -> Column:
    """Return the array length as bigint, or 0 for a null array."""
    return coalesce(array_size(items), lit(0)).cast("bigint")


def null_as_false(condition: ColumnOrName) -> Column:
    """Replace null with false in a boolean column."""
    return coalesce(condition, lit(False))
