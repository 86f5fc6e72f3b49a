"""Helpers for referencing columns whose names contain spaces, dots, slashes or backticks."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct


def quoted(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column ``name``, without treating dots as struct field access."""
    return col(quoted(name))


def columns(names: Iterable[str]) -> list[Column]:
    """Apply :func:`column` to each name."""
    return [column(name) for name in names]


def find_column(df: DataFrame, name: str) -> Column:
    """Resolve a column name case-insensitively, even in a case-sensitive session. An exact match is preferred."""
    matches = (
        [name]
        if name in df.columns
        else [c for c in df.columns if c.lower() == name.lower()]
    )
    if len(matches) != 1:
        raise KeyError(f"expected one column called {name!r} among {df.columns}")
    return column(matches[0])


def group_key(names: Iterable[str]) -> Column:
    """Combine the named columns into a composite struct key. Comparison is null-safe, as in ``GROUP BY``."""
    return struct(*[column(name).alias(f"key_{idx}") for idx, name in enumerate(names)])


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Evaluates to true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def matches_values(expected_values: Mapping[str, object]) -> Column:
    """Check that every named column equals its expected value. ``None`` matches null."""
    return all_of(
        column(name).eqNullSafe(value) for name, value in expected_values.items()
    )
