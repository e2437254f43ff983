"""Helpers for writing column expressions."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, col, transform, xxhash64

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Return the columns of a mapping, each aliased to its key."""
    return [value.alias(name) for name, value in columns.items()]


def prepend_key_hash(*keys: str) -> list[ColumnOrName]:
    """Prepend a hash of the keys so that sorting avoids most string comparisons."""
    return [xxhash64(*keys), *keys]


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating an expensive `value` once even if `func` reuses it."""
    return transform(array(value), lambda x: func(x))[0]
