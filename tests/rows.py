"""Time-zone-independent helpers for creating and collecting small test DataFrames."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

INT64_MAX = 2**63 - 1


def at(text: str) -> datetime:
    """Parse an ISO 8601 string into a UTC datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return (
        parsed.astimezone(timezone.utc)
        if parsed.tzinfo
        else parsed.replace(tzinfo=timezone.utc)
    )


def parse_naive_datetime(text: str) -> datetime:
    """Parse an ISO 8601 string without an offset into a naive datetime."""
    return datetime.fromisoformat(text)


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, preserving their order."""
    return list(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def collect_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Collect rows into a multiset, ignoring order but counting duplicates."""
    return Counter(collect_tuples(rows) if isinstance(rows, DataFrame) else rows)
