"""Table abstractions for reading and writing Parquet folders, catalog tables and JDBC tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import DataType, LongType, StringType, StructType, TimestampType

from tallytide.files import Folder
from tallytide.functions import times
from tallytide.operators.constraints import MAX_NAME_LENGTH
from tallytide.operators.filters import Bound, filter_period, is_valid_epoch
from tallytide.operators.joins import anti_join

NULL_DATE_PARTITION = "0001-01-01"
"""Partition value for rows with a null or invalid timestamp."""


@dataclass(frozen=True)
class DailyPartitioning:
    """Partitions a table by the date of `column` in `zone`, stored in partition column `name`."""

    column: str
    zone: str = "UTC"
    name: str = "utc_day"

    def of(self, df: DataFrame) -> Column:
        """Derive each row's partition date from a timestamp, epoch seconds or local time column."""
        return self.of_value(col(self.column), df.schema[self.column].dataType)

    def of_value(self, value: Column, data_type: DataType) -> Column:
        if data_type == LongType():
            epoch_seconds = when(is_valid_epoch(value), value)
            day = times.local_day(times.from_epoch(epoch_seconds), self.zone)
        elif data_type == TimestampType():
            day = times.local_day(value, self.zone)
        else:
            day = value.cast("date")
        return coalesce(day, lit(NULL_DATE_PARTITION).cast("date")).alias(self.name)


class Table(ABC):
    """A stored table with a declared schema, optionally partitioned by day."""

    def __init__(
        self,
        spark: SparkSession,
        schema: str,
        partitioning: DailyPartitioning | None = None,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.by_day = partitioning

    @abstractmethod
    def create(self) -> None:
        """Create the table with its declared schema if it does not exist."""

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table if needed. Columns not in the schema are dropped."""

    @abstractmethod
    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""

    def append_new(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Append only rows whose key is not already in the table, making retries idempotent."""
        self.create()
        self.append(anti_join(df, self.read(), key_columns))

    def read(self) -> DataFrame:
        return self._conform(self._scan())

    def read_period(
        self, ts_column: str, start: Bound = None, end: Bound = None
    ) -> DataFrame:
        """Read rows with `ts_column` in [start, end), pruning partitions if partitioned on it."""
        df = filter_period(self._scan(), start, end, ts_column)
        if (
            self.by_day
            and self.by_day.column == ts_column
            and self.schema[ts_column].dataType == TimestampType()
        ):
            day = col(self.by_day.name)
            timezone = self.by_day.zone
            if start is not None:
                df = df.filter(
                    day >= times.local_day(times.timestamp_literal(start), timezone)
                )
            if end is not None:
                inclusive_end = times.add_duration(
                    times.timestamp_literal(end), -times.MICROSECOND
                )
                df = df.filter(day <= times.local_day(inclusive_end, timezone))
        return self._conform(df)

    @abstractmethod
    def _scan(self) -> DataFrame:
        """Read the stored rows, including the partition column if there is one."""

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(
            [col(field.name).cast(field.dataType) for field in self.schema]
        )

    def _stored_schema(self) -> StructType:
        if not self.by_day or self.by_day.name in self.schema.names:
            return self.schema
        return StructType(list(self.schema)).add(self.by_day.name, "date")

    def _no_rows(self) -> DataFrame:
        null_cols = [
            lit(None).cast(field.dataType).alias(field.name)
            for field in self._stored_schema()
        ]
        return self.spark.range(0).select(null_cols).limit(0)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return self._writer_as_dealt(self._dealt(df))

    def _writer_as_dealt(self, df: DataFrame) -> DataFrameWriter:
        return df.write.partitionBy(self.by_day.name) if self.by_day else df.write

    def _dealt(self, df: DataFrame) -> DataFrame:
        """Conform `df` to the storage schema and rebalance it by the partition column, if any."""
        df = self._as_stored(df)
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        return df.hint("rebalance", self.by_day.name) if self.by_day else df

    def _as_stored(self, df: DataFrame) -> DataFrame:
        df = self._conform(df)
        return (
            df.withColumn(self.by_day.name, self.by_day.of(df)) if self.by_day else df
        )


class ParquetFolder(Table):
    """An append-only folder of plain Parquet files that any tool can read.

    Use a `VersionedFolder` for overwrites and upserts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partitioning: DailyPartitioning | None = None,
    ):
        super().__init__(spark, schema, partitioning)
        self.path = str(path)

    def create(self) -> None:
        Folder(self.spark, self.path).create()

    def append(self, df: DataFrame) -> None:
        self._writer(df).mode("append").parquet(self.path)

    def replace(self, df: DataFrame) -> None:
        if Folder(self.spark, self.path).count("*"):
            raise FileExistsError(
                f"{self.path} cannot be replaced safely; use a versioned folder"
            )
        self.append(df)

    def _scan(self) -> DataFrame:
        return self.spark.read.schema(self._stored_schema()).parquet(self.path)


class CatalogTable(Table):
    """A table in the session's catalog."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: str,
        partitioning: DailyPartitioning | None = None,
    ):
        super().__init__(spark, schema, partitioning)
        self.name = name

    def create(self) -> None:
        self._save(self._no_rows(), "ignore")

    def append(self, df: DataFrame) -> None:
        self._save(df, "append")

    def replace(self, df: DataFrame) -> None:
        self._save(df, "overwrite")

    def _scan(self) -> DataFrame:
        return self.spark.table(self.name)

    def _save(self, df: DataFrame, mode: str) -> None:
        self._writer(df).mode(mode).saveAsTable(self.name)
        # Streaming queries write from a separate session, leaving this one's file listing stale.
        self.spark.catalog.refreshTable(self.name)


class JdbcTable(Table):
    """A relational database table, read and written with at most `max_connections` connections.

    `options`, including credentials, are passed through to Spark's JDBC source. If set,
    `partition_column` is the numeric or timestamp column used to range-partition reads. On table
    creation, `required` columns are declared NOT NULL, and required strings use VARCHAR(200).
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        schema: str,
        options: Mapping[str, str] | None = None,
        partition_column: str | None = None,
        max_connections: int = 8,
        required: Collection[str] = (),
    ):
        super().__init__(spark, schema)
        self.required = required
        self.name = name
        self.split_by = partition_column
        self._options = {
            "url": url,
            "dbtable": name,
            "numPartitions": str(max_connections),
            "batchsize": "10000",
            "fetchsize": "10000",
            **(options or {}),
        }

    def create(self) -> None:
        table_schema, varchar_columns = StructType(), []
        for field in self.schema:
            table_schema.add(
                field.name, field.dataType, nullable=field.name not in self.required
            )
            if field.name in self.required and field.dataType == StringType():
                varchar_columns.append(f"{field.name} VARCHAR({MAX_NAME_LENGTH})")
        type_options = (
            {"createTableColumnTypes": ", ".join(varchar_columns)}
            if varchar_columns
            else {}
        )
        empty_df = self.spark.createDataFrame([], table_schema).limit(0)
        empty_df.write.format("jdbc").options(**type_options | self._options).mode(
            "ignore"
        ).save()

    def append(self, df: DataFrame) -> None:
        self.create()
        self._jdbc_writer(df).mode("append").save()

    def replace(self, df: DataFrame) -> None:
        self.create()
        # Truncating preserves the table's existing constraints, indexes and grants.
        self._jdbc_writer(df).option("truncate", "true").mode("overwrite").save()

    def _jdbc_writer(self, df: DataFrame) -> DataFrameWriter:
        return self._writer(df).format("jdbc").options(**self._options)

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(**self._options)

    def _scan(self) -> DataFrame:
        return self._reader().options(**self._ranges()).load()

    def _ranges(self) -> dict[str, str]:
        """Build JDBC partitioning options, pushing the MIN/MAX query down to the database."""
        if self.split_by is None:
            return {}
        quoted_column = f'"{self.split_by}"'
        query = f"(SELECT MIN({quoted_column}) AS low, MAX({quoted_column}) AS high FROM {self.name}) extremes"
        bounds_df = self._reader().option("dbtable", query).load()
        lower_bound, upper_bound = bounds_df.select(
            [col(c).cast("string") for c in bounds_df.columns]
        ).first()
        if lower_bound is None:
            return {}
        return {
            "partitionColumn": self.split_by,
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
        }
