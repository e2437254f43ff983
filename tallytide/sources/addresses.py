"""Open tables from address strings given on the command line or in configuration."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tallytide.files import Folder
from tallytide.schemas import REQUIRED_COLUMNS
from tallytide.sources.tables import (
    DailyPartitioning,
    CatalogTable,
    JdbcTable,
    ParquetFolder,
    Table,
)
from tallytide.sources.versioned import VersionedFolder, is_versioned

JDBC_CONF_PREFIX = "spark.tallytide.jdbc."
"""Session settings with this prefix, such as user and password, become JDBC options."""


def open_table(
    spark: SparkSession,
    address: str,
    schema: str,
    partitioning: DailyPartitioning | None = None,
) -> Table:
    """Open `catalog:NAME`, `jdbc:URL#NAME`, `versioned:PATH` or a plain Parquet `PATH`.

    New tables use `partitioning`. Existing tables keep their current layout.
    """
    scheme, _, location = address.partition(":")
    if scheme == "jdbc":
        url, _, table_name = address.rpartition("#")
        if not url:
            raise ValueError("name a database table as jdbc:URL#NAME")
        required = next(
            (
                columns
                for base_schema, columns in REQUIRED_COLUMNS.items()
                if base_schema in schema
            ),
            (),
        )
        partition_column = partitioning and partitioning.column
        return JdbcTable(
            spark,
            url,
            table_name,
            schema,
            _jdbc_options(spark),
            partition_column,
            required=required,
        )
    if scheme == "catalog":
        exists = spark.catalog.tableExists(location)
        if (
            partitioning
            and exists
            and partitioning.name not in spark.table(location).columns
        ):
            partitioning = None
        return CatalogTable(spark, location, schema, partitioning)
    if scheme == "versioned":
        return VersionedFolder(spark, location, schema, partitioning)
    if is_versioned(spark, address):
        return VersionedFolder(spark, address, schema, partitioning)
    folder = Folder(spark, address)
    if (
        partitioning
        and folder.exists("")
        and not folder.count(f"{partitioning.name}=*")
    ):
        partitioning = None
    return ParquetFolder(spark, address, schema, partitioning)


def open_source(
    spark: SparkSession,
    address: str,
    schema: str,
    partitioning: DailyPartitioning | None = None,
) -> Table:
    """Like `open_table`, but reading a missing table fails instead of returning no rows."""
    return open_table(spark, address.removeprefix("versioned:"), schema, partitioning)


def _jdbc_options(spark: SparkSession) -> dict[str, str]:
    return {
        key.removeprefix(JDBC_CONF_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(JDBC_CONF_PREFIX)
    }
