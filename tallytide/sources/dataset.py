"""Readers for the standard tables in a data directory, each stored as `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallytide import schemas
from tallytide.sources.addresses import open_source
from tallytide.sources.tables import DailyPartitioning, Table
from tallytide.sources.versioned import VersionedFolder, is_versioned

TABLES = {
    "metric_samples": schemas.METRIC_SAMPLES,
    "metric_uploads": schemas.METRIC_UPLOADS,
    "report_requests": schemas.REPORT_REQUESTS,
    "source_facts": schemas.FACTS,
    "fact_arrivals": schemas.FACT_ARRIVALS,
    "api_sources": schemas.API_SOURCES,
    "api_responses": schemas.API_RESPONSES,
    "rollup_requests": schemas.ROLLUP_REQUESTS,
    "stored_rollups": schemas.STORED_ROLLUPS,
}

BATCH_BYTES_PER_CORE = 256 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema, using the current version if versioned."""
    path = f"{data_dir}/{name}.parquet"
    if is_versioned(spark, path):
        return VersionedFolder(spark, path, TABLES[name]).read()
    return spark.read.schema(TABLES[name]).parquet(path)


def open_standard_table(
    spark: SparkSession, data_dir: str, name: str, partitioning: DailyPartitioning
) -> Table:
    """Open a standard table, enabling partition pruning if it is partitioned by day."""
    return open_source(spark, f"{data_dir}/{name}.parquet", TABLES[name], partitioning)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if `df` has at most half that many partitions.

    The shuffle is worthwhile for JSON payloads, which are small on disk but expensive to parse.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table as a stream."""
    _require_unversioned(spark, f"{data_dir}/{name}.parquet")
    # Streaming file sources reject single-file paths. A glob matches either a file or a directory.
    return stream_folder(spark, f"{data_dir}/{{{name}.parquet}}", TABLES[name])


def stream_folder(
    spark: SparkSession, path: str, schema: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Read the Parquet files that land in a folder as a stream.

    `max_batch_bytes` limits the micro-batch size and by default scales with cluster parallelism.
    """
    _require_unversioned(spark, path)
    if max_batch_bytes is None:
        max_batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(str(path))


def _require_unversioned(spark: SparkSession, path: str) -> None:
    if is_versioned(spark, path):
        raise ValueError(
            f"{path} is versioned, and a stream cannot take back replaced rows"
        )
