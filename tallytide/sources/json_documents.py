"""Read facts from files that each contain a single JSON array."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallytide.schemas import FACTS


def read_json_facts(spark: SparkSession, path: str, schema: str = FACTS) -> DataFrame:
    """Read all JSON documents in a folder, returning one typed row per array element.

    Missing and null fields are read as null. Malformed JSON or a numeric type mismatch fails the
    read to prevent silent data loss. Use `explode_payloads` for permissive parsing.
    """
    reader = spark.read.schema(schema).options(
        multiLine=True, encoding="UTF-8", mode="FAILFAST"
    )
    return reader.json(str(path))
