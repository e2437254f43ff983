"""Parse JSON response bodies into rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import posexplode, posexplode_outer

from tallytide.functions.columns import ColumnOrName
from tallytide.functions.payloads import array_records
from tallytide.schemas import FACTS


def explode_payloads(
    responses: DataFrame, body_column: str = "body", schema: str = FACTS
) -> DataFrame:
    """Explode each valid JSON array body into one row per element. Other bodies produce no rows.

    The body is replaced by `element_index` and the fields of `schema`. A field that is missing or
    has the wrong JSON type is null, as are all fields of an element that is not an object.
    """
    return explode_records(responses, array_records(body_column, schema)).drop(
        body_column
    )


def parse_fact_records(body_column: ColumnOrName = "body") -> Column:
    """Parse a body into an array of fact records, or null if it is not a valid JSON array."""
    return array_records(body_column, FACTS)


def explode_records(
    df: DataFrame, records: ColumnOrName, keep_empty: bool = False
) -> DataFrame:
    """Explode an array into one row per record, adding `element_index` and the record's fields.

    With `keep_empty`, a row without records is kept as a single row with a null `element_index`.
    """
    explode = posexplode_outer if keep_empty else posexplode
    exploded_df = df.select("*", explode(records).alias("element_index", "_record"))
    return exploded_df.select("*", "_record.*").drop("_record")
