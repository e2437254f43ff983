"""Strict parsing of JSON responses with Spark's built-in parser.

By default the parser is too permissive: it ignores anything after the first value, and when values
are read as strings the number 7 is indistinguishable from "7". Two safeguards address this:

* The body is wrapped in an outer array that ends with a checksum of the body. The checksum is
  parsed as the second and last element only if the body was exactly one JSON value.
* Before values are read as strings, every JSON string is prefixed with a marker character. In this
  marked form, a value without the prefix was not a JSON string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    reverse,
    schema_of_variant,
    size,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallytide.functions.columns import ColumnOrName, column, once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_MARKER = "~"
_STRING_TOKEN_PATTERN = r'(?s)"([^"\\]*+(?:\\.[^"\\]*+)*+"?)'
_INTEGER_PATTERN = r"\A-?\d+\z"
_ARRAY_START_PATTERN = r"\A[ \t\r\n]*\["


def is_success(http_status: ColumnOrName = "http_status") -> Column:
    """Return true for a 2xx HTTP status and false otherwise, including for null."""
    status = column(http_status)
    return status.isNotNull() & status.between(200, 299)


def is_json(body: ColumnOrName = "body") -> Column:
    """Check whether the body is exactly one valid JSON value. Never returns null."""
    checksum = _body_checksum(body)
    parts = from_json(
        _joined("[", column(body), ",", checksum, "]"),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return F.slice(parts, 2, 2).eqNullSafe(array(checksum))


def is_json_array(body: ColumnOrName = "body") -> Column:
    """Check whether the body is exactly one valid JSON array. Never returns null."""
    return column(body).rlike(_ARRAY_START_PATTERN) & is_json(body)


def is_valid_response() -> Column:
    """Check whether a response has a 2xx status and a JSON array body, which may be empty."""
    return is_success() & is_json_array()


def array_records(body: ColumnOrName, schema: str) -> Column:
    """Parse a JSON array into structs of `schema` (bigint and string only); null for other bodies.

    Missing fields and fields of the wrong JSON type are null, as are all fields of an element that
    is not an object. A body with none of these problems is parsed in a single pass.
    """
    fields = StructType.fromDDL(schema)
    if any(field.dataType not in (LongType(), StringType()) for field in fields):
        raise ValueError("only bigint and string fields can be decoded")
    fallback_records = transform(
        array_elements(body), lambda element: _parse_record(element, fields)
    )
    return coalesce(_parse_records_strict(body, fields), fallback_records)


def array_elements(body: ColumnOrName = "body") -> Column:
    """Return the elements of a JSON array as marked text, or null for any other body."""
    marked = regexp_replace(body, _STRING_TOKEN_PATTERN, f'"{_STRING_MARKER}$1')
    checksum = _body_checksum(body)
    parsed = from_json(
        _joined("[", marked, ",[", checksum, "]]"),
        "array<array<string>>",
        _STRICT_JSON_OPTIONS,
    )
    expected_suffix = array(array(checksum))
    return once(
        parsed, lambda parts: when(F.slice(parts, 2, 2) == expected_suffix, parts[0])
    )


def is_object(value: ColumnOrName) -> Column:
    """Check whether a marked value is a JSON object."""
    return column(value).startswith("{")


def object_entries(element: ColumnOrName) -> Column:
    """Return top-level (key, value) entries as marked text. Duplicate keys keep the last value."""
    entries = reverse(
        map_entries(from_json(element, "map<string,string>", _STRICT_JSON_OPTIONS))
    )

    def deduplicate_keys(reversed_entries: Column) -> Column:
        keys = reversed_entries["key"]
        distinct_keys = array_distinct(keys)
        deduplicated = transform(
            distinct_keys, lambda key: reversed_entries[array_position(keys, key) - 1]
        )
        return when(size(distinct_keys) == size(keys), reversed_entries).otherwise(
            deduplicated
        )

    return once(entries, deduplicate_keys)


def as_string(value: ColumnOrName) -> Column:
    """Strip the marker from a JSON string value. Returns null for other JSON types."""
    value = column(value)
    return when(value.startswith(_STRING_MARKER), substr(value, lit(2)))


def json_type(value: ColumnOrName) -> Column:
    """Return a marked value's JSON type. Numbers without a fraction or exponent are 'integer'."""
    value = column(value)
    return (
        when(value.isNull(), "null")
        .when(value.startswith(_STRING_MARKER), "string")
        .when(is_object(value), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(_INTEGER_PATTERN), "integer")
        .otherwise("number")
    )


def _body_checksum(body: ColumnOrName) -> Column:
    return xxhash64(body).cast("string")


def _joined(*parts: str | Column) -> Column:
    return concat(*map(lit, parts))


def _parse_record(element: Column, fields: StructType) -> Column:
    """Parse one marked element into a struct of typed fields."""

    def cast_field(values: Column, field: StructField) -> Column:
        value = values[_STRING_MARKER + field.name]
        return (
            as_string(value)
            if field.dataType == StringType()
            else value.try_cast("bigint")
        )

    string_schema = ", ".join(
        f"`{_STRING_MARKER}{name}` string" for name in fields.names
    )
    return once(
        when(
            is_object(element), from_json(element, string_schema, _STRICT_JSON_OPTIONS)
        ),
        lambda values: struct(
            *[cast_field(values, field).alias(field.name) for field in fields]
        ),
    )


def _parse_records_strict(body: ColumnOrName, fields: StructType) -> Column:
    """Parse a body into typed records, returning null on any parse error."""
    # A string field would coerce any value to text, whereas a variant preserves the JSON type.
    field_types = {
        f.name: "variant" if f.dataType == StringType() else "bigint" for f in fields
    }
    element_ddl = ", ".join(
        f"`{name}`: {data_type}" for name, data_type in field_types.items()
    )
    # Corrupt records are only reported for a top-level object. A body could close the array and
    # open a new one under the same key, so a checksum sentinel goes on both sides of it.
    sentinel = _joined('[{"_seal":', _body_checksum(body), "}]")
    parsed = from_json(
        _joined('{"parts":[', sentinel, ",", column(body), ",", sentinel, "]}"),
        f"parts array<array<struct<{element_ddl}, _seal: string>>>, complaint string",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "complaint"},
    )

    def cast_field(value: Column, data_type: str) -> Column:
        if data_type == "bigint":
            return value
        return when(schema_of_variant(value) == "STRING", value.cast("string"))

    def build_record(raw: Column) -> Column:
        return struct(
            *[
                cast_field(raw[name], data_type).alias(name)
                for name, data_type in field_types.items()
            ]
        )

    def extract_records(wrapper: Column) -> Column:
        parts = wrapper["parts"]
        leading, trailing = (get(get(parts, index), 0)["_seal"] for index in (0, 2))
        is_valid = (
            wrapper["complaint"].isNull()
            & (leading == trailing)
            & (trailing == _body_checksum(body))
        )
        return when(is_valid, transform(parts[1], build_record))

    return once(parsed, extract_records)
