"""Strict parsing of the top-level fields of a JSON object.

Spark's typed JSON reader is too permissive for validation: it coerces numbers to strings, unwraps
arrays and ignores text after the first value. To preserve type information, every string in the
input is prefixed with a marker, and all fields are then read with the string type, which accepts
any JSON value. JSON strings keep their marker, and other values are returned as JSON text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_JSON_STRING_REGEX = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRING_MARKER = "s"


def with_json_fields(
    df: DataFrame, json_col: str, names: Sequence[str], output_col: str
) -> DataFrame:
    """Add a struct of the named fields as `output_col`; null unless `json_col` is a single object.

    The input is parsed as the middle element of an array, between two sentinel objects. It cannot
    forge a sentinel because the sentinel key has no string marker. Both sentinels are parsed at
    their expected positions only if the input object is surrounded by nothing but whitespace.
    """
    marked_json = F.regexp_replace(json_col, _JSON_STRING_REGEX, f'"{_STRING_MARKER}$1')
    document = F.concat(
        F.lit('{"items":[{"guard":true},'), marked_json, F.lit(',{"guard":true}]}')
    )
    fields_ddl = "".join(f", `{_STRING_MARKER}{name}`: string" for name in names)
    schema = f"items array<struct<guard: boolean{fields_ddl}>>, error string"

    start_sentinel, payload, end_sentinel = (
        F.get("_document.items", index) for index in range(3)
    )
    is_valid = (
        F.col("_document.error").isNull()
        & (F.size("_document.items") == 3)
        & start_sentinel["guard"]
        & payload.isNotNull()
        & end_sentinel["guard"]
    )
    fields = F.struct(
        *[payload[f"{_STRING_MARKER}{name}"].alias(name) for name in names]
    )
    # Wrap from_json in a generator so it runs once; filter pushdown would otherwise duplicate it.
    parsed_json = F.explode(
        F.array(F.from_json(document, schema, _STRICT_JSON_OPTIONS))
    )
    parsed_df = df.withColumn("_document", parsed_json)
    return parsed_df.withColumn(output_col, F.when(is_valid, fields)).drop("_document")


def as_integer(field: Column) -> Column:
    """Return the field as a long, or null if it is not a JSON integer that fits in 64 bits."""
    return F.when(field.rlike(r"\A-?\d+\z"), field.try_cast("long"))


def as_number(field: Column) -> Column:
    """Return the field as a double, or null if it is not a JSON number."""
    # A number that overflows a double is parsed as "Infinity", including the quotes.
    return F.btrim(field, F.lit('"')).try_cast("double")


def as_string(field: Column) -> Column:
    """Return the field's unescaped value, or null if it is not a JSON string."""
    return F.when(field.startswith(_STRING_MARKER), F.substr(field, F.lit(2)))


def is_optional_string(field: Column) -> Column:
    """Check whether the field is a string, null or missing."""
    return field.isNull() | field.startswith(_STRING_MARKER)
