"""Strict JSON parsing for response bodies that may be truncated, contain trailing data or not be JSON at all."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    expr,
    from_json,
    map_entries,
    map_keys,
    struct,
    substring,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StructType

# Reader options that disable Spark's JSON extensions, so that "NaN", for example, is not parsed as a number.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_single_value(column: str, ddl: str, sentinel_json: str) -> Column:
    """Parse a string containing exactly one JSON value of type ``ddl``. Return null for any other input.

    Spark's parser stops after the first value and ignores trailing data. To detect this, the input is wrapped in an
    array with a sentinel second element, which is only reached if nothing but whitespace follows the first value.
    """
    options_sql = ", ".join(
        f"'{name}', '{value}'" for name, value in STRICT_JSON_OPTIONS.items()
    )
    parsed_sql = f"from_json('[' || {column} || ',{sentinel_json}]', 'array<{ddl}>', map({options_sql}))"
    return expr(f"get(filter(array({parsed_sql}), pair -> size(pair) = 2), 0)[0]")


def array_elements(column: str) -> Column:
    """Return the elements of a valid JSON array as single-line strings, or null for any other input."""
    return _parse_single_value(column, "array<string>", "[]")


def object_keys(column: str) -> Column:
    """Return the top-level keys of a valid JSON object, or null for any other input."""
    return map_keys(_parse_single_value(column, "map<string,string>", "{}"))


def parse_object_fields(column: str, schema: StructType) -> Column:
    """Parse a JSON object's top-level fields using ``schema``. Missing fields and type mismatches become null."""
    return from_json(column, schema, STRICT_JSON_OPTIONS)


def field_types(column: str) -> Column:
    """Return the distinct ``(field, json_type)`` pairs at the top level of a JSON object."""

    def infer_field_type(entry: Column) -> Column:
        first_char = substring(to_json(entry["value"]), 1, 1)
        json_type = (
            when(entry["value"].isNull(), "null")
            .when(first_char == '"', "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char == "n", "null")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        return struct(entry["key"].alias("field"), json_type.alias("json_type"))

    entries = map_entries(from_json(column, "map<string,variant>", STRICT_JSON_OPTIONS))
    return array_distinct(transform(entries, infer_field_type))
