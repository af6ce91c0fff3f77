"""Strict, type-aware JSON parsing.

Fields are declared as ``variant`` to preserve their JSON type: ``"1.5"`` is not a number.
"""

import math
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    concat,
    from_json,
    get,
    json_array_length,
    lit,
    map_keys,
    map_values,
    nullif,
    regexp_replace,
    reverse,
    schema_of_variant,
    substring_index,
    when,
)

from crestline.functions.columns import ColumnLike

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def parse_object(text: ColumnLike, schema: str) -> Column:
    """Parse exactly one JSON object matching ``schema`` into a struct; otherwise return null.

    Spark's JSON functions ignore trailing content after the first value. To detect it, require the
    text to be valid both nested in an object and as the only element of an array.
    """
    wrapped_object = concat(lit('{"body":'), text, lit("}"))
    wrapped_array = concat(lit("["), text, lit("]"))
    parsed = from_json(
        wrapped_object,
        f"body struct<{schema}>, unreadable string",
        _STRICT_JSON_OPTIONS,
    )
    valid_results = F.filter(
        array(parsed), lambda result: result["unreadable"].isNull()
    )
    return when(json_array_length(wrapped_array) == 1, get(valid_results, 0)["body"])


def parse_literals(text: ColumnLike, keys: Collection[str]) -> Column:
    """Parse selected fields of a JSON object as strings, which unlike variants can hold any value.

    String values are prefixed with a space to distinguish them from numbers. If a quote after a
    colon closes a string instead, the space falls between tokens and has no effect.
    """
    marked_json = regexp_replace(text, r':\s*"', "$0 ")
    return parse_object(marked_json, ", ".join(f"{key}: string" for key in keys))


def get_field(fields: Column, key: str) -> Column:
    """Look up a key in a JSON object parsed as a map, using the last value for duplicate keys."""
    position = array_position(reverse(map_keys(fields)), key).cast("int")
    return get(reverse(map_values(fields)), position - 1)


def is_string(value: Column) -> Column:
    """Check whether a variant is a JSON string."""
    return schema_of_variant(value) == "STRING"


def is_number(value: Column) -> Column:
    """Check whether a variant is a JSON number."""
    type_name = substring_index(schema_of_variant(value), "(", 1)
    return type_name.isin("BIGINT", "DECIMAL", "DOUBLE")


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(is_string(value), value.try_cast("string"))


def as_number(value: Column) -> Column:
    """Cast a JSON number to double; return null for any other type or on overflow."""
    return _null_if_infinite(when(is_number(value), value.try_cast("double")))


def literal_as_number(literal: Column) -> Column:
    """Cast a ``parse_literals`` field to double, with the same null handling as ``as_number``."""
    return _null_if_infinite(
        when(literal.rlike("^-?[0-9]"), literal.try_cast("double"))
    )


def _null_if_infinite(number: Column) -> Column:
    return nullif(nullif(number, lit(math.inf)), lit(-math.inf))
