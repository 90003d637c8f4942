"""JSON parsing with strict syntax validation and lenient typing.

Feeds can contain numbers encoded as strings, scalars in place of arrays, and truncated documents. Schemas declare
loosely typed fields as `variant`, and the functions below convert those values to concrete types.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    lit,
    schema_of_variant,
    size,
    transform,
    when,
)

# Randomized so that input documents cannot collide with or spoof the key.
SENTINEL_KEY = f"seal_{uuid.uuid4().hex}"


def parse_document(text: Column, schema: str, allow_nan: bool = False) -> Column:
    """Parse `text` using `schema`, returning null unless it is exactly one JSON value of that type.

    A field that does not match the schema becomes null without affecting other fields. Only mismatched or malformed
    documents incur the second, untyped parse.
    """
    typed, untyped = (
        _parse_wrapped_json(text, data_type, allow_nan)[0]
        for data_type in (schema, "variant")
    )
    return coalesce(typed, untyped.try_cast(schema))


def is_json(text: Column) -> Column:
    return _parse_wrapped_json(text, "string", allow_nan=False).isNotNull()


def json_string(value: Column) -> Column:
    """Return the variant as a string if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_number(value: Column, data_type: str = "double") -> Column:
    """Cast the variant to `data_type` if it is a JSON number that fits, otherwise return null."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast(data_type)
    )


def json_integer(value: Column, data_type: str = "bigint") -> Column:
    """Cast the variant to `data_type` if it is a whole JSON number (e.g. 3 or 3.0) that fits, otherwise return null."""
    return when(json_number(value) % 1 == 0, value.try_cast(data_type))


def json_strings(value: Column) -> Column:
    """Cast the variant to an array of strings, wrapping a non-array value in a single-element array."""
    text = value.cast("string")
    return coalesce(
        value.try_cast("array<string>"), when(text.isNotNull(), array(text))
    )


def _parse_wrapped_json(text: Column, schema: str, allow_nan: bool) -> Column:
    """Parse `text` into a single-element array, returning null if it is malformed or has trailing content.

    Spark ignores trailing content, so `text` is parsed inside a wrapper object. Input that escapes its position is
    detected because it either adds a key to the wrapper or pushes the sentinel key out of it.
    """
    wrapped = from_json(
        concat(
            lit(f'{{"{SENTINEL_KEY}":{{"values":['),
            text,
            lit(f'],"{SENTINEL_KEY}":[]}}}}'),
        ),
        f"{SENTINEL_KEY} map<string, array<{schema}>>, damage string",
        {
            "columnNameOfCorruptRecord": "damage",
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": str(allow_nan).lower(),
        },
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        wrapper = parsed[SENTINEL_KEY]
        is_valid = (
            parsed["damage"].isNull()
            & (size(wrapper) == 2)
            & wrapper[SENTINEL_KEY].isNotNull()
        )
        return when(is_valid & (size(wrapper["values"]) == 1), wrapper["values"])

    return transform(array(wrapped), unwrap_if_valid)[0]
