"""Strict parsing of JSON objects whose schema is not known in advance.

Spark's JSON readers are permissive: they ignore trailing content after the first value and parse ``1`` and
``"1"`` to the same string. Validation needs to detect both cases. Each string is therefore prefixed with a
marker before parsing, so a value's first character identifies its JSON type. Each line is also wrapped in an
envelope with a trailing sentinel that the parser reaches only if the line is exactly one value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    size,
    struct,
    substr,
    transform,
    when,
)

_STRING_PATTERN = r'(?s)"([^"\\]*+(?:\\.[^"\\]*+)*+")'
_STRING_MARKER = "s"

# The envelope's keys lack the string marker, so keys in the input cannot collide with them.
_ENVELOPE_PREFIX = '{"items":['
_ENVELOPE_SUFFIX = ',{"end":0}]}'
_ENVELOPE_SCHEMA = "items array<map<string, string>>, unparsed string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def with_json_members(df: DataFrame, json_text: Column, output_col: str) -> DataFrame:
    """Add a map column ``output_col`` with the top-level members of ``json_text``.

    The map is null unless the text is exactly one standard JSON object. Read it with the other functions in
    this module.
    """
    marked_json = regexp_replace(json_text, _STRING_PATTERN, f'"{_STRING_MARKER}$1')
    wrapped_json = concat(lit(_ENVELOPE_PREFIX), marked_json, lit(_ENVELOPE_SUFFIX))
    # Use a separate column so that the envelope is parsed once, however often it is referenced.
    parsed_df = df.withColumn(
        output_col, from_json(wrapped_json, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    items = col(output_col)["items"]
    corrupt_record = col(output_col)["unparsed"]
    is_valid = corrupt_record.isNull() & get(items, 1)["end"].isNotNull()
    return parsed_df.withColumn(output_col, when(is_valid, get(items, 0)))


def get_member(members: Column, key: str) -> Column:
    """Look up a member by its exact key. Return null if it is absent or null."""
    return members[_STRING_MARKER + key]


def get_member_entries(members: Column) -> Column:
    """Return the members as an array of ``key``/``value`` structs, keeping the first of any duplicate keys."""
    distinct_keys = array_distinct(map_keys(members))
    deduplicated_entries = transform(
        distinct_keys, lambda key: struct(key.alias("key"), members[key].alias("value"))
    )
    return when(size(distinct_keys) == size(members), map_entries(members)).otherwise(
        deduplicated_entries
    )


def as_text(value: Column) -> Column:
    """Return a member's key or string value with its escapes decoded, or null for other JSON types."""
    return when(
        value.startswith(_STRING_MARKER), substr(value, lit(len(_STRING_MARKER) + 1))
    )


def as_integer(value: Column) -> Column:
    """Parse a 64-bit integer written without quotes, fraction or exponent. Any other value becomes null."""
    # Failed casts are slow, so only cast values that match the integer pattern.
    return when(value.rlike(r"\A-?[0-9]++\z"), value.try_cast("bigint"))


def infer_value_type(value: Column) -> Column:
    """Infer the Spark type name of a member's value. Return null for a JSON null."""
    return (
        when(value.startswith(_STRING_MARKER), "string")
        .when(value.startswith("{"), "struct")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(as_integer(value).isNotNull(), "bigint")
        .when(value.isNotNull(), "double")
    )
