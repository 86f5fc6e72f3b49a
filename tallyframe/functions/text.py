"""Column functions for tokenizing text and parsing raw CSV lines."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, length, lit, regexp_extract_all, replace, when

_WORD_PATTERN = r"[^ \t\r\n]+"

# A field is either fully quoted, with inner quotes doubled, or contains no quotes. Possessive quantifiers
# keep matching linear and prevent stack overflows on long lines.
_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'


def words(text: Column) -> Column:
    """Split text on spaces, tabs and line breaks into an array of non-empty tokens."""
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def split_csv_fields(line: Column, num_fields: int) -> Column:
    """Split a CSV line into raw fields, or return null unless it has exactly ``num_fields`` well-formed fields.

    Spark's ``from_csv`` repairs stray and unclosed quotes, so loads that must reject such lines need this
    stricter parser. Pass each element to :func:`unquote_csv_field`.
    """
    is_well_formed = line.rlike(
        r"\A" + ",".join([f"(?:{_CSV_FIELD_PATTERN})"] * num_fields) + r"\z"
    )
    return when(
        is_well_formed,
        regexp_extract_all(concat(line, lit(",")), lit(f"({_CSV_FIELD_PATTERN}),"), 1),
    )


def is_csv_record(line: Column) -> Column:
    """Check whether a line is a well-formed CSV record with any number of fields."""
    return ~line.contains('"') | line.rlike(
        rf"\A(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*+\z"
    )


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the last field of a CSV line has an unclosed quote and so continues on the next line."""
    open_quote_pattern = r'"(?:[^"]++|"")*+'
    return line.contains('"') & line.rlike(
        rf'\A(?:(?:{open_quote_pattern}"|(?!"))[^,]*+,)*+{open_quote_pattern}\z'
    )


def unquote_csv_field(field: Column) -> Column:
    """Unquote and unescape a raw CSV field, returning null if it is empty."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return empty_as_null(when(field.startswith('"'), unquoted).otherwise(field))


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)
