"""Parse and serialise the fields of the tab-separated text format."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, FloatType, IntegerType

# Separators, null marker and accepted numeric patterns of the text format.
FIELD_SEPARATOR = "\t"
LIST_SEPARATOR = ","
NULL_MARKER = "\\N"
INTEGER_SYNTAX = r"\A[+-]?[0-9]+\z"
FLOAT_SYNTAX = r"\A *[+-]?(?:NaN|Infinity|(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?) *\z"


def null_if_marker(text: Column) -> Column:
    """Return null if the entire field is the null marker. Empty strings are preserved."""
    return F.when(text != NULL_MARKER, text)


def split_fields(line: Column) -> Column:
    """Split a line into fields, dropping trailing empty fields. Quotes are treated as literals."""
    return _split_dropping_trailing(line, FIELD_SEPARATOR)


def split_list(text: Column) -> Column:
    """Split a list field into elements: ``a,b,`` has two, ``,`` has none and ``a,,b`` has three."""
    return _split_dropping_trailing(text, LIST_SEPARATOR)


def parse_number(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as a number, returning null if it is malformed or out of range.

    Spark's cast alone is too permissive: it would accept `` 12``, ``inf`` and ``nan``.
    """
    pattern = INTEGER_SYNTAX if isinstance(data_type, IntegerType) else FLOAT_SYNTAX
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``, returning null for the null marker or a malformed number."""
    if isinstance(data_type, (IntegerType, FloatType)):
        return parse_number(text, data_type)
    if isinstance(data_type, ArrayType):
        return split_list(null_if_marker(text))
    return null_if_marker(text)


def as_text(value: Column, data_type: DataType) -> Column:
    """Convert a value to a display string, joining arrays with commas and preserving nulls."""
    if isinstance(data_type, ArrayType):
        return F.array_join(value, LIST_SEPARATOR)
    return value.cast("string")


def format_field(value: Column, data_type: DataType) -> Column:
    """Serialise a value to a field that :func:`parse_field` accepts."""
    text = as_text(value, data_type)
    if isinstance(data_type, ArrayType):
        text = F.when(
            F.array_size(F.array_compact(value)) == 0, LIST_SEPARATOR
        ).otherwise(text)
    elif isinstance(data_type, FloatType):
        text = F.when(value.isNotNull(), _format_one_decimal(value))
    return F.coalesce(text, F.lit(NULL_MARKER))


def _format_one_decimal(value: Column) -> Column:
    # A decimal cannot represent NaN, infinity or very large floats, so fall back to printf.
    decimal_text = value.try_cast("decimal(38,1)").cast("string")
    return F.coalesce(decimal_text, F.format_string("%.1f", value))


def _split_dropping_trailing(text: Column, separator: str) -> Column:
    trimmed = F.rtrim(text, F.lit(separator))
    only_separators = text.startswith(separator) & (trimmed == "")
    return F.when(only_separators, F.array()).otherwise(F.split(trimmed, separator))
