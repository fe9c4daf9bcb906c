"""Lossless serialization of names and numbers as CSV fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    greatest,
    length,
    lit,
    overlay,
    repeat,
    replace,
    rpad,
    rtrim,
    substring,
    substring_index,
    to_json,
    translate,
    when,
)

FLAG_MARKER = "*"
# Matches one field written by ``format_name_field``. It never backtracks, so names can be of any length.
NAME_PATTERN = '"(?:[^"]++|"")*+"'


def format_name_field(name: Column | str) -> Column:
    """Format a name as a quoted, single-line CSV field. Backslashes and control characters are JSON-escaped."""
    json = to_json(array(name))
    escaped = substring(json, 3, length(json) - 4)
    return concat(lit('"'), replace(escaped, lit('\\"'), lit('""')), lit('"'))


def parse_name_field(field: Column) -> Column:
    """Parse a field written by ``format_name_field`` back into the original name."""
    escaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('\\"'))
    return get(from_json(concat(lit('["'), escaped, lit('"]')), "array<string>"), 0)


def format_number_field(number: Column | str) -> Column:
    """Format a double or decimal at full precision without scientific notation; null becomes an empty string."""
    number = col(number) if isinstance(number, str) else number
    text = number.cast("string")
    digits = rtrim(translate(substring_index(text, "E", 1), "-.", ""), lit("0"))
    point_pos = substring_index(text, "E", -1).try_cast("int") + 1
    small_form = concat(lit("0."), repeat(lit("0"), -point_pos), digits)
    padded = rpad(digits, greatest(length(digits), point_pos + 1), "0")
    large_form = overlay(padded, lit("."), point_pos + 1, 0)
    expanded = concat(
        when(number < 0, "-").otherwise(""),
        when(point_pos > 0, large_form).otherwise(small_form),
    )
    return when(text.contains("E"), expanded).otherwise(coalesce(text, lit("")))


def format_flagged_fields(number: Column | str, flagged: Column) -> Column:
    """Format two CSV fields: the number, then ``FLAG_MARKER`` if flagged or an empty field otherwise.

    The flag has its own field so that spreadsheets still treat the value as numeric.
    """
    return concat(
        format_number_field(number), when(flagged, f",{FLAG_MARKER}").otherwise(",")
    )
