"""Split files into records, and records into fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    rtrim,
    split,
    try_element_at,
    when,
)

from crestline.functions.text import matches_fully

# All quantifiers are possessive, so matching takes linear time and cannot overflow the stack.
_CSV_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_CSV_CONTENT = r',"?+((?<=")[^"]*+(?:""[^"]*+)*+|[^",]*+)'
_CSV_RECORD = r'((?:[^"\r\n]++|\r(?!\n)|"[^"]*+"?+)*+)(?:\r?\n|\z)'


def split_fields(line: Column) -> Column:
    """Split on every comma, keeping empty fields. Quotes are treated as ordinary characters."""
    return split(line, ",")


def split_filled_fields(line: Column) -> Column:
    """Split like :func:`split_fields`, but drop trailing empty fields."""
    trimmed_line = rtrim(line, lit(","))
    return (
        when((line != "") & ~line.endswith(","), split_fields(line))
        .when(trimmed_line != "", split_fields(trimmed_line))
        .otherwise(array())
    )


def count_fields(line: Column) -> Column:
    """Count the fields that :func:`split_fields` would return, without building the array."""
    return octet_length(line) - octet_length(replace(line, lit(","))) + 1


def count_unfilled_fields(line: Column) -> Column:
    """Count the trailing empty fields that :func:`split_filled_fields` drops."""
    trimmed_line = when(line.endswith(","), rtrim(line, lit(","))).otherwise(line)
    return (
        octet_length(line)
        - octet_length(trimmed_line)
        + (trimmed_line == "").cast("int")
    )


def split_quoted_fields(record: Column) -> Column:
    """Split an RFC 4180 record and strip enclosing quotes; return null if quoting is malformed.

    Inner quotes stay escaped, so :func:`undouble_quotes` only has to run on the fields in use.
    """
    is_well_formed = matches_fully(record, rf"(?:{_CSV_FIELD})(?:,(?:{_CSV_FIELD}))*+")
    fields = regexp_extract_all(concat(lit(","), record), lit(_CSV_CONTENT), 1)
    return when(~record.contains('"'), split_fields(record)).when(
        is_well_formed, fields
    )


def undouble_quotes(field: Column) -> Column:
    """Unescape the doubled quotes in a field returned by :func:`split_quoted_fields`."""
    return replace(field, lit('""'), lit('"'))


def field_at(fields: Column, index: int) -> Column:
    """Return the field at a zero-based ``index`` (negative from the end); null if out of range."""
    return try_element_at(fields, lit(index + 1 if index >= 0 else index))


def split_quoted_records(text: Column) -> Column:
    """Split CSV text into records, preserving empty records and line breaks inside quotes."""
    return regexp_extract_all(text, lit(_CSV_RECORD), 1)


def split_physical_lines(text: Column) -> Column:
    """Split text into lines as Hadoop's line reader does, ignoring quoting."""
    return split(text, r"\r\n|\r|\n")
