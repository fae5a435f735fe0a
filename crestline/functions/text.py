"""Match, normalize and escape text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    collate,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    trim,
)

# Characters that would break a key-value line, or that text readers drop at the start of a file:
# backslash, tab, line feed, carriage return and the byte order mark.
_ESCAPES = {char: f"\\u{ord(char):04X}" for char in "\\\t\n\r\ufeff"}


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches; unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def lower_case(text: Column) -> Column:
    """Lowercase using Unicode rules, independent of the executor locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def normalize_name(text: Column) -> Column:
    """Lowercase, collapse whitespace and trim; return null if the result is empty."""
    return nullif(trim(regexp_replace(lower_case(text), r"\s+", " ")), lit(""))


def tags_of(listing: Column) -> Column:
    """Extract the distinct lowercase tags from a list string such as ``['StayIn', 'stayin']``."""
    # Pad quotes with spaces so text outside a tag cannot affect Greek final-sigma lowercasing.
    padded_text = lower_case(replace(listing, lit("'"), lit(" ' ")))
    tags = regexp_extract_all(padded_text, lit("' ([^']*) '"), 1)
    return array_distinct(array_remove(tags, ""))


def string_array(*column_names: str) -> Column:
    """Combine the named columns into an array of strings."""
    return array(*(col(name).cast("string") for name in column_names))


def escape(text: Column, characters: str = "".join(_ESCAPES)) -> Column:
    """Escape ``characters`` as ``\\uXXXX``; by default, all that are unsafe in a key-value line."""
    for char in characters:
        text = replace(text, lit(char), lit(_ESCAPES[char]))
    return text


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    for char, escape_sequence in reversed(_ESCAPES.items()):
        text = replace(text, lit(escape_sequence), lit(char))
    return text
