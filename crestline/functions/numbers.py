"""Strict numeric parsers and safe arithmetic.

A parser returns null unless the entire string matches its format. A plain cast would also accept
padding, exponents or ``NaN``, all of which indicate a malformed feed line.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, substring_index, trim, try_divide, when

from crestline.functions.text import matches_fully


def parse_number(text: Column, pattern: str, data_type: str) -> Column:
    """Cast ``text`` to ``data_type`` if it matches ``pattern`` and fits the type, else null."""
    return when(matches_fully(text, pattern), text.try_cast(data_type))


def int32(text: Column) -> Column:
    """Parse a 32-bit integer with an optional sign."""
    return parse_number(text, r"[+-]?[0-9]+", "int")


def int64(text: Column) -> Column:
    """Parse a 64-bit integer with an optional sign."""
    return parse_number(text, r"[+-]?[0-9]+", "bigint")


def summable_count(text: Column) -> Column:
    """Parse a signed integer of up to 12 digits, so a sum over millions of rows fits in 64 bits."""
    return parse_number(text, r"[+-]?[0-9]{1,12}", "bigint")


def padded_count(text: Column) -> Column:
    """Parse a :func:`summable_count`, allowing leading and trailing spaces."""
    return summable_count(trim(text))


def plain_count(text: Column, digits: int = 9) -> Column:
    """Parse an unsigned integer of up to ``digits`` digits."""
    return parse_number(text, rf"[0-9]{{1,{digits}}}", "bigint")


def decimal_count(text: Column, digits: int = 9) -> Column:
    """Parse a count like ``12.0`` with up to ``digits`` integer digits, truncating any fraction."""
    integer_part = substring_index(text, ".", 1).try_cast("bigint")
    return when(matches_fully(text, rf"[0-9]{{1,{digits}}}(\.[0-9]+)?"), integer_part)


def float32(text: Column) -> Column:
    """Parse a signed decimal with up to nine integer digits as a 32-bit float."""
    return parse_number(text, r"[+-]?[0-9]{1,9}(\.[0-9]+)?", "float")


def float32_count(text: Column) -> Column:
    """Parse a :func:`float32` and truncate it toward zero."""
    return float32(text).cast("bigint")


def coordinate(text: Column) -> Column:
    """Parse a latitude or longitude in decimal degrees."""
    return parse_number(text, r"[+-]?[0-9]{1,3}(\.[0-9]+)?", "double")


def strip_percent(text: Column) -> Column:
    """Return the substring before any percent sign. The number is not rescaled."""
    return substring_index(text, "%", 1)


def safe_ratio(
    numerator: Column, denominator: Column, data_type: str = "double"
) -> Column:
    """Divide in ``float`` or ``double`` precision, returning 0 when the denominator is 0.

    Spark divides in double precision; casting back to float gives exactly the 32-bit quotient. The
    operands are cast to double first, or the optimizer would skip rounding them to float.
    """
    operands = (
        operand.cast("double").cast(data_type) for operand in (numerator, denominator)
    )
    quotient = try_divide(*operands)
    return when(denominator == 0, 0.0).otherwise(quotient).cast(data_type)


def null_to_zero(number: Column) -> Column:
    """Replace null with 0, e.g. for the delta on the first row of a series."""
    return coalesce(number, lit(0))
