"""Add expensive columns without evaluating them more than once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add new ``columns`` that downstream filters reuse instead of recomputing.

    Catalyst pushes a filter below a projection by inlining the projected expressions, so a line
    would be split and matched again for every predicate on its fields. A filter on a generator's
    output cannot be pushed below it, so this uses a generator that yields one row per input row.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(values)))
