"""Key-value text output: each line holds a key, a tab and comma-separated values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws


def format_key_value_line(
    key_cols: Sequence[Column], value_cols: Sequence[Column]
) -> Column:
    """Format a row as a line. Floats are rendered like ``0.0``, ``0.33333334`` and ``1.0E-4``."""

    def join_with_commas(columns: Sequence[Column]) -> Column:
        return concat_ws(",", *(column.cast("string") for column in columns))

    return concat_ws("\t", join_with_commas(key_cols), join_with_commas(value_cols))


def write_text(
    df: DataFrame, path: str, line: Column, order: Sequence[str] = ()
) -> None:
    """Write one UTF-8 ``line`` per row to a new directory.

    Reading the part files in name order yields rows sorted by ``order``, or in their existing order
    if it is empty. Each task writes one range partition, avoiding a single-reducer bottleneck.
    """
    sorted_df = df.orderBy(*order) if order else df
    sorted_df.select(line).write.mode("errorifexists").text(path)
