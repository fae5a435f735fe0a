"""Shared batch job helpers for handling invalid lines and running against a data directory."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession

from crestline.concurrency import meanwhile
from crestline.operators.rejects import Reduction, reduce_and_split_rejects
from crestline.sinks.documents import write_table
from crestline.sinks.output import OutputLayout
from crestline.sources.layout import Layout
from crestline.sources.location import Source
from crestline.sources.tables import get_table_source
from crestline.storage import fresh_folder

OnError = Literal["quarantine", "drop", "fail"]
BatchJob = Callable[[SparkSession, Source, str], DataFrame]


class InvalidLineError(ValueError):
    """Raised when a job running with ``on_error="fail"`` encounters an invalid line."""


@contextmanager
def screened(
    lines: DataFrame,
    layout: Layout,
    output: OutputLayout,
    on_error: OnError,
    reduce: Reduction | None = None,
) -> Iterator[DataFrame]:
    """Yield valid lines as typed rows, and quarantine, drop or fail on invalid ones.

    An aggregating job passes its first step as ``reduce`` and receives the aggregated result, so a
    single scan produces both valid rows and rejects. With ``on_error="fail"``, the error is raised
    before the ``with`` block runs, leaving the previous result intact.
    """
    if on_error not in get_args(OnError):
        raise ValueError(
            f"on_error must be one of {get_args(OnError)}, not {on_error!r}."
        )
    if reduce:
        valid_df, rejects_df = reduce_and_split_rejects(layout.mark(lines), reduce)
    else:
        valid_df = layout.parse(lines)
        rejects_df = layout.rejects(lines)

    if on_error == "quarantine":
        with meanwhile(write_table, rejects_df, output.rejects):
            yield valid_df
    elif on_error == "fail" and (reject := rejects_df.first()):
        raise InvalidLineError(
            f"{reject.file_name} ({reject.reason}): {reject.raw_line}"
        )
    else:
        yield valid_df


def run_on_table(
    job: BatchJob, spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    """Run ``job`` on a table in ``data_dir``, writing to a new directory in shared storage."""
    return job(spark, get_table_source(data_dir, table), fresh_folder(spark))
