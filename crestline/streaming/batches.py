"""Time-based batching, independent of Spark's trigger boundaries.

A batch consists of the lines received in one clock interval. A live trigger contains one batch,
but a catch-up trigger contains many, and the last one may continue in the next trigger. Jobs
therefore group by ``batch_start`` and process any number of batches in one pass.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, lit, when

from crestline.concurrency import meanwhile
from crestline.functions.dates import interval_start, time_bucket_index
from crestline.operators.rejects import HEADER_REASON, REJECT_COLUMN, split_rejects
from crestline.sinks.documents import write_partitions
from crestline.sinks.keyed_table import KeyedTable
from crestline.sinks.output import OutputLayout
from crestline.storage import exists, materialize_with_metrics

OUT_OF_ORDER = "out_of_order"


def with_batch_start(lines: DataFrame, seconds: int) -> DataFrame:
    """Add ``batch_start``, the start of the batch interval in which each line was received."""
    return lines.withColumn("batch_start", interval_start(col("received_at"), seconds))


def get_latest_batch_start(df: DataFrame) -> Column:
    """Return the latest ``batch_start`` as a scalar subquery. Only that batch may be incomplete."""
    return df.agg(F.max("batch_start")).scalar()


def out_of_order(previous_state: DataFrame) -> Column:
    """Return the reject reason for lines received before the latest batch in ``previous_state``."""
    latest_batch_start = previous_state.agg(
        F.max("batch_start").cast("string")
    ).first()[0]
    return when(
        col("received_at") < lit(latest_batch_start).cast("timestamp_ntz"), OUT_OF_ORDER
    )


class Reduced(NamedTuple):
    """A trigger's materialized aggregation result and its observed metrics.

    Attributes:
        rows: Rows with ``batch_start`` and, if the job rejects lines, ``REJECT_COLUMN``.
        count: The row count.
        batches: Distinct batch start times in epoch seconds. Elapsed time bounds the list's size.
        rejects: The rejected lines in ``rows``, or None if there are none.
    """

    rows: DataFrame
    count: int
    batches: list[int]
    rejects: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame) -> "Reduced":
        """Materialize ``df`` and collect its metrics."""
        has_reject_column = REJECT_COLUMN in df.columns
        is_rejected = (
            col(REJECT_COLUMN)["reason"] != HEADER_REASON
            if has_reject_column
            else lit(False)
        )
        df, metrics = materialize_with_metrics(
            df,
            count=F.count("*"),
            batches=collect_set(_batch_start_seconds()),
            bad=count_if(is_rejected),
        )
        rejects = split_rejects(df).rejects if metrics["bad"] else None
        return cls(df, metrics["count"], metrics["batches"], rejects)


class BatchPartStore:
    """Stores partial results by batch and trigger, for jobs whose batches are independent.

    A trigger publishes each affected batch from all of that batch's partial results. Lines can
    therefore arrive in any order, and unaffected batches are not read.
    """

    def __init__(self, layout: OutputLayout) -> None:
        self._path = layout.state("batch_parts")

    @contextmanager
    def completing(
        self,
        part: DataFrame,
        reduced: Reduced,
        commit: int,
        merge: Callable[[DataFrame], DataFrame],
    ) -> Iterator[Reduced]:
        """Yield the merged batches while concurrently writing ``part``, derived from ``reduced``."""
        spark = part.sparkSession
        partition_paths = [
            f"{self._path}/second={epoch_second}"
            for epoch_second in reduced.batches
            if commit > 0
        ]
        merged = reduced._replace(rows=part)
        if existing_paths := [path for path in partition_paths if exists(spark, path)]:
            previous_parts = (
                spark.read.schema(part.schema)
                .option("basePath", self._path)
                .parquet(*existing_paths)
            )
            previous_parts = previous_parts.filter(col("commit") < commit).select(
                *part.columns
            )
            merged = Reduced.of(merge(part.union(previous_parts)))
        keyed_part = part.withColumns(
            {"second": _batch_start_seconds(), "commit": lit(commit)}
        )
        with meanwhile(write_partitions, keyed_part, self._path, "second", "commit"):
            yield merged


def _batch_start_seconds() -> Column:
    return time_bucket_index(col("batch_start"), 1)


class OpenBatchState:
    """Stores the aggregated rows of a job's latest batch between triggers.

    Used by jobs whose batches depend on earlier ones, so older batches cannot be reopened.
    The job republishes the latest batch as new rows arrive. Its aggregation must therefore accept
    its own output as input, and the job must overwrite any previous output for that batch.

    Args:
        schema: DDL schema of the aggregated rows, excluding ``batch_start``.
    """

    def __init__(self, spark: SparkSession, layout: OutputLayout, schema: str) -> None:
        path = layout.state("open_batch")
        state_schema = f"batch_start timestamp_ntz, {schema}"
        self._table = KeyedTable(
            spark, path, state_schema, ["batch_start"], grace_seconds=0
        )

    def left_behind(self, commit: int) -> Column:
        """Return :func:`out_of_order` for the lines of trigger ``commit``."""
        return out_of_order(self._table.read(before=commit))

    def completing(self, new_rows: DataFrame, commit: int) -> DataFrame:
        """Union a trigger's rows with the open batch stored before ``commit``."""
        return new_rows.unionByName(
            self._table.read(before=commit), allowMissingColumns=True
        )

    @contextmanager
    def carrying(self, batches: DataFrame, commit: int) -> Iterator[None]:
        """Save the latest of the materialized ``batches`` while the caller publishes all of them."""
        latest_batch = batches.filter(
            col("batch_start") == get_latest_batch_start(batches)
        )
        with meanwhile(self._table.replace, latest_batch, commit):
            yield
