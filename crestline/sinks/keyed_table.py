"""A file-based table with upserts and tiered compaction."""

import time
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, regexp_extract, row_number

from crestline.operators.skew import BROADCAST_THRESHOLD_BYTES, estimate_total_bytes
from crestline.sinks.output import create_empty_df
from crestline.storage import (
    list_committed_folders,
    resolve_hadoop_path,
    materialize_with_metrics,
)

COMPACTION_INTERVAL = 16
READER_GRACE_SECONDS = 600

_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


class _CommitRange(NamedTuple):
    """The inclusive range of commits stored in one folder."""

    first: int
    last: int


class KeyedTable:
    """A single-writer, merge-on-read table of the current rows per key, with numbered commits.

    Each commit writes one folder and becomes visible only once Spark marks it complete, so an
    interrupted write leaves the last committed snapshot readable. Retrying a commit overwrites
    the earlier attempt.

    An upsert writes only its own rows, and ``read`` resolves the current rows for each key. By
    default, every 16th commit also compacts the previous 15, every 256th the previous 255, and so
    on. This keeps both the folder count and write amplification low.

    Args:
        schema: Table schema as a DDL string.
        key_cols: Primary key columns, compared with null-safe equality.
        merge: Reduces rows from multiple commits to the current rows, and must accept its own
            output as input. Defaults to keeping the row from the latest commit.
        format: ``"parquet"``, or ``"json"`` for documents.
        merge_every: Number of folders in one tier that are compacted into one in the next tier.
        grace_seconds: How long to retain an obsolete folder for in-flight readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key_cols: Sequence[str],
        *,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        format: str = "parquet",
        merge_every: int = COMPACTION_INTERVAL,
        grace_seconds: float = READER_GRACE_SECONDS,
    ) -> None:
        self._spark = spark
        self._path = path
        self._empty = create_empty_df(spark, schema)
        self._keys = list(key_cols)
        self._merge = merge or self._latest_commit_wins
        self._format = format
        self._merge_every = merge_every
        self._grace_seconds = grace_seconds
        self._own_folders_last_needed: dict[_CommitRange, float] = {}

    def next_commit(self) -> int:
        """Return the last completed commit number plus one, or 0 if there are no commits."""
        return max((folder.last + 1 for folder in self._live_folders()), default=0)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot prior to commit ``before``."""
        folders = self._live_folders(before)
        return self._current(self._load(folders), folders)

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Like :meth:`read`, but return only rows matching ``keys_df`` on the leading key columns.

        Files are sorted by key, so a range filter on the first key column enables data skipping.
        """
        folders = self._live_folders(before)
        if not folders:
            return self._empty
        first_key = col(self._keys[0])
        key_type = keys_df.schema[self._keys[0]].dataType
        bounds = {
            "low": F.min(first_key).cast("string"),
            "high": F.max(first_key).cast("string"),
        }
        keys_df, metrics = materialize_with_metrics(
            keys_df.distinct(), size=estimate_total_bytes(keys_df), **bounds
        )
        in_range = (
            first_key.between(*(lit(metrics[bound]).cast(key_type) for bound in bounds))
            | first_key.isNull()
        )
        stored_df = self._load(folders).filter(in_range)
        join_condition = reduce(
            and_, (stored_df[key].eqNullSafe(keys_df[key]) for key in keys_df.columns)
        )
        lookup_df = (
            broadcast(keys_df)
            if metrics["size"] <= BROADCAST_THRESHOLD_BYTES
            else keys_df
        )
        return self._current(stored_df.join(lookup_df, join_condition, "semi"), folders)

    def upsert(self, df: DataFrame, commit: int) -> None:
        """Upsert ``df``, compacting earlier commits when due. Its rows must already be merged."""
        compaction_span = 1
        while (commit + 1) % (compaction_span * self._merge_every) == 0:
            compaction_span *= self._merge_every
        to_compact = [
            folder
            for folder in self._live_folders(commit)
            if folder.last > commit - compaction_span
        ]
        if to_compact:
            updates_df = df.select(*self._empty.columns, lit(commit).alias("_commit"))
            df = self._merge(self._load(to_compact).unionByName(updates_df))
        self._write(
            df, _CommitRange(to_compact[0].first if to_compact else commit, commit)
        )

    def replace(self, df: DataFrame, commit: int) -> None:
        """Replace the entire table with ``df``."""
        self._write(df, _CommitRange(0, commit))

    def _live_folders(self, before: int | None = None) -> list[_CommitRange]:
        """List the committed folders that have not been superseded, oldest first."""
        names = list_committed_folders(self._spark, self._path)
        folders = [_CommitRange(*map(int, name.split("-"))) for name in names]
        live_folders: list[_CommitRange] = []
        for folder in sorted(folders, key=lambda folder: folder.last, reverse=True):
            if before is None or folder.last < before:
                live_folders.insert(0, folder)
                before = folder.first
        return live_folders

    def _path_of(self, folder: _CommitRange) -> str:
        return f"{self._path}/{folder.first:08d}-{folder.last:08d}"

    def _load(self, folders: Sequence[_CommitRange]) -> DataFrame:
        if not folders:
            return self._empty
        paths = [self._path_of(folder) for folder in folders]
        commit = regexp_extract("_metadata.file_path", r"-(\d+)/[^/]+\z", 1).cast(
            "bigint"
        )
        df = self._spark.read.load(paths, self._format, self._empty.schema)
        return df.select("*", commit.alias("_commit"))

    def _current(self, df: DataFrame, folders: Sequence[_CommitRange]) -> DataFrame:
        return (self._merge(df) if len(folders) > 1 else df).select(
            *self._empty.columns
        )

    def _latest_commit_wins(self, df: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self._keys).orderBy(desc("_commit"))
        return df.withColumn("_age", row_number().over(newest_first)).filter(
            col("_age") == 1
        )

    def _write(self, df: DataFrame, folder: _CommitRange) -> None:
        sorted_df = df.select(*self._empty.columns).sortWithinPartitions(*self._keys)
        sorted_df.write.save(
            self._path_of(folder), self._format, "overwrite", **_WRITE_OPTIONS
        )
        self._own_folders_last_needed[folder] = time.monotonic()
        self._drop_own_folders(needed={*self._live_folders(before=folder.last), folder})

    def _drop_own_folders(self, needed: set[_CommitRange]) -> None:
        """Delete obsolete folders after the grace period, but only those this instance wrote."""
        now = time.monotonic()
        for folder, last_needed_at in list(self._own_folders_last_needed.items()):
            if folder in needed:
                self._own_folders_last_needed[folder] = now
            elif now - last_needed_at >= self._grace_seconds:
                file_system, hadoop_path = resolve_hadoop_path(
                    self._spark, self._path_of(folder)
                )
                file_system.delete(hadoop_path, True)
                del self._own_folders_last_needed[folder]
