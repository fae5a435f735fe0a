"""Start, await and stop a job's streaming queries."""

from __future__ import annotations

import time
from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from crestline.concurrency import meanwhile
from crestline.session import default_settings
from crestline.sinks.documents import write_partitions
from crestline.sinks.output import OutputLayout
from crestline.sources.tables import get_table_source
from crestline.storage import fresh_folder, is_mounted

_POLL_SECONDS = 1

# State grows with the number of keys, so store it off-heap and use changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a mounted disk, Spark's default checkpoint file manager spawns several processes per rename.
_MOUNTED_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


class StreamJob:
    """A group of streaming queries that write results and checkpoints to one output folder.

    Args:
        name: The job name, followed by the parameters that its persisted state depends on. An
            output folder written under a different name is rejected.
        seconds: The trigger interval.
        once: Process all available input and stop, instead of running continuously.
    """

    def __init__(
        self, spark: SparkSession, name: str, output: str, seconds: int, once: bool
    ) -> None:
        self.folders = OutputLayout.claim(spark, output, name)
        self.queries: list[StreamingQuery] = []
        self._spark = spark
        self._trigger = (
            {"availableNow": True} if once else {"processingTime": f"{seconds} seconds"}
        )
        self._seconds, self._once = seconds, once
        self._in_trigger = Lock()
        self._last_trigger = time.monotonic()
        self._at_rest: Callable[[], None] | None = None

    def append(self, df: DataFrame, folder: str) -> StreamJob:
        """Append each row of a stream exactly once to the Parquet table ``folder``."""
        writer = df.writeStream.format("parquet").option(
            "path", self.folders.folder(folder)
        )
        return self._start(writer, folder)

    def on_trigger(
        self,
        df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamJob:
        """Call ``handler(micro_batch, commit)`` with each trigger's output.

        On restart, Spark replays an incomplete micro-batch with the same rows and commit ID.
        """

        def run_handler(micro_batch: DataFrame, commit: int) -> None:
            with self._in_trigger:
                self._last_trigger = None
                handler(micro_batch, commit)
                self._last_trigger = time.monotonic()

        return self._start(
            df.writeStream.outputMode(mode).foreachBatch(run_handler), "result"
        )

    def at_rest(self, callback: Callable[[], None]) -> None:
        """Register a callback that :meth:`wait` runs whenever the input is exhausted or idle."""
        self._at_rest = callback

    def quarantine(self, rejects: DataFrame) -> StreamJob:
        """Start a separate query that appends rejected lines to the ``rejects`` folder."""
        return self.append(rejects, "rejects")

    def setting_aside(
        self, rejects: DataFrame | None, commit: int
    ) -> AbstractContextManager[None]:
        """Write a trigger's rejects, if any, to the ``rejects`` folder while the ``with`` block runs."""
        if rejects is None:
            return nullcontext()
        rejects_with_commit = rejects.withColumn("commit", lit(commit))
        return meanwhile(
            write_partitions, rejects_with_commit, self.folders.rejects, "commit"
        )

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            while not all(
                [query.awaitTermination(_POLL_SECONDS) for query in self.queries]
            ):
                if not self._once and all(map(_is_drained, self.queries)):
                    self._rest(idle_seconds=2 * self._seconds)
            if self._once:
                self._rest(idle_seconds=0)
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries. The job can be restarted with the same output folder."""
        for query in self.queries:
            query.stop()

    def _rest(self, idle_seconds: float) -> None:
        if self._at_rest is None:
            return
        with self._in_trigger:
            if (
                self._last_trigger
                and time.monotonic() - self._last_trigger >= idle_seconds
            ):
                self._at_rest()
                self._last_trigger = None

    def _start(self, writer: DataStreamWriter, name: str) -> StreamJob:
        checkpoint = self.folders.checkpoint(name)
        disk_settings = (
            _MOUNTED_DISK_SETTINGS if is_mounted(self._spark, checkpoint) else {}
        )
        writer = writer.trigger(**self._trigger)
        try:
            # A query copies the session settings at startup, so they can be restored afterwards.
            with default_settings(self._spark, {**_STATE_SETTINGS, **disk_settings}):
                self.queries.append(writer.start(checkpointLocation=checkpoint))
        except Exception:
            self.stop()
            raise
        return self


def _is_drained(query: StreamingQuery) -> bool:
    return query.lastProgress is not None and not query.status["isDataAvailable"]


def replay_table(
    start: Callable[..., StreamJob], spark: SparkSession, data_dir: str, table: str
) -> str:
    """Replay a table from ``data_dir`` through a streaming job and return its new output folder."""
    output = fresh_folder(spark)
    start(spark, get_table_source(data_dir, table), output, once=True).wait()
    return output
