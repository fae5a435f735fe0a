"""A sink that maintains the latest document per key as plain JSON files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64

from crestline.concurrency import meanwhile
from crestline.sinks.documents import write_partitions
from crestline.sinks.keyed_table import KeyedTable
from crestline.sinks.output import OutputLayout
from crestline.storage import materialize_with_metrics

NUM_BUCKETS = 4


class CurrentDocuments:
    """A job's ``result``, hash-partitioned by key into ``buckets`` directories.

    A commit rewrites only the affected buckets, rebuilding them from a state table. Retrying a
    commit after a restart is therefore idempotent, and the output never holds both a stale
    document and its replacement.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: OutputLayout,
        schema: str,
        key: str,
        buckets: int = NUM_BUCKETS,
    ) -> None:
        self._result, self._key = output.result, key
        self._bucket = pmod(xxhash64(key), lit(buckets)).alias("bucket")
        state_schema = f"bucket bigint, {schema}"
        self._table = KeyedTable(
            spark, output.state("documents"), state_schema, ["bucket", key]
        )

    def lookup(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Return the documents for ``keys_df`` as they were prior to commit ``before``."""
        return self._table.lookup(keys_df.select(self._bucket, self._key), before).drop(
            "bucket"
        )

    def put(self, updates_df: DataFrame, commit: int) -> None:
        """Upsert ``updates_df``, which must contain at most one document per key."""
        bucketed_df = updates_df.select(self._bucket, "*")
        updates_df, metrics = materialize_with_metrics(
            bucketed_df, buckets=collect_set("bucket")
        )
        existing_df = self._table.read(before=commit).filter(
            col("bucket").isin(metrics["buckets"])
        )
        join_condition = existing_df[self._key].eqNullSafe(updates_df[self._key])
        merged_df = existing_df.join(updates_df, join_condition, "anti").unionByName(
            updates_df
        )
        with meanwhile(self._table.upsert, updates_df, commit):
            write_partitions(merged_df, self._result, "bucket", format="json")
