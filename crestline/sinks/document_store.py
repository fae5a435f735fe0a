"""A sink that writes a job's documents to a document database."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import sha2, struct, to_json


@dataclass(frozen=True)
class DocumentStore:
    """A collection accessed through a Spark connector that upserts documents by ``_id``.

    Attributes:
        format: Connector name, such as ``"mongodb"``. The connector must be on Spark's classpath.
        options: Connector options, such as the connection URI and collection name.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def put(self, documents_df: DataFrame, key: Sequence[str | Column]) -> None:
        """Write documents from the executors, with a deterministic ``_id`` hashed from ``key``.

        Writes are idempotent: retrying a task, trigger or run does not create duplicates.
        """
        document_id = sha2(to_json(struct(*key)), 256)
        keyed_df = documents_df.select(document_id.alias("_id"), "*")
        keyed_df.write.format(self.format).options(**self.options).mode("append").save()
