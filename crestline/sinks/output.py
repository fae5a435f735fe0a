"""The directory layout of a job's output."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from crestline.storage import exists, resolve_hadoop_path


@dataclass(frozen=True)
class OutputLayout:
    """The output paths of one job. Nothing else under ``root`` is ever written or overwritten."""

    root: str

    @classmethod
    def claim(cls, spark: SparkSession, root: str, job_name: str) -> OutputLayout:
        """Mark a new or empty directory as owned by ``job_name``, or reuse one it already owns.

        Reruns overwrite existing data, so any other non-empty directory raises ``FileExistsError``.
        """
        output = cls(root)
        file_system, marker_path = resolve_hadoop_path(
            spark, output.folder(f"_crestline-{job_name}")
        )
        if not file_system.exists(marker_path):
            if (
                exists(spark, root)
                and len(file_system.listStatus(marker_path.getParent())) > 0
            ):
                raise FileExistsError(
                    f"{root} is not empty, and not the output of {job_name}."
                )
            file_system.createNewFile(marker_path)
        return output

    @classmethod
    def create(cls, spark: SparkSession, root: str) -> OutputLayout:
        """Return a layout for ``root``, which must not exist yet."""
        if exists(spark, root):
            raise FileExistsError(f"The output folder already exists: {root}")
        return cls(root)

    @property
    def result(self) -> str:
        """The path of the job's main output."""
        return self.folder("result")

    @property
    def rejects(self) -> str:
        """The path of the rejected input records."""
        return self.folder("rejects")

    def state(self, name: str) -> str:
        """Return the path of a state table the job needs to resume after a restart."""
        return self.folder(f"state/{name}")

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location of a streaming query."""
        return self.folder(f"checkpoints/{name}")

    def folder(self, name: str) -> str:
        """Return the path of ``name`` under the output root."""
        return f"{self.root.rstrip('/')}/{name}"


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).filter(lit(False))


def read_or_empty(
    spark: SparkSession, path: str, schema: str, format: str = "parquet"
) -> DataFrame:
    """Read the ``schema`` columns from ``path``, or return an empty DataFrame if no files exist."""
    empty_df = create_empty_df(spark, schema)
    if not exists(spark, path):
        return empty_df
    stored_df = spark.read.load(path, format, schema)
    return (
        stored_df.select(*empty_df.columns)
        if len(stored_df._jdf.inputFiles())
        else empty_df
    )
