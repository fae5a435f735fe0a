"""Helpers for building small test corpora. All texts, including malformed ones, are synthetic."""

import random
import string
from collections.abc import Hashable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    *[None, "", " ", "\n\n", " \t\r\n\v\f", "?!", "12 34", "x", "\x00", "a\x00b"],
    *["Øvre ÅS", "øvre ås", "İ ß ΟΔΟΣ", "K", "é ́é", "😷 ～ 漢字", "no\xa0break "],
    *["Two Words", "two  WORDS\n", "it's <|endoftext|> 'll"],
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "anchor bucket component_id content count digest end features guest key kept length line lines"
    " line_no node offset other owner range region root score shingles spans start other_id"
    " weight words"
).split()

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a repartitioned ``(doc_id, text)`` DataFrame with a null-ID row and conflicting columns."""
    ids, texts = zip(*rows, (None, "a row without an id"), strict=True)
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_columns = {name: lit(None).cast("string") for name in CONFLICTING_COLUMNS}
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def numbered(texts: Iterable[str | None]) -> dict[int, str | None]:
    """Assign non-sequential IDs to the texts, including negative IDs and IDs beyond 32 bits."""
    texts = list(texts)
    ids = random.Random(0).sample(range(-len(texts), 3 * len(texts) + 1), len(texts))
    return {
        id_ * (1 if id_ % 3 else 1 << 40): text
        for id_, text in zip(ids, texts, strict=True)
    }


def read_table_records(data_dir: str, table: str = "documents") -> list[dict]:
    """Read a Parquet table from ``data_dir`` as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def lowercase_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").translate(_ASCII_LOWER_TABLE)


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate ``count`` random words that are unlikely to repeat."""
    return [
        "".join(rng.choices("aeinorstüß", k=rng.randint(3, 7))) for _ in range(count)
    ]


def replace_words(rng: random.Random, original: list[str], num_edits: int) -> list[str]:
    """Return a copy of ``original`` with ``num_edits`` words replaced at random."""
    edited = list(original)
    for index in rng.sample(range(len(edited)), num_edits):
        (edited[index],) = generate_words(rng, 1)
    return edited


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@contextmanager
def checkpoint_bytes(spark: SparkSession) -> Iterator[list[int]]:
    """Record the total size of the ``with`` block's checkpoints after each one and on exit."""
    df_class = type(spark.range(0))
    checkpoints = {}
    sizes = []
    original_checkpoint = df_class.checkpoint

    def record_size() -> None:
        sizes.append(
            sum(
                file.stat().st_size
                for folder in checkpoints
                for file in folder.glob("part-*")
            )
        )

    def track_checkpoint(df: DataFrame) -> DataFrame:
        checkpointed = original_checkpoint(df)
        folder = (
            checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
        # Keep a reference to the DataFrame so garbage collection cannot delete its checkpoint files.
        checkpoints[Path(urlparse(folder).path)] = checkpointed
        record_size()
        return checkpointed

    with patch.object(df_class, "checkpoint", track_checkpoint):
        yield sizes
    record_size()
