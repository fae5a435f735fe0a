"""Five-stage ``crestline.llm`` pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last preserve the document schema.
The first stage drops rows with a null ``doc_id`` and rows whose text is null or has no letters; the
second drops duplicate rows. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from crestline.llm.decontamination import drop_contaminated
from crestline.llm.exact_dedup import drop_exact_duplicates
from crestline.llm.jaccard_join import drop_near_duplicates
from crestline.llm.language_id import filter_by_language, sample_languages
from crestline.llm.packing import pack_pieces
from crestline.llm.queries import read_corpus_table, build_training_pieces
from crestline.storage import fresh_folder, resolve_hadoop_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Learn languages from the ``lang`` labels and drop documents without a confident match."""
    return filter_by_language(docs, sample_languages(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the smallest ID."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster (shingle similarity threshold 0.8)."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with any item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return their pieces with IDs and packed sequence positions."""
    return pack_pieces(build_training_pieces(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table, writing each stage's output to shared storage.

    Each output is about as large as the corpus, so it is deleted once the next one is written.
    """
    df = read_corpus_table(spark, sf_dir)
    work_dir = fresh_folder(spark)
    previous_path = None
    for name, stage in STAGES:
        stage_path = f"{work_dir}/{name}"
        stage(spark, df, sf_dir).write.parquet(stage_path)
        if previous_path:
            file_system, hadoop_path = resolve_hadoop_path(spark, previous_path)
            file_system.delete(hadoop_path, True)
        df = spark.read.parquet(stage_path)
        previous_path = stage_path
    return df
