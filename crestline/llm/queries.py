"""Queries that run each operator on a data directory, returning digests in place of texts."""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
)

from crestline.llm.decontamination import find_contamination
from crestline.llm.exact_dedup import find_exact_duplicates
from crestline.llm.jaccard_join import find_near_duplicates
from crestline.llm.language_id import identify_languages, sample_languages
from crestline.llm.licenses import scan_licenses
from crestline.llm.line_dedup import remove_repeated_lines
from crestline.llm.packing import SEQUENCE_TOKENS, pack_pieces
from crestline.llm.quality import classify_quality
from crestline.llm.substring_dedup import remove_repeated_passages
from crestline.llm.token_counts import count_tokens
from crestline.llm.tokenizing import tokenize_into_pieces, get_tokenizer_path

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 0


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``labels`` or ``benchmark`` from a data directory."""
    return spark.read.parquet(posixpath.join(data_dir, f"{table}.parquet"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.8 on five-word shingles."""
    return find_near_duplicates(read_corpus_table(spark, sf_dir))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the bytes and unigram tokens in each document."""
    return count_tokens(
        read_corpus_table(spark, sf_dir), get_tokenizer_path(COUNTING_MODEL)
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, with one of four folds ``held_out`` from training."""
    docs = read_corpus_table(spark, sf_dir)
    held_out = _assign_fold(4) == 2
    predictions = identify_languages(docs, sample_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position."""
    return pack_pieces(
        build_training_pieces(read_corpus_table(spark, sf_dir)).drop("ids")
    )


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Split ``docs`` into pieces with the default tokenizer and add a token id checksum to each."""
    path = get_tokenizer_path(PACKING_TOKENIZER)
    pieces = tokenize_into_pieces(
        docs, path, capacity=SEQUENCE_TOKENS, end_id=END_OF_DOCUMENT_ID
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality, with one of five folds ``held_out`` from training."""
    held_out = _assign_fold(5) == 0
    train_labels = read_corpus_table(spark, sf_dir, "labels").filter(~held_out)
    scored = classify_quality(read_corpus_table(spark, sf_dir), train_labels)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "strength"
    )


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first of each matching group, and summarize per document."""
    cleaned = remove_repeated_lines(read_corpus_table(spark, sf_dir))
    return cleaned.withColumn("kept_sha256", sha2("text", 256)).drop("text")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark n-grams and summarize the matched items."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return find_contamination(read_corpus_table(spark, sf_dir), benchmark).select(
        "doc_id",
        "n_words",
        _total_span_length("spans").alias("n_hit"),
        _count_elements("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the licenses detected in each document. Base phrases count even if suppressed."""
    base_matches = F.filter("detections", lambda match: match["base"])
    retained_matches = F.filter(
        "detections", lambda match: match["base"] | ~match["suppressed"]
    )
    return scan_licenses(read_corpus_table(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        _count_elements(base_matches).alias("n_base"),
        array_min(base_matches["start"]).cast("bigint").alias("first_word"),
        array_max(base_matches["start"]).cast("bigint").alias("last_word"),
        _format_labels(base_matches["label"]).alias("base_labels"),
        _format_labels(retained_matches["label"]).alias("labels"),
        coalesce(array_max(retained_matches["confidence"]), lit(0.0)).alias("score"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated passages of at least 400 bytes and summarize the removals per document."""
    return remove_repeated_passages(read_corpus_table(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        _total_span_length("spans").alias("n_removed"),
        _count_elements("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the largest ``doc_id`` as kept."""
    return find_exact_duplicates(read_corpus_table(spark, sf_dir), keep="largest")


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def _count_elements(values: Column | str) -> Column:
    return size(values).cast("bigint")


def _total_span_length(spans_col: str) -> Column:
    zero = lit(0).cast("bigint")
    return aggregate(
        spans_col, zero, lambda total, span: total + span["end"] - span["start"]
    )


def _format_labels(labels: Column) -> Column:
    return array_join(array_sort(array_distinct(labels)), ",")
