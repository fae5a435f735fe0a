"""Checks common to all corpus queries, and end-to-end pipeline tests."""

import random
import re
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest
from pyspark.sql.functions import col, length, lit, sequence

import corpus_pipeline
from crestline.llm import queries, queries_sql
from crestline.llm.__main__ import main
from crestline.llm.corpus import prepare_join_side
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.corpora import checkpoint_bytes, replace_words, generate_words

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

QUERIES_WITH_SQL = [
    queries.exact_duplicate_groups,
    queries.near_duplicate_groups,
    queries.benchmark_contamination,
]
BUILT_IN_ONLY_QUERIES = [
    queries.exact_duplicate_groups,
    queries.repeated_lines,
    queries.license_notices,
]
OTHER_QUERIES = [
    queries.token_counts,
    queries.document_languages,
    queries.packed_pieces,
    queries.quality_scores,
    queries.repeated_passages,
    corpus_pipeline.run,
]


def name_of(query):
    return query.__name__


def create_data_folder(spark, folder, documents=(), benchmark=()):
    tables = {
        "documents": (documents, DOCUMENTS_SCHEMA),
        "benchmark": (benchmark, "item_id bigint, text string"),
        "labels": ([], "doc_id bigint, quality int, toxic int"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(2).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=name_of)
def test_query_matches_reference_sql_on_sample_corpus(spark, sample_dir, query):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(str(Path(sample_dir, f"{table}.parquet"))).create_view(
            table
        )
    expected = connection.sql(getattr(queries_sql, query.__name__.upper()))
    result_df = query(spark, sample_dir)
    assert result_df.columns == expected.columns
    assert_rows_equal(result_df, expected.fetchall())


@pytest.mark.parametrize(
    "query",
    dict.fromkeys(QUERIES_WITH_SQL + BUILT_IN_ONLY_QUERIES + OTHER_QUERIES),
    ids=name_of,
)
def test_empty_input_returns_no_rows_and_uses_scalable_plans(spark, tmp_path, query):
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def record_plan_and_checkpoint(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    with patch.object(dataframe_cls, "checkpoint", record_plan_and_checkpoint):
        result_df = query(spark, create_data_folder(spark, tmp_path))
    plan = "".join([*plans, get_physical_plan(result_df)])
    assert result_df.collect() == []
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython|SinglePartition", plan
    )
    assert (query in BUILT_IN_ONLY_QUERIES) == ("InArrow" not in plan)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(9)
    clean_docs = [generate_words(rng, 120) for _ in range(5)]
    benchmark_item = generate_words(rng, 20)
    texts = [
        *clean_docs,
        replace_words(rng, clean_docs[1], 1),
        generate_words(rng, 50) + benchmark_item[3:14],
    ]
    texts = [
        *map(" ".join, texts),
        " ".join(clean_docs[0]).replace("a", "A"),
        "12345",
        "",
        None,
    ]
    rows = [
        (i, text, "xx" if i % 2 else None, None, None) for i, text in enumerate(texts)
    ]
    rows += [rows[2], (None, texts[3], "xx", "web", 1)]
    data_dir = create_data_folder(
        spark, tmp_path, rows, [(1, " ".join(benchmark_item))]
    )

    stage_input_ids = []

    def spy_on_stage(stage):
        def run(spark, docs, sf_dir):
            assert docs.columns == [
                column.split()[0] for column in DOCUMENTS_SCHEMA.split(", ")
            ]
            stage_input_ids.append(
                sorted(row.doc_id for row in docs.dropna(subset="doc_id").collect())
            )
            return stage(spark, docs, sf_dir)

        return run

    stages = [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES]
    with patch.object(corpus_pipeline, "STAGES", stages):
        pieces_df = corpus_pipeline.run(spark, data_dir)
    assert stage_input_ids[1:] == [
        [0, 1, 2, 2, 3, 4, 5, 6, 7],
        [*range(7)],
        [*range(5), 6],
        [*range(5)],
    ]
    bytes_per_token = length("ids") / col("length")
    assert_rows_equal(
        pieces_df.select("doc_id", bytes_per_token),
        [(doc_id, 4) for doc_id in range(5)],
    )


def test_pipeline_cleans_up_shingles_and_intermediate_results(spark, tmp_path):
    rng = random.Random(10)
    texts = [generate_words(rng, 2000) for _ in range(20)]
    texts = [*map(" ".join, [*texts, *(replace_words(rng, text, 3) for text in texts)])]
    rows = [(i, text, "xx", None, None) for i, text in enumerate(texts)]
    data_dir = create_data_folder(spark, tmp_path / "data", rows)
    results_dir = tmp_path / "results"
    with (
        patch.object(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[2:4]),
        patch.object(corpus_pipeline, "fresh_folder", return_value=str(results_dir)),
        checkpoint_bytes(spark) as checkpoint_sizes,
    ):
        result_df = corpus_pipeline.run(spark, data_dir)
    assert_rows_equal(result_df, rows[:20])
    assert checkpoint_sizes[-1] < sum(map(len, texts)) / 10
    assert [folder.name for folder in results_dir.iterdir()] == ["decontamination"]
    assert_rows_equal(queries.read_corpus_table(spark, data_dir), rows)


def test_join_side_is_broadcast_only_within_size_limit(spark, many_partitions):
    right_df = spark.range(100).withColumn("numbers", sequence(lit(1), lit(100)))
    for limit, strategy in ((10**6, "BroadcastHashJoin"), (10**4, "SortMergeJoin")):
        assert strategy in get_physical_plan(
            spark.range(10).join(prepare_join_side(right_df, limit), "id")
        )


def test_cli_writes_operator_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("crestline.llm.__main__.build_session", lambda name: spark)
    data_dir = create_data_folder(
        spark, tmp_path, [(1, "MIT License", None, None, None)]
    )
    main(["licenses", "--data-dir", data_dir, "--output", str(tmp_path / "output")])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "output")).select("labels"), [("mit",)]
    )
