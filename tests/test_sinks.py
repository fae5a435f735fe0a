"""Test the document, text and keyed table sinks, including recovery from interrupted writes."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, count, count_distinct, lit

from crestline.sinks.current_documents import CurrentDocuments
from crestline.sinks.documents import (
    nest_documents,
    read_batch_entries,
    write_batch_documents,
    write_documents,
)
from crestline.sinks.keyed_table import KeyedTable
from crestline.sinks.output import OutputLayout
from crestline.sinks.text import format_key_value_line, write_text
from tests.compare import assert_rows_equal
from tests.tables import (
    START,
    read_output_documents,
    read_output_json_files,
    read_output_lines,
)

KEY_VALUE_SCHEMA = "key string, value int"


def test_output_directory_can_be_claimed_by_only_one_job(spark, tmp_path):
    for _ in range(2):
        OutputLayout.claim(spark, str(tmp_path / "output"), "first")
    for output_dir in (tmp_path / "output", tmp_path):
        with pytest.raises(FileExistsError, match="not the output of second"):
            OutputLayout.claim(spark, str(output_dir), "second")


def test_write_documents_preserves_nulls_and_overwrites_previous_run(spark, tmp_path):
    write_documents(
        spark.createDataFrame([("old", 0)], KEY_VALUE_SCHEMA), str(tmp_path)
    )
    stored_df = write_documents(
        spark.createDataFrame([(None, 1), ("", 2)], KEY_VALUE_SCHEMA), str(tmp_path)
    )
    assert read_output_lines(tmp_path) == [
        '{"key":null,"value":1}',
        '{"key":"","value":2}',
    ]
    assert_rows_equal(stored_df, [(None, 1), ("", 2)])


def test_writes_one_document_per_batch_regardless_of_size(spark, tmp_path, configure):
    configure("spark.sql.files.maxRecordsPerFile", 1000)
    large_batch_size = 1_100_000
    special_chars = 'a "b",\n\\]}'
    entries = [(50, None), (50, None), (51, special_chars), (51, None), (51, "")]
    rows = [(START.replace(second=second), value) for second, value in entries]
    large_batch_df = spark.range(large_batch_size).selectExpr(
        "TIMESTAMP_NTZ '2022-01-01 00:00:00'", "string(id)"
    )
    batches_df = spark.createDataFrame(
        rows, "batch_start timestamp_ntz, value string"
    ).union(large_batch_df)
    write_batch_documents(batches_df, str(tmp_path), ["value"])

    expected_contents = [
        [],
        [[""], [special_chars]],
        sorted([str(value)] for value in range(large_batch_size)),
    ]
    assert read_output_json_files(tmp_path) == [
        {"content": content} for content in expected_contents
    ]
    stored_df = read_batch_entries(spark, str(tmp_path))
    assert stored_df.agg(count_distinct("batch_start"), count("entry")).first() == (
        3,
        large_batch_size + 2,
    )


def test_nest_documents_creates_requested_number_of_parts_per_key(spark):
    rows = [("large", value) for value in range(300)] + [("no", None)]
    documents_df = nest_documents(
        spark.createDataFrame(rows, KEY_VALUE_SCHEMA), "key", ["value"], parts=3
    )
    assert_rows_equal(
        documents_df.filter("key = 'no'"), [("no", part, 3, []) for part in range(3)]
    )
    parts = [row.content for row in documents_df.filter("key = 'large'").collect()]
    assert len(parts) == 3 and max(map(len, parts)) < 150
    assert sorted(int(value) for part in parts for (value,) in part) == list(range(300))


def test_current_documents_rewrite_only_changed_buckets(spark, tmp_path):
    def upsert_documents(commit, rows):
        sink = CurrentDocuments(
            spark, OutputLayout(str(tmp_path)), KEY_VALUE_SCHEMA, "key", buckets=3
        )
        sink.put(spark.createDataFrame(list(rows), KEY_VALUE_SCHEMA), commit)
        return set(tmp_path.glob("result/*/part-*"))

    initial_values = dict.fromkeys([None, *"abcdefghijkl"], 0)
    initial_files = upsert_documents(0, initial_values.items())
    for _ in range(2):
        files = upsert_documents(1, [(None, 1)])
    assert len({file.parent for file in files - initial_files}) == 1
    expected = [
        {"key": key, "value": value}
        for key, value in (initial_values | {None: 1}).items()
    ]
    assert read_output_documents(tmp_path / "result") == sorted(expected, key=str)


@pytest.mark.usefixtures("many_partitions")
def test_text_output_is_sorted_across_part_files_and_never_overwritten(spark, tmp_path):
    df = spark.range(500).repartition(5)
    line_expr = format_key_value_line([col("id")], [lit("x"), lit(1e-4).cast("float")])
    write_text(df, str(tmp_path / "out"), line_expr, order=["id"])
    assert len(list(tmp_path.glob("out/part-*"))) > 1
    assert read_output_lines(tmp_path) == [
        f"{number}\tx,1.0E-4" for number in range(500)
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        write_text(df, str(tmp_path / "out"), line_expr)


@pytest.mark.parametrize("format", ["parquet", "json"])
def test_keyed_table_upsert_and_lookup_match_dict_semantics(spark, tmp_path, format):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], format=format, merge_every=2
    )
    keys, expected = [None, "", "a", "b", "😷"], {}
    for commit in range(9):
        previous_snapshot = dict(expected)
        updates = {keys[commit % 5]: commit, keys[commit * 2 % 5]: None}
        expected.update(updates)
        assert table.next_commit() == commit
        table.upsert(
            spark.createDataFrame(list(updates.items()), KEY_VALUE_SCHEMA), commit
        )
        assert_rows_equal(table.read(), expected.items())
        assert_rows_equal(table.read(before=commit), previous_snapshot.items())
    lookup_keys_df = spark.createDataFrame(
        [(None,), ("b",), ("b",), ("unknown",)], "key string"
    )
    assert_rows_equal(
        table.lookup(lookup_keys_df), [(None, expected[None]), ("b", expected["b"])]
    )


def test_failed_commit_is_ignored_on_read_and_overwritten_on_retry(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.upsert(spark.createDataFrame([("a", 1)], KEY_VALUE_SCHEMA), 0)
    table.upsert(spark.createDataFrame([("a", 2), ("b", 2)], KEY_VALUE_SCHEMA), 1)
    # Simulate a crash while moving files into place, which leaves no _SUCCESS marker.
    next(tmp_path.glob("*1/_SUCCESS")).unlink()
    assert_rows_equal(table.read(), [("a", 1)])
    assert table.next_commit() == 1
    table.upsert(spark.createDataFrame([("c", 3)], KEY_VALUE_SCHEMA), 1)
    assert_rows_equal(table.read(), [("a", 1), ("c", 3)])


def test_commits_are_compacted_in_tiers(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"], merge_every=3)
    for commit in range(13):
        table.upsert(spark.range(commit, commit + 1, numPartitions=1), commit)
    commit_dirs = {file.split("/")[-2] for file in table.read().inputFiles()}
    assert commit_dirs == {
        "00000000-00000008",
        "00000009-00000011",
        "00000012-00000012",
    }
    assert_rows_equal(table.read(), [(commit,) for commit in range(13)])


@pytest.mark.parametrize(("grace", "kept"), [(0, [0, 3, 4]), (600, [0, 1, 2, 3, 4])])
def test_keyed_table_deletes_only_expired_commits_from_current_run(
    spark, tmp_path, grace, kept
):
    df = spark.createDataFrame([("a", 1)], KEY_VALUE_SCHEMA)
    KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]).replace(df, 0)
    reopened_table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], grace_seconds=grace
    )
    for commit in range(1, 5):
        reopened_table.replace(df, commit)
    assert (
        sorted(int(commit_dir.name.split("-")[1]) for commit_dir in tmp_path.iterdir())
        == kept
    )
