"""Test the document jobs against a fake database: a directory with one file per ``_id``."""

import json
from pathlib import Path

import pytest
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from crestline import DocumentStore, Source
from crestline.jobs.peaks import run_death_increase, run_location_day
from crestline.sources.tables import get_table_source
from crestline.streaming.provinces import start_province_peaks
from crestline.streaming.states import start_state_increases
from tests.stops import stopped_after_write
from tests.tables import (
    post,
    make_province_line,
    make_received_rows,
    make_state_line,
    make_world_line,
    write_lines,
    write_tables,
)

WRITES_PER_TRIGGER = 3


@pytest.fixture(scope="module")
def connector(spark):
    """Register a fake data source, using local classes so workers receive them pickled by value."""

    class Writer(DataSourceWriter):
        def __init__(self, collection):
            self.collection = Path(collection)

        def write(self, rows):
            for document in (row.asDict() for row in rows):
                file = self.collection / document.pop("_id")
                file.write_text(json.dumps(document, default=str))
            return WriterCommitMessage()

    class FolderCollection(DataSource):
        def writer(self, schema, overwrite):
            return Writer(self.options["collection"])

    spark.dataSource.register(FolderCollection)
    return FolderCollection.name()


@pytest.fixture
def store(connector, tmp_path_factory):
    return DocumentStore(
        connector, {"collection": str(tmp_path_factory.mktemp("collection"))}
    )


def read_store_documents(store):
    files = Path(store.options["collection"]).iterdir()
    return sorted((json.loads(file.read_text()) for file in files), key=str)


def test_rerun_replaces_monthly_document(spark, tmp_path, store):
    for province in ("Alba", "Brio"):
        source = write_lines(
            tmp_path / f"{province}.csv", [make_world_line("12/31/2020", province, 4)]
        )
        run_death_increase(spark, Source(source), str(tmp_path / "output"), store=store)
    assert read_store_documents(store) == [
        {"month": 12, "province": "Brio", "increase": 4}
    ]


def test_null_and_empty_locations_produce_distinct_documents(spark, tmp_path, store):
    locations = ["", "null", None]
    data_dir = write_tables(
        tmp_path, posts=[post(name, "2020-7-5 1:2:3") for name in locations]
    )
    run_location_day(
        spark,
        get_table_source(data_dir, "posts"),
        str(tmp_path / "output"),
        store=store,
    )
    assert read_store_documents(store) == [
        {"location": name, "day": "2020-7-5"} for name in locations
    ]


@pytest.mark.parametrize(
    ("start", "table", "line", "fields"),
    [
        (
            start_province_peaks,
            "province_lines",
            make_province_line("d", "R", "A", 7),
            {"part": 0, "parts": 1, "content": [["d", "R", "A", "7"]]},
        ),
        (
            start_state_increases,
            "state_lines",
            make_state_line("20200301", "A", 7),
            {"state": "A", "monthly_increase": 0},
        ),
    ],
    ids=["provinces", "states"],
)
def test_replayed_trigger_is_idempotent(
    spark, tmp_path, store, start, table, line, fields
):
    data_dir = write_tables(
        tmp_path, **{table: make_received_rows((0, line), (5, line))}
    )
    source = get_table_source(data_dir, table)
    output = str(tmp_path / "output")
    with stopped_after_write(WRITES_PER_TRIGGER):
        start(spark, source, output, once=True, store=store).wait()
    start(spark, source, output, once=True, store=store).wait()
    batches = ["2021-03-14 01:59:50", "2021-03-14 01:59:55"]
    assert read_store_documents(store) == [
        {"batch_start": batch, **fields} for batch in batches
    ]
