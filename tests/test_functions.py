"""Test column expressions on edge cases and against Python's standard parsers."""

import csv
import io
import re
from collections.abc import Callable, Sequence
from datetime import date, datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array_remove, col, size, transform

from crestline.functions import dates, fields, numbers, text

few_large_examples = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def evaluate(
    spark: SparkSession,
    function: Callable[[Column], Column],
    inputs: Sequence[str | None],
) -> list:
    df = spark.createDataFrame([(value,) for value in inputs], "value string")
    return [row[0] for row in df.select(function(col("value"))).collect()]


def text_lists(alphabet: str) -> st.SearchStrategy:
    return st.lists(st.text(alphabet, max_size=8), min_size=40, max_size=60)


CASES = {
    numbers.int32: {
        "+7": 7,
        "007": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        " 5": None,
    },
    numbers.int64: {
        str(-(2**63)): -(2**63),
        str(2**63): None,
        "12.0": None,
        "5\n": None,
    },
    numbers.padded_count: {
        " 5 ": 5,
        "\t5": None,
        "1_000": None,
        "9" * 13: None,
        "": None,
    },
    numbers.plain_count: {"012": 12, "+1": None, "9" * 10: None, "٣": None},
    numbers.decimal_count: {
        "12.0": 12,
        "2.99": 2,
        "12.": None,
        "-1": None,
        "1e3": None,
    },
    numbers.float32_count: {
        "16777217": 16777216,
        "-2.75": -2,
        "0.99999999999": 1,
        "NaN": None,
    },
    numbers.coordinate: {"-38.519": -38.519, "1234": None, ".5": None},
    numbers.strip_percent: {"0.5%": "0.5", "0.5": "0.5", "1% of": "1"},
    dates.day_text: {"2020-03-01T17:00:00": "2020-03-01", "soon": "soon", "T1": ""},
    dates.month_text: {"20200301": "03", "20200": "0", "2020": ""},
    dates.month_number: {
        "2020-03-01": 3,
        "x-7": 7,
        "2020-13-01": None,
        "2020-003-1": None,
    },
    dates.iso_day: {
        "2020-02-29Tx": date(2020, 2, 29),
        "2021-02-29": None,
        "2020-2-9": None,
    },
    dates.compact_date: {
        "15821010": date(1582, 10, 10),
        "00000101": None,
        "2020031": None,
    },
    dates.month_first_date: {
        "3/1/2020": date(2020, 3, 1),
        "03/01/20": None,
        "2/30/2020": None,
    },
    dates.update_time: {
        "1/22/2020 7:00": datetime(2020, 1, 22, 7),
        "2020-03-08T02:30:00": datetime(2020, 3, 8, 2, 30),
        "2020-04-01 17:00:09": datetime(2020, 4, 1, 17, 0, 9),
        "2020-04-01 17:00": None,
        "1/22/2020 24:00": None,
    },
    fields.split_filled_fields: {
        "a,,b,,": ["a", "", "b"],
        "a, ": ["a", " "],
        ",,": [],
        "": [],
    },
    fields.count_unfilled_fields: {"a,,é,,": 2, "a, ": 0, ",,": 3, "": 1},
    fields.split_quoted_fields: {
        'a"b': None,
        '"a"b,c': None,
        '"a': None,
        ',"",': ["", "", ""],
    },
    text.normalize_name: {" ØVRE\t\n Dal ": "øvre dal", " \r": None, "a\xa0": "a\xa0"},
    text.lower_case: {"İI": "İI".lower(), "ΟΔΟΣ": "οδος", "TITLE": "title"},
    text.tags_of: {
        "['A', 'a', '', 'É']": ["a", "é"],
        "['a', 'open": ["a"],
        "[]": [],
        "' '' a '": [" ", " a "],
        "'ΟΔΟΣ'x'Σ'": ["οδος", "σ"],
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_edge_cases(spark, function):
    cases = CASES[function]
    assert evaluate(spark, function, list(cases)) == list(cases.values())


def parsed_by_python(value: str) -> datetime | None:
    try:
        return datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def test_loose_time_matches_strptime(spark):
    timestamps = [
        f"{year}-{month_day}{separator}{time_of_day}"
        for year in ("2020", "2021", "0001", "0000", "20")
        for month_day in ("7-5", "07-05", "02-29", "2-30", "13-1", "0-1", "007-5")
        for separator in (" ", "\t", "  ", "\r\n", "T", "")
        for time_of_day in (
            "1:2:3",
            "23:59:59",
            "24:00:00",
            "1:2:60",
            "1:60:2",
            "1:2",
            "01:02:03 ",
        )
    ]
    assert evaluate(spark, dates.loose_time, timestamps) == list(
        map(parsed_by_python, timestamps)
    )


@few_large_examples
@given(text_lists('a,\n "'))
def test_unquoted_field_splitting_matches_python(spark, lines):
    assert evaluate(spark, fields.split_fields, lines) == [
        line.split(",") for line in lines
    ]
    last_fields = evaluate(
        spark, lambda raw: fields.field_at(fields.split_filled_fields(raw), -1), lines
    )
    assert last_fields == [line.rstrip(",").split(",")[-1] or None for line in lines]
    assert evaluate(spark, fields.count_fields, lines) == [
        len(line.split(",")) for line in lines
    ]


@few_large_examples
@given(
    st.lists(
        st.lists(st.text('a,"\n\r\\ 😷', max_size=5), min_size=2, max_size=4),
        min_size=20,
    )
)
def test_quoted_records_round_trip(spark, records):
    buffer = io.StringIO(newline="")
    csv.writer(buffer).writerows(records)

    def parse_csv(content: Column) -> Column:
        return transform(
            array_remove(fields.split_quoted_records(content), ""),
            lambda record: transform(
                fields.split_quoted_fields(record), fields.undouble_quotes
            ),
        )

    assert evaluate(spark, parse_csv, [buffer.getvalue()]) == [records]


def test_quoting_patterns_handle_very_long_fields(spark):
    record = '"' + 'a"",\n' * 200_000 + '"' + ",b" * 50_000

    def count_record_fields(content: Column) -> Column:
        return size(fields.split_quoted_fields(fields.split_quoted_records(content)[0]))

    assert evaluate(spark, count_record_fields, [record, record + '"']) == [
        50_001,
        None,
    ]


@few_large_examples
@given(text_lists("\\\t\n\r﻿u09"))
def test_escaping_is_reversible(spark, values):
    values = [*values, "\\u0009", "\\u005C"]
    assert not any(
        re.search("[\t\n\r﻿]", v) for v in evaluate(spark, text.escape, values)
    )
    assert (
        evaluate(spark, lambda value: text.unescape(text.escape(value)), values)
        == values
    )


def test_float_ratio_matches_float32_division(spark):
    rng = np.random.default_rng(7)
    pairs = rng.integers(1, 2 ** rng.integers(1, 32, (2000, 2))).tolist()
    df = spark.createDataFrame([*pairs, [5, 0], [0, 0]], "a int, b int")
    ratios = df.select(numbers.safe_ratio(col("a"), col("b"), "float")).collect()
    expected = [float(np.float32(a) / np.float32(b)) for a, b in pairs]
    assert [row[0] for row in ratios] == [*expected, 0.0, 0.0]


@pytest.mark.parametrize(
    ("time", "seconds", "start"),
    [
        ("2021-04-05 09:00:04.999999", 5, "2021-04-05 09:00:00"),
        ("2021-04-05 09:00:05", 5, "2021-04-05 09:00:05"),
        ("2021-04-05 00:00:15", 7, "2021-04-05 00:00:14"),
        ("1969-12-31 23:59:59.5", 1, "1969-12-31 23:59:59"),
        ("2021-03-14 02:00:03", 5, "2021-03-14 02:00:00"),
    ],
)
def test_intervals_are_aligned_to_midnight(spark, time, seconds, start):
    def get_interval_start(value: Column) -> Column:
        return dates.interval_start(value.cast("timestamp_ntz"), seconds)

    assert evaluate(spark, get_interval_start, [time]) == [
        datetime.fromisoformat(start)
    ]
