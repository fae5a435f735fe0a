"""Helpers for building small test tables. All names, posts and malformed lines are synthetic."""

import csv
import io
import json
import random
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from crestline.sources.feeds import PROVINCE_HEADER, WORLD_HEADER
from crestline.sources.tables import POST_COLUMNS, SCHEMAS

START = datetime(2021, 3, 14, 1, 59, 50)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# "～" sorts before "😷" by code point, but after it in UTF-16.
NAMES = ["Alba", "Brio", "", "～", "😷"]
EDGE_CASE_NAMES = [
    " ",
    "alba",
    "Alba ",
    "Øvre",
    "a\tb",
    "a\nb",
    "a\r",
    "a\\u0009",
    '"',
    "﻿A",
    "50%",
]
EDGE_CASE_COUNTS = [
    *[
        "",
        " ",
        "n/a",
        "+7",
        "007",
        "-1",
        "-0",
        "12.0",
        "2.75",
        "-2.75",
        "12.",
        ".5",
        "1e3",
        "NaN",
    ],
    *[
        " 5 ",
        "5\n",
        "\t5",
        "1_000",
        "٣",
        "16777217",
        "999999999",
        "-999999999",
        "0" * 30 + "8",
    ],
    *["2147483647", "-2147483648", "2147483648", "999999999999", "1000000000000"],
    *["9223372036854775807", "-9223372036854775808", "9223372036854775808"],
]
DAYS = [
    *(date(2020, 1, 27) + timedelta(days=offset) for offset in range(12)),
    *(date(2020, 12, 22) + timedelta(days=offset) for offset in range(0, 21, 3)),
    *[date(2019, 12, 31), date(2020, 2, 28), date(2020, 2, 29), date(2020, 3, 8)],
    *[date(2020, 4, 30), date(2020, 11, 30), date(2021, 1, 31), date(2021, 2, 28)],
]
EDGE_CASE_DAYS = [
    (2020, 2, 30),
    (2021, 2, 29),
    (2020, 13, 1),
    (2020, 0, 1),
    (0, 1, 1),
    (1, 1, 31),
]
EDGE_CASE_DAYS += [(1582, 10, 10)]


def write_table(path: Path, table: str, rows: Iterable[Sequence]) -> None:
    """Write rows, given in column order, as one Parquet file with the schema of ``table``."""
    columns = [column.split() for column in SCHEMAS[table].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write each table as a Parquet file in ``folder`` and return the folder path."""
    for table, rows in tables.items():
        write_table(folder / f"{table}.parquet", table, rows)
    return str(folder)


def read_table_rows(data_dir: str, table: str) -> list[tuple]:
    """Read a table's rows in storage order."""
    records = pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()
    return [tuple(record.values()) for record in records]


def write_lines(path: Path, lines: Iterable[str]) -> str:
    """Write a text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_output_lines(folder: Path) -> list[str]:
    """Read the lines of all Spark part files under ``folder``, in path order."""
    files = sorted(folder.rglob("part-*"))
    return [
        line for file in files for line in file.read_text(encoding="utf-8").splitlines()
    ]


def read_output_documents(folder: Path) -> list[dict]:
    """Parse the JSON Lines output under ``folder`` without Spark and return sorted documents."""
    return sorted(map(json.loads, read_output_lines(folder)), key=str)


def read_output_json_files(folder: Path) -> list[dict]:
    """Parse each part file under ``folder`` as one JSON document, in path order."""
    return [json.loads(file.read_bytes()) for file in sorted(folder.rglob("part-*"))]


def make_delivered_rows(
    lines: Iterable[str], delivered_on: date = date(2021, 1, 2), first_id: int = 1
) -> list[tuple]:
    """Build the table rows for one delivered file."""
    return [
        (first_id + i, f"{delivered_on}.csv", i + 1, delivered_on, line)
        for i, line in enumerate(lines)
    ]


def make_received_rows(*lines: tuple[float, str]) -> list[tuple]:
    """Build stream rows from (seconds after ``START``, text) pairs."""
    return [
        (i, START + timedelta(seconds=offset), line)
        for i, (offset, line) in enumerate(lines)
    ]


def make_province_line(day: str, region: str, province: str, total: object) -> str:
    return f"1,{day}T17:00:00,ORV,1,{region},1,{province},XX,-38.5,125.6,{total}"


def make_hospital_line(
    day: object, region: str, icu: object, hospitalized: object
) -> str:
    return (
        f"1,{day}T17:00:00,ORV,1,{region},0.0,0.0,1,{icu},{hospitalized},0,0,0,0,0,9,"
    )


def make_county_line(
    day: object, county: str, cases: object, deaths: object = ""
) -> str:
    return f"{day},{county},Tessa,,{cases},{deaths}"


def make_state_line(day: str, state: str, hospitalized: object) -> str:
    return f"{day},{state},,,,,people,,,{hospitalized},,,,"


def make_world_line(
    day: str, province: str, deaths: object, country: str = "Mainland China"
) -> str:
    return f"1,{day},{province},{country},1/22/2020 17:00,100.0,{deaths},"


def post(
    location: str | None, posted_at: str | None, user: str | None = "ann"
) -> tuple:
    values = {"user_name": user, "user_location": location, "posted_at": posted_at}
    return tuple(values.get(name) for name in POST_COLUMNS)


def generate_edge_case_tables(seed: int, size: int = 900) -> dict[str, list[tuple]]:
    """Generate all tables with low-cardinality values so that ties and corrections are common."""
    generator = _EdgeCaseGenerator(seed)
    return {
        "province_lines": generator.stream(
            generator.lines(generator.province, PROVINCE_HEADER, size), seconds=40
        ),
        "state_lines": generator.stream(
            generator.lines(generator.state, "date,state", size), seconds=8
        ),
        "world_lines": generator.files(
            generator.lines(generator.world, WORLD_HEADER, size), WORLD_HEADER
        ),
        "hospital_lines": generator.files(
            generator.lines(generator.hospital, "serial,reported", size)
        ),
        "county_lines": generator.files(
            generator.lines(generator.county, "date,county,state", size)
        ),
        "posts": [generator.post() for _ in range(size)],
        "post_files": [(file_id, generator.export()) for file_id in range(60)],
    }


class _EdgeCaseGenerator(random.Random):
    progress = 0.0

    def mostly(
        self, default: object, alternatives: Sequence, probability: float = 0.1
    ) -> object:
        return self.choice(alternatives) if self.random() < probability else default

    def name(self, cardinality: int = len(NAMES)) -> str:
        return self.mostly(self.choice(NAMES[:cardinality]), EDGE_CASE_NAMES)

    def count(self, suffix: str = "") -> str:
        return self.mostly(f"{self.randrange(5)}{suffix}", EDGE_CASE_COUNTS, 0.15)

    def day(self, date_format: str) -> str:
        """Generate a date that advances with the feed, with frequent late-arriving reports."""
        elapsed_days = sorted(DAYS)[: 1 + int(self.progress * len(DAYS))]
        date_parts = self.mostly(
            self.choice(elapsed_days[-4:]), elapsed_days, 0.4
        ).timetuple()[:3]
        text = date_format.format(*self.mostly(date_parts, EDGE_CASE_DAYS, 0.04))
        return self.mostly(
            text, ["", "T", f" {text}", f"{text}\n", text[:5], "2020-7-5"], 0.04
        )

    def reported(self) -> str:
        return self.day("{:04}-{:02}-{:02}") + self.mostly(
            "T17:00:00", ["", "T", " 17:00", "\tx"]
        )

    def province(self) -> list[str]:
        coordinates = [self.mostly("-38.5", EDGE_CASE_COUNTS), self.count()]
        region, province = self.name(3), self.name()
        return [
            "1",
            self.reported(),
            "ORV",
            "1",
            region,
            "1",
            province,
            "",
            *coordinates,
            self.count(),
        ]

    def hospital(self) -> list[str]:
        counts = [self.count() for _ in range(10)]
        return ["1", self.reported(), "ORV", "1", self.name(), "0.0", "0.0", *counts]

    def county(self) -> list[str]:
        county, state = self.name(), self.name(2)
        code = self.mostly(f"{county}{state}", ["", "1", "2", "3", "4", "5", "6"], 0.02)
        return [
            self.day("{:04}-{:02}-{:02}"),
            county,
            state,
            code,
            self.count(),
            self.count(".0"),
        ]

    def state(self) -> list[str]:
        return [
            self.day("{:04}{:02}{:02}"),
            self.name(),
            *(self.count() for _ in range(8)),
            "",
            "",
        ]

    def world(self) -> list[str]:
        day = self.day(self.choice(["{1}/{2}/{0:04}", "{1:02}/{2:02}/{0:04}"]))
        province = self.mostly(
            self.name(), ['"Isles, Outer"', '"The ""Cape"""', '"a"b', '""""']
        )
        update_times = [
            "3/8/2020 2:30",
            "2020-03-08T02:30:00",
            "2020-3-8 02:30:00",
            "3/8/2020 24:00",
        ]
        update_times += [
            "3/8/2020 2:3",
            "2020-02-30 01:00:00",
            "2020-01-01 23:59:60",
            "1/1/0000 1:00",
        ]
        country = self.choice(["Mainland China", self.name(3)])
        counts = [self.count(".0") for _ in range(3)]
        fields = ["1", day, province, country, self.choice(update_times), *counts]
        return [self.mostly(field, [f'"{field}"'], 0.03) for field in fields]

    def lines(
        self, generate_fields: Callable[[], list[str]], header: str, size: int
    ) -> list[str]:
        lines = []
        for i in range(size):
            self.progress = i / size
            line = ",".join(generate_fields())
            truncated = line[: self.randrange(len(line))]
            malformed_lines = [
                "",
                ",,,",
                header,
                truncated,
                truncated,
                line.replace(",", ";"),
            ]
            malformed_lines += [
                f"{line},,",
                f"{line},7",
                f'{line},"{"long note " * 2000}"',
            ]
            line = self.mostly(line, malformed_lines, 0.08)
            lines.append(self.mostly(line, lines or [line], 0.08))
        return lines

    def stream(self, lines: list[str], seconds: int) -> list[tuple]:
        """Build stream rows that hit interval boundaries, then an idle gap and an invalid batch."""
        arrival_offsets = sorted(self.randrange(seconds * 4) / 4 for _ in lines)
        return make_received_rows(
            *zip(arrival_offsets, lines, strict=True), (seconds + 20, "no fields")
        )

    def files(self, lines: list[str], header: str | None = None) -> list[tuple]:
        """Split lines into files of varying size. IDs have gaps and may not follow delivery order."""
        rows, file_no, line_no = [], 0, 0
        for i, line in enumerate(lines):
            if self.random() < (0.3 if line_no < 3 else 0.03):
                file_no, line_no = file_no + 1, 0
                line = (
                    self.choice([header, f"﻿{header}", f"{header},", line])
                    if header
                    else line
                )
            line_no += self.choice([1, 1, 2])
            delivered_on = date(2021, 1 + file_no % 5, 2)
            rows.append((i * i - 500, f"f{file_no}/ä.csv", line_no, delivered_on, line))
        return rows

    def post(self) -> tuple:
        date_parts = self.mostly(
            self.choice(DAYS[3:8]).timetuple()[:3],
            [*EDGE_CASE_DAYS, (2020, 3, 8)],
            0.05,
        )
        time_parts = (
            self.choice([0, 2, 23]),
            self.randrange(0, 60, 5),
            self.choice([0, 0, 1]),
        )
        time_parts = self.mostly(
            time_parts, [(24, 0, 0), (1, 60, 0), (23, 59, 60)], 0.03
        )
        formats = [
            "{:04}-{}-{} {}:{}:{}",
            "{:04}-{:02}-{:02}T{}:{}:{}",
            "{:04}-{}-{}\t{}:{}:{}",
        ]
        formats += [
            "{:04}-{:02}-{:02}\x0b \n{:02}:{:02}:{:02}",
            "{:04}-{}-{}\xa0{}:{}:{}",
        ]
        timestamp = self.mostly(
            "{:04}-{:02}-{:02} {:02}:{:02}:{:02}", formats, 0.3
        ).format(*date_parts, *time_parts)
        hashtag_lists = [
            "['Flu', 'flu', 'Ærø']",
            "['ærø']",
            "['a', 'b', 'c']",
            "['😷', '～']",
        ]
        hashtag_lists += ["['', 'open", "[]", "'x''y'z'", None]
        values = {
            "user_name": self.mostly(self.name(), [None]),
            "user_location": self.mostly(
                self.name(), [None, "Town,  Alba ", " ØVRE\t", "x,"], 0.2
            ),
            "posted_at": self.mostly(
                timestamp,
                [None, "", f" {timestamp}", f"{timestamp}\n", f"{timestamp}Z"],
                0.05,
            ),
            "post_text": self.choice(
                ["hi", 'a "b", c', "one\ntwo", "x\r\n\r\ny", "\\", "😷\r"]
            ),
            "hashtags": self.choice(hashtag_lists),
            "client_app": self.choice(["web", "", None]),
        }
        return tuple(values.get(name) for name in POST_COLUMNS)

    def export(self) -> str:
        buffer = io.StringIO(newline="")
        quoting = self.mostly(csv.QUOTE_MINIMAL, [csv.QUOTE_ALL], 0.2)
        writer = csv.writer(
            buffer, lineterminator=self.choice(["\n", "\r\n"]), quoting=quoting
        )
        buffer.write(self.mostly("", ["\n", " \r\n"]))
        writer.writerow(POST_COLUMNS)
        for _ in range(self.randrange(8)):
            record = self.post()
            writer.writerow(self.mostly(record, [record[:5], (*record, "more")]))
            malformed_fragments = [
                "\n",
                "\r\n",
                " \n",
                "\r",
                'a"b"c,',
                '"',
                ",,,,,,,,,,,,\n",
            ]
            buffer.write(self.mostly("", malformed_fragments))
        content = buffer.getvalue()
        return self.mostly(
            content, ["", content[:-1], content[: self.randrange(len(content))]], 0.4
        )
