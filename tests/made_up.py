"""Synthetic trial tables for tests, including deliberately corrupted rows and CSV lines."""

from __future__ import annotations

import csv
import io
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cytotally.schemas import (
    AMENDMENTS,
    DELIVERY,
    DELIVERY_LINES,
    FEED,
    FOLLOW_UP,
    LOOKUPS,
    POPULATIONS,
    SAMPLES,
    SUBJECTS,
    Dataset,
)

START = datetime(2025, 3, 29, tzinfo=UTC)
EDGE_CASE_TEXTS = [
    " padded ",
    'say "hi", twice',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash\\",
    "#1",
    "50\N{MICRO SIGN}l \N{TEST TUBE}",
]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def subject(name: str | None = "sbj1", **changes) -> dict:
    values = (name, "prj1", "melanoma", 50, "F", "miraclib", "yes")
    return dict(zip(SUBJECTS.columns, values)) | changes


def sample(
    name: str | None = "sample1",
    of="sbj1",
    day=0,
    counts=(10, 20, 30, 15, 25),
    **changes,
) -> dict:
    return dict(zip(SAMPLES.columns, (name, of, "PBMC", day, *counts))) | changes


def flat(name: str | None = "sample1", of="sbj1", **changes) -> dict:
    return subject(of) | sample(name, of) | changes


def message(
    message_id: int, offset_hours: float, payload: dict, kind: str = "result"
) -> dict:
    timestamp = START + timedelta(hours=offset_hours)
    return {
        "message_id": message_id,
        "message_kind": kind,
        "sent_at": timestamp,
        "measured_at": timestamp,
    } | payload


def make_arrow_table(table: Dataset, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in table.types.items()}
    )
    return pa.Table.from_pylist(rows, schema)


def make_df(spark: SparkSession, table: Dataset, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_tables(output_dir: Path, tables: dict[Dataset, list[dict]]) -> str:
    for table, rows in tables.items():
        pq.write_table(
            make_arrow_table(table, rows), output_dir / f"{table.name}.parquet"
        )
    return str(output_dir)


def format_csv_line(fields, **csv_options) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **csv_options).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def write_csv(path: Path, rows: list[dict], columns=tuple(DELIVERY.columns)) -> str:
    lines = [
        format_csv_line(columns),
        *[format_csv_line([row.get(column) for column in columns]) for row in rows],
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines) + "\n", encoding="utf-8", newline="")
    return str(path)


def write_edge_case_files(output_dir: Path) -> list[dict]:
    """Write delivery CSVs with varied quoting, line endings and headers, and return the expected rows."""
    columns = DELIVERY.columns
    reversed_columns = DELIVERY.columns[::-1]
    edge_case_values = [
        "a\r\nb",
        "a\nb",
        "a\rb",
        "end\r",
        "\r\n",
        'say "hi"',
        " padded ",
        None,
    ]
    cases = {
        "one stray quote": ("", columns, "\n", ['5" lesion', "plain"], "'"),
        "two stray quotes": (
            "",
            columns,
            "\n",
            ['5" lesion', "plain", "plain", '6" lesion'],
            "'",
        ),
        "lf [1]": ("", reversed_columns, "\n", edge_case_values, '"'),
        "crlf": (
            "\N{BYTE ORDER MARK}",
            reversed_columns,
            "\r\n",
            edge_case_values,
            '"',
        ),
        "cr": ("", reversed_columns, "\r", edge_case_values, '"'),
        "blank line first": ("\n", ["notes", *columns, "notes"], "\n", ["plain"], '"'),
        "blank crlf line first": ("\r\n", columns, "\r\n", ["plain"], '"'),
        "only a header": ("", columns, "\n", [], '"'),
    }
    output_dir.mkdir(exist_ok=True)
    (output_dir / "blank.csv").write_text("\n")
    expected_rows = []
    for name, (prefix, header, line_ending, texts, quote_char) in cases.items():
        rows = [
            flat(f"{name} {i}", f"sbj{i}", project=text, condition=text)
            for i, text in enumerate(texts)
        ]
        lines = [
            format_csv_line(header),
            *[
                format_csv_line(map(row.get, header), quotechar=quote_char)
                for row in rows
            ],
        ]
        (output_dir / f"{name}.csv").write_bytes(
            (prefix + line_ending.join(lines) + line_ending).encode()
        )
        expected_rows += rows
    return expected_rows


class _DirtyRowGenerator(random.Random):
    """Generate random rows whose fields are occasionally null or invalid."""

    def either(self, default, *dirty_values, rate=0.06):
        return self.choice([None, *dirty_values]) if self.random() < rate else default

    def shuffled(self, rows: list) -> list:
        return self.sample(rows, len(rows))

    def subject_id(self) -> str:
        return "sbj0" if self.random() < 1 / 3 else f"sbj{self.randrange(130)}"

    def subject(self, name: str) -> dict:
        return subject(
            self.either(name, name.upper(), f" {name}", "\u017fbj1", ""),
            project=self.either(f"prj{min(self.randrange(8), 4)}", "PRJ1", "study", ""),
            condition=self.either(
                self.choices(["melanoma", "carcinoma", "healthy"], [4, 1, 1])[0],
                *["Melanoma", "melanoma ", "m\u00e9lanoma", "", *EDGE_CASE_TEXTS],
                rate=0.12,
            ),
            age=self.either(self.randrange(20, 80), -1, 0),
            sex=self.either(self.choice("MF"), "unknown", "m", "F ", "", rate=0.15),
            treatment=self.either(
                self.choices(["miraclib", "phauximab", "none"], [5, 2, 1])[0],
                "nnoe",
                "",
            ),
            response=self.either(self.choice(["yes", "no"]), "", "Yes", rate=0.2),
        )

    def tube(self) -> dict:
        sample_id = f"sample{self.randrange(2500)}"
        count_limit = self.choice([4, 30_000, 30_000])
        counts = [
            self.either(self.randrange(count_limit), -1, 2**32, rate=0.03)
            for _ in POPULATIONS
        ]
        if self.random() < 0.06:
            counts = self.choice(
                [[None] * 5, [0] * 5, [-1, 0, 0, 1, 0], [-1] * 5, [7] * 5]
            )
        return sample(
            self.either(sample_id, sample_id.upper(), "tube", ""),
            self.either(self.subject_id(), "sbj404", ""),
            self.either(self.choice([0, 0, 7, 14]), -7, 21, 28, rate=0.1),
            counts,
            sample_type=self.either(
                self.choices(["PBMC", "WB"], [4, 1])[0], "pbmc", "PBMC\u00a0", ""
            ),
        )

    def message(self, message_id: int) -> dict:
        payload = self.tube() | {"sample": self.either(f"sample{self.randrange(700)}")}
        if self.random() < 0.1:
            return message(
                message_id, self.randrange(60), {"sample": payload["sample"]}, "retract"
            )
        row = message(
            message_id,
            self.randrange(60),
            payload,
            self.choice(["result", "result", "rerun"]),
        )
        delay = timedelta(
            hours=self.choice([-1, 1, 24]), microseconds=self.randrange(2)
        )
        return row | {"measured_at": self.either(row["sent_at"] - delay)}

    def amendment(self, amendment_id: int) -> dict:
        return subject(self.subject_id(), response=self.choice(["yes", "no", None])) | {
            "amendment_id": amendment_id,
            "amendment_kind": self.choices(["record", "withdraw", "review"], [4, 1, 1])[
                0
            ],
            "amended_at": START + timedelta(hours=self.randrange(60)),
        }

    def entry(self, entry_id: int) -> dict:
        kind = self.choice(["start", "assessment", "assessment", "contact"])
        offset_hours = self.randrange(300 if kind == "start" else 1500)
        response = self.either(self.choice(["yes", "no", "no"]), "", "Yes")
        return {
            "entry_id": entry_id,
            "entry_kind": kind,
            "subject": self.either(self.subject_id(), "SBJ1"),
            "seen_at": self.either(START + timedelta(hours=offset_hours)),
            "response": response if kind == "assessment" else None,
        }

    def lines(self, file_name: str, header: list[str], **csv_options) -> list[dict]:
        header_line = format_csv_line(header, **csv_options)
        raw_lines = [self.choice(["", "\N{BYTE ORDER MARK}"]) + header_line]
        for _ in range(self.choice([0, 40, 40, 40])):
            row = self.subject("sbj1") | self.tube() | {"notes": 'a "note", ' * 500}
            row["age"] = self.either(
                row["age"], "<10", " 5", "+5", "1.0", "9" * 18, "9" * 19, "-0", rate=0.3
            )
            line = format_csv_line(
                [row.get(column) for column in header], **csv_options
            ).replace("\n", " ")
            malformed_lines = [
                "",
                header_line,
                line + ",",
                line[:-9],
                line + '"',
                '"' + line,
                'x"' + line,
            ]
            raw_lines.append(
                self.choice(malformed_lines) if self.random() < 0.25 else line
            )
        return [
            dict(zip(DELIVERY_LINES.columns, (file_name, 3 + i, text)))
            for i, text in enumerate(raw_lines)
        ]


def _deduplicate(rows) -> list[dict]:
    return list({tuple(row.items()): row for row in rows}.values())


def generate_dirty_trial(seed: int = 1) -> dict[Dataset, list[dict]]:
    """Generate all tables with nulls, duplicate IDs, ties, malformed text and skew (1/3 of rows on one subject)."""
    generator = _DirtyRowGenerator(seed)
    subject_ids = [f"sbj{i}" for i in [*range(1, 125), *range(1, 25)]]
    subjects = _deduplicate(
        [subject("sbj0"), subject("sbj0", age=51), *map(generator.subject, subject_ids)]
    )
    samples = _deduplicate(generator.tube() for _ in range(900))
    subjects_by_id = {row["subject"]: row for row in subjects}
    delivery = [
        (
            generator.either(subjects_by_id.get(sample_row["subject"]), rate=0.03)
            or generator.subject("")
        )
        | sample_row
        for sample_row in samples[:100] + [generator.tube() for _ in range(400)]
    ]
    feed = [generator.message(message_id) for message_id in range(900)]
    amendments = [generator.amendment(amendment_id) for amendment_id in range(240)]
    columns = DELIVERY.columns
    headers = [
        columns,
        columns[::-1],
        [*columns, "notes"],
        columns[1:],
        [*columns, "age"],
    ]
    headers.append(["", " age", *columns])
    lines = [
        line
        for i, header in enumerate(headers * 2)
        for line in generator.lines(f"file{i}.csv", header)
    ]
    lines += generator.lines("quoted.csv", columns, quoting=csv.QUOTE_ALL)
    lines += generator.lines("broken.csv", ['a"b', *columns], quotechar="'")
    tables = {
        SUBJECTS: subjects,
        SAMPLES: samples,
        DELIVERY: delivery + delivery[::7],
        DELIVERY_LINES: generator.shuffled(lines),
        FEED: generator.shuffled(feed + feed[::9]),
        AMENDMENTS: generator.shuffled(amendments + amendments[::9]),
        LOOKUPS["condition"]: [
            {"name": name} for name in ("melanoma", "carcinoma", "healthy", "glioma")
        ],
        LOOKUPS["treatment"]: [
            {"name": name} for name in ("miraclib", "phauximab", "none")
        ],
        LOOKUPS["sample_type"]: [{"name": name} for name in ("PBMC", "WB")],
    }
    entries = [generator.entry(entry_id) for entry_id in range(1200)]
    return tables | {FOLLOW_UP: generator.shuffled(entries + entries[::9])}
