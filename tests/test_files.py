"""Tests for CSV and JSON Lines I/O. The edge-case and malformed inputs are synthetic."""

import csv
import random
from pathlib import Path

import pytest

from enrichflow.schemas import ID_TYPE, STRING_TYPE, TIMESTAMP_TYPE, build_schema
from enrichflow.sources import files
from tests.support import parse_timestamp, to_multiset

SCHEMA = build_schema(
    vanid=ID_TYPE, first=STRING_TYPE, time=TIMESTAMP_TYPE, last=STRING_TYPE
)
BOM = chr(0xFEFF)
EDGE_CASE_TOKENS = [
    '"',
    '""',
    ",",
    "\n",
    "\r",
    "\r\n",
    " ",
    "\t",
    "\\",
    "\\N",
    "NULL",
    "#",
    "\0",
    BOM,
    "🌱",
]


def make_edge_case_rows(count=5000):
    rng = random.Random(1)

    def make_random_text():
        return rng.choice(
            [None, *["".join(rng.choices(EDGE_CASE_TOKENS, k=rng.randint(0, 4)))] * 5]
        )

    timestamps = [None, parse_timestamp("2021-03-14 02:30:00.000001")]
    return [
        (
            rng.choice([None, n]),
            make_random_text(),
            rng.choice(timestamps),
            make_random_text(),
        )
        for n in range(count)
    ]


def test_csv_round_trip_is_lossless(spark, folder):
    rows = [*make_edge_case_rows(), (1, "x" * 200_000, None, "")]
    files.write_csv(spark.createDataFrame(rows, SCHEMA), folder)
    assert to_multiset(files.read_csv(folder, SCHEMA)) == to_multiset(rows)


def test_json_lines_round_trip_is_lossless(spark, folder):
    rows = make_edge_case_rows()
    files.write_json_lines(spark.createDataFrame(rows, SCHEMA), folder)
    assert to_multiset(files.read_json_columns(folder, SCHEMA)) == to_multiset(
        (*row, None) for row in rows
    )


def test_csv_output_is_readable_by_standard_parser(spark, folder):
    df = spark.createDataFrame([(1, 'a,"b"\n\\', None, "é")], SCHEMA)
    files.write_csv(df.coalesce(1), folder)
    (path,) = Path(folder.path).glob("*.csv")
    with path.open(newline="", encoding="utf-8") as file:
        assert list(csv.reader(file)) == [SCHEMA.names, ["1", 'a,"b"\n\\', "", "é"]]


def test_export_overwrites_previous_export_but_not_unrelated_files(
    spark, folder, tmp_path
):
    for rows in (make_edge_case_rows(50), []):
        files.export_tables({"history": spark.createDataFrame(rows, SCHEMA)}, folder)
        assert to_multiset(files.read_csv(folder / "history", SCHEMA)) == to_multiset(
            rows
        )
    (tmp_path / "history" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        files.export_tables({"history": spark.createDataFrame([], SCHEMA)}, folder)
    assert (tmp_path / "history" / "notes.txt").exists()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_reader_matches_columns_by_name_and_preserves_corrupt_records(
    folder, tmp_path, line_end
):
    lines = [
        "note,time,vanid",
        '"a\nb",2021-01-02 03:04:05.5,1',
        "x,yesterday,2",
        "short",
        "",
    ]
    (tmp_path / "export.csv").write_bytes(line_end.join(lines).encode())
    rows = files.read_csv_columns(
        folder, build_schema(vanid=ID_TYPE, time=TIMESTAMP_TYPE)
    ).collect()
    assert rows[0] == (1, parse_timestamp("2021-01-02 03:04:05.5"), None)
    assert [row[files.UNPARSED_COLUMN].strip() for row in rows[1:]] == lines[2:4]


def test_rejects_input_with_missing_required_columns(folder, tmp_path):
    (tmp_path / "a.csv").write_text("vanid,first\n1,a\n")
    (tmp_path / "a.json").write_text('{"vanid":1}\n{"first":null}\nbroken\n')
    with pytest.raises(files.MissingColumnsError, match="time, last"):
        files.read_csv_columns(folder / "a.csv", SCHEMA)
    with pytest.raises(files.MissingColumnsError, match="time, last"):
        files.read_json_columns(folder / "a.json", SCHEMA)
    with pytest.raises(files.MissingColumnsError, match="vanid, first"):
        files.read_json_columns(folder / "a.csv", SCHEMA)
