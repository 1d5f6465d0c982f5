"""The malformed lines in these tests are synthetic."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from dosetally.sources.csv_files import (
    csv_header,
    csv_scan,
    csv_scan_multi,
    csv_scan_quoted,
    csv_scan_truncated,
)
from tests.comparison import assert_same_rows, input_bytes_read

LINES = [
    '\ufeff"id";g;v;z',
    "1;a;x;1",
    "2;;x;1",
    '3;"";x;1',
    "4;NA;null;1",
    "5;a",
    "6;a;x",
    "7;a;x;1;extra",
    "",
    '8;" ";"x;y";1',
    '9;a;"x ""q"" y";1',
    '10;a;"',
    '11;a;"cut of',
]


@pytest.fixture
def export(tmp_path):
    path = tmp_path / "doses.csv"
    path.write_text("\n".join(LINES), encoding="utf-8")
    return str(path)


def collect_by_id(df):
    return {int(row.id): (row.g, row.v) for row in df.collect()}


def test_scan_reads_all_columns_as_strings_and_empty_fields_as_null(spark, export):
    df = csv_scan(spark, export)
    assert df.dtypes == [(name, "string") for name in ("id", "g", "v", "z")]
    rows = collect_by_id(df)
    assert [rows[2], rows[3], rows[4], rows[5]] == [
        (None, "x"),
        (None, "x"),
        ("NA", "null"),
        ("a", None),
    ]
    assert [rows[8], rows[9], rows[11]] == [
        (" ", "x;y"),
        ("a", '"x ""q"" y"'),
        ("a", "cut of"),
    ]


def test_truncated_scan_drops_only_rows_missing_required_values(spark, export):
    assert sorted(collect_by_id(csv_scan_truncated(spark, export, ["g", "v"]))) == [
        1,
        4,
        6,
        7,
        8,
        9,
        10,
        11,
    ]


def test_truncated_utf8_sequence_becomes_replacement_character(spark, tmp_path):
    (tmp_path / "cut.csv").write_bytes("id;g;v\n1;a;PEDIÁ".encode()[:-1])
    assert collect_by_id(csv_scan_truncated(spark, str(tmp_path), ["v"])) == {
        1: ("a", "PEDI\ufffd")
    }


def test_quoted_scan_parses_escaped_quotes_and_multiline_fields(
    spark, export, tmp_path
):
    assert collect_by_id(csv_scan_quoted(spark, export))[9] == ("a", 'x "q" y')
    path = tmp_path / "broken.csv"
    path.write_text('id;g;v\n1;a;"x\ny"')
    assert csv_scan_quoted(spark, str(path)).count() == 2
    assert collect_by_id(csv_scan_quoted(spark, str(path), multiline=True)) == {
        1: ("a", "x\ny")
    }


def test_files_are_unioned_by_position_unless_headers_are_checked(spark, tmp_path):
    (tmp_path / "a.csv").write_text("g;v\nSP;ALFA\nSP;BETA")
    (tmp_path / "b.csv").write_text("v;g\nALFA;BA")
    assert sorted(
        row.g for row in csv_scan_multi(spark, f"{tmp_path}/*.csv").collect()
    ) == ["ALFA", "SP", "SP"]
    with pytest.raises((PySparkException, Py4JJavaError), match="b.csv"):
        csv_scan_multi(spark, str(tmp_path), check_headers=True).collect()


def test_header_columns_are_returned_verbatim_in_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("g;g;;a.b")
    assert_same_rows(
        csv_header(spark, str(tmp_path)),
        [(1, "g"), (2, "g"), (3, ""), (4, "a.b")],
        ordered=True,
    )


@pytest.mark.parametrize("blank_lines", [0, 150_000])
def test_header_detection_ignores_later_file_splits(
    spark, tmp_path, set_conf, blank_lines
):
    set_conf("spark.sql.files.maxPartitionBytes", 100_000)
    path, header_rows = tmp_path / "a.csv", []
    path.write_text("\n" * blank_lines + "g;v\n" + "SP;ALFA\n" * 500_000)
    bytes_read = input_bytes_read(
        spark, lambda: header_rows.extend(csv_header(spark, str(path)).collect())
    )
    assert_same_rows(header_rows, [(1, "g"), (2, "v")], ordered=True)
    assert bytes_read < path.stat().st_size / 4
