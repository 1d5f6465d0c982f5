"""Tests for reading export files as numbered lines and parsed records. All random and malformed input is synthetic."""

import csv
import gzip
import io
import random

import pytest
from pyspark.sql import functions as F

from dosetally.functions.delimited import split_fields
from dosetally.plans.exports.loading import (
    load_exports_by_name,
    load_exports_by_position,
    read_quoted_exports,
)
from dosetally.plans.ranking.from_exports import (
    top_vaccines_by_state,
    top_vaccines_trimmed,
)
from dosetally.plans.ranking.rules import RULE_SETS
from dosetally.sources.archive import restore_exports
from dosetally.sources.export_files import ExportFiles
from dosetally.sources.quoted_records import QuotedRecords
from tests.comparison import assert_same_rows, executed_plans, input_bytes_read

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def read_numbered_lines(spark, path):
    return (
        ExportFiles(spark, str(path))
        .lines()
        .select("file_name", "line_no", "line_text")
    )


def parse_with_csv_module(file_name, lines):
    reader = csv.reader(io.StringIO("\n".join(lines), newline=""), delimiter=";")
    records, start = [], 0
    for fields in reader:
        if fields and start:
            text = "\n".join(lines[start : reader.line_num])
            records.append(
                (
                    file_name,
                    start + 1,
                    reader.line_num - start,
                    text,
                    len(records) + 1,
                    fields[1:2],
                    fields[3:4],
                )
            )
        start = reader.line_num
    return records


def test_lines_are_numbered_across_many_splits(spark, set_conf, tmp_path):
    set_conf(MAX_PARTITION_BYTES_KEY, 300)
    files = {
        "a b+c%20.csv": [f"línea {n}\r;" * (n % 7) for n in range(1, 200)],
        "long.csv": ["h", "x" * 2000, "y"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    expected = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    assert_same_rows(read_numbered_lines(spark, tmp_path), expected)


def test_input_splits_are_pinned_without_changing_session_config(
    spark, set_conf, tmp_path
):
    (tmp_path / "a.csv").write_text("\n".join(map(str, range(1, 101))))
    original_conf = spark.conf.getAll
    lines_df = read_numbered_lines(spark, tmp_path)
    assert spark.conf.getAll == original_conf and lines_df.sparkSession is spark
    set_conf(MAX_PARTITION_BYTES_KEY, 100)
    assert_same_rows(
        lines_df, [("a.csv", line_no, str(line_no)) for line_no in range(1, 101)]
    )


def test_line_endings_are_handled_independently_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"uf;v\r\nSP;A\r\n")
    (tmp_path / "b.csv").write_bytes(b'uf;v\n"SP";"B\rC"')
    expected = [("a.csv", 1, 1, ["SP", "A\r"]), ("b.csv", 1, 1, ["SP", "B\rC"])]
    assert_same_rows(read_quoted_exports(spark, str(tmp_path)), expected)
    assert_same_rows(
        ExportFiles(spark, str(tmp_path)).header_lines(),
        [("a.csv", "uf;v\r"), ("b.csv", "uf;v")],
    )


def test_reads_gzip_files_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(
        gzip.compress("\ufeffuf;v\r\nSP;A\r\n".encode())
    )
    exports = ExportFiles(spark, f"{tmp_path}/*.gz", crlf=True)
    assert exports.header == ["uf", "v"]
    assert_same_rows(exports.header_lines(), [("a.csv.gz", "uf;v")])
    assert_same_rows(
        exports.lines().drop("last_line_no"),
        [("a.csv.gz", 1, "uf;v"), ("a.csv.gz", 2, "SP;A")],
    )


def test_same_named_files_in_different_directories_are_distinct(spark, tmp_path):
    for day in ("monday", "tuesday"):
        (tmp_path / day).mkdir()
        (tmp_path / day / "doses.csv").write_text(f"{day}\nrecord")
    header_rows = read_numbered_lines(spark, tmp_path).filter("line_no = 1").collect()
    assert sorted(row.file_name.split("/")[-2] for row in header_rows) == [
        "monday",
        "tuesday",
    ]
    assert ExportFiles(spark, str(tmp_path)).header_lines().count() == 2


@pytest.mark.parametrize("block_lines", [1, 4, 1000])
def test_records_match_csv_module_for_any_block_size(
    spark, set_conf, tmp_path, block_lines
):
    set_conf(MAX_PARTITION_BYTES_KEY, 700)
    rng = random.Random(block_lines)
    expected = []
    for file_no in range(12):
        filler_line = rng.choice(['"a";"b"', "a;b", ""])
        random_lines = (
            "".join(rng.choices('a"";', k=rng.randrange(7)))
            for _ in range(rng.randrange(300))
        )
        lines = [
            rng.choice([line, filler_line, filler_line]) for line in random_lines
        ] + [rng.choice(['"z"', '"z', "z"])]
        (tmp_path / f"{file_no}.csv").write_text("\n".join(lines))
        expected += parse_with_csv_module(f"{file_no}.csv", lines)
    records = QuotedRecords(ExportFiles(spark, str(tmp_path)), block_lines)
    assert_same_rows(records.numbered(), [record[:5] for record in expected])
    fields = [F.slice(split_fields("record_text"), position, 1) for position in (2, 4)]
    pruned_df = records.records([1, 3]).select("file_name", "line_no", *fields)
    assert_same_rows(pruned_df, [record[:2] + record[5:] for record in expected])


@pytest.mark.parametrize(
    ("opening", "closing"), [('x;SP;A;"open', "end"), ('"open', 'shut";SP;A')]
)
def test_column_pruning_drops_unselected_multiline_fields(
    spark, tmp_path, opening, closing
):
    (tmp_path / "a.csv").write_text(
        "\n".join(["id;uf;vacina_nome;note", opening, *["x;BA;B;y"] * 9_000, closing])
    )
    records = QuotedRecords(ExportFiles(spark, str(tmp_path)), block_lines=1_000)
    [pruned_row], [full_row] = (
        records.records([1, 2]).collect(),
        records.numbered().collect(),
    )
    assert (
        ";SP;A" in pruned_row.record_text
        and len(pruned_row.record_text) < 20
        and full_row.line_count == 9_002
    )


def test_reads_multiline_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text('"a\nb";"c"\n"1";"2"')
    (tmp_path / "b.csv").write_text('"a\n"b";"c"\n"1";"2"')
    headers_df = QuotedRecords(ExportFiles(spark, str(tmp_path))).headers()
    assert_same_rows(headers_df, [("a.csv", '"a\nb";"c"'), ("b.csv", '"a\n"b";"c"')])


def test_line_readers_scan_input_once_and_record_readers_twice(spark, tmp_path):
    filler_lines = [f'"{"x" * 200}";"SP";"A"'] * 5_000
    export_path = tmp_path / "a.csv"
    lines = [
        '"id";"uf";"vacina_nome"',
        *filler_lines,
        '"left open',
        *filler_lines,
        '"a',
        "",
        'b";"SP";"A"',
        "",
    ]
    export_path.write_text("\n".join(lines * 2))
    jobs = [
        (1, lambda: top_vaccines_by_state(spark, str(export_path))),
        (
            1,
            lambda: load_exports_by_position(
                spark, str(export_path), f"{tmp_path}/out"
            ),
        ),
        (2, lambda: top_vaccines_trimmed(spark, str(export_path))),
        (2, lambda: load_exports_by_name(spark, str(export_path), f"{tmp_path}/out")),
        (
            2,
            lambda: read_quoted_exports(spark, str(export_path)).write.save(
                format="noop", mode="append"
            ),
        ),
    ]
    for expected_scans, job in jobs:
        assert input_bytes_read(
            spark, job
        ) / export_path.stat().st_size == pytest.approx(expected_scans, abs=0.2)
    with executed_plans(spark) as plans:
        rows = (
            read_quoted_exports(spark, str(export_path)).select("record_no").collect()
        )
    assert "rangepartitioning" not in "".join(plans)
    assert sorted(record_no for record_no, in rows) == list(range(1, 20_004))


def test_load_by_position_preserves_lone_quotes_and_tabs(spark, tmp_path):
    (tmp_path / "a.csv").write_text('  \n"""";;"a\\"\n\t\n   \n\n"cut";"')
    loaded_df = load_exports_by_position(spark, f"{tmp_path}/a.csv", f"{tmp_path}/out")
    assert_same_rows(
        loaded_df.select(loaded_df.columns[1:4]),
        [('"', None, "a\\"), ("\t", None, None), ("cut", None, None)],
    )


def test_restore_preserves_special_file_names(spark, tmp_path):
    names = [
        "",
        "_hidden",
        ".hidden",
        "a/b:c",
        "{a,b}*?",
        "x@3",
        "export=y",
        "%41+",
        " padded ",
        "a\\b",
        "a.gz",
    ]
    lines = [
        (name, line_no, f"line {line_no}") for name in names for line_no in (1, 2, 3)
    ]
    restore_exports(
        spark.createDataFrame(lines, ["file_name", "line_no", "line_text"]),
        str(tmp_path),
        part_lines=3,
    )
    assert_same_rows(read_numbered_lines(spark, tmp_path), lines)
    assert_same_rows(
        ExportFiles(spark, str(tmp_path)).header_lines(),
        [(name, "line 1") for name in names],
    )


def test_empty_header_line_does_not_drop_first_record(spark, tmp_path):
    lines = [
        ("a.csv", line_no, text) for line_no, text in enumerate(["", "first", "second"])
    ]
    restore_exports(
        spark.createDataFrame(lines, ["file_name", "line_no", "line_text"]),
        f"{tmp_path}/in",
        part_lines=2,
    )
    loaded_df = load_exports_by_position(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert_same_rows(loaded_df.select("document_id"), [("first",), ("second",)])
