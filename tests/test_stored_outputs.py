"""Tests for the files and tables that jobs write to their output directories. The malformed values are synthetic."""

import csv
import itertools
import logging
from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from dosetally.campaign import EXPORT_COLUMNS
from dosetally.operators.joins import BROADCAST_LIMIT_SETTING
from dosetally.plans.exports.loading import write_even_exports
from dosetally.plans.exports.merge import current_doses
from dosetally.plans.quality.history import dose_version_history, records_as_of
from dosetally.plans.ranking.from_exports import top_vaccines_by_state
from dosetally.queries import exports, quality
from dosetally.sources.sinks import read_published
from dosetally.sources.stored_table import StoredTable
from dosetally.statements import sql_statements
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.made_up import (
    ARRIVAL,
    generate_edge_case_tables,
    create_doses_df,
    write_tables,
)

TABLES = generate_edge_case_tables(seed=2)


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tables"), **TABLES)


def test_even_exports_round_trip_losslessly(spark, tmp_path):
    texts = [
        "".join(chars)
        for size in range(5)
        for chars in itertools.product('é" ;\n\r\\', repeat=size)
    ]
    texts += ["#a", "\t", "\0", "\ufeffa", "NULL", "x" * 100_000, None]
    records = [
        {"document_id": text, "paciente_uf": "SP", "sistema_origem": text}
        for text in texts
    ]
    rows = (
        write_even_exports(create_doses_df(spark, records), str(tmp_path))
        .orderBy("seq")
        .collect()
    )
    assert [(row.document_id, row.sistema_origem) for row in rows] == [
        (text or None,) * 2 for text in texts
    ]
    rows_per_file = Counter(row.file_no for row in rows)
    assert (
        sorted(rows_per_file) == list(range(24))
        and max(rows_per_file.values()) - min(rows_per_file.values()) <= 24
    )


def test_even_exports_overwrite_previous_output_and_write_exact_file_count(
    spark, tmp_path
):
    write_even_exports(create_doses_df(spark, [{}] * 9), str(tmp_path), files=2)
    assert (
        write_even_exports(
            create_doses_df(spark, [{"local_nome": 'a;"b"\nc'}]), str(tmp_path), files=5
        ).count()
        == 1
    )
    files = sorted((tmp_path / "even_exports").rglob("*.csv"))
    contents = [
        list(csv.reader(file.read_text().splitlines(keepends=True), delimiter=";"))
        for file in files
    ]
    assert [rows[0] for rows in contents] == [["seq", *EXPORT_COLUMNS]] * 5
    assert [
        value for rows in contents for row in rows[1:] for value in row if value
    ] == ["1", 'a;"b"\nc']


def test_rerun_does_not_expose_duplicate_rows_to_readers(spark, tables, tmp_path):
    for _ in range(2):
        write_even_exports(
            create_doses_df(spark, [{"paciente_uf": "SP", "vacina_nome": "A"}] * 48),
            f"{tmp_path}/files",
        )
        clean_df = quality.clean_doses_table(spark, tables, f"{tmp_path}/tables")
    assert len(list((tmp_path / "files" / "even_exports").rglob("*.csv"))) == 24
    for path in ("files", "files/even_exports"):
        assert_same_rows(
            top_vaccines_by_state(spark, f"{tmp_path}/{path}"), [("SP", "A", 48, 1)]
        )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/tables/clean_doses"), clean_df)


def test_large_even_exports_are_read_into_more_partitions_than_files(
    spark, set_conf, tmp_path
):
    set_conf("spark.sql.files.maxPartitionBytes", 10_000)
    df = write_even_exports(
        create_doses_df(spark, [{"sistema_origem": "x"}] * 1_000),
        str(tmp_path),
        files=2,
    )
    assert df.selectExpr("spark_partition_id()").distinct().count() >= 10


def test_version_history_tracks_changed_columns_and_supports_as_of_queries(
    spark, tmp_path
):
    hours_and_states = [(0, "SP"), (1, "SP"), (3, "SP"), (2, None), (3, "")]
    records = [
        {
            "document_id": "d",
            "received_at": ARRIVAL + timedelta(hours=hours),
            "paciente_uf": state,
        }
        for hours, state in hours_and_states
    ]
    versions_df = dose_version_history(
        create_doses_df(spark, records + [{"document_id": ""}] * 2), str(tmp_path)
    )
    changed = ["paciente_uf"]
    expected = [
        (1, 1, 2, []),
        (4, 2, 1, changed),
        (3, 3, 1, changed),
        (5, 4, 1, changed),
        (6, 1, 1, []),
        (7, 1, 1, []),
    ]
    assert_same_rows(
        versions_df.select("seq", "version", "deliveries", "changed"), expected
    )

    history_df = read_published(spark, f"{tmp_path}/dose_history")
    for hours, expected_seqs in {
        -1: set(),
        1: {1, 6, 7},
        2: {4, 6, 7},
        3: {5, 6, 7},
    }.items():
        assert {
            row.seq
            for row in records_as_of(
                history_df, ARRIVAL + timedelta(hours=hours)
            ).collect()
        } == expected_seqs


def test_every_non_header_line_is_accepted_or_quarantined(spark, tables, tmp_path):
    quarantined = exports.export_line_quarantine(spark, tables, str(tmp_path)).collect()
    accepted = read_published(spark, f"{tmp_path}/accepted_lines").collect()
    header_line_no = min(line["line_no"] for line in TABLES["export_lines"])
    expected = [
        tuple(line.values())
        for line in TABLES["export_lines"]
        if line["line_no"] > header_line_no
    ]
    assert_same_rows(
        [(row.file_name, row.line_no, row.line_text) for row in accepted + quarantined],
        expected,
    )
    assert len({row.reason for row in quarantined}) == 5


def test_load_by_name_reports_unknown_and_missing_columns_per_file(
    spark, tables, tmp_path
):
    exports.load_exports_by_name(spark, tables, str(tmp_path))
    report = {
        row.file_name: row
        for row in read_published(spark, f"{tmp_path}/column_report").collect()
    }
    assert (report["f.csv"].unknown, report["f.csv"].missing) == (["situacao"], [])
    assert (report["c.csv"].unknown, report["c.csv"].missing) == ([], [])
    assert "document_id" in report["e[1].csv"].missing


def test_column_binding_warns_on_fallback(spark, tables, caplog):
    exports.export_column_binding(spark, tables)
    assert "8 searches fell back" in caplog.text and "e[1].csv" in caplog.text


def test_merge_is_idempotent_after_failure_or_rerun(
    spark, tables, tmp_path, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    output_dir = str(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(StoredTable, "upsert", raise_connection_error)
        exports.merge_exports_into_records(spark, tables, output_dir)
    merged_df = exports.merge_exports_into_records(spark, tables, output_dir)
    rerun_df = exports.merge_exports_into_records(spark, tables, output_dir)

    assert_matches_sql(
        merged_df, tables, sql_statements()["merge_exports_into_records"]
    )
    assert {row.action for row in rerun_df.collect()} == {"kept", "unchanged"}
    assert_same_rows(current_doses(spark, output_dir).read(), merged_df.drop("action"))
    rejected_df = read_published(spark, f"{output_dir}/rejected_files")
    assert {row.file_name for row in rejected_df.collect()} == {
        "c.csv",
        "e[1].csv",
        "f.csv",
        "h.csv",
        "i.csv",
    }
    assert (
        read_published(spark, f"{output_dir}/rejected_lines")
        .filter("reason = 'open_quote'")
        .count()
        > 0
    )


def test_clean_doses_are_partitioned_by_region(spark, tables, tmp_path, caplog):
    caplog.set_level(logging.INFO, "dosetally")
    clean_df = quality.clean_doses_table(spark, tables, str(tmp_path))
    south_partition = pq.read_table(tmp_path / "clean_doses" / "region=Sul")
    assert south_partition.num_rows == clean_df.filter("state = 'RS'").count() > 0
    assert (
        f"{len(TABLES['dose_records'])} dose records before cleaning, {clean_df.count()} after"
        in caplog.text
    )


def test_invalid_records_are_quarantined_with_raw_values(
    spark, tables, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "dosetally")
    rows = quality.typed_doses_table(spark, tables, str(tmp_path)).collect()
    valid_seqs = {row.seq for row in rows if row.valid}
    assert {
        row.seq for row in read_published(spark, f"{tmp_path}/typed_doses").collect()
    } == valid_seqs
    raw_values = [
        (dose["seq"], dose["vacina_data"])
        for dose in TABLES["dose_records"]
        if dose["seq"] not in valid_seqs
    ]
    assert_same_rows(
        read_published(spark, f"{tmp_path}/quarantined_doses").select(
            "seq", "vacina_data"
        ),
        raw_values,
    )
    assert f"'age': {sum('age' in row.problems for row in rows)}" in caplog.text


def test_current_records_are_stored_with_all_columns(spark, tables, tmp_path):
    quality.latest_record_per_document(spark, tables, str(tmp_path))
    current_df = read_published(spark, f"{tmp_path}/current_records")
    assert set(EXPORT_COLUMNS) < set(current_df.columns)
    assert sum(row.deliveries for row in current_df.collect()) == len(
        TABLES["dose_records"]
    )


@pytest.mark.parametrize("broadcast_limit", [10**8, 0])
def test_register_files_are_globally_sorted_by_position(
    spark, set_conf, tables, tmp_path, broadcast_limit
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf(BROADCAST_LIMIT_SETTING, broadcast_limit)
    register_df = quality.sorted_dose_register(spark, tables, str(tmp_path))
    files = sorted((tmp_path / "register").glob("*.parquet"))
    positions = [
        position
        for file in files
        for position in pq.read_table(file)["position"].to_pylist()
    ]
    assert len(files) > 4 and positions == list(range(1, len(positions) + 1))
    assert_matches_sql(register_df, tables, sql_statements()["sorted_dose_register"])
