"""All archives in these tests, including the corrupt ones, are synthetic."""

import gzip
import random
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dosetally.llm.gzip_members import GzipMembers
from dosetally.llm.queries import archived_pages
from dosetally.llm.warc import _parse_records, read_warc, write_warc
from dosetally.sources.tables import load_table
from dosetally.statements import sql_statements
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpus import read_table


def make_gzip_member(block: bytes, level: int = 6, fields: bytes = b"") -> bytes:
    header = b"WARC/1.0\r\nWARC-Type: resource\r\n%bContent-Length: %d\r\n\r\n" % (
        fields,
        len(block),
    )
    return gzip.compress(header + block + b"\r\n\r\n", level)


def read_in_ranges(data: bytes, size: int) -> list[tuple]:
    reader = GzipMembers(pa.BufferReader(data), b"WARC/")
    members = (
        member
        for start in range(0, len(data), size)
        for member in reader.starting_in(start, start + size)
    )
    return [
        (offset, length, content and b"".join(content))
        for offset, length, content in members
    ]


def test_pages_round_trip_as_response_and_revisit_records(spark, corpus_dir):
    assert_matches_sql(
        archived_pages(spark, corpus_dir),
        corpus_dir,
        sql_statements()["archived_pages"],
    )


def test_payloads_round_trip_across_many_small_splits(
    spark, awkward_dir, tmp_path, without_broadcasts
):
    output_dir = str(tmp_path / "odd name %41+é")
    manifest_df = write_warc(
        load_table(spark, awkward_dir, "pages"), output_dir, min_revisit_bytes=1
    )
    records = (
        read_warc(spark, output_dir, split_bytes=5_000)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sum(file.records for file in manifest_df.collect()) == len(records)
    assert len({(record.file, record.task) for record in records}) > manifest_df.count()

    responses = {
        row.headers["warc-record-id"]: row.payload
        for row in records
        if row.record_type == "response"
    }
    assert all(
        row.problem is None and (row.payload_bytes > 0 or row.record_type == "response")
        for row in records
    )
    pages = [
        (
            row.headers.get("page-id"),
            bytes(
                responses[
                    row.headers.get("warc-refers-to", row.headers["warc-record-id"])
                ]
            ),
        )
        for row in records
    ]
    expected = [
        (
            None if page["page_id"] is None else str(page["page_id"]),
            (page["html"] or "").encode(),
        )
        for page in read_table(awkward_dir, "pages")
    ]
    assert_same_rows(pages, expected)
    with pytest.raises(FileExistsError):
        write_warc(load_table(spark, awkward_dir, "pages"), output_dir)


@pytest.mark.parametrize("size", [997, 16_384, 65_536, 10**7])
def test_embedded_magic_bytes_and_nested_archives_yield_no_extra_records(size):
    rng = random.Random(1)
    nested_archive = b"".join(make_gzip_member(rng.randbytes(900)) for _ in range(160))
    blocks = [
        b"\x1f\x8b\x08" * 500,
        gzip.compress(b"not a record"),
        nested_archive,
        b"",
        make_gzip_member(b"alone"),
    ]
    blocks += [rng.randbytes(70_000)]
    members = [
        make_gzip_member(block, level) for block in blocks for level in (0, 6)
    ] + [make_gzip_member(make_gzip_member(b"last"), 0)]
    actual = read_in_ranges(b"".join(members), size)
    assert [(length, content) for _, length, content in actual] == [
        (len(m), gzip.decompress(m)) for m in members
    ]


def test_record_belongs_to_split_containing_its_start_offset():
    members = [make_gzip_member(b"%d" % i) for i in range(4)]
    data = b"".join(members)
    starts = [len(b"".join(members[:count])) for count in range(4)]
    for boundary in range(1, len(data)):
        reader = GzipMembers(pa.BufferReader(data), b"WARC/")
        assert [member[0] for member in reader.starting_in(0, boundary)] == [
            start for start in starts if start < boundary
        ]
        assert [member[0] for member in reader.starting_in(boundary, len(data))] == [
            start for start in starts if start >= boundary
        ]


@pytest.mark.parametrize("size", [3_000, 50_000, 10**7])
def test_corrupt_records_do_not_affect_valid_records(size):
    members = [
        make_gzip_member(random.Random(seed).randbytes(2_000)) for seed in range(120)
    ]
    members[0], members[70], members[-1] = (
        b"junk",
        members[70][:500] + b"flipped" + members[70][507:],
        members[-1][:-9],
    )
    actual = read_in_ranges(b"".join(members), size)
    assert [length for _, length, _ in actual] == list(map(len, members))
    assert [i for i, (_, _, content) in enumerate(actual) if content is None] == [
        0,
        70,
        119,
    ]


def test_large_single_member_archive_is_streamed():
    blocks = [b"%07d " % i * 10_000 for i in range(1_000)]
    data = gzip.compress(
        b"".join(gzip.decompress(make_gzip_member(block, 0)) for block in blocks), 1
    )
    tracemalloc.start()
    try:
        [(_, length, content)] = GzipMembers(
            pa.BufferReader(data), b"WARC/"
        ).starting_in(0, 1_000)
        payload_matches = [
            record["payload"] == block
            for record, block in zip(_parse_records(content), blocks, strict=True)
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        all(payload_matches)
        and length == len(data)
        and peak_bytes < sum(map(len, blocks)) / 3
    )
    assert [content for _, _, content in read_in_ranges(data[:-1], len(data))] == [None]


def test_parses_third_party_records_and_reports_errors(spark, tmp_path):
    wrong_digest = make_gzip_member(
        b"b", fields=b"WARC-Payload-Digest: sha1:" + b"A" * 32 + b"\r\n"
    )
    truncated = gzip.compress(
        b"WARC/1.0\r\nWARC-Type: request\r\nContent-Length: 99\r\n\r\nc"
    )
    folded_header = make_gzip_member(b"a", fields=b"Note: one\r\n  two\r\n")
    (tmp_path / "a.warc.gz").write_bytes(
        folded_header + wrong_digest + truncated + b"?"
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(gzip.decompress(make_gzip_member(b"d") + make_gzip_member(b"e")))
    )
    (tmp_path / "empty.warc.gz").touch()
    records_df = read_warc(spark, f"{tmp_path}/*.gz").select(
        F.col("payload").cast("string"), "headers.note", "problem"
    )
    error_rows = [
        ("b", None, "wrong digest"),
        (None, None, "wrong length"),
        (None, None, "not a compressed record"),
    ]
    assert_same_rows(
        records_df,
        [("a", "one two", None), ("d", None, None), ("e", None, None), *error_rows],
    )
