"""Web archives (WARC, ISO 28500) with one gzip member per record: a deduplicating writer and a splittable reader.

Spark lists the files and distributes their byte ranges across tasks. Its built-in readers cannot seek in a compressed
file, so tasks open the files through PyArrow. Pass ``open_store`` if the storage needs credentials or options.
"""

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dosetally.llm.frames import with_lookup_struct
from dosetally.llm.gzip_members import GzipMembers
from dosetally.operators.joins import as_lookup
from dosetally.workspace import checkpoint, list_names, qualified_path

OpenStore = Callable[[str], tuple[FileSystem, str]]

SPLIT_BYTES = 8 * 1024 * 1024
RECORD_SCHEMA = (
    "file string, offset bigint, length bigint, record_type string, headers map<string, string>, "
    "http_head string, payload binary, payload_bytes bigint, payload_digest string, problem string"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_BATCH_BYTES = 4 * 1024 * 1024
_TYPICAL_HEADER_BYTES = 512
_MAX_HEADER_BYTES = 16 * 1024 * 1024


def open_by_scheme(location: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path to PyArrow's default file system and the path within it."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", location), safe=":/@"))


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    open_store: OpenStore = open_by_scheme,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row to a new or empty directory; return ``(file, records)``.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the smallest ``page_id`` is written as a response, and the others as revisit records that reference
    it and omit the payload. Rows that tie for the smallest id are all responses, and null ids sort last.
    The ids are stored in the ``Page-ID`` and ``Refers-To-Page-ID`` headers. A null URL is written as ``about:blank``,
    and spaces and control characters in a URL are percent-encoded. Other columns are ignored.

    Each task writes one archive to a hidden temporary file and renames it on completion, so task retries
    cannot duplicate or truncate records. An empty DataFrame writes no files.
    """
    spark = pages.sparkSession
    if list_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty.")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    page = F.struct(F.col("page_id").isNull().alias("no_id"), "page_id", "url")
    rows = pages.select(
        page.alias("page"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    originals = as_lookup(
        rows.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page").alias("first"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    original_page = F.col("original.first")
    refers_to = F.when(
        ~original_page["page_id"].eqNullSafe(F.col("page.page_id")), original_page
    )
    records = with_lookup_struct(rows, F.col("content"), originals, "original").select(
        "page", "payload", refers_to
    )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(
        _write_archive, open_store, qualified_path(spark, output_dir), warc_date
    )
    return checkpoint(
        records.toDF("page", "payload", "revisited").mapInArrow(
            write, "file string, records bigint"
        )
    )


def read_warc(
    spark: SparkSession,
    path: str,
    split_bytes: int = SPLIT_BYTES,
    open_store: OpenStore = open_by_scheme,
) -> DataFrame:
    """Read compressed archives from a file, directory or glob into a DataFrame with ``RECORD_SCHEMA``.

    Files are divided into splits of ``split_bytes``, so large files are read in parallel. Each task scans its split
    for the gzip magic bytes, validates each candidate by decoding it, and reads the records that start in the split.
    Records are streamed one at a time, so even an unsplittable file (compressed as a whole) needs little memory.

    ``headers`` holds the WARC headers with lowercase keys. ``payload`` is the block without its HTTP headers.
    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) are computed from it; revisit records have no payload and
    use their declared values. Nothing is skipped silently: length and digest mismatches are reported in ``problem``,
    and an undecodable byte range produces a row with only its location and ``problem``.
    """
    if split_bytes < 1:
        raise ValueError("A split needs at least one byte.")
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "length")
        .where(F.col("length") > 0)
    )
    split_starts = F.sequence(
        F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes)
    )
    splits = files.select("path", F.explode(split_starts).alias("start"))
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        total_bytes // max(split_bytes, SPLIT_BYTES),
    )
    schema = StructType.fromDDL(RECORD_SCHEMA)
    read = partial(_read_ranges, open_store, split_bytes, to_arrow_schema(schema))
    return splits.repartition(num_partitions).mapInArrow(read, schema)


def _write_archive(
    open_store: OpenStore,
    output_dir: str,
    warc_date: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for i in range(0, len(batch), 64)
        for row in batch.slice(i, 64).to_pylist()
    )
    if (first_row := next(rows, None)) is None:
        return
    fs, path = open_store(output_dir)
    filename = f"part-{TaskContext.get().partitionId():06}.warc.gz"
    temp_path = f"{path}/.{filename}.{uuid.uuid4().hex}"
    fs.create_dir(path)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BATCH_BYTES
    ) as file:
        for record_count, row in enumerate(chain([first_row], rows), 1):
            file.write(
                gzip.compress(
                    _format_record(warc_date, **row), compresslevel=6, mtime=0
                )
            )
    fs.move(temp_path, f"{path}/{filename}")
    yield pa.record_batch(
        {"file": [f"{output_dir}/{filename}"], "records": [record_count]}
    )


def _format_record(
    warc_date: str, page: dict, payload: bytes, revisited: dict | None
) -> bytes:
    digest = _digest(payload)

    def target_uri(row: dict) -> str:
        return re.sub(
            r"[\x00-\x20\x7f]",
            lambda match: quote(match[0]),
            row["url"] or "about:blank",
        )

    def record_id(row: dict) -> str:
        return (
            "<%s>"
            % uuid.uuid5(
                uuid.NAMESPACE_URL,
                f"{target_uri(row)} {row['page_id']} {digest} {warc_date}",
            ).urn
        )

    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block += b"" if revisited else payload
    headers = {
        "WARC-Type": "revisit" if revisited else "response",
        "WARC-Record-ID": record_id(page),
        "WARC-Date": warc_date,
        "WARC-Target-URI": target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if revisited:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": record_id(revisited),
            "WARC-Refers-To-Target-URI": target_uri(revisited),
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": revisited["page_id"],
        }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def _read_ranges(
    open_store: OpenStore,
    split_bytes: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in (row for batch in batches for row in batch.to_pylist()):
        fs, path = open_store(split["path"])
        with fs.open_input_file(path) as file:
            members = GzipMembers(file, b"WARC/").starting_in(
                split["start"], split["start"] + split_bytes
            )
            for offset, length, content in members:
                for record in (
                    _parse_records(content)
                    if content
                    else [{"problem": "not a compressed record"}]
                ):
                    rows.append(
                        {"file": split["path"], "offset": offset, "length": length}
                        | record
                    )
                    buffered_bytes += _TYPICAL_HEADER_BYTES + len(
                        record.get("payload", b"")
                    )
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _parse_records(content: Iterable[bytes]) -> Iterator[dict]:
    """Yield the records in a gzip member: usually one, or all of them if the file was compressed as a whole."""
    chunks, buffer = iter(content), bytearray()

    def read_until(predicate: Callable[[], bool]) -> bool:
        while not predicate() and (chunk := next(chunks, None)) is not None:
            buffer.extend(chunk)
        return predicate()

    while read_until(lambda: len(buffer) > 0):
        read_until(lambda: _BLANK_LINE in buffer or len(buffer) > _MAX_HEADER_BYTES)
        header_end = buffer.find(_BLANK_LINE)
        headers = (
            _parse_header_fields(buffer[:header_end])
            if header_end >= 0 and buffer.startswith(b"WARC/")
            else {}
        )
        del buffer[: header_end + len(_BLANK_LINE)]
        record, length = {
            "record_type": headers.get("warc-type"),
            "headers": headers,
        }, _content_length(headers)
        read_until(lambda: length is None or len(buffer) >= length + len(_BLANK_LINE))
        if length is None or not buffer.startswith(_BLANK_LINE, length):
            yield record | {"problem": "wrong length"}
            return
        yield record | _parse_block(headers, bytes(buffer[:length]))
        del buffer[: length + len(_BLANK_LINE)]


def _parse_block(headers: dict[str, str], block: bytes) -> dict:
    http_head, payload = b"", block
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(_BLANK_LINE)
    declared_digest = re.fullmatch(
        "SHA1:([A-Z2-7]{32})", headers.get("warc-payload-digest", "").upper()
    )
    parsed = {"http_head": http_head.decode(errors="replace") or None}
    if headers.get("warc-type") == "revisit":
        size = _content_length(_parse_header_fields(http_head))
        return parsed | {
            "payload_bytes": size,
            "payload_digest": declared_digest and declared_digest[1],
        }
    digest = _digest(payload)
    error = "wrong digest" if declared_digest and declared_digest[1] != digest else None
    return parsed | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
        "problem": error,
    }


def _parse_header_fields(raw_headers: bytes) -> dict[str, str]:
    """Parse the header fields after the start line, unfolding indented continuation lines."""
    lines = re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    return {
        name.strip().lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


def _content_length(headers: dict[str, str]) -> int | None:
    value = headers.get("content-length", "")
    return int(value) if re.fullmatch("[0-9]{1,18}", value) else None


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()
