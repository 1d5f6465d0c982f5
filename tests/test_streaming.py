"""Tests for streaming jobs, including recovery from a failure after a batch is written but before Spark commits it."""

import json
import os
import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from dosetally.campaign import state_regions
from dosetally.queries import streams
from dosetally.sources.replay import replayed_table
from dosetally.statements import sql_statements
from dosetally.streaming.arrivals import DailyDoses, SourceQuality, UploadSessions
from dosetally.streaming.rankings import (
    CorrectedCounts,
    TopVaccines,
    WeeklyRegionLeaders,
)
from dosetally.streaming.records import PatientStatus, UniqueRecords
from dosetally.workspace import write_text
from tests.comparison import assert_matches_sql, assert_same_rows, physical_plan
from tests.made_up import ARRIVAL, SCHEMAS, generate_edge_case_tables, write_tables

JOBS = {
    "stream_corrected_counts": CorrectedCounts,
    "stream_weekly_region_leaders": lambda spark, job_dir: WeeklyRegionLeaders(
        spark, job_dir, state_regions(spark)
    ),
    "stream_unique_records": UniqueRecords,
    "stream_patient_status": PatientStatus,
    "stream_daily_doses": DailyDoses,
    "stream_source_quality": SourceQuality,
    "stream_upload_sessions": UploadSessions,
}


def create_file_stream(spark, input_dir, *batches):
    """Add one Parquet file per batch to ``input_dir`` and return a stream that reads one file per trigger."""
    input_dir.mkdir(exist_ok=True)
    for records in batches:
        table = pa.Table.from_pylist(records, SCHEMAS["dose_records"])
        pq.write_table(table, input_dir / f"{len(list(input_dir.iterdir()))}.parquet")
    schema = spark.read.parquet(str(input_dir)).schema
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(input_dir))
    )


def run_until_stopped(job, stream, stop_after: int):
    original_store = job.store

    def store_then_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        if batch_id == stop_after:
            raise ConnectionError("stopped by the test")

    job.store = store_then_fail
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job.catch_up(stream)


@pytest.mark.parametrize("name", JOBS)
def test_resumed_job_processes_records_exactly_once(spark, set_conf, tmp_path, name):
    set_conf("spark.sql.shuffle.partitions", 2)
    doses = generate_edge_case_tables(seed=3)["dose_records"]
    tables_dir = write_tables(tmp_path / "tables", dose_records=doses)
    random.Random(name).shuffle(doses)
    input_dir = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")

    run_until_stopped(
        JOBS[name](spark, job_dir),
        create_file_stream(spark, input_dir, doses[:200], doses[200:500]),
        stop_after=1,
    )
    resumed = JOBS[name](spark, job_dir)
    resumed.table.compact_after = 1
    assert_matches_sql(
        resumed.catch_up(create_file_stream(spark, input_dir, doses[500:])),
        tables_dir,
        sql_statements()[name],
    )


def test_late_record_merges_two_sessions(spark, tmp_path):
    def make_records(*minutes):
        return [
            {
                "local_municipio_codigo": "1",
                "received_at": ARRIVAL + timedelta(minutes=m),
            }
            for m in minutes
        ]

    job = UploadSessions(spark, str(tmp_path / "job"))
    assert (
        job.catch_up(
            create_file_stream(spark, tmp_path / "inbox", make_records(0, 60, 91))
        ).count()
        == 3
    )
    sessions = (
        job.catch_up(create_file_stream(spark, tmp_path / "inbox", make_records(30)))
        .orderBy("first_at")
        .collect()
    )
    durations_and_counts = [
        (row.last_at - row.first_at, row.records) for row in sessions
    ]
    assert durations_and_counts == [(timedelta(hours=1), 3), (timedelta(), 1)]


def test_corrected_counts_reflect_latest_version_including_null_vaccine(
    spark, tmp_path
):
    job = CorrectedCounts(spark, str(tmp_path / "job"))
    dose = {"document_id": "d", "paciente_uf": "SP", "received_at": ARRIVAL}

    def ingest_and_get_counts(vaccine_by_seq: dict):
        records = [
            dose | {"seq": seq, "vacina_nome": vaccine}
            for seq, vaccine in vaccine_by_seq.items()
        ]
        return [
            tuple(row)
            for row in job.catch_up(
                create_file_stream(spark, tmp_path / "inbox", records), 1
            ).collect()
        ]

    assert ingest_and_get_counts({2: "A", 1: "B"}) == [("SP", "A", 1)]
    assert ingest_and_get_counts({4: None}) == []
    assert ingest_and_get_counts({3: "B"}) == []
    assert ingest_and_get_counts({5: "A"}) == [("SP", "A", 1)]
    assert ingest_and_get_counts({6: "C"}) == [("SP", "C", 1)]


def test_streaming_ranking_updates_when_new_files_arrive(spark, set_conf, tmp_path):
    set_conf("spark.sql.shuffle.partitions", 2)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def make_job():
        return TopVaccines(spark, str(tmp_path / "job"), str(input_dir), n=1)

    (input_dir / "b.csv").write_text("uf;vacina_nome\nSP;A")
    run_until_stopped(make_job(), make_job().watch(), stop_after=0)
    assert_same_rows(make_job().result(), [("SP", "A", 1, 1)])

    (input_dir / "c.csv").write_text("uf;vacina_nome\nSP;B\nSP;B")
    os.utime(input_dir / "c.csv", (1e9, 1e9))
    assert_same_rows(make_job().catch_up(make_job().watch()), [("SP", "B", 2, 1)])

    job = make_job()
    (input_dir / "a.csv").write_text("vacina_nome;uf")
    assert_same_rows(job.catch_up(job.watch()), [("A", "SP", 1, 1), ("B", "SP", 2, 1)])


def test_stream_starts_on_empty_directory_and_rebinds_columns_without_restart(
    spark, set_conf, tmp_path
):
    set_conf("spark.sql.shuffle.partitions", 2)
    (tmp_path / "inbox").mkdir()
    job = TopVaccines(spark, str(tmp_path / "job"), str(tmp_path / "inbox"))
    query = job.start(job.watch())

    def ingest_and_get_ranking(relative_path: str, text: str):
        (tmp_path / "download").write_text(text)
        (tmp_path / "inbox" / relative_path).parent.mkdir(exist_ok=True)
        (tmp_path / "download").rename(tmp_path / "inbox" / relative_path)
        query.processAllAvailable()
        return job.result()

    try:
        assert_same_rows(
            ingest_and_get_ranking("d1/b.csv", "id;uf;vacina_nome\n1;SP;A"),
            [("SP", "A", 1, 1)],
        )
        assert_same_rows(
            ingest_and_get_ranking("d2/b.csv", "id;uf;vacina_nome\n2;SP;A"),
            [("SP", "A", 2, 1)],
        )
        assert_same_rows(
            ingest_and_get_ranking("d2/a.csv", "id;vacina_nome;uf\n3;SP;A"),
            [("A", "SP", 3, 1)],
        )
    finally:
        query.stop()


def test_correction_is_applied_when_batch_timestamp_goes_backwards(spark, tmp_path):
    def make_job():
        return CorrectedCounts(spark, str(tmp_path / "job"))

    dose = {"document_id": "d", "paciente_uf": "SP", "received_at": ARRIVAL}
    make_job().catch_up(
        create_file_stream(
            spark, tmp_path / "inbox", [dose | {"seq": 1, "vacina_nome": "A"}]
        ),
        1,
    )
    run_until_stopped(
        make_job(),
        create_file_stream(
            spark, tmp_path / "inbox", [dose | {"seq": 2, "vacina_nome": "B"}]
        ),
        stop_after=1,
    )
    offset_file = tmp_path / "job" / "checkpoint" / "offsets" / "1"
    version, metadata, *offsets = offset_file.read_text().split("\n")
    backdated_metadata = json.dumps(json.loads(metadata) | {"batchTimestampMs": 1})
    write_text(
        spark, str(offset_file), "\n".join([version, backdated_metadata, *offsets])
    )
    assert_same_rows(
        make_job().catch_up(create_file_stream(spark, tmp_path / "inbox")),
        [("SP", "B", 1)],
    )


def test_session_batch_scans_only_affected_days(spark, tmp_path):
    job = UploadSessions(spark, str(tmp_path / "job"))
    plans = []
    original_read = job.table.read

    def read_and_capture_plan(**options):
        plans.append(physical_plan(df := original_read(**options)))
        return df

    job.table.read = read_and_capture_plan
    batches = [
        [{"local_municipio_codigo": "1", "received_at": ARRIVAL + timedelta(days)}]
        for days in (0, 10)
    ]
    assert (
        job.catch_up(create_file_stream(spark, tmp_path / "inbox", *batches), 1).count()
        == 2
    )
    assert "GreaterThanOrEqual(last_day,2022-01-" in plans[1]


@pytest.mark.parametrize(
    "query", [streams.stream_top_vaccines, streams.stream_daily_doses]
)
def test_query_resumes_from_checkpoint_in_output_directory(spark, tmp_path, query):
    tables_dir = write_tables(tmp_path / "tables", **generate_edge_case_tables(seed=4))
    query(spark, tables_dir, f"{tmp_path}/out")
    commit_files = sorted(tmp_path.glob("out/*/checkpoint/commits/*"))
    assert_matches_sql(
        query(spark, tables_dir, f"{tmp_path}/out"),
        tables_dir,
        sql_statements()[query.__name__],
    )
    assert (
        commit_files
        and sorted(tmp_path.glob("out/*/checkpoint/commits/*")) == commit_files
    )


def test_hot_key_is_deduplicated_map_side_before_single_shuffle(spark, tmp_path):
    job = UniqueRecords(spark, str(tmp_path / "job"))
    query = job.start(
        create_file_stream(
            spark, tmp_path / "inbox", [{"document_id": "d"}] * 3_000 + [{}]
        ),
        availableNow=True,
    )
    query.awaitTermination()
    [state_operator] = query.lastProgress.stateOperators
    plan = query._jsq.explainInternal(False)
    assert state_operator.numRowsTotal == job.result().count() == 2
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "is_first"
    )


def test_large_state_uses_rocksdb_and_leaves_session_conf_unchanged(spark, tmp_path):
    original_conf = spark.conf.getAll
    stream = create_file_stream(
        spark,
        tmp_path / "inbox",
        [{"seq": 1, "paciente_id": "p", "vacina_data": "2021-01-01"}],
    )
    query = PatientStatus(spark, str(tmp_path / "job")).start(
        stream, partitions=3, availableNow=True
    )
    query.awaitTermination()
    state_operator = query.lastProgress.stateOperators[0]
    assert (
        state_operator.numShufflePartitions == 3
        and "rocksdbSstFileSize" in state_operator.customMetrics
    )
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(("files", "partition_by"), [(1, []), (7, []), (3, ["odd"])])
def test_replayed_table_streams_all_rows_in_three_batches(
    spark, tmp_path, files, partition_by
):
    path, batches = str(tmp_path / "table"), []
    spark.range(0, 100, 1, files).selectExpr("id", "id % 2 AS odd").write.parquet(
        path, partitionBy=partition_by
    )
    with replayed_table(spark, path, ["id"]) as replay:
        writer = replay.stream.writeStream.foreachBatch(
            lambda batch_df, _: batches.append(batch_df.collect())
        )
        writer.trigger(availableNow=True).start(
            checkpointLocation=str(tmp_path / "checkpoint")
        ).awaitTermination()
    assert len(batches) == 3 and sorted(
        row.id for batch in batches for row in batch
    ) == list(range(100))
