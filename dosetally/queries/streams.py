"""Streaming jobs, each run over the full history until all available input is processed.

With an ``output_dir``, a job stores its checkpoint and tables in a subfolder. Later runs, including restarts after
a failure, resume from the checkpoint and read only new files. Without one, every run starts from scratch.
"""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dosetally.queries import output_folder
from dosetally.sources.archive import restore_new_exports
from dosetally.sources.export_files import ExportFiles
from dosetally.sources.replay import REPLAY_BATCHES, Replay, replayed_table
from dosetally.sources.tables import load_table, table_path
from dosetally.streaming.arrivals import DailyDoses, SourceQuality, UploadSessions
from dosetally.streaming.job import StreamJob
from dosetally.streaming.rankings import (
    CorrectedCounts,
    TopVaccines,
    WeeklyRegionLeaders,
)
from dosetally.streaming.records import PatientStatus, UniqueRecords


def stream_top_vaccines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each state's top three vaccines as export files are ingested from a folder."""
    folder = f"{output_folder(spark, output_dir)}/top_vaccines"
    restore_new_exports(load_table(spark, data_dir, "export_lines"), f"{folder}/inbox")
    file_count = ExportFiles(spark, f"{folder}/inbox").listing.count()
    job = TopVaccines(spark, folder, f"{folder}/inbox")
    replay = Replay(job.watch(math.ceil(file_count / REPLAY_BATCHES)), file_count)
    return job.catch_up(replay.stream, replay.partitions)


def stream_corrected_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain dose counts per state and vaccine, reassigning doses as corrections arrive."""
    return _replay_doses(
        CorrectedCounts, "corrected_counts", spark, data_dir, output_dir
    )


def stream_weekly_region_leaders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each region's top vaccine and share of records per arrival week."""
    job_factory = partial(
        WeeklyRegionLeaders, regions=load_table(spark, data_dir, "state_regions")
    )
    return _replay_doses(
        job_factory, "weekly_region_leaders", spark, data_dir, output_dir
    )


def stream_unique_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate resent records, emitting each distinct record once."""
    return _replay_doses(UniqueRecords, "unique_records", spark, data_dir, output_dir)


def stream_patient_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the current vaccination status of each patient."""
    return _replay_doses(PatientStatus, "patient_status", spark, data_dir, output_dir)


def stream_daily_doses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count doses per state and day, updating the counts as late records arrive."""
    return _replay_doses(DailyDoses, "daily_doses", spark, data_dir, output_dir)


def stream_source_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the share of each source system's records dropped by the ranking, over sliding day windows."""
    return _replay_doses(SourceQuality, "source_quality", spark, data_dir, output_dir)


def stream_upload_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each municipality's uploads to show bursts and gaps in reporting."""
    return _replay_doses(UploadSessions, "upload_sessions", spark, data_dir, output_dir)


def _replay_doses(
    job_factory: Callable[..., StreamJob],
    job_name: str,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
) -> DataFrame:
    job = job_factory(spark, f"{output_folder(spark, output_dir)}/{job_name}")
    path = table_path(data_dir, "dose_records")
    with replayed_table(
        spark, path, job.columns, resumable=output_dir is not None
    ) as replay:
        return job.catch_up(replay.stream, replay.partitions)
