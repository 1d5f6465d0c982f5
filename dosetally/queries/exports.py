"""Inspecting, loading and publishing export files."""

from pyspark.sql import DataFrame, SparkSession

from dosetally.plans.exports import damage, headers, loading, merge
from dosetally.queries import output_folder
from dosetally.sources.archive import archived_headers, first_lines, restored_exports
from dosetally.sources.export_files import ExportFiles
from dosetally.sources.tables import load_table, load_tables
from dosetally.workspace import checkpoint, checkpoint_as_table


def export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column names of each export file, in order."""
    with restored_exports(
        first_lines(load_table(spark, data_dir, "export_lines"))
    ) as path:
        return headers.export_headers(
            checkpoint(ExportFiles(spark, path).header_lines())
        )


def export_column_binding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column that each keyword search resolves to in each export."""
    return headers.export_column_binding(
        archived_headers(load_table(spark, data_dir, "export_lines"))
    )


def export_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify exports that would be misread when files are unioned by column position."""
    return headers.export_header_check(
        archived_headers(load_table(spark, data_dir, "export_lines"))
    )


def load_exports_by_position(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all export lines into one output table, matching columns by position."""
    with restored_exports(load_table(spark, data_dir, "export_lines")) as path:
        return loading.load_exports_by_position(
            spark, path, output_folder(spark, output_dir)
        )


def load_exports_by_name(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all export records into one output table, matching columns by each file's header names."""
    with restored_exports(load_table(spark, data_dir, "export_lines")) as path:
        return loading.load_exports_by_name(
            spark, path, output_folder(spark, output_dir)
        )


def read_quoted_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the complete records of each export in file order, including multiline records."""
    with restored_exports(load_table(spark, data_dir, "export_lines")) as path:
        return checkpoint_as_table(loading.read_quoted_exports(spark, path))


def cut_export_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each export is truncated and how many of its records are still usable."""
    return damage.cut_export_report(load_table(spark, data_dir, "export_lines"))


def export_line_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed export lines, recording the reason for each."""
    lines = load_table(spark, data_dir, "export_lines")
    return damage.export_line_quarantine(lines, output_folder(spark, output_dir))


def write_even_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dose records evenly across 24 delimited files and read them back."""
    return loading.write_even_exports(
        load_table(spark, data_dir, "dose_records"), output_folder(spark, output_dir)
    )


def merge_exports_into_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the exports into the dose records by document id and return the current records."""
    doses, lines = load_tables(spark, data_dir, "dose_records", "export_lines")
    return merge.merge_exports_into_records(
        doses, lines, output_folder(spark, output_dir)
    )
