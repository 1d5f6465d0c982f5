"""Job entry points, each called as ``query(spark, data_dir)`` on a folder of campaign tables.

Jobs that write tables or reports also take an ``output_dir``. If omitted, they write to a new folder in
shared storage that lasts until the application ends. Jobs that read export files restore them from the
``export_lines`` table; streaming jobs replay ``dose_records`` as their source.
"""

from pyspark.sql import SparkSession

from dosetally.workspace import session_folder


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a new session-scoped folder if it is ``None``."""
    return session_folder(spark, "output") if output_dir is None else output_dir
