"""Command-line entry points that read export files from a path and write a report directory."""

import argparse
import logging
import sys
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from dosetally.campaign import state_regions
from dosetally.operators.columns import UnknownColumnError
from dosetally.operators.ranking import TOP_N
from dosetally.plans.ranking.dashboard import results_dashboard, three_rule_comparison
from dosetally.plans.ranking.races import race_rankings
from dosetally.sources.export_files import ExportFiles


class _CommonArgumentParser(argparse.ArgumentParser):
    """Parser for the arguments shared by all commands. Invalid arguments print the usage and exit with status 1."""

    def __init__(self, description: str):
        super().__init__(description=description)
        self.add_argument("path", help="an export file, a quoted glob or a folder")
        self.add_argument(
            "--report",
            default="report",
            help="the folder to write to (default: %(default)s)",
        )
        self.add_argument(
            "--top",
            type=int,
            default=TOP_N,
            help="ranks per state (default: %(default)s)",
        )
        self.add_argument(
            "--state-column",
            help="the column of states (default: the first whose name holds uf)",
        )
        self.add_argument(
            "--vaccine-column",
            help="the column of vaccines (default: the first with vacina_nome)",
        )
        self.add_argument(
            "--crlf",
            action="store_true",
            help="lines end in a carriage return and a line feed",
        )

    def error(self, message: str):
        self.print_usage(sys.stderr)
        self.exit(1, f"{self.prog}: error: {message}\n")


def compare(argv: Sequence[str] | None = None) -> None:
    """Rank export files under all three rule sets and report where the answers differ."""
    parser = _CommonArgumentParser(compare.__doc__)
    parser.add_argument(
        "--default-only",
        "--spark",
        action="store_true",
        help="run the default rules only",
    )
    args = parser.parse_args(argv)
    with _spark_session() as spark:
        comparison_df = three_rule_comparison(
            *_build_job_arguments(spark, args), default_only=args.default_only
        )
        mismatch_count = comparison_df.filter("NOT same_count").count()
        print(
            f"The rule sets differ on {mismatch_count} of {comparison_df.count()} rows. The report is in {args.report}."
        )


def dashboard(argv: Sequence[str] | None = None) -> None:
    """Rank export files under the default rules and write the ranking, leaders and region shares."""
    args = _CommonArgumentParser(dashboard.__doc__).parse_args(argv)
    with _spark_session() as spark:
        results_dashboard(*_build_job_arguments(spark, args))
        print(f"The report is in {args.report}.")


def race(argv: Sequence[str] | None = None) -> None:
    """Time the three rule sets on export files, add the run to a log, and summarise that log."""
    args = _CommonArgumentParser(race.__doc__).parse_args(argv)
    with _spark_session() as spark:
        race_rankings(*_build_job_arguments(spark, args)).orderBy(
            "engine_no", "stage"
        ).show()
        print(f"The log and its summary are in {args.report}.")


def _build_job_arguments(spark: SparkSession, args: argparse.Namespace) -> tuple:
    column_args = {"state": args.state_column, "vaccine": args.vaccine_column}
    columns = {role: name for role, name in column_args.items() if name is not None}
    return (
        spark,
        ExportFiles(spark, args.path, args.crlf),
        state_regions(spark),
        args.report,
        args.top,
        columns,
    )


@contextmanager
def _spark_session() -> Iterator[SparkSession]:
    """Yield the session configured by ``spark-submit`` or the environment, logging job reports to stdout."""
    logging.basicConfig(stream=sys.stdout, format="%(message)s")
    logging.getLogger("dosetally").setLevel(logging.INFO)
    try:
        yield SparkSession.builder.appName("dosetally").getOrCreate()
    except UnknownColumnError as error:
        sys.exit(str(error))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        sys.exit(f"There are no exports at {error.getMessageParameters()['path']}")
