"""Check each query against its reference SQL on sample and edge-case tables, and its behavior on empty tables."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from dosetally.operators.columns import UnknownColumnError
from dosetally.queries import (
    breakdowns,
    exports,
    models,
    patients,
    quality,
    ranking,
    runs,
    streams,
)
from dosetally.statements import sql_statements
from tests.comparison import assert_matches_sql, executed_plans
from tests.made_up import generate_edge_case_tables, write_tables

QUERIES = {
    name: query
    for module in (
        ranking,
        exports,
        quality,
        breakdowns,
        patients,
        runs,
        streams,
        models,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
SQL_STATEMENTS = sql_statements()
ORDERED_QUERIES = {
    "top_vaccines_by_state",
    "top_vaccines_trimmed",
    "top_vaccines_first_seen",
    "top_items",
    "top_items_trimmed",
    "top_items_first_seen",
    "stream_top_vaccines",
    "state_leaders",
    "region_leader_shares",
}
UNSCALABLE_PLAN_PATTERN = (
    r"CartesianProduct|NestedLoopJoin|EvalPython|Sort \[.*\n.*Exchange SinglePartition"
)
# With no exports there is no header, so the column this query requests by name cannot be resolved.
FAILS_ON_EMPTY_INPUT = {"benchmark_own_runs"}
EMPTY_INPUT_ROW_COUNTS = {
    "ranking_run_report": 4,
    "missing_value_profile": 32,
    "weekly_dose_forecast": 27 * 52,
}
CASES = [
    (name, dataset)
    for name in QUERIES
    for dataset in (
        ("sample", "awkward", "empty") if name in SQL_STATEMENTS else ("empty",)
    )
]


@pytest.fixture(scope="module")
def outcomes(request, spark, sample_dir, tmp_path_factory):
    """Yield a future per selected case. Cases run concurrently because each mostly waits on small Spark jobs."""
    dataset_dirs = {
        "sample": sample_dir,
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }

    def check_query(name: str, dataset: str) -> None:
        with executed_plans(spark) as plans:
            if dataset != "empty":
                df = QUERIES[name](spark, dataset_dirs[dataset])
                assert_matches_sql(
                    df,
                    dataset_dirs[dataset],
                    SQL_STATEMENTS[name],
                    ordered=name in ORDERED_QUERIES,
                )
            elif name in FAILS_ON_EMPTY_INPUT:
                pytest.raises(
                    UnknownColumnError, QUERIES[name], spark, dataset_dirs[dataset]
                )
            else:
                assert len(
                    QUERIES[name](spark, dataset_dirs[dataset]).collect()
                ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
        assert not [plan for plan in plans if re.search(UNSCALABLE_PLAN_PATTERN, plan)]
        if name in ("cut_export_report", "export_column_binding"):
            assert not [
                plan
                for plan in plans
                if "SortAggregate" in plan and "line_text" in plan
            ]

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(check_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_returns_expected_rows(case, outcomes):
    outcomes[case].result()
