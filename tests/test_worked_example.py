"""Test queries against hand-calculated results for eight synthetic dose records and three synthetic runs.

The data covers ties, nulls, a corrected record, a duplicate dose entry, and boundary values for age bands, the
90-day dose interval, the seven-day reporting delay and the seven-day moving average.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from tests.comparison import assert_same_rows, rows_of
from tests.made_up import ARRIVAL, SCHEMAS, write_tables
from tests.test_queries import QUERIES

A, Z, B = "ALFAVAX", "ALFAVAZ", "BETA"
GIB = 2**30

PATIENT_COLUMNS = [
    "document_id",
    "paciente_id",
    "paciente_idade",
    "paciente_municipio_codigo",
    "paciente_uf",
]
FACILITY_COLUMNS = ["local_codigo", "local_municipio_codigo", "local_uf"]
VACCINE_COLUMNS = [
    "vacina_data",
    "vacina_dose",
    "vacina_codigo",
    "vacina_nome",
    "vacina_lote",
]
DOSES = [
    (
        1,
        "d1",
        "p1",
        "17",
        "M1",
        "SP",
        "F1",
        "M1",
        "SP",
        "2021-10-01",
        "1ª Dose",
        "a",
        f"COVID-19 {A}",
        "l1",
    ),
    (
        2,
        "d2",
        "p1",
        "18",
        "M1",
        "sp",
        "F2",
        "M1",
        "SP",
        "2021-12-30",
        "2ª Dose",
        "a",
        A,
        " L1",
    ),
    (
        3,
        "d3",
        "p2",
        "60",
        "M1",
        "SP",
        "F2",
        "M2",
        "BA",
        "2021-09-26",
        "1ª Dose",
        "b",
        B,
        "L2",
    ),
    (
        4,
        "d4",
        "p2",
        "60",
        "M2",
        "BA",
        "F2",
        "M2",
        "BA",
        "2021-12-26",
        "Reforço",
        "b",
        B,
        "L2",
    ),
    (
        5,
        "d5",
        "p3",
        "121",
        "M1",
        "SP",
        "F1",
        "M1",
        "SP",
        "2021-12-24",
        "Dose Única",
        "b",
        B,
        None,
    ),
    (
        6,
        "d5",
        "p3",
        "121",
        "M1",
        "SP",
        "F1",
        "M1",
        "SP",
        "2021-12-24",
        "Dose Única",
        "a",
        Z,
        None,
    ),
    (
        7,
        "d6",
        "p3",
        None,
        "M1",
        " SP",
        "F2",
        "M2",
        "BA",
        "2021-12-24",
        None,
        None,
        A,
        "",
    ),
    (
        8,
        None,
        None,
        None,
        None,
        "SP",
        None,
        "M3",
        None,
        "2022-01-03",
        None,
        None,
        None,
        None,
    ),
]
MUNICIPALITIES = [
    ("M1", "One", "SP", 4),
    ("M2", "Two", "BA", 0),
    ("M3", "Three", "RJ", None),
]
TIMING_COLUMNS = [
    "run_id",
    "engine",
    "engine_no",
    "input_bytes",
    "read_s",
    "transform_s",
    "aggregate_s",
]
RUN_TIMINGS = [
    *[(1, "Spark", 1, GIB, 1.0, 1.0, 2.0)] * 2,
    (1, "Pandas", 2, GIB, 1.0, 2.0, 1.0),
    (1, "Python puro", 3, GIB, 4.0, 2.0, 2.0),
    (2, "Spark", 1, 2 * GIB, 3.0, 1.0, 4.0),
    (3, "Pandas", 1, None, None, 1.0, 1.0),
]
STAGES = ["read", "transform", "aggregate", "total"]
EXPECTED_FIRST_RUN = [
    ("read", 1.0, 1.0, 4.0, "Spark", 1.0),
    ("transform", 1.0, 2.0, 2.0, "Spark", 1.0),
    ("aggregate", 2.0, 1.0, 2.0, "Pandas", 1.0),
    ("total", 4.0, 4.0, 8.0, "Spark", 4.0),
]
EXPECTED_MEAN_TIMINGS = [
    ("Spark", 2, [2.0, 1.0, 3.0, 6.0], "#0891B2"),
    ("Pandas", 2, [0.5, 1.5, 1.0, 3.0], "#10B981"),
    ("Python puro", 1, [4.0, 2.0, 2.0, 8.0], "#F59E0B"),
]

EXPECTED = {
    "state_vaccine_ranks": [
        ("SP", A, 2, 1, 40.0, 200 / 7),
        ("SP", B, 2, 1, 40.0, 200 / 7),
        ("SP", Z, 1, 3, 20.0, 100 / 7),
        ("BA", B, 1, 1, 100.0, 100 / 7),
        (" SP", A, 1, 1, 100.0, 100 / 7),
    ],
    "state_vaccine_lists": [
        ("SP", 5, [(A, 2), (B, 2), (Z, 1)]),
        ("BA", 1, [(B, 1)]),
        (" SP", 1, [(A, 1)]),
    ],
    "top_vaccines_by_age_band": [
        ("SP", "12-17", A, 1, 1, 100.0),
        ("SP", "18-39", A, 1, 1, 100.0),
        ("SP", "60+", B, 1, 1, 100.0),
        ("SP", "unknown", B, 1, 1, 50.0),
        ("SP", "unknown", Z, 1, 1, 50.0),
        ("BA", "60+", B, 1, 1, 100.0),
        (" SP", "unknown", A, 1, 1, 100.0),
    ],
    "dose_type_matrix": [
        ("SP", A, 1, 1, 0, 0, 0, 2),
        ("SP", B, 1, 0, 1, 0, 0, 2),
        ("SP", Z, 0, 0, 1, 0, 0, 1),
        ("BA", B, 0, 0, 0, 1, 0, 1),
        (" SP", A, 0, 0, 0, 0, 1, 1),
    ],
    "home_versus_facility_leaders": [
        ("SP", A, 2, A, 2, True),
        ("BA", B, 1, B, 2, True),
        (" SP", A, 1, None, None, False),
    ],
    "region_dose_rollup": [
        ("vaccine", "Sudeste", "SP", A, 2, 40.0),
        ("vaccine", "Sudeste", "SP", B, 2, 40.0),
        ("vaccine", "Sudeste", "SP", Z, 1, 20.0),
        ("vaccine", "Nordeste", "BA", B, 1, 100.0),
        ("vaccine", "unknown", " SP", A, 1, 100.0),
        ("state", "Sudeste", "SP", None, 5, 100.0),
        ("state", "Nordeste", "BA", None, 1, 100.0),
        ("state", "unknown", " SP", None, 1, 100.0),
        ("region", "Sudeste", None, None, 5, 500 / 7),
        ("region", "Nordeste", None, None, 1, 100 / 7),
        ("region", "unknown", None, None, 1, 100 / 7),
        ("total", None, None, None, 7, 100.0),
    ],
    "top_vaccines_by_municipality": [
        ("M1", "One", "SP", "Sudeste", A, 3, 1),
        ("M1", "One", "SP", "Sudeste", B, 2, 2),
        ("M1", "One", "SP", "Sudeste", Z, 1, 3),
        ("M2", "Two", "BA", "Nordeste", B, 1, 1),
    ],
    "facility_tied_leaders": [
        ("F1", A, 1, 3, 3, True),
        ("F1", Z, 1, 3, 3, False),
        ("F1", B, 1, 3, 3, False),
        ("F2", A, 2, 2, 4, True),
        ("F2", B, 2, 2, 4, False),
    ],
    "busiest_facilities": [
        ("SP", 1, "F1", None, 3, 1),
        ("SP", 2, "F2", None, 1, 3),
        ("BA", 1, "F2", None, 3, 1),
    ],
    "vaccine_lot_trace": [
        ("a", "L1", 2, 1, 2, ["SP"], date(2021, 10, 1), date(2021, 12, 30)),
        ("b", "L2", 2, 1, 1, ["BA"], date(2021, 9, 26), date(2021, 12, 26)),
    ],
    "cross_state_flows": [
        ("SP", "SP", 4, 80.0, 0, True),
        ("SP", "BA", 1, 20.0, 1, False),
        ("BA", "BA", 1, 100.0, 0, True),
    ],
    "catchment_areas": [
        ("M1", "M2", "M1", 2, 4),
        ("M2", None, "M1", 2, 4),
        ("M3", None, "M3", 1, 0),
    ],
    "daily_doses_by_state": [
        ("SP", date(2021, 9, 26), 1, 1 / 7, 1),
        ("SP", date(2021, 10, 1), 1, 2 / 7, 2),
        ("SP", date(2021, 12, 24), 2, 2 / 7, 4),
        ("SP", date(2021, 12, 30), 1, 3 / 7, 5),
        ("SP", date(2022, 1, 3), 1, 2 / 7, 6),
        ("BA", date(2021, 12, 26), 1, 1 / 7, 1),
        (" SP", date(2021, 12, 24), 1, 1 / 7, 1),
    ],
    "monthly_state_leaders": [
        ("SP", date(2021, 9, 1), B, 1, 100.0, None, False),
        ("SP", date(2021, 10, 1), A, 1, 100.0, B, True),
        ("SP", date(2021, 12, 1), A, 1, 100 / 3, A, False),
        ("BA", date(2021, 12, 1), B, 1, 100.0, None, False),
        (" SP", date(2021, 12, 1), A, 1, 100.0, None, False),
    ],
    "reporting_delay_by_municipality": [
        ("M1", 4, 0, 3, 9, 93, 93),
        ("M2", 3, 0, 2, 9, 98, 98),
        ("M3", 0, 1, 0, None, None, None),
    ],
    "municipal_coverage": [
        ("M1", "SP", 2, 1, 50.0),
        ("M2", "BA", 1, 1, None),
        ("M3", "RJ", 0, 0, None),
    ],
    "dose_intervals_and_switches": [
        ("a", "a", 1, 90, 90, 90.0, 90.0),
        ("b", "b", 1, 91, 91, 91.0, 91.0),
    ],
    "top_vaccine_sequences": [("Sudeste", 1, "a>a", 1), ("Sudeste", 2, "b>b", 1)],
    "cohort_return_rates": [
        ("SP", date(2021, 10, 1), 1, 1, 1, 1, 100.0),
        ("SP", date(2021, 9, 1), 1, 0, 1, 1, 100.0),
        ("unknown", date(2021, 12, 1), 1, 0, 0, 0, 0.0),
    ],
    "dose_schedule_faults": [("SP", 1, 0, 0, 0, 0, 0.0), ("BA", 1, 0, 0, 1, 0, 100.0)],
    "vaccine_label_map": [
        (f"COVID-19 {A}", 1, A, A, A, True),
        (A, 2, A, A, A, True),
        (B, 3, B, B, B, True),
        (Z, 1, Z, Z, Z, True),
    ],
    "cleaning_losses_by_source": [("", 8, 7, 7, 7)],
    "unknown_state_codes": [(" SP", 1, 12.5, 7, "SP")],
    "top_vaccines_repaired_states": [
        ("SP", A, 3, 0, 1),
        ("SP", B, 2, 0, 2),
        ("SP", Z, 1, 0, 3),
        ("BA", B, 1, 0, 1),
    ],
    "same_day_double_doses": [("p3", date(2021, 12, 24), 2, 2, ["a", "b"])],
    "top_vaccines_deduplicated": [
        ("SP", A, 2, 2, 1),
        ("SP", B, 1, 2, 2),
        ("SP", Z, 1, 1, 2),
        ("BA", B, 1, 1, 1),
        (" SP", A, 1, 1, 1),
    ],
    "label_spelling_groups": [(A, 3, A, 2, 4), (Z, 1, A, 2, 4), (B, 3, B, 1, 3)],
    "top_vaccines_respelled": [
        ("SP", A, 3, 1, 1),
        ("SP", B, 2, 0, 2),
        ("BA", B, 1, 0, 1),
        (" SP", A, 1, 0, 1),
    ],
    "leader_margins": [
        ("SP", A, B, 0, 1, False),
        ("BA", B, None, 1, 0, True),
        (" SP", A, None, 1, 0, True),
    ],
    "partial_download_leaders": [
        ("SP", 10, A, 1, True),
        *[("SP", percent, A, 2, True) for percent in range(20, 101, 10)],
        *[("BA", percent, B, 1, True) for percent in range(40, 101, 10)],
        *[(" SP", percent, A, 1, True) for percent in range(80, 101, 10)],
    ],
    "run_timing_summary": [
        *[(1, *row) for row in EXPECTED_FIRST_RUN],
        *[
            (2, stage, time, None, None, "Spark", time)
            for stage, time in zip(STAGES, [3.0, 1.0, 4.0, 8.0])
        ],
        *[
            (3, stage, None, time, None, "Pandas", time)
            for stage, time in zip(STAGES, [0.0, 1.0, 1.0, 2.0])
        ],
    ],
    "stage_time_totals": EXPECTED_FIRST_RUN,
    "timing_dashboard": [
        (engine, stage, runs, mean, f"{mean}s", color)
        for engine, runs, means, color in EXPECTED_MEAN_TIMINGS
        for stage, mean in zip(STAGES, means)
    ],
    "engine_wins_by_input_size": [
        (30, "Spark", 1, 1, 256.0, 1.0),
        (30, "Pandas", 1, 0, 256.0, 1.0),
        (30, "Python puro", 1, 0, 128.0, 2.0),
    ],
    "slowest_runs": [
        (1, "Spark", 4.0, 4.0, 1.0, "aggregate"),
        (2, "Spark", 8.0, 8.0, 1.0, "aggregate"),
        (1, "Pandas", 4.0, 4.0, 1.0, "transform"),
        (1, "Python puro", 8.0, 8.0, 1.0, "read"),
    ],
    "run_time_model": [
        ("Spark", "read", 2, -1.0, 2.0, 19.0, 1.0),
        ("Spark", "transform", 2, 1.0, 0.0, 1.0, None),
        ("Spark", "aggregate", 2, 0.0, 2.0, 20.0, 1.0),
        ("Spark", "total", 2, 0.0, 4.0, 40.0, 1.0),
        *[
            (engine, stage, 1, None, None, None, None)
            for engine in ("Pandas", "Python puro")
            for stage in STAGES
        ],
    ],
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected queries concurrently and yield futures for their rows, keyed by query name."""
    tables = write_tables(
        tmp_path_factory.mktemp("example"),
        dose_records=[
            dict(
                zip(
                    ["seq", *PATIENT_COLUMNS, *FACILITY_COLUMNS, *VACCINE_COLUMNS], dose
                ),
                received_at=ARRIVAL,
            )
            for dose in DOSES
        ],
        municipalities=[
            dict(zip(SCHEMAS["municipalities"].names, municipality))
            for municipality in MUNICIPALITIES
        ],
        run_timings=[
            dict(zip(TIMING_COLUMNS, timing), started_at=ARRIVAL)
            for timing in RUN_TIMINGS
        ],
    )
    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(
                lambda query: rows_of(query(spark, tables)), QUERIES[name]
            )
            for name in selected_queries
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(name, results):
    assert_same_rows(results[name].result(), EXPECTED[name])
