"""Tests for the ranking, its reports and its CLI commands. All exports, including truncated ones, are synthetic."""

import logging
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dosetally import cli
from dosetally.campaign import state_regions
from dosetally.plans.ranking import rules
from dosetally.plans.ranking.from_exports import rank_exports, top_vaccines_by_state
from dosetally.plans.ranking.incremental import RankingStore
from dosetally.plans.ranking.leaders import group_leaders, region_shares
from dosetally.plans.ranking.timed_run import ranking_run_report, run_log
from dosetally.plans.runs.timings import run_timing_summary
from dosetally.queries import ranking
from dosetally.sources.sinks import read_published
from dosetally.sources.tables import load_table
from dosetally.streaming.rankings import TopVaccines
from tests.comparison import assert_same_rows, executed_plans
from tests.made_up import create_doses_df, write_tables

HEADER = "id;paciente_uf;vacina_nome;origem"


def write_export(path, *pairs: str, header: str = HEADER) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "\n".join([header, *(f"1;{pair}" for pair in pairs)]), encoding="utf-8"
    )
    return str(path)


def test_rule_sets_differ_in_label_parsing_and_tie_breaking(spark, tmp_path):
    cases = {
        "SPACE": ("ALFA - A", ["ALFA "], ["ALFA"], ["ALFA"]),
        "HYPHEN": ("OMEGA-2", ["OMEGA"], ["OMEGA"], ["OMEGA-2"]),
        "PREFIX": ("covid-19 DELTA", ["covid"], ["covid"], ["DELTA"]),
        "NAMELESS": ("-X", [""], [], ["-X"]),
        "MARKER": ("NA", ["NA"], [], ["NA"]),
        "DOUBLED": ('"""A"""', ['"""A"""'], ['"A"'], ["A"]),
        "BACKSLASH": ('"A\\\\"', ["A\\"], ["A\\\\"], ["A\\\\"]),
        "BREAK": ('"A\nB"', ["A"], ["A\nB"], ["A\nB"]),
    }
    ties = [f"zz;{name}" for name in "EDCBAED"]
    path = write_export(
        tmp_path / "a.csv",
        *(f"{state};{case[0]}" for state, case in cases.items()),
        *ties,
    )
    for index, run in enumerate(rank_exports(spark, path, rules.RULE_SETS)):
        rows = run.ranking.collect()
        for state, case in cases.items():
            assert [row.vaccine for row in rows if row.state == state] == case[
                index + 1
            ]
        assert (
            "".join(row.vaccine for row in rows if row.state == "ZZ")
            == ["DEABC", "DEA", "EDC"][index]
        )
        assert list(run.seconds) == ["read", "transform", "aggregate", "total"]


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["sp", "SP", "BA", "", None]), st.text("AB- ", max_size=3)
        ),
        min_size=20,
    )
)
def test_ranking_matches_python_reference_regardless_of_partitioning(spark, pairs):
    counts = Counter(
        (state.upper(), label.split("-")[0])
        for state, label in pairs
        if state and label
    )
    ranks = {
        key: 1
        + sum(
            other_key[0] == key[0] and other_count > count
            for other_key, other_count in counts.items()
        )
        for key, count in counts.items()
    }
    df = spark.createDataFrame(pairs, "uf string, label string").repartition(3)
    expected = [(*key, counts[key], rank) for key, rank in ranks.items() if rank <= 2]
    assert_same_rows(rules.top_items(df, "uf", "label", n=2), expected)


def test_ranking_prunes_columns_and_avoids_python_udfs(spark, tmp_path):
    with executed_plans(spark) as plans:
        top_vaccines_by_state(spark, write_export(tmp_path / "a.csv", "SP;A"))
    plan = "".join(plans[-3:])
    assert "PushedFilters: [IsNotNull(paciente_uf)" in plan
    assert "ReadSchema: struct<paciente_uf:string,vacina_nome:string>" in plan
    assert "partial_count" in plan and re.search("WindowGroupLimit.*Partial", plan)
    assert not re.search("Python|InMemoryRelation|RoundRobin|SinglePartition", plan)


def test_columns_resolve_from_first_file_by_name_for_file_glob_or_directory(
    spark, tmp_path
):
    first_path = write_export(
        tmp_path / "a.csv", "SP;A", "SP;A", "SP;B", header="x.y;UF;Vacina_Nome;x.y"
    )
    write_export(tmp_path / "b.csv", *["C;ba"] * 9, header="id;vacina_nome;uf")
    assert_same_rows(top_vaccines_by_state(spark, first_path, n=1), [("SP", "A", 2, 1)])
    for path in (str(tmp_path), f"{tmp_path}/*.csv"):
        assert_same_rows(
            top_vaccines_by_state(spark, path, n=1),
            [("C", "ba", 9, 1), ("SP", "A", 2, 1)],
            ordered=True,
        )


def test_batch_incremental_and_streaming_parse_csv_edge_cases_identically(
    spark, tmp_path
):
    labels = {
        '"ALFA"""': 'ALFA""',
        '"A ""B""; C"': '"A ""B""',
        '"A\\"B"': 'A"B',
        '"A;B" ': "A;B",
    }
    labels |= {'"': '"', "A\r": "A\r"}
    input_dir = str(tmp_path / "inbox")
    padded_repeated_header = f" \t\n{HEADER}\n\t\n{HEADER}"
    write_export(
        tmp_path / "inbox" / "a.csv",
        *(f"SP;{label}" for label in labels),
        header=padded_repeated_header,
    )
    expected = [("SP", name, 1, 1) for name in labels.values()] + [
        ("PACIENTE_UF", "vacina_nome", 1, 1)
    ]
    assert_same_rows(top_vaccines_by_state(spark, input_dir), expected)
    store = RankingStore(spark, f"{tmp_path}/store")
    job = TopVaccines(spark, f"{tmp_path}/job", input_dir)
    store.refresh(input_dir)
    assert_same_rows(store.ranking().drop("files"), expected)
    assert_same_rows(job.catch_up(job.watch()), expected)


def test_refresh_loads_same_file_name_from_different_directories(spark, tmp_path):
    store = RankingStore(spark, f"{tmp_path}/store")
    for day in ("d1", "d2"):
        write_export(tmp_path / "inbox" / day / "part-0.csv", "SP;A")
        assert store.refresh(f"{tmp_path}/inbox") == 1
    assert store.refresh(f"{tmp_path}/inbox/d2") == 0
    assert_same_rows(store.ranking(), [("SP", "A", 2, 2, 1)])


def test_accepts_explicit_column_names(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "dosetally")
    (tmp_path / "a.csv").write_bytes(b"manufacturer;UF;name\r\nX;SP;A\r\n")
    path = f"{tmp_path}/a.csv"
    report = f"{tmp_path}/report"
    assert_same_rows(
        top_vaccines_by_state(spark, path, state="uf", vaccine="manufacturer"),
        [("SP", "X", 1, 1)],
    )
    cli.dashboard(
        [
            path,
            "--crlf",
            "--state-column",
            "uf",
            "--vaccine-column",
            "NAME",
            "--report",
            report,
        ]
    )
    assert_same_rows(
        read_published(spark, f"{report}/leader_bars").select("label", "color"),
        [("SP — A", "#0891B2")],
    )
    assert_same_rows(
        read_published(spark, f"{report}/region_slices"),
        [("Sudeste", 1, 100.0, "100.0%", "#0891B2")],
    )
    with pytest.raises(SystemExit, match="No column is named 'estado'"):
        cli.race([path, "--state-column", "estado", "--report", report])


def test_benchmark_runs_are_logged_and_summarized(spark, tmp_path):
    texts = ["paciente_uf;local_uf;vacina_nome", "SP;BA;É", "SP;RJ;É", "SP;;NA"]
    lines = [
        {"file_name": "a.csv", "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(texts)
    ]
    tables_dir = write_tables(tmp_path / "in", export_lines=lines)
    rows = ranking.benchmark_own_runs(spark, tables_dir, f"{tmp_path}/out").collect()
    by_residence = {
        (1, "default", 1, 2, 3),
        (1, "trimmed", 2, 1, 2),
        (1, "first_seen", 3, 2, 3),
    }
    by_facility = {
        (2, "default", 1, 2, 2),
        (2, "trimmed", 2, 2, 2),
        (2, "first_seen", 3, 2, 2),
    }
    assert {
        (*row[:3], row.result_rows, row.result_doses) for row in rows
    } == by_residence | by_facility and len(rows) == 24
    for row in rows:
        stage_rows = [
            other
            for other in rows
            if (other.run_id, other.stage) == (row.run_id, row.stage)
        ]
        assert (
            row.winner
            == min(
                stage_rows, key=lambda other: (other.seconds, other.engine_no)
            ).engine
        )
        assert row.input_bytes == len("\n".join(texts).encode())
    assert read_published(spark, f"{tmp_path}/out/timing_summary").count() == 8
    assert_same_rows(
        read_published(spark, f"{tmp_path}/out/timing_chart").select("runs"),
        [(2,)] * 12,
    )
    assert_same_rows(
        read_published(spark, f"{tmp_path}/out/leader_bars").select("state"),
        [("BA",), ("RJ",)],
    )


def test_falls_back_to_first_column_when_no_name_matches(spark, tmp_path, caplog):
    path = write_export(tmp_path / "a.csv", "x", header="a;b")
    for run in rank_exports(spark, path, rules.RULE_SETS):
        assert_same_rows(run.ranking.drop("rank"), [("1", "1", 1)])
    assert "falling back" in caplog.text


def test_top_k_limit_applies_to_leaders_but_not_region_shares(spark):
    counts = [
        ("XX", "A", 90),
        ("SP", "B", 15),
        ("SP", "A", 15),
        ("SP", "C", 2),
        ("RS", "C", 1),
    ]
    ranking_df = spark.createDataFrame(counts, ["state", "vaccine", "count"])
    regions_df = state_regions(spark)
    bars = [
        (1, "XX", "A", 90, None, "XX — A", "#94A3B8"),
        (2, "SP", "A", 15, "Sudeste", "SP — A", "#0891B2"),
    ]
    assert_same_rows(group_leaders(ranking_df, regions_df, k=2), bars, ordered=True)
    shares = [("Sudeste", 15, 93.75, "93.8%"), ("Sul", 1, 6.25, "6.3%")]
    assert_same_rows(region_shares(ranking_df, regions_df), shares, ordered=True)


def test_builtin_state_regions_match_sample_table(spark, sample_dir):
    assert_same_rows(
        state_regions(spark), load_table(spark, sample_dir, "state_regions")
    )


def test_each_run_is_reported_and_logged(spark, tmp_path):
    records = [{"paciente_uf": "SP", "vacina_nome": name} for name in "AAABBCCD"] + [
        {"vacina_nome": "A"},
        {},
    ]
    for _ in range(2):
        report = ranking_run_report(
            create_doses_df(spark, records), str(tmp_path)
        ).collect()
    expected = [
        ("read", 10, 10),
        ("transform", 10, 8),
        ("aggregate", 8, 3),
        ("total", 10, 3),
    ]
    assert [row[:3] for row in report] == expected
    seconds = [row.seconds for row in report]
    assert min(seconds) > 0 and seconds[3] == pytest.approx(sum(seconds[:3]))
    entries = run_log(spark, str(tmp_path)).read().orderBy("started_at").collect()
    assert len(entries) == 2 and list(entries[1][-3:]) == seconds[:3]
    assert (
        run_timing_summary(run_log(spark, str(tmp_path)).read())
        .filter("winner = 'default'")
        .count()
        == 8
    )
    assert read_published(spark, f"{tmp_path}/ranking").count() == 3


def test_refresh_is_idempotent_after_failure_or_rerun(spark, tmp_path, monkeypatch):
    input_dir = tmp_path / "inbox"
    store_dir = str(tmp_path / "store")
    write_export(input_dir / "a.csv", "SP;A", "sp;A")
    assert RankingStore(spark, store_dir).refresh(str(input_dir)) == 1
    write_export(input_dir / "b[1].csv", "SP;A", "SP;B", header="id;vacina_nome;uf")

    def raise_connection_error(*_):
        raise ConnectionError

    failing_store = RankingStore(spark, store_dir)
    monkeypatch.setattr(failing_store.loaded, "append", raise_connection_error)
    with pytest.raises(ConnectionError):
        failing_store.refresh(str(input_dir))

    store = RankingStore(spark, store_dir)
    assert_same_rows(store.ranking(), [("SP", "A", 2, 1, 1)])
    assert [store.refresh(str(input_dir)) for _ in range(2)] == [1, 0]
    assert_same_rows(store.ranking(), [("SP", "A", 3, 2, 1), ("SP", "B", 1, 1, 2)])


@pytest.mark.parametrize("command", [cli.compare, cli.dashboard, cli.race])
@pytest.mark.parametrize("arguments", [[], ["a.csv", "b.csv"]])
def test_cli_requires_exactly_one_path(command, arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        command(arguments)
    assert exc_info.value.code == 1 and "usage:" in capsys.readouterr().err


def test_cli_error_includes_missing_path(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "dosetally")
    with pytest.raises(SystemExit, match="no exports at .*absent.csv"):
        cli.dashboard([f"{tmp_path}/absent.csv"])


def test_cli_reports_results_and_overwrites_output(spark, tmp_path, caplog, capsys):
    caplog.set_level(logging.INFO, "dosetally")
    export_path = tmp_path / "in" / "a.csv"
    report = str(tmp_path / "report")
    cli.compare(
        [
            write_export(export_path, "SP;A", "SP;B", "BA;A"),
            "--default-only",
            "--report",
            report,
        ]
    )
    for text in ("'paciente_uf'", "'vacina_nome'", "default ranking: 3 rows", "winner"):
        assert text in caplog.text
    assert (
        "trimmed" not in caplog.text
        and "differ on 0 of 3 rows" in capsys.readouterr().out
    )

    cli.dashboard([write_export(export_path, "RS;C"), "--report", report])
    panels_df = read_published(spark, f"{report}/panels").select("panel", "region")
    assert_same_rows(
        panels_df, [("ranking", "Sul"), ("leaders", "Sul"), ("regions", "Sul")]
    )
    assert read_published(spark, f"{report}/timings").count() == 4
