from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from dosetally.campaign import state_regions
from dosetally.functions.text import is_filled
from dosetally.plans.models import is_held_out
from dosetally.plans.models.forecast import weekly_dose_forecast
from dosetally.plans.models.missing_vaccine import missing_vaccine_model
from dosetally.plans.models.mix_clusters import municipality_mix_clusters
from dosetally.plans.models.no_return import area_under_roc
from dosetally.queries import models
from dosetally.sources.sinks import read_published
from dosetally.sources.tables import load_table
from dosetally.statements import sql_statements
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql
from tests.made_up import generate_edge_case_tables, create_doses_df, write_tables

PARSED_DOSES_SQL = sql_statements()["parsed_doses"]


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("tables"), **generate_edge_case_tables()
    )


def test_missing_vaccine_model_beats_majority_class_baseline(spark, sample_dir):
    labels = dict(
        run_sql(
            sample_dir,
            f"SELECT seq, trim(vaccine, ' ') FROM ({PARSED_DOSES_SQL}) WHERE vacina_nome <> ''",
        )
    )
    train_label_counts = Counter(label for seq, label in labels.items() if seq % 5)
    rows = models.missing_vaccine_model(spark, sample_dir).collect()

    held_out = {row.seq: row for row in rows if row.actual is not None}
    assert {seq: row.actual for seq, row in held_out.items()} == {
        seq: labels[seq] for seq in labels if seq % 5 == 0
    }
    assert all(
        row.predicted in train_label_counts and 0 <= row.confidence <= 1 for row in rows
    )
    majority_class = train_label_counts.most_common(1)[0][0]
    assert (
        np.mean(
            [
                (row.predicted == row.actual) - (majority_class == row.actual)
                for row in held_out.values()
            ]
        )
        > 0.5
    )


def test_held_out_labels_and_product_columns_do_not_leak_into_predictions(
    spark, awkward_dir
):
    doses_df = load_table(spark, awkward_dir, "dose_records")
    masked_label = F.when(is_held_out() & is_filled("vacina_nome"), "OTHER").otherwise(
        F.col("vacina_nome")
    )
    masked_df = doses_df.withColumn("vacina_nome", masked_label).drop(
        "vacina_codigo", "vacina_fabricante_nome"
    )
    predictions_df = missing_vaccine_model(doses_df).drop("actual")
    assert_same_rows(missing_vaccine_model(masked_df).drop("actual"), predictions_df)
    assert (
        predictions_df.dropna().count()
        == doses_df.where(is_held_out() | ~is_filled("vacina_nome")).count()
    )


def test_no_return_model_exceeds_minimum_auc_on_held_out_patients(spark, large_dir):
    scored_pdf = (
        models.no_return_risk_model(spark, large_dir)
        .where("held_out AND no_return IS NOT NULL")
        .toPandas()
    )
    is_positive = scored_pdf["no_return"].astype(bool)
    auc = (
        scored_pdf["risk"].rank()[is_positive].mean() - (is_positive.sum() + 1) / 2
    ) / (~is_positive).sum()
    assert auc > 0.65


def test_area_under_roc_is_exact(spark):
    scored_df = spark.range(0, 4_000, 1, 1).selectExpr(
        "id / 4000 AS risk", "id = 3999 AS no_return"
    )
    assert area_under_roc(scored_df) == 1.0


def test_every_patient_has_outcome_and_risk_score(spark, awkward_dir):
    scored_df = models.no_return_risk_model(spark, awkward_dir).where(
        "risk BETWEEN 0 AND 1"
    )
    assert_matches_sql(
        scored_df.drop("risk"), awkward_dir, sql_statements()["return_outcomes"]
    )


def compute_min_kmeans_cost(points: np.ndarray) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(30):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(40):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            centroids = (
                pd.DataFrame(points)
                .groupby(squared_distances.argmin(axis=1))
                .mean()
                .to_numpy()
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def test_clusters_converge_with_near_optimal_cost(spark, sample_dir, tmp_path):
    pairs = run_sql(
        sample_dir, "SELECT paciente_municipio_codigo, vacina_codigo FROM dose_records"
    )
    counts = (
        pd.DataFrame([pair for pair in pairs if all(pair)])
        .value_counts()
        .unstack(fill_value=0)
        .sort_index()
    )
    counts = counts[counts.sum(axis=1) >= 10]
    vaccine_shares = counts.div(counts.sum(axis=1), axis=0)
    result_pdf = (
        models.municipality_mix_clusters(spark, sample_dir, str(tmp_path))
        .orderBy("municipality_code")
        .toPandas()
    )
    assert (
        dict(zip(result_pdf["municipality_code"], result_pdf["doses"]))
        == counts.sum(axis=1).to_dict()
    )

    cluster_ids = result_pdf["cluster"].to_numpy()
    centroids = vaccine_shares.groupby(cluster_ids).mean()
    distances = np.linalg.norm(
        vaccine_shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert result_pdf["distance"].to_numpy() == pytest.approx(
        distances[np.arange(len(vaccine_shares)), cluster_ids]
    )
    assert (result_pdf["distance"] <= distances.min(axis=1) + 0.001).all()
    assert (result_pdf["distance"] ** 2).sum() <= 1.1 * compute_min_kmeans_cost(
        vaccine_shares.to_numpy()
    )
    for row in read_published(spark, f"{tmp_path}/cluster_centres").collect():
        assert row.centre == pytest.approx(centroids.loc[row.cluster, row.vaccine_code])


@pytest.mark.parametrize("products", ["aaa", "aab", "a" * 60 + "bcd"])
def test_cluster_count_matches_number_of_distinct_vaccine_mixes(
    spark, tmp_path, products
):
    records = [
        {"paciente_municipio_codigo": str(municipality), "vacina_codigo": code}
        for municipality, code in enumerate(products)
    ]
    rows = municipality_mix_clusters(
        create_doses_df(spark, [*records * 10, {}]), str(tmp_path)
    ).collect()
    assert len(rows) == len(products) and {row.distance for row in rows} == {0.0}
    assert {row.cluster for row in rows} == set(range(len(set(products))))


def test_forecast_beats_naive_previous_week_baseline(spark, large_dir):
    dose_dates = run_sql(
        large_dir, f"SELECT state, day FROM ({PARSED_DOSES_SQL}) WHERE year(day) > 2000"
    )
    weekly_counts = Counter(
        (state, day - timedelta(day.weekday())) for state, day in dose_dates
    )
    rows = models.weekly_dose_forecast(spark, large_dir).collect()
    assert len(rows) == 27 * 52 and all(
        row.actual == weekly_counts[row[:2]] and row.forecast >= 0 for row in rows
    )
    baseline_error = sum(
        abs(row.actual - weekly_counts[row.state, row.week_start - timedelta(7)])
        for row in rows
    )
    assert sum(abs(row.actual - row.forecast) for row in rows) < 0.9 * baseline_error


def test_future_records_do_not_leak_into_forecast(spark, sample_dir):
    doses_df = load_table(spark, sample_dir, "dose_records")
    cutoff_date = date(2022, 6, 6)
    history_df = doses_df.where(F.col("vacina_data") < cutoff_date.isoformat())
    forecasts = [
        weekly_dose_forecast(df, state_regions(spark)).drop("actual")
        for df in (doses_df, history_df)
    ]
    assert_same_rows(
        *[
            forecast_df.where(F.col("week_start") <= cutoff_date)
            for forecast_df in forecasts
        ]
    )


def test_forecast_uses_history_older_than_one_year(spark):
    week_start = date(2023, 1, 2)

    def compute_forecast(doses_by_lag: dict[int, int]) -> float:
        dose_dates = [
            str(week_start - timedelta(weeks=lag))
            for lag in Counter(doses_by_lag).elements()
        ]
        doses_df = create_doses_df(
            spark, [{"paciente_uf": "SP", "vacina_data": day} for day in dose_dates]
        )
        return (
            weekly_dose_forecast(doses_df, state_regions(spark), week_start, 1)
            .where("state = 'SP'")
            .first()
            .forecast
        )

    assert compute_forecast({1: 5, 60: 500}) < compute_forecast({1: 5}) == 5
