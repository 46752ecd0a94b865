"""Tests for jobs with no SQL equivalent, using brute-force references, error bounds or held-out accuracy."""

import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from erario.plans.accounts import flags, keys
from erario.plans.outcomes import models, peers
from erario.plans.quality import monitoring
from erario.plans.spending import benchmarks, forecast
from erario.plans.spending.sql import FORECAST_YEAR_AMOUNTS_SQL
from erario.sources.exports import read_table, read_tables
from erario.tables import ACCOUNTS, FISCAL_FACTS, PERIODS, REPORT_RESPONSES
from tests.builders import cell, make_fact, make_df, pull, write_export
from tests.support import collect_sorted_rows, collect_sql_rows

SOCIAL_INDICATORS = (
    "nivel_socioeconomico_inse, idhm_longevidade, cobertura_atencao_basica"
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "job",
    [
        benchmarks.approx_amount_quantiles,
        flags.learn_account_flags,
        forecast.forecast_year_end_spend,
        keys.account_families,
        keys.match_reworded_accounts,
        models.expected_ideb_model,
        models.spend_effect_within_cities,
        monitoring.approx_feed_cardinality,
        monitoring.approx_unmatched_labels,
        peers.cluster_peer_cities,
        peers.nearest_peers,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_cardinality_estimates_above_sketch_size_ignore_duplicates_and_order(spark):
    rows = [
        pull(n, n, [cell(f"Escola {n}-{m}", "1") for m in range(300)])
        for n in range(200)
    ]
    responses = make_df(spark, REPORT_RESPONSES, rows)
    baseline = collect_sorted_rows(
        monitoring.estimate_cardinalities(responses), "scope", "n_labels"
    )
    assert baseline[0][1] == pytest.approx(60_000, rel=0.05)
    assert (
        collect_sorted_rows(
            monitoring.estimate_cardinalities(
                responses.union(responses).repartition(3)
            ),
            "scope",
            "n_labels",
        )
        == baseline
    )


def test_finds_frequent_labels_when_cardinality_exceeds_sketch_size(scattered_spark):
    def make_label(n):
        return " SAÚDE" if n % 100 == 0 else "Obras" if n % 250 == 1 else f"Praça {n}"

    rows = [
        pull(n, n, [cell(make_label(300 * n + m), "1") for m in range(300)])
        for n in range(200)
    ]
    frequent_labels = monitoring.find_frequent_unmatched_labels(
        make_df(scattered_spark, REPORT_RESPONSES, rows).repartition(4)
    )
    assert collect_sorted_rows(frequent_labels) == [
        ("saúde", pytest.approx(600, abs=60), 60_000)
    ]


@pytest.fixture(scope="module")
def learnable_dir(spark, tmp_path_factory):
    """Write a training dataset with stable per-city spending ratios and predictive account names.

    The data also includes missing values, duplicates, outliers and label noise.
    """
    rng, observations = random.Random(4), []
    for city in range(70):
        year_end_ratio = rng.uniform(2.0, 2.6)
        for year in range(2017, 2023):
            mid_year = rng.randrange(1000, 90_000) * rng.choice([1] * 30 + [-1])
            actual = (
                mid_year
                * year_end_ratio
                * rng.choice([0.98, 1, 1.02] * 10 + [0, 0.1, 9])
            )
            observations += [
                (city, year * 100 + 3, mid_year),
                (rng.choice([city] * 30 + [None]), year * 100 + 6, actual),
            ]
    facts = [
        make_fact(n, city, f"{amount:.2f}", period=period_id)
        for n, (city, period_id, amount) in enumerate(observations + observations[:99])
    ]
    periods = [
        (year * 100 + period, year, period, "")
        for year in range(2017, 2023)
        for period in (3, 6)
    ]

    flag_by_suffix = {
        "da Escola": True,
        "da Creche": True,
        "da Escola de Samba": False,
        "do Hospital": False,
        "": False,
    }
    accounts = []
    for n in range(700):
        suffix = rng.choice(list(flag_by_suffix))
        name = f"{rng.choice(['Obras', 'SALÁRIOS', '(-)'])}\t{suffix}\xa0Nº{n}"
        flag = rng.choice(
            [flag_by_suffix[suffix]] * 40 + [None] * 9 + [not flag_by_suffix[suffix]]
        )
        accounts.append(("c" * (n % 5) + str(n), name, None, flag))
    tables = {FISCAL_FACTS: facts, PERIODS: periods, ACCOUNTS: [*accounts, ("", "")]}
    return write_export(tmp_path_factory.mktemp("learnable"), tables)


@pytest.fixture(params=["sample_dir", "learnable_dir"])
def training_dir(request):
    return request.getfixturevalue(request.param)


def test_forecast_covers_every_mid_year_report_and_beats_doubling_baseline(
    spark, training_dir
):
    forecasts = collect_sorted_rows(
        forecast.forecast_year_end_spend(spark, training_dir)
    )
    assert [row[:4] for row in forecasts] == sorted(
        collect_sql_rows(FORECAST_YEAR_AMOUNTS_SQL, training_dir)
    )
    assert all(0 < row[4] < math.inf for row in forecasts)
    rows_with_actuals = [
        (float(mid_year), float(actual), estimate)
        for *_, mid_year, actual, estimate in forecasts
        if actual
    ]
    median_error = statistics.median(
        abs(estimate / actual - 1) for _, actual, estimate in rows_with_actuals
    )
    assert median_error <= 0.8 * statistics.median(
        abs(2 * mid_year / actual - 1) for mid_year, actual, _ in rows_with_actuals
    )


def test_forecast_does_not_leak_data_after_mid_year(spark, learnable_dir):
    facts, periods = read_tables(spark, learnable_dir, FISCAL_FACTS, PERIODS)
    full_history_rows = collect_sorted_rows(
        forecast.compute_year_end_forecast(facts, periods, 2021), "id_ibge", "forecast"
    )
    point_in_time_df = forecast.compute_year_end_forecast(
        facts.filter(F.col("id_tempo") <= 202103), periods, 2021
    )
    assert dict(
        collect_sorted_rows(point_in_time_df, "id_ibge", "forecast")
    ) == pytest.approx(dict(full_history_rows))


def test_forecast_doubles_mid_year_amount_without_history(spark, learnable_dir):
    first_year = forecast.compute_year_end_forecast(
        *read_tables(spark, learnable_dir, FISCAL_FACTS, PERIODS), 2017
    ).collect()
    assert first_year and all(
        row.forecast == pytest.approx(2 * float(row.mid_year)) for row in first_year
    )


def test_flag_classifier_is_accurate_on_held_out_accounts(spark, training_dir):
    labels = dict(
        collect_sql_rows(
            "SELECT cod_conta, is_despesa_mde FROM dim_legislacao_contas", training_dir
        )
    )
    predictions = flags.learn_account_flags(spark, training_dir).collect()
    assert len(predictions) == len(labels)
    assert all(
        (row.role == "unlabelled") == (labels[row.cod_conta] is None)
        for row in predictions
    )
    assert (
        statistics.mean(
            row.predicted == labels[row.cod_conta]
            for row in predictions
            if row.role == "test"
        )
        >= 0.88
    )


def test_flag_classifier_ignores_held_out_labels_and_case(spark, learnable_dir):
    accounts = read_table(spark, learnable_dir, ACCOUNTS)
    flipped_label = F.col("is_despesa_mde") != (F.length("cod_conta") % 5 == 0)
    modified_accounts = accounts.withColumns(
        {"is_despesa_mde": flipped_label, "nome_conta": F.upper("nome_conta")}
    )
    expected, actual = (
        dict(collect_sorted_rows(flags.predict_flag(df), "cod_conta", "probability"))
        for df in (accounts, modified_accounts)
    )
    assert actual == pytest.approx(expected)


@pytest.mark.parametrize(
    ("label", "probability"), [(True, 1.0), (False, 0.0), (None, 0.0)]
)
def test_flag_classifier_predicts_constant_with_fewer_than_two_classes(
    spark, label, probability
):
    accounts = make_df(
        spark, ACCOUNTS, [("a", "Creche", None, label), ("bbbbb", "", None, True)]
    )
    assert (
        collect_sorted_rows(flags.predict_flag(accounts), "probability")
        == [(probability,)] * 2
    )
