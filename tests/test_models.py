"""Evaluate model outputs on held-out data."""

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from starmart.bank.atm_forecast import forecast_withdrawals
from starmart.bank.dormancy import score_dormancy
from starmart.bank.locations import read_atm_locations
from starmart.bank.queries import (
    account_dormancy_model,
    account_segments,
    atm_demand_forecast,
)
from starmart.bank.segments import FEATURES, with_segments
from starmart.definitions import read_sql_definition
from starmart.sources.raw import Sources
from tests.support import assert_same_table, parse_ts, make_df, collect_sorted, run_sql

TRANSACTIONS_SQL = f"({read_sql_definition('usable_transactions')})"


def area_under_curve(scores: np.ndarray, labels: np.ndarray) -> float:
    return (np.sign(scores[labels][:, None] - scores[~labels][None, :]).mean() + 1) / 2


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_segments_are_compact_and_converged(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    result = account_segments(spark, source_dir).toArrow()
    features_sql = f"""
        SELECT account_id, ln(count(*)) AS activity, avg((amount > 0)::INT) AS inflow_share,
               avg((amount < 0 AND is_atm)::INT) AS atm_share
        FROM {TRANSACTIONS_SQL} WHERE amount <> 0 GROUP BY ALL"""
    assert_same_table(result.drop_columns("segment"), run_sql(source_dir, features_sql))

    points, segments = (
        np.column_stack([result[feature] for feature in FEATURES]),
        result["segment"].to_numpy(),
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segments) == {1, 2, 3, 4}
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in (1, 2, 3, 4)]
    )
    nearest = ((points[:, None] - centroids[None]) ** 2).sum(axis=2).argmin(axis=1) + 1
    assert (nearest == segments).mean() >= 0.95
    assert ((points - centroids[segments - 1]) ** 2).sum() <= 0.6 * (points**2).sum()


def test_identical_accounts_share_a_segment(spark):
    features = spark.range(3).selectExpr(
        "id AS account_id", *(f"0.5D AS {feature}" for feature in FEATURES)
    )
    assert collect_sorted(with_segments(features, 4, seed=1), "segment") == [(1,)] * 3


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_dormancy_model_matches_idle_days_auc_and_beats_constant_baseline(
    spark, data_root, scale
):
    scored = account_dormancy_model(spark, str(data_root / scale)).toPandas()
    labels = scored.went_dormant.to_numpy()
    probability = scored.probability.to_numpy()
    assert min(labels.sum(), (~labels).sum()) >= 30
    assert (
        area_under_curve(probability, labels)
        >= area_under_curve(scored.idle_days.to_numpy(), labels) - 0.03
    )
    assert ((probability - labels) ** 2).mean() < labels.var()


def test_dormancy_scores_do_not_leak_future_data(spark, odd_dir):
    scored = account_dormancy_model(spark, odd_dir).toArrow()
    expected_sql = f"""
        SELECT account_id, count(*) FILTER (month(day) <= 6) AS recent_transactions,
               (DATE '2024-06-30' - max(day) FILTER (month(day) <= 6))::INT AS idle_days,
               max(month(day)) <= 6 AS went_dormant
        FROM {TRANSACTIONS_SQL} WHERE year(day) = 2024 GROUP BY ALL HAVING recent_transactions > 0"""
    assert_same_table(
        scored.drop_columns("probability"), run_sql(odd_dir, expected_sql)
    )
    assert all(
        0 <= probability <= 1 for probability in scored["probability"].to_pylist()
    )

    history = Sources(spark, odd_dir)["ledger"].where("transaction_date < '2024-07-01'")
    as_of_scores = score_dormancy(history, date(2024, 6, 30)).toArrow()
    assert_same_table(
        as_of_scores.drop_columns("went_dormant"), scored.drop_columns("went_dormant")
    )


def test_dormancy_probability_defaults_to_half_without_history(spark):
    ledger = make_df(spark, "ledger", [(1, 1, parse_ts("2024-06-01"))])
    assert collect_sorted(score_dormancy(ledger, date(2024, 6, 30))) == [
        (1, 1, 29, True, 0.5)
    ]


@pytest.mark.parametrize(("scale", "worst_ratio"), [("sf0.01", 1.05), ("sf0.1", 1.0)])
def test_forecast_error_is_within_tolerance_of_recent_mean_baseline(
    spark, data_root, scale, worst_ratio
):
    daily = atm_demand_forecast(spark, str(data_root / scale)).toPandas()
    assert np.isfinite(daily.forecast).all() and (daily.forecast >= 0).all()
    error, baseline_error = (
        ((daily[column] - daily.actual_count) ** 2).sum()
        for column in ("forecast", "baseline")
    )
    assert error < worst_ratio * baseline_error


def test_forecast_does_not_leak_future_data(spark, odd_dir):
    forecast = atm_demand_forecast(spark, odd_dir).toArrow()
    expected_sql = f"""
        SELECT location_id, DATE '2024-10-01' + ahead::INT AS forecast_date,
               count(*) FILTER (day = DATE '2024-10-01' + ahead::INT) AS actual_count,
               count(*) FILTER (DATE '2024-10-01' - day BETWEEN 1 AND 91) / 91 AS baseline
        FROM (SELECT *, unnest(range(28)) AS ahead FROM {TRANSACTIONS_SQL} WHERE is_atm AND amount < 0)
        GROUP BY location_id, ahead HAVING min(day) < DATE '2024-10-01'"""
    assert_same_table(forecast.drop_columns("forecast"), run_sql(odd_dir, expected_sql))

    sources = Sources(spark, odd_dir)
    history = sources["ledger"].where("transaction_date < '2024-10-01'")
    as_of_forecast = forecast_withdrawals(
        history, read_atm_locations(sources), date(2024, 10, 1), 28
    ).toArrow()
    assert_same_table(
        as_of_forecast.drop_columns("actual_count"),
        forecast.drop_columns("actual_count"),
    )


def test_forecast_is_robust_to_outlier_day(spark):
    withdrawals = [parse_ts("2024-01-01") + timedelta(n) for n in range(210)] * 10 + [
        parse_ts("2024-07-01")
    ] * 20_000
    ledger = make_df(
        spark,
        "ledger",
        [(n, 1, day, Decimal(-1), 1) for n, day in enumerate(withdrawals)],
    )
    week = forecast_withdrawals(
        ledger, ledger.select("location_id"), date(2024, 7, 29), 7
    ).collect()
    assert [row.forecast for row in week] == pytest.approx([10] * 7, rel=0.2)


def test_forecast_learns_peak_weekday_per_atm(spark):
    peak_weekdays = {1: 4, 2: 0}
    withdrawals = [
        (day, atm)
        for day in (parse_ts("2024-01-01") + timedelta(n) for n in range(210))
        for atm, peak in peak_weekdays.items()
        for _ in range(60 if day.weekday() == peak else 10)
    ]
    ledger = make_df(
        spark,
        "ledger",
        [(n, 1, day, Decimal(-1), atm) for n, (day, atm) in enumerate(withdrawals)],
    )
    week = forecast_withdrawals(
        ledger, ledger.select("location_id"), date(2024, 7, 29), 7
    ).collect()
    for atm, peak in peak_weekdays.items():
        assert (
            max(
                (row.forecast, row.forecast_date.weekday())
                for row in week
                if row.location_id == atm
            )[1]
            == peak
        )
