"""Tests for the prediction models: holdout accuracy, target leakage and edge cases."""

from collections import defaultdict
from decimal import Decimal
from math import isfinite, log
from statistics import mean

import pytest

from tests.datasets import generate_edge_case_tables, write_dataset
from tests.helpers import assert_matches_sql, connect_duckdb, collect_sorted
from tests.rows import day, feed
from tillwater.model import PAYMENTS, SHIPMENTS
from tillwater.queries import analytics
from tillwater.queries.analytics_sql import PARCELS
from tillwater.queries.replay import BACKTEST_SPLIT
from tillwater.queries.silver_sql import LATEST
from tillwater.reports.deliveries import backtest_deliveries, build_parcels
from tillwater.reports.payments import backtest_failures

PAYMENT_ATTEMPTS_SQL = f"""
    SELECT payment_id, payment_status = 'FAILED' AS failed, payment_mode, payment_ts
    FROM ({LATEST["payments"]}) WHERE payment_status IN ('SUCCESS', 'FAILED')"""


def query_duckdb(dataset_dir, sql):
    with connect_duckdb(dataset_dir) as connection:
        return connection.sql(sql).fetchall()


def log_loss(predictions):
    return -mean(
        log(probability if failed else 1 - probability)
        for failed, probability in predictions
    )


def test_payment_failure_model_is_as_accurate_as_payment_mode_baseline(
    spark, sample_folder
):
    train_labels, holdout = defaultdict(list), []
    for _, failed, mode, payment_ts in query_duckdb(
        sample_folder, PAYMENT_ATTEMPTS_SQL
    ):
        if payment_ts < BACKTEST_SPLIT:
            train_labels[mode].append(failed)
        else:
            holdout.append((failed, mode))
    baseline = [
        (failed, (sum(train_labels[mode]) + 1) / (len(train_labels[mode]) + 2))
        for failed, mode in holdout
    ]
    predictions = (
        analytics.payment_failure_model(spark, sample_folder)
        .drop("payment_id")
        .collect()
    )
    assert len(predictions) == len(holdout) > 1000
    assert log_loss(predictions) <= 1.02 * log_loss(baseline)


def test_delivery_time_model_is_as_accurate_as_carrier_mean_baseline(
    spark, sample_folder
):
    train_clause = f"FROM ({PARCELS}) WHERE delivered_ts < '{BACKTEST_SPLIT}'"
    means = dict(
        query_duckdb(
            sample_folder,
            f"SELECT carrier, avg(hours) {train_clause} GROUP BY ROLLUP (1)",
        )
    )
    predictions = analytics.delivery_time_model(spark, sample_folder).dropna().collect()
    baseline_mae = mean(
        abs(row.actual_hours - means.get(row.carrier, means[None]))
        for row in predictions
    )
    assert len(predictions) > 500
    assert (
        mean(abs(row.actual_hours - row.predicted_hours) for row in predictions)
        <= baseline_mae
    )


@pytest.mark.parametrize(
    "tables", [generate_edge_case_tables(), {}], ids=["awkward", "empty"]
)
def test_every_holdout_row_gets_a_valid_prediction(large_spark, tmp_path, tables):
    dataset_dir = write_dataset(tmp_path, **tables)
    split_literal = f"'{BACKTEST_SPLIT}'"
    failure_probs_df = analytics.payment_failure_model(large_spark, dataset_dir)
    holdout_sql = f"SELECT payment_id, failed FROM ({PAYMENT_ATTEMPTS_SQL}) WHERE payment_ts >= {split_literal}"
    assert_matches_sql(
        failure_probs_df.drop("failure_probability"), holdout_sql, dataset_dir
    )
    assert all(
        0 < value < 1
        for value in collect_sorted(failure_probs_df, "failure_probability")
    )

    delivery_times_df = analytics.delivery_time_model(large_spark, dataset_dir)
    holdout_sql = f"""SELECT order_id, carrier, pickup_ts, hours AS actual_hours
                FROM ({PARCELS}) WHERE pickup_ts >= {split_literal}"""
    assert_matches_sql(
        delivery_times_df.drop("predicted_hours"), holdout_sql, dataset_dir
    )
    assert all(
        isfinite(value) and value >= 0
        for value in collect_sorted(delivery_times_df, "predicted_hours")
    )


def test_payment_failure_model_does_not_leak_holdout_labels(spark):
    def predict_probabilities(status, split):
        train_rows = [{"payment_status": "FAILED", "amount": Decimal(5000)}] * 30 + [
            {}
        ] * 70
        holdout_rows = [
            {"payment_id": "large", "amount": Decimal(5000)},
            {"payment_id": "small"},
            {"payment_id": "unseen", "payment_mode": "BARTER", "amount": Decimal(1)},
        ]
        outcome = {"payment_status": status, "payment_ts": day(50)}
        payments_df = feed(
            spark, PAYMENTS, *train_rows, *(row | outcome for row in holdout_rows)
        )
        return dict(backtest_failures(payments_df, split).drop("failed").collect())

    probabilities = predict_probabilities("FAILED", split=day(40))
    assert probabilities == predict_probabilities("SUCCESS", split=day(40))
    assert (
        0
        < probabilities["small"]
        < probabilities["unseen"]
        < probabilities["large"]
        < 1
    )
    assert set(predict_probabilities("FAILED", split=day(0)).values()) == {0.5}


def test_delivery_time_model_does_not_leak_holdout_labels(spark):
    def make_events(order_id, pickup_day, hours, carrier="Swift"):
        parcel = {"order_id": order_id, "carrier": carrier}
        delivery = {"status": "DELIVERED", "event_ts": day(pickup_day, hours=hours)}
        return [parcel | {"event_ts": day(pickup_day)}, parcel | delivery]

    def predict_hours(actual_hours, split):
        train_rows = (
            make_events("A", 1, 10)
            + make_events("B", 1, 10)
            + make_events("misdated", 1, 900)
        )
        holdout_rows = make_events("known", 50, actual_hours) + make_events(
            "unseen", 50, actual_hours, carrier=None
        )
        predictions_df = backtest_deliveries(
            build_parcels(feed(spark, SHIPMENTS, *train_rows, *holdout_rows)), split
        )
        return set(collect_sorted(predictions_df, "predicted_hours"))

    assert predict_hours(1, split=day(45)) == predict_hours(500, split=day(45)) == {10}
    assert predict_hours(1, split=day(0)) == {0}
