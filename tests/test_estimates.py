"""Tests for sketches against exact results and the delivery model against held-out orders."""

import math
from collections import Counter, defaultdict
from datetime import date
from statistics import fmean, median

import pytest

from orderfeed.operators.delivery_model import DeliveryModel
from orderfeed.plans import monitoring, reports
from orderfeed.plans.sql import DECODED_MESSAGES_CTES
from tests.build import order, table_rows, values
from tests.compare import rows_of, run_sql


@pytest.fixture(
    scope="module", params=["larger_sample_dir", "awkward_dir", "empty_dir"]
)
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def messages_by_day(data_dir):
    by_day = defaultdict(list)
    query = f"WITH {DECODED_MESSAGES_CTES} SELECT order_id, user_id, sent_at, arrived_at FROM messages"
    for message in run_sql(query, data_dir).to_pylist():
        by_day[message["arrived_at"].date()].append(message)
    return by_day


def test_distinct_counts_are_within_five_percent(spark, data_dir, messages_by_day):
    daily_rows = rows_of(monitoring.approx_daily_distinct(spark, data_dir))
    assert sorted(row["arrival_day"] for row in daily_rows) == sorted(messages_by_day)
    for row in daily_rows:
        messages = messages_by_day[row["arrival_day"]]
        assert row["messages"] == len(messages)
        for approx_column, id_column in [
            ("approx_orders", "order_id"),
            ("approx_users", "user_id"),
        ]:
            exact_count = len({message[id_column] for message in messages} - {None})
            assert row[approx_column] == pytest.approx(exact_count, rel=0.05)


def test_delay_quantile_rank_error_is_within_half_a_percent(
    spark, data_dir, messages_by_day
):
    daily_rows = rows_of(monitoring.approx_delay_quantiles(spark, data_dir))
    estimates_by_day = {row["arrival_day"]: row for row in daily_rows}
    for day, messages in messages_by_day.items():
        timestamped = (message for message in messages if message["sent_at"])
        delays = sorted(
            (message["arrived_at"] - message["sent_at"]).total_seconds()
            for message in timestamped
        )
        if not delays:
            continue
        estimates = estimates_by_day.pop(day)
        count = len(delays)
        assert estimates["messages"] == count
        for column, quantile in [("p50", 0.5), ("p95", 0.95), ("p99", 0.99)]:
            min_rank = max(1, math.floor((quantile - 0.005) * count))
            max_rank = min(count, math.ceil((quantile + 0.005) * count) + 1)
            assert delays[min_rank - 1] <= estimates[column] <= delays[max_rank - 1]
    assert not estimates_by_day


def test_approx_hot_orders_finds_all_heavy_hitters_and_excludes_rare_ids(
    spark, data_dir, messages_by_day
):
    exact_counts = Counter(
        message["order_id"]
        for messages in messages_by_day.values()
        for message in messages
    )
    del exact_counts[None]
    total = exact_counts.total()
    rows = rows_of(monitoring.approx_hot_orders(spark, data_dir))
    hot_ids = {
        order_id for order_id, count in exact_counts.items() if count >= 0.002 * total
    }
    assert hot_ids <= {row["order_id"] for row in rows}
    for row in rows:
        assert row["total_messages"] == total
        assert exact_counts[row["order_id"]] >= 0.001 * total
        assert (
            abs(row["approx_messages"] - exact_counts[row["order_id"]]) <= 0.001 * total
        )


def test_model_beats_median_baseline_on_held_out_orders(spark, larger_sample_dir):
    ground_truth = run_sql(
        f"""
        SELECT order_date < DATE '{reports.FORECAST_FROM}' AS for_training,
               CASE WHEN order_status = 'Completed' AND delivery_date >= order_date
                    THEN delivery_date - order_date END AS days
        FROM stored_orders WHERE order_id IS NOT NULL AND order_date IS NOT NULL
        """,
        larger_sample_dir,
    ).to_pylist()
    training_labels = (row["days"] for row in ground_truth if row["for_training"])
    median_days = median(days for days in training_labels if days is not None)
    forecast_df = reports.delivery_days_model(spark, larger_sample_dir)
    pairs = values(forecast_df, "actual_days", "predicted_days")

    held_out_counts = Counter(
        row["days"] for row in ground_truth if not row["for_training"]
    )
    assert Counter(actual for actual, _ in pairs) == held_out_counts
    assert all(0 <= predicted < math.inf for _, predicted in pairs)
    labelled = [pair for pair in pairs if pair[0] is not None]
    mae = fmean(abs(actual - predicted) for actual, predicted in labelled)
    assert mae <= 0.75 * fmean(abs(actual - median_days) for actual, _ in labelled)


def test_predict_handles_missing_or_unseen_features_and_ignores_label(spark):
    def make_completed_order(days: int, **overrides) -> dict:
        dates = {
            "order_date": date(2025, 2, 3),
            "delivery_date": date(2025, 2, 3 + days),
        }
        return order("A", "Completed", **dates, **overrides)

    model = DeliveryModel.fit(table_rows(spark, *[make_completed_order(4)] * 5))
    unseen_df = table_rows(
        spark,
        {},
        make_completed_order(20),
        order("B", category="New", quantity=-(2**31)),
    )
    assert values(model.predict(unseen_df), "predicted_days") == [4.0] * 3
    untrained_model = DeliveryModel.fit(table_rows(spark))
    assert values(untrained_model.predict(unseen_df), "predicted_days") == [0.0] * 3
