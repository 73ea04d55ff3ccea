"""Evaluate the intent classifier and demand forecast on held-out data. The short conversations are synthetic."""

import json
import math
from datetime import date, timedelta

import pytest

from stallkeeper.plans import catalogue, support
from stallkeeper.queries import create_temp_warehouse
from tests.shop import NOW, message, order, records, values

HOURS_PER_DAY = 24


@pytest.fixture
def sample(spark, data_dir):
    return create_temp_warehouse(spark, str(data_dir / "sf0.1"))


def read_exported_report(warehouse, name):
    return records(warehouse.spark.read.json(warehouse.export_location(name)))


def test_intent_model_meets_accuracy_threshold_and_saved_model_reproduces_predictions(
    sample,
):
    triaged_df = support.train_intent_triage(sample, NOW)
    test_rows = records(triaged_df.filter("role = 'test'"))
    correct_count = sum(row["predicted_intent"] == row["intent"] for row in test_rows)
    assert correct_count / len(test_rows) >= 0.8
    assert sum(
        row["messages"] * row["accuracy"]
        for row in read_exported_report(sample, "intent_accuracy")
    ) == pytest.approx(correct_count)
    auto_route_correct = [
        row["intent"] == "order_status_inquiry"
        for row in test_rows
        if row["route"] == "automatic"
    ]
    assert sum(auto_route_correct) >= 0.9 * len(auto_route_correct) > 0
    assert values(support.triage_messages(sample, NOW)) == values(
        triaged_df.filter("role = 'unlabelled'").drop("role", "intent")
    )


def test_held_out_labels_do_not_leak_into_intent_model(shop):
    shop.add(
        "support_messages",
        message("t", "customer", 1, "Where is it?", intent="only_in_the_test"),
        message("t", "customer", 1, ""),
    )
    assert (
        values(
            support.train_intent_triage(shop.warehouse, NOW),
            "predicted_intent",
            "confidence",
            "route",
        )
        == [(None, None, "person")] * 2
    )
    shop.add(
        "support_messages",
        message("t", "customer", None, "It is broken.", intent="complaint"),
    )
    assert (
        values(
            support.train_intent_triage(shop.warehouse, NOW),
            "predicted_intent",
            "confidence",
        )
        == [("complaint", 1)] * 3
    )


def test_forecast_error_does_not_exceed_four_week_mean_baseline(sample):
    forecasts = records(catalogue.forecast_component_demand(sample, NOW))
    assert all(
        math.isfinite(row["forecast_units"]) and row["forecast_units"] >= 0
        for row in forecasts
    )
    (errors,) = read_exported_report(sample, "forecast_errors")
    assert errors["forecast_error"] <= errors["four_week_mean_error"]


def test_backtest_extrapolates_trend_without_data_leakage(shop):
    components = [
        {"component_id": 1, "quantity": 2},
        {"component_id": 1},
        {"component_id": None},
    ]
    shop.add(
        "shop_listings",
        {"shop_sku": "S", "components": components},
        {"shop_sku": "unsold", "components": [{"component_id": 2}]},
    )
    first_backtest_week = NOW - timedelta(days=29)
    sales_by_week = {**{week: week + 11 for week in range(-10, 0)}, 0: 500}
    for week, quantity in sales_by_week.items():
        document = order(
            "any",
            order_lines=[
                {"offer_sku": "S", "quantity": quantity},
                {"offer_sku": "S", "quantity": -9},
            ],
        )
        created_at = first_backtest_week + timedelta(weeks=week)
        shop.add(
            "shop_orders",
            {
                "order_id": str(week),
                "raw_order_data": json.dumps(document),
                "created_at": created_at,
            },
        )

    forecasts = values(catalogue.forecast_component_demand(shop.warehouse, NOW))
    assert [row[:2] for row in forecasts] == [
        (component_id, date(2025, 6, 2) + timedelta(weeks=n))
        for component_id in (1, 2)
        for n in range(8)
    ]
    assert [row[2:4] for row in forecasts[:8]] == [
        ("backtest", 1500),
        *[("backtest", 0)] * 3,
        *[("future", None)] * 4,
    ]
    assert [row[4] for row in forecasts[:4]] == pytest.approx([33, 36, 39, 42])
    assert {row[4] for row in forecasts[8:]} == {0}
