"""Hand-worked statements of made-up drivers."""

from __future__ import annotations

import datetime as dt

import pytest

from latelake.operators import metrics
from latelake.operators.statements import check_statements, driver_statements, statement_inputs


def test_statements_account_for_every_trip_and_payment(spark):
    def at(text):
        return dt.datetime.fromisoformat(f"2024-{text}")

    rows = [("t", "DRIVER_ASSIGNED", at("01-31 22:00"), '{"driver_id":"old"}'), ("t", "DRIVER_ASSIGNED", at("01-31 22:05"), '{"driver_id":"b"}'),
            ("t", "DRIVER_ASSIGNED", at("01-31 22:05"), '{"driver_id":"a"}'), ("t", "DRIVER_ASSIGNED", at("01-31 23:00"), "{}"),
            ("t", "TRIP_COMPLETED", at("01-31 23:59"), '{"trip_distance":"2.5"}'), ("t", "PAYMENT_COMPLETED", at("02-01 00:01"), '{"total_amount":10.10}'),
            ("t", "PAYMENT_COMPLETED", at("02-02 00:01"), '{"total_amount":-0.10}'), ("u", "TRIP_COMPLETED", at("02-03 10:00"), None),
            (None, "DRIVER_ASSIGNED", at("02-03 10:00"), '{"driver_id":"a"}'), (None, "PAYMENT_COMPLETED", at("02-03 10:00"), '{"total_amount":5}')]
    events = statement_inputs(spark.createDataFrame(rows, "trip_id string, event_type string, timestamp timestamp_ntz, payload string"))
    statements = driver_statements(events)
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert {tuple(r) for r in statements.collect()} == {
        ("b", january, 1, 2.5, 0.0, 0.0), ("b", february, 0, 0.0, 10.1, -0.1), (None, february, 1, 0.0, 5.0, 0.0)}
    headline = metrics.headline_totals(metrics.daily_metrics(events))
    check_statements(statements, headline)
    with pytest.raises(ValueError, match="but the lake"):
        check_statements(statements.where("driver_id IS NOT NULL"), headline)
    check_statements(statements.limit(0), metrics.headline_totals(metrics.daily_metrics(events.limit(0))))
