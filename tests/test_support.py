"""First-response target breaches on hand-made tickets."""

import datetime as dt

import pytest

from ledgerline.plans.support import ticket_sla_breaches

T = dt.datetime


def test_breaches_per_month_and_priority(spark):
    # Made-up tickets: dirty priorities, a response exactly at the target,
    # missing responses, an unknown priority and a ticket without a date.
    rows = [
        ("T-1", T(2024, 1, 3, 9), " Urgent", 60),
        ("T-2", T(2024, 1, 4, 9), "urgent", 61),
        ("T-3", T(2024, 1, 5, 9), "URGENT ", None),
        ("T-4", T(2024, 1, 6, 9), "low", 2000),
        ("T-5", T(2024, 2, 1, 9), "critical", 5000),
        ("T-6", T(2024, 2, 2, 9), None, 10),
        ("T-7", None, "high", 999),
    ]
    df = spark.createDataFrame(
        rows, "ticket_id string, submitted_at timestamp_ntz, priority string, first_response_time_minutes int"
    )
    got = {(r.month, r.priority): tuple(r)[2:] for r in ticket_sla_breaches(df).collect()}
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert got[(jan, "urgent")] == (60, 3, 2, 1, pytest.approx(0.5), 61)
    assert got[(jan, "low")] == (1440, 1, 1, 1, pytest.approx(1.0), 2000)
    assert got[(feb, "critical")] == (None, 1, 0, 0, None, 5000)
    assert got[(feb, None)] == (None, 1, 0, 0, None, 10)
    assert len(got) == 4


def test_custom_targets(spark):
    df = spark.createDataFrame(
        [("T-1", T(2024, 1, 3, 9), "high", 100)],
        "ticket_id string, submitted_at timestamp_ntz, priority string, first_response_time_minutes int",
    )
    (row,) = ticket_sla_breaches(df, {"high": 30}).collect()
    assert (row.target_minutes, row.breaches) == (30, 1)
