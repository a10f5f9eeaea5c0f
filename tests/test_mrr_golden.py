"""Hand-worked cases for the monthly MRR mart and its staging steps."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerline.plans.mrr import MART_COLUMNS, mrr_over_time
from ledgerline.plans.staging import month_calendar, subscription_months, subscription_periods
from ledgerline.schemas import SUBSCRIPTIONS

D = dt.date.fromisoformat


def subs(spark, rows):
    """rows: (subscription_id, account_id, start, end, mrr)."""
    full = []
    for sid, acct, start, end, mrr in rows:
        full.append(
            (
                sid,
                acct,
                D(start) if start else None,
                D(end) if end else None,
                "Pro",
                1,
                None if mrr is None else Decimal(str(mrr)),
                None,
                False,
                False,
                False,
                False,
                "monthly",
                True,
            )
        )
    return spark.createDataFrame(full, SUBSCRIPTIONS)


def mart_rows(spark, rows, as_of):
    out = mrr_over_time(subs(spark, rows), as_of).orderBy("month").collect()
    return [
        (
            r.month.isoformat(),
            *(None if r[c] is None else float(r[c]) for c in MART_COLUMNS[1:8]),
            None if r.gross_revenue_churn_rate is None else round(r.gross_revenue_churn_rate, 6),
        )
        for r in out
    ]


G1 = [
    ("S1", "A", "2024-01-15", "2024-03-10", 100),
    ("S2", "A", "2024-02-01", "2024-04-30", 50),
    ("S3", "B", "2024-02-05", "2024-02-20", 200),
    ("S4", "C", "2024-01-20", "2024-01-31", 0),
    ("S5", "C", "2024-02-01", "2024-04-01", 30),
    ("S6", "A", "2024-06-01", None, 80),
    ("S7", "D", "2024-06-10", "2024-07-05", 40),
    ("S8", "E", "2024-09-01", None, 500),
    ("S9", "F", "2024-05-10", "2024-03-01", 70),
    ("S10", "G", None, "2024-02-01", 60),
]


def test_main_case(spark):
    # month, starting, new, expansion, contraction, churned, net_new, ending, rate
    assert mart_rows(spark, G1, "2024-12-15") == [
        ("2024-01-01", 0, 100, 0, 0, 0, 100, 100, 0),
        ("2024-02-01", 100, 280, 50, 0, 200, 130, 380, 2),
        ("2024-03-01", 380, 0, 0, 0, 100, -100, 180, 0.263158),
        ("2024-04-01", 180, 0, 0, 100, 80, -180, 80, 0.444444),
        ("2024-06-01", 80, 120, 30, 0, 0, 150, 120, 0),
        ("2024-07-01", 120, 0, 0, 0, 40, -40, 120, 0.333333),
    ]


def test_nothing_ended_falls_back_to_as_of(spark):
    rows = [("S1", "A", "2024-01-31", None, 10), ("S2", "B", "2024-05-01", None, 20)]
    assert mart_rows(spark, rows, "2024-03-15") == [
        ("2024-01-01", 0, 10, 0, 0, 0, 10, 10, 0),
        ("2024-02-01", 10, 0, 0, 0, 0, 0, 10, 0),
        ("2024-03-01", 10, 0, 0, 0, 0, 0, 10, 0),
    ]


def test_future_end_date(spark):
    rows = [("S1", "A", "2024-01-01", None, 10), ("S2", "A", "2024-01-01", "2024-03-31", 5)]
    assert mart_rows(spark, rows, "2024-02-15") == [
        ("2024-01-01", 0, 15, 0, 0, 0, 15, 15, 0),
        ("2024-02-01", 15, 0, 0, 0, 0, 0, 15, 0),
        ("2024-03-01", 15, 0, 0, 10, 5, -15, 5, 0.333333),
    ]


def test_null_amounts_and_accounts(spark):
    rows = [
        ("S1", "A", "2024-01-05", "2024-01-20", None),
        ("S2", None, "2024-02-20", "2024-02-10", 10),
        ("S3", None, "2024-03-01", "2024-03-31", 25),
    ]
    assert mart_rows(spark, rows, "2024-12-15") == [
        ("2024-01-01", 0, None, 0, 0, None, None, None, 0),
        ("2024-02-01", 0, 10, 0, 0, 10, 0, 10, 0),
        ("2024-03-01", 10, 25, 15, 0, 25, 15, 25, 2.5),
    ]


def test_zero_and_negative_amounts(spark):
    rows = [
        ("S1", "A", "2024-01-01", "2024-01-31", 40),
        ("S2", "A", "2024-02-01", "2024-02-29", 0),
        ("S3", "A", "2024-03-01", "2024-03-31", -10),
        ("S4", "A", "2024-04-01", "2024-04-30", 20),
    ]
    assert mart_rows(spark, rows, "2024-12-15") == [
        ("2024-01-01", 0, 40, 0, 0, 40, 0, 40, 0),
        ("2024-02-01", 40, 0, 0, 0, 0, 0, 0, 0),
        ("2024-03-01", 0, -10, 0, 0, -10, 0, -10, 0),
        ("2024-04-01", -10, 20, 0, 0, 20, 0, 20, -2),
    ]


@pytest.mark.parametrize(
    "rows",
    [
        [("S1", "A", "2024-05-10", "2024-03-01", 70), ("S2", "B", "2024-06-01", None, 10)],
        [],
    ],
    ids=["inverted-calendar", "empty"],
)
def test_empty_calendar(spark, rows):
    periods = subscription_periods(subs(spark, rows))
    assert month_calendar(periods, "2024-12-15").count() == 0
    assert subscription_months(periods, "2024-12-15").count() == 0
    assert mart_rows(spark, rows, "2024-12-15") == []


def test_subscription_month_flags(spark):
    periods = subscription_periods(subs(spark, G1))
    sm = subscription_months(periods, "2024-12-15").collect()
    by_sub = {}
    for r in sm:
        by_sub.setdefault(r.subscription_id, []).append(r)
    assert sorted(by_sub) == ["S1", "S2", "S3", "S4", "S5", "S6", "S7"]
    for sid, rows in by_sub.items():
        assert sum(r.is_new_mrr_month for r in rows) == 1
        assert sum(r.is_churned_mrr_month for r in rows) <= 1
    # The open subscription runs to the calendar cap without a churned row.
    s6 = sorted(r.month for r in by_sub["S6"])
    assert s6 == [D("2024-06-01"), D("2024-07-01")]
    assert not any(r.is_churned_mrr_month for r in by_sub["S6"])
    active = {r.subscription_id: r.is_active for r in periods.collect()}
    assert active["S6"] and active["S8"] and not active["S1"]
