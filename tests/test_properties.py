"""Properties of the monthly expansion and the mart on random periods, and plan shape checks."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline import jobs
from ledgerline.plans.mrr import mrr_over_time
from ledgerline.plans.staging import subscription_months, subscription_periods
from ledgerline.schemas import SUBSCRIPTIONS

BASE = dt.date(2023, 1, 1)

period = st.tuples(
    st.sampled_from(["A", "B", "C", None]),
    st.one_of(st.none(), st.integers(0, 700)),
    st.one_of(st.none(), st.integers(-60, 800)),
    st.one_of(st.none(), st.integers(-50, 500)),
)


def frame(spark, rows):
    data = []
    for i, (acct, start, length, amount) in enumerate(rows):
        start_date = BASE + dt.timedelta(days=start) if start is not None else None
        end_date = None
        if length is not None:
            end_date = (start_date or BASE) + dt.timedelta(days=length)
        data.append(
            (f"S{i}", acct, start_date, end_date, "Pro", 1,
             None if amount is None else Decimal(amount), None, False, False, False, False, "monthly", True)
        )
    return spark.createDataFrame(data, SUBSCRIPTIONS)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(period, max_size=25))
def test_expansion_and_mart_laws(spark, rows):
    subs = frame(spark, rows)
    sm = subscription_months(subscription_periods(subs), "2024-06-15").collect()
    keys = [(r.subscription_id, r.month) for r in sm]
    assert len(keys) == len(set(keys))
    per_sub = {}
    for r in sm:
        per_sub.setdefault(r.subscription_id, []).append(r)
    for rs in per_sub.values():
        assert sum(r.is_new_mrr_month for r in rs) == 1
        assert sum(r.is_churned_mrr_month for r in rs) <= 1
    mart = mrr_over_time(subs, "2024-06-15").orderBy("month").collect()
    previous = Decimal(0)
    for r in mart:
        assert r.starting_mrr == (previous if previous is not None else 0)
        assert r.expansion_mrr >= 0 and r.contraction_mrr >= 0
        previous = r.ending_mrr if r.ending_mrr is not None else Decimal(0)
    # Row order and partitioning do not matter.
    shuffled = mrr_over_time(subs.repartition(5).orderBy("mrr_amount"), "2024-06-15").orderBy("month").collect()
    assert shuffled == mart


def test_mart_plan_has_no_python_and_no_cartesian_product(spark, medium):
    plan = jobs.mrr_over_time(spark, medium)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "SortMergeJoin"):
        assert bad not in plan
    assert "Generate explode" in plan


def test_time_zone_does_not_change_the_mart(spark, medium):
    before = jobs.mrr_over_time(spark, medium).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = jobs.mrr_over_time(spark, medium).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(before) == sorted(after)
