"""Approximate reports against exact answers, within their stated error bounds."""

import math

import pytest

from ledgerline import jobs
from ledgerline.plans.sql_text import load_sql

from .helpers import assert_same_rows, duckdb_rows, spark_rows


@pytest.mark.parametrize("export", ["medium", "odd"])
def test_feature_reach_within_bounds(spark, request, export):
    folder = request.getfixturevalue(export)
    exact = {
        (r[0], r[1]): r[2]
        for r in duckdb_rows(
            folder,
            "SELECT nullif(lower(trim(feature_name)), '') f, CAST(date_trunc('month', usage_date) AS DATE) m, "
            "count(DISTINCT subscription_id) FROM feature_usage "
            "WHERE nullif(lower(trim(feature_name)), '') IS NOT NULL AND usage_date IS NOT NULL GROUP BY 1, 2",
        )
    }
    got = {(r.feature, r.month): r.approx_subscriptions for r in jobs.approx_feature_reach(spark, folder).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - v) / max(v, 1) for k, v in exact.items()]
    assert all(e <= 0.15 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def rank_ok(values, q, returned):
    values = sorted(values)
    n = len(values)
    lo = math.floor(q * n - 0.01 * n)
    hi = math.ceil(q * n + 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == returned]
    return bool(ranks) and any(max(lo, 1) <= r <= max(hi, 1) for r in ranks)


@pytest.mark.parametrize("export", ["medium", "odd"])
def test_duration_quantiles_within_rank_bounds(spark, request, export):
    folder = request.getfixturevalue(export)
    groups = {}
    for feature, value in duckdb_rows(
        folder,
        "SELECT nullif(lower(trim(feature_name)), ''), usage_duration_secs FROM (SELECT DISTINCT * FROM feature_usage) u "
        "WHERE nullif(lower(trim(feature_name)), '') IS NOT NULL AND usage_duration_secs IS NOT NULL",
    ):
        groups.setdefault(feature, []).append(value)
    out = jobs.approx_usage_duration_quantiles(spark, folder).collect()
    assert {r.feature for r in out} == set(groups)
    for r in out:
        assert r.rows == len(groups[r.feature])
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert rank_ok(groups[r.feature], q, v), (r.feature, q, v)


def test_ticket_resolution_quantiles_within_rank_bounds(spark, medium):
    groups = {}
    for priority, month, hours in duckdb_rows(
        medium,
        "SELECT nullif(lower(trim(priority)), ''), CAST(date_trunc('month', submitted_at) AS DATE), "
        "(epoch_us(closed_at) - epoch_us(submitted_at)) / 3600000000.0 FROM support_tickets "
        "WHERE submitted_at IS NOT NULL AND closed_at IS NOT NULL AND closed_at >= submitted_at",
    ):
        groups.setdefault((priority, month), []).append(round(hours, 9))
    out = jobs.approx_ticket_resolution_quantiles(spark, medium).collect()
    assert {(r.priority, r.month) for r in out} == set(groups)
    for r in out:
        values = groups[(r.priority, r.month)]
        assert r.tickets == len(values)
        assert rank_ok(values, 0.5, round(r.p50, 9)) and rank_ok(values, 0.9, round(r.p90, 9))


@pytest.mark.parametrize("export", ["medium", "odd"])
def test_heavy_hitters_are_exact(spark, request, export):
    folder = request.getfixturevalue(export)
    got = spark_rows(jobs.heavy_hitter_subscriptions(spark, folder))
    assert got, "the skewed subscription should be reported"
    assert_same_rows(got, duckdb_rows(folder, load_sql("heavy_hitter_subscriptions", phi="0.01")), "heavy hitters")
