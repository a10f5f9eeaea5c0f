"""Laws the revenue reports must keep on a whole export, with NULLs, repeats and skew."""

import datetime as dt

import pytest

from ledgerline import jobs


def _next_month(d: dt.date) -> dt.date:
    return dt.date(d.year + d.month // 12, d.month % 12 + 1, 1)


@pytest.mark.parametrize("export", ["medium", "odd"])
def test_logo_counts_balance(spark, request, export):
    folder = request.getfixturevalue(export)
    rows = sorted(jobs.logo_counts_monthly(spark, folder).collect(), key=lambda r: r.month)
    previous = 0
    for r in rows:
        assert r.active_accounts == previous + r.new_accounts + r.returning_accounts - r.lost_accounts
        previous = r.active_accounts


@pytest.mark.parametrize("export", ["medium", "odd"])
def test_retention_bounds(spark, request, export):
    folder = request.getfixturevalue(export)
    for r in jobs.net_revenue_retention(spark, folder).collect():
        assert r.base_accounts > 0 and r.base_mrr > 0
        assert 0 <= r.retained_mrr <= r.base_mrr
        assert r.grr == pytest.approx(float(r.retained_mrr) / float(r.base_mrr))
        assert r.grr <= 1.0 + 1e-12


@pytest.mark.parametrize("export", ["medium", "odd"])
def test_paying_spells_are_maximal_and_disjoint(spark, request, export):
    folder = request.getfixturevalue(export)
    spells = {}
    for r in jobs.paying_spells(spark, folder).collect():
        spells.setdefault(r.account_id, []).append(r)
    for runs in spells.values():
        runs.sort(key=lambda r: r.spell_no)
        assert [r.spell_no for r in runs] == list(range(1, len(runs) + 1))
        for r in runs:
            months, m = 0, r.spell_start
            while m <= r.spell_end:
                months, m = months + 1, _next_month(m)
            assert r.months == months
        for a, b in zip(runs, runs[1:]):
            # A gap of at least one uncovered month separates consecutive runs.
            assert _next_month(a.spell_end) < b.spell_start
        assert all(not r.open for r in runs[:-1])
