"""Account and accounting reports against plain Python versions and hand-worked cases."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from ledgerline import jobs
from ledgerline.plans import accounting
from ledgerline.sources.tables import read_table

DAY = dt.timedelta(1)
AS_OF = dt.date(2027, 1, 1)


@pytest.fixture(scope="module")
def tables(spark, odd):
    names = ("accounts", "subscriptions", "support_tickets", "churn_events", "feature_usage")
    return {name: read_table(spark, odd, name).collect() for name in names}


def test_account_timeline(spark, odd, tables):
    events = defaultdict(list)

    def add(row, day, order, event, key, change=0):
        if row.account_id is not None and day is not None:
            day = day.date() if isinstance(day, dt.datetime) else day
            events[row.account_id].append((day, order, key.encode(), event, change))

    for r in tables["accounts"]:
        add(r, r.signup_date, 0, "signed_up", r.account_id)
    for r in tables["subscriptions"]:
        if r.start_date and not (r.end_date and r.end_date < r.start_date):
            add(r, r.start_date, 1, "subscribed", r.subscription_id, r.mrr_amount or 0)
            add(r, r.end_date, 4, "unsubscribed", r.subscription_id, -(r.mrr_amount or 0))
    for r in tables["support_tickets"]:
        add(r, r.submitted_at, 2, "ticket_opened", r.ticket_id)
        add(r, r.closed_at, 3, "ticket_closed", r.ticket_id)
    for r in tables["churn_events"]:
        add(r, r.churn_date, 5, "churned", r.churn_event_id)
    expected = Counter()
    for account, rows in events.items():
        total, before = 0, None
        for number, (day, _, key, event, change) in enumerate(sorted(rows), 1):
            total += change
            days = (day - before).days if before else None
            expected[account, number, day, event, key.decode(), days, total] += 1
            before = day
    assert Counter(map(tuple, jobs.account_timeline(spark, odd).collect())) == expected


def test_seat_peaks(spark, odd, tables):
    seats, held = defaultdict(Counter), defaultdict(Counter)
    for r in tables["subscriptions"]:
        if None in (r.account_id, r.start_date, r.seats):
            continue
        day, last = r.start_date, min(r.end_date or AS_OF, AS_OF)
        while day <= last:
            seats[r.account_id][day] += r.seats
            held[r.account_id][day] += 1
            day += DAY
    expected = {}
    for account, days in seats.items():
        most = max(days.values())
        first = min(d for d, n in days.items() if n == most)
        expected[account] = (most, first, held[account][first], days[AS_OF])
    assert {r[0]: tuple(r[1:]) for r in jobs.seat_peaks(spark, odd).collect()} == expected


def test_early_use_retention(spark, odd, tables):
    subs = defaultdict(list)
    for r in tables["subscriptions"]:
        if r.account_id is not None:
            subs[r.account_id].append(r)
    starts = {a: min((r.start_date for r in rows if r.start_date), default=None) for a, rows in subs.items()}
    starts = {a: day for a, day in starts.items() if day and day <= AS_OF - 365 * DAY}
    kept = {
        a
        for a, day in starts.items()
        for r in subs[a]
        if r.start_date and r.start_date <= day + 365 * DAY and (r.end_date is None or r.end_date >= day + 365 * DAY)
    }
    owner = {r.subscription_id: r.account_id for r in tables["subscriptions"]}
    early = defaultdict(set)
    for r in tables["feature_usage"]:
        account, feature = owner.get(r.subscription_id), (r.feature_name or "").strip(" ").lower()
        if account in starts and feature and r.usage_date and 0 <= (r.usage_date - starts[account]).days < 30:
            early[feature].add(account)
    expected = {
        f: (len(a), len(a & kept), len(starts) - len(a), len(kept) - len(a & kept)) for f, a in early.items()
    }
    assert {r[0]: tuple(r[1:]) for r in jobs.early_use_retention(spark, odd).collect()} == expected


def test_reconciliation_explains_every_gap(spark, odd, medium):
    for folder in (odd, medium):
        rows = jobs.mart_reconciliation(spark, folder).collect()
        assert any(r.churn_timing for r in rows) and any(r.account_changes for r in rows)
        for r in rows:
            assert r.gap == r.churn_timing + r.account_changes + r.open_dropped, r
        mart = {r.month: r for r in jobs.mrr_over_time(spark, folder).collect()}
        assert {r.month: r.gap for r in rows} == {
            m: (r.ending_mrr or 0) - (r.starting_mrr or 0) - (r.net_new_mrr or 0) for m, r in mart.items()
        }


def test_reconciliation_when_open_subscriptions_drop_out(spark):
    """One subscription ends after the report's day, so the calendar goes on without the open one."""
    rows = [("S1", "A", dt.date(2024, 1, 5), None, Decimal(10)), ("S2", "B", dt.date(2024, 1, 5), dt.date(2024, 4, 2), Decimal(3))]
    report = accounting.mart_reconciliation(subscriptions(spark, rows), "2024-02-15").collect()
    assert [(r.month.month, r.open_dropped) for r in report] == [(1, 0), (2, 0), (3, -10), (4, 0)]
    assert all(r.gap == r.churn_timing + r.account_changes + r.open_dropped for r in report)


def subscriptions(spark, rows, **extra):
    """Subscriptions with the given id, account, start, end and amount; other columns are made up."""
    from ledgerline.schemas import SUBSCRIPTIONS

    names = ("subscription_id", "account_id", "start_date", "end_date", "mrr_amount")
    rows = [dict(zip(names, row)) | extra for row in rows]
    return spark.createDataFrame([[r.get(f.name) for f in SUBSCRIPTIONS] for r in rows], SUBSCRIPTIONS)


def deferred(spark, start, end, amount, frequency, as_of):
    rows = subscriptions(spark, [("S", "A", start, end, Decimal(amount))], billing_frequency=frequency)
    report = accounting.deferred_revenue_monthly(rows, as_of).orderBy("month").collect()
    return [(r.month.strftime("%y-%m"), float(r.billed), round(r.earned, 2), round(r.deferred, 2)) for r in report]


def test_monthly_terms_from_the_last_day_of_a_month(spark):
    # terms: 31 January, 29 February, 31 March, 30 April
    found = deferred(spark, dt.date(2024, 1, 31), None, 290, "monthly", dt.date(2024, 4, 30))
    first, second, third = 290 / 29, 290 / 31, 290 / 30
    assert found == [
        ("24-01", 290, round(first, 2), round(290 - first, 2)),
        ("24-02", 290, round(28 * first + second, 2), round(290 - second, 2)),
        ("24-03", 290, round(30 * second + third, 2), round(290 - third, 2)),
        ("24-04", 290, round(29 * third + 290 / 31, 2), round(290 - 290 / 31, 2)),
    ]


def test_annual_term_that_ends_early(spark):
    # a leap year of 366 days; the rest of the bill is earned on the last day
    found = deferred(spark, dt.date(2024, 1, 1), dt.date(2024, 2, 10), 30.5, " Annual ", dt.date(2024, 3, 5))
    assert found == [("24-01", 366, 31, 335), ("24-02", 0, 335, 0), ("24-03", 0, 0, 0)]


def test_all_bills_are_earned_in_the_end(spark, odd, tables):
    """Against a day-by-day version on a whole export."""
    billed, earned = Counter(), Counter()

    def later(day, months):
        months += day.month - 1
        year, month = day.year + months // 12, months % 12 + 1
        last = (dt.date(year + month // 12, month % 12 + 1, 1) - DAY).day
        return dt.date(year, month, min(day.day, last))

    for r in tables["subscriptions"]:
        if r.start_date is None or r.mrr_amount is None or (r.end_date and r.end_date < r.start_date):
            continue
        length = 12 if (r.billing_frequency or "").strip(" ").lower() == "annual" else 1
        last, k = min(r.end_date or AS_OF, AS_OF), 0
        while (begins := later(r.start_date, k * length)) <= last:
            k += 1
            until, bill = later(r.start_date, k * length), r.mrr_amount * length
            billed[begins.replace(day=1)] += bill
            day = begins
            while day < until and day <= last:
                days = (until - day).days if day == r.end_date else 1
                earned[day.replace(day=1)] += float(bill) * days / (until - begins).days
                day += DAY
    found = jobs.deferred_revenue_monthly(spark, odd).collect()
    assert {r.month: r.billed for r in found if r.billed} == {m: b for m, b in billed.items() if b}
    for r in found:
        assert r.earned == pytest.approx(earned[r.month], abs=0.01)
