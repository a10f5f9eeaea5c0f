"""Salted joins give the same answer as an unsalted join and a brute-force check."""

import datetime as dt

from ledgerline.plans.churn import churn_event_checks

D = dt.date


def brute_force_still_subscribed(events, subs):
    out = set()
    for event_id, account, churned in events:
        if account is None or churned is None:
            continue
        for sub_account, start, end in subs:
            if sub_account == account and start is not None and start <= churned and (end is None or end > churned):
                out.add(event_id)
    return out


def test_hot_account_checks_match_brute_force(spark):
    # Made-up rows: account A-1 owns most subscriptions; some events have NULL
    # accounts or dates, one account is unknown.
    subs = [("A-1", D(2024, 1, 1) + dt.timedelta(days=3 * i), D(2024, 1, 20) + dt.timedelta(days=3 * i)) for i in range(300)]
    subs += [("A-2", D(2024, 5, 1), None), ("A-2", None, D(2024, 6, 1)), (None, D(2024, 1, 1), None)]
    events = [
        ("CE-1", "A-1", D(2024, 2, 10)),
        ("CE-2", "A-1", D(2030, 1, 1)),
        ("CE-3", "A-2", D(2024, 4, 30)),
        ("CE-4", "A-2", D(2024, 5, 1)),
        ("CE-5", None, D(2024, 5, 1)),
        ("CE-6", "A-1", None),
        ("CE-7", "A-9", D(2024, 5, 1)),
    ]
    sub_rows = [(f"S-{i}", a, s, e) for i, (a, s, e) in enumerate(subs)]
    subs_df = spark.createDataFrame(sub_rows, "subscription_id string, account_id string, start_date date, end_date date")
    events_df = spark.createDataFrame(events, "churn_event_id string, account_id string, churn_date date")
    accounts_df = spark.createDataFrame(
        [("A-1", D(2023, 1, 1)), ("A-2", D(2024, 6, 1))], "account_id string, signup_date date"
    )
    results = {}
    for salts in (1, 7, 16):
        rows = churn_event_checks(events_df, accounts_df, subs_df, salts=salts).collect()
        results[salts] = sorted((r.churn_event_id, r.issue) for r in rows)
    assert results[1] == results[7] == results[16]
    still = {e for e, issue in results[16] if issue == "still_subscribed"}
    assert still == brute_force_still_subscribed(events, subs)
    issues = set(results[16])
    assert ("CE-7", "unknown_account") in issues
    assert ("CE-5", "unknown_account") in issues
    assert ("CE-6", "missing_date") in issues
    assert ("CE-3", "before_signup") in issues
