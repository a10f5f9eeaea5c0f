"""Text normalisation jobs and dense ids against brute-force Python versions."""

import datetime as dt
import os
import re
import unicodedata
from collections import Counter, defaultdict

from ledgerline.operators.keys import with_dense_ids
from ledgerline.plans.churn import churn_feedback_terms
from ledgerline.plans.quality import duplicate_account_names
from ledgerline.schemas import ACCOUNTS, CHURN_EVENTS

from .helpers import assert_same_rows, duckdb_rows

WORD = re.compile(r"[^\W_]+", re.UNICODE)


def python_terms(text):
    folded = unicodedata.normalize("NFKC", text).casefold()
    return ["".join(ch for ch in m) for m in WORD.findall(folded)]


def python_feedback_terms(rows):
    docs, occ = Counter(), Counter()
    for event_id, reason, text in rows:
        if text is None:
            continue
        key_reason = reason.strip().lower() if reason and reason.strip() else None
        terms = python_terms(text)
        for t in set(terms):
            docs[(key_reason, t)] += 1
        for t in terms:
            occ[(key_reason, t)] += 1
    return [(r, t, docs[(r, t)], occ[(r, t)]) for (r, t) in docs]


def test_feedback_terms_small(spark):
    # Made-up feedback texts for the test.
    rows = [
        ("CE-1", "Pricing ", 'Too "costly",\nleaving NOW', None),
        ("CE-2", "pricing", "too costly; ﬁne print", None),
        ("CE-3", None, "Straße STRASSE straße", None),
        ("CE-4", "  ", "価格が高い 価格", None),
        ("CE-5", "features", None, None),
        ("CE-6", "features", "Ｆｕｌｌ－width ① 😀 emoji", None),
    ]
    full = [
        (cid, "A-1", dt.date(2024, 1, 1), reason, None, None, None, None, text)
        for cid, reason, text, _ in rows
    ]
    df = spark.createDataFrame(full, CHURN_EVENTS)
    expected = python_feedback_terms([(r[0], r[1], r[2]) for r in rows])
    got = [tuple(r) for r in churn_feedback_terms(df).collect()]
    assert_same_rows(got, expected, "feedback terms")


def test_feedback_terms_on_odd_export(spark, odd):
    rows = duckdb_rows(odd, "SELECT churn_event_id, reason_code, feedback_text FROM churn_events")
    df = spark.read.parquet(os.path.join(odd, "churn_events.parquet"))
    got = [tuple(r) for r in churn_feedback_terms(df).collect()]
    assert_same_rows(got, python_feedback_terms(rows), "feedback terms odd")


def python_duplicate_names(rows):
    groups = defaultdict(list)
    for account_id, name in rows:
        if name is None:
            continue
        norm = " ".join(unicodedata.normalize("NFKC", name).casefold().split())
        if norm:
            groups[norm].append(account_id)
    return [(n, len(ids), tuple(sorted(ids))) for n, ids in groups.items() if len(ids) >= 2]


def test_duplicate_account_names(spark, odd):
    # Made-up company names for the test.
    names = [
        ("A-3", "Acme  Corp"),
        ("A-1", " ACME corp "),
        ("A-2", "ａｃｍｅ corp"),
        ("A-4", "Acmé Corp"),
        ("A-5", None),
        ("A-6", "   "),
        ("A-7", "Größe GmbH"),
        ("A-8", "GRÖSSE gmbh"),
        ("A-9", "Solo Ltd"),
    ]
    full = [(a, n, None, None, None, None, None, None, None, None) for a, n in names]
    got = [tuple(r) for r in duplicate_account_names(spark.createDataFrame(full, ACCOUNTS)).collect()]
    assert_same_rows(got, python_duplicate_names(names), "duplicate names")
    rows = duckdb_rows(odd, "SELECT account_id, account_name FROM accounts")
    df = spark.read.parquet(os.path.join(odd, "accounts.parquet"))
    got = [tuple(r) for r in duplicate_account_names(df).collect()]
    assert_same_rows(got, python_duplicate_names(rows), "duplicate names odd")


def test_dense_ids_are_a_bijection(spark, odd):
    usage = spark.read.parquet(os.path.join(odd, "feature_usage.parquet")).repartition(7)
    n = usage.count()
    numbered = with_dense_ids(usage, start=5)
    rows = numbered.collect()
    ids = sorted(r.id for r in rows)
    assert ids == list(range(5, 5 + n))
    # Every input row, repeats included, appears exactly once.
    assert Counter(tuple(r)[1:] for r in rows) == Counter(tuple(r) for r in usage.collect())
