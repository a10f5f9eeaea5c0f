"""Feature recommendations against a plain version, and their quality on later usage."""

from collections import defaultdict
from fractions import Fraction

from ledgerline import jobs
from ledgerline.plans.recommendations import feature_recommendations, recommendation_model
from ledgerline.sources.warehouse import Warehouse


def test_equals_plain_version(spark):
    uses = {"a": "pqr", "b": "pq", "c": "p", "d": "rs", "e": "qrst", "f": "pqrst"}
    used = spark.createDataFrame([(a, f) for a, fs in uses.items() for f in fs], "account_id string, feature string")
    found = defaultdict(list)
    for r in feature_recommendations(used, recommendation_model(used), k=3).orderBy("account_id", "position").collect():
        found[r.account_id].append((r.position, r.feature, round(r.score, 6)))

    def share(given, feature):
        holders = [fs for fs in uses.values() if given is None or given in fs]
        return Fraction(sum(feature in fs for fs in holders), len(holders))

    expected = {}
    for account, own in uses.items():
        scores = {f: sum(share(g, f) for g in [*own, None]) / (len(own) + 1) for f in "pqrst" if f not in own}
        best = sorted(scores, key=lambda f: (-scores[f], f))[:3]
        if best:
            expected[account] = [(n, f, round(float(scores[f]), 6)) for n, f in enumerate(best, 1)]
    assert found == expected


def test_recommended_features_are_taken_up(spark, medium, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "recommendation_test")
    jobs.store_recommendations(spark, medium, warehouse)
    quality = warehouse.read("mart", "feature_recommendation_quality").first()
    found = warehouse.read("mart", "feature_recommendations").collect()
    assert quality.recommended == len(found) > 1000
    assert quality.recommended_share >= 2 * quality.possible_share > 0
    accounts = defaultdict(list)
    for r in sorted(found, key=lambda r: r.position):
        accounts[r.account_id].append(r)
    for rows in accounts.values():
        assert [r.position for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 5
        assert [r.score for r in rows] == sorted((r.score for r in rows), reverse=True)
