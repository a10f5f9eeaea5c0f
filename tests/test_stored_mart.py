"""The stored mart as its readers see it."""

from ledgerline import jobs


def test_stored_mart_comes_back_whole_and_in_order(spark, odd):
    expected = sorted(map(tuple, jobs.mrr_over_time(spark, odd).collect()))
    assert len(expected) > 12
    assert [tuple(r) for r in jobs.mart_ordered(spark, odd).collect()] == expected
    assert [tuple(r) for r in jobs.mart_first_months(spark, odd, n=5).collect()] == expected[:5]
    assert len(jobs.mart_first_months(spark, odd, n=10_000).collect()) == len(expected)
