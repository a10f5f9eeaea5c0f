"""Repeated passages against a brute-force parse of small, made-up texts."""

import random

import pytest

from ledgerline.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id bigint, text string"


def brute_force(rows, length):
    words = {k: (text or "").encode().split() for k, text in rows}
    first = {}
    for k in sorted(words):
        for i in range(len(words[k]) - length + 1):
            first.setdefault(tuple(words[k][i : i + length]), k)
    out = {}
    for k, own in words.items():
        gone = set()
        for i in range(len(own) - length + 1):
            if first[tuple(own[i : i + length])] < k:
                gone.update(range(i, i + length))
        out[k] = (len(own), len(gone), b" ".join(w for i, w in enumerate(own) if i not in gone).decode())
    return out


def parse(spark, rows, length=13):
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), length).collect()
    assert len(found) == len(rows)
    return {r.doc_id: r for r in found}


@pytest.mark.parametrize("length", [1, 4, 13])
def test_equals_brute_force(spark, length):
    rng = random.Random(length)
    passages = [[rng.choice("abcdefgh") for _ in range(rng.randint(3, 40))] for _ in range(12)]
    rows = []
    for k in range(120):
        words = [w for _ in range(rng.randint(0, 5)) for w in rng.choice(passages)]
        words += [str(rng.randrange(9999)) for _ in range(rng.randint(0, 20))]
        rows.append((k * 7 % 1009, rng.choice([" ", "\n", " \t"]).join(words)))
    found = parse(spark, rows, length)
    assert {k: (r.n_words, r.n_removed, r.kept_text) for k, r in found.items()} == brute_force(rows, length)
    for r in found.values():
        ends = [f.start + f.length for f in r.factors]
        assert sum(f.length for f in r.factors) == r.n_removed
        assert all(b.start >= a for a, b in zip(ends, r.factors[1:]))
        assert all(f.reference < r.doc_id for f in r.factors)


def test_odd_rows(spark):
    long_text = " ".join(str(i) for i in range(60_000))
    rows = [(3, None), (4, ""), (5, " \n"), (1, "é " * 20), (2, "é " * 20), (9, long_text), (8, long_text), (6, "a b c")]
    found = parse(spark, rows)
    expected = brute_force(rows, 13)
    assert {k: (r.n_words, r.n_removed, r.kept_text) for k, r in found.items()} == expected
    assert expected[9][1] == 60_000 and expected[2][1] == 20


def test_missing_and_repeated_ids_and_extra_columns(spark):
    text = " ".join("abcdefghijklmnop")
    rows = [(None, text, 1), (7, text, 2), (7, text, 3), (None, text, 4)]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string, block int")).collect()
    assert sorted((r.doc_id or -1, r.n_removed) for r in found) == [(-1, 16), (-1, 16), (7, 0), (7, 0)]


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
