"""Corpus jobs on whole exports, against plain Python versions and held-out labels."""

import re
from collections import Counter, defaultdict

import pytest

from ledgerline.llm import corpus_jobs

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


@pytest.fixture(scope="module")
def texts(spark, small):
    return {r.doc_id: r.text or "" for r in corpus_jobs.read_table(spark, small, "documents").collect()}


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def runs(words, length):
    return [tuple(words[k : k + length]) for k in range(len(words) - length + 1)]


def test_quality_facts(spark, small, texts):
    found = corpus_jobs.quality_rules(spark, small).collect()
    assert len(found) == len(texts)
    for r in found:
        text = texts[r.doc_id]
        words, lines = words_of(text), [line for line in text.split("\n") if words_of(line)]
        windows = runs(words, 8)
        often = Counter(windows)
        repeated = {k + n for k, w in enumerate(windows) if often[w] > 1 for n in range(8)}
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r.n_repeat_words == len(repeated)
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.base_failed and r.kept)


def test_license_phrases(spark, small, texts):
    found = corpus_jobs.license_notices(spark, small).collect()
    assert len(found) == len(texts)
    for r in found:
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), texts[r.doc_id])
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [
            (k, label)
            for phrase, label in PHRASES.items()
            for k, run in enumerate(runs(words, len(phrase.split())))
            if run == tuple(phrase.split())
        ]
        starts = [k for k, _ in places]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == (min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(","))


def test_near_duplicates_equal_components_of_all_pairs(spark, small, texts):
    bags = {k: Counter(runs(words_of(t), 5)) for k, t in texts.items() if len(words_of(t)) >= 5}
    holders = defaultdict(set)
    for k, bag in bags.items():
        for run in bag:
            holders[run].add(k)
    parent = {k: k for k in texts}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for k, bag in bags.items():
        for other in set().union(*(holders[run] for run in bag)):
            if other > k and (bag & bags[other]).total() >= 0.8 * (bag | bags[other]).total():
                a, b = sorted((root(k), root(other)))
                parent[b] = a
    found = {r.doc_id: r.class_id for r in corpus_jobs.near_duplicates(spark, small).collect()}
    assert found.keys() == texts.keys()
    assert {k: found[k] for k in bags} == {k: root(k) for k in bags}
    assert len({root(k) for k in bags}) < len(bags)


def test_mix_comes_near_its_targets(spark, small, texts):
    found = corpus_jobs.source_mix(spark, small).collect()
    taken, size, target = Counter(), Counter(), {}
    for r in found:
        assert r["size"] == len(words_of(texts[r.doc_id])) and 0 <= r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
        size[r.source] += r["size"]
        target[r.source] = r.target
    assert all(r.source_size == size[r.source] for r in found)
    assert abs(sum(target.values()) - sum(size.values())) < 1
    assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] + 10 for s in target)


def test_languages_of_held_out_documents(spark, medium):
    known = {r.doc_id: r.lang for r in corpus_jobs.read_table(spark, medium, "documents").collect()}
    held = [r for r in corpus_jobs.languages(spark, medium).collect() if r.held_out and known[r.doc_id]]
    right = sum(r.lang_pred == known[r.doc_id] for r in held)
    assert len(held) > 100 and right >= 0.95 * len(held)


def test_quality_of_held_out_documents(spark, medium):
    labels = {r.doc_id: r.quality for r in corpus_jobs.read_table(spark, medium, "labels").collect()}
    held = [r for r in corpus_jobs.quality_scores(spark, medium).collect() if r.held_out and labels.get(r.doc_id) is not None]
    good, bad = ([r.score for r in held if labels[r.doc_id] == value] for value in (1, 0))
    assert good and bad
    wins = sum((a > b) + (a == b) / 2 for a in good for b in bad)
    assert wins >= 0.9 * len(good) * len(bad)
