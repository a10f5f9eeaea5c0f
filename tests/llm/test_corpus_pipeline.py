"""The stages of the corpus pipeline on made-up documents with nulls, empty texts and repeated rows."""

import random

import pytest

import corpus_pipeline

DOCS = "doc_id bigint, text string, lang string, source string"


def prose(seed):
    rng = random.Random(seed)
    common = "the of and to in is that it was for on with as his they at be this from have".split()
    rare = ["".join(rng.choices("aeionrtsl", k=6)) for _ in range(60)]
    return " ".join(rng.choice(common) if k % 2 else rng.choice(rare) for k in range(120))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    item = " ".join(prose(3).split()[20:60])
    spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def stage(spark, folder, name, rows):
    docs = spark.createDataFrame(rows, DOCS)
    found = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert found.columns[:4] == docs.columns
    return sorted((r.doc_id for r in found.collect()), key=lambda k: (k is None, k or 0))


def test_stages_keep_clean_documents_only(spark, folder):
    odd = [(8, None, None, None), (9, "", "en", "a")]
    clean = [(k, prose(k), "en", "ab"[k % 2]) for k in (1, 2, 3)]
    assert stage(spark, folder, "quality rules", [*clean, *odd, (4, "BUY NOW!! " * 50, "en", "a")]) == [1, 2, 3]
    copies = [(5, prose(1), "en", "b"), (6, prose(2) + " end", "en", "b"), clean[0]]
    assert stage(spark, folder, "near duplicates", [*clean, *copies, *odd]) == [1, 2, 3, 8, 9]
    assert stage(spark, folder, "benchmark passages", [*clean, *odd]) == [1, 2, 8, 9]
    assert set(stage(spark, folder, "source mix", clean)) <= {1, 2, 3}
    assert stage(spark, folder, "shards", [*clean, *odd, clean[0]]) == [1, 1, 2, 3, 8, 9]


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_an_empty_table(spark, folder, name):
    assert stage(spark, folder, name, []) == []
