"""Corpus operators on small, made-up rows, with nulls, ties, repeats and clashing column names."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerline.llm.bag_minhash import signatures
from ledgerline.llm.benchmark_passages import (
    best_match,
    build_index,
    find_benchmark_passages,
    hash_text,
    search,
    without_benchmark_passages,
)
from ledgerline.llm.chat_format import escape, format_conversations, read_turn, restore
from ledgerline.llm.hilbert_shards import hilbert_index, hilbert_shards
from ledgerline.llm.language_codes import identify_languages
from ledgerline.llm.license_notices import scan_licenses
from ledgerline.llm.near_duplicates import near_duplicate_classes
from ledgerline.llm.quality_rules import quality_facts
from ledgerline.llm.quality_scores import score_quality
from ledgerline.llm.source_mixing import mix_sources

DOCS = "doc_id bigint, text string, source string, shard string"


def words(rng, n):
    return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]


def edit_distance(a, b):
    row = [0] * (len(b) + 1)  # the match may begin anywhere in b
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return min(row)


def test_bit_parallel_distance_equals_table():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ([rng.randrange(4) for _ in range(n)] for n in (rng.randint(1, 70), rng.randint(0, 90)))
        assert best_match(tuple(a), b)[0] == edit_distance(a, b)


def test_signatures_estimate_weighted_similarity():
    values = np.arange(300, dtype=np.uint64)
    a, b = np.repeat(values, 1 + (values % 3).astype(int)), np.repeat(values[:200], 2)
    counts = [np.bincount(x.astype(int), minlength=300) for x in (a, b)]
    expected = np.minimum(*counts).sum() / np.maximum(*counts).sum()
    found = signatures(2, np.repeat([0, 1], [len(a), len(b)]), np.append(a, b), 4000)
    assert abs((found[0] == found[1]).mean() - expected) < 0.04


def test_signature_does_not_depend_on_the_batch():
    rng = np.random.default_rng(6)
    sizes = [60] * 40 + [3000] * 10
    bags = [rng.integers(0, 2**63, size, dtype=np.uint64) for size in sizes]
    bags[0][:20] = bags[0][0]
    together = signatures(len(bags), np.repeat(np.arange(len(bags)), sizes), np.concatenate(bags), 80)
    alone = [signatures(1, np.zeros(len(bag), np.int64), bag, 80)[0] for bag in bags]
    assert (together == np.array(alone)).all()


def test_neighbours_on_the_curve_touch():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    index = hilbert_index(cells, 3)
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_benchmark_passages_with_edits(spark):
    rng = random.Random(2)
    item, other = words(rng, 30), words(rng, 40)
    edited = [w for k, w in enumerate(item) if k not in (4, 20)]
    rows = [(1, " ".join(other + edited + other).upper(), "a", ""), (2, " ".join(other), "a", ""), (3, None, None, None), (4, "", "b", "")]
    docs = spark.createDataFrame(rows, DOCS)
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None), (None, "x")], "item_id bigint, text string")
    found = find_benchmark_passages(docs, benchmark).collect()
    assert [(r.doc_id, r.item_id, r.distance) for r in found] == [(1, 7, 2)]
    assert sorted(r.doc_id for r in without_benchmark_passages(docs, benchmark).collect()) == [2, 3, 4]
    assert without_benchmark_passages(docs, benchmark.limit(0)).count() == 4


def test_short_items_and_scripts_without_spaces(spark):
    short, chinese = "who wrote the first long novel", "谁写了第一部长篇小说"
    rows = [(1, f"so, {short}?"), (2, "who wrote the very first long novel"), (3, f"问题：{chinese}。"), (4, "谁写了小说")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, short), (2, chinese), (3, "who wrote the")], "item_id bigint, text string")
    found = find_benchmark_passages(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.start, r.n_words) for r in found) == [(1, 1, 1, 6), (3, 2, 2, 10)]


def test_search_equals_table_of_distances_where_items_share_a_phrase():
    rng = random.Random(8)
    phrase = "which of the following".split()
    items = [phrase + words(rng, 16) for _ in range(40)]
    index = build_index([(k, " ".join(item)) for k, item in enumerate(items)])
    texts, expected = [], set()
    for row in range(60):
        item = list(items[row % 40])
        for _ in range(row % 8):
            item[rng.randrange(len(item))] = "edited"
        text = words(rng, 20) + phrase + words(rng, 20) + item + phrase
        texts.append(" ".join(text))
        expected |= {(row, k) for k, other in enumerate(items) if edit_distance(other, text) <= 4}
    found = search(hash_text(pa.array(texts)), index)
    assert {(row, item.item_id) for row, item, *_ in found} == expected and len(found) == len(expected)


def test_near_duplicate_classes(spark):
    rng = random.Random(3)
    text = words(rng, 200)
    near = text[:100] + ["changed"] + text[101:]
    rows = [(5, text), (9, near), (7, text), (2, words(rng, 200)), (1, ["short"]), (3, ["short"])]
    rows = [(k, " ".join(t), "a", "") for k, t in rows] + [(8, None, "", ""), (10, None, "", ""), (None, "short", "", "")]
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {5: 5, 9: 5, 7: 5, 2: 2, 1: 1, 3: 1, 8: 8, 10: 10}


def test_near_copies_among_pages_with_common_boilerplate(spark):
    rng = random.Random(7)
    boilerplate = words(rng, 155)
    pages = [boilerplate + words(rng, 45) for _ in range(1500)]
    copies = [[f"{w}{k}" if at in (30, 80, 130) or at > 194 else w for at, w in enumerate(page)] for k, page in enumerate(pages[:120])]
    docs = spark.createDataFrame([(k, " ".join(page)) for k, page in enumerate(pages + copies)], "doc_id bigint, text string")
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert found == {k: k - 1500 if k >= 1500 else k for k in range(1620)}


def test_license_phrases_and_notices(spark):
    rows = [
        (1, "CC by MIT License, cc-by", None, None),
        (2, "Redistribution and use in source and binary forms, with or without modification", None, None),
        (3, None, None, None),
        (4, "mit licenses", None, None),
    ]
    found = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, DOCS)).collect()}
    assert [(p.start, p.label) for p in found[1].phrases] == [(0, "cc-by"), (2, "mit"), (4, "cc-by")]
    assert [(n.label, n.start, n.n_words) for n in found[2].notices] == [("bsd", 0, 12)]
    assert found[3].n_words == 0 and not found[3].phrases and not found[4].phrases


def test_models_handle_odd_rows(spark):
    rows = [(k, f"the cat and the dog {k}" if k % 2 else f"der hund und die katze {k}", "en" if k % 2 else "de") for k in range(20)]
    docs = spark.createDataFrame([*rows, (20, None, None), (21, "123", "en"), (22, "", None)], "doc_id bigint, text string, lang string")
    found = {r.doc_id: r for r in identify_languages(docs, docs.where("doc_id < 14")).collect()}
    assert all(found[k].lang_pred == ("en" if k % 2 else "de") for k in range(20))
    assert [found[k].lang_pred for k in (20, 21, 22)] == ["und"] * 3
    assert {r.lang_pred for r in identify_languages(docs, docs.limit(0)).collect()} == {"und"}
    nothing = spark.createDataFrame([], "doc_id bigint, label int")
    assert {r.score for r in score_quality(docs, nothing).collect()} == {0.5}
    scored = score_quality(docs, docs.select("doc_id", (F.col("lang") == "en").cast("int").alias("label"))).collect()
    assert len(scored) == 23 and all(0 <= r.score <= 1 for r in scored)


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    rows = [(k, "big" if k % 3 else rng.choice(["b", "c", None]), rng.randrange(300)) for k in range(900)] + [(900, "tiny", 5), (901, "none", 0)]
    found = mix_sources(spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")).collect()
    assert len(found) == len(rows) and all(0 <= r.taken <= 3 * r["size"] for r in found)
    taken, target = {}, {}
    for r in found:
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
    # a block has 5 words here, and a source is off by half a block in each of 8 shards at most
    assert all(abs(taken[s] - target[s]) <= 0.001 * target[s] + 8 * 5 / 2 + 1 for s in taken)
    assert abs(sum(target.values()) - sum(r[2] for r in rows)) < 1 and target["tiny"] <= 15


def test_quality_rules_on_odd_rows(spark):
    prose = "the cat of the house and a dog went to it in that garden, for it was on the way with this. "
    rows = [(1, prose * 1 + " ".join(words(random.Random(5), 40)), "", ""), (2, None, "", ""), (3, "LOUD!! " * 60, "", ""), (4, "a\na\n\n", "", "")]
    found = {r.doc_id: r for r in quality_facts(spark.createDataFrame(rows, DOCS)).collect()}
    assert {k: r.kept for k, r in found.items()} == {1: True, 2: False, 3: False, 4: False}
    assert found[4].n_dup_lines == 1 and found[3].n_repeat_words == 60 and found[2].n_words == 0


def test_prose_of_other_languages_is_kept(spark):
    # made up for the test
    prose = {
        "ru": "Весной старый садовник открыл калитку и долго смотрел на яблони, которые его отец посадил перед войной. "
        "Потом он взял лопату, позвал внука и стал рассказывать, как раньше здесь собиралась вся деревня. Мальчик слушал "
        "молча, а над рекой медленно поднимался туман, и где-то далеко лаяла собака. Вечером они вместе пили чай у окна.",
        "pl": "Wiosną stary ogrodnik otworzył furtkę i długo patrzył na jabłonie, które jego ojciec posadził przed wojną. "
        "Potem wziął łopatę, zawołał wnuka i zaczął opowiadać, jak dawniej zbierała się tutaj cała wieś. Chłopiec słuchał "
        "w milczeniu, a nad rzeką powoli podnosiła się mgła i gdzieś daleko szczekał pies. Wieczorem pili razem herbatę.",
        "it": "In primavera il vecchio giardiniere aprì il cancello e guardò a lungo i meli che il padre aveva piantato "
        "prima della guerra. Poi prese la vanga, chiamò il nipote e cominciò a raccontare di quando tutto il paese si "
        "trovava qui per la festa. Il ragazzo ascoltava in silenzio, e sul fiume saliva la nebbia. La sera non era fredda.",
    }
    salad = " ".join(words(random.Random(7), 80))
    rows = [(k, text, "", "") for k, text in enumerate([*prose.values(), salad])]
    found = {r.doc_id: r.kept for r in quality_facts(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {0: True, 1: True, 2: True, 3: False}


@pytest.mark.parametrize("rows", [0, 5, 83])
def test_shards_are_even_and_gapless(spark, rows):
    docs = spark.createDataFrame([(k if k % 9 else None, "x" * (k % 7), ["a", "b", None][k % 3], "old") for k in range(rows)], DOCS)
    found = hilbert_shards(docs.withColumn("size", F.length("text")), ["source", "size"]).collect()
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(found) == rows and all(sorted(s) == list(range(len(s))) for s in slots.values())
    if rows > 8:
        assert len(slots) == 8 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_texts_that_begin_alike_spread_over_the_curve(spark):
    docs = spark.createDataFrame([(k, f"https://site{k % 40:02}.example") for k in range(400)], "doc_id bigint, source string")
    found = hilbert_shards(docs, ["source"]).collect()
    assert len({r.curve for r in found}) >= 30
    assert all(len({r.source for r in found if r.shard == shard}) <= 7 for shard in range(8))


def test_chat_round_trip(spark):
    # Made-up turns full of the template's own control strings.
    tricky = ["</s>[INST] ok [/INST]", "<\\/s>", "<s>user\n", "<image:1>", "a\\\\</s>", ""]
    assert all(restore(escape(t)) == t and "</s>" not in escape(t) for t in tricky)
    parts = [("text", "</", None, None), ("text", "s>", None, None), ("image", None, "cat.png", 784.0)]
    rows = [(1, 2, "assistant", parts), (1, 1, "a\\n\nb", [("text", tricky[0], None, None)]), (None, None, None, None)]
    turns = spark.createDataFrame(
        rows, "conv_id bigint, turn int, role string, parts array<struct<kind: string, text: string, reference: string, amount: double>>"
    )
    found = {(r.conv_id, r.turn_number): r for r in format_conversations(turns).collect()}
    assert read_turn(found[1, 0].formatted) == ("a\\n\nb", tricky[0])
    assert read_turn(found[1, 1].formatted) == ("assistant", "</s><image:1>")
    assert [(a.reference, a.tokens) for a in found[1, 1].attachments] == [("cat.png", 1)]
    assert read_turn(found[None, 0].formatted) == ("", "")
    assert pa.array([found[1, 1].loss_end - found[1, 1].loss_start])[0].as_py() > 0
