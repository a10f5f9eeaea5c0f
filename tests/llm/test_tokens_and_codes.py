"""Token files, aligned tokenizers and vector codes, against plain versions of the same."""

import hashlib
import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerline.llm import corpus_jobs
from ledgerline.llm.token_alignment import align_tokenizers
from ledgerline.llm.token_files import read_token_files, write_token_files
from ledgerline.llm.vector_codes import compress_vectors

#: Made-up texts with odd characters, white space and a tokenizer's own control string.
ODD_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces \n\t and　wide ones ",
    "naïve 🙂🙂 漢字 жук's",
    "a <|endoftext|> b",
    "▁under <0x41> <s>",
    "x" * 3000,
    "same text",
    "same text",
    "é \x00 \x1c end",
]


def test_token_files_round_trip(spark, scratch):
    definition = corpus_jobs.tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_buffer(definition)
    rows = [(k * 3, t) for k, t in enumerate(ODD_TEXTS)] + [(3, "again"), (None, "no id")]
    docs = spark.createDataFrame(rows[::-1], "doc_id bigint, text string")
    folder = os.path.join(scratch, "token-files")
    write_token_files(docs, folder, definition, end_id=2)
    found = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    expected = Counter((k, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids + [2])) for k, t in rows)
    assert Counter((r.doc_id, tuple(r.ids)) for r in found) == expected
    assert [r.doc_id for r in found] == sorted((k for k, _ in rows), key=lambda k: -1 if k is None else k)
    before = 0
    for r in found:
        assert r.start == before
        before += len(r.ids)
    some = read_token_files(spark, folder, [9, 12, 10_000]).collect()
    assert sorted(some) == [r for r in found if r.doc_id in (9, 12)]


def test_token_files_of_an_empty_table(spark, scratch):
    folder = os.path.join(scratch, "no-token-files")
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    write_token_files(docs, folder, corpus_jobs.tokenizer_file("byte_bpe_50k.json"), end_id=2)
    assert read_token_files(spark, folder).count() == 0


def test_token_files_job(spark, small):
    tokenizer = Tokenizer.from_buffer(corpus_jobs.tokenizer_file("byte_bpe_50k.json"))
    start = 0
    found = {r.doc_id: r for r in corpus_jobs.token_files(spark, small).collect()}
    for doc in corpus_jobs.read_table(spark, small, "documents").orderBy("doc_id").collect():
        ids = tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [2]
        checksum = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert tuple(found.pop(doc.doc_id)) == (doc.doc_id, start, len(ids), checksum)
        start += len(ids)
    assert not found


def quantised(rows, parts=16, entries=64, rounds=2):
    """Codes, errors and codebooks by comparing every vector with every entry."""
    kept = [(i, label, v) for i, label, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: r[0])
    width = len(kept[0][2]) // parts
    numbers = [[math.floor(256 * x) for x in v] for _, _, v in kept]
    cut = [[tuple(v[p * width : (p + 1) * width]) for v in numbers] for p in range(parts)]
    books = [column[:entries] for column in cut]

    def nearest(book, part):
        return min((sum((a - b) ** 2 for a, b in zip(entry, part)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, column in enumerate(cut):
            members = defaultdict(list)
            for part in column:
                members[nearest(books[p], part)[1]].append(part)
            books[p] = [
                tuple(sum(x) // len(members[k]) for x in zip(*members[k])) if k in members else entry
                for k, entry in enumerate(books[p])
            ]
    found, totals = {}, Counter()
    for row, (i, label, _) in enumerate(kept):
        best = [nearest(books[p], cut[p][row]) for p in range(parts)]
        found[i] = ("".join(f"{k:02x}" for _, k in best), sum(d for d, _ in best), label)
        totals[label] += found[i][1]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return {i: (code, error, totals[label], digest) for i, (code, error, label) in found.items()}


def as_dict(df):
    return {r.vec_id: (r.code, r.error, r.label_error, r.codebooks_sha256) for r in df.collect()}


@pytest.mark.parametrize("export", ["small", "odd"])
def test_vector_codes_job(spark, request, export):
    folder = request.getfixturevalue(export)
    rows = corpus_jobs.read_table(spark, folder, "embeddings").select("vec_id", "label", "embedding").collect()
    assert as_dict(corpus_jobs.vector_codes(spark, folder)) == quantised(rows)


def test_vector_codes_of_odd_rows(spark):
    """Few vectors, equal ones, missing labels and components, and a clashing column name."""
    inf, nan = math.inf, math.nan
    vectors = [[0.5, -0.1, 3.0, 0.0], [0.5, -0.1, 3.0, 0.0], None, [1.0, None, 0.0, 0.0], [inf, 0.0, 0.0, 0.0]]
    vectors += [[nan, 0.0, 0.0, 0.0], [-0.001, 0.0, 9.0, 0.25], []]
    rows = [(k, None if k % 2 else "a", v) for k, v in enumerate(vectors)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id bigint, label string, embedding array<double>, code int")
    found = as_dict(compress_vectors(df, parts=2, entries=3))
    assert found == quantised(rows[:-1], parts=2, entries=3)
    assert compress_vectors(df.where("false")).count() == 0
    with pytest.raises(ValueError, match="beyond"):
        compress_vectors(spark.createDataFrame([(1, None, [1e30] * 16)], "vec_id bigint, label string, embedding array<double>"))


PLAIN = [*range(33, 127), *range(161, 173), *range(174, 256)]
#: The usual characters that stand for bytes in byte-level vocabularies.
BYTES = {chr(b): b for b in PLAIN} | {chr(256 + k): b for k, b in enumerate(sorted({*range(256)} - {*PLAIN}))}


def spelled(token):
    return bytes(BYTES[c] for c in token)


def aligned(texts):
    """Tokens of whole texts, compared pair by pair."""
    a = Tokenizer.from_buffer(corpus_jobs.tokenizer_file("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_proto=corpus_jobs.tokenizer_file("piece_bpe_32k.model"))
    found = {}
    for key, text in texts.items():
        found[key] = [], [], [], []
        if not text:
            continue
        ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        names = [[a.id_to_token(k) for k in ids[0]], [b.id_to_piece(k) for k in ids[1]]]
        parts = [spelled(n) for n in names[0]], [
            bytes([int(n[3:5], 16)]) if b.is_byte(k) else n.replace("▁", " ").encode() for k, n in zip(ids[1], names[1])
        ]
        if any(b"".join(p) != (" " + text).encode() for p in parts):
            continue
        ends = [np.cumsum([len(x) for x in p]).tolist() for p in parts]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        places = [np.searchsorted(es, [0, *cuts], "right") for es in ends]
        groups = [
            "|".join(",".join(map(str, i[at[g] : at[g + 1]])) for i, at in zip(ids, places)) for g in range(len(cuts))
        ]
        links, k = [], 0
        for i, end, part in zip(ids[0], ends[0], parts[0]):
            begin = end - len(part)
            while ends[1][k] <= begin:
                k += 1
            j = k
            while j < len(ends[1]) and ends[1][j] - len(parts[1][j]) < end:
                links.append((i, ids[1][j]))
                j += 1
        found[key] = ids[0], ids[1], groups, links
    count = Counter(pair for *_, links in found.values() for pair in set(links))
    most = Counter()
    for (i, _), n in count.items():
        most[i] = max(most[i], n)
    return {
        key: (
            len(x),
            len(y),
            len(groups),
            len(links),
            sum(count[p] == most[p[0]] for p in links),
            sum(count[p] for p in links),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if x else "",
        )
        for key, (x, y, groups, links) in found.items()
    }


def test_token_alignment_of_odd_texts(spark):
    generator = np.random.default_rng(5)
    parts = ["a", "Be", " ", "  ", "\n", "é", "р", "漢", "🙂", "🇩🇪", "'s", "17", "▁", "　", "\t", ".", "</s>", "<0x41>", "ing"]
    texts = ODD_TEXTS + ["".join(generator.choice(parts, size=n)) for n in generator.integers(1, 30, 400)]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id bigint, text string, n_a int")
    files = corpus_jobs.tokenizer_file("byte_bpe_50k.json"), corpus_jobs.tokenizer_file("piece_bpe_32k.model")
    found = {r[0]: tuple(r[1:]) for r in align_tokenizers(docs, *files).collect()}
    assert found == aligned(dict(enumerate(texts)))
    assert align_tokenizers(docs.where("false"), *files).count() == 0


def test_token_alignment_job(spark, small):
    texts = {r.doc_id: r.text for r in corpus_jobs.read_table(spark, small, "documents").collect()}
    found = {r[0]: tuple(r[1:]) for r in corpus_jobs.token_alignment(spark, small).collect()}
    assert found == aligned(texts)
