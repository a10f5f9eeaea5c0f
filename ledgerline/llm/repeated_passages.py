"""Removal of passages that an earlier document already holds.

Each document is parsed relative to the text of all documents with a smaller
id, as a Lempel-Ziv coder would: from left to right into copied factors and
literal words. A copied factor has at least ``min_words`` words, all of its
phrases of that length being found in the same earlier document. Where a factor
ends, the phrases across its end are looked up as well, so no repeated phrase
hides behind a boundary. Copied factors are the duplicate spans.

The reference text is indexed in parts that no single task or machine needs to
hold together:

1. Documents are dealt into blocks, whose number and size both grow with the
   square root of the text, so that the messages between blocks and index parts
   grow in proportion to the text.
2. Every phrase has an anchor, the smallest hash of the short word runs inside
   it. Equal phrases have equal anchors, and neighbours share theirs. A block
   sends each anchor once, to the index part that owns its hash range, and
   learns which anchors occur in two documents or more.
3. Only phrases with such an anchor are indexed, under 96 bits of hash, with
   the smallest id of their documents. Blocks get back those that repeat.
4. Blocks parse their documents against these answers.

A phrase that a third of all documents share costs one entry a block.
"""

from __future__ import annotations

import math
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.word_arrays import hash_words, rolling, run_starts, sliding_minimum, text_bytes

#: Words of an anchor; shorter ones are shared by chance, longer ones are more numerous.
ANCHOR_WORDS = 5
#: Block size in bytes is this times the square root of all bytes.
BLOCK_FACTOR = 64
#: Stands for a missing document id, which no other document follows.
NO_ID = np.iinfo(np.int64).max

ANCHORS = "part int, block int, anchors binary, repeated binary"
PHRASES = "part int, block int, phrases binary, checks binary, first binary, last binary"
PARSED = (
    "doc_id bigint, n_words bigint, n_removed bigint, "
    "factors array<struct<start: bigint, length: bigint, reference: bigint>>, kept_text string"
)


class _Parser:
    """The phrases of one block of documents."""

    def __init__(self, table: pa.Table, length: int):
        self.length = length
        self.ids = table["doc_id"].fill_null(NO_ID).to_numpy()
        self.words = hash_words(table["text"])
        rows = self.words.documents()
        count = max(0, len(rows) - length + 1)
        self.at = np.flatnonzero(rows[:count] == rows[length - 1 :])
        self.rows = rows[self.at]
        anchor = min(ANCHOR_WORDS, length)
        self.anchors = sliding_minimum(rolling(self.words.hashes, anchor), length - anchor + 1)[self.at]

    def phrases(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = self.at[chosen]
        return (
            rolling(self.words.hashes, self.length)[at],
            (rolling(self.words.hashes, self.length, 0x165667B19E3779F9)[at] >> np.uint64(32)).astype(np.uint32),
        )


def _join(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(x.as_buffer() for c in column.chunks for x in c), kind)


def _cuts(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Where each part's hash range begins among sorted hashes."""
    edges = np.array([(k << 64) // parts for k in range(parts)], dtype=np.uint64)
    return np.append(np.searchsorted(hashes, edges), len(hashes))


def _messages(block: int, parts: int, schema: pa.Schema, hashes: np.ndarray, *more: np.ndarray) -> pa.Table:
    cuts = _cuts(hashes, parts)
    filled = np.flatnonzero(np.diff(cuts))
    columns = [pa.array(filled, pa.int32()), pa.array(np.full(len(filled), block), pa.int32())]
    for values in (hashes, *more):
        columns.append(pa.array([values[cuts[k] : cuts[k + 1]].tobytes() for k in filled], pa.binary()))
    return pa.Table.from_arrays(columns, schema=schema)


def _schema(*binary: str) -> pa.Schema:
    return pa.schema([("part", pa.int32()), ("block", pa.int32()), *((name, pa.binary()) for name in binary)])


def _anchor_sender(length: int, parts: int):
    def send(table: pa.Table) -> pa.Table:
        parser = _Parser(table, length)
        new = run_starts(parser.anchors, parser.rows)
        anchors, ids = parser.anchors[new], parser.ids[parser.rows[new]]
        order = np.argsort(anchors, kind="stable")
        anchors, ids = anchors[order], ids[order]
        new = run_starts(anchors)
        repeated = np.zeros(len(new), bool)
        if len(new):
            repeated = np.minimum.reduceat(ids, new) != np.maximum.reduceat(ids, new)
        return _messages(table["block"][0].as_py(), parts, _schema("anchors", "repeated"), anchors[new], repeated)

    return send


def _anchor_index(table: pa.Table) -> pa.Table:
    """Answers each block with those of its anchors that two documents or more have."""
    anchors, repeated = _join(table["anchors"], np.uint64), _join(table["repeated"], bool)
    _, places, counts = np.unique(anchors, return_inverse=True, return_counts=True)
    shared = (counts > 1) | (np.bincount(places, repeated, len(counts)) > 0)
    shared = shared[places]
    sizes = np.cumsum([0] + [len(x.as_buffer()) // 8 for c in table["anchors"].chunks for x in c])
    answers = [anchors[a:b][shared[a:b]].tobytes() for a, b in zip(sizes[:-1], sizes[1:], strict=True)]
    empty = pa.array([b""] * len(answers), pa.binary())
    out = pa.Table.from_arrays(
        [table["part"], table["block"], pa.array(answers, pa.binary()), empty], schema=_schema("anchors", "repeated")
    )
    return out.filter(pa.array([bool(x) for x in answers], pa.bool_()))


def _groups(phrases: np.ndarray, checks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal phrases together, and where each begins in it."""
    order = np.lexsort((checks, phrases))
    return order, run_starts(phrases[order], checks[order])


def _phrase_sender(length: int, parts: int):
    def send(documents: pa.Table, answers: pa.Table) -> pa.Table:
        schema = _schema("phrases", "checks", "first", "last")
        if not len(answers) or not len(documents):
            return schema.empty_table()
        parser, shared = _Parser(documents, length), np.sort(_join(answers["anchors"], np.uint64))
        places = np.minimum(np.searchsorted(shared, parser.anchors), len(shared) - 1)
        chosen = np.flatnonzero(shared[places] == parser.anchors)
        phrases, checks = parser.phrases(chosen)
        order, new = _groups(phrases, checks)
        if not len(new):
            return schema.empty_table()
        ids = parser.ids[parser.rows[chosen]][order]
        return _messages(
            documents["block"][0].as_py(),
            parts,
            schema,
            phrases[order][new],
            checks[order][new],
            np.minimum.reduceat(ids, new),
            np.maximum.reduceat(ids, new),
        )

    return send


def _phrase_index(table: pa.Table) -> pa.Table:
    """Answers each block with its phrases that an earlier document has, and the first such document."""
    phrases, checks = _join(table["phrases"], np.uint64), _join(table["checks"], np.uint32)
    first, last = _join(table["first"], np.int64), _join(table["last"], np.int64)
    order, new = _groups(phrases, checks)
    group = np.empty(len(order), np.int64)
    group[order] = np.repeat(np.arange(len(new)), np.diff(np.append(new, len(order))))
    earliest = np.minimum.reduceat(first[order], new)[group]
    useful = earliest < last
    sizes = np.cumsum([0] + [len(x.as_buffer()) // 8 for c in table["phrases"].chunks for x in c])
    rows = []
    for a, b in zip(sizes[:-1], sizes[1:], strict=True):
        keep = useful[a:b]
        rows.append([x[a:b][keep].tobytes() for x in (phrases, checks, earliest)] + [b""])
    columns = [pa.array(x, pa.binary()) for x in zip(*rows, strict=True)]
    out = pa.Table.from_arrays([table["part"], table["block"], *columns], schema=_schema("phrases", "checks", "first", "last"))
    return out.filter(pa.array([bool(x[0]) for x in rows], pa.bool_()))


def _kept(documents: pa.Table, words: np.ndarray, removed: np.ndarray, counts: np.ndarray) -> pa.Array:
    data, offsets = text_bytes(documents["text"])
    raw, kept = data.tobytes(), []
    for k in range(len(offsets) - 1):
        own = raw[offsets[k] : offsets[k + 1]].split()
        if counts[k]:
            own = compress(own, ~removed[words[k] : words[k + 1]])
        kept.append(b" ".join(own))
    return pa.array(kept, pa.binary()).cast(pa.string())


def _document_parser(length: int):
    def parse(documents: pa.Table, answers: pa.Table) -> pa.Table:
        parser = _Parser(documents, length)
        at = np.empty(0, np.int64)
        if len(answers) and len(parser.at):
            known = _join(answers["phrases"], np.uint64)
            order = np.argsort(known)
            known, checks = known[order], _join(answers["checks"], np.uint32)[order]
            first = _join(answers["first"], np.int64)[order]
            phrases, own_checks = parser.phrases(np.arange(len(parser.at)))
            places = np.minimum(np.searchsorted(known, phrases), len(known) - 1)
            found = (known[places] == phrases) & (checks[places] == own_checks)
            hits = np.flatnonzero(found & (first[places] < parser.ids[parser.rows]))
            at, rows, source = parser.at[hits], parser.rows[hits], first[places[hits]]
        bounds = parser.words.bounds
        depth = np.zeros(len(parser.words.hashes) + 1, np.int32)
        starts = ends = sources = owners = at
        if len(at):
            np.add.at(depth, at, 1)
            np.add.at(depth, at + length, -1)
            # a factor runs on while the next phrase is in the same earlier document
            new = run_starts(at - np.arange(len(at)), rows, source)
            ends = at[np.append(new[1:], len(at)) - 1] + length
            starts, sources, owners = at[new], source[new], rows[new]
            # words across a boundary belong to the factor before it
            same = owners[1:] == owners[:-1]
            starts[1:] = np.where(same, np.maximum(starts[1:], ends[:-1]), starts[1:])
        removed = np.cumsum(depth[:-1]) > 0
        totals = np.append(0, np.cumsum(removed))
        counts = totals[bounds[1:]] - totals[bounds[:-1]]
        offsets = np.searchsorted(owners, np.arange(len(bounds)))
        factors = pa.StructArray.from_arrays(
            [pa.array(x, pa.int64()) for x in (starts - bounds[owners], ends - starts, sources)],
            names=["start", "length", "reference"],
        )
        return pa.table(
            {
                "doc_id": documents["doc_id"],
                "n_words": np.diff(bounds),
                "n_removed": counts,
                "factors": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), factors),
                "kept_text": _kept(documents, bounds, removed, counts),
            }
        )

    return parse


def remove_repeated_passages(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """Parse every document against all earlier ones and drop the copied factors.

    ``docs`` has ``doc_id`` (an integer) and ``text``; other columns are
    ignored. One row per input row: ``doc_id``, ``n_words``, ``n_removed``,
    ``factors`` (start and length in words, and the earlier document) and
    ``kept_text``, the remaining words joined by one space.

    Words are runs of anything but ASCII white space. A null text has no words,
    and a text of fewer than ``min_words`` words keeps them all. Rows of equal
    ``doc_id`` are not earlier than one another. A row without ``doc_id`` comes
    after all others and is no reference. An empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    parts = max(1, math.ceil(math.sqrt(total) / BLOCK_FACTOR))
    blocks = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int"))

    anchors = blocks.groupBy("block").applyInArrow(_anchor_sender(min_words, parts), ANCHORS)
    shared = anchors.groupBy("part").applyInArrow(_anchor_index, ANCHORS)
    phrases = (
        blocks.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(_phrase_sender(min_words, parts), PHRASES)
    )
    repeated = phrases.groupBy("part").applyInArrow(_phrase_index, PHRASES)
    return (
        blocks.groupBy("block").cogroup(repeated.groupBy("block")).applyInArrow(_document_parser(min_words), PARSED)
    )
