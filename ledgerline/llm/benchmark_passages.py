"""Documents that hold passages of a benchmark, also with small edits.

A passage may differ from the test item by a number of edited words, its error
budget. Each item is cut into one piece more than its budget, so at least one
piece stands unchanged in any passage within the budget (the pigeonhole
principle). Whole pieces are looked up by hash at every word of every document,
and the text around a hit is compared with the whole item by Myers' bit-parallel
edit distance, with words as symbols. Many items share phrases such as "which of
the following"; a hit is therefore compared only if enough words of its item
stand around it.

Items of few words have no error budget and are searched as they stand.

The benchmark is sent to the tasks in blocks of bounded size, one pass over the
documents for each block.
"""

from __future__ import annotations

import math
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.word_arrays import NOT_ALPHANUMERIC, Words, hash_words, rolling, run_starts, small_batches

#: Share of an item's words that may be edited.
ERROR_SHARE = 0.2
#: Items of fewer words are searched without edits.
WORDS_WITH_EDITS = 8
#: Shorter items prove nothing: their words stand in many texts.
LEAST_WORDS = 5
#: UTF-8 bytes of benchmark text that one pass over the documents searches for.
BLOCK_BYTES = 8 << 20
#: Hits, or words around them, looked at together; bounds the arrays made from them.
STEP = 1 << 20
#: Characters of scripts that put no spaces between words, each of which counts as a word, and punctuation.
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])|\p{P}"

FOUND = "doc_id bigint, item_id bigint, start bigint, n_words bigint, distance int"


class Item(NamedTuple):
    item_id: int
    words: tuple[int, ...]
    errors: int


class Index(NamedTuple):
    """Pieces of test items, sorted by hash; each has the number of its item and its first word there."""

    items: list[Item]
    lengths: list[int]
    hashes: np.ndarray
    numbers: np.ndarray
    starts: np.ndarray


def hash_text(column: pa.Array | pa.ChunkedArray) -> Words:
    """Words in lower case; in scripts without spaces, every character is a word."""
    text = pc.utf8_lower(column)
    if not pc.all(pc.string_is_ascii(text)).as_py():
        text = pc.replace_substring_regex(text, UNSPACED, r" \1 ")
    return hash_words(text, NOT_ALPHANUMERIC)


def build_index(rows: list[tuple[int, str]], error_share: float = ERROR_SHARE) -> Index | None:
    """Index of the items with at least LEAST_WORDS words, or None if there are none."""
    words = hash_text(pa.array([text for _, text in rows], pa.string()))
    items, pieces = [], []
    for k, (item_id, _) in enumerate(rows):
        own = words.hashes[words.bounds[k] : words.bounds[k + 1]]
        if len(own) < LEAST_WORDS:
            continue
        errors = int(len(own) * error_share) if len(own) >= WORDS_WITH_EDITS else 0
        cuts = np.linspace(0, len(own), errors + 2).astype(int).tolist()
        pieces += [(int(rolling(own[a:b], b - a)[0]), len(items), a, b - a) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        items.append(Item(item_id, tuple(own.tolist()), errors))
    if not items:
        return None
    hashes, numbers, starts, lengths = zip(*sorted(pieces), strict=True)
    return Index(items, sorted(set(lengths)), np.array(hashes, np.uint64), np.array(numbers), np.array(starts))


def best_match(pattern: tuple[int, ...], text: list[int]) -> tuple[int, int]:
    """Least edit distance of ``pattern`` to any part of ``text``, and where that part ends.

    Myers' algorithm: a column of the distance table is two bit vectors of its
    vertical steps up and down, updated for all rows at once.
    """
    masks = defaultdict(int)
    for k, word in enumerate(pattern):
        masks[word] |= 1 << k
    top, full = 1 << (len(pattern) - 1), (1 << len(pattern)) - 1
    up, down, distance = full, 0, len(pattern)
    best = (distance, 0)
    for end, word in enumerate(text, 1):
        equal = masks.get(word, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right_up = down | ~(diagonal | up) & full
        right_down = up & diagonal
        distance += bool(right_up & top) - bool(right_down & top)
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        up = right_down | ~(diagonal | right_up) & full
        down = right_up & diagonal
        best = min(best, (distance, end))
    return best


def _hits(words: Words, index: Index):
    """Arrays of item number, word and supposed first word of the item for pieces in the text, in order of the text."""
    rows, places = words.documents(), []
    for length in index.lengths:
        runs = rolling(words.hashes, length)
        first = np.minimum(np.searchsorted(index.hashes, runs), len(index.hashes) - 1)
        at = np.flatnonzero((index.hashes[first] == runs) & (rows[: len(runs)] == rows[length - 1 :]))
        places.append(np.stack([at, first[at], np.searchsorted(index.hashes, runs[at], "right")]))
    at, first, last = np.concatenate(places, axis=1)
    order = np.argsort(at, kind="stable")
    at, first, sizes = at[order], first[order], (last - first)[order]
    before, low = np.append(0, np.cumsum(sizes)), 0
    while low < len(at):
        high = max(low + 1, int(np.searchsorted(before, before[low] + STEP, "right")) - 1)
        which = np.repeat(np.arange(low, high), sizes[low:high])
        entry = first[which] + np.arange(len(which)) - (before[which] - before[low])
        yield index.numbers[entry], at[which], at[which] - index.starts[entry]
        low = high


def _holding(item: Item, words: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which stretches of text hold so many words of the item that it may stand there."""
    own = np.unique(np.array(item.words, np.uint64))
    width = int((ends - begins).max())
    enough = []
    for low in range(0, len(begins), max(1, STEP // width)):
        part = slice(low, low + max(1, STEP // width))
        at = begins[part, None] + np.arange(width)
        seen = words[np.minimum(at, len(words) - 1)]
        known = own[np.minimum(np.searchsorted(own, seen), len(own) - 1)] == seen
        enough.append((known & (at < ends[part, None])).sum(axis=1) >= len(item.words) - item.errors)
    return np.concatenate(enough)


def search(words: Words, index: Index) -> list[tuple[int, Item, int, int, int]]:
    """Row, item, first word, length and distance of every passage within its budget."""
    rows, found, passed = words.documents(), [], {}
    for numbers, places, origins in _hits(words, index):
        order = np.argsort(numbers, kind="stable")
        starts = run_starts(numbers[order])
        for group in np.split(order, starts[1:]):
            number = int(numbers[group[0]])
            item = index.items[number]
            row = rows[places[group]]
            begins = np.maximum(words.bounds[row], origins[group] - item.errors)
            ends = np.minimum(words.bounds[row + 1], origins[group] + len(item.words) + item.errors)
            likely = np.flatnonzero(_holding(item, words.hashes, begins, ends))
            likely = likely[run_starts(begins[likely], ends[likely])]
            for k in likely.tolist():
                doc, begin, end = int(row[k]), int(begins[k]), int(ends[k])
                if places[group[k]] < passed.get((doc, number), 0):
                    continue  # inside a passage that has been found
                distance, stop = best_match(item.words, words.hashes[begin:end].tolist())
                if distance <= item.errors:
                    back = best_match(item.words[::-1], words.hashes[begin : begin + stop][::-1].tolist())
                    passed[doc, number] = begin + stop
                    found.append((doc, item, begin + stop - back[1] - int(words.bounds[doc]), back[1], distance))
    return found


def _indexes(benchmark: DataFrame, error_share: float):
    """Indexes of the whole benchmark, one bounded block after the other."""
    rows = benchmark.select(
        F.col("item_id").cast("bigint").alias("item_id"), F.col("text").cast("string").alias("text")
    ).where("item_id is not null and text is not null")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_BYTES))
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        index = build_index(sorted((r.item_id, r.text) for r in part.collect()), error_share)
        if index:
            yield index


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, error_share: float = ERROR_SHARE) -> DataFrame:
    """One row per passage found: ``doc_id``, ``item_id``, ``start`` and ``n_words`` of the passage, ``distance``.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; ids are integers and other columns are ignored. Words are runs of
    letters and digits in any case, or single characters of scripts without
    spaces; ``start`` counts them from 0. Items under eight words are found only
    without edits. Null and empty texts match nothing, nor do items under five
    words or without an id. Rows that repeat are reported for each row. Empty tables give no rows.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = docs.sparkSession.createDataFrame([], FOUND)
    for index in _indexes(benchmark, error_share):

        def passages(batches, index=index):
            for batch in small_batches(batches):
                hits = search(hash_text(batch.column("text")), index)
                ids = batch.column("doc_id").take(pa.array([h[0] for h in hits], pa.int64()))
                columns = [[h[1].item_id for h in hits], *([h[k] for h in hits] for k in (2, 3))]
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array(c, pa.int64()) for c in columns), pa.array([h[4] for h in hits], pa.int32())],
                    names=["doc_id", "item_id", "start", "n_words", "distance"],
                )

        found = found.unionAll(docs.mapInArrow(passages, FOUND))
    return found


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, error_share: float = ERROR_SHARE) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text holds no passage of ``benchmark``."""
    for index in _indexes(benchmark, error_share):

        def clean(batches, index=index):
            for batch in small_batches(batches):
                keep = np.ones(batch.num_rows, bool)
                keep[[h[0] for h in search(hash_text(batch.column("text")), index)]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
