"""Alignment of two tokenizers: which tokens of one cover the same text as which of the other.

Both tokenizers report the span of every token. Where a span covers exactly the
bytes of its token, it says where the token ends. Inside a character that several
tokens share, spans are too coarse, and the tokens' own bytes are counted. Places
where tokens of both end cut a text into groups. Tokens whose bytes overlap are
linked.

The links of a text lie in a block with those of its neighbours. A block lists
each pair of ids once, with the number of its documents that have the pair. These
lists alone are shuffled to count pairs in the whole corpus.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerline.llm.token_pieces import cut_pieces, cuts_at_spaces, joined, runs
from ledgerline.llm.word_arrays import run_starts, small_batches, text_bytes
from ledgerline.session import reliable_checkpoint

#: Bytes of text in a block, about.
BLOCK_BYTES = 1 << 22
#: Pieces of text that go through the tokenizers at once.
PIECES_AT_ONCE = 1 << 13
#: U+2581, which stands for a space in sentencepiece vocabularies.
SPACE = "▁"


class Aligned(NamedTuple):
    """Alignment of many pieces of text.

    ``fine`` tells whether the tokens of both sides spell the piece. Others have
    no tokens. ``sizes`` has a row for each piece: groups, tokens of a and tokens
    of b. ``groups`` lists ids as ``a1,a2|b1;`` group by group. ``links`` holds
    linked ids (a << 32 | b) piece after piece, ``n_links`` how many each has.
    """

    fine: np.ndarray
    sizes: np.ndarray
    groups: pa.LargeBinaryArray
    links: np.ndarray
    n_links: np.ndarray


class Side(NamedTuple):
    """The tokens that one tokenizer finds in many pieces: ids, spans in bytes, and the number in each piece."""

    ids: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


class Vocabulary:
    """What each token of a tokenizer spells, and its id as text with the marks that may follow it."""

    def __init__(self, spelled: list[bytes], last: str):
        self.spelled = pa.array(spelled, pa.large_binary())
        self.sizes = np.fromiter(map(len, spelled), np.int64, len(spelled))
        self.names = pa.array([f"{k}{mark}".encode() for k in range(len(spelled)) for mark in (",", last)], pa.large_binary())


def _joined(values: pa.Array, index: np.ndarray) -> np.ndarray:
    """The bytes of the indexed values in a row."""
    taken = values.take(pa.array(index))
    _, offsets, data = taken.buffers()
    offsets = np.frombuffer(offsets, np.int64)[taken.offset : taken.offset + len(taken) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.empty(0, np.uint8)


def _split(data: np.ndarray, sizes: np.ndarray) -> pa.LargeBinaryArray:
    edges = pa.array(np.append(0, np.cumsum(sizes)), pa.int64())
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, edges.buffers()[1], pa.py_buffer(np.ascontiguousarray(data))])


def token_ends(side: Side, words: Vocabulary, starts: np.ndarray) -> np.ndarray:
    """Byte after each token, for pieces that begin at ``starts``.

    A span of as many bytes as its token has ends where the token does. Tokens
    that share a character have longer or empty spans; their own bytes count.
    """
    sizes = words.sizes[side.ids]
    piece = np.repeat(np.arange(len(starts)), side.counts)
    counted = np.cumsum(sizes)
    before = np.append(0, counted)[np.cumsum(side.counts) - side.counts]
    counted += (starts - before)[piece]
    return np.where((side.ends - side.begins == sizes) & (side.begins == counted - sizes), side.ends, counted)


def _of_pieces(side: Side, kept: np.ndarray) -> Side:
    tokens = np.repeat(kept, side.counts)
    return Side(side.ids[tokens], side.begins[tokens], side.ends[tokens], side.counts[kept])


def align(raw: pa.LargeBinaryArray, a: Side, b: Side, words_a: Vocabulary, words_b: Vocabulary) -> Aligned:
    """Groups and links of the tokens that two tokenizers find in the same pieces."""
    lengths = np.diff(np.frombuffer(raw.buffers()[1], np.int64)[: len(raw) + 1])
    fine = np.ones(len(raw), bool)
    for side, words in ((a, words_a), (b, words_b)):
        piece = np.repeat(np.arange(len(raw)), side.counts)
        fine &= np.bincount(piece, words.sizes[side.ids], len(raw)) == lengths
    text, piece = _joined(raw, np.flatnonzero(fine)), np.repeat(np.flatnonzero(fine), lengths[fine])
    for side, words in ((a, words_a), (b, words_b)):
        differs = _joined(words.spelled, side.ids[np.repeat(fine, side.counts)]) != text
        fine = fine & (np.bincount(piece[differs], minlength=len(raw)) == 0)

    starts = (np.cumsum(lengths) - lengths)[fine]
    a, b = _of_pieces(a, fine), _of_pieces(b, fine)
    ends_a, ends_b = token_ends(a, words_a, starts), token_ends(b, words_b, starts)
    cuts = np.union1d(ends_a, ends_b)
    links = a.ids[np.searchsorted(ends_a, cuts)] << 32 | b.ids[np.searchsorted(ends_b, cuts)]
    common = np.intersect1d(ends_a, ends_b, assume_unique=True)

    def per_piece(places: np.ndarray) -> np.ndarray:
        out = np.zeros(len(raw), np.int64)
        out[fine] = np.bincount(np.searchsorted(starts, places, "left") - 1, minlength=len(starts))
        return out

    # ids as text: by group, those of a before those of b; the last of a side has another mark behind it
    group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
    names = np.append(2 * a.ids + (common[group_a] == ends_a), 2 * b.ids + (common[group_b] == ends_b) + len(words_a.names))
    names = names[np.argsort(np.append(2 * group_a, 2 * group_b + 1), kind="stable")]
    both = pa.concat_arrays([words_a.names, words_b.names])
    name_sizes = pc.binary_length(both).to_numpy()
    sizes = np.column_stack([per_piece(common), per_piece(ends_a), per_piece(ends_b)])
    owner = np.repeat(np.arange(len(raw)), sizes[:, 1] + sizes[:, 2])
    width = np.bincount(owner, name_sizes[names], len(raw)).astype(np.int64)
    return Aligned(fine, sizes, _split(_joined(both, names), width), links, per_piece(cuts))


class Aligner:
    """Aligns pieces of text that begin with a space."""

    def __init__(self, definition: bytes, model: bytes):
        self.a = Tokenizer.from_buffer(definition)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = SentencePieceProcessor(model_proto=model)
        letters = _byte_letters()
        names = [self.a.id_to_token(k) or "" for k in range(self.a.get_vocab_size())]
        # control tokens never come out of a text
        spelled_a = [bytes(letters[c] for c in n) if all(c in letters for c in n) else b"" for n in names]
        spelled_b = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(k) else piece.replace(SPACE, " ").encode()
            for k in range(self.b.get_piece_size())
            for piece in [self.b.id_to_piece(k)]
        ]
        #: no token of either may reach from a visible character into a space
        self.at_spaces = cuts_at_spaces(definition) and not any(b" " in p.lstrip(b" ") for p in spelled_b)
        self.words_a, self.words_b = Vocabulary(spelled_a, "|"), Vocabulary(spelled_b, ";")

    def pieces(self, texts: pa.LargeStringArray) -> list[Aligned]:
        """Alignments of the texts in order, some thousand texts in each."""
        return [self._align(texts.slice(k, PIECES_AT_ONCE)) for k in range(0, max(len(texts), 1), PIECES_AT_ONCE)]

    def _align(self, texts: pa.LargeStringArray) -> Aligned:
        data, starts = text_bytes(texts)
        raw = _split(data, np.diff(starts))
        longer, first = joined(texts, self.at_spaces)
        begin = starts[first]

        found = self.a.encode_batch(longer, add_special_tokens=False)
        ids, counts = _ragged([e.ids for e in found])
        spans = np.fromiter(chain.from_iterable(chain.from_iterable(e.offsets for e in found)), np.int64, 2 * len(ids))
        # these spans count characters
        places = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        spans = places[spans.reshape(-1, 2) + np.repeat(np.searchsorted(places, begin), counts)[:, None]]
        side_a = self._side(ids, spans, starts)

        # the model puts the first space in front by itself, and its spans leave it out
        found = self.b.encode([t[1:] for t in longer], return_type="proto", num_threads=1)
        tokens, counts = _ragged([[x for p in e.pieces for x in (p.id, p.begin, p.end)] for e in found])
        tokens, counts = tokens.reshape(-1, 3), counts // 3
        spans = tokens[:, 1:] + np.repeat(begin + 1, counts)[:, None]
        spans[(np.cumsum(counts) - counts)[counts > 0], 0] = begin[counts > 0]
        return align(raw, side_a, self._side(tokens[:, 0], spans, starts), self.words_a, self.words_b)

    @staticmethod
    def _side(ids: np.ndarray, spans: np.ndarray, starts: np.ndarray) -> Side:
        """Tokens counted to the piece in which their span begins."""
        piece = np.searchsorted(starts[:-1], spans[:, 0], "right") - 1
        return Side(ids, spans[:, 0], spans[:, 1], np.bincount(piece, minlength=len(starts) - 1))


def _byte_letters() -> dict[str, int]:
    """The characters that spell bytes in byte-level vocabularies: visible ones for themselves, the rest from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


@lru_cache(maxsize=1)
def _aligner(definition: bytes, model: bytes) -> Aligner:
    return Aligner(definition, model)


def _ragged(values: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All values in a row, and how many each list has."""
    sizes = np.fromiter(map(len, values), np.int64, len(values))
    return np.fromiter(chain.from_iterable(values), np.int64, int(sizes.sum())), sizes


def _blocks(definition: bytes, model: bytes):
    def read(batches):
        aligner, count = _aligner(definition, model), 0
        for batch in small_batches(batches, most=BLOCK_BYTES):
            texts = batch.column("text").fill_null("")
            spaced = pc.binary_join_element_wise(" ", texts, "")
            pieces = cut_pieces(pc.if_else(pc.equal(texts, ""), "", spaced), aligner.at_spaces)
            found = aligner.pieces(pieces.texts)
            good, sizes, links, lengths = (
                np.concatenate([getattr(f, name) for f in found]) for name in ("fine", "sizes", "links", "n_links")
            )
            docs = np.repeat(np.arange(batch.num_rows), np.diff(pieces.bounds))
            # a text with a piece that a side cannot spell has no tokens
            fine = np.bincount(docs, ~good[pieces.index], batch.num_rows) == 0
            index, docs = pieces.index[fine[docs]], docs[fine[docs]]
            counts = [np.bincount(docs, sizes[index, k], batch.num_rows).astype(np.int64) for k in range(3)]
            groups = pa.concat_arrays([f.groups for f in found])
            width = np.bincount(docs, pc.binary_length(groups).to_numpy()[index], batch.num_rows).astype(np.int64)
            ends, written = np.cumsum(width).tolist(), memoryview(_joined(groups, index))
            # without the mark behind the last group
            digests = [hashlib.sha256(written[a : b - 1]).hexdigest() if b > a else "" for a, b in zip([0, *ends], ends)]
            pairs, codes = np.unique(links, return_inverse=True)
            linked = codes[runs((np.cumsum(lengths) - lengths)[index], lengths[index])]
            keys = np.sort(np.repeat(docs, lengths[index]) * len(pairs) + linked)
            first = run_starts(keys)
            holders, local = np.divmod(keys[first], max(len(pairs), 1))
            times = np.diff(np.append(first, len(keys)))
            yield _row(
                [
                    (TaskContext.get().partitionId() << 32) + count,
                    batch.column("doc_id"),
                    *(pa.array(c) for c in counts),
                    pa.array(digests, pa.string()),
                    pa.array(np.bincount(holders, minlength=batch.num_rows)),
                    local.astype(np.int32).tobytes(),
                    times.astype(np.int32).tobytes(),
                    pa.array(pairs),
                    pa.array(np.bincount(local, minlength=len(pairs))),
                ]
            )
            count += 1

    return read


BLOCK_COLUMNS = {
    "block": "bigint",
    "doc_ids": "array<bigint>",
    "n_groups": "array<bigint>",
    "n_a": "array<bigint>",
    "n_b": "array<bigint>",
    "digests": "array<string>",
    "n_pairs": "array<bigint>",
    "places": "binary",
    "times": "binary",
    "pairs": "array<bigint>",
    "docs": "array<bigint>",
}


def _row(values: list) -> pa.RecordBatch:
    columns = [
        pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) if isinstance(v, pa.Array) else pa.array([v])
        for v in values
    ]
    return pa.RecordBatch.from_arrays(columns, names=list(BLOCK_COLUMNS))


def _add_up(batches):
    """Documents of each block, with the corpus-wide counts of their links."""
    for batch in batches:
        for row in batch.to_struct_array():
            lists = [row[c].values for c in ("doc_ids", "n_a", "n_b", "n_groups", "digests")]
            place, count, best = (row["counted"].values.field(k).to_numpy(zero_copy_only=False) for k in range(3))
            order = np.argsort(place)
            count, best = count[order], best[order]
            places, times = (np.frombuffer(row[c].as_buffer(), np.int32) for c in ("places", "times"))
            docs = np.repeat(np.arange(len(lists[0])), row["n_pairs"].values.to_numpy())

            def total(values, docs=docs, size=len(lists[0])):
                out = np.zeros(size, np.int64)
                np.add.at(out, docs, values)
                return pa.array(out)

            sums = [total(times), total(times * best[places]), total(times * count[places])]
            yield pa.RecordBatch.from_arrays([*lists[:4], *sums, lists[4]], names=list(ALIGNED))


ALIGNED = {
    "doc_id": "bigint",
    "n_a": "bigint",
    "n_b": "bigint",
    "n_groups": "bigint",
    "n_links": "bigint",
    "n_best": "bigint",
    "count_sum": "bigint",
    "groups_sha256": "string",
}


def _schema(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in columns.items())


def align_tokenizers(docs: DataFrame, definition: bytes, model: bytes) -> DataFrame:
    """Tokens, groups and links of each document, and how common its links are.

    ``definition`` is the JSON file of a byte-level tokenizer (a), ``model`` a
    sentencepiece model (b) that puts a space in front; a gets the same space.
    The count of a link is the number of documents with the same pair of ids
    linked. ``n_best`` are the links with the highest count of their a id, and
    ``count_sum`` adds up the counts of all links.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Null and
    empty texts, and texts that the tokens of a side do not spell (some white
    space or symbols), have no tokens: all numbers are 0 and the digest is empty.
    Repeated rows count as documents of their own. An empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    blocks = reliable_checkpoint(docs.mapInArrow(_blocks(definition, model), _schema(BLOCK_COLUMNS)))
    listed = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "docs")).alias("place", "pair"))
    listed = listed.select("block", "place", F.col("pair.pairs").alias("pair"), F.col("pair.docs").alias("docs"))
    counts = listed.groupBy("pair").agg(F.sum("docs").alias("count"))
    best = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("count").alias("most"))
    # no more rows than the vocabulary has tokens
    counts = counts.join(F.broadcast(best), F.shiftright("pair", 32) == F.col("a"))
    counts = counts.select("pair", "count", (F.col("count") == F.col("most")).cast("int").alias("best"))
    counted = listed.join(counts, "pair").groupBy("block")
    # a block lists no more pairs than its text has tokens
    counted = counted.agg(F.collect_list(F.struct("place", "count", "best")).alias("counted"))
    rows = blocks.drop("pairs", "docs").join(counted, "block", "left")
    none = F.array().cast("array<struct<place:int,count:bigint,best:int>>")
    return rows.withColumn("counted", F.coalesce("counted", none)).mapInArrow(_add_up, _schema(ALIGNED))
