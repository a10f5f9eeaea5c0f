"""Texts cut into pieces that subword tokenizers treat independently of one another.

No token of the supported tokenizers reaches from a visible character into a
following space. A text may therefore be cut in front of such spaces, and each
distinct piece has to go through the tokenizer only once, however often it occurs.
"""

from __future__ import annotations

import json
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgerline.llm.word_arrays import byte_table, text_bytes

#: Bytes that may end white space beyond ASCII, in UTF-8; no cut follows them, to be safe.
_MAYBE_WHITE = bytes([*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])
_VISIBLE = byte_table(bytes(range(0x21, 0x7F)) + bytes(b for b in range(0x80, 0x100) if b not in _MAYBE_WHITE))

#: Most pieces put together again for a tokenizer.
JOINED_PIECES = 64


class Pieces(NamedTuple):
    """Document i consists of ``texts[k]`` for each k in ``index[bounds[i] : bounds[i + 1]]``."""

    texts: pa.LargeStringArray
    index: np.ndarray
    bounds: np.ndarray


def cuts_at_spaces(definition: bytes) -> bool:
    """Whether a tokenizer of the tokenizers library, given by its JSON file, keeps spaces at the start of tokens."""
    tokenizer = json.loads(definition)
    words = tokenizer["pre_tokenizer"] or {}
    return (
        tokenizer["normalizer"] is None
        and words.get("type") == "ByteLevel"
        and words.get("use_regex", True)
        and not words["add_prefix_space"]
        and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] for t in tokenizer["added_tokens"])
    )


def cut_pieces(column: pa.Array | pa.ChunkedArray, at_spaces: bool = True) -> Pieces:
    """Pieces of each text, cut in front of spaces that follow a visible character.

    A space that ends a text stays with what is before it. Without ``at_spaces``
    each text is one piece. Null and empty texts have no pieces.
    """
    data, offsets = text_bytes(column)
    first = np.zeros(len(data), bool)
    if at_spaces:
        first[1:] = (data[1:] == 32) & _VISIBLE[data[:-1]]
        first[offsets[1:][np.diff(offsets) > 0] - 1] = False
    first[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(first)
    edges = pa.array(np.append(starts, len(data)), pa.int64())
    pieces = pa.LargeStringArray.from_buffers(len(starts), edges.buffers()[1], pa.py_buffer(np.ascontiguousarray(data)))
    coded = pieces.dictionary_encode()
    return Pieces(coded.dictionary, coded.indices.to_numpy(), np.searchsorted(starts, offsets))


def joined(texts: pa.LargeStringArray, at_spaces: bool = True) -> tuple[list[str], np.ndarray]:
    """The pieces put together again as far as they may follow one another, and the first piece of each result.

    Tokenizers are fastest on texts of some hundred characters. One piece may
    follow another across the same kind of edge that texts are cut at.
    """
    data, offsets = text_bytes(texts)
    begins = np.ones(len(texts), bool)
    if at_spaces and len(texts):
        edges = offsets[1:-1]
        begins[1:] = (data[edges] != 32) | ~_VISIBLE[data[edges - 1]]
        begins[::JOINED_PIECES] = True
    first = np.flatnonzero(begins)
    raw, edges = data.tobytes(), offsets[np.append(first, len(texts))].tolist()
    return [raw[a:b].decode() for a, b in zip(edges, edges[1:])], first


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of runs that begin at ``starts``, run after run."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)
