"""Words of a whole Arrow text column as numpy arrays.

Finding and hashing words on the column's own UTF-8 bytes costs a few
nanoseconds a byte, with no Python object for any word. All functions take the
text of many documents at once; positions count words over the whole column and
``bounds`` says where each document begins.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; keeps the temporary arrays in the processor's cache.
SLICE_BYTES = 1 << 18

_random = np.random.default_rng(20240229)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def byte_table(members: bytes) -> np.ndarray:
    """Boolean table over the 256 byte values, true for ``members``."""
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


#: ASCII white space, which is also what ``bytes.split`` splits on.
WHITE_SPACE = byte_table(b" \t\n\v\f\r")
#: Everything in ASCII but digits and letters; other characters belong to words.
NOT_ALPHANUMERIC = ~byte_table(
    b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
)
#: Byte values that count A-Z as a-z.
FOLD_CASE = np.arange(256, dtype=np.uint8)
FOLD_CASE[65:91] += 32


class Words(NamedTuple):
    """Hashes of all words in order; document i has words bounds[i] to bounds[i + 1]."""

    hashes: np.ndarray
    bounds: np.ndarray

    def documents(self) -> np.ndarray:
        """For each word, the row of its document."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of the column and the offset of each document; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(offsets: np.ndarray, most: int = SLICE_BYTES):
    """Runs of whole documents of about ``most`` bytes; a longer document stands alone."""
    low, last = 0, len(offsets) - 1
    while low < last:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + most, "right")) - 1)
        yield low, min(high, last)
        low = high


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown as needed."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, size: int) -> tuple[np.ndarray, np.ndarray]:
        if size > len(cls.up):
            size = 1 << size.bit_length()
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(cls, name, np.cumprod(factors, dtype=np.uint64))
        return cls.up, cls.down


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_edges(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and byte after the last of each word; no word spans two documents."""
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(breaks[data], out=inside[:-1])
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    last = inside[:-1] & ~inside[1:]
    begins = offsets[:-1][np.diff(offsets) > 0]
    first[begins] = inside[begins]
    ends = begins[begins > 0] - 1
    last[ends] = inside[ends]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def hash_words(
    column: pa.Array | pa.ChunkedArray, breaks: np.ndarray = WHITE_SPACE, fold_case: bool = False
) -> Words:
    """64-bit hash of each word, a word being a longest run of bytes outside ``breaks``."""
    data, offsets = text_bytes(column)
    values = _BYTE_VALUES[FOLD_CASE] if fold_case else _BYTE_VALUES
    hashes, counts = [np.empty(0, np.uint64)], [np.zeros(1, np.int64)]
    for low, high in slices(offsets):
        part, bounds = data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        first, last = word_edges(part, bounds, breaks)
        up, down = _Powers.of(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values[part] * up[: len(part)], out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * down[first]))
        counts.append(np.diff(np.searchsorted(first, bounds)))
    return Words(np.concatenate(hashes), np.cumsum(np.concatenate(counts)))


def rolling(hashes: np.ndarray, length: int, base: int = 0xC2B2AE3D27D4EB4F) -> np.ndarray:
    """Hash of every run of ``length`` consecutive values."""
    count = max(0, len(hashes) - length + 1)
    total = np.zeros(count, np.uint64)
    for k in range(length):
        total *= np.uint64(base)
        total += hashes[k : k + count]
    return mix(total)


def sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    """Smallest of every ``length`` consecutive values."""
    count, width = max(0, len(values) - length + 1), 1
    while 2 * width <= length:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:count], values[length - width : length - width + count])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Where a run of equal keys begins."""
    if not len(keys[0]):
        return np.empty(0, np.int64)
    new = np.zeros(len(keys[0]), bool)
    new[0] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def small_batches(batches, column: str = "text", most: int = 1 << 22):
    """The same rows in batches of about ``most`` bytes of text, to bound the arrays made from each."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        for low, high in slices(offsets, most):
            yield batch.slice(low, high - low)


def multiset_counts(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, value) pairs, sorted by row, with how often each occurs."""
    order = np.argsort(values, kind="stable")
    order = order[np.argsort(rows[order], kind="stable")]
    rows, values = rows[order], values[order]
    new = run_starts(rows, values)
    return rows[new], values[new], np.diff(np.append(new, len(rows)))


def shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every run of ``length`` words; a shorter text is one shingle of all its words."""
    rows = words.documents()
    count = max(0, len(rows) - length + 1)
    at = np.flatnonzero(rows[:count] == rows[length - 1 :])
    sizes = np.diff(words.bounds)
    short = np.flatnonzero((sizes > 0) & (sizes < length))
    whole = [np.bitwise_xor.reduce(mix(words.hashes[words.bounds[k] : words.bounds[k + 1]] * np.arange(3, 3 + 2 * sizes[k], 2, dtype=np.uint64))) for k in short]
    return (
        np.append(rows[at], short),
        np.append(rolling(words.hashes, length)[at], np.array(whole, dtype=np.uint64)),
    )
