"""BagMinHash signatures: minwise hashing of multisets.

Two signatures agree in each register with a probability equal to the weighted
Jaccard similarity of the two bags (sum of the smaller counts over sum of the
larger ones), for documents that repeat themselves as well.

Every element owns a Poisson process over time and weight. Its points carry a
register and a weight level; a bag sees the points below its own count of the
element, and a register keeps the earliest time. Weight is cut at 0, 1, 2, 4, 8
and so on, each piece being a process of its own with a rate equal to its
width, so a count of w costs log w processes. Points arrive in order of time,
and no point after the moment when all registers of a document are filled is
ever made, so the work for a document hardly depends on its length.
"""

from __future__ import annotations

import numpy as np

from ledgerline.llm.word_arrays import mix, multiset_counts

#: A first try fills all registers of eleven documents in twelve.
SLACK = 2.5
#: Most points made at once for an element.
STEPS = 16
#: Waiting times are whole multiples of one part in this many. Their sums are exact, so a
#: point has the same time however many points are made at once.
GRID = 2.0**36


def _uniform(seeds: np.ndarray, salt: int) -> np.ndarray:
    return ((mix(seeds + np.uint64(salt)) >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def _fill(out: np.ndarray, rows: np.ndarray, seeds: np.ndarray, piece: np.ndarray, counts: np.ndarray, limit: np.ndarray):
    """Lower ``out`` to the earliest points up to each row's time limit."""
    registers = out.shape[1]
    low = np.where(piece > 0, 2.0 ** (piece - 1), 0.0)
    rate = np.where(piece > 0, low, 1.0)
    waited, step = np.zeros(len(rows)), 0
    while len(rows):
        width = int(np.clip(np.mean(limit[rows] * rate - waited), 1, STEPS))
        points = seeds[:, None] + (np.arange(step, step + width, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))[None, :]
        waits = np.ceil(-np.log(_uniform(points, 1)) * GRID) / GRID
        sums = waited[:, None] + np.cumsum(waits, axis=1)
        times = sums / rate[:, None]  # exact, as rates are powers of two
        which, at = np.nonzero(times <= limit[rows][:, None])
        seen = points[which, at]
        if low[which].any():
            inside = low[which] + rate[which] * _uniform(seen, 2) < counts[which]
            which, at, seen = which[inside], at[inside], seen[inside]
        register = (mix(seen + np.uint64(3)) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(out.reshape(-1), rows[which] * registers + register, times[which, at])
        waited, step = sums[:, -1], step + width
        more = times[:, -1] <= limit[rows]
        rows, seeds, low, rate, counts, waited = (x[more] for x in (rows, seeds, low, rate, counts, waited))


def signatures(documents: int, rows: np.ndarray, elements: np.ndarray, registers: int) -> np.ndarray:
    """One row of ``registers`` times a document; a document without elements has infinite times."""
    rows, elements, counts = multiset_counts(rows, elements)
    weight = np.bincount(rows, counts, documents)
    pieces = np.where(counts > 1, np.ceil(np.log2(counts)).astype(np.int64) + 1, 1)
    index = np.repeat(np.arange(len(rows)), pieces)
    piece = np.arange(len(index)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    seeds = mix(elements[index] + piece.astype(np.uint64) * np.uint64(0x9FB21C651E98DF25))
    rows, counts = rows[index], counts[index]
    out = np.full((documents, registers), np.inf)
    limit = registers * (np.log(registers) + SLACK) / np.maximum(weight, 1)
    todo = weight > 0
    while todo.any():
        chosen = todo[rows]
        _fill(out, rows[chosen], seeds[chosen], piece[chosen], counts[chosen], limit)
        todo &= np.isinf(out).any(axis=1)
        limit = limit * 2
    return out
