"""Product quantisation of vectors in exact whole numbers.

Each vector is cut into equal parts, and each part is replaced by the number of
its nearest entry in a codebook of that part's own. Codebooks are improved in
rounds, as in k-means. All distances and sums are whole numbers, so the codes do
not depend on how the vectors are spread over tasks.

Vectors are packed once into chunks. Inside a chunk every part is sorted along a
Hilbert curve and cut into flat blocks of near neighbours, which store the box
around them and their sums. A round compares the boxes with the codebook first:
an entry that is farther from the whole box than another entry is from its
farthest corner cannot be nearest to anything inside. The few entries left are
compared with the vectors themselves, and a block with one entry left adds its
stored sums without looking at its vectors at all.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.hilbert_shards import hilbert_index
from ledgerline.llm.running_places import spare_names
from ledgerline.session import reliable_checkpoint

#: Most vectors of a chunk, and vectors of a block.
CHUNK_ROWS, BLOCK_ROWS = 1 << 14, 32
#: Whole numbers beyond this could overflow a distance.
LARGEST = 1 << 22
#: Most labels whose totals are sent to every task.
BROADCAST_LABELS = 100_000


class Chunk:
    """The parts of up to ``CHUNK_ROWS`` vectors in sorted blocks, with their boxes and sums.

    ``order[p]`` lists the vectors in the order of part p, padded with repeats of
    the last one. ``values`` has the axes part, block, vector, component.
    """

    def __init__(self, rows: int, order: np.ndarray, values: np.ndarray, low: np.ndarray, high: np.ndarray, sums: np.ndarray):
        self.rows, self.order, self.values, self.low, self.high, self.sums = rows, order, values, low, high, sums

    @classmethod
    def pack(cls, numbers: np.ndarray, parts: int) -> Chunk:
        rows, width = len(numbers), numbers.shape[1] // parts
        blocks = -(-rows // BLOCK_ROWS)
        numbers = numbers.reshape(rows, parts, width)
        seen = min(width, 16)  # components that decide the order
        bits = max(1, min(5, 60 // seen))
        low, high = numbers.min(axis=0), numbers.max(axis=0)
        cells = (numbers - low) * ((1 << bits) - 1) // np.maximum(high - low, 1)
        order = np.empty((parts, blocks * BLOCK_ROWS), np.int32)
        for p in range(parts):
            order[p, :rows] = np.argsort(hilbert_index(cells[:, p, :seen], bits), kind="stable")
            order[p, rows:] = order[p, rows - 1]
        values = np.stack([numbers[order[p], p] for p in range(parts)]).astype(np.int32)
        sums = values.astype(np.int64)
        sums[:, rows:] = 0
        values, sums = (x.reshape(parts, blocks, BLOCK_ROWS, width) for x in (values, sums))
        return cls(rows, order, values, values.min(axis=2), values.max(axis=2), sums.sum(axis=2))

    FIELDS = (("order", np.int32), ("numbers", np.int32), ("low", np.int32), ("high", np.int32), ("sums", np.int64))

    def store(self) -> list[bytes]:
        return [x.tobytes() for x in (self.order, self.values, self.low, self.high, self.sums)]

    @classmethod
    def load(cls, rows: int, parts: int, fields: list[pa.Buffer]) -> Chunk:
        order, values, low, high, sums = (np.frombuffer(b, t) for b, (_, t) in zip(fields, cls.FIELDS, strict=True))
        blocks = -(-rows // BLOCK_ROWS)
        boxes = (x.reshape(parts, blocks, -1) for x in (low, high, sums))
        return cls(rows, order.reshape(parts, -1), values.reshape(parts, blocks, BLOCK_ROWS, -1), *boxes)

    def shortlists(self, part: int, entries: np.ndarray) -> np.ndarray:
        """For each block, which entries may be nearest to a vector in it."""
        low, high = (x[part][:, None, :].astype(np.int64) for x in (self.low, self.high))
        gap = np.maximum(np.maximum(low - entries, entries - high), 0)
        reach = np.maximum(np.abs(entries - low), np.abs(high - entries))
        return np.square(gap).sum(axis=2) <= np.square(reach).sum(axis=2).min(axis=1)[:, None]

    def nearest(self, part: int, blocks: np.ndarray, listed: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """Distance and entry of each vector of the blocks, as distance * entries + entry; the lower entry wins a tie."""
        block, entry = np.nonzero(listed[blocks])
        small = max(np.abs(entries).max(), -int(self.low[part].min()), int(self.high[part].max())) < 1 << 12
        kind = np.int32 if small and entries.shape[1] <= 16 else np.int64
        values, entries = self.values[part][blocks].astype(kind), entries.astype(kind)
        distance = np.zeros((len(block), BLOCK_ROWS), kind)
        for k in range(entries.shape[1]):
            apart = values[block, :, k] - entries[entry, k][:, None]
            distance += apart * apart
        keys = distance.astype(np.int64) * len(entries) + entry[:, None]
        return np.minimum.reduceat(keys, np.searchsorted(block, np.arange(len(blocks))), axis=0)

    def totals(self, part: int, entries: np.ndarray) -> np.ndarray:
        """For each entry, how many vectors are nearest to it, and their sums."""
        listed = self.shortlists(part, entries)
        out = np.zeros((len(entries), 1 + entries.shape[1]), np.int64)
        alone = listed.sum(axis=1) == 1
        sizes = np.minimum(self.rows - np.arange(len(listed)) * BLOCK_ROWS, BLOCK_ROWS)
        np.add.at(out, listed[alone].argmax(axis=1), np.column_stack([sizes, self.sums[part]])[alone])
        rest = np.flatnonzero(~alone)
        if len(rest):
            found = self.nearest(part, rest, listed, entries) % len(entries)
            real = np.arange(BLOCK_ROWS) < sizes[rest][:, None]
            found, values = found[real], self.values[part][rest][real]
            out[:, 0] += np.bincount(found, minlength=len(entries))
            for k in range(entries.shape[1]):
                # exact: the sums of one chunk stay far below 2**53
                out[:, 1 + k] += np.bincount(found, values[:, k], len(entries)).astype(np.int64)
        return out

    def codes(self, part: int, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of each vector, and the distance."""
        keys = self.nearest(part, np.arange(self.low.shape[1]), self.shortlists(part, entries), entries).ravel()
        out = np.empty(self.rows, np.int64)
        out[self.order[part, : self.rows]] = keys[: self.rows]
        return out % len(entries), out // len(entries)


def _floors(column: pa.Array, scale: int) -> np.ndarray:
    """Scaled components as whole numbers, rounded down; all vectors of the column have one length."""
    if not len(column):
        return np.empty((0, 0), np.int64)
    scaled = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if np.abs(scaled).max() > LARGEST:
        raise ValueError(f"a component is beyond {LARGEST // scale} in size")
    return scaled.astype(np.int64).reshape(len(column), -1)


def _pack(parts: int, scale: int):
    def pack(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK_ROWS):
                piece = batch.slice(at, CHUNK_ROWS)
                chunk = Chunk.pack(_floors(piece.column(2), scale), parts)
                keep = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in piece.columns[:2]]
                yield pa.RecordBatch.from_arrays(
                    [*keep, *(pa.array([x], pa.binary()) for x in chunk.store())],
                    names=["vec_ids", "labels", *(name for name, _ in Chunk.FIELDS)],
                )

    return pack


def _chunks(batches, parts: int):
    for batch in batches:
        for row in range(batch.num_rows):
            ids, labels = (batch.column(k)[row].values for k in range(2))
            yield ids, labels, Chunk.load(len(ids), parts, [batch.column(k)[row].as_buffer() for k in range(2, 7)])


def improved(chunks: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks moved to the means of the parts nearest to each entry, rounded down; unused entries stay."""
    parts, entries, width = books.shape

    def totals(batches):
        out = np.zeros((parts, entries, 1 + width), np.int64)
        for _, _, chunk in _chunks(batches, parts):
            for p in range(parts):
                out[p] += chunk.totals(p, books[p])
        used = np.flatnonzero(out[:, :, 0].ravel())
        rows = out.reshape(-1, 1 + width)[used]
        sums = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), 1 + width).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(used), sums], names=["entry", "totals"])

    found = chunks.mapInArrow(totals, "entry bigint, totals array<bigint>").groupBy("entry")
    # one row for each entry of the codebooks
    rows = found.agg(*(F.sum(F.col("totals")[k]).alias(f"t{k}") for k in range(1 + width))).collect()
    books = books.copy()
    for entry, count, *sums in rows:
        books[entry // entries, entry % entries] = [s // count for s in sums]
    return books


def compress_vectors(
    vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256
) -> DataFrame:
    """``vec_id``, ``label``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256`` of each vector.

    ``vectors`` has ``vec_id`` (an integer), ``embedding`` (numbers, as many as
    ``parts`` divides) and ``label``; other columns are ignored. Components are
    multiplied by ``scale`` and rounded down. The codebooks, at most 256
    ``entries`` each, begin with the vectors of the smallest ids and take
    ``rounds`` steps. ``code`` has two hex digits a part, ``error`` is the squared
    distance to the entries, and ``label_error`` its sum over the label.

    Left out are rows without a vector, with null or non-finite components, or of
    another length than the vector with the smallest id. Null labels count as one
    label. Rows without ``vec_id`` begin a codebook only if too few others exist;
    repeated rows are kept. An empty table gives no rows. Components that exceed
    ``LARGEST`` after scaling end the job.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    usable = usable.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0)).where(finite)
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).toArrow()["embedding"]
    length = len(first[0]) if len(first) else parts
    if length % parts:
        raise ValueError(f"{parts} parts do not divide vectors of {length} components")
    usable = usable.where(F.size("embedding") == length)
    first = first.filter(pc.equal(pc.list_value_length(first), length)).combine_chunks()
    books = _floors(first, scale).reshape(len(first), parts, length // parts).transpose(1, 0, 2)

    kind = dict(usable.dtypes)["label"]
    fields = ", ".join(f"{name} binary" for name, _ in Chunk.FIELDS)
    chunks = usable.mapInArrow(_pack(parts, scale), f"vec_ids array<bigint>, labels array<{kind}>, {fields}")
    chunks = reliable_checkpoint(chunks)
    for _ in range(rounds if len(first) else 0):
        books = improved(chunks, books)

    def coded(batches):
        for ids, labels, chunk in _chunks(batches, parts):
            codes, errors = zip(*(chunk.codes(p, books[p]) for p in range(parts)), strict=True)
            text = np.stack(codes, axis=1).astype(np.uint8).tobytes().hex().encode()
            ends = pa.array(np.arange(len(ids) + 1) * 2 * parts, pa.int32())
            names = pa.StringArray.from_buffers(len(ids), ends.buffers()[1], pa.py_buffer(text))
            yield pa.RecordBatch.from_arrays(
                [ids, labels, names, pa.array(np.sum(errors, axis=0))], names=["vec_id", "label", "code", "error"]
            )

    rows = reliable_checkpoint(chunks.mapInArrow(coded, f"vec_id bigint, label {kind}, code string, error bigint"))
    (other,) = spare_names(rows, "other_label")
    sums = rows.groupBy(F.col("label").alias(other)).agg(F.sum("error").alias("label_error"))
    sums = reliable_checkpoint(sums)
    if sums.count() <= BROADCAST_LABELS:
        sums = F.broadcast(sums)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return rows.join(sums, F.col("label").eqNullSafe(F.col(other))).select(
        *rows.columns, "label_error", F.lit(digest).alias("codebooks_sha256")
    )
