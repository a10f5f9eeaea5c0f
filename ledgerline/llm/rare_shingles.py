"""Exact search for similar documents of different classes.

Put the shingles of all documents in one common order. Two documents of at least
a given similarity then share one of the first few of each (prefix filtering).
Any order gives the same result. Rare shingles first keeps the lists of
documents with a common shingle short, also where most of each document is
boilerplate.

The documents of a list are compared in blocks of bounded size, by sketches
whose differing bits never outnumber the differing shingles. What the sketches
cannot tell apart is left to a comparison of the texts.

One link joins two classes, however many documents of them are alike. The first
search therefore returns only the closest pair of two classes in a block. The
second search returns all pairs of the classes that are still apart.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import stars
from ledgerline.llm.word_arrays import hash_words, mix, multiset_counts, run_starts, shingles, small_batches
from ledgerline.session import reliable_checkpoint

#: Documents from which the frequent shingles are learnt; they only decide the order.
SAMPLE = 5_000
#: A shingle in fewer documents of the sample counts as rare.
FREQUENT = 3
#: Bytes of a sketch.
SKETCH_BYTES = 256
#: Most documents of a block, on average.
BLOCK_ROWS = 1_000


def _elements(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every shingle, sorted by row; repeats within a row get hashes of their own."""
    rows, values, counts = multiset_counts(*shingles(hash_words(column), length))
    repeat = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(rows, counts), mix(np.repeat(values, counts) + repeat.astype(np.uint64) * np.uint64(0xA24BAED4963EE407))


def _frequent(texts: DataFrame, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of frequent shingles, and how many documents of a sample have each."""

    def listed(batches):
        for batch in small_batches(batches):
            _, values = _elements(batch.column("text"), length)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64))], names=["shingle"])

    share = max(1, math.ceil(texts.count() / SAMPLE))
    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0).select("text")
    counts = sample.mapInArrow(listed, "shingle bigint").groupBy("shingle").agg(F.count("*").alias("n"))
    found = counts.where(F.col("n") >= FREQUENT).toArrow()
    values, n = found["shingle"].to_numpy().view(np.uint64), found["n"].to_numpy()
    order = np.argsort(values)
    return values[order], n[order]


def _prefixes(frequent: tuple[np.ndarray, np.ndarray], length: int, similarity: float):
    known, counts = frequent

    def read(batches):
        for batch in small_batches(batches):
            rows, values = _elements(batch.column("text"), length)
            often = np.zeros(len(values), np.int64)
            if len(known):
                places = np.minimum(np.searchsorted(known, values), len(known) - 1)
                often = np.where(known[places] == values, counts[places], 0)
            sketch = np.zeros((batch.num_rows, SKETCH_BYTES), np.uint8)
            bit = values % np.uint64(8 * SKETCH_BYTES)
            place = rows * SKETCH_BYTES + (bit >> np.uint64(3)).astype(np.int64)
            np.bitwise_xor.at(sketch.reshape(-1), place, np.uint8(1) << (bit & np.uint64(7)).astype(np.uint8))
            order = np.lexsort((values, often, rows))
            sizes = np.bincount(rows, minlength=batch.num_rows)
            rank = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            first = rank <= (sizes - np.ceil(similarity * sizes - 1e-6))[rows]
            bounds = np.append(0, np.cumsum(np.bincount(rows[first], minlength=batch.num_rows)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("class_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array([x.tobytes() for x in sketch], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values[order][first].view(np.int64))),
                ],
                names=["doc_id", "class_id", "size", "sketch", "shingles"],
            )

    return read


def _close_pairs(table: pa.Table, similarity: float, closest: bool) -> pa.RecordBatch:
    """Pairs of one list and different classes whose sketches allow the similarity; of two classes, all or the closest."""
    ids, classes, sizes, lists, low, high, block = (
        table[name].to_numpy() for name in ("doc_id", "class_id", "size", "shingle", "low", "high", "block")
    )
    sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(len(ids), -1)
    cell = np.cumsum(np.isin(np.arange(len(ids)), run_starts(lists, low, high)))
    at, step, found, apart = np.arange(len(ids)), 0, [np.empty((2, 0), np.int64)], [np.empty(0)]
    while len(at):
        step += 1
        at = at[at + step < len(ids)]
        at = at[cell[at] == cell[at + step]]
        # pairs inside one block are compared where the block meets itself
        a = at[(classes[at] != classes[at + step]) & ((low[at] == high[at]) | (block[at] != block[at + step]))]
        b = a + step
        total, least = sizes[a] + sizes[b], np.minimum(sizes[a], sizes[b])
        near = least >= similarity * (total - least) - 1e-6
        a, b, total = a[near], b[near], total[near]
        differ = np.bitwise_count(sketches[a] ^ sketches[b]).sum(axis=1, dtype=np.int64)
        near = differ <= (1 - similarity) / (1 + similarity) * total + 1e-6
        found.append(np.stack([a[near], b[near]]))
        apart.append(differ[near] / total[near])
    pairs = np.concatenate(found, axis=1)
    if closest:
        sides = np.sort(classes[pairs], axis=0)
        order = np.lexsort((np.concatenate(apart), *sides, cell[pairs[0]]))
        pairs, sides = pairs[:, order], sides[:, order]
        pairs = pairs[:, run_starts(cell[pairs[0]], *sides)]
    pairs = ids[pairs]
    return pa.RecordBatch.from_arrays([pa.array(pairs.min(axis=0)), pa.array(pairs.max(axis=0))], names=["a", "b"])


def _compare(similarity: float, closest: bool):
    def compare(batches):
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            # the last list of a batch may go on in the next
            starts = run_starts(*(table[name].to_numpy() for name in ("shingle", "low", "high")))
            whole = int(starts[-1]) if len(starts) else 0
            if whole:
                yield _close_pairs(table.slice(0, whole), similarity, closest)
            rest = table.slice(whole)
        if rest is not None and len(rest):
            yield _close_pairs(rest, similarity, closest)

    return compare


def _pairs(docs: DataFrame, similarity: float, closest: bool) -> DataFrame:
    """``a`` and ``b`` of pairs of different classes that may reach ``similarity``, every pair once."""
    listed = docs.select("row", "class_id", F.explode("shingles").alias("shingle"))
    lists = listed.groupBy("shingle").agg(
        F.min("class_id").alias("least"),
        F.max("class_id").alias("most"),
        F.count("*").alias("members"),
        F.bit_xor(F.xxhash64("row")).alias("who"),
    )
    # shingles of the same documents give the same pairs
    lists = lists.where("least < most").groupBy("who", "members").agg(F.min("shingle").alias("shingle"))
    blocks = F.ceil(F.col("members") / BLOCK_ROWS)
    placed = listed.join(lists, "shingle").select(
        "row", "shingle", blocks.alias("blocks"), F.pmod(F.xxhash64("row"), blocks).alias("block")
    )
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    met = met.select(
        "row", "shingle", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    cells = met.join(docs.drop("shingles"), "row")
    cells = cells.repartition("shingle", "low", "high").sortWithinPartitions("shingle", "low", "high")
    return cells.mapInArrow(_compare(similarity, closest), "a bigint, b bigint").distinct()


def links_across_classes(
    texts: DataFrame, length: int, similarity: float, verified: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Links ``a`` < ``b`` that join all classes with a pair of documents of at least ``similarity``.

    ``texts`` has ``doc_id``, ``text`` and ``class_id``. ``verified`` returns those
    of the pairs ``a``, ``b`` that reach the similarity.
    """
    read = _prefixes(_frequent(texts, length), length, similarity)
    columns = "doc_id bigint, class_id bigint, size bigint, sketch binary, shingles array<bigint>"
    docs = texts.select("doc_id", "class_id", "text").mapInArrow(read, columns)
    docs = reliable_checkpoint(docs.withColumn("row", F.monotonically_increasing_id()))
    links = reliable_checkpoint(verified(_pairs(docs, similarity, closest=True)))

    names = docs.select("doc_id", "class_id")
    sides = links.join(names.toDF("a", "class_a"), "a").join(names.toDF("b", "class_b"), "b")
    joined = stars(sides.select(F.col("class_a").alias("a"), F.col("class_b").alias("b")))
    joined = joined.select(F.col("b").alias("class_id"), F.col("a").alias("whole"))
    docs = docs.join(joined, "class_id", "left").withColumn("class_id", F.coalesce("whole", "class_id")).drop("whole")
    return links.unionAll(verified(_pairs(docs, similarity, closest=False)))
