"""Classes of documents that are copies or near copies of one another.

Texts are compared as bags of five-word shingles. Equal texts are set aside by
fingerprint first. The others get BagMinHash signatures, whose bands put
similar documents into common buckets. A bucket pairs each member with two
leaders, not with every other member; the pairs are verified on the full bags,
and verified links join into classes.

A member may be close to another member of its bucket but not to a given
leader. One leader is therefore the smallest id, often the original of later
copies, and the other is drawn anew for each bucket. Bands are also combined two
by two into finer buckets, whose members are much closer to one another.

Where a bucket still holds documents of several classes, near copies may be left
that are close to neither leader, as among pages with the same boilerplate. The
documents of such buckets go through an exact search for the missing links.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.bag_minhash import signatures
from ledgerline.llm.components import connected_components, stars
from ledgerline.llm.rare_shingles import links_across_classes
from ledgerline.llm.word_arrays import hash_words, mix, multiset_counts, run_starts, shingles, small_batches
from ledgerline.session import reliable_checkpoint

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 16 bands of 5 registers: a pair at the least similarity meets in a band with probability 0.998.
BANDS, BAND_ROWS = 16, 5


def band_keys(batches):
    """``doc_id`` and one key a band and a pair of neighbouring bands, for documents with words."""
    for batch in small_batches(batches):
        words = hash_words(batch.column("text"))
        rows, elements = shingles(words, SHINGLE_WORDS)
        found = signatures(batch.num_rows, rows, elements, BANDS * BAND_ROWS)
        filled = np.flatnonzero(np.diff(words.bounds) > 0)
        registers = found[filled].view(np.uint64).reshape(len(filled), BANDS, BAND_ROWS)
        keys = np.zeros((len(filled), BANDS), np.uint64)
        for k in range(BAND_ROWS):
            keys = mix(keys * np.uint64(31) + registers[:, :, k])
        keys = mix(keys + np.arange(BANDS, dtype=np.uint64))
        keys = np.hstack([keys, mix(keys * np.uint64(31) + np.roll(keys, -1, axis=1))])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").take(pa.array(filled)),
                pa.ListArray.from_arrays(
                    pa.array(np.arange(len(filled) + 1) * keys.shape[1], pa.int32()), pa.array(keys.view(np.int64).ravel())
                ),
            ],
            names=["doc_id", "keys"],
        )


def similarities(batches):
    """Weighted Jaccard similarity of the shingles of ``text_a`` and ``text_b``."""
    for whole in batches:
        for batch in small_batches([whole], "text_a"):
            sides = [shingles(hash_words(batch.column(name)), SHINGLE_WORDS) for name in ("text_a", "text_b")]
            parts = [multiset_counts(*side) for side in sides]
            rows, elements, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
            order = np.lexsort((elements, rows))
            rows, elements, counts = rows[order], elements[order], counts[order]
            new = run_starts(rows, elements)
            common = np.zeros(batch.num_rows)
            total = np.bincount(rows, counts, batch.num_rows)
            if len(new):
                twice = np.diff(np.append(new, len(rows))) == 2
                common = np.bincount(rows[new], np.minimum.reduceat(counts, new) * twice, batch.num_rows)
            shared = np.divide(common, total - common, out=np.zeros(batch.num_rows), where=total > common)
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(shared)], names=["a", "b", "similarity"]
            )


def candidate_pairs(keys: DataFrame) -> DataFrame:
    """Each member of a bucket with the two leaders of the bucket, every pair once."""
    members = keys.select("doc_id", F.explode("keys").alias("key"))
    leaders = members.groupBy("key").agg(
        F.min("doc_id").alias("first"),
        F.max("doc_id").alias("last"),
        F.min_by("doc_id", F.xxhash64("doc_id", "key")).alias("drawn"),
    )
    leaders = leaders.where("first < last").select("key", F.array("first", "drawn").alias("leaders"))
    pairs = members.join(leaders, "key").select("doc_id", F.explode("leaders").alias("leader")).where("leader <> doc_id")
    return pairs.select(F.least("leader", "doc_id").alias("a"), F.greatest("leader", "doc_id").alias("b")).distinct()


def verified_links(pairs: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs`` whose texts are at least so similar."""
    left = docs.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    right = docs.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    compared = (
        pairs.join(left, "b")
        .join(right, "a")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(similarities, "a bigint, b bigint, similarity double")
    )
    return compared.where(F.col("similarity") >= similarity).select("a", "b")


def unsettled_documents(keys: DataFrame, links: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id`` of the members of all buckets that hold several classes.

    ``links`` join each document ``b`` to the smallest ``a`` of its class.
    """
    classes = links.select(F.col("b").alias("doc_id"), F.col("a").alias("component"))
    # a bucket of two bands lies inside those of each
    members = keys.select("doc_id", F.slice("keys", 1, BANDS).alias("keys")).join(classes, "doc_id", "left")
    members = members.select(F.explode("keys").alias("key"), "doc_id", F.coalesce("component", "doc_id").alias("class_id"))
    mixed = members.groupBy("key").agg(F.min("class_id").alias("least"), F.max("class_id").alias("most"))
    return members.join(mixed.where("least < most").select("key"), "key").select("doc_id", "class_id").distinct()


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id``, ``text_id`` and ``class_id``.

    ``text_id`` is the smallest id with the same text and ``class_id`` the
    smallest id of the class. Documents of a class are joined by a chain of
    links of at least ``similarity``.

    ``docs`` has ``doc_id`` (an integer) and ``text``; other columns are
    ignored. Texts under five words match only if all their words are equal. A
    null text is like no other document; texts without words match if they are
    equal. Rows without ``doc_id`` are left out, and repeated rows of one id are
    one document with a row for each. An empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.where("doc_id is not null")
    prints = docs.select(
        "doc_id",
        F.when(F.col("text").isNull(), F.concat(F.lit("null "), F.col("doc_id").cast("string")))
        .otherwise(F.md5("text"))
        .alias("print"),
    )
    texts = prints.groupBy("print").agg(F.min("doc_id").alias("text_id"))
    copies = reliable_checkpoint(prints.join(texts, "print").select("doc_id", "text_id"))

    keys = docs.mapInArrow(band_keys, "doc_id bigint, keys array<bigint>")
    firsts = copies.where("doc_id = text_id").select("doc_id").distinct()
    keys = reliable_checkpoint(keys.join(firsts, "doc_id", "left_semi"))
    links = stars(verified_links(candidate_pairs(keys), docs, similarity))
    unsettled = reliable_checkpoint(docs.join(unsettled_documents(keys, links), "doc_id"))
    missed = links_across_classes(
        unsettled, SHINGLE_WORDS, similarity, lambda pairs: verified_links(pairs, unsettled, similarity)
    )
    classes = connected_components(links.unionAll(missed))
    return (
        copies.join(classes.withColumnRenamed("node", "text_id"), "text_id", "left")
        .select("doc_id", "text_id", F.coalesce("component", "text_id").alias("class_id"))
    )
