"""Token ids in compressed files, one frame for each document.

Documents lie in ascending order of their ids. Each is compressed by itself, so
one document can be read without its neighbours. Short documents alone compress
badly; a dictionary trained on serialised ids makes up for that. It is stored
beside the files, and every block names it by its hash.

A folder holds two Parquet tables. ``dictionary`` has one row. Each row of
``blocks`` stands for a run of documents: their ids and token counts, the end of
each frame, and the frames as one binary value. Spark writes and commits them
like any table, so they survive lost executors and lie in any file system.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.token_pieces import cut_pieces, cuts_at_spaces, joined, runs
from ledgerline.llm.word_arrays import small_batches, text_bytes

#: Bytes of text in a block, about.
BLOCK_BYTES = 1 << 22
#: The dictionary learns from the first characters of so many documents and has at most so many bytes.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS, DICTIONARY_BYTES = 2_000, 2_000, 1 << 16
LEVEL = 3
#: Pieces of text that go through the tokenizer at once.
PIECES_AT_ONCE = 1 << 13

BLOCK_COLUMNS = {
    "part": "int",
    "tokens_before": "bigint",
    "tokens": "bigint",
    "first_id": "bigint",
    "last_id": "bigint",
    "doc_ids": "array<bigint>",
    "counts": "array<bigint>",
    "ends": "array<bigint>",
    "id_bytes": "int",
    "dictionary": "string",
    "frames": "binary",
}


@lru_cache(maxsize=2)
def _tokenizer(definition: bytes) -> tuple[Tokenizer, np.ndarray | None]:
    """The tokenizer, and the bytes of each token if texts may be cut at spaces."""
    tokenizer = Tokenizer.from_buffer(definition)
    if not cuts_at_spaces(definition):
        return tokenizer, None
    # each character of a token stands for one byte, but for control tokens
    sizes = np.array([len(tokenizer.id_to_token(k) or "") for k in range(tokenizer.get_vocab_size())])
    for k, token in tokenizer.get_added_tokens_decoder().items():
        sizes[k] = len(token.content.encode())
    return tokenizer, sizes


def _piece_ids(texts: pa.LargeStringArray, tokenizer: Tokenizer, sizes: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all pieces in order, and how many each has."""
    longer, _ = joined(texts, at_spaces=sizes is not None)
    encoded = [e.ids for e in tokenizer.encode_batch_fast(longer, add_special_tokens=False)]
    counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
    ids = np.fromiter(chain.from_iterable(encoded), np.int32, int(counts.sum()))
    if sizes is not None:
        ends = text_bytes(texts)[1][1:]
        counts = np.bincount(np.searchsorted(ends, np.cumsum(sizes[ids])), minlength=len(texts))
    return ids, counts


def token_ids(column: pa.Array, definition: bytes, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in order, ``end_id`` after each, and where each text begins."""
    tokenizer, sizes = _tokenizer(definition)
    pieces = cut_pieces(column, at_spaces=sizes is not None)
    parts = [(np.array([end_id], np.int32), np.ones(1, np.int64))]
    for at in range(0, len(pieces.texts), PIECES_AT_ONCE):
        parts.append(_piece_ids(pieces.texts.slice(at, PIECES_AT_ONCE), tokenizer, sizes))
    known, sizes = (np.concatenate(x) for x in zip(*parts, strict=True))
    # piece 0, the end, goes behind the last piece of each text
    order = np.insert(pieces.index + 1, pieces.bounds[1:], 0)
    bounds = pieces.bounds + np.arange(len(pieces.bounds))
    lengths = sizes[order]
    return known[runs((np.cumsum(sizes) - sizes)[order], lengths)], np.append(0, np.cumsum(lengths))[bounds]


def _dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary; too small a sample is one itself."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def write_token_files(docs: DataFrame, folder: str, definition: bytes, end_id: int) -> None:
    """Store the token ids of ``docs`` (``doc_id``, ``text``) in the new folder ``folder``.

    ``definition`` is the content of a tokenizer's JSON file. ``end_id`` follows
    every document; a null text is an empty one. Rows without ``doc_id`` come
    first, and repeated ids stand side by side. An empty table gives no blocks.

    A text is held in memory as a whole, with about thirty bytes for each of its own.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    width = 2 if max(_tokenizer(definition)[0].get_vocab_size(), end_id + 1) <= 1 << 16 else 4

    drawn = docs.select(F.xxhash64("doc_id").alias("draw"), F.left("text", F.lit(SAMPLE_CHARACTERS)).alias("text"))
    texts = drawn.orderBy("draw", "text").limit(SAMPLE_DOCUMENTS).toArrow()["text"]
    ids, bounds = token_ids(texts, definition, end_id)
    dictionary = _dictionary([ids[a:b].astype(f"<u{width}").tobytes() for a, b in zip(bounds[:-1], bounds[1:])])
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, dictionary)], "name string, content binary").write.parquet(f"{folder}/dictionary")

    def blocks(batches):
        part, before = TaskContext.get().partitionId(), 0
        press = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in small_batches(batches, most=BLOCK_BYTES):
            ids, bounds = token_ids(batch.column("text"), definition, end_id)
            data = memoryview(ids.astype(f"<u{width}").tobytes())
            frames = [press.compress(data[a:b]) for a, b in zip(bounds[:-1] * width, bounds[1:] * width)]
            doc_ids = batch.column("doc_id")
            known = doc_ids.drop_null()
            lists = (doc_ids, np.diff(bounds), np.cumsum([len(f) for f in frames]))
            one = (part, before, len(ids), known[0] if len(known) else None, known[-1] if len(known) else None)
            row = [pa.array([v], t) for v, t in zip(one, (pa.int32(), *[pa.int64()] * 4), strict=True)]
            row += [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v, pa.int64())) for v in lists]
            row += [pa.array([width], pa.int32()), pa.array([name]), pa.array([b"".join(frames)])]
            before += len(ids)
            yield pa.RecordBatch.from_arrays(row, names=list(BLOCK_COLUMNS))

    # ids that repeat are dealt by text as well, so no one of them fills a task
    key = ["doc_id", F.xxhash64("text")]
    ordered = docs.repartitionByRange(*key).sortWithinPartitions(*key)
    ordered.mapInArrow(blocks, ", ".join(f"{c} {t}" for c, t in BLOCK_COLUMNS.items())).write.parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` of each stored document.

    With ``doc_ids``, a short list, only blocks that may hold these documents are
    read, and only their frames are decompressed.
    """
    content = {r.name: r.content for r in spark.read.parquet(f"{folder}/dictionary").collect()}
    stored = spark.read.parquet(f"{folder}/blocks")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    # one small row for each written partition
    parts = parts.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("tokens_in_parts"))
    if doc_ids is not None:
        near = (F.lit(d).between(F.col("first_id"), F.col("last_id")) for d in doc_ids)
        stored = stored.where(reduce(lambda a, b: a | b, near, F.lit(False)))
    wanted = None if doc_ids is None else pa.array(doc_ids, pa.int64())

    def documents(batches):
        for batch in batches:
            for block in batch.to_struct_array():
                names, counts, ends = (block[c].values for c in ("doc_ids", "counts", "ends"))
                counts, ends = counts.to_numpy(), ends.to_numpy()
                rows = np.arange(len(names)) if wanted is None else np.flatnonzero(pc.is_in(names, wanted))
                words = zstandard.ZstdCompressionDict(content[block["dictionary"].as_py()])
                unpack, frames = zstandard.ZstdDecompressor(dict_data=words), block["frames"].as_buffer()
                starts, ends = np.append(0, ends)[rows], ends[rows]
                data = b"".join(unpack.decompress(frames[a:b]) for a, b in zip(starts.tolist(), ends.tolist()))
                ids = np.frombuffer(data, f"<u{block['id_bytes'].as_py()}").astype(np.int32)
                bounds = np.append(0, np.cumsum(counts[rows])).astype(np.int32)
                before = block["tokens_before"].as_py() + block["tokens_in_parts"].as_py()
                yield pa.RecordBatch.from_arrays(
                    [
                        names.take(pa.array(rows)),
                        pa.array(before + (np.cumsum(counts) - counts)[rows]),
                        pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids)),
                    ],
                    names=["doc_id", "start", "ids"],
                )

    return stored.join(F.broadcast(parts), "part").mapInArrow(documents, "doc_id bigint, start bigint, ids array<int>")
