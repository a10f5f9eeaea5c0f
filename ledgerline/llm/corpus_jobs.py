"""Corpus jobs over a folder of Parquet tables.

Every function takes the session and the folder that holds ``documents`` and,
where needed, ``labels``, ``benchmark`` or ``conversations``, and applies one
operator with its usual parameters to the whole table.
"""

from __future__ import annotations

import os
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.benchmark_passages import find_benchmark_passages
from ledgerline.llm.chat_format import conversation_digests, format_conversations
from ledgerline.llm.hilbert_shards import hilbert_shards
from ledgerline.llm.language_codes import identify_languages
from ledgerline.llm.license_notices import scan_licenses
from ledgerline.llm.near_duplicates import near_duplicate_classes
from ledgerline.llm.quality_rules import quality_facts
from ledgerline.llm.quality_scores import score_quality
from ledgerline.llm.repeated_passages import remove_repeated_passages
from ledgerline.llm.source_mixing import mix_sources, word_count
from ledgerline.llm.token_alignment import align_tokenizers
from ledgerline.llm.token_files import read_token_files, write_token_files
from ledgerline.llm.vector_codes import compress_vectors
from ledgerline.session import reliable_checkpoint, shared_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer's file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold for holding it out, from its id alone."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 13 words or more that an earlier one has."""
    parsed = remove_repeated_passages(read_table(spark, folder, "documents"))
    return parsed.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality; a third is held out from training."""
    labels = read_table(spark, folder, "labels").where(fold("doc_id", 3) != 1)
    scored = score_quality(read_table(spark, folder, "documents"), labels.select("doc_id", F.col("quality").alias("label")))
    return scored.select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of a test item found in a document, with its place and edit distance."""
    return find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of copies and near copies that each document belongs to."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of each document.

    ``score`` is 1 if a phrase names a licence, else the best-covered share of
    twelve words of a notice.
    """
    found = scan_licenses(read_table(spark, folder, "documents"))
    starts = F.col("phrases")["start"]

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    phrases, notices = F.col("phrases")["label"], F.col("notices")["label"]
    covered = F.coalesce(F.array_max(F.col("notices")["covered"]), F.lit(0))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(phrases).alias("base_labels"),
        joined(F.concat(phrases, notices)).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.least(F.lit(1.0), covered / 12)).alias("score"),
        "notices",
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; a quarter is held out from training."""
    docs = read_table(spark, folder, "documents")
    found = identify_languages(docs, docs.where(fold("doc_id", 4) != 2))
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "ambiguous")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources with weights 1, 2, 3 takes."""
    docs = read_table(spark, folder, "documents")
    sizes = reliable_checkpoint(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return mix_sources(sizes).select("doc_id", "size", "source_size", "target", "taken", "source", "quota", "copies")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules measure in each document, and whether it is kept."""
    return quality_facts(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def conversation_texts(conversations: DataFrame) -> DataFrame:
    """Formats plain conversations (``conv_id``, ``turn``, ``role``, ``text``) and reads the result back."""
    part = F.struct(
        F.lit("text").alias("kind"),
        F.col("text"),
        F.lit(None).cast("string").alias("reference"),
        F.lit(None).cast("double").alias("amount"),
    )
    return conversation_digests(format_conversations(conversations.withColumn("parts", F.array(part))))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard and slot for each document, near others of like source, language and size."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        "source",
        "lang",
    )
    return hilbert_shards(docs, ["source", "lang", "size"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve",
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the token ids of all documents, and what each document's ids are when read back."""
    target = f"{shared_dir(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(read_table(spark, folder, "documents"), target, tokenizer_file("byte_bpe_50k.json"), end_id=2)

    @F.arrow_udf("bigint")
    def checksum(ids: pa.Array) -> pa.Array:
        data = memoryview(ids.flatten().to_numpy().astype("<u4").tobytes())
        ends = np.append(0, np.cumsum(pc.list_value_length(ids).to_numpy()) * 4).tolist()
        return pa.array([zlib.crc32(data[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())

    return read_token_files(spark, target).select(
        "doc_id", "start", F.size("ids").cast("bigint").alias("n_tokens"), checksum("ids").alias("ids_crc32")
    )


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Short codes of all embeddings, and what they lose."""
    return compress_vectors(read_table(spark, folder, "embeddings")).drop("label")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer lie against each other in each document."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    return align_tokenizers(read_table(spark, folder, "documents"), *files)
