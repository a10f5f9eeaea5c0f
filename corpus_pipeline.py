"""Preparation of a training corpus, from raw documents to shards.

Each stage takes what the one before has kept and returns documents with the
same columns; the last adds their place in the shards. ``run`` applies them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.benchmark_passages import without_benchmark_passages
from ledgerline.llm.corpus_jobs import read_table
from ledgerline.llm.hilbert_shards import hilbert_shards
from ledgerline.llm.near_duplicates import near_duplicate_classes
from ledgerline.llm.quality_rules import quality_facts
from ledgerline.llm.running_places import spare_names
from ledgerline.llm.source_mixing import mix_sources, word_count
from ledgerline.session import reliable_checkpoint


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    # the document's own columns travel in a struct, out of the way of the rules' columns
    plain = docs.select(F.struct(*docs.columns).alias("document"), "text")
    # a plain filter would be pushed below the rules and compute them once for each use in the verdict
    return quality_facts(plain).select(F.inline(F.when(F.col("kept"), F.array("document"))))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies, and one of repeated rows.

    Documents without an id stay, but for rows that repeat their text.
    """
    copy, text_hash = spare_names(docs, "copy_id", "text_hash")
    classes = near_duplicate_classes(docs).where("doc_id <> class_id").select(F.col("doc_id").alias(copy)).distinct()
    firsts = docs.join(classes, F.col("doc_id") == F.col(copy), "left_anti").withColumn(text_hash, F.md5("text"))
    return firsts.dropDuplicates(["doc_id", text_hash]).drop(text_hash)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return without_benchmark_passages(docs, read_table(spark, folder, "benchmark"))


def mix_by_weight(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that each source comes near its target; repeats are rows."""
    chosen, copies = spare_names(docs, "chosen_id", "copies")
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).dropDuplicates(["doc_id"])
    mixed = mix_sources(reliable_checkpoint(sizes)).where("copies > 0")
    mixed = mixed.select(F.col("doc_id").alias(chosen), F.sequence(F.lit(1), F.col("copies")).alias(copies))
    rows = docs.join(mixed, F.col("doc_id").eqNullSafe(F.col(chosen)))
    return rows.select(*docs.columns, F.explode(copies).alias(copies)).drop(copies)


def cut_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the shard and slot of each document, near others of like source, language and size."""
    (size,) = spare_names(docs, "text_bytes")
    sized = docs.withColumn(size, F.coalesce(F.octet_length("text"), F.lit(0)))
    return hilbert_shards(sized, ["source", "lang", size]).drop(size)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_each_class),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_by_weight),
    ("shards", cut_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``.

    Stages read their documents more than once, so what each keeps is stored in
    the shared checkpoint folder before the next begins.
    """
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = reliable_checkpoint(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
