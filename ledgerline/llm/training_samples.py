"""Bounded samples of labelled documents for models that are trained on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int, typical_bytes: int = 1 << 15) -> list[Row]:
    """``text`` and ``label`` of up to ``per_label`` documents of each label, the same ones in every run.

    ``labels`` has ``doc_id`` and ``label``. Documents are drawn by a hash of
    their id, those over ``typical_bytes`` only where a label lacks others.

    The ranking sees a bounded number of rows: each label's count gives the part
    of the hash range that holds about twice the documents needed, and all others
    are left out beforehand. Only ids and sizes are ranked; the ids chosen are
    then looked up in the documents.
    """
    draw = F.xxhash64("doc_id")
    sizes = docs.where("text is not null").select("doc_id", (F.octet_length("text") > typical_bytes).alias("long"))
    rows = sizes.join(labels.where("label is not null").select("doc_id", "label"), "doc_id")
    counts = rows.groupBy("label", "long").agg(F.count("*").alias("rows"))
    enough = (draw / 2.0**64 + 0.5) * F.col("rows") <= 2 * per_label + 100
    drawn = Window.partitionBy("label").orderBy("long", draw, "doc_id")
    chosen = (
        rows.join(F.broadcast(counts), ["label", "long"])
        .where(enough)
        .withColumn("place", F.row_number().over(drawn))
        .where(F.col("place") <= per_label)
        .select("doc_id", "label", "place")
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").collect()
    return sorted(rows, key=lambda r: (r["place"], str(r["label"]), r["text"]))
