"""Quality scores of documents from a byte-level convolutional network."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.byte_network import initial_weights, score, train
from ledgerline.llm.training_samples import labelled_sample
from ledgerline.llm.word_arrays import slices, text_bytes

#: Training documents of each label, at most.
PER_LABEL = 1000


def score_quality(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> DataFrame:
    """One row per document: ``doc_id`` and ``score``, the probability of label 1.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and a
    ``label`` of 0 or 1 for the documents the network may learn from. It is
    trained on up to ``per_label`` whole texts of each label and then scores
    every whole text, labelled or not. Other columns are ignored. Null and empty
    texts are scored as a text without any response; labels that are null, or
    whose text is, teach nothing. If only one label is left, all scores are that
    label; if none is, they are 0.5. An empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    labels = labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("label").cast("int").alias("label"))
    sample = labelled_sample(docs, labels, per_label)
    answers = np.array([r["label"] for r in sample], np.float32)
    weights = initial_weights()
    constant = 0.5 if not sample else float(answers[0]) if answers.min() == answers.max() else None
    if constant is None:
        weights = train(*text_bytes(pa.array([r["text"] for r in sample])), answers)

    def rate(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            out = np.full(batch.num_rows, constant if constant is not None else np.nan)
            for low, high in slices(offsets) if constant is None else ():
                part = offsets[low : high + 1]
                out[low:high] = score(weights, data[part[0] : part[-1]], part - part[0])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out)], names=["doc_id", "score"])

    return docs.mapInArrow(rate, "doc_id bigint, score double")
