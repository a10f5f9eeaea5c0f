"""Language identification with error-correcting output codes.

Each language has a codeword. For every bit a classifier over byte trigrams
tells the languages with a one from those with a zero, so a language is
recognised by many different comparisons and a few wrong bits do no harm.
Decoding sums, over the bits, how badly the classifier's margin fits the
codeword, each bit weighted by its reliability, and takes the language with the
least loss. A close second is flagged as ambiguous.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.training_samples import labelled_sample
from ledgerline.llm.word_arrays import FOLD_CASE, slices, text_bytes

#: Columns that trigrams are hashed into.
COLUMNS = 4096
#: Training documents in all and of each language, at most.
MOST_DOCUMENTS, PER_LANGUAGE = 4000, 400
RIDGE = 0.1
#: A score below this means that the second-best language fits nearly as well.
CLEAR = 0.6
UNDETERMINED = "und"


class Codes(NamedTuple):
    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray


def trigram_profile(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per document: square roots of its trigram shares, a vector of length 1."""
    documents = len(offsets) - 1
    folded = FOLD_CASE[data].astype(np.int32)
    code = np.full(len(data), COLUMNS, np.int64)
    if len(data) > 2:
        mixed = folded[:-2] * 0x2F0B + folded[1:-1] * 0x01A5 + folded[2:] * 0x3D
        code[:-2] = (mixed ^ (mixed >> 9)) & (COLUMNS - 1)
    ends = offsets[1:][np.diff(offsets) > 0]
    code[ends - 1] = COLUMNS  # no trigram begins in the last two bytes of a text
    code[np.maximum(ends - 2, 0)] = COLUMNS
    code += np.repeat(np.arange(documents) * (COLUMNS + 1), np.diff(offsets))
    counts = np.bincount(code, minlength=documents * (COLUMNS + 1)).reshape(documents, COLUMNS + 1)[:, :COLUMNS]
    total = counts.sum(axis=1, keepdims=True)
    return np.sqrt(counts / np.maximum(total, 1)).astype(np.float32)


def codewords(count: int) -> np.ndarray:
    """A row of -1 and 1 for each language: all ways to part up to five, else seeded words far apart."""
    if count <= 5:
        columns = np.arange(1, max(2, 2 ** (count - 1)))
        return np.where((columns[None, :] >> np.arange(count)[:, None]) & 1, 1, -1)
    rng, best, apart = np.random.default_rng(count), None, -1
    for _ in range(200):
        words = rng.choice([-1, 1], (count, 10 * int(np.ceil(np.log2(count)))))
        agree = words @ words.T - np.eye(count) * 10**6
        nearest = words.shape[1] - agree.max()
        if nearest > apart and (np.abs(words.sum(axis=0)) < count).all():
            best, apart = words, nearest
    return best


def train(texts: list[str], labels: list[str]) -> Codes | None:
    """Ridge classifiers for all bits, weighted by their leave-one-out accuracy."""
    languages = sorted(set(labels))
    if not languages:
        return None
    profiles = np.vstack([trigram_profile(*text_bytes(pa.array([text]))) for text in texts]).astype(np.float64)
    words = codewords(len(languages))
    bits = words[[languages.index(x) for x in labels]]
    inverse = np.linalg.inv(profiles @ profiles.T + RIDGE * np.eye(len(texts)))
    shares = inverse @ bits
    left_out = bits - shares / np.diag(inverse)[:, None]
    reliability = np.maximum(2 * np.mean(left_out * bits > 0, axis=0) - 1, 0.01)
    return Codes(languages, words, (profiles.T @ shares).astype(np.float32), reliability / reliability.sum())


def decode(codes: Codes, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the language with the least loss, and a score from 0.5 (a tie) to 1."""
    margins = profiles @ codes.weights
    loss = (np.maximum(0, 1 - margins[:, None, :] * codes.codewords[None, :, :]) ** 2 * codes.reliability).sum(axis=2)
    best = loss.argmin(axis=1)
    if len(codes.languages) == 1:
        return best, np.ones(len(best))
    least = np.partition(loss, 1, axis=1)[:, :2]
    return best, (least[:, 1] + 1e-9) / (least.sum(axis=1) + 2e-9)


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    ``docs`` has ``doc_id`` and ``text``. ``labelled`` has ``doc_id``, ``text``
    and ``lang``, and is all that the classifiers learn from: up to 400 texts of
    each language and 4,000 in all. Other columns are ignored and rows without a
    text or language teach nothing. A text that is null or has no letter gets
    ``und`` and a score of 0, as do all texts if nothing is labelled. An empty
    table gives no rows.
    """
    known = labelled.select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("label"))
    known = known.where("text is not null and label is not null")
    languages = max(1, known.agg(F.approx_count_distinct("label")).first()[0])
    sample = labelled_sample(known, known, max(2, min(PER_LANGUAGE, MOST_DOCUMENTS // languages)))
    codes = train([r["text"] for r in sample], [r["label"] for r in sample])

    def identify(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            names = np.full(batch.num_rows, UNDETERMINED, object)
            score = np.zeros(batch.num_rows)
            for low, high in slices(offsets) if codes else ():
                part = offsets[low : high + 1]
                best, score[low:high] = decode(codes, trigram_profile(data[part[0] : part[-1]], part - part[0]))
                names[low:high] = np.array(codes.languages, object)[best]
            silent = ~batch.column("has_letter").to_numpy(zero_copy_only=False).astype(bool)
            names[silent], score[silent] = UNDETERMINED, 0
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score), pa.array((score > 0) & (score < CLEAR))],
                names=["doc_id", "lang_pred", "score", "ambiguous"],
            )

    text = F.col("text").cast("string")
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        text.alias("text"),
        F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("has_letter"),
    ).mapInArrow(identify, "doc_id bigint, lang_pred string, score double, ambiguous boolean")
