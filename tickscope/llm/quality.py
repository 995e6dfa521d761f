"""A quality classifier: logistic regression on hashed word n-grams, trained online.

Training follows the regularised leader (FTRL-proximal): each feature keeps the sum of its
gradients and of their squares, and its weight is worked out from them when it is needed,
exactly zero until the evidence outweighs the L1 penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.llm.corpus import fold, id_and_text, sampled_ids, table
from tickscope.llm.text_features import WordHasher, mixed, pieces


@dataclass(frozen=True)
class QualitySettings:
    """``training_rows`` bounds the labelled documents that are learned from; scoring always covers all."""

    training_rows: int = 20_000
    epochs: int = 4
    bits: int = 18
    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.05


def gram_buckets(words: np.ndarray, text: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all single words and pairs of neighbours, with the text each stands in.

    A word that follows itself gives the same pair whatever the word is, since stuttering text
    is poor in any vocabulary.
    """
    together = text[:-1] == text[1:]
    first, second = words[:-1][together], words[1:][together]
    pairs = np.where(first == second, np.uint64(0), mixed(first * np.uint64(3) + second))
    return np.concatenate([words, pairs]) >> np.uint64(64 - bits), np.concatenate([text, text[:-1][together]])


def _vectors(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Each text as its distinct buckets and their counts."""
    hasher = WordHasher()
    for batch in batches:
        found: list[list[np.ndarray]] = [[] for _ in range(batch.num_rows)]
        for rows, starts, data in pieces(batch.column("text")):
            buckets, text = gram_buckets(*hasher(starts, data), bits)
            order = np.argsort(text, kind="stable")
            cuts = np.searchsorted(text[order], np.arange(1, len(rows)))
            for row, own in zip(rows, np.split(buckets[order], cuts), strict=True):
                found[row].append(own)
        distinct = [np.unique(np.concatenate(x), return_counts=True) if x else ((), ()) for x in found]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("label"),
                pa.array([np.asarray(b, np.int32) for b, _ in distinct], pa.list_(pa.int32())),
                pa.array([np.asarray(c, np.float32) for _, c in distinct], pa.list_(pa.float32())),
            ],
            ["label", "buckets", "counts"],
        )


def scaled(counts: np.ndarray) -> np.ndarray:
    """Counts over the square root of their sum: a long text weighs more, but not in proportion."""
    return counts / np.sqrt(max(counts.sum(), 1.0))


def _learn(batches: Iterator[pa.RecordBatch], s: QualitySettings) -> Iterator[pa.RecordBatch]:
    """One pass over the ordered examples; the last bucket is the intercept."""
    size = 1 << s.bits
    z, n = np.zeros(size + 1), np.zeros(size + 1)

    def weights(i):
        return np.where(np.abs(z[i]) <= s.l1, 0, -(z[i] - np.sign(z[i]) * s.l1) / ((s.beta + np.sqrt(n[i])) / s.alpha + s.l2))

    for batch in batches:
        for label, buckets, counts in zip(*(batch.column(c) for c in ("label", "buckets", "counts")), strict=True):
            i = np.append(buckets.values.to_numpy(), size)
            x = np.append(scaled(counts.values.to_numpy().astype(float)), 1.0)
            w = weights(i)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label.as_py()) * x
            step = (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / s.alpha
            z[i] += g - step * w
            n[i] += g * g
    yield pa.RecordBatch.from_arrays([pa.array([weights(slice(None)).astype(np.float32).tobytes()])], ["weights"])


def train_quality(docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()) -> np.ndarray:
    """Learn weights from ``labels`` (doc_id, quality) of ``docs`` (doc_id, text).

    Labels that are null or have no document teach nothing; a document labelled twice counts
    with its lower label. Without any label all weights are 0, and every score is 0.5.
    """
    chosen = sampled_ids(
        labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").cast("double").alias("label")),
        settings.training_rows,
    )
    # At most training_rows small rows, so they can go to every task that reads texts.
    examples = id_and_text(docs).join(F.broadcast(chosen), "doc_id").select("label", "text")
    vectors = examples.mapInArrow(lambda b: _vectors(b, settings.bits), "label double, buckets array<int>, counts array<float>")
    ordered = (
        vectors.withColumn("epoch", F.explode(F.array(*map(F.lit, range(settings.epochs)))))
        .repartition(1)
        .sortWithinPartitions("epoch", F.xxhash64("buckets", "epoch"), "label")
        .select("label", "buckets", "counts")
    )
    learned = ordered.mapInArrow(lambda b: _learn(b, settings), "weights binary").collect()
    return np.frombuffer(learned[0].weights, np.float32) if learned else np.zeros((1 << settings.bits) + 1, np.float32)


def text_scores(texts: pa.Array, weights: np.ndarray, hasher: WordHasher) -> np.ndarray:
    """The chance of good quality of each text: a sparse dot product of its buckets with the weights."""
    bits = (len(weights) - 1).bit_length() - 1
    dot, total = np.zeros(len(texts)), np.zeros(len(texts))
    for rows, starts, data in pieces(texts):
        buckets, text = gram_buckets(*hasher(starts, data), bits)
        dot[rows] += np.bincount(text, weights[buckets], len(rows))
        total[rows] += np.bincount(text, minlength=len(rows))
    logit = dot / np.sqrt(np.maximum(total, 1)) + weights[-1]
    return 1 / (1 + np.exp(-np.clip(logit, -500, 500)))


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Score every document: (doc_id, score), 0 to 1, higher where quality is likelier.

    A null or empty text has no words and gets the score of the intercept alone. Repeated rows
    are scored each on its own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(text_scores(batch.column("text"), shared.value, hasher))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return id_and_text(docs).mapInArrow(run, f"doc_id {kind}, score double")


def keep_quality(docs: DataFrame, weights: np.ndarray, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score at least ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            texts = batch.column("text").fill_null("")
            yield batch.filter(pa.array(text_scores(texts, shared.value, hasher) >= threshold))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """The quality score of every document, learned from the labels outside the held-out fifth."""
    docs = table(spark, data_dir, "documents")
    weights = train_quality(docs, table(spark, data_dir, "labels").where(fold(F.col("doc_id"), 5) != 0))
    return score_quality(docs, weights).select(
        "doc_id",
        (fold(F.col("doc_id"), 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
