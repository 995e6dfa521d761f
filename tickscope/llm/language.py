"""Language identification: multinomial logistic regression on TF-IDF character n-grams.

Character runs of one to three are hashed to buckets. Their document frequencies are counted
over every learning document; the weights are learned online from a bounded sample with
follow-the-regularised-leader steps under an elastic-net penalty, which leaves most of them
exactly zero. A temperature fitted on rows set apart then makes the scores honest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.llm.corpus import fold, id_and_text, table
from tickscope.llm.text_features import pieces

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageSettings:
    """About ``training_rows`` documents are learned from, and at most half as many more of rare languages.

    No language has fewer than ``least_rows`` of them, unless it has fewer documents.
    """

    training_rows: int = 12_000
    least_rows: int = 30
    epochs: int = 3
    bits: int = 15
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.01
    l2: float = 0.02
    calibration_share: int = 10  # one sampled document in so many fits the temperature


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # buckets + 1 rows (the last is the intercept), one column a language
    idf: np.ndarray
    temperature: float


class GramHasher:
    """Buckets of the character runs of a piece: letters in lower case, everything else as one blank."""

    def __init__(self, bits: int):
        self.shift = np.uint32(32 - bits)
        known = [chr(c) for c in range(0x530)]  # Latin, Greek and Cyrillic; other scripts have no case that matters
        self.letter = np.array([ord(c.lower()[0]) if c.isalpha() else 32 for c in known], np.uint32)

    def __call__(self, starts: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The buckets, and the index in ``starts`` of the text each stands in."""
        first_bytes = (data & 0xC0) != 0x80
        text = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(data))))[first_bytes]
        chars = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        if len(chars) != len(text):  # not valid UTF-8: take the bytes as they are
            chars, text = data.astype(np.uint32), np.searchsorted(starts, np.arange(len(data)), "right") - 1
        chars = np.where(chars < len(self.letter), self.letter[np.minimum(chars, len(self.letter) - 1)], chars)
        new = np.ones(len(chars), bool)
        new[1:] = (chars[1:] != 32) | (chars[:-1] != 32) | (text[1:] != text[:-1])
        chars, text = chars[new], text[new]
        found, own, run = [], [], np.zeros(len(chars), np.uint32)
        for n in range(1, 4):
            if len(chars) < n:
                break
            run = (run[: len(chars) - n + 1] + chars[n - 1 :]) * np.uint32(0x9E3779B1) + np.uint32(n)
            whole = text[: len(run)] == text[n - 1 :]
            found.append(((run ^ (run >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> self.shift)[whole])
            own.append(text[: len(run)][whole])
        return np.concatenate(found), np.concatenate(own)


def _document_counts(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """How many texts of this task hold each bucket; bucket -1 counts the texts themselves."""
    hasher, count, texts = GramHasher(bits), np.zeros(1 << bits, np.int64), 0
    for batch in batches:
        texts += batch.num_rows
        row_now, seen = -1, np.zeros(1 << bits, bool)
        for rows, starts, data in pieces(batch.column("text")):
            buckets, text = hasher(starts, data)
            if len(rows) == 1:  # perhaps one of several pieces of a long text
                if rows[0] != row_now:
                    row_now, seen = rows[0], np.zeros(1 << bits, bool)
                new = np.unique(buckets)
                new = new[~seen[new]]
                seen[new] = True
                count[new] += 1
            else:
                key = np.unique(text.astype(np.int64) << bits | buckets)
                count += np.bincount(key & ((1 << bits) - 1), minlength=1 << bits)
    used = np.flatnonzero(count)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(count[used], texts))], ["bucket", "texts"])


def document_frequencies(texts: DataFrame, bits: int) -> np.ndarray:
    """Inverse document frequency of each bucket over all rows of ``texts``."""
    counted = texts.select("text").mapInArrow(lambda b: _document_counts(b, bits), "bucket long, texts long")
    rows = counted.groupBy("bucket").agg(F.sum("texts").alias("texts")).collect()  # one row a bucket at most
    found = {r.bucket: r.texts for r in rows}
    total, idf = found.pop(-1, 0), np.zeros(1 << bits)
    idf[list(found)] = np.log((1 + total) / (1 + np.array(list(found.values()), float))) + 1
    return idf


def _vectors(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    hasher = GramHasher(bits)
    for batch in batches:
        counts = []
        found = {}
        for rows, starts, data in pieces(batch.column("text")):
            buckets, text = hasher(starts, data)
            keys, times = np.unique(text.astype(np.int64) << bits | buckets, return_counts=True)
            cuts = np.searchsorted(keys >> bits, np.arange(1, len(rows)))
            for row, k, t in zip(rows, np.split(keys & ((1 << bits) - 1), cuts), np.split(times, cuts), strict=True):
                found.setdefault(row, []).append((k, t))
        for row in range(batch.num_rows):
            whole = np.zeros(1 << bits, np.float32)
            for k, t in found.get(row, ()):
                whole[k] += t
            used = np.flatnonzero(whole)
            counts.append((used.astype(np.int32), whole[used]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), pa.array([k for k, _ in counts], pa.list_(pa.int32())), pa.array([t for _, t in counts], pa.list_(pa.float32()))],
            ["label", "buckets", "counts"],
        )


SHARPNESS = 30.0  # brings the mean of a text's weights to the scale of the intercept


def _learn(batches: Iterator[pa.RecordBatch], idf: np.ndarray, classes: int, s: LanguageSettings) -> Iterator[pa.RecordBatch]:
    """One pass over the ordered examples; those set apart come last and only fit the temperature."""
    z, n = np.zeros((len(idf) + 1, classes)), np.zeros((len(idf) + 1, classes))
    logits, truth = [], []

    def weights(i):
        return np.where(np.abs(z[i]) <= s.l1, 0, -(z[i] - np.sign(z[i]) * s.l1) / ((s.beta + np.sqrt(n[i])) / s.alpha + s.l2))

    for batch in batches:
        for apart, label, buckets, counts in zip(*(batch.column(c) for c in ("apart", "label", "buckets", "counts")), strict=True):
            i = buckets.values.to_numpy()
            x = counts.values.to_numpy() * idf[i]
            x, i = np.append(SHARPNESS * x / max(x.sum(), 1e-9), 1.0), np.append(i, len(idf))
            w = weights(i)
            logit = x @ w
            if apart.as_py():
                logits.append(logit)
                truth.append(label.as_py())
                continue
            p = np.exp(logit - logit.max())
            p /= p.sum()
            p[label.as_py()] -= 1
            g = x[:, None] * p
            step = (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / s.alpha
            z[i] += g - step * w
            n[i] += g * g
    yield pa.RecordBatch.from_arrays(
        [pa.array([weights(slice(None)).astype(np.float32).tobytes()]), pa.array([best_temperature(np.array(logits), np.array(truth, int))])],
        ["weights", "temperature"],
    )


def best_temperature(logits: np.ndarray, truth: np.ndarray) -> float:
    """The divisor of the logits under which the true classes are likeliest; 1 without rows to tell."""
    if not len(truth):
        return 1.0
    tried = np.geomspace(0.2, 10, 60)

    def loss(t):
        v = logits / t
        top = v.max(axis=1)
        return np.mean(top + np.log(np.exp(v - top[:, None]).sum(axis=1)) - v[np.arange(len(truth)), truth])

    return float(tried[int(np.argmin([loss(t) for t in tried]))])


def sampled_by_language(spoken: DataFrame, settings: LanguageSettings) -> tuple[list[str], DataFrame]:
    """All languages of ``spoken``, and a bounded sample of its rows in which each of them occurs.

    Languages are drawn in proportion to their documents, rare ones more often. A hash of ``doc_id``
    decides, so that reruns choose the same rows.
    """
    rows = {r.lang: r["count"] for r in spoken.groupBy("lang").count().orderBy("lang").collect()}  # one row a language
    if not rows:
        return [], spoken
    least = max(settings.least_rows, settings.training_rows / 2 / len(rows))
    shares = [max(settings.training_rows / sum(rows.values()), least / n) for n in rows.values()]
    drawn = F.xxhash64(F.col("doc_id"), F.lit(17)) / 2.0**64 + 0.5
    share = F.get(F.lit(shares), F.array_position(F.lit([*rows]), F.col("lang")).cast("int") - 1)
    return [*rows], spoken.where(drawn <= share)


def train_language(docs: DataFrame, settings: LanguageSettings = LanguageSettings()) -> LanguageModel:
    """Learn from the rows of ``docs`` (doc_id, text, lang) that have a language; the others teach nothing."""
    spoken = docs.where("lang is not null and doc_id is not null")
    languages, chosen = sampled_by_language(spoken, settings)
    idf = document_frequencies(id_and_text(spoken), settings.bits)
    if not languages:
        return LanguageModel([], np.zeros((len(idf) + 1, 0), np.float32), idf, 1.0)
    label = F.array_position(F.lit(languages), F.col("lang")).cast("int") - 1
    examples = chosen.select(label.alias("label"), F.coalesce("text", F.lit("")).alias("text"))
    apart = F.xxhash64("buckets") % settings.calibration_share == 0
    epochs = F.when(apart, F.array(F.lit(settings.epochs))).otherwise(F.array(*map(F.lit, range(settings.epochs))))
    ordered = (
        examples.mapInArrow(lambda b: _vectors(b, settings.bits), "label int, buckets array<int>, counts array<float>")
        .select("*", apart.alias("apart"), F.explode(epochs).alias("epoch"))
        .repartition(1)
        .sortWithinPartitions("epoch", F.xxhash64("buckets", "epoch"), "label")
        .select("apart", "label", "buckets", "counts")
    )
    learned = ordered.mapInArrow(lambda b: _learn(b, idf, len(languages), settings), "weights binary, temperature double").first()
    return LanguageModel(languages, np.frombuffer(learned.weights, np.float32).reshape(-1, len(languages)), idf, learned.temperature)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The likeliest language of every document: (doc_id, lang_pred, score).

    A text that is null or has no letter is ``und`` with score 0, as is every text when the
    model has learned no language. Repeated rows are judged each on its own.
    """
    # Plain arrays, since executors need not have this package to read them.
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.weights, model.idf, model.temperature))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m, letter = LanguageModel(*shared.value), re.compile(r"[^\W\d_]")
        hasher = GramHasher(len(m.idf).bit_length() - 1)
        languages = np.array([*m.languages, UNDETERMINED], object)
        table = np.column_stack([m.weights[:-1] * m.idf[:, None], m.idf])
        for batch in batches:
            total = np.zeros((batch.num_rows, table.shape[1]))
            lettered = np.zeros(batch.num_rows, bool)
            for rows, starts, data in pieces(batch.column("text")):
                buckets, text = hasher(starts, data)
                for k in range(table.shape[1]):
                    total[rows, k] += np.bincount(text, table[buckets, k], len(rows))
                ends = [*starts[1:], len(data)]
                lettered[rows] |= [bool(letter.search(data[a:b].tobytes().decode("utf-8", "replace"))) for a, b in zip(starts, ends, strict=True)]
            logits = (SHARPNESS * total[:, :-1] / np.maximum(total[:, -1:], 1e-9) + m.weights[-1]) / m.temperature
            if m.languages:
                p = np.exp(logits - logits.max(axis=1, keepdims=True))
                best, score = p.argmax(axis=1), p.max(axis=1) / p.sum(axis=1)
            else:
                best, score, lettered = np.zeros(batch.num_rows, int), np.zeros(batch.num_rows), np.zeros(batch.num_rows, bool)
            best[~lettered], score[~lettered] = len(m.languages), 0.0
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(languages[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return id_and_text(docs).mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the rows outside the held-out fifth."""
    docs = table(spark, data_dir, "documents")
    model = train_language(docs.where(fold(F.col("doc_id"), 5) != 0))
    return identify_language(docs, model).select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "lang_pred", "score")
