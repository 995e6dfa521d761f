"""Scoring texts with a language model of three-word runs that is spread over the cluster.

Every token goes to the shard of the word before it, its context, and takes the word before that along.
There the runs from the learning documents become a compact trie, which then scores all documents' tokens of that shard. So a
shard holds everything about its contexts and the model is never in one place. Words that
would overload a shard are split over all of them by the word that follows: first the class of
the next word is predicted, then the word within its class.

Runs of three words that were never seen fall back on the pair, in the same shard. Pairs that were never seen fall back on the frequency of the word alone, looked up in the
table of word counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickscope.llm.corpus import fold, staged, table
from tickscope.llm.ngram_trie import NgramTrie
from tickscope.llm.text_features import WordHasher, mixed, pieces

START, END = np.uint64(1), np.uint64(2)  # stand before the first and after the last word of a text
SLICE = 8 << 20  # bytes of text whose tokens are sent on together


@dataclass(frozen=True)
class Tokens:
    """Each token of some texts as hashes, with the one before it, the one before that (its upper 32 bits) and the number of its text."""

    earlier: np.ndarray
    before: np.ndarray
    word: np.ndarray
    text: np.ndarray


def tokens(texts: pa.Array, hasher: WordHasher) -> Tokens:
    found = [(h, rows[i]) for rows, starts, data in pieces(texts, whole_words=True) for h, i in [hasher(starts, data)]]
    words = np.concatenate([np.zeros(0, np.uint64), *(h for h, _ in found)])
    counts = np.bincount(np.concatenate([np.zeros(0, np.int64), *(r for _, r in found)]), minlength=len(texts))
    ends = np.cumsum(counts)
    before = np.insert(words, ends - counts, START)
    earlier = np.roll(before, 1)
    earlier[ends - counts + np.arange(len(texts))] = START
    return Tokens((earlier >> np.uint64(32)).astype(np.uint32), before, np.insert(words, ends, END), np.repeat(np.arange(len(texts)), counts + 1))


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in runs of about ``SLICE`` bytes of text."""
    for batch in batches:
        size = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False)) // SLICE
        cuts = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False) if b > a)


def word_counts(learning: DataFrame) -> DataFrame:
    """(word, times) over the texts, words as hashes, with one end a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(joined=True)
        for part in slices(batches):
            words, times = np.unique(tokens(part.column("text"), hasher).word, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(times)], ["word", "times"])

    return learning.select("text").mapInArrow(run, "word long, times long").groupBy("word").agg(F.sum("times").alias("times"))


@dataclass(frozen=True)
class Shards:
    """How tokens are spread: ``split`` words are cut by the class of the next word, ``shares`` are those of the classes."""

    count: int
    split: np.ndarray
    times: np.ndarray
    shares: np.ndarray

    def counts_of(self, words: np.ndarray) -> np.ndarray:
        """How often each word was learned, for split words; -1 for the others."""
        at = np.minimum(np.searchsorted(self.split, words), len(self.split) - 1)
        return np.where(self.split[at] == words, self.times[at], -1)

    def classes(self, words: np.ndarray) -> np.ndarray:
        return (words >> np.uint64(24)) % np.uint64(self.count)

    def split_contexts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """The contexts that split words have in ``shard``, and log10 of the share of the class each is for."""
        part = (np.uint64(shard) + np.uint64(self.count) - mixed(self.split) % np.uint64(self.count)) % np.uint64(self.count)
        contexts = self.context_of(self.split, part)
        order = np.argsort(contexts)
        return contexts[order], np.log10(self.shares[part.astype(np.int64)])[order]

    @staticmethod
    def context_of(words: np.ndarray, part: np.ndarray) -> np.ndarray:
        return mixed(words + (part + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))

    def place(self, t: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """The shard and the context of each token."""
        is_split = self.counts_of(t.before) >= 0
        part = np.where(is_split, self.classes(t.word), np.uint64(0))
        context = np.where(is_split, self.context_of(t.before, part), t.before)
        return ((mixed(t.before) % np.uint64(self.count) + part) % np.uint64(self.count)).astype(np.int64), context


def plan_shards(counts: DataFrame, total: int, shard_tokens: int) -> Shards:
    """A word is split from a quarter of a shard on, so there are at most four split words a shard, and two more."""
    count = max(1, math.ceil(total / shard_tokens))
    split = {r.word: r.times for r in counts.where(F.col("times") >= max(1, total / count / 4)).collect()}
    ends = counts.where(F.col("word") == int(END)).first()
    split |= {int(START): ends.times if ends else 0, int(END): ends.times if ends else 0}
    words = np.array(list(split), np.int64).view(np.uint64)
    order = np.argsort(words)
    shares = np.full(count, 0.1)
    of_class = F.expr(f"pmod(shiftrightunsigned(word, 24), {count})")
    for r in counts.groupBy(of_class.alias("part")).agg(F.sum("times").alias("times")).collect():
        shares[r.part] += r.times
    return Shards(count, words[order], np.array(list(split.values()))[order], shares / shares.sum())


ABOUT = pa.struct([("doc_id", pa.int64()), ("learned", pa.bool_()), ("n_tokens", pa.int64()), ("base", pa.float64()), ("n_known", pa.int64())])
PACKED = ["contexts", "repeats", "text", "new", "earlier", "word", "rest"]
SENT = pa.schema([("slice", pa.int64()), ("shard", pa.int32()), ("texts", pa.int32()), *((n, pa.binary()) for n in PACKED), ("about", pa.list_(ABOUT))])
SCORED = pa.schema(
    [("slice", pa.int64()), ("sums", pa.binary()), ("unseen_text", pa.list_(pa.int32())), ("unseen_word", pa.list_(pa.int64())), ("about", pa.list_(ABOUT))]
)


def _pack(batches: Iterator[pa.RecordBatch], shards: Shards) -> Iterator[pa.RecordBatch]:
    """One row for each slice of texts and shard, holding the tokens that go there.

    What is known about the texts themselves travels with one of the rows.
    """
    hasher, number, fields = WordHasher(joined=True), 0, [f.name for f in ABOUT]
    for part in slices(batches):
        t, texts = tokens(part.column("text"), hasher), part.num_rows
        shard, context = shards.place(t)
        times = shards.counts_of(t.word)
        base = np.bincount(t.text, np.where(times >= 0, np.log10(np.maximum(times, 0) + 0.1), 0), texts)
        columns = [np.bincount(t.text, minlength=texts), base, np.bincount(t.text[times > 0], minlength=texts)]
        about = [*zip(part.column("doc_id").to_pylist(), part.column("learned").to_pylist(), *(c.tolist() for c in columns), strict=True)]
        new = ~part.column("learned").to_numpy(zero_copy_only=False)[t.text]
        order = np.lexsort((context, shard))
        cuts = np.searchsorted(shard[order], np.arange(shards.count + 1))
        name, number = (TaskContext.get().partitionId() << 32) + number, number + 1
        rows = []
        for s in range(shards.count):
            own = order[cuts[s] : cuts[s + 1]]
            carries = s == name % shards.count
            if len(own) or carries:
                contexts, repeats = np.unique(context[own], return_counts=True)
                word = t.word[own]
                packed = [
                    contexts,
                    repeats.astype(np.uint32),
                    t.text[own].astype(np.min_scalar_type(texts)),
                    np.packbits(new[own]),
                    t.earlier[own],
                    # Learned pairs are all in the trie, which tells words apart by 40 bits; only new ones need all 64.
                    word.view(np.uint8).reshape(-1, 8)[:, 3:].copy(),
                    word[new[own]].astype(np.uint32) & np.uint32(0xFFFFFF),
                ]
                rows.append((name, s, texts, *(p.tobytes() for p in packed), [dict(zip(fields, a, strict=True)) for a in about] if carries else None))
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), SENT, strict=True)], schema=SENT)


def _unpack(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The context, word, earlier word, text and novelty of each token of a packed row."""
    context = np.repeat(np.frombuffer(row["contexts"], np.uint64), np.frombuffer(row["repeats"], np.uint32))
    new = np.unpackbits(np.frombuffer(row["new"], np.uint8), count=len(context)).astype(bool)
    word = np.zeros((len(context), 8), np.uint8)
    word[:, 3:] = np.frombuffer(row["word"], np.uint8).reshape(-1, 5)
    word = word.view(np.uint64).ravel()
    word[new] |= np.frombuffer(row["rest"], np.uint32)
    return context, word, np.frombuffer(row["earlier"], np.uint32), np.frombuffer(row["text"], np.min_scalar_type(row["texts"])).astype(np.int64), new


def _score_shard(rows: pa.Table, shards: Shards, scale: float) -> pa.Table:
    """Build the shard's trie from its learned tokens, then score all of its tokens, slice by slice."""
    parts = rows.to_pylist()
    learned = [(c[~n], w[~n], e[~n]) for c, w, e, _, n in map(_unpack, parts)]
    trie = NgramTrie(*(np.concatenate(x) for x in zip(*learned, strict=True)))
    del learned
    split, share = shards.split_contexts(parts[0]["shard"])
    out = []
    for part in parts:
        context, word, earlier, text, _ = _unpack(part)
        score, seen, times = trie.score(context, word, earlier)
        at = np.minimum(np.searchsorted(split, context), len(split) - 1)
        whole = split[at] != context
        score += np.where(seen & ~whole, share[at], 0)
        # Each word is the context of the next one, so a whole context's total is the word's own count.
        base = np.where(whole, np.log10(times + 0.1), 0)
        common = shards.counts_of(word)
        score += np.where(~seen & (common >= 0), np.log10(np.maximum(common, 0) + 0.1) - scale, 0)
        rare = np.flatnonzero(~seen & (common < 0))
        sums = [np.bincount(text, v, part["texts"]) for v in (base, whole & (times > 0), score)]
        out.append((part["slice"], np.array(sums).tobytes(), text[rare], word[rare].view(np.int64), part["about"]))
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), SCORED, strict=True)], schema=SCORED)


def _add_up(rows: pa.Table) -> pa.Table:
    """Bring the shards' sums of one slice together: a row for each of its texts."""
    about = next(a for a in rows.column("about").to_pylist() if a is not None)
    base, known, score = sum(np.frombuffer(s.as_py()).reshape(3, -1) for s in rows.column("sums"))
    columns = {f.name: [a[f.name] for a in about] for f in ABOUT}
    return pa.table(
        {
            "slice": pa.array([rows.column("slice")[0].as_py()] * len(about), pa.int64()),
            "text": pa.array(np.arange(len(about)), pa.int32()),
            "doc_id": pa.array(columns["doc_id"], pa.int64()),
            "learned": pa.array(columns["learned"], pa.bool_()),
            "n_tokens": pa.array(columns["n_tokens"], pa.int64()),
            "n_known": pa.array(np.array(columns["n_known"]) + known.astype(np.int64)),
            "base": pa.array(np.array(columns["base"]) + base),
            "score": pa.array(score),
        }
    )


def score_texts(docs: DataFrame, shard_tokens: int = 1_500_000) -> DataFrame:
    """Learn from the rows of ``docs`` (doc_id, text, learned) that say so, and score all of them.

    Returns (doc_id, learned, n_tokens, n_known, train_tokens, base_score, score), the scores as log10
    of the text's probability under single-word frequencies and those of runs of up to three words. A text's tokens are
    its words and one end, so a null or empty text has one. Repeated rows count and are scored
    each on its own. ``shard_tokens`` bounds what one task holds.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce("learned", F.lit(False)).alias("learned"))
    counts = staged(word_counts(texts.where("learned")), "word_counts")
    total, kinds = counts.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    scale = math.log10(total + 0.1 * (kinds + 1))
    shards = plan_shards(counts, total, shard_tokens)
    packed = texts.mapInArrow(lambda b: _pack(b, shards), from_arrow_schema(SENT))
    scored = staged(packed.groupBy("shard").applyInArrow(lambda rows: _score_shard(rows, shards, scale), from_arrow_schema(SCORED)), "shard_scores")
    unseen = scored.select("slice", F.explode(F.arrays_zip("unseen_text", "unseen_word")).alias("u")).groupBy("slice", F.col("u.unseen_text").alias("text"), F.col("u.unseen_word").alias("word")).count()
    alone = F.log10(F.coalesce("times", F.lit(0)) + 0.1) - scale
    fallen_back = unseen.join(counts, "word", "left").groupBy("slice", "text").agg(F.sum(F.col("count") * alone).alias("alone"))
    sums = scored.select("slice", "sums", "about").groupBy("slice").applyInArrow(
        _add_up, "slice long, text int, doc_id long, learned boolean, n_tokens long, n_known long, base double, score double"
    )
    return sums.join(fallen_back, ["slice", "text"], "left").select(
        "doc_id",
        "learned",
        "n_tokens",
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * scale).alias("base_score"),
        (F.col("score") + F.coalesce("alone", F.lit(0.0))).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language-model score of every document, learned from all outside the held-out tenth."""
    held_out = fold(F.col("doc_id"), 10) == 0
    scored = score_texts(table(spark, data_dir, "documents").withColumn("learned", ~held_out))
    return scored.withColumn("learned", ~F.col("learned")).withColumnRenamed("learned", "held_out")
