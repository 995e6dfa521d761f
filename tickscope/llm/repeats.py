"""Exact removal of long repeated passages, wherever and in whichever document they stand.

The texts are parsed at triggers: places where a rolling hash of a few bytes has a certain
remainder. Since a trigger depends on nothing but those bytes, equal passages are parsed alike.
Every window of the length sought is ascribed to the first trigger whose ``anchor`` lies in it,
and together the windows of one trigger form a phrase. Sorting the phrases of the whole corpus
by anchor and then by content, as suffixes of a parse are sorted, brings all possible partners
of a window together:

* an anchor that occurs once has only unique windows;
* a phrase that occurs again has only repeated ones;
* where different phrases share an anchor, their windows are compared one by one.

So only the edges of repeated passages cost more than a few bytes for each phrase.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickscope.llm.corpus import fitting, id_and_text, staged, table
from tickscope.llm.text_features import mixed

TRIGGER, ANCHOR = 8, 48  # bytes hashed for a trigger, bytes of an anchor
SPACINGS = (40, 4, 1)  # mean bytes between triggers; where a window has none, denser ones serve
_ODD = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Phrases:
    """Each phrase holds the windows that start at ``first`` to ``last``; equal ``content`` means equal bytes."""

    anchor: np.ndarray
    content: np.ndarray
    first: np.ndarray
    last: np.ndarray


class Parser:
    """Cuts texts into phrases and hashes any stretch of them; ``length`` is that of a window in bytes."""

    def __init__(self, length: int):
        if length < ANCHOR:
            raise ValueError(f"repeated passages must have at least {ANCHOR} bytes")
        self.length = length
        self.code = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
        self._reach(1 << 17)

    def _reach(self, size: int) -> None:
        self.power = np.cumprod(np.full(size, np.uint64(_ODD), np.uint64))
        self.back = np.cumprod(np.full(size, np.uint64(pow(_ODD, -1, 1 << 64)), np.uint64))

    def sums(self, text: bytes) -> np.ndarray:
        """Running sums from which the hash of any stretch follows."""
        data = np.frombuffer(text, np.uint8)
        if len(data) >= len(self.power):
            self._reach(len(data) + 1)
        return np.append(np.uint64(0), np.cumsum(self.code[data] * self.power[: len(data)]))

    def hashes(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((sums[end] - sums[start]) * self.back[start])

    def windows(self, sums: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The start and the hash of every window of these phrases."""
        size = last - first + 1
        start = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
        return start, self.hashes(sums, start, start + self.length)

    def phrases(self, sums: np.ndarray) -> Phrases:
        """Ascribe every window to the first anchor in it, of the widest spacing that gives it one."""
        size = len(sums) - 1
        if size < self.length:
            none = np.zeros(0, np.int64)
            return Phrases(none.view(np.uint64), none.view(np.uint64), none, none)
        place = np.arange(size - ANCHOR + 1)
        grams = self.hashes(sums, place, place + TRIGGER)
        start, spacing = np.arange(size - self.length + 1), 0
        owner = np.full(len(start), -1)
        while (open_ := np.flatnonzero(owner < 0)).size:
            triggers = np.append(np.flatnonzero(grams % np.uint64(SPACINGS[spacing]) == 0), size)
            nearest = triggers[np.searchsorted(triggers, open_)]
            owner[open_] = np.where(nearest <= open_ + self.length - ANCHOR, nearest, -1)
            spacing += 1
        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        last = np.append(first[1:], len(start)) - 1
        at = owner[first]
        shape = ((at - first) * (self.length + 1) + last - first).astype(np.uint64)
        return Phrases(self.hashes(sums, at, at + ANCHOR), mixed(self.hashes(sums, first, last + self.length) + shape * np.uint64(_ODD)), first, last)


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _parsed(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The phrases of each text; one that a text repeats is sent twice, however often it occurs."""
    parser = Parser(length)
    for batch in batches:
        rows = [(np.zeros(0, np.uint64),) * 2 + (0,)]
        for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist(), strict=True):
            p = parser.phrases(parser.sums(text))
            _, at, times = np.unique(p.content, return_index=True, return_counts=True)
            at = np.append(at, at[times > 1])
            rows.append((p.anchor[at], p.content[at], key))
        anchor, content = (np.concatenate([r[i] for r in rows]) for i in (0, 1))
        keys = np.repeat([r[2] for r in rows], [len(r[0]) for r in rows])
        yield pa.RecordBatch.from_arrays([pa.array(_signed(anchor)), pa.array(_signed(content)), pa.array(keys, pa.int64())], ["anchor", "content", "key"])


def _open_windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The window hashes of the phrases to be compared, with their anchor; again no more than two of a kind."""
    parser = Parser(length)
    for batch in batches:
        out = []
        for key, text, compare in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "compare")), strict=True):
            sums = parser.sums(text)
            p = parser.phrases(sums)
            for i in np.flatnonzero(np.isin(_signed(p.content), compare)):
                _, hashes = parser.windows(sums, p.first[i : i + 1], p.last[i : i + 1])
                out.append((key, _signed(p.anchor[i : i + 1])[0], _signed(hashes)))
        keys, anchors, hashes = zip(*out, strict=True) if out else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(anchors, pa.int64()), pa.array(hashes, pa.list_(pa.int64()))], ["key", "anchor", "windows"])


def _repeated_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows that occur twice or more. Equal ones share an anchor, and rows come in order of anchor."""
    kept = None

    def found(rows: pa.Table) -> pa.RecordBatch:
        lists = rows.column("windows").combine_chunks()
        hashes, size = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        _, kind, times = np.unique(hashes, return_inverse=True, return_counts=True)
        again = times[kind] > 1
        ends = np.append(0, np.cumsum(np.add.reduceat(again, np.cumsum(size) - size)))  # no list is empty
        return pa.RecordBatch.from_arrays([rows.column("key").combine_chunks(), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes[again]))], ["key", "windows"])

    for batch in batches:
        rows = pa.concat_tables([*([kept] if kept else []), pa.Table.from_batches([batch])])
        anchors = rows.column("anchor").to_numpy()
        whole = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0
        if whole:
            yield found(rows.slice(0, whole))
        kept = rows.slice(whole)
    if kept:
        yield found(kept)


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Remove every byte that a repeated window covers."""
    parser = Parser(length)
    for batch in batches:
        out = []
        for text, copied, again, windows in zip(*(batch.column(c).to_pylist() for c in ("text", "copied", "again", "windows")), strict=True):
            steps = np.zeros(len(text) + 1, np.int64)
            if copied and len(text) >= length:
                steps[0], steps[-1] = 1, -1
            elif again or windows:
                sums = parser.sums(text)
                p = parser.phrases(sums)
                whole = np.isin(_signed(p.content), again or [])
                start, hashes = parser.windows(sums, p.first[~whole], p.last[~whole])
                start = start[np.isin(_signed(hashes), windows or [])]
                np.add.at(steps, np.append(p.first[whole], start), 1)
                np.add.at(steps, np.append(p.last[whole], start) + length, -1)
            gone = np.cumsum(steps)[:-1] > 0
            spans = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]))).reshape(-1, 2)
            out.append((spans.tolist(), np.frombuffer(text, np.uint8)[~gone].tobytes()))
        kind = pa.list_(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(t) for t in batch.column("text").to_pylist()], pa.int64()), pa.array([s for s, _ in out], kind), pa.array([k for _, k in out], pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that starts at any second place in the corpus.

    Returns (doc_id, n_bytes, removed, kept): the size of the UTF-8 text, the [start, end) pairs of the
    removed runs, and the remaining bytes. Null texts are empty. Strings never cross texts, and
    all are judged on the input. A row that repeats another is a copy like any other.
    """
    texts = id_and_text(docs).select("doc_id", F.col("text").cast("binary").alias("text"), F.xxhash64("text").alias("key"))
    same = staged(texts.select("doc_id", "key").groupBy("key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("times")).where("times > 1"), "copies")
    # Of equal texts one is parsed; all of them go as a whole.
    others = texts.select("doc_id", "key").join(fitting(same), "key").where("doc_id <> first_id").select("doc_id")
    distinct = texts.join(fitting(staged(others.distinct(), "copied_ids")), "doc_id", "left_anti").where(F.length("text") >= length)
    parsed = distinct.select("key", "text").mapInArrow(lambda b: _parsed(b, length), "anchor long, content long, key long")
    of_anchor, of_phrase = Window.partitionBy("anchor"), Window.partitionBy("anchor", "content")
    marked = parsed.select(
        "key",
        "content",
        (F.count("*").over(of_phrase) > 1).alias("repeated"),
        ((F.min("content").over(of_anchor) != F.max("content").over(of_anchor)) & (F.row_number().over(of_phrase.orderBy("key")) == 1)).alias("open"),
    ).where("repeated or open")
    pick = lambda flag: F.collect_set(F.when(F.col(flag), F.col("content")))
    marks = staged(marked.groupBy("key").agg(pick("repeated").alias("again"), pick("open").alias("compare")), "phrases")

    compared = marks.where(F.size("compare") > 0)
    suspects = distinct.join(fitting(compared.select("key")), "key", "left_semi").join(compared.select("key", "compare"), "key")
    windows = (
        suspects.select("key", "text", "compare")
        .mapInArrow(lambda b: _open_windows(b, length), "key long, anchor long, windows array<long>")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_repeated_windows, "key long, windows array<long>")
    )
    by_window = windows.where(F.size("windows") > 0).groupBy("key").agg(F.array_distinct(F.flatten(F.collect_list("windows"))).alias("windows"))
    found = staged(
        marks.where(F.size("again") > 0).select("key", "again").join(by_window, "key", "full").join(same.select("key", F.lit(True).alias("copied")), "key", "full"),
        "repeats",
    )
    touched = fitting(found.select("key"))
    cut = "doc_id long, n_bytes long, removed array<array<long>>, kept binary"
    changed = texts.join(touched, "key", "left_semi").join(found, "key").select("doc_id", "text", "copied", "again", "windows").mapInArrow(lambda b: _cut(b, length), cut)
    unchanged = texts.join(touched, "key", "left_anti").select("doc_id", F.length("text").cast("long"), F.array().cast("array<array<bigint>>"), "text")
    return changed.union(unchanged)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without the passages of 200 bytes or more that occur elsewhere."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run[1] - run[0])
    return remove_repeats(table(spark, data_dir, "documents"), length=200).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
