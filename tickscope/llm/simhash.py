"""Near-duplicate documents by SimHash, found with an index on byte positions.

Two 64-bit fingerprints that differ in at most k bits agree in at least 8 - k whole bytes.
The index therefore lists fingerprints under small sets of positioned bytes, chosen so that
any 8 - k agreeing positions include one of the sets. Fingerprints on one list are candidates:
their agreeing bytes are tallied, pairs below the guaranteed number are passed over, and the
rest are verified bit by bit. A list that is too long for one task is compared in pairs of
blocks, and only links that join something are passed on, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.llm.components import connected_components
from tickscope.llm.corpus import columns_of, fitting, id_and_text, staged, table

BLOCK = 2048  # fingerprints of one list that are compared in one go


def simhash(text: bytes, shingle: int, seed: int = 42) -> int:
    """The bits set in over half the XXH64 hashes of the text's word shingles, repeats included.

    A text with fewer words than a shingle is one shingle; without words the result is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    spans = zip(starts, ends[min(shingle, len(words)) - 1 :].tolist(), strict=False)
    count, total = np.zeros(64, np.int64), max(1, len(words) - shingle + 1)
    for _ in range(0, total, 1 << 16):
        part = np.array([xxhash.xxh64_intdigest(joined[a:b], seed) for (a, b), _ in zip(spans, range(1 << 16), strict=False)], "<u8")
        count += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * count > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fingerprint) of every row, the fingerprint as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([simhash(t.as_py(), shingle) for t in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "fingerprint"])

    texts = id_and_text(docs).selectExpr("cast(doc_id as bigint) as doc_id", "cast(text as binary) as text")
    return texts.mapInArrow(run, "doc_id bigint, fingerprint bigint")


def index_positions(max_bits: int) -> list[tuple[int, ...]]:
    """Sets of byte positions of which any 8 - ``max_bits`` positions include at least one."""
    agreeing = 8 - max_bits
    if agreeing < 1:
        raise ValueError("fingerprints that differ in 8 bits or more need not share a byte")
    sets = list(combinations(range(8), max(1, agreeing - 1)))
    open_, chosen = set(combinations(range(8), agreeing)), []
    while open_:
        best = max(sets, key=lambda s: sum(set(s) <= set(o) for o in open_))
        chosen.append(best)
        open_ = {o for o in open_ if not set(best) <= set(o)}
    return chosen


def joined_within(lists: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint, the index of the first one it is linked with, directly or not, on its list.

    Rows of one list stand together. Neighbours at distance 1, 2, ... are compared for all lists at once.
    """
    root = np.arange(len(lists))
    last = np.searchsorted(lists, lists, "right")
    left = root.copy()
    step = 1
    while True:
        left = left[left + step < last[left]]
        if not len(left):
            return root
        differing = prints[left] ^ prints[left + step]
        shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        near = np.flatnonzero(shared >= 8 - max_bits)
        near = near[np.bitwise_count(differing[near]) <= max_bits]
        a, b = left[near], left[near] + step
        while len(a := a[(apart := root[a] != root[b])]):
            b = b[apart]
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            np.minimum.at(root, high, low)
            while (root[root] != root).any():
                root = root[root]
        step += 1


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links between the documents of each list; a list may run on into the next batch."""
    kept = [np.zeros(0, np.int64)] * 3

    def found(columns):
        lists, prints, ids = columns
        root = joined_within(lists, prints.view(np.uint64), max_bits)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])

    for batch in batches:
        now = [np.concatenate([k, c.to_numpy(zero_copy_only=False)]) for k, c in zip(kept, batch.columns, strict=True)]
        whole = int(np.searchsorted(now[0], now[0][-1], "left")) if len(now[0]) else 0
        if whole:
            yield found([c[:whole] for c in now])
        kept = [c[whole:] for c in now]
    yield found(kept)


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all ``prints`` (doc_id, fingerprint; no fingerprint twice) within ``max_bits``."""

    def key(number, positions):
        taken = [F.shiftleft(F.shiftrightunsigned("fingerprint", 8 * p).bitwiseAND(F.lit(255)), 8 * i) for i, p in enumerate(positions)]
        whole = taken[0]
        for t in taken[1:]:
            whole = whole.bitwiseOR(t)
        return F.struct(F.lit(number).alias("number"), whole.alias("bytes"))

    keys = [key(i, p) for i, p in enumerate(index_positions(max_bits))]
    postings = prints.select(F.explode(F.array(*keys)).alias("k"), "fingerprint", "doc_id").select("k.number", "k.bytes", "fingerprint", "doc_id")
    size = postings.groupBy("number", "bytes").count()
    long = size.where(F.col("count") > BLOCK).select("number", "bytes", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: b != own)
    pair = F.transform(others, lambda b: F.least(b, own) * F.col("blocks") + F.greatest(b, own))
    placed = postings.join(long, ["number", "bytes"], "left").withColumn("pair", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(pair)))
    return (
        placed.select(F.xxhash64("number", "bytes", "pair").alias("list"), "fingerprint", "doc_id")
        .repartition("list")
        .sortWithinPartitions("list")
        .mapInArrow(lambda b: _links(b, max_bits), "a bigint, b bigint")
    )


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked: (doc_id, fingerprint, component_id).

    Documents are linked where their fingerprints differ in ``max_bits`` bits or fewer, and grouped
    where a chain of links leads from one to the other; ``component_id`` is the smallest id of the
    group. Null and empty texts have fingerprint 0 and are linked like any other. Every row comes
    back, repeated ones too. Rows without an id link nothing, and their group is that of their
    fingerprint, if it has one.
    """
    every = staged(fingerprints(docs, shingle), "fingerprints")
    distinct = staged(every.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "distinct_fingerprints")
    links = staged(near_links(distinct, max_bits).distinct(), "fingerprint_links")
    groups = connected_components(links).select(F.col("node").alias("doc_id"), "component")
    of_print = distinct.join(groups, "doc_id", "left").select("fingerprint", F.coalesce("component", "doc_id").alias("component_id"))
    return every.join(of_print, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with the document of smallest id from each near-duplicate group; rows without an id stay."""
    others = staged(near_duplicates(docs, shingle, max_bits).where("doc_id <> component_id").select("doc_id").distinct(), "near_duplicates")
    return docs.join(fitting(others), "doc_id", "left_anti").select(*columns_of(docs))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, fingerprints in hexadecimal."""
    return near_duplicates(table(spark, data_dir, "documents"), shingle=4, max_bits=4).withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )
