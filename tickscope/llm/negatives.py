"""Hard negatives for training embeddings: rows of another label that are almost as close as a true match.

Every anchor is scored against every row by the exact inner product of whole numbers. The sums of all
subsets of eight components of an anchor are worked out once. A row then needs no multiplication: the
same bit of eight of its components makes a byte, the byte finds the sum, and the sums of its bits are
shifted and added. Anchors and rows meet in blocks, and only the best of each block moves on.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickscope.llm.corpus import staged

#: Rows and anchors to a block: some 0.4 MB together for vectors of 64 components.
ROWS, ANCHORS = 4096, 256
#: Components are taken up to this size, so that no score of up to 65,536 components overflows.
LARGEST = (1 << 23) - 1
PACKED = "ids binary, labels binary, planes binary, bits int"


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """(id, label, vector) of the rows that can take part, each component x as floor(``scale`` * x)."""
    whole = F.transform("vector", lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()).where(finite).select(
        F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), whole.alias("vector")
    )


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors as the rows of a matrix, its width a multiple of eight; what is missing counts as 0."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(lengths), max(8, -(-int(lengths.max(initial=0)) // 8) * 8)), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (id, label, vector) as blocks of bit planes: a byte holds one bit of eight components."""
    for batch in batches:
        for part in (batch.slice(i, ROWS) for i in range(0, batch.num_rows, ROWS)):
            vectors = _matrix(part.column("vector"))
            bits = int(np.abs(vectors).max()).bit_length() + 1
            planes = [np.packbits((vectors >> b & 1).astype(np.uint8), axis=1, bitorder="little").T for b in range(bits)]
            ids, labels = (part.column(c).to_numpy().astype(np.int64).tobytes() for c in ("id", "label"))
            yield pa.RecordBatch.from_pydict({"ids": [ids], "labels": [labels], "planes": [np.ascontiguousarray(planes).tobytes()], "bits": pa.array([bits], pa.int32())})


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For every eight components, the sums of all their subsets, by the byte that names the subset: (eights, 256, anchors)."""
    eights = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(eights), 256, len(anchors)), anchors.dtype)
    for k in range(8):
        sums[:, 1 << k : 2 << k] = sums[:, : 1 << k] + eights[:, k : k + 1]
    return sums


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of rows given as ``planes`` (bits, eights, rows) with the anchors of ``sums``: (anchors, rows)."""
    out = np.empty((sums.shape[2], planes.shape[2]), sums.dtype)
    for first in range(0, planes.shape[2], 512):  # what is worked on stays in the processor's cache
        part = planes[:, :, first : first + 512]
        total = np.zeros((part.shape[2], sums.shape[2]), sums.dtype)
        found = np.empty_like(total)
        for b in range(len(part) - 1, -1, -1):
            total <<= 1
            for eight in range(min(len(sums), part.shape[1])):
                np.take(sums[eight], part[b, eight], axis=0, out=found, mode="clip")
                total += found
            if b == len(part) - 1:
                np.negative(total, out=total)  # the highest bit stands for a negative value
        out[:, first : first + 512] = total.T
    return out


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(ids, labels, planes, anchors, their vectors' subset sums) for each pair of blocks."""
    for batch in batches:
        for i in range(batch.num_rows):
            ids, labels = (np.frombuffer(batch.column(c)[i].as_py(), np.int64) for c in ("ids", "labels"))
            bits, anchors = batch.column("bits")[i].as_py(), batch.column("anchors")[i].values
            vectors = _matrix(anchors.field("vector"))
            # Scores as short as they can be without overflowing.
            short = int(np.abs(vectors).sum(axis=1).max()) << bits < 1 << 31
            planes = np.frombuffer(batch.column("planes")[i].as_py(), np.uint8).reshape(bits, -1, len(ids))
            yield ids, labels, planes, anchors, subset_sums(vectors.astype(np.int32 if short else np.int64))


def _first(found: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores, of equal ones those of smaller ids."""
    places = np.arange(len(found)) if len(found) <= n else np.flatnonzero(found >= np.partition(found, len(found) - n)[len(found) - n])
    return places[np.lexsort((ids[places], -found[places].astype(np.int64)))][:n]


def _matches(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """The ``n`` best rows of the anchor's own label in each block."""
    for ids, labels, planes, anchors, sums in _blocks(batches):
        out = {"anchor": [], "positive": [], "score": []}
        anchor_ids, anchor_labels = anchors.field("id").to_numpy(), anchors.field("label").to_numpy()
        for label in np.unique(anchor_labels):
            own, alike = np.flatnonzero(anchor_labels == label), np.flatnonzero(labels == label)
            for anchor, found in zip(anchor_ids[own], scores(sums[:, :, own], planes[:, :, alike]), strict=True):
                other = ids[alike] != anchor
                best = _first(found[other], ids[alike][other], n)
                out["anchor"] += [anchor] * len(best)
                out["positive"] += ids[alike][other][best].tolist()
                out["score"] += found[other][best].tolist()
        yield pa.RecordBatch.from_pydict({k: pa.array(v, pa.int64()) for k, v in out.items()})


def _negatives(batches: Iterator[pa.RecordBatch], n: int, low: int, high: int) -> Iterator[pa.RecordBatch]:
    """For each anchor and positive, the ``n`` best rows of other labels in each block that score within the band."""
    names = ("anchor", "positive", "positive_score", "negative", "negative_score")
    for ids, labels, planes, anchors, sums in _blocks(batches):
        out = []
        for anchor, found in zip(anchors.to_pylist(), scores(sums, planes), strict=True):
            percent = found.astype(np.int64) * 100
            wanted = [p["score"] for p in anchor["positives"]]
            places = np.flatnonzero((labels != anchor["label"]) & (percent >= low * min(wanted)) & (percent <= high * max(wanted)))
            places = places[np.lexsort((ids[places], -percent[places]))]
            for p in anchor["positives"]:
                first = np.searchsorted(-percent[places], -high * p["score"])
                out += [(anchor["id"], p["positive"], p["score"], ids[k], found[k]) for k in places[first : first + n] if percent[k] >= low * p["score"]]
        yield pa.RecordBatch.from_pydict({k: pa.array([row[i] for row in out], pa.int64()) for i, k in enumerate(names)})


def mine_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, band: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the anchors among ``rows`` (id, label, vector).

    Positives are the ``positives`` rows of the anchor's label that score highest with it. Their negatives
    are the ``negatives`` highest rows of other labels whose score is within the ``band``, in percent of the
    positive's. Smaller ids win ties. Rows with a null id, label or component, or one that is not finite, take
    no part. Of rows that share an id, the one with the smallest label and vector counts. Shorter vectors
    are filled up with zeros, and components count up to LARGEST / ``scale``.
    """
    whole = whole_vectors(rows.select("id", "label", "vector"), scale)
    spread = whole.repartition(math.ceil(rows.count() / ROWS) or 1, "id")
    once = staged(spread.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("v")).select("id", "v.label", "v.vector"), "vectors")
    packed = staged(once.mapInArrow(_pack, PACKED), "bit_planes")
    anchors = once.where(is_anchor)
    blocks = max(1, math.ceil(anchors.count() / ANCHORS))

    def met(anchors: DataFrame) -> DataFrame:
        """Every block of rows beside every block of ``anchors``."""
        of_block = anchors.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).agg(F.collect_list(F.struct(*anchors.columns)).alias("anchors"))
        return packed.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))).join(staged(of_block, "anchors"), "block").drop("block")

    best = Window.partitionBy("anchor").orderBy(F.desc("score"), "positive")
    matches = met(anchors).mapInArrow(lambda b: _matches(b, positives), "anchor long, positive long, score long")
    matches = matches.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
    matches = matches.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct("positive", "score")).alias("positives"))
    found = met(anchors.join(matches, "id")).mapInArrow(
        lambda b: _negatives(b, negatives, *band), "anchor long, positive long, positive_score long, negative long, negative_score long"
    )
    hardest = Window.partitionBy("anchor", "positive").orderBy(F.desc("negative_score"), "negative")
    return found.withColumn("rank", F.row_number().over(hardest)).where(F.col("rank") <= negatives).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("negative").alias("negative_id"), "positive_score", "negative_score"
    )
