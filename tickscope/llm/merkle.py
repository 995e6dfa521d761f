"""A manifest that vouches for every row of a dataset with one digest, and proofs for its rows.

Rows are hashed, and the digests of neighbours are hashed together until one, the root, is left. Each
shard (such as a language) has a tree of its own; their roots are joined in the same way. The tree is
kept as records that lead from a digest to the digests it was made of. Where a row stands is written as
its path, one digit for each step down from the root, and a proof is what the path passes by on its way.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickscope.llm.corpus import staged, with_sum_before
from tickscope.sources.datasets import run_dir

#: How many neighbours are hashed together. Paths are written in digits of this base.
FAN_OUT = 8
#: Runs of leaves descend together until this many digits of their paths are left: at most FAN_OUT ** TOGETHER a row.
TOGETHER = 4
DIGEST = 32
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def hashed(text: Column) -> Column:
    """SHA-256 as 32 bytes. Digests are kept as bytes and hashed together as the hex text of ``in_hex``."""
    return F.unhex(F.sha2(text, 256))


def in_hex(digests: str | Column) -> Column:
    return F.lower(F.hex(digests))


def row_digest(*fields: str | Column) -> Column:
    """The digest of the fields: each its length in bytes, a colon and the value, or a dash where it is null."""
    written = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return hashed(F.concat(*[F.coalesce(F.concat(F.octet_length(w).cast("string"), F.lit(":"), w), F.lit("-")) for w in written]))


def _digits(number: Column, count: Column) -> Column:
    """The path to the ``number``-th (from 0) of ``count`` leaves; a lone leaf is its own root and has an empty path."""
    written = lambda n: F.conv(n.cast("string"), 10, FAN_OUT)
    return F.when(count == 1, F.lit("")).otherwise(F.lpad(written(number), F.length(written(count - 1)), "0"))


def placed(leaves: DataFrame) -> DataFrame:
    """``leaves`` (shard, id, leaf, …) with ``shard_path`` and ``path``, the way to each from the root.

    Shards are ordered by name, null first, and leaves by ``id``, null first, then by digest.
    """
    rows = staged(with_sum_before(staged(leaves, "manifest_leaves"), ["shard", "id", "leaf"], F.lit(1), "number"), "manifest_numbers")
    sizes = rows.groupBy("shard").agg(F.min("number").alias("first"), F.count("*").alias("size"))
    all_shards = Window.orderBy("first")  # one row a shard
    shard_path = _digits(F.row_number().over(all_shards) - 1, F.count("*").over(Window.partitionBy()))
    shards = sizes.select(F.col("shard").alias("of"), "first", "size", shard_path.alias("shard_path"))
    path = F.concat("shard_path", _digits(F.col("number") - F.col("first"), F.col("size")))
    return rows.join(shards, F.col("shard").eqNullSafe(F.col("of"))).select(*leaves.columns, "shard_path", path.alias("path"))


@dataclass
class Manifest:
    """``root`` vouches for all ``leaves`` (with their ``path``); it is None where there are none.

    ``records`` (digest, children, depth) lead from the root down; ``children`` are digests run together. ``shards`` (path, subroot) are the roots of the shards.
    """

    root: bytes | None
    leaves: DataFrame
    records: DataFrame
    shards: DataFrame


def build_manifest(leaves: DataFrame) -> Manifest:
    """The manifest of ``leaves`` (shard, id, leaf, …), ``leaf`` being a digest such as ``row_digest`` gives.

    Repeated rows and rows without an id or a shard are leaves like all others.
    """
    spark = leaves.sparkSession
    rows = staged(placed(leaves), "manifest_paths")
    lengths = {r.n: r.shard for r in rows.select(F.length("path").alias("n"), F.length("shard_path").alias("shard")).distinct().collect()}
    folder, layout = run_dir(spark, "manifest"), "path string, digest binary, children binary"
    nodes = spark.createDataFrame([], layout)
    subroots = None
    for depth in range(max(lengths, default=-1), -1, -1):
        # Leaves of smaller shards join in where their shorter paths end.
        here = nodes.select("path", "digest")
        if depth in lengths:
            here = here.union(rows.where(F.length("path") == depth).select("path", "leaf"))
        if depth == next(iter(lengths.values())):
            subroots = here.select("path", F.col("digest").alias("subroot"))
        if depth == 0:
            break
        run = F.array_sort(F.collect_list(F.struct(F.right("path", F.lit(1)).alias("digit"), "digest")))
        parents = here.groupBy(F.left("path", F.lit(depth - 1)).alias("path")).agg(F.array_join(F.transform(run, lambda n: in_hex(n["digest"])), "").alias("children"))
        made = parents.select("path", hashed(F.col("children")).alias("digest"), F.unhex("children").alias("children"))
        made.write.parquet(f"{folder}/depth={depth - 1}")
        nodes = spark.read.schema(layout).parquet(f"{folder}/depth={depth - 1}")
    if subroots is None:
        return Manifest(None, rows, spark.createDataFrame([], f"{layout}, depth int"), spark.createDataFrame([], "path string, subroot binary"))
    root = bytes(here.first().digest)
    records = spark.read.schema(f"{layout}, depth int").parquet(folder) if max(lengths) else spark.createDataFrame([], f"{layout}, depth int")
    return Manifest(root, rows, records, subroots)


def proofs(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """``requests`` (path, …; each path once) with ``proof``, the digests beside each leaf's way, from the leaf up.

    A step of a proof holds the digests ``before`` and ``after`` the way, run together. Leaves made into one digest
    share all of their way but the last step, so only the paths of these runs go down from the root, choosing a
    child by their next digit. Runs with the first digits in common go together and part where their paths do, so
    no record is asked for more often than it has to be. The requests themselves move once, to their finished run.
    """
    requests = requests.select("path", F.struct(*requests.columns).alias("asked"))
    step = "array<struct<before: binary, after: binary>>"
    every = requests.where("path = ''").select("asked", F.array().cast(step).alias("proof"))

    def beside(turn: Column) -> Column:
        child = turn * DIGEST + 1
        return F.struct(F.substring("children", F.lit(1), child - 1).alias("before"), F.substring("children", child + DIGEST, F.length("children")).alias("after"))

    def records(depth: int) -> DataFrame:
        """Digests and children of one level, met by shuffling: they grow with the dataset. Equal parts of it have equal records."""
        return manifest.records.where(F.col("depth") == depth).select(F.col("digest").alias("at"), "children").dropDuplicates(["at"]).hint("merge")

    for length in [r.n for r in requests.where("path != ''").select(F.length("path").alias("n")).distinct().orderBy("n").collect()]:
        last = length - 1
        alike = requests.where(F.length("path") == length).withColumn("run", F.left("path", F.lit(last)))
        at = alike.groupBy(F.left("run", F.lit(max(0, last - TOGETHER)))).agg(F.collect_set("run").alias("runs"))
        at = at.select("runs", F.lit(manifest.root).alias("at"), F.array().cast(step).alias("way"))
        for depth in range(last):
            digit = lambda run: F.substring(run, depth + 1, 1).cast("int")
            # Runs part only after they have met the record, so that none is moved more than once.
            parts = F.transform(F.array_distinct(F.transform("runs", digit)), lambda d: F.struct(d.alias("turn"), F.filter("runs", lambda run: digit(run) == d).alias("runs")))
            parted = at.join(records(depth), "at").select("way", "children", F.explode(parts).alias("part")).select("way", "children", "part.*")
            at = parted.select("runs", F.substring("children", F.col("turn") * DIGEST + 1, F.lit(DIGEST)).alias("at"), F.array_append("way", beside(F.col("turn"))).alias("way"))
        finished = at.join(records(last), "at").select(F.col("runs")[0].alias("run"), "children", "way")
        asked = alike.groupBy("run").agg(F.collect_list("asked").alias("asked"))  # at most FAN_OUT a run
        told = finished.join(asked.hint("merge"), "run").select("children", "way", F.explode("asked").alias("asked"))
        every = every.union(told.select("asked", F.reverse(F.array_append("way", beside(F.right("asked.path", F.lit(1)).cast("int")))).alias("proof")))
    return every.select("asked.*", "proof")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, leaf, lambda below, step: hashed(in_hex(F.concat(step["before"], below, step["after"]))))


def verify_received(docs: DataFrame) -> DataFrame:
    """Whether each document's text arrived as it was stored, judged by the root of the stored documents alone.

    ``docs`` has the stored FIELDS and ``received``, the text as a reader got it. Returns, for each row, the
    digest of the stored ``leaf``, its shard's ``subroot``, the ``root`` (all in hex), ``proof_sha256`` (a digest of its
    proof), the ``folded_root`` that follows from what was received, and ``verified``. Languages are the
    shards. Null and empty values differ from each other; repeated rows are proven one by one.
    """
    changed = F.when(~F.col("received").eqNullSafe(F.col("text")), row_digest(*FIELDS[:-1], "received"))
    stored = docs.select(F.col("lang").alias("shard"), F.col("doc_id").alias("id"), row_digest(*FIELDS).alias("leaf"), changed.alias("got"))
    manifest = build_manifest(stored)
    proven = proofs(manifest, manifest.leaves.select("path", "shard_path", "id", "leaf", "got"))
    subroots = manifest.shards.withColumnRenamed("path", "shard_path")
    passed = F.array_join(F.transform("proof", lambda step: in_hex(F.concat(step["before"], step["after"]))), "")
    told = proven.join(subroots, "shard_path").select(
        F.col("id").alias("doc_id"), in_hex("leaf").alias("leaf"), in_hex("subroot").alias("subroot"), in_hex(F.lit(manifest.root)).alias("root"),
        F.sha2(passed, 256).alias("proof_sha256"), in_hex(folded(F.coalesce("got", "leaf"), F.col("proof"))).alias("folded_root"),
    )
    return told.withColumn("verified", F.col("folded_root") == F.col("root"))
