import hashlib

import pytest
from documents import frame, odd_rows, prose
from pyspark.sql import functions as F

from tickscope.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels_of(digests):
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i : i + 8])) for i in range(0, len(levels[-1]), 8)])
    return levels


def expected(rows):
    """(doc_id, leaf, subroot, root, digest of the proof, folded root) of each row, by building whole trees in memory."""
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    digest = lambda r, text: sha("".join(map(field, (r.doc_id, r.source, r.lang, r.n_chars, text))))
    shards = {}
    for r in rows:
        shards.setdefault(r.lang, []).append(((r.doc_id is not None, r.doc_id or 0, digest(r, r.text)), r))
    names = sorted(shards, key=lambda n: (n is not None, (n or "").encode()))
    trees = {n: levels_of([leaf for (_, _, leaf), _ in sorted(shards[n], key=lambda x: x[0])]) for n in names}
    top = levels_of([trees[n][-1][0] for n in names])
    out = []
    for number, name in enumerate(names):
        for place, ((_, _, leaf), r) in enumerate(sorted(shards[name], key=lambda x: x[0])):
            below, beside = digest(r, r.received), ""
            for levels, at in ((trees[name], place), (top, number)):
                for level in levels[:-1]:
                    run = at // 8 * 8
                    before, after = "".join(level[run:at]), "".join(level[at + 1 : run + 8])
                    below, beside, at = sha(before + below + after), beside + before + after, at // 8
            out.append((r.doc_id, leaf, trees[name][-1][0], top[-1][0], sha(beside), below))
    return out


def order(row):
    return tuple((v is not None, v) for v in row)


# Sizes around full runs and full trees; a language with one document; odd rows.
@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 9, "de": 1, "en": 70, "fr": 8}, {f"l{i}": 2 for i in range(9)}])
def test_proofs_equal_whole_trees(spark, sizes):
    rows = [(n * 1000 + i, prose(i, 5), lang) for n, (lang, size) in enumerate(sizes.items()) for i in range(size)]
    docs = frame(spark, rows).withColumn("received", F.when(F.col("doc_id") % 3 == 0, F.upper("text")).otherwise(F.col("text")))
    got = merkle.verify_received(docs).collect()
    want = expected(docs.collect())
    assert sorted((tuple(r)[:6] for r in got), key=order) == sorted(want, key=order)
    assert all(r.verified == (r.doc_id % 3 != 0) for r in got)


def test_odd_rows_are_leaves_like_others(spark, odd):
    docs = frame(spark, odd_rows() + [odd_rows()[3]] * 20).withColumn("received", F.col("text"))
    got = merkle.verify_received(docs).collect()
    assert sorted((tuple(r)[:6] for r in got), key=order) == sorted(expected(docs.collect()), key=order)
    assert all(r.verified for r in got)


def test_single_rows_can_be_proven(spark):
    leaves = frame(spark, [(i, str(i), "en") for i in range(100)]).select(F.col("lang").alias("shard"), F.col("doc_id").alias("id"), merkle.row_digest("text").alias("leaf"))
    manifest = merkle.build_manifest(leaves)
    asked = manifest.leaves.where("id in (0, 41, 99)")
    roots = merkle.proofs(manifest, asked).select(merkle.folded(F.col("leaf"), F.col("proof")).alias("root")).collect()
    assert [r.root for r in roots] == [manifest.root] * 3


def test_no_rows(spark, none):
    assert merkle.verify_received(none.withColumn("received", F.col("text"))).collect() == []
