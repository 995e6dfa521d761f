"""Source mixing, language-model scores and the whole pipeline."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from documents import fold, frame, prose, words_of
from pyspark.sql import functions as F

import corpus_pipeline
from tickscope.llm.language_model import score_texts
from tickscope.llm.mixing import repetitions, source_targets, weighted_mix, word_count
from tickscope.llm.ngram_trie import STEP, EliasFano, NgramTrie, discount_of


def filled(sizes, weights, total, epochs):
    """Targets by bisecting the water level."""
    low, high = 0.0, 1e12
    for _ in range(200):
        level = (low + high) / 2
        amount = sum(min(s * epochs, w * level) for s, w in zip(sizes, weights, strict=True))
        low, high = (level, high) if amount < total else (low, level)
    return [min(s * epochs, w * high) for s, w in zip(sizes, weights, strict=True)]


@pytest.mark.parametrize("total", [0, 500, 2600, 10_000])
def test_targets_fill_up_to_the_cap(spark, total):
    sizes, weights = [1000, 10, 300, 0, 50], [5.0, 5.0, 1.0, 2.0, 0.0]
    sources = spark.createDataFrame([(str(i), s, w) for i, (s, w) in enumerate(zip(sizes, weights, strict=True))], "source string, size long, weight double")
    got = [r.target for r in source_targets(sources, total, 2.0).orderBy("source").collect()]
    assert got == pytest.approx(filled(sizes, weights, total, 2.0), abs=1e-6)


def test_mix_meets_its_targets(spark, odd, none):
    docs = frame(spark, [(i, prose(i, 10 + i), None, None if i % 7 == 0 else f"s{i % 5}") for i in range(140)])
    rows = weighted_mix(docs).select("doc_id", "source", "mix.*").collect()
    taken, target = defaultdict(int), {}
    for r in rows:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 2 * r.size
    assert all(abs(taken[s] - t) <= 30 for s, t in target.items())
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    mix = repetitions(weighted_mix(docs))
    words = {r.doc_id: r.n for r in mix.groupBy("doc_id").agg(F.sum(word_count(F.col("text"))).alias("n")).collect()}
    assert words == {r.doc_id: r.taken for r in rows if r.taken}
    assert weighted_mix(odd).count() == odd.count() and repetitions(weighted_mix(none)).count() == 0


def test_documents_are_taken_whole(spark):
    docs = frame(spark, [(i, prose(i, 10 + i % 50), None, f"s{i % 5}") for i in range(400)]).withColumnRenamed("part", "meta.part")
    rows = weighted_mix(docs).select("source", "mix.*").collect()
    cut, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        cut[r.source] += r.part > 0
        taken[r.source] += r.taken
    assert max(cut.values()) == 1
    assert all(abs(taken[r.source] - r.target) <= 1 for r in rows)
    again = repetitions(weighted_mix(repetitions(weighted_mix(docs))))
    assert set(again.columns) == {*docs.columns, "repetition"} - {"mix"}
    assert again.count() > 0


def test_coded_sequence_finds_what_it_holds():
    values = np.unique(np.random.default_rng(3).integers(0, 1 << 40, 5000, np.uint64))
    coded = EliasFano(values, 1 << 40)
    assert (coded.find(values, coded.buckets()) == np.arange(len(values))).all()
    missing = np.setdiff1d(values + np.uint64(1), values)
    assert (coded.find(missing, coded.buckets()) == -1).all()


def test_probabilities_are_those_of_counting():
    """Every word after every two words, against discounted frequencies from plain counters."""
    pick = np.random.default_rng(4)
    words = pick.integers(1, 1 << 63, 50, np.uint64)
    short = (words >> np.uint64(32)).astype(np.uint32)
    runs = np.stack([pick.integers(0, 6, 3000), pick.integers(0, 5, 3000), pick.zipf(1.5, 3000) % 50])
    trie = NgramTrie(words[runs[1]], words[runs[2]], short[runs[0]])
    triples, pairs = Counter(zip(*runs.tolist())), Counter(zip(*runs[1:].tolist()))
    d3, d2 = (discount_of(np.array([*c.values()])) for c in (triples, pairs))
    for a, b in ((a, b) for a in range(7) for b in range(5)):  # nothing begins with word 6
        after_b, after_ab = {w: n for (x, w), n in pairs.items() if x == b}, {w: n for (x, y, w), n in triples.items() if (x, y) == (a, b)}
        total, longer = sum(after_b.values()), sum(after_ab.values())
        left = d3 * len(after_ab) / longer if longer else 1
        known = lambda w: left * (after_b[w] - d2) / total + (max(0, after_ab.get(w, 0) - d3) / longer if longer else 0)
        score, seen, count = trie.score(np.full(50, words[b]), words, np.full(50, short[a]))
        assert (count == total).all() and set(np.flatnonzero(seen)) == set(after_b)
        want = np.log10([known(w) if w in after_b else left * d2 * len(after_b) / total for w in range(50)])
        assert (score <= want + 1e-9).all() and (score > want + 2.1 * STEP).all()  # at most two roundings down
        assert (10 ** score[seen]).sum() + (10 ** score[~seen][:1]).sum() <= 1.0001


def test_three_words_foretell_more_than_two(spark):
    """What follows "b" depends on the word before it, so only runs of three words can tell."""
    rows = [(i, " ".join(pair for j in range(30) for pair in (["a b c", "d b e"][(i * 7 + j * j) % 2],))) for i in range(40)]
    odd = [(100, "a b c"), (101, "a b e")]
    docs = frame(spark, rows + odd).withColumn("learned", F.col("doc_id") < 100)
    got = {r.doc_id: r.score for r in score_texts(docs).where("not learned").collect()}
    assert got[100] > got[101] + 1


@pytest.mark.parametrize("shard_tokens", [500, 3_000_000])
def test_scores_match_counting(spark, odd, none, shard_tokens):
    rows = [(i, prose(i // 2, 40)) for i in range(100)] + [(200, None), (201, ""), (202, "unheard of")]
    docs = frame(spark, rows).withColumn("learned", F.crc32(F.col("doc_id").cast("string")) % 10 != 0)
    tokens = {i: [*words_of(t), None] for i, t in rows}
    counts = Counter(w for i, t in tokens.items() if fold(i, 10) for w in t)
    total = sum(counts.values())
    alone = lambda w: math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1)))
    got = {r.doc_id: r for r in score_texts(docs, shard_tokens).collect()}
    assert {i: (r.n_tokens, r.n_known, r.train_tokens) for i, r in got.items()} == {i: (len(t), sum(w in counts for w in t), total) for i, t in tokens.items()}
    assert all(r.base_score == pytest.approx(sum(map(alone, tokens[i]))) and r.score <= 0 for i, r in got.items())
    assert sum(r.score for r in got.values()) > sum(r.base_score for r in got.values())
    assert score_texts(odd.withColumn("learned", F.lit(True)), shard_tokens).count() == odd.count()
    assert score_texts(none.withColumn("learned", F.lit(True))).count() == 0


def test_every_stage_takes_odd_and_no_rows(spark, odd, none, tmp_path):
    spark.createDataFrame([(3, 1), (8, 0)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, prose(500, 20))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for docs in (odd, none):
        for name, stage in corpus_pipeline.STAGES:
            got = stage(spark, docs, str(tmp_path))
            assert got.count() >= 0
            if name != "mix":
                assert got.columns == docs.columns


def test_pipeline_drops_copies_and_keeps_clean_documents(spark, tmp_path):
    item = prose(900, 30)
    rows = [(i, prose(i, 120), "en", f"s{i % 2}") for i in range(60)] + [(100, prose(0, 120), "en", "s0"), (101, prose(70, 50) + " " + item, "en", "s1")]
    frame(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1) for i in range(30)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(range(60))
