"""Near-duplicates, repeated passages, fingerprints and leaks against brute force."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from documents import frame, odd_rows, prose, words_of

from tickscope.llm.components import connected_components
from tickscope.llm.decontamination import decontaminate, find_items
from tickscope.llm.repeats import remove_repeats
from tickscope.llm.simhash import index_positions, joined_within, near_duplicates, one_of_each_group
from tickscope.llm.sketches import compare_with_edits


def roots(nodes, linked):
    """The smallest node that each can reach."""
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def test_components_of_chains_stars_and_pairs(spark):
    links = [(i, i + 1) for i in range(20, 60)] + [(100, i) for i in range(101, 130)] + [(7, 3), (3, 7), (5, 5), (None, 2)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [(a, b) for a, b in links if a is not None and a != b]
    assert got == roots({n for pair in real for n in pair}, real)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def fingerprint(text):
    words = words_of(text)
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_copies():
    rows, pick = [], random.Random(2)
    for i in range(120):
        words = prose(i % 25, 150).split(" ")
        for _ in range(i // 25):
            words[pick.randrange(len(words))] = "changed"
        rows.append((i, " ".join(words)))
    return rows


def test_near_duplicates_match_all_pairs(spark, odd, none):
    rows = near_copies() + [(200, None), (201, ""), (202, "Two words"), (203, "two  WORDS")]
    got = {r.doc_id: r for r in near_duplicates(frame(spark, rows)).collect()}
    prints = {i: fingerprint(t) for i, t in rows}
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == prints
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    assert {i: r.component_id for i, r in got.items()} == roots(prints, linked)
    kept = one_of_each_group(frame(spark, rows))
    assert {r.doc_id for r in kept.collect()} == set(roots(prints, linked).values())
    assert near_duplicates(odd).count() == odd.count() and near_duplicates(none).count() == 0


@pytest.mark.parametrize("bits", range(8))
def test_index_reaches_every_pair_within_the_distance(bits):
    pick = random.Random(bits)
    for _ in range(200):
        changed = {pick.randrange(64) // 8 for _ in range(bits)}
        assert any(not changed & set(s) for s in index_positions(bits))


def test_long_lists_are_joined_like_short_ones():
    prints = np.random.default_rng(1).integers(0, 1 << 63, 40, np.uint64)
    prints = np.concatenate([prints, prints ^ np.uint64(3), prints ^ np.uint64(0xF00)])
    root = joined_within(np.zeros(len(prints), np.int64), prints, 4)
    pairs = [(a, b) for a in range(120) for b in range(a) if int(prints[a] ^ prints[b]).bit_count() <= 4]
    assert dict(enumerate(root.tolist())) == roots(range(120), pairs)


def cut_by_hand(texts, length):
    """What remains of each text when every window of ``length`` bytes is counted."""
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = True
        yield int(gone.sum()), np.frombuffer(t, np.uint8)[~gone].tobytes()


def test_repeated_passages_match_counting_every_window(spark, none):
    passage, pick = prose(77, 60), random.Random(5)
    rows = near_copies()[:60] + [(i, prose(i, 20) + passage[pick.randrange(40) :] + prose(i + 1, 20)) for i in range(300, 320)]
    rows += [(400, "ab" * 300), (401, "b" + "ab" * 150), (402, "é" * 150), (403, None), (404, ""), (405, passage), (406, passage)]
    got = {r.doc_id: (sum(b - a for a, b in r.removed), bytes(r.kept)) for r in remove_repeats(frame(spark, rows), 200).collect()}
    assert got == dict(zip([i for i, _ in rows], cut_by_hand([(t or "").encode() for _, t in rows], 200), strict=True))
    assert remove_repeats(none).count() == 0


def test_repeated_rows_are_copies(odd):
    got = [(r.doc_id, r.n_bytes, len(r.kept)) for r in remove_repeats(odd).collect()]
    assert len(got) == odd.count()
    assert {k for i, n, k in got if i == 3} == {0}


def test_fingerprints_tell_what_edits_change(spark, none, odd):
    rows = near_copies()[:40] + [(90, None), (91, "One."), (92, prose(0, 150))]
    got = [r for r in compare_with_edits(frame(spark, rows)).orderBy("doc_id").collect()]
    texts = [t or "" for _, t in rows]
    for r, text, following in zip(got, texts, texts[1:] + texts[:1], strict=True):
        half = len(text) // 2
        assert r.edited_sha256 == hashlib.sha256((text[: len(text) - half] + following[:half]).encode()).hexdigest()
        assert r.n_chars == len(text) and 0 <= r.near_next <= 1
        if len(text) > 200 and text != following:
            assert r.near_next < r.near_edited < 1
    assert got[-1].near_next == 1.0 and got[-1].fingerprint == got[0].fingerprint  # the first document follows the last
    assert compare_with_edits(none).count() == 0
    assert compare_with_edits(odd).count() == sum(i is not None for i, *_ in odd_rows())


def test_test_items_are_found_inside_long_documents(spark, none, odd):
    items = {i: prose(1000 + i, 12 * (i + 1)) for i in range(6)}
    benchmark = spark.createDataFrame([*items.items(), (90, None), (None, "x y z"), (91, ""), (92, "Two words")], "item_id long, text string")
    nearly = items[5].split(" ")
    nearly[30] = "altered"
    half = " ".join(items[4].split(" ")[:30])
    rows = [(i, prose(i, 3000) + " " + t.upper() + " " + prose(i + 50, 500)) for i, t in items.items()]
    rows += [(10, prose(60, 400)), (11, " ".join(nearly)), (12, half), (13, "two, words!"), (14, "two words more"), (15, None), (16, "")]
    got = {(r.doc_id, r.item_id) for r in find_items(frame(spark, rows), benchmark).collect()}
    assert got == {(i, i) for i in items} | {(11, 5), (13, 92), (14, 92)}
    clean = decontaminate(frame(spark, rows), benchmark)
    assert {r.doc_id for r in clean.collect()} == {10, 12, 15, 16}
    assert find_items(none, benchmark).count() == find_items(odd, benchmark.limit(0)).count() == 0
    assert decontaminate(odd, benchmark).count() == odd.count()


def test_words_that_meet_anyway_remove_nothing(spark):
    rows = [(i, prose(i, 60)) for i in range(40)] + [(50, prose(50, 60) + " quetzal axolotl narwhal okapi pangolin " + prose(51, 60))]
    items = spark.createDataFrame([(1, "Light"), (2, "yes"), (3, "green light"), (4, "Quetzal, axolotl, narwhal, okapi, pangolin")], "item_id long, text string")
    docs = frame(spark, rows).withColumnRenamed("part", "meta.part")
    assert {r.item_id for r in find_items(docs, items).collect()} >= {1, 4}
    clean = decontaminate(docs, items)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == set(range(40))


def test_short_and_unspaced_items_are_found_inside_documents(spark):
    items = [(1, "Paris"), (2, "green winter river stone"), (3, "水在多少度沸腾?"), (4, "น้ำเดือดที่กี่องศา"), (5, "日本の首都はどこですか。東京ですか。")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    around = {1: "{}", 2: "{}", 3: "请问一下{}谢谢你", 4: "ถามว่า{}ครับ", 5: "質問です{}教えて"}
    rows = [(i, f"{prose(i, 50)} {around[i].format(t)} {prose(i + 20, 50)}") for i, t in items]
    rows += [(10, prose(10, 50) + " parish"), (11, "green winter, stone river"), (12, "水在多少天沸腾"), (13, "東京の首都")]
    assert {(r.doc_id, r.item_id) for r in find_items(frame(spark, rows), benchmark).collect()} == {(i, i) for i, _ in items}
