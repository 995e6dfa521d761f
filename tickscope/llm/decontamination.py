"""Benchmark decontamination: test items found inside documents, however long those are.

An item counts as found where a document holds at least ``threshold`` of its distinct word
shingles. Comparing MinHash signatures of a short item and a long document would tell next to
nothing, so only the items get signatures: the shingles of lowest hash, as many in each size
class that a document which lacks all of them cannot hold enough of the item. A look-up of the
documents' shingles in these signatures gives the candidates without losing any; counting all
shared shingles then decides.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.llm.corpus import columns_of, fitting, id_and_text, staged, table


#: Scripts written without blanks between words: Thai, Lao, Myanmar, Khmer, the Tai scripts, Chinese and Japanese.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u1950-\u19DF\u1A20-\u1AAF\u3005-\u3007\u3040-\u312F\u31F0-\u31FF\u3400-\u9FFF\uA9E0-\uA9FF\uAA60-\uAADF\uF900-\uFAFF\uFF66-\uFF9F\x{1B000}-\x{1B16F}\x{20000}-\x{3FFFF}"
#: Their characters, with the marks on them, are words of their own.
WORD = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED}]]+|[\p{{L}}\p{{N}}&&[{UNSPACED}]]\p{{M}}*"


def shingle_hashes(words: Column, length: int) -> Column:
    """Hashes of all runs of ``length`` words; fewer words have none."""
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - length), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(length)]))
    return F.when(F.size(words) >= length, runs).otherwise(F.array().cast("array<bigint>"))


def with_words(texts: DataFrame) -> DataFrame:
    """``texts`` with ``words`` in place of ``text``; case and punctuation make no difference."""
    return texts.withColumn("words", F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))).drop("text")


def with_shingles(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """``texts`` with ``shingles`` of each of the ``lengths`` in place of ``text``."""
    # The words are handed over as a lambda's argument: the optimiser would otherwise split the text again for every shingle.
    hashes = F.transform(F.array("words"), lambda w: F.concat(*[shingle_hashes(w, n) for n in lengths]))[0]
    return with_words(texts).withColumn("shingles", hashes).drop("words")


def item_shingles(benchmark: DataFrame, length: int) -> DataFrame:
    """(item_id, length, shingles) of each text; one of fewer than ``length`` words is a single shingle of its own length."""
    own = F.least(F.size("words"), F.lit(length))
    hashes = F.coalesce(*[F.when(F.col("length") == n, shingle_hashes(F.col("words"), n)) for n in range(1, length + 1)])
    return with_words(benchmark).withColumn("length", own).select("item_id", "length", hashes.alias("shingles"))


def item_signatures(items: DataFrame, threshold: float) -> DataFrame:
    """(item_id, shingle): the lowest hashes of each item of ``items`` (item_id, shingles, n_shingles).

    A size class reaches from one power of two to the next. Its signatures have one shingle more
    than its largest item may lack.
    """
    largest = F.pow(F.lit(2.0), F.floor(F.log2("n_shingles")) + 1) - 1
    length = F.least(F.floor(largest * (1 - threshold) + 1e-9) + 1, F.col("n_shingles")).cast("int")
    ordered = F.array_sort(F.transform("shingles", lambda s: F.struct(F.xxhash64(s, F.lit(3)).alias("hash"), s.alias("shingle"))))
    return items.select("item_id", F.explode(F.slice(ordered, 1, length)).alias("s")).select("item_id", "s.shingle")


def find_items(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, length: int = 5) -> DataFrame:
    """(doc_id, item_id, n_shared, n_shingles, containment) for every item found in a document.

    ``benchmark`` has (item_id, text). Items and documents that are null, empty or without an id
    are never found. An item of fewer than ``length`` words is found wherever these words follow
    each other. Rows that repeat an id are taken together.
    """
    texts = id_and_text(docs).where("doc_id is not null")
    shingles = item_shingles(benchmark.where("item_id is not null and text is not null").select("item_id", "text"), length)
    grouped = shingles.select("item_id", "length", F.explode("shingles").alias("s")).groupBy("item_id")
    measured = staged(grouped.agg(F.collect_set("s").alias("shingles"), F.collect_set("length").alias("lengths")).withColumn("n_shingles", F.size("shingles")), "benchmark_items")
    # Documents are cut only into shingles as long as those of some item.
    lengths = [r.n for r in measured.select(F.explode("lengths").alias("n")).distinct().orderBy("n").collect()] or [length]
    items = measured.drop("lengths")
    looked_up = with_shingles(texts, lengths).select("doc_id", F.explode("shingles").alias("shingle"))
    candidates = staged(looked_up.join(fitting(staged(item_signatures(items, threshold), "signatures")), "shingle").select("doc_id", "item_id").distinct(), "candidates")
    suspects = with_shingles(texts.join(fitting(candidates.select("doc_id").distinct()), "doc_id", "left_semi"), lengths)
    wanted = fitting(items.withColumnRenamed("shingles", "wanted"))
    pairs = suspects.join(fitting(candidates), "doc_id").join(wanted, "item_id")
    shared = pairs.select("doc_id", "item_id", "n_shingles", F.explode(F.array_intersect("shingles", "wanted")).alias("s"))
    return (
        shared.groupBy("doc_id", "item_id", "n_shingles")
        .agg(F.count_distinct("s").alias("n_shared"))
        .select("doc_id", "item_id", "n_shared", "n_shingles", (F.col("n_shared") / F.col("n_shingles")).alias("containment"))
        .where(F.col("containment") >= threshold)
    )


def chance_meetings(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(item_id, words, rarity): how likely an item's words are to stand together by chance.

    ``words`` counts all words of ``docs``, and ``rarity`` is the log10 of the share of places where the item
    would begin if words followed each other at random, each as often as in ``docs``. Of rows that
    share an item_id, the likeliest counts.
    """
    own = with_words(benchmark.where("item_id is not null and text is not null").select("item_id", "text")).select("item_id", F.xxhash64("words").alias("row"), F.explode("words").alias("word"))
    own = staged(own, "item_words")
    spoken = with_words(id_and_text(docs).select("text")).select(F.explode("words").alias("word"))
    wanted = own.select("word").distinct().withColumn("asked", F.lit(True))
    counts = staged(spoken.join(fitting(wanted), "word", "left").groupBy(F.when(F.col("asked"), F.col("word")).alias("word")).agg(F.count("*").alias("times")), "word_counts")
    words = counts.agg(F.sum("times")).first()[0] or 0
    share = F.log10((F.coalesce("times", F.lit(0)) + 1) / F.lit(words + 1.0))
    rows = own.join(counts, "word", "left").groupBy("item_id", "row").agg(F.sum(share).alias("rarity"))
    return rows.groupBy("item_id").agg(F.lit(words).alias("words"), F.max("rarity").alias("rarity"))


def decontaminate(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, length: int = 5, chance: float = 0.001) -> DataFrame:
    """``docs`` without the documents that give a benchmark item away.

    Finding an item is no evidence where its words would meet anyway: a document is only removed for items that
    ``docs``, with their words in random order, would be expected to hold fewer than ``chance`` times. So answers
    such as "Yes", and a few common words in a row, remove nothing. Rows without an id, and null and empty texts, stay.
    """
    found = staged(find_items(docs, benchmark, threshold, length).select("doc_id", "item_id", "containment"), "found_items")
    telling = F.log10(F.col("words") + 1) + F.col("containment") * F.col("rarity") < math.log10(chance)
    contaminated = staged(found.join(fitting(chance_meetings(docs, benchmark)), "item_id").where(telling).select("doc_id").distinct(), "contaminated")
    return docs.join(fitting(contaminated), "doc_id", "left_anti").select(*columns_of(docs))


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items found in each document."""
    return find_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
