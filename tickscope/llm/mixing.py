"""Mixing sources to target weights, none of them repeated more often than allowed.

The words of the mix are shared between the sources by weight, as water fills basins of
different depth: a source whose share exceeds its words times the allowed epochs is clamped
there, and what it cannot take is shared again between the others by weight.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickscope.llm.corpus import columns_of, fitting, staged, table, with_sum_before

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target``, the words each source gives, to ``sources`` (source, size, weight).

    The targets add up to ``total``, or to everything that ``max_epochs`` allows where that is
    less. A source without weight or without words gives none. Only the water level, one
    number a round, comes to the driver.
    """
    weight = F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).cast("double")
    cap = F.col("size") * F.lit(float(max_epochs))
    level = 0.0
    while True:
        clamped = cap <= weight * F.lit(level)
        held, free = sources.agg(F.sum(F.when(clamped, F.when(weight > 0, cap))), F.sum(F.when(~clamped, weight))).first()
        rise = max(0.0, total - (held or 0.0)) / free if free else math.inf
        if not free or rise <= level:
            break
        level = rise
    full = F.when(weight > 0, cap).otherwise(F.lit(0.0))
    return sources.withColumn("target", F.least(full, weight * F.lit(level)) if free else full)


def document_sizes(docs: DataFrame, seed: int) -> DataFrame:
    """(source, turn, size, copies): the words of the documents, in the random order in which they are repeated.

    ``turn`` follows from ``seed``, ``doc_id`` and the text, so only repeated rows share one.
    """
    sizes = docs.select("source", random_turn(F.col("doc_id"), F.col("text"), seed).alias("turn"), word_count(F.col("text")).alias("size"))
    return staged(sizes.groupBy("source", "turn").agg(F.sum("size").alias("size"), F.count("*").alias("copies")), "document_sizes")


def random_turn(doc_id: Column, text: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), doc_id, text)


def last_turns(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` as (of, source_size, target, whole, last, left): how far a source's last, incomplete repetition goes.

    It takes the documents before turn ``last`` whole, and of those at it ``left`` words each.
    """
    epochs = F.when(F.col("size") > 0, F.col("target") / F.col("size")).otherwise(F.lit(0.0))
    goals = fitting(targets.select(F.col("source").alias("of"), F.col("size").alias("source_size"), "target", F.floor(epochs).alias("whole")))
    places = staged(with_sum_before(sizes, ["source", "turn"], F.col("size"), "before"), "document_places")
    starts = places.groupBy("source").agg(F.min("before").alias("start")).withColumnRenamed("source", "started")
    of_source = places.join(goals, F.col("source").eqNullSafe(F.col("of"))).join(fitting(starts), F.col("source").eqNullSafe(F.col("started")))
    wanted = F.round(F.col("target") - F.col("whole") * F.col("source_size")) - (F.col("before") - F.col("start"))
    cut = of_source.where((wanted > 0) & (wanted <= F.col("size"))).select(F.col("source").alias("cut"), F.col("turn").alias("last"), F.round(wanted / F.col("copies")).cast("long").alias("left"))
    return goals.join(cut, F.col("of").eqNullSafe(F.col("cut")), "left").drop("cut")


def mix_sources(docs: DataFrame, targets: DataFrame, seed: int = 7, sizes: DataFrame | None = None) -> DataFrame:
    """Decide how often each document is taken, as a column ``mix`` beside those of ``docs``.

    ``targets`` has (source, size, target), and ``sizes`` may be given if ``document_sizes`` are known. Every
    document of a source is taken as many whole times as its target allows. The rest of the target is met by
    taking documents once more, in a random order that ``seed`` fixes; only the last of them may be cut.
    ``mix`` holds the document's ``size`` in words, its source's ``source_size`` and ``target``, the ``whole``
    repetitions, the ``part`` (words of one more, cut repetition, which begins at word ``part_start``) and
    ``taken``, all words together.

    Null is a source like any other, a source without a target gives nothing, and a null or empty text
    gives no words. Repeated rows are taken alike, so they are cut alike. A column named ``mix`` is replaced.
    """
    goals = fitting(staged(last_turns(sizes or document_sizes(docs, seed), targets), "last_turns"))
    doc_id, text = F.col("doc_id"), F.col("text")
    rows = docs.select(F.struct(*columns_of(docs)).alias("doc"), word_count(text).alias("size"), random_turn(doc_id, text, seed).alias("turn"))
    whole = F.coalesce(F.col("whole") + F.when(F.col("turn") < F.col("last"), 1).otherwise(0), F.lit(0))
    part = F.when(F.col("turn") == F.col("last"), F.least("size", "left")).otherwise(F.lit(0))
    # A document that is taken to its end is taken whole.
    whole, part = whole + F.when((part > 0) & (part == F.col("size")), 1).otherwise(0), F.when(part < F.col("size"), part).otherwise(F.lit(0))
    start = F.floor(F.pmod(F.xxhash64("turn"), F.lit(1 << 30)) / F.lit(float(1 << 30)) * (F.col("size") - part + 1))
    mix = F.struct("size", "source_size", "target", whole.alias("whole"), part.alias("part"), start.alias("part_start"), (whole * F.col("size") + part).alias("taken"))
    joined = rows.join(goals, F.col("doc.source").eqNullSafe(F.col("of")), "left")
    return joined.select(*[F.col("doc")[c].alias(c) for c in docs.columns if c != "mix"], mix.alias("mix"))


def repetitions(mixed: DataFrame) -> DataFrame:
    """The mix itself: a row for each repetition of each document, numbered in ``repetition`` from 1.

    A cut document gives a part of its text, from word to word; ``n_chars`` follows where there is such
    a column. A column named ``repetition`` is replaced, so a mix can be mixed again.
    """
    number = F.explode(F.sequence(F.lit(1), (F.col("mix.whole") + F.when(F.col("mix.part") > 0, 1).otherwise(0)).cast("int")))
    words = F.regexp_extract_all("text", F.lit(rf"{WORD}[\x20\x09-\x0D]*"), F.lit(0))
    part = F.array_join(F.slice(words, (F.col("mix.part_start") + 1).cast("int"), F.col("mix.part").cast("int")), "")
    rows = mixed.drop("repetition").where("mix.taken > 0").withColumn("repetition", number).withColumn("text", F.when(F.col("repetition") > F.col("mix.whole"), part).otherwise(F.col("text")))
    if "n_chars" in mixed.columns:
        rows = rows.withColumn("n_chars", F.when(F.col("repetition") > F.col("mix.whole"), F.char_length("text")).otherwise(F.col("n_chars")))
    return rows.drop("mix")


def weighted_mix(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5, max_epochs: float = 2.0, seed: int = 7) -> DataFrame:
    """Mix ``share`` times all words of ``docs``, giving the sources in order of name the ``weights`` in turn, null last."""
    measured = document_sizes(docs, seed)
    sizes = measured.groupBy("source").agg(F.sum("size").alias("size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)  # one row a source
    sources = staged(sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int"))), "sources")
    total = share * (sources.agg(F.sum("size")).first()[0] or 0)
    return mix_sources(docs, source_targets(sources, total, max_epochs), seed, measured)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes."""
    mixed = weighted_mix(table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken", "mix.whole", "mix.part", "mix.part_start")
