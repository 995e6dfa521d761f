"""Document fingerprints that tell how much two versions of a text differ.

A text is a set of paragraph digests (with how often each occurs), kept as an invertible
Bloom lookup sketch: every digest is added to one cell in each of three tables, and a cell
knows only the count and the exclusive-or of what it holds. Subtracting the sketches of two
versions leaves the digests in which they differ. A cell left with a single one gives it away,
which empties further cells, until all are recovered; where that gets stuck, the two are
sketched again with larger tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickscope.llm.corpus import fitting, id_and_text, staged, table

TABLES = 3
ROUNDS = 9  # each table's cells are looked at in turn, so this is three times round
PARAGRAPH = r"\S[^\n.!?]{0,127}[^\s.!?]*[.!?]*"  # a sentence or line; a long one in parts, cut between words


def paragraph_digests(text: Column) -> Column:
    return F.transform(F.regexp_extract_all(text, F.lit(PARAGRAPH), F.lit(0)), lambda p: F.xxhash64(F.rtrim(p)))


def with_next_text(texts: DataFrame) -> DataFrame:
    """Add ``next_text``, that of the row after it by (doc_id, text); the first follows the last.

    The rows are cut into ranges of ids, each going to one task. The first row of every range also
    goes, as a copy, to the range before it, so the texts travel only once.
    """
    ranges = 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    firsts = texts.select("doc_id").repartitionByRange(ranges, "doc_id").groupBy(F.spark_partition_id()).agg(F.min("doc_id").alias("id"))
    known = F.lit(sorted(r.id for r in firsts.collect()) or [0])  # one id a range
    own = F.size(F.filter(known, lambda first: first <= F.col("doc_id")))
    before = F.when(own > 1, own - 1).otherwise(F.size(known))
    place = lambda part, copy: F.struct(part.alias("part"), F.lit(copy).alias("copy"))
    places = F.when(F.get(known, own - 1) == F.col("doc_id"), F.array(place(own, False), place(before, True))).otherwise(F.array(place(own, False)))
    in_order = Window.partitionBy("part").orderBy("copy", "doc_id", "text")
    placed = texts.select("doc_id", "text", F.explode(places).alias("p")).select("doc_id", "text", "p.part", "p.copy")
    return placed.withColumn("next_text", F.lead("text").over(in_order)).where("not copy").drop("part", "copy")


def _cells(rows: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """Add up what goes into each cell."""
    return rows.groupBy(*keys).agg(*[(F.sum(n) if n.startswith(("count", "found")) else F.bit_xor(n)).alias(n) for n in names])


def _place(key: Column, number: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(number)), F.col("width")) + F.lit(number) * F.col("width")


def _check(key: Column) -> Column:
    return F.xxhash64(key, F.lit(1234567))


def differences(versions: DataFrame, width: Column) -> DataFrame:
    """How many digests ``a`` has apart from ``b`` and from ``c``: (row, found_b, found_c, stuck).

    ``versions`` has (row, a, b, c), the last three being arrays of digests. ``width`` is the number
    of cells in each table, the same for all versions of a row.
    """
    digests = versions.repartition("row").select("row", width.alias("width"), F.explode(F.array(*[F.struct(F.lit(v).alias("of"), F.col(v).alias("all")) for v in "abc"])).alias("v"))
    digests = digests.select("row", "width", "v.of", F.explode("v.all").alias("digest"))
    times = digests.groupBy("row", "width", "digest").agg(*[F.count_if(F.col("of") == v).alias(v) for v in "abc"])
    # What is added to a sketch is the digest together with its number of occurrences.
    added = F.filter(F.array(*[F.struct(F.lit(v).alias("of"), F.xxhash64("digest", v).alias("key"), F.col(v).alias("n")) for v in "abc"]), lambda x: x.n > 0)
    keys = times.select("row", "width", F.explode(added).alias("x")).select("row", "width", "x.of", "x.key")
    placed = keys.select("*", F.explode(F.array(*[_place(F.col("key"), t) for t in range(TABLES)])).alias("cell"))
    own = lambda v, value: F.when(F.col("of") == v, value).otherwise(F.lit(0)).cast("long")
    names = [f"{n}_{v}" for v in "abc" for n in ("count", "keys", "checks")]
    values = [own(v, x).alias(f"{n}_{v}") for v in "abc" for n, x in (("count", F.lit(1)), ("keys", F.col("key")), ("checks", _check(F.col("key"))))]
    sketches = _cells(placed.select("row", "width", "cell", *values), ["row", "width", "cell"], names)

    less = lambda v: F.struct(
        F.lit(v).alias("against"),
        (F.col("count_a") - F.col(f"count_{v}")).alias("count"),
        F.col("keys_a").bitwiseXOR(F.col(f"keys_{v}")).alias("keys"),
        F.col("checks_a").bitwiseXOR(F.col(f"checks_{v}")).alias("checks"),
        F.lit(0).cast("long").alias("found"),
    )
    left = sketches.select("row", "width", "cell", F.explode(F.array(less("b"), less("c"))).alias("d")).select("row", "width", "cell", "d.*")
    something = "count <> 0 or keys <> 0 or checks <> 0 or found > 0"
    left = left.where(something)
    for turn in range(ROUNDS):
        number = turn % TABLES
        single = (F.abs("count") == 1) & (F.floor(F.col("cell") / F.col("width")) == number) & (F.col("checks") == _check(F.col("keys")))
        entry = lambda cell, count, keys, checks, found: F.struct(
            cell.cast("long").alias("cell"), count.cast("long").alias("count"), keys.alias("keys"), checks.alias("checks"), found.cast("long").alias("found")
        )
        none = F.lit(0).cast("long")
        # Found digests are counted in cell -1; a single one leaves its own cell and is taken out of the other two.
        out = [entry(_place(F.col("keys"), t), -F.col("count"), F.col("keys"), F.col("checks"), none) for t in range(TABLES) if t != number]
        moved = F.when(single, F.array(entry(F.lit(-1), none, none, none, F.lit(1)), *out)).otherwise(F.array(entry(*map(F.col, ("cell", "count", "keys", "checks", "found")))))
        rows = left.select("row", "width", "against", F.explode(moved).alias("m")).select("row", "width", "against", "m.*")
        left = _cells(rows, ["row", "width", "against", "cell"], ["count", "keys", "checks", "found"]).where(something)
    return left.groupBy("row").agg(
        *[F.sum(F.when(F.col("against") == v, F.col("found")).otherwise(0)).alias(f"found_{v}") for v in "bc"],
        F.count_if(F.col("cell") >= 0).alias("stuck"),
    )


def likeness(versions: DataFrame) -> DataFrame:
    """(row, like_b, like_c): digests that ``a`` shares with ``b`` and with ``c``, over all that either has.

    Two versions without any digest are alike.
    """
    distinct = {v: F.size(F.array_distinct(v)) for v in "abc"}
    sized = versions.select("*", *[n.alias(f"n_{v}") for v, n in distinct.items()])
    most = F.col("n_a") + F.greatest("n_b", "n_c")
    done, slack = None, 0.75
    while True:
        width = F.greatest(F.lit(8), F.pow(F.lit(2.0), F.ceil(F.log2(F.greatest(most, F.lit(1)) * F.lit(slack))))).cast("long")
        found = staged(sized.select("row", "n_a", "n_b", "n_c").join(differences(sized, width), "row", "left").fillna(0, ["found_b", "found_c", "stuck"]), "differences")
        whole = found.where("stuck = 0")
        done = whole if done is None else done.union(whole)
        stuck = found.where("stuck > 0").select("row")
        if stuck.isEmpty():
            break
        sized, slack = sized.join(fitting(stuck), "row", "left_semi"), slack * 2
    like = lambda v: F.when(F.col("n_a") + F.col(f"n_{v}") == 0, 1.0).otherwise(
        (F.col("n_a") + F.col(f"n_{v}") - F.col(f"found_{v}")) / (F.col("n_a") + F.col(f"n_{v}") + F.col(f"found_{v}"))
    )
    return done.select("row", like("b").alias("like_b"), like("c").alias("like_c"))


def fingerprint(digests: Column) -> Column:
    """A short name for the sketch of these digests: their number and a hash of them in order of size."""
    return F.concat_ws("-", F.lower(F.hex(F.size(digests).cast("long"))), F.lpad(F.lower(F.hex(F.xxhash64(F.array_sort(digests)))), 16, "0"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited version that ends like the next document.

    In the edited text the second half makes way for as much of the beginning of the next
    document, by ascending id; the first follows the last. ``near_edited`` and ``near_next`` tell how
    like the document's fingerprint is to that of the edited and of the next text. Null texts are
    empty. Documents without an id have no place in the order and are left out; several with
    one id follow each other by text.
    """
    pairs = with_next_text(id_and_text(docs).where("doc_id is not null"))
    size = F.char_length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), size - half), F.substr("next_text", F.lit(1), half))
    versions = staged(
        pairs.select("doc_id", size.cast("long").alias("n_chars"), "text", edited.alias("edited"), "next_text").select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "n_chars",
            F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
            *[paragraph_digests(F.col(c)).alias(v) for c, v in (("text", "a"), ("edited", "b"), ("next_text", "c"))],
        ),
        "versions",
    )
    names = versions.select("row", "doc_id", "n_chars", "edited_sha256", fingerprint(F.col("a")).alias("fingerprint"), fingerprint(F.col("b")).alias("edited_fingerprint"))
    return names.join(likeness(versions.select("row", "a", "b", "c")), "row").drop("row").withColumnsRenamed({"like_b": "near_edited", "like_c": "near_next"})


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return compare_with_edits(table(spark, data_dir, "documents"))
