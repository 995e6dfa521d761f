"""Conversations as one stream of tokens in which shared beginnings stand only once.

Conversations that begin alike are the branches of a tree. The stream holds each turn of the tree once,
depth first. A token attends to the tokens before it in its own turn and to the turns above, which are
given as intervals of the stream; its position counts only these. So every conversation is trained as
if it stood alone, though what it shares is stored and computed once.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickscope.llm.corpus import staged, with_sum_before

#: The split pattern that belongs to the rank files of public byte-level tokenizers.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Control strings. Their tokens follow the last rank of the vocabulary, in this order.
BEGIN, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
#: A run of white space this long is cut before it is tokenized; the splitter cannot take endless ones.
LONG_BLANK = 1000
#: Stream positions are looked up in stretches of this many tokens.
STRETCH = 4096
INTERVALS = "array<struct<start: bigint, end: bigint>>"


def escaped(text: Column) -> Column:
    """``text`` without anything that reads as a control string: a backslash is put into every ``<|``, one more into ``<\\|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def _unescaped(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _ranks(path: str) -> list[bytes]:
    """The tokens of a rank file in order of their ids."""
    with open(path, "rb") as lines:
        pairs = dict((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    return [pairs[i] for i in range(len(pairs))]


def _pieces(text: str) -> list[str]:
    blank = rf"\s{{{LONG_BLANK}}}"
    return re.findall(rf"(?s).*?{blank}|.+", text) if re.search(blank, text) else [text]


def _tokenize(batches: Iterator[pa.RecordBatch], vocabulary) -> Iterator[pa.RecordBatch]:
    """Adds ``tokens`` and ``text_from``, the number of tokens before the text."""
    known = vocabulary.value
    coder = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks={t: i for i, t in enumerate(known)}, special_tokens={})
    head = lru_cache(1000)(lambda role: [len(known), *coder.encode_ordinary(f"{role}\n")])
    tail = [len(known) + 1, *coder.encode_ordinary("\n")]
    for batch in batches:
        heads = [head(role) for role in batch.column("role").to_pylist()]
        texts = [[t for piece in _pieces(text) for t in coder.encode_ordinary(piece)] for text in batch.column("text").to_pylist()]
        kept = batch.drop_columns(["role", "text"])
        tokens = pa.array([h + t + tail for h, t in zip(heads, texts, strict=True)], pa.list_(pa.int32()))
        counts = [pa.array([len(x) for x in part], pa.int32()) for part in (heads, texts)]
        yield pa.RecordBatch.from_arrays([*kept.columns, *counts, tokens], [*kept.schema.names, "text_from", "text_tokens", "tokens"])


def _intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Position and visible intervals of the turns that each conversation adds to the tree."""
    for batch in batches:
        out = {"row": [], "start": [], "position": [], "attends": []}
        for turns in batch.column("turns"):
            position, above = 0, []
            for turn in turns.as_py():
                start, end = turn["start"], turn["start"] + turn["n_tokens"]
                if turn["owned"]:
                    for name, value in zip(out, (turn["row"], start, position, list(above)), strict=True):
                        out[name].append(value)
                position += turn["n_tokens"]
                if above and above[-1][1] == start:
                    above[-1] = (above[-1][0], end)
                else:
                    above.append((start, end))
        kinds = [pa.int64()] * 3 + [pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
        out["attends"] = [[{"start": a, "end": b} for a, b in above] for above in out["attends"]]
        yield pa.RecordBatch.from_arrays([pa.array(v, kind) for v, kind in zip(out.values(), kinds, strict=True)], list(out))


@dataclass
class Formatted:
    """``stream``: one row for each turn of the tree, sorted by ``start``, its place in the stream. Its
    ``tokens`` have the position ids from ``position`` on, and see each other backwards and all that
    ``attends`` spans. ``loss`` is the span of the stream to learn from, null outside the learned role.

    ``members`` (conv_id, last): the ``start`` of each conversation's last turn. ``vocabulary`` turns tokens back into text.
    """

    stream: DataFrame
    members: DataFrame
    vocabulary: list[bytes]


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def format_chats(conversations: DataFrame, ranks: str | None = None) -> Formatted:
    """Format ``conversations`` (conv_id, turn, role, text) with the tokenizer of the rank file ``ranks``.

    Each turn reads ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line break. Control
    strings inside roles and texts are escaped. Null roles and texts are empty ones. Turns without a number come
    last; turns of one number follow each other in an order that depends on their role and text alone, and
    repeated rows are turns of their own. Rows without a conv_id belong to no conversation and are left out.
    """
    spark = conversations.sparkSession
    vocabulary = _ranks(ranks or tokenizer_file())
    sent = spark.sparkContext.broadcast(vocabulary)  # a vocabulary does not grow with the data
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    one_line = F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    kind = conversations.schema["conv_id"].dataType.simpleString()
    rows = conversations.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("double").alias("turn"), F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), role, text).alias("b"),
        (role == LEARNED_ROLE).alias("learned"), escaped(one_line).alias("role"), escaped(text).alias("text"),
    )
    made = rows.mapInArrow(lambda b: _tokenize(b, sent), f"conv_id {kind}, turn double, a long, b long, learned boolean, text_from int, text_tokens int, tokens array<int>")
    turns = staged(made.withColumns({"row": F.monotonically_increasing_id(), "n_tokens": F.size("tokens")}), "chat_turns")

    # What a conversation says up to a turn is known by two combined hashes. From here on, no text moves.
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "a", "b")
    numbered = turns.select("conv_id", "row", "n_tokens", "a", "b", F.row_number().over(in_order).alias("number"), "turn")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    said = F.struct(*[F.bit_xor(F.xxhash64("number", h)).over(so_far).alias(h) for h in ("a", "b")])
    steps = F.array_sort(F.collect_list(F.struct("number", "said", "row", "n_tokens")))
    paths = staged(numbered.withColumn("said", said).groupBy("conv_id").agg(steps.alias("steps")).withColumn("whole", F.element_at("steps", -1)["said"]), "chat_paths")

    # Equal conversations are one path. In order of their paths, those with a common beginning are neighbours.
    distinct = paths.groupBy("whole").agg(F.min_by("steps", "conv_id").alias("steps")).withColumn("path", F.col("steps.said"))
    ranked = with_sum_before(distinct, ["path"], F.lit(1), "rank").select("rank", F.explode("steps").alias("step")).select("rank", "step.*")
    ranked = staged(ranked, "chat_steps")
    owners = ranked.groupBy("said").agg(F.min(F.struct("rank", "number", "n_tokens")).alias("first")).select("said", "first.*")
    nodes = staged(with_sum_before(owners, ["rank", "number"], F.col("n_tokens"), "start").select("said", F.col("rank").alias("owner"), "start"), "chat_nodes")
    seen = ranked.join(nodes, "said").groupBy("rank").agg(
        F.array_sort(F.collect_list(F.struct("number", "start", "n_tokens", "row", (F.col("owner") == F.col("rank")).alias("owned")))).alias("turns")
    )
    layout = staged(seen.select("turns").mapInArrow(_intervals, f"row long, start long, position long, attends {INTERVALS}"), "chat_layout")
    learned_from = F.col("start") + F.col("text_from")
    loss = F.when(F.col("learned"), F.struct(learned_from.alias("start"), (learned_from + F.col("text_tokens")).alias("end")))
    stream = layout.join(turns, "row").select("start", "position", "attends", loss.alias("loss"), "tokens")
    members = paths.join(nodes.withColumnRenamed("said", "whole"), "whole").select("conv_id", F.col("start").alias("last"))
    return Formatted(stream.repartitionByRange("start").sortWithinPartitions("start"), members, vocabulary)


def _read(batches: Iterator[pa.RecordBatch], vocabulary) -> Iterator[pa.RecordBatch]:
    """Role, text, learned text and formatted length of each turn."""
    known = [*vocabulary.value, BEGIN.encode(), END.encode()]
    written = lambda tokens: b"".join(map(known.__getitem__, tokens)).decode()
    for batch in batches:
        out = {"role": [], "text": [], "learned": [], "n_chars": []}
        for tokens, start, loss in zip(*(batch.column(c).to_pylist() for c in ("tokens", "start", "loss")), strict=True):
            turn = written(tokens)
            role, text = turn[len(BEGIN) : -len(END) - 1].split("\n", 1)
            out["role"].append(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], _unescaped(role)))
            out["text"].append(_unescaped(text))
            out["learned"].append(loss and _unescaped(written(tokens[loss["start"] - start : loss["end"] - start])))
            out["n_chars"].append(len(turn))
        columns = [pa.array(v, pa.int64() if name == "n_chars" else pa.string()) for name, v in out.items()]
        yield pa.RecordBatch.from_arrays([batch.column("start"), batch.column("position"), *columns], ["start", "position", *out])


def read_turns(formatted: Formatted) -> DataFrame:
    """(last, position, role, text, learned, n_chars): every turn of each conversation, as the stream alone tells.

    A conversation is whatever its last turn sees. ``learned`` is the text to learn from, and ``n_chars`` the
    length of the turn as formatted.
    """
    sent = formatted.stream.sparkSession.sparkContext.broadcast(formatted.vocabulary)
    stream = staged(formatted.stream, "chat_stream")
    stretch = lambda place: F.floor(place / STRETCH)
    seen = F.explode(F.array_append("attends", F.struct("start", (F.col("start") + F.size("tokens")).alias("end"))))
    lasts = stream.join(formatted.members.select(F.col("last").alias("start")).distinct(), "start", "left_semi").select(F.col("start").alias("last"), seen.alias("seen"))
    lasts = lasts.select("last", "seen", F.explode(F.sequence(stretch(F.col("seen.start")), stretch(F.col("seen.end") - 1))).alias("stretch"))
    turns = stream.select("start", "position", "loss", "tokens").mapInArrow(lambda b: _read(b, sent), "start long, position long, role string, text string, learned string, n_chars long")
    met = lasts.join(turns.withColumn("stretch", stretch(F.col("start"))), "stretch").where("start >= seen.start and start < seen.end")
    return met.select("last", "position", "role", "text", "learned", "n_chars")


def read_back(conversations: DataFrame) -> DataFrame:
    """Format ``conversations`` and tell, from the stream alone, what each of them says and what is learned from it."""
    formatted = format_chats(conversations)
    turns = read_turns(formatted).groupBy("last").agg(F.array_sort(F.collect_list(F.struct("position", "role", "text", "learned", "n_chars"))).alias("turns"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform("turns", lambda t: F.coalesce(t["learned"], F.lit(""))), "")
    digests = turns.select(
        "last", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"), F.char_length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"), F.aggregate("turns", F.lit(0).cast("long"), lambda n, t: n + t["n_chars"]).alias("formatted_chars"),
    )
    return formatted.members.join(digests, "last").select("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
