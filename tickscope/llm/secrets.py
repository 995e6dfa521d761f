"""Secret scan: telltale formats, and values that would take many guesses to find.

Three formats count wherever they occur (assignments to credential names, access keys, long
hexadecimal runs). Beyond them, any value that stands where a credential would is judged by
the guesses a well-informed attacker needs: the cheapest way to put it together from common
words, dates, repeats, keyboard walks and brute force, found by dynamic programming.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.llm.corpus import id_and_text, table

KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

#: Names that announce a credential, however the value is then given: "pwd is x", "bearer x", "private-key => x".
CONTEXT_WORDS = ("pass", "pwd", "secret", "token", "key", "credential", "bearer", "auth")
#: They count inside longer names too, such as AWS_SECRET_ACCESS_KEY, dbPassword or PGPASSWORD_2, but not inside
#: other words (secretary, tokenizer, compass, author), nor where the whole name is that of a file or an address.
#: A quoted value reaches to its closing quote, unless it is a placeholder.
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|code|phrase)|pwd|secret(?!ar[iy]|ion|ive)|token(?!i[sz][aei])|credential|bearer|authorization"""
    r"""|(?:api|access|private|client|signing|secret|encryption|master|account|storage|shared|service|auth|session|ssh|deploy)[_\- ]?key"""
    r"""|(?-i:(?<!PUBLIC)(?<!PRIMARY)(?<!FOREIGN)(?<!PARTITION)(?<!SORT)(?<!CACHE)_KEY(?![A-Z]))"""
    r"""|(?:(?<!by)(?<!com)(?<!sur)(?<!tres)(?<!over)(?<!under)pass|auth)(?-i:(?![A-Za-z])|(?<=[a-z])(?=[A-Z])))"""
    r"""[\w-]{0,40}+(?<!file)(?<!path)(?<!name)(?<!url)(?<!uri)"""
    r"""["'`)\]]{0,2}(?:\s{0,3}(?::=|=>|[:=])\s{0,3}|\x20is:?\x20|(?<=bearer)\x20)["'`]?"""
    r"""(?P<value>(?<=["'`])(?!\$?\{|\$\(|<)[^\s"'`]{8,}|[^\s"'`,;<>()\[\]{}|]{8,})""",
    re.IGNORECASE | re.ASCII,
)

#: Words that people build passwords from, the commonest first.
COMMON_WORDS = """password qwerty admin welcome letmein login monkey dragon master sunshine princess football baseball
shadow superman michael jordan iloveyou secret love hello freedom whatever trustno starwars summer winter spring autumn
computer internet test guest root user changeme default example sample token private access public server service
system database mysql oracle postgres backup account office company manager support please enter your here value
string none null true false required missing reset forgot change update field invalid correct strong github google
amazon docker config production staging development local host""".split()
#: Keys that lie side by side, and the orders in which characters are recited.
WALKS = ("qwertyuiop", "asdfghjkl", "zxcvbnm", "1234567890", "abcdefghijklmnopqrstuvwxyz", "qwertz", "azerty", "1qaz2wsx3edc4rfv5tgb")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01]))?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d", re.ASCII)
SPEAKABLE = re.compile(r"(?:[^\W\d_aeiouyAEIOUY]{0,3}[aeiouyAEIOUY]{1,2}){2,}[^\W\d_aeiouyAEIOUY]{0,3}")


class GuessCost:
    """log10 of the guesses that a value takes."""

    def __init__(self, words: list[str] = COMMON_WORDS):
        self.rank = {w: math.log10(i + 2) for i, w in enumerate(words)}
        self.lengths = sorted({len(w) for w in words})
        self.walks = [*WALKS, *(w[::-1] for w in WALKS)]

    def __call__(self, value: str) -> float:
        """Cheapest segmentation; each further segment doubles the ways to put them together."""
        low, best = value.lower(), [0.0, *[math.inf] * len(value)]
        ends: dict[int, list[tuple[int, float]]] = {}

        def offer(start, end, cost):
            ends.setdefault(start, []).append((end, cost + 0.3))

        for m in DATE.finditer(value):
            offer(m.start(), m.end(), 2.3 if m.end() - m.start() == 4 else 4.9)
        for m in SPEAKABLE.finditer(value):  # an unknown word that can be spoken leaves about four choices a letter
            offer(m.start(), m.end(), 0.6 * (m.end() - m.start()))
        for m in re.finditer(r"(.{1,8}?)\1+", value):
            offer(m.start(), m.end(), 1.5 * len(m[1]) + math.log10((m.end() - m.start()) / len(m[1])))
        for i in range(len(value)):
            for n in self.lengths:
                if (rank := self.rank.get(low[i : i + n])) is not None and i + n <= len(value):
                    offer(i, i + n, rank + (0.3 if value[i : i + n] != low[i : i + n] else 0))
            if any(low[i : i + 3] in w for w in self.walks) and i + 3 <= len(value):
                n = 3
                while i + n < len(value) and any(low[i : i + n + 1] in w for w in self.walks):
                    n += 1
                offer(i, i + n, 1.5 + math.log10(n))
            c = value[i]
            best[i + 1] = min(best[i + 1], best[i] + (1.0 if c.isdigit() else 1.42 if c.isalpha() else 1.5))
            for end, cost in ends.get(i, ()):
                best[end] = min(best[end], best[i] + cost)
        return best[-1]


@dataclass(frozen=True)
class Span:
    """A detection in code points, end exclusive; the secret itself begins at ``value``."""

    kind: str
    start: int
    end: int
    value: int

    def __str__(self) -> str:
        return f"{self.kind}:{self.start}:{self.end}"


class SecretFinder:
    """Finds the secrets of one text after another; ``least_guesses`` is a power of ten."""

    def __init__(self, least_guesses: float = 10.0):
        self.cost, self.least = GuessCost(), least_guesses

    def __call__(self, text: str) -> tuple[list[Span], float]:
        """All spans by start, then kind, and the guesses of the hardest credential value (0 without any)."""
        low, hardest, found = text.lower(), 0.0, []
        if any(w in low for w in ASSIGN_WORDS):
            found += [Span("assign", m.start(), m.end(), m.start(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
        if "AKIA" in text:
            found += [Span("access", *m.span(), m.start()) for m in ACCESS.finditer(text)]
        found += [Span("hex", *m.span(), m.start()) for m in HEX.finditer(text)]
        if any(w in low for w in CONTEXT_WORDS):
            base = list(found)
            for m in CONTEXT.finditer(text):
                start, end = m.span("value")
                guesses = self.cost(text[start:end])
                hardest = max(hardest, guesses)
                if guesses >= self.least and not any(s.start <= start and end <= s.end for s in base):
                    found.append(Span("guess", start, end, start))
        return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind), s.end)), hardest


def scan_secrets(docs: DataFrame, least_guesses: float = 10.0) -> DataFrame:
    """One row a document: its spans, and log10 of the guesses that its hardest credential value takes.

    Null and empty texts have no spans. Repeated rows are scanned each on its own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = SecretFinder(least_guesses)
        span = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "value": pa.int64()})
        for batch in batches:
            found = [find(t.as_py()) for t in batch.column("text")]
            spans = pa.array([[vars(s) for s in spans] for spans, _ in found], pa.list_(span))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), spans, pa.array([g for _, g in found], pa.float64())], ["doc_id", "spans", "guesses"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return id_and_text(docs).mapInArrow(run, f"doc_id {kind}, spans array<struct<kind:string,start:bigint,end:bigint,value:bigint>>, guesses double")


def redact_secrets(docs: DataFrame, mask: str = "[secret]", least_guesses: float = 10.0) -> DataFrame:
    """The same rows and columns with every secret value in ``text`` replaced by ``mask``.

    A changed text gets its new length as ``n_chars`` where there is such a column; all else,
    null texts included, stays as it is.
    """
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = SecretFinder(least_guesses)
        for batch in batches:
            texts, lengths = batch.column("text").to_pylist(), batch.column("n_chars").to_pylist() if "n_chars" in names else []
            for row, text in enumerate(texts):
                spans = find(text)[0] if text else []
                if not spans:
                    continue
                parts, at = [], 0
                for start, end in sorted((s.value, s.end) for s in spans):
                    if start >= at:
                        parts += [text[at:start], mask]
                    at = max(at, end)
                texts[row] = "".join(parts) + text[at:]
                if lengths:
                    lengths[row] = len(texts[row])
            new = {"text": texts, "n_chars": lengths}
            yield pa.RecordBatch.from_arrays([pa.array(new[f.name], f.type) if new.get(f.name) else batch.column(i) for i, f in enumerate(batch.schema)], names)

    return docs.mapInArrow(run, docs.schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document: counts by format, a digest of those spans, and all spans."""
    base = F.filter("spans", lambda s: s.kind != "guess")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    return scan_secrets(table(spark, data_dir, "documents")).select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
        count("guess").alias("n_guess"),
        "guesses",
    )
