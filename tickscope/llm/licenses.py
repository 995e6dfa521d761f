"""License scan: ordered signature rules over the words of a text.

A text is reduced to its lower-case words with single blanks between them, so that line
breaks, punctuation and comment signs never hide a notice. Rules are tried only where one of
their keywords occurs. Of overlapping detections the one of higher priority stands, and one
that lies inside another is dropped.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickscope.llm.corpus import id_and_text, table

#: Phrases that always count, in the words of a text, and the label of each.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Label, keyword that must occur, and how the license is named in running text.
NAMES = [
    ("mit", "mit", r"mit(?: x11)? licen[sc]e"),
    ("mit-0", "mit", r"mit(?: no attribution| 0)(?: licen[sc]e)?"),
    ("apache-2", "apache", r"apache(?: software)? licen[sc]e(?: version)? 2(?: 0)?"),
    ("apache-1.1", "apache", r"apache(?: software)? licen[sc]e(?: version)? 1 1"),
    ("gpl-3", "general", r"gnu general public licen[sc]e(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?3"),
    ("gpl-2", "general", r"gnu general public licen[sc]e(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?2"),
    ("gpl-1", "general", r"gnu general public licen[sc]e(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?1"),
    ("gpl", "general", r"gnu general public licen[sc]e"),
    ("lgpl-3", "lesser", r"gnu lesser general public licen[sc]e(?: version| v)? ?3"),
    ("lgpl-2.1", "lesser", r"gnu lesser general public licen[sc]e(?: version| v)? ?2 1"),
    ("lgpl-2", "library", r"gnu library general public licen[sc]e(?: version| v)? ?2"),
    ("lgpl", "lesser", r"gnu lesser general public licen[sc]e"),
    ("agpl-3", "affero", r"gnu affero general public licen[sc]e(?: version| v)? ?3"),
    ("agpl", "affero", r"gnu affero general public licen[sc]e"),
    ("gfdl", "documentation", r"gnu free documentation licen[sc]e(?: version 1 [123])?"),
    ("bsd-2-clause", "bsd", r"(?:2 clause|simplified|freebsd) bsd licen[sc]e|bsd 2 clause(?: licen[sc]e)?"),
    ("bsd-3-clause", "bsd", r"(?:3 clause|new|revised|modified) bsd licen[sc]e|bsd 3 clause(?: licen[sc]e)?"),
    ("bsd-4-clause", "bsd", r"(?:4 clause|original|old) bsd licen[sc]e|bsd 4 clause(?: licen[sc]e)?"),
    ("0bsd", "bsd", r"(?:zero clause|0 clause) bsd licen[sc]e|0bsd licen[sc]e"),
    ("bsd", "bsd", r"bsd(?: style)? licen[sc]e"),
    ("isc", "isc", r"isc licen[sc]e"),
    ("mpl-2", "mozilla", r"mozilla public licen[sc]e(?: version| v)? ?2(?: 0)?"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[sc]e(?: version| v)? ?1 1"),
    ("mpl", "mozilla", r"mozilla public licen[sc]e"),
    ("epl-2", "eclipse", r"eclipse public licen[sc]e(?: version| v)? ?2(?: 0)?"),
    ("epl-1", "eclipse", r"eclipse public licen[sc]e(?: version| v)? ?1(?: 0)?"),
    ("cddl", "development", r"common development and distribution licen[sc]e(?: version| v)?(?: 1 [01])?"),
    ("cpl-1", "common", r"common public licen[sc]e(?: version| v)?(?: 1 0)?"),
    ("eupl", "european", r"european union public licen[sc]e(?: version| v)?(?: 1 [012])?"),
    ("artistic-2", "artistic", r"artistic licen[sc]e(?: version| v)? ?2(?: 0)?"),
    ("artistic-1", "artistic", r"artistic licen[sc]e(?: version| v)? ?1(?: 0)?"),
    ("boost-1", "boost", r"boost software licen[sc]e(?: version)?(?: 1 0)?"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[sc]e"),
    ("libpng", "libpng", r"libpng licen[sc]e(?: version 2)?"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "what", r"do what the f\w+ you want to public licen[sc]e"),
    ("psf-2", "python", r"python(?: software foundation)? licen[sc]e(?: version 2)?"),
    ("php-3", "php", r"php licen[sc]e(?: version)?(?: 3 0[01]?)?"),
    ("ofl-1.1", "sil", r"sil open font licen[sc]e(?: version 1 1)?"),
    ("ms-pl", "microsoft", r"microsoft public licen[sc]e"),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[sc]e"),
    ("osl-3", "open", r"open software licen[sc]e(?: version| v)?(?: 3 0)?"),
    ("afl-3", "academic", r"academic free licen[sc]e(?: version| v)?(?: 3 0)?"),
    ("ncsa", "illinois", r"university of illinois(?: ncsa)? open source licen[sc]e"),
    ("odbl-1", "database", r"open data(?:base)?(?: commons open database)? licen[sc]e(?: 1 0)?"),
    ("cc0-1", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc-by", "creative", r"creative commons attribution(?: [1-4] [05])?(?: international| unported| generic)? licen[sc]e"),
    ("cc-by-sa", "creative", r"creative commons attribution share ?alike(?: [1-4] [05])?(?: international| unported)?(?: licen[sc]e)?"),
    ("cc-by-nd", "creative", r"creative commons attribution no ?deriv(?:ative)?s?(?: [1-4] [05])?(?: international| unported)?(?: licen[sc]e)?"),
    ("cc-by-nc", "creative", r"creative commons attribution non ?commercial(?: [1-4] [05])?(?: international| unported)?(?: licen[sc]e)?"),
    ("cc-by-nc-sa", "creative", r"creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?(?: licen[sc]e)?"),
    ("cc-by-nc-nd", "creative", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: [1-4] [05])?(?: licen[sc]e)?"),
]

#: Label and the short form that stands in tags, headers and package files.
SHORT = [
    ("mit", "mit"), ("apache-2", "apache 2(?: 0)?"), ("gpl-3", "gpl ?(?:v ?)?3(?: 0)?"), ("gpl-2", "gpl ?(?:v ?)?2(?: 0)?"),
    ("lgpl-3", "lgpl ?(?:v ?)?3(?: 0)?"), ("lgpl-2.1", "lgpl ?(?:v ?)?2 1"), ("agpl-3", "agpl ?(?:v ?)?3(?: 0)?"),
    ("bsd-2-clause", "bsd 2 clause"), ("bsd-3-clause", "bsd 3 clause"), ("bsd-4-clause", "bsd 4 clause"), ("isc", "isc"),
    ("mpl-2", "mpl ?(?:v ?)?2(?: 0)?"), ("mpl-1.1", "mpl ?(?:v ?)?1 1"), ("epl-2", "epl ?(?:v ?)?2(?: 0)?"), ("epl-1", "epl ?(?:v ?)?1(?: 0)?"),
    ("cddl", "cddl(?: 1 [01])?"), ("eupl", "eupl(?: 1 [012])?"), ("boost-1", "bsl 1 0"), ("zlib", "zlib"), ("unlicense", "unlicense"),
    ("wtfpl", "wtfpl"), ("psf-2", "psf 2 0"), ("php-3", "php 3 0[01]?"), ("ofl-1.1", "ofl 1 1"), ("ms-pl", "ms pl"), ("osl-3", "osl 3 0"),
    ("afl-3", "afl 3 0"), ("odbl-1", "odbl(?: 1 0)?"), ("gfdl", "gfdl(?: 1 [123])?"), ("artistic-2", "artistic 2 0"), ("0bsd", "0bsd"),
    ("cc0-1", "cc0(?: 1 0)?"), ("cc-by-nc-sa", "cc by nc sa(?: [1-4] [05])?"), ("cc-by-nc-nd", "cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc", "cc by nc(?: [1-4] [05])?"), ("cc-by-sa", "cc by sa(?: [1-4] [05])?"), ("cc-by-nd", "cc by nd(?: [1-4] [05])?"), ("cc-by", "cc by(?: [1-4] [05])?"),
]

#: Label, keyword and telling words of the license's own text.
TEXTS = [
    ("mit", "hereby", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("isc", "hereby", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd-3-clause", "endorse", r"neither the name of .{1,80}? nor the names of its contributors may be used to endorse"),
    ("bsd-4-clause", "advertising", r"all advertising materials mentioning features or use of this software must display"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("boost-1", "hereby", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("gpl", "redistribute", r"this program is free software you can redistribute it and or modify it"),
    ("public-domain", "domain", r"(?:released|dedicated|placed) (?:in|into|to) the public domain"),
    ("proprietary", "rights", r"all rights reserved"),
    ("proprietary", "confidential", r"(?:proprietary and confidential|confidential and proprietary)"),
]


COLUMNS = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: str
    pattern: re.Pattern
    priority: int
    confidence: float


def signature_rules() -> list[Rule]:
    """All rules, the strongest first: tags, notices with a verb, license texts, bare names.

    Each named license gives a notice rule and a name rule, each short form a tag, a notice and
    a badge or package-field rule, so the order within a family is that of the tables above.
    """
    rules = []

    def add(label, keyword, pattern, priority, confidence):
        rules.append(Rule(label, keyword, re.compile(rf"(?<= )(?:{pattern})(?= )"), priority, confidence))

    for label, short in SHORT:
        add(label, "spdx", rf"spdx license identifier {short}(?: only| or later)?", 5, 1.0)
        add(label, "licensed", rf"(?:dual )?licensed under (?:the )?(?:terms of (?:the )?)?{short}", 4, 0.95)
        add(label, "license", rf"license {short}(?: only| or later)?", 2, 0.7)
    verbs = r"(?:licensed|released|distributed|available|published|provided|covered|used)"
    for label, keyword, name in NAMES:
        add(label, keyword, rf"{verbs} (?:under|by) (?:the )?(?:terms of (?:the )?)?(?:{name})", 4, 0.95)
        add(label, keyword, name, 1, 0.6)
    for label, keyword, text in TEXTS:
        add(label, keyword, text, 3, 0.5 if label == "proprietary" else 0.9)
    return sorted(rules, key=lambda r: -r.priority)


class LicenseScanner:
    """Detects licenses in one text after another; built once a task."""

    def __init__(self, phrases: dict[str, str] = PHRASES):
        self.rules = signature_rules()
        self.keywords = sorted({r.keyword for r in self.rules})
        self.phrases = [(f" {p}", label) for p, label in phrases.items()]
        self.gates = sorted({k.encode() for k in self.keywords} | {max(p.split(), key=len).encode() for p in phrases})
        table = bytearray(range(256))
        for b in range(128):
            c = chr(b).lower()
            table[b] = ord(c) if c.isalnum() else 32
        self.table = bytes(table)

    def places(self, words: str) -> list[tuple[int, str]]:
        """Where each phrase begins, counted in words, every place of every phrase."""
        found = []
        for phrase, label in self.phrases:
            at = words.find(phrase)
            while at >= 0:
                if words[at + len(phrase)] == " ":
                    found.append((words.count(" ", 0, at), label))
                at = words.find(phrase, at + 1)
        return found

    def detections(self, words: str) -> list[tuple[int, int, Rule]]:
        """Detections that stand: none inside or across one of higher or equal priority found before it."""
        here = {k for k in self.keywords if k in words}
        found = [(m.start(), m.end(), r) for r in self.rules if r.keyword in here for m in r.pattern.finditer(words)]
        found.sort(key=lambda d: (-d[2].priority, d[0] - d[1], d[0]))
        starts: list[int] = []
        kept: list[tuple[int, int, Rule]] = []
        for d in found:  # those kept never overlap, so only the two neighbours matter
            i = bisect_left(starts, d[0])
            if (i == 0 or kept[i - 1][1] <= d[0]) and (i == len(kept) or d[1] <= starts[i]):
                starts.insert(i, d[0])
                kept.insert(i, d)
        return kept

    def scan(self, text: bytes) -> tuple:
        """(words, places, first, last, phrase labels, all labels, confidence) of one UTF-8 text."""
        clean = text.translate(self.table)
        parts = clean.split()
        if not any(k in clean for k in self.gates):
            return len(parts), 0, None, None, "", "", 0.0
        words = " " + " ".join(p.decode("utf-8", "replace") for p in parts) + " "
        places, detected = self.places(words), self.detections(words)
        base = {label for _, label in places}
        score = max([r.confidence for _, _, r in detected] + [1.0] * bool(places), default=0.0)
        at = [p for p, _ in places]
        return len(parts), len(at), min(at, default=None), max(at, default=None), ",".join(sorted(base)), ",".join(sorted(base | {r.label for _, _, r in detected})), score


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row a document: word count, phrase places, labels and the confidence of the surest detection.

    A null or empty text has no words and no labels. Repeated rows are scanned each on its own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner()
        for batch in batches:
            rows = [scanner.scan(t.as_py()) for t in batch.column("text")]
            columns = list(zip(*rows, strict=True)) or [()] * 7
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], COLUMNS)

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = id_and_text(docs).selectExpr("doc_id", "cast(text as binary) as text")
    return texts.mapInArrow(run, f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses named in every document."""
    return scan_licenses(table(spark, data_dir, "documents"))
