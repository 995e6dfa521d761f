"""Small corpora for the tests; all texts are made up."""

import random
import re
import zlib

WORDS = "river stone light under paper green window music early market slowly north bright corner answer winter story table garden simple".split()
#: Columns named like those that operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, size long, mix string, key long, label int, part int, row long"


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", "", ",", ".", "\n"]) for _ in range(words))


def frame(spark, rows):
    """``rows`` of (doc_id, text[, lang[, source]]) among columns with clashing names."""
    full = [(*r, *[None] * (4 - len(r))) for r in rows]
    return spark.createDataFrame([(i, t, lang, source, None if t is None else len(t), 0.5, 7, "x", 1, 2, 3, 4) for i, t, lang, source in full], SCHEMA)


def odd_rows():
    """Null and empty texts, null ids and sources, repeated rows, one word, white space only, an endless word, a long text."""
    long = prose(1, 60_000)
    return [
        (1, None, None, None), (2, "", "en", "a"), (3, prose(3, 80), "en", "a"), (3, prose(3, 80), "en", "a"), (None, prose(4, 50), "en", None),
        (5, "word", None, "b"), (6, " \n\t ", "en", "b"), (7, "x" * 300_000, "en", "b"), (8, long, "en", "c"), (9, "Ünï çödé ÀÉ 数字 🙂 " * 40, "fr", "c"),
    ]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds
