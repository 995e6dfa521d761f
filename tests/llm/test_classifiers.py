"""Quality and language classifiers: held-out accuracy on made-up text, and odd rows."""

import numpy as np
from documents import frame, prose

from tickscope.llm.language import LanguageSettings, best_temperature, identify_language, train_language
from tickscope.llm.quality import keep_quality, score_quality, train_quality

GERMAN = "fluss stein licht unter papier fenster musik markt langsam norden antwort geschichte tisch garten einfach".split()


def corpus(spark):
    """Good prose, and the same with every word repeated or decorated."""
    rows = []
    for i in range(300):
        text = prose(i, 60)
        rows.append((i, text if i % 3 else " ".join(f"{w} {w}" for w in text.split()) if i % 2 else " ".join(f"{w}***" for w in text.split())))
    return frame(spark, rows)


def test_quality_holds_on_unseen_documents(spark, odd):
    docs = corpus(spark)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(None, 1), (7, None), (10_000, 0)], "doc_id long, quality int")
    weights = train_quality(docs, labels)
    scores = {r.doc_id: r.score for r in score_quality(docs.where("doc_id >= 200"), weights).collect()}
    assert len(scores) == 100
    assert np.mean([(s >= 0.3) == (i % 3 > 0) for i, s in scores.items()]) > 0.95
    kept = keep_quality(docs.where("doc_id >= 200"), weights)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s >= 0.3}
    found = score_quality(odd, weights).collect()
    assert len(found) == odd.count() and all(0 <= r.score <= 1 for r in found)


def test_quality_without_labels_or_rows(spark, none, odd):
    weights = train_quality(odd, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.score for r in score_quality(odd, weights).collect()} == {0.5}
    assert score_quality(none, weights).count() == keep_quality(none, weights).count() == 0


def test_language_holds_on_unseen_documents(spark, odd, none):
    rows = [(i, prose(i, 30), "en") if i % 2 else (i, " ".join(GERMAN[(i * 7 + k * k) % 15] for k in range(30)), "de") for i in range(200)]
    model = train_language(frame(spark, rows[:140]))
    found = {r.doc_id: r for r in identify_language(frame(spark, rows[140:]), model).collect()}
    assert all(r.lang_pred == ("en" if i % 2 else "de") and 0.5 < r.score <= 1 for i, r in found.items())
    odd_found = [(r.doc_id, r.lang_pred, r.score) for r in identify_language(odd, model).collect()]
    assert len(odd_found) == odd.count()
    assert {(i, p, s) for i, p, s in odd_found if i in (1, 2, 6)} == {(1, "und", 0.0), (2, "und", 0.0), (6, "und", 0.0)}
    assert identify_language(none, model).count() == 0


def test_rare_languages_are_learned_from_large_corpora(spark):
    german = lambda i: " ".join(GERMAN[(i * 7 + k * k) % 15] for k in range(30))
    rows = [(i, prose(i, 30), "en") for i in range(4000)] + [(i, german(i), "de") for i in range(5010, 5022)]
    model = train_language(frame(spark, rows), LanguageSettings(training_rows=200))
    assert model.languages == ["de", "en"]
    found = identify_language(frame(spark, [(i, german(i)) for i in range(6000, 6020)] + [(i, prose(i, 30)) for i in range(7000, 7020)]), model)
    assert {(r.doc_id < 7000, r.lang_pred) for r in found.collect()} == {(True, "de"), (False, "en")}


def test_language_without_anything_to_learn(none, odd):
    assert {r.lang_pred for r in identify_language(odd, train_language(none)).collect()} == {"und"}


def test_temperature_tempers_false_confidence():
    logits = np.array([[8.0, 0.0]] * 10)
    assert best_temperature(logits, np.array([0] * 7 + [1] * 3)) > 5
    assert best_temperature(np.zeros((0, 2)), np.zeros(0, int)) == 1.0
