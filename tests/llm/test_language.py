"""Language identification: the forward algorithm and held-out accuracy."""

from __future__ import annotations

import numpy as np
import pytest

from searchtally.llm.language import (UNDETERMINED, UNKNOWN_PROBABILITY, LanguageModel, detected_language,
                                      keep_identified, language_predictions, train_language_model, words_of)
from tests.conftest import data_dir


def all_cuts(word):
    if not word:
        yield []
    for n in range(1, len(word) + 1):
        for rest in all_cuts(word[n:]):
            yield [word[:n], *rest]


def test_words_sum_all_segmentations():
    pieces = ["▁", "▁a", "a", "ab", "b", "ba", "bab"]
    table = np.vstack([np.random.default_rng(3).random((len(pieces), 2)), np.full((1, 2), UNKNOWN_PROBABILITY),
                       np.zeros((1, 2))])
    model = LanguageModel(["x", "y"], pieces, table)
    known = {p: table[i] for i, p in enumerate(pieces)}
    for word in ("a", "abab", "bz", "babab"):
        places, scores = model._places([word])
        want = sum(np.prod([known.get(p, table[-2] if len(p) == 1 else table[-1]) for p in cut], axis=0)
                   for cut in all_cuts("▁" + word))
        assert np.allclose(np.exp(scores[places[0]]), want)


def test_held_out_accuracy(spark):
    base = data_dir("sf0.01")
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    rows = [r for r in language_predictions(spark, base).collect()]
    assert len(rows) == len(langs) and all(0 <= r.score <= 1 for r in rows)
    tested = [r for r in rows if r.held_out and langs[r.doc_id] and r.lang_pred != UNDETERMINED]
    assert np.mean([r.lang_pred == langs[r.doc_id] for r in tested]) > 0.97


SCHEMA = "doc_id long, text string, lang string, score string"


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, "the cat and the dog", "en", "x"), (2, "le chat et le chien", "fr", "x"), (3, None, "en", None),
         (4, "12 %% 3", "en", None), (5, "", None, None), (None, "the cat", None, None), (1, "the dog", "en", "x"),
         (7, "the" * 50_000, None, None), (8, "中文", None, None)], SCHEMA)
    model = train_language_model(docs)
    assert model.languages == ["en", "fr"]
    got = docs.select("doc_id", detected_language(model, "text").alias("f")).collect()
    assert [r.f.lang_pred == UNDETERMINED for r in got] == [False, False, True, True, True, False, False, False, False]
    assert [r.f.lang_pred for r in got[:2]] == ["en", "fr"]
    kept = keep_identified(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} >= {1, 2, None, 7}


def test_rare_languages_are_learned(spark):
    rows = [(i, "the cat and the dog", "en", None) for i in range(2000)] + [(5000, "le chat et le chien", "fr", None)]
    assert train_language_model(spark.createDataFrame(rows, SCHEMA), max_documents=20).languages == ["en", "fr"]


@pytest.mark.parametrize("rows", [[], [(1, "abc", None, None)]])
def test_nothing_to_learn_from(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    model = train_language_model(docs)
    assert [r.f.lang_pred for r in docs.select(detected_language(model, "text").alias("f")).collect()] \
        == [UNDETERMINED] * len(rows)
    assert keep_identified(docs).count() == len(rows)


def test_number_signs_are_no_letters():
    assert words_of("② ½ a²b Ⅷ x٣") == ["a", "b", "x"]
    assert words_of("²") == []


def test_long_words_are_scored_whole():
    pieces = ["▁", "a", "b", "ab", "abbaabbaabbaabba"]
    table = np.array([[0.2, 0.3], [0.3, 0.1], [0.1, 0.3], [0.2, 0.2], [0.2, 0.1], [UNKNOWN_PROBABILITY] * 2, [0, 0]])
    model = LanguageModel(["x", "y"], pieces, table)
    word = "abbaabbaabbaabba" * 3 + "aab" * 700 + "z"
    # Logarithms of the probabilities of all beginnings of the word, summed one cut at a time.
    totals = [np.zeros(2)]
    for end in range(1, len(word) + 2):
        ways = [totals[end - len(p)] + np.log(q) for p, q in zip([*pieces, "z"], table) if ("▁" + word)[:end].endswith(p)]
        totals.append(np.logaddexp.reduce(ways))
    places, scores = model._places([word, "ab"])
    assert np.allclose(scores[places[0]], totals[-1]) and totals[-1].max() < -700
