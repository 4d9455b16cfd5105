from __future__ import annotations

from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from eventstate.llm.crf import WordBatch, forward_backward
from eventstate.llm.language import (
    filter_by_language_score,
    tag_languages,
    train_language_model,
)
from eventstate.llm.queries import predicted_languages, read
from eventstate.sources.tables import create_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    random_text,
    with_colliding_columns,
)

# Alphabets of synthetic languages that share the same vowels.
LETTERS = {"aa": "aeioubcdf", "bb": "aeiouklmn", "cc": "aeiourstß"}


def make_labelled_df(spark, rows):
    return create_dataframe(spark, rows, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [
        (doc_id, random_text(rng, 80, LETTERS[lang]), lang)
        for doc_id, lang in enumerate([*LETTERS] * 60)
    ]
    rows += [rows[0], (None, None, "aa"), (1, "text", None), (2, "123", "dd")]
    return train_language_model(with_colliding_columns(make_labelled_df(spark, rows)))


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 5, 1, 5, 3])
    scores = rng.normal(size=(16, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for start, end in pairwise([0, *np.cumsum(lengths)]):
        paths = [np.array(path, int) for path in product(range(3), repeat=end - start)]
        positions = np.arange(start, end)
        weights = np.exp(
            [
                scores[positions, p].sum() + transitions[p[:-1], p[1:]].sum()
                for p in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum(), strict=True):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(scores, lengths, transitions)
    assert actual == (pytest.approx(marginals), pytest.approx(transition_counts))


def test_words_are_runs_of_letters_with_combining_marks():
    words = WordBatch.of(["😀Ab, e\u0301x1y", "", "\ufe0f 12", "Z"])
    spellings = [word.decode("utf-32-le") for word in words.spellings.to_pylist()]
    assert spellings == ["ab", "e\u0301x", "y", "z"]
    assert list(zip(words.starts, words.ends, strict=True)) == [
        (1, 3),
        (5, 8),
        (9, 10),
        (0, 1),
    ]
    assert list(words.counts) == [3, 0, 0, 1]


def test_detects_code_switching_and_disambiguates_words_by_context(spark, model):
    parts = ["bcd fab aeio dub caf", "klm nak aeio lum min mekl nol", "rst tusß sor"]
    text = ", ".join(parts)
    row = tag_languages(documents(spark, [(1, text)]), model).first()
    assert [text[span.start : span.end] for span in row.spans] == parts
    assert [span.lang for span in row.spans] == list(LETTERS)
    assert (row.lang_pred, row.score) == ("bb", pytest.approx(7 / 15, abs=0.05))


def test_held_out_accuracy_meets_target(spark, data_dir):
    predictions_df = predicted_languages(spark, data_dir).join(
        read(spark, data_dir, "documents"), "doc_id"
    )
    held_out = predictions_df.filter("held_out").collect()
    assert np.mean([row.lang_pred == row.lang for row in held_out]) >= 0.97


def test_handles_edge_case_rows(spark, model):
    rng = Random(2)
    long_text = f"{random_text(rng, 20_000, LETTERS['aa'])} {random_text(rng, 30_000, LETTERS['cc'])}"
    texts = [long_text, "k" * 500_000, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    docs = with_colliding_columns(documents(spark, [(None, text) for text in texts]))
    rows = tag_languages(docs, model).collect()
    assert_colliding_columns_preserved(rows)
    assert [(row.lang_pred, round(row.score, 1)) for row in rows[:2]] == [
        ("cc", 0.6),
        ("bb", 1),
    ]
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in LETTERS and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.spans) == ("und", 0, [])
    filtered_texts = [
        row.text for row in filter_by_language_score(docs, model).collect()
    ]
    assert filtered_texts == [row.text for row in rows if row.score >= 0.5]


def test_model_without_training_data_predicts_undetermined(spark):
    untrained = train_language_model(make_labelled_df(spark, []))
    assert tag_languages(documents(spark, []), untrained).collect() == []
    assert tag_languages(documents(spark, [(1, "abc")]), untrained).first()[2:4] == (
        "und",
        0,
    )
    docs = documents(spark, [(1, "abc"), (2, "123"), (3, None)])
    assert filter_by_language_score(docs, untrained).collect() == [(1, "abc")]
