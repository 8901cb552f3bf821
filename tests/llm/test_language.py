"""Tests for language identification: kernel correctness and accuracy on unseen texts."""

import numpy as np
import pyarrow as pa
import pytest

from tablewright.llm import fit_languages
from tablewright.llm.language import Landmarks, extract_ngram_sets
from tests.llm.corpora import (
    DOCS_SCHEMA,
    SYLLABLES,
    random_text,
    with_conflicting_columns,
)
from tests.support import row_multiset

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(frame):
    rows = [
        (random_text(4 + 3 * n, n, lang), lang) for lang in SYLLABLES for n in range(40)
    ]
    edge_cases = [
        (None, "north"),
        ("123", "digits"),
        (random_text(30, 1, "east"), None),
        rows[0],
        rows[0],
    ]
    return fit_languages(frame(LABELLED_SCHEMA, *rows, *edge_cases), landmarks=48)


def test_kernel_counts_shared_ngrams_of_every_length():
    texts = ["Banana band", "ananas", "xyz"]
    padded = [f"   {text.lower()}   " for text in texts]
    ngram_sets = [
        {t[i : i + n] for n in (1, 2, 3) for i in range(len(t) - 3)} for t in padded
    ]
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets] for a in ngram_sets
    ]
    ngrams, _ = extract_ngram_sets(pa.array(texts), 3)
    assert np.allclose(Landmarks(*ngrams).kernel(*ngrams), expected)


def test_identifies_language_of_unseen_texts(frame, model):
    rows = [
        (random_text(3 + n, f"new{n}", lang), lang)
        for lang in SYLLABLES
        for n in range(50)
    ]
    predictions = model.identify(frame(LABELLED_SCHEMA, *rows)).collect()
    assert model.languages == tuple(sorted(SYLLABLES))
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )


def test_long_text_is_not_truncated(frame, model):
    text = "thing " * 200_000 + random_text(300, 1, "south")
    assert model.identify(frame(DOCS_SCHEMA, (1, text))).first().lang_pred == "south"


def test_handles_edge_case_rows(frame, model):
    text = random_text(20, 1)
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 ½ 😀"),
        (None, text),
        (4, text),
        (4, text),
        (5, "語言文字"),
    ]
    docs_df = with_conflicting_columns(frame(DOCS_SCHEMA, *rows))
    predictions = model.identify(docs_df).collect()
    assert [(row.lang_pred, row.score) for row in predictions[:3]] == [("und", 0.0)] * 3
    assert len({(row.lang_pred, row.score, row.label) for row in predictions[3:6]}) == 1
    accepted_df = model.accepted(docs_df)
    assert accepted_df.columns == docs_df.columns
    assert row_multiset(accepted_df.select("doc_id", "text")) == row_multiset(rows[3:6])


def test_predicts_undetermined_without_training_data(frame, model):
    assert model.identify(frame(DOCS_SCHEMA)).collect() == []
    empty_model = fit_languages(frame(LABELLED_SCHEMA))
    assert row_multiset(
        empty_model.identify(frame(DOCS_SCHEMA, (1, "words")))
    ) == row_multiset([(1, "words", "und", 0.0)])
