"""Tests for toxicity scoring: maximal segments against brute force and accuracy on unseen texts."""

import random
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import fit_toxicity
from tablewright.llm.toxicity import maximal_segments
from tests.llm.corpora import (
    DOCS_SCHEMA,
    replace_random_words,
    random_text,
    with_conflicting_columns,
    words,
)

LABELS_SCHEMA = "doc_id long, toxic int"

# Insults made up for the test.
INSULTS = ["blorp", "snazzle", "grib", "vexnut"]


def toxic_text(seed: object) -> str:
    rng = random.Random(str(seed))
    tokens = words(80, seed)
    for position in rng.sample(range(80), 3):
        tokens[position] = rng.choice(INSULTS)
    return " ".join(tokens)


def brute_force_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    """Find the shortest segment with the highest positive sum, then recurse on both sides."""
    spans = [(a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
    a, b = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[a:b]) <= 0:
        return []
    return [
        *brute_force_segments(scores, start, a),
        (a, b - 1),
        *brute_force_segments(scores, b, end),
    ]


@pytest.fixture(scope="module")
def model(frame):
    duplicated_text = random_text(150, "copied", "south") + " blorp grib"
    texts = [toxic_text(n) if n % 4 == 0 else random_text(80, n) for n in range(240)]
    texts += [replace_random_words(duplicated_text, 1, n) for n in range(40)]
    labels = [(n, int(n % 4 == 0 or n >= 240)) for n in range(280)]
    docs = frame(
        DOCS_SCHEMA, *enumerate(texts), (None, "blorp"), (300, None), (0, texts[0])
    )
    return fit_toxicity(
        docs, frame(LABELS_SCHEMA, *labels, (300, 1), (301, 1), (1, None), (None, 1))
    )


@settings(max_examples=400)
@given(st.lists(st.integers(-5, 5).filter(bool), max_size=14))
def test_maximal_segments_match_brute_force(scores):
    prefix_sums = [0, *accumulate(scores)]
    positive_indices = [i for i, score in enumerate(scores) if score > 0]
    segments = maximal_segments(
        (prefix_sums[i], prefix_sums[i + 1]) for i in positive_indices
    )
    expected = brute_force_segments(scores, 0, len(scores))
    assert [
        (positive_indices[segment.first], positive_indices[segment.last])
        for segment in segments
    ] == expected


def test_classifies_unseen_texts_correctly(frame, model):
    rows = [
        (n % 2, toxic_text(-n) if n % 2 else random_text(20 * n, -n))
        for n in range(1, 100)
    ]
    assert all(
        row.predicted == row.doc_id
        for row in model.score(frame(DOCS_SCHEMA, *rows)).collect()
    )


def test_does_not_flag_benign_words_from_toxic_near_duplicates(frame, model):
    assert (
        model.score(frame(DOCS_SCHEMA, (1, random_text(150, "copied", "south"))))
        .first()
        .predicted
        == 0
    )


def test_locates_all_toxic_passages_in_long_text(frame, model):
    text = f"😀 Blorp, you grib! {'calm ' * 200_000} snazzle and vexnut."
    actual = model.score(frame(DOCS_SCHEMA, (1, text))).first()
    passages = [text[passage.start : passage.end] for passage in actual.passages]
    assert (actual.predicted, passages) == (
        1,
        ["Blorp, you grib", "snazzle and vexnut"],
    )


def test_handles_null_empty_and_duplicate_rows(frame, model):
    docs = with_conflicting_columns(
        frame(DOCS_SCHEMA, (1, None), (None, ""), (2, "calm"), (2, "calm"))
    )
    actual = (
        model.score(docs).select("score", "predicted", "passages", "scan").collect()
    )
    assert (
        actual == [actual[0]] * 4
        and actual[0][1:] == (0, [], "mine")
        and 0 <= actual[0].score < 0.5
    )
    assert model.score(frame(DOCS_SCHEMA)).collect() == []


def test_predicts_non_toxic_without_training_data(frame):
    empty_model = fit_toxicity(frame(DOCS_SCHEMA), frame(LABELS_SCHEMA))
    assert (
        empty_model.score(frame(DOCS_SCHEMA, (1, "blorp grib"))).first().predicted == 0
    )
