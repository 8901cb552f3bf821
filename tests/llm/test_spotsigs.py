"""Tests for SpotSigs fingerprints against a reference implementation."""

import random
import re
from itertools import groupby

import pytest

from tablewright.llm import (
    SpotRules,
    compare_texts,
    fingerprint,
    likeness,
    match_fingerprints,
)
from tests.llm.corpora import (
    DOCS_SCHEMA,
    replace_random_words,
    brute_force_clusters,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import row_multiset


def random_sentence(num_words: int, seed: object) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        rng.choice([word, word, "the", "is", "of"]) for word in words(num_words, seed)
    )


def signatures(text: str | None, rules: SpotRules) -> set:
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    anchors = set(rules.anchors.split())
    stopwords = anchors | set(rules.fillers.split())
    runs = [list(run) for _, run in groupby(tokens, anchors.__contains__)]
    in_long_run = [
        len(run) >= min(rules.gap, len(tokens) / 2) for run in runs for _ in run
    ]
    result = set()
    for position, token in enumerate(tokens):
        if token in anchors or not position or in_long_run[position]:
            content_words = [
                word
                for word in tokens[position + 1 : position + 200]
                if word not in stopwords
            ]
            result.add(
                (
                    token,
                    *content_words[rules.distance - 1 :: rules.distance][: rules.chain],
                )
            )
    return result or ({text} if text else set())


@pytest.mark.parametrize("rules", [SpotRules(), SpotRules(chain=3, distance=2)])
def test_similarity_equals_jaccard_index_of_signatures(frame, rules):
    text = random_sentence(300, 1)
    long_text = random_sentence(60_000, 2)
    pairs = [
        *(
            (text, other)
            for other in (
                text.upper(),
                replace_random_words(text, 30, 1),
                random_sentence(300, 3),
                None,
            )
        ),
        (long_text, long_text + " the very last words"),
        ("no anchors here today folks", "no anchors here today people"),
        *(
            (text, f"{text} the {random_text(rules.gap + n, 4)} the {text}")
            for n in (-1, 0)
        ),
        *(("?!", "?!"), ("?!", "..."), ("", None), ("the", "the of")),
    ]
    fingerprints = [fingerprint(column, rules) for column in "ab"]
    actual = frame("a string, b string", *pairs).select(
        likeness(*fingerprints), likeness(*fingerprints, 0.9)
    )
    signature_sets = [[signatures(doc, rules) for doc in pair] for pair in pairs]
    expected = [len(a & b) / len(a | b) if a or b else 1.0 for a, b in signature_sets]
    assert [tuple(row) for row in actual.collect()] == [
        (x, x * (x >= 0.9)) for x in expected
    ]
    comparisons = frame("a string, b string", *pairs).select(
        compare_texts(*"ab", rules=rules), *fingerprints
    )
    for (comparison, fingerprint_a, fingerprint_b), similarity in zip(
        comparisons.collect(), expected, strict=True
    ):
        assert comparison == [(fingerprint_a, 1.0), (fingerprint_b, similarity)]


@pytest.mark.parametrize("count", [30, 200])
def test_fingerprint_covers_text_with_sparse_anchors(frame, count):
    header = "this is the shared page header"
    body = random_text(count, 1)
    other_body = random_text(count, 2)
    pairs = frame(
        "a string, b string",
        (body, f"{body} the end"),
        (f"{header} {body}", f"{header} {other_body}"),
    )
    similarities = pairs.select(likeness(fingerprint("a"), fingerprint("b"))).collect()
    (same_body,), (same_header,) = similarities
    assert same_body > 0.8
    assert same_header < 0.1


def test_fingerprint_ignores_short_navigation_boilerplate(frame):
    pages = (
        f"{random_sentence(300, 1)} home news {random_text(30, seed)}"
        for seed in (2, 3)
    )
    assert (
        frame("text string", *pages).select(fingerprint("text")).distinct().count() == 1
    )


def test_fingerprint_is_independent_of_adjacent_rows(frame):
    texts = [
        random_sentence(40, 1),
        "",
        "***",
        "ends in the",
        random_sentence(40, 1),
        None,
        "ends in the",
        "***",
    ]
    actual = (
        frame("text string", *texts).coalesce(1).select(fingerprint("text")).collect()
    )
    assert (actual[0], actual[1], actual[2], actual[3]) == (
        actual[4],
        actual[5],
        actual[7],
        actual[6],
    )


def test_pruning_preserves_all_matches(frame):
    base_words = random_sentence(400, "base").split()
    texts = [
        *(" ".join(base_words[: 400 - 9 * n]) for n in range(40)),
        *(
            replace_random_words(random_sentence(120, n % 5), n % 9, n)
            for n in range(60)
        ),
        *(None, "", "?!", "?!"),
    ]
    docs = frame(DOCS_SCHEMA, *enumerate(texts), (0, texts[0]), (None, texts[0]))
    docs = with_conflicting_columns(docs).withColumn("fingerprint", fingerprint("text"))
    signature_sets = {
        doc_id: signatures(text, SpotRules()) for doc_id, text in enumerate(texts)
    }
    assert row_multiset(match_fingerprints(docs, threshold=0.75)) == row_multiset(
        brute_force_clusters(signature_sets, 0.75)
    )


def test_empty_input_returns_no_matches(frame):
    assert match_fingerprints(
        frame(DOCS_SCHEMA).withColumn("fingerprint", fingerprint("text"))
    ).isEmpty()
