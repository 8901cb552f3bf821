"""Tests for the n-gram Jaccard join against a brute-force reference."""

import random

import pyarrow as pa
import pytest

from tablewright.errors import ConfigError
from tablewright.llm import drop_near_duplicates, jaccard_join
from tablewright.llm.components import component_roots
from tablewright.llm.frames import stored_steps
from tablewright.llm.jaccard import Banding, choose_banding
from tablewright.llm.words import ngram_sets
from tests.llm.corpora import (
    DOCS_SCHEMA,
    replace_random_words,
    brute_force_clusters,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import row_multiset


def five_grams(text: str | None) -> set:
    tokens = (text or "").lower().split()
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))}
        if tokens
        else set()
    )


def test_choose_banding_uses_fewest_bands_that_meet_target_recall():
    banding = choose_banding(0.8, 0.99999, 192)
    assert (
        banding.recall(0.8)
        >= 0.99999
        > Banding(banding.bands - 1, banding.rows).recall(0.8)
    )
    assert banding.recall(0.2) < 0.01
    with pytest.raises(ConfigError):
        choose_banding(0.1, 0.99999, 16)


def test_band_collision_rate_matches_theoretical_probability():
    shared_words = words(404, 1)
    texts = pa.array([" ".join(shared_words + words(50, seed)) for seed in "ab"])
    hashes = Banding(3000, 2).band_hashes(*ngram_sets(texts, 5))[0].reshape(2, -1)
    assert (hashes[0] == hashes[1]).mean() == pytest.approx(0.8**2, abs=0.03)


def test_edges_and_clusters_match_brute_force(frame):
    template = random_text(200, "template")
    chain_words = words(400, "chain")
    long_text = random_text(200_000, "long")
    texts = [
        *(replace_random_words(template, seed % 6, seed) for seed in range(90)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)),
        *(random_text(60, seed) for seed in range(30)),
        *(
            long_text,
            replace_random_words(long_text, 500, 1),
            long_text[: len(long_text) // 2],
        ),
        # Exactly at the threshold: four of five 5-grams are shared.
        *("a b c d e f g h", "a b c d e f g h i"),
        *("Two  WORDS", "two\nwords", "two words more", None, None, "", " \n", "é€😀"),
    ]
    random.Random(0).shuffle(texts)
    result_df = jaccard_join(frame(DOCS_SCHEMA, *enumerate(texts)), cell_weight=4000)
    ngrams_by_id = {doc_id: five_grams(text) for doc_id, text in enumerate(texts)}
    assert row_multiset(result_df) == row_multiset(
        brute_force_clusters(ngrams_by_id, 0.8)
    )


def test_deduplication_keeps_one_row_per_cluster_and_all_columns(frame, large_plans):
    text = random_text(100, 1)
    other_text = random_text(100, 2)
    rows = [
        (3, text),
        (3, text),
        (5, replace_random_words(text, 1, 1)),
        (None, text),
        (7, other_text),
        (8, None),
    ]
    docs_df = with_conflicting_columns(
        frame(DOCS_SCHEMA, *rows, (9, "one text"), (9, "another"))
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert row_multiset(deduped_df.select("doc_id", "row")) == row_multiset(
        (doc_id, "mine") for doc_id in (3, 7, 8, 9)
    )


def test_empty_input_returns_no_clusters(frame):
    assert jaccard_join(frame(DOCS_SCHEMA)).collect() == []


def test_long_shuffled_path_forms_one_connected_component(spark, frame):
    path = random.Random(1).sample(range(64), 64)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:], strict=False)]
    with stored_steps(spark) as store:
        roots_df = component_roots(
            frame("node long, root long", *edges, (71, 70)), store
        )
        assert row_multiset(roots_df) == row_multiset(
            [*((node, 0) for node in range(1, 64)), (71, 70)]
        )
