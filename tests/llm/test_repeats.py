"""Tests for suffix arrays and substring deduplication against brute-force implementations."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import find_repeats, remove_repeats
from tablewright.llm.suffix_array import suffix_array
from tests.llm.corpora import (
    DOCS_SCHEMA,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)
from tests.support import row_multiset


def brute_force_repeats(rows: list[tuple], min_bytes: int) -> list[tuple]:
    encoded_docs = [
        (2**63 if key is None else key, key, (text or "").encode())
        for key, text in rows
    ]
    earliest_rank = {}
    for rank, _, data in sorted(encoded_docs, key=lambda doc: doc[0]):
        for start in range(len(data) - min_bytes + 1):
            earliest_rank.setdefault(data[start : start + min_bytes], rank)
    result = []
    for rank, doc_id, data in encoded_docs:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if earliest_rank[data[start : start + min_bytes]] < rank:
                duplicate_mask[start : start + min_bytes] = b"\1" * min_bytes
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        result.append((doc_id, len(data), spans, deduplicated))
    return result


def shuffled_rows(plan) -> int:
    """Return the total number of shuffle records written by an executed plan."""
    name, children = plan.nodeName(), plan.children()
    if name == "AdaptiveSparkPlan":
        return shuffled_rows(plan.executedPlan())
    if name.endswith("QueryStage"):
        return shuffled_rows(plan.plan())
    records_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if name == "Exchange"
        else 0
    )
    return records_written + sum(
        shuffled_rows(children.apply(n)) for n in range(children.size())
    )


@settings(max_examples=400)
@given(
    st.lists(st.integers(0, 2), max_size=60) | st.lists(st.sampled_from([0, 7, 2**30]))
)
def test_suffixes_are_sorted(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64)).tolist() == expected


@pytest.mark.parametrize("hot_anchor", [16_384, 3])
def test_repeats_match_brute_force(frame, hot_anchor):
    line = random_text(14, "line")
    page = random_text(150, "page", "south")
    long_text = random_text(40_000, "long")
    min_repeat = random_text(30, "edge")[:50]
    texts = [
        *(f"{random_text(9, n)} {line} {random_text(9, -n)} {line}" for n in range(90)),
        *(replace_random_words(page, n % 4, n) for n in range(24)),
        *(
            long_text,
            long_text[1000:150_000] + "!" + long_text[-70:],
            min_repeat,
            f"<{min_repeat}>",
            f"[{min_repeat[:49]}]",
        ),
        *(
            min_repeat[:25],
            min_repeat[25:],
            "a" * 300,
            "a" * 70,
            "ab" * 90,
            "ba" * 40,
            "\0" * 60,
            "\0" * 55,
        ),
        *("a" * 9000, "abc" * 30_000, "!" + "bca" * 999, "xyz" * 999),
        *(random_text(20, "self") * 3, None, "", "short", "short"),
    ]
    random.Random(0).shuffle(texts)
    rows = [
        *enumerate(texts),
        (None, page),
        (-4, random_text(30, "twice")),
        (-4, random_text(30, "twice")),
    ]
    actual = find_repeats(frame(DOCS_SCHEMA, *rows), hot_anchor=hot_anchor)
    assert row_multiset(actual) == row_multiset(brute_force_repeats(rows, 50))


@pytest.mark.parametrize("size", [2, 9, 13])
def test_finds_dense_overlapping_repeats_with_custom_min_bytes(frame, size):
    rng = random.Random(size)
    rows = [(n, "".join(rng.choices("aé", k=rng.randint(0, 60)))) for n in range(80)]
    actual = find_repeats(frame(DOCS_SCHEMA, *rows), min_bytes=size, hot_anchor=40)
    assert row_multiset(actual) == row_multiset(brute_force_repeats(rows, size))


@pytest.mark.parametrize("length", [6000, 60_000])
@pytest.mark.parametrize("phrase", ["-", "tick tock. "])
def test_periodic_text_with_hot_anchors_shuffles_few_rows_per_document(
    frame, phrase, length
):
    rows = [(n, (phrase * 2 * length)[: length + n]) for n in range(40)]
    actual = find_repeats(frame(DOCS_SCHEMA, *rows), hot_anchor=3)
    assert row_multiset(actual) == row_multiset(brute_force_repeats(rows, 50))
    shuffled_row_count = shuffled_rows(actual._jdf.queryExecution().executedPlan())
    assert len(rows) < shuffled_row_count < 20 * len(rows)


@pytest.mark.parametrize("hot_anchor", [16_384, 3])
def test_removes_only_previously_seen_substring_from_each_repetition(frame, hot_anchor):
    phrase = random_text(25, "refrain")
    repetitive_text = "".join(
        f"{random_text(3, n)} {phrase * (1 + n % 7)}" for n in range(30)
    )
    rows = [
        (1, phrase[20:75]),
        (2, repetitive_text),
        (2, phrase * 200),
        (3, phrase * 2),
    ]
    actual = find_repeats(frame(DOCS_SCHEMA, *rows), hot_anchor=hot_anchor)
    assert row_multiset(actual) == row_multiset(brute_force_repeats(rows, 50))


def test_removal_preserves_columns_and_utf8_boundaries(frame):
    shared = random_text(20, 1)
    rows = [(1, f"{shared}é"), (2, f"<{shared}è>"), (3, shared), (4, None), (5, "")]
    docs = with_conflicting_columns(frame(DOCS_SCHEMA, *rows))
    deduplicated = remove_repeats(docs)
    assert deduplicated.columns == docs.columns
    expected = [rows[0], (2, "<>"), (4, None), (5, "")]
    assert row_multiset(deduplicated.select("doc_id", "text", "kept")) == row_multiset(
        (*row, "mine") for row in expected
    )


def test_text_is_shuffled_once(frame):
    repeats = find_repeats(
        frame(DOCS_SCHEMA, *((n, random_text(20, n % 3)) for n in range(9)))
    )
    repeats.collect()
    plan = (
        repeats._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("ReusedExchange") == 2


def test_empty_input_returns_no_repeats(frame):
    assert find_repeats(frame(DOCS_SCHEMA)).collect() == []
