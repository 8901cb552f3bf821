"""Tests for data mixing against reference apportionment and capped allocation implementations."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from tablewright.llm import mix, plan_mix, word_count
from tablewright.llm.mixing import apportion
from tests.llm.corpora import with_conflicting_columns
from tests.support import row_multiset, physical_plan

SIZED_DOCS_SCHEMA = "doc_id long, source string, size long"


def reference_apportionment(votes: list[int], total_seats: int) -> list[int]:
    seats = [0] * len(votes)
    for _ in range(total_seats):
        seats[
            max(range(len(votes)), key=lambda n: Fraction(votes[n], 2 * seats[n] + 1))
        ] += 1
    return seats


def reference_capped_allocation(sizes: Counter, weights: dict) -> dict:
    capped = {}
    while True:
        remaining = sizes.total() - sum(capped.values())
        scale = remaining / sum(
            weight for source, weight in weights.items() if source not in capped
        )
        targets = {
            source: scale * weight for source, weight in weights.items()
        } | capped
        newly_capped = {
            source: 3 * size
            for source, size in sizes.items()
            if targets[source] > 3 * size
        }
        if not newly_capped:
            return targets
        capped |= newly_capped


def test_apportion_assigns_seats_by_highest_quotient(frame):
    rng, rows, expected = random.Random(0), [], []
    for group in range(60):
        votes = [
            1,
            *(rng.choice([0, 5, 15, rng.randint(1, 900)]) for _ in range(group % 12)),
        ]
        total_seats = rng.randint(0, 150)
        rows += [
            (group, party, count, total_seats, total_seats)
            for party, count in enumerate(votes)
        ]
        expected += [
            (group, *entry)
            for entry in enumerate(reference_apportionment(votes, total_seats))
        ]
    parties = frame("group int, party int, votes long, house long, most long", *rows)
    seats = apportion(parties, party="party", votes="votes", within=["group"])
    assert row_multiset(seats.select("group", "party", "seats")) == row_multiset(
        expected
    )


def test_source_allocations_approximate_capped_targets(frame, both_plans):
    rng = random.Random(1)
    counts = {"": 40, "B": 2000, "a": 5, "b": 300, "é": 700, None: 400}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, source, rng.choice([0, 30, 900, 7000])) for n, source in enumerate(sources)
    ]
    docs = frame(
        SIZED_DOCS_SCHEMA,
        *rows,
        (10**6, "B", 3_000_000),
        rows[50],
        (None, "b", 70),
        (-1, "b", None),
    )
    plan = plan_mix(docs, (5, 2, 1))
    plan_rows = plan.collect()
    sizes = Counter()
    allocated = Counter()
    for row in plan_rows:
        assert 0 <= row.taken <= 3 * row.size
        sizes[row.source] += row.size
        allocated[row.source] += row.taken
    targets = reference_capped_allocation(
        sizes, dict(zip(counts, (5, 2, 1, 5, 2, 1), strict=True))
    )
    assert len(plan_rows) == len(rows) + 4
    assert {row.source: row.source_size for row in plan_rows} == sizes
    assert {row.source: row.target for row in plan_rows} == pytest.approx(targets)
    assert allocated == pytest.approx(targets, rel=0.002)
    assert row_multiset(plan_mix(docs.repartition(3), (5, 2, 1))) == row_multiset(
        plan_rows
    )
    assert "Python" not in physical_plan(plan) and "Arrow" not in physical_plan(plan)


def test_mix_resamples_whole_rows_based_on_seed(frame):
    rows = [
        (n, "small" if n < 10 else "large" if n < 50 else None, "two words")
        for n in range(60)
    ]
    docs = with_conflicting_columns(
        frame("doc_id long, source string, text string", *rows)
    )
    weights = {"small": 1, "large": 1}
    first_mix, second_mix = (
        mix(docs, weights, size=word_count("text"), seed=seed) for seed in (1, 2)
    )
    copies = Counter(row.doc_id for row in first_mix.collect() if row.size == "mine")
    assert first_mix.columns == docs.columns and row_multiset(
        first_mix
    ) != row_multiset(second_mix)
    assert [copies[n] for n in range(10)] == [3] * 10 and max(copies) < 50
    assert copies.total() in (60, 61)


@pytest.mark.parametrize("seed", [0, 1])
def test_whole_document_sampling_meets_targets_with_skewed_sizes(frame, seed):
    rng = random.Random(seed)
    sizes = [20_000, 6000, 3000, 0, *(rng.randint(1, 300) for _ in range(200))]
    rows = [(source, size) for source in "abcdefghijkl" for size in sizes]
    plan = plan_mix(
        frame(SIZED_DOCS_SCHEMA, *((n, *row) for n, row in enumerate(rows))),
        (5, 2, 1),
        seed=seed,
    )
    plan_rows = plan.collect()
    token_counts = Counter()
    for row in plan_rows:
        token_counts[row.source] += row.copies * row.size
        assert (
            abs(row.copies - row.target / row.source_size) < 1
            if row.size
            else not row.copies
        )
    assert token_counts == pytest.approx(
        {row.source: row.target for row in plan_rows}, rel=0.01
    )


def test_word_count_splits_on_ascii_whitespace_only(frame):
    texts = frame(
        "text string", None, "", " \t\n\x0b\x0c\r", "a\xa0b c\x0bd", "w " * 300_000
    )
    assert [row[0] for row in texts.select(word_count("text")).collect()] == [
        0,
        0,
        0,
        3,
        300_000,
    ]


def test_allocates_nothing_for_empty_or_zero_size_input(frame):
    assert plan_mix(frame(SIZED_DOCS_SCHEMA), (1,)).collect() == []
    assert row_multiset(
        plan_mix(frame(SIZED_DOCS_SCHEMA, (1, "a", 0)), (1,))
    ) == row_multiset([(1, "a", 0, 0, 0.0, 0, 0)])
