"""Tests for the learned-partition index against brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest

from tablewright.llm import build_index
from tablewright.llm.router import partition_graph, neighbour_graph
from tests.llm.corpora import with_conflicting_columns
from tests.support import row_multiset

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def clustered_points(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return 4 * rng.normal(size=(16, 12))[np.arange(count) % 16] + rng.normal(
        size=(count, 12)
    )


def brute_force_neighbours(points: np.ndarray, query_ids: range) -> list[tuple]:
    result = []
    for query_id in query_ids:
        ranked = sorted(
            (math.dist(points[query_id], point), n) for n, point in enumerate(points)
        )
        neighbours = [(n, distance) for distance, n in ranked if n != query_id][:10]
        result += [
            (query_id, rank, *neighbour) for rank, neighbour in enumerate(neighbours, 1)
        ]
    return result


def test_partitions_are_balanced_with_low_edge_cut():
    points = clustered_points(1600)
    graph = neighbour_graph(points, 11)
    partition_ids = partition_graph(points, graph, 8)
    assert np.bincount(partition_ids).tolist() == [200] * 8
    assert (partition_ids[graph] != partition_ids[:, None]).mean() < 0.05


def test_search_reaches_tuned_recall_with_few_probes(frame):
    points = clustered_points(1600)
    vectors = frame(VECTORS_SCHEMA, *enumerate(points.tolist()))
    queries = vectors.filter("vec_id % 25 = 0")
    index = build_index(vectors, partitions=32, max_sample=800)
    tuning = index.tune(queries)
    actual = row_multiset(
        index.search(queries, probes=tuning.probes).select("query_id", "vec_id")
    )
    exact = row_multiset(
        (row[0], row[2]) for row in brute_force_neighbours(points, range(0, 1600, 25))
    )
    assert index.sizes.sum() == 1600 and tuning.probes <= 4
    assert (actual & exact).total() / exact.total() == tuning.recall >= 0.95


def test_probing_all_partitions_is_exact_with_many_duplicates(frame):
    points = clustered_points(300) + 1e6
    points[::3] = points[0]
    vectors = frame(VECTORS_SCHEMA, *enumerate(points.tolist()))
    index = build_index(vectors, partitions=4, block_rows=16)
    actual = sorted(index.search(vectors.filter("vec_id % 5 = 0"), probes=4).collect())
    exact = brute_force_neighbours(points, range(0, 300, 5))
    assert [row[:3] for row in actual] == [row[:3] for row in exact]
    assert [row.score for row in actual] == pytest.approx(
        [row[3] for row in exact], abs=1e-12
    )


def test_skips_invalid_rows_and_returns_all_candidates_in_small_index(frame):
    valid_rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 3.0]), (3, [1.0, -3.0])]
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    df = frame(
        VECTORS_SCHEMA,
        *valid_rows,
        *enumerate(invalid_embeddings, 10),
        (None, [1.0, 1.0])
    )
    vectors = with_conflicting_columns(df)
    actual = build_index(vectors, partitions=3).search(vectors, probes=1).drop("probe")
    expected = [
        (1, 1, 2, 3),
        (1, 2, 3, 3),
        (2, 1, 1, 3),
        (2, 2, 3, 6),
        (3, 1, 1, 3),
        (3, 2, 2, 6),
    ]
    assert row_multiset(actual) == row_multiset(expected)


def test_empty_index_returns_no_neighbours(frame):
    index = build_index(frame(VECTORS_SCHEMA))
    assert (
        index.search(
            frame(VECTORS_SCHEMA), probes=index.tune(frame(VECTORS_SCHEMA)).probes
        ).collect()
        == []
    )
