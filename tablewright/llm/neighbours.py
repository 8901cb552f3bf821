"""Approximate nearest neighbour search by Euclidean distance, using learned partitions.

Each vector is stored in the partition that the router scores highest. A query probes its
highest-scoring partitions and ranks all vectors in them by exact distance. Partitions and queries
are split into blocks of bounded size, so neither a skewed partition nor a large query set ends up
in a single task.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.errors import ConfigError
from tablewright.llm.arrays import lengths_to_bounds, to_lists
from tablewright.llm.frames import draw
from tablewright.llm.router import Router, fit_router
from tablewright.storage import checkpointed

_MAX_PARTITIONS = 256
_QUERY_BATCH_SIZE = 256
_SEARCH_RESULT_SCHEMA = "query_id long, vec_id long, score double, probe int"


class Tuning(NamedTuple):
    """The number of partitions to probe and the recall measured at that setting."""

    probes: int
    recall: float


@dataclass(frozen=True)
class NeighbourIndex:
    """All valid vectors and their partition assignments, as built by :func:`build_index`."""

    rows: DataFrame
    router: Router
    sizes: np.ndarray
    block_rows: int

    def search(self, queries_df: DataFrame, *, probes: int, k: int = 10) -> DataFrame:
        """Return each query's ``k`` nearest vectors from its top ``probes`` partitions.

        ``queries_df`` has ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (1-based),
        ``vec_id``, ``score`` (the exact distance, in double precision) and ``probe`` (the number of
        the probe that found it). Ties go to the smaller id, and a query never matches its own id.
        Extra partitions are probed if the top ones hold too few vectors, so fewer than ``k`` rows
        mean that the index is exhausted. Queries that are not valid for indexing return no rows.
        """
        if min(k, probes) < 1:
            raise ConfigError(
                "a search asks for at least one neighbour in one partition"
            )
        queries_df = checkpointed(_prepare_vectors(queries_df, len(self.router.center)))
        queries_per_partition = queries_df.count() * probes / len(self.sizes)
        num_query_blocks = max(1, math.ceil(queries_per_partition / self.block_rows))
        num_cells = F.lit(np.maximum(1, -(-self.sizes // self.block_rows)))[
            F.col("partition")
        ]

        indexed_df = self.rows.select(
            "*",
            F.pmod(F.xxhash64("vec_id"), num_cells).alias("cell"),
            F.explode(
                F.sequence(F.lit(0).cast("long"), F.lit(num_query_blocks - 1))
            ).alias("block"),
            F.lit(-1).alias("probe"),
        )
        routes = _select_probe_partitions(
            self.router, probes, self.sizes, least_rows=k + 1
        )
        probes_df = queries_df.select(
            "*", F.posexplode(routes).alias("probe", "partition")
        ).select(
            "*",
            F.explode(F.sequence(F.lit(0), num_cells - 1)).alias("cell"),
            F.pmod(F.xxhash64("vec_id"), F.lit(num_query_blocks)).alias("block"),
        )
        candidates_df = (
            indexed_df.unionByName(probes_df)
            .groupBy("partition", "cell", "block")
            .applyInArrow(lambda rows: _rerank(rows, k), _SEARCH_RESULT_SCHEMA)
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        ranked_df = candidates_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score", "probe"
        )
        return ranked_df.filter(F.col("rank") <= k)

    def tune(
        self,
        queries_df: DataFrame,
        *,
        k: int = 10,
        recall: float = 0.95,
        max_queries: int = 256,
    ) -> Tuning:
        """Find the fewest probes that reach ``recall`` on a sample of about ``max_queries``.

        The sample is searched by brute force across all partitions, which gives the number of
        probes needed to find each true neighbour.
        """
        sample_df = queries_df.filter(draw("vec_id") * queries_df.count() < max_queries)
        exact_df = self.search(sample_df, probes=len(self.sizes), k=k)
        probe_counts = sorted(exact_df.groupBy("probe").count().collect())
        total = sum(count for _, count in probe_counts)
        hits = 0
        for probes, count in probe_counts:
            hits += count
            if hits >= recall * total:
                return Tuning(probes, hits / total)
        return Tuning(len(self.sizes), 1.0)


def build_index(
    vectors_df: DataFrame,
    *,
    partitions: int | None = None,
    max_sample: int = 8192,
    degree: int = 20,
    block_rows: int = 4096,
    seed: int = 0,
) -> NeighbourIndex:
    """Index every row of ``vec_id`` and ``embedding``, with a router fitted on ``max_sample`` rows.

    The number of partitions defaults to half the square root of the row count, capped at 256.
    A row is skipped if its id or vector is null, if the vector is zero or has a null or non-finite
    component, or if its dimension is not the most common one. Rows are deduplicated by id, keeping
    the smallest vector. Other columns are ignored. Searching an empty index returns no rows.
    """
    dims_df = (
        _filter_valid_vectors(vectors_df)
        .groupBy(F.size("vector").alias("length"))
        .count()
    )
    dim, count = dims_df.orderBy(F.desc("count"), "length").first() or (1, 0)
    valid_df = _prepare_vectors(vectors_df, dim)
    sample_df = valid_df.filter(draw("vec_id") * count < 2 * max_sample).orderBy(
        draw("vec_id"), "vec_id"
    )
    sample = _to_matrix(sample_df.limit(max_sample).toArrow()["vector"], dim)
    if not len(sample):
        sample = np.zeros((1, dim))

    partitions = partitions or min(_MAX_PARTITIONS, math.isqrt(count) // 2)
    partitions = max(1, min(partitions, len(sample)))
    router = fit_router(sample, partitions, degree, seed)
    top_partition = _select_probe_partitions(
        router, 1, np.ones(partitions), least_rows=0
    )[0]
    indexed_df = checkpointed(valid_df.withColumn("partition", top_partition))
    sizes = np.zeros(partitions, np.int64)
    for partition, size in indexed_df.groupBy("partition").count().collect():
        sizes[partition] = size
    return NeighbourIndex(indexed_df, router, sizes, block_rows)


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    typed_df = vectors_df.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    return typed_df.filter(
        F.isnotnull("vec_id") & is_finite & F.exists("vector", lambda x: x != 0)
    )


def _prepare_vectors(vectors_df: DataFrame, dim: int) -> DataFrame:
    valid_df = _filter_valid_vectors(vectors_df).filter(F.size("vector") == dim)
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(-1, dim)


def _select_probe_partitions(
    router: Router, probes: int, sizes: np.ndarray, least_rows: int
) -> Column:
    """Select the top ``probes`` partitions for ``vector``, or more to cover ``least_rows`` rows."""

    @F.arrow_udf("array<int>")
    def route(vectors: pa.Array) -> pa.Array:
        logits = router.logits(_to_matrix(vectors, len(router.center)))
        order = np.argsort(-logits, axis=1, kind="stable").astype(np.int32)
        rows_before = np.cumsum(sizes[order], axis=1) - sizes[order]
        is_probed = (np.arange(len(sizes)) < probes) | (rows_before < least_rows)
        return to_lists(order[is_probed], lengths_to_bounds(is_probed.sum(axis=1)))

    return route("vector")


def _rerank(rows: pa.Table, k: int) -> pa.Table:
    """Return the ``k`` nearest indexed vectors in a block for each query that probes it."""
    vectors = _to_matrix(rows["vector"], len(rows["vector"][0]))
    ids = rows["vec_id"].to_numpy()
    probes = rows["probe"].to_numpy()
    candidate_rows = np.flatnonzero(probes < 0)
    query_rows = np.flatnonzero(probes >= 0)
    candidates = vectors[candidate_rows]
    sq_norms = np.einsum("ij,ij->i", vectors, vectors)
    matched_queries = [candidate_rows[:0]]
    neighbours = [candidate_rows[:0]]
    scores = [sq_norms[:0]]

    for offset in range(
        0, len(query_rows) if len(candidate_rows) else 0, _QUERY_BATCH_SIZE
    ):
        batch = query_rows[offset : offset + _QUERY_BATCH_SIZE]
        # The matrix product is fast but inexact, so only prune well beyond its rounding error.
        approx_scores = sq_norms[candidate_rows] - 2 * vectors[batch] @ candidates.T
        tolerance = 1e-12 * (sq_norms[batch, None] + sq_norms[candidate_rows])
        kth = min(k, len(candidate_rows) - 1)
        thresholds = np.partition(approx_scores + tolerance, kth, axis=1)[:, [kth]]
        for query, is_pruned in zip(
            batch, approx_scores - tolerance > thresholds, strict=True
        ):
            shortlist = candidate_rows[~is_pruned & (ids[candidate_rows] != ids[query])]
            distances = np.linalg.norm(vectors[shortlist] - vectors[query], axis=1)
            top_k = np.lexsort((ids[shortlist], distances))[:k]
            matched_queries.append(np.full(len(top_k), query))
            neighbours.append(shortlist[top_k])
            scores.append(distances[top_k])

    matched_queries, neighbours, scores = map(
        np.concatenate, (matched_queries, neighbours, scores)
    )
    columns = {
        "query_id": ids[matched_queries],
        "vec_id": ids[neighbours],
        "score": scores,
    }
    return pa.table(columns | {"probe": probes[matched_queries] + 1})
