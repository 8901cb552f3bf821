"""Jaccard similarity self-join of documents as sets, with pluggable candidate bucketing.

Documents with identical sets are first deduplicated into one *node*, so duplicates add no further
cost. Nodes that share buckets are then partitioned into *cells* of bounded weight. Each pair of
cells defines one *tile*, where their nodes are compared, and a node is shuffled only to tiles in
which it shares a bucket with another node. A typical group of near-duplicates fits in one tile,
however many buckets it shares. A very large group is split into many tiles of bounded size. Tiles
count links with matrix products and emit a spanning forest, so every candidate is compared without
materializing the full list of pairs.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.errors import ConfigError
from tablewright.llm.arrays import (
    Ragged,
    change_mask,
    row_indices,
    map_text_chunks,
    run_bounds,
    to_lists,
    to_structs,
    valid_text,
)
from tablewright.llm.components import component_roots
from tablewright.llm.frames import Store, stored_steps
from tablewright.operators.skew import skew_aware_join
from tablewright.storage import checkpointed

# A node's weight is its set size, floored at this value, which caps a cell at about 1024 nodes.
_MIN_WEIGHT = 512
CELL_WEIGHT = 1024 * _MIN_WEIGHT
_MATRIX_ENTRIES = 1 << 22

SetExtractor = Callable[[pa.Array], Ragged]
SketchFunction = Callable[[np.ndarray, np.ndarray], Ragged]


@dataclass(frozen=True)
class SetJoin:
    """A set similarity join, parameterized by its extraction, sketching and bucketing steps.

    ``sets_of`` converts texts to sorted sets of 64-bit integers, and ``sketches_of`` converts those
    to the sketches used for bucketing. ``buckets_of`` takes rows of ``node``, ``size`` and
    ``sketch``, and returns rows of ``node`` and ``bucket``.
    """

    sets_of: SetExtractor
    sketches_of: SketchFunction
    buckets_of: Callable[[DataFrame, Store], DataFrame]
    threshold: float
    cell_weight: int = CELL_WEIGHT

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ConfigError("a Jaccard threshold is above 0 and at most 1")

    def run(self, docs: DataFrame, text: str) -> DataFrame:
        """Return one row per ``doc_id`` with ``class_id``, ``n_links`` and ``best_jaccard``."""
        texts = docs.filter(F.col("doc_id").isNotNull()).select(
            F.col("doc_id").cast("long").alias("node"),
            F.xxhash64(text).alias("version"),
            valid_text(text).alias("text"),
        )
        with stored_steps(docs.sparkSession) as store:
            with stored_steps(docs.sparkSession) as temp_store:
                sketched = temp_store(self._sketched(texts))
                members = store(sketched.select("node", "digest"))
                nodes = store(_merge_equal_sets(sketched))
            tiles = _assign_tiles(
                nodes, self.buckets_of(nodes, store), self.cell_weight, store
            )
            matches = store(self._compared(tiles, texts))
            roots = component_roots(
                matches.filter("root < node").select("node", "root"), store
            )
            clusters = store(_assign_clusters(nodes, matches, roots))
            return checkpointed(
                skew_aware_join(members, clusters, ["digest"], "left").select(
                    F.col("node").alias("doc_id"),
                    F.coalesce("class_id", "node").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    "best_jaccard",
                )
            )

    def _sketched(self, texts: DataFrame) -> DataFrame:
        sketch_fn = partial(_sketch_texts, self.sets_of, self.sketches_of)
        summary = map_text_chunks(
            "text", sketch_fn, "digest binary, size long, sketch array<long>"
        )
        return (
            texts.select("node", "version", summary.alias("facts"))
            .groupBy("node")
            .agg(
                F.min("version").alias("version"),
                F.min_by("facts", "version").alias("facts"),
            )
            .select("node", "version", "facts.*")
        )

    def _compared(self, tiles: DataFrame, texts: DataFrame) -> DataFrame:
        sets_of, threshold = self.sets_of, self.threshold
        return (
            tiles.join(texts, ["node", "version"])
            .select("node", "copies", "cell", "text", F.explode("cells").alias("other"))
            .withColumns(
                {"low": F.least("cell", "other"), "high": F.greatest("cell", "other")}
            )
            .groupBy("low", "high")
            .applyInArrow(
                lambda tile: _compare_tile(tile, sets_of, threshold),
                "node long, root long, links long, best double",
            )
        )


def _sketch_texts(
    sets_of: SetExtractor, sketches_of: SketchFunction, texts: pa.Array
) -> pa.Array:
    values, bounds = sets_of(texts)
    digests = [
        xxhash.xxh3_128_digest(values[start:end]) for start, end in pairwise(bounds)
    ]
    sketches, sketch_bounds = sketches_of(values, bounds)
    return to_structs(
        digest=pa.array(digests, pa.binary()),
        size=np.diff(bounds),
        sketch=to_lists(sketches.view(np.int64), sketch_bounds),
    )


def _merge_equal_sets(members: DataFrame) -> DataFrame:
    first = F.min_by(F.struct("node", "version", "size", "sketch"), "node").alias(
        "first"
    )
    merged = (
        members.filter("size > 0")
        .groupBy("digest")
        .agg(first, F.count("*").alias("copies"))
    )
    return merged.select("digest", "copies", "first.*")


def _assign_tiles(
    nodes: DataFrame, postings: DataFrame, cell_weight: int, store: Store
) -> DataFrame:
    """Return each node that shares a bucket, with its ``cell`` and the ``cells`` of its buckets."""
    shared_buckets = store(
        postings.groupBy("bucket")
        .agg(F.min("node").alias("leader"), F.count("*").alias("nodes"))
        .filter("nodes > 1")
        .drop("nodes")
    )
    postings = store(skew_aware_join(postings, shared_buckets, ["bucket"], "inner"))

    # Any partitioning gives the same links. Grouping by smallest neighbor co-locates related nodes.
    candidates = store(
        postings.groupBy("node")
        .agg(F.min("leader").alias("leader"), F.collect_list("bucket").alias("buckets"))
        .join(nodes.select("node", "version", "size", "copies"), "node")
    )
    weight = F.sum(F.greatest("size", F.lit(_MIN_WEIGHT)))
    splits = store(
        candidates.groupBy("leader").agg(F.ceil(weight / cell_weight).alias("parts"))
    )
    cell = F.xxhash64("leader", F.pmod(F.xxhash64("node"), "parts"))
    assigned = skew_aware_join(candidates, splits, ["leader"], "inner").withColumn(
        "cell", cell
    )

    multi_cell_buckets = store(
        assigned.select(F.explode("buckets").alias("bucket"), "cell")
        .groupBy("bucket")
        .agg(F.sort_array(F.collect_set("cell")).alias("cells"))
        .filter(F.size("cells") > 1)
    )
    fanout = (
        skew_aware_join(postings, multi_cell_buckets, ["bucket"], "inner")
        .groupBy("node")
        .agg(F.array_distinct(F.flatten(F.collect_set("cells"))).alias("cells"))
    )
    cells = F.coalesce("cells", F.array("cell")).alias("cells")
    return assigned.join(fanout, "node", "left").select(
        "node", "version", "copies", "cell", cells
    )


def _compare_tile(tile: pa.Table, sets_of: SetExtractor, threshold: float) -> pa.Table:
    """Return the link count, best similarity and component root of each linked node in a tile."""
    nodes, rows = np.unique(tile["node"].to_numpy(), return_index=True)
    copies = tile["copies"].to_numpy()[rows]
    cells = tile["cell"].to_numpy()[rows]
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(cells == low)
    right = np.flatnonzero(cells == high)

    values, bounds = sets_of(tile["text"].take(rows).combine_chunks())
    overlap = _intersection_sizes(values, bounds, left, right)
    sizes = np.diff(bounds)
    similarity = overlap / (sizes[left, None] + sizes[right] - overlap)
    if low == high:
        similarity = np.triu(similarity, 1)
    row, col = np.nonzero(similarity >= threshold)
    src = np.append(left[row], right[col])
    dst = np.append(right[col], left[row])

    links = np.bincount(src, copies[dst], len(nodes)).astype(np.int64)
    best = np.zeros(len(nodes))
    np.maximum.at(best, src, np.tile(similarity[row, col], 2))
    roots = np.arange(len(nodes))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    columns = {"node": nodes, "root": nodes[roots], "links": links, "best": best}
    return pa.table({name: column[links > 0] for name, column in columns.items()})


def _intersection_sizes(
    values: np.ndarray, bounds: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each ``left`` set with each ``right`` set."""
    order = np.argsort(values)
    is_run_start = change_mask(values[order])
    frequencies = np.diff(run_bounds(is_run_start))
    is_shared = np.repeat(frequencies > 1, frequencies)
    set_idx = row_indices(bounds)[order][is_shared]
    element = np.cumsum(is_run_start[is_shared]) - 1

    overlap = np.zeros((len(left), len(right)))
    for start, end in pairwise(
        run_bounds(change_mask(element * len(bounds) // _MATRIX_ENTRIES))
    ):
        columns = element[start:end] - element[start]
        incidence = np.zeros((len(bounds) - 1, columns[-1] + 1), np.float32)
        incidence[set_idx[start:end], columns] = 1
        overlap += incidence[left] @ incidence[right].T
    return overlap


def _assign_clusters(
    nodes: DataFrame, matches: DataFrame, roots: DataFrame
) -> DataFrame:
    totals = matches.groupBy("node").agg(
        F.sum("links").alias("links"), F.max("best").alias("best")
    )
    return (
        nodes.join(totals, "node", "left")
        .join(roots, "node", "left")
        .select(
            "digest",
            F.coalesce("root", "node").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.when(F.col("copies") > 1, 1.0)
            .otherwise(F.col("best"))
            .alias("best_jaccard"),
        )
        .filter("n_links > 0")
    )
