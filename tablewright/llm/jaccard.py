"""Near-duplicate detection using a Jaccard join on word n-grams with MinHash LSH candidates."""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.errors import ConfigError
from tablewright.llm.arrays import (
    Ragged,
    lengths_to_bounds,
    odd_multipliers,
    splitmix64,
)
from tablewright.llm.frames import Store, unwrap_rows
from tablewright.llm.set_join import CELL_WEIGHT, SetJoin
from tablewright.llm.words import ngram_sets


class Banding(NamedTuple):
    """LSH parameters. Two sets are candidates if all ``rows`` MinHashes match in any band."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity become candidates."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def band_hashes(self, values: np.ndarray, bounds: np.ndarray) -> Ragged:
        """Compute one hash per band for each non-empty set."""
        non_empty = np.diff(bounds) > 0
        starts = bounds[:-1][non_empty]
        elements = values.astype(np.uint32)
        permutations = odd_multipliers(self.bands * self.rows).astype(np.uint32)
        minhashes = [
            np.minimum.reduceat(elements * factor, starts) for factor in permutations
        ]
        hashes = odd_multipliers(self.bands)[:, None]
        for row in np.reshape(minhashes, (self.rows, self.bands, len(starts))):
            hashes = splitmix64(hashes + row)
        return hashes.T.ravel(), lengths_to_bounds(non_empty * self.bands)


def choose_banding(threshold: float, recall: float, max_hashes: int) -> Banding:
    """Return the most selective banding that achieves ``recall`` for pairs at ``threshold``."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ConfigError("the threshold and the recall lie between 0 and 1")
    for rows in range(max_hashes, 0, -1):
        if Banding(max_hashes // rows, rows).recall(threshold) >= recall:
            log_miss_prob = (
                math.log1p(-(threshold**rows)) if threshold < 1 else -math.inf
            )
            return Banding(max(1, math.ceil(math.log1p(-recall) / log_miss_prob)), rows)
    raise ConfigError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
    )


def jaccard_join(
    docs: DataFrame,
    *,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.99999,
    max_hashes: int = 192,
    cell_weight: int = CELL_WEIGHT,
) -> DataFrame:
    """Match documents whose word n-gram sets have a Jaccard similarity of at least ``threshold``.

    Text is split on whitespace and lowercased. LSH bands and rows are chosen so that a pair at the
    threshold is found with probability ``recall``; recall is higher for more similar pairs. Every
    candidate pair is verified against its full n-gram sets, so there are no false positives.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. The result has one row per id:

    * ``class_id``: the smallest id in the document's connected component, which may be its own.
    * ``n_links``: the number of other documents it matches, including exact duplicates.
    * ``best_jaccard``: the similarity of its closest match, or null if it has none.

    A text with fewer than ``n`` words is a single n-gram. Null, empty and blank texts never match.
    Long texts are not truncated. Rows with a null id are dropped. Rows that share an id are
    deduplicated, keeping the text with the smallest ``xxhash64``. Empty input returns no rows.

    Counting matches among ``g`` distinct near-duplicates takes ``g * g / 2`` comparisons. These
    are distributed across tasks that each hold about twice ``cell_weight`` n-grams at a time.
    """
    if n < 1:
        raise ConfigError("an n-gram has at least one word")
    sketch_fn = choose_banding(threshold, recall, max_hashes).band_hashes
    join = SetJoin(
        partial(ngram_sets, n=n), sketch_fn, _band_buckets, threshold, cell_weight
    )
    return join.run(docs, "text")


def _band_buckets(nodes: DataFrame, store: Store) -> DataFrame:
    return nodes.select("node", F.explode("sketch").alias("bucket"))


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Keep the document with the smallest id in each cluster found by :func:`jaccard_join`.

    All columns are preserved. Rows are deduplicated by id, and rows with a null id are dropped.
    """
    canonical_ids = (
        jaccard_join(docs, **options).filter("doc_id = class_id").select("doc_id")
    )
    wrapped = docs.select(
        "doc_id", F.xxhash64("text").alias("version"), F.struct("*").alias("row")
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("version"))
    deduplicated = wrapped.withColumn("place", row_number).filter("place = 1")
    return unwrap_rows(deduplicated.join(canonical_ids, "doc_id", "left_semi"))
