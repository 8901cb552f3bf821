"""Document fingerprints made of spot signatures (Theobald, Siddharth and Paepcke, "SpotSigs").

A spot signature is a common word, the *anchor*, with the chain of content words that follows it.
Anchors are frequent in prose and rare in menus and advertisements, so the signatures capture a
page's main content rather than its boilerplate.
"""

import base64
import math
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.arrays import (
    Ragged,
    lengths_to_bounds,
    change_mask,
    chunk_slices,
    row_indices,
    map_text_chunks,
    run_bounds,
    splitmix64,
    to_lists,
    to_structs,
    valid_text,
)
from tablewright.llm.frames import Store
from tablewright.llm.set_join import CELL_WEIGHT, SetJoin
from tablewright.llm.words import WORD_BASE, Words, sorted_sets
from tablewright.operators.skew import skew_aware_join
from tablewright.sqltext import column

# Articles and forms of "be" and "have", in English, German, French and Spanish.
ANCHORS = """
    a an the is are was were be been has have had
    der die das den dem des ein eine einen einer ist sind war hat haben
    le la les un une du est sont était ont
    el los las una del es son era ha han
"""

# Conjunctions, prepositions and pronouns of the same languages. Skipped when building chains.
STOPWORDS = """
    and as at but by for from he i in it not of on or she that they this to we with you
    als auch auf er für im mit nicht sich sie und von zu
    au avec ce dans de elle en et il ne ou par pas pour que qui se sur à
    al como con lo no o para por su y
"""

_SIGNATURE_TYPE = np.dtype("<u8")


@dataclass(frozen=True)
class SpotRules:
    """Signature extraction settings: ``chain`` content words, spaced ``distance`` apart.

    A run without anchors counts as long if it has at least ``gap`` words or covers half its text.
    The rules are corpus-independent, so fingerprints from different crawls can be compared.
    """

    anchors: str = ANCHORS
    fillers: str = STOPWORDS
    chain: int = 2
    distance: int = 1
    gap: int = 50

    @cached_property
    def _word_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        words = Words(pa.array([self.anchors, self.fillers]))
        return words.hashes[: words.bounds[1]], words.hashes

    def signatures(self, texts: pa.Array) -> Ragged:
        """Return the sorted set of signatures for each text."""
        words = Words(texts)
        text_idx = row_indices(words.bounds)
        hashes = pa.array(words.hashes)
        is_anchor, is_common = (
            pc.is_in(hashes, pa.array(value_set)).to_numpy(zero_copy_only=False)
            for value_set in self._word_hashes
        )
        run_lengths = np.diff(run_bounds(change_mask(text_idx, is_anchor)))
        min_gap = np.minimum(self.gap, np.diff(words.bounds) / 2)
        in_gap = np.repeat(run_lengths, run_lengths) >= min_gap[text_idx]
        spots = np.flatnonzero(is_anchor | change_mask(text_idx) | in_gap)

        content = np.append(words.hashes[~is_common], np.uint64(0))
        content_offsets = lengths_to_bounds(~is_common)
        start = content_offsets[spots + 1]
        end = content_offsets[words.bounds[text_idx[spots] + 1]]
        signatures = words.hashes[spots]
        for step in range(1, self.chain + 1):
            position = start + step * self.distance - 1
            signatures = (
                signatures * WORD_BASE + content[np.where(position < end, position, -1)]
            )

        wordless = [
            i for i in np.flatnonzero(np.diff(words.bounds) == 0) if texts[i].as_py()
        ]
        digests = np.array(
            [xxhash.xxh3_64_intdigest(texts[i].as_buffer()) for i in wordless], "u8"
        )
        insert_at = np.searchsorted(text_idx[spots], wordless)
        signatures = np.insert(splitmix64(signatures), insert_at, digests)
        return sorted_sets(
            signatures, np.insert(text_idx[spots], insert_at, wordless), len(texts)
        )


def fingerprint(text: Column | str, rules: SpotRules | None = None) -> Column:
    """Encode the spot signatures of the full, untruncated text as one Base64 string.

    Case and punctuation are ignored. To ensure that every text has signatures, the first word and
    every word in a long run without anchors are also treated as anchors, and a text without words
    is hashed as a single signature. Only a null or empty text has an empty fingerprint.
    """
    return map_text_chunks(text, partial(_fingerprints, rules or SpotRules()), "string")


def likeness(
    first: Column | str, second: Column | str, threshold: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 0 if it is below ``threshold``.

    Pairs that cannot reach the threshold given their lengths are not decoded. Null is treated as
    an empty fingerprint, and equal fingerprints have similarity 1 even if they are empty.
    """

    @F.arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        return _jaccard_similarities(left, right, threshold)

    return compare(*(F.coalesce(column(side), F.lit("")) for side in (first, second)))


def compare_texts(
    text: Column | str, *others: Column | str, rules: SpotRules | None = None
) -> Column:
    """Return an array with each text's ``fingerprint`` and its ``likeness`` to the first text.

    Equivalent to :func:`fingerprint` then :func:`likeness`, but uses one Python worker, not two.
    """
    rules = rules or SpotRules()

    def compare_chunk(texts: tuple[pa.Array, ...], rows: slice) -> pa.Array:
        fps = [_fingerprints(rules, text_col[rows]) for text_col in texts]
        structs = [
            to_structs(fingerprint=fp, likeness=_jaccard_similarities(fps[0], fp))
            for fp in fps
        ]
        row_order = np.arange(len(structs) * len(fps[0])).reshape(len(structs), -1).T
        bounds = np.arange(len(row_order) + 1) * len(structs)
        return to_lists(pa.concat_arrays(structs).take(row_order.ravel()), bounds)

    @F.arrow_udf("array<struct<fingerprint: string, likeness: double>>")
    def compare_all(*texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compare_chunk(texts, rows) for rows in chunk_slices(*texts)]
        )

    return compare_all(*map(valid_text, (text, *others)))


def match_fingerprints(
    docs: DataFrame, *, threshold: float = 0.8, cell_weight: int = CELL_WEIGHT
) -> DataFrame:
    """Link all documents whose ``fingerprint`` Jaccard similarity is at least ``threshold``.

    Sets are partitioned by size, and only those in the same or adjacent partitions can match.
    Prefix filtering then prunes the inverted index to each set's rarest signatures: a set that
    shares none of those cannot reach the threshold. Neither step introduces false negatives.

    Returns one row per ``doc_id`` with ``class_id`` (the smallest id in its connected component),
    ``n_links`` and ``best_jaccard``. Null and empty fingerprints never match. Rows with a null id
    are dropped, duplicate ids count once, other columns are ignored, and empty input returns no
    rows.
    """
    build_index = partial(_pruned_index, threshold=threshold)
    join = SetJoin(_decode_all, lambda *sets: sets, build_index, threshold, cell_weight)
    return join.run(docs, "fingerprint")


def _pruned_index(nodes: DataFrame, store: Store, threshold: float) -> DataFrame:
    size = F.col("size")
    postings = nodes.select("node", "size", F.explode("sketch").alias("signature"))
    shared_signatures = store(postings.groupBy("signature").count().filter("count > 1"))

    # Prefix filter: drop the most frequent signatures, which are too few to make a match alone.
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "signature")
    prefix_postings = store(
        skew_aware_join(postings, shared_signatures, ["signature"], "inner")
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(F.col("place") >= F.ceil(size * threshold - 1e-9))
        .select("node", "size", "signature")
    )
    partition = F.floor(F.log(size) / math.log(1.01 / threshold))
    buckets = F.array(
        *(F.xxhash64("signature", partition + offset) for offset in (0, 1))
    )
    return prefix_postings.select("node", F.explode(buckets).alias("bucket"))


def _fingerprints(rules: SpotRules, texts: pa.Array) -> pa.Array:
    values, bounds = rules.signatures(texts)
    values = values.astype(_SIGNATURE_TYPE)
    encoded = [base64.b64encode(values[start:end]) for start, end in pairwise(bounds)]
    return pa.array(encoded, pa.string())


def _jaccard_similarities(
    left: pa.Array, right: pa.Array, threshold: float = 0.0
) -> pa.Array:
    def jaccard(first: str, second: str) -> float:
        if first == second:
            return 1.0
        sizes = [
            len(encoded) * 3 // 4 // _SIGNATURE_TYPE.itemsize
            for encoded in (first, second)
        ]
        if min(sizes) / max(sizes) < threshold:
            return 0.0
        overlap = len(
            np.intersect1d(_decode(first), _decode(second), assume_unique=True)
        )
        similarity = overlap / (sum(sizes) - overlap)
        return similarity if similarity >= threshold else 0.0

    return pa.array(map(jaccard, left.to_pylist(), right.to_pylist()), pa.float64())


def _decode(encoded: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(encoded), _SIGNATURE_TYPE)


def _decode_all(fingerprints: pa.Array) -> Ragged:
    sets = [_decode(encoded) for encoded in fingerprints.to_pylist()]
    return np.concatenate(sets), lengths_to_bounds(
        [len(signatures) for signatures in sets]
    )
