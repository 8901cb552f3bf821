"""Exact substring deduplication against earlier documents, using a sharded suffix array.

A *window* is the first ``min_bytes`` of a suffix. Equal windows are adjacent in a suffix array,
so the array can be split into independent shards as long as equal windows map to the same shard:

1. Documents are hash-partitioned into *blocks*. A window's *anchor* (its minimizer) is the
   smallest hash of its half-length substrings, so equal windows have equal anchors, and runs of
   consecutive windows share one.
2. Anchors are counted across the corpus. A suffix whose anchor occurs in no other document cannot
   be a duplicate and is not sorted. Other anchors are sharded by the position of their first
   occurrence, which keeps a copied passage together. The more frequent an anchor, the shorter the
   span that shares its shard; the windows of a hot anchor are sharded individually by content.
3. Each shard sorts the suffixes of its passages with the difference-cover algorithm and compares
   adjacent prefixes to find, for every window, the smallest id of the documents containing it.
4. The duplicate windows are shuffled back to their blocks, where they are removed.

Hashes are used only for sharding. Duplicates are confirmed on the bytes, so the result is exact.
Every step is deterministic, so Spark can retry any task, and the text is shuffled once.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.errors import ConfigError
from tablewright.llm.arrays import (
    lengths_to_bounds,
    change_mask,
    from_binary,
    odd_multipliers,
    row_indices,
    concat_ranges,
    release_memory,
    run_bounds,
    splitmix64,
    to_binary,
    to_lists,
    to_structs,
)
from tablewright.llm.frames import get_shuffle_partitions, unwrap_rows
from tablewright.llm.suffix_array import prefix_changes, suffix_array
from tablewright.sqltext import column

_MIN_BLOCK_BYTES = 4 << 20
_CORPUS_BYTES_PER_SHARD = 1 << 19
_BYTES_PER_ROW = 64
_STRIDE = 1 << 15

# Periodic text has a single anchor regardless of its length, so cap the windows per run.
_MAX_RUN_LENGTH = 256

# Anchors are tiered by occurrence count. Within a tier, anchors in one byte span share a shard.
_OCCURRENCE_THRESHOLDS = np.array([64, 1024])
_SPAN_BYTES = np.array([4096, 256, 16])
_HOT = -1

# Sentinel ``source`` for known duplicates; any other value is the position to copy the result from.
_REPEATED = -1

_ANCHORS_SCHEMA = "target long, origin long, key binary, start binary, occurrences binary, shared binary"
_ROUTES_SCHEMA = "target long, origin long, start binary, shard binary"
_MATCHES_SCHEMA = "block long, start long, windows long, source long"
_PASSAGES_SCHEMA = f"{_MATCHES_SCHEMA}, shard long, doc_id long, passage binary"
_RESULT_SCHEMA = (
    "n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
)


def find_repeats(
    docs_df: DataFrame, *, min_bytes: int = 50, hot_anchor: int = 16_384
) -> DataFrame:
    """Find all spans of at least ``min_bytes`` that also occur in a document with a smaller id.

    ``docs_df`` has ``doc_id`` and ``text``, which is treated as UTF-8. Matches never cross document
    boundaries and are evaluated against the original input. The result replaces ``text`` with these
    columns, overwriting any with the same names:

    * ``n_bytes``: the length of the text.
    * ``removed``: the maximal runs of duplicate bytes, each from ``start`` to ``end`` (exclusive).
    * ``kept``: the remaining bytes. A removal can split a character; see :func:`remove_repeats`.

    Null text is treated as empty, and long texts are searched in full. Null ids sort last. Rows
    with equal ids are all retained and are not deduplicated against each other, nor is a text
    against itself. Empty input returns no rows. An anchor is hot above ``hot_anchor`` occurrences,
    which affects only how work is distributed.
    """
    return _find_repeated_spans(docs_df, min_bytes, hot_anchor, whole_characters=False)


def remove_repeats(
    docs_df: DataFrame, *, min_bytes: int = 50, hot_anchor: int = 16_384
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from ``text``, keeping the same columns.

    A partially matched character is removed entirely. Documents that lose all of their text are
    dropped. Texts that were null or empty are unchanged.
    """
    other_cols = F.struct(*map(column, docs_df.drop("text").columns))
    wrapped_df = docs_df.select(
        "doc_id", "text", F.isnull("text").alias("absent"), other_cols.alias("row")
    )
    deduped_df = _find_repeated_spans(
        wrapped_df, min_bytes, hot_anchor, whole_characters=True
    )
    retained_df = deduped_df.filter((F.length("kept") > 0) | (F.col("n_bytes") == 0))
    text = F.when(~F.col("absent"), F.col("kept").cast("string"))
    return unwrap_rows(retained_df.withColumn("text", text), "text").select(
        *map(column, docs_df.columns)
    )


def _find_repeated_spans(
    docs_df: DataFrame, min_bytes: int, hot_anchor: int, whole_characters: bool
) -> DataFrame:
    if min_bytes < 2:
        raise ConfigError("a repeat has at least two bytes")
    data = F.coalesce("text", F.lit("")).cast("binary")
    total_bytes = docs_df.agg(F.sum(F.length(data) + _BYTES_PER_ROW)).first()[0] or 0
    # A hot key gets one row from every block. Scaling blocks with the square root of the corpus
    # size keeps both a block and the rows of such a key small: about 100 MB each for 100 TB.
    block_bytes = max(_MIN_BLOCK_BYTES, math.isqrt(2 * _BYTES_PER_ROW * total_bytes))
    num_blocks = max(get_shuffle_partitions(docs_df), total_bytes // block_bytes)
    num_shards = max(
        get_shuffle_partitions(docs_df), total_bytes // _CORPUS_BYTES_PER_SHARD
    )
    plan = _SearchConfig(
        min_bytes, num_blocks, num_shards, hot_anchor, whole_characters
    )

    blocks_df = docs_df.select(
        F.pmod(F.xxhash64("doc_id", data), F.lit(num_blocks)).alias("block"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc_id"),
        data.alias("data"),
        F.struct(*map(column, docs_df.drop("text").columns)).alias("row"),
    )
    result_schema = StructType(
        [blocks_df.schema["row"], *StructType.fromDDL(_RESULT_SCHEMA)]
    )

    def group_by_block() -> GroupedData:
        """Group by block. All three uses share one shuffle, but each needs its own column ids."""
        return blocks_df.toDF(*blocks_df.columns).groupBy("block")

    def cogroup_with_blocks(
        grouped: GroupedData, func: Callable, schema: StructType | str
    ) -> DataFrame:
        cogrouped = group_by_block().cogroup(grouped)
        return cogrouped.applyInArrow(
            lambda block, rows: func(plan, block, rows), schema
        )

    anchors_df = group_by_block().applyInArrow(
        lambda block: _emit_anchors(plan, block), _ANCHORS_SCHEMA
    )
    routes_df = anchors_df.groupBy("target").applyInArrow(
        lambda rows: _route_anchors(plan, rows), _ROUTES_SCHEMA
    )
    passages_df = cogroup_with_blocks(
        routes_df.groupBy("target"), _shard_passages, _PASSAGES_SCHEMA
    )
    matches_df = passages_df.groupBy("shard").applyInArrow(
        lambda rows: _find_shard_duplicates(plan, rows), _MATCHES_SCHEMA
    )
    result_df = cogroup_with_blocks(
        matches_df.groupBy("block"), _remove_repeated_spans, result_schema
    )
    return unwrap_rows(result_df, "n_bytes", "removed", "kept")


class _Block:
    """The concatenated texts of a block, in a layout that is independent of input row order."""

    def __init__(self, rows: pa.Table):
        release_memory()
        self.rows = rows.sort_by([("doc_id", "ascending"), ("data", "ascending")])
        self.number = rows["block"][0].as_py()
        self.data, self.bounds = from_binary(self.rows["data"], np.uint8)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def id_at(self, positions: np.ndarray) -> np.ndarray:
        return self.rows["doc_id"].to_numpy()[self.row_at(positions)]

    def anchor_runs(
        self, window_size: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor, start and length of each run of windows that share an anchor."""
        is_invalid = ~_valid_window_mask(self.bounds, window_size)
        keys = [np.zeros(0, np.uint64)]
        starts = [np.zeros(0, np.int64)]
        for offset in range(0, len(self.data) - window_size + 1, _STRIDE):
            anchors = _compute_anchors(
                self.data[offset : offset + _STRIDE + window_size - 1], window_size
            )
            anchors[is_invalid[offset : offset + len(anchors)]] = 0
            is_run_start = change_mask(anchors)
            is_run_start[::_MAX_RUN_LENGTH] = True
            run_starts = np.flatnonzero(is_run_start)
            keys.append(anchors[run_starts])
            starts.append(offset + run_starts)
        keys = np.concatenate(keys)
        starts = np.concatenate(starts)
        lengths = np.diff(starts, append=len(self.data) - window_size + 1)
        return splitmix64(keys[keys != 0]), starts[keys != 0], lengths[keys != 0]


class _Passages(NamedTuple):
    """Ordered runs of windows in a block, each with its start, window count and shard."""

    starts: np.ndarray
    windows: np.ndarray
    shards: np.ndarray


@dataclass(frozen=True)
class _SearchConfig:
    """Settings shared by all tasks of a search."""

    window: int
    blocks: int
    shards: int
    hot_anchor: int
    whole_characters: bool

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        return (splitmix64(keys) % self.shards).astype(np.int64)


def _emit_anchors(plan: _SearchConfig, rows: pa.Table) -> pa.Table:
    """Emit one record per distinct anchor in a block, keyed by the task that counts it."""
    block = _Block(rows)
    keys, starts, _ = block.anchor_runs(plan.window)
    order = np.argsort(keys)
    runs = run_bounds(change_mask(keys[order]))
    keys = keys[order[runs[:-1]]]
    doc_idx = block.row_at(starts)[order]
    return _pack_by_target(
        (keys >> 32).astype(np.int64) * plan.blocks >> 32,
        block.number,
        key=keys.astype(np.uint32),
        start=np.minimum.reduceat(starts[order], runs[:-1]).astype(np.uint32),
        occurrences=np.minimum(np.diff(runs), 0xFFFF).astype(np.uint16),
        shared=np.minimum.reduceat(doc_idx, runs[:-1])
        < np.maximum.reduceat(doc_idx, runs[:-1]),
    )


def _route_anchors(plan: _SearchConfig, rows: pa.Table) -> pa.Table:
    """Return each block's shard assignments for anchors that occur in multiple documents."""
    keys, bounds = from_binary(rows["key"], np.uint32)
    order = np.argsort(keys)
    runs = run_bounds(change_mask(keys[order]))
    blocks = np.repeat(rows["origin"].to_numpy(), np.diff(bounds))[order]
    starts = from_binary(rows["start"], np.uint32)[0][order]
    counts = from_binary(rows["occurrences"], np.uint16)[0][order]

    occurrences = np.add.reduceat(counts, runs[:-1], dtype=np.int64)
    first_position = np.minimum.reduceat(blocks << 32 | starts, runs[:-1])
    tier = np.searchsorted(_OCCURRENCE_THRESHOLDS, occurrences)
    shard_keys = first_position - first_position % _SPAN_BYTES[tier] + tier
    shards = np.where(occurrences > plan.hot_anchor, _HOT, plan.shard_of(shard_keys))

    run_idx = row_indices(runs)
    is_shared = (np.diff(runs) > 1)[run_idx] | from_binary(rows["shared"], bool)[0][
        order
    ]
    shards = shards[run_idx[is_shared]].astype(np.int32)
    return _pack_by_target(blocks[is_shared], 0, start=starts[is_shared], shard=shards)


def _shard_passages(plan: _SearchConfig, rows: pa.Table, routes: pa.Table) -> pa.Table:
    """Emit each distinct passage in a block with its shard and the id of its first document."""
    block = _Block(rows)
    passages, _, local_matches = _distinct(
        plan, block, _routed_passages(plan, block, routes)
    )
    passages, texts, split_matches = _distinct(
        plan, block, _split_hot_anchors(plan, block, passages)
    )
    passage_rows = (
        _matches_table(block.number, passages.starts, passages.windows, _REPEATED)
        .append_column("shard", [passages.shards])
        .append_column("doc_id", [block.id_at(passages.starts)])
        .append_column("passage", texts.cast(pa.binary()))
    )
    local_matches = pa.concat_tables([local_matches, split_matches])
    passthrough_shards = plan.shard_of(
        block.number << 32 | local_matches["start"].to_numpy() // _STRIDE
    )
    local_matches = local_matches.append_column("shard", [passthrough_shards])
    return pa.concat_tables([passage_rows, local_matches], promote_options="default")


def _routed_passages(plan: _SearchConfig, block: _Block, routes: pa.Table) -> _Passages:
    """Return candidate duplicate windows, merging adjacent ones on the same shard into passages."""
    keys, starts, window_counts = block.anchor_runs(plan.window)
    anchor_idx = np.unique(keys, return_inverse=True)[1]
    routed_anchors = anchor_idx[
        np.searchsorted(starts, from_binary(routes["start"], np.uint32)[0])
    ]
    shard_by_anchor = np.full(len(keys), plan.shards)
    shard_by_anchor[routed_anchors] = from_binary(routes["shard"], np.int32)[0]
    is_routed = shard_by_anchor[anchor_idx] < plan.shards
    starts = starts[is_routed]
    window_counts = window_counts[is_routed]
    shards = shard_by_anchor[anchor_idx[is_routed]]

    num_skipped = starts - lengths_to_bounds(window_counts)[:-1]
    run_starts = np.flatnonzero(change_mask(shards, num_skipped) | (shards == _HOT))
    return _Passages(
        starts[run_starts],
        np.add.reduceat(window_counts, run_starts),
        shards[run_starts],
    )


def _split_hot_anchors(
    plan: _SearchConfig, block: _Block, passages: _Passages
) -> _Passages:
    """Split hot-anchor passages into single windows, each sharded by a hash of all its bytes."""
    num_splits = np.where(passages.shards == _HOT, passages.windows, 1)
    starts = concat_ranges(passages.starts, num_splits)
    shards = np.repeat(passages.shards, num_splits)
    hot_starts = starts[shards == _HOT]
    factors = enumerate(odd_multipliers(plan.window))
    shards[shards == _HOT] = plan.shard_of(
        sum(block.data[hot_starts + i] * f for i, f in factors)
    )
    return _Passages(
        starts, np.repeat(passages.windows // num_splits, num_splits), shards
    )


def _distinct(
    plan: _SearchConfig, block: _Block, passages: _Passages
) -> tuple[_Passages, pa.Array, pa.Table]:
    """Deduplicate passages, returning first occurrences, their bytes, and matches for the rest.

    An occurrence in a later document is a known duplicate. One in the same document becomes a
    *back-reference*: it inherits the result of the previous occurrence.
    """
    starts, window_counts, _ = passages
    texts = _gather_slices(
        block.data, starts, window_counts + plan.window - 1
    ).dictionary_encode()
    codes = texts.indices.to_numpy()
    doc_ids = block.id_at(starts)
    first_idx = np.unique(codes, return_index=True)[1]

    is_later = doc_ids > doc_ids[first_idx[codes]]
    span_starts, span_ends = _merge_spans(
        starts[is_later], (starts + window_counts)[is_later]
    )
    duplicates = _matches_table(
        block.number, span_starts, span_ends - span_starts, _REPEATED
    )
    backrefs = _matches_table(
        block.number,
        *_duplicate_runs(starts[~is_later], window_counts[~is_later], codes[~is_later]),
    )
    distinct = _Passages(*(field[first_idx] for field in passages))
    return distinct, texts.dictionary, pa.concat_tables([duplicates, backrefs])


def _duplicate_runs(
    starts: np.ndarray, window_counts: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, window count and source of each run of passages with already seen codes.

    Adjacent passages at the same distance from their previous occurrences form one run, which may
    overlap its source. Periodic text of any length therefore needs only a few runs, even when it
    is split into single windows.
    """
    order = np.argsort(codes, kind="stable")
    distances = np.empty_like(starts)
    distances[order] = np.where(
        change_mask(codes[order]), 0, np.diff(starts[order], prepend=0)
    )
    starts, window_counts, distances = (
        field[distances > 0] for field in (starts, window_counts, distances)
    )
    run_starts = np.flatnonzero(
        change_mask(distances, starts - lengths_to_bounds(window_counts)[:-1])
    )
    return (
        starts[run_starts],
        np.add.reduceat(window_counts, run_starts),
        (starts - distances)[run_starts],
    )


def _find_shard_duplicates(plan: _SearchConfig, rows: pa.Table) -> pa.Table:
    """Find the runs of windows in a shard's passages that also occur in an earlier document."""
    local_matches = rows.filter(pc.is_null(rows["passage"])).select(range(4))
    rows = rows.filter(pc.is_valid(rows["passage"]))
    if not len(rows):
        return local_matches
    texts = rows["passage"].combine_chunks().dictionary_encode()
    codes = texts.indices.to_numpy()
    doc_ids = rows["doc_id"].to_numpy()
    data, bounds = from_binary(texts.dictionary, np.uint8)
    min_doc_ids = np.full(len(bounds) - 1, doc_ids.max())
    np.minimum.at(min_doc_ids, codes, doc_ids)
    min_doc_ids = np.repeat(min_doc_ids, np.diff(bounds))

    suffixes = suffix_array(data)
    suffixes = suffixes[_valid_window_mask(bounds, plan.window)[suffixes]]
    runs = run_bounds(prefix_changes(data, suffixes, plan.window))
    run_min_ids = np.minimum.reduceat(min_doc_ids[suffixes], runs[:-1])
    min_doc_ids[suffixes] = np.repeat(run_min_ids, np.diff(runs))

    window_counts = rows["windows"].to_numpy()
    row_idx = row_indices(lengths_to_bounds(window_counts))
    positions = concat_ranges(bounds[codes], window_counts)
    duplicates = np.flatnonzero(min_doc_ids[positions] < doc_ids[row_idx])
    runs = run_bounds(
        change_mask(row_idx[duplicates], duplicates - np.arange(len(duplicates)))
    )
    row_idx = row_idx[duplicates[runs[:-1]]]
    positions = positions[duplicates[runs[:-1]]]
    starts = rows["start"].to_numpy()[row_idx] + positions - bounds[codes[row_idx]]
    matches = _matches_table(
        rows["block"].to_numpy()[row_idx], starts, np.diff(runs), _REPEATED
    )
    return pa.concat_tables([matches, local_matches])


def _remove_repeated_spans(
    plan: _SearchConfig, rows: pa.Table, findings: pa.Table
) -> pa.Table:
    """Convert the duplicate windows of a block into removed spans and remaining bytes."""
    block = _Block(rows)
    findings = findings.sort_by("start")
    starts, window_counts, sources = (
        findings[n].to_numpy() for n in ("start", "windows", "source")
    )
    is_known = sources == _REPEATED
    is_duplicate = _covered(
        len(block.data), starts[is_known], (starts + window_counts)[is_known]
    )
    backrefs = concat_ranges(starts[~is_known], window_counts[~is_known])
    is_duplicate[backrefs] = is_duplicate[
        _resolve_original_windows(
            backrefs, concat_ranges(sources[~is_known], window_counts[~is_known])
        )
    ]

    edges = np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
    starts = edges[0::2]
    ends = edges[1::2] + plan.window - 1
    row_idx = block.row_at(starts)
    if plan.whole_characters:
        is_continuation_byte = np.append(block.data & 0xC0 == 0x80, False)
        is_continuation_byte[block.bounds] = False
        for _ in range(3):
            starts = starts - is_continuation_byte[starts]
            ends = ends + is_continuation_byte[ends]
    # Shift each text by one extra byte so that spans of adjacent texts do not merge.
    starts, ends = _merge_spans(starts + row_idx, ends + row_idx)
    shifted_bounds = block.bounds + np.arange(len(block.bounds))
    span_bounds = np.searchsorted(starts, shifted_bounds)
    row_idx = row_indices(span_bounds)
    kept_bytes = block.data[
        ~_covered(len(block.data), starts - row_idx, ends - row_idx)
    ]
    spans = to_structs(
        start=starts - shifted_bounds[row_idx], end=ends - shifted_bounds[row_idx]
    )
    return pa.table(
        {
            "row": block.rows["row"],
            "n_bytes": np.diff(block.bounds),
            "removed": to_lists(spans, span_bounds),
            "kept": to_binary(
                kept_bytes, block.bounds - lengths_to_bounds(ends - starts)[span_bounds]
            ),
        }
    )


def _resolve_original_windows(backrefs: np.ndarray, sources: np.ndarray) -> np.ndarray:
    """Resolve ascending back-references to their original windows by pointer jumping."""
    parents = np.searchsorted(backrefs, sources)
    roots = np.flatnonzero(backrefs[parents] != sources)
    parents[roots] = roots
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return sources[parents]


def _compute_anchors(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return each window's anchor, never 0. Rolling hashes and minima are computed by doubling."""
    ngram_size = window_size // 2
    hashes = data.astype(np.uint64)
    for shift, factor in zip(
        _doubling_steps(ngram_size), odd_multipliers(32), strict=False
    ):
        hashes = (hashes[:-shift] + hashes[shift:] * factor) * factor
    for shift in _doubling_steps(window_size - ngram_size + 1):
        hashes = np.minimum(hashes[:-shift], hashes[shift:])
    return hashes | np.uint64(1)


def _doubling_steps(length: int) -> list[int]:
    """Return the increments that grow a width from 1 to ``length``, at most doubling each time."""
    widths = [1 << power for power in range((length - 1).bit_length())]
    return [after - before for before, after in pairwise([*widths, length])]


def _valid_window_mask(bounds: np.ndarray, window_size: int) -> np.ndarray:
    """Return a mask of the positions where a full window fits before the end of the text."""
    return _covered(
        bounds[-1], bounds[:-1], np.maximum(bounds[:-1], bounds[1:] - window_size + 1)
    )


def _covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the positions covered by the given non-overlapping spans."""
    lengths = np.diff(np.sort(np.append(starts, ends)), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans. Starts and ends must both be ascending."""
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(ends[gaps], ends[-1:])


def _gather_slices(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Gather byte slices from ``data``, in batches to keep the index arrays small."""
    chunks = [pa.array([], pa.binary())]
    for lo, hi in pairwise(
        run_bounds(change_mask(lengths_to_bounds(sizes)[:-1] // _STRIDE))
    ):
        batch = slice(lo, hi)
        chunks.append(
            to_binary(
                data[concat_ranges(starts[batch], sizes[batch])],
                lengths_to_bounds(sizes[batch]),
            )
        )
    return pa.chunked_array(chunks).cast(pa.large_binary()).combine_chunks()


def _matches_table(
    block: np.ndarray | int,
    start: np.ndarray,
    window_counts: np.ndarray,
    source: np.ndarray | int,
) -> pa.Table:
    block, source = (np.full(len(start), value, np.int64) for value in (block, source))
    return pa.table(
        {"block": block, "start": start, "windows": window_counts, "source": source}
    )


def _pack_by_target(targets: np.ndarray, origin: int, **fields: np.ndarray) -> pa.Table:
    """Pack all records for each target into a single row to reduce per-row overhead."""
    order = np.argsort(targets, kind="stable")
    bounds = run_bounds(change_mask(targets[order]))
    key_cols = {
        "target": targets[order[bounds[:-1]]],
        "origin": np.full(len(bounds) - 1, origin),
    }
    return pa.table(
        key_cols
        | {name: to_binary(values[order], bounds) for name, values in fields.items()}
    )
