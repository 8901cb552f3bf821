"""Pack documents into training sequences using minimum bin slack.

A document is split only if it is longer than a sequence. The packing plan is computed from the
histogram of piece lengths, which has one entry per length regardless of corpus size. Each piece is
then assigned a slot in the plan by its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.errors import BadDataError, ConfigError
from tablewright.llm.arrays import (
    lengths_to_bounds,
    from_binary,
    row_indices,
    to_binary,
    to_lists,
    valid_text,
)
from tablewright.llm.frames import get_shuffle_partitions, unwrap_rows
from tablewright.llm.tokens import ID_TYPE, Encoder
from tablewright.session import report_frame
from tablewright.storage import checkpointed

_PIECE_SCHEMA = "start long, length long, doc_tokens long, ids binary"
_SLOTS_SCHEMA = "length long, first_rank long, each long, times long, first_sequence long, first_offset long"


def cut_into_pieces(
    docs_df: DataFrame, tokenizer_file: str, *, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize ``text``, append ``end_id`` and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``start`` (the token offset in the document), ``length``, ``doc_tokens``
    and ``ids`` (four little-endian bytes each). Every row is a document, even if its id is null or
    duplicated. Null or empty text yields one piece of just ``end_id``. Other columns are ignored.
    """
    if capacity < 1:
        raise ConfigError("a sequence holds at least one token")
    texts_df = docs_df.select("doc_id", valid_text("text").alias("text"))
    schema = StructType([texts_df.schema["doc_id"], *StructType.fromDDL(_PIECE_SCHEMA)])
    return texts_df.mapInArrow(
        partial(_encode_pieces, Encoder(tokenizer_file), end_id, capacity), schema
    )


def _encode_pieces(
    encoder: Encoder, end_id: int, capacity: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, (ids, bounds) in encoder.encode(batch["text"]):
            token_counts = np.diff(bounds) + 1
            piece_bounds = lengths_to_bounds(-(-token_counts // capacity))
            doc_idx = row_indices(piece_bounds)
            starts = (np.arange(len(doc_idx)) - piece_bounds[doc_idx]) * capacity
            lengths = np.minimum(token_counts[doc_idx] - starts, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows].take(doc_idx),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": token_counts[doc_idx],
                    "ids": to_binary(
                        np.insert(ids, bounds[1:], end_id), lengths_to_bounds(lengths)
                    ),
                }
            )


def pack(pieces_df: DataFrame, *, capacity: int = 2048) -> DataFrame:
    """Assign each piece a 0-based ``sequence_id`` and an ``offset`` within it, leaving no gaps.

    ``pieces_df`` has ``doc_id``, ``start`` and ``length``; it is evaluated once. Other columns are
    preserved unless they share a name with the two added columns. Pieces of equal length are
    assigned in hash order, so the result is deterministic. Duplicate rows each get a slot, and
    empty input returns no rows. A length that is null, below 1 or above ``capacity`` is an error.
    """
    sort_key = F.xxhash64("doc_id", "start")
    salted_df = checkpointed(
        pieces_df.select(
            F.col("length").cast("long").alias("length"),
            # Most pieces may share one length, so salt the ranking window to avoid skew.
            F.pmod(sort_key, F.lit(get_shuffle_partitions(pieces_df))).alias("part"),
            sort_key.alias("order"),
            F.struct("*").alias("row"),
        )
    )
    buckets_df = checkpointed(salted_df.groupBy("length", "part").count())
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(buckets_df.groupBy(valid_length).agg(F.sum("count")).collect())
    if None in histogram:
        raise BadDataError(
            f"{histogram[None]} pieces do not have 1 to {capacity} tokens"
        )
    slots_df = report_frame(
        pieces_df.sparkSession, _assign_slots(histogram, capacity), _SLOTS_SCHEMA
    )

    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("part"))
    buckets_df = buckets_df.select(
        "length", "part", (running_total - F.col("count")).alias("before")
    )
    local_rank = F.row_number().over(
        Window.partitionBy("length", "part").orderBy("order")
    )
    ranked_df = salted_df.join(buckets_df, ["length", "part"]).withColumn(
        "rank", F.col("before") + local_rank - 1
    )
    # Broadcast the plan: it has only a few rows per length, regardless of corpus size.
    assigned_df = (
        ranked_df.join(F.broadcast(slots_df), "length")
        .withColumn("turn", F.col("rank") - F.col("first_rank"))
        .filter("turn >= 0 AND turn < each * times")
        .withColumn("sequence_id", F.expr("first_sequence + turn % times"))
        .withColumn("offset", F.expr("first_offset + turn div times * length"))
    )
    return unwrap_rows(assigned_df, "sequence_id", "offset")


def assemble(packed_df: DataFrame, *, pad_id: int, capacity: int = 2048) -> DataFrame:
    """Return one row per sequence, with padded ``input_ids`` and ``pieces`` for attention masks."""
    piece_struct = F.struct("offset", "length", "doc_id", "start", "ids")
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = np.full(capacity, pad_id, ID_TYPE).tobytes()
    padded_ids = F.concat(concatenated_ids, F.lit(padding)).substr(1, len(padding))

    @F.arrow_udf("array<int>")
    def deserialize_ids(binary_ids: pa.Array) -> pa.Array:
        return to_lists(*from_binary(binary_ids, np.int32))

    return (
        packed_df.groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list(piece_struct)).alias("pieces"))
        .select(
            "sequence_id",
            deserialize_ids(padded_ids).alias("input_ids"),
            F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
                "pieces"
            ),
        )
    )


def solve_subset_sum(histogram: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the piece counts per length that fill ``capacity`` as closely as possible.

    Bit ``s`` of ``reachable`` is set if some subset of pieces sums to ``s``. Lengths are tried in
    ``histogram`` order, in groups of 1, 2, 4, ... pieces, stopping once an exact fit exists.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in histogram.items():
        remaining = min(count, capacity // length)
        group_size = 1
        while remaining:
            group_size = min(group_size, remaining)
            history.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & capacity_mask
            remaining = remaining - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break

    total = reachable.bit_length() - 1
    selected = Counter()
    for length, group_size, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns that cover a length histogram, each with its number of sequences.

    A pattern starts with the longest remaining piece and prefers long pieces, saving short ones
    for filling gaps. It is repeated until some length has fewer pieces left than the pattern
    needs, so the number of patterns depends on the capacity, not on the counts.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        pattern = solve_subset_sum(
            remaining | {longest: remaining[longest] - 1}, capacity - longest
        )
        pattern[longest] += 1
        num_sequences = min(
            remaining[length] // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            remaining[length] -= count * num_sequences
            if not remaining[length]:
                del remaining[length]
        yield pattern, num_sequences


def _assign_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield the range of piece ranks and their target slots for each length in each pattern."""
    next_rank, first_sequence = Counter(), 0
    for pattern, num_sequences in plan_sequences(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield length, next_rank[
                length
            ], count, num_sequences, first_sequence, offset
            next_rank[length] += count * num_sequences
            offset += count * length
        first_sequence += num_sequences
