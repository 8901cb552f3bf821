"""Weighted source mixing by Sainte-Lague apportionment, using native Spark expressions.

The token budget is split into fixed-size blocks, which are allocated by highest quotient, first to
sources and then to each source's shards. Each shard treats its documents, in seeded order, as a
circular buffer and reads its quota of consecutive blocks from a seeded offset, wrapping around for
additional epochs. Sample counts for the tokens in a shard therefore differ by at most one, and at
most two of its documents are partially sampled.

Only the per-source table and each source's shard totals are ever gathered into a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tablewright.errors import ConfigError
from tablewright.llm.frames import unwrap_rows
from tablewright.operators.skew import skew_aware_join
from tablewright.sqltext import column
from tablewright.storage import checkpointed, materialize

Weights = Mapping[str | None, float] | Sequence[float]

# Block size is reduced until the smallest target spans this many blocks, to limit rounding error.
_MIN_BLOCKS_PER_SOURCE = 1000
_MIN_SHARD_DOCS = 256

# Each pass at least halves a shard's rounding error, provided it has enough short documents.
_ROUNDING_CORRECTION_PASSES = 2


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    num_words = F.regexp_count(column(text), F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(num_words, F.lit(0)).cast("long")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    size: Column | str = "size",
    volume: float = 1.0,
    max_epochs: int = 3,
    block_tokens: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Compute a per-document sampling plan for a mixture of ``volume`` times the corpus size.

    ``docs`` must have ``doc_id``, ``source`` and a token count, ``size``. ``weights`` is either a
    mapping from source to weight (0 for unlisted sources) or a sequence cycled over the sources in
    code-point order. Each target is capped at ``max_epochs`` times the source size, and the excess
    is redistributed to the other sources by weight. Adds or replaces these columns:

    * ``size``, ``source_size`` and ``target``, the target token count for the document's source.
    * ``taken``: tokens sampled from the document, including repeats; at most ``max_epochs * size``.
    * ``copies``: the repeat count when sampling whole documents. This is ``taken / size`` rounded,
      with a few documents adjusted by one copy to keep their source close to its target.

    A null source is treated as a separate source and sorts last. Null or negative sizes count as 0,
    and those documents are never sampled. Every row is a document, even with a null or duplicate
    id. Tied quotients go to the earlier source or shard. Empty input returns no rows. Results are
    deterministic regardless of input partitioning.
    """
    plan = _plan_mixture(docs, weights, size, volume, max_epochs, block_tokens, seed)
    return unwrap_rows(plan, "size", "source_size", "target", "taken", "copies")


def mix(
    docs: DataFrame,
    weights: Weights,
    *,
    size: Column | str = "size",
    volume: float = 1.0,
    max_epochs: int = 3,
    block_tokens: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return each row unchanged, repeated ``copies`` times as computed by :func:`plan_mix`."""
    plan = _plan_mixture(docs, weights, size, volume, max_epochs, block_tokens, seed)
    copies = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
    return unwrap_rows(plan.select("row", copies))


def _plan_mixture(
    docs: DataFrame,
    weights: Weights,
    size: Column | str,
    volume: float,
    max_epochs: int,
    block_tokens: int,
    seed: int,
) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0 or volume < 0 or min(max_epochs, block_tokens) < 1:
        raise ConfigError(
            "weights and volume are 0 or more; epochs and block tokens are 1 or more"
        )
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct(
        F.isnull("source").alias("last"), F.col("source").alias("name")
    )
    df = docs.select(
        source_key.alias("source"),
        F.greatest(column(size).cast("long"), F.lit(0)).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("order"),
        F.struct("*").alias("row"),
    )

    # Using the square root of a source's document count bounds both shard size and shard count.
    docs_per_shard = F.greatest(F.sqrt(F.count("*")), F.lit(_MIN_SHARD_DOCS))
    shard_counts = df.groupBy("source").agg(
        F.ceil(F.count("*") / docs_per_shard).alias("shards")
    )
    df = skew_aware_join(df, materialize(shard_counts), ["source"], "inner")
    df = df.withColumn("shard", F.pmod(F.xxhash64("order", "size"), "shards"))
    shards = checkpointed(
        df.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"))
    )

    sources = shards.groupBy("source").agg(F.sum("shard_size").alias("source_size"))
    targets = _compute_source_targets(
        sources.withColumn("weight", _weight(weights)), volume, max_epochs
    )
    quotas = materialize(
        _compute_shard_quotas(shards, targets, max_epochs, block_tokens)
    )
    return _with_copies(_select_blocks(df.join(quotas, ["source", "shard"]), seed))


def _weight(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        name = F.col("source.name")
        cases = (
            F.when(name.eqNullSafe(key), float(value)) for key, value in weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))
    source_index = F.row_number().over(Window.orderBy("source")) - 1
    return F.array(*(F.lit(float(value)) for value in weights))[
        source_index % len(weights)
    ]


def _compute_source_targets(
    sources: DataFrame, volume: float, max_epochs: int
) -> DataFrame:
    """Allocate the token budget by weight, subject to each source's cap (water-filling).

    Sources reach their caps in order of ``cap / weight``. Assuming that all earlier sources are
    capped gives each source a candidate level, in tokens per unit weight; the maximum is correct.
    """
    all_rows = Window.partitionBy()
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    by_cap_ratio = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "source")
    capped = F.sum(cap).over(by_cap_ratio) - cap
    uncapped_weight = (
        F.sum(weight).over(all_rows) - F.sum(weight).over(by_cap_ratio) + weight
    )
    level = F.try_divide(
        F.sum("source_size").over(all_rows) * volume - capped, uncapped_weight
    )
    levels = sources.withColumn("level", F.when(weight > 0, level).otherwise(0.0))
    target = F.least(cap, weight * F.max("level").over(all_rows))
    return levels.select("source", "source_size", target.alias("target"))


def _compute_shard_quotas(
    shards: DataFrame, targets: DataFrame, max_epochs: int, block_tokens: int
) -> DataFrame:
    """Assign each shard a ``quota`` of blocks, each ``block`` tokens long."""
    all_rows = Window.partitionBy()
    target = F.col("target")
    max_block = F.floor(
        F.min(F.when(target > 0, target)).over(all_rows) / _MIN_BLOCKS_PER_SOURCE
    )
    df = targets.withColumn(
        "block", F.greatest(F.least(max_block, F.lit(block_tokens)), F.lit(1))
    )
    df = df.withColumns(
        {
            "house": F.round(F.sum(target).over(all_rows) / F.col("block")).cast(
                "long"
            ),
            "most": F.expr(f"source_size * {max_epochs} div block"),
        }
    )
    by_source = apportion(df, party="source", votes="target").drop("house", "most")
    shards = shards.join(by_source.withColumnRenamed("seats", "house"), "source")
    shards = shards.withColumn("most", F.expr(f"shard_size * {max_epochs} div block"))
    by_shard = apportion(shards, party="shard", votes="shard_size", within=["source"])
    return by_shard.drop("house", "most").withColumnRenamed("seats", "quota")


def apportion(
    parties: DataFrame, *, party: str, votes: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``seats`` by allocating each group's total, ``house``, by highest ``votes / (2s - 1)``.

    With ``n`` parties, this equals rounding each party's share of some total within ``n / 2`` of
    ``house``. That bounds each allocation from below and above, so only a few quotients per party
    need ranking, regardless of the total. The ``most`` column caps each allocation. It should be at
    least the floor of the party's exact share, or seats may remain unallocated.
    """
    window = Window.partitionBy(*within)
    total = F.col("house")
    seat = F.col("_seat")
    min_seats = F.col("_sure")
    share = F.coalesce(F.try_divide(votes, F.sum(votes).over(window)), F.lit(0.0))
    margin = F.count("*").over(window) / 2
    bounds_df = parties.withColumns(
        {
            "_sure": F.least(
                "most", F.greatest(F.floor((total - margin) * share) - 1, F.lit(0))
            ),
            "_reach": F.least("most", F.ceil((total + margin) * share) + 1),
        }
    ).withColumn("_open", total - F.sum(min_seats).over(window))

    quotient = F.when(
        (seat > min_seats) & (F.col(votes) > 0), F.col(votes) / (2 * seat - 1)
    )
    rank = F.row_number().over(window.orderBy(quotient.desc_nulls_last(), party, seat))
    return (
        bounds_df.withColumn("_seat", F.explode(F.sequence(min_seats, "_reach")))
        .withColumn("_won", quotient.isNotNull() & (rank <= F.col("_open")))
        .groupBy(*parties.columns)
        .agg(F.max(F.when(F.col("_won"), seat).otherwise(min_seats)).alias("seats"))
    )


def _cumulative_shard_window(frame_end: int) -> WindowSpec:
    """Return a per-shard window in seeded order, from the first row to ``frame_end``."""
    window = Window.partitionBy("source", "shard").orderBy("order", "size")
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _select_blocks(df: DataFrame, seed: int) -> DataFrame:
    """Add ``taken``, the number of each document's tokens in its shard's selected blocks."""
    size = F.col("size")
    shard_size = F.col("ring")
    block_size = F.col("block")
    first_block = F.pmod(
        F.xxhash64(F.lit(seed), "source", "shard"), F.ceil(shard_size / block_size)
    )
    offsets_df = df.withColumn("ring", F.greatest("shard_size", F.lit(1))).withColumns(
        {
            "end": F.sum(size).over(_cumulative_shard_window(Window.currentRow)),
            "arc_start": first_block * block_size,
            "arc": F.expr("quota * block % ring"),
            "laps": F.expr("quota * block div ring"),
        }
    )

    def count_before(offset: Column) -> Column:
        """Count the tokens before ``offset`` that are sampled in the final, partial epoch."""
        start = F.col("arc_start")
        length = F.col("arc")
        zero = F.lit(0)
        wrapped = F.least(offset, F.greatest(start + length - shard_size, zero))
        return F.least(F.greatest(offset - start, zero), length) + wrapped

    sampled = (
        F.col("laps") * size
        + count_before(F.col("end"))
        - count_before(F.col("end") - size)
    )
    return offsets_df.withColumn("taken", sampled)


def _with_copies(df: DataFrame) -> DataFrame:
    """Add ``copies``: the shard's full epoch count, plus one for documents in its partial epoch.

    Partially sampled documents round down if the partial epoch covers less than half the shard, and
    up otherwise. This leaves the larger part of the shard available to correct the rounding error.
    """
    epochs = F.try_divide("taken", "size")
    round_down = 2 * F.col("arc") < F.col("ring")
    copies = F.when(round_down, F.floor(epochs)).otherwise(F.ceil(epochs))
    df = df.withColumn("copies", F.coalesce(copies, F.lit(0)))
    for _ in range(_ROUNDING_CORRECTION_PASSES):
        df = _correct_rounding(df)
    return df


def _correct_rounding(df: DataFrame) -> DataFrame:
    """Add or remove documents in the partial epoch to bring each shard closer to its token quota.

    Documents are chosen in seeded order from those no larger than the rounding error.
    """
    size = F.col("size")
    copies = F.col("copies")
    error = F.col("owed")
    shortfall = F.sum(F.col("taken") - copies * size).over(
        _cumulative_shard_window(Window.unboundedFollowing)
    )
    adjusted_copies = F.col("laps") + (error > 0).cast("long")
    eligible = (copies != adjusted_copies) & size.between(1, F.abs(error))
    running_tokens = F.sum(F.when(eligible, size)).over(
        _cumulative_shard_window(Window.currentRow)
    )
    reduces_error = eligible & (2 * running_tokens - size < 2 * F.abs(error))
    corrected_copies = F.when(reduces_error, adjusted_copies).otherwise(copies)
    return df.withColumn("owed", shortfall).withColumn("copies", corrected_copies)
