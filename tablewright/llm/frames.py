"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.errors import BadDataError
from tablewright.storage import materialize, scratch_folder

Store = Callable[[DataFrame], DataFrame]

MAX_LABELS = 512

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes DataFrames in shared storage until the context exits.

    Later steps read the files, so losing an executor recomputes at most part of one step. Shuffle
    files are cleaned up after each step, so a job only needs enough disk for its largest step.
    """
    with scratch_folder(spark) as scratch_dir:

        def store(df: DataFrame) -> DataFrame:
            previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF, None)
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting or "true")
            try:
                return materialize(df, scratch_dir)
            finally:
                if previous_setting is None:
                    spark.conf.unset(_SHUFFLE_CLEANUP_CONF)

        yield store


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def draw(*keys: Column | str) -> Column:
    """Hash ``keys`` to a pseudorandom number in [0, 1) that is stable across task retries."""
    return F.pmod(F.xxhash64(F.lit("draw"), *keys), F.lit(1 << 52)) / (1 << 52)


def sample_by_label(df: DataFrame, key: str, size: int) -> tuple[DataFrame, dict]:
    """Return a stratified sample of up to about ``size`` distinct rows, balanced by ``label``.

    Also returns the sampling fraction for each label. Rows with a null label are excluded.
    """
    df = df.filter(F.col("label").isNotNull())
    counts = sorted(df.groupBy("label").count().take(MAX_LABELS + 1))
    if len(counts) > MAX_LABELS:
        raise BadDataError(f"a classifier can learn {MAX_LABELS} labels at most")
    fractions = {label: min(1.0, size / len(counts) / count) for label, count in counts}
    if not fractions:
        return df, fractions
    fraction_map = F.create_map(
        *(F.lit(item) for entry in fractions.items() for item in entry)
    )
    return df.filter(draw(key) < fraction_map[F.col("label")]).distinct(), fractions


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing columns with the same names."""
    temp_col = "_" * (1 + max(map(len, df.columns)))
    with_struct = df.withColumn(temp_col, struct_col)
    names = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {name: F.col(temp_col)[name] for name in names}
    ).drop(temp_col)


def unwrap_rows(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the original columns nested in the ``row`` struct, followed by ``extra_cols``.

    Extra columns replace original columns with the same names.
    """
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(*(F.col("row")[name].alias(name) for name in names), *extra_cols)
