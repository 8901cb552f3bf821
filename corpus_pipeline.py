"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the raw table directory. All
stages except the last preserve their input columns.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import (
    drop_near_duplicates,
    fit_languages,
    mix,
    pack,
    remove_repeats,
    word_count,
)
from tablewright.llm.frames import stored_steps
from tablewright.llm.jobs import (
    PIECE_COLUMNS,
    SOURCE_WEIGHTS,
    tokenize_with_checksums,
    read_table,
)
from tablewright.session import get_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop documents in unknown languages.

    Texts that are null or have no letters are dropped. A null ``lang`` alone does not exclude a
    document, but if no document is labelled, no language is known and the result is empty.
    Retained rows are unchanged, and duplicates are preserved.
    """
    return fit_languages(docs).accepted(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Texts without words are never treated as duplicates. Rows are also deduplicated by id, and rows
    with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 50-byte substring that also occurs in a document with a smaller id.

    ``n_chars`` is recomputed. Documents whose entire text is removed are dropped; texts that were
    already null or empty are kept.
    """
    return remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents up to three times each to match each source's target share of words.

    A null source is treated as a separate source. Documents without words are excluded.
    """
    return mix(docs, SOURCE_WEIGHTS, size=word_count("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the pieces into 2048-token sequences.

    Returns one row per piece with its position and token ``ids``, from which ``assemble`` builds
    padded sequences. A null or empty text produces only the end-of-document token.
    """
    return pack(tokenize_with_checksums(docs)).select(*PIECE_COLUMNS, "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing intermediate Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    with stored_steps(spark) as materialize:
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        # Packing checkpoints its pieces, so its result survives cleanup of the intermediate files.
        return STAGES[-1][1](spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    parser.add_argument(
        "--cores", type=int, help="run on this machine instead of a cluster"
    )
    arguments = parser.parse_args()
    run(get_session(arguments.cores), arguments.tables).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
