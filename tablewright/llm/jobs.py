"""Jobs that run each corpus operator on the raw tables with production settings.

Each job takes a Spark session and the directory containing the Parquet tables ``documents``,
``labels``, ``embeddings`` and ``pages``. Where the result can be expressed in SQL, a constant named
after the job holds the equivalent DuckDB query.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.errors import ConfigError
from tablewright.llm.jaccard import jaccard_join
from tablewright.llm.language import fit_languages
from tablewright.llm.licenses import scan_licenses
from tablewright.llm.mixing import plan_mix, word_count
from tablewright.llm.neighbours import build_index
from tablewright.llm.packing import cut_into_pieces, pack
from tablewright.llm.repeats import find_repeats
from tablewright.llm.toxicity import fit_toxicity
from tablewright.llm.warc import index_records, read_warc, write_warc
from tablewright.storage import checkpointed, shared_folder

# Mixing weights, assigned cyclically to the sources in code-point order.
SOURCE_WEIGHTS = (5, 2, 1)

TOKENIZER_NAME = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for documents in ``fold``. CRC32 makes the split reproducible anywhere."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces and add ``ids_crc32``, a checksum of each piece's ids."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ConfigError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_NAME}"
        )
    pieces = cut_into_pieces(
        docs, f"{tokenizer_dir}/{TOKENIZER_NAME}", end_id=END_OF_DOCUMENT
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates and count each document's matches (word 5-grams, Jaccard >= 0.8)."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


NGRAM_JACCARD_JOIN_SQL = r"""
WITH RECURSIVE words AS (
    SELECT DISTINCT doc_id, regexp_extract_all(lower(text), '[^\s\pZ\x0b\x1c-\x1f\x85]+') AS words
    FROM documents
), grams AS (
    SELECT DISTINCT doc_id, array_to_string(words[place : place + 4], ' ') AS gram
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 3, 2))) AS place FROM words)
    WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM grams
), links AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM sized a JOIN sized b ON a.gram = b.gram AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING jaccard >= 0.8
), reached AS (
    SELECT doc_id, doc_id AS other FROM words
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, class_id, count(other) AS n_links, max(jaccard) AS best_jaccard
FROM (SELECT doc_id, min(other) AS class_id FROM reached GROUP BY doc_id)
LEFT JOIN links USING (doc_id)
GROUP BY doc_id, class_id
"""


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th vector and report the measured recall."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % 100 == 0)
    index = build_index(vectors)
    tuning = index.tune(queries)
    neighbours = index.search(queries, probes=tuning.probes)
    return neighbours.withColumn("measured_recall", F.lit(tuning.recall))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_languages(docs.filter(~in_fold(2, 4)))
    with_holdout_flag = docs.select("doc_id", in_fold(2, 4).alias("held_out"), "text")
    return model.identify(with_holdout_flag).drop("text")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity and find toxic passages, holding out a fifth of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~in_fold(0, 5))
    )
    with_holdout_flag = docs.select("doc_id", in_fold(0, 5).alias("held_out"), "text")
    return model.score(with_holdout_flag).drop("text")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licences and the corresponding licence notices."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "licenses", "notices")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document stats on removing substrings of 50+ bytes found in earlier documents."""
    repeats = find_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return repeats.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack tokenized documents into 2048-token sequences and return each piece's position."""
    pieces = tokenize_with_checksums(read_table(spark, data_dir, "documents"))
    return pack(pieces.drop("ids")).select(*PIECE_COLUMNS)


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to sample per document for a weighted mix the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = checkpointed(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    plan = plan_mix(doc_sizes, SOURCE_WEIGHTS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in shared storage, then read back and index the records."""
    archive_dir = shared_folder(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    index = index_records(read_warc(spark, archive_dir))
    return index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


WARC_ROUND_TRIP_SQL = """
SELECT page_id, payload_bytes, payload_digest,
    if(payload_bytes >= 100 AND first < page_id, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', first, NULL) AS refers_to
FROM (
    SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
        min(page_id) OVER (PARTITION BY payload) AS first
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
"""
