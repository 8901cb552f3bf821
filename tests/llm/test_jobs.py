"""Tests for the corpus jobs and pipeline on the raw tables."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablewright.llm import jobs
from tablewright.storage import materialize
from tests.llm.corpora import (
    replace_random_words,
    random_text,
    with_conflicting_columns,
)
from tests.llm.test_repeats import brute_force_repeats
from tests.support import assert_matches_sql, row_multiset

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.ngram_jaccard_join, jobs.NGRAM_JACCARD_JOIN_SQL),
        (jobs.warc_round_trip, jobs.WARC_ROUND_TRIP_SQL),
    ],
    ids=["jaccard", "warc"],
)
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_deduplicated_text_digests_match_brute_force(spark, data_dir):
    rows = (
        jobs.read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    assert row_multiset(jobs.suffix_array_dedup(spark, data_dir)) == row_multiset(
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in brute_force_repeats(rows, 50)
    )


def test_language_id_is_accurate_on_held_out_documents(spark, data_dir):
    docs_df = jobs.read_table(spark, data_dir, "documents")
    held_out_df = (
        jobs.language_id(spark, data_dir).filter("held_out").join(docs_df, "doc_id")
    )
    assert held_out_df.agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0] > 0.97


def test_each_stage_processes_previous_stage_output(spark, frame):
    passage = random_text(60, "passage")
    texts = {n: random_text(100, n) for n in range(30)} | {
        30: f"{random_text(90, 30)}. {passage}",
        31: f"{random_text(90, 31)}!{passage}",
        32: random_text(100, 0),
        33: replace_random_words(random_text(100, 1), 1, 1),
        34: None,
        35: "",
        36: "4 8 15 16",
        37: random_text(5000, "long"),
    }
    rows = [
        (n, texts[n], "north" if n else None, "a" if n < 9 else None, 0) for n in texts
    ]
    docs_df = with_conflicting_columns(
        frame(DOCUMENTS_SCHEMA, *rows, rows[2], (None, *rows[3][1:]))
    )
    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], "unused")))
    filtered, deduped, trimmed, mixed, packed = (
        result.collect() for result in results[1:]
    )

    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    assert {row.doc_id for row in filtered} == {None, *texts} - {34, 35, 36}
    assert sorted(row.doc_id for row in deduped) == [*range(32), 37]
    changed = {row.doc_id: row.text for row in trimmed if row.text != texts[row.doc_id]}
    assert changed == {31: f"{random_text(90, 31)}!"} and all(
        row.n_chars == len(row.text) for row in trimmed
    )
    copy_counts = Counter(row.doc_id for row in mixed)
    assert [copy_counts[n] for n in range(9)] == [3] * 9
    assert Counter(row.doc_id for row in packed if row.start == 0) == copy_counts


def test_pipeline_returns_no_rows_for_empty_input(spark, frame, tmp_path):
    frame(DOCUMENTS_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
