"""Detect toxic passages as maximal scoring segments of word scores.

A word's score is the toxic-versus-clean log-odds, under a Dirichlet prior, of the word or its most
discriminative stem (Monroe, Colaresi and Quinn). One linear scan finds all maximal segments of a
text (Ruzzo and Tompa). In clean text the top segment scores follow an extreme value distribution
(Karlin and Altschul), which gives a segment's E-value: the number of segments scoring at least as
high that are expected by chance in a text of that length. The surprise (negative log E-value) of
all significant segments is summed and calibrated to a probability.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.errors import ConfigError
from tablewright.llm.arrays import (
    chunk_slices,
    row_indices,
    map_text_chunks,
    splitmix64,
    to_lists,
    to_structs,
)
from tablewright.llm.frames import sample_by_label, stored_steps, unwrap_rows
from tablewright.llm.jaccard import Banding
from tablewright.llm.words import Words, ngram_sets

# A word's forms are the word itself and its stems of these lengths, which its inflections share.
_STEM_LENGTHS = range(3, 11)

# Cap the occurrences of a form counted per text, so that a long text cannot dominate.
_MAX_OCCURRENCES_PER_TEXT = 4

# Examples that match on any of these MinHashes are treated as near-duplicates.
_DEDUP_BANDING = Banding(bands=3, rows=1)

_SEGMENT_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)
_SCAN_SCHEMA = (
    "n_words long, segments array<struct<start: long, end: long, score: double>>"
)

# Score of one pseudo-segment added to the clean examples, in case they contain no segments.
_PRIOR_SEGMENT_SCORE = 0.25
_NEWTON_STEPS = 50


class Segment(NamedTuple):
    """The items from ``first`` to ``last``, with the cumulative score before and after them."""

    first: int
    last: int
    low: float
    high: float


def maximal_segments(cumulative_scores: Iterable[tuple[float, float]]) -> list[Segment]:
    """Find all maximal segments, given the cumulative score before and after each positive item.

    Each segment stores a pointer to the nearest one on its left that starts lower, so the search
    for a segment to merge with never skips the same one twice, and the scan runs in linear time.
    """
    segments, prev_lower = [], []
    for index, (low, high) in enumerate(cumulative_scores):
        first, left = index, len(segments) - 1
        while True:
            while left >= 0 and segments[left].low >= low:
                left = prev_lower[left]
            if left < 0 or segments[left].high >= high:
                break
            first = segments[left].first
            low = segments[left].low
            next_left = prev_lower[left]
            del segments[left:], prev_lower[left:]
            left = next_left
        segments.append(Segment(first, index, low, high))
        prev_lower.append(left)
    return segments


class WordScoringRule(NamedTuple):
    """Parameters for converting occurrence counts to scores; see :func:`fit_toxicity`."""

    toxic_prior: float
    clean_prior: float
    caution: float
    margin: float
    gap_cost: float

    def score[Counts](
        self, toxic: Counts, clean: Counts, log: Callable = np.log
    ) -> Counts:
        """Return the log-odds lower confidence bound minus the margin, for arrays or columns."""
        toxic = toxic + self.toxic_prior
        clean = clean + self.clean_prior
        log_odds = log(toxic / self.toxic_prior) - log(clean / self.clean_prior)
        return log_odds - self.caution * (1 / toxic + 1 / clean) ** 0.5 - self.margin


class BackgroundModel(NamedTuple):
    """Clean text has ``rate * exp(-decay * s)`` segments per word that score ``s`` or more."""

    rate: float
    decay: float


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier fitted by :func:`fit_toxicity`."""

    lexicon: pa.Table
    rule: WordScoringRule
    chance: BackgroundModel
    significance: float
    slope: float
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Score every row, including duplicates, using only its full ``text``.

        Adds these columns, replacing any existing columns with the same names:

        * ``score``: the probability that the text is toxic; ``predicted``: 1 if >= 0.5, else 0.
        * ``passages``: each significant segment, with ``start`` and ``end`` in code points, its
          ``score``, and its ``surprise`` (negative log E-value).

        A null or empty text has no passages, so it scores the same as any other text without them.
        If extending a segment would only tie its score, the shorter segment is reported.
        """
        scan = _scan_column(self.lexicon, self.rule)
        scanned = docs.select(F.struct("*").alias("row"), scan.alias("scan"))
        logit = self.slope * _evidence_score(F.col("passages")) + self.intercept
        scored = (
            scanned.withColumn(
                "passages", _significant_segments(self.chance, self.significance)
            )
            .withColumn("score", F.round(1 / (1 + F.exp(-logit)), 9))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
        )
        return unwrap_rows(scored, "score", "predicted", "passages")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 16_000,
    max_forms: int = 100_000,
    prior: float = 3.0,
    caution: float = 2.5,
    margin: float = 0.4,
    gap_cost: float = 0.02,
    significance: float = 0.1,
) -> ToxicityModel:
    """Fit a model on the ``text`` of ``docs`` whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Training uses a sample of up to about ``max_examples`` labelled documents, half per class, and
    keeps the ``max_forms`` most discriminative words and stems. The Dirichlet prior gives each form
    ``prior`` pseudo-counts that favour neither class. The log-odds are reduced by ``caution``
    standard errors, and by a ``margin`` for topic and language differences between the classes. A
    word scores the result if it is positive, and is otherwise penalized by ``gap_cost``. A passage
    is significant if its E-value is below ``significance``.

    Null labels, null ids and texts without words are ignored. An id with conflicting labels is
    treated as toxic. Duplicates count once. Without toxic examples, no text is predicted toxic.
    """
    if min(prior, gap_cost, significance) <= 0:
        raise ConfigError(
            "the prior, the gap cost and the significance must be positive"
        )
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("label")
    )
    sample, fractions = sample_by_label(doc_labels, "doc_id", max_examples)
    with stored_steps(docs.sparkSession) as store:
        texts = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
        examples = store(
            _drop_near_duplicates(texts.join(F.broadcast(sample), "doc_id"))
        )
        occurrences = examples.mapInArrow(
            _count_occurrences, "form long, toxic long, clean long"
        )
        totals = (F.sum(label).alias(label) for label in ("toxic", "clean"))
        counts = store(occurrences.groupBy("form").agg(*totals))

        sizes = [
            (size or 0) + 1
            for size in counts.agg(F.sum("toxic"), F.sum("clean")).first()
        ]
        rule = WordScoringRule(
            *(prior * size / sum(sizes) for size in sizes), caution, margin, gap_cost
        )
        min_clean_count = F.greatest(
            F.col("clean") - _MAX_OCCURRENCES_PER_TEXT, F.lit(0)
        )
        max_score = rule.score(F.col("toxic"), min_clean_count, F.log)
        ranked_forms = counts.filter(max_score > 0).orderBy(max_score.desc(), "form")
        lexicon = ranked_forms.limit(max_forms).toArrow().combine_chunks()

        clean, toxic = (
            examples.filter(cond).select(
                "label", _scan_column(lexicon, rule, label).alias("scan")
            )
            for cond, label in (("NOT label", "clean"), ("label", "toxic"))
        )
        scans = store(clean.unionByName(toxic))
        background = _fit_background_model(scans.filter("NOT label"))
        evidence = _evidence_score(
            _significant_segments(background, significance)
        ).alias("evidence")
        observed = scans.select("label", evidence).toArrow()
    return ToxicityModel(
        lexicon, rule, background, significance, *_calibrate(observed, fractions)
    )


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Drop near-duplicate examples, which would otherwise inflate the scores of harmless words."""

    def compute_minhashes(texts: pa.Array) -> pa.Array:
        hashes, bounds = _DEDUP_BANDING.band_hashes(*ngram_sets(texts, 5))
        return to_lists(hashes.view(np.int64), bounds)

    df = examples.withColumn(
        "hashes", map_text_chunks("text", compute_minhashes, "array<long>")
    )
    for band in range(_DEDUP_BANDING.bands):
        first = F.min(F.struct("text", "hashes")).alias("first")
        df = (
            df.groupBy("label", F.get("hashes", band))
            .agg(first)
            .select("label", "first.*")
        )
    return df.filter(F.size("hashes") > 0).drop("hashes")


def _hash_word_forms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all word forms, and the index of the word each one belongs to."""
    stemmable = [np.flatnonzero(words.lengths >= length) for length in _STEM_LENGTHS]
    forms = np.concatenate([~words.hashes, *map(words.stems, stemmable, _STEM_LENGTHS)])
    return forms.view(np.int64), np.concatenate(
        [np.arange(len(words.hashes)), *stemmable]
    )


def _capped_occurrences(
    forms: np.ndarray, texts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each occurrence's capped per-text count, and each (form, text) pair's first index."""
    pair_keys = forms + splitmix64(texts).view(np.int64)
    _, first_idx, inverse, counts = np.unique_all(pair_keys)
    return np.minimum(counts, _MAX_OCCURRENCES_PER_TEXT)[inverse], first_idx


def _count_occurrences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in chunk_slices(batch["text"]):
            words = Words(batch["text"][rows])
            forms, word_idx = _hash_word_forms(words)
            text_idx = row_indices(words.bounds)[word_idx]
            counts, first_idx = _capped_occurrences(forms, text_idx)
            toxic = (
                counts * batch["label"][rows].to_numpy(zero_copy_only=False)[text_idx]
            )
            columns = {"form": forms, "toxic": toxic, "clean": counts - toxic}
            yield pa.record_batch(columns).take(first_idx)


def _scan_column(
    lexicon: pa.Table, rule: WordScoringRule, counted_as: str | None = None
) -> Column:
    """Return the word count and segments of ``text``, scoring training examples leave-one-out."""
    return map_text_chunks(
        "text", partial(_scan_texts, lexicon, rule, counted_as), _SCAN_SCHEMA
    )


def _word_scores(
    lexicon: pa.Table, rule: WordScoringRule, counted_as: str | None, words: Words
) -> np.ndarray:
    """Return the highest score among each word's forms, or 0 if none is positive."""
    forms, word_idx = _hash_word_forms(words)
    lex_idx = pc.index_in(forms, lexicon["form"]).fill_null(-1).to_numpy()
    forms, word_idx, lex_idx = (
        forms[lex_idx >= 0],
        word_idx[lex_idx >= 0],
        lex_idx[lex_idx >= 0],
    )
    counts = {label: lexicon[label].to_numpy()[lex_idx] for label in ("toxic", "clean")}
    if counted_as:
        counts[counted_as] -= _capped_occurrences(
            forms, row_indices(words.bounds)[word_idx]
        )[0]
    scores = np.zeros(len(words.hashes))
    np.maximum.at(scores, word_idx, rule.score(**counts))
    return scores


def _scan_texts(
    lexicon: pa.Table, rule: WordScoringRule, counted_as: str | None, texts: pa.Array
) -> pa.Array:
    words = Words(texts)
    scores = _word_scores(lexicon, rule, counted_as, words)
    all_hits, spans = np.flatnonzero(scores), []
    for first, last in pairwise(np.searchsorted(all_hits, words.bounds).tolist()):
        hits = all_hits[first:last]
        totals = np.cumsum(scores[hits]) - rule.gap_cost * (
            hits - hits[:1] - np.arange(len(hits))
        )
        starts, ends = words.starts[hits].tolist(), words.ends[hits].tolist()
        cumulative_scores = zip(
            (totals - scores[hits]).tolist(), totals.tolist(), strict=True
        )
        segments = maximal_segments(cumulative_scores)
        spans.append(
            [(starts[s.first], ends[s.last], s.high - s.low) for s in segments]
        )
    return to_structs(
        n_words=np.diff(words.bounds), segments=pa.array(spans, pa.list_(_SEGMENT_TYPE))
    )


def _fit_background_model(clean_scans: DataFrame) -> BackgroundModel:
    """Estimate the segment rate and exponential tail of clean texts by maximum likelihood."""
    total_score = F.aggregate("scan.segments.score", F.lit(0.0), lambda acc, x: acc + x)
    sums = F.sum("scan.n_words"), F.sum(F.size("scan.segments")), F.sum(total_score)
    n_words, n_segments, score_sum = (
        total or 0 for total in clean_scans.agg(*sums).first()
    )
    n_segments = n_segments + 1
    score_sum = score_sum + _PRIOR_SEGMENT_SCORE
    return BackgroundModel(
        rate=n_segments / (n_words + 1), decay=n_segments / score_sum
    )


def _significant_segments(background: BackgroundModel, significance: float) -> Column:
    """Return the significant segments in ``scan``. Every text counts as at least one trial."""
    log_trials = F.log1p(background.rate * F.col("scan.n_words"))
    scored = F.transform(
        "scan.segments",
        lambda s: s.withField("surprise", background.decay * s["score"] - log_trials),
    )
    return F.filter(scored, lambda s: s["surprise"] > -np.log(min(significance, 1.0)))


def _evidence_score(passages: Column) -> Column:
    return F.log1p(
        F.aggregate(passages, F.lit(0.0), lambda acc, x: acc + x["surprise"])
    )


def _calibrate(observed: pa.Table, fractions: dict) -> tuple[float, float]:
    """Fit the slope and intercept of a logistic regression of labels on evidence (Platt scaling).

    Examples are weighted by inverse sampling fraction to restore the original class distribution.
    """
    labels = np.array(observed["label"].to_pylist(), bool)
    if not labels.any():
        return 0.0, -float(np.log(len(labels) + 2))
    inputs = np.column_stack([observed["evidence"].to_numpy(), np.ones(len(labels))])
    weights = 1 / np.where(labels, fractions[True], fractions.get(False, 1.0))
    targets = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(inputs @ coefs / 2)) / 2
        hessian = inputs.T * (weights * probs * (1 - probs)) @ inputs + 0.01 * np.eye(2)
        coefs += np.clip(
            np.linalg.solve(hessian, inputs.T @ (weights * (targets - probs))), -4, 4
        )
    return float(coefs[0]), float(coefs[1])
