"""Language identification with a string kernel.

The kernel counts the distinct character n-grams, up to a maximum length, that two texts share,
normalised so that self-similarity is 1. A one-vs-rest kernel ridge regression is fitted for each
language, using the Nystroem approximation over a small set of landmark texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.arrays import (
    Ragged,
    change_mask,
    chunk_slices,
    from_binary,
    odd_multipliers,
    row_indices,
    map_text_chunks,
    to_binary,
    to_structs,
)
from tablewright.llm.frames import sample_by_label, stored_steps, with_fields
from tablewright.llm.words import classify, code_points

UNDETERMINED = "und"

# N-grams are hashed to 20 bits. The high bits of a 32-bit key hold the text's index in its chunk.
_NGRAM_HASH_BITS = 20
_MIN_LANDMARKS_PER_LANGUAGE = 4
_TRAINING_TASKS = 16

# A score margin of 1, the gap between the 0/1 regression targets, maps to odds of e**12 to 1.
_SOFTMAX_SCALE = 12.0


def extract_ngram_sets(texts: pa.Array, longest: int) -> tuple[Ragged, np.ndarray]:
    """Return each text's distinct n-gram hashes and a mask of the texts that contain a letter.

    Case is ignored. ASCII digits and punctuation carry no language signal and count as spaces.
    """
    codepoints, offsets = code_points(texts, margin=longest)
    is_letter = classify(codepoints, np.strings.isalpha)
    symbols = np.where(is_letter | (codepoints > 127), codepoints, np.uint32(ord(" ")))
    row_prefixes = np.arange(len(texts) + 1, dtype=np.uint32) << _NGRAM_HASH_BITS
    key_prefixes = np.repeat(row_prefixes[:-1], np.diff(offsets))

    keys = np.empty((longest, len(key_prefixes)), np.uint32)
    hashes = np.uint32(0)
    for i, multiplier in enumerate(odd_multipliers(longest).astype(np.uint32)):
        hashes = (hashes + symbols[i : i + len(key_prefixes)]) * multiplier
        np.bitwise_or(key_prefixes, hashes >> (32 - _NGRAM_HASH_BITS), out=keys[i])
    keys = keys.ravel()
    keys.sort()
    keys = keys[change_mask(keys)]
    ngram_sets = keys & ((1 << _NGRAM_HASH_BITS) - 1), np.searchsorted(
        keys, row_prefixes
    )
    return ngram_sets, np.logical_or.reduceat(is_letter, offsets[:-1])


class Landmarks:
    """Landmark texts for the Nystroem approximation, stored as a bit matrix of n-gram presence."""

    def __init__(self, ngrams: np.ndarray, offsets: np.ndarray):
        vocabulary, ngram_ids = np.unique(ngrams, return_inverse=True)
        self.scale = np.diff(offsets) ** -0.5
        # Row 0 is reserved for out-of-vocabulary n-grams.
        self.row_of = np.zeros(1 << _NGRAM_HASH_BITS, np.int32)
        self.row_of[vocabulary] = np.arange(1, len(vocabulary) + 1)
        self.bits = np.zeros(
            (len(vocabulary) + 1, (len(self.scale) + 7) // 8), np.uint8
        )
        cols = row_indices(offsets)
        np.bitwise_or.at(
            self.bits, (ngram_ids + 1, cols // 8), (128 >> cols % 8).astype(np.uint8)
        )

    def presence(
        self, ngrams: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a binary text-by-n-gram matrix and the row in ``bits`` for each of its columns."""
        rows = self.row_of.take(ngrams)
        used = np.zeros(len(self.bits), bool)
        used[rows] = True
        matrix = np.zeros((len(offsets) - 1, used.sum()), np.float32)
        matrix[row_indices(offsets), (np.cumsum(used) - 1).take(rows)] = 1
        return matrix, np.flatnonzero(used)

    def kernel(self, ngrams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the kernel matrix between the texts and the landmarks."""
        matrix, rows = self.presence(ngrams, offsets)
        shared_counts = sum(
            matrix[:, span] @ block for span, block in self._blocks(rows)
        )
        return shared_counts * self.scale / np.sqrt(np.diff(offsets))[:, None]

    def per_gram(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert landmark coefficients to n-gram weights that produce the same scores."""
        scaled = coefficients * self.scale[:, None]
        return np.vstack(
            [block @ scaled for _, block in self._blocks(np.arange(len(self.bits)))]
        )

    def _blocks(
        self, rows: np.ndarray, size: int = 4096
    ) -> Iterator[tuple[slice, np.ndarray]]:
        for start in range(0, len(rows), size):
            span = slice(start, start + size)
            bits = np.unpackbits(self.bits[rows[span]], axis=1, count=len(self.scale))
            yield span, bits.astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier trained by :func:`fit_languages`."""

    languages: tuple[str, ...]
    longest: int
    landmarks: Landmarks | None = None
    weights: np.ndarray | None = None

    def prediction(self, text: Column | str = "text") -> Column:
        """Return a struct column of ``lang_pred`` and its confidence ``score``, from 0 to 1.

        Texts are never truncated. Null texts and texts without letters get ``und`` with score 0, as
        do all texts if the model has no languages. Ties go to the language that sorts first.
        """
        if not self.languages:
            return F.struct(
                F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
            )
        predict_fn = partial(
            _predict, self.landmarks, self.weights, self.languages, self.longest
        )
        return map_text_chunks(text, predict_fn, "lang_pred string, score double")

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``lang_pred`` and ``score`` on every row, including duplicates."""
        return with_fields(docs, self.prediction())

    def accepted(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to rows with a prediction score above ``min_score``, leaving them unchanged."""
        return docs.filter(self.prediction()["score"] > min_score)


def _predict(
    landmarks: Landmarks,
    weights: np.ndarray,
    languages: tuple,
    longest: int,
    texts: pa.Array,
) -> pa.Array:
    (ngrams, offsets), has_letter = extract_ngram_sets(texts, longest)
    matrix, rows = landmarks.presence(ngrams, offsets)
    raw_scores = matrix @ weights[rows] / np.sqrt(np.diff(offsets))[:, None]
    exp_scores = np.exp(
        _SOFTMAX_SCALE * (raw_scores - raw_scores.max(axis=1, keepdims=True))
    )
    label_indices = np.where(has_letter, raw_scores.argmax(axis=1), len(languages))
    return to_structs(
        lang_pred=pa.array([*languages, UNDETERMINED]).take(label_indices),
        score=np.round(has_letter / exp_scores.sum(axis=1), 6),
    )


def fit_languages(
    docs: DataFrame,
    *,
    max_examples: int = 16_000,
    landmarks: int = 256,
    longest: int = 4,
    ridge: float = 0.1,
) -> LanguageModel:
    """Train a classifier that predicts ``lang`` from ``text``.

    Training samples up to roughly ``max_examples`` rows, balanced across languages, and uses about
    ``landmarks`` of them as landmarks. Rows with no label or no letters are ignored, and duplicates
    count once. The normal equations are accumulated per partition, so the driver only collects the
    landmarks' n-grams and a few matrices of about ``landmarks`` by ``landmarks``.
    """
    labelled = docs.select(
        F.make_valid_utf8("text").alias("text"),
        F.col("lang").cast("string").alias("label"),
    )
    sample, _ = sample_by_label(labelled, "text", max_examples)
    with stored_steps(docs.sparkSession) as store:
        examples = store(sample.filter(F.col("text").rlike(r"\p{L}")))
        languages = tuple(sorted(examples.agg(F.collect_set("label")).first()[0]))
        if not languages:
            return LanguageModel(languages, longest)
        per_language = max(_MIN_LANDMARKS_PER_LANGUAGE, landmarks // len(languages))
        landmark_sets = _landmark_sets(examples, per_language, longest)
        basis = Landmarks(*landmark_sets)
        equations = partial(_normal_equations, basis, languages, longest)
        sums = (
            examples.repartition(_TRAINING_TASKS)
            .mapInArrow(equations, "sums binary")
            .toArrow()
        )

    num_landmarks = len(basis.scale)
    partial_sums = from_binary(sums["sums"], np.float64)[0].reshape(
        len(sums), num_landmarks, -1
    )
    gram, rhs = np.hsplit(partial_sums.sum(axis=0), [num_landmarks])
    coefficients = np.linalg.lstsq(
        gram + ridge * basis.kernel(*landmark_sets), rhs, 1e-10
    )[0]
    return LanguageModel(languages, longest, basis, basis.per_gram(coefficients))


def _landmark_sets(examples: DataFrame, per_language: int, longest: int) -> Ragged:
    rank = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("text")))
    ngrams = map_text_chunks(
        "text",
        lambda texts: to_binary(*extract_ngram_sets(texts, longest)[0]),
        "binary",
    )
    landmarks_df = examples.withColumn("place", rank).filter(
        F.col("place") <= per_language
    )
    ngram_sets = landmarks_df.select(ngrams.alias("grams")).toArrow().sort_by("grams")
    return from_binary(ngram_sets["grams"], np.uint32)


def _normal_equations(
    basis: Landmarks, languages: tuple, longest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Accumulate ``K'[K Y]`` over a partition, for kernel rows ``K`` and one-hot targets ``Y``."""
    sums = np.zeros((len(basis.scale), len(basis.scale) + len(languages)))
    for batch in batches:
        targets = np.equal.outer(batch["label"].to_pylist(), languages)
        for rows in chunk_slices(batch["text"]):
            kernel = basis.kernel(*extract_ngram_sets(batch["text"][rows], longest)[0])
            sums += kernel.T @ np.hstack([kernel, targets[rows]])
    yield pa.record_batch({"sums": [sums.tobytes()]})
