"""Vectorized tokenization and 64-bit hashing of words and word n-grams."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewright.llm.arrays import (
    Ragged,
    lengths_to_bounds,
    change_mask,
    odd_multipliers,
    row_indices,
    splitmix64,
)

CharacterPredicate = Callable[[np.ndarray], np.ndarray]

_LETTER_BASE, WORD_BASE = odd_multipliers(2)


def code_points(texts: pa.Array, margin: int = 1) -> Ragged:
    """Return lowercase code points, with ``margin`` spaces before each text and after the last."""
    lowered = pc.utf8_lower(texts).to_pylist()
    joined = (" " * margin).join(["", *lowered, ""])
    bounds = lengths_to_bounds([margin + len(text) for text in lowered])
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), bounds


def classify(points: np.ndarray, predicate: CharacterPredicate) -> np.ndarray:
    """Apply a predicate such as ``np.strings.isalpha`` to code points using a lookup table."""
    return predicate(np.arange(points.max() + 1, dtype=np.uint32).view("U1")).take(
        points
    )


def is_not_space(characters: np.ndarray) -> np.ndarray:
    """Return a mask of non-whitespace characters, for whitespace tokenization."""
    return ~np.strings.isspace(characters)


class Words:
    """Ordered, case-insensitive tokens of a batch of texts: runs matching ``is_word_char``.

    ``starts`` and ``ends`` are code point offsets within each text.
    """

    def __init__(
        self, texts: pa.Array, is_word_char: CharacterPredicate = np.strings.isalnum
    ):
        points, text_bounds = code_points(texts)
        word_mask = classify(points, is_word_char)
        edges = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
        self._places = edges[0::2]
        self.lengths = edges[1::2] - edges[0::2]
        self._powers = np.cumprod(np.broadcast_to(_LETTER_BASE, len(points)))
        self._sums = np.cumsum(self._powers * points)

        self.bounds = np.searchsorted(self._places, text_bounds)
        self.starts = self._places - np.repeat(
            text_bounds[:-1] + 1, np.diff(self.bounds)
        )
        self.ends = self.starts + self.lengths
        self.hashes = self.stems(slice(None), self.lengths)

    def stems(
        self, word_indices: np.ndarray | slice, length: np.ndarray | int
    ) -> np.ndarray:
        """Hash the first ``length`` characters of selected words, which must not be shorter."""
        # Rescale the polynomial hash so it is independent of the word's position.
        offsets = self._places[word_indices]
        rescale = np.uint64(pow(int(_LETTER_BASE), -len(self._powers), 1 << 64))
        sums = self._sums[offsets + length - 1] - self._sums[offsets - 1]
        return splitmix64(sums * self._powers[-offsets] * rescale)


def sorted_sets(values: np.ndarray, row_ids: np.ndarray, num_rows: int) -> Ragged:
    """Sort and deduplicate the values in each row. ``row_ids`` must be in ascending order."""
    values = values.copy()
    row_range = np.arange(num_rows + 1)
    for start, end in pairwise(np.searchsorted(row_ids, row_range).tolist()):
        values[start:end].sort()
    distinct_mask = change_mask(values, row_ids)
    return values[distinct_mask], np.searchsorted(row_ids[distinct_mask], row_range)


def ngram_sets(texts: pa.Array, n: int) -> Ragged:
    """Return distinct word n-gram hashes per text. A text under ``n`` words forms one n-gram."""
    words = Words(texts, is_not_space)
    row_ids = row_indices(words.bounds)
    words_left = words.bounds[row_ids + 1] - np.arange(len(row_ids))
    padded = np.append(words.hashes, np.zeros(n, np.uint64))
    ngrams = words.hashes
    for offset in range(1, n):
        ngrams = ngrams * WORD_BASE + padded[offset : offset + len(row_ids)] * (
            words_left > offset
        )
    valid_mask = (words_left >= n) | change_mask(row_ids)
    return sorted_sets(splitmix64(ngrams[valid_mask]), row_ids[valid_mask], len(texts))
