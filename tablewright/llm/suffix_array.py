"""Suffix array construction with the DC3 algorithm (Kärkkäinen, Sanders and Burkhardt)."""

import numpy as np

from tablewright.llm.arrays import change_mask


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix start positions of a non-negative integer array, in lexicographic order."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.zeros(size + 3, np.int64)
    text[:size] = symbols
    text[:size] += 1
    alphabet_size = int(text.max()) + 1
    pairs = text[:-1] * alphabet_size + text[1:]
    if alphabet_size**2 * max(alphabet_size, size + 1) >= 1 << 63:
        pairs = np.unique(pairs, return_inverse=True)[1]

    # Sort and rank the triples at the sampled positions (1 and 2 mod 3). If ranks tie, recurse on
    # the string of ranks, whose suffix order matches that of the sampled suffixes. The 1 mod 3
    # positions may include the end of the text, so that their last triple is always padded.
    sampled = np.append(np.arange(1, size + 1, 3), np.arange(2, size, 3))
    triples = pairs[sampled] * alphabet_size + text[sampled + 2]
    order = _argsort(triples)
    is_new = change_mask(triples[order])
    if not is_new.all():
        triple_ranks = np.empty(len(sampled), np.int64)
        triple_ranks[order] = np.cumsum(is_new)
        order = suffix_array(triple_ranks)
    sampled = sampled[order]
    sampled = sampled[sampled < size]
    rank = np.zeros(size + 3, np.int64)
    rank[sampled] = np.arange(1, len(sampled) + 1)

    # After one or two symbols, any two suffixes both reach sampled positions with known ranks.
    def one_symbol_key(starts: np.ndarray) -> np.ndarray:
        return text[starts] * (size + 1) + rank[starts + 1]

    def two_symbol_key(starts: np.ndarray) -> np.ndarray:
        return pairs[starts] * (size + 1) + rank[starts + 2]

    unsampled = 3 * _argsort(one_symbol_key(np.arange(0, size, 3)))
    is_mod1 = sampled % 3 == 1
    merge_positions = (
        np.arange(len(unsampled))
        + np.searchsorted(one_symbol_key(sampled[is_mod1]), one_symbol_key(unsampled))
        + np.searchsorted(two_symbol_key(sampled[~is_mod1]), two_symbol_key(unsampled))
    )
    merged = np.full(size, -1)
    merged[merge_positions] = unsampled
    merged[merged < 0] = sampled
    return merged


def _argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort by packing indices into spare low bits, as a plain sort is several times faster."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        return np.argsort(keys)
    return np.sort(keys << index_bits | np.arange(len(keys))) & ((1 << index_bits) - 1)


def prefix_changes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the starts whose first ``length`` bytes differ from the previous start's."""
    width = 8 if length >= 8 else 1
    words = np.ndarray(len(data) - width + 1, f"u{width}", data, strides=(1,)).copy()
    differs = np.zeros(len(starts), bool)
    for offset in {*range(0, length - width, width), length - width}:
        differs |= change_mask(words[offset:].take(starts))
    return differs
