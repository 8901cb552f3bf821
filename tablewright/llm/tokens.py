"""Encode full texts as token ids, using a tokenizer file from the ``tokenizers`` library.

If a tokenizer drops whitespace and marks word ends, a text's ids are the concatenation of its
words' ids, so each distinct word in a batch is encoded only once. Most words are plain: Latin
letters with optional trailing punctuation. Their letters go directly to the tokenizer's model,
bypassing the expensive normalizer and pre-tokenizer. This fast path is used only if it matches the
full tokenizer's output on a probe text.
"""

import os
import string
from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from tablewright.llm.arrays import (
    Ragged,
    lengths_to_bounds,
    chunk_slices,
    concat_ranges,
    release_memory,
)

ID_TYPE = np.dtype("<u4")

_WORDS_PER_CALL = 256

# ASCII and Latin-1 letters. Each is normalized independently of the letter that follows it.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PROBE_TEXT = f" One  word,\tit's\n\n2 McDonald...\r\n\x0b?!\x0c {_LETTERS}{string.punctuation} x2 end "


class Encoder:
    """A tokenizer that is read on the driver and serialized to tasks. Adds no special tokens."""

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, Ragged]]:
        """Yield the row slice and token ids for each consecutive chunk of texts."""
        if self._goes_by_words:
            return self._by_words(texts)
        return (
            (rows, self._whole(texts[rows].to_pylist())) for rows in chunk_slices(texts)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark allocates one core per task, so the tokenizer should not start its own threads.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _goes_by_words(self) -> bool:
        tokenizer = self._tokenizer
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        if not suffix or None in (tokenizer.normalizer, tokenizer.pre_tokenizer):
            return False
        added = tokenizer.get_added_tokens_decoder().values()
        if any(
            not token.content.lstrip(_LETTERS).strip(string.punctuation)
            for token in added
        ):
            return False
        _, (ids, _) = next(self._by_words(pa.array([_PROBE_TEXT])))
        return np.array_equal(ids, self._whole([_PROBE_TEXT])[0])

    def _whole(self, texts: list[str]) -> Ragged:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.array(
            [token_id for encoding in encodings for token_id in encoding.ids], ID_TYPE
        )
        return ids, lengths_to_bounds([len(encoding) for encoding in encodings])

    @cached_property
    def _bare_model(self) -> tuple[Tokenizer, dict[int, str], np.ndarray]:
        """A model-only tokenizer, its letter translation table, and a mask of end-of-word ids."""
        full = self._tokenizer
        model_only = Tokenizer(full.model)
        model_only.pre_tokenizer = WhitespaceSplit()
        split = full.pre_tokenizer.pre_tokenize_str
        normalize = full.normalizer.normalize_str
        char_map = {ord(letter): split(normalize(letter))[0][0] for letter in _LETTERS}
        suffix = full.model.end_of_word_suffix
        is_word_end = np.zeros(full.get_vocab_size(), bool)
        is_word_end[
            [i for token, i in full.get_vocab().items() if token.endswith(suffix)]
        ] = True
        return model_only, char_map, is_word_end

    def _plain(self, words: list[str]) -> Ragged:
        model_only, char_map, is_word_end = self._bare_model
        (encoding,) = model_only.encode_batch_fast(
            [" ".join(words).translate(char_map)]
        )
        ids = np.array(encoding.ids, ID_TYPE)
        word_bounds = np.append(0, np.flatnonzero(is_word_end[ids]) + 1)
        return ids, word_bounds[lengths_to_bounds(list(map(bool, words)))]

    def _by_words(self, texts: pa.Array) -> Iterator[tuple[slice, Ragged]]:
        release_memory()
        chunks, dictionaries = [], []
        for rows in chunk_slices(texts):
            split = pc.ascii_split_whitespace(texts[rows])
            words = split.values.dictionary_encode()
            chunks.append((rows, split.offsets.to_numpy(), words.indices.to_numpy()))
            dictionaries.append(words.dictionary)
        vocabs = pa.chunked_array(dictionaries, texts.type).dictionary_encode().chunks
        del dictionaries
        release_memory()
        parts, part_rows = (
            self._word_parts(vocabs[0].dictionary) if vocabs else (None, None)
        )
        for (rows, word_bounds, words), vocab in zip(chunks, vocabs, strict=True):
            ids, bounds = _gather_rows(
                parts, part_rows[vocab.indices.to_numpy()].ravel()
            )
            ids, bounds = _gather_rows((ids, bounds[::2]), words)
            yield rows, (ids, bounds[word_bounds])

    def _word_parts(self, words: pa.Array) -> tuple[Ragged, np.ndarray]:
        """Return a token id table and two row indices per word: letters (if plain) and the rest."""
        after_letters = pc.utf8_ltrim(words, _LETTERS)
        is_plain = pc.equal(pc.ascii_ltrim(after_letters, string.punctuation), "")
        letters = pc.if_else(is_plain, pc.ascii_rtrim(words, string.punctuation), "")
        remainder = pc.if_else(is_plain, after_letters, words)
        heads, head_bounds, head_rows = _encode_distinct_words(
            pc.utf8_lower(letters), self._plain
        )
        tails, tail_bounds, tail_rows = _encode_distinct_words(remainder, self._whole)
        parts = np.append(heads, tails), np.append(
            head_bounds, len(heads) + tail_bounds
        )
        return parts, np.column_stack([head_rows, len(head_bounds) + tail_rows])


def _encode_distinct_words(
    words: pa.Array, encode: Callable[[list[str]], Ragged]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token ids and bounds of the distinct words, and each word's dictionary index."""
    words = words.dictionary_encode()
    ids = []
    lengths = []
    release_memory()
    for start in range(0, len(words.dictionary), _WORDS_PER_CALL):
        batch = words.dictionary[start : start + _WORDS_PER_CALL].to_numpy(
            zero_copy_only=False
        )
        values, bounds = encode(batch.tolist())
        ids.append(values)
        lengths.append(np.diff(bounds))
    return (
        np.concatenate(ids),
        lengths_to_bounds(np.concatenate(lengths)),
        words.indices.to_numpy(),
    )


def _gather_rows(table: Ragged, rows: np.ndarray) -> Ragged:
    values, bounds = table
    starts = bounds[rows]
    lengths = bounds[1:][rows] - starts
    return values[concat_ranges(starts, lengths)], lengths_to_bounds(lengths)
