"""Tests for sequence packing: subset sums against brute force and exact token ID round trips."""

import os
import random
from collections import Counter, defaultdict
from itertools import pairwise, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablewright.errors import BadDataError
from tablewright.llm import assemble, cut_into_pieces, pack
from tablewright.llm.packing import solve_subset_sum, plan_sequences
from tablewright.llm.tokens import Encoder
from tests.llm.corpora import DOCS_SCHEMA, random_text, with_conflicting_columns
from tests.support import row_multiset

CHUNKS_SCHEMA = "doc_id long, start long, length long"
EDGE_CASE_TEXTS = [
    "It's 2024:\tİstanbul's ΟΔΟΣ, é ́x\xa0y z\x1cq\x85r 😀語",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>",
    *(" \n", "", None, "x" * 5000, "'s 't ''ll", "x^2 ^ :^"),
]


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


@settings(max_examples=300)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 5), max_size=4),
    st.integers(0, 70),
)
def test_subset_sum_is_optimal(length_counts, capacity):
    choices = product(*(range(count + 1) for count in length_counts.values()))
    sums = (sum(map(int.__mul__, length_counts, choice)) for choice in choices)
    subset = solve_subset_sum(length_counts, capacity)
    assert sum(subset.elements()) == max(total for total in sums if total <= capacity)
    assert subset <= Counter(length_counts)


def test_plan_for_billions_of_chunks_is_compact_with_high_utilisation():
    rng = random.Random(0)
    histogram = {length: rng.randint(1, 10**10) // length for length in range(1, 2049)}
    plan = list(plan_sequences(histogram, 2048))
    packed_counts = Counter()
    for pattern, num_sequences in plan:
        assert sum(pattern.elements()) <= 2048
        packed_counts.update(
            {length: count * num_sequences for length, count in pattern.items()}
        )
    total_tokens = sum(length * count for length, count in histogram.items())
    assert packed_counts == histogram and len(plan) < 3 * 2048
    assert (
        total_tokens / (2048 * sum(num_sequences for _, num_sequences in plan)) > 0.999
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(name):
    rng = random.Random(0)
    characters = [*map(chr, range(0x180)), *"aEs'.  \u0301Σ" * 40]
    noise = ("".join(rng.choices(characters, k=200)) for _ in range(1000))
    texts = [
        text or ""
        for text in (
            *EDGE_CASE_TEXTS,
            *[""] * 2000,
            random_text(500, 1, "south"),
            *noise,
        )
    ]
    batches = Encoder(tokenizer_file(name)).encode(pa.array(texts))
    actual = [
        ids[start:end].tolist()
        for _, (ids, offsets) in batches
        for start, end in pairwise(offsets)
    ]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_documents_round_trip_through_packed_sequences(frame):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(30_000, "long"),
        *(random_text(n % 23, n) for n in range(200)),
    ]
    docs = frame(DOCS_SCHEMA, *enumerate(texts))
    chunks = cut_into_pieces(docs, tokenizer_file(), end_id=1, capacity=64)
    sequences = assemble(pack(chunks, capacity=64), pad_id=7, capacity=64).collect()
    chunks_by_doc, padding = defaultdict(list), 0
    for sequence in sequences:
        end = 0
        for chunk in sequence.pieces:
            assert chunk.offset == end
            end += chunk.length
            chunks_by_doc[chunk.doc_id].append(
                (chunk.start, sequence.input_ids[chunk.offset : end])
            )
        assert end <= 64 and sequence.input_ids[end:] == [7] * (64 - end)
        padding += 64 - end
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for doc_id, text in enumerate(texts):
        ids = [
            token
            for _, chunk_tokens in sorted(chunks_by_doc[doc_id])
            for token in chunk_tokens
        ]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))
    assert padding < 3 * 64


def test_packs_duplicate_and_null_id_chunks(frame):
    chunks = with_conflicting_columns(
        frame(CHUNKS_SCHEMA, *[(1, 0, 3)] * 6, *[(None, 0, 2)] * 3)
    )
    packed = pack(chunks, capacity=8)
    expected = [(n, offset, "mine") for n in range(3) for offset in (0, 3, 6)]
    assert row_multiset(packed.select("sequence_id", "offset", "rank")) == row_multiset(
        expected
    )
    assert row_multiset(pack(chunks.repartition(5), capacity=8)) == row_multiset(packed)


def test_handles_empty_input_and_rejects_oversized_chunks(frame):
    assert (
        pack(cut_into_pieces(frame(DOCS_SCHEMA), tokenizer_file(), end_id=1)).collect()
        == []
    )
    with pytest.raises(BadDataError):
        pack(frame(CHUNKS_SCHEMA, (1, 0, 9)), capacity=8)
