"""Tests for tokenization and sequence packing: lossless round trips and low padding overhead."""

import itertools
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from courtside.llm.encoders import ID_TYPE, WordEncoder, create_encoder
from courtside.llm.packing import pack_documents, pack_pieces
from courtside.llm.packing_plan import (
    enumerate_full_patterns,
    non_negative_least_squares,
    plan_patterns,
)
from courtside.llm.texts import texts_from_arrow
from courtside.llm.tokens import tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import sort_rows, collect_sorted

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x7f\x85\xa0 　'.<|>1aés𠌫́",
    "  ",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[BYTE_LEVEL, WORD_LEVEL])
def tokenizer_and_encoder(request):
    path = tokenizer_file(request.param)
    encoder = create_encoder(
        Path(path).read_text(encoding="utf-8"), remembered_words=100
    )
    assert isinstance(encoder, WordEncoder) == (request.param == BYTE_LEVEL)
    return Tokenizer.from_file(path), encoder


@settings(deadline=None, max_examples=400)
@example(["a\n\n<|endoftext|>"])
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=6)
)
def test_encoder_ids_match_reference_tokenizer(tokenizer_and_encoder, texts):
    tokenizer, encoder = tokenizer_and_encoder
    ids, offsets = encoder.encode(texts_from_arrow(pa.array(texts, pa.string())))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids[start:end].tolist() for start, end in itertools.pairwise(offsets)
    ] == expected


def test_full_patterns_are_all_integer_partitions_within_piece_limit():
    assert set(enumerate_full_patterns(6, 3)) == {
        (6,),
        (5, 1),
        (4, 2),
        (3, 3),
        (4, 1, 1),
        (3, 2, 1),
        (2, 2, 2),
    }


@pytest.mark.parametrize("seed", range(5))
def test_non_negative_least_squares_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(0, 3, (12, 40)).astype(float)
    target = rng.normal(3, 5, 12)
    solution = non_negative_least_squares(matrix, target)
    neg_gradient = (target - matrix @ solution) @ matrix
    assert (
        solution.min() >= 0
        and neg_gradient.max() < 1e-6
        and np.abs(neg_gradient[solution > 0]).max() < 1e-6
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**12]), min_size=1, max_size=24)
)
def test_plan_assigns_each_piece_exactly_once(counts):
    plan = plan_patterns(np.array([0, *counts]))
    assigned_counts = Counter()
    for pattern, num_sequences in plan.items():
        assert sum(pattern) <= len(counts)
        assigned_counts.update(
            {
                size: num_pieces * num_sequences
                for size, num_pieces in Counter(pattern).items()
            }
        )
    assert [assigned_counts[size + 1] for size in range(len(counts))] == counts


def test_plan_finds_perfect_packing_missed_by_greedy_algorithm():
    assert plan_patterns(np.bincount([4, 3, 3], minlength=11) * 600) == {(4, 3, 3): 600}


def test_documents_round_trip_through_packed_sequences(spark):
    rng, seq_len = random.Random(0), 96
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(random_text(rng, rng.randrange(150)) for _ in range(200)),
            ]
        )
    )
    rows += [*rows[-3:], (None, "no id")]
    docs = with_clashing_columns(documents(spark, rows))
    sequences = pack_documents(
        docs, tokenizer_file(BYTE_LEVEL), seq_len, end_id=1, pad_id=7
    ).collect()

    actual = []
    for sequence in sequences:
        ids, end_offset = np.frombuffer(sequence.ids, ID_TYPE).tolist(), 0
        for offset, doc_id, start, length in sequence.pieces:
            assert offset == end_offset
            end_offset += length
            actual.append((doc_id, start, ids[offset:end_offset]))
        assert end_offset == sequence.length and ids[end_offset:] == [7] * (
            seq_len - end_offset
        )
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_LEVEL))
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, i, ids[i : i + seq_len])
        for doc_id, ids in encoded
        for i in range(0, len(ids), seq_len)
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(len(sequences))
    )
    assert sum(sequence.length for sequence in sequences) > 0.98 * seq_len * len(
        sequences
    )


def test_packing_handles_skewed_lengths_and_is_order_independent(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    pieces = spark.range(6_000).selectExpr(
        "id AS size", "if(id % 2 = 0, 300, id % 1000) AS length", "0 AS offset"
    )
    packed = collect_sorted(pack_pieces(pieces, 1_000, length_classes=100))
    assert packed == collect_sorted(
        pack_pieces(pieces.repartition(5), 1_000, length_classes=100)
    )
    sequence_lengths = defaultdict(int)
    for _, length, sequence_id, offset in sorted(packed, key=lambda piece: piece[2:]):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert (
        len(packed) == 6_000
        and max(sequence_lengths.values()) <= 1_000
        and np.mean(list(sequence_lengths.values())) > 950
    )


def test_rejects_pieces_that_do_not_fit(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(spark.range(10).toDF("length"), 8)


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(
        documents(spark, []), tokenizer_file(BYTE_LEVEL), 16, end_id=1
    ).isEmpty()
