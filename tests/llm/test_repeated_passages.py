"""Tests for repeated passage removal against a brute-force sliding-window reference."""

import itertools
import math
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courtside.llm import parcels
from courtside.llm.repeated_passages import remove_repeated_passages
from courtside.llm.suffixes import longest_previous_factors
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import sort_rows, collect_sorted


def brute_force_repeated_passages(rows, length):
    docs = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for _, rank, data in sorted(docs, key=lambda doc: doc[1]):
        for start in range(len(data) - length + 1):
            min_rank_by_window.setdefault(data[start : start + length], rank)
    for doc_id, rank, data in docs:
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if min_rank_by_window[data[start : start + length]] < rank:
                removed_mask[start : start + length] = True
        bounds = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        yield doc_id, len(data), list(zip(bounds[::2], bounds[1::2])), bytes(
            itertools.compress(data, ~removed_mask)
        )


def generate_overlapping_texts(seed):
    """Generate documents from random words, fragments of shared passages and repeating patterns."""
    rng = random.Random(seed)
    passages = [
        random_text(rng, 60),
        random_text(rng, 60, "é ß 𠌫 o"),
        "ab" * 150,
        "\x00" * 200,
    ]

    def make_fragment():
        start = rng.randrange(100)
        return rng.choice(
            [
                random_text(rng, 8),
                rng.choice(passages)[start : start + rng.randrange(150)],
            ]
        )

    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(
            "".join(make_fragment() for _ in range(rng.randrange(8)))
            for _ in range(150)
        ),
    ]
    rows = list(zip(rng.sample(range(-200, 200), len(texts)), texts))
    repeated = random_text(rng, 40)
    return [
        *rows,
        *rows[-5:],
        (300, repeated),
        (300, repeated + repeated),
        (None, repeated),
        (None, random_text(rng, 40)),
    ]


@pytest.mark.parametrize(
    ("length", "block_bytes", "hot_anchor", "direct_blocks"),
    [
        (50, 1 << 20, 10_000, 100),
        (50, 9_000, 3, 100),
        (50, 9_000, 10, 2),
        (7, 30_000, 20, 100),
        (1, 50_000, 1, 100),
    ],
    ids=["one block", "hot anchors", "relayed", "short windows", "single bytes"],
)
def test_removal_matches_brute_force(
    spark, monkeypatch, length, block_bytes, hot_anchor, direct_blocks
):
    monkeypatch.setattr(parcels, "DIRECT_BLOCKS", direct_blocks)
    rows = generate_overlapping_texts(hot_anchor)
    docs = with_clashing_columns(documents(spark, rows))
    cleaned = remove_repeated_passages(
        docs, length, block_bytes=block_bytes, hot_anchor=hot_anchor
    )
    assert collect_sorted(cleaned, "doc_id", "n_bytes", "removed", "kept") == sort_rows(
        brute_force_repeated_passages(rows, length)
    )


def test_keeps_first_occurrence_and_respects_document_boundaries(spark):
    rows = [
        (1, "abcde"),
        (2, "fghij"),
        (3, "cdefgh"),
        (4, "-abcd-bcde-"),
        (5, "wxyz wxyz"),
        (6, "xyzé"),
        (7, "xyzè"),
    ]
    cleaned = remove_repeated_passages(documents(spark, rows), 4)
    assert collect_sorted(cleaned, "doc_id", "text") == [
        *rows[:3],
        (4, "---"),
        *rows[4:6],
        (7, "�"),
    ]


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.text("\x00ab", max_size=6), st.integers(0, 5)), min_size=1),
    st.integers(1, 4),
)
def test_longest_previous_factors_match_brute_force(suffixes, min_length):
    matrix = np.array(
        [list(text.ljust(6, "\x00").encode()) for text, _ in suffixes], np.uint8
    )
    sizes, ranks = np.array([(len(text), rank) for text, rank in suffixes]).T
    match_lengths = [
        max(
            (
                len(os.path.commonprefix([text, other]))
                for other, other_rank in suffixes
                if other_rank < rank
            ),
            default=0,
        )
        for text, rank in suffixes
    ]
    expected = [size * (size >= min_length) for size in match_lengths]
    assert (
        longest_previous_factors(matrix, sizes, ranks, min_length).tolist() == expected
    )
