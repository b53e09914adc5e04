"""Tests for toxic passage detection. The insults are made up for the tests."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courtside.llm.segments import ExtremeValueLaw, maximal_segments
from courtside.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    labels,
    random_text,
    with_clashing_columns,
    words,
)
from tests.support import collect_sorted

INSULTS = ["grubnik", "snarfle", "zöttel", "blorgish"]


def reference_best_segments(scores, offset=0):
    """Find the highest-scoring segment, preferring the shortest on ties, then recurse to its left and right."""
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(len(scores))
        for b in range(a + 1, len(scores) + 1)
    ]
    best_score, _, start, end = max(spans, default=(0, 0, 0, 0))
    if best_score <= 0:
        return []
    segment = (offset + start, offset + end - 1, best_score)
    return [
        *reference_best_segments(scores[:start], offset),
        segment,
        *reference_best_segments(scores[end:], offset + end),
    ]


@settings(deadline=None)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_linear_scan_finds_all_maximal_segments(scores):
    assert maximal_segments(scores) == reference_best_segments(scores)


def test_extreme_value_fit_gives_calibrated_p_values():
    rng, num_tokens = np.random.default_rng(0), 1_000
    scores_by_doc = [2 + rng.exponential(1.5, rng.poisson(3)) for _ in range(4_000)]
    scores = np.concatenate(scores_by_doc)
    dist = ExtremeValueLaw.fitted(
        len(scores), scores.sum(), 2, num_tokens * len(scores_by_doc)
    )
    p_values = -np.expm1(
        -np.exp(
            -dist.surprise(
                np.array([x.max(initial=0) for x in scores_by_doc]), num_tokens
            )
        )
    )
    assert np.mean(p_values < 0.05) == pytest.approx(0.05, abs=0.012)


def generate_comments(seed, count):
    rng = random.Random(seed)
    for doc_id in range(count):
        tokens = words(rng, rng.randint(20, 200))
        position = rng.randrange(20)
        if doc_id % 8 == 0:
            tokens[position:position] = rng.choices(INSULTS, k=rng.randint(2, 4))
        yield doc_id, " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    docs = with_clashing_columns(
        documents(
            spark,
            [
                *generate_comments(0, 600),
                *enumerate(EDGE_CASE_TEXTS, start=601),
                (None, "x"),
            ],
        )
    )
    label_rows = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(620)]
    return train_toxicity(
        docs,
        labels(spark, [*label_rows, *label_rows[:9], (None, 1), (3, None)]),
        max_examples=500,
    )


def test_classifies_held_out_comments(spark, model):
    scored = collect_sorted(
        score_toxicity(documents(spark, generate_comments(1, 400)), model),
        "doc_id",
        "score",
    )
    assert [score >= 0.5 for _, score in scored] == [
        doc_id % 8 == 0 for doc_id in range(400)
    ]


def test_finds_offsets_of_all_toxic_passages_in_long_text(spark, model):
    rng = random.Random(2)
    toxic_passages = ["GRUBNIK, lo zöttel", "snarfle grubnik ka blorgish"]
    text = f"İ 𠌫 {random_text(rng, 50_000)} {toxic_passages[0]}! {random_text(rng, 50_000)} «{toxic_passages[1]}»"
    (row,) = score_toxicity(documents(spark, [(1, text)]), model).collect()
    assert [
        text[passage.start : passage.end] for passage in row.passages
    ] == toxic_passages
    assert row.score > 0.5 and all(
        0 < passage.p_value <= 0.1 for passage in row.passages
    )


def test_edge_case_rows_get_minimum_score(spark, model):
    docs = with_clashing_columns(
        documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    )
    scored = collect_sorted(score_toxicity(docs, model), "score", "passages")
    assert scored == [scored[0]] * 2 * len(EDGE_CASE_TEXTS) and 0 < scored[0][0] < 0.1


def test_empty_training_set_predicts_non_toxic(spark):
    empty_df = documents(spark, [])
    model = train_toxicity(empty_df, labels(spark, []))
    assert score_toxicity(documents(spark, [(1, "grubnik")]), model).first().score < 0.5
    assert score_toxicity(empty_df, model).isEmpty()
