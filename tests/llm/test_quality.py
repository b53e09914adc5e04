"""Tests for the quality classifier. Low-quality examples are synthetic."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from courtside.llm import quality
from courtside.llm.examples import labelled_examples
from courtside.llm.quality import (
    Settings,
    apply_ftrl_update,
    hashed_features,
    compute_ftrl_weights,
    score_quality,
    train_quality,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, labels, with_clashing_columns
from tests.support import collect_sorted


def test_ftrl_update_matches_published_formula():
    settings = Settings(bits=3, learning_rate=0.5, smoothing=1, l1=0.3, l2=0.1)
    rng = np.random.default_rng(0)
    state = np.zeros((2, 8))
    z = [0.0] * 8
    n = [0.0] * 8

    def weight(i):
        return (
            0.0
            if abs(z[i]) <= 0.3
            else -(z[i] - math.copysign(0.3, z[i]))
            / ((1 + math.sqrt(n[i])) / 0.5 + 0.1)
        )

    for _ in range(60):
        features, values = rng.choice(8, 3, replace=False), rng.random(3)
        label = int(0 in features)
        error = (
            1 / (1 + math.exp(-sum(weight(i) * x for i, x in zip(features, values))))
            - label
        )
        for i, gradient in zip(features, error * values):
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / 0.5 * weight(i)
            n[i] += gradient**2
        apply_ftrl_update(state, features, values, label, settings)
    assert compute_ftrl_weights(*state, settings) == pytest.approx(
        [weight(i) for i in range(8)]
    )


def test_features_do_not_depend_on_neighbouring_texts():
    texts = [*EDGE_CASE_TEXTS, "One, two. One, two!"]
    features, values, bounds = hashed_features(pa.array(texts), Settings())
    for text, start, end in zip(texts, bounds, bounds[1:]):
        single = hashed_features(pa.array([text], pa.string()), Settings())
        assert np.array_equal(features[start:end], single.features) and np.array_equal(
            values[start:end], single.values
        )


def generate_sentences(seed, count):
    """Yield sequential (high-quality) and shuffled (low-quality) texts that only bigrams can distinguish."""
    rng = random.Random(seed)
    for doc_id in range(count):
        start = rng.randrange(100)
        tokens = [
            f"w{number % 100}" for number in range(start, start + rng.randint(15, 80))
        ]
        yield doc_id, " ".join(
            tokens if doc_id % 3 else rng.sample(tokens, len(tokens))
        )


@pytest.mark.parametrize(
    "shard_examples", [10_000, 150], ids=["one shard", "averaged shards"]
)
def test_classifies_held_out_texts_by_word_order(spark, monkeypatch, shard_examples):
    monkeypatch.setattr(quality, "_SHARD_EXAMPLES", shard_examples)
    docs = with_clashing_columns(
        documents(
            spark,
            [
                *generate_sentences(0, 600),
                *enumerate(EDGE_CASE_TEXTS, start=600),
                (None, "x"),
            ],
        )
    )
    model = train_quality(
        docs, labels(spark, [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(620)])
    )
    scored = collect_sorted(
        score_quality(documents(spark, generate_sentences(1, 300)), model)
    )
    assert (
        np.mean([(score >= 0.5) == (doc_id % 3 > 0) for doc_id, score in scored]) > 0.97
    )
    assert (
        score_quality(docs, model).where("score BETWEEN 0 AND 1").count()
        == docs.count()
    )


def test_training_sample_is_bounded_and_deterministic(spark):
    docs = documents(spark, generate_sentences(0, 900))
    labels_df = labels(spark, [(n, n % 3) for n in (*range(900), *range(50))])
    first, second = (
        labelled_examples(
            docs.repartition(partitions), labels_df.repartition(partitions), 40
        )
        for partitions in (2, 5)
    )
    assert first.count == 40 and collect_sorted(first.rows) == collect_sorted(
        second.rows
    )
    assert all(
        label == (doc_id % 3 > 0)
        for doc_id, label in collect_sorted(first.rows, "doc_id", "label")
    )
    assert (
        labelled_examples(
            documents(spark, [(1, "repeated")] * 99), labels_df.where("doc_id = 1"), 40
        ).count
        == 1
    )


def test_empty_training_set_scores_every_text_one_half(spark):
    model = train_quality(documents(spark, []), labels(spark, [(None, 1), (1, None)]))
    assert (
        collect_sorted(score_quality(documents(spark, [(1, "text"), (1, None)]), model))
        == [(1, 0.5)] * 2
    )
    assert score_quality(documents(spark, []), model).isEmpty()
