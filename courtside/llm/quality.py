"""Quality classifier: logistic regression on hashed word n-grams, trained with follow-the-regularized-leader (FTRL).

See McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Examples are hash-partitioned into shards
of bounded size. In each pass, every shard runs FTRL-Proximal updates from the shared state, and the resulting states
are averaged. The model has a fixed number of weights, and scoring a text takes one sparse dot product.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.arrays import ngram_hashes, run_offsets, sigmoid
from courtside.llm.examples import labelled_examples
from courtside.llm.shipping import broadcast_model
from courtside.llm.texts import (
    chunk_batches,
    split_words,
    texts_from_arrow,
    token_hashes,
)
from courtside.scratch import shuffle_cleanup_scope, removed_afterwards

MAX_EXAMPLES = 50_000

_SHARD_BYTES = 4 << 20
_SHARD_EXAMPLES = 20_000


class Settings(NamedTuple):
    """Hyperparameters for a model with ``2 ** bits`` weights over n-grams of up to ``order`` tokens."""

    bits: int = 20
    order: int = 2
    learning_rate: float = 4.0
    smoothing: float = 0.2
    l1: float = 0.2
    l2: float = 0.01
    passes: int = 2
    epochs_per_pass: int = 3


class QualityModel(NamedTuple):
    """A sparse model holding the non-zero ``weights`` and their indices in ``features``."""

    settings: Settings
    features: np.ndarray
    weights: np.ndarray


class SparseRows(NamedTuple):
    """A CSR matrix. Row ``i`` spans ``bounds[i]:bounds[i + 1]`` of ``features`` and ``values``, and is never empty."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    settings: Settings = Settings(),
) -> QualityModel:
    """Train on at most ``max_examples`` rows of ``labels`` (``doc_id``, ``label``). With none, all texts score 0.5."""
    # FTRL's two accumulators per feature: adjusted gradients (z) and squared gradients (n).
    state = np.zeros((2, 1 << settings.bits), np.float32)
    with removed_afterwards(docs.sparkSession), shuffle_cleanup_scope(
        docs.sparkSession
    ):
        examples = labelled_examples(docs, labels, max_examples)
        num_shards = (
            max(examples.text_bytes // _SHARD_BYTES, examples.count // _SHARD_EXAMPLES)
            + 1
        )
        for pass_index in range(settings.passes):
            updates = _compute_epoch_updates(
                examples.rows, num_shards, state, settings, pass_index
            )
            features, *deltas = (column.to_numpy() for column in updates)
            state[:, features] += np.array(deltas) / num_shards
    weights = compute_ftrl_weights(*state, settings)
    return QualityModel(settings, np.flatnonzero(weights), weights[weights != 0])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the predicted probability of label 1.

    Rows are scored independently and without a shuffle. A null or empty text has only the bias feature.
    """
    fetch_model = broadcast_model(docs.sparkSession, model)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settings, features, sparse_weights = fetch_model()
        weights = np.zeros(1 << settings.bits, np.float32)
        weights[features] = sparse_weights
        for chunk in chunk_batches(batches):
            rows = hashed_features(chunk["text"], settings)
            logits = np.add.reduceat(
                weights[rows.features] * rows.values, rows.bounds[:-1], dtype=float
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "score": sigmoid(logits)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score_batches, "doc_id long, score double"
    )


def hashed_features(column: pa.Array, settings: Settings) -> SparseRows:
    """Hash each text's n-grams of words and punctuation runs into a sparse feature vector.

    Values are square roots of relative frequencies, so the n-gram features have unit L2 norm. Normalizing discards
    text length and repetitiveness, so three features are added: a bias term, the log n-gram count, and the log of the
    mean count per distinct n-gram.
    """
    texts = texts_from_arrow(column)
    starts, ends, bounds = split_words(texts, keep_marks=True)
    tokens = token_hashes(texts.data, starts, ends)
    row_indices = np.arange(len(column))
    row_ids = np.repeat(row_indices, np.diff(bounds))

    def encode_keys(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return rows << settings.bits | (hashes >> np.uint64(64 - settings.bits)).view(
            np.int64
        )

    keys = []
    for width in range(1, settings.order + 1):
        hashes = ngram_hashes(tokens, width)
        keys.append(
            encode_keys(row_ids[: len(hashes)], hashes)[
                row_ids[: len(hashes)] == row_ids[width - 1 :]
            ]
        )
    keys = np.sort(np.concatenate(keys))
    runs = run_offsets(keys)
    keys, counts = keys[runs[:-1]], np.diff(runs)
    rows = keys >> settings.bits
    total = np.bincount(rows, counts, len(column))
    distinct = np.bincount(rows, minlength=len(column))

    dense_values = np.column_stack(
        [
            np.ones(len(column)),
            np.log1p(total) / 10,
            np.log((total + 1) / (distinct + 1)),
        ]
    )
    row_starts = np.searchsorted(rows, np.arange(len(column) + 1))
    width = dense_values.shape[1]
    insert_positions = np.repeat(row_starts[:-1], width)
    return SparseRows(
        np.insert(
            keys & ((1 << settings.bits) - 1),
            insert_positions,
            np.tile(np.arange(width), len(column)),
        ),
        np.insert(
            np.sqrt(counts / total[rows]), insert_positions, dense_values.ravel()
        ).astype(np.float32),
        row_starts + width * np.arange(len(column) + 1),
    )


def compute_ftrl_weights(
    gradients: np.ndarray, squares: np.ndarray, settings: Settings
) -> np.ndarray:
    """Return the weights that minimize the cumulative regularized loss; exactly 0 where ``abs(gradients) <= l1``."""
    numerator = np.clip(gradients, -settings.l1, settings.l1) - gradients
    return numerator / (
        (settings.smoothing + np.sqrt(squares)) / settings.learning_rate + settings.l2
    )


def apply_ftrl_update(
    state: np.ndarray,
    features: np.ndarray,
    values: np.ndarray,
    label: int,
    settings: Settings,
) -> None:
    """Update ``state`` in place with one example."""
    gradients = state[0][features]
    squares = state[1][features]
    weights = compute_ftrl_weights(gradients, squares, settings)
    grad = (sigmoid(weights @ values) - label) * values
    new_squares = squares + grad**2
    state[0][features] = (
        gradients
        + grad
        - (np.sqrt(new_squares) - np.sqrt(squares)) / settings.learning_rate * weights
    )
    state[1][features] = new_squares


def _compute_epoch_updates(
    examples: DataFrame,
    num_shards: int,
    state: np.ndarray,
    settings: Settings,
    seed: int,
) -> list[pa.ChunkedArray]:
    """Run one training pass and return the changed features and their two accumulator deltas, summed over shards."""
    fetch_state = broadcast_model(examples.sparkSession, state)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        rows = []
        for chunk in chunk_batches(shard.to_batches()):
            features, values, bounds = hashed_features(chunk["text"], settings)
            rows += zip(
                np.split(features, bounds[1:-1]),
                np.split(values, bounds[1:-1]),
                chunk["label"].to_pylist(),
            )
        initial_state = fetch_state()
        local_state = fetch_state().copy()
        rng = np.random.default_rng(seed)
        for _ in range(settings.epochs_per_pass):
            for row_index in rng.permutation(len(rows)):
                apply_ftrl_update(local_state, *rows[row_index], settings)
        changed = np.flatnonzero((local_state != initial_state).any(axis=0))
        gradients, squares = (local_state - initial_state)[:, changed]
        return pa.table(
            {
                "feature": changed.astype(np.int32),
                "gradients": gradients.copy(),
                "squares": squares.copy(),
            }
        )

    return (
        examples.groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(num_shards)))
        .applyInArrow(train_shard, "feature int, gradients float, squares float")
        .groupBy("feature")
        .agg(F.sum("gradients").cast("float"), F.sum("squares").cast("float"))
        .toArrow()
        .columns
    )
