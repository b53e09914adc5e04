"""Toxic passage detection and document scoring.

Each word is scored by its log-odds of coming from a toxic document (:mod:`courtside.llm.lexicon`). One linear scan
finds all maximal-scoring segments, so a short toxic passage is detectable in a text of any length. An extreme value
distribution, fitted to the segments of clean texts, determines which segments are significant for that text length.
Their surprisal is summed and mapped to a probability.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.arrays import counts_to_offsets, run_offsets, sigmoid
from courtside.llm.examples import labelled_examples
from courtside.llm.lexicon import MIN_LOG_ODDS, Lexicon, Words, learn_lexicon
from courtside.llm.segments import ExtremeValueLaw, maximal_segments
from courtside.llm.shipping import broadcast_model
from courtside.llm.texts import chunk_batches
from courtside.scratch import materialize, removed_afterwards

MAX_EXAMPLES = 200_000
MAX_TERMS = 200_000

# Log-odds of a neutral word, assuming one in fifty words of a toxic passage indicates toxicity.
_ORDINARY_LOG_ODDS = float(np.log1p(-1 / 50))

# A passage is significant if at most one in ten clean texts of the same length has a passage scoring as high.
_MIN_SURPRISAL = float(np.log(10))

_SCORED_SCHEMA = "doc_id long, score double, passages array<struct<start: long, end: long, log_odds: double, p_value: double>>"


class ToxicityModel(NamedTuple):
    """Models toxicity as ``sigmoid(intercept + slope * log(1 + total surprisal of significant passages))``."""

    lexicon: Lexicon
    chance: ExtremeValueLaw
    intercept: float
    slope: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a model of up to ``max_terms`` words on up to ``max_examples`` rows of ``labels`` (``doc_id``, ``label``).

    Calibration uses leave-one-out scores. Unless both classes are present, no word is informative and every text
    gets the same score: close to the only label seen, or close to 0 if there are no examples.
    """
    with removed_afterwards(docs.sparkSession):
        examples = labelled_examples(docs, labels, max_examples).rows
        lexicon = learn_lexicon(examples, max_terms)
        loo_segments = materialize(
            _leave_one_out_segments(examples, lexicon), "left-out-segments"
        )
        score_sum = F.aggregate("scores", F.lit(0.0), lambda acc, score: acc + score)
        clean_stats = (
            loo_segments.where("label = 0")
            .select(F.sum(F.size("scores")), F.sum(score_sum), F.sum("tokens"))
            .first()
        )
        num_segments, total_score, num_tokens = (value or 0 for value in clean_stats)
        null_dist = ExtremeValueLaw.fitted(
            num_segments, total_score, MIN_LOG_ODDS, num_tokens
        )

        def compute_evidence(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                text_idx = pc.list_parent_indices(batch["scores"]).to_numpy()
                surprisal = null_dist.surprise(
                    batch["scores"].flatten().to_numpy(),
                    batch["tokens"].to_numpy()[text_idx],
                )
                yield pa.record_batch(
                    {
                        "evidence": _aggregate_surprisal(
                            text_idx, surprisal, len(batch)
                        ),
                        "label": batch["label"],
                    }
                )

        calibration = loo_segments.mapInArrow(
            compute_evidence, "evidence double, label int"
        ).toArrow()
    calibration = calibration.sort_by(
        [("evidence", "ascending"), ("label", "ascending")]
    )
    return ToxicityModel(
        lexicon,
        null_dist,
        *_fit_sigmoid(
            calibration["evidence"].to_numpy(), calibration["label"].to_numpy()
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's ``doc_id``, toxicity probability ``score`` and significant ``passages``.

    Each passage has zero-based character offsets ``start`` and ``end`` (exclusive), its ``log_odds``, and the
    ``p_value`` of a passage scoring as high in a clean text of the same length. A text without passages, such as a
    null or empty one, gets the minimum score. Rows are scored independently and without a shuffle.
    """
    get_model = broadcast_model(docs.sparkSession, model)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = get_model()
        for batch in chunk_batches(batches):
            yield _score_batch(batch, local_model)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score_batches, _SCORED_SCHEMA
    )


def _score_batch(batch: pa.RecordBatch, model: ToxicityModel) -> pa.RecordBatch:
    words = Words.of(batch["text"])
    first_tokens, last_tokens, scores = _find_segments(
        words, *model.lexicon.hits(words)
    )
    text_idx = words.owners[first_tokens]
    surprisal = model.chance.surprise(scores, np.diff(words.tokens.bounds)[text_idx])
    probability = sigmoid(
        model.intercept
        + model.slope * _aggregate_surprisal(text_idx, surprisal, len(batch))
    )

    is_significant = surprisal >= _MIN_SURPRISAL
    # Subtract UTF-8 continuation bytes to get character offsets. Lowercasing preserves the character count.
    continuation_offsets = np.flatnonzero(words.texts.data & 0xC0 == 0x80)
    text_start, start, end = (
        byte_offsets[is_significant]
        - np.searchsorted(continuation_offsets, byte_offsets[is_significant])
        for byte_offsets in (
            words.texts.bounds[text_idx],
            words.tokens.starts[first_tokens],
            words.tokens.ends[last_tokens],
        )
    )
    passages = pa.StructArray.from_arrays(
        [
            start - text_start,
            end - text_start,
            scores[is_significant],
            -np.expm1(-np.exp(-surprisal[is_significant])),
        ],
        ["start", "end", "log_odds", "p_value"],
    )
    return pa.record_batch(
        [
            batch["doc_id"],
            probability,
            _group_by_text(text_idx[is_significant], passages, len(batch)),
        ],
        ["doc_id", "score", "passages"],
    )


def _find_segments(
    words: Words, hits: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each maximal segment's first token, last token and score. A run of neutral words is one scan step."""
    step_scores = np.column_stack(
        [log_odds, (np.diff(hits, append=0) - 1) * _ORDINARY_LOG_ODDS]
    )
    hit_bounds = run_offsets(words.owners[hits]).tolist()
    segments = [
        (hits[start + first // 2], hits[start + last // 2], score)
        for start, end in zip(hit_bounds, hit_bounds[1:])
        for first, last, score in maximal_segments(
            step_scores[start:end].ravel()[:-1].tolist()
        )
    ]
    first_tokens, last_tokens, scores = np.array(segments, float).reshape(-1, 3).T
    return first_tokens.astype(np.int64), last_tokens.astype(np.int64), scores.copy()


def _leave_one_out_segments(examples: DataFrame, lexicon: Lexicon) -> DataFrame:
    get_lexicon = broadcast_model(examples.sparkSession, lexicon)

    def score_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find_hits = get_lexicon().hits
        for batch in chunk_batches(batches):
            words = Words.of(batch["text"])
            first_tokens, _, scores = _find_segments(
                words, *find_hits(words, batch["label"].to_numpy())
            )
            scores_by_text = _group_by_text(
                words.owners[first_tokens], pa.array(scores), len(batch)
            )
            token_counts = np.diff(words.tokens.bounds)
            yield pa.record_batch(
                {
                    "label": batch["label"],
                    "tokens": token_counts,
                    "scores": scores_by_text,
                }
            )

    return examples.select("text", "label").mapInArrow(
        score_segments, "label int, tokens long, scores array<double>"
    )


def _group_by_text(
    text_idx: np.ndarray, values: pa.Array, num_texts: int
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        counts_to_offsets(np.bincount(text_idx, minlength=num_texts)).astype(np.int32),
        values,
    )


def _aggregate_surprisal(
    text_idx: np.ndarray, surprisal: np.ndarray, num_texts: int
) -> np.ndarray:
    return np.log1p(
        np.bincount(
            text_idx,
            np.where(surprisal >= _MIN_SURPRISAL, surprisal, 0),
            minlength=num_texts,
        )
    )


def _fit_sigmoid(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a lightly regularized logistic regression by Newton's method; return the intercept and non-negative slope.

    One synthetic negative example with zero evidence keeps the fit defined for empty input.
    """
    design = np.column_stack([np.ones(len(labels) + 1), np.append(evidence, 0)])
    labels = np.append(labels, 0)
    ridge = 0.01 * np.eye(2)
    weights = np.zeros(2)
    for _ in range(50):
        predicted = sigmoid(design @ weights)
        hessian = (design.T * (predicted * (1 - predicted))) @ design + ridge
        weights -= np.linalg.solve(
            hessian, design.T @ (predicted - labels) + ridge @ weights
        )
    return float(weights[0]), max(float(weights[1]), 0.0)
