"""Find the maximal-scoring segments of a sequence and estimate their statistical significance."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class _Candidate(NamedTuple):
    first: int
    last: int
    total_before: float
    total_after: float
    # Index of the nearest earlier candidate with a lower ``total_before``, or -1 if there is none.
    lower: int


def maximal_segments(scores: Sequence[float]) -> list[tuple[int, int, float]]:
    """Return all maximal-scoring segments as (first index, last index, score), in linear time.

    See Ruzzo and Tompa, "A Linear Time Algorithm for Finding All Maximal Scoring Subsequences" (1999).
    """
    candidates: list[_Candidate] = []
    total = 0.0
    for i, score in enumerate(scores):
        start = i
        total_before = total
        total = total + score
        if score <= 0:
            continue
        prev_idx = len(candidates) - 1
        while True:
            while prev_idx >= 0 and candidates[prev_idx].total_before >= total_before:
                prev_idx = candidates[prev_idx].lower
            if prev_idx < 0 or candidates[prev_idx].total_after >= total:
                break
            prev = candidates[prev_idx]
            del candidates[prev_idx:]
            start = prev.first
            total_before = prev.total_before
            prev_idx = prev.lower
        candidates.append(_Candidate(start, i, total_before, total, prev_idx))
    return [
        (segment.first, segment.last, segment.total_after - segment.total_before)
        for segment in candidates
    ]


class ExtremeValueLaw(NamedTuple):
    """Null model that expects ``n * exp(log_rate - decay * s)`` segments scoring at least ``s`` in ``n`` tokens.

    Under this model, the maximum segment score follows a Gumbel distribution (Karlin and Altschul, 1990).
    """

    log_rate: float
    decay: float

    @classmethod
    def fitted(
        cls, num_segments: int, total_score: float, min_score: float, num_tokens: int
    ) -> "ExtremeValueLaw":
        """Fit the exponential tail to background segments. A pseudocount of one keeps an empty fit finite."""
        decay = (num_segments + 1) / (total_score - num_segments * min_score + 1)
        return cls(
            float(np.log((num_segments + 1) / (num_tokens + 1)) + decay * min_score),
            decay,
        )

    def surprise(self, scores: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
        """Return the negative log E-value of each segment score, given the token count of its text."""
        return self.decay * scores - self.log_rate - np.log(token_counts)
