"""Plan which lengths to pack into the same sequence, using only the length histogram.

See Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The cost depends on the number of
length classes, not the number of documents.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np

# The sizes of the pieces in one sequence, largest first.
Pattern = tuple[int, ...]

_TARGET_FILL_RATIO = 0.98


def plan_patterns(histogram: np.ndarray, depth: int = 3) -> Counter[Pattern]:
    """Return a repeat count per pattern such that exactly ``histogram[size]`` pieces of each size are packed.

    Sequence capacity is ``len(histogram) - 1``. Counts for full patterns of up to ``depth`` pieces come from a
    non-negative least-squares fit, rounded and capped by the available pieces. The remainder is packed greedily.
    """
    capacity = len(histogram) - 1
    patterns = [
        pattern
        for pattern in enumerate_full_patterns(capacity, depth)
        if histogram[list(pattern)].all()
    ]
    plan = _fit_plan(histogram, patterns, np.ones(capacity + 1))
    if (
        histogram @ np.arange(capacity + 1.0)
        >= _TARGET_FILL_RATIO * capacity * plan.total()
    ):
        return plan
    # If one length dominates, an unweighted fit over-allocates the lengths packed with it. Refit on relative error.
    weights = 1 / (histogram / histogram.max() + 0.001)
    return min(
        plan, _fit_plan(histogram, patterns, weights / weights.max()), key=Counter.total
    )


def _fit_plan(
    histogram: np.ndarray, patterns: list[Pattern], weights: np.ndarray
) -> Counter[Pattern]:
    remaining = histogram.astype(np.int64)
    packing_matrix = np.zeros((len(histogram), len(patterns)), order="F")
    for column, pattern in enumerate(patterns):
        np.add.at(packing_matrix[:, column], list(pattern), weights[list(pattern)])
    repeats = non_negative_least_squares(packing_matrix, remaining * weights)

    plan: Counter[Pattern] = Counter()

    def allocate_pattern(pattern: Pattern, requested: int) -> None:
        count = min(
            requested,
            *(remaining[size] // needed for size, needed in Counter(pattern).items())
        )
        np.subtract.at(remaining, list(pattern), count)
        plan[pattern] += int(count)

    for column in np.argsort(-repeats, kind="stable")[
        : np.count_nonzero(repeats > 0.5)
    ]:
        allocate_pattern(patterns[column], round(repeats[column]))
    while remaining.any():
        allocate_pattern(_pack_largest_first(remaining), remaining.max())
    return +plan


def enumerate_full_patterns(
    capacity: int, depth: int, max_size: int | None = None
) -> Iterator[Pattern]:
    """Yield all patterns of at most ``depth`` sizes, none above ``max_size``, that sum to ``capacity``."""
    if capacity == 0:
        yield ()
    elif depth > 0:
        for size in range(
            min(capacity, max_size or capacity), (capacity - 1) // depth, -1
        ):
            yield from (
                (size, *rest)
                for rest in enumerate_full_patterns(capacity - size, depth - 1, size)
            )


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Find the ``x >= 0`` that minimizes ``||matrix @ x - target||`` with the Lawson-Hanson active-set method.

    The solution has at most one positive entry per row of ``matrix``, so rounding it introduces little error.
    """
    solution = np.zeros(matrix.shape[1])
    passive_set = np.empty(0, np.int64)
    tolerance = 1e-8 * max(np.abs(target).max(initial=0), 1)
    # Each step reduces the residual. The iteration limit only guards against cycling caused by rounding errors.
    for _ in range(3 * matrix.shape[1]):
        neg_gradient = (
            target - matrix[:, passive_set] @ solution[passive_set]
        ) @ matrix
        neg_gradient[passive_set] = 0
        if neg_gradient.max() <= tolerance:
            break
        passive_set = np.append(passive_set, neg_gradient.argmax())
        while True:
            columns = matrix[:, passive_set]
            current = solution[passive_set]
            unconstrained = np.linalg.solve(columns.T @ columns, target @ columns)
            negative = np.flatnonzero(unconstrained < 0)
            if not len(negative):
                solution[passive_set] = unconstrained
                break
            # Step towards the unconstrained solution until an entry reaches zero, then drop it from the passive set.
            step_sizes = current[negative] / (
                current[negative] - unconstrained[negative]
            )
            solution[passive_set] = np.maximum(
                current + step_sizes.min() * (unconstrained - current), 0
            )
            solution[passive_set[negative[step_sizes.argmin()]]] = 0
            passive_set = np.delete(passive_set, negative[step_sizes.argmin()])
    return solution


def _pack_largest_first(remaining: np.ndarray) -> Pattern:
    """Greedily fill one sequence with the largest remaining pieces that fit."""
    free_capacity, pattern = len(remaining) - 1, []
    for size in np.flatnonzero(remaining)[::-1].tolist():
        count = min(free_capacity // size, int(remaining[size]))
        pattern += [size] * count
        free_capacity -= size * count
    return tuple(pattern)
