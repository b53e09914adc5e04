"""Suffix arrays and longest previous factors (LPF) for suffixes truncated to a fixed number of bytes.

See Crochemore and Ilie, "Computing Longest Previous Factor in linear time and applications" (2008): among all earlier
suffixes, the one that has the longest common prefix (LCP) with a given suffix is the nearest one on either side of it
in the suffix array.
"""

import numpy as np


def longest_previous_factors(
    suffixes: np.ndarray, sizes: np.ndarray, ranks: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each suffix's maximum LCP length with any suffix of smaller rank, or 0 if it is below ``min_length``.

    Suffix ``i`` is the first ``sizes[i]`` bytes of row ``i`` of ``suffixes``. The rest of the row must be zero-padded.
    """
    lpf = np.zeros(len(sizes), np.int32)
    order = build_suffix_array(suffixes, sizes)
    lcp = _build_lcp_array(suffixes[order], sizes[order])
    lcp[lcp < min_length] = 0
    # A suffix whose LCP with both neighbours is below the minimum cannot match any other suffix.
    has_match = (lcp > 0) | (np.roll(lcp, -1) > 0)
    order, lcp = order[has_match], lcp[has_match]
    if len(order):
        ranks = ranks[order]
        left_lcp = _lcp_with_previous_smaller(ranks, lcp)
        right_lcp = _lcp_with_previous_smaller(ranks[::-1], np.roll(lcp, -1)[::-1])[
            ::-1
        ]
        lpf[order] = np.maximum(left_lcp, right_lcp)
    return lpf


def build_suffix_array(suffixes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the suffix indices in lexicographic order, using ``sizes`` to distinguish zero bytes from padding."""
    keys = np.hstack([suffixes, sizes.astype(">u2").view(np.uint8).reshape(-1, 2)])
    return np.argsort(
        np.ascontiguousarray(keys).view(f"S{keys.shape[1]}").ravel(), kind="stable"
    )


def _build_lcp_array(suffixes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the LCP length, in bytes, of each sorted suffix with its predecessor."""
    is_mismatch = np.ones((len(sizes), suffixes.shape[1] + 1), bool)
    is_mismatch[1:, :-1] = suffixes[1:] != suffixes[:-1]
    return np.minimum(
        is_mismatch.argmax(axis=1), np.minimum(sizes, np.roll(sizes, 1))
    ).astype(np.int32)


def _lcp_with_previous_smaller(ranks: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return the LCP length of each sorted suffix with the nearest preceding suffix of smaller rank.

    Uses vectorized binary lifting over a sparse table of range minima. Each suffix skips back over ranges that
    contain no smaller rank and tracks the minimum LCP, which drops to 0 once it leaves its run of matching suffixes.
    """
    longest_run = np.diff(np.flatnonzero(lcp == 0), append=len(lcp)).max()
    sparse_table = [(1, ranks, lcp)]
    while 2 * sparse_table[-1][0] <= longest_run:
        width, *minima = sparse_table[-1]
        sparse_table.append(
            (
                2 * width,
                *(
                    np.append(m[:width], np.minimum(m[width:], m[:-width]))
                    for m in minima
                ),
            )
        )
    running_lcp = lcp.copy()
    positions = np.maximum(np.arange(len(ranks)) - 1, 0)
    for width, min_rank, min_lcp in reversed(sparse_table):
        active = np.flatnonzero(min_rank[positions] >= ranks)
        running_lcp[active] = np.minimum(
            running_lcp[active], min_lcp[positions[active]]
        )
        positions[active] = np.maximum(positions[active] - width, 0)
    return running_lcp
