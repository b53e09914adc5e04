"""Split texts into stretches so that identical byte windows always fall in stretches with the same anchor.

A window's anchor is its minimizer: the minimum hash over its n-grams, where n is about half the window length. A
stretch is a run of consecutive windows that share an anchor. Only stretches with the same anchor need to be compared.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from courtside.llm.arrays import changes, members, mix64
from courtside.llm.texts import Texts, sliding_uint64, token_hashes

# Number of positions hashed per chunk, small enough to fit in the CPU cache.
_CHUNK_SIZE = 1 << 14
_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


class Stretches(NamedTuple):
    """Parallel arrays in which stretch ``i`` has ``windows[i]`` consecutive windows from byte ``starts[i]``."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    def only(self, mask: np.ndarray) -> "Stretches":
        return Stretches(self.starts[mask], self.windows[mask], self.anchors[mask])


def max_windows_per_stretch(length: int) -> int:
    """Return the maximum number of ``length``-byte windows in a stretch."""
    return length - _ngram_size(length) + 1


def find_stretches(texts: Texts, length: int) -> Stretches:
    """Assign every ``length``-byte window that lies within a single text to exactly one stretch."""
    data, offsets = texts
    window_ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[window_ends] = True
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for chunk_start in range(0, len(data) - length + 1, _CHUNK_SIZE):
        overlap = min(chunk_start, 1)
        minimizers = _min_ngram_hashes(
            data[chunk_start - overlap : chunk_start + _CHUNK_SIZE + length - 1], length
        )
        run_starts = np.flatnonzero(
            changes(minimizers)[overlap:]
            | is_boundary[chunk_start : chunk_start + len(minimizers) - overlap]
        )
        starts.append(run_starts + chunk_start)
        anchors.append(minimizers[run_starts + overlap])
    starts = np.concatenate(starts)
    anchors = mix64(np.concatenate(anchors))
    limits = np.repeat(window_ends, np.diff(np.searchsorted(starts, offsets)))
    window_counts = np.maximum(
        np.minimum(np.append(starts[1:], len(data))[: len(starts)], limits) - starts, 0
    )
    # Periodic text can keep the same anchor indefinitely, so split long runs.
    max_windows = max_windows_per_stretch(length)
    run_idx, split_idx = members(-(-window_counts // max_windows))
    return Stretches(
        starts[run_idx] + split_idx * max_windows,
        np.minimum(window_counts[run_idx] - split_idx * max_windows, max_windows),
        anchors[run_idx],
    )


def split_into_windows(
    data: np.ndarray, stretches: Stretches, length: int
) -> Stretches:
    """Split stretches into single-window stretches, each anchored by the hash of the full window."""
    stretch_idx, window_idx = members(stretches.windows)
    starts = stretches.starts[stretch_idx] + window_idx
    return Stretches(
        starts, np.ones_like(starts), mix64(token_hashes(data, starts, starts + length))
    )


def stretch_bytes(data: np.ndarray, stretches: Stretches, length: int) -> np.ndarray:
    """Return one row of bytes per stretch, zero-padded to the maximum stretch size."""
    width = max_windows_per_stretch(length) + length - 1
    rows = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[stretches.starts]
    rows[:, length:] *= (
        np.arange(1, max_windows_per_stretch(length)) < stretches.windows[:, None]
    )
    return rows


def first_occurrence_indices(rows: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each row of bytes."""
    values = pa.Array.from_buffers(
        pa.binary(rows.shape[1]), len(rows), [None, pa.py_buffer(rows.reshape(-1))]
    )
    codes = pc.dictionary_encode(values).indices.to_numpy()
    return np.flatnonzero(changes(np.maximum.accumulate(codes)))[codes]


def _ngram_size(length: int) -> int:
    return max((length - 1) // 2, 1)


def _min_ngram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Return the minimum n-gram hash in each window of ``data``."""
    ngram_size = _ngram_size(length)
    num_ngrams = len(data) - ngram_size + 1
    packed_bytes = sliding_uint64(data) << np.uint64(8 * max(8 - ngram_size, 0))
    hashes = packed_bytes[:num_ngrams] * _MULTIPLIER
    for offset in range(8, ngram_size, 8):
        hashes ^= hashes >> np.uint64(32)
        hashes += packed_bytes[min(offset, ngram_size - 8) :][:num_ngrams]
        hashes *= _MULTIPLIER
    span = 1
    ngrams_per_window = max_windows_per_stretch(length)
    while span < ngrams_per_window:
        shift = min(span, ngrams_per_window - span)
        hashes = np.minimum(hashes[:-shift], hashes[shift:])
        span += shift
    return hashes
