"""Match probe sets against the members of a single shard by Jaccard similarity."""

from fractions import Fraction
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from courtside.llm.arrays import counts_to_offsets, concat_ranges

Numbers = TypeVar("Numbers", Column, np.ndarray)


class Threshold(NamedTuple):
    """A Jaccard threshold stored as the fraction ``above / below``, to avoid rounding errors at the boundary."""

    above: int
    below: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        return cls(
            *Fraction(similarity).limit_denominator(1_000_000).as_integer_ratio()
        )

    def most_unmatched(self, size: Column) -> Column:
        """Return the maximum number of a set's shingles that can be missing from a similar set."""
        return F.call_function(
            "div", size * (self.below - self.above), F.lit(self.below)
        )

    def is_met(self, overlap: Numbers, size: Numbers, other_size: Numbers) -> Numbers:
        """Return whether sets with these sizes and overlap meet the threshold. All inputs must be 64-bit."""
        return overlap * (self.above + self.below) >= (size + other_size) * self.above


def find_group_links(rows: pa.Table, threshold: Threshold) -> pa.Table:
    """Return (``group``, ``other_group``) edges that connect all groups with a similar probe and member.

    ``rows`` has the columns ``group``, ``size``, ``shared``, ``lists`` and ``is_probe`` for each set. Each probe scans
    its inverted lists for candidates that are not yet in its group, then verifies them by exact overlap.
    """
    group_ids, group_idx = np.unique(rows["group"].to_numpy(), return_inverse=True)
    sizes = rows["size"].to_numpy()
    is_probe = rows["is_probe"].to_numpy()
    overlaps = _OverlapCounter(rows["shared"])
    entry_counts = pc.list_value_length(rows["lists"]).to_numpy()
    entry_offsets = counts_to_offsets(entry_counts)
    row_idx = np.repeat(np.arange(len(rows)), entry_counts)
    list_keys, reach, scans = (
        field.to_numpy() for field in pc.list_flatten(rows["lists"]).flatten()
    )

    postings = np.flatnonzero(~is_probe[row_idx])
    postings = postings[np.argsort(list_keys[postings])]
    starts, ends = (
        np.searchsorted(list_keys[postings], list_keys, side)
        for side in ("left", "right")
    )
    roots = np.arange(len(group_ids))
    for probe in np.flatnonzero(is_probe).tolist():
        probe_entries = np.arange(entry_offsets[probe], entry_offsets[probe + 1])
        hits = postings[concat_ranges(starts[probe_entries], ends[probe_entries])]
        probe_entries = np.repeat(
            probe_entries, ends[probe_entries] - starts[probe_entries]
        )
        is_candidate = (roots[group_idx[row_idx[hits]]] != roots[group_idx[probe]]) & (
            scans[probe_entries] | scans[hits]
        )
        hits = hits[is_candidate]
        probe_entries = probe_entries[is_candidate]
        max_overlap = np.minimum(reach[probe_entries], reach[hits], dtype=np.int64)
        candidates = np.unique(
            row_idx[hits][
                threshold.is_met(max_overlap, sizes[probe], sizes[row_idx[hits]])
            ]
        )
        if len(candidates):
            matches = candidates[
                threshold.is_met(
                    overlaps.of(probe, candidates), sizes[probe], sizes[candidates]
                )
            ]
            roots_to_merge = roots[group_idx[np.append(matches, probe)]]
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    merged = np.flatnonzero(roots != np.arange(len(group_ids)))
    return pa.table(
        {"group": group_ids[merged], "other_group": group_ids[roots[merged]]}
    )


class _OverlapCounter:
    """Computes set intersection sizes using a boolean mask over the dictionary-encoded shingles."""

    def __init__(self, sets: pa.ChunkedArray):
        shingles = pc.dictionary_encode(pc.list_flatten(sets).combine_chunks())
        self._codes = shingles.indices.to_numpy()
        self._bounds = counts_to_offsets(pc.list_value_length(sets).to_numpy())
        self._marked = np.zeros(len(shingles.dictionary), bool)

    def of(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        probe_codes = self._codes[self._bounds[probe] : self._bounds[probe + 1]]
        starts = self._bounds[candidates]
        ends = self._bounds[candidates + 1]
        self._marked[probe_codes] = True
        is_common = self._marked[self._codes[concat_ranges(starts, ends)]]
        self._marked[probe_codes] = False
        return np.add.reduceat(
            is_common, counts_to_offsets(ends - starts)[:-1], dtype=np.int64
        )
