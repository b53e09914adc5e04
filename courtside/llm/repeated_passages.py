"""Exact substring deduplication across documents, using suffix arrays and longest previous factors (LPF).

No corpus-wide suffix array is built. Suffixes that share their first ``length`` bytes have the same anchor (see
:mod:`courtside.llm.stretches`), so the work can be partitioned by anchor into independent suffix arrays:

1. Count anchors across the corpus. A stretch with a unique anchor cannot match and is not shuffled again.
2. Deduplicate the remaining stretches within each block and shuffle them by anchor. To avoid skew, the windows of
   a hot anchor are partitioned by their own hash instead.
3. In each task, sort the suffixes, compute their LPFs, and emit matches of at least ``length`` bytes.
4. Remove the matched windows from each block's texts.

Hashes are only used for partitioning. Matching compares the actual bytes, so the result is exact.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.arrays import counts_to_offsets, members, chunk_ranges, run_offsets
from courtside.llm.blocks import (
    BLOCK_BYTES,
    count_repeats,
    lookup_hash_counts,
    partition_into_blocks,
)
from courtside.llm.parcels import PARCEL_SCHEMA, Route
from courtside.llm.stretches import (
    Stretches,
    find_stretches,
    first_occurrence_indices,
    max_windows_per_stretch,
    split_into_windows,
    stretch_bytes,
)
from courtside.llm.suffixes import longest_previous_factors
from courtside.llm.texts import Texts, binary_array, find_token_runs, texts_from_arrow

# Anchors with more stretches than this are treated as hot keys and spread across tasks.
HOT_ANCHOR_THRESHOLD = 16_384

_MAX_WINDOW_LENGTH = 10_000
_STRETCHES_PER_SORT = 8_192
_CLEANED_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"

# A run of windows to remove from a block: either confirmed, or only if the identical windows at ``twin`` are removed.
_MATCH_DTYPE = np.dtype([("start", "<i4"), ("twin", "<i4"), ("windows", "<u2")])
_CONFIRMED_MATCH = -1


def remove_repeated_passages(
    docs: DataFrame,
    length: int = 50,
    *,
    block_bytes: int = BLOCK_BYTES,
    hot_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs in a document with a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, the UTF-8 size ``n_bytes``, the maximal ``removed`` byte ranges, the
    ``kept`` bytes, and their decoded ``text``, in which characters split by a removal are replaced with U+FFFD.

    The first occurrence of a passage is preserved, as are repeats within a single document. Matches never span
    document boundaries and are computed on the original input, not on the cleaned text. Rows with the same id are
    not deduplicated against each other, and null ids sort last. Nothing is removed from null, empty or short texts.
    """
    if not 1 <= length <= _MAX_WINDOW_LENGTH:
        raise ValueError(
            f"length must be between 1 and {_MAX_WINDOW_LENGTH}, got {length}."
        )
    blocks = partition_into_blocks(docs, block_bytes)
    route = blocks.route

    def send_stretches(
        block_key: tuple[pa.Scalar], rows: pa.Table, anchor_counts: pa.Table
    ) -> pa.Table:
        return _send_stretches(
            block_key[0].as_py(),
            _sort_block_rows(rows),
            anchor_counts,
            route,
            length,
            hot_anchor,
        )

    def find_matches(target_key: tuple[pa.Scalar], parcels: pa.Table) -> pa.Table:
        return _find_matches(target_key[0].as_py(), parcels, route, length)

    def remove_matches(rows: pa.Table, matches: pa.Table) -> pa.Table:
        return _remove_matches(
            _sort_block_rows(rows), route.unpacked(matches, _MATCH_DTYPE)[0], length
        )

    # Use a single query plan so that Spark shuffles the texts once and reuses the exchange in all three steps.
    anchor_counts = count_repeats(
        blocks,
        lambda rows: find_stretches(texts_from_arrow(rows["text"]), length).anchors,
    )
    stretches = blocks.rows.cogroup(anchor_counts).applyInArrow(
        send_stretches, PARCEL_SCHEMA
    )
    matches = route.delivered(stretches).applyInArrow(find_matches, PARCEL_SCHEMA)
    cleaned = blocks.rows.cogroup(route.delivered(matches)).applyInArrow(
        remove_matches, _CLEANED_SCHEMA
    )
    return cleaned.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))


def _sort_block_rows(rows: pa.Table) -> pa.Table:
    """Sort a block's rows deterministically, so that the order is the same across stages and task retries."""
    return rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _stretch_dtype(length: int) -> np.dtype:
    width = max_windows_per_stretch(length) + length - 1
    return np.dtype(
        [
            ("rank", "<i8"),
            ("start", "<i4"),
            ("tag", "<u4"),
            ("windows", "<u2"),
            ("bytes", "u1", (width,)),
        ]
    )


def _build_matches(
    starts: np.ndarray,
    window_counts: np.ndarray | int,
    source_starts: np.ndarray | int = _CONFIRMED_MATCH,
) -> np.ndarray:
    matches = np.empty(len(starts), _MATCH_DTYPE)
    matches["start"], matches["windows"], matches["twin"] = (
        starts,
        window_counts,
        source_starts,
    )
    return matches


def _send_stretches(
    block_id: int,
    rows: pa.Table,
    anchor_counts: pa.Table,
    route: Route,
    length: int,
    hot_anchor: int,
) -> pa.Table:
    """Pack a block's distinct stretches with repeated anchors for the shuffle.

    Local duplicates are packed as match records addressed back to the same block.
    """
    texts = texts_from_arrow(rows["text"])
    ranks = rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
    stretches = find_stretches(texts, length)
    frequency = lookup_hash_counts(stretches.anchors, anchor_counts, route)

    regular, regular_duplicates = _deduplicate_stretches(
        texts,
        ranks,
        stretches.only((frequency > 1) & (frequency <= hot_anchor)),
        length,
    )
    hot, hot_duplicates = _deduplicate_stretches(
        texts, ranks, stretches.only(frequency > max(hot_anchor, 1)), length
    )
    windows, window_duplicates = _deduplicate_stretches(
        texts, ranks, split_into_windows(texts.data, hot, length), length
    )

    outgoing = Stretches(*map(np.concatenate, zip(regular, windows)))
    records = np.empty(len(outgoing.starts), _stretch_dtype(length))
    records["rank"] = _ranks_at(texts, ranks, outgoing.starts)
    records["start"], records["windows"], records["tag"] = outgoing
    records["bytes"] = stretch_bytes(texts.data, outgoing, length)
    local_matches = np.concatenate(
        [regular_duplicates, hot_duplicates, window_duplicates]
    )
    return pa.concat_tables(
        [
            route.packed(block_id, route.target_of(outgoing.anchors), records),
            route.packed(
                block_id, np.full(len(local_matches), block_id), local_matches
            ),
        ]
    )


def _ranks_at(texts: Texts, ranks: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return ranks[np.searchsorted(texts.bounds, positions, "right") - 1]


def _deduplicate_stretches(
    texts: Texts, ranks: np.ndarray, stretches: Stretches, length: int
) -> tuple[Stretches, np.ndarray]:
    """Return the first occurrence of each distinct stretch, and match records for the duplicates.

    A duplicate is a confirmed match if its first occurrence has a smaller rank. Otherwise it inherits that
    occurrence's result.
    """
    first_idx = first_occurrence_indices(stretch_bytes(texts.data, stretches, length))
    is_first = first_idx == np.arange(len(first_idx))
    stretch_ranks = _ranks_at(texts, ranks, stretches.starts)
    source_starts = np.where(
        stretch_ranks[first_idx] < stretch_ranks,
        _CONFIRMED_MATCH,
        stretches.starts[first_idx],
    )
    duplicates = stretches.only(~is_first)
    return stretches.only(is_first), _build_matches(
        duplicates.starts, duplicates.windows, source_starts[~is_first]
    )


def _find_matches(
    target_id: int, parcels: pa.Table, route: Route, length: int
) -> pa.Table:
    """Find matches among the received stretches and route them, with any local matches, to their source blocks."""
    records, block_ids = route.unpacked(parcels, _stretch_dtype(length))
    local_matches, local_block_ids = route.unpacked(parcels, _MATCH_DTYPE)
    tag_order = np.argsort(records["tag"])
    tag_offsets = run_offsets(records["tag"][tag_order])
    targets = [local_block_ids]
    matches = [local_matches]
    for start, end in chunk_ranges(tag_offsets, _STRETCHES_PER_SORT):
        batch_idx = tag_order[tag_offsets[start] : tag_offsets[end]]
        stretch_idx, window_idx, window_counts = _repeated_windows(
            records[batch_idx], length
        )
        targets.append(block_ids[batch_idx[stretch_idx]])
        matches.append(
            _build_matches(
                records["start"][batch_idx[stretch_idx]] + window_idx, window_counts
            )
        )
    return route.packed(target_id, np.concatenate(targets), np.concatenate(matches))


def _repeated_windows(
    stretches: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the runs of windows that also occur at a smaller rank, as (stretch index, first window, window count).

    ``stretches`` must be sorted by tag. The first pass sorts only the suffix at the start of each stretch. A stretch
    that matches in full needs no further work, since its earlier match contains all the same windows. The second
    pass sorts the suffixes at every window of the remaining stretches.
    """
    ranks = stretches["rank"]
    window_counts = stretches["windows"].astype(np.int64)
    sizes = window_counts + length - 1
    is_full_match = (
        longest_previous_factors(stretches["bytes"], sizes, ranks, length) == sizes
    )
    full_matches = np.flatnonzero(is_full_match)
    remaining = np.flatnonzero(~is_full_match)
    tag_counts = np.diff(run_offsets(stretches["tag"][remaining]))
    remaining = remaining[np.repeat(tag_counts > 1, tag_counts)]

    stretch_idx, window_idx = members(window_counts[remaining])
    stretch_idx = remaining[stretch_idx]
    suffixes = sliding_window_view(stretches["bytes"], length, axis=1)[
        stretch_idx, window_idx
    ]
    is_repeated = (
        longest_previous_factors(
            suffixes, np.full(len(window_idx), length), ranks[stretch_idx], length
        )
        > 0
    )
    return (
        np.concatenate([full_matches, stretch_idx[is_repeated]]),
        np.concatenate([np.zeros_like(full_matches), window_idx[is_repeated]]),
        np.concatenate(
            [window_counts[full_matches], np.ones(is_repeated.sum(), np.int64)]
        ),
    )


def _remove_matches(rows: pa.Table, matches: np.ndarray, length: int) -> pa.Table:
    texts = texts_from_arrow(rows["text"])
    removal_mask = _window_start_mask(matches, len(texts.data))
    span = 1
    while span < length:
        shift = min(span, length - span)
        removal_mask[shift:] |= removal_mask[:-shift].copy()
        span += shift
    starts, ends, offsets = find_token_runs(removal_mask, texts.bounds)
    text_starts = np.repeat(texts.bounds[:-1], np.diff(offsets))
    ranges = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_bytes": np.diff(texts.bounds),
            "removed": pa.ListArray.from_arrays(offsets.astype(np.int32), ranges),
            "kept": binary_array(
                texts.data[~removal_mask],
                texts.bounds - counts_to_offsets(ends - starts)[offsets],
            ),
        }
    )


def _window_start_mask(matches: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of the byte positions in a block where a repeated window starts."""
    mask = np.zeros(size, bool)
    confirmed = matches[matches["twin"] == _CONFIRMED_MATCH]
    dependent = matches[matches["twin"] != _CONFIRMED_MATCH]
    offsets = range(matches["windows"].max(initial=0))
    for offset in offsets:
        mask[confirmed["start"][confirmed["windows"] > offset] + offset] = True
    # Two passes are needed: a stretch can depend on another whose individual windows were also deduplicated.
    for offset in [*offsets, *offsets]:
        active = dependent[dependent["windows"] > offset]
        mask[active["start"] + offset] |= mask[active["twin"] + offset]
    return mask
