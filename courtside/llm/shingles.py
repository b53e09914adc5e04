"""Convert documents to sets of word shingles, sorted by ascending document frequency."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from courtside.llm.arrays import counts_to_offsets, changes, ngram_hashes, members
from courtside.llm.blocks import (
    BLOCK_BYTES,
    count_repeats,
    lookup_hash_counts,
    partition_into_blocks,
)
from courtside.llm.texts import (
    chunk_batches,
    split_on_space,
    texts_from_arrow,
    token_hashes,
)


def shingle_sets(
    docs: DataFrame,
    width: int,
    min_shared_fraction: float,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, shingle set ``size``, and the shingles ``shared`` with other rows, rarest first.

    A shingle is the 64-bit hash of ``width`` consecutive words, after ASCII lowercasing and splitting on ASCII
    whitespace. Shorter texts produce one shingle, and texts without words produce none. ``shared`` is empty if it
    would cover less than ``min_shared_fraction`` of the set, since such a set cannot be that similar to any other.
    """
    blocks = partition_into_blocks(docs, block_bytes)
    route = blocks.route

    def sort_by_frequency(rows: pa.Table, shingle_counts: pa.Table) -> pa.Table:
        shingles, sizes = distinct_shingles(rows, width)
        frequency = lookup_hash_counts(shingles, shingle_counts, route)
        row_idx = np.repeat(np.arange(len(sizes)), sizes)
        shared_counts = np.bincount(row_idx[frequency > 1], minlength=len(sizes))
        shared_counts[shared_counts < np.floor(min_shared_fraction * sizes)] = 0
        shared_idx = np.flatnonzero((frequency > 1) & (shared_counts > 0)[row_idx])
        # The sort is stable, so shingles with equal frequency stay in hash order.
        shared_idx = shared_idx[
            np.lexsort((frequency[shared_idx], row_idx[shared_idx]))
        ]
        shared = pa.ListArray.from_arrays(
            counts_to_offsets(shared_counts).astype(np.int32),
            shingles[shared_idx].view(np.int64),
        )
        return pa.table({"doc_id": rows["doc_id"], "size": sizes, "shared": shared})

    shingle_counts = count_repeats(
        blocks, lambda rows: distinct_shingles(rows, width)[0]
    )
    return blocks.rows.cogroup(shingle_counts).applyInArrow(
        sort_by_frequency, "doc_id long, size long, shared array<long>"
    )


def distinct_shingles(rows: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each row's ``text`` as one flat array, and the count per row."""
    results = [
        _distinct_shingles(batch["text"], width)
        for batch in chunk_batches(rows.to_batches())
    ]
    shingles, sizes = zip((np.empty(0, np.uint64), np.empty(0, np.int64)), *results)
    return np.concatenate(shingles), np.concatenate(sizes)


def _distinct_shingles(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    texts = texts_from_arrow(pc.ascii_lower(column))
    words = split_on_space(texts)
    word_counts = np.diff(words.bounds)
    # Zero-pad each text's word hashes so that a short text still produces one full-width shingle.
    padded_offsets = counts_to_offsets(word_counts + width - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    row_idx, positions = members(word_counts)
    padded_idx = padded_offsets[row_idx] + positions
    padded[padded_idx] = token_hashes(texts.data, words.starts, words.ends)

    counts = np.minimum(word_counts, np.maximum(word_counts - width + 1, 1))
    shingles = ngram_hashes(padded, width)[padded_idx[positions < counts[row_idx]]]
    offsets = counts_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = changes(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], np.diff(counts_to_offsets(is_first)[offsets])
