"""Partition texts into blocks of bounded size and count hashes across blocks.

All operations are pure functions of the input rows, so Spark can safely retry any task after an executor failure.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from courtside.llm.arrays import changes
from courtside.llm.parcels import PARCEL_SCHEMA, Route

BLOCK_BYTES = 4 << 20

# Per-row overhead excluding the text, and the smallest block size that justifies the overhead of another task.
_ROW_BYTES = 64
_MIN_BLOCK_BYTES = 128 << 10

_LOCAL_COUNT = np.dtype([("tag", "<u4"), ("count", "u1")])
_TOTAL_COUNT = np.dtype([("tag", "<u4"), ("count", "<i8")])


class Blocks(NamedTuple):
    """``rows`` of ``doc_id`` and non-null ``text`` grouped by block, and the ``route`` for shuffling between blocks."""

    rows: GroupedData
    route: Route


def partition_into_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> Blocks:
    """Hash-partition whole documents into blocks of about ``block_bytes``. Scans ``docs`` once to get the total size.

    The hash includes the document id, so duplicate texts are distributed across all blocks.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    total_bytes = (
        texts.select(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
    )
    min_blocks = min(
        4 * docs.sparkSession.sparkContext.defaultParallelism,
        total_bytes // _MIN_BLOCK_BYTES,
    )
    num_blocks = max(total_bytes // block_bytes + 1, min_blocks)
    partitioned_df = texts.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks))
    )
    return Blocks(partitioned_df.groupBy("block"), Route.between(num_blocks))


def count_repeats(
    blocks: Blocks, hash_fn: Callable[[pa.Table], np.ndarray]
) -> GroupedData:
    """Count well-mixed 64-bit hashes across all blocks and send each block the totals for its duplicated hashes.

    Returns packed records per block for :func:`lookup_hash_counts`. Blocks pre-aggregate locally, so hot keys are
    cheap. A hash is identified by its target partition and 32 more bits, so about 1 in 10,000 collides with another
    at any corpus size. Counts may be overestimated, are never underestimated, and are consistent across blocks.
    """
    route = blocks.route

    def count_locally(block: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        keys = np.sort(_routing_keys(hash_fn(rows), route))
        is_run_start = changes(keys)
        is_run_start[:: np.iinfo(np.uint8).max] = True
        starts = np.flatnonzero(is_run_start)
        records = np.empty(len(starts), _LOCAL_COUNT)
        records["tag"], records["count"] = keys[starts], np.diff(
            starts, append=len(keys)
        )
        return route.packed(block[0].as_py(), keys[starts] >> np.uint64(32), records)

    def merge_counts(target: tuple[pa.Scalar], received: pa.Table) -> pa.Table:
        partial_counts, source_blocks = route.unpacked(received, _LOCAL_COUNT)
        codes = pc.dictionary_encode(
            pa.array(partial_counts["tag"].copy())
        ).indices.to_numpy()
        totals = np.bincount(codes, partial_counts["count"])[codes]
        duplicate_indices = np.flatnonzero(totals > 1)
        records = np.empty(len(duplicate_indices), _TOTAL_COUNT)
        records["tag"], records["count"] = (
            partial_counts["tag"][duplicate_indices],
            totals[duplicate_indices],
        )
        return route.packed(
            target[0].as_py(), source_blocks[duplicate_indices], records
        )

    local_counts = route.delivered(
        blocks.rows.applyInArrow(count_locally, PARCEL_SCHEMA)
    )
    return route.delivered(local_counts.applyInArrow(merge_counts, PARCEL_SCHEMA))


def lookup_hash_counts(
    hashes: np.ndarray, packed_counts: pa.Table, route: Route
) -> np.ndarray:
    """Return the corpus-wide count of each of a block's ``hashes``, given its records from :func:`count_repeats`."""
    totals, targets = route.unpacked(packed_counts, _TOTAL_COUNT)
    known_keys = targets.astype(np.uint64) << np.uint64(32) | totals["tag"]
    indices = pc.index_in(
        pa.array(_routing_keys(hashes, route)), pa.array(known_keys)
    ).fill_null(len(known_keys))
    return np.append(totals["count"], 1)[indices.to_numpy()]


def _routing_keys(hashes: np.ndarray, route: Route) -> np.ndarray:
    return route.target_of(hashes) << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)
