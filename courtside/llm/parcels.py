"""Batch many small records into a few compressed rows for shuffling.

Jobs that process every word or byte of a corpus emit hundreds of records per document. Each task therefore batches
its records for one target into a single row, a parcel, and Spark shuffles the parcels. There is one target per text
block, so each receives a bounded amount of data regardless of corpus size. With very many blocks, parcels would hold
only a record or two, so they are instead batched by district (a range of consecutive blocks), and a relay stage
repartitions them by target block in a second shuffle.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from courtside.llm.arrays import run_offsets

PARCEL_SCHEMA = "target long, origin long, width int, records binary"

# Maximum number of blocks for a direct, single-stage shuffle.
DIRECT_BLOCKS = 16_384

# A relayed record ends with a block offset within a district: the target's before the relay, the origin's after it.
_ADDRESS_DTYPE = np.dtype("<u2")


class Route(NamedTuple):
    """Shuffle routing for ``count`` blocks. Every ``district`` consecutive blocks share relays; 1 disables relaying."""

    count: int
    district: int

    @classmethod
    def between(cls, count: int) -> "Route":
        return cls(count, 1 if count <= DIRECT_BLOCKS else math.isqrt(count) + 1)

    def target_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map each 64-bit hash to a target block using only its upper 32 bits."""
        return (hashes >> np.uint64(32)) * np.uint64(self.count) >> np.uint64(32)

    def packed(self, origin: int, targets: np.ndarray, records: np.ndarray) -> pa.Table:
        """Serialize ``records`` into ``PARCEL_SCHEMA`` rows that route each record to its target."""
        targets = targets.astype(np.int64)
        matrix = _to_byte_matrix(records)
        if self.district > 1:
            offsets = targets % self.district
            targets = targets - offsets
            matrix = _append_addresses(matrix, offsets)
        return _pack_parcels(origin, targets, matrix)

    def delivered(self, parcels: DataFrame) -> GroupedData:
        """Group ``parcels`` by target block, running the relay stage first if needed."""
        if self.district > 1:
            base_origin = F.col("origin") - F.col("origin") % self.district
            parcels = parcels.groupBy("target", base_origin, "width").applyInArrow(
                _relay, PARCEL_SCHEMA
            )
        return parcels.groupBy("target")

    def unpacked(
        self, received: pa.Table, dtype: np.dtype
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the received records of ``dtype``, identified by byte width, and the origin block of each."""
        if self.district == 1:
            matrix, origins = _unpack_parcels(received, dtype.itemsize)
        else:
            matrix, origins = _unpack_parcels(
                received, dtype.itemsize + _ADDRESS_DTYPE.itemsize
            )
            matrix, offsets = _split_addresses(matrix)
            origins += offsets
        return matrix.ravel().view(dtype), origins


def _relay(relay: tuple[pa.Scalar, ...], received: pa.Table) -> pa.Table:
    base_target, base_origin, width = (scalar.as_py() for scalar in relay)
    matrix, origins = _unpack_parcels(received, width)
    matrix, offsets = _split_addresses(matrix)
    return _pack_parcels(
        base_origin,
        base_target + offsets,
        _append_addresses(matrix, origins - base_origin),
    )


def _pack_parcels(origin: int, targets: np.ndarray, matrix: np.ndarray) -> pa.Table:
    order = np.argsort(targets, kind="stable")
    targets, matrix, width = targets[order], matrix[order], matrix.shape[1]
    bounds = run_offsets(targets).tolist()
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = [
        compress(matrix[start:end].tobytes(_choose_layout(width)))
        for start, end in zip(bounds, bounds[1:])
    ]
    return pa.table(
        {
            "target": targets[bounds[:-1]],
            "origin": np.full(len(payloads), origin, np.int64),
            "width": np.full(len(payloads), width, np.int32),
            "records": pa.array(payloads, pa.binary()),
        }
    )


def _unpack_parcels(received: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    received, decompress = (
        received.filter(pc.field("width") == width),
        zstandard.ZstdDecompressor().decompress,
    )
    chunks = [
        np.frombuffer(decompress(payload), np.uint8).reshape(
            (-1, width), order=_choose_layout(width)
        )
        for payload in received["records"].to_pylist()
    ]
    sizes = np.array([len(chunk) for chunk in chunks], np.int64)
    matrix = np.empty((sizes.sum(), width), np.uint8)
    np.concatenate([matrix[:0], *chunks], out=matrix)
    return matrix, np.repeat(received["origin"].to_numpy(), sizes)


def _to_byte_matrix(records: np.ndarray) -> np.ndarray:
    return (
        np.ascontiguousarray(records).view(np.uint8).reshape(-1, records.dtype.itemsize)
    )


def _append_addresses(matrix: np.ndarray, addresses: np.ndarray) -> np.ndarray:
    return np.hstack([matrix, _to_byte_matrix(addresses.astype(_ADDRESS_DTYPE))])


def _split_addresses(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    records, addresses = np.hsplit(matrix, [-_ADDRESS_DTYPE.itemsize])
    return records, addresses.ravel().view(_ADDRESS_DTYPE).astype(np.int64)


def _choose_layout(width: int) -> str:
    """Use column-major order for short, numeric records, where it compresses best, and row-major for long text ones."""
    return "F" if width <= 16 else "C"
