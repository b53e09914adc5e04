"""Approximate nearest-neighbour search for low-dimensional data, linear in the number of points.

Points are sorted along several randomly rotated and shifted Z-order curves. Each ordering is split into
equal-sized blocks, and neighbours are searched within each block. Nearby points separated on one curve are likely
to share a block on another. Blocks are assigned by row position rather than by region, so dense clusters and
duplicate points produce more blocks instead of a skewed one.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.sequences import Sequences
from courtside.session import get_shuffle_partitions

BLOCK_SIZE = 768
CURVES = 10

# The Z-order grid spans [-_EXTENT, _EXTENT] on each axis, which suits standardized features.
_EXTENT = 8.0


def nearest_neighbours(
    points: DataFrame,
    id_column: str,
    features: Sequence[str],
    count: int,
    *,
    block_size: int = BLOCK_SIZE,
    num_curves: int = CURVES,
    seed: int = 0,
) -> DataFrame:
    """Return ``count`` neighbours per point as its id, ``place`` (rank), ``neighbour_id`` and exact ``distance``.

    The search is approximate; increasing ``num_curves`` improves recall. ``points`` is evaluated more than once,
    so it should be cheap to read.
    """
    if block_size <= count:
        raise ValueError("A block must hold more points than the neighbours asked for.")
    num_points = points.count()
    num_blocks = max(1, num_points // block_size)
    coord_cols = [f"x{axis}" for axis in range(len(features))]
    schema = ", ".join(
        [
            "id long",
            *(f"{name} double" for name in coord_cols),
            "curve long",
            "cell long",
        ]
    )
    encoded_df = (
        points.select(id_column, *features)
        .toDF("id", *coord_cols)
        .mapInArrow(_make_curve_mapper(coord_cols, num_curves, seed), schema)
    )
    candidates = (
        Sequences.slicing_all(encoded_df, ["curve"], ["cell", "id"])
        .numbered("position")
        .rows()
        .selectExpr(
            "curve",
            f"(position - 1) * {num_blocks}L div {max(num_points, 1)}L AS block",
            "id",
            *coord_cols,
        )
        .repartition(get_shuffle_partitions(points.sparkSession), "curve", "block")
        .groupBy("curve", "block")
        .applyInArrow(
            _make_block_searcher(coord_cols, count),
            "id long, distance double, neighbour_id long",
        )
    )
    # The collected set is bounded: each point has at most num_curves * count candidates.
    closest = F.slice(
        F.sort_array(F.collect_set(F.struct("distance", "neighbour_id"))), 1, count
    )
    return (
        candidates.groupBy("id")
        .agg(closest.alias("closest"))
        .select("id", F.posexplode("closest"))
        .selectExpr(
            f"id AS {id_column}", "pos + 1 AS place", "col.neighbour_id", "col.distance"
        )
    )


# Both UDFs below are closures, so they are serialized with the job and executors need not import this package.


def _make_curve_mapper(
    coord_cols: list[str], num_curves: int, seed: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that emits each point once per curve, with its Z-order index."""
    num_dims = len(coord_cols)
    bits_per_dim = min(62 // num_dims, 20)
    rng = np.random.default_rng(seed)
    rotations = [
        np.linalg.qr(rng.normal(size=(num_dims, num_dims)))[0]
        for _ in range(num_curves)
    ]
    shifts = rng.uniform(-1, 1, size=(num_curves, num_dims)) + _EXTENT
    # A cell's Z-order index (Morton code) interleaves the bits of its coordinates.
    bit_weights = 1 << np.arange(bits_per_dim * num_dims).reshape(
        bits_per_dim, num_dims
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = np.column_stack(
                [batch[name].to_numpy(zero_copy_only=False) for name in coord_cols]
            )
            for curve, (rotation, shift) in enumerate(zip(rotations, shifts)):
                scaled = (vectors @ rotation + shift) / (2 * _EXTENT) * 2**bits_per_dim
                grid = np.clip(scaled, 0, 2**bits_per_dim - 1).astype(np.int64)
                z_indices = sum(
                    ((grid >> bit) & 1) @ bit_weights[bit]
                    for bit in range(bits_per_dim)
                )
                curve_batch = batch.append_column(
                    "curve", pa.array(np.full(len(z_indices), curve))
                )
                yield curve_batch.append_column("cell", pa.array(z_indices))

    return encode_batches


def _make_block_searcher(
    coord_cols: list[str], count: int
) -> Callable[[pa.Table], pa.Table]:
    """Build a UDF that finds each point's ``count`` nearest neighbours in a block under twice the block size."""

    def search_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        ids = block["id"].to_numpy()
        vectors = np.column_stack([block[name].to_numpy() for name in coord_cols])
        # Squared distance minus the query point's squared norm, which does not affect its neighbour ranking.
        distance_scores = np.einsum("ik,kj->ij", -2 * vectors, vectors.T.copy())
        distance_scores += (vectors**2).sum(axis=1)
        np.fill_diagonal(distance_scores, np.inf)
        nearest = np.empty((min(count, len(ids) - 1), len(ids)), dtype=np.intp)
        for neighbour_indices in nearest:
            neighbour_indices[:] = distance_scores.argmin(axis=1)
            distance_scores[np.arange(len(ids)), neighbour_indices] = np.inf
        distances = np.linalg.norm(vectors[nearest] - vectors, axis=2)
        return pa.table(
            {
                "id": np.tile(ids, len(nearest)),
                "distance": distances.ravel(),
                "neighbour_id": ids[nearest].ravel(),
            }
        )

    return search_block
