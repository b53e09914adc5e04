"""Exact top-k inner-product search using the threshold algorithm.

See Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware" (2001). Vectors are hash-partitioned into
shards and queries into blocks, both of bounded size, and each task handles one (shard, block) pair. It scans the
shard's sorted per-dimension lists, scores each new vector, and stops processing a query once no unseen vector can
beat its k-th result. The per-shard results are then merged. The scan terminates early when there are few dimensions
or a few dominate. With many evenly weighted dimensions it scores most vectors, as any exact search must.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from courtside.llm.arrays import members

SHARD_VECTORS = 16_384
BLOCK_QUERIES = 4_096

# Approximate number of inner products per batch when scoring vectors against a block of queries.
_BATCH_SCORES = 1 << 21
_NO_SCORE = np.iinfo(np.int64).min


def quantize(vector: Column, scale: int) -> Column:
    """Map each component ``x`` to ``floor(scale * x)``. Return null if any component is null or not finite."""
    is_finite = F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    )
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    shard_vectors: int = SHARD_VECTORS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return up to ``k`` top matches per query, with columns ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer array ``vector``, and are read twice. A query never matches a vector
    with the same id. Ties go to the smaller ``vec_id``. Rows with a null id, vector or component are dropped, and
    shorter vectors are zero-padded. Duplicate vectors count as separate matches, while queries with the same id are
    ranked together. The search fails if components are large enough that a score could overflow 64 bits.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}.")
    queries = _drop_incomplete_vectors(queries)
    vectors = _drop_incomplete_vectors(vectors)
    num_blocks = queries.count() // block_queries + 1
    num_shards = vectors.count() // shard_vectors + 1

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard.sort_by("vec_id"), k)

    candidates = (
        _group_into_tiles(queries.distinct(), "block", num_blocks, "shard", num_shards)
        .cogroup(_group_into_tiles(vectors, "shard", num_shards, "block", num_blocks))
        .applyInArrow(search_tile, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def threshold_search(
    query_ids: np.ndarray,
    queries: np.ndarray,
    vector_ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each query's top ``k`` row indices (padded with -1), their scores, and the number of products computed.

    Ties go to the earlier row. All queries scan the sorted lists together and share candidates, with the step size
    doubling on each iteration.
    """
    exact_dtype = _choose_exact_dtype(queries, vectors)
    sorted_rows = np.argsort(vectors, axis=0)
    sorted_values = np.take_along_axis(vectors, sorted_rows, axis=0)
    best_rows = np.full((len(queries), k), -1)
    best_scores = np.full((len(queries), k), _NO_SCORE)
    active = np.arange(len(queries))
    seen = np.zeros(len(vectors), bool)
    depth = num_products = 0
    while len(active) and not seen.all():
        weights = queries[active]
        positions = np.arange(depth, min(2 * depth + 1, len(vectors)))
        depth = positions[-1] + 1
        # Sorted access: read a list in descending order for a positive weight, and ascending for a negative one.
        top_rows = sorted_rows[-1 - positions][:, (weights >= 0).any(axis=0)]
        bottom_rows = sorted_rows[positions][:, (weights < 0).any(axis=0)]
        candidates = np.union1d(top_rows, bottom_rows)
        candidates = candidates[~seen[candidates]]
        seen[candidates] = True
        # Random access: compute the full score of each new candidate.
        batch_size, query_matrix = _BATCH_SCORES // len(active) + 1, weights.astype(
            exact_dtype
        )
        for rows in (
            candidates[start : start + batch_size]
            for start in range(0, len(candidates), batch_size)
        ):
            scores = (query_matrix @ vectors[rows].T.astype(exact_dtype)).astype(
                np.int64
            )
            scores[query_ids[active, None] == vector_ids[rows]] = _NO_SCORE
            best_rows[active], best_scores[active] = _merge_top_k(
                best_rows[active], best_scores[active], rows, scores
            )
            num_products += scores.size
        # The threshold is an upper bound on unseen scores. A vector that equals it could still win a tie.
        threshold = (
            np.maximum(weights, 0) @ sorted_values[-depth]
            + np.minimum(weights, 0) @ sorted_values[depth - 1]
        )
        active = active[threshold >= best_scores[active, -1]]
    return best_rows, best_scores, num_products


def _merge_top_k(
    best_rows: np.ndarray, best_scores: np.ndarray, rows: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the candidate ``rows`` and their ``scores`` into each query's current top k."""
    num_queries, k = best_rows.shape
    kth_scores = np.partition(np.hstack([best_scores, scores]), -k, axis=1)[:, -k]
    query_idx, candidate_idx = np.nonzero(
        scores >= np.maximum(kth_scores, _NO_SCORE + 1)[:, None]
    )
    all_query_idx = np.concatenate([np.repeat(np.arange(num_queries), k), query_idx])
    all_rows = np.concatenate([best_rows.ravel(), rows[candidate_idx]])
    all_scores = np.concatenate([best_scores.ravel(), scores[query_idx, candidate_idx]])
    order = np.lexsort((all_rows, ~all_scores, all_query_idx))
    top_k_idx = order[
        np.searchsorted(all_query_idx[order], np.arange(num_queries))[:, None]
        + np.arange(k)
    ]
    return all_rows[top_k_idx], all_scores[top_k_idx]


def _choose_exact_dtype(queries: np.ndarray, vectors: np.ndarray) -> type:
    """Return the fastest dtype that computes every score without rounding."""
    score_bound = np.dot(
        *(
            np.abs(matrix.astype(float)).max(axis=0, initial=0)
            for matrix in (queries, vectors)
        )
    )
    if score_bound >= 2.0**63:
        raise OverflowError("The vectors' components are too large for 64-bit scores.")
    return np.float64 if score_bound < 2.0**52 else np.int64


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    query_ids = block["vec_id"].to_numpy()
    vector_ids = shard["vec_id"].to_numpy()
    lengths_by_table = [
        pc.list_value_length(table["vector"]).to_numpy() for table in (block, shard)
    ]
    num_dims = max(lengths.max(initial=1) for lengths in lengths_by_table)
    queries, vectors = (
        np.zeros((len(lengths), num_dims), np.int64) for lengths in lengths_by_table
    )
    for matrix, table, lengths in zip(
        (queries, vectors), (block, shard), lengths_by_table
    ):
        matrix[members(lengths)] = pc.list_flatten(table["vector"]).to_numpy()
    rows, scores, _ = threshold_search(query_ids, queries, vector_ids, vectors, k)
    found = rows >= 0
    return pa.table(
        {
            "query_id": query_ids[np.nonzero(found)[0]],
            "vec_id": vector_ids[rows[found]],
            "score": scores[found],
        }
    )


def _drop_incomplete_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    return typed.where(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _group_into_tiles(
    df: DataFrame,
    bucket_col: str,
    num_buckets: int,
    replica_col: str,
    num_replicas: int,
) -> GroupedData:
    """Hash rows into buckets, replicate them for each bucket of the other input, and group by (shard, block)."""
    bucketed = df.withColumn(
        bucket_col, F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets))
    )
    return bucketed.withColumn(
        replica_col, F.explode(F.expr(f"sequence(0L, {num_replicas - 1}L)"))
    ).groupBy("shard", "block")
