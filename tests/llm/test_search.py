"""Tests for exact top-k search against brute-force pairwise scoring."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from courtside.llm.search import quantize, threshold_search, top_inner_products
from tests.llm.corpora import create_df, with_clashing_columns
from tests.support import sort_rows, collect_sorted

VECTORS = pa.schema([("vec_id", pa.int64()), ("vector", pa.list_(pa.int64()))])


def brute_force_top_k(queries, vectors, k):
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
        )
        top_k = [(vec_id, -score) for score, vec_id in scored if vec_id != query_id][:k]
        yield from (
            (query_id, rank, *match) for rank, match in enumerate(top_k, start=1)
        )


@settings(deadline=None)
@given(
    arrays(
        int,
        st.tuples(st.integers(1, 40), st.integers(1, 4)),
        elements=st.integers(-3, 3),
    ),
    st.integers(1, 6),
)
def test_threshold_search_is_exact_with_ties_and_negative_weights(vectors, k):
    ids = np.arange(len(vectors))
    indexed_vectors = list(enumerate(vectors.tolist()))
    rows, scores, _ = threshold_search(ids[::3], vectors[::3], ids, vectors, k)
    actual = [
        (3 * query, rank + 1, rows[query, rank], scores[query, rank])
        for query, rank in np.argwhere(rows >= 0)
    ]
    assert actual == list(brute_force_top_k(indexed_vectors[::3], indexed_vectors, k))


def test_threshold_search_stops_early_when_bound_cannot_beat_kth_score():
    vectors = np.random.default_rng(0).normal(0, 1000, (20_000, 3)).astype(np.int64)
    ids = np.arange(20_000)
    assert threshold_search(ids[:10], vectors[:10], ids, vectors, 5)[
        2
    ] < 0.2 * 10 * len(vectors)


def test_sharded_search_matches_brute_force(spark):
    valid_rows = list(
        enumerate(np.random.default_rng(1).integers(-4, 5, (300, 8)).tolist())
    )
    valid_rows += [(300 + i, valid_rows[0][1]) for i in range(150)]
    valid_rows += [(500, []), (510, [9]), valid_rows[7], (521, [2**55 + 1])]
    invalid_rows = [(None, [1] * 8), (600, None), (610, [1, None])]
    vectors = with_clashing_columns(
        create_df(spark, valid_rows + invalid_rows, VECTORS)
    )
    result = top_inner_products(
        vectors.where("vec_id % 10 = 0"),
        vectors,
        5,
        shard_vectors=100,
        block_queries=20,
    )
    assert collect_sorted(result) == sort_rows(
        brute_force_top_k(
            [row for row in valid_rows if row[0] % 10 == 0], valid_rows, 5
        )
    )


def test_handles_fewer_than_k_vectors_and_empty_inputs(spark):
    df = create_df(spark, [(1, [1]), (2, [-3])], VECTORS)
    empty_df = create_df(spark, [], VECTORS)
    assert collect_sorted(top_inner_products(df, df, 5)) == [
        (1, 1, 2, -3),
        (2, 1, 1, -3),
    ]
    assert (
        top_inner_products(df, empty_df, 5).isEmpty()
        and top_inner_products(empty_df, df, 5).isEmpty()
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    embeddings = [
        [0.999, -0.001],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
    ]
    schema = pa.schema([("id", pa.int64()), ("embedding", pa.list_(pa.float32()))])
    df = create_df(spark, enumerate(embeddings), schema)
    actual = collect_sorted(df.select("id", quantize(F.col("embedding"), 256)))
    assert actual == list(enumerate([[255, -1], [], None, None, None, None]))
