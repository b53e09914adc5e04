"""Joins that tolerate key skew and avoid broadcasting large tables."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import quoted
from courtside.session import get_shuffle_partitions

# Up to this many keys need no Bloom filter, since Spark broadcasts them.
FEW_KEYS = 1_000

# The Bloom filter is a table of 64-bit words. It is capped at 8 MB, after which the false positive rate rises.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4
_MOST_WORDS = 1 << 20

_WIDENED_TYPES = dict.fromkeys(("tinyint", "smallint", "int"), "bigint")


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``rows``, which may be heavily skewed, to the matching row of ``lookup_df``.

    ``on`` lists the shared join keys, or maps columns of ``rows`` to columns of ``lookup_df``. The result has
    the columns of ``rows`` followed by the non-key columns of ``lookup_df``. If every row has a match, prefer a
    left join: it prevents Spark from broadcasting ``rows`` based on a poor size estimate.

    Every league table grows with the data, so there is no broadcast hint: Spark broadcasts a side when its
    measured size is under the session's threshold, and shuffles otherwise. Adaptive query execution (AQE) then
    splits a hot key across tasks, but only if both sides come directly from a shuffle and no downstream step
    depends on the join's partitioning. Joining on temporary copies of the keys guarantees both.
    """
    key_mapping = dict(on) if isinstance(on, Mapping) else {name: name for name in on}
    left_keys = [f"_left_key{i}" for i in range(len(key_mapping))]
    right_keys = [f"_right_key{i}" for i in range(len(key_mapping))]
    value_cols = [
        quoted(name) for name in lookup_df.columns if name not in key_mapping.values()
    ]
    left = rows.selectExpr(
        "*", *map(_copy_without_partitioning, key_mapping, left_keys)
    )
    right = lookup_df.selectExpr(
        *value_cols, *map(_copy_without_partitioning, key_mapping.values(), right_keys)
    )
    equality_op = "<=>" if match_nulls else "="
    condition = " AND ".join(
        f"{a} {equality_op} {b}" for a, b in zip(left_keys, right_keys)
    )
    return left.join(right, F.expr(condition), how).drop(*left_keys, *right_keys)


def salted_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Mapping[str, str],
    heavy: Sequence[Any],
    salt_cols: Sequence[str],
) -> DataFrame:
    """Run an inner :func:`lookup` on one column, salting the hot keys in ``heavy`` with a hash of ``salt_cols``.

    AQE works from compressed sizes and splits by map task, so it can miss a hot key. Explicit salting always applies.
    """
    if not heavy:
        return lookup(rows, lookup_df, on)
    ((key, lookup_key),), num_partitions = on.items(), get_shuffle_partitions(
        rows.sparkSession
    )
    num_salts, num_replicas = (
        F.when(F.col(name).isin(*heavy), num_partitions).otherwise(1)
        for name in (key, lookup_key)
    )
    salted = rows.withColumn("_part", F.pmod(F.hash(*salt_cols), num_salts))
    replicated = lookup_df.withColumn(
        "_part", F.explode(F.sequence(F.lit(0), num_replicas - 1))
    )
    return lookup(salted, replicated, {**on, "_part": "_part"}).drop("_part")


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, count: int, *, even_few: bool = False
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows``, without shuffling it, into possible matches for ``keys`` and definite non-matches.

    ``count`` is the number of keys. The first result contains every match, including null keys, plus a few false
    positives. If there are at most ``FEW_KEYS`` keys or the key types differ, returns ``(rows, None)``.
    ``even_few`` applies the filter to small key sets too, for callers with no later join that would broadcast them.
    """
    key_types, row_types = (
        {name: _WIDENED_TYPES.get(dtype, dtype) for name, dtype in side.dtypes}
        for side in (keys, rows)
    )
    if (
        count <= FEW_KEYS and not even_few
    ) or not key_types.items() <= row_types.items():
        return rows, None
    key_exprs = (
        f"bigint({quoted(name)})" if dtype == "bigint" else quoted(name)
        for name, dtype in key_types.items()
    )
    key_hash = f"xxhash64({', '.join(key_exprs)})"
    num_words = min(count // _KEYS_PER_WORD + 1, _MOST_WORDS)
    word_idx = F.expr(f"pmod(shiftright({key_hash}, {6 * _BITS_PER_KEY}), {num_words})")
    bit_positions = (
        f"int(shiftright({key_hash}, {6 * i}) & 63)" for i in range(_BITS_PER_KEY)
    )
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_filter = keys.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    joined = rows.join(F.broadcast(bloom_filter), word_idx == F.col("_word"), "left")
    might_match = F.zeroifnull("_bits").bitwiseAND(bitmask) == bitmask
    return joined.where(might_match).drop("_word", "_bits"), joined.where(
        ~might_match
    ).drop("_word", "_bits")


def sparse_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    count: int,
    match_nulls: bool = False,
) -> DataFrame:
    """Run a :func:`lookup` with few expected matches, using a Bloom filter to avoid shuffling non-matching rows.

    ``lookup_df`` should be materialized, and ``count`` is its row count.
    """
    candidates, unmatched = split_by_bloom_filter(
        rows, lookup_df.select(*map(quoted, on)), count
    )
    joined = lookup(candidates, lookup_df, on, how, match_nulls=match_nulls)
    if unmatched is None or how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def _copy_without_partitioning(name: str, alias: str) -> str:
    """Return SQL that copies a column without inheriting its partitioning, which a plain alias would do."""
    return f"greatest({quoted(name)}, {quoted(name)}) AS {alias}"


def join_without_broadcast(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two similarly sized tables that each have about one row per ``key``.

    Keys compress so well that millions of them on disk can look small enough for Spark to broadcast. Broadcasting
    gains nothing here: there is no skew, and a side that was just grouped by the key is not shuffled again.
    """
    return left.join(right.hint("merge"), list(key), how)


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the rows that match a row of ``keys`` on all of its columns."""
    return lookup(rows, keys.distinct(), keys.columns, "left_semi")
