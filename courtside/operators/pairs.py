"""Many-to-many self-joins for pairwise reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.columns import quoted
from courtside.operators.joins import lookup
from courtside.scratch import materialize, materialize_with_metrics

# Approximate number of group members on each side of the join within one tile.
TILE_SIDE = 256


def generate_pairs(
    df: DataFrame,
    group_cols: Sequence[str],
    id_column: str,
    *,
    ordered: bool,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Pair the rows of each group, returning the group columns and the remaining columns as structs ``a``, ``b``.

    With ``ordered``, both orderings of each pair and self-pairs are included. Otherwise each pair appears once,
    with the lower ``id_column`` value in ``a``.

    Cost grows with the number of pairs, so use this for pairwise output rather than for pair search. Large groups
    are salted into square tiles that are spread across tasks. Small groups are range-partitioned, so pairs that
    recur in adjacent groups can be partially aggregated within one task.
    """
    df = materialize(
        df.where(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in group_cols)),
        "members",
    )
    salt_counts = (
        df.groupBy(*group_cols)
        .agg(F.ceil(F.count("*") / tile_side).alias("_bands"))
        .where("_bands > 1")
    )
    large_groups, metrics = materialize_with_metrics(
        salt_counts, "large-groups", groups=F.count("*")
    )
    payload = F.struct(*(name for name in df.columns if name not in group_cols))
    small_groups_df = (
        lookup(df, large_groups, group_cols, "left_anti") if metrics["groups"] else df
    )
    pairs = (
        small_groups_df.repartitionByRange(*group_cols)
        .select(
            *group_cols,
            payload.alias("a"),
            F.collect_list(payload).over(Window.partitionBy(*group_cols)).alias("_all"),
        )
        .select(*group_cols, "a", F.explode("_all").alias("b"))
    )
    if metrics["groups"]:
        salted_df = lookup(df, large_groups, group_cols).withColumn(
            "_band", F.pmod(F.xxhash64(id_column), F.col("_bands"))
        )
        pairs = pairs.union(_join_tiles(salted_df, group_cols, payload))
    return (
        pairs
        if ordered
        else pairs.where(F.col(f"a.{id_column}") < F.col(f"b.{id_column}"))
    )


def _join_tiles(
    salted_df: DataFrame, group_cols: Sequence[str], payload: Column
) -> DataFrame:
    all_salts = F.expr("explode(sequence(0L, _bands - 1))")
    left = salted_df.select(
        *group_cols,
        payload.alias("a"),
        F.col("_band").alias("_row"),
        all_salts.alias("_column"),
    )
    right = salted_df.select(
        *group_cols,
        payload.alias("b"),
        all_salts.alias("_row"),
        F.col("_band").alias("_column"),
    )
    # Use a sort-merge join: a broadcast join would keep the tiles in the few tasks that read the input.
    return left.join(right.hint("merge"), [*group_cols, "_row", "_column"]).drop(
        "_row", "_column"
    )
