"""Ranking within a few very large groups, such as all players in a week."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.operators.joins import lookup
from courtside.operators.sequences import SLICE, Sequences
from courtside.scratch import materialize

# Log-scale bucketing: scores within about 0.1% of each other share a slice.
_BUCKETS_PER_LOG_UNIT = 1024


def top_with_ties(
    df: DataFrame, group_cols: Sequence[str], score_col: str, places: int, rank_col: str
) -> DataFrame:
    """Rank each group by descending ``score_col`` into ``rank_col`` and keep the rows with rank <= ``places``.

    Spark applies the limit in each task before the shuffle, so only candidate rows are shuffled.
    """
    if places < 1:
        raise ValueError(f"places must be at least 1, got {places}.")
    rank = F.rank().over(Window.partitionBy(*group_cols).orderBy(F.desc(score_col)))
    return (
        df.withColumn(rank_col, rank)
        .where(F.col(rank_col) <= places)
        .withColumn(rank_col, F.col(rank_col).cast("long"))
    )


def with_rank(
    df: DataFrame, group_cols: Sequence[str], score_col: str, rank_col: str
) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows in the group with a higher ``score_col``, which must be non-null.

    To avoid sorting a whole group, rows are counted per distinct score, a running total is computed over
    log-scale score buckets, and the resulting ranks are joined back. The ranks are materialized first so that
    Spark can tell when they are small enough to broadcast.
    """
    df = materialize(df, "to-rank")
    negated_score = -F.col(score_col)
    log_score = (
        F.signum(negated_score) * F.log1p(F.abs(negated_score)) * _BUCKETS_PER_LOG_UNIT
    )
    score_counts = (
        df.groupBy(*group_cols, score_col)
        .agg(F.count("*").alias("_tied"))
        .withColumns({"_falling": negated_score, SLICE: F.rint(log_score)})
    )
    ranks = (
        Sequences(group_cols, ["_falling"], sliced=score_counts)
        .with_running_total("_as_good", F.col("_tied"))
        .rows()
        .select(*group_cols, score_col, F.expr("_as_good - _tied + 1").alias(rank_col))
    )
    return lookup(
        df,
        materialize(ranks, "ranks"),
        [*group_cols, score_col],
        "left",
        match_nulls=True,
    )
