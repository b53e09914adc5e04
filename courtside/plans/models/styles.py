"""Player similarity search and role clustering on standardized box score statistics."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.league import UNKNOWN_ID, read_league
from courtside.operators.neighbours import nearest_neighbours
from courtside.scratch import materialize_with_metrics, save, new_scratch_path
from courtside.sizing import in_bounded_tasks

PROFILE_STATISTICS = ("pts", "reb", "ast", "stl", "blk", "fg3a")
MIN_APPEARANCES = 10
NUM_ROLES = 5


def build_player_profiles(lines: DataFrame) -> DataFrame:
    """Return each player's ``appearances`` and the z-scores of their per-game ``PROFILE_STATISTICS`` means.

    Only players with at least ``MIN_APPEARANCES`` appearances are eligible.
    """
    means = (
        lines.where(F.col("played") & (F.col("player_id") != UNKNOWN_ID))
        .groupBy("player_id")
        .agg(
            F.count("*").alias("appearances"),
            *(F.avg(stat).alias(stat) for stat in PROFILE_STATISTICS),
        )
        .where(F.col("appearances") >= MIN_APPEARANCES)
    )
    metric_exprs = {
        f"{agg}_{stat}": F.expr(f"{agg}({stat})")
        for stat in PROFILE_STATISTICS
        for agg in ("avg", "stddev_pop")
    }
    means, metrics = materialize_with_metrics(means, "profiles", **metric_exprs)

    def standardize(stat: str) -> Column:
        stddev = metrics[f"stddev_pop_{stat}"]
        return (F.col(stat) - metrics[f"avg_{stat}"]) / stddev if stddev else F.lit(0.0)

    return means.withColumns({stat: standardize(stat) for stat in PROFILE_STATISTICS})


def find_nearest_neighbors(lines: DataFrame, k: int = 5) -> DataFrame:
    """Return each eligible player's ``k`` nearest neighbors by profile, across all leagues."""
    neighbors = nearest_neighbours(
        build_player_profiles(lines), "player_id", PROFILE_STATISTICS, k
    )
    return neighbors.withColumnRenamed("neighbour_id", "similar_id")


def assign_roles(
    lines: DataFrame, centres_dir: str, num_roles: int = NUM_ROLES, seed: int = 0
) -> DataFrame:
    """Cluster eligible players with k-means and return each one's ``role_id`` and ``distance`` to its centroid.

    The centroids are saved to ``centres_dir``.
    """
    profiles = build_player_profiles(lines)
    if len(profiles.select(*PROFILE_STATISTICS).distinct().take(2)) < 2:
        # K-means needs at least two distinct points to initialize.
        assignments = profiles.withColumn("role_id", F.lit(0))
    else:
        vectors = profiles.withColumn(
            "features", array_to_vector(F.array(*PROFILE_STATISTICS))
        )
        assignments = (
            KMeans(k=num_roles, seed=seed, tol=0.01, predictionCol="role_id")
            .fit(vectors)
            .transform(vectors)
        )
    centroids = assignments.groupBy("role_id").agg(
        F.count("*").alias("player_count"),
        *(F.avg(stat).alias(f"centre_{stat}") for stat in PROFILE_STATISTICS),
    )
    squared_distance = " + ".join(
        f"pow({stat} - centre_{stat}, 2)" for stat in PROFILE_STATISTICS
    )
    return assignments.join(save(centroids, centres_dir), "role_id").selectExpr(
        "player_id", "appearances", "role_id", f"sqrt({squared_distance}) AS distance"
    )


@in_bounded_tasks
def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every eligible player's five closest statistical matches."""
    return find_nearest_neighbors(read_league(spark, data_dir).lines)


@in_bounded_tasks
def player_role_clusters(
    spark: SparkSession, data_dir: str, centres_dir: str | None = None
) -> DataFrame:
    """Cluster eligible players into five roles, saving the centroids to ``centres_dir`` or a scratch directory."""
    return assign_roles(
        read_league(spark, data_dir).lines,
        centres_dir or new_scratch_path(spark, "role-centres"),
    )
