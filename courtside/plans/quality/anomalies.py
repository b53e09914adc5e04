"""Detect box-score lines that are statistical outliers given the player and playing time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.columns import ROW_NO
from courtside.league import read_league
from courtside.operators.joins import lookup
from courtside.operators.ranking import with_rank
from courtside.scratch import (
    run_with_scratch_cleanup,
    materialize,
    materialize_with_metrics,
)
from courtside.sizing import in_bounded_tasks

# Variance of each checked statistic relative to a Poisson count. Points are overdispersed as they come in twos and threes.
DISPERSION = {
    "pts": 2.2,
    "reb": 1.0,
    "ast": 1.0,
    "stl": 1.0,
    "blk": 1.0,
    "tov": 1.0,
    "fga": 1.0,
    "fg3a": 1.0,
    "fta": 1.0,
}

# Weight of the prior, in seconds of playing time, that shrinks each player's rates toward the global average.
PRIOR_SECONDS = 3600

# Threshold in standard deviations, exceeded by chance about once in 15,000 values.
REVIEW_THRESHOLD = 4.0


def find_anomalous_lines(
    lines: DataFrame, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Return the lines to review with their most anomalous ``statistic``, ranked by score within each ``reason``.

    ``expected`` is the line's playing time multiplied by the player's leave-one-out rate, so an error cannot bias
    its own baseline. The anomaly score, ``surprise``, is the Poisson deviance residual, roughly in standard deviations.
    Scores at or above ``threshold`` are flagged as ``unusual_rate``. Lines without a player are pooled as one player.

    Lines with a nonzero statistic and zero, missing or unparseable playing time are flagged as ``no_playing_time``.
    They are scored assuming one second of play and ranked separately so that they do not dominate the ranking.
    """
    id_columns = ("game_id", "player_id", ROW_NO, "team_id")
    has_playing_time = F.zeroifnull("seconds") > 0
    sum_exprs = {
        name: F.sum(F.when(has_playing_time, F.abs(name)).otherwise(0))
        for name in ("seconds", *DISPERSION)
    }
    lines, global_totals = materialize_with_metrics(
        lines.select(*id_columns, *sum_exprs), "lines", **sum_exprs
    )
    career_totals = lines.groupBy("player_id").agg(
        *(total.alias(f"career_{name}") for name, total in sum_exprs.items())
    )

    def build_stack_args(name: str) -> str:
        prior = (
            PRIOR_SECONDS
            * ((global_totals[name] or 0) + 1)
            / (global_totals["seconds"] or PRIOR_SECONDS)
        )
        return f"'{name}', {name}, career_{name} + {prior:e}, {DISPERSION[name]:e}"

    stack_expr = (
        f"stack({len(DISPERSION)}, {', '.join(map(build_stack_args, DISPERSION))})"
    )
    expected_count = F.expr(
        f"seconds * (career - abs(observed)) / (career_seconds - seconds + {PRIOR_SECONDS})"
    )
    expected_per_second = F.expr(f"career / (career_seconds + {PRIOR_SECONDS})")
    reason = F.when(has_playing_time, "unusual_rate").otherwise("no_playing_time")
    anomalies = (
        lookup(lines, materialize(career_totals, "careers"), ["player_id"], "left")
        .selectExpr("*", f"{stack_expr} AS (statistic, observed, career, dispersion)")
        .withColumn(
            "expected",
            F.when(has_playing_time, expected_count).otherwise(expected_per_second),
        )
        .withColumn("surprise", _anomaly_score())
        .where(
            F.when(has_playing_time, F.col("surprise") >= threshold).otherwise(
                F.col("observed") != 0
            )
        )
        .groupBy(
            *id_columns,
            F.col("seconds").alias("seconds_played"),
            reason.alias("reason"),
        )
        .agg(
            F.max(F.struct("surprise", "statistic", "observed", "expected")).alias(
                "worst"
            )
        )
        .select(*id_columns, "seconds_played", "reason", "worst.*")
    )
    return with_rank(anomalies, ["reason"], "surprise", "review_rank")


@in_bounded_tasks
def box_score_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank likely data entry errors for manual review."""
    return run_with_scratch_cleanup(
        spark,
        lambda: find_anomalous_lines(read_league(spark, data_dir).lines),
        "review-queue",
    )


def _anomaly_score() -> Column:
    """Return the absolute deviance residual. Negative counts are invalid and score infinity."""
    deviance = "2 * (coalesce(observed * ln(try_divide(observed, expected)), 0) - observed + expected)"
    return F.expr(
        f"if(observed < 0, double('inf'), sqrt(abs({deviance}) / dispersion))"
    )
