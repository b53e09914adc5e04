"""Box score aggregations: by player and season, by league and position, and by day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.box_score import productivity
from courtside.functions.columns import DAY
from courtside.league import GAMES_DETAILS, TEAMS, League, read_league
from courtside.operators.joins import lookup
from courtside.operators.profiling import SKETCH_PRECISION
from courtside.operators.ranking import with_rank
from courtside.plans.games import filter_dated_rows
from courtside.sizing import in_bounded_tasks

ACTIVE_DAYS = 28


def aggregate_player_seasons(lines: DataFrame) -> DataFrame:
    """Return appearances, team count, playing time, totals, shooting and total productivity rank per player-season."""
    sum_cols = (
        "appearances",
        "seconds",
        "pts",
        "reb",
        "ast",
        "fgm",
        "fga",
        "productivity",
    )
    sum_exprs = [F.expr(f"sum({stat}) AS {stat}") for stat in sum_cols]
    # Pre-aggregate by team so that team_count does not need a distinct count.
    totals = (
        lines.withColumn("appearances", F.col("played").cast("long"))
        .groupBy("season", "player_id", "team_id")
        .agg(*sum_exprs)
        .groupBy("season", "player_id")
        .agg(F.count("*").alias("team_count"), *sum_exprs)
    )
    return with_rank(totals, ["season"], "productivity", "season_rank").selectExpr(
        "season",
        "player_id",
        "appearances",
        "team_count",
        "seconds AS seconds_played",
        "pts",
        "reb",
        "ast",
        "try_divide(fgm, fga) AS fg_pct",
        "try_divide(productivity, appearances) AS productivity_per_game",
        "season_rank",
    )


def build_productivity_cube(league: League) -> DataFrame:
    """Cube line counts, player counts and productivity by season, league and starting position; null marks a subtotal."""
    # Pre-aggregate by player, since the cube replicates each input row for every grouping set.
    player_totals = (
        league.table(GAMES_DETAILS)
        .groupBy("season", "team_id", "start_position", "player_id")
        .agg(F.count("*").alias("lines"), F.sum(productivity()).alias("total"))
    )
    return (
        lookup(player_totals, league.teams.select("team_id", "league_id"), TEAMS.key)
        .cube("season", "league_id", "start_position")
        .agg(
            F.sum("lines").alias("line_count"),
            F.count_distinct("player_id").alias("player_count"),
            F.sum("total").alias("productivity"),
        )
        .withColumn("mean_productivity", F.expr("productivity / line_count"))
    )


def count_active_players(lines: DataFrame) -> DataFrame:
    """Return each game day's appearances and approximate distinct players, for that day and the trailing 28 days.

    The input is scanned once into daily HyperLogLog sketches; only the sketches are exploded over the following days.
    """
    daily_sketches = (
        filter_dated_rows(lines)
        .where("played")
        .groupBy(DAY)
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg("player_id", SKETCH_PRECISION).alias("sketch"),
        )
    )
    is_same_day = F.col("days_later") == 0
    return (
        daily_sketches.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(ACTIVE_DAYS - 1)))
        )
        .groupBy(F.date_add(DAY, "days_later").alias(DAY))
        .agg(
            F.max(F.when(is_same_day, F.col("lines"))).alias("appearances"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "players_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("players_28_days"),
        )
        .where(F.isnotnull("appearances"))
    )


@in_bounded_tasks
def player_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every player's season statistics."""
    return aggregate_player_seasons(read_league(spark, data_dir).lines)


@in_bounded_tasks
def productivity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize productivity by season, league and starting position, with all subtotals."""
    return build_productivity_cube(read_league(spark, data_dir))


@in_bounded_tasks
def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and 28-day active player counts for each game day."""
    return count_active_players(read_league(spark, data_dir).lines)
