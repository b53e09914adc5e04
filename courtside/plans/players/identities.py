"""Entity resolution: find the player ids that belong to the same person.

A name match alone is weak evidence, since different players often share a name. A stronger signal is career
continuity: one id's career ends, and another with a matching name starts soon after in the same team or league.
Two ids are linked when

* their names match, allowing for case, accents, word order, a shortened given name and a single typo,
* one's last game comes before the other's first, in the same season or the next,
* their style distance is within a threshold: loose for the same team, strict if only the league is the same, and
* they are mutual best matches, ranked by team and then by style. Ties are ambiguous and are not linked.

Candidates are blocked by name, league and season, so the cost is linear rather than quadratic in the number of
leagues. Guest teams are assigned to the league they visit. Each name is paired only with the team that used it,
which avoids a cross product for ids with many names and many teams.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.columns import DAY
from courtside.functions.names import tokenize_name, single_edit_keys
from courtside.league import (
    PLAYER_SEASONS,
    TEAMS,
    UNKNOWN_ID,
    SourceLeague,
    read_league,
)
from courtside.operators.components import connected_components
from courtside.operators.joins import lookup, join_without_broadcast
from courtside.plans.quality.repeats import count_name_usage
from courtside.scratch import run_with_scratch_cleanup, materialize
from courtside.session import run_concurrently, get_shuffle_partitions
from courtside.sizing import in_bounded_tasks

STYLE_STATISTICS = ("fga", "fg3a", "reb", "ast", "stl", "blk")

# Maximum distance between two ids' per-minute rates, as a mean squared z-score.
SAME_TEAM_MAX_STYLE_DISTANCE = 12.0
SAME_LEAGUE_MAX_STYLE_DISTANCE = 3.0

# Blocking keys with more rows than this are salted to spread their career starts over several tasks.
_SLICE_KEYS = 1_000


def resolve_identities(league: SourceLeague) -> DataFrame:
    """Return each player id with its stored name, ``person_id`` (the person's smallest id) and ``id_count``."""
    name_usage, stints = count_name_usage(
        league.sources, "team_id"
    ), _build_team_stints(league)
    name_usage, stints = run_concurrently(
        name_usage.sparkSession,
        lambda: materialize(
            name_usage.where(F.col("player_id") != UNKNOWN_ID), "names"
        ),
        lambda: materialize(stints, "spells"),
    )
    stored_names = name_usage.groupBy("player_id").agg(
        F.min_by("player_name", "precedence").alias("player_name")
    )
    components = connected_components(_match_successor_ids(name_usage, stints))
    identities = lookup(stored_names, components, {"player_id": "node"}, "left").select(
        "player_id", "player_name", F.coalesce("root", "player_id").alias("person_id")
    )
    component_sizes = components.groupBy("root").agg(
        (F.count("*") + 1).alias("id_count")
    )
    return lookup(identities, component_sizes, {"person_id": "root"}, "left").fillna(
        1, ["id_count"]
    )


@in_bounded_tasks
def player_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link ids that belong to the same person without merging different players who share a name."""
    return run_with_scratch_cleanup(
        spark, lambda: resolve_identities(read_league(spark, data_dir)), "identities"
    )


def _build_team_stints(league: SourceLeague) -> DataFrame:
    """Aggregate rosters and box scores to one row per player, team and season, with its date range and totals.

    Rows with a missing id or season are excluded because they cannot show when or where someone played.
    """
    sum_cols = ("seconds", *STYLE_STATISTICS)
    team_leagues = league.teams.select("team_id", "league_id")
    games = league.games.where(F.col("game_id") != UNKNOWN_ID)
    for venue in ("home", "away"):
        games = lookup(
            games,
            team_leagues.toDF("team_id", f"{venue}_league"),
            {f"team_id_{venue}": "team_id"},
            "left",
        )
    visited_league = F.expr(
        f"if(home_league = {UNKNOWN_ID}, away_league, home_league) AS visited"
    )
    stints = (
        league.lines_of(games.select("game_id", "season", DAY, visited_league))
        .unionByName(league.table(PLAYER_SEASONS), allowMissingColumns=True)
        .where(f"{UNKNOWN_ID} NOT IN (player_id, team_id, season)")
        .groupBy(*PLAYER_SEASONS.key)
        .agg(
            F.min(DAY).alias("first_date"),
            F.max(DAY).alias("last_date"),
            F.zeroifnull(F.max("visited")).alias("visited"),
            *(
                F.expr(f"sum({stat}) FILTER (WHERE seconds > 0) AS {stat}")
                for stat in sum_cols
            ),
        )
    )
    resolved_league = F.expr(f"if(league_id = {UNKNOWN_ID}, visited, league_id)")
    return lookup(stints, team_leagues, TEAMS.key).withColumn(
        "league_id", resolved_league
    )


def _match_successor_ids(name_usage: DataFrame, stints: DataFrame) -> DataFrame:
    """Return the (``earlier_id``, ``later_id``) pairs where the later id continues the earlier id's career."""
    names = (
        name_usage.withColumn("words", tokenize_name("player_name"))
        .selectExpr(
            "player_id",
            "team_id",
            "get(words, 0) AS given",
            "array_join(slice(words, 2, array_size(words)), '') AS family",
        )
        .distinct()
    )
    names = materialize(names, "name-parts").where("given IS NOT NULL")
    careers = materialize(_summarize_careers(names, stints), "careers")
    candidates = _generate_candidate_pairs(
        materialize(_build_blocking_keys(names, stints, careers), "name-keys")
    )
    for side in ("earlier", "later"):
        side_careers = careers.select("player_id", F.struct("*").alias(side))
        candidates = lookup(candidates, side_careers, {f"{side}_id": "player_id"})
    is_style_match = F.when(
        F.col("same_team"), F.zeroifnull("style_gap") <= SAME_TEAM_MAX_STYLE_DISTANCE
    ).otherwise(F.col("style_gap") <= SAME_LEAGUE_MAX_STYLE_DISTANCE)
    valid_candidates = materialize(
        candidates.where(
            "whole_name OR startswith(earlier.given, later.given) OR startswith(later.given, earlier.given)"
        )
        .where(
            """earlier.ended.season < later.began.season
               OR (earlier.ended.season = later.began.season AND earlier.ended.day < later.began.day)"""
        )
        .withColumn("style_gap", _style_distance())
        .where(is_style_match)
        .selectExpr(
            "earlier_id",
            "later_id",
            "struct(NOT same_team, isnull(style_gap), style_gap) AS doubt",
        ),
        "plausible-links",
    )
    links = valid_candidates.drop("doubt")
    for side, other_side in (("earlier_id", "later_id"), ("later_id", "earlier_id")):
        # Detect ties: breaking them by ascending and by descending id gives different matches.
        first, last = (
            F.expr(f"min_by({other_side}, struct(doubt, {tiebreaker}))")
            for tiebreaker in (other_side, f"~{other_side}")
        )
        best_matches = valid_candidates.groupBy(side).agg(
            F.when(first == last, first).alias(other_side)
        )
        links = join_without_broadcast(links, best_matches, links.columns, "left_semi")
    return links


def _summarize_careers(names: DataFrame, stints: DataFrame) -> DataFrame:
    """Return the career bounds (``began``, ``ended``), totals and longest ``given`` name for each id with a name."""
    careers = stints.groupBy("player_id").agg(
        F.expr("min(struct(season, isnull(first_date), first_date AS day)) AS began"),
        F.expr("max(struct(season, last_date AS day)) AS ended"),
        *(F.sum(stat).alias(stat) for stat in ("seconds", *STYLE_STATISTICS)),
    )
    longest_names = names.groupBy("player_id").agg(
        F.expr("max_by(given, struct(length(given), given)) AS given")
    )
    return join_without_broadcast(careers, longest_names, ["player_id"])


def _style_distance() -> Column:
    """Return the mean squared z-score of per-statistic Poisson rate tests; null if either id has no playing time."""
    squared_z_scores = [
        F.expr(
            f"""try_divide(pow(earlier.{stat} * later.seconds - later.{stat} * earlier.seconds, 2),
                           greatest(earlier.{stat} + later.{stat}, 1) * earlier.seconds * later.seconds)"""
        )
        for stat in STYLE_STATISTICS
    ]
    return sum(squared_z_scores) / len(squared_z_scores)


def _build_blocking_keys(
    names: DataFrame, stints: DataFrame, careers: DataFrame
) -> DataFrame:
    """Build blocking keys for each id at its first- and last-season teams, with the season it began or ended there."""
    boundary_stints = (
        lookup(stints, careers.select("player_id", "began", "ended"), ["player_id"])
        .where("season IN (began.season, ended.season)")
        .groupBy("player_id", "team_id", "league_id")
        .agg(
            *(
                F.expr(f"max(if(season = {bound}.season, season, NULL)) AS {bound}")
                for bound in ("began", "ended")
            )
        )
    )
    full_name_keys = F.array_append(
        single_edit_keys(F.expr("given || family")),
        single_edit_keys(F.expr("family || given"))[0],
    )
    is_full_name = F.col("whole_name")
    initial = F.left("given", F.lit(1))
    return (
        lookup(names, boundary_stints, ["player_id", "team_id"])
        .repartition(get_shuffle_partitions(names.sparkSession), *names.columns)
        .withColumn("whole_name", F.explode(F.lit([True, False])))
        .withColumn(
            "key",
            F.explode_outer(
                F.when(is_full_name, full_name_keys).otherwise(
                    single_edit_keys(F.col("family"))
                )
            ),
        )
        .withColumn(
            "name_key", F.xxhash64("league_id", F.when(~is_full_name, initial), "key")
        )
        .select("name_key", "whole_name", "player_id", "team_id", "began", "ended")
    )


def _generate_candidate_pairs(blocking_keys: DataFrame) -> DataFrame:
    """Join each career end to the career starts that share a blocking key, in the same season or the next."""
    # Nearly all keys belong to a single id in their league, so filter them out before the self-join.
    key_stats = blocking_keys.groupBy("name_key").agg(
        F.expr("min(player_id) < max(player_id) AS shared"),
        F.ceil(F.count("*") / _SLICE_KEYS).alias("slices"),
    )
    blocking_keys = lookup(
        blocking_keys,
        materialize(key_stats.where("shared"), "shared-keys"),
        ["name_key"],
    )
    career_starts = (
        blocking_keys.where("began IS NOT NULL")
        .withColumn("slice", F.pmod(F.hash("player_id"), "slices"))
        .selectExpr(
            "name_key",
            "began AS turn",
            "slice",
            "player_id AS later_id",
            "team_id AS later_team_id",
        )
    )
    career_ends = (
        blocking_keys.where("ended IS NOT NULL")
        .withColumn("turn", F.expr("explode(array(ended, ended + 1))"))
        .withColumn("slice", F.expr("explode(sequence(0, slices - 1))"))
    )
    return (
        lookup(career_ends, career_starts, ["name_key", "turn", "slice"])
        .where("player_id <> later_id")
        .groupBy(F.col("player_id").alias("earlier_id"), "later_id")
        .agg(
            F.bool_or("whole_name").alias("whole_name"),
            F.expr("bool_or(team_id = later_team_id) AS same_team"),
        )
    )
