"""Consistency checks for duplicate keys, player name variants and redundant columns in the sources."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.columns import ROW_NO, quoted
from courtside.league import GAMES, GAMES_DETAILS, TEAMS, SourceLeague, read_league
from courtside.operators.cleaning import impute
from courtside.operators.joins import lookup
from courtside.operators.profiling import mismatch_counts, union_with_label
from courtside.sources.raw import Sources, parquet_sources


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the duplicate keys, each with its number of distinct row versions after imputation.

    Rows are compared by a 128-bit fingerprint to avoid shuffling full rows.
    """
    value_columns = [quoted(name) for name in df.columns if name != ROW_NO]
    fingerprint = [
        F.xxhash64(F.lit(salt), *value_columns).alias(f"_fingerprint{salt}")
        for salt in range(2)
    ]
    versions = (
        impute(df)
        .groupBy(*key_columns, *fingerprint)
        .agg(
            F.count("*").alias("copies"),
            F.min(ROW_NO).alias("first"),
            F.max(ROW_NO).alias("last"),
        )
    )
    return (
        versions.groupBy(*key_columns)
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("version_count"),
            F.min("first").alias("first_row_no"),
            F.max("last").alias("last_row_no"),
        )
        .where("row_count > 1")
    )


def count_name_usage(sources: Sources, *extra_group_columns: str) -> DataFrame:
    """Count rows per player and name spelling, across rosters and box scores combined and in box scores alone.

    The load stores the name with the lowest ``precedence`` value for each player.
    """
    group_columns = ("player_id", "player_name", *extra_group_columns)
    name_dfs = [
        impute(sources(source).select(*group_columns, ROW_NO)).withColumn(
            "listed", F.lit(is_roster)
        )
        for source, is_roster in (("players", True), ("games_details", False))
    ]
    first_roster_row_no = F.min(F.when(F.col("listed"), F.col(ROW_NO)))
    return (
        DataFrame.unionByName(*name_dfs)
        .groupBy(*group_columns)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(~F.col("listed")).alias("line_count"),
            F.struct(
                first_roster_row_no.isNull(),
                F.coalesce(first_roster_row_no, F.min(ROW_NO)),
            ).alias("precedence"),
        )
    )


def find_name_variants(sources: Sources) -> DataFrame:
    """Return the stored name and the most frequent spelling for each player with multiple name spellings."""
    has_name = F.col("player_name") != ""
    frequency_sort_key = F.struct(
        (-F.col("row_count")).alias("rarity"), "player_name", "row_count"
    )
    return (
        count_name_usage(sources)
        .groupBy("player_id")
        .agg(
            F.min_by("player_name", "precedence").alias("stored_name"),
            F.count_if(has_name).alias("spelling_count"),
            F.min(F.when(has_name, frequency_sort_key)).alias("common"),
        )
        .where("spelling_count > 1")
        .selectExpr(
            "player_id",
            "stored_name AS player_name",
            "spelling_count",
            "common.player_name AS common_name",
            "common.row_count AS common_count",
        )
    )


def count_dropped_column_mismatches(league: SourceLeague) -> DataFrame:
    """Count mismatches between each redundant column dropped during loading and its retained counterpart."""
    team_id_mismatches = mismatch_counts(
        impute(league.sources("games")),
        {"visitor_team_id": "team_id_away", "home_team_id": "team_id_home"},
    )
    # Pre-aggregate by team attributes so that each team joins to a few rows instead of every box-score line.
    team_columns = ["team_id", "team_abbreviation", "team_city"]
    team_attribute_mismatches = mismatch_counts(
        lookup(
            impute(league.sources("games_details")).groupBy(*team_columns).count(),
            league.teams,
            ["team_id"],
        ),
        {"team_abbreviation": "abbreviation", "team_city": "city"},
        weight="count",
    )
    player_name_mismatches = (
        count_name_usage(league.sources)
        .groupBy("player_id")
        .agg(
            F.sum("line_count").alias("compared"),
            F.min_by("line_count", "precedence").alias("agreeing"),
        )
        .selectExpr(
            "'player_name' AS column_name",
            "coalesce(sum(compared), 0) AS rows_compared",
            "coalesce(sum(compared - agreeing), 0) AS mismatch_count",
        )
    )
    return team_id_mismatches.unionByName(team_attribute_mismatches).unionByName(
        player_name_mismatches
    )


def conflicting_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in teams, games and box scores. ``key_2`` is 0 for single-column keys."""
    sources = parquet_sources(spark, data_dir)
    reports = {}
    for table in (TEAMS, GAMES, GAMES_DETAILS):
        first_key, second_key, *_ = (*table.key, "0L")
        duplicates = find_duplicate_keys(sources(table.name), table.key)
        reports[table.name] = duplicates.selectExpr(
            f"{first_key} AS key_1", f"{second_key} AS key_2", "*"
        ).drop(*table.key)
    return union_with_label(reports, "table_name")


def player_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the players with multiple name spellings."""
    return find_name_variants(parquet_sources(spark, data_dir))


def redundant_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the columns dropped during loading are redundant."""
    return count_dropped_column_mismatches(read_league(spark, data_dir))
