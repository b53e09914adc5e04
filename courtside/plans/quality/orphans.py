"""Referential integrity checks for team, game and player IDs in the raw sources."""

from pyspark.sql import DataFrame, SparkSession

from courtside.operators.profiling import orphan_counts, union_with_label
from courtside.sources.raw import Sources, declared_sources

# Maps each foreign key to the column it references, both as "source.column".
FOREIGN_KEYS = {
    "players.team_id": "teams.team_id",
    "games.team_id_home": "teams.team_id",
    "games.team_id_away": "teams.team_id",
    "games_details.game_id": "games.game_id",
    "games_details.team_id": "teams.team_id",
    "games_details.player_id": "players.player_id",
    "ranking.team_id": "teams.team_id",
}


def count_foreign_key_violations(sources: Sources) -> DataFrame:
    """Count total rows, rows with a missing ID, orphan rows and orphan IDs for each entry in ``FOREIGN_KEYS``."""

    def select_column(qualified_name: str) -> DataFrame:
        source, column = qualified_name.split(".")
        return sources(source).select(column)

    counts = {
        child: orphan_counts(select_column(child), select_column(parent))
        for child, parent in FOREIGN_KEYS.items()
    }
    return union_with_label(counts, "source_column")


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and orphan IDs in every source to detect an incomplete delivery before it is loaded."""
    return count_foreign_key_violations(declared_sources(spark, data_dir))
