"""Declared schemas of the sources. Files may have extra columns and any column order."""

from collections.abc import Mapping

from pyspark.sql.types import StructType

from courtside.functions.columns import ROW_NO

BOX_SCORE_STATISTICS = (
    "fg_pct",
    "fgm",
    "fga",
    "fg3m",
    "fg3a",
    "ftm",
    "fta",
    "reb",
    "ast",
    "stl",
    "blk",
    "tov",
    "pts",
)

# Source name -> column name -> data type.
SourceColumns = Mapping[str, Mapping[str, str]]

SOURCE_COLUMNS: SourceColumns = {
    "teams": {
        "team_id": "bigint",
        "league_id": "bigint",
        "abbreviation": "string",
        "nickname": "string",
        "city": "string",
        "year_founded": "bigint",
        "arena": "string",
        "arena_capacity": "double",
        "is_active": "boolean",
    },
    "players": {
        "player_name": "string",
        "team_id": "bigint",
        "player_id": "bigint",
        "season": "bigint",
    },
    "games": {
        "game_date_est": "date",
        "game_id": "bigint",
        "game_status_text": "string",
        "home_team_id": "bigint",
        "visitor_team_id": "bigint",
        "season": "bigint",
        "team_id_home": "bigint",
        "pts_home": "double",
        "team_id_away": "bigint",
        "pts_away": "double",
        "attendance": "bigint",
    },
    "games_details": {
        "game_id": "bigint",
        "team_id": "bigint",
        "team_abbreviation": "string",
        "team_city": "string",
        "player_id": "bigint",
        "player_name": "string",
        "start_position": "string",
        "remark": "string",
        "play_time": "string",
        **dict.fromkeys(BOX_SCORE_STATISTICS, "double"),
    },
    "ranking": {
        "team_id": "bigint",
        "league_id": "bigint",
        "season_id": "bigint",
        "standingsdate": "date",
        "conference": "string",
        "games_played": "bigint",
        "wins": "bigint",
        "losses": "bigint",
        "home_record": "string",
        "road_record": "string",
    },
}

REQUEST_COLUMNS = {
    "request_id": "bigint",
    "home_season": "bigint",
    "home_team": "string",
    "away_season": "bigint",
    "away_team": "string",
}


def get_declared_schema(source: str) -> StructType:
    """Return the Parquet schema for ``source``, which is a key of ``SOURCE_COLUMNS`` or "matchups" for requests."""
    columns = (
        REQUEST_COLUMNS
        if source == "matchups"
        else {ROW_NO: "bigint", **SOURCE_COLUMNS[source]}
    )
    return StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
    )
