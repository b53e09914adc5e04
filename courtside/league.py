"""The league's five keyed tables and the rules that derive them from raw sources.

Missing values, including ids, are first imputed by type. Rows that reference an unknown team or game are dropped,
and the rest are deduplicated by key, keeping the first in file order. These rules are shared by database loads
and :class:`SourceLeague`, which applies them on the fly.
"""

from abc import ABC, abstractmethod
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions import box_score
from courtside.functions.columns import DAY, ROW_NO
from courtside.operators.cleaning import drop_columns, impute
from courtside.operators.joins import semi_join, lookup
from courtside.operators.keys import ForeignKey, TableSpec, enforce_keys, first_per_key
from courtside.operators.sequences import find_hot_keys
from courtside.scratch import materialize
from courtside.sources.raw import Sources, declared_sources
from courtside.sources.schemas import BOX_SCORE_STATISTICS
from courtside.sources.store import Store

TEAMS = TableSpec("teams", key=("team_id",))
PLAYERS = TableSpec("players", key=("player_id",))

# All players in rosters and box scores are loaded first, so this foreign key always resolves.
_PLAYER_FK = ForeignKey("player_id", PLAYERS, checked=False)
TEAM_FK = ForeignKey("team_id", TEAMS)

PLAYER_SEASONS = TableSpec(
    "player_seasons",
    key=("player_id", "team_id", "season"),
    foreign_keys=(_PLAYER_FK, TEAM_FK),
)
GAMES = TableSpec(
    "games",
    key=("game_id",),
    foreign_keys=(ForeignKey("team_id_home", TEAMS), ForeignKey("team_id_away", TEAMS)),
    partition_by=("season",),
)

# Denormalize the game's season and date onto each line, so most queries on the largest table avoid a join.
GAME_FK = ForeignKey("game_id", GAMES, inherits=(DAY, "season"))
GAMES_DETAILS = TableSpec(
    "games_details",
    key=("game_id", "player_id"),
    foreign_keys=(GAME_FK, _PLAYER_FK, TEAM_FK),
    partition_by=("season",),
    cluster_by=(DAY,),
)
LEAGUE_TABLES = (TEAMS, PLAYERS, PLAYER_SEASONS, GAMES, GAMES_DETAILS)

# Sentinel imputed for missing ids. It does not identify a real player.
UNKNOWN_ID = 0

# Game columns used by the analyses.
RESULT_COLUMNS = (
    "game_id",
    "season",
    DAY,
    "team_id_home",
    "team_id_away",
    "pts_home",
    "pts_away",
)


def incoming_teams(teams: DataFrame) -> DataFrame:
    """Prepare candidate rows for the teams table."""
    return impute(teams)


def incoming_roster_players(roster: DataFrame) -> DataFrame:
    """Prepare candidate rows for the players table. Roster names take precedence over box-score names."""
    return _distinct_names(roster, "roster")


def incoming_box_score_players(box_scores: DataFrame) -> DataFrame:
    """Prepare fallback rows for players missing from the rosters. Lines that are rejected later still contribute."""
    return _distinct_names(box_scores, "box_score")


def incoming_player_seasons(roster: DataFrame) -> DataFrame:
    """Prepare candidate rows for the table that maps players to teams by season."""
    return impute(roster.select(*PLAYER_SEASONS.key))


def incoming_games(games: DataFrame) -> DataFrame:
    """Prepare candidate rows for the games table, dropping the two redundant team id columns."""
    return impute(drop_columns(games, "home_team_id", "visitor_team_id"))


def incoming_box_scores(box_scores: DataFrame) -> DataFrame:
    """Prepare candidate rows for the box-score table, dropping columns already in the teams and players tables."""
    return impute(
        drop_columns(box_scores, "team_abbreviation", "team_city", "player_name")
    )


def _distinct_names(df: DataFrame, origin: str) -> DataFrame:
    """Deduplicate by player id and name. A hash aggregate removes the many duplicates faster than the key check."""
    names_df = (
        impute(df).groupBy("player_id", "player_name").agg(F.min(ROW_NO).alias(ROW_NO))
    )
    return names_df.withColumn("origin", F.lit(origin))


def to_numeric_box_scores(box_scores: DataFrame, *extra_cols: str) -> DataFrame:
    """Project imputed box scores to ids, statistics and metrics derived from the text columns.

    The play time and remark columns are optional. If absent, ``played`` and ``injured`` respectively are false.
    """
    input_cols = box_scores.columns
    play_time, remark = (
        F.col(name) if name in input_cols else F.lit("")
        for name in ("play_time", "remark")
    )
    numeric_cols = ("game_id", "player_id", "team_id", ROW_NO, *BOX_SCORE_STATISTICS)
    return box_scores.select(
        *(name for name in numeric_cols if name in input_cols),
        *extra_cols,
        box_score.productivity().alias("productivity"),
        box_score.played(play_time).alias("played"),
        box_score.seconds_played(play_time).alias("seconds"),
        box_score.mentions_injury(remark).alias("injured"),
    )


class League(ABC):
    """Interface to the cleaned tables used by all analyses."""

    @abstractmethod
    def table(self, spec: TableSpec) -> DataFrame:
        """Return one of ``LEAGUE_TABLES`` with all its columns."""

    @property
    def teams(self) -> DataFrame:
        return self.table(TEAMS)

    @property
    def players(self) -> DataFrame:
        return self.table(PLAYERS)

    @property
    @abstractmethod
    def games(self) -> DataFrame:
        """Each game's id, season, date, teams and score."""

    @property
    @abstractmethod
    def lines(self) -> DataFrame:
        """One :func:`to_numeric_box_scores` line per game and player, with the game's season and date."""

    @property
    @abstractmethod
    def bare_lines(self) -> DataFrame:
        """The :func:`to_numeric_box_scores` lines without game columns, for jobs that do their own join to games.

        May include lines that reference unknown games until that join is applied.
        """

    def lines_of(self, games: DataFrame) -> DataFrame:
        """Return the :func:`to_numeric_box_scores` lines for the given games, joined with the game columns."""
        return lookup(self.bare_lines, games, GAMES.key)

    @abstractmethod
    def with_names(self, df: DataFrame) -> DataFrame:
        """Add ``player_name`` to a DataFrame that covers a subset of players."""

    def heavy_players(self) -> list[int]:
        """Return the player ids that are hot keys and need their history split. Scans a single column."""
        return find_hot_keys(self._player_ids(), "player_id")

    @abstractmethod
    def _player_ids(self) -> DataFrame:
        """Return the player id of every line, possibly including rejected lines."""


class SourceLeague(League):
    """Lazy views of the tables that loading ``sources`` would produce, reading only the required columns.

    The analysis views drop text columns before deduplication, which reduces shuffle size and allows a hash
    aggregate instead of a sort. If ``season`` is set, games and lines are filtered to that season.
    """

    def __init__(self, sources: Sources, season: int | None = None):
        self.sources = sources
        self.season = season

    def table(self, spec: TableSpec) -> DataFrame:
        if spec == PLAYERS:
            return _resolve_player_names(
                self.sources("players"), self.sources("games_details")
            )
        source, prepare = {
            TEAMS: ("teams", incoming_teams),
            PLAYER_SEASONS: ("players", incoming_player_seasons),
            GAMES: ("games", incoming_games),
            GAMES_DETAILS: ("games_details", incoming_box_scores),
        }[spec]
        return _filter_by_season(
            enforce_keys(prepare(self.sources(source)), spec, self.parent_table),
            self.season,
        )

    @cached_property
    def games(self) -> DataFrame:
        results = impute(self.sources("games").select(ROW_NO, *RESULT_COLUMNS))
        return _filter_by_season(
            enforce_keys(results, GAMES, self.parent_table).drop(ROW_NO), self.season
        )

    @cached_property
    def lines(self) -> DataFrame:
        return self.lines_of(self.games.select("game_id", *GAME_FK.inherits))

    @cached_property
    def bare_lines(self) -> DataFrame:
        lines = to_numeric_box_scores(impute(self.sources("games_details")))
        if self.season is not None:
            lines = lookup(lines, self.games.select("game_id"), GAMES.key, "left_semi")
        return enforce_keys(
            lines, replace(GAMES_DETAILS, foreign_keys=(TEAM_FK,)), self.parent_table
        )

    def with_names(self, df: DataFrame) -> DataFrame:
        # Filter to the requested players first to avoid shuffling all the other names.
        df = materialize(df, "to-name")
        roster, box_scores = (
            semi_join(impute(self.sources(source)), df.select("player_id"))
            for source in ("players", "games_details")
        )
        return lookup(
            df,
            _resolve_player_names(roster, box_scores).select(
                "player_id", "player_name"
            ),
            PLAYERS.key,
        )

    def parent_table(self, spec: TableSpec) -> DataFrame:
        """Return the projection of teams or games needed to resolve a foreign key."""
        return self._team_ids if spec == TEAMS else self.games

    @cached_property
    def _team_ids(self) -> DataFrame:
        return impute(self.sources("teams").select("team_id")).distinct()

    def _player_ids(self) -> DataFrame:
        return impute(self.sources("games_details").select("player_id"))


class StoredLeague(League):
    """League tables in a loaded database. If ``season`` is set, only that season's games and box scores are read."""

    def __init__(self, store: Store, season: int | None = None):
        self.store = store
        self.season = season

    def table(self, spec: TableSpec) -> DataFrame:
        return _filter_by_season(self.store.read(spec), self.season)

    @property
    def games(self) -> DataFrame:
        return self.table(GAMES).select(*RESULT_COLUMNS)

    @property
    def lines(self) -> DataFrame:
        return to_numeric_box_scores(self.table(GAMES_DETAILS), *GAME_FK.inherits)

    @property
    def bare_lines(self) -> DataFrame:
        return to_numeric_box_scores(self.table(GAMES_DETAILS))

    def with_names(self, df: DataFrame) -> DataFrame:
        return lookup(df, self.players.select("player_id", "player_name"), PLAYERS.key)

    def _player_ids(self) -> DataFrame:
        return self.table(GAMES_DETAILS).select("player_id")


def read_league(
    spark: SparkSession, data_dir: str, season: int | None = None
) -> SourceLeague:
    """Read a league from a directory of raw Parquet sources, cleaning it on the fly."""
    return SourceLeague(declared_sources(spark, data_dir), season)


def _resolve_player_names(roster: DataFrame, box_scores: DataFrame) -> DataFrame:
    """Select each player's first-listed name from the roster, falling back to the box scores."""
    names_df = incoming_roster_players(roster).unionByName(
        incoming_box_score_players(box_scores)
    )
    ranked_df = names_df.withColumn(
        "precedence", F.struct(F.col("origin") != "roster", ROW_NO)
    )
    return first_per_key(ranked_df, PLAYERS.key, "precedence").drop("precedence")


def _filter_by_season(df: DataFrame, season: int | None) -> DataFrame:
    return (
        df
        if season is None or "season" not in df.columns
        else df.where(F.col("season") == season)
    )
