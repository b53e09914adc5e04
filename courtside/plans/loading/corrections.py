"""Upsert box-score corrections. The load keeps the first row per game and player; this job applies the latest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtside.functions.box_score import PRODUCTIVITY_STATISTICS
from courtside.functions.columns import ROW_NO, quoted
from courtside.league import (
    GAMES,
    GAMES_DETAILS,
    GAME_FK,
    TEAM_FK,
    TEAMS,
    incoming_box_scores,
)
from courtside.operators.cleaning import align_to
from courtside.operators.joins import join_without_broadcast, sparse_lookup
from courtside.operators.keys import join_parent
from courtside.plans.loading.load import load_temporary
from courtside.scratch import materialize, materialize_with_metrics
from courtside.sizing import in_bounded_tasks
from courtside.sources.raw import read_source
from courtside.sources.warehouse import Database

_KEY = list(GAMES_DETAILS.key)
_INHERITED_COLUMNS = GAME_FK.inherits
_REPORT_COLUMNS = ("team_id", *PRODUCTIVITY_STATISTICS)


def apply_corrections(database: Database, box_scores: DataFrame) -> DataFrame:
    """Update each stored row to its latest valid version in ``box_scores`` and return the updated rows.

    Versions are ordered by batch, then by row: ``box_scores`` takes precedence over stored data regardless of row
    numbers, and within the batch the highest ``row_no`` wins. Rows identical to the stored version are skipped, so
    the merge is idempotent. New keys are ignored; the load job inserts them.

    Each updated row includes its key's ``version_count`` in ``box_scores`` and a ``changed`` flag, which is true if
    the team, points, rebounds or assists differ. Only season partitions with updates are rewritten.
    """
    base_schema = StructType(
        [
            field
            for field in database.layout(GAMES_DETAILS)
            if field.name not in _INHERITED_COLUMNS
        ]
    )
    incoming = align_to(incoming_box_scores(box_scores), base_schema)
    changed_rows, metrics = materialize_with_metrics(
        find_changed_rows(database, incoming), "corrected-rows", rows=F.count("*")
    )
    updates = materialize(
        sparse_lookup(incoming, changed_rows, [ROW_NO], count=metrics["rows"])
        .withColumn("changed", F.struct(*_REPORT_COLUMNS) != F.col("old_values"))
        .drop("old_values"),
        "corrections",
    )
    database.merge(GAMES_DETAILS, updates)
    return updates


def find_changed_rows(database: Database, incoming: DataFrame) -> DataFrame:
    """Return the ``row_no`` of each key's latest valid row, if that row differs from the stored one.

    Reads only the games in ``incoming``. Rows are compared by hash, so only the few changed rows need to be
    fetched in full afterwards.
    """
    row_hash = F.xxhash64(*map(quoted, incoming.columns))
    latest = (
        join_parent(
            incoming.select(*_KEY, ROW_NO, "team_id", row_hash.alias("new")),
            TEAM_FK,
            database.read(TEAMS),
        )
        .groupBy(*_KEY)
        .agg(
            F.max(ROW_NO).alias(ROW_NO),
            F.max_by("new", ROW_NO).alias("new"),
            F.count("*").alias("version_count"),
        )
    )
    current = database.read_near(GAMES_DETAILS, incoming).select(
        *_KEY,
        *_INHERITED_COLUMNS,
        row_hash.alias("old"),
        F.struct(*_REPORT_COLUMNS).alias("old_values")
    )
    return (
        join_without_broadcast(latest, current, _KEY)
        .where("new <> old")
        .drop(*_KEY, "new", "old")
    )


@in_bounded_tasks
def box_score_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the box scores, merge in their corrections, and return the current version of each row."""
    database = load_temporary(spark, data_dir, TEAMS, GAMES, GAMES_DETAILS)
    updates = apply_corrections(database, read_source(spark, data_dir, "games_details"))
    box_scores = database.read(GAMES_DETAILS).select(*_KEY, ROW_NO, *_REPORT_COLUMNS)
    change_log = updates.select(*_KEY, "version_count", "changed")
    report = sparse_lookup(
        box_scores, change_log, _KEY, "left", count=change_log.count()
    )
    return report.fillna({"version_count": 1, "changed": False})
