"""Find and quarantine the rows that a load rejects, with the rejection reason."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.columns import ROW_NO
from courtside.league import GAMES, GAMES_DETAILS, TEAMS, SourceLeague
from courtside.operators.cleaning import impute
from courtside.operators.joins import lookup, sparse_lookup
from courtside.operators.keys import TableSpec
from courtside.operators.profiling import union_with_label
from courtside.scratch import materialize_with_metrics
from courtside.session import run_concurrently
from courtside.sizing import in_bounded_tasks
from courtside.sources.raw import Sources, parquet_sources
from courtside.sources.warehouse import Database

# Maps each table to the quarantine table for its rejected rows.
QUARANTINE_TABLES = {
    table: TableSpec(f"{table.name}_rejects", key=(ROW_NO,))
    for table in (GAMES, GAMES_DETAILS)
}

_ORPHAN_REASONS = {GAMES: "unknown_game", TEAMS: "unknown_team"}


def find_rejected_rows(league: SourceLeague, table: TableSpec) -> DataFrame:
    """Return a table's rejected source rows in raw form, with the ``reason`` and their key's ``kept_row_no``."""
    id_columns = dict.fromkeys(
        (ROW_NO, *table.key, *(fk.column for fk in table.checked_keys))
    )
    source_df = impute(
        league.sources(table.name).select(*id_columns, F.struct("*").alias("raw"))
    )
    # Find keys with rejected rows from the ID columns alone, then examine full rows only for those keys.
    keys_with_rejects = (
        _with_orphan_reason(source_df, table, league)
        .groupBy(*table.key)
        .agg(
            F.min(F.when(F.isnull("fault"), F.col(ROW_NO))).alias("kept_row_no"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1 OR kept_row_no IS NULL")
    )
    keys_with_rejects, metrics = materialize_with_metrics(
        keys_with_rejects, "contested-keys", keys=F.count("*")
    )
    candidates = sparse_lookup(
        source_df, keys_with_rejects, table.key, count=metrics["keys"]
    )
    rejected = _with_orphan_reason(
        candidates.where(~F.col(ROW_NO).eqNullSafe(F.col("kept_row_no"))), table, league
    )
    return rejected.select(
        "raw.*",
        F.coalesce("fault", F.lit("repeated_key")).alias("reason"),
        "kept_row_no",
    )


def quarantine_rejects(sources: Sources, database: Database) -> DataFrame:
    """Upsert the output of :func:`find_rejected_rows` into ``QUARANTINE_TABLES`` and list all quarantined rows."""
    league = SourceLeague(sources)

    def upsert_rejects(table: TableSpec) -> DataFrame:
        database.upsert(QUARANTINE_TABLES[table], find_rejected_rows(league, table))
        quarantined = database.read(QUARANTINE_TABLES[table])
        return quarantined.select(
            ROW_NO, F.zeroifnull("game_id").alias("game_id"), "reason", "kept_row_no"
        )

    reports = run_concurrently(
        database.spark, *(partial(upsert_rejects, table) for table in QUARANTINE_TABLES)
    )
    return union_with_label(
        {table.name: report for table, report in zip(QUARANTINE_TABLES, reports)},
        "table_name",
    )


@in_bounded_tasks
def load_rejects(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Report every game and box-score row that a load would reject, with the reason.

    Full rows are written to the database at ``quarantine_dir``, or by default to a temporary database that lasts
    until the application ends.
    """
    database = (
        Database.temporary(spark)
        if quarantine_dir is None
        else Database(spark, quarantine_dir)
    )
    return quarantine_rejects(parquet_sources(spark, data_dir), database)


def _with_orphan_reason(
    df: DataFrame, table: TableSpec, league: SourceLeague
) -> DataFrame:
    """Add a ``fault`` column with the reason for the row's first foreign key violation, or null if it has none."""
    violations = []
    for fk in table.checked_keys:
        match_column = f"{fk.column}_found"
        parent_keys = league.parent_table(fk.parent).select(
            *fk.parent.key, F.lit(True).alias(match_column)
        )
        df = lookup(df, parent_keys, {fk.column: fk.parent.key[0]}, "left")
        violations.append(F.when(F.isnull(match_column), _ORPHAN_REASONS[fk.parent]))
    return df.withColumn("fault", F.coalesce(*violations))
