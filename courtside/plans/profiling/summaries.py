"""Column summaries, frequencies and previews of all five sources."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.functions.columns import ROW_NO
from courtside.operators import profiling
from courtside.operators.sequences import Sequences
from courtside.session import run_concurrently
from courtside.sources.raw import Sources, parquet_sources, read_source
from courtside.sources.schemas import SOURCE_COLUMNS

# Columns whose frequencies reveal duplicate keys, season coverage and skew.
KEY_COLUMNS = (
    "teams.team_id",
    "ranking.season_id",
    "games_details.team_id",
    "games_details.player_id",
)

# ID and date columns shown in each source's preview.
_RECORD_ID_COLUMNS = {
    "teams": "team_id",
    "players": "player_id",
    "games": "game_id",
    "games_details": "game_id",
    "ranking": "team_id",
}
_RECORD_DATE_COLUMNS = {"games": "game_date_est", "ranking": "standingsdate"}


def summarize_sources(
    spark: SparkSession,
    sources: Sources,
    summary_fn: Callable[[DataFrame], DataFrame] = profiling.column_summary,
) -> DataFrame:
    """Summarize the columns of every source with ``summary_fn``."""
    return _map_and_union_sources(
        spark, lambda source: summary_fn(sources(source).drop(ROW_NO))
    )


def rank_value_frequencies(
    sources: Sources, columns: Iterable[str] = KEY_COLUMNS
) -> DataFrame:
    """Count rows per value of each "source.column" and rank the values by descending count in ``place``."""
    counts = {}
    for qualified_name in columns:
        source, column = qualified_name.split(".")
        counts[qualified_name] = profiling.value_counts(sources(source), column)
    frequencies = profiling.union_with_label(counts, "source_column").withColumn(
        "rarity", -F.col("row_count")
    )
    sequences = Sequences.slicing_all(
        frequencies, ["source_column"], ["rarity", "column_value"]
    )
    return sequences.numbered("place").rows().drop("rarity")


def preview_sources(
    spark: SparkSession, sources: Sources, num_rows: int = 5
) -> DataFrame:
    """Return the first rows of every source, each with its ID, its date (if any) and the full row as JSON."""

    def column_or_null(df: DataFrame, name: str | None, data_type: str) -> Column:
        return (F.col(name) if name in df.columns else F.lit(None)).cast(data_type)

    def preview_source(source: str) -> DataFrame:
        preview_df = profiling.preview(sources(source), num_rows)
        return preview_df.select(
            ROW_NO,
            column_or_null(preview_df, _RECORD_ID_COLUMNS[source], "long").alias(
                "record_id"
            ),
            column_or_null(preview_df, _RECORD_DATE_COLUMNS.get(source), "date").alias(
                "record_date"
            ),
            F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row_text"),
        )

    row_number = F.row_number().over(Window.partitionBy("table_name").orderBy(ROW_NO))
    return _map_and_union_sources(spark, preview_source).select(
        "table_name",
        row_number.alias("place"),
        ROW_NO,
        "record_id",
        "record_date",
        "row_text",
    )


def profile_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and missing value count of every source column."""
    return summarize_sources(spark, parquet_sources(spark, data_dir))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every source column to distinguish keys from categorical columns."""
    return summarize_sources(
        spark, parquet_sources(spark, data_dir), profiling.distinct_estimates
    )


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact value frequencies for ``KEY_COLUMNS``."""
    return rank_value_frequencies(parquet_sources(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the teams, players and remarks that appear in roughly 1% or more of the raw box-score lines."""
    box_scores = read_source(spark, data_dir, "games_details")
    return profiling.frequent_values(
        box_scores.select("team_id", "player_id", "remark")
    )


def table_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of every source."""
    return preview_sources(spark, parquet_sources(spark, data_dir))


def _map_and_union_sources(
    spark: SparkSession, profile_fn: Callable[[str], DataFrame]
) -> DataFrame:
    profiles = run_concurrently(
        spark, *(partial(profile_fn, source) for source in SOURCE_COLUMNS)
    )
    return profiling.union_with_label(dict(zip(SOURCE_COLUMNS, profiles)), "table_name")
