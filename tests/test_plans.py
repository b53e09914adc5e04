"""Tests for the physical plan properties that jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from courtside.league import (
    GAMES,
    GAMES_DETAILS,
    PLAYERS,
    TEAMS,
    incoming_box_scores,
    read_league,
)
from courtside.operators.joins import lookup
from courtside.operators.key_filter import KeyFilter
from courtside.operators.keys import TableSpec, enforce_keys
from courtside.operators.matrices import multiplying
from courtside.operators.profiling import preview
from courtside.plans.leaders.refresh import read_lines_by_keys, join_game_weeks
from courtside.plans.leaders.weekly import (
    find_weekly_leaders,
    select_leaders,
    get_leaders_with_names,
    aggregate_weekly_totals,
)
from courtside.plans.loading.corrections import find_changed_rows
from courtside.plans.loading.load import load_temporary
from courtside.plans.loading.values import conform_storage_types, impute_by_type
from courtside.plans.profiling.lookups import game_lookup
from courtside.plans.quality.validation import box_score_validation
from courtside.scratch import save
from courtside.sources.raw import read_source
from courtside.sources.warehouse import Database
from tests.support import get_final_plan, collect_sorted, count_scanned_rows

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_applies_between_aggregations_on_join_key(spark, configure, how):
    configure({**NO_BROADCAST_CONF, **AGGRESSIVE_SKEW_JOIN_CONF})
    skewed_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "if(id % 4 > 0, 0, id % 997) AS key", "xxhash64(id) AS value"
    )
    lookup_df = spark.range(2000).groupBy(F.expr("id % 997 AS key")).count()
    assert "skew=true" in get_final_plan(
        lookup(skewed_df, lookup_df, ["key"], how)
        .groupBy("key")
        .agg(F.max(F.struct("*")))
    )


def test_single_season_query_prunes_partitions_and_columns(spark, small_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    database = load_temporary(spark, small_dir, TEAMS, PLAYERS, GAMES, GAMES_DETAILS)
    plan = get_final_plan(find_weekly_leaders(spark, database, 2019))
    (scan,) = (
        line
        for line in plan.splitlines()
        if "FileScan" in line and "games_details" in line
    )
    assert re.search(r"PartitionFilters: \[[^]]*season#\d+L = 2019", scan)
    assert (
        "ReadSchema: struct<player_id:bigint,reb:double,ast:double,pts:double,game_date_est:date>"
        in scan
    )
    assert (
        "game_id" not in plan
    ), "stored lines carry their date, so the games are not joined"


def test_key_filter_prunes_partitions_and_pushes_down_key_range(
    spark, small_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    games_df = load_temporary(spark, small_dir, TEAMS, GAMES).read(GAMES)
    expected_df = games_df.where("season = 2018 AND pts_home > pts_away")
    filtered_df = KeyFilter(expected_df.select("game_id", "season")).apply(games_df)
    assert collect_sorted(filtered_df) == collect_sorted(expected_df)
    plan = get_final_plan(filtered_df)
    assert re.search(r"PartitionFilters: \[[^]]*season#\d+L >= 2018", plan)
    assert "GreaterThanOrEqual(game_id," in plan


@pytest.fixture
def season_of_games(spark):
    """Return a database with one team and 30,000 games across 200 days."""
    database = Database.temporary(spark)
    database.insert(TEAMS, spark.range(1, 2).toDF("team_id"))
    date_expr = "DATE '2019-10-06' + int(id % 200) AS game_date_est"
    database.insert(
        GAMES,
        spark.range(30_000).selectExpr("id AS game_id", date_expr, "2019L AS season"),
    )
    return database


def generate_box_score_lines(spark, num_rows, game_id_expr):
    column_exprs = (
        "id AS player_id",
        "id AS row_no",
        "1L AS team_id",
        "1D AS pts",
        "1D AS reb",
        "1D AS ast",
    )
    return spark.range(0, num_rows, 1, 8).selectExpr(
        f"{game_id_expr} AS game_id", *column_exprs
    )


def test_small_batch_with_outlier_key_skips_most_of_large_table(spark, database):
    spec = TableSpec("answers", key=("id",))
    database.insert(spec, spark.range(2**60, 2**60 + 1_000_000).repartition(2))
    batch_df = (
        spark.range(2**60 + 999_000, 2**60 + 1_001_000)
        .union(spark.range(2**60, 2**60 + 1))
        .union(spark.range(1))
    )
    candidates_df = database.read_near(spec, batch_df)
    assert candidates_df.count() == 1_001 and count_scanned_rows(candidates_df) < 30_000


def test_small_box_score_batch_skips_most_of_season_partition(spark, season_of_games):
    season_of_games.append_new(
        GAMES_DETAILS, generate_box_score_lines(spark, 1_200_000, "id div 40")
    )
    season_of_games.compact(GAMES_DETAILS)
    batch_df = generate_box_score_lines(spark, 1_200_000, "id div 40").where(
        "game_id = 0 OR game_id > 29995"
    )
    affected_weeks_filter = KeyFilter(
        join_game_weeks(season_of_games, batch_df).select("season", "week_start")
    )
    assert (
        count_scanned_rows(season_of_games.read_near(GAMES_DETAILS, batch_df)) < 60_000
    )
    assert "GreaterThanOrEqual(game_date_est,2019-10-06)" in str(
        read_lines_by_keys(season_of_games, affected_weeks_filter)
        ._jdf.queryExecution()
        .sparkPlan()
        .collectLeaves()
        .head()
        .metadata()
    )


def test_key_ranges_cover_all_keys_in_large_key_set(spark):
    key_expr = "nullif(xxhash64(id) >> int(id % 64), -1) AS key"
    date_expr = "DATE '2020-01-01' + int(id) AS day"
    df = spark.range(5_000).selectExpr(key_expr, date_expr)
    keys_df = df.where("unix_date(day) % 3 = 0")
    assert collect_sorted(KeyFilter(keys_df).apply(df)) == collect_sorted(keys_df)


def test_skewed_game_is_distributed_across_tasks(spark, season_of_games, configure):
    configure(
        {
            **NO_BROADCAST_CONF,
            **AGGRESSIVE_SKEW_JOIN_CONF,
            "spark.sql.shuffle.partitions": "32",
        }
    )
    box_scores_df = generate_box_score_lines(
        spark, 180_000, "if(id % 3 = 0, 7, id % 30000)"
    )
    season_of_games.append_new(GAMES_DETAILS, box_scores_df.where("row_no < 90000"))
    new_rows_df = season_of_games.new_rows(GAMES_DETAILS, box_scores_df)
    rows_per_task = [
        count
        for _, count in new_rows_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 90_000 and max(rows_per_task) < 9_000
    assert "Join" not in get_final_plan(
        season_of_games.read_near(GAMES_DETAILS, box_scores_df)
    )


def test_correction_pushes_down_season_date_and_game_filters(
    spark, small_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    database = load_temporary(spark, small_dir, TEAMS, GAMES, GAMES_DETAILS)
    original_df = (
        database.read(GAMES_DETAILS)
        .where("season = 2018 AND game_date_est IS NOT NULL")
        .limit(1)
    )
    correction_df = spark.createDataFrame(
        original_df.drop("season", "game_date_est")
        .withColumn("pts", F.lit(99.0))
        .toArrow()
    )
    plan = get_final_plan(find_changed_rows(database, correction_df))
    assert re.search(
        r"PartitionFilters: \[[^]]*season#\d+L >= 2018[^]]*season#\d+L <= 2018", plan
    )
    assert (
        "GreaterThanOrEqual(game_id," in plan
        and "GreaterThanOrEqual(game_date_est," in plan
    )


def test_matrix_vector_product_does_not_shuffle_matrix(spark, configure, tmp_path):
    configure(NO_BROADCAST_CONF)
    matrix_df = spark.range(33_000).selectExpr(
        "id % 10 AS game", "if(id % 3 = 0, 0, id % 700) AS player", "2D AS weight"
    )
    with multiplying(
        save(matrix_df, str(tmp_path / "entries")), "game", "player"
    ) as multiply:
        product_df = multiply(
            spark.range(700).selectExpr("id AS player", "double(id + 1) AS value")
        )
        assert collect_sorted(product_df) == collect_sorted(
            matrix_df.groupBy("game").agg(F.expr("sum(weight * (player + 1))"))
        )
        plan_above_matrix_scan = get_final_plan(product_df).split("InMemoryTableScan")[
            0
        ]
    assert "Exchange" not in plan_above_matrix_scan.split("Join")[1]


def test_preview_reads_full_rows_only_from_matching_file(spark, tmp_path):
    partitioned_df = spark.range(0, 1000, 1, 10).selectExpr(
        "1000 - id AS row_no", "string(id) AS note"
    )
    preview_df = preview(save(partitioned_df, str(tmp_path / "notes")))
    assert [row.row_no for row in preview_df.collect()] == [1, 2, 3, 4, 5]
    assert count_scanned_rows(preview_df) == 100


def test_leaders_apply_group_limit_before_shuffle_without_forced_broadcast(
    spark, small_dir, configure
):
    configure(NO_BROADCAST_CONF)
    league = read_league(spark, small_dir)
    # The leaders are materialized before player names are joined, so the job has two plans.
    plan = get_final_plan(
        select_leaders(aggregate_weekly_totals(league.lines))
    ) + get_final_plan(get_leaders_with_names(league))
    assert re.search(r"WindowGroupLimit \[season.*Partial", plan)
    assert not re.search("Broadcast|Cartesian|Python", plan)


def test_partial_deduplication_runs_before_shuffle(spark, small_dir):
    league = read_league(spark, small_dir)
    assert re.search(
        r"WindowGroupLimit \[game_id.*player_id.*Partial",
        get_final_plan(league.table(GAMES_DETAILS)),
    )
    assert re.search(
        r"HashAggregate\(keys=\[game_id.*player_id.*partial_min_by",
        get_final_plan(league.lines),
    )


def test_duplicates_and_existing_keys_are_removed_in_one_shuffle(
    spark, small_dir, configure
):
    configure(NO_BROADCAST_CONF)
    database = load_temporary(spark, small_dir, TEAMS, GAMES, GAMES_DETAILS)
    existing_df = database.read(GAMES_DETAILS).where("season < 2019")
    incoming_df = incoming_box_scores(read_source(spark, small_dir, "games_details"))
    plan = get_final_plan(
        enforce_keys(incoming_df, GAMES_DETAILS, database.read, existing_df)
    )
    assert (
        len(re.findall(r"Exchange hashpartitioning\(game_id#\d+L, player_id", plan))
        == 2
    ), "one for either side"


def test_game_lookup_pushes_filter_down_to_file_scan(spark, small_dir):
    assert "EqualTo(game_id,42)" in get_final_plan(game_lookup(spark, small_dir, 42))


@pytest.mark.parametrize(
    "job", [impute_by_type, conform_storage_types, box_score_validation]
)
def test_row_level_jobs_do_not_shuffle(spark, small_dir, job):
    assert "Exchange" not in get_final_plan(job(spark, small_dir))
