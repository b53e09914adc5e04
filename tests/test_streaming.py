"""Tests that streaming jobs match the batch result, even when every micro-batch fails mid-write and is retried."""

import itertools
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from courtside.league import GAMES, GAMES_DETAILS, PLAYERS, TEAMS, read_league
from courtside.plans.games import unpivot_team_games
from courtside.plans.leaders.refresh import WEEKLY_LEADERS
from courtside.plans.leaders.weekly import get_leaders_with_names
from courtside.plans.loading.load import load_temporary
from courtside.plans.prediction.matchups import PREDICTIONS, matchup_predictions
from courtside.plans.quality.reconciliation import box_score_reconciliation
from courtside.plans.teams.ratings import compute_venue_means
from courtside.sources.raw import read_source
from courtside.streaming.box_scores import (
    LOAD_LOG,
    start_box_score_load,
    start_weekly_leaders,
)
from courtside.streaming.feeds import read_feed, start
from courtside.streaming.requests import start_matchup_predictions
from courtside.streaming.results import (
    SCORE_DIFFERENCES,
    TEAM_RATINGS,
    start_score_check,
    start_team_ratings,
)
from courtside.streaming.standings import LATEST_STANDINGS, start_latest_standings
from tests.support import assert_same_rows, get_final_plan, collect_sorted, run_sql


def pieces(spark, data_dir, source, cuts=(0.5, 0.9)):
    """Split a source into consecutive batches at the given quantiles of its first column."""
    df = read_source(spark, data_dir, source)
    split_col = df.columns[0]
    bounds = [float("-inf"), *df.approxQuantile(split_col, list(cuts), 0), float("inf")]
    return [
        df.where((df[split_col] > low) & (df[split_col] <= high))
        for low, high in itertools.pairwise(bounds)
    ]


def run_job_incrementally(job, database, feed_dir, feeds, crash_in=None):
    """Append one batch at a time to each feed, running the job after each round.

    If ``crash_in`` is set, each run is preceded by an attempt that fails while writing that table.
    """
    original_append = database.append

    def fail_after_partial_append(spec, rows):
        if spec != crash_in:
            return original_append(spec, rows)
        original_append(spec, rows.limit(3))
        raise InterruptedError("staged crash")

    def fail_after_step(step, spec, *args):
        step(spec, *args)
        if spec == crash_in:
            raise InterruptedError("staged crash")

    def run_job():
        job(
            *(read_feed(database.spark, str(feed_dir / name), name) for name in feeds),
            database
        ).awaitTermination()

    for batches in zip(*feeds.values()):
        for name, batch_df in zip(feeds, batches):
            batch_df.write.parquet(str(feed_dir / name), mode="append")
        if crash_in is not None:
            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                StreamingQueryException, match="staged crash"
            ):
                patch.setattr(database, "append", fail_after_partial_append)
                # Fail a merge after its first partition, or on completion if it changes no partitions.
                for step in ("_install", "merge"):
                    patch.setattr(
                        database,
                        step,
                        partial(fail_after_step, getattr(database, step)),
                    )
                run_job()
        run_job()


@pytest.mark.parametrize(
    "crash_in", [GAMES_DETAILS, LOAD_LOG], ids=lambda spec: spec.name
)
def test_box_score_load_resumes_and_logs_each_batch_once(
    spark, odd_dir, tmp_path, crash_in
):
    database = load_temporary(spark, odd_dir, TEAMS, GAMES)
    feeds = {"games_details": pieces(spark, odd_dir, "games_details")}
    run_job_incrementally(start_box_score_load, database, tmp_path, feeds, crash_in)
    assert collect_sorted(database.read(GAMES_DETAILS)) == collect_sorted(
        read_league(spark, odd_dir).table(GAMES_DETAILS)
    )
    batch_ids, insert_counts = zip(
        *collect_sorted(database.read(LOAD_LOG), "batch_id", "rows_inserted")
    )
    assert (
        batch_ids == (0, 1, 2)
        and sum(insert_counts) == database.read(GAMES_DETAILS).count()
    )


def test_box_score_load_logs_each_batch_and_adds_new_players(
    spark, small_dir, tmp_path
):
    league = read_league(spark, small_dir)
    database = load_temporary(spark, small_dir, TEAMS, GAMES)
    database.insert(PLAYERS, league.players.where("origin = 'roster'"))
    run_job_incrementally(
        start_box_score_load,
        database,
        tmp_path,
        {"games_details": pieces(spark, small_dir, "games_details")},
    )
    batch_ids, insert_counts = zip(
        *collect_sorted(database.read(LOAD_LOG), "batch_id", "rows_inserted")
    )
    assert batch_ids == (0, 1, 2)
    assert sum(insert_counts) == league.lines.count()
    assert collect_sorted(database.read(PLAYERS)) == collect_sorted(league.players)


@pytest.mark.parametrize(
    "tables", ["small_dir", "odd_dir"], ids=["totals only rise", "negative lines"]
)
def test_weekly_leaders(spark, tmp_path, request, tables):
    data_dir = request.getfixturevalue(tables)
    database = load_temporary(spark, data_dir, TEAMS, GAMES)
    feeds = {"games_details": pieces(spark, data_dir, "games_details")}
    run_job_incrementally(
        start_weekly_leaders, database, tmp_path, feeds, crash_in=WEEKLY_LEADERS
    )
    expected_df = get_leaders_with_names(read_league(spark, data_dir)).drop(
        "player_name"
    )
    assert collect_sorted(database.read(WEEKLY_LEADERS)) == collect_sorted(expected_df)


def test_team_ratings(spark, odd_dir, tmp_path):
    database = load_temporary(spark, odd_dir, TEAMS)
    run_job_incrementally(
        start_team_ratings,
        database,
        tmp_path,
        {"games": pieces(spark, odd_dir, "games")},
        crash_in=TEAM_RATINGS,
    )
    expected_df = compute_venue_means(
        unpivot_team_games(read_league(spark, odd_dir).games)
    )
    assert_same_rows(
        database.read(TEAM_RATINGS).select(expected_df.columns).collect(),
        expected_df.collect(),
    )


def test_score_check_handles_box_scores_arriving_before_games(spark, odd_dir, tmp_path):
    database = load_temporary(spark, odd_dir, TEAMS)
    feeds = {
        "games": pieces(spark, odd_dir, "games", cuts=(0.1, 0.3)),
        "games_details": pieces(spark, odd_dir, "games_details"),
    }
    run_job_incrementally(
        start_score_check, database, tmp_path, feeds, crash_in=SCORE_DIFFERENCES
    )
    expected_df = (
        box_score_reconciliation(spark, odd_dir)
        .where("line_pts <> game_pts")
        .drop("status")
    )
    assert collect_sorted(
        database.read(SCORE_DIFFERENCES).drop("season")
    ) == collect_sorted(expected_df)


def test_score_check_removes_resolved_differences(spark, small_dir, tmp_path):
    database = load_temporary(spark, small_dir, TEAMS)
    games_df, lines_df = (
        read_source(spark, small_dir, name) for name in ("games", "games_details")
    )
    run_job_incrementally(
        start_score_check,
        database,
        tmp_path,
        {"games": [games_df], "games_details": [lines_df.limit(0)]},
    )
    unresolved_count = database.read(SCORE_DIFFERENCES).count()
    run_job_incrementally(
        start_score_check,
        database,
        tmp_path,
        {"games": [games_df], "games_details": [lines_df]},
    )
    assert database.read(SCORE_DIFFERENCES).count() < unresolved_count / 4


def test_prediction_requests_are_processed_exactly_once(spark, odd_dir, tmp_path):
    database = load_temporary(spark, odd_dir, TEAMS, GAMES)
    early_df, middle_df, late_df = pieces(spark, odd_dir, "matchups")
    feeds = {"matchups": [late_df, early_df.union(late_df), middle_df.union(early_df)]}
    run_job_incrementally(
        start_matchup_predictions, database, tmp_path, feeds, crash_in=PREDICTIONS
    )
    assert_same_rows(
        database.read(PREDICTIONS).collect(),
        matchup_predictions(spark, odd_dir).collect(),
    )


def test_latest_standings_handles_out_of_order_batches(
    spark, odd_dir, database, tmp_path
):
    feeds = {"ranking": pieces(spark, odd_dir, "ranking")[::-1]}
    run_job_incrementally(
        start_latest_standings, database, tmp_path, feeds, crash_in=LATEST_STANDINGS
    )
    expected = run_sql(
        odd_dir,
        """SELECT coalesce(season_id, 0), coalesce(team_id, 0), last(row_no ORDER BY standingsdate, row_no)
           FROM ranking WHERE standingsdate IS NOT NULL GROUP BY ALL""",
    )
    assert_same_rows(
        collect_sorted(
            database.read(LATEST_STANDINGS), "season_id", "team_id", "row_no"
        ),
        expected.fetchall(),
    )


def test_running_query_processes_files_as_they_arrive(spark, small_dir, tmp_path):
    database = load_temporary(spark, small_dir, TEAMS)
    query = start_team_ratings(
        read_feed(spark, str(tmp_path), "games", max_files=1),
        database,
        every="0 seconds",
    )
    try:
        for batch_df in pieces(spark, small_dir, "games"):
            batch_df.coalesce(1).write.parquet(str(tmp_path), mode="append")
            query.processAllAvailable()
    finally:
        query.stop()
    team_game_count = database.read(TEAM_RATINGS).agg(F.sum("game_count")).first()[0]
    assert team_game_count == 2 * read_league(spark, small_dir).games.count()


def test_micro_batches_use_adaptive_execution_for_skew_handling(
    spark, small_dir, database, tmp_path
):
    read_source(spark, small_dir, "games").write.parquet(str(tmp_path / "games"))
    plans = []

    def capture_plan(batch_df, _batch_id):
        plans.append(get_final_plan(batch_df.groupBy("season").count()))

    start(
        read_feed(spark, str(tmp_path / "games"), "games"),
        database,
        "trial",
        capture_plan,
        None,
    ).awaitTermination()
    assert [plan.startswith("AdaptiveSparkPlan") for plan in plans] == [True]
