"""Tests that learned models beat their baselines on a held-out season and do not leak future data."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.league import SourceLeague
from courtside.plans.models import learned
from courtside.sources.raw import parquet_sources
from tests.support import assert_same_rows, query_league, collect_sorted

DATED_GAMES = "decided_games WHERE game_date_est IS NOT NULL"


def evaluation(spark, model_dir):
    (row,) = spark.read.parquet(str(model_dir / "evaluation")).collect()
    assert (model_dir / "model").is_dir()
    return [row.model_error, row.baseline_error]


def rmse(actual, predicted):
    return np.sqrt(np.mean((np.asarray(actual) - np.asarray(predicted)) ** 2))


def test_win_probability_model_beats_baseline(spark, medium_dir, tmp_path):
    result_df = learned.learned_win_probability(
        spark, medium_dir, model_dir=str(tmp_path)
    )
    held_out = query_league(
        medium_dir,
        f"SELECT game_id, pts_home > pts_away FROM {DATED_GAMES} AND season = 2020",
    )
    assert_same_rows(collect_sorted(result_df, "game_id", "home_won"), held_out)
    [(home_win_rate,)] = query_league(
        medium_dir,
        f"SELECT avg((pts_home > pts_away)::INT) FROM {DATED_GAMES} AND season < 2020",
    )
    games_pdf = result_df.toPandas()
    losses = [
        -np.mean(np.log(np.where(games_pdf.home_won, prob, 1 - prob)))
        for prob in (games_pdf.home_win_prob, home_win_rate)
    ]
    assert losses[0] < 0.96 * losses[1]
    assert evaluation(spark, tmp_path) == pytest.approx(losses)


def test_game_score_model_beats_baseline(spark, medium_dir, tmp_path):
    result_df = learned.learned_game_scores(spark, medium_dir, model_dir=str(tmp_path))
    held_out = query_league(
        medium_dir,
        f"SELECT game_id, pts_home, pts_away FROM {DATED_GAMES} AND season = 2020",
    )
    assert_same_rows(
        collect_sorted(result_df, "game_id", "pts_home", "pts_away"), held_out
    )
    train_means = query_league(
        medium_dir,
        f"SELECT avg(pts_home), avg(pts_away) FROM {DATED_GAMES} AND season < 2020",
    )
    games_pdf = result_df.toPandas()
    errors = [
        rmse(games_pdf[["pts_home", "pts_away"]], predicted)
        for predicted in (games_pdf[["home_points", "away_points"]], train_means)
    ]
    assert errors[0] < 0.98 * errors[1]
    assert evaluation(spark, tmp_path) == pytest.approx(errors)


def test_weekly_productivity_model_beats_baseline(spark, medium_dir, tmp_path):
    result_df = learned.learned_weekly_productivity(
        spark, medium_dir, model_dir=str(tmp_path)
    )
    totals = query_league(
        medium_dir,
        """SELECT season, week_start, player_id, sum(productivity) FROM loaded_lines
           WHERE week_start IS NOT NULL GROUP BY ALL""",
    )
    assert_same_rows(
        collect_sorted(result_df.drop("forecast")),
        [total[1:] for total in totals if total[0] == 2020],
    )
    train_mean = np.mean([total[3] for total in totals if total[0] < 2020])
    weeks_pdf = result_df.toPandas()
    errors = [
        rmse(weeks_pdf.productivity, predicted)
        for predicted in (weeks_pdf.forecast, train_mean)
    ]
    assert errors[0] < 0.85 * errors[1]
    assert evaluation(spark, tmp_path) == pytest.approx(errors)


@pytest.mark.parametrize(
    ("job", "column", "fallback"),
    [
        (learned.learned_win_probability, "home_win_prob", 0.5),
        (learned.learned_game_scores, "home_points", None),
        (learned.learned_weekly_productivity, "forecast", 0.0),
    ],
)
def test_predictions_handle_edge_cases_and_missing_training_data(
    spark, odd_dir, small_dir, job, column, fallback
):
    predictions = job(spark, odd_dir).toPandas()[column]
    assert len(predictions) and np.isfinite(predictions).all()
    assert set(collect_sorted(job(spark, small_dir, season=0), column)) <= {(fallback,)}
    assert set(collect_sorted(job(spark, odd_dir, season=0), column)) == {(fallback,)}


@pytest.mark.parametrize(
    "examples", [learned.win_examples, learned.score_examples, learned.week_examples]
)
def test_features_do_not_leak_same_day_or_future_data(spark, odd_dir, examples):
    cutoff_date = datetime.date(2020, 1, 4)
    original_sources = parquet_sources(spark, odd_dir)
    game_dates_query = "SELECT game_id, game_date_est FROM loaded_games WHERE game_date_est IS NOT NULL"
    game_dates = dict(query_league(odd_dir, game_dates_query))
    on_or_after_cutoff = F.zeroifnull("game_id").isin(
        [game for game, date in game_dates.items() if date >= cutoff_date]
    )
    overrides = {
        "games": {
            "pts_home": F.expr("2 * pts_away"),
            "pts_away": F.expr("2 * pts_home"),
        },
        "games_details": {
            "reb": F.expr("reb + 9"),
            "tov": F.lit(1.0),
            "remark": F.lit("injured"),
        },
    }

    def read_modified_source(name):
        columns = {
            column: F.when(on_or_after_cutoff, expr).otherwise(F.col(column))
            for column, expr in overrides.get(name, {}).items()
        }
        return original_sources(name).withColumns(columns)

    def collect_features_through_cutoff(sources):
        rows = examples(SourceLeague(sources)).drop("label").collect()
        return [
            row
            for row in rows
            if (game_dates[row.game_id] if "game_id" in row else row.week_start)
            <= cutoff_date
        ]

    assert collect_features_through_cutoff(original_sources)
    assert_same_rows(
        collect_features_through_cutoff(read_modified_source),
        collect_features_through_cutoff(original_sources),
    )
