"""Tests that sketch-based estimates match exact results within their error bounds."""

import numpy as np
import pytest

from courtside.plans.leaders.weekly import (
    PERCENTILE_LEVELS,
    approx_productivity_quantiles,
)
from courtside.plans.players.totals import approx_active_players
from courtside.plans.profiling.summaries import (
    approx_distinct_profile,
    approx_frequent_values,
)
from tests.support import query_league, run_sql


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_distinct_values_per_column(spark, data_dir):
    estimates = approx_distinct_profile(spark, data_dir).collect()
    assert len(estimates) == 56
    for table, column, non_null_count, estimate in estimates:
        exact_sql = f"""SELECT count({column}), count(DISTINCT {column}) FROM {table}
                    WHERE typeof({column}) <> 'DOUBLE' OR {column}::VARCHAR NOT LIKE '%nan'"""
        [(exact_non_null, exact_distinct)] = run_sql(data_dir, exact_sql).fetchall()
        assert (non_null_count, estimate) == (
            exact_non_null,
            approx_count(exact_distinct),
        ), f"{table}.{column}"


def test_frequent_values(spark, data_dir):
    estimates = approx_frequent_values(spark, data_dir).collect()
    for column in ("team_id", "player_id", "remark"):
        exact_sql = f"SELECT {column}::VARCHAR, count(*) FROM games_details WHERE {column} IS NOT NULL GROUP BY ALL"
        counts = dict(run_sql(data_dir, exact_sql).fetchall())
        total = sum(counts.values())
        estimates_by_value = {
            row.column_value: row for row in estimates if row.column_name == column
        }
        assert {
            value for value, count in counts.items() if count >= 0.01 * total
        } <= set(estimates_by_value)
        for value, row in estimates_by_value.items():
            assert counts[value] >= 0.005 * total
            assert (row.filled_count, row.count_estimate) == (
                total,
                pytest.approx(counts[value], abs=0.005 * total),
            )


def test_productivity_percentiles(spark, data_dir):
    totals = dict(
        query_league(
            data_dir,
            """SELECT season, list(total) FROM (
                   SELECT season, sum(productivity) AS total FROM loaded_lines WHERE week_start IS NOT NULL
                   GROUP BY season, week_start, player_id
               ) GROUP BY season""",
        )
    )
    percentiles = approx_productivity_quantiles(spark, data_dir).collect()
    assert {row[:2] for row in percentiles} == {
        (season, level) for season in totals for level in PERCENTILE_LEVELS
    }
    for season, level, count, value in percentiles:
        values = np.array(totals[season])
        assert count == len(values) and value in values
        assert np.sum(values < value) <= (level + 0.5) / 100 * count + 1
        assert np.sum(values <= value) >= (level - 0.5) / 100 * count - 1


def test_active_players(spark, data_dir):
    exact_counts = query_league(
        data_dir,
        """SELECT DISTINCT game_date_est, count(*) OVER today, count(DISTINCT player_id) OVER today,
                  count(DISTINCT player_id) OVER (ORDER BY game_date_est RANGE INTERVAL 27 DAYS PRECEDING)
           FROM loaded_lines WHERE play_time <> '' AND game_date_est IS NOT NULL
           WINDOW today AS (PARTITION BY game_date_est)""",
    )
    estimates = {
        row[0]: tuple(row[1:])
        for row in approx_active_players(spark, data_dir).collect()
    }
    assert estimates == {
        day: (row_count, approx_count(active_1d), approx_count(active_28d))
        for day, row_count, active_1d, active_28d in exact_counts
    }
