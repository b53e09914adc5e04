"""Tests that shuffle volume and per-task data size stay small as the input grows."""

import uuid

import pytest
from pyspark.sql import functions as F

from courtside import sizing
from courtside.jobs import available_jobs
from courtside.league import (
    GAMES,
    GAMES_DETAILS,
    PLAYERS,
    TEAMS,
    SourceLeague,
    incoming_box_scores,
    read_league,
)
from courtside.llm.near_duplicates import drop_near_duplicates
from courtside.operators import joins
from courtside.operators.pairs import generate_pairs
from courtside.plans.leaders.refresh import WEEKLY_LEADERS, store_leaders
from courtside.plans.loading import corrections
from courtside.plans.loading.load import load_tables
from courtside.plans.loading.rejects import find_rejected_rows
from courtside.plans.prediction import titles
from courtside.plans.prediction.projection import forecast_schedule
from courtside.sources.csv_files import read_csv, write_csv
from courtside.streaming import box_scores
from tests.support import assert_same_rows, collect_sorted, count_shuffled_rows

LINES, REPEATS = 20_000, 1_500

BOUNDED_JOBS = [
    "load_rejects",
    "weekly_leaders_refresh",
    "box_score_corrections_upsert",
    "weekly_player_ranks",
    "player_rolling_form",
    "teammate_pairs",
    "approx_productivity_quantiles",
    "weekly_top_by_league",
    "box_score_anomalies",
    "learned_weekly_productivity",
    "title_odds",
]


@pytest.fixture
def small_portions(spark, small_dir, configure, monkeypatch):
    """Return a function that lowers the size thresholds so the small sample counts as a large, 12-partition input."""

    def lower_thresholds():
        configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"})
        monkeypatch.setattr(
            sizing, "FILE_BYTES", sizing.get_source_bytes(spark, small_dir) // 12 + 1
        )
        monkeypatch.setattr(sizing, "SHUFFLE_BYTES", 4_096)
        monkeypatch.setattr(joins, "FEW_KEYS", 0)

    return lower_thresholds


@pytest.fixture
def sources(spark, configure):
    """Build synthetic sources: 1,000 games of 20 lines, some resent as corrections. Only ``teams`` is broadcast."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    team_exprs = (
        f"1L AS {name}"
        for name in ("team_id_home", "team_id_away", "home_team_id", "visitor_team_id")
    )
    game_exprs = (
        "2019L AS season",
        "DATE '2019-10-06' + int(id % 20) AS game_date_est",
        "2D AS pts_home",
        "1D AS pts_away",
    )
    key_exprs = (
        f"id % {LINES} div 20 AS game_id",
        f"id % {LINES} AS player_id",
        "1L AS team_id",
    )
    text_exprs = (
        f"string(id) AS {name}"
        for name in ("team_abbreviation", "team_city", "player_name", "remark")
    )
    stat_exprs = ("double(id) AS pts", "1D AS reb", "1D AS ast")
    return {
        "teams": spark.range(1).selectExpr("id AS row_no", "1L AS team_id"),
        "games": spark.range(LINES // 20).selectExpr(
            "id AS row_no", "id AS game_id", *team_exprs, *game_exprs
        ),
        "games_details": spark.range(LINES + REPEATS).selectExpr(
            "id AS row_no", *key_exprs, *text_exprs, *stat_exprs
        ),
    }.get


@pytest.fixture
def watch_appends(database, monkeypatch):
    """Return a function that installs a spy on ``database.append``.

    The function returns a list to which each later append adds its count of shuffled rows with the given column.
    """

    def install_spy(column):
        original_append = database.append
        shuffle_counts = []

        def append_spy(spec, rows):
            shuffle_counts.append(count_shuffled_rows(rows, column))
            return original_append(spec, rows)

        monkeypatch.setattr(database, "append", append_spy)
        return shuffle_counts

    return install_spy


@pytest.mark.parametrize("name", BOUNDED_JOBS)
def test_large_input_uses_more_tasks_with_same_result(
    spark, small_dir, small_portions, name
):
    job = available_jobs()[name]
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    expected = job(spark, small_dir).collect()
    small_portions()
    original_conf = spark.conf.getAll
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result_df = job(spark, small_dir)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = (
        stage
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job_id).stageIds
    )
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        >= 12
    )
    assert spark.conf.getAll == original_conf
    assert_same_rows(result_df.collect(), expected)


def test_overlapping_scopes_keep_finer_partitioning_and_restore_config(
    spark, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1MB"})
    original_conf = spark.conf.getAll
    first_scope, second_scope = (
        sizing.bounded_tasks(spark, partitions * sizing.FILE_BYTES - 1)
        for partitions in (500, 50)
    )
    first_scope.__enter__()
    with second_scope:
        first_scope.__exit__(None, None, None)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "500"
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == str(1 << 20)
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_lookup_matches_plain_lookup(spark, how, match_nulls):
    df = spark.range(9_000).selectExpr(
        "nullif(int(id % 8000), 0) AS key", "string(id % 2) AS kind", "id"
    )
    lookup_df = spark.range(1_500).selectExpr(
        "nullif(id * 7, 0) AS key", "string(id % 3) AS kind", "id AS value"
    )
    sparse_df = joins.sparse_lookup(
        df, lookup_df, ["key", "kind"], how, count=1_500, match_nulls=match_nulls
    )
    plain_df = joins.lookup(
        df, lookup_df, ["key", "kind"], how, match_nulls=match_nulls
    )
    assert sparse_df.dtypes == plain_df.dtypes and collect_sorted(
        sparse_df
    ) == collect_sorted(plain_df)


def test_rejects_shuffle_full_rows_only_for_duplicate_keys(sources):
    rejected_df = find_rejected_rows(SourceLeague(sources), GAMES_DETAILS)
    assert count_shuffled_rows(rejected_df, "raw") < LINES / 2
    assert collect_sorted(rejected_df, "row_no", "kept_row_no") == [
        (LINES + row_no, row_no) for row_no in range(REPEATS)
    ]


def test_resumed_load_shuffles_each_row_once(sources, database):
    load_tables(sources, database, (TEAMS, GAMES))
    lines_df = incoming_box_scores(sources("games_details"))
    database.append_new(GAMES_DETAILS, lines_df.where(f"row_no >= {LINES}"))
    new_df = database.new_rows(GAMES_DETAILS, lines_df)
    assert (
        count_shuffled_rows(new_df, "remark") <= lines_df.count() + REPEATS
    ), "the delivery and the stored keys"
    assert collect_sorted(new_df, "row_no", "season") == [
        (row_no, 2019) for row_no in range(REPEATS, LINES)
    ]


def test_compressed_csv_round_trip(spark, tmp_path):
    notes = [(1, "plain"), (2, 'a "quote", a comma'), (3, "two\nlines"), (4, None)]
    write_csv(
        spark.createDataFrame(notes, "row_no long, note string"),
        str(tmp_path / "notes"),
        compressed=True,
    )
    assert {path.suffix for path in (tmp_path / "notes").glob("part-*")} == {".gz"}
    assert (
        collect_sorted(read_csv(spark, str(tmp_path / "notes"), {"note": "string"}))
        == notes
    )


def test_initial_load_shuffles_each_row_once_and_is_idempotent(sources, database):
    load_tables(sources, database, (TEAMS, GAMES))
    lines_df = incoming_box_scores(sources("games_details"))
    assert (
        count_shuffled_rows(database.new_rows(GAMES_DETAILS, lines_df), "remark")
        == LINES + REPEATS
    )
    assert [database.append_new(GAMES_DETAILS, lines_df) for _ in range(2)] == [
        LINES,
        0,
    ]


def test_reload_shuffles_only_games_with_new_rows(sources, database, watch_appends):
    load_tables(sources, database, (TEAMS, GAMES))
    database.append_new(
        GAMES_DETAILS,
        incoming_box_scores(sources("games_details")).where("player_id % 5000 <> 7"),
    )
    shuffle_counts = watch_appends("remark")
    assert load_tables(sources, database, (GAMES_DETAILS,)) == {"games_details": 4}
    assert 0 < sum(shuffle_counts) < LINES / 20
    assert load_tables(sources, database, (GAMES_DETAILS,)) == {"games_details": 0}
    assert collect_sorted(database.read(GAMES_DETAILS), "row_no", "season") == [
        (row_no, 2019) for row_no in range(LINES)
    ]


@pytest.mark.parametrize(
    "game_id",
    ["game_id", "if(player_id % 3 > 0, 7, game_id)"],
    ids=["even", "one_large_game"],
)
def test_resumed_load_is_exact_with_saturated_bloom_filter(
    sources, database, monkeypatch, game_id
):
    monkeypatch.setattr(joins, "_MOST_WORDS", 1)
    load_tables(sources, database, (TEAMS, GAMES))
    orphan_key_exprs = {
        "game_id": F.expr(f"if(row_no = 1999, -1, {game_id})"),
        "team_id": F.expr("if(row_no = 4, -1, team_id)"),
    }
    lines_df = sources("games_details").withColumns(orphan_key_exprs)
    database.append_new(
        GAMES_DETAILS,
        incoming_box_scores(lines_df).where("player_id >= 10000 OR player_id % 2 = 1"),
    )
    assert load_tables({"games_details": lines_df}.get, database, (GAMES_DETAILS,)) == {
        "games_details": 5_000
    }
    expected = sorted({*range(LINES), LINES + 4} - {4, 1_999})
    assert collect_sorted(database.read(GAMES_DETAILS), "row_no") == [
        (row_no,) for row_no in expected
    ]


def test_player_backfill_shuffles_only_names_missing_from_roster(
    spark, sources, database, watch_appends
):
    roster_df = spark.range(3, LINES).selectExpr(
        "id AS row_no", "id AS player_id", "'listed' AS player_name"
    )
    lines_df = sources("games_details").withColumn(
        "player_id", F.expr("nullif(player_id, 0)")
    )
    shuffle_counts = watch_appends("player_name")
    assert load_tables(
        {"players": roster_df, "games_details": lines_df}.get, database, (PLAYERS,)
    ) == {"players": LINES}
    assert 0 < shuffle_counts[-1] < LINES / 20
    backfilled_df = database.read(PLAYERS).where("origin = 'box_score'")
    assert collect_sorted(backfilled_df, "player_id", "player_name") == [
        (0, "0"),
        (1, "1"),
        (2, "2"),
    ]


def test_corrections_shuffle_only_replaced_rows(sources, database, monkeypatch):
    load_tables(sources, database, (TEAMS, GAMES, GAMES_DETAILS))
    original_materialize = corrections.materialize
    original_rewrite = database._rewrite
    shuffle_counts = []

    def record_shuffle(df):
        shuffle_counts.append(count_shuffled_rows(df, "remark"))
        return df

    monkeypatch.setattr(
        corrections,
        "materialize",
        lambda rows, label: original_materialize(record_shuffle(rows), label),
    )
    monkeypatch.setattr(
        database,
        "_rewrite",
        lambda spec, partitions, rows: original_rewrite(
            spec, partitions, record_shuffle(rows)
        ),
    )
    corrections.apply_corrections(database, sources("games_details"))
    assert len(shuffle_counts) == 2 and max(shuffle_counts) < 2 * REPEATS
    assert collect_sorted(database.read(GAMES_DETAILS), "row_no") == [
        (row_no,) for row_no in range(REPEATS, LINES + REPEATS)
    ]


def test_corrections_report_does_not_shuffle_unaffected_rows(
    spark, small_dir, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "FEW_KEYS", 0)
    report_df = corrections.box_score_corrections_upsert(spark, small_dir)
    assert 0 < count_shuffled_rows(report_df, "pts") < report_df.count() / 4


def test_recurring_pairs_are_aggregated_before_shuffle(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    members_df = spark.range(10_000).selectExpr(
        "id div 5 % 50 AS team", "id div 5 AS game", "id % 250 AS player"
    )
    pairs_df = generate_pairs(members_df, ["team", "game"], "player", ordered=False)
    pair_counts_df = pairs_df.groupBy(
        F.col("a.player").alias("one"), F.col("b.player").alias("other")
    ).count()
    assert 500 <= count_shuffled_rows(pair_counts_df, "count") < 600
    assert collect_sorted(pair_counts_df, "count") == [(40,)] * 500


def test_sparse_late_rows_join_only_stored_keys_of_affected_games(
    sources, database, monkeypatch
):
    load_tables(sources, database, (TEAMS, GAMES, GAMES_DETAILS))
    monkeypatch.setattr(joins, "FEW_KEYS", 0)
    late_df = incoming_box_scores(sources("games_details")).where(
        f"row_no < {LINES} AND row_no % 220 = 1"
    )
    new_df = database.new_rows(
        GAMES_DETAILS,
        late_df.union(late_df.withColumn("player_id", -F.col("player_id"))),
    )
    assert count_shuffled_rows(new_df, "player_id") < LINES / 8
    assert collect_sorted(new_df, "player_id") == collect_sorted(
        late_df.select(-F.col("player_id"))
    )


def test_large_batch_updates_leaders_without_key_filter(sources, database, monkeypatch):
    load_tables(sources, database, (TEAMS, GAMES))
    first_batch_df, second_batch_df = (
        sources("games_details").where(f"row_no % 2 = {parity}") for parity in (0, 1)
    )
    database.append_new(GAMES_DETAILS, incoming_box_scores(first_batch_df))
    store_leaders(database)
    database.append_new(GAMES_DETAILS, incoming_box_scores(second_batch_df))
    monkeypatch.setattr(box_scores, "LARGE_BATCH_LINES", LINES // 4)
    monkeypatch.setattr(
        box_scores, "KeyFilter", lambda keys: pytest.fail(f"Listed {keys.columns}.")
    )
    box_scores.update_leaders(database, second_batch_df)
    leaders = collect_sorted(
        database.read(WEEKLY_LEADERS), "season_week", "player_id", "productivity"
    )
    assert leaders == [
        (201940, 19_739, 19_741.0),
        (201941, 19_879, 19_881.0),
        (201942, 19_999, 20_001.0),
    ]


def test_unsplit_title_simulation_materializes_one_row_per_team_and_matches_split_odds(
    spark, small_dir, monkeypatch
):
    league = read_league(spark, small_dir)
    original_materialize = titles.materialize
    materialized = {}
    forecast = forecast_schedule(league.games)
    split_odds = titles.simulate_title_probabilities(
        forecast, league.teams, pairings_per_part=20
    ).collect()
    monkeypatch.setattr(
        titles,
        "materialize",
        lambda rows, label: materialized.setdefault(
            label, original_materialize(rows, label)
        ),
    )
    assert_same_rows(
        titles.simulate_title_probabilities(forecast, league.teams).collect(),
        split_odds,
    )
    assert materialized["trial-leaders"].count() == len(split_odds)


def test_drop_near_duplicates_does_not_shuffle_retained_text(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # Synthetic single-word documents; the last REPEATS rows duplicate the first ones.
    docs_df = spark.range(LINES + REPEATS).selectExpr(
        "nullif(id, 5000) AS doc_id", f"md5(string(id % {LINES})) AS text"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert count_shuffled_rows(deduplicated_df, "text") < 2 * REPEATS
    assert collect_sorted(deduplicated_df) == collect_sorted(
        docs_df.where(f"doc_id IS NULL OR doc_id < {LINES}")
    )
