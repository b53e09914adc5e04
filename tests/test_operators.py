"""Tests for generic operators against brute-force results, on inputs with hot keys, ties and nulls."""

import datetime
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from courtside.operators import cleaning, profiling
from courtside.operators.asof import as_of_join
from courtside.operators.components import connected_components
from courtside.operators.joins import lookup
from courtside.operators.keys import first_per_key, last_per_key
from courtside.operators.neighbours import nearest_neighbours
from courtside.operators.pairs import generate_pairs
from courtside.operators.ranking import top_with_ties, with_rank
from courtside.operators.sequences import SLICE, Sequences, find_hot_keys
from tests.support import (
    assert_same_rows,
    collect_sorted,
    reference_connected_components,
)

DAY = datetime.date(2020, 1, 1)


def test_impute_fills_by_type_and_is_idempotent(spark):
    schema = "`a.b` int, amount double, note string, flag boolean, day date"
    df = spark.createDataFrame(
        [(None, math.nan, None, None, None), (1, None, " ", True, DAY)], schema
    )
    today = datetime.date(2022, 1, 1)
    assert collect_sorted(cleaning.impute(df)) == [
        (0, 0.0, "", False, None),
        (1, 0.0, " ", True, DAY),
    ]
    assert collect_sorted(cleaning.impute(df, today), "day") == [(DAY,), (today,)]
    assert collect_sorted(cleaning.impute(cleaning.impute(df))) == collect_sorted(
        cleaning.impute(df)
    )
    assert cleaning.impute(df).dtypes == df.dtypes


def test_drop_columns_raises_on_missing_column(spark):
    with pytest.raises(ValueError, match="nickname"):
        cleaning.drop_columns(spark.range(1), "ID", "nickname")


def test_align_drops_extra_columns_and_fills_missing_columns(spark):
    target_schema = spark.createDataFrame(
        [], "id long, city string, capacity double"
    ).schema
    incoming_df = spark.createDataFrame([("x", 5)], "extra string, ID int")
    assert collect_sorted(cleaning.align_to(incoming_df, target_schema)) == [
        (5, "", 0.0)
    ]


def test_narrowing_clamps_integers_and_truncates_strings_and_timestamps(spark):
    df = spark.createDataFrame(
        [(2**40, -(2**40), 1e300, "𠌫" * 101, datetime.datetime(2020, 1, 1, 23, 59))],
        "high long, low long, huge double, name string, moment timestamp_ntz",
    )
    narrowed_df = df.select(*map(cleaning.narrowed, df.schema))
    assert collect_sorted(narrowed_df) == [
        (2**31 - 1, -(2**31), math.inf, "𠌫" * 100, DAY)
    ]


@pytest.mark.parametrize("kind", ["double", "string"])
@pytest.mark.parametrize("partitions", [1, 7])
def test_deduplication_keeps_rows_intact_regardless_of_partitioning(
    spark, kind, partitions
):
    rows = [(1, 30, 3), (1, 10, None), (1, 20, 2), (None, 50, None), (None, 40, 4)]
    df = spark.createDataFrame(rows, "key long, row_no long, value long").repartition(
        partitions
    )
    df = df.withColumn("value", F.col("value").cast(kind))
    columns = ("key", "row_no", F.isnull("value"))
    assert collect_sorted(first_per_key(df, ["key"]), *columns) == [
        (None, 40, False),
        (1, 10, True),
    ]
    assert collect_sorted(last_per_key(df, ["key"]), *columns) == [
        (None, 50, True),
        (1, 30, False),
    ]


def test_lookup_matches_null_keys_only_when_enabled(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "week long")
    lookup_df = spark.createDataFrame(
        [(1, "one"), (None, "undated")], "id long, label string"
    )
    assert collect_sorted(lookup(df, lookup_df, {"week": "id"}, "left")) == [
        (None, None),
        (1, "one"),
        (2, None),
    ]
    assert collect_sorted(lookup(df, lookup_df, {"week": "id"}, match_nulls=True)) == [
        (None, "undated"),
        (1, "one"),
    ]


@pytest.fixture(scope="module")
def events(spark):
    """Return skewed events: key 0 has about half of the rows, and about half of those share one date."""
    rng = random.Random(1)
    keys = [0] * 6 + [1, 2, 3, 4, 5, None]
    offsets = [40] * 90 + list(range(90))
    rows = [
        (
            rng.choice(keys),
            DAY + datetime.timedelta(rng.choice(offsets)),
            event_id,
            rng.randint(-9, 9) / 2,
        )
        for event_id in range(600)
    ]
    return spark.createDataFrame(rows, "key long, day date, id long, value double")


def add_all_sequence_columns(sequences):
    def build_window_columns(window):
        return {
            "mean": F.avg("value").over(window.rowsBetween(-3, -1)),
            "next": F.lead("id", 3).over(window),
        }

    return (
        sequences.with_neighbours(build_window_columns, reach=3)
        .with_trailing_total("week", "value", days=7)
        .where(F.col("value") != 0)
        .with_running_total("so_far", F.col("value"))
        .rows()
    )


@pytest.mark.parametrize(
    "slicing",
    [
        lambda df, *keys: Sequences.slicing_all(df, *keys),
        lambda df, *keys: Sequences.slicing_heavy(df, *keys, heavy=[0, 3]),
        lambda df, *keys: Sequences(*keys, sliced=df.withColumn(SLICE, F.col("day"))),
    ],
    ids=["all", "heavy", "slices of single rows"],
)
def test_sliced_sequences_match_unsliced_windows(events, slicing, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sliced = slicing(events, ["key"], ["day", "id"])
    assert sliced.sliced.where("key = 0").select(SLICE).distinct().count() >= 4
    unsliced = Sequences(["key"], ["day", "id"], whole=events)
    assert_same_rows(
        add_all_sequence_columns(sliced).collect(),
        add_all_sequence_columns(unsliced).collect(),
    )


def test_find_hot_keys_applies_threshold_and_caps_key_count(spark, events):
    assert find_hot_keys(events, "key", small_group_rows=100) == [0]
    assert find_hot_keys(events, "key") == []
    assert len(find_hot_keys(events, "id", small_group_rows=0)) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_ranking_matches_window_rank(spark):
    rng = random.Random(2)
    scores = [0.0, -0.0, 1e-300, 1e300, -1e300, math.inf, -math.inf, 7.0, 7.000001]
    rows = [
        (rng.choice([1, 1, 2, None]), rng.choice([*scores, rng.gauss(0, 9)]))
        for _ in range(500)
    ]
    df = spark.createDataFrame(rows, "week long, score double")
    expected_df = df.withColumn(
        "rank", F.rank().over(Window.partitionBy("week").orderBy(F.desc("score")))
    )
    assert collect_sorted(with_rank(df, ["week"], "score", "rank")) == collect_sorted(
        expected_df
    )
    assert collect_sorted(
        top_with_ties(df, ["week"], "score", 20, "rank")
    ) == collect_sorted(expected_df.where("rank <= 20"))


@pytest.mark.parametrize("same_day", [True, False])
def test_as_of_join_finds_the_latest_entry(spark, events, same_day):
    entries = [
        (key, DAY + datetime.timedelta(offset), offset)
        for key in (0, 1)
        for offset in (5, 40, 41, 70)
    ]
    history_df = spark.createDataFrame(entries, "key long, day date, entry long")
    left_df = events.withColumn("day", F.when(F.col("id") > 9, F.col("day")))

    def find_latest_entry(row):
        candidates = (
            entry
            for key, day, entry in entries
            if key == row.key
            and row.day
            and (day < row.day or same_day and day == row.day)
        )
        return max(candidates, default=None)

    joined_df = as_of_join(left_df, history_df, ["key"], "day", same_day=same_day)
    assert_same_rows(
        joined_df.select("id", "entry").collect(),
        [(row.id, find_latest_entry(row)) for row in left_df.collect()],
    )


@pytest.mark.parametrize("ordered", [True, False])
def test_generate_pairs_emits_each_pair_once_across_tiles(spark, ordered):
    groups = {1: range(40), 2: range(3), 3: range(1)}
    members_df = spark.createDataFrame(
        [(team, id_) for team, ids in groups.items() for id_ in ids],
        "team long, id long",
    )
    pairs_df = generate_pairs(members_df, ["team"], "id", ordered=ordered, tile_side=7)
    expected = [
        (team, a, b)
        for team, ids in groups.items()
        for a, b in itertools.product(ids, ids)
        if ordered or a < b
    ]
    assert collect_sorted(pairs_df, "team", "a.id", "b.id") == expected


def test_connected_components_on_long_chains_stars_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(1000, 1400), 400)
    edges = [
        *itertools.pairwise(chain),
        *itertools.pairwise(range(2000, 2200)),
        *((3999, leaf) for leaf in range(3000, 3300)),
        *((rng.randint(-200, 200), rng.randint(-200, 200)) for _ in range(220)),
        (5000, 5000),
    ]
    expected = [
        (node, root)
        for node, root in reference_connected_components(edges).items()
        if node != root
    ]
    assert_same_rows(
        connected_components(
            spark.createDataFrame(edges * 2, "a long, b long")
        ).collect(),
        expected,
    )


def compute_nearest_neighbours(spark, vectors, **options):
    features = [f"f{axis}" for axis in range(vectors.shape[1])]
    points_df = spark.createDataFrame(
        [(id_, *vector) for id_, vector in enumerate(vectors.tolist())],
        ["id", *features],
    )
    neighbours_pdf = (
        nearest_neighbours(points_df, "id", features, 5, **options)
        .toPandas()
        .sort_values(["id", "place"])
    )
    distances = np.linalg.norm(vectors[:, None] - vectors[None], axis=2)
    assert neighbours_pdf["distance"].to_numpy() == pytest.approx(
        distances[neighbours_pdf["id"], neighbours_pdf["neighbour_id"]]
    )
    assert (neighbours_pdf["id"] != neighbours_pdf["neighbour_id"]).all()
    assert not neighbours_pdf.duplicated(["id", "neighbour_id"]).any()
    assert neighbours_pdf.index.equals(
        neighbours_pdf.sort_values(["id", "distance", "neighbour_id"]).index
    )
    return neighbours_pdf, np.sort(distances, axis=1)


def test_nearest_neighbours_recall_across_blocks_with_many_duplicates(spark):
    vectors = np.random.default_rng(4).normal(size=(3000, 6))
    vectors[:1000] = vectors[0]
    vectors[-1] = 500
    neighbours_pdf, true_distances = compute_nearest_neighbours(
        spark, vectors, block_size=128
    )
    assert len(neighbours_pdf) == 5 * len(vectors)
    distinct_pdf = neighbours_pdf[neighbours_pdf["id"] >= 1000]
    assert (
        np.mean(
            distinct_pdf["distance"] <= true_distances[distinct_pdf["id"], 5] + 1e-12
        )
        > 0.95
    )


@pytest.mark.parametrize("size", [1, 4, 50])
def test_nearest_neighbours_are_exact_for_small_inputs(spark, size):
    neighbours_pdf, true_distances = compute_nearest_neighbours(
        spark, np.random.default_rng(5).normal(size=(size, 3))
    )
    assert neighbours_pdf["distance"].to_numpy() == pytest.approx(
        true_distances[:, 1:6].ravel()
    )


def test_first_values_keep_nulls(spark):
    df = spark.createDataFrame(
        [(20, DAY, 2), (10, None, 1)], "row_no long, day date, id long"
    )
    assert collect_sorted(profiling.first_values(df, ["day", "id"])) == [(None, 1)]


def test_frequent_values_in_high_cardinality_column(spark):
    value_expr = "CASE WHEN id < 1000 THEN -1 WHEN id < 1490 THEN -2 WHEN id < 35000 THEN -3 WHEN id < 100000 THEN id END"
    df = spark.range(300_000).selectExpr(f"{value_expr} AS value").repartition(5)
    stats_by_value = {
        row.column_value: row for row in profiling.frequent_values(df).collect()
    }
    assert set(stats_by_value) == {"-1", "-3"}
    assert stats_by_value["-1"].filled_count == 100_000
    assert stats_by_value["-1"].count_estimate == pytest.approx(1000, abs=100)
