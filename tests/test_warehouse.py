"""Tests for catalog table appends, merges, and crash recovery."""

import shutil
from pathlib import Path
from urllib.parse import urlparse

import pytest

from courtside.operators.key_filter import KeyFilter
from courtside.operators.keys import TableSpec
from courtside.scratch import (
    LoopState,
    run_with_scratch_cleanup,
    materialize,
    shuffle_cleanup_scope,
    removed_afterwards,
    new_scratch_path,
    get_shared_dir,
)
from courtside.session import run_concurrently
from courtside.sources.warehouse import CatalogDatabase, Database
from tests.support import collect_sorted, count_scanned_rows

UNPARTITIONED_SPEC = TableSpec("scores", key=("id",))
SEASON_PARTITIONED_SPEC = TableSpec("scores", key=("id",), partition_by=("season",))


def scores(spark, *rows):
    return spark.createDataFrame(list(rows), "id long, row_no long, season long")


def local(path):
    return Path(urlparse(path).path)


@pytest.mark.parametrize("spec", [UNPARTITIONED_SPEC, SEASON_PARTITIONED_SPEC])
def test_append_new_deduplicates_and_skips_existing_keys(spark, database, spec):
    assert database.append_new(spec, scores(spark, (1, 20, 2019), (1, 10, 2020))) == 1
    assert database.append_new(spec, scores(spark, (1, 5, 2021), (2, 6, 2021))) == 1
    assert database.append_new(spec, scores(spark)) == 0
    assert collect_sorted(database.read(spec)) == [(1, 10, 2020), (2, 6, 2021)]
    assert spark.table(f"{database.name}.scores").count() == 2


def test_read_missing_table_raises_lookup_error(database):
    with pytest.raises(LookupError, match="no table scores"):
        database.read(UNPARTITIONED_SPEC)


def test_append_new_ignores_uncommitted_files(spark, database, tmp_path):
    database.append_new(UNPARTITIONED_SPEC, scores(spark, (1, 1, 2019)))
    # Simulate the files left by a job killed between task commit and job commit.
    scores(spark, (2, 2, 2019)).coalesce(1).write.parquet(str(tmp_path / "task"))
    shutil.copytree(
        tmp_path / "task",
        local(database.location) / "scores/_temporary/0/task_1_0001_m_000000",
    )
    assert database.append_new(UNPARTITIONED_SPEC, scores(spark, (2, 2, 2019))) == 1
    assert collect_sorted(database.read(UNPARTITIONED_SPEC), "id") == [(1,), (2,)]


def test_append_new_detects_committed_files_missing_from_catalog(spark, database):
    database.append_new(SEASON_PARTITIONED_SPEC, scores(spark, (1, 1, 2019)))
    Database(spark, database.location).append(
        SEASON_PARTITIONED_SPEC, scores(spark, (2, 2, 2020))
    )
    assert (
        database.append_new(
            SEASON_PARTITIONED_SPEC, scores(spark, (2, 2, 2020), (3, 3, 2020))
        )
        == 1
    )
    assert collect_sorted(database.read(SEASON_PARTITIONED_SPEC), "id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_new_catalog_database_discovers_existing_tables(spark, tmp_path):
    location = str(tmp_path / "it's a league")
    original_db = CatalogDatabase(spark, "first_run", location)
    original_db.append_new(
        SEASON_PARTITIONED_SPEC, scores(spark, (1, 1, 2019), (2, 2, 2019))
    )
    original_db.upsert(SEASON_PARTITIONED_SPEC, scores(spark, (2, 9, 2019)))
    discovered_df = CatalogDatabase(spark, "second_run", location).read(
        SEASON_PARTITIONED_SPEC
    )
    assert discovered_df.dtypes == original_db.read(SEASON_PARTITIONED_SPEC).dtypes
    assert collect_sorted(discovered_df) == [(1, 1, 2019), (2, 9, 2019)]
    assert (tmp_path / "it's a league" / "scores").is_dir()


def test_merge_only_table_can_be_reopened_and_updated(spark, tmp_path):
    Database(spark, str(tmp_path)).merge(
        SEASON_PARTITIONED_SPEC, scores(spark, (1, 1, 2019), (2, 2, 2020))
    )
    reopened_db = Database(spark, str(tmp_path))
    assert reopened_db.read(SEASON_PARTITIONED_SPEC).dtypes == scores(spark).dtypes
    reopened_db.merge(SEASON_PARTITIONED_SPEC, scores(spark))
    reopened_db.merge(SEASON_PARTITIONED_SPEC, scores(spark, (1, 0, 2019)))
    assert collect_sorted(reopened_db.read(SEASON_PARTITIONED_SPEC)) == [
        (1, 0, 2019),
        (2, 2, 2020),
    ]


def test_read_returns_snapshot(spark, database):
    database.insert(UNPARTITIONED_SPEC, scores(spark, (1, 1, 2019)))
    snapshot_df = database.read(UNPARTITIONED_SPEC)
    database.append_new(UNPARTITIONED_SPEC, scores(spark, (2, 2, 2019)))
    database.upsert(UNPARTITIONED_SPEC, scores(spark, (1, 9, 2019)))
    assert collect_sorted(snapshot_df) == [(1, 1, 2019)]


def test_replace_among_writes_only_changed_rows(spark, database):
    spec = TableSpec("leaders", key=("week", "player"))

    def make_leaders_df(*rows):
        return spark.createDataFrame(list(rows), "week long, player long, total double")

    database.insert(
        spec,
        make_leaders_df(
            (1, 1, 5.0), (2, 1, 5.0), (2, 2, 5.0), (None, 3, 5.0), (None, 4, 5.0)
        ),
    )
    week_filter = KeyFilter(spark.createDataFrame([(2,), (None,)], "week long"))
    replacement_df = make_leaders_df((2, 1, 6.0), (None, 3, 5.0), (None, 5, 5.0))
    assert database.replace_among(spec, week_filter, replacement_df) == 4
    assert database.replace_among(spec, week_filter, replacement_df) == 0
    assert collect_sorted(database.read(spec)) == [
        (None, 3, 5.0),
        (None, 5, 5.0),
        (1, 1, 5.0),
        (2, 1, 6.0),
    ]
    database.replace_among(spec, None, make_leaders_df((2, 2, 7.0)))
    assert collect_sorted(database.read(spec)) == [(2, 2, 7.0)]


def test_replace_among_deletes_and_moves_rows_across_partitions(spark, database):
    database.insert(
        SEASON_PARTITIONED_SPEC, scores(spark, (1, 1, 2019), (2, 2, 2019), (3, 3, 2019))
    )
    database.replace_among(
        SEASON_PARTITIONED_SPEC, None, scores(spark, (1, 1, 2019), (2, 2, 2020))
    )
    assert collect_sorted(database.read(SEASON_PARTITIONED_SPEC)) == [
        (1, 1, 2019),
        (2, 2, 2020),
    ]


@pytest.mark.parametrize("spec", [UNPARTITIONED_SPEC, SEASON_PARTITIONED_SPEC])
def test_catalog_table_returns_current_rows(spark, database, spec):
    def collect_and_verify_catalog_rows():
        catalog_rows = collect_sorted(spark.table(f"{database.name}.scores"))
        assert catalog_rows == collect_sorted(database.read(spec))
        return catalog_rows

    database.merge(spec, scores(spark, (1, 1, 2019), (2, 2, -1)))
    assert collect_and_verify_catalog_rows() == [(1, 1, 2019), (2, 2, -1)]
    database.merge(spec, scores(spark, (1, 9, 2019)))
    database.append_new(spec, scores(spark, (3, 3, 2019), (4, 4, 2021)))
    assert collect_and_verify_catalog_rows() == [
        (1, 9, 2019),
        (2, 2, -1),
        (3, 3, 2019),
        (4, 4, 2021),
    ]
    database.replace_among(spec, None, scores(spark, (4, 4, 2021)))
    assert collect_and_verify_catalog_rows() == [(4, 4, 2021)]


def test_merges_avoid_read_amplification_and_clean_up_only_own_files(spark, tmp_path):
    initial_df = spark.range(100).selectExpr(
        "id", "0L AS row_no", "2019 + id % 2 AS season"
    )
    Database(spark, str(tmp_path)).merge(SEASON_PARTITIONED_SPEC, initial_df)
    database = Database(spark, str(tmp_path))
    for i in range(20):
        database.merge(
            SEASON_PARTITIONED_SPEC,
            spark.range(0, 10, 2, 1).selectExpr(
                "id", f"{i}L AS row_no", "2019L AS season"
            ),
        )
    assert count_scanned_rows(database.read(SEASON_PARTITIONED_SPEC)) == 100
    versions = sorted(
        (path.parent.name[-4:], int(path.name.split("=")[1]))
        for path in tmp_path.glob("scores/*/*")
    )
    assert versions == [("2019", 1), ("2019", 20), ("2019", 21), ("2020", 1)]


def test_merge_interrupted_between_partitions_completes_on_retry(
    spark, database, monkeypatch
):
    database.insert(SEASON_PARTITIONED_SPEC, scores(spark, (1, 1, 2019), (2, 1, 2020)))
    updates_df = scores(spark, (1, 2, 2019), (2, 2, 2020))
    original_install = database._install

    def install_then_raise(*args):
        original_install(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(database, "_install", install_then_raise)
        database.merge(SEASON_PARTITIONED_SPEC, updates_df)
    assert collect_sorted(database.read(SEASON_PARTITIONED_SPEC), "row_no") == [
        (1,),
        (2,),
    ]
    database.merge(SEASON_PARTITIONED_SPEC, updates_df)
    assert collect_sorted(database.read(SEASON_PARTITIONED_SPEC)) == collect_sorted(
        updates_df
    )


def test_compact_preserves_rows_and_reduces_file_count(spark, database):
    for i in range(4):
        database.insert(
            SEASON_PARTITIONED_SPEC, scores(spark, (i, 0, 2019), (-i - 1, 0, 2020))
        )
    expected_rows = collect_sorted(database.read(SEASON_PARTITIONED_SPEC))
    database.compact(SEASON_PARTITIONED_SPEC)
    assert (
        collect_sorted(database.read(SEASON_PARTITIONED_SPEC)) == expected_rows
        and len(database.read(SEASON_PARTITIONED_SPEC).inputFiles()) == 2
    )


def test_scratch_path_is_under_shared_dir(spark):
    assert local(new_scratch_path(spark, "trial")).is_relative_to(
        local(get_shared_dir(spark))
    )


def test_superseded_and_scoped_scratch_files_are_removed(spark):
    state = LoopState(spark, "trial")
    first_file = state.replace(spark.range(3))[0].inputFiles()[0]
    second_file = state.replace(spark.range(4))[0].inputFiles()[0]
    with removed_afterwards(spark):
        scoped_file = materialize(spark.range(5), "trial").inputFiles()[0]
        assert local(scoped_file).exists()
    assert [
        local(file).exists() for file in (first_file, second_file, scoped_file)
    ] == [False, True, False]


def test_job_cleanup_keeps_only_result_and_restores_spark_conf(spark):
    scratch_files = []
    original_conf = spark.conf.getAll

    def job():
        intermediate_df = materialize(spark.range(5).repartition(2), "trial")
        scratch_files.extend(intermediate_df.inputFiles())
        return intermediate_df.where("id < 2")

    with shuffle_cleanup_scope(spark):
        result_df = run_with_scratch_cleanup(spark, job, "trial")
    assert collect_sorted(result_df) == [(0,), (1,)] and not any(
        local(file).exists() for file in scratch_files
    )
    assert spark.conf.getAll == original_conf


def test_cleanup_scope_covers_concurrent_actions(spark):
    with removed_afterwards(spark):
        (scratch_files,) = run_concurrently(
            spark, lambda: materialize(spark.range(5), "trial").inputFiles()
        )
    assert not local(scratch_files[0]).exists()
