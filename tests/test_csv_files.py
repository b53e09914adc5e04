"""Tests for reading CSV files: column types, row order and error handling."""

import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from courtside.functions.csv_text import MISSING_TOKENS, unless_missing
from courtside.operators.cleaning import impute
from courtside.plans.deliveries.reading import read_dated_csv
from courtside.sources.csv_files import read_csv, scan_csv, write_csv
from courtside.sources.raw import read_source
from courtside.sources.schemas import SOURCE_COLUMNS
from tests.support import collect_sorted


def read_text(spark, tmp_path, text, column_types=None):
    path = tmp_path / "table.csv"
    path.write_text(text)
    return read_csv(spark, str(path), column_types)


def test_infers_schema_from_all_values_and_imputes_by_type(spark, tmp_path):
    df = read_text(
        spark,
        tmp_path,
        "Whole,Gaps,Blank,Flag,Clock,Word,Suffix,Day,Declared,Plus.Minus\n"
        "1,5,,True,12:34,F,3d,2020-01-01,2020-01-01,NA\n"
        '2,NA,,False,10:01,no,1f,,,"a ""q"" b"\n',
        {"DECLARED": "date"},
    )
    assert dict(df.dtypes) == {
        **dict.fromkeys(["row_no", "whole"], "bigint"),
        **dict.fromkeys(["gaps", "blank"], "double"),
        **dict.fromkeys(["clock", "word", "suffix", "day", "plus.minus"], "string"),
        "flag": "boolean",
        "declared": "date",
    }
    today = datetime.date(2022, 1, 1)
    assert collect_sorted(impute(df, today)) == [
        (
            1,
            1,
            5.0,
            0.0,
            True,
            "12:34",
            "F",
            "3d",
            "2020-01-01",
            datetime.date(2020, 1, 1),
            "",
        ),
        (2, 2, 0.0, 0.0, False, "10:01", "no", "1f", "", today, 'a "q" b'),
    ]


def test_declared_numeric_columns_accept_common_export_formats(spark, tmp_path):
    text = f"id,share\n{2**63 - 1},.5\n2019.0,1E2\nabc,3d\n7\n"
    df = read_text(spark, tmp_path, text, {"id": "bigint", "share": "double"})
    assert collect_sorted(df) == [
        (1, 2**63 - 1, 0.5),
        (2, 2019, 100.0),
        (3, None, None),
        (4, 7, None),
    ]


def test_missing_value_tokens_are_null_in_every_declared_type(spark, tmp_path):
    dtypes = ["bigint", "double", "boolean", "date", "string"]
    lines = [
        ",".join(dtypes),
        *(",".join([token] * len(dtypes)) for token in MISSING_TOKENS),
    ]
    df = read_text(spark, tmp_path, "\n".join(lines), dict(zip(dtypes, dtypes)))
    assert collect_sorted(df, *dtypes) == [(None,) * len(dtypes)] * len(MISSING_TOKENS)


def test_row_numbers_follow_file_order_regardless_of_partitioning(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    for name, ids in (
        ("b.csv", range(901, 1501)),
        ("a.csv", range(1, 901)),
        ("c.csv", range(1501, 1504)),
    ):
        (tmp_path / name).write_text("\n".join(["id", *map(str, ids)]))
    assert collect_sorted(read_csv(spark, str(tmp_path))) == [
        (number, number) for number in range(1, 1504)
    ]


@pytest.mark.parametrize("source", ["teams", "games", "games_details"])
def test_export_and_read_round_trip(spark, odd_dir, tmp_path, source):
    original_df = read_source(spark, odd_dir, source)
    write_csv(original_df, str(tmp_path / "export"))
    reloaded_df = read_csv(spark, str(tmp_path / "export"), SOURCE_COLUMNS[source])
    string_columns = {
        name: unless_missing(F.col(name))
        for name, dtype in original_df.dtypes
        if dtype == "string"
    }
    assert collect_sorted(impute(reloaded_df)) == collect_sorted(
        impute(original_df.withColumns(string_columns))
    )


def test_only_multiline_files_are_read_in_a_single_task(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    for name, ids, note in (
        ("a b.csv", range(1, 2001), '"x, y"'),
        ("c d.csv", range(2001, 4001), '"x\n""y"""'),
    ):
        (tmp_path / name).write_text(
            "\n".join(["id,note", *(f"{number},{note}" for number in ids)])
        )
    task_counts = (
        scan_csv(spark, str(tmp_path))
        .select("note", F.spark_partition_id())
        .distinct()
        .groupBy("note")
        .count()
    )
    task_counts = dict(task_counts.collect())
    assert task_counts.keys() == {"x, y", 'x\n"y"'} and task_counts["x, y"] > 10
    assert collect_sorted(read_csv(spark, str(tmp_path)), "row_no", "id") == [
        (number, number) for number in range(1, 4001)
    ]


def test_parses_common_date_formats(spark, tmp_path):
    valid_dates = [
        "2021-01-05",
        "2021-01-05 19:30:00",
        "2021-01-05T23:30:00.5-08:00",
        "2021/01/05",
        "2021.1.5",
        "20210105",
        "01/05/2021",
        "1/5/2021",
        "1-5-2021 7:30 PM",
        " 2021-01-05T00:00Z",
    ]
    invalid_dates = [
        "2021-02-30",
        "13/05/2021",
        "2021-01",
        "2021-01/05",
        "0000-01-05",
        "2021-01-05 soon",
        "NA",
    ]
    text = "\n".join(["Day", *valid_dates, *invalid_dates])
    expected = [datetime.date(2021, 1, 5)] * len(valid_dates) + [None] * len(
        invalid_dates
    )
    assert collect_sorted(read_text(spark, tmp_path, text, {"day": "date"})) == list(
        enumerate(expected, start=1)
    )
    parsed_df = read_dated_csv(
        spark, str(tmp_path), ["Day"], as_of=datetime.date(2022, 1, 1)
    )
    unparseable, missing = (row[1:] for row in collect_sorted(parsed_df)[-2:])
    assert (unparseable, missing) == (
        (None, invalid_dates[-2], False),
        (datetime.date(2022, 1, 1), "", True),
    )


def test_read_fails_on_line_with_too_many_fields(spark, tmp_path):
    with pytest.raises(Exception, match="Unreadable line.*Upper"):
        read_text(spark, tmp_path, "team_id,city\n1,Alpha\n2,Beta, Upper\n")


def test_read_fails_on_missing_file(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_csv(spark, str(tmp_path / "absent.csv"))
