"""Tests for column expressions, using worked examples and plain Python reference results."""

import csv
import datetime
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courtside.functions import box_score, csv_text, names, text, weeks


def evaluate(spark, schema, rows, expression):
    """Evaluate the expression on each row and return the values in input order."""
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        value
        for (value,) in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_weeks_start_on_sunday_and_use_start_date_year(spark):
    days = [
        datetime.date(1980, 1, 1) + datetime.timedelta(offset)
        for offset in range(22_281)
    ]
    sundays = [day - datetime.timedelta(day.isoweekday() % 7) for day in days]
    assert evaluate(spark, "day date", days, weeks.week_start("day")) == sundays
    assert evaluate(spark, "day date", days, weeks.season_week("day")) == [
        int(f"{day:%Y%U}") for day in sundays
    ]


def test_season_week_handles_year_boundary_and_null_date(spark):
    days = [
        datetime.date(2018, 1, 6),
        datetime.date(2018, 1, 7),
        datetime.date(2021, 1, 2),
        None,
    ]
    assert evaluate(spark, "day date", days, weeks.season_week("day")) == [
        201753,
        201801,
        202052,
        None,
    ]


def test_play_time_parsing(spark):
    times = ["31:07", "12", "120:59", "12:75", " 21:04", "5:3", "7\n", "", None]
    assert (
        evaluate(spark, "play_time string", times, box_score.seconds_played())
        == [1867, 720, 7259] + [0] * 6
    )
    assert (
        evaluate(spark, "play_time string", times, box_score.played())
        == [True] * 7 + [False] * 2
    )


def test_team_codes_ignore_case_and_accents_but_not_spaces(spark):
    codes = ["ecu", "ÉCU", "ÉCU", "ECU ", "E CU"]
    assert (
        evaluate(spark, "code string", codes, text.team_code_key("code") == "ECU")
        == [True] * 3 + [False] * 2
    )


def test_padding_counts_code_points_and_never_truncates(spark):
    assert evaluate(
        spark, "name string", ["𠌫", "abcdef"], text.pad_right("name", 3)
    ) == ["𠌫  ", "abcdef"]


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.lists(st.text(' ,"aé\\', max_size=6), min_size=1, max_size=5),
        min_size=30,
        max_size=60,
    )
)
def test_csv_fields_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    fields = F.transform(csv_text.split_fields(F.col("line")), csv_text.unquote)
    assert (
        evaluate(spark, "line string", buffer.getvalue().splitlines(), fields)
        == records
    )
    counts = evaluate(
        spark,
        "line string",
        buffer.getvalue().splitlines(),
        csv_text.count_fields(F.col("line")),
    )
    assert counts == list(map(len, records))


def test_split_fields_returns_null_for_malformed_quoting(spark):
    # Synthetic, deliberately malformed CSV lines.
    lines = ['a"b,c', '"open,c', '"closed" late,c', 'a, "padded"', '"a""']
    assert evaluate(
        spark, "line string", lines, csv_text.split_fields(F.col("line"))
    ) == [None] * len(lines)


@pytest.mark.parametrize(
    ("type_name", "examples"),
    [
        ("bigint", {"+4": 4, "-007": -7, "1.0": None, " 1": None, "1" * 19: None}),
        (
            "double",
            {"2.13e0": 2.13, "5": 5.0, "3d": None, ".5": None, "Infinity": None},
        ),
        ("boolean", {"TRUE": True, "false": False, "F": None, "no": None}),
        (
            "date",
            {
                "2020-02-29 10:00:00": datetime.date(2020, 2, 29),
                "2021-02-29": None,
                "2020-1-1": None,
            },
        ),
    ],
)
def test_parse_returns_null_for_invalid_values(spark, type_name, examples):
    assert evaluate(
        spark, "text string", examples, csv_text.parse(F.col("text"), type_name)
    ) == list(examples.values())


def test_tokenize_name_normalizes_spelling_variants(spark):
    spellings = [
        "Ada Søren",
        "SÓREN, ADA",
        " Ada  Sóren ",
        'Ada "Ace" Soren',
        "Ada S'oren, Jr.",
    ]
    assert (
        evaluate(spark, "name string", spellings, names.tokenize_name("name"))
        == [["ada", "soren"]] * 5
    )


def test_names_within_one_edit_share_a_key(spark):
    candidates = ["soren", "sorne", "sorn", "sorren", "saren", "sarin"]
    overlap = F.arrays_overlap(
        names.single_edit_keys(F.col("name")), names.single_edit_keys(F.lit("soren"))
    )
    assert evaluate(spark, "name string", candidates, overlap) == [True] * 5 + [False]
