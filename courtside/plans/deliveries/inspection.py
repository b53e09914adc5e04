"""Data quality checks on delivered files: type inference, malformed lines and schema drift."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.functions import csv_text
from courtside.functions.columns import ROW_NO
from courtside.operators.joins import lookup, join_without_broadcast
from courtside.operators.keys import first_per_key
from courtside.operators.sequences import Sequences, find_hot_keys
from courtside.scratch import save, new_scratch_path
from courtside.sources.drops import (
    FILE_KEY,
    parse_file_headers,
    classify_lines,
    parse_readable_lines,
)
from courtside.sources.raw import read_source

_PARSE_ERRORS = ("bad_header", "bad_quoting", "too_many_fields")


def infer_column_types(raw_lines: DataFrame) -> DataFrame:
    """Infer each file's column types from all values, and count the non-missing and missing values."""
    headers = parse_file_headers(raw_lines)
    # Only fields present in a line are inspected. Fields missing from short lines are derived from the counts.
    field_stats = (
        parse_readable_lines(raw_lines, headers)
        .select(*FILE_KEY, F.posexplode_outer("fields").alias("index", "field"))
        .withColumn("text", csv_text.unless_missing(csv_text.unquote(F.col("field"))))
        .groupBy(*FILE_KEY, "index")
        .agg(
            F.count("*").alias("field_count"),
            F.count("text").alias("value_count"),
            F.bit_or(csv_text.value_type_flag(F.col("text"))).alias("forms"),
        )
    )
    # Every parseable line has a first field, so the max is the line count. The window has one row per header column.
    line_count = F.max("field_count").over(Window.partitionBy(*FILE_KEY))
    type_mask = F.when(
        F.col("missing_count") > 0, csv_text.with_missing_flag(F.col("forms"))
    ).otherwise(F.col("forms"))
    header_columns = headers.select(
        *FILE_KEY, F.posexplode("header").alias("index", "column_name")
    )
    return (
        join_without_broadcast(
            header_columns, field_stats, [*FILE_KEY, "index"], "left"
        )
        .fillna(0, ["field_count", "value_count"])
        .withColumn("missing_count", line_count - F.col("value_count"))
        .withColumns(
            {
                "column_no": F.col("index") + 1,
                "inferred_type": csv_text.inferred_type(type_mask),
            }
        )
        .select(
            *FILE_KEY,
            "column_no",
            "column_name",
            "inferred_type",
            "value_count",
            "missing_count",
        )
    )


def find_malformed_lines(raw_lines: DataFrame) -> DataFrame:
    """Return the malformed lines that a load skips, with their line number in the file and the reason."""
    is_malformed = F.col("verdict").isin(*_PARSE_ERRORS)
    # Line numbering needs every line, but only the text of malformed lines is shuffled.
    lines = classify_lines(raw_lines, parse_file_headers(raw_lines)).select(
        ROW_NO,
        *FILE_KEY,
        F.when(
            is_malformed, F.struct(F.col("verdict").alias("reason"), "line_text")
        ).alias("fault"),
    )
    return (
        Sequences.slicing_heavy(
            lines, FILE_KEY, [ROW_NO], find_hot_keys(raw_lines, "drop_id")
        )
        .numbered("line_no")
        .rows()
        .where(F.isnotnull("fault"))
        .select(ROW_NO, *FILE_KEY, "line_no", "fault.*")
    )


def detect_header_drift(raw_lines: DataFrame) -> DataFrame:
    """Compare each header with the first one for the same file name, which defined the stored table's schema."""
    headers = (
        parse_file_headers(raw_lines)
        .where(F.isnotnull("header"))
        .withColumn("names", F.array_distinct(F.transform("header", F.lower)))
    )
    expected = first_per_key(headers, ["file_name"], "header_row_no").selectExpr(
        "file_name", "names AS expected"
    )
    added = F.array_except("names", "expected")
    absent = F.array_except("expected", "names")
    return lookup(headers, expected, ["file_name"]).select(
        *FILE_KEY,
        F.array_join(F.sort_array(added), ",").alias("added_columns"),
        F.array_join(F.sort_array(absent), ",").alias("absent_columns"),
        (
            F.array_intersect("names", "expected")
            != F.array_intersect("expected", "names")
        ).alias("reordered"),
        (F.array_size(added) == 0).alias("fits_table"),
    )


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every delivered file."""
    return infer_column_types(read_source(spark, data_dir, "drop_lines"))


def csv_quarantine(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Write malformed lines to ``quarantine_dir`` (a temporary directory by default) and return them."""
    malformed_lines = find_malformed_lines(read_source(spark, data_dir, "drop_lines"))
    return save(
        malformed_lines, quarantine_dir or new_scratch_path(spark, "quarantine")
    )


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the header of every delivered file for schema drift."""
    return detect_header_drift(read_source(spark, data_dir, "drop_lines"))
