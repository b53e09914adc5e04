"""File drops that arrive as a table of raw CSV lines: ``row_no``, ``drop_id``, ``file_name``, ``line_text``.

Each file has its own header. Headers are extracted by an aggregation and joined back to the lines, so no file is
ever collected in one place and large files are distributed across tasks like any other rows.
"""

import functools
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions import csv_text
from courtside.functions.columns import ROW_NO, as_column
from courtside.operators.joins import lookup
from courtside.operators.keys import first_per_key
from courtside.scratch import materialize
from courtside.sources.raw import Sources
from courtside.sources.schemas import SOURCE_COLUMNS, SourceColumns

FILE_KEY = ("drop_id", "file_name")


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with ``header_row_no``, the unquoted ``header`` names and their count, ``header_width``.

    The last two are null if the header's quoting is malformed. The result is materialized so that Spark knows
    its size and can join it without shuffling the lines.
    """
    names = F.transform(csv_text.split_fields(F.col("line_text")), csv_text.unquote)
    headers = first_per_key(lines, FILE_KEY).select(
        *FILE_KEY, F.col(ROW_NO).alias("header_row_no"), names.alias("header")
    )
    return materialize(
        headers.withColumn("header_width", F.array_size("header")), "headers"
    )


def classify_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join each line to its file's row in ``headers`` and classify it in a ``verdict`` column.

    The verdict is header, empty, bad_header, bad_quoting, too_many_fields or readable. Short lines are
    readable; their trailing values are treated as missing.
    """
    verdict = (
        F.when(F.col(ROW_NO) == F.col("header_row_no"), "header")
        .when(F.col("line_text") == "", "empty")
        .when(F.isnull("header_width"), "bad_header")
        .when(F.isnull("width"), "bad_quoting")
        .when(F.col("width") > F.col("header_width"), "too_many_fields")
        .otherwise("readable")
    )
    lines_with_width = lines.withColumn(
        "width", csv_text.count_fields(F.col("line_text"))
    )
    return lookup(lines_with_width, headers, FILE_KEY).withColumn("verdict", verdict)


def parse_readable_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the lines that :func:`classify_lines` marks as readable, split into ``fields`` that are still quoted."""
    readable_lines = classify_lines(lines, headers).where("verdict = 'readable'")
    return readable_lines.withColumn(
        "fields", csv_text.split_fields(F.col("line_text"))
    )


def read_text(lines: DataFrame, file_name: str, columns: Iterable[str]) -> DataFrame:
    """Parse the readable lines of all files named ``file_name`` into ``row_no``, ``drop_id`` and string ``columns``.

    Columns are matched case-insensitively against each file's header. For duplicate names, the first is used.
    """
    columns = list(columns)
    lines = lines.where(F.col("file_name") == file_name)
    requested_names = F.lit([name.lower() for name in columns])
    indexes = F.transform(
        requested_names, lambda name: F.array_position("header", name).cast("int") - 1
    )
    headers = (
        parse_file_headers(lines)
        .withColumn("header", F.transform("header", F.lower))
        .select(*FILE_KEY, "header_row_no", "header_width", indexes.alias("indexes"))
    )
    # Use an array transform: one expression per column would make the generated code too large to compile.
    unquoted = F.transform(
        "indexes", lambda index: csv_text.unquote(F.get("fields", index))
    )
    return (
        parse_readable_lines(lines, headers)
        .withColumn("texts", F.transform(unquoted, csv_text.unless_missing))
        .select(
            ROW_NO,
            "drop_id",
            *(F.get("texts", index).alias(name) for index, name in enumerate(columns)),
        )
    )


def read_typed(
    lines: DataFrame, file_name: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Like :func:`read_text`, but cast each column to its declared type. Unparseable values become null."""
    typed_columns = {
        name: csv_text.parse(as_column(name), dtype)
        for name, dtype in column_types.items()
    }
    return read_text(lines, file_name, column_types).withColumns(typed_columns)


def drop_sources(lines: DataFrame, columns: SourceColumns = SOURCE_COLUMNS) -> Sources:
    """Return a source reader over all drops combined, with the given columns per source. Each source is parsed once."""

    @functools.cache
    def read(name: str) -> DataFrame:
        return materialize(
            read_typed(lines, f"{name}.csv", columns[name]).drop("drop_id"), name
        )

    return read
