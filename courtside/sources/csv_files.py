"""Parallel reads of CSV files with a header into typed rows, numbered in file order."""

import functools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions import csv_text
from courtside.functions.columns import ROW_NO, as_column, quoted
from courtside.operators.joins import lookup
from courtside.operators.sequences import Sequences
from courtside.scratch import materialize
from courtside.sources.raw import Sources
from courtside.sources.schemas import SOURCE_COLUMNS, SourceColumns

_CORRUPT_RECORD_COLUMN = "_malformed_line"
_FILE_PATH_COLUMN = "_metadata.file_path"
_SPLIT_KEY = ("_file", "_split_start")
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}


def csv_sources(
    spark: SparkSession, data_dir: str, columns: SourceColumns = SOURCE_COLUMNS
) -> Sources:
    """Return a source reader for a directory of ``teams.csv``, ``games.csv`` and so on, typed by column name."""
    return functools.cache(
        lambda name: read_csv(spark, f"{data_dir}/{name}.csv", columns.get(name))
    )


def read_csv(
    spark: SparkSession, path: str, column_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a CSV file, or all files under a directory, which must have the same header.

    Column names are lowercased. ``column_types`` declares columns as bigint, double, boolean, date or string, and
    unparseable values become null; see :func:`courtside.functions.csv_text.parse_flexible_date` for date formats.
    Other column types are inferred from all their values; dates are never inferred. Unless the file has a
    ``row_no`` column, one is added that numbers the rows in file order.

    Short lines are padded with nulls. A line with too many fields fails the read, since its values may have
    shifted into the wrong columns. Large files are split across tasks, unless they contain multiline quoted
    fields. The result is materialized, so the text is parsed only once.
    """
    declared_types = {
        ROW_NO: "bigint",
        **{name.lower(): dtype for name, dtype in (column_types or {}).items()},
    }
    raw_df = scan_csv(spark, path)
    names = [name.lower() for name in raw_df.drop(*_SPLIT_KEY).columns]
    columns = [
        _cast_text(as_column(name), declared_types.get(name, "string")).alias(name)
        for name in names
    ]
    df = (
        materialize(raw_df.select(*columns), "csv", "zstd")
        if ROW_NO in names
        else _with_row_numbers(raw_df, columns)
    )
    return _with_inferred_types(
        df, [name for name in names if name not in declared_types]
    )


def write_csv(
    df: DataFrame, path: str, *partition_by: str, compressed: bool = False
) -> None:
    """Write a new directory of CSV files in the dialect that :func:`read_csv` reads.

    ``compressed`` files are gzipped. Gzip is not splittable, so each file is written and read by a single task.
    """
    writer = df.write.partitionBy(*partition_by).options(
        **(_GZIP_OPTIONS if compressed else {})
    )
    writer.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read all fields as strings, with file path and split offset. A first pass finds files with multiline fields."""
    lines = spark.read.text(path, recursiveFileLookup=True)
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    multiline_files = [
        row[0]
        for row in lines.where(quote_count % 2 == 1)
        .select(_FILE_PATH_COLUMN)
        .distinct()
        .collect()
    ]
    is_multiline = F.col(_FILE_PATH_COLUMN).isin(multiline_files)
    single_line_df = _scan(spark, path, ~is_multiline, multiline=False)
    return (
        single_line_df.union(_scan(spark, path, is_multiline, multiline=True))
        if multiline_files
        else single_line_df
    )


def _scan(
    spark: SparkSession, path: str, file_filter: Column, multiline: bool
) -> DataFrame:
    """Scan the matching files. Spark flags both missing and extra fields as corrupt; only extra fields are an error."""
    options = dict(
        header=True,
        escape='"',
        multiLine=multiline,
        enforceSchema=False,
        recursiveFileLookup=True,
    )
    names = spark.read.csv(path, **options).columns
    schema = ", ".join(
        f"{quoted(name)} string" for name in (*names, _CORRUPT_RECORD_COLUMN)
    )
    raw_df = spark.read.csv(
        path, schema, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN, **options
    ).where(file_filter)
    corrupt_line = F.regexp_replace(_CORRUPT_RECORD_COLUMN, r"[\r\n]+\z", "")
    is_readable = F.isnull(_CORRUPT_RECORD_COLUMN) | (
        F.array_size(csv_text.split_fields(corrupt_line)) <= len(names)
    )
    parse_error = F.raise_error(
        F.concat(F.lit(f"Unreadable line in {path}: "), corrupt_line)
    )
    validated_column = F.when(is_readable, as_column(names[0])).otherwise(parse_error)
    split_columns = dict(
        zip(_SPLIT_KEY, (F.col(_FILE_PATH_COLUMN), F.col("_metadata.file_block_start")))
    )
    return raw_df.withColumns({names[0]: validated_column, **split_columns}).drop(
        _CORRUPT_RECORD_COLUMN
    )


def _cast_text(text: Column, type_name: str) -> Column:
    """Cast text to its declared type, accepting exported number formats: full 64-bit integers, "2019.0" and ".5".

    Checking the last character rejects both missing-value tokens and Java literals, such as "3d", without the
    cost of a failed cast. It also keeps the generated code for a wide table small enough to compile.
    """
    has_numeric_suffix = F.substring(F.rtrim(text), -1, 1) <= "9"
    if type_name == "bigint":
        integer_text = F.when(
            text.endswith(".0"), F.left(text, F.length(text) - 2)
        ).when(has_numeric_suffix, text)
        return integer_text.try_cast("bigint")
    if type_name == "double":
        return F.when(
            has_numeric_suffix | text.endswith("Infinity"), text.try_cast("double")
        )
    if type_name == "date":
        return csv_text.parse_flexible_date(text)
    return (
        csv_text.unless_missing(text)
        if type_name == "string"
        else csv_text.parse(text, type_name)
    )


def _with_row_numbers(raw_df: DataFrame, columns: list[Column]) -> DataFrame:
    """Number the rows by file name and position, offsetting each split by the row count of the preceding splits."""
    df = materialize(
        raw_df.select(
            *_SPLIT_KEY, F.monotonically_increasing_id().alias(ROW_NO), *columns
        ),
        "csv",
        "zstd",
    )
    split_stats = df.groupBy(*_SPLIT_KEY).agg(
        F.count("*").alias("_rows"), F.max(ROW_NO).alias("_last")
    )
    offsets = (
        Sequences.slicing_all(
            split_stats.withColumn("_source", F.lit(0)), ["_source"], _SPLIT_KEY
        )
        .with_running_total("_through", F.col("_rows"))
        .rows()
        .selectExpr(*_SPLIT_KEY, "_through - _last AS _shift")
    )
    joined_df = lookup(df, materialize(offsets, "shifts"), _SPLIT_KEY, "left")
    return joined_df.withColumn(ROW_NO, F.col(ROW_NO) + F.col("_shift")).drop(
        *_SPLIT_KEY, "_shift"
    )


def _with_inferred_types(df: DataFrame, names: list[str]) -> DataFrame:
    if not names:
        return df
    type_flags = (F.bit_or(csv_text.value_type_flag(as_column(name))) for name in names)
    inferred_types = df.agg(*map(csv_text.inferred_type, type_flags)).first()
    return df.withColumns(
        {
            name: as_column(name).cast(dtype)
            for name, dtype in zip(names, inferred_types)
        }
    )
