"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "?!",
    "\x00\x00",
    "a b",
    "İß 𠌫😀 é",
    "one two\r\nthree",
    "z" * 70_000,
)

# Column names that collide with the operators' internal columns or require quoting.
CLASHING_COLUMNS = (
    "row",
    "digest",
    "standing",
    "winner",
    "place",
    "block",
    "size",
    "key",
    "score",
    "label",
    "verdict",
    "group",
    "taken",
    "left",
    "identity",
    "component_id",
    "length",
    "words",
    "draw",
    "a.b",
    "two words",
)


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: pa.Schema
) -> DataFrame:
    """Create a DataFrame with at most three partitions, padding short rows with nulls."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(3)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows of ``doc_id``, ``text`` and optionally ``lang`` and ``source``."""
    return create_df(spark, rows, DOCUMENTS)


def labels(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows of ``doc_id`` and ``label``."""
    return create_df(
        spark, rows, pa.schema([("doc_id", pa.int64()), ("label", pa.int32())])
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add the ``CLASHING_COLUMNS``, each with its own name as a literal value."""
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def words(
    rng: random.Random, count: int, syllables: str = "ka lo mi nu pe ra so ti vu we"
) -> list[str]:
    """Generate ``count`` random words of one to three syllables."""
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(count)
    ]


def random_text(rng: random.Random, count: int, *syllables: str) -> str:
    """Generate a text of ``count`` space-separated random :func:`words`."""
    return " ".join(words(rng, count, *syllables))


def run_corpus_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the corpus tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in ("documents", "labels", "embeddings"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.sql(sql)
