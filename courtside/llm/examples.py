"""Bounded, reproducible samples of labelled documents for fitting classifiers."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.scratch import materialize, materialize_with_metrics


class Examples(NamedTuple):
    """Materialized ``rows`` of ``doc_id``, ``text`` and a 0/1 ``label``, with their row count and total text size."""

    rows: DataFrame
    count: int
    text_bytes: int


def is_sample_candidate(
    row_hash: Column, sample_size: int, row_count: Column | int
) -> Column:
    """Check whether a 64-bit hash may be among the ``sample_size`` smallest of ``row_count``, oversampling about 2x.

    Tasks apply this filter before sending candidates, so the total sent does not grow with the number of tasks.
    """
    return (row_hash / 2.0**64 + 0.5) * row_count <= 2 * sample_size + 100


def hash_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the smallest ``doc_id`` hashes. Triggers a count of the input."""
    row_hash = F.xxhash64("doc_id")
    return (
        df.where(is_sample_candidate(row_hash, max_rows, df.count()))
        .orderBy(row_hash, *df.columns)
        .limit(max_rows)
    )


def labelled_examples(docs: DataFrame, labels: DataFrame, max_rows: int) -> Examples:
    """Sample up to ``max_rows`` rows of ``labels`` (``doc_id``, ``label``) by id hash and join them to their texts.

    Rows with a null id or label are skipped. Non-zero labels map to 1, and conflicting labels for an id resolve to 1.
    The sample is bounded, so it is broadcast to avoid shuffling the corpus. Documents that share an id are separate
    examples, unless that would exceed ``max_rows``, in which case they are deduplicated by id.
    """
    label = (F.col("label").cast("double") != 0).cast("int")
    valid_labels = labels.where(F.col("doc_id").isNotNull() & label.isNotNull())
    sample = materialize(
        hash_sample(
            valid_labels.groupBy("doc_id").agg(F.max(label).alias("label")), max_rows
        ),
        "chosen-labels",
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    examples = _materialize_examples(texts)
    if examples.count <= max_rows:
        return examples
    return _materialize_examples(
        examples.rows.groupBy("doc_id").agg(
            *(F.min(name).alias(name) for name in ("text", "label"))
        )
    )


def _materialize_examples(df: DataFrame) -> Examples:
    df, metrics = materialize_with_metrics(
        df, "examples", count=F.count("*"), bytes=F.sum(F.octet_length("text"))
    )
    return Examples(df, metrics["count"], metrics["bytes"] or 0)
