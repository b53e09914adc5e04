"""Skew-aware exact deduplication using only DataFrame functions.

A Misra-Gries summary finds candidate heavy-hitter digests, and an exact count confirms them and selects the row to
keep for each. That table has at most ``1 / support`` rows, so it is broadcast and the matching rows are resolved
without a shuffle. Every other digest covers at most a ``support`` fraction of the rows and is resolved with a shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.scratch import materialize, materialize_with_metrics

# The minimum support that Spark's freqItems accepts, equivalent to 10,000 counters.
SUPPORT = 1e-4

# A single task merges all partition summaries, so their number must not grow with the corpus.
_MAX_SUMMARIES = 1_024

_WHITE_SPACE = r"[\x20\x09-\x0D]+"


def exact_duplicate_groups(docs: DataFrame, support: float = SUPPORT) -> DataFrame:
    """Return each row's ``doc_id``, its group's ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are duplicates if they differ only in ASCII whitespace, which is removed before hashing. Null, empty and
    blank texts therefore form one group. The row with the most characters is kept, with ties broken by smallest id,
    nulls last. All rows in the group with the same id and length as that row are marked ``kept``.
    """
    digests, heavy_hitters = _compute_digests_and_heavy_hitters(docs, support)
    digest_window = Window.partitionBy("digest")
    infrequent_rows = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "winner": F.min("standing").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    return infrequent_rows.unionByName(digests.join(heavy_hitters, "digest")).select(
        "standing.doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("standing") == F.col("winner")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, support: float = SUPPORT) -> DataFrame:
    """Keep exactly one row per group from :func:`exact_duplicate_groups`, even if the top-ranked row is repeated.

    Lower-ranked duplicates of heavy hitters are filtered out before the shuffle.
    """
    _, heavy_hitters = _compute_digests_and_heavy_hitters(docs, support)
    return (
        docs.select(F.struct("*").alias("row"), _digest(), _dedup_sort_key())
        .join(heavy_hitters, "digest", "left")
        .where("winner IS NULL OR standing = winner")
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("digest").orderBy("standing", "row.text")
            ),
        )
        .where("place = 1")
        .select("row.*")
    )


def find_heavy_hitters(digests: DataFrame, row_count: int, support: float) -> DataFrame:
    """Return ``winner`` and ``group_size`` for each repeated ``digest`` whose fraction of rows exceeds ``support``."""
    # freqItems is Spark's mergeable Misra-Gries summary. It has no false negatives but may return false positives.
    summary = (
        digests.select("digest")
        .coalesce(_MAX_SUMMARIES)
        .stat.freqItems(["digest"], support)
    )
    candidates = summary.select(F.explode("digest_freqItems").alias("digest"))
    return (
        digests.join(F.broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min("standing").alias("winner"), F.count("*").alias("group_size"))
        .where(F.col("group_size") > max(support * row_count, 1))
    )


def _compute_digests_and_heavy_hitters(
    docs: DataFrame, support: float
) -> tuple[DataFrame, DataFrame]:
    digests, metrics = materialize_with_metrics(
        docs.select(_digest(), _dedup_sort_key()), "digests", rows=F.count("*")
    )
    return digests, F.broadcast(
        materialize(
            find_heavy_hitters(digests, metrics["rows"], support), "heavy-digests"
        )
    )


def _digest() -> Column:
    return F.sha2(
        F.regexp_replace(F.coalesce("text", F.lit("")), _WHITE_SPACE, ""), 256
    ).alias("digest")


def _dedup_sort_key() -> Column:
    """Build a sort key that ranks the row to keep first: longest text, then smallest id, nulls last."""
    negative_length = -F.coalesce(F.char_length("text"), F.lit(0))
    return F.struct(
        negative_length.alias("shortness"),
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
    ).alias("standing")
