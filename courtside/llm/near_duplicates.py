"""Group near-duplicate documents with an exact Jaccard similarity join on their shingle sets.

Corpus-wide counts order the shingles by rarity and prune most documents, which share too few shingles to have a near
duplicate. Identical sets are linked directly. The remaining distinct sets go through the size-aware join in
:mod:`courtside.llm.set_join`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.blocks import BLOCK_BYTES
from courtside.llm.set_join import JoinSettings, join_sets
from courtside.llm.set_matching import Threshold
from courtside.llm.shingles import shingle_sets
from courtside.operators.joins import lookup, sparse_lookup
from courtside.scratch import (
    run_with_scratch_cleanup,
    materialize,
    materialize_with_metrics,
    shuffle_cleanup_scope,
)


def near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    similarity: float = 0.8,
    *,
    settings: JoinSettings = JoinSettings(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Two documents are linked if the Jaccard similarity of their ``width``-word shingle sets is at least ``similarity``,
    which must exceed 0.5; :func:`shingle_sets` defines the sets. ``settings`` and ``block_bytes`` control how the
    work is partitioned and never affect the result.

    Texts without words are never linked. Rows with the same id belong to the same component. Rows with a null id are
    never linked and have a null component.
    """
    if width < 1 or not 0.5 < similarity <= 1:
        raise ValueError(
            f"Need width >= 1 and 0.5 < similarity <= 1, got {width} and {similarity}."
        )

    def compute_components() -> DataFrame:
        doc_sets = materialize(
            _with_digests(shingle_sets(docs, width, similarity, block_bytes)),
            "shingle-sets",
        )
        candidates = doc_sets.where("digest IS NOT NULL")
        sets = materialize(_distinct_sets(candidates), "distinct-sets")
        doc_groups = lookup(
            candidates.select("doc_id", "digest"),
            sets.select("digest", "group"),
            ["digest"],
            "left",
        )
        roots = join_sets(
            sets, doc_groups.drop("digest"), Threshold.of(similarity), settings
        )
        return lookup(
            doc_sets.select("doc_id", "size"), roots, {"doc_id": "node"}, "left"
        ).selectExpr(
            "doc_id", "size AS n_shingles", "coalesce(root, doc_id) AS component_id"
        )

    with shuffle_cleanup_scope(docs.sparkSession):
        return run_with_scratch_cleanup(
            docs.sparkSession, compute_components, "near-duplicates"
        )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    similarity: float = 0.8,
    *,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep only the rows with the smallest id in each near-duplicate group. Rows with a null id are retained.

    Nearly all retained texts stay in their partitions, avoiding another shuffle.
    """
    groups = near_duplicate_groups(docs, width, similarity, block_bytes=block_bytes)
    duplicate_ids = groups.where("doc_id <> component_id").select("doc_id")
    duplicate_ids, metrics = materialize_with_metrics(
        duplicate_ids, "later-copies", rows=F.count("*")
    )
    return sparse_lookup(
        docs, duplicate_ids, ["doc_id"], "left_anti", count=metrics["rows"]
    )


def _with_digests(sets: DataFrame) -> DataFrame:
    """Add a ``digest`` to candidate rows: one per distinct set, or per document if it has shingles unique to it."""
    salt = F.when(F.size("shared") < F.col("size"), F.col("doc_id"))
    hashes = [
        F.xxhash64(F.lit(half), "shared", "size", salt).alias(half)
        for half in ("high", "low")
    ]
    return sets.withColumn(
        "digest",
        F.when(F.col("doc_id").isNotNull() & (F.size("shared") > 0), F.struct(*hashes)),
    )


def _distinct_sets(candidates: DataFrame) -> DataFrame:
    """Deduplicate by digest, using the smallest id as ``group``. Duplicates are merged map-side before the shuffle."""
    set_columns = (F.any_value(name).alias(name) for name in ("size", "shared"))
    sets = candidates.groupBy("digest").agg(
        F.min("doc_id").alias("group"), *set_columns
    )
    return sets.withColumn("set_id", F.col("digest.high"))
