"""From raw documents to packed training sequences, with the operators of :mod:`courtside.llm`.

Each stage takes ``(spark, docs, sf_dir)`` and works on everything that the one before it kept. All but the last
return the columns of the documents.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.exact_duplicates import drop_exact_duplicates
from courtside.llm.languages import keep_identified, train_languages
from courtside.llm.mixing import mix_sources
from courtside.llm.near_duplicates import drop_near_duplicates
from courtside.llm.queries import MIX, packing_manifest
from courtside.scratch import LoopState
from courtside.session import build_session, using_setting
from courtside.sources.raw import read_source

# Executors are shared across stages and retain allocated memory, so keep blocks, batches and caches small.
_BLOCK_BYTES = 2 << 20
_BATCH_BYTES = 4 << 20
_WORD_CACHE_SIZE = 150_000


def identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, including those with no text or no letters."""
    return keep_identified(docs, train_languages(docs))


def without_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, width=5, similarity=0.8, block_bytes=_BLOCK_BYTES)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document keeps its id and appears once per epoch that samples it."""
    mixed = mix_sources(docs, **MIX)
    if "n_chars" not in docs.columns:
        return mixed
    # The document that exhausts a source's budget is truncated, so update its character count.
    length = F.char_length("text")
    return mixed.withColumn(
        "n_chars", F.when(length < F.col("n_chars"), length).otherwise(F.col("n_chars"))
    )


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows, including duplicates, into sequences. Return one row per document segment."""
    with using_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(_BATCH_BYTES)
    ):
        return packing_manifest(docs, remembered_words=_WORD_CACHE_SIZE)


STAGES = [
    ("language_id", identified_languages),
    ("exact_dedup", without_exact_duplicates),
    ("near_dedup", without_near_duplicates),
    ("source_mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing each result as Parquet to the shared directory."""
    docs = read_source(spark, sf_dir, "documents")
    state = LoopState(spark, "corpus")
    for _, stage in STAGES:
        docs = state.advance(stage, spark, docs, sf_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the packing manifest")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output)
