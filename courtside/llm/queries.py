"""Predefined corpus jobs over a directory with the Parquet tables ``documents``, ``labels`` and ``embeddings``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.encoders import WORD_CACHE_SIZE
from courtside.llm.exact_duplicates import exact_duplicate_groups
from courtside.llm.languages import identify_languages, train_languages
from courtside.llm.licences import scan_licences, train_licences
from courtside.llm.mixing import plan_mix
from courtside.llm.near_duplicates import near_duplicate_groups
from courtside.llm.packing import pack_pieces
from courtside.llm.quality import score_quality, train_quality
from courtside.llm.repeated_passages import remove_repeated_passages
from courtside.llm.search import quantize, top_inner_products
from courtside.llm.tokens import token_pieces, tokenizer_file
from courtside.llm.toxicity import score_toxicity, train_toxicity
from courtside.sources.raw import read_source

MIX = {"weights": (5, 2, 1), "budget": 1.5, "max_epochs": 2}

TOKENIZER = "byte_bpe_50k.json"
WINDOW = 2048
END_OF_DOCUMENT = 1


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by inner product, with vectors quantized to steps of 1/256."""
    embeddings = read_source(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 256).alias("vector")
    )
    return top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, 5)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    return exact_duplicate_groups(read_source(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, using a model trained on 80% of the labels."""
    docs = read_source(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, train_toxicity(docs, _training_labels(spark, data_dir, "toxic"))
    )
    return scored.select(
        "doc_id", _is_label_held_out(), "score", _predicted_label(0.5), "passages"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix of 150% of the corpus, capped at two epochs."""
    plan_df = plan_mix(read_source(spark, data_dir, "documents"), **MIX)
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, using a model trained on 80% of the labels."""
    docs = read_source(spark, data_dir, "documents")
    scored = score_quality(
        docs, train_quality(docs, _training_labels(spark, data_dir, "quality"))
    )
    return scored.select("doc_id", _is_label_held_out(), "score", _predicted_label(0.3))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at a Jaccard threshold of 0.85 on four-word shingles."""
    return near_duplicate_groups(
        read_source(spark, data_dir, "documents"), width=4, similarity=0.85
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's spans of 50+ bytes repeated from an earlier document, and hash the remaining text."""
    return remove_repeated_passages(
        read_source(spark, data_dir, "documents"), length=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the packing manifest for all documents."""
    return packing_manifest(read_source(spark, data_dir, "documents"), tokenizer_dir)


def packing_manifest(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    remembered_words: int = WORD_CACHE_SIZE,
) -> DataFrame:
    """Pack ``docs`` into 2,048-token sequences and return each piece's position and a checksum of its token ids."""
    pieces = token_pieces(
        docs,
        tokenizer_file(TOKENIZER, tokenizer_dir),
        WINDOW,
        END_OF_DOCUMENT,
        remembered_words,
    )
    checksummed = pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(checksummed, WINDOW)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence families referenced in each document's notices."""
    docs = read_source(spark, data_dir, "documents")
    return scan_licences(docs, train_licences(docs))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, using a model trained on 75% of the documents."""
    docs = read_source(spark, data_dir, "documents")
    is_held_out = _fold(4) == 2
    predictions = identify_languages(docs, train_languages(docs.where(~is_held_out)))
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "margin",
        "rejected",
    )


def _fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _is_label_held_out() -> Column:
    return (_fold(5) == 0).alias("held_out")


def _training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    labels = read_source(spark, data_dir, "labels").where(~_is_label_held_out())
    return labels.select("doc_id", F.col(column).alias("label"))


def _predicted_label(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int").alias("predicted")
