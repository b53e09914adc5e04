"""Licence notice detection with a trained paragraph classifier, using only DataFrame functions.

Each paragraph is scored by a multinomial logistic regression on its unigrams and bigrams. A notice is labelled
``unknown`` if the predicted family's probability is below a threshold calibrated on held-out examples, or if it does
not contain a name or standard text of that family. The model is embedded in the query plan, so texts are scored
within their partitions and only the detected notices are shuffled.
"""

import json
import zlib
from collections.abc import Iterable
from typing import Any, NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import licence_catalogue
from courtside.llm.examples import hash_sample
from courtside.llm.licence_catalogue import STOP_WORDS, NONE, UNKNOWN
from courtside.operators.joins import lookup
from courtside.scratch import materialize, removed_afterwards

BACKGROUND_PARAGRAPHS = 500

# Minimum fraction of a template's n-grams that a paragraph must contain to confirm the prediction.
MIN_TEMPLATE_MATCH = 0.75

# A paragraph ends at a blank line or a line that ends a sentence, so hard-wrapped notices are not split.
_PARAGRAPH_END = r"[.!?\n][ \t\r]*+\n"
_WORD_SEPARATOR = r"[^\p{L}\p{N}]+"
_LEGAL_WORDS = r"(?i)licen[cs]|copyright|rights|permission|public domain|commons|warrant|redistribut|proprietary|under"

_HOLDOUT_INTERVAL = 7
_MISS_RATE = 0.02
_WEIGHT_BUCKETS = 256


class LicenceModel(NamedTuple):
    """Trained classifier. ``intercepts`` and each n-gram's ``weights`` have one entry per class, ``none`` first."""

    classes: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    templates: dict[str, list[list[str]]]
    least_probability: float = 0.0


def train_licences(
    docs: DataFrame,
    examples: Iterable[tuple[str, str]] | None = None,
    templates: Iterable[tuple[str, str]] | None = None,
    max_background: int = BACKGROUND_PARAGRAPHS,
) -> LicenceModel:
    """Fit the classifier on ``examples`` of ``(family, text)``, defaulting to the built-in catalogue.

    Up to ``max_background`` paragraphs from ``docs`` with no legal terms are added as ``none`` examples. One licence
    example in seven is held out. The threshold is the 2nd percentile of the probabilities of correctly classified
    held-out examples with a known family.
    """
    spark = docs.sparkSession
    examples_df = _build_ngram_df(spark, examples or licence_catalogue.examples())
    template_rows = _build_ngram_df(
        spark, templates or licence_catalogue.templates()
    ).collect()
    example_rows = examples_df.collect()
    classes = [NONE, *sorted({row.family for row in example_rows} - {NONE})]
    vocabulary = sorted(
        {
            ngram
            for row in (*example_rows, *template_rows)
            for ngram in row.grams
            if _content_words(ngram)
        }
    )
    is_held_out = (F.col("number") % _HOLDOUT_INTERVAL == 0) & (F.col("family") != NONE)

    with removed_afterwards(spark):
        train_df = (
            examples_df.where(~is_held_out)
            .select("family", "grams")
            .union(_sample_background_paragraphs(docs, max_background))
        )
        train_df = materialize(
            train_df.repartition(1).sortWithinPartitions("family", "grams"),
            "licence-examples",
        )
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "grams", "features", binary=True
        )
        label = F.array_position(F.lit(classes), F.col("family")) - 1
        train_df = vectorizer.transform(train_df.withColumn("label", label))
        lr_model = LogisticRegression(
            family="multinomial", regParam=1e-4, standardization=False, maxIter=60
        ).fit(train_df)

    templates_by_family: dict[str, list[list[str]]] = {}
    for row in template_rows:
        templates_by_family.setdefault(row.family, []).append(
            [ngram for ngram in row.grams if _content_words(ngram)]
        )
    weights = dict(
        zip(vocabulary, lr_model.coefficientMatrix.toArray().T.round(4).tolist())
    )
    model = LicenceModel(
        classes,
        lr_model.interceptVector.toArray().round(4).tolist(),
        weights,
        templates_by_family,
    )

    held_out = _classify_paragraphs(
        examples_df.where(is_held_out & (F.col("family") != UNKNOWN)), model
    ).where("predicted = family")
    threshold = held_out.select(F.percentile("probability", _MISS_RATE)).first()[0]
    return model._replace(least_probability=threshold or 0.0)


def licence_notices(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Return one row per paragraph classified as a licence notice.

    Columns: ``doc_id``, the zero-based ``paragraph`` index and its ``text``, the classifier's ``predicted`` family and
    its ``probability``, the best ``template_match`` for that family, and the resulting ``family`` or ``unknown``.
    """
    # Skip paragraphs with none of the model's content words, since they have no features to score.
    vocabulary = sorted(
        {word for ngram in model.weights for word in _content_words(ngram)}
    )
    paragraphs = F.transform(
        F.split("text", _PARAGRAPH_END),
        lambda text, index: F.struct(
            index.alias("paragraph"), text.alias("text"), _tokenize(text)
        ),
    )
    candidates = F.filter(
        paragraphs,
        lambda paragraph: F.exists(
            paragraph["words"], lambda word: word.isin(vocabulary)
        ),
    )
    scored = _classify_paragraphs(
        docs.select("doc_id", F.inline(candidates)).withColumn(
            "grams", _extract_ngrams("words")
        ),
        model,
    )

    templates = _nested_literal(model.templates, "map<string, array<array<string>>>")[
        F.col("predicted")
    ]
    match_scores = F.transform(
        templates,
        lambda template: F.try_divide(
            F.size(F.array_intersect(template, "grams")), F.size(template)
        ),
    )
    is_confirmed = (F.col("probability") >= model.least_probability) & (
        F.col("template_match") >= MIN_TEMPLATE_MATCH
    )
    return (
        scored.where(F.col("predicted") != NONE)
        .withColumn("template_match", F.coalesce(F.array_max(match_scores), F.lit(0.0)))
        .select(
            "doc_id", "paragraph", "text", "predicted", "probability", "template_match"
        )
        .withColumn(
            "family", F.when(is_confirmed, F.col("predicted")).otherwise(UNKNOWN)
        )
    )


def scan_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Return each row's ``doc_id``, ``licence``, ``probability``, ``template_match``, ``families`` and ``n_notices``.

    ``licence`` is the family of the most probable confirmed notice, with ties broken by earliest paragraph. It is
    ``unknown`` if no notice is confirmed, and ``none`` with null scores if the text is null, empty or has no notice.
    Rows with the same id are aggregated together, as are all rows with a null id.
    """
    is_confirmed = (F.col("family") != UNKNOWN).alias("is_confirmed")
    sort_key = F.struct(
        is_confirmed,
        "probability",
        (-F.col("paragraph")).alias("early"),
        "family",
        "template_match",
    )
    notices_by_doc = licence_notices(docs, model).groupBy("doc_id")
    notices_by_doc = notices_by_doc.agg(
        F.max(sort_key).alias("best"),
        F.collect_set("family").alias("all"),
        F.count("*").alias("notices"),
    )
    return lookup(
        docs.select("doc_id"), notices_by_doc, ["doc_id"], "left", match_nulls=True
    ).select(
        "doc_id",
        F.coalesce("best.family", F.lit(NONE)).alias("licence"),
        "best.probability",
        "best.template_match",
        F.sort_array(F.coalesce("all", F.array())).alias("families"),
        F.coalesce("notices", F.lit(0)).alias("n_notices"),
    )


def _classify_paragraphs(paragraphs: DataFrame, model: LicenceModel) -> DataFrame:
    """Score the ``grams`` column and add the most probable class as ``predicted``, with its ``probability``."""
    # Spark map lookups are linear scans, so hash-bucket the weights into many small maps.
    buckets: list[dict[str, list[float]]] = [{} for _ in range(_WEIGHT_BUCKETS)]
    for ngram, weights in model.weights.items():
        buckets[zlib.crc32(ngram.encode()) % _WEIGHT_BUCKETS][ngram] = weights
    weight_table = _nested_literal(buckets, "array<map<string, array<double>>>")
    ngram_weights = F.transform(
        "grams",
        lambda ngram: weight_table[(F.crc32(ngram) % _WEIGHT_BUCKETS).cast("int")][
            ngram
        ],
    )
    logits = F.aggregate(
        F.array_compact(ngram_weights),
        F.lit(model.intercepts),
        lambda acc, x: F.zip_with(acc, x, lambda a, b: a + b),
    )
    max_logit = F.array_max("logits")
    # Explode a single-element array so that downstream filters do not recompute the logits.
    return paragraphs.withColumn("logits", F.explode(F.array(logits))).withColumns(
        {
            "predicted": F.element_at(
                F.lit(model.classes), F.array_position("logits", max_logit).cast("int")
            ),
            "probability": 1
            / F.aggregate(
                "logits", F.lit(0.0), lambda acc, logit: acc + F.exp(logit - max_logit)
            ),
        }
    )


def _tokenize(text: Column) -> Column:
    return F.split(F.lower(text), _WORD_SEPARATOR).alias("words")


def _extract_ngrams(words_col: str) -> Column:
    """Return the distinct unigrams and bigrams."""
    bigrams = F.zip_with(
        words_col,
        F.slice(words_col, 2, F.size(words_col)),
        lambda a, b: F.concat(a, F.lit(" "), b),
    )
    return F.array_distinct(
        F.filter(
            F.concat(words_col, bigrams),
            lambda ngram: (ngram != "") & (ngram == F.trim(ngram)),
        )
    )


def _content_words(ngram: str) -> list[str]:
    return [
        word for word in ngram.split() if word not in STOP_WORDS and not word.isdigit()
    ]


def _build_ngram_df(
    spark: SparkSession, labelled_texts: Iterable[tuple[str, str]]
) -> DataFrame:
    rows = F.posexplode(
        _nested_literal(list(labelled_texts), "array<array<string>>")
    ).alias("number", "row")
    words = _tokenize(F.col("row")[1])
    tokenized = (
        spark.range(0, 1, numPartitions=1)
        .select(rows)
        .select("number", F.col("row")[0].alias("family"), words)
    )
    return tokenized.select("number", "family", _extract_ngrams("words").alias("grams"))


def _sample_background_paragraphs(docs: DataFrame, max_docs: int) -> DataFrame:
    """Return the first paragraphs of up to ``max_docs`` hash-sampled documents, excluding possible licence notices."""
    sample = hash_sample(docs.select("doc_id", "text"), max_docs)
    paragraphs = sample.select(
        F.split("text", _PARAGRAPH_END, 2)[0].alias("text")
    ).where(~F.col("text").rlike(_LEGAL_WORDS))
    tokenized = paragraphs.select(_tokenize(F.col("text")))
    return tokenized.select(
        F.lit(NONE).alias("family"), _extract_ngrams("words").alias("grams")
    )


def _nested_literal(value: Any, data_type: str) -> Column:
    """Embed a nested value in the query plan as a single literal."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
