"""Learn which words predict a document class, as log-odds under hierarchical Dirichlet priors.

A word's rate of positive (``marked``) documents is shrunk towards its stem's rate, and a stem's towards the base rate
over all words. A rare or unseen form of a predictive stem therefore still counts, while a frequent neutral form does
not. Words are counted once per document, since repeats within a document are not independent evidence.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.arrays import mix64
from courtside.llm.texts import (
    Texts,
    Tokens,
    chunk_batches,
    split_words,
    texts_from_arrow,
    token_hashes,
)
from courtside.scratch import materialize_with_metrics

# Minimum log-odds for a word to count as predictive.
MIN_LOG_ODDS = 2.0

_STEM_BYTES = 6
_PRIOR_DOCUMENTS = 2.0

# Minimum log-likelihood ratio for an excess of positive documents to be statistically significant.
_MIN_LOG_LIKELIHOOD_RATIO = 7.0


class Words(NamedTuple):
    """Lowercased words from a batch of texts, with their offsets, document indices, and word and stem hashes."""

    texts: Texts
    tokens: Tokens
    owners: np.ndarray
    words: np.ndarray
    stems: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Words":
        texts = texts_from_arrow(pc.utf8_lower(column))
        starts, ends, bounds = tokens = split_words(texts)
        doc_indices = np.repeat(np.arange(len(column)), np.diff(bounds))
        stem_hashes = token_hashes(
            texts.data, starts, np.minimum(ends, starts + _STEM_BYTES)
        )
        return cls(
            texts,
            tokens,
            doc_indices,
            token_hashes(texts.data, starts, ends),
            stem_hashes,
        )


class _TermCounts(NamedTuple):
    """Negative and positive document counts per term, with a final row of zeros for out-of-vocabulary terms."""

    terms: np.ndarray
    documents: np.ndarray

    def places(self, terms: np.ndarray) -> np.ndarray:
        return (
            pc.index_in(pa.array(terms), pa.array(self.terms)).fill_null(-1).to_numpy()
        )


class Lexicon(NamedTuple):
    """Document counts for predictive words and stems, and ``base``, the positive rate over all words."""

    words: _TermCounts
    stems: _TermCounts
    base: float

    def hits(
        self, tokenized: Words, train_labels: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and log-odds of the predictive tokens.

        For training texts, pass ``train_labels`` to subtract each text's contribution from the counts (leave-one-out).
        """
        word_indices = self.words.places(tokenized.words)
        stem_indices = self.stems.places(tokenized.stems)
        matched = np.flatnonzero((word_indices >= 0) | (stem_indices >= 0))
        word_counts = self.words.documents[word_indices[matched]]
        stem_counts = self.stems.documents[stem_indices[matched]]
        if train_labels is not None:
            doc_indices = tokenized.owners[matched]
            one_hot = np.eye(2)[train_labels[doc_indices]]
            doc_stem_ids = np.unique(
                _doc_term_keys(doc_indices, tokenized.stems[matched]),
                return_inverse=True,
            )[1]
            n_forms = np.bincount(
                doc_stem_ids[_first_occurrences(doc_indices, tokenized.words[matched])]
            )[doc_stem_ids]
            word_counts = np.maximum(word_counts - one_hot, 0)
            stem_counts = np.maximum(stem_counts - one_hot * n_forms[:, None], 0)
        is_significant_stem = self._is_significant(stem_counts)
        posterior = _posterior(
            word_counts,
            np.where(
                is_significant_stem, _posterior(stem_counts, self.base), self.base
            ),
        )
        log_odds = np.log(posterior / (1 - posterior) * (1 - self.base) / self.base)
        is_predictive = (is_significant_stem | self._is_significant(word_counts)) & (
            log_odds >= MIN_LOG_ODDS
        )
        return matched[is_predictive], log_odds[is_predictive]

    def _is_significant(self, doc_counts: np.ndarray) -> np.ndarray:
        expected = np.maximum(doc_counts.sum(axis=1, keepdims=True), 1) * [
            1 - self.base,
            self.base,
        ]
        llr = (doc_counts * np.log(np.maximum(doc_counts, 1) / expected)).sum(axis=1)
        return (doc_counts[:, 1] > expected[:, 1]) & (llr >= _MIN_LOG_LIKELIHOOD_RATIO)


def learn_lexicon(examples: DataFrame, max_terms: int) -> Lexicon:
    """Count words in the (``text``, ``label``) examples and keep the ``max_terms`` most predictive words and stems."""
    sums = F.sum("unmarked").alias("unmarked"), F.sum("marked").alias("marked")
    partial_counts = examples.mapInArrow(
        _count_words, "stem long, word long, unmarked long, marked long"
    )
    words, totals = materialize_with_metrics(
        partial_counts.groupBy("stem", "word").agg(*sums),
        "word-counts",
        unmarked=F.sum("unmarked"),
        marked=F.sum("marked"),
    )
    base_rate = ((totals["marked"] or 0) + 1) / (
        sum(total or 0 for total in totals.values()) + 2
    )
    llr = _log_likelihood_ratio(base_rate)

    def select_top_terms(df: DataFrame, term_col: str) -> DataFrame:
        return (
            df.orderBy(llr.desc(), term_col)
            .limit(max_terms)
            .select(term_col, "unmarked", "marked")
        )

    stems = select_top_terms(
        words.groupBy("stem").agg(*sums).where(llr >= _MIN_LOG_LIKELIHOOD_RATIO), "stem"
    )
    stem_flags = F.broadcast(stems.select("stem", F.lit(True).alias("stem_tells")))
    candidates = words.join(stem_flags, "stem", "left").where(
        F.col("stem_tells") | (llr >= _MIN_LOG_LIKELIHOOD_RATIO)
    )
    return Lexicon(
        _collect_term_counts(select_top_terms(candidates, "word")),
        _collect_term_counts(stems),
        base_rate,
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        tokenized = Words.of(batch["text"])
        occurrences = _first_occurrences(tokenized.owners, tokenized.words)
        _, first_indices, word_ids = np.unique(
            tokenized.words[occurrences], return_index=True, return_inverse=True
        )
        positives = np.bincount(
            word_ids, batch["label"].to_numpy()[tokenized.owners[occurrences]]
        ).astype(np.int64)
        yield pa.record_batch(
            {
                "stem": tokenized.stems[occurrences[first_indices]].view(np.int64),
                "word": tokenized.words[occurrences[first_indices]].view(np.int64),
                "unmarked": np.bincount(word_ids) - positives,
                "marked": positives,
            }
        )


def _log_likelihood_ratio(base_rate: float) -> Column:
    """Return the log-likelihood ratio for a term's excess of positive documents, or null if there is no excess."""
    total = F.col("unmarked") + F.col("marked")
    negative_llr, positive_llr = (
        F.col(name) * F.log(F.greatest(name, F.lit(1)) / (total * rate))
        for name, rate in (("unmarked", 1 - base_rate), ("marked", base_rate))
    )
    return F.when(F.col("marked") > total * base_rate, negative_llr + positive_llr)


def _collect_term_counts(df: DataFrame) -> _TermCounts:
    terms, *doc_counts = (column.to_numpy() for column in df.toArrow().columns)
    return _TermCounts(
        terms.view(np.uint64), np.vstack([np.column_stack(doc_counts), [0.0, 0.0]])
    )


def _posterior(doc_counts: np.ndarray, prior_rate: np.ndarray | float) -> np.ndarray:
    return (doc_counts[:, 1] + _PRIOR_DOCUMENTS * prior_rate) / (
        doc_counts.sum(axis=1) + _PRIOR_DOCUMENTS
    )


def _doc_term_keys(doc_indices: np.ndarray, terms: np.ndarray) -> np.ndarray:
    return mix64(doc_indices.astype(np.uint64)) ^ terms


def _first_occurrences(doc_indices: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Return the index of the first token for each distinct (document, term) pair."""
    return np.unique(_doc_term_keys(doc_indices, terms), return_index=True)[1]
