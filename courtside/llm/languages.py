"""Compression-based language identification.

Each language has a zstandard raw-content dictionary containing its most common words as plain text. A text is
compressed with every dictionary and assigned the language with the smallest output. If the second-best language is
too close, the text is rejected: it is too short to classify, evenly mixed, or in a language not seen in training.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.arrays import counts_to_offsets, changes, concat_ranges
from courtside.llm.examples import is_sample_candidate
from courtside.llm.shipping import broadcast_model
from courtside.llm.texts import (
    chunk_batches,
    split_words,
    texts_from_arrow,
    token_hashes,
)

UNDETERMINED = "und"
EXAMPLES_PER_LANGUAGE = 512
DICTIONARY_BYTES = 16_384
MAX_LANGUAGES = 500

# The best compressed size must be smaller than the second best by at least this fraction.
MIN_MARGIN = 0.01

_EXCERPT_CHARACTERS = 1_024

# Compress long texts in chunks, otherwise matches within the text would outweigh dictionary matches.
_CHUNK_BYTES = 1_024

# The fast strategy with a target length stores literals uncompressed. If they were entropy-coded, a dictionary
# with no matches would often beat one with many short matches.
_ENCODER_SETTINGS = {
    "strategy": zstandard.STRATEGY_FAST,
    "target_length": 1,
    "min_match": 5,
    "window_log": 17,
    "hash_log": 16,
    "chain_log": 16,
    "search_log": 1,
}

# The compressor skips the last input bytes and stores raw data if the gain is small. Zero-padding a chunk avoids both.
_TAIL_PADDING = bytes(48)

# The margin at which the score is 1 - 1/e.
_MARGIN_SCALE = 0.1

_PREDICTION_SCHEMA = "lang_pred string, score double, margin double, rejected boolean"


def train_languages(
    docs: DataFrame,
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
    dictionary_bytes: int = DICTIONARY_BYTES,
    max_languages: int = MAX_LANGUAGES,
) -> dict[str, bytes]:
    """Build a dictionary for each ``lang`` from excerpts of at most ``examples_per_language`` of its texts.

    Texts and excerpts are sampled by hash before the shuffle, so a dominant language does not cause skew.
    Rows with a null language or no letters are skipped. Raises ``ValueError`` if there are more than
    ``max_languages`` languages, which bounds the model size.
    """
    valid_docs = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = dict(valid_docs.groupBy("lang").count().take(max_languages + 1))
    if len(counts) > max_languages:
        raise ValueError(f"Found more than {max_languages} languages.")
    if not counts:
        return {}
    lang_doc_count = F.map_from_arrays(
        F.lit(list(counts)), F.lit(list(counts.values()))
    )[F.col("lang")]
    row_hash = F.xxhash64("doc_id", "text")
    start = (
        F.pmod(
            row_hash,
            F.greatest(F.char_length("text") - _EXCERPT_CHARACTERS, F.lit(0)) + 1,
        ).cast("int")
        + 1
    )

    def build_dictionary(group_key: tuple[pa.Scalar], excerpts: pa.Table) -> pa.Table:
        dictionary = _build_word_dictionary(_normalize_texts(excerpts["text"]))[
            -dictionary_bytes:
        ]
        return pa.table({"lang": [group_key[0].as_py()], "dictionary": [dictionary]})

    dictionaries = (
        valid_docs.where(
            is_sample_candidate(row_hash, examples_per_language, lang_doc_count)
        )
        .select(
            "lang",
            row_hash.alias("draw"),
            F.substring("text", start, _EXCERPT_CHARACTERS).alias("text"),
        )
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .where(F.col("place") <= examples_per_language)
        .groupBy("lang")
        .applyInArrow(build_dictionary, "lang string, dictionary binary")
    )
    return {
        language: bytes(dictionary) for language, dictionary in dictionaries.collect()
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred``, ``score``, ``margin`` and ``rejected``.

    ``margin`` is the relative size reduction of the best dictionary over the second best, or over an empty dictionary
    if there is only one language. ``score`` maps it to the range 0 to 1. A text with a margin below ``min_margin`` is
    rejected but keeps its prediction; ties are broken by language name. Null texts and texts without letters are
    rejected as ``und`` with score 0, as are all texts if ``dictionaries`` is empty. Rows are classified
    independently, without a shuffle.
    """
    return _with_predictions(
        docs.select("doc_id", "text"), dictionaries, min_margin
    ).select("row.doc_id", "verdict.*")


def keep_identified(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return the rows that :func:`identify_languages` does not reject."""
    return (
        _with_predictions(docs, dictionaries, min_margin)
        .where("NOT verdict.rejected")
        .select("row.*")
    )


class _DictionaryCompressor:
    """Measures the compressed size of texts using a single dictionary."""

    def __init__(self, content: bytes):
        params = zstandard.ZstdCompressionParameters(
            write_content_size=False, **_ENCODER_SETTINGS
        )
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        self._compress = zstandard.ZstdCompressor(
            compression_params=params, dict_data=dictionary
        ).compress
        self._overhead = len(self._compress(_TAIL_PADDING))

    def size(self, chunks: list[bytes]) -> int:
        return sum(map(len, map(self._compress, chunks))) - len(chunks) * self._overhead


def _with_predictions(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float
) -> DataFrame:
    fetch_dictionaries = broadcast_model(
        docs.sparkSession, dict(sorted(dictionaries.items()))
    )

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict_language(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        contents = fetch_dictionaries()
        languages = np.array([*contents, UNDETERMINED], object)
        compressors = [
            _DictionaryCompressor(content)
            for content in [*contents.values(), b"", b""][: max(len(contents), 2)]
        ]
        for column in columns:
            batches = chunk_batches([pa.record_batch({"text": column})])
            sizes = [
                _compressed_sizes(text, compressors)
                for batch in batches
                for text in _normalize_texts(batch["text"])
            ]
            has_letter = (
                pc.match_substring_regex(column, r"\pL")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            yield _predict_from_sizes(
                np.array(sizes).reshape(-1, len(compressors)),
                has_letter,
                languages,
                min_margin,
            )

    return docs.select(
        F.struct("*").alias("row"), predict_language("text").alias("verdict")
    )


def _predict_from_sizes(
    sizes: np.ndarray, has_letter: np.ndarray, languages: np.ndarray, min_margin: float
) -> pa.StructArray:
    best_indices = sizes[:, : max(len(languages) - 1, 1)].argmin(axis=1)
    margin = has_letter * (
        1
        - sizes[np.arange(len(best_indices)), best_indices]
        / np.sort(sizes, axis=1)[:, 1]
    )
    predicted = languages[np.where(has_letter, best_indices, -1)]
    rejected = (margin < min_margin) | (predicted == UNDETERMINED)
    return pa.StructArray.from_arrays(
        [
            pa.array(predicted, pa.string()),
            -np.expm1(-margin / _MARGIN_SCALE),
            margin,
            rejected,
        ],
        ["lang_pred", "score", "margin", "rejected"],
    )


def _compressed_sizes(
    text: bytes, compressors: list[_DictionaryCompressor]
) -> list[int]:
    chunks = [
        text[start : start + _CHUNK_BYTES] + _TAIL_PADDING
        for start in range(0, len(text), _CHUNK_BYTES)
    ]
    return [max(compressor.size(chunks), 1) for compressor in compressors]


def _build_word_dictionary(texts: list[bytes]) -> bytes:
    """Join words by document frequency over distinct texts. The most common go last, where matches cost the least."""
    counts = Counter(word for text in set(texts) for word in set(text.split()))
    return b" %b " % b" ".join(sorted(counts, key=lambda word: (counts[word], word)))


def _normalize_texts(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Normalize each text to lowercase words delimited by single spaces.

    Case, punctuation and consecutive duplicate words are dropped because they say little about the language.
    """
    texts = texts_from_arrow(pc.utf8_lower(column))
    starts, ends, bounds = split_words(texts)
    is_run_start = changes(token_hashes(texts.data, starts, ends))
    is_run_start[bounds[bounds < len(starts)]] = True
    starts = starts[is_run_start]
    ends = ends[is_run_start]
    # Copy each word with its preceding byte, then overwrite that byte with a space.
    word_offsets = counts_to_offsets(ends - starts + 1)
    normalized = texts.data[concat_ranges(starts - 1, ends)]
    normalized[word_offsets[:-1]] = ord(" ")
    text_offsets = word_offsets[counts_to_offsets(is_run_start)[bounds]].tolist()
    return [
        normalized[start:end].tobytes() + b" "
        for start, end in zip(text_offsets, text_offsets[1:])
    ]
