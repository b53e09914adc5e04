"""Tokenize documents and split the token ids into pieces that fit a context window."""

import ctypes
import os
import sys
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.arrays import members
from courtside.llm.encoders import ID_TYPE, WORD_CACHE_SIZE, create_encoder
from courtside.llm.shipping import broadcast_model
from courtside.llm.texts import binary_array, chunk_batches, texts_from_arrow

_WORD_BYTES = 5
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    window_size: int,
    eos_id: int,
    word_cache_size: int = WORD_CACHE_SIZE,
) -> DataFrame:
    """Encode each text, append ``eos_id``, and split the ids into pieces of at most ``window_size`` tokens.

    Returns one row per piece with ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``
    (the document's token count) and ``ids``. A null or empty text yields one piece containing only ``eos_id``.
    Input rows are processed independently.

    The tokenizer file, in the ``tokenizers`` library format, is read on the driver and broadcast to the executors.
    As in that library, a special token appearing literally in a text is encoded as its id. A smaller
    ``word_cache_size`` saves memory at the cost of speed.
    """
    if min(window_size, word_cache_size) < 1:
        raise ValueError(
            f"window and remembered_words must be at least 1, got {window_size} and {word_cache_size}."
        )
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    get_encoder = broadcast_model(
        docs.sparkSession, create_encoder(tokenizer_json, word_cache_size)
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _release_free_memory()
        for batch in chunk_batches(batches, _WORD_BYTES * word_cache_size):
            ids, bounds = get_encoder().encode(texts_from_arrow(batch["text"]))
            ids = np.insert(ids, bounds[1:], eos_id)
            bounds = bounds + np.arange(len(bounds))
            doc_tokens = np.diff(bounds)
            doc_idx, piece_idx = members(-(-doc_tokens // window_size))
            piece_bounds = np.append(
                bounds[doc_idx] + piece_idx * window_size, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": piece_idx * window_size,
                    "length": np.diff(piece_bounds),
                    "doc_tokens": doc_tokens[doc_idx],
                    "ids": binary_array(
                        ids.view(np.uint8), piece_bounds * ID_TYPE.itemsize
                    ),
                }
            )

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def _release_free_memory() -> None:
    """Return unused memory to the OS. Reused workers retain freed array memory that Python objects cannot reuse."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
