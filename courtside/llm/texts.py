"""Vectorized tokenization and hashing of texts stored in one contiguous byte array."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from courtside.llm.arrays import counts_to_offsets, members, mix64, chunk_ranges

# Approximate amount of text a task processes at a time, which keeps its arrays small and in cache.
CHUNK_BYTES = 1 << 20

SPACE, WORD, MARK = 0, 1, 2
_WHITE_SPACE = b" \t\n\v\f\r"
_SPACE_OR_WORD = bytes(SPACE if byte in _WHITE_SPACE else WORD for byte in range(256))
_SPACE_WORD_OR_MARK = bytes(
    (
        SPACE
        if byte in _WHITE_SPACE
        else WORD if byte > 127 or chr(byte).isalnum() else MARK
    )
    for byte in range(256)
)

# Latin-1, general and CJK punctuation in UTF-8, as (lead byte, min second byte, max second byte, length).
_MULTIBYTE_PUNCTUATION = (
    (0xC2, 0x80, 0xBF, 2),
    (0xE2, 0x80, 0x81, 3),
    (0xE3, 0x80, 0x80, 3),
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Texts(NamedTuple):
    """Concatenated UTF-8 texts, where text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray


class Tokens(NamedTuple):
    """Token byte ranges within :class:`Texts`. The slice ``bounds[i]:bounds[i + 1]`` selects text ``i``'s tokens."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``chunk_bytes`` bytes in the ``text`` column."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in chunk_ranges(counts_to_offsets(lengths), chunk_bytes):
            yield batch.slice(start, end - start)


def texts_from_arrow(column: pa.Array | pa.ChunkedArray) -> Texts:
    """Convert an Arrow string column to :class:`Texts`, treating nulls as empty strings."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return Texts(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the slices of ``data`` between consecutive ``bounds``."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def split_on_space(texts: Texts) -> Tokens:
    """Tokenize on ASCII whitespace."""
    return find_token_runs(_translate_bytes(texts.data, _SPACE_OR_WORD), texts.bounds)


def split_words(texts: Texts, *, keep_marks: bool = False) -> Tokens:
    """Tokenize into alphanumeric runs, plus punctuation runs if ``keep_marks`` is set."""
    byte_classes = classify_bytes(texts.data)
    return find_token_runs(
        byte_classes if keep_marks else byte_classes == WORD, texts.bounds
    )


def classify_bytes(data: np.ndarray) -> np.ndarray:
    """Classify each UTF-8 byte as ``SPACE``, ``WORD`` or ``MARK`` (punctuation)."""
    byte_classes = _translate_bytes(data, _SPACE_WORD_OR_MARK).copy()
    for lead_byte, min_second, max_second, length in _MULTIBYTE_PUNCTUATION:
        matches = np.flatnonzero(data[: max(len(data) - length + 1, 0)] == lead_byte)
        matches = matches[
            (data[matches + 1] >= min_second) & (data[matches + 1] <= max_second)
        ]
        byte_classes[matches[:, None] + np.arange(length)] = MARK
    return byte_classes


def token_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over the full contents of each byte range in ``data``."""
    windows = sliding_uint64(data)
    lengths = ends - starts
    hashes = mix64(
        windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_tokens = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_tokens] - 1) // 8
    token_idx, block_idx = members(extra_blocks)
    offsets = starts[long_tokens][token_idx] + 8 * (block_idx + 1)
    blocks = (
        windows[offsets]
        & _LOW_BYTE_MASKS[np.minimum(ends[long_tokens][token_idx] - offsets, 8)]
    )
    hashes[long_tokens] += np.add.reduceat(
        mix64(blocks + mix64(block_idx.astype(np.uint64))),
        counts_to_offsets(extra_blocks)[:-1],
    )
    return hashes


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each offset of ``data`` as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def _translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def find_token_runs(byte_classes: np.ndarray, bounds: np.ndarray) -> Tokens:
    """Find maximal runs of the same non-zero byte class, split at text boundaries."""
    is_boundary = np.ones(len(byte_classes) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[bounds] = True
    run_bounds = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(byte_classes[run_bounds[:-1]])
    starts = run_bounds[token_runs]
    return Tokens(starts, run_bounds[token_runs + 1], np.searchsorted(starts, bounds))
