"""Batch text encoding with a tokenizer from the ``tokenizers`` library."""

import json
import os
import string
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from courtside.llm.arrays import counts_to_offsets
from courtside.llm.texts import Texts, binary_array

# Token ids are stored contiguously as unsigned little-endian 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Each cached word takes about 170 bytes of Python worker memory.
WORD_CACHE_SIZE = 800_000

_WORDS_PER_LINE = 64
_LINES_PER_CALL = 64
_MAX_CACHED_WORD_LENGTH = 32

# Character class by first byte. Control bytes and four UTF-8 lead bytes are ambiguous: they may start other whitespace.
_UNSURE, _BLANK, _VISIBLE, _LETTER, _PUNCTUATION = range(5)
_BYTE_KINDS = {
    **dict.fromkeys(range(256), _VISIBLE),
    **dict.fromkeys([*range(32), 0xC2, 0xE1, 0xE2, 0xE3], _UNSURE),
    **dict.fromkeys(string.whitespace.encode(), _BLANK),
    **dict.fromkeys(string.ascii_letters.encode(), _LETTER),
}


class Encoder:
    """Generic encoder for any tokenizer, built from its JSON definition."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's start offset. The last offset is the total token count."""
        data = texts.data.tobytes()
        lines = [
            data[start:end].decode() for start, end in pairwise(texts.bounds.tolist())
        ]
        ids = [
            encoding.ids
            for batch_start in range(0, len(lines), _LINES_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                lines[batch_start : batch_start + _LINES_PER_CALL],
                add_special_tokens=False,
            )
        ]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), counts_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer threads because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class WordEncoder(Encoder):
    """Encoder for plain byte-level BPE, where tokens never span words. Caches the token ids of recent words."""

    def __init__(
        self, tokenizer_json: str, special_tokens: list[str], remembered_words: int
    ):
        super().__init__(tokenizer_json)
        self._remembered_words = remembered_words
        punctuation = set(string.punctuation.encode()) - set(
            "".join(special_tokens).encode()
        )
        # Whitespace before a special token does not start a word.
        special_first_bytes = dict.fromkeys(
            (ord(token[0]) for token in special_tokens), _UNSURE
        )
        self._kinds = bytes(
            (
                _BYTE_KINDS
                | dict.fromkeys(punctuation, _PUNCTUATION)
                | special_first_bytes
            ).values()
        )
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        word_offsets = self._word_cuts(texts)
        words = pc.dictionary_encode(binary_array(texts.data, word_offsets))
        encoded = self._ids_of(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        id_offsets = (
            counts_to_offsets(np.fromiter(map(len, encoded), np.int64))
            // ID_TYPE.itemsize
        )
        ids = pa.LargeListArray.from_arrays(
            id_offsets, np.frombuffer(b"".join(encoded), ID_TYPE)
        ).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, texts.bounds)],
        )

    def _word_cuts(self, texts: Texts) -> np.ndarray:
        """Return the byte offsets of the text boundaries and of the tokenizer's guaranteed split points.

        The tokenizer splits before the last whitespace character preceding a word, also after that character unless
        it is a plain space, and between a letter and punctuation.
        """
        kinds = np.frombuffer(texts.data.tobytes().translate(self._kinds), np.uint8)
        precedes_word = np.append(
            (kinds[:-1] == _BLANK) & (kinds[1:] >= _VISIBLE), False
        )[: len(kinds)]
        precedes_word[texts.bounds[texts.bounds > 0] - 1] = False
        is_boundary = np.append(precedes_word, True)
        is_boundary[1:] |= precedes_word & (texts.data != ord(" "))
        is_boundary[1:-1] |= (kinds[:-1] == _LETTER) & (kinds[1:] == _PUNCTUATION)
        is_boundary[texts.bounds] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        ids = list(map(self._known.get, words))
        cache_misses = [index for index, word_ids in enumerate(ids) if word_ids is None]
        if len(self._known) + len(cache_misses) > self._remembered_words:
            self._known = {
                word: word_ids
                for word, word_ids in zip(words, ids)
                if word_ids is not None
            }
        for index, word_ids in zip(
            cache_misses, self._encode_words([words[index] for index in cache_misses])
        ):
            ids[index] = word_ids
            if len(words[index]) <= _MAX_CACHED_WORD_LENGTH:
                self._known[words[index]] = word_ids
        return ids

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode words, batching space-prefixed ones into lines and splitting the ids back by token byte length."""
        data = np.frombuffer(b"".join(words) + b" ", np.uint8)
        offsets = counts_to_offsets(np.fromiter(map(len, words), np.int64))
        second_byte_kinds = np.frombuffer(self._kinds, np.uint8)[data[offsets[:-1] + 1]]
        continues_line = (
            (data[offsets[:-1]] == ord(" "))
            & (second_byte_kinds >= _VISIBLE)
            & (np.diff(offsets) > 1)
        )
        continues_line[::_WORDS_PER_LINE] = False
        ids, _ = super().encode(Texts(data, offsets[np.append(~continues_line, True)]))
        id_byte_offsets = (
            np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets)
            * ID_TYPE.itemsize
        )
        return (
            binary_array(ids.view(np.uint8), id_byte_offsets)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. The vocabulary represents each byte as one character."""
        vocabulary = self._tokenizer.get_vocab()
        return np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)


def create_encoder(
    tokenizer_json: str, remembered_words: int = WORD_CACHE_SIZE
) -> Encoder:
    """Return the fastest encoder that produces exactly the same token ids as the given tokenizer."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config["added_tokens"]
    special_tokens = [token["content"] for token in added_tokens]
    is_plain_bpe = (
        [pre_tokenizer.get(name) for name in ("type", "use_regex", "add_prefix_space")]
        == ["ByteLevel", True, False]
        and config["model"]["type"] == "BPE"
        and not any(
            map(
                config["model"].get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and set(ByteLevel.alphabet()) <= set(config["model"]["vocab"])
        and not config.get("normalizer")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and all("!" <= character <= "~" for character in "".join(special_tokens))
    )
    return (
        WordEncoder(tokenizer_json, special_tokens, remembered_words)
        if is_plain_bpe
        else Encoder(tokenizer_json)
    )
