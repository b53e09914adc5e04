"""Normalization and fuzzy matching of personal names."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtside.functions.columns import ColumnOrName

# Maps lowercase Latin letters to unaccented forms. Stroked letters have no Unicode decomposition, so list them here.
_UNACCENTED_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and not unicodedata.is_normalized("NFD", letter)
} | {"ø": "o", "ł": "l", "đ": "d"}

_NAME_NOISE_PATTERN = r""""[^"]*"|,?\s*\b(jr|sr)\b\.?|['’\p{M}]"""


def tokenize_name(name: ColumnOrName) -> Column:
    """Split a name into lowercase tokens, given name first, dropping accents, punctuation, quoted nicknames and Jr."""
    unaccented = F.translate(
        F.lower(name),
        "".join(_UNACCENTED_LETTERS),
        "".join(_UNACCENTED_LETTERS.values()),
    )
    cleaned = F.regexp_replace(unaccented, _NAME_NOISE_PATTERN, "")
    given_first = F.regexp_replace(cleaned, r"(?s)\A([^,]*),(.*)\z", "$2 $1")
    return F.regexp_extract_all(given_first, F.lit(r"[\p{L}\p{N}]+"), 0)


def single_edit_keys(text: Column) -> Column:
    """Return blocking keys: the hash of the text, followed by the hashes of its single-character deletions.

    Strings that differ by one substitution, insertion, deletion or transposition share a key. The hash is a sum over
    character bigrams, so each deletion key is derived from the full hash in constant time.
    """

    def build_keys(chars: Column) -> Column:
        def bigram(left: Column, right: Column) -> Column:
            return F.shiftright(F.xxhash64(chars[left], chars[right]), 31)

        def add_deletion_keys(base: Column) -> Column:
            indices = F.slice(starts, 2, F.size(chars))
            keys = F.transform(
                indices,
                lambda i: base
                - bigram(i - 1, i)
                - bigram(i, i + 1)
                + bigram(i - 1, i + 1),
            )
            return F.array_distinct(F.array_prepend(keys, base))

        starts = F.sequence(F.lit(0), F.size(chars) - 2)
        return F.aggregate(
            starts,
            F.lit(0).cast("long"),
            lambda acc, i: acc + bigram(i, i + 1),
            add_deletion_keys,
        )

    # Wrap the characters in a single-element array so that the split is evaluated only once.
    return F.transform(
        F.array(F.split(F.concat(F.lit("^"), text, F.lit("$")), "")), build_keys
    )[0]
