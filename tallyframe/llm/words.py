"""Word tokenization, as Spark column expressions and as array operations on batches of texts.

Hashes are consistent across tasks but may collide, so they only identify candidate matches. Codes are valid
within a single batch and are equal exactly when the words are equal, so they are used to verify matches.
"""

import re
import string
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_count,
    regexp_extract_all,
    translate,
    zeroifnull,
)

from tallyframe.llm.arrays import factorize, from_binary, ranges, to_binary

# Matches runs of any character except ASCII whitespace.
BLANK_SEPARATED = r"[^\x20\x09-\x0D]+"
# Matches runs of lowercase ASCII letters, digits and non-ASCII characters; intended for lowercased text.
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Case-insensitive version of ALPHANUMERIC. Java matches enumerated characters three times as fast as ranges.
_ASCII_SEPARATORS = "".join(
    f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_ALPHANUMERIC_IN_ANY_CASE = f"[^{_ASCII_SEPARATORS}]+"

_BASE = 0x9E3779B97F4A7C13
_INVERSE_BASE = pow(_BASE, -1, 2**64)
_LOW_BYTES = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)
# Words up to this many bytes use vectorized hashing in 8-byte chunks; longer words are hashed individually.
_LONG_WORD = 32


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def alphanumeric_words(text: Column) -> Column:
    """Tokenize ``text`` into lowercased words without ASCII punctuation. Null yields an empty array."""
    return regexp_extract_all(
        lower_ascii(coalesce(text, lit(""))), lit(_ALPHANUMERIC_IN_ANY_CASE), 0
    )


def count_alphanumeric_words(text: Column) -> Column:
    """Count the tokens that ``alphanumeric_words`` would return, without lowercasing the text."""
    return zeroifnull(regexp_count(text, lit(_ALPHANUMERIC_IN_ANY_CASE))).cast("bigint")


class Words(NamedTuple):
    """A tokenized batch of texts. ``bounds`` holds the word offsets that delimit each text."""

    hashes: np.ndarray
    bounds: np.ndarray
    # Byte offsets of each word in ``data``, which concatenates all texts, each prefixed with a space.
    starts: np.ndarray
    stops: np.ndarray
    data: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every ``width``-word window within a text, and the window count per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return ranges(self.bounds[:-1], counts), counts

    def spellings(self) -> pa.Array:
        """Return the bytes of each word."""
        offsets = np.append(np.column_stack([self.starts, self.stops]), len(self.data))
        return to_binary(self.data, offsets).take(np.arange(0, len(offsets) - 1, 2))


def split_words(texts: pa.Array, pattern: str, *, lower: bool) -> Words:
    """Tokenize and hash a batch of texts, optionally lowercasing A-Z first. Null texts yield no words."""
    raw, text_starts = from_binary(
        pc.binary_join_element_wise("", texts.fill_null(""), " "), np.uint8
    )
    padded = (
        raw.tobytes().translate(_build_translation_table(pattern, lower)) + b" " * 8
    )
    data = np.frombuffer(padded, np.uint8)
    in_word = data != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[0::2] + 1
    stops = boundaries[1::2] + 1
    return Words(
        hash_bytes(padded, starts, stops),
        np.searchsorted(starts, text_starts),
        starts,
        stops,
        data,
    )


def word_codes(words: pa.Array) -> np.ndarray:
    """Dictionary-encode words as small integers using exact byte comparison."""
    return words.dictionary_encode().indices.to_numpy().astype(np.intp)


def window_codes(codes: np.ndarray, width: int) -> np.ndarray:
    """Assign an integer code to each sliding window of ``width`` codes (Karp, Miller and Rosenberg, 1972).

    Each iteration bit-packs as many adjacent span codes as fit in one integer, then factorizes the result.
    """
    if len(codes) < width:
        return codes[:0]
    span_width = 1
    while span_width < width:
        bits = max(int(codes.max()).bit_length(), 1)
        extension = min((63 // bits - 1) * span_width, width - span_width)
        packed = codes[:-extension]
        for offset in [*range(span_width, extension, span_width), extension]:
            packed = (packed << bits) | codes[offset : offset + len(packed)]
        codes = factorize(packed)[0]
        span_width = span_width + extension
    return codes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine each ordered pair of unsigned values into a single hash."""
    return mix64(first * np.uint64(_BASE) + np.asarray(second, np.uint64))


class SpanHasher:
    """A polynomial rolling hash that hashes any span of words in constant time, independent of its position."""

    def __init__(self, word_hashes: np.ndarray):
        powers = np.cumprod(np.full(len(word_hashes), _BASE, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(len(word_hashes), _INVERSE_BASE, np.uint64)
        )
        self._sums = np.zeros(len(word_hashes) + 1, np.uint64)
        np.cumsum(word_hashes * powers, out=self._sums[1:])

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[stops] - self._sums[starts]) * self._inverse_powers[starts]
        )


@cache
def _build_translation_table(pattern: str, lower: bool) -> bytes:
    """Build a byte table that maps separators to spaces. Both patterns split only on ASCII characters."""
    table = bytes(range(256)).lower() if lower else bytes(range(256))
    return bytes(byte if re.match(pattern, chr(byte)) else ord(" ") for byte in table)


def hash_bytes(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte range. ``data`` needs eight bytes of padding after the last range."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = stops - starts
    hashes = combine_hashes(
        lengths.astype(np.uint64),
        uint64_view[starts] & _LOW_BYTES[np.minimum(lengths, 8)],
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD, 8):
        remaining = lengths[pending] - offset
        chunk = (
            uint64_view[starts[pending] + offset] & _LOW_BYTES[np.minimum(remaining, 8)]
        )
        hashes[pending] = combine_hashes(hashes[pending], chunk)
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : stops[i]])
    return hashes
