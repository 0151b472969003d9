"""Represent a batch of texts as one code point array for vectorized feature extraction."""

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np

SPACE = ord(" ")

# The odd integer nearest to 2**64 / golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class CodePointBatch:
    """Concatenated ``codes`` of texts, each space-padded on both sides; text i is at starts[i]."""

    def __init__(self, texts: Sequence[str]):
        self.widths = np.fromiter(map(len, texts), np.int64, len(texts)) + 2
        self.starts = np.cumsum(self.widths) - self.widths + 1
        joined = "".join(f" {text} " for text in texts)
        self.codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each position belongs to."""
        return np.repeat(np.arange(len(self.widths), dtype=np.uint32), self.widths)


@cache
def general_categories() -> np.ndarray:
    """Return a lookup table from code point to major Unicode category, such as ``b"L"``."""
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter(categories, "S1", sys.maxunicode + 1)


@cache
def folded() -> np.ndarray:
    """Return a lookup table that lowercases code points and maps whitespace to an ASCII space."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    for code in np.flatnonzero(
        (general_categories() != b"C") | (table < 0xA0)
    ).tolist():
        character = chr(code)
        table[code] = SPACE if character.isspace() else ord(character.lower()[0])
    return table


def extend_hash(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each sequence's 64-bit hash after appending one value."""
    return ((hashes >> np.uint64(29)) ^ hashes ^ values) * np.uint64(_HASH_MULTIPLIER)


def top_bits(hashes: np.ndarray, num_bits: int) -> np.ndarray:
    """Return bucket indices from the high bits of 64-bit hashes, which are the best mixed."""
    return (hashes >> np.uint64(64 - num_bits)).astype(np.uint32)


def token_spans(
    is_word_char: np.ndarray, is_space: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return token start and end offsets. A token is a run of word characters or one symbol."""
    is_boundary = ~(is_word_char[1:] & is_word_char[:-1])
    return (
        np.flatnonzero(is_boundary & ~is_space[1:]) + 1,
        np.flatnonzero(is_boundary & ~is_space[:-1]) + 1,
    )


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a position-independent polynomial hash of each span. Spans must not start at 0."""
    powers = np.cumprod(np.full(len(codes), _HASH_MULTIPLIER, np.uint64))
    inverses = np.cumprod(
        np.full(len(codes), pow(_HASH_MULTIPLIER, -1, 2**64), np.uint64)
    )
    prefix_sums = np.cumsum(codes * powers)
    return (prefix_sums[ends - 1] - prefix_sums[starts - 1]) * inverses[starts - 1]
