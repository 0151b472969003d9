"""Feature extraction for the secret tagger: token shape, neighbouring tokens and file type."""

import string
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np

from martwright.llm import characters as chars

# Character class bit flags. Other punctuation and whitespace have no flags set.
_CHAR_CLASS_FLAGS = {
    string.ascii_lowercase: 1,
    string.ascii_uppercase: 2,
    string.digits: 4,
    "_+/-": 8,
}
_OTHER_LETTER, _NOT_HEX = 16, 32

_LENGTH_BUCKET_BOUNDS = (3, 6, 8, 12, 16, 20, 32)
_TRANSITION_LEVELS = 4
_WORD_SHAPES = 2 * _NOT_HEX * (len(_LENGTH_BUCKET_BOUNDS) + 1) * _TRANSITION_LEVELS
_SHAPES = _WORD_SHAPES + 129
_FILE_KINDS = 8
_WORD_OFFSETS = (-4, -3, -2, -1, 0, 1, 2)


@cache
def _build_char_class_lookup() -> np.ndarray:
    is_alphanumeric = np.isin(chars.general_categories(), [b"L", b"M", b"N"])
    lookup = np.where(is_alphanumeric, _OTHER_LETTER | _NOT_HEX, 0).astype(np.uint8)
    for charset, flag in _CHAR_CLASS_FLAGS.items():
        for char in charset:
            lookup[ord(char)] = flag if char in string.hexdigits else flag | _NOT_HEX
    return lookup


class Tokens:
    """Tokens of concatenated texts: runs of letters, digits and ``_+/-``, and other punctuation.

    ``starts`` and ``ends`` are offsets into the whole batch; ``text_starts`` holds each text's offset.
    """

    def __init__(self, texts: Sequence[str]):
        batch = chars.CodePointBatch(texts)
        codes = chars.folded().take(batch.codes)
        char_classes = _build_char_class_lookup().take(batch.codes)
        self.text_starts = batch.starts
        self.starts, self.ends = chars.token_spans(
            char_classes > 0, codes == chars.SPACE
        )
        self.owners = batch.text_numbers()[self.starts].astype(np.intp)
        self.is_first = np.diff(self.owners, prepend=-1) > 0
        self.words = chars.span_hashes(codes, self.starts, self.ends)
        self.signs = np.where(
            char_classes[self.starts] > 0, 0, codes[self.starts].clip(1, 128)
        )
        self._shapes = np.where(
            self.signs, _WORD_SHAPES + self.signs, self._word_shapes(char_classes)
        )
        self._glue = 2 * (codes[self.starts - 1] != chars.SPACE) + (
            codes[self.ends] != chars.SPACE
        )

    def _word_shapes(self, char_classes: np.ndarray) -> np.ndarray:
        """Encode each token's character classes, length bucket and class transition rate."""
        token_flags = np.bitwise_or.reduceat(char_classes, self.starts).astype(np.intp)
        base_classes = char_classes & (_NOT_HEX - 1)
        transitions = np.cumsum(
            base_classes != np.roll(base_classes, 1), dtype=np.int32
        )
        lengths = self.ends - self.starts
        transition_rate = (
            6 * (transitions[self.ends - 1] - transitions[self.starts]) // lengths
        )
        length_buckets = np.digitize(
            np.arange(_LENGTH_BUCKET_BOUNDS[-1] + 1), _LENGTH_BUCKET_BOUNDS
        )
        base_shapes = token_flags * (
            len(_LENGTH_BUCKET_BOUNDS) + 1
        ) + length_buckets.take(lengths, mode="clip")
        return base_shapes * _TRANSITION_LEVELS + np.minimum(
            transition_rate, _TRANSITION_LEVELS - 1
        )

    def _file_kinds(self) -> np.ndarray:
        """Flag whether each token's text is short, punctuation-heavy like code, or assignment-heavy."""
        token_counts = np.bincount(self.owners)
        punct_counts = np.bincount(self.owners, self.signs > 0)
        assignment_counts = np.bincount(
            self.owners, (self.signs == ord("=")) | (self.signs == ord(":"))
        )
        file_kinds = (
            4 * (token_counts < 32)
            + 2 * (3 * punct_counts > token_counts)
            + (25 * assignment_counts > token_counts)
        )
        return file_kinds[self.owners]

    def _beside(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value ``offset`` positions from each token, or 0 across a text boundary."""
        count = max(len(values) - abs(offset), 0)
        result = np.zeros_like(values)
        target, source = (
            slice(start, start + count) for start in (max(-offset, 0), max(offset, 0))
        )
        result[target] = values[source] * (self.owners[target] == self.owners[source])
        return result

    def features(self, vocabulary: np.ndarray) -> Iterator[np.ndarray]:
        """Yield per-token feature indices for each template. ``vocabulary`` holds sorted word hashes."""
        feature_offset = 0
        for values, cardinality in self._templates(vocabulary):
            yield feature_offset + values
            feature_offset += cardinality

    def feature_count(self, vocabulary: np.ndarray) -> int:
        """Return the total number of features across all templates."""
        return sum(cardinality for _, cardinality in self._templates(vocabulary))

    def _templates(self, vocabulary: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        shapes = self._shapes
        file_kinds = self._file_kinds()
        shapes_per_class = (len(_LENGTH_BUCKET_BOUNDS) + 1) * _TRANSITION_LEVELS
        token_classes = shapes // shapes_per_class
        num_classes = _SHAPES // shapes_per_class + 1
        yield shapes, _SHAPES
        yield np.where(
            self.signs, shapes_per_class, shapes % shapes_per_class
        ), shapes_per_class + 1
        yield token_classes * 4 + self._glue, num_classes * 4
        yield token_classes * _FILE_KINDS + file_kinds, num_classes * _FILE_KINDS
        yield self._beside(shapes, -1) * 2 + (self._glue >> 1), _SHAPES * 2
        yield self._beside(shapes, 1) * 2 + (self._glue & 1), _SHAPES * 2
        vocab_indices = np.searchsorted(vocabulary, self.words)
        word_ids = (vocab_indices + 1) * (
            vocabulary.take(vocab_indices, mode="clip") == self.words
        )
        for offset in _WORD_OFFSETS:
            yield self._beside(word_ids, offset), len(vocabulary) + 1
