"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Implemented as column expressions that run in the JVM, take linear time per document and need no
shuffle. A fingerprint is an array of marks, each holding a selected hash and its token position.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_union,
    coalesce,
    concat,
    concat_ws,
    get,
    greatest,
    least,
    lit,
    regexp_extract_all,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from martwright.llm.expressions import let, text_or_empty

# A token is a word, split every 24 characters, or one character of a script written without spaces
# (Thai and Lao, kana, Han).
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{3040}-\x{9FFF}"
TOKEN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]{{1,24}}|[{_UNSPACED_SCRIPT_RANGES}]"

# The low byte of each hash is reserved for its position in the window, which breaks ties.
_PLACES = 256


@dataclass(frozen=True)
class Winnowing:
    """Selects the minimum of every ``window`` consecutive n-gram hashes, where n is ``gram``.

    Two texts that share ``guarantee`` consecutive tokens always share a mark within that span.
    Shared spans shorter than ``gram`` tokens yield none. Whitespace between tokens is ignored.
    """

    gram: int = 5
    window: int = 4

    def __post_init__(self) -> None:
        if not (1 <= self.gram <= 64 and 1 <= self.window <= _PLACES):
            raise ValueError(
                f"gram must lie between 1 and 64, window between 1 and {_PLACES}."
            )

    @property
    def guarantee(self) -> int:
        """The minimum length in tokens at which a shared passage is guaranteed to be detected."""
        return self.gram + self.window - 1

    def fingerprint(self, text: Column | str) -> Column:
        """Return a text's marks in order, as structs of ``hash`` and 0-based token ``position``.

        Ties within a window go to the rightmost hash. A text shorter than an n-gram or a window
        is treated as a single n-gram or window. A null or blank text has no marks.
        """
        tokens = regexp_extract_all(text_or_empty(text), lit(TOKEN), 0)
        token_hashes = transform(tokens, lambda token: xxhash64(token))
        return let(let(token_hashes, self._gram_hashes), self._marks)

    def _gram_hashes(self, tokens: Column) -> Column:
        """Hash each n-gram with a cyclic polynomial rolling hash, vectorized across positions."""

        def update_hash(acc: Column, token_hash: Column) -> Column:
            rotated = shiftleft(acc, 1).bitwiseOR(shiftrightunsigned(acc, 63))
            return coalesce(rotated.bitwiseXOR(token_hash), acc)

        hashes = _slice_at_window_offset(tokens, self.gram)
        for step in range(1, self.gram):
            hashes = zip_with(
                hashes, _slice_at_window_offset(tokens, self.gram, step), update_hash
            )
        return transform(hashes, lambda gram_hash: gram_hash.bitwiseAND(-_PLACES))

    def _marks(self, hashes: Column) -> Column:
        max_offset = self.window - 1

        def argmin(first_hash: Column, start: Column) -> Column:
            others = [
                get(hashes, start + i) + (max_offset - i)
                for i in range(1, max_offset + 1)
            ]
            min_hash = least(first_hash + max_offset, *others) if others else first_hash
            return start + max_offset - min_hash.bitwiseAND(_PLACES - 1).cast("int")

        positions = array_distinct(
            transform(_slice_at_window_offset(hashes, self.window), argmin)
        )
        return transform(
            positions,
            lambda pos: struct(hashes[pos].alias("hash"), pos.alias("position")),
        )


def _slice_at_window_offset(items: Column, window_size: int, offset: int = 0) -> Column:
    """Return the item at ``offset`` in each sliding window. A short array counts as one window."""
    return F.slice(items, offset + 1, greatest(size(items) - window_size + 1, lit(1)))


def resemblance(marks: Column, others: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = size(array_intersect(marks["hash"], others["hash"]))
    union_size = size(array_union(marks["hash"], others["hash"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def shared_positions(marks: Column, others: Column) -> Column:
    """Return, in order, the positions of the ``marks`` whose hash also occurs in ``others``."""
    steps = lit([2**power for power in range(30, -1, -1)])

    def find_matching_positions(hashes: Column) -> Column:
        def has_match(mark: Column) -> Column:
            def binary_search_step(idx: Column, step: Column) -> Column:
                return when(
                    get(hashes, idx + step) <= mark["hash"], idx + step
                ).otherwise(idx)

            return (
                get(hashes, aggregate(steps, lit(0), binary_search_step))
                == mark["hash"]
            )

        return F.filter(marks, has_match)["position"]

    return let(sort_array(others["hash"]), find_matching_positions)


def format_fingerprint(marks: Column) -> Column:
    """Format a fingerprint as comma-separated ``hash:position`` pairs with hexadecimal hashes."""

    def format_mark(mark: Column) -> Column:
        hex_digits = F.hex(shiftrightunsigned(mark["hash"], 8))
        return concat(hex_digits, lit(":"), mark["position"].cast("string"))

    return concat_ws(",", transform(marks, format_mark))
