"""Exact token counts, updated incrementally after edits without re-encoding whole documents.

Each document gets a ``TokenTree``, an ordinary column that can be stored with it. An edit
re-encodes only the leaves it overlaps, plus those containing the characters immediately before
and after it. Both ends of that region therefore remain pre-token boundaries, so the counts of
all other leaves stay valid.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from martwright.llm.expressions import text_or_empty
from martwright.llm.token_tree import TokenTree
from martwright.llm.tokenizing import (
    ENCODING_SLICE_BYTES,
    WordEncoder,
    broadcast_tokenizer,
)
from martwright.llm.workers import with_computed_columns

TREE_TYPE = "struct<chars: array<int>, tokens: array<int>>"
EDITS_TYPE = "array<struct<start: long, end: long, replacement: string>>"
LEAF_WORDS = 16


def count_tokens(
    docs: DataFrame, tokenizer_path: str, leaf_words: int = LEAF_WORDS
) -> DataFrame:
    """Add ``n_tokens`` and ``token_tree`` for each full ``text``. A null text has 0 tokens.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file. Each leaf holds about ``leaf_words``
    words; smaller values make edits cheaper but trees larger. Duplicate rows are counted
    separately, and empty input returns no rows.
    """
    encoder_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def count_batch(texts: pa.Array) -> tuple[list, list]:
        trees = _build_trees(encoder_broadcast.value, texts, leaf_words)
        return [tree.tokens[1] for tree in trees], trees

    schema = f"n_tokens long, token_tree {TREE_TYPE}"
    return with_computed_columns(
        docs, count_batch, [text_or_empty()], schema, ENCODING_SLICE_BYTES
    )


def apply_edits(
    docs: DataFrame,
    tokenizer_path: str,
    edits: Column | str = "edits",
    tree: Column | str | None = None,
    leaf_words: int = LEAF_WORDS,
) -> DataFrame:
    """Apply edits to each ``text`` and update its token count, without a shuffle.

    ``edits`` lists (start, end, replacement) in code points of the original text, end exclusive.
    Positions are clamped to the text, an edit that overlaps an earlier one starts where that one
    ends, and edits at the same position apply in list order. A null replacement deletes, a null
    end inserts, and a null list, edit or start is a no-op.

    ``tree`` is the column of trees stored for these texts and this tokenizer. If a tree is absent,
    null or does not match the text's length, it is built first.

    Sets ``text`` (never null), ``token_tree``, ``n_tokens``, ``n_tokens_before`` and
    ``reencoded_chars``, the number of characters re-encoded because of the edits.
    """
    encoder_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def edit_batch(
        texts: pa.Array, edit_lists: pa.Array, stored_trees: pa.Array
    ) -> list[tuple]:
        encoder = encoder_broadcast.value
        trees = _load_or_build_trees(encoder, texts, stored_trees, leaf_words)
        rows = _apply_edit_batch(
            encoder, texts.to_pylist(), trees, edit_lists.to_pylist(), leaf_words
        )
        return list(zip(*rows, strict=True))

    def cast_column(column: Column | str | None, data_type: str) -> Column:
        return (col(column) if isinstance(column, str) else lit(column)).cast(data_type)

    inputs = [
        text_or_empty(),
        cast_column(edits, EDITS_TYPE),
        cast_column(tree, TREE_TYPE),
    ]
    count_fields = "n_tokens long, n_tokens_before long, reencoded_chars long"
    schema = f"text string, token_tree {TREE_TYPE}, {count_fields}"
    return with_computed_columns(docs, edit_batch, inputs, schema, ENCODING_SLICE_BYTES)


@dataclass
class _EditRegion:
    """A range of ``leaves`` spanning ``start`` to ``end`` of the original text, with its edits."""

    leaves: range
    start: int
    end: int
    edits: list[tuple[int, int, str]]


def _find_edited_regions(
    tree: TokenTree, edits: Sequence[dict | None] | None
) -> list[_EditRegion]:
    regions, cursor, length = [], 0, tree.chars[1]
    valid_edits = (edit for edit in edits or () if edit and edit["start"] is not None)
    for edit in sorted(valid_edits, key=lambda edit: edit["start"]):
        start = min(max(edit["start"], cursor), length)
        cursor = min(max(edit["end"] or 0, start), length)
        first, region_start, _ = tree.locate(start - 1)
        last, _, region_end = tree.locate(cursor)
        if not regions or first not in regions[-1].leaves:
            regions.append(
                _EditRegion(range(first, first + 1), region_start, region_end, [])
            )
        region = regions[-1]
        region.leaves, region.end = range(region.leaves.start, last + 1), region_end
        region.edits.append((start, cursor, edit["replacement"] or ""))
    return regions


def _splice_edits(
    text: str, start: int, end: int, edits: Sequence[tuple[int, int, str]]
) -> str:
    """Return ``text[start:end]`` with ``edits`` applied. They must be sorted and in that range."""
    parts = []
    for edit_start, edit_end, replacement in edits:
        parts += text[start:edit_start], replacement
        start = edit_end
    return "".join([*parts, text[start:end]])


def _apply_edit_batch(
    encoder: WordEncoder,
    texts: list[str],
    trees: list[TokenTree],
    edits: list,
    leaf_words: int,
) -> Iterator[tuple[str, TokenTree, int, int, int]]:
    """Encode the edited regions of all texts in one call, then update each tree."""
    regions_by_text = list(map(_find_edited_regions, trees, edits))
    edited_spans = [
        _splice_edits(text, region.start, region.end, region.edits)
        for text, regions in zip(texts, regions_by_text, strict=True)
        for region in regions
    ]
    leaf_counts = [
        len(region.leaves) for regions in regions_by_text for region in regions
    ]
    new_leaves = _leaves(
        encoder, pa.array(edited_spans, pa.large_string()), leaf_words, leaf_counts
    )
    for text, tree, regions in zip(texts, trees, regions_by_text, strict=True):
        old_count, old_width = tree.tokens[1], tree.width
        changes = [(region.leaves, *next(new_leaves)) for region in regions]
        for change in reversed(changes):
            tree.replace(*change)
        new_text = _splice_edits(
            text, 0, len(text), [e for region in regions for e in region.edits]
        )
        new_tree = tree if tree.width == old_width else tree.compacted()
        yield new_text, new_tree, tree.tokens[1], old_count, sum(
            sum(chars) for _, chars, _ in changes
        )


def _load_or_build_trees(
    encoder: WordEncoder, texts: pa.Array, stored_trees: pa.Array, leaf_words: int
) -> list[TokenTree]:
    lengths = pc.utf8_length(texts).to_pylist()
    trees = [
        TokenTree(**tree) if tree and (tree["chars"] or [])[1:2] == [length] else None
        for tree, length in zip(stored_trees.to_pylist(), lengths, strict=True)
    ]
    rebuilt = iter(
        _build_trees(
            encoder, texts.filter([tree is None for tree in trees]), leaf_words
        )
    )
    return [tree or next(rebuilt) for tree in trees]


def _build_trees(
    encoder: WordEncoder, texts: pa.Array, leaf_words: int
) -> list[TokenTree]:
    leaves = _leaves(encoder, texts, leaf_words, [1] * len(texts))
    return [TokenTree.over(chars, tokens) for chars, tokens in leaves]


def _leaves(
    encoder: WordEncoder, texts: pa.Array, leaf_words: int, leaf_slots: Sequence[int]
) -> Iterator[tuple[list[int], list[int]]]:
    """Yield the per-leaf character counts and token counts of each text.

    Each text's words are distributed evenly over its ``leaf_slots`` leaves. If that would exceed
    ``2 * leaf_words`` words per leaf, it is split into leaves of about ``leaf_words`` instead.
    """
    encoded = encoder.encode(texts)
    n_words = np.diff(encoded.bounds)
    leaf_slots = np.array(leaf_slots, np.int64)
    n_leaves = np.where(
        n_words <= 2 * leaf_words * leaf_slots, leaf_slots, -(-n_words // leaf_words)
    )
    leaf_offsets = np.cumsum(n_leaves) - n_leaves
    text_idx = np.repeat(np.arange(len(n_leaves)), n_leaves)
    leaf_idx = np.arange(len(text_idx)) - leaf_offsets[text_idx]
    first_words = (
        encoded.bounds[text_idx] + leaf_idx * n_words[text_idx] // n_leaves[text_idx]
    )
    boundaries = np.append(first_words, len(encoded.words))
    char_offsets = np.append(0, np.cumsum(pc.utf8_length(encoded.words).to_numpy()))
    char_counts = np.diff(char_offsets[boundaries]).tolist()
    token_counts = np.diff(encoded.ids.offsets.to_numpy()[boundaries]).tolist()
    for start, count in zip(leaf_offsets.tolist(), n_leaves.tolist(), strict=True):
        yield char_counts[start : start + count], token_counts[start : start + count]
