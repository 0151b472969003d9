"""A segment tree of character and token counts over a text's pre-tokens."""

from collections.abc import Sequence
from operator import add
from typing import NamedTuple, Self


class TokenTree(NamedTuple):
    """Two list-backed complete binary trees: node 1 is the root, and n has children 2n and 2n + 1.

    Each leaf covers zero or more consecutive whole pre-tokens.
    """

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, char_counts: Sequence[int], token_counts: Sequence[int]) -> Self:
        """Build a tree from per-leaf character and token counts."""
        return cls(_build_sum_tree(char_counts), _build_sum_tree(token_counts))

    @property
    def width(self) -> int:
        """The number of leaves."""
        return len(self.chars) // 2

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return (index, start, end) of the leaf containing ``position``, clamped to the text."""
        position = max(min(position, self.chars[1] - 1), 0)
        node, start, width = 1, 0, self.width
        while node < width:
            node *= 2
            if start + self.chars[node] <= position:
                start += self.chars[node]
                node += 1
        return node - width, start, start + self.chars[node]

    def replace(
        self, leaves: range, char_counts: Sequence[int], token_counts: Sequence[int]
    ) -> None:
        """Replace a range of leaves in place, rebuilding the tree only if their number changes."""
        width = self.width
        for nodes, counts in ((self.chars, char_counts), (self.tokens, token_counts)):
            first = width + leaves[0]
            last = width + leaves[-1]
            nodes[first : last + 1] = counts
            if len(counts) != len(leaves):
                nodes[:] = _build_sum_tree(nodes[width:])
                continue
            while first > 1:
                first, last = first // 2, last // 2
                for node in range(first, last + 1):
                    nodes[node] = nodes[2 * node] + nodes[2 * node + 1]

    def compacted(self) -> Self:
        """Return a tree rebuilt from the non-empty leaves, so repeated edits do not widen it."""
        non_empty = [
            node for node in range(self.width, 2 * self.width) if self.chars[node]
        ]
        return self.over(
            [self.chars[n] for n in non_empty], [self.tokens[n] for n in non_empty]
        )


def _build_sum_tree(leaves: Sequence[int]) -> list[int]:
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    nodes = level = [*leaves, *[0] * (width - len(leaves))]
    while len(level) > 1:
        level = list(map(add, level[::2], level[1::2]))
        nodes = level + nodes
    return [0, *nodes]
