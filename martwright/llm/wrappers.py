"""Wrapper induction for websites with union-free regular expressions (Crescenzi et al., VLDB 2001).

A wrapper starts as one page's token stream and is aligned with each further page. A text mismatch
becomes a slot. A tag mismatch becomes a repeated group if the stream repeats what it just matched,
or an optional term if only one side has the element. Two wrappers are aligned in the same way, so
partial wrappers from many tasks can be merged. A site may have several templates. Each is one
optional term of the site's wrapper and is aligned only with instances of the same template.

Wrappers have no size limit and retain all counts. Elements whose label occurs on only one page can
never be aligned with another page, so adjacent ones are aggregated into a catch-all term.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Self

from xxhash import xxh32_intdigest

from martwright.llm.html_blocks import PROSE_TAGS, TEXT, Block, get_layout_signature

_SITE = "site"
_WILDCARD = "?"
_MAX_REPEAT_LENGTH = 6
_SINGLE_PAGE_RECORD_THRESHOLD = 4


@dataclass(slots=True)
class Term:
    """A wrapper node: either an element with an expression for its content, or a text node.

    A text node totals its ``chars`` and ``link_chars`` over the ``pages`` that contain it.
    ``fixed`` maps hash to length for each text value common to all of those pages.

    A catch-all sums the ``pages``, ``chars``, ``link_chars`` and ``weight`` of the elements it
    represents and keeps the body of one of them. ``repeats`` flags an unmatched element (see
    ``match``) that is part of a repeated group on its page.
    """

    tag: str
    label: str
    is_furniture: bool = False
    body: list["Group"] = field(default_factory=list)
    optional: bool = False
    pages: int = 1
    chars: int = 0
    link_chars: int = 0
    fixed: dict[int, int] = field(default_factory=dict)
    weight: float = 0
    repeats: bool = False

    @classmethod
    def of_site(
        cls, page: Block, is_shared: Callable[[str], bool] | None = None
    ) -> Self:
        """Build a site wrapper from a single page. Its children are labeled by layout signature."""
        template = cls.of(page)
        template.label = get_layout_signature(page, is_shared)
        return cls(_SITE, _SITE, body=[Group({template.label: template})])

    @classmethod
    def of(cls, block: Block) -> Self:
        """Build the wrapper for a single element, collapsing unambiguous repeats into groups."""
        term = cls(block.tag, block.key, block.is_furniture)
        if block.tag == TEXT:
            term.chars, term.link_chars = len(block.text), block.link_chars
            term.fixed = {xxh32_intdigest(block.text.encode()): term.chars}
        children = [
            Group({child.label: child}) for child in map(cls.of, block.children)
        ]
        if len(children) < 2:
            term.body = children
        else:
            _align(term.body, children, True, _find_positional_labels(block.children))
        return term

    @property
    def is_catch_all(self) -> bool:
        """Whether this term is a wildcard for elements with page-specific labels."""
        return self.label.startswith(_WILDCARD)

    def make_catch_all(self, kind: str, weight: float) -> None:
        """Replace a page-specific label with a wildcard so terms of the same kind can be merged."""
        terms = [self]
        for term in terms:
            terms.extend(term.children())
        self.label, self.weight = _WILDCARD + kind, weight
        self.chars = sum(term.chars for term in terms)
        self.link_chars = sum(term.link_chars for term in terms)

    def absorb(self, other: Self, same_pages: bool = False) -> Self:
        """Merge ``other`` into this term so that it matches both. ``other`` must not be reused."""
        self.optional |= other.optional
        same_pages = same_pages and not self.is_catch_all
        self.pages = (
            max(self.pages, other.pages) if same_pages else self.pages + other.pages
        )
        if self.tag == _SITE:
            self.body = self.body or [Group({})]
            for template in other.children():
                self.body[0].take_in(template, same_pages)
            return self
        if self.tag != TEXT and not self.is_catch_all:
            _align(self.body, other.body, same_pages)
            return self
        self.chars += other.chars
        self.link_chars += other.link_chars
        self.weight += other.weight
        if same_pages:
            self.fixed |= other.fixed
        else:
            self.fixed = {
                digest: size
                for digest, size in self.fixed.items()
                if digest in other.fixed
            }
        return self

    def children(self) -> Iterator["Term"]:
        """Iterate over the direct child terms."""
        return (term for group in self.body for term in group.terms.values())

    def match(self, blocks: Sequence[Block]) -> list["Term"]:
        """Return the term for each child block, inferring it from this page if none matches.

        An element covered by a catch-all gets the same term it had before it was aggregated.
        """
        groups = self._groups_of(blocks)
        if all(groups):
            return [
                group.terms[block.key]
                for block, group in zip(blocks, groups, strict=True)
            ]
        page_groups = Term.of(
            Block(self.tag, self.label, children=list(blocks))
        )._groups_of(blocks)
        matched_positions = [pos for pos, group in enumerate(groups) if group]
        gaps = (
            range(a + 1, b)
            for a, b in pairwise(matched_positions)
            if groups[a] is groups[b]
        )
        repeat_positions = {pos for gap in gaps for pos in gap}
        terms = []
        for pos, (block, group, page_group) in enumerate(
            zip(blocks, groups, page_groups, strict=True)
        ):
            terms.append((group or page_group).terms[block.key])
            if not group:
                terms[-1].repeats |= page_group.repeated or pos in repeat_positions
        return terms

    def _groups_of(self, blocks: Sequence[Block]) -> list["Group | None"]:
        labels = [block.key for block in blocks]
        groups = []
        last_positions = {label: pos for pos, label in enumerate(labels)}
        cursor = -1
        for pos, label in enumerate(labels):
            match_idx = _find_matching_group(
                self.body, cursor, label, pos, last_positions
            )
            if match_idx is None:
                match_idx = next(
                    (i for i, g in enumerate(self.body) if label in g.terms), None
                )
            cursor = cursor if match_idx is None else match_idx
            groups.append(None if match_idx is None else self.body[match_idx])
        return groups

    def __str__(self) -> str:
        if self.tag == TEXT:
            expression = "#fixed" if self.fixed else "#slot"
        else:
            expression = f"<{self.label}>{' '.join(map(str, self.body))}</{self.tag}>"
        return f"({expression})?" if self.optional else expression

    def to_json(self) -> str:
        """Serialize the wrapper to JSON for storage in a table."""
        return json.dumps(self, default=_serialize_term, separators=(",", ":"))

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Deserialize a wrapper produced by ``to_json``."""
        return _deserialize_term(json.loads(text))


@dataclass(slots=True)
class Group:
    """A single term, or one or more terms that are ``repeated`` together, keyed by label."""

    terms: dict[str, Term]
    repeated: bool = False

    def __str__(self) -> str:
        expression = " ".join(map(str, self.terms.values()))
        return f"({expression})+" if self.repeated else expression

    def covers(self, other: Self) -> bool:
        """Return whether another repetition of this group could match what ``other`` matches."""
        has_labels = self.repeated and other.terms.keys() <= self.terms.keys()
        return has_labels and not any(
            term.is_catch_all for term in other.terms.values()
        )

    def take_in(self, term: Term, same_pages: bool) -> None:
        """Add a term, or merge it into the existing term with the same label."""
        if term.label in self.terms:
            self.terms[term.label].absorb(term, same_pages)
        else:
            self.terms[term.label] = term
            self.make_optional()

    def make_optional(self) -> None:
        """Mark all terms optional, so a repeated group matches any order without a union."""
        for term in self.terms.values():
            term.optional = True


def _find_positional_labels(blocks: Sequence[Block]) -> frozenset[str]:
    """Return the container labels that occur too rarely on this page to count as repeats.

    A few similar containers may be layout columns. Only another page can show that they repeat.
    """
    counts = Counter(block.key for block in blocks if block.tag not in PROSE_TAGS)
    return frozenset(
        label
        for label, count in counts.items()
        if count < _SINGLE_PAGE_RECORD_THRESHOLD
    )


def _find_matching_group(
    groups: list[Group],
    cursor: int,
    label: str,
    pos: int,
    last_positions: Mapping[str, int],
) -> int | None:
    """Return the index of the group matching a token, or None if there is no match.

    ``groups[cursor]`` matched the previous token. The forward search stops at a required term that
    occurs later in the stream, since the token must precede it. The backward search looks for the
    start of a repeat.
    """
    if cursor >= 0 and groups[cursor].repeated and label in groups[cursor].terms:
        return cursor
    for idx in range(cursor + 1, len(groups)):
        terms = groups[idx].terms
        if label in terms:
            return idx
        if any(
            not t.optional and last_positions.get(t.label, -1) > pos
            for t in terms.values()
        ):
            break
    lookback = range(cursor, max(cursor - _MAX_REPEAT_LENGTH, -1), -1)
    return next((i for i in lookback if label in groups[i].terms), None)


def _align(
    groups: list[Group],
    incoming: list[Group],
    same_pages: bool,
    positional_labels: frozenset[str] | None = None,
) -> None:
    """Generalize ``groups`` in place to also match ``incoming``.

    ``positional_labels``, given only for the first page, holds labels not to collapse into repeats.
    """
    last_positions = {
        label: pos for pos, group in enumerate(incoming) for label in group.terms
    }
    cursor = -1
    for pos, group in enumerate(incoming):
        start_idx = len(groups)
        for label, term in group.terms.items():
            keep_separate = term.is_catch_all or (
                positional_labels is not None and label in positional_labels
            )
            match_idx = (
                None
                if keep_separate
                else _find_matching_group(groups, cursor, label, pos, last_positions)
            )
            if match_idx is None:
                match_idx = cursor + 1
                term.optional |= positional_labels is None
                groups.insert(match_idx, Group({label: term}))
            else:
                if match_idx <= cursor:
                    _merge_repeated_groups(groups, match_idx, cursor)
                for skipped in groups[cursor + 1 : match_idx]:
                    skipped.make_optional()
                groups[match_idx].take_in(term, same_pages)
            cursor = match_idx
            start_idx = min(start_idx, match_idx)
        if group.repeated:
            _merge_repeated_groups(groups, start_idx, cursor)
            cursor = start_idx
    for skipped in groups[cursor + 1 :]:
        skipped.make_optional()
    # Merge adjacent occurrences of a repeated group's terms into that group.
    for cursor in range(len(groups) - 1, 0, -1):
        left, right = groups[cursor - 1 : cursor + 1]
        if left.covers(right) or right.covers(left):
            _merge_repeated_groups(groups, cursor - 1, cursor)
    groups[:] = _merge_wildcards(groups)


def _merge_wildcards(groups: list[Group]) -> Iterator[Group]:
    """Yield the groups, merging catch-alls of the same kind unless a shared term separates them."""
    seen_wildcards: dict[tuple[str, bool], Term] = {}
    for group in groups:
        if not all(term.is_catch_all for term in group.terms.values()):
            seen_wildcards.clear()
            yield group
            continue
        for label, term in group.terms.items():
            first = seen_wildcards.setdefault((label, group.repeated), term)
            if first is term:
                yield Group({label: term}, group.repeated)
            else:
                first.absorb(term)


def _merge_repeated_groups(groups: list[Group], first: int, last: int) -> None:
    """Merge the groups from ``first`` to ``last`` inclusive into one repeated group."""
    groups[first].repeated = True
    for group in groups[first + 1 : last + 1]:
        for term in group.terms.values():
            groups[first].take_in(term, same_pages=True)
    del groups[first + 1 : last + 1]


def _serialize_term(part: Term | Group) -> list:
    if isinstance(part, Group):
        return [list(part.terms.values()), part.repeated]
    return [getattr(part, name) for name in Term.__slots__]


def _deserialize_term(fields: list) -> Term:
    term = Term(*fields)
    term.fixed = {int(digest): size for digest, size in term.fixed.items()}
    term.body = [
        Group(
            {child.label: child for child in map(_deserialize_term, children)}, repeated
        )
        for children, repeated in term.body
    ]
    return term
