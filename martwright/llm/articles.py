"""Identify the article slots in a site's wrapper and extract their text from a page."""

from collections.abc import Callable, Iterable, Iterator, Set

from martwright.llm.html_blocks import (
    HEADING_TAGS,
    PAGE_SPECIFIC_MARKER,
    PROSE_TAGS,
    TEXT,
    Block,
    get_layout_signature,
    get_names_from_key,
)
from martwright.llm.wrappers import Term

# Minimum page count and fraction of the site's pages for repeated text to count as template text.
_TEMPLATE_PAGES, _TEMPLATE_SHARE = 3, 0.25
_MENU_LINK_SHARE = 0.7

# Per-character weights used to locate the article: for static text, for repeated records such as
# comments or teasers, for text under a headline, and for text in a semantic main-content element.
_FIXED_WEIGHT = 0.05
_RECORD_WEIGHT = 0.1
_HEADED_WEIGHT = 4.0
_DECLARED_WEIGHT = 10.0
_MAIN_CONTENT_TAGS = ("article", "main")
_SIDE_PROSE_SHARE = 0.15


def build_page_wrapper(page: Block, shared_names: Set[str]) -> Term:
    """Build one page's partial site wrapper, given the names shared by several of its pages."""

    def is_shared(key: str) -> bool:
        return get_names_from_key(key) <= shared_names

    site = Term.of_site(page, is_shared)
    _collapse_page_specific_elements(next(site.children()), is_shared)
    return site


class SiteExtractor:
    """Extracts the article from each page of a site using the best-matching template."""

    def __init__(self, site: Term):
        self._templates = list(site.children())
        self._readers = {
            template.label: ArticleExtractor(template) for template in self._templates
        }
        terms = [term for template in self._templates for term in template.children()]
        for term in terms:
            terms.extend(() if term.is_catch_all else term.children())
        self._keys = {term.label for term in terms}

    def read(self, page: Block) -> list[str]:
        """Extract the article's text blocks.

        A page with a rare layout or no headline falls back to the template it overlaps most.
        """
        layout = get_layout_signature(page, self._keys.__contains__)
        page_keys = {child.key for child in page.children}

        def score_template(template: Term) -> tuple[bool, int, int]:
            is_layout_match = (
                bool(layout)
                and template.label == layout
                and template.pages >= _TEMPLATE_PAGES
            )
            template_keys = {term.label for term in template.children()}
            if template.label == layout and any(
                term.is_catch_all for term in template.children()
            ):
                template_keys |= page_keys - self._keys
            return is_layout_match, len(page_keys & template_keys), template.pages

        best = max(self._templates, key=score_template, default=None)
        # If the path to the headline starts with a page-specific element, the layout is unique.
        if best is None or best.label == layout == PAGE_SPECIFIC_MARKER:
            return ArticleExtractor(Term.of(page)).read(page)
        return self._readers[best.label].read(page)


class ArticleExtractor:
    """Applies the wrapper of one template to its pages.

    The article is the innermost element that, across the site, contains most of the text that
    varies between pages, excluding links and boilerplate. Scoring slots rather than individual
    text blocks keeps a one-word article and drops a long ad.
    """

    def __init__(self, wrapper: Term):
        self._wrapper = wrapper
        self._least_pages = max(_TEMPLATE_PAGES, _TEMPLATE_SHARE * wrapper.pages)
        self._weights: dict[int, float] = {}
        self._weigh(wrapper, self._weights)

    def read(self, page: Block) -> list[str]:
        """Return the text blocks of a page's article in document order."""
        return list(self._search(page, self._wrapper))

    def summary(self) -> tuple[str, float]:
        """Return the root term's kind and weight, as needed to score the surrounding elements."""
        term = self._wrapper
        flags = (
            "!" * term.is_furniture + "+" * _is_record(term) + "~" * self._varies(term)
        )
        return term.tag + flags, self._weight(term)

    def _is_template(self, slot: Term) -> bool:
        is_static = sum(slot.fixed.values()) * slot.pages >= slot.chars
        return is_static and slot.pages >= self._least_pages

    def _varies(self, term: Term) -> bool:
        if term.tag == TEXT:
            return not _is_menu(term) and not self._is_template(term)
        return any(
            self._varies(child) for child in term.children() if not child.is_furniture
        )

    def _weigh(self, term: Term, weights: dict[int, float]) -> float:
        """Compute the weighted content character count of a subtree, averaged over its pages."""
        if term.is_catch_all:
            return term.weight / term.pages
        total = term.chars - term.link_chars
        if term.tag == TEXT and self._is_template(term):
            total *= _FIXED_WEIGHT
        record_ids = _find_record_ids(term)
        for child in term.children():
            factor = _RECORD_WEIGHT if id(child) in record_ids else 1
            total += factor * child.pages * self._weigh(child, weights)
        if any(child.tag == "h1" and self._varies(child) for child in term.children()):
            total *= _HEADED_WEIGHT
        if term.tag in _MAIN_CONTENT_TAGS:
            total = (total + term.pages) * _DECLARED_WEIGHT
        weights[id(term)] = (
            0 if term.is_furniture or term.tag == "h1" else total / term.pages
        )
        return weights[id(term)]

    def _weight(self, term: Term) -> float:
        cached = self._weights.get(id(term))
        return self._weigh(term, {}) if cached is None else cached

    def _search(self, block: Block, term: Term) -> Iterator[str]:
        """Recurse to the article and yield its text, plus any headline in sibling elements."""
        terms = term.match(block.children)
        dominant = (
            None
            if block.tag == "article"
            else self._dominant(terms, _find_record_ids(term, terms))
        )
        if dominant is None or self._only_stands_in(dominant, terms, term):
            yield from self._texts(
                block, term, self._varies(term), term is not self._wrapper
            )
            return
        siblings = list(zip(block.children, terms, strict=True))
        needs_headline = not any(
            get_layout_signature(child)
            for child, child_term in siblings
            if child_term is dominant
        )
        for child, child_term in siblings:
            if child_term is dominant:
                yield from self._search(child, child_term)
                needs_headline = False
            elif dominant.tag not in _MAIN_CONTENT_TAGS:
                is_headline_candidate = needs_headline and child.may_hold_headline
                may_be_logo = (
                    term is self._wrapper and child_term.pages < _TEMPLATE_PAGES
                )
                if not child_term.is_furniture or (
                    is_headline_candidate and not may_be_logo
                ):
                    headlines = _iter_headlines(
                        child,
                        child_term,
                        is_headline_candidate and child.tag in HEADING_TAGS,
                    )
                    yield from (text for text, slot in headlines if self._varies(slot))

    def _dominant(self, terms: list[Term], record_ids: set[int]) -> Term | None:
        """Return the sibling that contains the article, or None if no single container does."""

        def get_weight(term: Term) -> float:
            return self._weight(term) * (
                _RECORD_WEIGHT if id(term) in record_ids else 1
            )

        unique_terms = {id(term): term for term in terms}.values()
        best = max(unique_terms, key=get_weight, default=None)
        if best is None or best.tag in PROSE_TAGS or not get_weight(best):
            return None
        if best.tag in _MAIN_CONTENT_TAGS:
            return best
        others = [term for term in unique_terms if term is not best]
        prose_siblings = [
            term
            for term in others
            if term.tag in PROSE_TAGS or _are_similar_sections(term, best)
        ]
        is_self_contained = sum(
            map(get_weight, prose_siblings)
        ) <= _SIDE_PROSE_SHARE * get_weight(best)
        is_single = sum(term is best for term in terms) == 1 or best.tag == "tr"
        has_majority_weight = sum(map(get_weight, others)) < get_weight(best)
        return best if is_self_contained and is_single and has_majority_weight else None

    def _only_stands_in(
        self, dominant: Term, page_terms: list[Term], parent: Term
    ) -> bool:
        """Check whether static text dominates only because the page lacks the variable content."""
        if dominant.tag in _MAIN_CONTENT_TAGS or self._varies(dominant):
            return False
        expected, actual = (
            {
                id(term): term
                for term in terms
                if not term.is_furniture and self._varies(term)
            }
            for terms in (parent.children(), page_terms)
        )
        missing = [expected[key] for key in expected.keys() - actual.keys()]
        # Catch-all counts include this page's unmatched elements, which are not actually missing.
        exceeds_unmatched = sum(term.pages for term in missing) > len(
            actual.keys() - expected.keys()
        )
        return exceeds_unmatched or not all(term.is_catch_all for term in missing)

    def _texts(
        self,
        block: Block,
        term: Term,
        has_variable_text: bool,
        recover_headlines: bool,
        has_adjacent_prose: bool = False,
    ) -> Iterator[str]:
        """Yield article text, skipping boilerplate, menus, static text and records next to prose.

        If ``has_variable_text`` is false, the site's pages are duplicates and static text is kept.
        """
        has_adjacent_prose |= any(
            child.tag == "p" and self._varies(child) for child in term.children()
        )
        terms = term.match(block.children)
        record_ids = _find_record_ids(term, terms) if has_adjacent_prose else ()
        has_static_heading = (
            bool(record_ids) and has_variable_text and self._has_fixed_heading(term)
        )
        for child, child_term in zip(block.children, terms, strict=True):
            if child.tag == "h1" or (
                child_term.is_furniture
                and recover_headlines
                and child.may_hold_headline
            ):
                yield from (text for text, _ in _iter_headlines(child, child_term))
            elif child.tag != TEXT:
                is_comment = id(child_term) in record_ids and (
                    has_static_heading or _has_byline(child_term)
                )
                if not child_term.is_furniture and not is_comment:
                    yield from self._texts(
                        child,
                        child_term,
                        has_variable_text,
                        recover_headlines,
                        has_adjacent_prose,
                    )
            elif not _is_menu(child_term) and not (
                has_variable_text and self._is_template(child_term)
            ):
                yield child.text

    def _has_fixed_heading(self, container: Term) -> bool:
        first = next(container.children(), None)
        return (
            first is not None
            and first.tag in HEADING_TAGS - {"h1"}
            and not self._varies(first)
        )


def _collapse_page_specific_elements(
    parent: Term, is_shared: Callable[[str], bool]
) -> None:
    """Collapse elements with page-specific names into catch-all terms."""
    for group in parent.body:
        terms, group.terms = group.terms.values(), {}
        for term in terms:
            if is_shared(term.label):
                _collapse_page_specific_elements(term, is_shared)
            else:
                term.make_catch_all(*ArticleExtractor(term).summary())
            if (existing := group.terms.setdefault(term.label, term)) is not term:
                existing.absorb(term)


def _is_menu(slot: Term) -> bool:
    return slot.link_chars > _MENU_LINK_SHARE * slot.chars


def _are_similar_sections(left: Term, right: Term) -> bool:
    """Check whether two containers look like sections or paragraphs of one text, not columns."""
    is_column = ">" in left.label and not left.label.endswith(f"div>{TEXT}")
    return left.tag == right.tag == "section" or (
        left.label == right.label and not is_column
    )


def _find_record_ids(parent: Term, page_terms: Iterable[Term] = ()) -> set[int]:
    """Return the ids of repeated records among a term's children and any extra ``page_terms``."""
    repeated = [
        term for group in parent.body if group.repeated for term in group.terms.values()
    ]
    repeated += (term for term in page_terms if term.repeats)
    return {id(term) for term in repeated if _is_record(term)}


def _is_record(term: Term) -> bool:
    """Check whether an element is a container other than plain text or a section with a heading."""
    children = list(term.children())
    if term.tag not in ("div", "li", "article") or all(
        child.tag == TEXT for child in children
    ):
        return False
    return children[0].tag not in HEADING_TAGS or any(
        map(_is_menu, children[0].children())
    )


def _has_byline(record: Term) -> bool:
    """Check whether a record has a byline, such as a name or a link, before its paragraphs."""
    first, *rest = record.children()
    return first.tag != "p" and any(child.tag in ("p", "div") for child in rest)


def _iter_headlines(
    block: Block, term: Term, in_headline: bool = False
) -> Iterator[tuple[str, Term]]:
    """Yield (text, slot) for text inside ``h1`` elements, or for all text if ``in_headline``."""
    in_headline |= block.tag == "h1"
    for child, child_term in zip(
        block.children, term.match(block.children), strict=True
    ):
        if child.tag != TEXT:
            yield from _iter_headlines(child, child_term, in_headline)
        elif in_headline:
            yield child.text, child_term
