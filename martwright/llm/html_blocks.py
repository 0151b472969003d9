"""Parse possibly malformed HTML into a balanced tree of block elements and text nodes.

Inline markup is merged into the surrounding text. Scripts, styles, comments and form controls
are dropped.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

TEXT = "#text"
PAGE_SPECIFIC_MARKER = "*"

# Trees are traversed recursively, so past MAX_DEPTH only subtrees under _LOW_HEIGHT stay nested.
MAX_DEPTH, _LOW_HEIGHT = 120, 20

# HTML tags, grouped by layout behaviour and purpose.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | {
    TEXT,
    *"p pre blockquote ul ol li dl dt dd figure figcaption caption".split(),
}
_BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside form fieldset dialog search".split()
)
_LAYOUT_TAGS = frozenset(
    "div section article main center address details summary hgroup legend".split()
)
_TABLE_TAGS = frozenset("table thead tbody tfoot tr td th".split())
_BLOCK_TAGS = PROSE_TAGS | _BOILERPLATE_TAGS | _LAYOUT_TAGS | _TABLE_TAGS
_BREAK_TAGS = frozenset("br hr body html head".split())
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "button select svg template object audio video canvas".split()
)

# Start tag -> (open tags it implicitly closes, scope boundaries that stop the search for them).
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu", *_TABLE_TAGS}),
    **dict.fromkeys(["dt", "dd"], ({"dt", "dd"}, {"dl", *_TABLE_TAGS})),
    **dict.fromkeys(["td", "th"], ({"td", "th"}, {"table"})),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(["p", *HEADING_TAGS], (HEADING_TAGS, _BLOCK_TAGS)),
}

# Words in a class, id or role that mark an element as boilerplate. A modifier word cancels the
# match, because the name then describes the layout or topic, as in "has-sidebar" or "tag-social".
_BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar
    header masthead banner footer contentinfo copyright sidebar aside complementary related
    recommended teaser share sharing social notice cookie cookies consent gdpr alert popup modal
    dialog disclaimer ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored
    promo newsletter subscribe signup login search comment comments commentlist reply replies
    respond disqus""".split()
)
_MODIFIER_WORDS = frozenset("has with no without tag category".split())

# A container is boilerplate if it starts with a heading that fully matches this pattern.
_BOILERPLATE_HEADING = re.compile(
    r"(?:(?:[0-9]+|no|readers?'?|user) )?comments?(?: \([0-9]+\))?:?|[0-9]+ (?:replies|responses)"
    r"|leave a (?:comment|reply)|related (?:articles|posts|stories)|advertisement",
    re.IGNORECASE,
)

_TOKEN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^<>]*/>|.*?(?:</\1\s*>|\Z))
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?)*+)(?:>|\Z)
      | [!?/][^>]*(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z][a-z0-9]*|[A-Z]+(?![a-z])|[0-9][a-z0-9]*")
_NUMERIC_CHAR_REFERENCE = re.compile(r"&#0*+([0-9]{0,8})[0-9]*")


@dataclass(slots=True)
class Block:
    """A block element with ``children``, or a ``text`` node with ``link_chars`` of link text.

    ``label`` identifies the element across pages that share a template: the tag plus its first
    class, id or role name or, for an unnamed container, plus the label of its first child.
    ``height`` is the number of element levels nested inside it in the source page.
    ``is_furniture`` flags boilerplate.
    """

    tag: str
    label: str
    is_furniture: bool = False
    children: list["Block"] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0
    height: int = 0

    @property
    def key(self) -> str:
        """The alignment key. Two elements can be aligned only if their keys match."""
        return f"{self.label}!" if self.is_furniture else self.label

    @property
    def may_hold_headline(self) -> bool:
        """Whether the block can contain the headline. Among boilerplate, only a header can."""
        return not self.is_furniture or "header" in self.label


def parse_blocks(html: str) -> Block:
    """Parse a page and return its root block.

    Tags are matched and boilerplate is detected at any depth. Only then are deeply nested
    containers beyond ``MAX_DEPTH`` flattened, preserving document order.
    """
    parser, pos = _BlockParser(), 0
    for token in _TOKEN.finditer(html):
        if token.start() > pos:
            parser.add_text(html[pos : token.start()])
        pos = token.end()
        _, closing, tag, attributes = token.groups()
        if closing:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.add_text(html[pos:])
    parser.close_down_to(1)
    _limit_depth(parser.open[0], MAX_DEPTH)
    return parser.open[0]


def get_layout_signature(
    block: Block, is_shared: Callable[[str], bool] | None = None
) -> str:
    """Return the path to the page's last headline, or an empty string if it has none.

    The path distinguishes a site's templates. It ends with ``PAGE_SPECIFIC_MARKER`` at the first
    element whose key is unique to this page.
    """
    for child in reversed(block.children):
        if child.tag == "h1":
            return child.tag
        should_descend = child.tag not in PROSE_TAGS and child.may_hold_headline
        if should_descend and (subpath := get_layout_signature(child, is_shared)):
            is_page_specific = is_shared and not is_shared(child.key)
            return (
                PAGE_SPECIFIC_MARKER
                if is_page_specific
                else f"{child.label.partition('>')[0]}/{subpath}"
            )
    return ""


def parse_element_names(html: str) -> set[str]:
    """Return the ``tag.name`` of each named block element in a page, without parsing its text."""
    tags = (
        (tag.lower(), attributes)
        for _, _, tag, attributes in _TOKEN.findall(html)
        if attributes
    )
    labels = {
        _classify_element(tag, attributes)[0]
        for tag, attributes in tags
        if tag in _BLOCK_TAGS
    }
    return {name for label in labels for name in get_names_from_key(label)}


def get_names_from_key(key: str) -> set[str]:
    """Split a label or key into element names, in the format of ``parse_element_names``."""
    return {part.rstrip("!") for part in key.split(">") if "." in part}


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """Return ``(label, is_boilerplate, is_hidden)`` for an element."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    word_sets = [
        {w.lower().rstrip("0123456789") for w in _NAME_WORD.findall(n)} for n in names
    ]
    is_boilerplate = tag in _BOILERPLATE_TAGS or any(
        words & _BOILERPLATE_WORDS and not words & _MODIFIER_WORDS
        for words in word_sets
    )
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )
    label = f"{tag}.{re.sub(r'[-_][0-9]+$|[0-9]{3,}', '', names[0])}" if names else tag
    return label, is_boilerplate, is_hidden


class _BlockParser:
    def __init__(self) -> None:
        self.open = [Block("body", "body")]
        self._parts: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._unread: list[str] = []
        self._unread_counts: Counter[str] = Counter()
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._counted: dict[int, Counter[str]] = {}

    def add_text(self, raw: str) -> None:
        if self._unread:
            return
        if "&" in raw:
            raw = unescape(_NUMERIC_CHAR_REFERENCE.sub(_truncate_char_reference, raw))
        self._parts.append(raw)
        self._link_chars += self._in_link * len(raw.strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BREAK_TAGS and not self._unread:
            self._end_text()
        if (
            tag in _BREAK_TAGS
            or tag in _VOID_TAGS
            or (tag in _SKIPPED_TAGS and attributes.endswith("/"))
        ):
            return
        label, is_boilerplate, is_hidden = _classify_element(tag, attributes)
        if (
            self._unread
            or tag in _SKIPPED_TAGS
            or is_hidden
            or (is_boilerplate and tag not in _BLOCK_TAGS)
        ):
            self._unread.append(tag)
            self._unread_counts[tag] += 1
        elif tag in _BLOCK_TAGS:
            self._end_text()
            self._close_innermost({"p"}, _BLOCK_TAGS)
            if tag in _IMPLICIT_CLOSE_RULES:
                self._close_innermost(*_IMPLICIT_CLOSE_RULES[tag])
            self._depths[tag].append(len(self.open))
            self.open.append(Block(tag, label, is_boilerplate))
        elif tag == "a":
            self._in_link = "href" in attributes.lower()

    def end(self, tag: str) -> None:
        if count := self._unread_counts.get(tag):
            while self._unread_counts[tag] == count:
                self._unread_counts[self._unread.pop()] -= 1
        elif tag in _BLOCK_TAGS:
            self._end_text()
            self._close_innermost({tag}, ())
        elif tag == "a":
            self._in_link = False

    def close_down_to(self, depth: int) -> None:
        self._end_text()
        self._in_link, self._unread = False, []
        self._unread_counts.clear()
        while len(self.open) > depth:
            block = self.open.pop()
            self._depths[block.tag].pop()
            if block.label in ("div", "section", "td") and block.children:
                block.label += ">" + ">".join(block.children[0].label.split(">")[:2])
            block.is_furniture |= block.tag in (
                "div",
                "section",
            ) and _has_boilerplate_heading(block)
            if block.is_furniture and block.tag in ("div", "form"):
                block.is_furniture = not _wraps_main_content(block, self._counted)
            self.open[-1].children.append(block)
            self.open[-1].height = max(self.open[-1].height, block.height + 1)

    def _close_innermost(
        self, tags: Collection[str], boundary_tags: Collection[str]
    ) -> None:
        depth = self._innermost(tags)
        if depth and depth >= self._innermost(boundary_tags):
            self.close_down_to(depth)

    def _innermost(self, tags: Collection[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if there is none."""
        if self.open[-1].tag in tags:
            return len(self.open) - 1
        return max(
            (depths[-1] for tag in tags if (depths := self._depths.get(tag))), default=0
        )

    def _end_text(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                link_chars = min(self._link_chars, len(text))
                self.open[-1].children.append(
                    Block(TEXT, TEXT, text=text, link_chars=link_chars)
                )
            self._parts, self._link_chars = [], 0


def _limit_depth(block: Block, remaining_depth: int) -> None:
    """Flatten deeply nested containers more than ``remaining_depth`` levels below a block."""
    if block.height <= remaining_depth + _LOW_HEIGHT:
        return
    if remaining_depth:
        for child in block.children:
            _limit_depth(child, remaining_depth - 1)
    else:
        block.children = list(_flatten_containers(block))


def _flatten_containers(block: Block) -> Iterator[Block]:
    """Yield a block's content, flattening containers of height ``_LOW_HEIGHT`` or more.

    Containers that separate boilerplate from content are kept. A chain of nested containers with
    the same key is flattened entirely, so pages still align regardless of their content's height.
    """
    stack = [(node, False) for node in reversed(block.children)]
    flattened_keys = set()
    while stack:
        node, is_last_child = stack.pop()
        continues_chain = is_last_child and node.height and node.key in flattened_keys
        if node.height < _LOW_HEIGHT and not continues_chain:
            yield node
        elif node.is_furniture and not block.is_furniture:
            node.children = list(_flatten_containers(node))
            yield node
        else:
            flattened_keys.add(node.key)
            stack += (
                (child, child is node.children[-1]) for child in reversed(node.children)
            )


def _truncate_char_reference(reference: re.Match) -> str:
    """Truncate a numeric character reference to eight significant digits.

    Eight digits already exceed the Unicode range, and thousands would fail integer conversion.
    """
    return f"&#0{reference[1]}" if len(reference[0]) > 10 else reference[0]


def _has_boilerplate_heading(block: Block) -> bool:
    headings = (
        child for child in block.children[:1] if child.tag in HEADING_TAGS - {"h1"}
    )
    return any(
        _BOILERPLATE_HEADING.fullmatch(line.text)
        for h in headings
        for line in h.children
    )


def _wraps_main_content(block: Block, tag_count_cache: dict[int, Counter[str]]) -> bool:
    """Return whether an element flagged as boilerplate actually wraps the page's main content.

    ``tag_count_cache`` stores the descendant tag counts of each element checked, so no subtree is
    traversed twice.
    """
    tag_counts = Counter()
    stack = list(block.children)
    while stack:
        child = stack.pop()
        if not child.is_furniture or child.tag == "header":
            tag_counts[child.tag] += 1
            if id(child) in tag_count_cache:
                tag_counts.update(tag_count_cache[id(child)])
            else:
                stack += child.children
    tag_count_cache[id(block)] = tag_counts
    has_body = tag_counts["article"] or tag_counts["p"] > 1 or block.tag == "form"
    return bool(tag_counts["main"] or (tag_counts["h1"] and has_body))
