"""A lenient HTML parser that builds a page's element tree and classifies each element from its markup."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html import unescape

# HTML element categories.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
CONTAINERS = frozenset("article body center div form main section td".split())
GROUPS = CONTAINERS | frozenset("dl ol table ul".split())
BLOCKS = (
    GROUPS
    | HEADINGS
    | frozenset(
        "address aside blockquote br caption dd details dialog dt fieldset figcaption figure footer header hr li menu "
        "nav p pre summary tbody tfoot th thead tr".split()
    )
)
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT = ("script", "style", "textarea", "title")
# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search for them.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "a": ({"a"}, {"table"}),
}

# Tags and ARIA roles that are never main content.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer iframe menu nav noscript object script select style svg "
    "template textarea title video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
# Words in a class or id that indicate boilerplate, and neutral words that only describe position or layout.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disclaimer foot footer gdpr masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply share sharing side sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
LAYOUT_WORDS = frozenset(
    "area article articles bar block body bottom box buttons container content entry form global inline inner item "
    "left links list main outer page panel post posts primary reader right secondary section site slot stories text "
    "thread top unit user wrap wrapper".split()
)
# A header with one of these words in its class or id belongs to the article rather than the page.
ARTICLE_WORDS = frozenset("article content entry post section".split())

# Matches a comment, tag or declaration. If unclosed, each extends to the end of the page, so no text is scanned twice.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?|<[!?/][^>]*>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in RAW_TEXT
}
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Node:
    """An HTML element whose children are elements and text nodes. The caller populates the counts and densities."""

    chars = own_chars = link_chars = heading_chars = tags = link_tags = 0
    density = density_sum = 0.0
    weight = 1.0
    is_furniture = is_suspect = is_doubted = is_main = is_link = in_landmark = False
    has_title = has_prose = opens_with_heading = False
    # The outermost enclosing article (possibly this node), and the subtree's container with the highest density sum.
    article: Node | None = None
    best: Node | None = None

    def __init__(self, tag: str, parent: Node | None, classes: str = "") -> None:
        self.tag = tag
        self.parent = parent
        self.classes = classes
        self.children: list[Node | str] = []

    def is_like(self, other: Node) -> bool:
        """Return whether both elements have the same tag and classes."""
        return self.tag == other.tag and self.classes == other.classes

    def elements(self) -> list[Node]:
        """Return the child elements, excluding text nodes."""
        return [child for child in self.children if not isinstance(child, str)]

    def lineage(self) -> Iterator[Node]:
        """Yield this element and its ancestors, up to the body."""
        node = self
        while node:
            yield node
            node = node.parent

    def is_heading(self) -> bool:
        """Return whether this element is a heading or only wraps headings."""
        return 0 < self.chars == self.heading_chars

    def holds_paragraphs(self) -> bool:
        """Return whether any direct child is a non-empty paragraph or heading."""
        return any(
            child.chars and (child.tag == "p" or child.tag in HEADINGS)
            for child in self.elements()
        )


def parse(html: str) -> list[Node]:
    """Parse a page and return its elements in document order, starting with the body."""
    builder = _TreeBuilder()
    position = int(html.startswith("\ufeff"))
    while markup := _MARKUP.search(html, position):
        builder.add_text(html[position : markup.start()])
        is_end_tag, name, attributes = markup.groups()
        position = markup.end()
        if not name:
            continue
        tag = name.lower()
        is_self_closing = attributes.endswith(("'/", '"/', " /")) or attributes == "/"
        if not is_end_tag:
            builder.start(
                tag,
                {
                    key.lower(): value.strip("'\"")
                    for key, value in _ATTRIBUTE.findall(attributes)
                },
            )
        if is_end_tag or is_self_closing:
            builder.end(tag)
        elif tag in RAW_TEXT:
            position = _RAW_TEXT_END[tag].search(html, position).start()
    builder.add_text(html[position:])
    return builder.nodes


class _TreeBuilder:
    """Builds the element tree, indexing open element depths by tag so lookup cost is independent of nesting depth."""

    def __init__(self) -> None:
        self.nodes = [Node("body", None)]
        self._open = self.nodes[:]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in ("html", "head", "body"):
            return
        if self._depths["p"] and tag in BLOCKS and tag != "br":
            self._close({"p"}, {"table", "button"})
        if tag in IMPLIED_ENDS:
            self._close(*IMPLIED_ENDS[tag])
        node = Node(tag, self._open[-1], attributes.get("class", ""))
        _classify(
            node, attributes, in_prose=bool(self._depths["p"] or self._depths["pre"])
        )
        node.parent.children.append(node)
        self.nodes.append(node)
        if tag not in VOID:
            self._depths[tag].append(len(self._open))
            self._open.append(node)

    def end(self, tag: str) -> None:
        if self._depths[tag]:
            can_close_groups = (
                tag == self._open[-1].tag
                or tag in BLOCKS
                or tag in BOILERPLATE_TAGS
                or tag == "a"
            )
            self._close({tag}, () if can_close_groups else GROUPS)
        elif tag in BLOCKS:
            self._open[-1].children.append(" ")

    def add_text(self, text: str) -> None:
        if "&" in text:
            # Truncate numeric references: eight digits already exceed the Unicode range, and int() rejects thousands.
            text = unescape(_LONG_REFERENCE.sub(r"&#\1", text))
        if text:
            self._open[-1].children.append(text)
            self._open[-1].own_chars += len(text.strip())

    def _close(self, tags: Iterable[str], boundary_tags: Iterable[str]) -> None:
        if (depth := self._innermost(tags)) > self._innermost(boundary_tags):
            while len(self._open) > depth:
                self._depths[self._open.pop().tag].pop()

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            [self._depths[tag][-1] for tag in tags if self._depths[tag]], default=0
        )


def _classify(node: Node, attributes: dict[str, str], in_prose: bool) -> None:
    """Furniture is certain. A suspect is only named like furniture, or is a form or a page header."""
    tag, role, names = node.tag, attributes.get("role"), []
    is_article = (
        tag == "article"
        or role == "article"
        or attributes.get("itemprop") == "articleBody"
    )
    node.is_link = tag == "a" and "href" in attributes
    node.is_main = tag == "main" or role == "main"
    node.article = node.parent.article or (node if is_article else None)
    node.in_landmark = node.parent.in_landmark or node.is_main or is_article
    node.is_furniture = tag in BOILERPLATE_TAGS or node.parent.is_furniture
    if attributes:
        is_hidden = "hidden" in attributes or bool(
            _INVISIBLE.search(attributes.get("style", ""))
        )
        node.is_furniture |= role in BOILERPLATE_ROLES or is_hidden
        if not (in_prose or tag in HEADINGS or is_article or node.is_main):
            names = f"{node.classes} {attributes.get('id', '')}".split()
    if tag == "header" and not names:
        names = ["header"]
    node.is_suspect = tag == "form" or any(
        _is_boilerplate_name(name, node.in_landmark) for name in names
    )


@lru_cache(maxsize=1 << 12)
def _is_boilerplate_name(name: str, in_landmark: bool) -> bool:
    """Return whether a class or id indicates boilerplate.

    'comment-list' does. 'side-effects' does not: it contains a word unrelated to page structure, so it names a topic.
    """
    words = {word.lower() for word in _NAME_WORD.findall(name)}
    if (non_layout_words := words - LAYOUT_WORDS) == {"header"}:
        return not in_landmark and words.isdisjoint(ARTICLE_WORDS)
    return bool(non_layout_words) and non_layout_words <= BOILERPLATE_WORDS
