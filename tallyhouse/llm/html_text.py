"""Main content extraction from web pages using composite text density (Sun, Song and Liao, SIGIR 2011).

An article has many characters per tag and few links; menus and link lists are the opposite. Each node gets a density
score from these features. A node's density sum is the total density of its children, and peaks at the element that
contains the article's paragraphs. The minimum density on the path from the body to that element is the page's
threshold. Other subtrees that meet it are included if they have the same tag and classes or a comparable density sum.

Only definite boilerplate, such as scripts, ``nav`` and hidden elements, is counted as tags without text. Density cannot
distinguish an article from a notice or comment written in prose, so elements with boilerplate-like names, and comment
threads that follow other prose, are down-weighted in the sums. They can still score highest, and the top-scoring
element is never removed. An article element is not selected for its markup alone, but is included in full if one of its
subtrees is selected by density.
"""

from __future__ import annotations

import math
from itertools import pairwise, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.documents import text_or_empty, unpack_doc_struct, pack_doc_struct
from tallyhouse.llm.html_tree import BLOCKS, CONTAINERS, GROUPS, HEADINGS, Node, parse
from tallyhouse.llm.tasks import repartition_small_input, ship_package

# Minimum fraction of the best density sum required to include another subtree that cannot be matched by class.
MIN_PART_SHARE = 0.5
# Weight of likely boilerplate or a comment thread relative to its parent. For a thread, it is split among the entries.
SUSPECT_WEIGHT = 0.25


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with ``text`` and ``n_chars``, row by row and without a shuffle.

    Character references are decoded, and whitespace and block boundaries are collapsed to single spaces. Null, empty
    and textless pages produce an empty string, and malformed markup is parsed on a best-effort basis. All rows are
    preserved, including duplicates, and empty input produces empty output. Each page is parsed in full by a single task
    regardless of length or nesting depth, in linear time and using at most about 100 times its size in memory.
    """
    ship_package(pages.sparkSession)

    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page.as_py().decode(errors="replace")) for page in html],
            pa.string(),
        )

    packed = repartition_small_input(pages).select(
        pack_doc_struct(blank="html"),
        text_or_empty("html").cast("binary").alias("html"),
    )
    extracted = packed.select("doc", extract("html").alias("text"))
    return unpack_doc_struct(
        extracted, text=F.col("text"), n_chars=F.length("text").cast("bigint")
    ).drop("html")


def extract_page_text(html: str) -> str:
    """Extract the main text from a single page."""
    nodes = build_density_tree(html)
    return (
        " ".join(_render_text(nodes[0], _select_content_roots(nodes)).split())
        if nodes[0].chars
        else ""
    )


def build_density_tree(html: str) -> list[Node]:
    """Return the page's elements, body first, annotated with their density, density sum and ``best`` container."""
    nodes = parse(html)
    _compute_subtree_stats(nodes)
    prose_seen = False
    for node in nodes[1:]:
        entry_count = _count_thread_entries(node) if prose_seen else 0
        node.weight = node.parent.weight * (
            SUSPECT_WEIGHT / max(entry_count, 1)
            if node.is_doubted or entry_count
            else 1
        )
        prose_seen |= node.tag == "p" and node.weight == 1 and node.chars > 0

    link_ratio = nodes[0].link_chars / max(nodes[0].chars, 1)
    for node in reversed([node for node in nodes if node.chars]):
        node.density = composite_density(
            node.chars, node.tags, node.link_chars, node.link_tags, link_ratio
        )
        if node.tag in CONTAINERS:
            if node.own_chars:
                node.density_sum += node.weight * composite_density(
                    node.own_chars, 0, 0, 0, link_ratio
                )
            if not node.best or node.density_sum >= node.best.density_sum:
                node.best = node
        if parent := node.parent:
            parent.density_sum += node.weight * node.density
            if node.best and (
                not parent.best or node.best.density_sum >= parent.best.density_sum
            ):
                parent.best = node.best
    return nodes


def compute_density_threshold(body: Node) -> float:
    """Return the minimum density on the path from the body to the container with the highest density sum."""
    return min(node.density for node in body.best.lineage())


def _compute_subtree_stats(nodes: list[Node]) -> None:
    """Aggregate subtree counts and flags bottom-up.

    A suspect node is flagged as likely boilerplate (``is_doubted``) unless it is structured like a section, with a
    heading followed by prose.
    """
    for node in reversed(nodes):
        node.chars += 0 if node.is_furniture else node.own_chars
        if node.chars:
            if node.is_link:
                node.link_chars = node.chars
            if node.tag in HEADINGS:
                node.heading_chars, node.opens_with_heading = node.chars, True
            node.has_title |= node.tag == "h1"
            node.has_prose |= node.tag == "p"
            node.is_doubted = node.is_suspect and not (
                node.opens_with_heading and node.has_prose
            )
        if parent := node.parent:
            parent.tags += node.tags + 1
            parent.link_tags += node.link_tags + node.is_link
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.heading_chars += node.heading_chars
            if node.chars and not node.is_doubted:
                parent.has_title |= node.has_title
                parent.has_prose |= node.has_prose
                parent.opens_with_heading = node.opens_with_heading


def _count_thread_entries(node: Node) -> int:
    """Return the number of entries if the node looks like a comment thread, otherwise 0.

    A thread is outside any article, and its entries have the same tag and classes and each start with a byline.
    """
    if node.tag not in GROUPS or node.article or node.has_title:
        return 0
    entries = [
        child
        for child in node.elements()
        if child.chars and child.tag not in HEADINGS and child.tag != "form"
    ]
    for entry in entries:
        byline, *rest = [child for child in entry.elements() if child.chars] or [entry]
        is_byline = byline.tag != "p" and byline.tag not in HEADINGS
        if not (
            is_byline
            and entry.is_like(entries[0])
            and any(child.tag in ("p", "div") for child in rest)
        ):
            return 0
    return len(entries) if len(entries) > 1 else 0


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, body_link_ratio: float
) -> float:
    """Compute characters per tag, scaled up when few characters and tags are links and down when most are."""
    tags = max(tags, 1)
    link_penalty = (
        chars / max(chars - link_chars, 1) * link_chars + body_link_ratio * chars
    )
    inverse_link_density = chars / max(link_chars, 1) * tags / max(link_tags, 1)
    return (
        chars
        / tags
        * math.log(inverse_link_density, math.log(max(link_penalty, 1) + math.e))
    )


def _select_content_roots(nodes: list[Node]) -> set[Node]:
    """Return the main content roots: the dense subtrees, each expanded to any enclosing article, plus intro nodes."""
    best = nodes[0].best
    content_roots = {
        subtree.article or subtree for subtree in _find_dense_subtrees(nodes[0])
    }
    first_root = next(node for node in nodes if node in content_roots)
    return content_roots.union(
        _find_intro_nodes(first_root), _find_intro_nodes(best.article or best)
    )


def _find_dense_subtrees(body: Node) -> set[Node]:
    """Find the subtree with the page's highest density sum and any other subtrees that belong to the same content."""
    best, path = body.best, list(body.best.lineage())
    threshold = compute_density_threshold(body)
    path_nodes = set(path)
    # Separate articles share CSS classes, so if the best subtree is in one, other subtrees must qualify by density sum.
    can_match_by_class = bool(best.classes) and not best.article
    subtrees, stack = {best}, [body]
    while stack:
        node = stack.pop()
        if node.best and node.density >= threshold and node is not best:
            has_high_score = node.density_sum >= MIN_PART_SHARE * best.density_sum
            is_content = (
                (has_high_score or can_match_by_class)
                if node.is_like(best)
                else has_high_score and node not in path_nodes
            )
            if is_content and node.holds_paragraphs():
                subtrees.add(node)
            stack.extend(
                child
                for child in node.elements()
                if child in path_nodes or _is_trusted(child)
            )
    # Short sections fall below the threshold. Include those next to the best subtree if they are paragraphs or have the
    # same tag and classes.
    for current, parent in pairwise(path):
        if current.article or current.is_main:
            break
        siblings = [
            node
            for node in _children_with_text(parent)
            if node is not current and not _is_mostly_links(node)
        ]
        if current.classes or current.tag == "section":
            subtrees.update(
                node
                for node in siblings
                if node.is_like(current) and node.holds_paragraphs()
            )
        if (
            parent.parent
            and not current.has_title
            and any(node.tag == "p" for node in siblings)
        ):
            subtrees.add(parent)
        elif siblings:
            break
    return subtrees


def _is_trusted(node: Node) -> bool:
    return not node.is_suspect and node.weight == node.parent.weight


def _find_intro_nodes(subtree: Node) -> list[Node]:
    """For a subtree with no title, return the preceding nodes from the title on, or else the headings just above it."""
    has_heading = any(map(Node.is_heading, _children_with_text(subtree)[:1]))
    while subtree.parent and (
        subtree.parent.chars == subtree.chars
        or not has_heading
        and not _preceding_siblings_with_text(subtree)
    ):
        subtree = subtree.parent
    if subtree.has_title or not subtree.parent:
        return []
    preceding = _preceding_siblings_with_text(subtree)
    if title_indices := [
        index for index, node in enumerate(preceding) if node.has_title
    ]:
        intro_nodes = preceding[title_indices[-1] :]
        if not any(map(_is_menu, intro_nodes)) and not (
            has_heading and _has_linked_title(intro_nodes[0])
        ):
            return intro_nodes
    return list(takewhile(Node.is_heading, reversed(preceding)))


def _children_with_text(node: Node) -> list[Node]:
    return [child for child in node.elements() if child.chars and not child.is_doubted]


def _preceding_siblings_with_text(node: Node) -> list[Node]:
    preceding = takewhile(lambda sibling: sibling is not node, node.parent.elements())
    return [
        sibling for sibling in preceding if sibling.chars and not sibling.is_doubted
    ]


def _has_linked_title(node: Node) -> bool:
    """Return whether the title in this subtree is a link, as in a teaser for another page."""
    while node.tag != "h1" and not node.is_link:
        node = next(child for child in node.elements() if child.has_title)
    return 0 < node.link_chars == node.chars


def _is_mostly_links(node: Node) -> bool:
    return 2 * node.link_chars >= node.chars


def _is_menu(node: Node) -> bool:
    """Return whether the node is a group of multiple links with no other text."""
    return node.tag in GROUPS and node.link_tags > 1 and node.link_chars == node.chars


def _render_text(body: Node, content_roots: set[Node]) -> str:
    """Render the content as text, skipping likely boilerplate and menus. Plain link lists within the text are kept."""
    fragments = []
    stack = [(body, False)]
    text_started = False
    path_nodes = set(body.best.lineage())
    while stack:
        node, in_content = stack.pop()
        if isinstance(node, str):
            fragments.append(node if in_content else " ")
            text_started = text_started or not fragments[-1].isspace()
            continue
        if node.tag in BLOCKS:
            fragments.append(" ")
            stack.append((" ", True))
        is_likely_boilerplate = node.is_doubted or (
            _is_menu(node) and (node.tag == "div" or not text_started)
        )
        if not node.is_furniture and (node in path_nodes or not is_likely_boilerplate):
            in_content = in_content or node in content_roots
            stack.extend((child, in_content) for child in reversed(node.children))
    return "".join(fragments)
