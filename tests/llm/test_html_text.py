"""Tests for HTML main text extraction. All pages are synthetic."""

import html
import math
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.html_text import (
    composite_density,
    extract_main_text,
    extract_page_text,
    compute_density_threshold,
    build_density_tree,
)
from tallyhouse.llm.html_tree import BOILERPLATE_WORDS
from tests.llm.corpus import (
    bag,
    keeps_clashing_columns,
    random_text,
    with_clashing_columns,
)

A = random_text(1, 90)
B = random_text(2, 40)
C = random_text(3, 6)
NOISE = random_text(4, 25)
LINKS = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in random_text(5, 12).split()
)
MENU = f"<div><ul>{LINKS}</ul></div>"
BODY = f"<p>{A}</p><p>{B}</p><p>{C}</p>"
COMMENTS = "".join(
    f"<div><b>reader</b><p>{random_text(seed, 120)}</p></div>" for seed in range(10, 14)
)
TEASER = f"<article><h1>Next</h1><p>{NOISE}</p></article>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article><header><h1>Title</h1></header>{BODY}"
    f"<footer>{NOISE}</footer></article><aside><p>{NOISE}</p></aside></main><footer>{NOISE}</footer>",
    "bare divs": f"{MENU}<div>{NOISE}</div><div><h1>Title</h1>{BODY}</div>{MENU}<div>{C} <a href=/>home</a></div>",
    "title outside": f"{MENU}<div><h1>Title</h1><div>{BODY}</div></div>{MENU}",
    "title in a wrapper": f"{MENU}<div><div class=t><h1>Title</h1></div><div class=b>{BODY}</div></div>{MENU}",
    "table": f"<table><tr><td>{MENU}<td><h2>Title</h2>{BODY}<td>{MENU}</table>",
    "long comments": f'<div class=post><h1>Title</h1>{BODY}</div><div id="readerComments">{COMMENTS}</div>',
    "comments inside": f'<article><h1>Title</h1>{BODY}<section class="comment-list">{COMMENTS}</section></article>',
    "parts": f'{MENU}<div><div class=x><h1>Title</h1><p>{A}</p></div><div class="ad-slot">{NOISE}</div>'
    f"<div class=x><p>{B}</p></div><div class=x><p>{C}</p></div></div>",
    "sections": f"<article><h1>Title</h1><section><p>{A}<p>{B}</section><section><p>{C}</section></article>",
    "wrapped in a form": f'<form><div class="with-sidebar">{MENU}<div><h1>Title</h1>{BODY}</div></div></form>',
    "furniture inside": f"<article><h1>Title</h1><p>{A}</p><form><label>{NOISE}</label><input></form><p>{B}</p>{MENU}"
    f'<p hidden>{NOISE}</p><script>"</p>"</script><style>p {{}}</style><!-- {NOISE} --><p>{C}</article>',
    "teasers": f"<div><h1>Title</h1>{BODY}</div><div>{f'<article><a href=/>{NOISE}</a></article>' * 3}</div>",
    "line breaks": f"{MENU}<div>Title<br>{A}<br><br>{B}<br>{C}</div>",
    "unclosed": f"<title>Page</title><nav>{MENU}</nav><article><h1>Title</h1><p><b>{A}<br><p>{B}<p><i>{C}",
    "meaningless classes": f"<div class=c1>{MENU}</div><div class=c2><p>{NOISE}</p></div>"
    f"<div class=c3><h1>Title</h1>{BODY}</div><div class=c4><h3>More</h3>{MENU}</div><div class=c5><p>{NOISE}",
    "bare notices": f"<div><p>{NOISE}</p></div><div><h1>Title</h1>{BODY}</div><div><h3>More</h3>{MENU}</div><p>{NOISE}",
    "bare comments": f"{MENU}<div><div><h1>Title</h1>{BODY}</div><div><h3>Readers</h3>{COMMENTS}</div></div>",
    "lead": f"{MENU}<div><h1>Title</h1><div class=lead>{A}</div><div class=text><p>{B}<p>{C}</div></div>",
    "site name as title": f"<div class=banner><h1>Site</h1></div><div class=post><h2>Title</h2>{BODY}</div>",
    "article header": f'<div><header class="entry-header"><h1>Title</h1></header><div>{BODY}</div></div>{MENU}',
    "named words": f"<h1 id=comments>Title</h1><p>{A}</p><pre><span class=comment>{B}</span></pre><p>{C}</p>",
    "fragment": f"<h1>Title</h1>{BODY}",
    "list and quote": f"{MENU}<div><h1>Title</h1><p>{A}</p><blockquote><p>{B}</p></blockquote><ul><li>{C}</ul></div>",
    "titled teaser before": f"{MENU}{TEASER}<div><h1>Title</h1>{BODY}</div>",
    "titled teaser after": f"{MENU}<div><h2>Title</h2>{BODY}</div>{TEASER}",
    "teaser in main": f"{MENU}<main>{TEASER}</main><div><h1>Title</h1>{BODY}</div>",
    "body outside the article": f"{MENU}<article><h1>Title</h1></article><div>{BODY}</div>{MENU}",
    "only the lead in the article": f"{MENU}<article><h1>Title</h1><p>{A}</p></article><div><p>{B}<p>{C}</div>{MENU}",
    "body in another wrapper": f"<div><article><h1>Title</h1></article></div><div><div>{BODY}</div>{MENU}</div>",
    "linked teaser": f"<article><h1><a href=/>Next</a></h1><p>{NOISE}</p></article><div><h2>Title</h2>{BODY}</div>",
    "teaser of the same class": f"{MENU}<article class=post><h1>Title</h1>{BODY}</article>"
    f"<article class=post><h2>Next</h2><p>{NOISE}</p></article>{MENU}",
    "teaser with the same parts": f"{MENU}<article><h1>Title</h1><div class=text>{BODY}</div></article>"
    f"<article><h2>Next</h2><div class=text><p>{NOISE}</p></div></article>{MENU}",
    "notice beside main": f"<div><main><h2>Title</h2>{BODY}</main><p>{NOISE}</p></div>",
    "topical class": f'<main><article class="post category-social-media"><h2>Title</h2>{BODY}</article></main>',
    "topical tag": f'<main><h1>Title</h1><article class="post tag-cookies">{BODY}</article></main>',
    "page builder": f'<main><h1>Title</h1><div class="builder-widget-container">{BODY}</div></main>',
    "body named like furniture": f"{MENU}<main><h1>Title</h1><div class=widget>{BODY}</div></main>",
    "topical sections": f"<article><h1>Title</h1><p>{A}</p><section id=side-effects><p>{B}</p></section>"
    f"<section id=related-work><p>{C}</p></section></article>",
    "section named like furniture": f"<div><h1>Title</h1><p>{A}<section id=cookies><h2>{B}</h2><p>{C}</section></div>",
    "form without a title": f"<form>{MENU}<div><h2>Title</h2>{BODY}</div>{MENU}</form>",
    "sidebar in prose": f"<div><h1>Title</h1>{BODY}</div><div class=sidebar><h3>About</h3><p>{random_text(7, 100)}</div>",
    "one comment longer than the article": f"<div><h1>Title</h1>{BODY}</div>"
    f"<div id=comments><h2>Comments</h2><div class=comment><p>{random_text(8, 400)}</div></div>",
    "very many bare comments": f"{MENU}<div><h1>Title</h1>{BODY}</div><div><h3>Readers</h3>{COMMENTS * 50}</div>",
    "list as a menu": f"<ul>{LINKS}</ul><h1>Title</h1>{BODY}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_page_text(LAYOUTS[layout]) == f"Title {A} {B} {C}"


@pytest.mark.parametrize("tag", ["div", "section", "article"])
def test_ignores_boilerplate_words_in_article_class_or_id(tag):
    for word in BOILERPLATE_WORDS:
        for attribute in (f'class="post {word}"', f"id={word}", f"class=about-{word}"):
            page = f"{MENU}<div>{NOISE}</div><{tag} {attribute}><h2>Title</h2>{BODY}</{tag}>{MENU}<div><p>{NOISE}</div>"
            assert extract_page_text(page) == f"Title {A} {B} {C}"


@pytest.mark.parametrize("question", ["Why?", f"{random_text(9, 30)}?"])
def test_keeps_faq_entries_regardless_of_question_length(question):
    entries = f"<div class=faq><b>{question}</b><p>{A}</p></div>" * 2
    page = f"{MENU}<div><h1>Title</h1><p>{B}</p><div>{entries}</div></div>"
    assert extract_page_text(page) == f"Title {B} {question} {A} {question} {A}"


def test_keeps_source_links_inside_article():
    sources = "<ul><li><a href=/1>First study</a><li><a href=/2>Second</a></ul>"
    assert (
        extract_page_text(f"{MENU}<article><h1>Title</h1>{BODY}{sources}")
        == f"Title {A} {B} {C} First study Second"
    )


@pytest.mark.parametrize("depth", [30, 300, 30_000])
def test_extraction_is_independent_of_nesting_depth(depth):
    assert (
        extract_page_text("<div>" * depth + LAYOUTS["comments inside"])
        == f"Title {A} {B} {C}"
    )


def reference_counts(element):
    """Count the characters, tags, link characters and link tags under a ``(tag, children)`` element."""
    chars = tags = link_chars = link_tags = 0
    for child in element[1]:
        counts = (
            (len(child), -1, 0, 0)
            if isinstance(child, str)
            else reference_counts(child)
        )
        chars = chars + counts[0]
        tags = tags + counts[1] + 1
        link_chars = link_chars + counts[2]
        link_tags += counts[3] + (child[0] == "a")
    return chars, tags, chars if element[0] == "a" else link_chars, link_tags


def reference_density(element, link_ratio):
    chars, tags, link_chars, link_tags = reference_counts(element)
    base = math.log(
        max(1, chars / (chars - link_chars or 1) * link_chars + link_ratio * chars)
        + math.e
    )
    return (
        chars
        / (tags or 1)
        * math.log(chars / (link_chars or 1) * (tags or 1) / (link_tags or 1), base)
    )


def reference_density_metrics(element, link_ratio, min_density=math.inf):
    """Yield each element's tag, density, density sum and minimum density on its path from body, in document order."""
    density = reference_density(element, link_ratio)
    children = [child for child in element[1] if not isinstance(child, str)]
    yield element[0], density, sum(
        reference_density(child, link_ratio) for child in children
    ), min(min_density, density)
    for child in children:
        yield from reference_density_metrics(
            child, link_ratio, min(min_density, density)
        )


def markup(element):
    if isinstance(element, str):
        return element
    return f"<{element[0]} href=x>{''.join(map(markup, element[1]))}</{element[0]}>"


texts = st.integers(1, 400).map("x".__mul__)
inline_content = st.lists(
    texts | st.tuples(st.sampled_from("ab"), st.tuples(texts)), min_size=1, max_size=4
)
paragraphs = st.tuples(st.sampled_from(["p", "h2"]), inline_content)
nested_divs = st.recursive(
    paragraphs,
    lambda inner: st.builds(
        lambda first, rest: ("div", [first, *rest]),
        paragraphs,
        st.lists(inner, max_size=4),
    ),
)


@settings(max_examples=200, deadline=None)
@given(st.lists(nested_divs, min_size=1, max_size=4))
def test_densities_best_node_and_threshold_match_reference(children):
    chars, _, link_chars, _ = reference_counts(body := ("body", children))
    tags, densities, sums, thresholds = zip(
        *reference_density_metrics(body, link_chars / chars)
    )
    nodes = build_density_tree(markup(body))
    assert [node.density for node in nodes] == pytest.approx(densities)
    assert [node.density_sum for node in nodes] == pytest.approx(sums)
    best_index = nodes.index(nodes[0].best)
    assert sums[best_index] == pytest.approx(
        max(total for tag, total in zip(tags, sums) if tag in ("body", "div"))
    )
    assert compute_density_threshold(nodes[0]) == pytest.approx(thresholds[best_index])


def test_keeps_dense_sibling_of_densest_article():
    sibling_text = random_text(6, 80)
    page = f"{MENU}<article><h1>Title</h1>{BODY}</article><div><p>{sibling_text}</p><p>{C}</p></div>{MENU}<div><p>{NOISE}"
    assert extract_page_text(page) == f"Title {A} {B} {C} {sibling_text} {C}"


def test_normalizes_entities_whitespace_and_inline_markup():
    page = "<article><p> caf&eacute;\n\t&amp;amp;&#33; un<b>bro</b>ken <a href=/>link</a></p><p>a &lt; b</p></article>"
    assert extract_page_text(page) == "café &amp;! unbroken link a < b"


def test_table_is_not_classified_as_comment_thread():
    table = "<table><tr><td>a<td>b<tr><td>c<td>d</table>"
    assert (
        extract_page_text(f"{MENU}<div><h1>Title</h1><p>{A}</p>{table}</div>")
        == f"Title {A} a b c d"
    )


def test_links_lower_the_density():
    assert (
        composite_density(400, 4, 0, 0, 0.2)
        > composite_density(400, 4, 100, 1, 0.2)
        > 0
    )
    assert composite_density(400, 4, 400, 4, 0.2) == 0


def test_handles_deeply_nested_and_long_pages():
    assert extract_page_text("<div>" * 20_000 + A) == A
    assert extract_page_text(f"<article>{f'<p><b>{C}' * 20_000}") == " ".join(
        [C] * 20_000
    )


@pytest.mark.parametrize("opening", ["<a ", "<!--", "<b x='", "<![", "<script>"])
def test_parses_unclosed_markup_in_linear_time(opening):
    assert extract_page_text(f"<p>{C}</p>" + opening * 200_000) == C


def test_handles_quoted_brackets_and_oversized_character_references():
    assert (
        extract_page_text(
            f"<P title='a>b'>x &#{'9' * 5000}; &#{'0' * 5000}65;<BR/>y < z"
        )
        == "x \ufffd A y < z"
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            re.findall("<[^>]*>", "".join(LAYOUTS.values()))
            + ["x y", "<", "<![", "&#", "<!--"]
        )
    )
)
def test_arbitrary_markup_yields_normalized_text(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_sample_pages_match_reference(spark, sample_dir):
    def build_expected_row(page):
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        return page["page_id"], page["url"], text, len(text)

    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    assert bag(queries.page_texts(spark, sample_dir)) == bag(
        map(build_expected_row, pages)
    )


def test_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "😀 plain"),
        (3, "<nav>x</nav>"),
        (3, "<nav>x</nav>"),
    ]
    pages_df = with_clashing_columns(
        spark.createDataFrame(rows, "page_id bigint, html string")
    )
    extracted_df = extract_main_text(pages_df.selectExpr("*", "1 AS text"))
    expected = [(1, "", 0), (2, "", 0), (None, "😀 plain", 7), (3, "", 0), (3, "", 0)]
    assert bag(extracted_df.select("page_id", "text", "n_chars")) == bag(
        expected
    ) and keeps_clashing_columns(extracted_df)
    assert extract_main_text(pages_df.filter("page_id = 9")).collect() == []
