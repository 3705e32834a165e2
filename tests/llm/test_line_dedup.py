import random
from collections import defaultdict

import pytest

from tallyhouse.llm.line_dedup import remove_boilerplate
from tests.llm.corpus import (
    DOCUMENTS,
    bag,
    keeps_clashing_columns,
    with_clashing_columns,
)


def test_removes_only_lines_reaching_min_sites(spark, as_if_large):
    rows = [
        (i, f"Menu\nown {i}\n\n Legal \r", f"site{i % 3}.example") for i in range(60)
    ]
    rows += [
        (100 + i, "one site\nLegal", f"http://WWW.solo.example/{i}") for i in range(20)
    ]
    edge_cases = [
        (None, "Menu\nMenu\nx", None),
        (7, "Legal", None),
        (7, "Legal", None),
        (8, None, "a"),
        (9, "", "b"),
    ]
    cleaned_df = remove_boilerplate(
        spark.createDataFrame(rows + edge_cases, DOCUMENTS), min_sites=3
    ).drop("source")
    assert bag(cleaned_df) == bag(
        [(i, f"own {i}\n", 4, 2) for i in range(60)]
        + [(100 + i, "one site", 2, 1) for i in range(20)]
        + [
            (None, "x", 3, 2),
            (7, "", 1, 1),
            (7, "", 1, 1),
            (8, None, 0, 0),
            (9, "", 0, 0),
        ]
    )


def test_keep_originals_preserves_first_copy_of_mirrored_article(spark, as_if_large):
    article = "The first paragraph of the article\nAnd the second"
    rows = [
        (1, "Menu\nA page with words of its own", "a"),
        (2, f"Menu\n{article}", "b"),
        (3, f"{article}\nPS", "c"),
    ]
    rows += [(4, f"Menu\n{article}", "d"), (None, article, "e"), (5, None, "e")]
    cleaned_df = remove_boilerplate(
        spark.createDataFrame(rows, DOCUMENTS), min_sites=3, keep_originals=True
    )
    assert bag(cleaned_df.select("doc_id", "text", "n_removed_lines")) == bag(
        [
            (1, "A page with words of its own", 1),
            (2, article, 1),
            (3, "PS", 2),
            (4, "", 3),
            (None, "", 2),
            (5, None, 0),
        ]
    )


def test_corrects_low_precision_sketch_near_threshold(spark):
    site_counts = [5, *range(190, 211), 1500]
    rows = [
        (site, "\n".join(f"on {n}" for n in site_counts if site < n), f"s{site}")
        for site in range(1500)
    ]
    cleaned_df = remove_boilerplate(
        spark.createDataFrame(rows, DOCUMENTS), min_sites=200, sketch_bits=6
    )
    assert cleaned_df.filter("doc_id = 0").first().text.split("\n") == [
        f"on {n}" for n in site_counts if n < 200
    ]


def test_handles_document_with_many_lines(spark):
    rows = [(0, "shared\nown\n" * 100_000, "a"), (1, "shared", "b")]
    cleaned_df = remove_boilerplate(spark.createDataFrame(rows, DOCUMENTS), min_sites=2)
    assert cleaned_df.filter("doc_id = 0").first().text == "own\n" * 100_000


def test_documents_without_boilerplate_are_unchanged(odd_docs, odd_rows):
    cleaned_df = remove_boilerplate(with_clashing_columns(odd_docs))
    assert bag(cleaned_df.select("doc_id", "text", "source")) == bag(
        odd_rows
    ) and keeps_clashing_columns(cleaned_df)


def test_empty_input(no_docs):
    assert remove_boilerplate(no_docs).collect() == []


@pytest.mark.parametrize(("min_sites", "sketch_bits"), [(4, 12), (60, 7)])
def test_random_corpus_matches_exact_site_counts(spark, min_sites, sketch_bits):
    rng = random.Random(min_sites)
    rows = []
    sites_by_line = defaultdict(set)
    for doc_id in range(600):
        lines = [
            rng.choice(["{}", " {}\r", "", "{}."]).format(int(rng.paretovariate(0.6)))
            for _ in range(12)
        ]
        rows.append(
            (
                doc_id,
                "\n".join(lines),
                rng.choice([None, "hot", f"site{rng.randrange(300)}"]),
            )
        )
        for line in filter(None, map(str.strip, lines)):
            sites_by_line[line] |= {rows[-1][2]} - {None}

    def build_expected_row(doc_id, text, source):
        kept_lines = [
            line
            for line in text.split("\n")
            if len(sites_by_line[line.strip()]) < min_sites
        ]
        return doc_id, "\n".join(kept_lines), source, 12, 12 - len(kept_lines)

    cleaned_df = remove_boilerplate(
        spark.createDataFrame(rows, DOCUMENTS), min_sites, sketch_bits
    )
    assert (
        bag(cleaned_df) == bag(build_expected_row(*row) for row in rows)
        and max(map(len, sites_by_line.values())) > min_sites
    )
