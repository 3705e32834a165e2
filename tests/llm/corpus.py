"""Small test corpora. All texts, sites and pages are synthetic."""

from __future__ import annotations

import random
from collections import Counter

DOCUMENTS = "doc_id bigint, text string, source string"
# Names that collide with the operators' intermediate columns.
CLASHING_COLUMNS = (
    "doc",
    "id",
    "text_hash",
    "host",
    "site",
    "count",
    "places",
    "hashes",
    "size",
    "rank",
    "_salt",
    "a.b",
)


def random_text(seed: int, num_words: int) -> str:
    """Generate a text of ``num_words`` random words, distinct for each seed."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzé"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def edge_case_documents() -> list[tuple]:
    """Return rows with nulls in each column, empty and long texts, shared passages, and duplicate rows, ids and texts."""
    passage = random_text(1, 70)
    rows = [
        (1, None, "a.example"),
        (2, "", None),
        (3, " \t\n\x0b\x0c\r", "a.example"),
        (4, "One", "b.example"),
        (5, "one TWO", "b.example"),
        (
            6,
            "ÉCOLE İstanbul ΟΔΟΣ e\u0301 non\xa0breaking \u2003 \x1c\x00 😀 漢字 it's ~ <|endoftext|> 12,5%",
            "b.example",
        ),
        (7, "école", "c.example"),
        (8, "École", "c.example"),
        (9, f"{random_text(2, 30)}\n{passage}\r\n{random_text(3, 30)}", "c.example"),
        (10, f"{passage}  {random_text(4, 5)}\t{passage}", "d.example"),
        (11, random_text(5, 60), "d.example"),
        (11, random_text(5, 60), "d.example"),
        (11, random_text(6, 60), "d.example"),
        (12, random_text(5, 60).upper().replace("É", "é"), "e.example"),
        (13, random_text(7, 30_000), "e.example"),
        (14, "spam " * 3000, "e.example"),
        (15, "spam " * 60, "e.example"),
        (16, "x" * 20_000, "f.example"),
        (None, random_text(8, 55), "f.example"),
        (None, f"{random_text(9, 10)} {passage}", None),
        (None, None, None),
        (-(2**63), random_text(10, 60), "f.example"),
        (2**62, random_text(10, 60), "f.example"),
    ]
    return rows + [
        (100 + i, random_text(11, 80), f"mirror{i % 3}.example") for i in range(40)
    ]


def with_clashing_columns(rows):
    """Add a column for each name in ``CLASHING_COLUMNS``, with that name as its value."""
    return rows.selectExpr("*", *(f"'{name}' AS `{name}`" for name in CLASHING_COLUMNS))


def keeps_clashing_columns(result) -> bool:
    """Return whether every row preserves the values added by ``with_clashing_columns``."""
    return all(
        row[name] == name for row in result.collect() for name in CLASHING_COLUMNS
    )


def bag(rows) -> Counter:
    """Return the rows of a DataFrame or iterable as a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def split_words(text: str | None) -> list[str]:
    """Split ``text`` into words on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]
