"""Document helpers shared by the operators: word splitting, host extraction, ordering and row keys.

A document table has ``doc_id`` and ``text`` columns, plus ``source`` for some operators. Any value may be null, and ids
and entire rows may be duplicated. Operators that return documents pack the input row into a struct during processing,
so extra columns pass through without name collisions; only a column named like a result column is replaced.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
NULL_ID_SENTINEL = 2**63 - 1
ROW_KEY = ("id", "text_hash")


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def extract_words(text: Column) -> Column:
    """Extract the words of ``text``, delimited by ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def lines(text: Column) -> Column:
    """Split ``text`` on line feeds, keeping empty lines."""
    return F.split(text, "\n")


def extract_host(source: Column) -> Column:
    """Extract the lowercase host from a URL or bare hostname, without ``www.``; null if there is none."""
    host = F.regexp_extract(
        F.lower(F.trim(source)),
        r"^(?:[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?)?(?:www\.)?([^/?#:]*)",
        1,
    )
    return F.nullif(host, F.lit(""))


def row_key() -> list[Column]:
    """Return the non-null ``ROW_KEY`` columns, which identify a row by its id and text. Null ids sort last."""
    return [
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID_SENTINEL)).alias("id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def pack_doc_struct(blank: str | None = None) -> Column:
    """Pack all input columns into the ``doc`` struct. Use ``blank`` to clear a large column that will be replaced."""
    row = F.struct("*")
    return (row.withField(blank, F.lit("")) if blank else row).alias("doc")


def unpack_doc_struct(df: DataFrame, **results: Column) -> DataFrame:
    """Unpack ``doc`` into columns. Each of ``results`` replaces the column of the same name or is appended."""
    fields = df.schema["doc"].dataType.names
    doc_columns = [
        results.pop(name.lower(), F.col("doc").getField(name)).alias(name)
        for name in fields
    ]
    return df.select(
        *doc_columns, *(column.alias(name) for name, column in results.items())
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it inside an array function."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def apply_text_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Replace ``text`` with the output of ``operator``, adding no columns. Recomputes ``n_chars`` if present."""
    columns = {name.lower() for name in docs.columns}
    transformed = operator(
        docs.select(
            pack_doc_struct(blank="text"),
            *sorted(columns & {"doc_id", "source", "text"}),
        )
    )
    results = {"text": F.col("text")}
    if "n_chars" in columns:
        results["n_chars"] = F.length("text").cast(
            docs.select("n_chars").schema[0].dataType
        )
    return unpack_doc_struct(transformed, **results)


def filter_by_min_words(docs: DataFrame, min_words: int) -> DataFrame:
    """Keep rows whose text has at least ``min_words`` words. Scanning stops once the minimum is reached."""
    pattern = rf"^(?:\s*+\S++){{{min_words}}}"
    # Avoid predicate pushdown: Spark would push a plain filter below the step that computes the text, running it twice.
    return docs.select(
        F.inline(
            F.filter(F.array(F.struct("*")), lambda doc: doc["text"].rlike(pattern))
        )
    )
