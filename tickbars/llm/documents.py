"""Column expressions shared by all document operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name).cast("string"), lit(""))


def unicode_text() -> Column:
    """Return tokenizer input: null becomes an empty string, and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(text_or_empty())


def row_key(*extra_cols: str) -> Column:
    """Build a fixed-width key for joining results back to rows, even with null or duplicate ids.

    Rows with the same id, text and ``extra_cols`` values share a key.
    """
    content_hash = xxhash64(text_or_empty(), *(xxhash64(name) for name in extra_cols))
    return struct(xxhash64(doc_id()).alias("id"), content_hash.alias("content")).alias(
        "row_key"
    )


def to_keyed_documents(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``row_key`` and the row nested in a ``document`` struct to avoid name collisions."""
    return docs.select(row_key(*extra_cols), struct("*").alias("document"))


def with_text(document: Column, text: Column, source_docs: DataFrame) -> Column:
    """Replace a document struct's text, updating ``n_chars`` if ``source_docs`` has that column."""
    updated = document.withField("text", text)
    if "n_chars" not in source_docs.columns:
        return updated
    return updated.withField("n_chars", length(text).cast("long"))
