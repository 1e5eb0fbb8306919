"""Removing lines that several documents share, such as menus and notices, with built-ins only.

Lines are counted by a 128-bit hash, so their text is never shuffled. A document learns the
positions of the lines that it loses, and is put together again from its own text.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from tickbars.llm.documents import (
    WHITE_SPACE,
    doc_id,
    to_keyed_documents,
    row_key,
    text_or_empty,
    with_text,
)
from tickbars.llm.salting import SaltedGroups
from tickbars.workspace import checkpoint

_LINE_HASH_COLUMNS = ["hash_high", "hash_low"]


def dedup_lines(
    docs: DataFrame, min_documents: int = 2, min_length: int = 10
) -> DataFrame:
    """Per row: ``doc_id``, ``n_lines``, ``n_dropped`` and ``document``, the row without the lines.

    A line's key is the line without ASCII white space at its ends, and with A to Z in lower case.
    A key of at least ``min_length`` characters that occurs under at least ``min_documents`` ids
    loses all its lines, except under the least of those ids. Texts of any length count in full.

    A null or empty text is one empty line, and stays as it is. Rows with the same id count as one
    document, and each gets its own result. A row without an id is left alone and counts for no
    other. No rows give no rows.
    """
    dropped = _find_positions_to_drop(docs, min_documents, min_length)
    rows = (
        to_keyed_documents(docs)
        .join(dropped, "row_key", "left")
        .withColumn("lines", split(text_or_empty("document.text"), "\n"))
    )
    document = col("document")
    lines = col("lines")
    positions = col("positions")
    staying = array_except(sequence(lit(0), size(lines) - 1), positions)
    kept_text = array_join(transform(staying, lambda position: lines[position]), "\n")
    shortened = with_text(document, col("kept_text"), docs)
    return rows.withColumn("kept_text", when(positions.isNotNull(), kept_text)).select(
        document["doc_id"].cast("long").alias("doc_id"),
        size(lines).cast("long").alias("n_lines"),
        coalesce(array_size(positions), lit(0)).cast("long").alias("n_dropped"),
        when(positions.isNull(), document).otherwise(shortened).alias("document"),
    )


def _find_positions_to_drop(
    docs: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """``row_key`` and the ``positions`` of the lines to drop, for the rows that have any."""
    owner = col("doc_id")
    occurrences = checkpoint(
        docs.filter(owner.isNotNull())
        .select(doc_id(), row_key(), text_or_empty().alias("text"))
        .select(
            owner, "row_key", posexplode(split("text", "\n")).alias("position", "line")
        )
        .withColumn("line", btrim("line", lit(WHITE_SPACE)))
        .filter(length("line") >= min_length)
        .withColumn("key", _lower_ascii(col("line")))
        .withColumns({half: xxhash64(lit(half), "key") for half in _LINE_HASH_COLUMNS})
        .drop("line", "key")
    )
    counts = occurrences.groupBy(*_LINE_HASH_COLUMNS).agg(
        count_distinct(owner).alias("n_documents"),
        F.min(owner).alias("first_id"),
        count("*").alias("n_rows"),
    )
    return (
        SaltedGroups.of(
            counts.filter(col("n_documents") >= min_documents), _LINE_HASH_COLUMNS
        )
        .join_to(occurrences, ["row_key", "position"])
        .filter(owner != col("first_id"))
        .groupBy("row_key")
        .agg(collect_set("position").alias("positions"))
    )


def _lower_ascii(line: Column) -> Column:
    """``lower`` would change other letters too, but is much faster where there are none."""
    return when(octet_length(line) == length(line), lower(line)).otherwise(
        translate(line, string.ascii_uppercase, string.ascii_lowercase)
    )
