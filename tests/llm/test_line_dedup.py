from hashlib import sha256

import pytest

from tests.llm import plain
from tests.llm.corpora import (
    to_multiset,
    frame,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tickbars.llm import queries
from tickbars.llm.line_dedup import dedup_lines

LINES = [
    (
        1,
        "All rights reserved\nown line one\nall rights reserved\nÉÉÉÉÉÉÉÉÉÉ\nnine char",
    ),
    (
        2,
        " \tALL RIGHTS RESERVED\r\néééééééééé\nnine char\n🙂🙂🙂🙂🙂🙂\nonly in two and three",
    ),
    (
        3,
        "only in two and three\n🙂🙂🙂🙂🙂🙂\n all rights reserved\nall rights reserved\n",
    ),
    (4, "all rights reserved"),
    (5, "twice in one text\ntwice in one text"),
]


def test_query_matches_brute_force(spark, data_dir, recorded):
    expected = [
        (*counts, sha256(text.encode()).hexdigest())
        for *counts, text in plain.remove_shared_lines(recorded)
    ]
    assert to_multiset(queries.shared_line_removal(spark, data_dir)) == to_multiset(
        expected
    )
    assert any(n_dropped for _, _, n_dropped, _ in expected)


@pytest.mark.parametrize("min_documents", [2, 3])
def test_edge_case_rows_and_hot_key(spark, min_documents):
    hot_key_rows = [
        (n, f"the same footer everywhere\nbut a line of {n}") for n in range(1000, 1300)
    ]
    rows = LINES + make_edge_case_rows() + hot_key_rows
    actual = dedup_lines(with_conflicting_columns(frame(spark, rows)), min_documents)
    assert to_multiset(
        actual.select("doc_id", "n_lines", "n_dropped", "document.text")
    ) == to_multiset(plain.remove_shared_lines(rows, min_documents))


def test_document_with_many_lines_takes_linear_time(spark):
    lines = [f"this is line number {n}" for n in range(100_000)]
    docs = frame(spark, [(1, "\n".join(lines[::2])), (2, "\n".join(lines))])
    second_doc = dedup_lines(docs).filter("doc_id = 2").first()
    assert second_doc.document.text == "\n".join(lines[1::2])


def test_empty_input(spark):
    assert dedup_lines(frame(spark, [])).collect() == []
