import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm import plain
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    to_multiset,
    frame,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.llm.test_packing import validate_sequence_lengths
from tickbars.llm import queries

STAGES = dict(corpus_pipeline.STAGES)


def one_per_group(rows):
    representatives = {
        root: row
        for row, (doc_id, _, component_id, root) in zip(
            rows, plain.simhash_groups(rows)
        )
        if doc_id == component_id
    }
    return list(representatives.values())


def without_lines(rows):
    return [(doc_id, text) for doc_id, _, _, text in plain.remove_shared_lines(rows)]


def without_passages(rows):
    deduped_texts = (
        data.decode(errors="ignore") for *_, data in plain.remove_shared_passages(rows)
    )
    return [
        (doc_id, text and deduped)
        for (doc_id, text), deduped in zip(rows, deduped_texts)
    ]


def passing_base_rules(rows):
    return [row for row in rows if not plain.compute_base_metrics(row[1])[-1]]


def make_documents_df(spark, rows):
    return with_conflicting_columns(frame(spark, rows)).withColumn(
        "lang", lit(None).cast("string")
    )


def test_pipeline_applies_stages_in_order(spark, data_dir, recorded):
    passing_ids = {
        row.doc_id
        for row in queries.quality_verdicts(spark, data_dir).collect()
        if row.kept
    }
    passing_rows = [row for row in recorded if row[0] in passing_ids]
    expected = without_passages(one_per_group(without_lines(passing_rows)))
    assert len(expected) <= len(passing_rows) < len(recorded)
    validate_sequence_lengths(
        corpus_pipeline.run(spark, data_dir).collect(), expected, 4096
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality_rules", passing_base_rules),
        ("line_dedup", without_lines),
        ("simhash_near_dedup", one_per_group),
        ("suffix_array_dedup", without_passages),
    ],
)
def test_stage_handles_edge_cases_and_preserves_columns(
    spark, data_dir, name, expected
):
    docs = make_documents_df(spark, make_edge_case_rows())
    result = STAGES[name](spark, docs, data_dir)
    assert result.dtypes == docs.dtypes
    rows = result.collect()
    assert to_multiset((row.doc_id, row.text) for row in rows) == to_multiset(
        expected(make_edge_case_rows())
    )
    for row in rows:
        assert row.n_chars == (None if row.text is None else len(row.text))
        assert [row[column] for column in CONFLICTING_COLUMNS] == CONFLICTING_COLUMNS


def test_packing_stage_handles_edge_cases(spark, data_dir):
    pieces = STAGES["best_fit_packing"](
        spark, make_documents_df(spark, make_edge_case_rows()), data_dir
    )
    validate_sequence_lengths(pieces.collect(), make_edge_case_rows(), 4096)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, data_dir, name):
    assert STAGES[name](spark, make_documents_df(spark, []), data_dir).collect() == []
