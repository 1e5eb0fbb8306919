"""Toxicity classifier tests. The insults and sentences about identity groups are synthetic."""

import zlib

import pytest
from pyspark.sql.functions import expr

from tests.llm.corpora import (
    to_multiset,
    frame,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tickbars.llm import queries
from tickbars.llm.toxicity import (
    TrainingConfig,
    build_counterfactual_pairs,
    fit_toxicity,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def scores(model, spark, texts):
    rows = model.score(frame(spark, list(enumerate(texts)))).collect()
    return [row.score for row in sorted(rows)]


def test_held_out_accuracy(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    scored = queries.toxicity_scores(spark, data_dir)
    rows = scored.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    confusion_matrix = to_multiset(
        (row.toxic, row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion_matrix[1, 1]
        >= 0.8 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0
    )
    assert confusion_matrix[0, 1] <= 0.03 * confusion_matrix[0, 0]


def test_held_out_labels_do_not_affect_scores(spark, data_dir, tmp_path):
    queries.read_table(spark, data_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    labels = queries.read_table(spark, data_dir, "labels").withColumn("toxic", flipped)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    original, relabeled = (
        queries.toxicity_scores(spark, str(path)) for path in (data_dir, tmp_path)
    )
    assert to_multiset(original) == to_multiset(relabeled)


def test_counterfactual_pairing_prevents_false_positives_on_neutral_mentions(spark):
    insults = ["vermin", "filth", "creeps", "morons"]
    examples = [
        *(
            (f"{generate_text(n, 9)}. Those deaf folk are {insults[n % 4]}.", 1)
            for n in range(60)
        ),
        *((f"{generate_text(n, 9)}. What {insults[n % 4]}!", 1) for n in range(60, 68)),
        *(
            (f"{generate_text(n, 9)}. Those folk are what they are.", 0)
            for n in range(100, 400)
        ),
    ]
    docs = frame(spark, [(n, text) for n, (text, _) in enumerate(examples)])
    labels = frame(
        spark, [(n, toxic) for n, (_, toxic) in enumerate(examples)], LABEL_SCHEMA
    )
    neutral_texts = [
        f"My aunt is {term}, and her friend is {term} too."
        for term in ("deaf", "young")
    ]
    eval_texts = [*neutral_texts, "The young are vermin.", "Deaf creeps!"]

    unpaired = scores(
        fit_toxicity(docs, labels, TrainingConfig(pairing=0)), spark, eval_texts
    )
    assert unpaired[0] > 0.5 > unpaired[1]
    paired = scores(fit_toxicity(docs, labels), spark, eval_texts)
    assert paired[0] == pytest.approx(paired[1], abs=0.01) and paired[0] < 0.1
    assert min(paired[2:]) > 0.5


def test_only_whole_identity_terms_are_swapped(spark):
    sentences = frame(
        spark, [("A Man, a woman and a manor.",), ("Nobody.",)], "sentence string"
    )
    actual = build_counterfactual_pairs(sentences, [("man", "woman")]).select("swapped")
    assert to_multiset(actual) == to_multiset(
        [("a woman, a woman and a manor.",), ("a man, a man and a manor.",)]
    )


def test_handles_edge_case_rows_and_labels(spark):
    toxic_rows = [(n, f"{generate_text(n, 20)} you Dimwit!") for n in range(20)]
    nontoxic_rows = [(n, f"{generate_text(n, 20)} you") for n in range(20, 99)]
    rows = [
        *toxic_rows,
        *nontoxic_rows,
        *make_edge_case_rows(),
        (300, generate_text(200, 40_000) + " dimwit" * 1000),
    ]
    labels = [(n, int(n < 20)) for n in range(204)] + [
        (0, 0),
        (None, 1),
        (50, None),
        (999, 1),
    ]
    docs = with_conflicting_columns(frame(spark, rows))
    predictions = (
        fit_toxicity(docs, frame(spark, labels, LABEL_SCHEMA)).score(docs).collect()
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    assert to_multiset(
        (row.doc_id, row.predicted) for row in predictions
    ) == to_multiset((doc_id, int("imwit" in (text or ""))) for doc_id, text in rows)


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(1, 1), (2, 1)]])
def test_empty_or_single_class_labels_yield_bias_only_model(spark, labels):
    docs = frame(spark, [(1, "one text"), (2, "another text")])
    model = fit_toxicity(docs, frame(spark, labels, LABEL_SCHEMA))
    assert not model.weights and (model.bias > 0) == any(toxic for _, toxic in labels)


def test_empty_input(spark):
    empty_df = frame(spark, [])
    assert (
        fit_toxicity(empty_df, frame(spark, [], LABEL_SCHEMA)).score(empty_df).collect()
        == []
    )
