import math
import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import avg, col, lit

from tests.llm import plain
from tests.llm.corpora import (
    to_multiset,
    frame,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tickbars.llm import queries
from tickbars.llm.quality_rules import (
    POOLED_STRATUM,
    RiskControl,
    binomial_tail,
    calibrate,
    evaluate_quality,
    compute_quality_metrics,
)

BASE_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
EXTRA_METRICS = ("n_lines", "n_capitals", "n_letters", "n_doubled_words")
LABEL_SCHEMA = "doc_id long, quality int"


def with_symbols(text, interval):
    return " ".join(
        word + "#" * (n % interval == 0) for n, word in enumerate(text.split())
    )


@pytest.fixture(scope="module")
def three_strata(spark):
    """Build labeled documents in three strata, where symbols indicate low quality.

    10% of the high-quality code documents also contain symbols, and Latin has very few labels.
    """
    doc_specs = [
        *[("prose", 1, None)] * 1500,
        *[("prose", 0, 3)] * 400,
        *[("code", 1, None)] * 270,
        *[("code", 1, 3)] * 30,
        *[("code", 0, 1)] * 20,
        *[("latin", 1, None), ("latin", 0, 1)] * 5,
    ]
    docs = [
        (
            n,
            (
                with_symbols(generate_text(n, 60), interval)
                if interval
                else generate_text(n, 60)
            ),
            lang,
        )
        for n, (lang, _, interval) in enumerate(doc_specs)
    ]
    labels = [(n, quality) for n, (_, quality, _) in enumerate(doc_specs)]
    schema = "doc_id long, text string, lang string"
    return frame(spark, docs, schema), frame(spark, labels, LABEL_SCHEMA), doc_specs


def test_query_metrics_match_brute_force(spark, data_dir, recorded):
    actual = queries.quality_verdicts(spark, data_dir).select("doc_id", *BASE_METRICS)
    assert to_multiset(actual) == to_multiset(
        (doc_id, *plain.compute_base_metrics(text)) for doc_id, text in recorded
    )


def test_all_metrics_for_edge_case_texts_and_trailing_ngrams(spark):
    rng = random.Random(8)
    short_texts = (
        " ".join(rng.choices(["a", "aa"], [5, 1], k=n % 25)) for n in range(200)
    )
    rows = [*make_edge_case_rows(), *enumerate(short_texts, 1000)]
    docs = frame(spark, rows).withColumn("lang", lit("any"))
    expected = [
        (n, *plain.compute_base_metrics(text), *plain.compute_extra_metrics(text))
        for n, text in rows
    ]
    assert to_multiset(
        compute_quality_metrics(docs, RiskControl()).select(
            "doc_id", *BASE_METRICS, *EXTRA_METRICS
        )
    ) == to_multiset(expected)


def test_accuracy_on_held_out_documents(spark, data_root):
    docs, labels = (
        queries.read_table(spark, f"{data_root}/sf0.1", name)
        for name in ("documents", "labels")
    )
    verdicts = evaluate_quality(docs, labels.filter("doc_id % 2 = 0")).filter(
        "NOT base_failed"
    )
    holdout = verdicts.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    pass_rates = dict(
        holdout.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05


def test_edge_case_rows_and_labels(spark):
    phrase = "one two three four five six seven eight "
    rows = make_edge_case_rows() + [
        (1, phrase * 2),
        (2, f"{phrase}x {generate_text(0, 50)} {phrase}"),
        (3, "la " * 9),
        (4, "same\nsame\n \n \nsame \n<b>#1 & $2</b>"),
        (5, "la " * 100_000),
    ]
    docs = with_conflicting_columns(frame(spark, rows)).withColumn(
        "lang", lit(None).cast("string")
    )
    labels = frame(
        spark, [(201, 1), (201, 0), (None, 1), (203, None), (999, 0)], LABEL_SCHEMA
    )
    expected = [(doc_id, *plain.compute_base_metrics(text)) for doc_id, text in rows]
    actual = evaluate_quality(docs, labels).select("doc_id", *BASE_METRICS, "kept")
    assert to_multiset(actual) == to_multiset((*row, not row[-1]) for row in expected)


def test_empty_input(spark):
    docs = frame(spark, [], "doc_id long, text string, lang string")
    assert evaluate_quality(docs, frame(spark, [], LABEL_SCHEMA)).collect() == []


@pytest.mark.parametrize("pooled", [True, False])
def test_selects_strictest_safe_cutoff_per_stratum(three_strata, pooled):
    docs, labels, doc_specs = three_strata
    verdicts = evaluate_quality(
        docs, labels, RiskControl(pool_small_strata=pooled)
    ).collect()
    rejected = {("prose", 0, 3), ("code", 0, 1), *[("latin", 0, 1)] * pooled}
    assert {(doc_specs[row.doc_id], row.kept) for row in verdicts} == {
        (spec, spec not in rejected) for spec in doc_specs
    }
    assert all(("symbols" in row.failed_rules) != row.kept for row in verdicts)
    latin_strata = {
        row.certified_for for row in verdicts if doc_specs[row.doc_id][0] == "latin"
    }
    assert latin_strata == {POOLED_STRATUM if pooled else None}


def test_calibration_splits_significance_level_across_strata(three_strata):
    docs, labels, _ = three_strata
    calibrations = calibrate(
        compute_quality_metrics(docs, RiskControl()), labels, RiskControl()
    ).collect()
    cutoffs = {row.stratum: row.cutoffs.symbols for row in calibrations}
    assert cutoffs['{"lang":"prose"}'] < 1 / 3 < cutoffs['{"lang":"code"}']
    assert len(calibrations) == 3 and all(
        row.p_value <= 0.05 / 4 for row in calibrations
    )


def test_binomial_tail_matches_exact_probability(spark):
    cases = [(0, 1), (0, 200), (3, 200), (7, 7), (40, 1000), (130, 5000)]
    actual = frame(spark, cases, "k long, n long").withColumn(
        "tail", binomial_tail(col("k"), col("n"), 0.03)
    )
    for k, n, tail in actual.collect():
        numerator = sum(math.comb(n, i) * 3**i * 97 ** (n - i) for i in range(k + 1))
        assert tail == pytest.approx(float(Fraction(numerator, 100**n)), rel=1e-9)
