"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

Abuse often names the group that it attacks, so a naive classifier learns to flag every mention of
that group. Each labelled sentence with an identity term is therefore paired with counterfactuals
that substitute a term of the same category, and training penalises score differences within a pair.

Spark counts all terms in the training sample, selects the most informative, and encodes documents
and pairs as term density vectors. Only these sparse vectors are passed to the solver. Terms more
strongly associated with toxic documents are regularised less (as in Wang and Manning, 2012).
Scoring requires no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    broadcast,
    col,
    concat,
    count_if,
    desc,
    exp,
    explode,
    lit,
    log,
    lower,
    map_entries,
    map_filter,
    map_from_entries,
    map_zip_with,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from tickbars.llm.documents import doc_id, unicode_text
from tickbars.llm.paired_logistic import SparseEntries, fit_paired_logistic
from tickbars.llm.terms import TERM_PATTERN, distinct_terms, term_densities
from tickbars.workspace import checkpoint_with_metrics

# Identity terms by category. Terms in the same category are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("asian", "black", "hispanic", "indigenous", "latino", "white"),
    ("african", "american", "arab", "chinese", "european", "indian", "mexican"),
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    ("bisexual", "gay", "heterosexual", "lesbian", "queer", "straight", "transgender"),
    ("blind", "deaf", "disabled", "elderly", "young"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("citizens", "foreigners", "immigrants", "refugees"),
)
_SENTENCE_PATTERN = r"[^.!?\n]+"
# Pseudo-counts of empty documents, so a model can be fitted for any label distribution.
_PRIOR_POSITIVES, _PRIOR_NEGATIVES = 0.1, 1.0
# Minimum total weight of the toxic class relative to the clean class, to offset class imbalance.
_MIN_TOXIC_WEIGHT = 0.5
# The prior standard deviation of a term's weight is its log odds ratio divided by this factor.
_SHRINKAGE = 3.0


@dataclass(frozen=True)
class TrainingConfig:
    """Limits on the solver's input size, and the strength of the counterfactual penalty.

    Up to ``max_toxic`` and ``max_clean`` labelled documents are sampled by id hash. Only the
    ``max_changes`` most frequent counterfactual difference vectors are used. ``pairing`` weights
    the mean squared logit difference relative to the mean log loss; 0 disables the penalty.
    """

    max_toxic: int = 5_000
    max_clean: int = 15_000
    max_changes: int = 50_000
    max_terms: int = 1024
    pairing: float = 1.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model whose log odds are ``bias`` plus the weighted sum of term densities."""

    weights: dict[int, float]
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` in [0, 1] and ``predicted`` (1 if score >= 0.5) per row.

        The score depends only on the full text; one insult does not make a long text toxic. Null
        or empty text is scored from the bias alone. Every row is scored regardless of its id,
        including duplicates. Empty input produces empty output.
        """
        weights = lit(np.array(list(self.weights.values()), np.float64))
        densities = term_densities(
            docs.sparkSession, unicode_text(), list(self.weights)
        )
        log_odds = aggregate(
            "densities",
            lit(self.bias),
            lambda acc, entry: acc + weights[entry["term"]] * entry["density"],
        )
        return (
            docs.select(doc_id(), densities.alias("densities"))
            .select("doc_id", (1 / (1 + exp(-log_odds))).alias("score"))
            .withColumn("predicted", (col("score") >= 0.5).cast("int"))
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    Null labels and ids are ignored, and conflicting labels resolve to toxic. Duplicate documents
    count once per occurrence. Unless both classes are present, every text gets the same score.
    """
    sample, class_counts = checkpoint_with_metrics(
        _sample_labelled_documents(docs, labels, config),
        toxic=count_if(col("toxic") == 1),
        clean=count_if(col("toxic") == 0),
    )
    log_odds_ratios = _select_toxic_terms(
        sample, class_counts["toxic"], class_counts["clean"], config.max_terms
    )
    examples = _build_example_vectors(
        sample, list(log_odds_ratios), config.max_toxic + config.max_clean
    )
    differences = _build_difference_vectors(sample, list(log_odds_ratios), config)

    toxic_weight = max(
        1.0, _MIN_TOXIC_WEIGHT * class_counts["clean"] / max(class_counts["toxic"], 1)
    )
    positives = np.append(toxic_weight * examples["toxic"].to_numpy(), _PRIOR_POSITIVES)
    negatives = np.append(examples["clean"].to_numpy(), _PRIOR_NEGATIVES)
    pair_counts = differences["count"].to_numpy()
    weights, bias = fit_paired_logistic(
        _to_sparse_entries(examples["vector"]),
        positives,
        negatives,
        _to_sparse_entries(differences["vector"]),
        config.pairing
        * (positives + negatives).sum()
        * pair_counts
        / max(pair_counts.sum(), 1),
        (_SHRINKAGE / np.array(list(log_odds_ratios.values()))) ** 2,
    )
    return ToxicityModel(
        {term: w for term, w in zip(log_odds_ratios, weights.tolist()) if w > 0}, bias
    )


def build_counterfactual_pairs(
    sentences: DataFrame, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> DataFrame:
    """Pair each lowercased ``sentence`` with every same-category swap of one identity term."""
    swaps = [
        (term, other)
        for group in identity_terms
        for term in group
        for other in group
        if other != term
    ]
    replacements = sentences.sparkSession.createDataFrame(
        pa.table({"term": [a for a, _ in swaps], "peer": [b for _, b in swaps]}),
        "term string, peer string",
    )
    sentence = col("sentence")
    whole_word_pattern = concat(lit(r"(?U)\b\Q"), "term", lit(r"\E\b"))
    words = array_distinct(regexp_extract_all(sentence, lit(TERM_PATTERN), 0))
    return (
        sentences.select(lower(sentence).alias("sentence"))
        .withColumn("term", explode(words))
        .join(broadcast(replacements), "term")
        .select(
            sentence,
            regexp_replace(sentence, whole_word_pattern, col("peer")).alias("swapped"),
        )
    )


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    toxic = col("toxic").try_cast("int")
    unique_labels = labels.groupBy(doc_id()).agg(F.max(toxic).alias("toxic")).dropna()
    hash_ordered = unique_labels.orderBy(xxhash64("doc_id"))
    sampled = hash_ordered.filter("toxic = 1").limit(config.max_toxic)
    sampled = sampled.union(hash_ordered.filter("toxic = 0").limit(config.max_clean))
    return docs.select(doc_id(), unicode_text().alias("text")).join(
        broadcast(sampled), "doc_id"
    )


def _select_toxic_terms(
    sample: DataFrame, n_toxic: int, n_clean: int, limit: int
) -> dict[int, float]:
    """Return the terms most associated with toxicity (by G-test) and their log odds ratios."""
    if not (n_toxic and n_clean):
        return {}
    counts = (
        sample.select(
            "toxic", explode(distinct_terms(sample.sparkSession, col("text")))
        )
        .groupBy(col("col").alias("term"))
        .agg(F.sum("toxic").alias("toxic"), count_if(col("toxic") == 0).alias("clean"))
    )
    toxic = col("toxic")
    clean = col("clean")
    base_rate = n_toxic / (n_toxic + n_clean)
    toxic_rate = toxic / (toxic + clean)
    clean_contribution = when(
        clean > 0, clean * log((1 - toxic_rate) / (1 - base_rate))
    ).otherwise(0)
    log_likelihood_ratio = toxic * log(toxic_rate / base_rate) + clean_contribution
    # Smooth each term's counts with two pseudo-documents at the base rate.
    log_odds_ratio = log((toxic / base_rate + 2) / (clean / (1 - base_rate) + 2))
    toxic_terms = counts.filter((toxic >= 2) & (toxic * n_clean > clean * n_toxic))
    top_terms = toxic_terms.orderBy(log_likelihood_ratio.desc(), "term").limit(limit)
    return dict(top_terms.select("term", log_odds_ratio).collect())


def _build_example_vectors(sample: DataFrame, terms: list[int], limit: int) -> pa.Table:
    """Return distinct feature vectors with their ``toxic`` and ``clean`` document counts."""
    vector = term_densities(sample.sparkSession, col("text"), terms)
    return (
        sample.select(vector.alias("vector"), "toxic")
        .groupBy("vector")
        .agg(F.sum("toxic").alias("toxic"), count_if(col("toxic") == 0).alias("clean"))
        .orderBy(xxhash64("vector"))
        .limit(limit)
        .toArrow()
    )


def _build_difference_vectors(
    sample: DataFrame, terms: list[int], config: TrainingConfig
) -> pa.Table:
    """Count the distinct difference vectors between sentences and their counterfactuals."""
    sentences = explode(regexp_extract_all("text", lit(_SENTENCE_PATTERN), 0)).alias(
        "sentence"
    )
    pairs = build_counterfactual_pairs(sample.select(sentences), config.identity_terms)
    vectors = pairs.withColumns(
        {
            name: map_from_entries(
                term_densities(sample.sparkSession, col(name), terms)
            )
            for name in pairs.columns
        }
    )
    difference = map_zip_with(
        "sentence",
        "swapped",
        lambda _, before, after: zeroifnull(before) - zeroifnull(after),
    )
    nonzero_deltas = map_filter(difference, lambda _, delta: delta != 0)
    return (
        vectors.groupBy(sort_array(map_entries(nonzero_deltas)).alias("vector"))
        .count()
        .orderBy(desc("count"), "vector")
        .limit(config.max_changes)
        .toArrow()
    )


def _to_sparse_entries(vectors: pa.ChunkedArray) -> SparseEntries:
    vectors = vectors.combine_chunks()
    columns = [pc.list_parent_indices(vectors), *vectors.flatten().flatten()]
    return SparseEntries(*(column.to_numpy() for column in columns))
