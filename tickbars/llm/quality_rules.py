"""Quality rules whose cutoffs come with a guarantee (Learn then Test, Angelopoulos et al., 2021).

Fixed base rules reject very short and very repetitive texts. For the rest, each rule has a ladder
of cutoffs, and the labelled documents choose among them:

1. A quarter of them proposes one rung per rule, by the junk it rejects and the good text it costs.
2. The other three quarters are a holdout. For each stratum they test the proposal, and the proposal
   with all rules relaxed by 1, 2, ... rungs, against the hypothesis "more than the allowed share of
   good documents is rejected". The p-value is the exact binomial tail.
3. The relaxations are nested, so testing them from the laxest on spends no extra error, and the
   error is divided among the strata (Bonferroni). A stratum gets the strictest one that passes.

Only built-in functions are used. Texts are measured once. Judging shuffles none of them, and
filtering at most once, which costs far less than measuring them again.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    ceil,
    col,
    count_if,
    exp,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from tickbars.llm.documents import doc_id, to_keyed_documents, row_key, text_or_empty
from tickbars.llm.quality_signals import compute_text_metrics
from tickbars.operators.summaries import GroupSummary
from tickbars.workspace import checkpoint, checkpoint_with_metrics

MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30
NUM_THRESHOLD_LEVELS = 20
POOLED_STRATUM = "all strata"
# In the proposal, rejecting a good document weighs as much as keeping this many bad ones.
_FALSE_REJECTION_COST = 5
_NUM_FOLDS = 4


@dataclass(frozen=True)
class Rule:
    """A ratio of two text measures, and the cutoffs at the two ends of its ladder."""

    name: str
    counted: str
    per: str
    strictest: float
    laxest: float

    def cutoff(self, rung: Column) -> Column:
        """The value beyond which a document stands on ``rung``, from 1 (strictest) up."""
        return self.strictest + (rung - 1) * self._step

    def rung(self) -> Column:
        """How many of the ladder's cutoffs a measured document is beyond."""
        steps = ceil((try_divide(self.counted, self.per) - self.strictest) / self._step)
        return least(greatest(steps, lit(0)), lit(NUM_THRESHOLD_LEVELS)).cast("int")

    @property
    def _step(self) -> float:
        return (self.laxest - self.strictest) / (NUM_THRESHOLD_LEVELS - 1)


RULES = (
    Rule("symbols", "n_symbols", "n_words", 0.05, 0.43),
    Rule("repeated_phrases", "n_repeat_words", "n_words", 0.10, 0.29),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0.20, 0.77),
    Rule("doubled_words", "n_doubled_words", "n_words", 0.05, 0.62),
    Rule("capitals", "n_capitals", "word_chars", 0.15, 0.91),
    Rule("few_letters", "n_letters", "word_chars", 0.80, 0.23),
    Rule("long_words", "word_chars", "n_words", 7.0, 16.5),
    Rule("short_words", "word_chars", "n_words", 3.5, 1.6),
)


@dataclass(frozen=True)
class RiskControl:
    """With probability ``confidence``, in all strata at once, the rules reject at most
    ``max_false_rejection`` of the good documents that pass the base rules.

    That assumes the labelled documents are a random sample of their stratum. A stratum with too
    few labels for any test to pass gets, with ``pool_small_strata``, the cutoffs certified for all
    strata together, and otherwise only the base rules.
    """

    strata: Sequence[str] = ("lang",)
    max_false_rejection: float = 0.03
    confidence: float = 0.95
    pool_small_strata: bool = True
    rules: Sequence[Rule] = RULES

    def __post_init__(self):
        if not (0 < self.max_false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError(
                "max_false_rejection and confidence must lie strictly between 0 and 1"
            )


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """Per row: ``doc_id``, the ``text_measures``, ``base_failed``, ``kept`` and ``failed_rules``.

    ``certified_for`` names the stratum or pool whose cutoffs were applied, if any, and ``row_key``
    leads back to the row. ``labels`` has ``doc_id`` and ``quality``: 1 for good and 0 for bad.

    A null or empty text has no words and fails the base rules; a long one counts in full. Null is
    a stratum like any other. Null labels are ignored, conflicting ones count as good, and with none
    only the base rules apply. Every row gets its verdict, also one without an id, but a repeated id
    is evidence only once. No rows give no rows.
    """
    measured = checkpoint(compute_quality_metrics(docs, control))
    certificates = calibrate(measured, labels, control)
    pooled = (
        certificates.filter(col("stratum") == POOLED_STRATUM)
        .select("certified_for", "rungs")
        .first()
    )
    if pooled is None or not control.pool_small_strata:
        pooled = {"certified_for": None, "rungs": None}

    own = GroupSummary.of(certificates, ["stratum"], weight="n_good")
    rows = own.join_to(measured, "left").withColumns(
        {
            name: when(col("n_good").isNull(), lit(pooled[name])).otherwise(col(name))
            for name in ("certified_for", "rungs")
        }
    )
    failures = [
        when(rule.rung() >= col("rungs")[number], rule.name)
        for number, rule in enumerate(control.rules)
    ]
    failed = array_compact(array(*failures))
    return rows.select(
        *(name for name in measured.columns if name not in ("stratum", "row_key")),
        (~col("base_failed") & (size(failed) == 0)).alias("kept"),
        failed.alias("failed_rules"),
        "certified_for",
        "row_key",
    )


def filter_quality_documents(
    docs: DataFrame, labels: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """The rows that ``judge_quality`` keeps, with all their columns."""
    rejected = evaluate_quality(docs, labels, control).filter(~col("kept"))
    keyed = to_keyed_documents(docs, *control.strata)
    return keyed.join(rejected, "row_key", "left_anti").select("document.*")


def compute_quality_metrics(docs: DataFrame, control: RiskControl) -> DataFrame:
    """Per row: ``doc_id``, ``row_key``, ``stratum``, the ``text_measures`` and ``base_failed``."""
    stratum = to_json(struct(*control.strata)).alias("stratum")
    measures = inline(array(compute_text_metrics(text_or_empty())))
    words = col("n_words")
    repeated = col("n_repeat_words")
    return docs.select(
        doc_id(), row_key(*control.strata), stratum, measures
    ).withColumn(
        "base_failed",
        (words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * words),
    )


def calibrate(
    measured: DataFrame, labels: DataFrame, control: RiskControl
) -> DataFrame:
    """One certificate for each stratum with enough labels, and one for the pool.

    It has the holdout's ``n_good`` and ``n_rejected``, the ``p_value``, and per rule the ``rungs``
    and ``cutoffs`` from which documents are rejected. Those are null for a rule that is not used.
    """
    examples = checkpoint(_build_labelled_examples(measured, labels, control.rules))
    proposal = _propose_threshold_levels(
        examples.filter("proposes"), len(control.rules)
    )
    tests = _run_holdout_tests(
        examples.filter("good AND NOT proposes"), proposal, control
    )

    passed = when(col("passes"), struct("relaxation", "n_rejected", "p_value"))
    best = tests.groupBy("stratum", "n_good").agg(F.min(passed).alias("best"))
    relaxed = [lit(rung).cast("int") + col("best.relaxation") for rung in proposal]
    rungs = [when(rung <= NUM_THRESHOLD_LEVELS, rung) for rung in relaxed]
    cutoffs = [
        rule.cutoff(rung).alias(rule.name) for rule, rung in zip(control.rules, rungs)
    ]
    return best.select(
        "stratum",
        when(col("best").isNotNull(), col("stratum")).alias("certified_for"),
        "n_good",
        "best.n_rejected",
        "best.p_value",
        array(*rungs).alias("rungs"),
        struct(*cutoffs).alias("cutoffs"),
    )


def binomial_tail(successes: Column, trials: Column, rate: float) -> Column:
    """P(X <= successes) for X ~ Binomial(trials, rate), summed term by term in logarithms."""

    def add_term(sums: Column, k: Column) -> Column:
        term = sums["term"] + log((trials - k + 1) / k * (rate / (1 - rate)))
        total = greatest(sums["total"], term) + log1p(exp(-F.abs(sums["total"] - term)))
        return struct(term.alias("term"), total.alias("total"))

    first = trials * log1p(lit(-rate))
    later = F.slice(sequence(lit(0), successes), 2, successes.cast("int"))
    start = struct(first.alias("term"), first.alias("total"))
    return aggregate(later, start, add_term, lambda sums: exp(sums["total"]))


def _build_labelled_examples(
    measured: DataFrame, labels: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """One row per labelled id that passes the base rules, with the rung it reaches in each rule."""
    quality = col("quality").try_cast("int")
    verdicts = (
        labels.filter(quality.isin(0, 1))
        .groupBy(doc_id())
        .agg(F.max(quality).alias("label"))
    )
    example = struct("stratum", array(*(rule.rung() for rule in rules)).alias("rungs"))
    return (
        measured.filter(~col("base_failed"))
        .groupBy("doc_id")
        .agg(F.min(example).alias("example"))
        .join(verdicts, "doc_id")
        .select(
            "example.*",
            (col("label") == 1).alias("good"),
            (pmod(xxhash64("doc_id"), lit(_NUM_FOLDS)) == 0).alias("proposes"),
        )
    )


def _propose_threshold_levels(examples: DataFrame, n_rules: int) -> list[int | None]:
    """Per rule, the middle one of the rungs with the greatest gain, or None if none gains."""
    counts = (
        examples.select("good", posexplode("rungs").alias("rule", "rung"))
        .groupBy("rule", "rung")
        .agg(
            F.sum(when(col("good"), -_FALSE_REJECTION_COST).otherwise(1)).alias("gain")
        )
    )
    gain_on = {(rule, rung): gain for rule, rung, gain in counts.collect()}
    proposal = []
    for rule in range(n_rules):
        gain_from = {
            rung: sum(
                gain_on.get((rule, higher), 0)
                for higher in range(rung, NUM_THRESHOLD_LEVELS + 1)
            )
            for rung in range(1, NUM_THRESHOLD_LEVELS + 1)
        }
        best = [
            rung
            for rung, gain in gain_from.items()
            if 0 < gain == max(gain_from.values())
        ]
        proposal.append(best[len(best) // 2] if best else None)
    return proposal


def _run_holdout_tests(
    good: DataFrame, proposal: list[int | None], control: RiskControl
) -> DataFrame:
    """Whether each relaxation ``passes``, in each stratum large enough for that to be possible."""
    # A document is rejected by every relaxation up to its excess over the proposal.
    excesses = [col("rungs")[rule] - rung for rule, rung in enumerate(proposal) if rung]
    histogram = good.select(
        explode(array("stratum", lit(POOLED_STRATUM))).alias("stratum"),
        array_max(array(lit(-1), *excesses)).alias("excess"),
    )
    count = col("count")
    relaxation = col("relaxation")
    rate = control.max_false_rejection
    counted, measures = checkpoint_with_metrics(
        histogram.groupBy("stratum", "excess")
        .count()
        .withColumn(
            "relaxation", explode(sequence(lit(0), lit(NUM_THRESHOLD_LEVELS - 1)))
        )
        .groupBy("stratum", relaxation)
        .agg(
            F.sum(count).alias("n_good"),
            F.sum(when(col("excess") >= relaxation, count).otherwise(0)).alias(
                "n_rejected"
            ),
        ),
        n_strata=count_if(relaxation == 0),
    )
    level = (1 - control.confidence) / max(measures["n_strata"], 1)
    laxer = Window.partitionBy("stratum").orderBy(relaxation.desc())
    return (
        counted.filter(F.pow(1 - rate, "n_good") <= level)
        .withColumn("p_value", binomial_tail(col("n_rejected"), col("n_good"), rate))
        .withColumn("passes", F.max("p_value").over(laxer) <= level)
    )
