"""Quality filtering by weak supervision.

Each rule labels a document good or bad, or abstains. Instead of requiring all rules to pass, a
label model learns their accuracies from the corpus and combines the votes into a probability, so
one unreliable rule cannot reject a document that the others label good.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from releasewake.llm.corpus import Corpus
from releasewake.llm.expressions import with_struct_fields
from releasewake.llm.label_model import LabelModel, fit_label_model
from releasewake.llm.quality_signals import SIGNALS, quality_signals
from releasewake.sources.scratch import materialize

# Takes the `quality_signals` struct and returns 1 for good, -1 for bad, or 0 to abstain.
Rule = Callable[[Column], Column]

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_PROBABILITY = 0.5

_BASE_SIGNALS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def vote(good: Column, bad: Column) -> Column:
    """Return -1 if ``bad`` is true, otherwise 1 if ``good`` is true, otherwise 0 (abstain)."""
    return F.when(bad, -1).when(good, 1).otherwise(0)


def low_ratio_rule(
    numerator: str, max_good_ratio: float, min_bad_ratio: float, whole: str = "n_words"
) -> Rule:
    """Build a rule that checks for a low ratio of the ``numerator`` signal to ``whole``."""

    def rule(signals: Column) -> Column:
        ratio = F.try_divide(signals[numerator], signals[whole])
        return vote(good=ratio <= max_good_ratio, bad=ratio >= min_bad_ratio)

    return rule


def _plain_words_rule(signals: Column) -> Column:
    ratio = F.try_divide(signals["n_plain_words"], signals["n_words"])
    return vote(good=ratio >= 0.85, bad=ratio <= 0.7)


def _lexical_diversity_rule(signals: Column) -> Column:
    # Use Herdan's C because, unlike the type-token ratio, it barely depends on text length.
    diversity = F.try_divide(
        F.log(signals["n_distinct_words"]), F.log(signals["n_words"])
    )
    return vote(good=diversity >= 0.8, bad=diversity <= 0.65)


def _word_length_rule(signals: Column) -> Column:
    mean_length = F.try_divide(signals["word_chars"], signals["n_words"])
    return vote(good=mean_length.between(3, 10), bad=~mean_length.between(2, 12))


RULES: dict[str, Rule] = {
    "few_symbols": low_ratio_rule("n_symbols", 0.05, 0.15),
    "few_letterless_words": low_ratio_rule("n_letterless_words", 0.1, 0.2),
    "few_capital_words": low_ratio_rule("n_capital_words", 0.1, 0.3),
    "few_noisy_words": low_ratio_rule("n_noisy_words", 0.02, 0.1),
    "few_duplicate_lines": low_ratio_rule("n_dup_lines", 0.1, 0.3, whole="n_lines"),
    "few_repeated_phrases": low_ratio_rule("n_repeat_words", 0.2, 0.4),
    "few_stutters": low_ratio_rule("n_stutters", 0.08, 0.2),
    "no_dominant_word": low_ratio_rule("n_top_word", 0.15, 0.25),
    "plain_words": _plain_words_rule,
    "varied_words": _lexical_diversity_rule,
    "word_length": _word_length_rule,
}


def quality_verdict(
    signals: Column,
    model: LabelModel,
    rules: Mapping[str, Rule] = RULES,
    min_probability: float = MIN_PROBABILITY,
) -> Column:
    """Return a struct of ``base_failed``, ``kept`` and ``quality_probability``.

    A text fails the base check if it is too short for the rules to be meaningful or is mostly
    repeated phrases. Otherwise it is kept if its probability is at least ``min_probability``.
    """
    n_words = signals["n_words"]
    is_repetitive = 100 * signals["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    base_failed = (n_words < MIN_WORDS) | is_repetitive
    probability = model.probability(_apply_rules(signals, rules))
    return F.struct(
        base_failed.alias("base_failed"),
        (~base_failed & (probability >= min_probability)).alias("kept"),
        probability.alias("quality_probability"),
    )


def fit_rules(docs: DataFrame, rules: Mapping[str, Rule] = RULES) -> LabelModel:
    """Learn the rules' accuracies from their votes on every ``text``."""
    doc_signals = docs.select(quality_signals("text").alias("signals"))
    return fit_label_model(doc_signals, _apply_rules(F.col("signals"), rules))


def assess_quality(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return ``doc_id``, the `SIGNALS` and the `quality_verdict` fields for each document.

    The texts are read once. A null or empty text has no words and fails the base check. Null ids
    pass through, and every occurrence of a duplicate row is counted and returned.
    """
    doc_signals = materialize(
        docs.select("doc_id", quality_signals("text").alias("signals"))
    )
    signals = F.col("signals")
    model = fit_label_model(doc_signals, _apply_rules(signals, rules))
    verdict = quality_verdict(signals, model, rules, min_probability)
    return with_struct_fields(
        doc_signals.select("doc_id", "signals", "signals.*"), verdict
    ).drop("signals")


def filter_by_quality(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return the rows that `assess_quality` marks as ``kept``, unchanged.

    The texts are read once to fit the model and once to filter, and are never shuffled or copied.
    """
    model = fit_rules(docs, rules)
    return docs.filter(
        quality_verdict(quality_signals("text"), model, rules, min_probability)["kept"]
    )


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each corpus document's quality signals and whether it passes the weighted rules."""
    extra_signals = [name for name in SIGNALS if name not in _BASE_SIGNALS]
    return assess_quality(Corpus(spark, data_dir).documents).select(
        "doc_id",
        *_BASE_SIGNALS,
        "base_failed",
        "kept",
        "quality_probability",
        *extra_signals
    )


def _apply_rules(signals: Column, rules: Mapping[str, Rule]) -> dict[str, Column]:
    return {name: rule(signals) for name, rule in rules.items()}
