"""Quality filtering by weak supervision.

Each rule labels a document good or bad, or abstains. No rule is treated as ground truth:
expectation-maximisation estimates each rule's per-class accuracy from the rules' agreement over the
whole corpus (Dawid and Skene, 1979). Documents are filtered on the posterior probability of being
good.

Documents with the same votes are equivalent to the model, so Spark aggregates them by vote pattern
and only those counts, at most ``3 ** len(rules)``, are collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, exp, expr, lit, when

from beatwatch.llm.frames import digest, doc_id, store, exclude_by_digest
from beatwatch.llm.text_signals import compute_text_signals


@dataclass(frozen=True)
class QualityRule:
    """Two SQL predicates on the ``text_signals`` counts. The rule abstains if neither matches."""

    name: str
    bad: str
    good: str

    @property
    def vote(self) -> Column:
        return when(expr(self.bad), -1).when(expr(self.good), 1).otherwise(0)


RULES = (
    QualityRule(
        "symbols", "n_symbols > 0.06 * word_chars", "n_symbols < 0.02 * word_chars"
    ),
    QualityRule(
        "plain_words", "n_plain_words < 0.7 * n_words", "n_plain_words > 0.85 * n_words"
    ),
    QualityRule(
        "digits", "n_digits > 0.3 * word_chars", "n_digits < 0.05 * word_chars"
    ),
    QualityRule("capitals", "n_upper > n_lower", "n_upper < 0.2 * n_lower"),
    QualityRule(
        "exclamations",
        "n_exclamations > 0.25 * n_words",
        "n_exclamations < 0.05 * n_words",
    ),
    QualityRule(
        "running_text",
        "n_lower_words < 0.45 * n_words AND n_upper + n_lower > 0.5 * word_chars",
        "n_lower_words > 0.55 * n_words",
    ),
    QualityRule(
        "word_length",
        "word_chars < 2.5 * n_words OR word_chars > 12 * n_words",
        "word_chars > 3 * n_words AND word_chars < 8 * n_words",
    ),
    QualityRule(
        "repeated_lines", "n_dup_lines > 0.5 * n_lines", "n_dup_lines < 0.2 * n_lines"
    ),
    QualityRule(
        "repeated_passages",
        "n_repeat_words > 0.3 * n_words",
        "n_repeat_words < 0.1 * n_words",
    ),
    QualityRule("stutter", "n_stutters > 0.2 * n_words", "n_stutters < 0.05 * n_words"),
    QualityRule(
        "vocabulary",
        "n_distinct_words < 2 * sqrt(n_words)",
        "n_distinct_words > 3 * sqrt(n_words)",
    ),
)

# Texts that are too short or too repetitive are rejected regardless of the votes.
BASE_FAILURE = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# The prior assumes that a rule rarely rejects a good text but detects only one type of defect. It
# has a pseudo-count of _PRIOR_DOCUMENTS and prevents label switching between the two classes.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.99
_PRIOR_ON_BAD = 0.3
_PRIOR_DOCUMENTS = 20

# Rules based on related signals are correlated, which inflates their estimated accuracy.
_MAX_ACCURACY = 0.995

_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class LabelModel:
    """The proportion of good documents and the per-class accuracy of each rule."""

    rules: Sequence[QualityRule]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of being good and the good and bad votes' log-odds weights."""
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )

    def probability(self) -> Column:
        """Return the posterior probability that a text is good, given its signals."""
        prior, good_weights, bad_weights = self.log_odds()
        evidence = (
            lit([float(bad_weight), 0.0, float(good_weight)])[rule.vote + 1]
            for rule, good_weight, bad_weight in zip(
                self.rules, good_weights, bad_weights
            )
        )
        return 1 / (1 + exp(-sum(evidence, lit(prior))))


def fit_label_model(
    signals: DataFrame, rules: Sequence[QualityRule] = RULES
) -> LabelModel:
    """Estimate rule accuracies from all rows, without labels. Empty input returns the prior."""
    patterns = signals.groupBy(array(*(rule.vote for rule in rules))).count()
    pattern_counts = sorted(map(tuple, patterns.collect()))
    votes = np.array([pattern for pattern, _ in pattern_counts]).reshape(-1, len(rules))
    n_docs = np.array([count for _, count in pattern_counts], float)
    voted_good = votes > 0
    voted_bad = votes < 0
    voted = votes != 0

    def smooth(successes, trials, prior):
        return (successes + _PRIOR_DOCUMENTS * prior) / (trials + _PRIOR_DOCUMENTS)

    n_good = n_bad = np.zeros(len(votes))
    for _ in range(_MAX_ITERATIONS):
        good_acc = smooth(n_good @ voted_good, n_good @ voted, _PRIOR_ON_GOOD).clip(
            max=_MAX_ACCURACY
        )
        bad_acc = smooth(n_bad @ voted_bad, n_bad @ voted, _PRIOR_ON_BAD).clip(
            max=_MAX_ACCURACY
        )
        good_share = smooth(n_good.sum(), n_good.sum() + n_bad.sum(), _PRIOR_GOOD_SHARE)
        # Clamp the accuracy so that a rule can be uninformative but its vote is never inverted.
        model = LabelModel(
            rules, good_share, good_acc, np.maximum(bad_acc, 1 - good_acc)
        )
        prior, good_weights, bad_weights = model.log_odds()
        expected_good = n_docs / (
            1 + np.exp(-(prior + voted_good @ good_weights + voted_bad @ bad_weights))
        )
        if np.allclose(
            (expected_good, n_docs - expected_good), (n_good, n_bad), rtol=1e-9
        ):
            break
        n_good = expected_good
        n_bad = n_docs - expected_good
    return model


def score_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return each row's text signals, failed rules, probability of being good and ``kept`` flag.

    A row is kept if it does not match ``BASE_FAILURE`` and its probability is at least the
    threshold. Null and empty texts have no words and fail; long texts are not truncated. Scoring
    uses only the text, so rows with null ids and duplicate rows are all scored. Empty input returns
    an empty DataFrame.
    """
    signals = store(
        compute_text_signals(docs.select(doc_id(), digest(), "text")), "text-signals"
    )
    model = fit_label_model(signals, rules)
    failed_rules = array(*(when(rule.vote < 0, rule.name) for rule in rules))
    return signals.select(
        "*",
        expr(BASE_FAILURE).alias("base_failed"),
        array_compact(failed_rules).alias("objections"),
        model.probability().alias("probability"),
    ).withColumn("kept", ~col("base_failed") & (col("probability") >= threshold))


def filter_by_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as kept, with all their original columns."""
    return exclude_by_digest(
        docs, score_quality(docs, rules, threshold).filter("NOT kept")
    )
