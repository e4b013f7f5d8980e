"""Score document quality with weak supervision, using only Spark SQL.

Each labeling rule votes good or bad, or abstains. Expectation-maximisation (EM) estimates each rule's
accuracy from the agreement between rules (Dawid and Skene, 1979), without labels. A document's quality is
the posterior probability that it is good, so a single unreliable rule cannot reject it.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.functions.columns import alias_expressions, with_columns
from heatledger.llm.frames import (
    collect_at_most,
    sql_let,
    checkpoint_and_cleanup,
    with_struct_fields,
)
from heatledger.llm.words import WHITESPACE_TOKENS, TEXT

# The number of possible vote patterns for twelve rules.
MAX_VOTE_PATTERNS = 3**12

# Smoothing prior: each rule starts with a pseudo-count of 1.6 correct votes out of 2.
_PRIOR_VOTES, _PRIOR_ACCURACY = 2.0, 0.8


class LabelingRule(NamedTuple):
    """SQL predicates for a good and a bad vote. The rule abstains when both are false or null."""

    name: str
    good: str
    bad: str

    @property
    def vote(self) -> str:
        """SQL expression for the vote: 1 for good, -1 for bad, 0 to abstain."""
        return f"CASE WHEN {self.bad} THEN -1 WHEN {self.good} THEN 1 ELSE 0 END"


def make_ratio_rule(
    name: str,
    numerator: str,
    denominator: str,
    good_threshold: float,
    bad_threshold: float,
    least: int = 1,
) -> LabelingRule:
    """Build a ratio rule that abstains between its thresholds or when ``denominator`` is below ``least``."""
    predicate_prefix = f"{denominator} >= {least} AND {numerator}"
    return LabelingRule(
        name,
        good=f"{predicate_prefix} <= {good_threshold} * {denominator}",
        bad=f"{predicate_prefix} >= {bad_threshold} * {denominator}",
    )


RULES = (
    make_ratio_rule("symbols", "n_symbols", "n_words", 0.03, 0.1),
    make_ratio_rule("non_letters", "n_non_letters", "word_chars", 0.1, 0.2),
    make_ratio_rule("letterless_words", "n_letterless_words", "n_words", 0.1, 0.2),
    make_ratio_rule("capitals", "n_capitals", "word_chars", 0.15, 0.4, least=20),
    make_ratio_rule("doubled_marks", "n_doubled_marks", "n_words", 0.02, 0.1),
    make_ratio_rule(
        "repeated_phrases", "n_repeat_words", "n_words", 0.2, 0.4, least=20
    ),
    make_ratio_rule("repeated_lines", "n_dup_lines", "n_lines", 0.1, 0.3, least=3),
    make_ratio_rule(
        "unfinished_lines", "n_unfinished_lines", "n_lines", 0.3, 0.7, least=2
    ),
    LabelingRule(
        "word_length",
        good="n_words > 0 AND word_chars BETWEEN 3 * n_words AND 10 * n_words",
        bad="n_words = 0 OR word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
    ),
    LabelingRule(
        "vocabulary",
        good="n_words >= 20 AND n_distinct_words >= pow(n_words, 0.75)",
        bad="n_words >= 20 AND n_distinct_words <= pow(n_words, 0.6)",
    ),
)


class LabelModel(NamedTuple):
    """The fraction of good documents (the class prior) and each rule's accuracy on good and on bad documents."""

    rules: Sequence[LabelingRule]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def evidence(self) -> tuple[float, np.ndarray]:
        """Return the prior log odds of good, and each rule's log-likelihood ratios for bad, abstain and good votes."""
        on_good = self.accuracy_on_good
        on_bad = self.accuracy_on_bad
        vote_weights = [
            np.log((1 - on_good) / on_bad),
            np.zeros(len(self.rules)),
            np.log(on_good / (1 - on_bad)),
        ]
        return float(np.log(self.good_share / (1 - self.good_share))), np.column_stack(
            vote_weights
        )


def assess_quality(docs: DataFrame, rules: Sequence[LabelingRule] = RULES) -> DataFrame:
    """Compute metrics, fit the model and score in one scan of the texts. Keeps all input columns except ``text``."""
    metrics_df = checkpoint_and_cleanup(add_text_metrics(docs).drop("text"))
    return score_quality(metrics_df, fit_label_model(metrics_df, rules))


def add_text_metrics(docs: DataFrame) -> DataFrame:
    """Add the counts used by the default rules. All are 0 for a null or empty text.

    Words are split on ASCII whitespace and lines on line feeds, ignoring blank lines. ``n_dup_lines`` counts
    duplicates of an earlier line. ``n_repeat_words`` counts words covered by a trigram that repeats in the text.
    """
    metrics = {
        "n_words": "size(words)",
        "n_distinct_words": "size(array_distinct(words))",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": f"regexp_count({TEXT}, '[#*$%&|<>]')",
        "n_non_letters": rf"regexp_count({TEXT}, r'[^\p{{L}}\s\p{{M}}]')",
        "n_capitals": rf"regexp_count({TEXT}, r'\p{{Lu}}')",
        "n_letterless_words": rf"regexp_count(' ' || {TEXT}, r'\s[^\p{{L}}\s]++(?!\S)')",
        "n_doubled_marks": rf"regexp_count({TEXT}, r'[!?#*$%&|<>][!?#*$%&|<>]+')",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_unfinished_lines": r"size(filter(lines, line -> right(line, 8) NOT RLIKE r'[.!?:。…]\p{P}?\s*$'))",
        "n_repeat_words": f"if(size(words) < 3, 0, {_repeated_words_sql()})",
    }
    fields_sql = ", ".join(
        f"bigint({expr}) AS {name}" for name, expr in metrics.items()
    )
    lines_sql = rf"filter(split({TEXT}, '\n'), line -> line RLIKE r'\S')"
    return with_struct_fields(
        docs,
        F.expr(
            sql_let(
                "words",
                WHITESPACE_TOKENS,
                sql_let("lines", lines_sql, f"struct({fields_sql})"),
            )
        ),
    )


def fit_label_model(
    metrics_df: DataFrame,
    rules: Sequence[LabelingRule] = RULES,
    max_iterations: int = 200,
    tolerance: float = 1e-9,
) -> LabelModel:
    """Estimate rule accuracies from all documents, including duplicate rows.

    Documents with the same votes are equivalent to the model, so Spark counts each vote pattern
    once and EM iterates over those counts. Empty input returns the prior accuracies.
    """
    pattern_counts = metrics_df.groupBy(
        *alias_expressions(votes=_votes_sql(rules))
    ).count()
    pattern_counts = sorted(
        collect_at_most(pattern_counts, MAX_VOTE_PATTERNS, "patterns of votes")
    )
    votes = np.array([votes for votes, _ in pattern_counts], int).reshape(
        -1, len(rules)
    )
    doc_counts = np.array([count for _, count in pattern_counts], float)

    def estimate_accuracies(class_counts: np.ndarray, correct_vote: int) -> np.ndarray:
        n_correct = class_counts @ (votes == correct_vote)
        n_votes = class_counts @ (votes != 0)
        return (n_correct + _PRIOR_VOTES * _PRIOR_ACCURACY) / (n_votes + _PRIOR_VOTES)

    # Initialise close to "any bad vote rejects" to fix which of the two latent classes is the good one.
    quality = 0.25 ** (votes == -1).sum(axis=1)
    for _ in range(max_iterations):
        good_counts = doc_counts * quality
        bad_counts = doc_counts * (1 - quality)
        model = LabelModel(
            rules,
            (good_counts.sum() + 1) / (doc_counts.sum() + 2),
            estimate_accuracies(good_counts, 1),
            estimate_accuracies(bad_counts, -1),
        )
        prior, vote_weights = model.evidence()
        log_odds = prior + vote_weights[np.arange(len(rules)), votes + 1].sum(axis=1)
        previous_quality = quality
        quality = 1 / (1 + np.exp(-log_odds))
        if np.allclose(quality, previous_quality, rtol=0, atol=tolerance):
            break
    return model


def score_quality(metrics_df: DataFrame, model: LabelModel) -> DataFrame:
    """Add the rules' ``votes`` and the posterior ``quality``, which equals the class prior if all rules abstain."""
    prior, vote_weights = model.evidence()
    terms = [
        f"array({bad}D, 0D, {good}D)[votes[{rule_index}] + 1]"
        for rule_index, (bad, _, good) in enumerate(vote_weights.tolist())
    ]
    votes_df = with_columns(metrics_df, votes=_votes_sql(model.rules))
    return with_columns(
        votes_df, quality=f"1 / (1 + exp(-({prior}D + {' + '.join(terms)})))"
    )


def _votes_sql(rules: Sequence[LabelingRule]) -> str:
    return f"array({', '.join(rule.vote for rule in rules)})"


def _repeated_words_sql() -> str:
    """Build SQL counting the ``words`` in repeated trigrams. Sorting offset-tagged trigrams makes duplicates adjacent."""
    tagged_trigrams = "transform(sequence(0, size(words) - 3), i -> concat_ws(' ', words[i], words[i + 1], words[i + 2], i))"
    trigrams = "transform(tagged, entry -> substring_index(entry, ' ', 3))"
    duplicates = "filter(tagged, (entry, i) -> runs[i] = get(runs, i - 1) OR runs[i] = get(runs, i + 1))"
    starts = f"sort_array(transform({duplicates}, entry -> int(substring_index(entry, ' ', -1))))"
    newly_covered = (
        "transform(starts, (start, i) -> least(3, get(starts, i + 1) - start))"
    )
    total_covered = f"aggregate({newly_covered}, 0, (total, more) -> total + more)"
    return sql_let(
        "tagged",
        f"sort_array({tagged_trigrams})",
        sql_let("runs", trigrams, sql_let("starts", starts, total_covered)),
    )
