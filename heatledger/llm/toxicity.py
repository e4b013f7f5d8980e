"""Score toxicity with logistic regression trained by FTRL-proximal (McMahan et al., 2013).

Features are hashed word n-grams, skip-grams and word stems. Each feature has its own
learning rate, and the L1 penalty drives nearly all weights to exactly zero. Only the non-zero
weights are broadcast, so scoring is one pass over the corpus without a shuffle.
"""

import math
import re
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from heatledger.llm.examples import SampleLimits, sample_examples
from heatledger.llm.hashing import chained, hash_words
from heatledger.llm.tasks import apply_batch_udf
from heatledger.llm.words import TEXT_BYTES

_WORD = re.compile(r"\w+")
_SKIP_GRAM_GAPS = (1, 2)
_STEM_LENGTH = 6
_SCREEN_BITS = 18

# Pseudo-count for additive smoothing: each feature starts with this many occurrences, split by the class prior.
_SMOOTHING = 24


class FtrlConfig(NamedTuple):
    """FTRL hyperparameters. The per-feature learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.

    ``l1`` and ``l2`` penalise the weights once per epoch. Each step drops a ``dropout`` fraction of its
    features, so that a feature that usually co-occurs with others still learns its own weight.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.3
    l2: float = 0.0
    passes: int = 8
    dropout: float = 0.3

    def weights(
        self, linear_terms: np.ndarray, grad_sq_sums: np.ndarray, epochs: int
    ) -> np.ndarray:
        """Return the weights that minimise the cumulative linearised loss plus regularisation."""
        thresholded = linear_terms - np.clip(
            linear_terms, -self.l1 * epochs, self.l1 * epochs
        )
        return -thresholded / (
            (self.beta + np.sqrt(grad_sq_sums)) / self.alpha + self.l2 * epochs
        )


class ToxicityModel(NamedTuple):
    """A sparse linear model: sorted feature hashes, their non-zero weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: FtrlConfig = FtrlConfig(),
    limits: SampleLimits = SampleLimits(),
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on the documents in ``labels`` (``doc_id``, ``toxic`` 0 or 1), sampled within ``limits``.

    The sample is roughly class-balanced, then reweighted to the original class proportions. Null and other
    labels are ignored; a document with both labels is an example of both classes. Without any toxic example
    every score is 0. The model has at most as many weights as the sample has features.
    """
    valid_labels = labels.selectExpr("doc_id", "int(toxic) AS label").filter(
        "label IN (0, 1)"
    )
    examples = sample_examples(docs, valid_labels, limits, seed)
    if 1 not in examples.labels:
        return ToxicityModel(np.zeros(0, np.uint32), np.zeros(0), -math.inf)
    class_weights = {
        label: max(examples.rates.values()) / rate
        for label, rate in examples.rates.items()
    }
    return train_ftrl(
        (_unique_sorted(extract_text_features(text)) for text in examples.texts),
        examples.labels,
        class_weights,
        config,
        seed,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, the probability that the whole text is toxic.

    Features are binary, so repeated occurrences count once. Null and empty texts get the intercept's
    probability. Rows are scored independently, so duplicate rows get the same score.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(rows):
        features, weights, intercept = broadcast_model.value
        may_have_weight = np.zeros(1 << _SCREEN_BITS, bool)
        may_have_weight[features >> (32 - _SCREEN_BITS)] = True
        for (text,) in rows:
            hashes = extract_text_features(text)
            hashes = _unique_sorted(
                hashes[may_have_weight.take(hashes >> (32 - _SCREEN_BITS))]
            )
            yield _sigmoid(intercept + weights[_lookup_indices(features, hashes)].sum())

    return docs.withColumn(
        "toxicity", apply_batch_udf(score_batch, "double", TEXT_BYTES)
    )


def extract_text_features(text: bytes) -> np.ndarray:
    """Return 32-bit hashes of the lower-cased unigrams, bigrams, trigrams and skip-grams with a gap of one or two words.

    The prefix of a long word is added as a stem feature, so that rare inflections of a word share evidence.
    """
    words = _WORD.findall(text.decode(errors="replace").lower())
    unigrams = _hash_tokens(words)
    stems = ~_hash_tokens(
        [word[:_STEM_LENGTH] for word in words if len(word) >= _STEM_LENGTH]
    )
    bigrams = chained(unigrams[:-1], unigrams[1:])
    skip_grams = [
        chained(unigrams[: -gap - 1] + gap, unigrams[gap + 1 :])
        for gap in _SKIP_GRAM_GAPS
    ]
    return np.concatenate(
        [unigrams, stems, bigrams, chained(bigrams[:-1], unigrams[2:]), *skip_grams]
    ).astype(np.uint32)


def train_ftrl(
    examples: Iterable[np.ndarray],
    labels: Sequence[int],
    class_weights: Mapping[int, float],
    config: FtrlConfig,
    seed: int,
) -> ToxicityModel:
    """Run FTRL-proximal over class-weighted examples, each given as an array of distinct feature hashes.

    Features that occur in only one example cannot generalise and are dropped. The rest are scaled by their
    log-count ratio (Wang and Manning, 2012), so that regularisation mainly affects uninformative features.
    """
    rows = list(examples)
    features, counts = _find_recurring_features(rows)
    # Replace hashes with indices one example at a time to avoid holding two copies of the sample in memory.
    for index, hashes in enumerate(rows):
        rows[index] = _lookup_indices(features, hashes).astype(np.int32)
    scales = _log_count_ratios(
        [row for row, label in zip(rows, labels) if label], counts, len(rows)
    )

    linear_terms = np.zeros(len(features))
    grad_sq_sums = np.zeros(len(features))
    intercept = intercept_grad_sq_sum = 0.0
    rng = np.random.default_rng(seed)
    for epoch in range(1, config.passes + 1):
        for index in rng.permutation(len(rows)):
            row, label = rows[index], labels[index]
            row = row[rng.random(len(row)) >= config.dropout].astype(np.intp)
            values = scales[row] / (1 - config.dropout)
            row_linear_terms = linear_terms[row]
            old_sq_sums = grad_sq_sums[row]
            weights = config.weights(row_linear_terms, old_sq_sums, epoch)
            error = class_weights[label] * (
                _sigmoid(intercept + (weights * values).sum()) - label
            )
            grad_sq_sums[row] = new_sq_sums = old_sq_sums + (error * values) ** 2
            linear_terms[row] = (
                row_linear_terms
                + error * values
                - weights * (np.sqrt(new_sq_sums) - np.sqrt(old_sq_sums)) / config.alpha
            )
            intercept_grad_sq_sum += error**2
            intercept -= (
                error * config.alpha / (config.beta + math.sqrt(intercept_grad_sq_sum))
            )

    weights = config.weights(linear_terms, grad_sq_sums, config.passes) * scales
    return ToxicityModel(features[weights != 0], weights[weights != 0], intercept)


def _find_recurring_features(
    examples: Sequence[np.ndarray], num_buckets: int = 8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted features found in at least two examples, and their counts. Bucketing by hash limits memory use."""
    features = []
    counts = []
    bucket_width = 2**32 // num_buckets
    for bucket in range(num_buckets):
        occurrences = np.concatenate(
            [example[example // bucket_width == bucket] for example in examples]
        )
        occurrences.sort()
        recurring, duplicate_counts = np.unique(
            occurrences[1:][occurrences[1:] == occurrences[:-1]], return_counts=True
        )
        features.append(recurring)
        counts.append(duplicate_counts + 1)
    return np.concatenate(features), np.concatenate(counts)


def _log_count_ratios(
    toxic_rows: Sequence[np.ndarray], counts: np.ndarray, num_examples: int
) -> np.ndarray:
    """Return each feature's toxic to non-toxic log-count ratio, smoothed towards zero."""
    toxic_prior = (len(toxic_rows) + 1) / (num_examples + 2)
    toxic_counts = np.zeros(len(counts), np.int32)
    for row in toxic_rows:
        toxic_counts[row] += 1
    return np.log(
        (toxic_counts / toxic_prior + _SMOOTHING)
        / ((counts - toxic_counts) / (1 - toxic_prior) + _SMOOTHING)
    )


def _hash_tokens(words: Iterable[str]) -> np.ndarray:
    return hash_words(" ".join(words).encode().split())


def _unique_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _lookup_indices(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the indices of ``queries`` in ``sorted_values``, skipping any that are not found."""
    indices = np.searchsorted(sorted_values, queries)
    return (
        indices[sorted_values.take(indices, mode="clip") == queries]
        if len(sorted_values)
        else indices[:0]
    )


def _sigmoid(logit: float) -> float:
    return 0.5 + 0.5 * math.tanh(logit / 2)
