"""Two-stage language identification: predict the family, then the language within it.

Each stage is a vote among one-vs-one linear SVMs over hashed byte n-grams. A classifier that only
has to separate two related languages can rely on the few n-grams in which they differ.
Prediction is a single pass over the corpus with no shuffle.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from heatledger.llm.examples import SampleLimits, sample_examples
from heatledger.llm.frames import with_struct_fields
from heatledger.llm.tasks import apply_row_udf
from heatledger.llm.words import TEXT_BYTES, split_normalised_words

UNDETERMINED = "und"

# ISO 639-1 codes by language family.
FAMILIES = {
    "austronesian": ("id", "jv", "ms", "su", "tl"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}

_BUCKET_BITS = 14
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_NGRAM_LENGTH = 4
_EXCERPT_WORDS = 5

# Each binary classifier takes 64 KB, so this caps the model shipped to executors at 128 MB.
MAX_CLASSIFIERS = 2_048

NgramProfile = tuple[np.ndarray, np.ndarray]


class OneVsOneClassifier(NamedTuple):
    """One linear SVM per pair of ``classes``, stored as a column of ``weights``; positive margins favour the first class."""

    classes: list[str]
    weights: np.ndarray

    def decide(self, profile: NgramProfile) -> tuple[str, float]:
        """Return the class with the most votes, and a confidence that increases with its minimum margin.

        Ties are broken by the larger minimum margin, then by class order.
        """
        buckets, values = profile
        margins = (values @ self.weights.take(buckets, axis=0)).tolist()
        votes = [0] * len(self.classes)
        min_margins = [math.inf] * len(self.classes)
        for (i, j), margin in zip(combinations(range(len(votes)), 2), margins):
            votes[i if margin >= 0 else j] += 1
            min_margins[i], min_margins[j] = min(min_margins[i], margin), min(
                min_margins[j], -margin
            )
        best_idx = max(
            range(len(votes)), key=lambda idx: (votes[idx], min_margins[idx])
        )
        return self.classes[best_idx], 0.5 + 0.5 * math.tanh(2 * min_margins[best_idx])


class LanguageModel(NamedTuple):
    """A family classifier, plus one language classifier per family."""

    families: OneVsOneClassifier
    languages: dict[str, OneVsOneClassifier]


def fit_languages(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    limits: SampleLimits = SampleLimits(rows=4_000),
    seed: int = 0,
) -> LanguageModel:
    """Train on ``doc_id``, ``text`` and ``lang``, using a sample within ``limits`` that is roughly balanced by language.

    A language missing from ``families`` forms its own family. Rows with a null id or language, or with no
    letters, are ignored. Each text is used in full and again as a random excerpt, so that short texts are
    recognised too. Raises ValueError if more than ``MAX_CLASSIFIERS`` binary classifiers would be needed.
    """
    examples = sample_examples(
        docs, docs.selectExpr("doc_id", "lang AS label"), limits, seed
    )
    rng = np.random.default_rng(seed)
    family_by_language = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    profiles_by_family: dict[str, dict[str, list[NgramProfile]]] = {}
    for text, language in zip(examples.texts, examples.labels):
        if words := _tokenize(text):
            start = rng.integers(len(words))
            profiles = profiles_by_family.setdefault(
                family_by_language.get(language, language), {}
            ).setdefault(language, [])
            profiles += [
                _build_ngram_profile(words),
                _build_ngram_profile(words[start : start + _EXCERPT_WORDS]),
            ]

    if (
        sum(
            math.comb(len(classes), 2)
            for classes in (profiles_by_family, *profiles_by_family.values())
        )
        > MAX_CLASSIFIERS
    ):
        raise ValueError(
            f"More than {MAX_CLASSIFIERS} pairs to separate; group the languages into families"
        )
    pooled_profiles = {
        family: [profile for group in by_language.values() for profile in group]
        for family, by_language in profiles_by_family.items()
    }
    return LanguageModel(
        _fit_one_vs_one(pooled_profiles, rng),
        {
            family: _fit_one_vs_one(profiles_by_family[family], rng)
            for family in profiles_by_family
        },
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``language``, ``language_family`` and a ``language_score`` from 0 to 1, predicted from each full text.

    Null texts and texts with no letters get ``und`` and 0, as do all texts if the model had no training examples.
    Rows are classified independently, so duplicate rows get the same result.
    """

    def predict_language(text: bytes) -> tuple[str, str, float]:
        words = _tokenize(text)
        if not words or not model.languages:
            return UNDETERMINED, UNDETERMINED, 0.0
        profile = _build_ngram_profile(words)
        family, family_confidence = model.families.decide(profile)
        language, language_confidence = model.languages[family].decide(profile)
        return language, family, family_confidence * language_confidence

    result_schema = "language string, language_family string, language_score double"
    return with_struct_fields(
        docs, apply_row_udf(predict_language, result_schema, TEXT_BYTES)
    )


def fit_linear_svm(
    positives: Sequence[NgramProfile],
    negatives: Sequence[NgramProfile],
    rng: np.random.Generator,
    cost: float = 1.0,
    tolerance: float = 0.05,
    max_passes: int = 30,
) -> np.ndarray:
    """Fit the weights of a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008).

    Profiles must have unit L2 norm.
    """
    examples = [(*profile, 1) for profile in positives] + [
        (*profile, -1) for profile in negatives
    ]
    weights = np.zeros(1 << _BUCKET_BITS, np.float32)
    duals = [0.0] * len(examples)
    diagonal = 0.5 / cost
    for _ in range(max_passes):
        max_step = 0.0
        for i in rng.permutation(len(examples)).tolist():
            buckets, values, label = examples[i]
            gradient = (
                label * float(values @ weights.take(buckets)) - 1 + diagonal * duals[i]
            )
            if step := max(-gradient / (1 + diagonal), -duals[i]):
                duals[i] += step
                weights[buckets] += step * label * values
                max_step = max(max_step, abs(step))
        if max_step < tolerance:
            break
    return weights


def _fit_one_vs_one(
    profiles_by_class: Mapping[str, Sequence[NgramProfile]], rng: np.random.Generator
) -> OneVsOneClassifier:
    classes = sorted(profiles_by_class)
    weights = np.zeros((1 << _BUCKET_BITS, math.comb(len(classes), 2)), np.float32)
    for pair_idx, (positive_class, negative_class) in enumerate(
        combinations(classes, 2)
    ):
        weights[:, pair_idx] = fit_linear_svm(
            profiles_by_class[positive_class], profiles_by_class[negative_class], rng
        )
    return OneVsOneClassifier(classes, weights)


def _tokenize(text: bytes) -> list[bytes]:
    """Split the text into lowercase words, or return an empty list if it has no letters."""
    decoded = text.decode(errors="replace")
    return (
        split_normalised_words(decoded.lower().encode())
        if any(map(str.isalpha, decoded))
        else []
    )


def _build_ngram_profile(words: Sequence[bytes]) -> NgramProfile:
    """Hash the 2- to 4-byte n-grams; return the non-empty buckets and the square roots of their relative frequencies."""
    byte_values = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8).astype(
        np.uint32
    )
    ngrams, buckets = byte_values, []
    for length in range(2, _MAX_NGRAM_LENGTH + 1):
        ngrams = ngrams[:-1] << 8 | byte_values[length - 1 :]
        buckets.append(ngrams * _HASH_MULTIPLIER >> (32 - _BUCKET_BITS))
    counts = np.bincount(np.concatenate(buckets))
    nonempty_buckets = np.flatnonzero(counts > 0)
    return nonempty_buckets, np.sqrt(
        counts[nonempty_buckets] / sum(map(len, buckets)), dtype=np.float32
    )
