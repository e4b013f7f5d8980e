"""Test language identification: held-out accuracy, family- and language-level predictions, and edge cases."""

import random
import zlib

import numpy as np

from heatledger.llm import queries
from heatledger.llm.language import fit_languages, fit_linear_svm, identify_languages
from tests.compare import assert_same_rows
from tests.llm.corpus import collect_by_doc_id, read_table, collect_dicts

LABELLED_DOCS_SCHEMA = "doc_id long, text string, lang string"


def test_only_texts_without_letters_are_undetermined(spark, folder):
    docs = read_table(folder, "documents")
    predictions = collect_dicts(queries.predicted_languages(spark, folder))

    def build_expected_row(doc):
        held_out = (
            doc["doc_id"] is not None
            and zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1
        )
        return (
            doc["doc_id"],
            held_out,
            not any(character.isalpha() for character in doc["text"] or ""),
        )

    actual = [
        (row["doc_id"], row["held_out"], row["lang_pred"] == "und")
        for row in predictions
    ]
    assert_same_rows(actual, map(build_expected_row, docs))
    assert all(0 <= row["score"] <= 1 for row in predictions)
    assert {row["lang_pred"] for row in predictions} <= {
        doc["lang"] or "und" for doc in docs
    } | {"und"}


def test_held_out_accuracy(spark, data_root):
    predictions = collect_by_doc_id(
        queries.predicted_languages(spark, f"{data_root}/sf0.01")
    )
    docs = [
        doc
        for doc in read_table(f"{data_root}/sf0.01", "documents")
        if predictions[doc["doc_id"]]["held_out"]
    ]
    assert (
        np.mean(
            [predictions[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in docs]
        )
        > 0.98
    )


def test_distinguishes_closely_related_languages(frame):
    # Synthetic languages: those in the same family differ by only one syllable.
    germanic = ["og", "det", "en", "til", "som", "er"]
    romance = ["la", "que", "de", "os", "es", "un"]
    syllables = {
        "da": [*germanic, "øj"],
        "nb": [*germanic, "øy"],
        "es": [*romance, "ión"],
        "pt": [*romance, "ão"],
        "xx": ["ж", "щи"],
    }
    families = {
        "da": "germanic",
        "nb": "germanic",
        "es": "romance",
        "pt": "romance",
        "xx": "xx",
    }
    rng = random.Random(0)
    docs = frame(
        [
            (
                doc_id,
                " ".join("".join(rng.choices(syllables[lang], k=2)) for _ in range(30)),
                lang,
            )
            for doc_id, lang in enumerate(list(syllables) * 60)
        ],
        LABELLED_DOCS_SCHEMA,
    )
    predictions = collect_dicts(
        identify_languages(
            docs.filter("doc_id >= 200"), fit_languages(docs.filter("doc_id < 200"))
        )
    )
    assert all(
        (row["language"], row["language_family"])
        == (row["lang"], families[row["lang"]])
        for row in predictions
    )


def test_models_trained_on_zero_or_one_language(frame):
    docs = frame([(1, "hello", "en"), (2, "bonjour", None)], LABELLED_DOCS_SCHEMA)
    for train_docs, expected in (
        (docs.filter("doc_id = 2"), ("und", 0)),
        (docs, ("en", 1)),
    ):
        predictions = collect_dicts(identify_languages(docs, fit_languages(train_docs)))
        assert [(row["language"], row["language_score"]) for row in predictions] == [
            expected
        ] * 2


def test_linear_svm_minimises_loss():
    rng = np.random.default_rng(0)
    points, labels = rng.normal(size=(60, 5)).astype(np.float32), np.repeat([1, -1], 30)
    points[:30] += 0.7
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    profiles = [(np.arange(5), point) for point in points]
    weights = fit_linear_svm(
        profiles[:30], profiles[30:], rng, tolerance=1e-6, max_passes=1_000
    )[:5]
    gradient = (
        weights - 2 * (np.maximum(1 - labels * (points @ weights), 0) * labels) @ points
    )
    assert np.abs(gradient).max() < 1e-3
