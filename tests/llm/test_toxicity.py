"""Test the toxicity model: held-out accuracy, sparsity and edge cases."""

import zlib

import numpy as np
import pytest

from heatledger.llm import queries
from heatledger.llm.examples import SampleLimits, sample_examples
from heatledger.llm.toxicity import fit_toxicity, score_toxicity
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    collect_by_doc_id,
    generate_words,
    read_table,
    collect_dicts,
    join_words,
    write_corpus,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def held_out(doc_id) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_every_row_is_scored(spark, folder):
    predictions = collect_dicts(queries.toxicity_scores(spark, folder))
    assert len(predictions) == len(read_table(folder, "documents"))
    for row in predictions:
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        assert row["held_out"] is held_out(row["doc_id"])


def test_held_out_accuracy(spark, data_root):
    predictions = collect_by_doc_id(
        queries.toxicity_scores(spark, f"{data_root}/sf0.1")
    )
    labels = [
        row
        for row in read_table(f"{data_root}/sf0.1", "labels")
        if held_out(row["doc_id"])
    ]
    positive_rates = [
        np.mean(
            [
                predictions[row["doc_id"]]["predicted"]
                for row in labels
                if row["toxic"] == label
            ]
        )
        for label in (0, 1)
    ]
    assert positive_rates[0] < 0.01 and positive_rates[1] > 0.85


def test_held_out_labels_do_not_leak_into_training(spark, corpora, tmp_path):
    sample_dir = corpora["sample"]
    documents = [tuple(row.values()) for row in read_table(sample_dir, "documents")]
    labels = [
        (row["doc_id"], 1, row["toxic"] ^ held_out(row["doc_id"]))
        for row in read_table(sample_dir, "labels")
    ]
    altered_dir = write_corpus(tmp_path, documents=documents[::-1], labels=labels)
    assert collect_sorted_rows(
        queries.toxicity_scores(spark, altered_dir)
    ) == collect_sorted_rows(queries.toxicity_scores(spark, sample_dir))


def test_learns_skip_gram_with_sparse_weights(frame):
    # Synthetic data: "zog" two words before "blit" is toxic; the reverse order is not.
    def make_text(seed, toxic, length=40):
        first, second = ("Zog", "blit!") if toxic else ("blit", "zog")
        return join_words(
            generate_words(seed, length),
            [first],
            generate_words(-seed - 1, 1),
            [second],
        )

    model = fit_toxicity(
        frame([(n, make_text(n, n % 2)) for n in range(400)], DOCS_SCHEMA),
        frame([(n, n % 2) for n in range(400)], LABELS_SCHEMA),
    )
    assert 0 < len(model.weights) < 20
    scores = collect_by_doc_id(
        score_toxicity(
            frame(
                [(label, make_text(999, label, 50_000)) for label in (0, 1)],
                DOCS_SCHEMA,
            ),
            model,
        )
    )
    assert scores[0]["toxicity"] < 0.1 and scores[1]["toxicity"] > 0.9


def test_detects_unseen_inflection_of_toxic_word(frame):
    # Synthetic data: words that begin with "zögblit" are toxic, and every example has a unique suffix.
    def make_text(seed, toxic):
        return join_words(
            generate_words(seed, 40), [f"{'zögblit' if toxic else 'zögmarn'}{seed}"]
        )

    model = fit_toxicity(
        frame([(n, make_text(n, n % 2)) for n in range(400)], DOCS_SCHEMA),
        frame([(n, n % 2) for n in range(400)], LABELS_SCHEMA),
    )
    scores = collect_by_doc_id(
        score_toxicity(
            frame([(label, make_text(999, label)) for label in (0, 1)], DOCS_SCHEMA),
            model,
        )
    )
    assert scores[0]["toxicity"] < 0.1 and scores[1]["toxicity"] > 0.9


def test_scores_are_zero_without_toxic_examples(frame):
    docs = frame([(1, "fine"), (2, None)], DOCS_SCHEMA)
    assert [
        row["toxicity"]
        for row in collect_dicts(
            score_toxicity(docs, fit_toxicity(docs, frame([], LABELS_SCHEMA)))
        )
    ] == [0, 0]


def test_sample_is_bounded_balanced_and_deterministic(frame):
    docs = frame(
        [(n, f"text {n}" * (100_000 if n == 0 else 1)) for n in range(2_000)],
        DOCS_SCHEMA,
    )
    labels = frame([(n, int(n < 30)) for n in range(2_000)], "doc_id long, label int")
    sample = sample_examples(
        docs, labels, SampleLimits(rows=100, text_bytes=10_000), seed=0
    )
    assert (
        len(sample.texts) <= 100
        and sample.labels.count(1) == 29
        and sample.labels.count(0) > 30
    )
    assert sample.rates == {1: 1.0, 0: pytest.approx(50 / 1_970)}
    assert sample == sample_examples(
        docs.repartition(7), labels.repartition(3), SampleLimits(100, 10_000), seed=0
    )
