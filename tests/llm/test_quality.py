"""Test text statistics against brute force, and the label model fitted by expectation-maximisation."""

import numpy as np
import pytest

from heatledger.llm import queries
from heatledger.llm.quality import LabelingRule, fit_label_model, score_quality
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import collect_by_doc_id, read_table, collect_dicts


def counts(doc: dict) -> tuple:
    text = doc["text"] or ""
    words = brute_force.split_on_whitespace(text)
    lines = [line for line in text.split("\n") if brute_force.split_on_whitespace(line)]
    n_repeated = len(brute_force.find_repeated_positions([words], 3)[0])
    return (
        doc["doc_id"],
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeated,
        len(words) < 50 or 2 * n_repeated > len(words),
    )


def test_counts_match_brute_force(spark, folder):
    actual = collect_dicts(queries.quality_verdicts(spark, folder))
    assert_same_rows(
        [tuple(row.values())[:7] for row in actual],
        map(counts, read_table(folder, "documents")),
    )
    assert all(
        row["kept"] is (not row["base_failed"] and row["quality"] >= 0.5)
        for row in actual
    )


def test_quality_filter_agrees_with_unseen_labels(spark, data_root):
    actual = collect_by_doc_id(queries.quality_verdicts(spark, f"{data_root}/sf0.01"))
    labels = [
        row
        for row in read_table(f"{data_root}/sf0.01", "labels")
        if not actual[row["doc_id"]]["base_failed"]
    ]
    pass_rates = [
        np.mean(
            [actual[row["doc_id"]]["kept"] for row in labels if row["quality"] == label]
        )
        for label in (0, 1)
    ]
    assert pass_rates[0] < 0.1 and pass_rates[1] > 0.98


def make_voting_rules(count: int) -> tuple[list[LabelingRule], str]:
    rules = [
        LabelingRule(f"v{index}", f"v{index} = 1", f"v{index} = -1")
        for index in range(count)
    ]
    return rules, ", ".join(f"{rule.name} int" for rule in rules)


def test_label_model_recovers_accuracies_and_downweights_weak_rule(frame):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.85, 0.8, 0.55])
    true_labels = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((20_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((20_000, 5)) < 0.8)
    rules, schema = make_voting_rules(5)
    model = fit_label_model(frame(list(map(tuple, votes.tolist())), schema), rules)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.02)

    cases = frame([(1, 0, 0, 0, -1), (-1, 0, 0, 0, 1), (0, 0, None, 0, 0)], schema)
    weak_negative_score, strong_negative_score, abstain_score = [
        row["quality"] for row in collect_dicts(score_quality(cases, model))
    ]
    assert (
        weak_negative_score > 0.9
        and strong_negative_score < 0.2
        and abstain_score == pytest.approx(model.good_share)
    )


def test_clean_corpus_has_no_low_quality_predictions(frame):
    rules, schema = make_voting_rules(4)
    docs = frame(
        [(1, 1, 1, 1)] * 500 + [(1, 1, 0, 0)] * 500 + [(1, 1, 1, -1)] * 20, schema
    )
    assert (
        min(
            row["quality"]
            for row in collect_dicts(score_quality(docs, fit_label_model(docs, rules)))
        )
        > 0.5
    )
