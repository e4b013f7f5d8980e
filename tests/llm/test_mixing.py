"""Test source mixing: per-source targets, min-cost token flow and document sampling."""

import math
from collections import Counter
from itertools import cycle, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from heatledger import session
from heatledger.llm import queries
from heatledger.llm.mixing import expand_copies, mix_sources
from heatledger.llm.token_flow import COST_STEPS_PER_PASS, route_tokens
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import read_table, collect_dicts


def compute_capped_targets(sizes: dict) -> dict:
    """Allocate the budget by weight, capping sources and redistributing the excess until none exceeds its cap."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((3, 1, 2))
        )
    )
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 2.0 * sizes[source]
            for source in uncapped_weights
            if shares[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_report_meets_its_targets(spark, folder):
    docs = [
        (
            row["doc_id"],
            row["source"],
            len(brute_force.split_on_whitespace(row["text"])),
        )
        for row in read_table(folder, "documents")
    ]
    sizes = Counter()
    for _, source, size in docs:
        sizes[source] += size
    targets = compute_capped_targets(sizes)

    actual = collect_dicts(queries.source_mix(spark, folder))
    assert_same_rows(
        [
            (row["doc_id"], row["size"], row["source_size"], row["target"])
            for row in actual
        ],
        [
            (doc_id, size, sizes[source], targets[source])
            for doc_id, source, size in docs
        ],
    )
    assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in actual)
    for source, target in targets.items():
        source_rows = [row for row in actual if row["source"] == source]
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2 + 1
        )


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.dictionaries(
        st.sampled_from(["a", "b", "c", "ab", "bc", "ac"]).map(tuple),
        st.integers(0, 2),
        max_size=4,
    ),
    st.fixed_dictionaries({source: st.integers(0, 5) for source in "abc"}),
)
def test_route_tokens_finds_min_cost_max_flow(sizes, quotas):
    def compute_objective(supplied):
        costs = [
            math.ceil(n * COST_STEPS_PER_PASS / sizes[pattern])
            for pattern in sizes
            for n in range(1, supplied[pattern] + 1)
        ]
        return len(costs), -sum(costs)

    def enumerate_splits(pattern):
        amounts = product(range(2 * sizes[pattern] + 1), repeat=len(pattern))
        return [
            dict(zip(pattern, split))
            for split in amounts
            if sum(split) <= 2 * sizes[pattern]
        ]

    feasible = [
        {pattern: sum(split.values()) for pattern, split in zip(sizes, allocation)}
        for allocation in product(*map(enumerate_splits, sizes))
        if all(
            sum(split.get(source, 0) for split in allocation) <= quota
            for source, quota in quotas.items()
        )
    ]
    flow = route_tokens(sizes, quotas, max_repeats=2)
    for source, quota in quotas.items():
        assert flow[source].total() <= quota and all(
            source in pattern for pattern in flow[source]
        )
    assert compute_objective(sum(flow.values(), Counter())) == max(
        map(compute_objective, feasible)
    )


@pytest.fixture
def overlapping(frame):
    memberships = [
        ["web"],
        ["web", "news"],
        ["news", "web", "web"],
        ["web"],
        ["unweighted"],
        [],
        None,
    ]
    return frame(
        [(n, memberships[n % 7], 10 + n % 5) for n in range(700)],
        "doc_id long, tags array<string>, n long",
    )


def run_mix_sources(docs, seed=0):
    return mix_sources(
        docs, {"web": 1, "news": 1}, budget=4 / 7, sources="tags", size="n", seed=seed
    )


def test_shared_documents_are_assigned_to_source_without_exclusive_documents(
    overlapping,
):
    mixed = run_mix_sources(overlapping)
    copies = collect_dicts(expand_copies(mixed.docs))
    assert len(copies) == 400
    assert all(
        row["copy"] == 0 and row["taken_for"] == min(row["tags"]) for row in copies
    )
    expected = [
        ("news", 2400, 2400.0, 2400),
        ("web", 4800, 2400.0, 2400),
        ("unweighted", 1200, 0.0, 0),
    ]
    assert_same_rows(mixed.sources, expected)


def test_sampling_depends_on_seed_but_not_partitioning(spark, overlapping):
    docs = overlapping.filter("doc_id % 7 != 1")
    baseline = collect_sorted_rows(run_mix_sources(docs).docs)
    with session.settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        assert (
            collect_sorted_rows(run_mix_sources(docs.repartition(5)).docs) == baseline
        )
    assert collect_sorted_rows(run_mix_sources(docs, seed=1).docs) != baseline
