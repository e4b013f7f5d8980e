"""Physical plan regression tests that guard against shuffling text columns or adding Python UDFs."""

import re

import pytest

from heatledger.llm import frames, queries
from heatledger.scale.scratch import materialize


@pytest.fixture
def plans_of(spark, corpora, as_if_huge, capsys, monkeypatch):
    """Return a function that collects the plans of a report's materialized intermediate tables, then of its result."""
    plans = []

    def capture_plan(df):
        df.explain("formatted")
        plans.append(capsys.readouterr().out)
        return df

    def collect_plans(report):
        capture_plan(report(spark, corpora["sample"]))
        return plans

    monkeypatch.setattr(frames, "materialize", lambda df: materialize(capture_plan(df)))
    return collect_plans


def shuffles_text_columns(plans: str) -> bool:
    return any(
        re.search(r"\b(text|words)#", columns)
        for columns in re.findall(r"\) Exchange\nInput .*", plans)
    )


@pytest.mark.parametrize(
    "report", [queries.quality_verdicts, queries.benchmark_overlap]
)
def test_plans_have_no_python_udfs_or_text_shuffles(plans_of, report):
    plans = "\n".join(plans_of(report))
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", plans
    ) and not shuffles_text_columns(plans)


def test_source_mix_does_not_shuffle_text_columns(plans_of):
    assert not shuffles_text_columns("\n".join(plans_of(queries.source_mix)))


@pytest.mark.parametrize(
    "report",
    [
        queries.toxicity_scores,
        queries.license_findings,
        queries.predicted_languages,
        queries.token_counts,
    ],
)
def test_final_plan_has_one_arrow_eval_and_no_exchange(plans_of, report):
    plan = plans_of(report)[-1]
    assert plan.count(") ArrowEvalPython") == 1 and "Exchange" not in plan
