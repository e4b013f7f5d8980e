"""Test that operators pass extra input columns through, regardless of their names."""

import pytest
from pyspark.sql.functions import col, lit

from heatledger.llm.decontamination import find_contamination
from heatledger.llm.language import fit_languages, identify_languages
from heatledger.llm.licenses import scan_licenses
from heatledger.llm.mixing import mix_sources
from heatledger.llm.quality import assess_quality
from heatledger.llm.simhash import drop_near_duplicates, group_near_duplicates
from heatledger.llm.substring_dedup import remove_repeats
from heatledger.llm.token_counts import count_tokens
from heatledger.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import collect_by_doc_id, generate_words, join_words

# Names that the operators use for output or intermediate columns, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = """
    row words lines i start end size pattern draw slice rank others row_key text_key fingerprint root label count gram
    place span votes quality toxicity language licenses N_WORDS n_tokens n_hit n_removed copies component_id a.b c`d
    passage back needed
""".split()

OPERATORS = {
    "mixing": lambda docs: mix_sources(docs, {"web": 1}).docs,
    "toxicity": lambda docs: score_toxicity(
        docs, fit_toxicity(docs, docs.withColumn("toxic", col("doc_id") % 2))
    ),
    "quality": assess_quality,
    "substring_dedup": remove_repeats,
    "licenses": scan_licenses,
    "language": lambda docs: identify_languages(docs, fit_languages(docs)),
    "token_counts": lambda docs: count_tokens(docs, {"a": -1.0}),
    "decontamination": lambda docs: find_contamination(
        docs, docs.withColumnRenamed("doc_id", "item_id")
    ),
    "drop_near_duplicates": drop_near_duplicates,
    "group_near_duplicates": group_near_duplicates,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_conflicting_column_names_do_not_affect_results(frame, name):
    rows = [
        (
            n,
            join_words(
                generate_words(n, 40), generate_words(9, 40), ["MIT", "License"]
            ),
            "en",
            "web",
        )
        for n in range(3)
    ]
    docs = frame(rows, "doc_id long, text string, lang string, source string")
    baseline = collect_by_doc_id(OPERATORS[name](docs))
    actual = collect_by_doc_id(
        OPERATORS[name](
            docs.select(
                "*",
                *[lit("extra").alias(column) for column in CONFLICTING_COLUMN_NAMES]
            )
        )
    )

    assert actual.keys() == baseline.keys() == {0, 1, 2}
    for doc_id, expected in baseline.items():
        passthrough_columns = (
            []
            if name == "group_near_duplicates"
            else [
                column
                for column in CONFLICTING_COLUMN_NAMES
                if column.lower() not in expected
            ]
        )
        assert actual[doc_id] == expected | dict.fromkeys(passthrough_columns, "extra")
