"""Test the suffix automaton against brute force, and the spans reported by the license scanner."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from heatledger.llm import queries
from heatledger.llm.license_templates import NOTICES, TEMPLATES, LicenseTemplate
from heatledger.llm.licenses import LicenseScanner, scan_licenses
from heatledger.llm.suffix_automaton import SuffixAutomaton
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCS_SCHEMA,
    collect_by_doc_id,
    generate_words,
    read_table,
    collect_dicts,
    join_words,
)

LICENSE_BY_PHRASE = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
NOTICE_WORDS = {
    notice.label: brute_force.tokenize_normalized(notice.text) for notice in NOTICES
}


def named_licenses(doc: dict) -> tuple:
    words = brute_force.tokenize_normalized(doc["text"])
    matches = [
        (start, label)
        for phrase, label in LICENSE_BY_PHRASE.items()
        for start, window in enumerate(
            brute_force.windows(words, phrase.count(" ") + 1)
        )
        if " ".join(window) == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc["doc_id"],
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_license_names_match_brute_force(spark, folder):
    actual = collect_dicts(queries.license_findings(spark, folder))
    assert_same_rows(
        [tuple(row.values())[:6] for row in actual],
        map(named_licenses, read_table(folder, "documents")),
    )
    for row in actual:
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert 0 <= row["score"] <= 1 and bool(row["score"]) == bool(row["labels"])


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text("abc", max_size=10), max_size=4), st.text("abcd", max_size=25))
def test_matching_statistics_match_brute_force(templates, text):
    automaton = SuffixAutomaton(templates)
    expected = []
    prefixes = {
        (index, stop): template[:stop]
        for index, template in enumerate(templates)
        for stop in range(len(template) + 1)
    }
    for end in range(1, len(text) + 1):
        matches = [
            text[start:end]
            for start in range(end)
            if any(text[start:end] in template for template in templates)
        ]
        for longest_match in matches[:1]:
            expected.append(
                (
                    end,
                    len(longest_match),
                    {
                        pos
                        for pos, prefix in prefixes.items()
                        if prefix.endswith(longest_match)
                    },
                )
            )
    actual = [
        (end, length, set(automaton.places[state]))
        for end, length, state in automaton.matching_statistics(text)
    ]
    assert actual == expected


@pytest.mark.parametrize("label", NOTICE_WORDS)
def test_reworded_notice_matches_as_single_span(label):
    words = NOTICE_WORDS[label]
    reworded = [
        *words[:8],
        "changed",
        *words[9:25],
        *generate_words(0, 10),
        *words[25:],
    ]
    _, spans = LicenseScanner(NOTICES, 4, 20).scan(
        join_words(generate_words(1, 100), reworded, generate_words(2, 50)).encode()
    )
    ((start, end, _, actual_label, coverage),) = spans
    assert (start, end, actual_label, coverage) == (
        100,
        100 + len(reworded),
        label,
        (len(words) - 1) / len(words),
    )


def test_distant_or_reversed_fragments_are_not_chained():
    words = NOTICE_WORDS["mit"]
    scanner = LicenseScanner(TEMPLATES, 4, 20)
    first = words[:30]
    second = words[30:60]
    third = words[60:]
    assert (
        scanner.scan(
            join_words(
                first, generate_words(0, 21), second, generate_words(1, 21), third
            ).encode()
        )[1]
        == []
    )
    assert scanner.scan(join_words(third, second, first).encode())[1] == []
    _, repeated_spans = scanner.scan(join_words(words, words).encode())
    assert [span[:2] for span in repeated_spans] == [
        (0, len(words)),
        (len(words), 2 * len(words)),
    ]


def test_custom_templates_and_overlapping_names(frame):
    templates = [
        LicenseTemplate("echo", "ha ha"),
        LicenseTemplate("blank", "..."),
        LicenseTemplate("poem", join_words(generate_words(0, 20)), 0.5),
    ]
    actual = collect_by_doc_id(
        scan_licenses(
            frame(
                [(1, "Ha, ha, HA"), (2, join_words(generate_words(0, 15)))], DOCS_SCHEMA
            ),
            templates,
        )
    )
    assert [(span["start"], span["label"]) for span in actual[1]["license_spans"]] == [
        (0, "echo"),
        (1, "echo"),
    ]
    assert (actual[2]["licenses"], actual[2]["license_score"]) == (["poem"], 0.75)
