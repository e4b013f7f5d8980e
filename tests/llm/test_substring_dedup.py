"""Test substring deduplication against SQL and brute-force references."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from heatledger.llm import queries, sql
from heatledger.llm.substring_dedup import find_long_factors, remove_repeats
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import DOCS_SCHEMA, collect_by_doc_id, generate_words, join_words


def test_report_matches_sql(spark, folder):
    actual = queries.repeated_passages(spark, folder).toArrow()
    expected = brute_force.run_duckdb_query(sql.REPEATED_PASSAGES_SQL, folder)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from("abc"), max_size=25), max_size=5),
    st.integers(1, 6),
)
def test_factors_cover_exactly_the_repeated_windows(segments, window):
    covered = [set() for _ in segments]
    for index, start, end in find_long_factors(
        [" ".join(segment).encode() for segment in segments], window
    ):
        covered[index].update(range(start, end))
    assert covered == brute_force.find_repeated_positions(segments, window)


def test_finds_window_spanning_factor_boundary():
    factors = find_long_factors([b"a b c d e f", b"a b c d e", b"c d e f"], 4)
    assert [factor[1:] for factor in factors if factor[0] == 0] == [(0, 5), (2, 6)]


@pytest.mark.parametrize(
    "window, anchor, block_windows",
    [(10, 2, None), (10, 2, 40), (10, 10, 3), (12, 1, 500)],
)
def test_removes_all_repeats_with_skewed_anchors(
    frame, as_if_huge, window, anchor, block_windows
):
    rng = random.Random(window)
    passage = generate_words(0, 30)
    texts = [rng.choices("abc", k=rng.randint(0, 200)) for _ in range(40)]
    texts += [
        generate_words(seed, seed % 9)
        + passage[seed % 7 :]
        + generate_words(-seed - 999, 12)
        for seed in range(1, 150)
    ]
    texts += [generate_words(500, 40)] * 60 + [["la"] * 700]
    docs = frame(
        [(doc_id, join_words(words)) for doc_id, words in enumerate(texts)], DOCS_SCHEMA
    )
    actual = collect_by_doc_id(remove_repeats(docs, window, anchor, block_windows))
    for doc_id, (words, removed) in enumerate(
        zip(texts, brute_force.find_repeated_positions(texts, window))
    ):
        assert actual[doc_id]["text"].split() == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        spans = actual[doc_id]["removed_spans"]
        assert [
            pos for span in spans for pos in range(span["start"], span["end"])
        ] == sorted(removed)


def test_preserves_whitespace(frame):
    docs = frame(
        [
            (1, "Title\n\na b c\nend  here\n"),
            (2, "a b\tc"),
            (3, "  left \n alone "),
            (4, None),
        ],
        DOCS_SCHEMA,
    )
    texts = {
        doc_id: row["text"]
        for doc_id, row in collect_by_doc_id(remove_repeats(docs, window=3)).items()
    }
    assert texts == {1: "Title\n\nend  here", 2: "", 3: "  left \n alone ", 4: None}
