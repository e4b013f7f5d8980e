"""Test winnowing-based decontamination against SQL and brute-force references."""

import random

import pytest

from heatledger.llm import queries, sql
from heatledger.llm.decontamination import find_contamination
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import DOCS_SCHEMA, collect_by_doc_id, generate_words, join_words

ITEMS_SCHEMA = "item_id long, text string"


def test_report_matches_sql(spark, folder):
    actual = queries.benchmark_overlap(spark, folder).toArrow()
    expected = brute_force.run_duckdb_query(sql.BENCHMARK_OVERLAP_SQL, folder)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "window, gram, letters", [(13, 6, "ab"), (7, 3, "abc"), (5, 8, "abcd")]
)
def test_every_shared_window_is_found(frame, as_if_huge, window, gram, letters):
    rng = random.Random(window)
    texts = [rng.choices(letters, k=rng.randint(0, 60)) for _ in range(150)]
    items = list(
        enumerate(
            rng.choices(letters, k=length)
            for length in (0, 3, 5, 7, 9, 12, 13, 14, 40, 90)
        )
    )
    actual = collect_by_doc_id(
        find_contamination(
            frame(
                [(doc_id, join_words(words)) for doc_id, words in enumerate(texts)],
                DOCS_SCHEMA,
            ),
            frame(
                [(item_id, join_words(words)) for item_id, words in items], ITEMS_SCHEMA
            ),
            window,
            gram=gram,
        )
    )
    for doc_id, words in enumerate(texts):
        positions, item_ids = brute_force.find_benchmark_hits(words, items, window)
        spans = actual[doc_id]["hit_spans"]
        assert [
            pos for span in spans for pos in range(span["start"], span["end"])
        ] == sorted(positions)
        assert actual[doc_id]["item_ids"] == sorted(item_ids)


def test_contamination_threshold_is_five_percent_of_words(frame):
    item = generate_words(0, 40)
    docs = frame(
        [
            (length, join_words(item[5:18], generate_words(1, length - 13)))
            for length in (260, 261)
        ],
        DOCS_SCHEMA,
    )
    actual = collect_by_doc_id(
        find_contamination(docs, frame([(1, join_words(item))], ITEMS_SCHEMA))
    )
    assert [(actual[n]["n_hit"], actual[n]["contaminated"]) for n in (260, 261)] == [
        (13, True),
        (13, False),
    ]


def test_empty_benchmark_produces_no_hits(frame):
    (row,) = collect_by_doc_id(
        find_contamination(
            frame([(1, "some words")], DOCS_SCHEMA), frame([], ITEMS_SCHEMA)
        )
    ).values()
    assert (row["n_words"], row["hit_spans"], row["item_ids"], row["contaminated"]) == (
        2,
        [],
        [],
        False,
    )


def test_common_phrase_does_not_cause_join_explosion(spark):
    # Synthetic data: all texts share 12 words, one short of a window. Only document 7 also matches an item's next word.
    phrase = "choose the one answer that best completes each of the following short"
    ids = spark.range(20_000)
    items = ids.selectExpr(
        "id AS item_id", f"concat('q', id, ' {phrase} a', id) AS text"
    )
    docs = ids.selectExpr(
        "id AS doc_id",
        f"concat('d', id, ' {phrase} ', if(id = 7, 'a', 'b'), id) AS text",
    )
    actual = (
        find_contamination(docs, items)
        .filter("n_hit > 0")
        .select("doc_id", "n_hit", "item_ids")
    )
    assert [tuple(row) for row in actual.collect()] == [(7, 13, [7])]
