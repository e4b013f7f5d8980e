"""Test token counts against exhaustive segmentation and SentencePiece."""

import os
import re

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from heatledger.llm import queries
from heatledger.llm.token_counts import (
    UNKNOWN_PENALTY,
    PrefixTrie,
    count_tokens,
    build_suffix_scores,
    read_piece_scores,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import DOCS_SCHEMA, read_table, collect_dicts


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


def enumerate_segmentations(word: str, scores: dict, unknown_score: float):
    """Yield the score and negated token count of every segmentation of ``word``."""
    if not word:
        yield 0, 0
    for end in range(1, len(word) + 1):
        prefix = word[:end]
        if prefix in scores or end == 1:
            score, n_tokens = (
                (scores[prefix], 1)
                if prefix in scores
                else (unknown_score, len(prefix.encode()))
            )
            yield from (
                (score + suffix_score, neg_suffix_count - n_tokens)
                for suffix_score, neg_suffix_count in enumerate_segmentations(
                    word[end:], scores, unknown_score
                )
            )


def reference_token_count(
    word: str, scores: dict, unknown_score: float, max_piece_length: int
) -> int:
    best = [(0.0, 0)]
    for end, char in enumerate(word, 1):
        starts = [
            start
            for start in range(max(end - max_piece_length, 0), end)
            if word[start:end] in scores
        ]
        candidates = [
            (best[start][0] + scores[word[start:end]], best[start][1] - 1)
            for start in starts
        ]
        fallback = (
            []
            if char in scores
            else [(best[-1][0] + unknown_score, best[-1][1] - len(char.encode()))]
        )
        best.append(max(candidates + fallback))
    return -best[-1][1]


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4), st.integers(-6, -1), max_size=15
    ),
    st.lists(st.text("abé😀", max_size=8), max_size=10),
)
def test_trie_finds_best_segmentation(scores, words):
    trie = PrefixTrie(build_suffix_scores(scores), -9)
    assert [trie.insert(word) for word in words] == [
        -max(enumerate_segmentations(word, scores, -9))[1] for word in words
    ]
    assert len(trie) == len(
        {word[:end] for word in words for end in range(1, len(word) + 1)}
    )


def test_report_matches_per_word_viterbi(spark, folder, model_path):
    scores = read_piece_scores(model_path)
    expected = []
    unknown_score = min(scores.values()) - UNKNOWN_PENALTY
    max_piece_length = max(map(len, scores))
    for doc in read_table(folder, "documents"):
        words = (
            re.findall("▁+[^▁]*", f" {doc['text']}".replace(" ", "▁"))
            if doc["text"]
            else []
        )
        n_tokens = sum(
            reference_token_count(word, scores, unknown_score, max_piece_length)
            for word in words
        )
        expected.append((doc["doc_id"], len(words), n_tokens))
    assert_same_rows(queries.token_counts(spark, folder), expected)


def test_counts_approximate_sentencepiece(spark, corpora, model_path):
    texts = [doc["text"] for doc in read_table(corpora["sample"], "documents")]
    expected_total = sum(
        map(
            len,
            sentencepiece.SentencePieceProcessor(model_file=model_path).encode(texts),
        )
    )
    actual = collect_dicts(queries.token_counts(spark, corpora["sample"]))
    assert sum(row["n_tokens"] for row in actual) == pytest.approx(
        expected_total, rel=0.1
    )


def test_spaces_and_unknown_characters(frame):
    docs = frame([(1, "ab  ab"), (2, "é"), (3, " "), (4, ""), (5, None)], DOCS_SCHEMA)
    actual = count_tokens(docs, {"▁": -1.0, "▁▁": -1.5, "ab": -1.0, "▁ab": -1.2}).drop(
        "text"
    )
    assert_same_rows(actual, [(1, 2, 3), (2, 1, 3), (3, 1, 1), (4, 0, 0), (5, 0, 0)])
