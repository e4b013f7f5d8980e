"""Count tokens for a unigram tokenizer (Kudo, 2018) using Viterbi segmentation memoised in a trie.

The best segmentation of a prefix does not depend on what follows it. Each task therefore inserts the
distinct pre-tokens of a batch into a trie, computes the forward score once per node, and stores the
token count of each terminal node. A document's count is the sum over its pre-tokens; no shuffle is needed.
"""

import math
from array import array
from collections.abc import Iterable, Iterator, Mapping

import sentencepiece
from pyspark.sql import DataFrame

from heatledger.llm.frames import with_struct_fields
from heatledger.llm.tasks import apply_batch_udf
from heatledger.llm.words import TEXT_BYTES

# Represents a space in the pieces of a SentencePiece vocabulary.
SPACE_MARK = "▁"

# An out-of-vocabulary character scores this much below the least likely piece.
UNKNOWN_PENALTY = 10.0

MAX_PIECES = 1_000_000

_CODE_POINT_BITS = 21
_MAX_TRIE_NODES = 100_000


def read_piece_scores(model_path: str) -> dict[str, float]:
    """Read the log probability of each non-special piece from a local SentencePiece model file.

    A unigram model stores these directly. A BPE model stores integer merge ranks, which are converted
    to probabilities using Zipf's law; the resulting counts only approximate those of the BPE tokenizer.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    normal_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in normal_ids
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {
        piece: -math.log(rank * harmonic_sum) for rank, piece in enumerate(scores, 1)
    }


def count_tokens(docs: DataFrame, scores: Mapping[str, float]) -> DataFrame:
    """Add ``n_pre_tokens`` and ``n_tokens``, the length of the most likely segmentation under ``scores``.

    The text is prefixed with a space, and a pre-token is a run of spaces plus everything up to the next
    space. Out-of-vocabulary characters fall back to one token per UTF-8 byte. Ties are broken by the
    shortest segmentation. Null and empty texts have no tokens, and duplicate rows get the same counts.
    Raises ValueError instead of broadcasting a vocabulary larger than ``MAX_PIECES``.
    """
    if len(scores) > MAX_PIECES:
        raise ValueError(f"More than {MAX_PIECES} pieces")
    broadcast_scores = docs.sparkSession.sparkContext.broadcast(
        build_suffix_scores(scores)
    )
    unknown_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY

    def count_batch_tokens(rows: Iterator[tuple[bytes]]) -> Iterator[tuple[int, int]]:
        texts = [text for (text,) in rows]
        distinct_pre_tokens = set()
        for text in texts:
            distinct_pre_tokens.update(_pre_tokenize(text))
        counts = _count_tokens_per_pre_token(
            distinct_pre_tokens, broadcast_scores.value, unknown_score
        )
        for pre_tokens in map(_pre_tokenize, texts):
            yield len(pre_tokens), sum(map(counts.__getitem__, pre_tokens))

    return with_struct_fields(
        docs,
        apply_batch_udf(
            count_batch_tokens, "n_pre_tokens long, n_tokens long", TEXT_BYTES
        ),
    )


def build_suffix_scores(scores: Mapping[str, float]) -> dict[str, float]:
    """Return ``scores`` plus ``-inf`` for each suffix that is not itself a piece, so a backward search can stop early."""
    return {
        piece[start:]: -math.inf for piece in scores for start in range(1, len(piece))
    } | dict(scores)


class PrefixTrie:
    """A trie of pre-tokens whose nodes store the score and token count of their prefix's best segmentation."""

    def __init__(self, suffix_scores: Mapping[str, float], unknown_score: float):
        self._endings = suffix_scores
        self._unknown = unknown_score
        self._children: dict[int, int] = {}
        self._scores = array("d", [0.0])
        self._counts = array("q", [0])

    def __len__(self) -> int:
        return len(self._children)

    def insert(self, pre_token: str) -> int:
        """Insert the pre-token, creating any missing nodes, and return its token count."""
        node, path = 0, [0]
        for character in pre_token:
            edge = node << _CODE_POINT_BITS | ord(character)
            node = self._children.get(edge)
            if node is None:
                node = self._children[edge] = len(self._scores)
                self._score_next(pre_token, path)
            path.append(node)
        return self._counts[node]

    def _score_next(self, pre_token: str, ancestors: list[int]) -> None:
        """Run one Viterbi step: score each piece that ends at the new node from the ancestor where it starts."""
        scores = self._scores
        counts = self._counts
        end = len(ancestors)
        last_char = pre_token[end - 1]
        parent = ancestors[-1]
        best_score = scores[parent] + self._endings.get(last_char, -math.inf)
        best_count = counts[parent] + 1
        if best_score == -math.inf:
            best_score = scores[parent] + self._unknown
            best_count = counts[parent] + len(last_char.encode())
        for start in range(end - 2, -1, -1):
            score = self._endings.get(pre_token[start:end])
            if score is None:
                break
            ancestor = ancestors[start]
            score += scores[ancestor]
            if (
                score > best_score
                or score == best_score
                and counts[ancestor] < best_count
            ):
                best_score = score
                best_count = counts[ancestor] + 1
        scores.append(best_score)
        counts.append(best_count)


def _count_tokens_per_pre_token(
    pre_tokens: Iterable[bytes],
    suffix_scores: Mapping[str, float],
    unknown_score: float,
) -> dict[bytes, int]:
    """Count tokens per pre-token. Sorted insertion never revisits a finished branch, so resetting a full trie is cheap."""
    trie = PrefixTrie(suffix_scores, unknown_score)
    counts = {}
    for pre_token in sorted(pre_tokens):
        if len(trie) > _MAX_TRIE_NODES:
            trie = PrefixTrie(suffix_scores, unknown_score)
        counts[pre_token] = trie.insert(pre_token.decode(errors="replace"))
    return counts


def _pre_tokenize(text: bytes) -> list[bytes]:
    if not text:
        return []
    space_mark = SPACE_MARK.encode()
    delimited_text = space_mark + text.replace(space_mark, b" ").replace(
        b" ", b" " + space_mark
    )
    return delimited_text.replace(space_mark + b" ", space_mark).split(b" ")
