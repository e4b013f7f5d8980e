"""Deduplicate substrings using relative Lempel-Ziv parsing (Kuruppu et al., 2010).

The corpus is its own reference, partitioned into blocks by content. Every window of words has an *anchor*
(its minimizer, the k-gram with the lowest hash), so equal windows have equal anchors. A block holds the text
segments around one anchor. It is the only block in which those segments can match a factor at least one
window long, so parsing each segment there is equivalent to parsing every document against every block.

1. Split each text into segments, and keep those whose anchor also occurs elsewhere.
2. Shuffle their words to the blocks. The windows of a frequent anchor are hash-partitioned across several blocks.
3. Index each block with a suffix array, and factor its pieces greedily against it.
4. Remove the long factors from the documents.

Hashes are used only for partitioning. Factors are found by comparing the words themselves.
"""

import re
from array import array
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import count, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.functions.columns import alias_expressions, with_columns
from heatledger.llm.frames import (
    TEXT_KEY,
    join_on_text_key,
    checkpoint_and_cleanup,
    get_shuffle_partitions,
    with_struct_fields,
)
from heatledger.llm.hashing import chained, sliding_reduce, hash_words
from heatledger.llm.tasks import map_partitions, apply_row_udf
from heatledger.llm.words import TEXT_BYTES

Span = tuple[int, int]

# The default block size is a quarter of an average task's windows, clamped to these bounds.
_MIN_BLOCK_WINDOWS = 1_000
_MAX_BLOCK_WINDOWS = 50_000

# Periodic text repeats one anchor indefinitely, so also split segments when the anchor position crosses a multiple of this.
_SEGMENT_STEP = 128

# Approximate size limit of each task's cache of emitted pieces.
_MEMORY_BYTES = 16 * 2**20

_ID_BYTES = array("I").itemsize
_WORD_WITH_SPACE = re.compile(rb"\S+\s*")


def remove_repeats(
    docs: DataFrame, window: int = 35, anchor: int = 8, block_windows: int | None = None
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including the first,
    and repeats within a document count. ``anchor`` (words per k-gram) and ``block_windows`` (windows
    per block, by default sized from the data) affect only performance.

    Replaces ``text`` with the remaining text, preserving its spacing. Adds the input's ``n_words``, ``removed_spans``
    (disjoint, zero-based ``start``, ``end`` word offsets, end exclusive) and ``n_removed``. Texts without
    repeats are unchanged, including null and empty texts and those shorter than a window. Ids are ignored:
    duplicate rows count as repeats of each other, so their texts are emptied.
    """
    segments_df = _find_candidate_segments(
        docs, window, min(anchor, window), block_windows
    )
    texts_df = docs.groupBy(*alias_expressions(text_key=TEXT_KEY)).agg(
        *alias_expressions(text=f"first({TEXT_BYTES})", copied="count(*) > 1")
    )
    texts_df = texts_df.join(segments_df, "text_key", "left").filter(
        "copied OR stretches IS NOT NULL"
    )

    # A task's output depends on the rows it has already seen, so sort to keep task retries deterministic.
    texts_df = texts_df.sortWithinPartitions("text_key")
    span_schema = "text_key binary, start int, end int"
    pieces_df = map_partitions(
        texts_df,
        partial(_emit_block_pieces, window),
        f"anchor long, block long, {span_schema}, piece binary",
    )
    blocks_df = pieces_df.repartition("anchor", "block").sortWithinPartitions(
        "anchor", "block"
    )
    factors_df = map_partitions(
        blocks_df, partial(_find_duplicate_spans, window), span_schema
    )

    joined_df, match_col = join_on_text_key(
        docs,
        factors_df.groupBy("text_key").agg(
            *alias_expressions(spans="collect_set(struct(start, end))")
        ),
    )
    result_schema = "text string, n_words long, removed_spans array<struct<start: int, end: int>>, n_removed long"
    result_col = apply_row_udf(
        _remove_spans,
        result_schema,
        "CAST(text AS binary)",
        f"{match_col}.spans.start",
        f"{match_col}.spans.end",
    )
    return with_struct_fields(joined_df, result_col).drop(match_col)


def find_long_factors(
    pieces: Sequence[bytes], window: int
) -> Iterator[tuple[int, int, int]]:
    """Parse each piece greedily against the rest of its block, yielding ``(piece_index, start, end)`` per long factor.

    A plain greedy parse would miss a repeated window that straddles two factors, so parsing resumes
    at the first window that extends past the factor instead of at the factor's end.
    """
    word_ids = defaultdict(count().__next__)
    encoded_pieces = [
        array("I", map(word_ids.__getitem__, piece.split())).tobytes()
        for piece in pieces
    ]
    starts = [
        range(len(encoded) // _ID_BYTES - window + 1) for encoded in encoded_pieces
    ]
    suffixes = [
        b"",
        *sorted(
            encoded[offset * _ID_BYTES :]
            for encoded, piece_starts in zip(encoded_pieces, starts)
            for offset in piece_starts
        ),
        b"",
    ]
    for piece_index, encoded in enumerate(encoded_pieces):
        offset = 0
        while offset in starts[piece_index]:
            suffix = encoded[offset * _ID_BYTES :]
            # The search finds the suffix itself; its longest match elsewhere is one of the two adjacent entries.
            rank = bisect_left(suffixes, suffix, hi=len(suffixes) - 1)
            length = max(
                _common_prefix_length(suffix, suffixes[rank - 1]),
                _common_prefix_length(suffix, suffixes[rank + 1]),
            )
            if length >= window:
                yield piece_index, offset, offset + length
            offset += max(length - window + 1, 1)


def _find_candidate_segments(
    docs: DataFrame, window: int, anchor: int, block_windows: int | None
) -> DataFrame:
    """Collect each text's potentially duplicated segments into ``stretches``, each with its anchor's block count."""
    result_schema = "anchor array<long>, first array<long>, last array<long>, periodic array<boolean>"
    segmented_df = docs.select(
        *alias_expressions(
            text_key=TEXT_KEY,
            of=apply_row_udf(
                partial(_segment_by_anchor, window, anchor), result_schema, TEXT_BYTES
            ),
        )
    )
    segments_df = checkpoint_and_cleanup(
        segmented_df.selectExpr(
            "text_key", "inline(arrays_zip(of.anchor, of.first, of.last, of.periodic))"
        )
    )

    location_hash_sql = "xxhash64(text_key, first)"
    anchors_df = segments_df.groupBy("anchor").agg(
        *alias_expressions(
            windows="sum(last - first + 1)",
            shared=f"bool_or(periodic) OR min({location_hash_sql}) != max({location_hash_sql})",
        )
    )
    anchors_df = checkpoint_and_cleanup(anchors_df.filter("shared").drop("shared"))
    if block_windows is None:
        windows_per_task = (
            anchors_df.agg(F.sum("windows")).first()[0] or 0
        ) // get_shuffle_partitions(docs.sparkSession)
        block_windows = min(
            max(windows_per_task // 4, _MIN_BLOCK_WINDOWS), _MAX_BLOCK_WINDOWS
        )

    # Hash partitioning splits segments into single windows, so scale a frequent anchor's block count by this factor.
    windows_per_segment = (window - anchor + 2) / 2
    n_blocks_sql = f"if(windows <= {block_windows}, 1, ceil(windows * {windows_per_segment}D / {block_windows}))"
    candidates_df = segments_df.join(
        with_columns(anchors_df, blocks=n_blocks_sql), "anchor"
    )
    return checkpoint_and_cleanup(
        candidates_df.groupBy("text_key").agg(
            *alias_expressions(
                stretches="collect_set(struct(anchor, first, last, blocks))"
            )
        )
    )


def _segment_by_anchor(
    window: int, anchor: int, text: bytes
) -> tuple[np.ndarray, ...] | None:
    """Return each same-anchor segment's anchor hash, first and last window, and whether the anchor recurs in it."""
    words = text.split()
    if len(words) < window:
        return None
    kgram_hashes = sliding_reduce(hash_words(words), anchor, chained)
    sort_keys = kgram_hashes >> 32 << 32 | np.arange(len(kgram_hashes), dtype=np.uint64)
    positions = sliding_reduce(sort_keys, window - anchor + 1, np.minimum).astype(
        np.uint32
    )
    anchors = kgram_hashes.take(positions).view(np.int64)
    position_buckets = positions // _SEGMENT_STEP
    ends = np.flatnonzero(
        (anchors[1:] != anchors[:-1]) | (position_buckets[1:] != position_buckets[:-1])
    )
    first = np.concatenate([[0], ends + 1])
    last = np.concatenate([ends, [len(positions) - 1]])
    return anchors[first], first, last, positions[first] != positions[last]


class _RecentPieceCache:
    """Counts a task's recently emitted pieces. Two copies prove a duplicate, so later ones need not be shuffled."""

    def __init__(self):
        self._times, self._bytes = Counter(), 0

    def twice_before(self, piece: bytes, block: int | None = None) -> bool:
        """Record a piece for one block, or a segment for all its blocks; return whether it was already seen twice."""
        if self._bytes > _MEMORY_BYTES:
            self._times, self._bytes = Counter(), 0
        occurrences = self._times[piece, block] = self._times[piece, block] + 1
        self._bytes += len(piece) if occurrences == 1 else 0
        return occurrences > 2


def _emit_block_pieces(window: int, texts: Iterator[tuple]) -> Iterator[tuple]:
    """Emit each segment's words, keyed by block. Known duplicate spans are emitted without their words."""
    cache = _RecentPieceCache()
    for text_key, text, is_duplicate, segments in texts:
        words, window_hashes = text.split(), None
        duplicate_spans = (
            [(0, len(words))] if is_duplicate and len(words) >= window else []
        )
        for anchor, first, last, n_blocks in map(dict.values, segments or ()):
            segment = b" ".join(words[first : last + window])
            if cache.twice_before(segment):
                duplicate_spans.append((first, last + window))
            elif n_blocks == 1:
                yield anchor, 0, text_key, first, last + window, segment
            else:
                window_hashes = (
                    window_hashes
                    or sliding_reduce(hash_words(words), window, chained).tolist()
                )
                for block, (start, end) in _hash_partition_windows(
                    window_hashes, range(first, last + 1), window, n_blocks
                ).items():
                    piece = b" ".join(words[start:end])
                    if cache.twice_before(piece, block):
                        duplicate_spans.append((start, end))
                    else:
                        yield anchor, block, text_key, start, end, piece
        for start, end in _merged(duplicate_spans):
            yield int.from_bytes(
                text_key[:8], signed=True
            ), start, text_key, start, end, None


def _hash_partition_windows(
    window_hashes: Sequence[int], starts: range, window: int, n_blocks: int
) -> dict[int, Span]:
    """Hash-partition windows so that equal ones share a block, and return the span covering each block's windows."""
    spans = {}
    for start in starts:
        block = window_hashes[start] % n_blocks
        spans[block] = (spans[block][0] if block in spans else start, start + window)
    return spans


def _find_duplicate_spans(
    window: int, rows: Iterator[tuple]
) -> Iterator[tuple[bytes, int, int]]:
    """Yield ``(text_key, start, end)`` for each duplicate span in the pieces. Rows must be sorted by block."""
    for _, block_rows in groupby(rows, itemgetter(0, 1)):
        locations = []
        pieces = []
        piece_counts = defaultdict(int)
        for _, _, text_key, start, end, piece in block_rows:
            piece_counts[piece] += 1
            if piece is None or piece_counts[piece] > 2:
                yield text_key, start, end
            else:
                locations.append((text_key, start))
                pieces.append(piece)
        for piece_index, start, end in find_long_factors(pieces, window):
            text_key, offset = locations[piece_index]
            yield text_key, offset + start, offset + end


def _common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the common prefix length in word ids, computed from the highest differing bit."""
    size = min(len(left), len(right))
    difference = int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])
    return (8 * size - difference.bit_length()) // (8 * _ID_BYTES)


def _merged(spans: Iterable[Span]) -> list[Span]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _remove_spans(
    text: bytes | None, starts: list[int] | None, ends: list[int] | None
) -> tuple:
    if text is None:
        return None, 0, [], 0
    if not starts:
        return text.decode(errors="replace"), len(text.split()), [], 0
    words = _WORD_WITH_SPACE.findall(text)
    spans = _merged(zip(starts, ends))
    boundaries = [0, *(boundary for span in spans for boundary in span), len(words)]
    remaining_text = b"".join(
        b"".join(words[start:end])
        for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return (
        remaining_text.rstrip().decode(errors="replace"),
        len(words),
        spans,
        sum(end - start for start, end in spans),
    )
