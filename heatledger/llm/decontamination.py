"""Detect benchmark contamination in documents by winnowing (Schleimer et al., 2003), in pure Spark SQL.

Documents and benchmark items are fingerprinted with the minimum k-gram hash of each sliding window,
so a shared window of words always produces a shared fingerprint. After joining on fingerprint, each
candidate is extended and verified against the actual words, so hash collisions cannot affect the result.

Documents are joined to individual items only after that extension. A phrase common to many items and
many documents therefore produces a few rows per occurrence, rather than one per document-item pair.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, struct

from heatledger.functions.columns import (
    with_columns_no_inline,
    alias_expressions,
    with_columns,
)
from heatledger.llm.frames import (
    TEXT_KEY,
    join_on_text_key,
    sql_let,
    checkpoint_and_cleanup,
    with_struct_fields,
)
from heatledger.llm.words import NORMALISED_WORD_COUNT, NORMALISED_WORDS

# The ``mark`` column packs a k-gram's hash into the high bits and its word position into the low bits.
# This many bits can hold any word position in a string.
_POSITION_BITS = 30

# The Bloom filter of benchmark fingerprints is capped at 2**20 64-bit blocks, regardless of benchmark size.
_BLOOM_BLOCK_INDEX = f"fingerprint & {2**20 - 1}"
_BLOOM_BIT_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(fingerprint, {shift}) & 63))" for shift in (20, 26)
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_share: float = 0.05,
    gram: int = 6,
) -> DataFrame:
    """Flag document spans that share ``window`` consecutive words with a benchmark item (``item_id``, ``text``).

    Matching uses normalised words. Shorter items must match in full, and items without words never match.
    ``gram``, the number of words per hash, only trades fingerprint count against false-positive candidates.

    Adds ``n_words``, ``hit_spans`` (disjoint zero-based word ranges from ``start`` to ``end``, exclusive), ``n_hit``,
    the sorted distinct matching ``item_ids``, and ``contaminated``, which is true if at least one word and at least
    ``min_share`` of all words match. Items with a null id still match but are not listed. Null and empty texts are
    never contaminated, and an empty benchmark flags nothing. Identical texts get identical results, and duplicate
    items count once.
    """
    items_df = benchmark.select(
        "item_id",
        "text",
        *alias_expressions(needed=f"least({NORMALISED_WORD_COUNT}, {window})"),
    )
    # For items shorter than one k-gram, round the length down to a power of two to limit the number of k-gram sizes.
    item_gram_expr = (
        f"if(needed >= {gram}, {gram}, shiftleft(1, length(bin(needed)) - 1))"
    )
    items_df = with_columns(items_df.filter("needed > 0"), gram=item_gram_expr)
    min_span_by_gram = dict(sorted(items_df.groupBy("gram").min("needed").collect()))
    item_fingerprints_df = _with_context(
        _winnow(items_df, min_span_by_gram), window, "item_id", "needed", "gram"
    )
    lookup_df = checkpoint_and_cleanup(
        item_fingerprints_df.select("fingerprint", "needed", "gram").distinct()
    )
    passages_df = checkpoint_and_cleanup(
        _extend(item_fingerprints_df).select("passage", "item_id").distinct()
    )

    bloom_filter_df = lookup_df.groupBy(
        *alias_expressions(cell=_BLOOM_BLOCK_INDEX)
    ).agg(*alias_expressions(bits=f"bit_or({_BLOOM_BIT_MASK})"))
    might_contain = expr(
        f"cell = ({_BLOOM_BLOCK_INDEX}) AND (({_BLOOM_BIT_MASK}) & ~bits) = 0"
    )
    doc_fingerprints_df = _winnow(
        docs.select("text", *alias_expressions(text_key=TEXT_KEY)), min_span_by_gram
    )
    candidates_df = doc_fingerprints_df.join(
        broadcast(bloom_filter_df), might_contain, "left_semi"
    )
    candidates_df = _with_context(
        candidates_df, window, "text_key", "place", "size(words) AS n_words"
    )
    matches_df = _extend(candidates_df.join(lookup_df, "fingerprint")).join(
        passages_df, "passage"
    )
    spans_df = with_columns(
        matches_df, start="place - back", end="place - back + needed"
    )

    word_counts_df = with_columns(docs, n_words=f"bigint({NORMALISED_WORD_COUNT})")
    joined_df, result_col = join_on_text_key(
        word_counts_df, _summarise_contamination(spans_df, min_share)
    )
    return with_struct_fields(
        joined_df,
        struct(
            *alias_expressions(
                hit_spans=f"coalesce({result_col}.hit_spans, array())",
                n_hit=f"coalesce({result_col}.n_hit, 0)",
                item_ids=f"coalesce({result_col}.item_ids, array())",
                contaminated=f"coalesce({result_col}.contaminated, false)",
            )
        ),
    ).drop(result_col)


def _winnow(texts_df: DataFrame, min_span_by_gram: Mapping[int, int]) -> DataFrame:
    """Return one row per ``fingerprint``, with its word position (``place``) and the text's ``words``.

    ``min_span_by_gram`` maps each k-gram size to the shortest shared span it must detect. If the input has a
    ``gram`` column, each text uses only its own size. Ties within a window go to the leftmost hash.
    """
    fingerprint_exprs = ["CAST(array() AS array<bigint>)"]
    for gram, min_span in min_span_by_gram.items():
        packed_hash_expr = f"shiftleft(xxhash64({', '.join(f'words[i + {offset}]' for offset in range(gram))}), {_POSITION_BITS}) | i"
        grams_expr = (
            f"transform(sequence(0, size(words) - {gram}), i -> {packed_hash_expr})"
        )
        window_hashes = ", ".join(
            f"grams[i + {offset}]" for offset in range(min_span - gram + 1)
        )
        minima_expr = f"array_distinct(transform(sequence(0, size(words) - {min_span}), i -> least({window_hashes})))"
        condition = f"size(words) >= {min_span}" + (
            f" AND gram = {gram}" if "gram" in texts_df.columns else ""
        )
        fingerprint_exprs.append(
            f"if({condition}, {sql_let('grams', grams_expr, minima_expr) if min_span > gram else grams_expr}, array())"
        )

    passthrough_cols = [name for name in texts_df.columns if name != "text"]
    fingerprint_lambda = f"words -> struct(words AS words, concat({', '.join(fingerprint_exprs)}) AS marks)"
    fingerprinted_df = texts_df.selectExpr(
        *passthrough_cols,
        f"inline(transform(array({NORMALISED_WORDS}), {fingerprint_lambda}))",
    )
    return with_columns(
        fingerprinted_df.selectExpr(
            *passthrough_cols, "words", "explode(marks) AS mark"
        ),
        fingerprint=f"shiftright(mark, {_POSITION_BITS})",
        place=f"int(mark & {2**_POSITION_BITS - 1})",
    )


def _with_context(
    fingerprints_df: DataFrame, window: int, *passthrough_exprs: str
) -> DataFrame:
    """Replace ``words`` with the context within one window of each fingerprint: ``before`` (nearest first) and ``onward``."""
    before_expr = f"reverse(slice(words, greatest(place - {window - 1}, 0) + 1, least(place, {window - 1})))"
    onward_expr = f"slice(words, place + 1, {window})"
    return fingerprints_df.selectExpr(
        "fingerprint",
        *passthrough_exprs,
        f"{before_expr} AS before",
        f"{onward_expr} AS onward",
    )


def _extend(fingerprints_df: DataFrame) -> DataFrame:
    """Explode each k-gram into one row per enclosing ``passage`` of ``needed`` words, starting ``back`` words before it."""
    in_bounds_lambda = "back -> back <= size(before) AND needed - back <= size(onward)"
    exploded_df = fingerprints_df.selectExpr(
        "*", f"explode(filter(sequence(0, needed - gram), {in_bounds_lambda})) AS back"
    )
    word_slices = "reverse(slice(before, 1, back)), slice(onward, 1, needed - back)"
    return with_columns(exploded_df, passage=f"concat_ws(' ', {word_slices})")


def _summarise_contamination(spans_df: DataFrame, min_share: float) -> DataFrame:
    """Aggregate spans into one row per matched text.

    The collected sets grow with the text's length and matching items, not with the number of duplicate documents.
    """
    texts_df = spans_df.groupBy("text_key", "n_words").agg(
        *alias_expressions(
            spans="collect_set(struct(start, end))",
            item_ids="sort_array(collect_set(item_id))",
        )
    )
    positions_expr = "sort_array(array_distinct(flatten(transform(spans, span -> sequence(span.start, span.end - 1)))))"
    run_starts_expr = (
        "filter(places, (place, i) -> NOT get(places, i - 1) <=> place - 1)"
    )
    run_ends_expr = "filter(places, (place, i) -> NOT get(places, i + 1) <=> place + 1)"
    return with_columns_no_inline(texts_df, places=positions_expr).select(
        "text_key",
        "item_ids",
        *alias_expressions(
            hit_spans=f"zip_with({run_starts_expr}, {run_ends_expr}, (start, final) -> struct(start AS start, final + 1 AS end))",
            n_hit="bigint(size(places))",
            contaminated=f"size(places) >= {min_share}BD * n_words",
        ),
    )
