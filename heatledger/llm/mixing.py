"""Mix potentially overlapping sources according to target weights.

Token counts are aggregated by membership pattern, the set of sources a document belongs to. A minimum-cost
flow allocates each pattern's tokens to its sources. The documents of a pattern are then sampled in a
seeded order, over as many epochs as its allocation requires.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, posexplode, xxhash64

from heatledger.functions.columns import alias_expressions, with_columns
from heatledger.llm.frames import (
    collect_at_most,
    pack_columns,
    checkpoint_and_cleanup,
    get_shuffle_partitions,
    unpack_columns,
)
from heatledger.llm.token_flow import Source, route_tokens, allocate_quotas
from heatledger.llm.words import WHITESPACE_TOKENS

# Bounded because the flow network has one node per membership pattern and its result is broadcast.
MAX_PATTERNS = 100_000


class MixResult(NamedTuple):
    """The documents with their sampling columns, and a per-source summary of ``source, source_size, target, routed``."""

    docs: DataFrame
    sources: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float],
    budget: float = 1.0,
    max_repeats: int = 2,
    *,
    sources: str = "array(source)",
    size: str = f"size({WHITESPACE_TOKENS})",
    identity: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> MixResult:
    """Sample ``budget`` times the corpus's tokens by ``weights``, using each document at most ``max_repeats`` times.

    ``sources`` and ``size`` are SQL expressions for a document's sources and token count. Adds the columns
    ``size``, ``copies``, ``taken`` (size times copies) and ``taken_for`` (the source each copy is assigned to).
    Documents are never split, so a pattern matches its allocation to within half a document at each boundary.

    Each target is capped at ``max_repeats`` times its source's size, and the excess goes to the other sources.
    If overlapping sources request more than their combined capacity, ``routed`` stays below ``target``.

    Null is treated as a regular source, and a source without a weight gets no tokens. Documents with no
    sources, or with a null, zero or negative size, are never sampled. Duplicate rows count as separate documents.
    The order depends only on ``seed``, the size and the ``identity`` columns, so sampling is deterministic except
    among rows that tie on all of these. Raises ValueError if there are more than ``MAX_PATTERNS`` patterns.
    """
    spark = docs.sparkSession
    packed_df = pack_columns(
        docs,
        *alias_expressions(
            pattern=f"array_sort(array_distinct(coalesce(CAST({sources} AS array<string>), array())))",
            size=f"greatest(bigint({size}), 0)",
            draw=xxhash64(lit(seed), *identity),
        ),
    )
    packed_df = with_columns(
        packed_df, draw="shiftrightunsigned(xxhash64(draw, size), 1)"
    )
    # Slices range-partition the sort key to spread large patterns across tasks; their count cannot affect the result.
    packed_df = with_columns(
        packed_df, slice=f"draw div {2**62 // get_shuffle_partitions(spark)}"
    )
    slices_df = checkpoint_and_cleanup(
        packed_df.groupBy("pattern", "slice").agg(
            *alias_expressions(tokens="sum(size)")
        )
    )

    pattern_totals = collect_at_most(
        slices_df.groupBy("pattern").sum("tokens").orderBy("pattern"),
        MAX_PATTERNS,
        "patterns",
    )
    pattern_sizes = {tuple(pattern): tokens for pattern, tokens in pattern_totals}
    source_sizes = Counter()
    for pattern, tokens in pattern_sizes.items():
        source_sizes.update(dict.fromkeys(pattern, tokens))
    caps = {source: max_repeats * tokens for source, tokens in source_sizes.items()}
    targets = allocate_quotas(budget * sum(pattern_sizes.values()), weights, caps)
    flow = route_tokens(
        pattern_sizes,
        {source: round(target) for source, target in targets.items()},
        max_repeats,
    )

    routes_df = spark.createDataFrame(
        [
            (
                pattern,
                tokens,
                list(
                    zip(
                        pattern, accumulate(flow[source][pattern] for source in pattern)
                    )
                ),
            )
            for pattern, tokens in pattern_sizes.items()
        ],
        "pattern array<string>, pattern_size long, routes array<struct<source: string, until: long>>",
    )
    summary_df = spark.createDataFrame(
        [
            (source, source_sizes[source], target, flow[source].total())
            for source, target in targets.items()
        ],
        "source string, source_size long, target double, routed long",
    )
    return MixResult(
        _assign_copies_to_routes(
            packed_df, slices_df.join(broadcast(routes_df), "pattern"), max_repeats
        ),
        summary_df,
    )


def expand_copies(mixed_df: DataFrame) -> DataFrame:
    """Explode a mix into one row per copy, with a zero-based ``copy`` index and that copy's source in ``taken_for``."""
    exploded_df = pack_columns(
        mixed_df, posexplode("taken_for").alias("copy", "taken_for")
    )
    return unpack_columns(exploded_df, "copy", "taken_for").drop("copies", "taken")


def _assign_copies_to_routes(
    packed_df: DataFrame, slices_df: DataFrame, max_repeats: int
) -> DataFrame:
    """For each epoch, assign a document to the route whose token range contains the document's midpoint."""
    offsets_df = with_columns(
        slices_df,
        start="sum(tokens) OVER (PARTITION BY pattern ORDER BY slice) - tokens",
    )
    running_total_sql = "sum(size) OVER (PARTITION BY pattern, slice ORDER BY draw, size ROWS UNBOUNDED PRECEDING)"
    midpoints_df = with_columns(
        packed_df.join(offsets_df, ["pattern", "slice"]),
        middle=f"start + {running_total_sql} - (size + 1) div 2",
    )
    route_lookup_sql = "pass -> get(filter(routes, route -> pass * pattern_size + middle < route.until), 0)"
    epoch_routes_sql = f"transform(sequence(0, {max_repeats - 1}), {route_lookup_sql})"
    assigned_df = with_columns(
        midpoints_df,
        taken_for=f"transform(array_compact({epoch_routes_sql}), route -> route.source)",
    )
    assigned_df = with_columns(
        assigned_df, copies="size(taken_for)", taken="size * size(taken_for)"
    )
    return unpack_columns(assigned_df, "size", "copies", "taken", "taken_for")
