"""Fuzzy-match mistyped device names to registered devices.

To avoid pairwise comparison, each name is expanded into *patterns*: the name itself,
and the name with a wildcard at one position. Two names are within edit distance 1 if
and only if they share a pattern. The registry is aggregated by pattern before the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from heatledger.functions.columns import (
    with_columns_no_inline,
    alias_expressions,
    with_columns,
)
from heatledger.functions.names import normalise_name
from heatledger.scale.scratch import materialize

# A pattern is a 1-based wildcard position (``gap``) and the remaining characters (``rest``); gap 0 is the whole name.
_DELETION_VARIANT = "left(name, place - 1) || substr(name, place + 1)"

# Inserting or deleting a repeated code point anywhere in a run like 000 gives the same name, so count only the first.
_IS_RUN_START = "(place <= 1 OR substr(name, place, 1) != substr(name, place - 1, 1))"

# Patterns that match a registered name exactly, or with one substitution, insertion or deletion.
_LOOKUP_PATTERNS = f"""stack(4,
    place = 0,                                          0,     name,             0, false,
    place BETWEEN 1 AND length(name),                   place, {_DELETION_VARIANT}, 1, false,
    place > 0,                                          place, name,             1, true,
    place BETWEEN 1 AND length(name) AND {_IS_RUN_START}, 0,     {_DELETION_VARIANT}, 1, false
) AS (applies, gap, rest, distance, inserts)"""


def match_unregistered(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Match each unregistered device name in ``readings`` to the closest registered names, after normalisation.

    ``distance`` is the edit distance (0, 1 or null) and ``candidates`` counts the devices at that distance.
    ``suggested_id`` is set only if there is exactly one candidate.
    """
    unregistered_df = (
        readings.groupBy("device_id")
        .agg(*alias_expressions(readings="count(*)"))
        .join(devices, "device_id", "left_anti")
    )
    normalised_df = materialize(
        unregistered_df.withColumn("name", normalise_name("device_id"))
    )
    max_match_length = normalised_df.selectExpr("max(length(name)) + 1").scalar()
    registered_df = with_columns_no_inline(
        devices, name=normalise_name("device_id")
    ).filter(length("name") <= max_match_length)

    lookup_patterns = (
        _explode_positions(normalised_df.select("name").distinct())
        .selectExpr("name", _LOOKUP_PATTERNS)
        .filter("applies")
    )
    best_matches = (
        lookup_patterns.join(_build_pattern_index(registered_df), ["gap", "rest"])
        .filter("starts_run OR NOT inserts")
        .groupBy("name", "distance")
        .agg(*alias_expressions(candidates="sum(devices)", example="min(example)"))
        .groupBy("name")
        .agg(*alias_expressions(nearest="min(struct(distance, candidates, example))"))
    )
    return normalised_df.join(best_matches, "name", "left").select(
        "device_id",
        "readings",
        *alias_expressions(
            distance="nearest.distance",
            candidates="coalesce(nearest.candidates, 0)",
            suggested_id="if(nearest.candidates = 1, nearest.example, NULL)",
        ),
    )


def _build_pattern_index(registered_df: DataFrame) -> DataFrame:
    """Return the number of registered ``devices`` and an ``example`` device id for each pattern."""
    return (
        _explode_positions(registered_df)
        .filter("place <= length(name)")
        .groupBy(
            *alias_expressions(
                gap="place", rest=_DELETION_VARIANT, starts_run=_IS_RUN_START
            )
        )
        .agg(*alias_expressions(devices="count(*)", example="min(device_id)"))
    )


def _explode_positions(names: DataFrame) -> DataFrame:
    return with_columns(names, place="explode(sequence(0, length(name) + 1))")
