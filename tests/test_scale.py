"""Tests that the skew-handling utilities return exact results and keep tasks balanced."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from heatledger.scale import scratch
from heatledger.scale.components import find_connected_components
from heatledger.scale.numbering import number_rows
from heatledger.scale.series import Series
from heatledger.scale.skew import DEFAULT_GROUP_ROWS, find_skewed_keys, join_lookup
from heatledger.session import settings
from heatledger.sources.files import Folder
from tests.compare import assert_same_rows, collect_sorted_rows

POINTS_SCHEMA = "key string, position bigint, label int"


def test_unskewed_series_is_not_split(frame):
    series = Series.of(
        frame([("a", position, 0) for position in range(500)], POINTS_SCHEMA),
        ["key"],
        "position",
    )
    assert (series.cuts, series.flooded) == ((), False)


def test_hot_key_is_split_until_slices_fit_row_limit(frame, as_if_huge):
    positions = [-(10**15), 10**15, *range(600), *range(10**9, 10**12, 10**10)]
    rows = [("hot", position, 0) for position in positions] + [
        ("calm", position, 0) for position in range(30)
    ]
    series = Series.of(frame(rows, POINTS_SCHEMA), ["key"], "position")

    slices_df = series.rows.groupBy(*series.slice_keys).agg(
        count("*"), F.min("position"), F.max("position")
    )
    hot_slices = [
        row[-3:]
        for row in sorted(map(tuple, slices_df.filter("key = 'hot'").collect()))
    ]
    assert max(size for size, _, _ in hot_slices) <= 40 and not series.flooded
    assert all(
        earlier[2] < later[1] for earlier, later in zip(hot_slices, hot_slices[1:])
    )
    assert slices_df.filter("key = 'calm'").count() == 1


def test_size_estimates_balance_key_with_one_third_of_rows(spark):
    df = spark.range(0, 1_500_000, 1, 4).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", "id * id AS position"
    )
    series = Series.of(df, ["key"], "position")
    slice_sizes_df = series.rows.groupBy(*series.slice_keys).count()
    max_slice_rows, total_rows = slice_sizes_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert max_slice_rows <= 1.2 * DEFAULT_GROUP_ROWS and total_rows == 1_500_000


def test_skewed_key_list_too_large_to_broadcast_is_not_truncated(spark, as_if_huge):
    skewed_keys = find_skewed_keys(
        spark.range(0, 41 * 25_000, 1, 4).selectExpr("id div 41 AS key"), ["key"]
    )
    assert skewed_keys.groups.count() == 25_000


def test_heavily_duplicated_position_is_flagged_for_aggregation(frame, as_if_huge):
    rows = [("hot", 7, 0)] * 300 + [("hot", position, 0) for position in range(10)]
    assert Series.of(frame(rows, POINTS_SCHEMA), ["key"], "position").flooded


def test_runs_span_slices_but_break_at_unlabelled_slice(frame, as_if_huge):
    rows = [
        ("hot", position, None if 200 <= position < 300 else 1)
        for position in range(500)
    ]
    runs_df = Series.of(frame(rows, POINTS_SCHEMA), ["key"], "position").runs(
        "label", max_step=1000
    )
    assert collect_sorted_rows(runs_df) == [
        ("hot", 1, 0, 199, 200),
        ("hot", 1, 300, 499, 200),
    ]


def test_lookup_join_spreads_hot_and_null_keys_across_partitions(
    spark, frame, as_if_huge
):
    rows = [
        (row_id, ["hot", None, f"key {row_id}"][row_id % 3]) for row_id in range(3000)
    ]
    lookup = {"hot": 1, "key 2": 2, "unused": 3}
    shuffle_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with settings(spark, shuffle_conf):
        joined_df = join_lookup(
            frame(rows, "id int, key string"),
            frame(list(lookup.items()), "key string, value int"),
            ["key"],
        )
        assert_same_rows(
            joined_df.select("id", "key", "value"),
            [(row_id, key, lookup.get(key)) for row_id, key in rows],
        )
        assert max(joined_df.rdd.glom().map(len).collect()) < len(rows) / 8


def test_row_numbers_are_contiguous_across_partitions(spark, frame):
    values = random.Random(0).sample(range(-(2**61), 2**61), 2000)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        df = frame(zip(values), "value bigint")
        numbered = number_rows(
            df,
            ["value"],
            "n",
            after=10,
            only="value % 3 != 0",
            negative="count_if(value < 0)",
        )
    expected = {
        value: number
        for number, value in enumerate(
            sorted(value for value in values if value % 3), 11
        )
    }
    assert numbered.count == len(expected)
    assert numbered.sums == {"negative": sum(value < 0 for value in values)}
    assert_same_rows(numbered.rows, [(expected.get(value), value) for value in values])


def test_finds_connected_components_of_long_random_chains(frame):
    nodes = random.Random(0).sample(range(1000), 120)
    chains = [nodes[:90], nodes[90:118], nodes[118:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])] + [
        (5000, 5000),
        (nodes[1], nodes[0]),
    ]
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert_same_rows(
        find_connected_components(frame(edges, "a int, b int"), "a", "b"), expected
    )


def test_scratch_folder_is_under_checkpoint_dir(spark):
    folder = scratch.create_scratch_folder(spark)
    assert folder.startswith(
        spark.conf.get(scratch.CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )


def test_scratch_scope_deletes_only_its_own_folders(spark):
    unscoped = scratch.create_scratch_folder(spark)
    with scratch.scratch_scope():
        outer = scratch.create_scratch_folder(spark)
        with scratch.scratch_scope():
            inner = scratch.create_scratch_folder(spark)
        assert [Folder(spark, path).exists() for path in (unscoped, outer, inner)] == [
            True,
            True,
            False,
        ]
    assert [Folder(spark, path).exists() for path in (unscoped, outer)] == [True, False]


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.create_scratch_folder(cluster_session)
