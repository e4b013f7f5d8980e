"""Cluster devices by their daily temperature profile.

k-means needs many random initialisations to find a good clustering. All runs advance together: each
iteration is a single aggregation over all devices, which returns one row per run and cluster.
"""

import json
from collections import defaultdict
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row

from heatledger.functions.columns import alias_expressions, with_columns
from heatledger.scale.scratch import materialize

_BLOCKS = [f"block_{index}" for index in range(6)]
_PROFILE_VECTOR = f"array({', '.join(_BLOCKS)})"
_CENTROIDS_TYPE = "array<array<double>>"

# Profiles that differ by less than this many degrees are treated as equal.
_EPSILON = 1e-8

# A run has converged once at most this fraction of the devices would change cluster.
_CONVERGENCE_THRESHOLD = 0.005


@dataclass
class _KMeansRun:
    """State of one k-means run. After initialisation, ``centres`` are the means of the clusters that ``previous`` defines."""

    number: int
    centres: list = field(default_factory=list)
    previous: list = field(default_factory=list)
    final_cost: float | None = None

    def advance(self, cluster_stats: list[Row], num_clusters: int) -> None:
        """Add a k-means++ centroid while there are too few clusters; otherwise run one step of Lloyd's algorithm."""
        candidates = [row.founder for row in cluster_stats if row.founder]
        if len(cluster_stats if self.centres else []) < num_clusters and candidates:
            active_centroids = [
                self.centres[row.cluster] for row in cluster_stats if self.centres
            ]
            self.previous, self.centres = [], [*active_centroids, min(candidates).shape]
        elif sum(row.moved for row in cluster_stats) <= _CONVERGENCE_THRESHOLD * sum(
            row.devices for row in cluster_stats
        ):
            self.final_cost = sum(row.cost for row in cluster_stats)
        else:
            self.previous, self.centres = self.centres, [
                row.mean for row in cluster_stats
            ]


def cluster_cycles(
    readings: DataFrame, num_clusters: int = 4, seed: int = 0, num_runs: int = 20
) -> DataFrame:
    """Return ``swing``, ``cluster`` and centroid ``distance`` for each device with readings in every four-hour block."""
    profiles = materialize(_build_cycle_profiles(readings))
    runs = active_runs = [_KMeansRun(run_id) for run_id in range(num_runs)]
    while active_runs and (
        stats_by_run := _run_kmeans_iteration(profiles, active_runs, num_clusters, seed)
    ):
        for run in active_runs:
            run.advance(stats_by_run[run.number], num_clusters)
        active_runs = [run for run in runs if run.final_cost is None]

    best_run = min(runs, key=lambda run: run.final_cost or 0)
    return with_columns(
        _attach_centroids(profiles, [best_run]),
        cluster=_nearest_centroid("previous", num_clusters),
    ).select(
        "device_id",
        *alias_expressions(
            swing=f"array_max({_PROFILE_VECTOR}) - array_min({_PROFILE_VECTOR})",
            cluster="cluster",
            distance=f"sqrt({_squared_distances('centres', num_clusters)}[cluster])",
        ),
    )


def _build_cycle_profiles(readings: DataFrame) -> DataFrame:
    """Compute each device's mean temperature per block, centred on the average of its blocks."""
    block_means = (
        with_columns(readings, block=f"hour(noted_date) div {24 // len(_BLOCKS)}")
        .groupBy("device_id")
        .agg(
            *alias_expressions(
                **{
                    name: f"avg(if(block = {index}, temp, NULL))"
                    for index, name in enumerate(_BLOCKS)
                }
            )
        )
    )
    profile_mean = f"({' + '.join(_BLOCKS)}) / {len(_BLOCKS)}"
    return with_columns(
        block_means.dropna(), **{name: f"{name} - {profile_mean}" for name in _BLOCKS}
    )


def _run_kmeans_iteration(
    profiles: DataFrame, runs: list[_KMeansRun], num_clusters: int, seed: int
) -> dict[int, list[Row]]:
    """Run one iteration and return each run's cluster statistics, ordered by cluster.

    ``founder`` is a cluster's k-means++ candidate, sampled in proportion to squared distance from the nearest centroid.
    """
    assignments = with_columns(
        _attach_centroids(profiles, runs),
        cluster=_nearest_centroid("centres", num_clusters),
        cost=f"coalesce(array_min({_squared_distances('centres', num_clusters)}), 1)",
        luck=f"-ln((shiftrightunsigned(xxhash64(device_id, number, size(centres), {seed}), 12) + 1) / {2**52}D)",
    )
    cluster_stats = assignments.groupBy("number", "cluster").agg(
        *alias_expressions(
            devices="count(*)",
            moved=f"count_if({_nearest_centroid('previous', num_clusters)} IS DISTINCT FROM cluster)",
            cost="sum(cost)",
            mean=f"array({', '.join(f'avg({block})' for block in _BLOCKS)})",
            founder=f"min(if(cost > {_EPSILON**2}D, struct(luck / cost AS time, {_PROFILE_VECTOR} AS shape), NULL))",
        )
    )
    stats_by_run = defaultdict(list)
    for row in sorted(cluster_stats.collect()):
        stats_by_run[row.number].append(row)
    return stats_by_run


def _attach_centroids(profiles: DataFrame, runs: list[_KMeansRun]) -> DataFrame:
    """Pair each profile with every run's centroids. A single literal keeps the generated code the same when centroids change."""
    schema = f"array<struct<number: int, centres: {_CENTROIDS_TYPE}, previous: {_CENTROIDS_TYPE}>>"
    return profiles.selectExpr(
        "*",
        f"inline(from_json('{json.dumps([vars(run) for run in runs])}', '{schema}'))",
    )


def _squared_distances(centroids_col: str, num_clusters: int) -> str:
    """Return SQL for the squared distance to each centroid; null for centroids that a run has not initialised yet."""

    def squared_distance_sql(cluster: int) -> str:
        return " + ".join(
            f"pow({name} - get({centroids_col}, {cluster})[{index}], 2)"
            for index, name in enumerate(_BLOCKS)
        )

    return f"array({', '.join(map(squared_distance_sql, range(num_clusters)))})"


def _nearest_centroid(centroids_col: str, num_clusters: int) -> str:
    distances = _squared_distances(centroids_col, num_clusters)
    return f"int(array_position({distances}, array_min({distances})) - 1)"
