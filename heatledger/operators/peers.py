"""Compare each device's daily means with those of other devices at the same site."""

from pyspark.sql import DataFrame

from heatledger.functions.columns import alias_expressions, with_columns
from heatledger.operators.sites import get_device_site_mapping
from heatledger.operators.summaries import compute_daily_means
from heatledger.scale.components import find_connected_components
from heatledger.scale.scratch import materialize
from heatledger.scale.skew import join_lookup


def compute_device_drift(
    readings: DataFrame, devices: DataFrame, min_devices: int = 3, min_days: int = 14
) -> DataFrame:
    """Compute each device's mean offset from its site's daily median and the offset's slope in degrees per day.

    The median's aggregation buffer holds one count per distinct value. Means rounded to
    two decimals have only a few thousand distinct values, regardless of site size.
    """
    site_day_keys = ["site_id", "day"]
    means = materialize(
        compute_daily_means(readings)
        .drop("readings")
        .join(get_device_site_mapping(devices), "device_id")
    )
    medians = means.groupBy(*site_day_keys).agg(
        *alias_expressions(median="median(hundredths)", peers="count(*)")
    )
    with_medians = join_lookup(
        means, medians.filter(f"peers >= {min_devices}"), site_day_keys, "inner"
    )
    drift_stats = (
        with_columns(with_medians, gap="(hundredths - median) / 100")
        .groupBy("device_id", "site_id")
        .agg(
            *alias_expressions(
                days="count(*)",
                mean_offset="avg(gap)",
                drift_per_day="regr_slope(gap, unix_date(day))",
            )
        )
    )
    return drift_stats.filter(f"days >= {min_days}")


def compute_device_correlations(
    readings: DataFrame, devices: DataFrame, min_days: int = 14, block_devices: int = 64
) -> DataFrame:
    """Compute the correlation and mean absolute difference of daily means for each device pair at a site.

    Pairs must share at least ``min_days`` days. Each site's correlation matrix is
    computed in tiles of about ``block_devices`` by ``block_devices``. A typical building
    fits in one tile, while larger sites are split across several. Products are
    aggregated within each tile's partition, so only daily means are shuffled.
    """
    tile_keys = ["site_id", "row_block", "column_block"]
    tile_vectors = (
        _replicate_means_to_tiles(readings, devices, block_devices)
        .repartition(*tile_keys)
        .groupBy(*tile_keys, "day")
        .agg(
            *alias_expressions(
                down="collect_list(if(block = row_block, struct(device_id AS a, hundredths AS x), NULL))",
                across="collect_list(if(block = column_block, struct(device_id AS b, hundredths AS y), NULL))",
            )
        )
    )
    pairs = tile_vectors.selectExpr(*tile_keys, "across", "inline(down)").selectExpr(
        *tile_keys, "a", "x", "inline(across)"
    )

    def scaled_covariance_sql(left: str, right: str) -> str:
        return f"double(count(*) * sum({left} * {right}) - sum({left}) * sum({right}))"

    pair_stats = (
        pairs.filter("row_block != column_block OR a < b")
        .groupBy(*tile_keys, "a", "b")
        .agg(
            *alias_expressions(
                shared_days="count(*)",
                correlation=f"try_divide({scaled_covariance_sql('x', 'y')}, sqrt({scaled_covariance_sql('x', 'x')} * {scaled_covariance_sql('y', 'y')}))",
                mean_distance="sum(abs(x - y)) / (count(*) * 100)",
            )
        )
    )
    ordered_pair_columns = alias_expressions(
        device_a="least(a, b)", device_b="greatest(a, b)"
    )
    return pair_stats.filter(f"shared_days >= {min_days}").select(
        "site_id", *ordered_pair_columns, "shared_days", "correlation", "mean_distance"
    )


def assign_thermal_zones(
    readings: DataFrame, devices: DataFrame, min_correlation: float = 0.7
) -> DataFrame:
    """Assign each device with a site to a zone: a connected component of strongly correlated devices."""
    edges = compute_device_correlations(readings, devices).filter(
        f"round(correlation, 6) >= {min_correlation}"
    )
    components = find_connected_components(edges, "device_a", "device_b").toDF(
        "device_id", "zone_id"
    )
    device_zones = with_columns(
        get_device_site_mapping(devices).join(components, "device_id", "left"),
        zone_id="coalesce(zone_id, device_id)",
    )
    non_root_counts = components.groupBy("zone_id").agg(
        *alias_expressions(followers="count(*)")
    )
    return join_lookup(device_zones, non_root_counts, ["zone_id"]).selectExpr(
        "device_id", "site_id", "zone_id", "coalesce(followers, 0) + 1 AS zone_size"
    )


def _replicate_means_to_tiles(
    readings: DataFrame, devices: DataFrame, block_devices: int
) -> DataFrame:
    """Replicate each daily mean to every upper-triangle tile that includes its device's block."""
    device_sites = get_device_site_mapping(devices)
    large_sites = (
        device_sites.groupBy("site_id")
        .agg(*alias_expressions(blocks=f"ceil(count(*) / {block_devices})"))
        .filter("blocks > 1")
    )
    means = compute_daily_means(readings).join(
        join_lookup(device_sites, large_sites, ["site_id"]).fillna(1, ["blocks"]),
        "device_id",
    )
    replicated = with_columns(
        means,
        block="pmod(xxhash64(device_id), blocks)",
        other="explode(sequence(0, blocks - 1))",
    )
    return with_columns(
        replicated,
        row_block="least(block, other)",
        column_block="greatest(block, other)",
    )
