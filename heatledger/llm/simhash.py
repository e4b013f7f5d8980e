"""Group near duplicates by exact, tiled comparison of 64-bit SimHash fingerprints (Charikar, 2002).

Distinct fingerprints are packed into tiles by popcount. Pairs of tiles are compared in numpy, using XOR
and a bit count to get Hamming distances. Tile pairs whose popcounts differ by more than the radius
cannot contain a match and are never generated.

That pruning alone is still quadratic, so tiles are built within shards of bounded expected size.
Shards overlap so that any two fingerprints within the radius share at least one, and no match is missed.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number, struct

from heatledger.functions.columns import alias_expressions, with_columns
from heatledger.llm.frames import (
    digest,
    pack_columns,
    checkpoint_and_cleanup,
    unpack_columns,
)
from heatledger.llm.tasks import apply_row_udf
from heatledger.llm.words import TEXT, TEXT_BYTES
from heatledger.scale.components import find_connected_components

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1
_ROWS_PER_COMPARISON = 32
_EDGE_BATCH_SIZE = 250_000
_MAX_MATCHING_BANDS = 4

_ROW_KEY = digest(
    f"concat_ws(':', coalesce(string(doc_id), ''), string(text IS NULL), {TEXT})"
)
_BUCKET_KEY = ["mask", "shard", "ones"]


def group_near_duplicates(
    docs: DataFrame, shingle: int = 4, radius: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row of ``doc_id`` and ``text``.

    Documents are linked if their Hamming distance is at most ``radius``. ``component_id`` is the lowest id in the
    connected component, or null if all its ids are null. Texts without words have fingerprint 0 and are matched
    like any other. Duplicate rows are preserved, and sharing an id does not by itself link two rows.
    """
    members_df = _assign_duplicate_groups(docs, shingle, radius)
    component_ids_df = checkpoint_and_cleanup(
        members_df.groupBy("root").agg(*alias_expressions(component_id="min(doc_id)"))
    )
    return members_df.join(component_ids_df, "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 4, radius: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`group_near_duplicates` group.

    Keeps the row with the lowest id, nulls last. Ties are broken by row content, so the result is deterministic.
    """
    members_df = _assign_duplicate_groups(docs, shingle, radius, row_key=_ROW_KEY)
    canonical_keys_df = members_df.groupBy("root").agg(
        *alias_expressions(
            row_key="min(struct(doc_id IS NULL, doc_id, row_key)).row_key"
        )
    )
    tie_breaker = struct(
        *[
            col(f"`{name.replace('`', '``')}`")
            for name in docs.columns
            if name != "text"
        ]
    )
    packed_df = pack_columns(
        docs, *alias_expressions(row_key=_ROW_KEY, others=tie_breaker.cast("string"))
    )
    # Spark also applies this rank limit before the shuffle, so heavily duplicated rows do not cause skew.
    rank = row_number().over(Window.partitionBy("row_key").orderBy("others"))
    return unpack_columns(
        packed_df.withColumn("rank", rank)
        .filter("rank = 1")
        .join(canonical_keys_df, "row_key", "left_semi")
    )


def fingerprint(text: bytes, shingle: int) -> int:
    """Compute the signed SimHash: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than ``shingle`` words is one shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*[islice(words, start, None) for start in range(min(shingle, len(words)))]),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def link_fingerprints(
    fingerprints_df: DataFrame,
    radius: int,
    tile_size: int = 2_048,
    shard_size: int = 16_384,
) -> DataFrame:
    """Return ``node``, ``root`` edges with the same connectivity as all ``fingerprint`` pairs within ``radius``.

    Work is distributed as tile pairs, so a large cluster of similar fingerprints is spread across tasks even if
    shards are skewed. Each task emits a spanning forest of its matches instead of every matching pair.
    """
    fingerprints_df = checkpoint_and_cleanup(
        fingerprints_df.select("fingerprint").distinct()
    )
    masks_sql = ", ".join(
        f"{mask}L"
        for mask in build_shard_masks(fingerprints_df.count() / shard_size, radius)
    )
    sharded_df = fingerprints_df.selectExpr(
        "fingerprint", f"explode(array({masks_sql})) AS mask"
    )
    sharded_df = with_columns(
        sharded_df, shard="fingerprint & mask", ones="bit_count(fingerprint)"
    )
    buckets_df = checkpoint_and_cleanup(
        sharded_df.groupBy(*_BUCKET_KEY).agg(
            *alias_expressions(tiles=f"ceil(count(*) / {tile_size})")
        )
    )
    tiles = sharded_df.join(buckets_df, _BUCKET_KEY).groupBy(
        *_BUCKET_KEY, *alias_expressions(tile="pmod(xxhash64(fingerprint), tiles)")
    )
    tiles = tiles.agg(*alias_expressions(hosts="collect_list(fingerprint)"))

    popcount_range_sql = f"explode(sequence(ones, ones + {radius})) AS ones"
    probes_df = tiles.selectExpr(
        "mask",
        "shard",
        "ones AS own_ones",
        "tile AS own_tile",
        "hosts AS guests",
        popcount_range_sql,
    )
    unique_pairs_sql = (
        "explode(sequence(if(ones = own_ones, own_tile, 0), tiles - 1)) AS tile"
    )
    tile_pairs_df = (
        probes_df.join(buckets_df, _BUCKET_KEY)
        .selectExpr(*_BUCKET_KEY, "guests", unique_pairs_sql)
        .join(tiles, [*_BUCKET_KEY, "tile"])
    )
    return tile_pairs_df.select("guests", "hosts").mapInArrow(
        partial(_compare_tiles, radius), "node long, root long"
    )


def build_shard_masks(n_shards: float, radius: int) -> list[int]:
    """Build signed bit masks of about ``n_shards`` shards each. Fingerprints within the radius match under at least one.

    With ``radius + n`` disjoint bands, at least ``n`` contain no differing bit. One mask is built for each
    combination of ``n`` bands, using the lowest ``n`` whose bands fit in a fingerprint.
    """
    shard_bits = math.ceil(math.log2(max(n_shards, 1)))
    feasible_counts = (
        n
        for n in range(1, _MAX_MATCHING_BANDS)
        if (radius + n) * math.ceil(shard_bits / n) < 64
    )
    n_matching_bands = next(feasible_counts, _MAX_MATCHING_BANDS)
    band_width = min(
        math.ceil(shard_bits / n_matching_bands), 63 // (radius + n_matching_bands)
    )
    bands = [
        ((1 << band_width) - 1) << (band * band_width)
        for band in range(radius + n_matching_bands)
    ]
    return sorted(
        {
            sum(selected_bands)
            for selected_bands in combinations(bands, n_matching_bands)
        }
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle: int, radius: int, **extra_columns: str
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``root``, the lowest fingerprint in its group."""
    fingerprint_col = apply_row_udf(
        partial(fingerprint, shingle=shingle), "long", TEXT_BYTES
    )
    fingerprints_df = checkpoint_and_cleanup(
        docs.select(
            "doc_id", *alias_expressions(fingerprint=fingerprint_col, **extra_columns)
        )
    )
    roots_df = find_connected_components(
        link_fingerprints(fingerprints_df, radius), "node", "root"
    ).withColumnRenamed("node", "fingerprint")
    return with_columns(
        fingerprints_df.join(roots_df, "fingerprint", "left"),
        root="coalesce(root, fingerprint)",
    )


def _compare_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edges, n_buffered = [], 0
    for batch in batches:
        for left_tile, right_tile in zip(*batch.columns):
            for pairs in _find_pairs_within_radius(
                left_tile.values.to_numpy(), right_tile.values.to_numpy(), radius
            ):
                edges.append(pairs)
                n_buffered += pairs.shape[1]
                if n_buffered > _EDGE_BATCH_SIZE:
                    yield _spanning_forest(np.hstack(edges))
                    edges, n_buffered = [], 0
    if edges:
        yield _spanning_forest(np.hstack(edges))


def _find_pairs_within_radius(
    left_tile: np.ndarray, right_tile: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield the fingerprint pairs within the radius, comparing in small chunks that fit in the CPU cache."""
    for start in range(0, len(left_tile), _ROWS_PER_COMPARISON):
        chunk = left_tile[start : start + _ROWS_PER_COMPARISON]
        match_indices = np.flatnonzero(
            np.bitwise_count((chunk[:, None] ^ right_tile).view(np.uint64)) <= radius
        )
        if len(match_indices):
            yield np.stack(
                [
                    chunk[match_indices // len(right_tile)],
                    right_tile[match_indices % len(right_tile)],
                ]
            )


def _spanning_forest(edges: np.ndarray) -> pa.RecordBatch:
    """Link each node to the lowest node in its connected component, using hooking and pointer jumping."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parents = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        endpoints = parents[endpoints]
    is_non_root = nodes[parents] != nodes
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[parents][is_non_root]}
    )
