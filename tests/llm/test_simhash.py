"""Test SimHash fingerprints and near-duplicate groups against a brute-force pairwise comparison."""

import random

import pytest

from heatledger.llm import queries
from heatledger.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    build_shard_masks,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import generate_words, read_table, join_words


def flip_random_bits(value: int, n_bits: int, rng: random.Random) -> int:
    """Flip ``n_bits`` random bits of ``value`` and return the result as a signed 64-bit integer."""
    flipped = value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))
    return (flipped + 2**63) % 2**64 - 2**63


def test_report_matches_brute_force(spark, folder):
    docs = [
        (row["doc_id"], brute_force.simhash(row["text"]))
        for row in read_table(folder, "documents")
    ]
    groups = brute_force.group_by_hamming_distance(
        {fingerprint for _, fingerprint in docs}, 4
    )

    def get_min_doc_id(fingerprint):
        return min(
            (
                doc_id
                for doc_id, other in docs
                if other in groups[fingerprint] and doc_id is not None
            ),
            default=None,
        )

    expected = [
        (doc_id, f"{fingerprint:016x}", get_min_doc_id(fingerprint))
        for doc_id, fingerprint in docs
    ]
    assert_same_rows(queries.near_duplicate_groups(spark, folder), expected)


@pytest.mark.parametrize(
    "radius, tile_size, shard_size", [(4, 7, 10_000), (4, 16, 100), (2, 2_048, 20)]
)
def test_tiling_and_sharding_preserve_connected_components(
    frame, as_if_huge, radius, tile_size, shard_size
):
    rng, fingerprints = random.Random(radius), [0, -1]
    for _ in range(900):
        fingerprints.append(
            flip_random_bits(rng.choice(fingerprints), rng.randint(0, 6), rng)
        )
    fingerprints += [flip_random_bits(fingerprints[5], 2, rng) for _ in range(400)]
    edges = link_fingerprints(
        frame([(value,) for value in fingerprints], "fingerprint long"),
        radius,
        tile_size,
        shard_size,
    )
    assert brute_force.groups(
        fingerprints, collect_sorted_rows(edges)
    ) == brute_force.group_by_hamming_distance(set(fingerprints), radius)


@pytest.mark.parametrize("shards", [0, 1, 3, 1_000, 3e6, 1e12])
def test_fingerprints_within_radius_share_a_shard(shards):
    rng = random.Random(0)
    masks = build_shard_masks(shards, 4)
    assert len(masks) <= 70 and all(0 <= mask < 2**63 for mask in masks)
    for _ in range(2_000):
        difference = flip_random_bits(0, 4, rng)
        assert any(difference & mask == 0 for mask in masks)


def test_deduplication_keeps_exactly_one_row_per_group(frame):
    long_doc_words = generate_words(0, 3_000)
    duplicate_text = join_words(generate_words(1, 50))
    null_id_text = join_words(generate_words(2, 50))
    docs = frame(
        [
            (7, join_words(long_doc_words), "a"),
            (3, join_words(long_doc_words, ["more"]), "b"),
            (None, join_words(long_doc_words).upper(), "c"),
            (3, duplicate_text, "e"),
            (3, duplicate_text, "d"),
            (3, duplicate_text, "d"),
            (None, null_id_text, "f"),
            (None, null_id_text, "f"),
            (9, None, "g"),
            (8, "", "h"),
        ],
        "doc_id long, text string, tag string",
    )
    assert sorted(
        tag for _, _, tag in collect_sorted_rows(drop_near_duplicates(docs))
    ) == ["b", "d", "f", "h"]
