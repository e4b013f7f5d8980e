"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from itertools import combinations

import duckdb
import xxhash


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def tokenize_normalized(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def windows(words: list[str], ngram_size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]


def find_repeated_positions(texts: list[list[str]], ngram_size: int) -> list[set[int]]:
    """Return each text's word positions covered by an n-gram that occurs more than once in the corpus."""
    counts = Counter(ngram for words in texts for ngram in windows(words, ngram_size))
    starts_per_text = [
        [
            start
            for start, ngram in enumerate(windows(words, ngram_size))
            if counts[ngram] > 1
        ]
        for words in texts
    ]
    return [
        {start + offset for start in starts for offset in range(ngram_size)}
        for starts in starts_per_text
    ]


def find_benchmark_hits(
    words: list[str], items: list[tuple[int, list[str]]], ngram_size: int
) -> tuple[set[int], set[int]]:
    """Return the word positions covered by benchmark n-grams and the IDs of the matching items."""
    positions, matched_ids = set(), set()
    for item_id, item_words in items:
        match_size = min(ngram_size, len(item_words))
        item_ngrams = set(windows(item_words, match_size)) if item_words else set()
        for start, ngram in enumerate(windows(words, match_size)):
            if ngram in item_ngrams:
                positions.update(range(start, start + match_size))
                matched_ids.add(item_id)
    return positions, matched_ids


def simhash(text: str | None) -> int:
    words = split_on_whitespace(ascii_lower(text))
    shingles = windows(words, min(4, len(words))) if words else []
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def groups(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return components


def group_by_hamming_distance(fingerprints: set[int], max_distance: int) -> dict:
    return groups(
        fingerprints,
        (
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if ((a ^ b) % 2**64).bit_count() <= max_distance
        ),
    )


def run_duckdb_query(query: str, folder: str):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection.sql(query).to_arrow_table()
