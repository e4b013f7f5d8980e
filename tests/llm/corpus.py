"""Small test corpora. All texts, chat turns and labels here are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

DOCS_SCHEMA = "doc_id long, text string"

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "conversations": {
        "conv_id": "int64",
        "turn": "int64",
        "role": "string",
        "text": "string",
    },
}


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate random words. Different seeds share no long n-grams."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aeioubdklmnrst", k=rng.randint(3, 7)))
        for _ in range(num_words)
    ]


def join_words(*word_lists: list[str]) -> str:
    """Concatenate the word lists into one space-separated string."""
    return " ".join(word for words in word_lists for word in words)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries."""
    return df.toArrow().to_pylist()


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    """Collect the rows into a dictionary keyed by ``doc_id``."""
    return {row["doc_id"]: row for row in collect_dicts(df)}


def read_table(folder: str, name: str) -> list[dict]:
    """Read a table from a corpus folder without Spark."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def write_corpus(folder, **tables: list[tuple]) -> str:
    """Write a corpus folder. Omitted tables are written empty."""
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns.items())),
            f"{folder}/{name}.parquet",
        )
    return str(folder)


def odd_corpus() -> dict[str, list[tuple]]:
    """Build a corpus with nulls in every column, empty and very long texts, duplicate IDs and rows, and unusual characters."""
    shared_words = generate_words(1, 60)
    benchmark_words = generate_words(2, 30)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "123 456 !!!",
        "one",
        "Two words",
        "x" * 100_000,
        join_words(
            generate_words(3, 30_000),
            shared_words,
            benchmark_words,
            generate_words(4, 30_000),
        ),
        join_words(generate_words(5, 20), shared_words)
        + "\n\n"
        + "\t".join(generate_words(6, 20)),
        join_words(shared_words[:34]),
        join_words(shared_words[20:55]),
        join_words(benchmark_words[3:16]).upper(),
        join_words(benchmark_words[:12], ["end"]),
        "la " * 400,
        "tick tock " * 19,
        join_words(generate_words(7, 40), generate_words(8, 5), generate_words(7, 40)),
        "ÉCOLE école İx K ΟΔΟΣ no break   \x1c \x85 😀 \x00 中文 Short, Item!",
        "same line\nsame line\n \n \nsame line\r\n# | $ %",
        "CC BY cc-by-NC, the MIT\nLicense; apache_license GNU General Public Licence gnu general public license",
    ]
    sources = ["b", "a", None, "Z", "😀", "～"]
    documents = [
        (
            doc_id,
            text,
            ["en", "de", None][doc_id % 3],
            sources[doc_id % 6],
            text and len(text) or None,
        )
        for doc_id, text in enumerate(texts)
    ]
    duplicate_row = (100, join_words(generate_words(9, 70)), "en", "a", 1)
    documents += [
        duplicate_row,
        duplicate_row,
        (100, join_words(generate_words(10, 70)), "fr", "a", 1),
        (-5, join_words(generate_words(11, 70)), "xx", "b", 1),
        (None, join_words(generate_words(12, 70)), "en", "b", 1),
        (None, None, None, None, None),
    ]
    return {
        "documents": documents,
        "labels": [
            *[(doc_id, 1, 0) for doc_id in range(1, len(texts))],
            (4, 1, 1),
            (5, 1, 0),
            (0, 1, 1),
            (8, None, None),
            (None, 1, 1),
            (999, 1, 1),
        ],
        "benchmark": [
            (10, join_words(benchmark_words)),
            (9, join_words(benchmark_words[10:])),
            (9, join_words(benchmark_words[10:])),
            (2, "short item"),
            (3, "ONE"),
            (4, ""),
            (5, None),
            (None, "two words"),
            (6, "la " * 50),
            (7, "École"),
            (8, join_words(shared_words[:7])),
        ],
        "conversations": [
            (1, 0, "user", "Hi"),
            (1, 0, "user", "Hi"),
            (1, 1, None, "Hello"),
            (1, None, "user", None),
            (2, 5, "assistant", "b"),
            (2, 5, "assistant", "a"),
            (None, 0, "user", ""),
            (None, None, None, None),
            (3, 0, "user", "y" * 1_000_000),
        ],
    }
