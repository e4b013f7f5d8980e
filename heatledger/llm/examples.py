"""Bounded, deterministic sampling of labelled texts for training a classifier."""

from collections.abc import Hashable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, length

from heatledger.functions.columns import alias_expressions
from heatledger.llm.frames import collect_at_most, checkpoint_and_cleanup
from heatledger.llm.words import TEXT_BYTES

MAX_LABELS = 500


class SampleLimits(NamedTuple):
    """Maximum row count and total text size of the sample held in memory during training."""

    rows: int = 8_000
    text_bytes: int = 32 * 2**20


class TrainingSample(NamedTuple):
    """Untruncated UTF-8 texts, their labels, and the sampling rate for each label."""

    texts: list[bytes]
    labels: list[Hashable]
    rates: dict[Hashable, float]


def sample_examples(
    docs: DataFrame, labels_df: DataFrame, limits: SampleLimits, seed: int
) -> TrainingSample:
    """Collect a roughly class-balanced sample; ``labels_df`` has the columns ``doc_id`` and ``label``.

    Ids are sampled by hash before any text is read, so only sampled texts are shuffled and the result is
    independent of partitioning and row order. Rows with a null id or label are ignored, and texts are
    deduplicated per label. A text that would exceed the size limit is skipped, never truncated.
    """
    spark = docs.sparkSession
    labels_df = labels_df.select("doc_id", "label").dropna()
    label_counts_df = labels_df.groupBy("label").count()
    label_counts = collect_at_most(label_counts_df, MAX_LABELS, "distinct labels")
    rows_per_label = limits.rows / max(len(label_counts), 1)

    sampled_ids_df = (
        labels_df.join(
            broadcast(spark.createDataFrame(label_counts, label_counts_df.schema)),
            "label",
        )
        .withColumn(
            "place",
            expr(
                f"shiftrightunsigned(xxhash64({seed}, doc_id), 11) / {2**53}D * `count`"
            ),
        )
        .filter(col("place") < rows_per_label)
        .groupBy("doc_id", "label")
        .agg(*alias_expressions(place="min(place)"))
        .orderBy("place", "doc_id", "label")
        .limit(limits.rows)
    )
    sampled_df = docs.select("doc_id", *alias_expressions(text=TEXT_BYTES)).join(
        broadcast(sampled_ids_df), "doc_id"
    )
    sampled_df = checkpoint_and_cleanup(
        sampled_df.select(
            "label", "text", *alias_expressions(draw=f"xxhash64({seed}, label, text)")
        ).distinct()
    )

    remaining_bytes = limits.text_bytes
    selected_hashes = []
    for example_hash, n_bytes in (
        sampled_df.select("draw", length("text"))
        .orderBy("draw")
        .limit(limits.rows)
        .collect()
    ):
        if n_bytes <= remaining_bytes:
            remaining_bytes -= n_bytes
            selected_hashes.append((example_hash,))
    sample = sorted(
        sampled_df.join(
            broadcast(spark.createDataFrame(selected_hashes, "draw long")), "draw"
        ).collect()
    )
    sampling_rates = {
        label: min(rows_per_label / count, 1.0) for label, count in label_counts
    }
    return TrainingSample(
        [bytes(row.text) for row in sample],
        [row.label for row in sample],
        sampling_rates,
    )
