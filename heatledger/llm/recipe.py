"""Production settings shared by the corpus reports and the corpus pipeline."""

from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from heatledger.llm.frames import collect_at_most
from heatledger.llm.mixing import MAX_PATTERNS
from heatledger.llm.token_flow import Source

TOXICITY_THRESHOLD = 0.3
NEAR_DEDUP_PARAMS = {"shingle": 4, "radius": 4}
SUBSTRING_DEDUP_PARAMS = {"window": 35}
DECONTAMINATION_PARAMS = {"window": 13, "min_share": 0.05}
MIX_PARAMS = {"budget": 1.5, "max_repeats": 2}
WEIGHT_CYCLE = (3, 1, 2)


def assign_source_weights(docs: DataFrame) -> dict[Source, int]:
    """Assign the ``WEIGHT_CYCLE`` weights round-robin to the sources, sorted by code point with null last."""
    sources_df = docs.select("source").distinct().orderBy(asc_nulls_last("source"))
    return dict(
        zip(
            [
                row.source
                for row in collect_at_most(sources_df, MAX_PATTERNS, "sources")
            ],
            cycle(WEIGHT_CYCLE),
        )
    )


def is_toxicity_holdout() -> Column:
    """Return whether ``doc_id`` is in the toxicity holdout set (a quarter of the ids). False for a null id."""
    return _in_fold(2, of=4)


def is_language_holdout() -> Column:
    """Return whether ``doc_id`` is in the language holdout set (a third of the ids). False for a null id."""
    return _in_fold(1, of=3)


def _in_fold(fold: int, of: int) -> Column:
    return expr(f"crc32(CAST(string(doc_id) AS binary)) % {of} <=> {fold}")
