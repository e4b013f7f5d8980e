"""Reports over a corpus folder. Each applies one operator to a whole table using the production settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from heatledger.functions.columns import alias_expressions, with_columns
from heatledger.llm import recipe, tables
from heatledger.llm.chat import format_chats
from heatledger.llm.decontamination import find_contamination
from heatledger.llm.frames import checkpoint_and_cleanup
from heatledger.llm.language import fit_languages, identify_languages
from heatledger.llm.license_templates import COMMON_NAMES, TEMPLATES
from heatledger.llm.licenses import scan_licenses
from heatledger.llm.mixing import mix_sources
from heatledger.llm.quality import assess_quality
from heatledger.llm.simhash import group_near_duplicates
from heatledger.llm.substring_dedup import remove_repeats
from heatledger.llm.token_counts import count_tokens, read_piece_scores
from heatledger.llm.toxicity import fit_toxicity, score_toxicity
from heatledger.llm.words import WHITESPACE_TOKENS

TOKENIZER_FILE = "piece_bpe_32k.model"


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to the training mix, with its source's size and target."""
    docs = checkpoint_and_cleanup(
        tables.read_documents(spark, folder).select(
            "doc_id", "source", *alias_expressions(size=f"size({WHITESPACE_TOKENS})")
        )
    )
    mix = mix_sources(
        docs, recipe.assign_source_weights(docs), **recipe.MIX_PARAMS, size="size"
    )
    sources_df = broadcast(mix.sources.withColumnRenamed("source", "of_source"))
    mixed_df = mix.docs.join(sources_df, expr("source <=> of_source"))
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout labels."""
    docs = tables.read_documents(spark, folder)
    is_holdout = recipe.is_toxicity_holdout()
    scored_df = score_toxicity(
        docs, fit_toxicity(docs, tables.labels(spark, folder).filter(~is_holdout))
    )
    return scored_df.select(
        "doc_id",
        *alias_expressions(
            held_out=is_holdout,
            score="toxicity",
            predicted=f"int(toxicity >= {recipe.TOXICITY_THRESHOLD}D)",
        ),
    )


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation as training text, with its comma-separated roles and the repairs applied to them."""
    return with_columns(
        format_chats(tables.read_conversations(spark, folder)),
        roles="array_join(roles, ',')",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents as kept if they pass the length and repetition filters and have a quality of at least 0.5."""
    base_failed_sql = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
    return assess_quality(
        tables.read_documents(spark, folder).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        *alias_expressions(
            base_failed=base_failed_sql,
            kept=f"NOT ({base_failed_sql}) AND quality >= 0.5",
        ),
        "quality",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many of each document's words are in repeated passages, with a digest of the remaining words."""
    normalised_text_sql = (
        r"trim(regexp_replace(coalesce(text, ''), r'[\x20\x09-\x0D]+', ' '))"
    )
    deduplicated_df = remove_repeats(
        tables.read_documents(spark, folder), **recipe.SUBSTRING_DEDUP_PARAMS
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        *alias_expressions(kept_sha256=f"sha2({normalised_text_sql}, 256)"),
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report where each document names one of the four common licences, and all licences it names or quotes."""
    common_template_ids = ", ".join(str(TEMPLATES.index(name)) for name in COMMON_NAMES)
    scanned_df = scan_licenses(tables.read_documents(spark, folder))
    scanned_df = with_columns(
        scanned_df,
        base=f"filter(license_spans, span -> span.template IN ({common_template_ids}))",
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        *alias_expressions(
            n_base="bigint(size(base))",
            first_word="array_min(base.start)",
            last_word="array_max(base.start)",
            base_labels="array_join(sort_array(array_distinct(base.label)), ',')",
            labels="array_join(licenses, ',')",
            score="license_score",
        ),
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout documents."""
    docs = tables.read_documents(spark, folder)
    is_holdout = recipe.is_language_holdout()
    predictions_df = identify_languages(docs, fit_languages(docs.filter(~is_holdout)))
    return predictions_df.select(
        "doc_id",
        *alias_expressions(
            held_out=is_holdout,
            lang_pred="language",
            score="language_score",
            family="language_family",
        ),
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Count each document's tokens. ``tokenizer_folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    piece_scores = read_piece_scores(
        os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return count_tokens(tables.read_documents(spark, folder), piece_scores).select(
        "doc_id", "n_pre_tokens", "n_tokens"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many of each document's words overlap the benchmark, with a digest of the matched item ids."""
    contamination_df = find_contamination(
        tables.read_documents(spark, folder),
        tables.read_benchmark(spark, folder),
        **recipe.DECONTAMINATION_PARAMS,
    )
    items_digest_sql = (
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256)"
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        *alias_expressions(
            n_items="bigint(size(item_ids))", items_sha256=items_digest_sql
        ),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's SimHash in hexadecimal and the lowest id in its near-duplicate group."""
    groups_df = group_near_duplicates(
        tables.read_documents(spark, folder), **recipe.NEAR_DEDUP_PARAMS
    )
    return with_columns(groups_df, fingerprint="lower(lpad(hex(fingerprint), 16, '0'))")
