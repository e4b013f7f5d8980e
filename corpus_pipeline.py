"""Build a training mix from raw documents: toxicity filtering, deduplication, decontamination and source mixing.

Each stage takes the Spark session, the previous stage's output and the corpus directory.
All stages except the last preserve the input columns, regardless of their names. Null and empty texts
are handled as documented by each operator, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from heatledger.llm import recipe, tables
from heatledger.llm.decontamination import find_contamination
from heatledger.llm.frames import pack_columns, checkpoint_and_cleanup, unpack_columns
from heatledger.llm.mixing import expand_copies, mix_sources
from heatledger.llm.simhash import drop_near_duplicates
from heatledger.llm.substring_dedup import remove_repeats
from heatledger.llm.toxicity import fit_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the corpus's labelled documents and drop the documents it flags."""
    train_labels = tables.labels(spark, sf_dir).filter(~recipe.is_toxicity_holdout())
    model = fit_toxicity(tables.read_documents(spark, sf_dir), train_labels)
    return unpack_columns(
        score_toxicity(pack_columns(docs, col("text")), model).filter(
            col("toxicity") < recipe.TOXICITY_THRESHOLD
        )
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single document with the lowest id per cluster."""
    return drop_near_duplicates(docs, **recipe.NEAR_DEDUP_PARAMS)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages and update ``n_chars``. Drop documents whose words were all removed."""
    deduped_df = remove_repeats(
        pack_columns(docs, col("text")), **recipe.SUBSTRING_DEDUP_PARAMS
    ).filter("n_removed = 0 OR n_removed < n_words")
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return unpack_columns(
        deduped_df.withColumn(
            "row", when(col("n_removed") > 0, updated_row).otherwise(col("row"))
        )
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which passages from the corpus's benchmark make up at least 5% of the words."""
    flagged_df = find_contamination(
        pack_columns(docs, col("text")),
        tables.read_benchmark(spark, sf_dir),
        **recipe.DECONTAMINATION_PARAMS
    )
    return unpack_columns(flagged_df.filter("NOT contaminated"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix: one row per sampled copy, with the document ``size``, ``copy`` number and ``taken_for``."""
    mix = mix_sources(
        docs,
        recipe.assign_source_weights(docs),
        **recipe.MIX_PARAMS,
        identity=("doc_id", "text")
    )
    return expand_copies(mix.docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, checkpointing each stage's output to Parquet."""
    docs = tables.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_and_cleanup(stage(spark, docs, sf_dir))
    return docs
