"""Reports on the raw feed and the gateway exports."""

from pyspark.sql import DataFrame, SparkSession

from heatledger.jobs.load import quarantine
from heatledger.jobs.store import Store
from heatledger.operators import cleaning, estimates, feed_quality
from heatledger.scale.scratch import create_scratch_folder
from heatledger.sources import tables
from heatledger.sources.exports import conform_exports


def clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Parse, validate and deduplicate the raw feed."""
    return cleaning.clean(tables.read_feed_records(spark, folder))


def cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the number of records rejected by each cleaning rule and the overall pass rate."""
    return cleaning.summarise_cleaning(tables.read_feed_records(spark, folder))


def cleaning_report_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """Break down the cleaning report by device to identify the sources of bad records."""
    return cleaning.summarise_cleaning_by_device(
        tables.read_feed_records(spark, folder)
    )


def rejected_readings(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Quarantine every record rejected during cleaning, with its rejection reason."""
    return quarantine(
        tables.read_feed_records(spark, folder),
        Store(spark, target or create_scratch_folder(spark)),
    ).read()


def parse_raw_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every record using all known date formats to show what a lenient load would recover."""
    return cleaning.parse_leniently(tables.read_feed_records(spark, folder))


def duplicate_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate readings with conflicting values to show what keep-first deduplication discards."""
    return feed_quality.find_duplicate_conflicts(
        tables.read_feed_records(spark, folder)
    )


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the feed's string columns to help choose cleaning rules and column sizes."""
    return feed_quality.profile_columns(
        tables.raw_readings(spark, folder),
        ["id", "room_id", "noted_date", "temp", "out_in"],
    )


def range_limit_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Compare cleaning results across wider and narrower valid temperature ranges."""
    return feed_quality.compute_limit_sensitivity(
        tables.read_feed_records(spark, folder), lows=(-20, 0, 10), highs=(50, 80, 100)
    )


def arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Measure late and out-of-order arrivals to decide how long to accept late data for a day."""
    return feed_quality.compute_arrival_delays(tables.read_feed_records(spark, folder))


def reconcile_feed_with_store(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per day, what merging the feed into the stored readings would insert or update."""
    return feed_quality.reconcile(
        tables.read_feed_records(spark, folder), tables.readings(spark, folder)
    )


def approx_cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how many records pass cleaning without shuffling the feed."""
    return estimates.estimate_cleaning_counts(tables.read_feed_records(spark, folder))


def approx_busiest_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Find devices that account for at least 0.2% of the feed, using bounded memory."""
    return estimates.find_heavy_hitters(tables.read_feed_records(spark, folder))


def conform_export_records(spark: SparkSession, folder: str) -> DataFrame:
    """Conform all export records to the four-column reading schema, keeping values as strings."""
    return conform_exports(tables.export_files(spark, folder))


def export_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each export for missing columns, malformed and usable records, and duplicate delivery."""
    return feed_quality.audit_exports(tables.export_files(spark, folder))
