"""Readers for the input tables in a data folder, each stored as ``<name>.parquet``.

Schemas are explicit, which avoids a Spark job for schema inference.
"""

from pyspark.sql import DataFrame, SparkSession

from heatledger import schemas
from heatledger.sources.files import FILE_STREAM_OPTIONS, Folder


def raw_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw sensor feed: one row per record, with fields as unparsed strings."""
    return _read_parquet_table(spark, folder, "raw_readings", schemas.RAW_READINGS)


def read_feed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sensor feed with canonical column names, ready for cleaning."""
    return to_feed_records(raw_readings(spark, folder))


def to_feed_records(raw_df: DataFrame) -> DataFrame:
    """Rename feed columns to their canonical names and drop the sender's message ID."""
    return raw_df.drop("id").withColumnsRenamed(
        {"room_id": "device_id", "out_in": "location"}
    )


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored temperature readings."""
    return _read_parquet_table(
        spark, folder, "temperature_readings", schemas.TEMPERATURE_READINGS
    )


def export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the gateway CSV exports, one row per file."""
    return _read_parquet_table(spark, folder, "export_files", schemas.EXPORT_FILES)


def devices(spark: SparkSession, folder: str) -> DataFrame:
    """Read the device registry."""
    return _read_parquet_table(spark, folder, "devices", schemas.DEVICES)


def inspections(spark: SparkSession, folder: str) -> DataFrame:
    """Read the technician inspections and their results."""
    return _read_parquet_table(spark, folder, "inspections", schemas.INSPECTIONS)


def dashboard_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Read the saved dashboard filters."""
    return _read_parquet_table(
        spark, folder, "dashboard_filters", schemas.DASHBOARD_FILTERS
    )


def watch_feed(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream feed records from Parquet files arriving in ``inbox`` or its subfolders."""
    return to_feed_records(_read_parquet_stream(spark, inbox, schemas.RAW_READINGS))


def watch_readings(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream stored readings from Parquet files arriving in ``inbox`` or its subfolders."""
    return _read_parquet_stream(spark, inbox, schemas.TEMPERATURE_READINGS)


def _read_parquet_stream(spark: SparkSession, inbox: str, schema: str) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .options(**FILE_STREAM_OPTIONS)
        .parquet(Folder(spark, inbox).require())
    )


def _read_parquet_table(
    spark: SparkSession, folder: str, name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{folder}/{name}.parquet")
