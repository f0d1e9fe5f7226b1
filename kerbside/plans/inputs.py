"""Readers for the input tables, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbside import schemas
from kerbside.operators.conform import to_facts
from kerbside.operators.enrichment import process_trips
from kerbside.sources import files
from kerbside.sources.raw import read_raw

RECORDS = "metered_trips"
DELIVERIES = "metered_deliveries"
ARCHIVE = "metered_archive"
RIDES = "ride_hail_trips"
ZONES = "city_zones"


def path(data_dir: str, table: str) -> str:
    return files.join(data_dir, f"{table}.parquet")


def _read_table(
    spark: SparkSession, data_dir: str, table: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(path(data_dir, table))


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw meter records."""
    return _read_table(spark, data_dir, RECORDS, schemas.RAW_TRIPS)


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the meter records that arrived after ``records``, with their delivery metadata."""
    return _read_table(spark, data_dir, DELIVERIES, schemas.DELIVERIES)


def all_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union ``records`` and ``deliveries``, matching the raw zone after all deliveries have arrived."""
    return records(spark, data_dir).union(
        deliveries(spark, data_dir).select(*schemas.TRIP_COLUMNS)
    )


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived raw meter records, which use the legacy schema."""
    return read_raw(spark, path(data_dir, ARCHIVE))


def rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw ride-hail records."""
    return _read_table(spark, data_dir, RIDES, schemas.RIDES)


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_table(spark, data_dir, ZONES, schemas.ZONES)


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``records`` cleaned and enriched on the fly."""
    return process_trips(records(spark, data_dir))


def facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``trips`` cast to the warehouse fact table schema."""
    return to_facts(trips(spark, data_dir))
