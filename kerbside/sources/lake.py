"""The lake's processed zone: enriched trips partitioned by pickup year and month."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbside.schemas import FACT_SORT_KEYS, PROCESSED_TRIPS
from kerbside.sources.partitioned import PartitionedTable
from kerbside.sources.versions import Dataset

MONTH_PARTITION_COLUMNS = ("pickup_year", "pickup_month")
MAX_LISTED_DATES = 1000
# Dates with more distinct pickup hours than this are filtered by date only.
MAX_LISTED_HOURS = 6


def open_lake(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> PartitionedTable:
    """Return the table for a processed zone. Trips are clustered by date to enable data skipping.

    ``schema`` defaults to the schema of the last full load, falling back to the metered trip schema.
    """
    schema = schema or Dataset(spark, path).schema() or PROCESSED_TRIPS
    return PartitionedTable(
        spark, path, schema, MONTH_PARTITION_COLUMNS, FACT_SORT_KEYS
    )


def write_lake(trips_df: DataFrame, path: str, *, placed: bool = False) -> DataFrame:
    """Overwrite a processed zone and return the trips read back from it. A failed write leaves it unchanged."""
    lake = open_lake(trips_df.sparkSession, path, trips_df.schema)
    lake.overwrite(trips_df, placed=placed)
    return lake.read()


def month_partition_path(year: int, month: int) -> str:
    return f"pickup_year={year}/pickup_month={month}"


def build_pickup_hour_filter(trips_df: DataFrame) -> Column | None:
    """Build a lake filter covering the pickup hours in ``trips_df``, or return None if it is empty.

    The filter prunes months by partition, and dates and hours by file and page statistics. Dates with more
    than ``MAX_LISTED_HOURS`` hours share one IN list, and the rest get one list per hour of day. A list longer
    than ``MAX_LISTED_DATES``, which incorrect clocks can cause, is replaced by its min-to-max range.
    """
    month = F.col("pickup_year") * 100 + F.col("pickup_month")
    days_df = trips_df.groupBy("pickup_date", month.alias("month")).agg(
        F.collect_set("pickup_hour").alias("hours")
    )
    days_df = days_df.coalesce(1).withColumn(
        "hour",
        F.explode_outer(F.when(F.size("hours") <= MAX_LISTED_HOURS, days_df.hours)),
    )
    dates = F.sort_array(F.collect_set("pickup_date"))
    dates_by_hour = days_df.groupBy("hour").agg(
        dates.alias("dates"), F.collect_set("month").alias("months")
    )
    date_list = F.when(F.size("dates") <= MAX_LISTED_DATES, F.col("dates"))
    dates_by_hour = dates_by_hour.select(
        "hour", date_list, F.array_min("dates"), F.array_max("dates"), "months"
    ).collect()
    if not dates_by_hour:
        return None

    def build_hour_predicate(
        hour: int | None, dates: list | None, min_date: date, max_date: date
    ) -> str:
        literals = ", ".join(f"DATE '{day}'" for day in dates or ())
        date_predicate = (
            f"pickup_date IN ({literals})"
            if dates
            else f"pickup_date BETWEEN DATE '{min_date}' AND DATE '{max_date}'"
        )
        return (
            date_predicate
            if hour is None
            else f"pickup_hour = {hour} AND {date_predicate}"
        )

    month_keys = {month_key for row in dates_by_hour for month_key in row.months}
    return month.isin(*month_keys) & F.expr(
        " OR ".join(build_hour_predicate(*row[:4]) for row in dates_by_hour)
    )
