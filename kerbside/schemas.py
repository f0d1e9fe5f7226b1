"""Trip record schemas, from the raw files to the warehouse table."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

MONEY = DecimalType(10, 2)
MONEY_SUM = DecimalType(20, 2)

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
ROUTE = ("pulocationid", "dolocationid")

# Meter records have no ID, so these columns form a trip's natural key.
TRIP_KEY = ("vendor_id", PICKUP, DROPOFF, *ROUTE)

AMOUNT_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
)
CHARGE_COLUMNS = tuple(name for name in AMOUNT_COLUMNS if name != "total_amount")


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


RAW_TRIPS = StructType(
    _fields(LongType(), "vendor_id")
    + _fields(TimestampNTZType(), PICKUP, DROPOFF)
    + _fields(LongType(), "passenger_count")
    + _fields(DoubleType(), "trip_distance")
    + _fields(LongType(), *ROUTE, "rate_code_id")
    + _fields(StringType(), "store_and_fwd_flag")
    + _fields(LongType(), "payment_type")
    + _fields(DoubleType(), *AMOUNT_COLUMNS)
)
TRIP_COLUMNS = tuple(RAW_TRIPS.names)

# Ingestion metadata added to each meter record in the landing area. It is not part of the trip data.
ENVELOPE = StructType(
    _fields(LongType(), "record_id")
    + _fields(StringType(), "file_name")
    + _fields(TimestampNTZType(), "landed_at")
)
DELIVERIES = StructType(ENVELOPE.fields + RAW_TRIPS.fields)

PROCESSED_TRIPS = StructType(
    RAW_TRIPS.fields
    + _fields(DoubleType(), "trip_duration_minutes")
    + _fields(IntegerType(), "pickup_hour", "pickup_day")
    + _fields(DateType(), "pickup_date")
    + _fields(IntegerType(), "pickup_month", "pickup_year")
    + _fields(DoubleType(), "revenue_per_mile")
    + _fields(StringType(), "payment_type_desc")
)

# The 27 columns of the warehouse table, in their declared order.
FACT_TRIPS = StructType(
    _fields(IntegerType(), "vendor_id")
    + _fields(TimestampNTZType(), PICKUP, DROPOFF)
    + _fields(DateType(), "pickup_date")
    + _fields(IntegerType(), "pickup_hour", "pickup_day", "pickup_month", "pickup_year")
    + _fields(IntegerType(), "passenger_count")
    + _fields(MONEY, "trip_distance")
    + _fields(IntegerType(), "pu_location_id", "do_location_id", "rate_code_id")
    + _fields(VarcharType(3), "store_and_fwd_flag")
    + _fields(MONEY, *AMOUNT_COLUMNS)
    + _fields(IntegerType(), "payment_type")
    + _fields(VarcharType(20), "payment_type_desc")
    + _fields(MONEY, "trip_duration_minutes", "revenue_per_mile")
)
FACT_SORT_KEYS = ("pickup_date", "pickup_hour")

# Maps legacy trip file column names to their current names.
LEGACY_RENAMES = {"vendorid": "vendor_id", "ratecodeid": "rate_code_id"}

# Maps current and legacy trip file column names to warehouse column names.
FACT_RENAMES = LEGACY_RENAMES | {
    "pulocationid": "pu_location_id",
    "dolocationid": "do_location_id",
}

# The warehouse columns that come from the meter rather than from enrichment.
FACT_RAW_COLUMNS = StructType(
    [
        field
        for field in FACT_TRIPS
        if field.name in (*TRIP_COLUMNS, *FACT_RENAMES.values())
    ]
)

RIDES = StructType(
    _fields(StringType(), "platform")
    + _fields(
        TimestampNTZType(), "request_datetime", "pickup_datetime", "dropoff_datetime"
    )
    + _fields(LongType(), *ROUTE)
    + _fields(DoubleType(), "trip_miles")
    + _fields(LongType(), "trip_seconds")
    + _fields(DoubleType(), "passenger_fare", "tips", "driver_pay")
    + _fields(StringType(), "shared_request_flag", "shared_flag")
)

ZONES = StructType(
    _fields(LongType(), "location_id") + _fields(StringType(), "zone_name", "district")
)

# Unified schema for the table that combines metered and ride-hail trips.
SERVICE_TRIPS = StructType(
    _fields(StringType(), "service")
    + _fields(LongType(), "vendor_id")
    + _fields(StringType(), "platform")
    + _fields(TimestampNTZType(), "pickup_datetime", "dropoff_datetime")
    + _fields(DateType(), "pickup_date")
    + _fields(LongType(), "pulocationid")
    + _fields(StringType(), "pickup_zone_name", "pickup_district")
    + _fields(LongType(), "dolocationid")
    + _fields(StringType(), "dropoff_zone_name", "dropoff_district")
    + _fields(MONEY, "trip_miles")
    + _fields(LongType(), "trip_seconds")
    + _fields(MONEY, "passenger_fare", "tips", "driver_pay")
)

# Maps meter record column names to their names in the unified schema.
METERED_TO_SERVICE_COLUMNS = {
    PICKUP: "pickup_datetime",
    DROPOFF: "dropoff_datetime",
    "trip_distance": "trip_miles",
    "fare_amount": "passenger_fare",
    "tip_amount": "tips",
}
