"""Declared layouts of the trip feeds, in file order.

The raw Parquet feeds come in two physical layouts: green and for-hire
trips carry pickup and dropoff as epoch nanoseconds (``long``), yellow
trips as microsecond UTC timestamps.  Monthly CSV deliveries bind their
fields by position, and the two taxi services order their columns
differently.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Money and distance in the warehouse-style tables.
NUMERIC = DecimalType(38, 9)
NUMERIC_SQL = "decimal(38,9)"

# Amount columns shared by both taxi services, in green file order.
AMOUNT_COLUMNS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "ehail_fee", "improvement_surcharge", "total_amount",
]


def _struct(fields):
    return StructType([StructField(n, t, True) for n, t in fields])


# Green feed, nanosecond Parquet layout (20 columns).
GREEN_RAW = _struct([
    ("VendorID", LongType()),
    ("lpep_pickup_datetime", LongType()),
    ("lpep_dropoff_datetime", LongType()),
    ("store_and_fwd_flag", StringType()),
    ("RatecodeID", LongType()),
    ("PULocationID", LongType()),
    ("DOLocationID", LongType()),
    ("passenger_count", LongType()),
    ("trip_distance", DoubleType()),
    ("fare_amount", DoubleType()),
    ("extra", DoubleType()),
    ("mta_tax", DoubleType()),
    ("tip_amount", DoubleType()),
    ("tolls_amount", DoubleType()),
    ("ehail_fee", DoubleType()),
    ("improvement_surcharge", DoubleType()),
    ("total_amount", DoubleType()),
    ("payment_type", LongType()),
    ("trip_type", LongType()),
    ("congestion_surcharge", DoubleType()),
])

# Yellow feed, timestamp Parquet layout (18 columns).
YELLOW_RAW = _struct([
    ("VendorID", IntegerType()),
    ("tpep_pickup_datetime", TimestampType()),
    ("tpep_dropoff_datetime", TimestampType()),
    ("passenger_count", LongType()),
    ("trip_distance", DoubleType()),
    ("RatecodeID", LongType()),
    ("store_and_fwd_flag", StringType()),
    ("PULocationID", IntegerType()),
    ("DOLocationID", IntegerType()),
    ("payment_type", LongType()),
    ("fare_amount", DoubleType()),
    ("extra", DoubleType()),
    ("mta_tax", DoubleType()),
    ("tip_amount", DoubleType()),
    ("tolls_amount", DoubleType()),
    ("improvement_surcharge", DoubleType()),
    ("total_amount", DoubleType()),
    ("congestion_surcharge", DoubleType()),
])

# For-hire feed, nanosecond layout (7 columns, bound by name).
FHV_RAW = _struct([
    ("dispatching_base_num", StringType()),
    ("pickup_datetime", LongType()),
    ("dropOff_datetime", LongType()),
    ("PUlocationID", LongType()),
    ("DOlocationID", LongType()),
    ("SR_Flag", LongType()),
    ("Affiliated_base_number", StringType()),
])

# Zone lookup.
ZONES = StructType([
    StructField("locationid", LongType(), True),
    StructField("borough", StringType(), True),
    StructField("zone", StringType(), True),
    StructField("service_zone", StringType(), True),
])

# Trip topic as a stream reader sees it.
TRIP_MESSAGES = _struct([
    ("topic_partition", IntegerType()),
    ("record_offset", LongType()),
    ("publish_time", TimestampType()),
    ("message_key", BinaryType()),
    ("payload", StringType()),
])

# Change topics: every message of a trip carries the trip's key.
TRIP_CHANGES = _struct([
    ("topic", StringType()),
    ("topic_partition", IntegerType()),
    ("record_offset", LongType()),
    ("publish_time", TimestampType()),
    ("message_key", LongType()),
    ("payload", StringType()),
])

# Monthly CSV deliveries: column names by position, in file order.
GREEN_CSV_COLUMNS = [f.name for f in GREEN_RAW.fields]
YELLOW_CSV_COLUMNS = [f.name for f in YELLOW_RAW.fields]

CSV_COLUMNS = {"green": GREEN_CSV_COLUMNS, "yellow": YELLOW_CSV_COLUMNS}

# Pickup and dropoff column names per taxi service.
TIME_COLUMNS = {
    "green": ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
    "yellow": ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
}

# Typed external-table view of a CSV delivery: times are timestamps,
# money and distance decimals, passenger count and payment type longs,
# everything else stays text.
CSV_LONG_COLUMNS = {"passenger_count", "payment_type"}
CSV_NUMERIC_COLUMNS = {
    "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount",
    "congestion_surcharge",
}


def csv_typed_sql_type(service: str, column: str) -> str:
    """SQL type of a column in the typed CSV view of ``service``."""
    if column in TIME_COLUMNS[service]:
        return "timestamp"
    if column in CSV_NUMERIC_COLUMNS:
        return NUMERIC_SQL
    if column in CSV_LONG_COLUMNS:
        return "bigint"
    return "string"


# Typed Parquet conversion of CSV deliveries: one layout for both
# services, ids as nullable longs, amounts as doubles.
CONVERTED_ID_COLUMNS = [
    "VendorID", "RatecodeID", "PULocationID", "DOLocationID",
    "passenger_count", "payment_type", "trip_type",
]
CONVERTED_COLUMNS = [
    ("VendorID", "bigint"),
    ("pickup_datetime", "timestamp"),
    ("dropoff_datetime", "timestamp"),
    ("store_and_fwd_flag", "string"),
    ("RatecodeID", "bigint"),
    ("PULocationID", "bigint"),
    ("DOLocationID", "bigint"),
    ("passenger_count", "bigint"),
    ("trip_distance", "double"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("ehail_fee", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("payment_type", "bigint"),
    ("trip_type", "bigint"),
    ("congestion_surcharge", "double"),
]

# The same for the for-hire files.
CONVERTED_FHV_COLUMNS = [
    ("dispatching_base_num", "string"),
    ("pickup_datetime", "timestamp"),
    ("dropOff_datetime", "timestamp"),
    ("PUlocationID", "bigint"),
    ("DOlocationID", "bigint"),
    ("SR_Flag", "bigint"),
    ("Affiliated_base_number", "string"),
]

# Staged taxi trips (green and yellow), in output order.
STAGED_TAXI_COLUMNS = [
    "tripid", "vendorid", "ratecodeid", "pickup_locationid",
    "dropoff_locationid", "pickup_datetime", "dropoff_datetime",
    "store_and_fwd_flag", "passenger_count", "trip_distance", "trip_type",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "ehail_fee", "improvement_surcharge", "total_amount", "payment_type",
    "payment_type_description",
]

STAGED_FHV_COLUMNS = [
    "tripid", "pickup_locationid", "dropoff_locationid", "pickup_datetime",
    "dropoff_datetime", "dispatching_base_num", "affiliated_base_num",
    "sr_flag",
]

# Fields a trip message carries, in the producer's order.
MESSAGE_FIELDS = [
    "lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID",
    "DOLocationID", "passenger_count", "trip_distance", "tip_amount",
]
MESSAGE_INT_FIELDS = ["PULocationID", "DOLocationID", "passenger_count"]
MESSAGE_DOUBLE_FIELDS = ["trip_distance", "tip_amount"]
