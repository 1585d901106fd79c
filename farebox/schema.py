"""Column names and declared types of every relation the jobs build."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw trip table: the 19 columns a landed file can carry, then the load month.
RAW_INT_COLUMNS = ("vendorid", "passenger_count", "ratecodeid", "pulocationid",
                   "dolocationid", "payment_type")
RAW_TIMESTAMP_COLUMNS = ("tpep_pickup_datetime", "tpep_dropoff_datetime")
RAW_STRING_COLUMNS = ("store_and_fwd_flag", "trip_note")

RAW_SCHEMA = T.StructType([
    T.StructField("vendorid", T.IntegerType()),
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("ratecodeid", T.IntegerType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("pulocationid", T.IntegerType()),
    T.StructField("dolocationid", T.IntegerType()),
    T.StructField("payment_type", T.IntegerType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
    T.StructField("airport_fee", T.DoubleType()),
])
RAW_COLUMNS = tuple(f.name for f in RAW_SCHEMA.fields)
RAW_TABLE_SCHEMA = T.StructType(RAW_SCHEMA.fields + [T.StructField("load_month", T.StringType())])
RAW_TABLE_COLUMNS = RAW_COLUMNS + ("load_month",)

# The 13 columns the transformations read; the others are loaded and kept.
KNOWN_RAW_COLUMNS = ("vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                     "passenger_count", "trip_distance", "ratecodeid",
                     "store_and_fwd_flag", "pulocationid", "dolocationid",
                     "payment_type", "fare_amount", "tip_amount", "total_amount")

# Trips as senders with free-text notes deliver them.
NOTED_TRIPS_SCHEMA = T.StructType([*[RAW_SCHEMA[c] for c in KNOWN_RAW_COLUMNS],
                                   T.StructField("trip_note", T.StringType()), T.StructField("load_month", T.StringType())])

# Lines that could not be loaded.
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_number", T.IntegerType()),
    T.StructField("reason", T.StringType()),
    T.StructField("bad_column", T.StringType()),
    T.StructField("line", T.StringType()),
    T.StructField("load_month", T.StringType()),
])

STG_TRIPS_COLUMNS = ("vendor_id", "pickup_datetime", "dropoff_datetime",
                     "pickup_location_id", "dropoff_location_id", "passenger_count",
                     "trip_distance", "fare_amount", "tip_amount", "total_amount",
                     "payment_type")

STG_VALID_COLUMNS = ("vendor_id", "trip_date", "pickup_location_id",
                     "dropoff_location_id", "passenger_count", "trip_distance",
                     "fare_amount", "tip_amount", "total_amount", "payment_type")

TRIP_FACT_COLUMNS = ("trip_id", "vendor_id", "pickup_location_id", "dropoff_location_id",
                     "pickup_datetime", "dropoff_datetime", "fare_amount", "total_amount")

# Measures of the daily rollups: output name -> staged column summed.
MEASURES = (("total_passengers", "passenger_count"),
            ("total_distance", "trip_distance"),
            ("total_fare", "fare_amount"),
            ("total_tips", "tip_amount"),
            ("total_revenue", "total_amount"))
MEASURE_COLUMNS = ("trip_count",) + tuple(name for name, _ in MEASURES)

ROUTE_KEY = ("trip_date", "pickup_location_id", "dropoff_location_id")
TRIP_ROLLUP_KEY = ("trip_date", "vendor_id", "pickup_location_id",
                   "dropoff_location_id", "payment_type")

FACT_DAILY_ROUTES_SCHEMA = T.StructType([
    T.StructField("trip_date", T.DateType()),
    T.StructField("vendor_id", T.IntegerType()),
    T.StructField("pickup_location_id", T.IntegerType()),
    T.StructField("dropoff_location_id", T.IntegerType()),
    T.StructField("payment_type", T.IntegerType()),
    T.StructField("trip_count", T.LongType()),
    T.StructField("total_passengers", T.LongType()),
    T.StructField("total_distance", T.DoubleType()),
    T.StructField("total_fare", T.DoubleType()),
    T.StructField("total_tips", T.DoubleType()),
    T.StructField("total_revenue", T.DoubleType()),
])
FACT_DAILY_ROUTES_COLUMNS = tuple(f.name for f in FACT_DAILY_ROUTES_SCHEMA.fields)
# Columns the fact table declares NOT NULL (the key and every measure).
FACT_NOT_NULL_COLUMNS = ROUTE_KEY + MEASURE_COLUMNS

TRIP_FACT_SCHEMA = T.StructType([
    T.StructField("trip_id", T.StringType()),
    T.StructField("vendor_id", T.IntegerType()),
    T.StructField("pickup_location_id", T.IntegerType()),
    T.StructField("dropoff_location_id", T.IntegerType()),
    T.StructField("pickup_datetime", T.TimestampNTZType()),
    T.StructField("dropoff_datetime", T.TimestampNTZType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("load_month", T.StringType()),
])

REPORT_SCHEMA = T.StructType([
    T.StructField("relation", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])
REPORT_COLUMNS = tuple(f.name for f in REPORT_SCHEMA.fields)

# The 17 declared not-null tests of the dbt-style layers, in declaration order.
DECLARED_NOT_NULL = (
    ("raw_trips", "vendorid"),
    ("raw_trips", "tpep_pickup_datetime"),
    ("raw_trips", "tpep_dropoff_datetime"),
    ("raw_trips", "store_and_fwd_flag"),
    ("raw_trips", "ratecodeid"),
    ("raw_trips", "passenger_count"),
    ("stg_trips", "vendor_id"),
    ("stg_trips", "pickup_datetime"),
    ("stg_trips", "dropoff_datetime"),
    ("stg_trips", "pickup_location_id"),
    ("stg_trips", "dropoff_location_id"),
    ("fact_trips", "trip_id"),
    ("fact_trips", "vendor_id"),
    ("fact_trips", "pickup_datetime"),
    ("fact_trips", "dropoff_datetime"),
    ("fact_trips", "pickup_location_id"),
    ("fact_trips", "dropoff_location_id"),
)
