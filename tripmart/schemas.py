"""Column layouts of the raw, staged, enriched and fact relations."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw trip table: the 19 vendor columns in file order, with their warehouse types.
RAW_TRIP_FIELDS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.LongType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.LongType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.LongType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.LongType()),
    ("DOLocationID", T.LongType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("Airport_fee", T.DoubleType()),
]
RAW_TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_TRIP_FIELDS])
RAW_TRIP_COLUMNS = [n for n, _ in RAW_TRIP_FIELDS]

# Lineage column stored next to the raw trip columns: base name of the source file.
SOURCE_FILE = "source_file"

# Raw zone table, typed as the lookup file is inferred.
RAW_ZONE_FIELDS: list[tuple[str, T.DataType]] = [
    ("LocationID", T.LongType()),
    ("Borough", T.StringType()),
    ("Zone", T.StringType()),
    ("service_zone", T.StringType()),
]
RAW_ZONE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_ZONE_FIELDS])
RAW_ZONE_COLUMNS = [n for n, _ in RAW_ZONE_FIELDS]

# Staged trips: raw column -> staged name, in staged order. Three raw columns are dropped.
STAGED_TRIP_RENAMES: list[tuple[str, str]] = [
    ("VendorID", "vendor_id"),
    ("tpep_pickup_datetime", "pickup_datetime"),
    ("tpep_dropoff_datetime", "dropoff_datetime"),
    ("passenger_count", "passenger_count"),
    ("trip_distance", "trip_distance"),
    ("RatecodeID", "rate_code_id"),
    ("PULocationID", "pickup_location_id"),
    ("DOLocationID", "dropoff_location_id"),
    ("payment_type", "payment_type"),
    ("fare_amount", "fare_amount"),
    ("extra", "extra_charge"),
    ("mta_tax", "mta_tax"),
    ("tip_amount", "tip_amount"),
    ("tolls_amount", "tolls_amount"),
    ("total_amount", "total_amount"),
    ("congestion_surcharge", "congestion_surcharge"),
]
STAGED_TRIP_COLUMNS = [s for _, s in STAGED_TRIP_RENAMES]
RAW_TO_STAGED = dict(STAGED_TRIP_RENAMES)

# A trip is identified by these six parts (staged names), in hashing order.
TRIP_KEY = [
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "total_amount",
]
RAW_TRIP_KEY = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "total_amount",
]

# Among copies of one trip key the survivor sorts first on these, ascending, NULLs last.
SURVIVOR_ORDER = [
    "passenger_count",
    "trip_distance",
    "rate_code_id",
    "payment_type",
    "fare_amount",
    "extra_charge",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "congestion_surcharge",
]
RAW_SURVIVOR_ORDER = [
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "congestion_surcharge",
]

# Staged zones and the zone dimension.
STAGED_ZONE_COLUMNS = ["location_id", "borough", "zone", "service_zone"]
ZONE_ATTRIBUTES = ["borough", "zone", "service_zone"]
UNKNOWN = "Unknown"

ENRICHED_TRIP_COLUMNS = [
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "rate_code_id",
    "payment_type",
    "fare_amount",
    "extra_charge",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "congestion_surcharge",
    "pickup_location_id",
    "pickup_borough",
    "pickup_zone",
    "pickup_service_zone",
    "dropoff_location_id",
    "dropoff_borough",
    "dropoff_zone",
    "dropoff_service_zone",
]

FACT_COLUMNS = [
    "trip_id",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "trip_duration_minutes",
    "trip_distance",
    "passenger_count",
    "rate_code_id",
    "payment_type",
    "fare_amount",
    "extra_charge",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "congestion_surcharge",
    "total_amount",
    "pickup_location_id",
    "pickup_borough",
    "pickup_zone",
    "pickup_service_zone",
    "dropoff_location_id",
    "dropoff_borough",
    "dropoff_zone",
    "dropoff_service_zone",
]
