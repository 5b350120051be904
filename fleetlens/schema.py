"""Column lists, schemas and constants of the trip data model."""

from pyspark.sql import types as T

# The 23 columns of the raw trip export, in file order.
RAW_COLUMNS = (
    "trip_id",
    "taxi_id",
    "trip_start_timestamp",
    "trip_end_timestamp",
    "trip_seconds",
    "trip_miles",
    "pickup_census_tract",
    "dropoff_census_tract",
    "pickup_community_area",
    "dropoff_community_area",
    "fare",
    "tips",
    "tolls",
    "extras",
    "trip_total",
    "payment_type",
    "company",
    "pickup_centroid_latitude",
    "pickup_centroid_longitude",
    "pickup_centroid_location",
    "dropoff_centroid_latitude",
    "dropoff_centroid_longitude",
    "dropoff_centroid_location",
)

_RAW_TYPES = {
    "trip_seconds": T.IntegerType(),
    "trip_miles": T.DoubleType(),
    "pickup_census_tract": T.LongType(),
    "dropoff_census_tract": T.LongType(),
    "pickup_community_area": T.IntegerType(),
    "dropoff_community_area": T.IntegerType(),
    "fare": T.DoubleType(),
    "tips": T.DoubleType(),
    "tolls": T.DoubleType(),
    "extras": T.DoubleType(),
    "trip_total": T.DoubleType(),
    "pickup_centroid_latitude": T.DoubleType(),
    "pickup_centroid_longitude": T.DoubleType(),
    "dropoff_centroid_latitude": T.DoubleType(),
    "dropoff_centroid_longitude": T.DoubleType(),
}

# Raw export schema: times are still text; everything is nullable.
RAW_SCHEMA = T.StructType(
    [T.StructField(c, _RAW_TYPES.get(c, T.StringType()), True) for c in RAW_COLUMNS]
)

# Identifier columns the cleaned trip table leaves out.
IDENTIFIERS = ("trip_id", "taxi_id", "pickup_census_tract", "dropoff_census_tract")

TIME_COLUMNS = ("trip_start_timestamp", "trip_end_timestamp")

# Columns that must all be present for a trip to resolve both warehouse keys.
FACT_REQUIRED = ("company", "fare", "tips", "tolls", "extras", "payment_type")

# The payment-profile natural key.
PROFILE_COLUMNS = ("fare", "tips", "tolls", "extras", "payment_type")

# Columns of the stored trip fact, in order.
FACT_COLUMNS = (
    "trip_start_timestamp",
    "trip_end_timestamp",
    "trip_miles",
    "company_id",
    "transaction_id",
    "payment_type",
    "pickup_centroid_latitude",
    "pickup_centroid_longitude",
    "dropoff_centroid_latitude",
    "dropoff_centroid_longitude",
    "pickup_community_area",
    "dropoff_community_area",
    "trip_seconds",
)

# Columns of a fact trip resolved to natural values (the warehouse read back).
RESOLVED_COLUMNS = (
    "trip_start_timestamp",
    "trip_end_timestamp",
    "trip_seconds",
    "trip_miles",
    "company",
    "fare",
    "tips",
    "tolls",
    "extras",
    "payment_type",
    "pickup_community_area",
    "dropoff_community_area",
    "pickup_centroid_latitude",
    "pickup_centroid_longitude",
    "dropoff_centroid_latitude",
    "dropoff_centroid_longitude",
)

# Area id that stands for "outside the city" once null areas are filled.
OUTSIDE_AREA = 0

# Display format of trip times: month first, twelve-hour clock.
US_TIME_FORMAT = "MM/dd/yyyy hh:mm:ss a"

# Schema of one record of the paged trip API feed table.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_seq", T.LongType(), True),
        T.StructField("fetched_at", T.TimestampNTZType(), True),
        T.StructField("page_offset", T.LongType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

# Schema of one response of the paged trip API.
PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_seq", T.LongType(), True),
        T.StructField("load_id", T.LongType(), True),
        T.StructField("fetched_at", T.TimestampNTZType(), True),
        T.StructField("page_offset", T.LongType(), True),
        T.StructField("page_limit", T.LongType(), True),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("response", T.StringType(), True),
    ]
)

# Typed columns an API record yields (location objects are not carried).
API_TRIP_COLUMNS = tuple(
    c for c in RAW_COLUMNS if c not in ("pickup_centroid_location", "dropoff_centroid_location")
)
