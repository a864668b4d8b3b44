"""Declared schemas of the lake's raw tables (streams never infer them)."""

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

READINGS_SCHEMA = StructType(
    [
        StructField("station_id", BinaryType()),
        StructField("date", DateType()),
        StructField("tempAvg", IntegerType()),
        StructField("tempMax", IntegerType()),
        StructField("tempMin", IntegerType()),
        StructField("precipitation", IntegerType()),
        StructField("snowfall", IntegerType()),
        StructField("snowDepth", IntegerType()),
        StructField("percentDailySun", IntegerType()),
        StructField("averageWindSpeed", IntegerType()),
        StructField("maxWindSpeed", IntegerType()),
        StructField("weatherType", IntegerType()),
        StructField(
            "location",
            StructType([StructField("latitude", DoubleType()), StructField("longitude", DoubleType())]),
        ),
        StructField("elevation", FloatType()),
        StructField("name", StringType()),
        StructField("loaded_at", TimestampType()),
    ]
)

APP_EVENTS_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField("user_id", LongType()),
        StructField("amount", DoubleType()),
        StructField("currency", StringType()),
        StructField("event_type", StringType()),
        StructField("event_time", TimestampType()),
        StructField("ingested_at", TimestampType()),
        StructField("props", StringType()),
    ]
)

PROFILES_SCHEMA = StructType(
    [StructField("key", StringType()), StructField("attrs", MapType(StringType(), StringType()))]
)

PROFILE_UPDATES_SCHEMA = StructType(
    [
        StructField("update_id", LongType()),
        StructField("key", StringType()),
        StructField("attrs", MapType(StringType(), StringType())),
        StructField("updated_at", TimestampType()),
    ]
)
