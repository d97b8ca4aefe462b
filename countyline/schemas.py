"""Column lists and fixed schemas of the feed, the lake and the star tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The eleven text columns of a landed feed file, in the publisher's order.
FEED_TEXT_COLUMNS = [
    "uid",
    "location_type",
    "location_name",
    "fips_code",
    "state",
    "date",
    "total_population",
    "cumulative_cases",
    "cumulative_deaths",
    "new_cases",
    "new_deaths",
]

# Landing metadata attached to each row by the landing process.
LANDING_COLUMNS = ["delivery_id", "landed_at"]

FEED_COLUMNS = FEED_TEXT_COLUMNS + LANDING_COLUMNS

MEASURES = ["cumulative_cases", "cumulative_deaths", "new_cases", "new_deaths"]

# Nine data columns kept in the lake, in storage order.
LAKE_DATA_COLUMNS = [
    "county",
    "fips_code",
    "state",
    "date",
    "total_population",
    *MEASURES,
]

CALENDAR_COLUMNS = ["year", "month", "day"]

LAKE_COLUMNS = LAKE_DATA_COLUMNS + CALENDAR_COLUMNS

# A row of the typed feed: identity, the nine data columns, landing metadata.
TYPED_COLUMNS = ["uid", *LAKE_DATA_COLUMNS, *LANDING_COLUMNS]

# What makes a location member distinct (a changed population is a new member).
LOCATION_NATURAL_KEY = ["county", "fips_code", "state", "total_population"]

# The sort order that numbers location members.
LOCATION_ORDER = ["state", "county", "fips_code", "total_population"]

# A place irrespective of population, used by series-level reports.
PLACE_COLUMNS = ["state", "county", "fips_code"]

FEED_TEXT_SCHEMA = StructType([StructField(c, StringType()) for c in FEED_TEXT_COLUMNS])

TYPED_SCHEMA = StructType(
    [
        StructField("uid", StringType()),
        StructField("county", StringType()),
        StructField("fips_code", IntegerType()),
        StructField("state", StringType()),
        StructField("date", DateType()),
        StructField("total_population", DoubleType()),
        *[StructField(m, DoubleType()) for m in MEASURES],
        StructField("delivery_id", LongType()),
        StructField("landed_at", TimestampNTZType()),
    ]
)

LAKE_SCHEMA = StructType(
    [
        StructField("county", StringType()),
        StructField("fips_code", IntegerType()),
        StructField("state", StringType()),
        StructField("date", DateType()),
        StructField("total_population", DoubleType()),
        *[StructField(m, DoubleType()) for m in MEASURES],
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("day", IntegerType()),
    ]
)

LOCATION_DIM_SCHEMA = StructType(
    [
        StructField("location_key", IntegerType(), False),
        StructField("state", StringType(), False),
        StructField("county", StringType(), False),
        StructField("fips_code", IntegerType(), False),
        StructField("total_population", DoubleType(), False),
    ]
)

DATE_DIM_SCHEMA = StructType(
    [
        StructField("date_key", IntegerType(), False),
        StructField("date", DateType(), False),
        StructField("year", IntegerType(), False),
        StructField("month", IntegerType(), False),
        StructField("day", IntegerType(), False),
    ]
)

DAILY_FACT_SCHEMA = StructType(
    [
        StructField("location_key", IntegerType(), False),
        StructField("date_key", IntegerType(), False),
        *[StructField(m, DoubleType(), False) for m in MEASURES],
    ]
)

STATE_REPORT_SCHEMA = StructType(
    [
        StructField("state", StringType(), False),
        StructField("date", DateType(), False),
        StructField("new_cases", DoubleType(), False),
        StructField("new_deaths", DoubleType(), False),
    ]
)

LOCATION_DIM_COLUMNS = LOCATION_DIM_SCHEMA.fieldNames()
DATE_DIM_COLUMNS = DATE_DIM_SCHEMA.fieldNames()
DAILY_FACT_COLUMNS = DAILY_FACT_SCHEMA.fieldNames()
STATE_REPORT_COLUMNS = STATE_REPORT_SCHEMA.fieldNames()
