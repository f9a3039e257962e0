"""The service-request contract: column names, schemas, the rule preset and the labels.

Values here define what a valid request is; change them only together with the data contract.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Text columns of a delivered CSV record, bound by header name.
RAW_COLUMNS = (
    "unique_key",
    "created_date",
    "closed_date",
    "complaint_type",
    "descriptor",
    "borough",
    "latitude",
    "longitude",
)

# A file whose header lacks one of these cannot be loaded at all.
REQUIRED_RAW_COLUMNS = ("unique_key", "created_date", "complaint_type")

# Fields in a well-formed record of the standard layout.
EXPECTED_FIELD_COUNT = len(RAW_COLUMNS)

# Typed request columns, in stored order (without the load stamp).
TYPED_COLUMNS = (
    "unique_key",
    "created_at",
    "closed_at",
    "complaint_type",
    "descriptor",
    "borough",
    "latitude",
    "longitude",
)

# The five boroughs a request may name, after trimming and upper-casing.
BOROUGHS = ("BRONX", "BROOKLYN", "MANHATTAN", "QUEENS", "STATEN ISLAND")

# City bounding box for a complete coordinate pair, bounds included.
LATITUDE_RANGE = (40.4, 41.2)
LONGITUDE_RANGE = (-74.3, -73.4)

# Accepted timestamp layouts, tried in this order; all read as UTC.
# The 12-hour layout is followed by a 24-hour-with-marker layout so that
# "13:30:00 PM" and "00:30:00 AM" are read as written.
TIMESTAMP_FORMATS = (
    "yyyy-M-d H:m:s",
    "M/d/yyyy h:m:s a",
    "M/d/yyyy H:m:s a",
    "yyyy-M-d'T'H:m:s",
    "yyyy-M-d",
)

# A stricter reading with three layouts: no date-only text, and a 24-hour field followed by
# AM or PM instead of a true 12-hour clock.
STRICT_TIMESTAMP_FORMATS = (
    "yyyy-M-d H:m:s",
    "M/d/yyyy H:m:s a",
    "yyyy-M-d'T'H:m:s",
)

# Row labels, in the order they are checked.
MALFORMED_ROW = "malformed_row"
BAD_KEY = "bad_key"
BAD_CREATED = "bad_created"
BAD_CLOSED = "bad_closed"
DUPLICATE = "duplicate"
NON_POSITIVE_KEY = "non_positive_key"
BAD_BOROUGH = "bad_borough"
OUT_OF_BOUNDS = "out_of_bounds"
CLOSED_BEFORE_CREATED = "closed_before_created"
BLANK_TYPE = "blank_type"
CLEAN = "clean"

PARSE_LABELS = (MALFORMED_ROW, BAD_KEY, BAD_CREATED, BAD_CLOSED)
RULE_LABELS = (NON_POSITIVE_KEY, BAD_BOROUGH, OUT_OF_BOUNDS, CLOSED_BEFORE_CREATED)
ALL_LABELS = PARSE_LABELS + (DUPLICATE,) + RULE_LABELS + (CLEAN,)

DEFAULT_BATCH_SIZE = 100_000

# Names of the stored tables inside a table folder.
FEED_TABLE = "request_feed"
LINES_TABLE = "feed_lines"
REQUESTS_TABLE = "service_requests"
LEDGER_TABLE = "etl_watermarks"

# Names of the two stored summaries.
DAY_BOROUGH_VIEW = "complaints_by_day_borough"
TYPE_MONTH_VIEW = "complaints_by_type_month"

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("unique_key", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("closed_at", T.TimestampType()),
        T.StructField("complaint_type", T.StringType()),
        T.StructField("descriptor", T.StringType()),
        T.StructField("borough", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

STORED_SCHEMA = T.StructType(
    REQUEST_SCHEMA.fields + [T.StructField("ingested_at", T.TimestampType())]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("last_created_at", T.TimestampType()),
        T.StructField("last_unique_key", T.LongType()),
        T.StructField("run_mode", T.StringType()),
        T.StructField("rows_processed", T.LongType()),
        T.StructField("rows_inserted", T.LongType()),
        T.StructField("rows_skipped", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("completed_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
    ]
)

RUN_MODES = ("full", "incremental")
