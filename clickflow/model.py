"""The event data model: schemas, required keys and journey stages."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven fields every producer sends, in their declared order.
EVENT_FIELDS = (
    "event_id",
    "user_id",
    "session_id",
    "event_time",
    "event_type",
    "product_id",
    "category",
    "device",
    "country",
    "price",
    "quantity",
)

EVENT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in EVENT_FIELDS[:9]]
    + [T.StructField("price", T.DoubleType()), T.StructField("quantity", T.IntegerType())]
)

CORRUPT_COLUMN = "_corrupt_record"

# Schema used to read landing files: the event fields plus the column that
# receives the text of a malformed or wrongly typed line.
RAW_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField(CORRUPT_COLUMN, T.StringType())])

LINEAGE_COLUMNS = ("ingestion_timestamp", "source_file")

BRONZE_COLUMNS = EVENT_FIELDS + (CORRUPT_COLUMN,) + LINEAGE_COLUMNS

DERIVED_COLUMNS = ("event_timestamp", "revenue", "event_date")

SILVER_COLUMNS = EVENT_FIELDS + LINEAGE_COLUMNS + DERIVED_COLUMNS

# A clean event must carry all four of these; empty text counts as present.
REQUIRED_KEYS = ("event_id", "user_id", "session_id", "event_type")

# The shopping journey, in order; position k is stage k (1-based).
STAGES = ("page_view", "product_view", "add_to_cart", "checkout", "purchase")

# The event type whose price x quantity counts as revenue (compared exactly).
REVENUE_EVENT = "purchase"

# Columns that break ties between copies of one event, after the parsed time,
# each ascending with NULLs last: the raw time text, the other event fields in
# declared order, then lineage.
SURVIVOR_TIEBREAK = (
    "event_time",
    "user_id",
    "session_id",
    "event_type",
    "product_id",
    "category",
    "device",
    "country",
    "price",
    "quantity",
    "ingestion_timestamp",
    "source_file",
)
