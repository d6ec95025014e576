"""Explicit schemas and key columns. Schemas are never inferred, so numeric-looking IDs remain strings."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``columns`` as nullable fields."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Video API response payloads.
EVENT_RECORD = schema(
    visitor_key=TEXT, ip=TEXT, country=TEXT, received_at=TEXT, percent_viewed=DOUBLE
)
STATS_BODY = schema(
    play_count=LONG,
    play_rate=DOUBLE,
    hours_watched=DOUBLE,
    engagement=DOUBLE,
    visitors=LONG,
)
DETAILS_BODY = schema(name=TEXT, url=TEXT, created=TEXT, hashed_id=TEXT)

# API request logs.
EVENT_PAGES = schema(
    request_id=LONG,
    media_id=TEXT,
    run_at=TIMESTAMP,
    start_date=TEXT,
    page_no=INT,
    attempt=INT,
    status=INT,
    body=TEXT,
)
LOOKUP_RESPONSES = schema(
    request_id=LONG, media_id=TEXT, run_at=TIMESTAMP, status=INT, body=TEXT
)

# Tracked videos and their incremental load cursors.
REGISTRY = schema(media_id=TEXT, channel=TEXT)
CURSORS = schema(media_id=TEXT, last_run=TEXT)

# Raw zone.
DELIVERY = schema(media_id=TEXT, ingest_date=DATE)
MEDIA_ATTRIBUTES = schema(
    schema(channel=TEXT, title=TEXT, url=TEXT, created_at=TEXT, hashed_id=TEXT),
    STATS_BODY,
)
RAW_EVENTS = schema(DELIVERY, EVENT_RECORD, extra=TEXT)
SNAPSHOTS = schema(DELIVERY, MEDIA_ATTRIBUTES)

# Star schema.
DIM_MEDIA = schema(schema(media_id=TEXT), MEDIA_ATTRIBUTES)
DIM_VISITOR = schema(visitor_id=TEXT, ip_address=TEXT, country=TEXT)
FACT = schema(media_id=TEXT, visitor_id=TEXT, date=DATE, watched_percent=DOUBLE)
VISITOR_OBSERVATIONS = schema(DIM_VISITOR, seen_at=TIMESTAMP)

# Quarantined records and visitor erasure requests.
QUARANTINE = schema(DELIVERY, visitor_key=TEXT, record=TEXT, reasons=TEXT)
ERASURE_REQUESTS = schema(request_id=LONG, requested_at=TIMESTAMP, visitor_key=TEXT)

MEDIA_KEY = ("media_id",)
VISITOR_KEY = ("visitor_id",)
FACT_KEY = ("media_id", "visitor_id", "date")
DELIVERY_KEY = ("media_id", "ingest_date")
FETCH_KEY = ("media_id", "run_at")
PAGE_KEY = (*FETCH_KEY, "page_no")
RECORD_KEY = (*PAGE_KEY, "record_no")
