"""A small synthetic dataset and helpers for building test data."""

import json
from collections import Counter
from datetime import UTC, date, datetime, timedelta

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewmart import schemas
from viewmart.operators.star import Star, build_star

MARCH_16, MARCH_17, MARCH_18 = (date(2026, 3, day) for day in (16, 17, 18))
RUN_AT = datetime(2026, 3, 18, 8, 0, 0, 12966, UTC)

REGISTRY = [("m1", "social"), ("m2", "video"), ("m3", "video")]
EVENTS = [
    ("m1", "v1", "192.0.2.1", "US", "2026-03-16T08:00:00Z", 0.25),
    ("m1", "v1", "192.0.2.1", "US", "2026-03-16T20:00:00Z", 0.8),
    ("m1", "v1", "192.0.2.9", "CA", "2026-03-17T00:00:00Z", 0.15),
    ("m2", "v1", "192.0.2.1", "US", "2026-03-16T09:00:00Z", 1.0),
    ("m2", "v2", "192.0.2.2", "DE", "2026-03-17T10:00:00Z", 0.5),
    ("m2", "v2", "192.0.2.2", "DE", "2026-03-17T10:00:00Z", 0.5),
    ("m1", "v3", "192.0.2.3", None, "2026-03-17T11:00:00Z", None),
    ("m1", "v4", "192.0.2.4", "DE", "2026-03-16T23:30:00-05:00", 0.0),
    ("m3", "v5", "192.0.2.5", "US", "2026-03-17T12:00:00Z", None),
    ("m3", "v5", "192.0.2.5", "US", "2026-03-17T13:00:00Z", 0.4),
]
SNAPSHOTS = [
    ("m1", MARCH_16, "social", "Intro", "", "", "", 10, 0.5, 1.5, 0.4, 8),
    (
        "m1",
        MARCH_17,
        "social",
        "Intro v2",
        "https://video.example/m1",
        "",
        "m1",
        12,
        0.6,
        2.25,
        0.45,
        9,
    ),
    ("m2", MARCH_17, "video", "", "", "", "", 5, 0.25, 1.5, None, 0),
]


def make_df(spark: SparkSession, rows, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow so that scans do not need a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def bag(rows) -> Counter:
    """Return rows as a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def registry(spark: SparkSession, rows=REGISTRY) -> DataFrame:
    return make_df(spark, rows, schemas.REGISTRY)


def events(spark: SparkSession, rows=EVENTS, ingest_date: date = MARCH_18) -> DataFrame:
    return make_df(
        spark,
        [(media_id, ingest_date, *rest, None) for media_id, *rest in rows],
        schemas.RAW_EVENTS,
    )


def view(
    media_id: str,
    visitor_id: str | None,
    seconds: float = 0,
    ip: str | None = None,
    depth: float = 0.5,
) -> tuple:
    """Build a view event timestamped ``seconds`` after 2026-03-16 00:00 UTC."""
    event_time = datetime(2026, 3, 16, tzinfo=UTC) + timedelta(seconds=seconds)
    return (media_id, visitor_id, ip, "US", event_time.isoformat(), depth)


def snapshots(spark: SparkSession, rows=SNAPSHOTS) -> DataFrame:
    return make_df(spark, rows, schemas.SNAPSHOTS)


def star(spark: SparkSession) -> Star:
    return build_star(events(spark), snapshots(spark))


def make_page_body(*rows: tuple, **extra_fields) -> str:
    """Serialize events as the JSON body of an API response page."""
    return json.dumps(
        [
            dict(zip(schemas.EVENT_RECORD.names, row[1:], strict=True)) | extra_fields
            for row in rows
        ]
    )


def requests(
    spark: SparkSession, bodies: dict[str, list[str]], run_at: datetime = RUN_AT
) -> DataFrame:
    """Build a request log from each video's page bodies, with every request succeeding on the first attempt."""
    pages = [
        (media_id, page_no, body)
        for media_id in bodies
        for page_no, body in enumerate(bodies[media_id], 1)
    ]
    rows = [
        (i, media_id, run_at, None, page_no, 1, 200, body)
        for i, (media_id, page_no, body) in enumerate(pages)
    ]
    return make_df(spark, rows, schemas.EVENT_PAGES)


def make_lookup_responses(
    spark: SparkSession, bodies: dict[str, str], run_at: datetime = RUN_AT
) -> DataFrame:
    rows = [
        (i, media_id, run_at, 200, body)
        for i, (media_id, body) in enumerate(bodies.items())
    ]
    return make_df(spark, rows, schemas.LOOKUP_RESPONSES)
