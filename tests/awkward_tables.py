"""Small synthetic input tables covering edge cases: ties, nulls, boundary values and malformed text."""

import json
import random
from datetime import UTC, date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow
from pyarrow import parquet
from pyspark.sql.pandas.types import to_arrow_schema

from viewmart.sources.tables import TABLE_SCHEMAS

REGISTERED_MEDIA_IDS = [
    "0012345678",
    "m1",
    "M1",
    "m 2",
    "é/%2F+=",
    "_m",
    "metadata",
    "m3",
    "m4",
    "",
    "～",
    "\U0001f3ac",
]
MEDIA_IDS = [*REGISTERED_MEDIA_IDS, "m1", "m1", "m1", "stranger"]
CHANNELS = ["social", "Social", "video", "video ", "vidéo"]
VISITORS = [
    None,
    "",
    " ",
    "V1",
    "k" * 500,
    *["kiosk"] * 12,
    *(f"v{number}" for number in range(25)),
]
IP_ADDRESSES = [None, "", *["192.0.2.1"] * 6, "192.0.2.10", "192.0.2.9", "2001:db8::1"]
COUNTRIES = [
    None,
    "",
    "NA",
    "US",
    "us",
    " US",
    "DE",
    "FR",
    "IN",
    "BR",
    "JP",
    "～",
    "\U0001f3f3",
]
PERCENTS = [None, -0.1, 0.0, 0.05, 0.15, 0.35, 0.5, 0.9, 0.95, 1.0, 1.0, 45.0]
MALFORMED_TIMES = [
    None,
    "",
    "2025",
    "2025-04-01",
    "2025-04-01T10:00:00",
    "2025-04-01 10:00:00Z",
    "2025-02-30T10:00:00Z",
    "2025-04-01T24:00:00Z",
    "2025-04-01T10:00:60Z",
    "2025-04-01T10:00:00.1234567Z",
    "2025-04-01T10:00:00Z\n",
    "0000-00-00T00:00:00Z",
]
EXTREME_TIMES = [
    "0001-01-01T00:00:00Z",
    "1582-10-10T12:00:00Z",
    "1970-01-01T00:00:00+01:00",
    "2099-01-01T00:00:00Z",
    "9999-12-31T23:59:59.999999Z",
]
RUN_TIMESTAMPS = [
    datetime(2025, 4, 29, 0, 0, 0, 1, UTC),
    datetime(2025, 4, 30, 8, 0, 0, 123456, UTC),
    datetime(2025, 4, 30, 23, 59, 59, 999999, UTC),
    datetime(2025, 5, 2, 8, tzinfo=UTC),
]
FAILED_RESPONSES = [
    *[(429, "{}"), (500, "[]"), (503, "<html>")],
    *[(None, None), (None, "[]")],
    *[(200, None), (200, ""), (200, "null")],
]
EMBED_URLS = [
    None,
    "",
    "about:blank",
    "https://a.example/x y?é",
    "HTTP://me@A.example:8080",
    "https://b.example#a@b",
]


def _random_timestamp_string(draw: random.Random) -> str | None:
    if draw.random() < 0.12:
        return draw.choice(MALFORMED_TIMES + EXTREME_TIMES)
    day = datetime(2025, 3, 9, tzinfo=UTC) + timedelta(
        days=draw.choice([0, 1, 6, 7, 27, 28, 35, 36, 40])
    )
    timestamp = day + timedelta(
        minutes=draw.choice([0, 0, 1, 30, 60, 61, 150]),
        microseconds=draw.choice([0, 0, 1, -1]),
    )
    tz = timezone(timedelta(minutes=draw.choice([0, 0, -480, 330])))
    return (
        timestamp.astimezone(tz)
        .isoformat()
        .replace("+00:00", draw.choice(["Z", "+00:00"]))
    )


def _random_event(draw: random.Random) -> dict:
    return {
        "visitor_key": draw.choice(VISITORS),
        "ip": draw.choice(IP_ADDRESSES),
        "country": draw.choice(COUNTRIES),
        "received_at": _random_timestamp_string(draw),
        "percent_viewed": draw.choice(PERCENTS),
    }


def _random_extra_fields(draw: random.Random) -> dict:
    fields = {
        "platform": draw.choice([None, "tv", "TV", ""]),
        "Platform": draw.choice([1, 2.5, "3", True]),
        "player": {"platform": "nested", "name": "nested", "visitors": 7},
        "tags": ["a", {"ip": "]"}],
        "media_id": "untrusted",
        "embed_url": draw.choice(EMBED_URLS),
    }
    return _sample_fields(draw, fields, 0.5)


def _sample_fields(draw: random.Random, fields: dict, fraction: float) -> dict:
    return {name: value for name, value in fields.items() if draw.random() < fraction}


def _as_json(draw: random.Random, value) -> str:
    return json.dumps(
        value, indent=draw.choice([None, 2]), ensure_ascii=draw.random() < 0.5
    )


def _random_metrics(draw: random.Random) -> dict:
    return {
        "play_count": draw.choice([None, 0, 5, 40, 41, 2**40]),
        "play_rate": draw.choice([None, 0.0, 0.25, 1.0]),
        "hours_watched": draw.choice([None, 0.0, 0.75, 1234.5]),
        "engagement": draw.choice([None, 0.5]),
        "visitors": draw.choice([None, 0, 9]),
    }


def _random_attributes(draw: random.Random) -> dict:
    return {
        "channel": draw.choice(CHANNELS[:2]),
        "title": draw.choice([None, "", 'A "b"\nç', 'A "b"\nç']),
        "url": draw.choice([None, *["https://video.example/a"] * 5]),
        "created_at": _random_timestamp_string(draw),
        "hashed_id": "007",
        **_random_metrics(draw),
    }


def _random_page_body(draw: random.Random) -> str:
    def random_record() -> dict:
        event = _random_event(draw) | _sample_fields(
            draw, {"percent_viewed": draw.choice(["45%", "0.5", "NaN", 1])}, 0.2
        )
        return _sample_fields(draw, event, 0.9) | _random_extra_fields(draw)

    return _as_json(draw, [random_record() for _ in range(draw.randint(1, 3))])


def _random_page_requests(draw: random.Random) -> list[dict]:
    last_page = draw.randint(1, 4)
    requests = []
    for page_no in range(1, last_page + draw.choice([1, 1, 2])):
        bad_responses = [
            *FAILED_RESPONSES,
            (200, _random_page_body(draw)[:-1]),
            (200, _random_page_body(draw) + " junk"),
            (200, '{"error": 1}'),
        ]
        attempts = [
            draw.choice(bad_responses) for _ in range(draw.choice([0, 0, 1, 4]))
        ]
        n_successes = draw.choice([0, *[1] * 8, 2])
        attempts += [
            (
                200,
                (
                    draw.choice(["[]", " [ ]\n"])
                    if page_no == last_page
                    else _random_page_body(draw)
                ),
            )
            for _ in range(n_successes)
        ]
        requests += [
            {"page_no": page_no, "attempt": attempt, "status": status, "body": body}
            for attempt, (status, body) in enumerate(attempts, 1)
        ]
    return requests


def _random_lookup_responses(draw: random.Random, generate_fields) -> list[dict]:
    rows = []
    for media_id, run_at in _sample_media_runs(draw):
        body = _as_json(
            draw,
            _sample_fields(draw, generate_fields(draw), 0.8)
            | _random_extra_fields(draw),
        )
        bad_responses = [
            *FAILED_RESPONSES,
            (200, "{ }"),
            (200, body[:-1]),
            (200, body + "}"),
            (200, f"[{body}]"),
            (404, body),
        ]
        status, body = (
            draw.choice(bad_responses) if draw.random() < 0.3 else (200, body)
        )
        rows.append(
            {
                "request_id": len(rows),
                "media_id": media_id,
                "run_at": run_at,
                "status": status,
                "body": body,
            }
        )
    return rows


def _random_media_details(draw: random.Random) -> dict:
    texts = [None, "", 'é "x"\n\U0001f3ac', "007"]
    return {
        name: draw.choice(texts) for name in ("name", "url", "created", "hashed_id")
    }


def _sample_media_runs(draw: random.Random) -> list[tuple]:
    return [
        (media_id, run_at)
        for media_id in sorted(set(MEDIA_IDS))
        for run_at in RUN_TIMESTAMPS
        if draw.random() < 0.9
    ]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    draw = random.Random(seed)
    days = [
        date(2025, 3, 9) + timedelta(days=offset)
        for offset in (0, 1, 2, 3, 8, 28, 29, 37, 41)
    ]

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + draw.choices(rows, k=len(rows) // 5)

    def random_raw_event() -> dict:
        extra = draw.choice([None, json.dumps(_random_extra_fields(draw))])
        return {
            "media_id": draw.choice(MEDIA_IDS),
            "extra": extra,
            **_random_event(draw),
        }

    def random_stored_row(engagement_fields: dict) -> dict:
        keys = {
            "media_id": draw.choice([None, *MEDIA_IDS]),
            "visitor_id": draw.choice(VISITORS),
        }
        return (
            keys
            | {
                "ip_address": draw.choice(IP_ADDRESSES),
                "country": draw.choice(COUNTRIES),
            }
            | engagement_fields
        )

    def random_stored_table(n_rows: int) -> list[dict]:
        rows = [
            _random_attributes(draw)
            | {"channel": draw.choice([None, *CHANNELS])}
            | random_stored_row(
                {
                    "date": draw.choice([None, *days[:4]]),
                    "watched_percent": draw.choice(PERCENTS),
                }
            )
            for _ in range(n_rows)
        ]
        return add_duplicates(rows)

    pages = [
        {"media_id": media_id, "run_at": run_at, **row}
        for media_id, run_at in _sample_media_runs(draw)
        for row in _random_page_requests(draw)
    ]
    draw.shuffle(pages)
    return {
        "media_registry": [
            *(
                {"media_id": media_id, "channel": draw.choice(CHANNELS)}
                for media_id in REGISTERED_MEDIA_IDS
            ),
            {"media_id": "unwatched", "channel": "silent"},
        ],
        "ingest_cursors": [
            {
                "media_id": media_id,
                "last_run": draw.choice(
                    [None, "never", *(_random_timestamp_string(draw) for _ in range(4))]
                ),
            }
            for media_id in [*REGISTERED_MEDIA_IDS[1:], "stranger"]
        ],
        "raw_events": [
            event | {"ingest_date": draw.choice(days)}
            for event in add_duplicates([random_raw_event() for _ in range(600)])
        ],
        "media_snapshots": [
            {"media_id": media_id, "ingest_date": day, **_random_attributes(draw)}
            for media_id in [*REGISTERED_MEDIA_IDS[:-1], "stranger"]
            for day in days
            if draw.random() < 0.7
        ],
        "event_pages": [
            row | {"request_id": request_id} for request_id, row in enumerate(pages)
        ],
        "stats_responses": _random_lookup_responses(draw, _random_metrics),
        "details_responses": _random_lookup_responses(draw, _random_media_details),
        "stored_media": random_stored_table(12),
        "stored_visitors": random_stored_table(40),
        "stored_engagement": random_stored_table(80),
        "erasure_requests": [
            {"request_id": request_id, "visitor_key": key}
            for request_id, key in enumerate([None, "nobody", *VISITORS[::3] * 2])
        ],
    }


def write(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each input table as a Parquet file. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table = pyarrow.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        parquet.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
