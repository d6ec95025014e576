"""Factory helpers for test input rows. All values are synthetic."""

import json
from datetime import UTC, date, datetime

RUN_AT = datetime(2025, 4, 30, 23, 59, 59)
NEXT_RUN_AT = datetime(2025, 5, 1)


def april_date(day: int) -> date:
    """Return a date in April 2025. Mondays fall on the 7th, 14th, 21st and 28th."""
    return date(2025, 4, day)


def april_timestamp(day: int, *time_parts: int) -> datetime:
    """Return a naive datetime in April 2025, representing UTC."""
    return datetime(2025, 4, day, *time_parts)


def registry(**channels: str) -> list[dict]:
    return [
        {"media_id": media_id, "channel": channel}
        for media_id, channel in channels.items()
    ]


def make_event(
    media_id,
    visitor_key,
    event_time=1,
    percent_viewed=None,
    *,
    ip=None,
    country=None,
    landed=28,
    extra=None,
) -> dict:
    """Build a raw event row.

    ``event_time`` is a timestamp string or a day of April (at noon UTC). ``landed`` is the ingest day in April.
    """
    return {
        "media_id": media_id,
        "ingest_date": april_date(landed),
        "visitor_key": visitor_key,
        "ip": ip,
        "country": country,
        "received_at": (
            f"{april_date(event_time)}T12:00:00Z"
            if isinstance(event_time, int)
            else event_time
        ),
        "percent_viewed": percent_viewed,
        "extra": extra,
    }


def make_snapshot(media_id, day, plays=None, channel="social", **extra_fields) -> dict:
    return {
        "media_id": media_id,
        "ingest_date": april_date(day),
        "channel": channel,
        "play_count": plays,
        **extra_fields,
    }


def fact(media_id, visitor_id, day, watched_percent=None) -> dict:
    return {
        "media_id": media_id,
        "visitor_id": visitor_id,
        "date": day and april_date(day),
        "watched_percent": watched_percent,
    }


def make_visitor(visitor_id, ip=None, country=None) -> dict:
    return {"visitor_id": visitor_id, "ip_address": ip, "country": country}


def make_response(media_id, body, status=200, run_at=RUN_AT) -> dict:
    """Build a recorded API response. A non-string ``body`` is serialized as JSON."""
    body_text = body if isinstance(body, str) else json.dumps(body)
    return {
        "media_id": media_id,
        "run_at": run_at.replace(tzinfo=UTC),
        "status": status,
        "body": body_text,
    }


def make_page_response(
    media_id, page_no, body, attempt=1, status=200, run_at=RUN_AT
) -> dict:
    return make_response(media_id, body, status, run_at) | {
        "page_no": page_no,
        "attempt": attempt,
    }


def with_request_ids(*responses: dict) -> list[dict]:
    return [
        response | {"request_id": request_id}
        for request_id, response in enumerate(responses)
    ]
