from tests.worked.rows import (
    RUN_AT,
    april_date,
    april_timestamp,
    make_event,
    fact,
    with_request_ids,
    make_page_response,
    registry,
    make_snapshot,
    make_visitor,
)
from viewmart.queries import ingestion, star


def test_union_keeps_duplicates_and_fills_missing_columns_with_null(check):
    raw_event = make_event(
        "stranger", "v", "2025-04-01T23:30:00-05:00", 0.5, ip="i", country="US"
    )
    records = [
        {"visitor_key": "w", "percent_viewed": "0.5", "media_id": "forged"},
        {"percent_viewed": 1},
    ]
    expected = [
        *[("raw", "stranger", "v", april_date(1), 0.5, "i", "US", april_date(28), None)]
        * 2,
        ("pages", "a", "w", None, None, None, None, None, RUN_AT),
        ("pages", "a", None, None, 1.0, None, None, None, RUN_AT),
        ("stored", "a", "x", april_date(2), 0.25, None, None, None, None),
    ]
    pages = with_request_ids(
        make_page_response("a", 1, records),
        make_page_response("a", 2, records, status=500),
    )
    stored = [fact("a", "x", 2, 0.25)]
    check(
        ingestion.union_event_sources,
        expected,
        raw_events=[raw_event, raw_event],
        event_pages=pages,
        stored_engagement=stored,
    )


def test_cursors_advance_monotonically_and_ignore_future_events(check):
    last_runs = {
        "a": "2025-04-01T02:00:00+02:00",
        "b": "2025-04-20T00:00:00Z",
        "c": "junk",
        "d": "2025-04-05T12:00:00Z",
    }
    events = [
        make_event("a", "v", "2025-04-29T00:00:00Z"),
        make_event("b", "v", "2025-04-29T00:00:00.000001Z"),
    ]
    events += [
        make_event("b", "v", 19),
        make_event("c", "v", "2025-04-03T00:00:00.000007Z"),
        make_event("d", "v", 5),
    ]
    expected = [
        ("a", april_timestamp(1), april_timestamp(29), True),
        ("b", april_timestamp(20), april_timestamp(20), False),
        ("c", None, april_timestamp(3, 0, 0, 0, 7), True),
        ("d", april_timestamp(5, 12), april_timestamp(5, 12), False),
        ("e", None, None, False),
    ]
    cursors = [
        {"media_id": media_id, "last_run": last_run}
        for media_id, last_run in last_runs.items()
    ]
    media_registry = registry(**dict.fromkeys("abcde", "social"))
    check(
        ingestion.cursor_advance,
        expected,
        raw_events=events,
        ingest_cursors=cursors,
        media_registry=media_registry,
    )


def test_compaction_merges_only_exact_duplicates(check):
    events = [make_event("a", None, landed=day) for day in (3, 2, 9)] + [
        make_event("a", None, "2025-04-01T12:00:00+00:00")
    ]
    expected = [
        (
            "a",
            None,
            None,
            None,
            "2025-04-01T12:00:00Z",
            None,
            None,
            april_date(2),
            april_date(9),
            3,
        ),
        (
            "a",
            None,
            None,
            None,
            "2025-04-01T12:00:00+00:00",
            None,
            None,
            april_date(28),
            april_date(28),
            1,
        ),
    ]
    check(ingestion.compact_raw_zone, expected, raw_events=events)


def test_full_reload_duplicates_raw_records_but_not_fact_rows(check):
    events = [
        make_event("a", "v", 1, 0.25),
        make_event("a", "v", 1, 0.5),
        make_event("b", "v", 1, 1.0),
        make_event("a", None, 1),
    ]
    events += [make_event("a", "v", "junk"), make_event("stranger", "v", 2, 1.0)]
    expected = [(april_date(1), 8, 3, 0.75), (None, 2, 1, None)]
    check(
        ingestion.full_reload_backfill,
        expected,
        raw_events=events,
        stored_engagement=[fact("a", "old", 9, 1.0)],
    )


def test_best_view_takes_all_fields_from_same_event(check):
    events = [
        make_event(
            "a", "v", "2025-04-01T01:00:00Z", -0.5, ip="1", country="DE", landed=2
        )
    ]
    events += [make_event("a", "v", 1, None, ip="9", country="US")] * 2 + [
        make_event("a", None, "junk")
    ]
    expected = [
        (
            "a",
            "v",
            april_date(1),
            -0.5,
            3,
            april_date(2),
            "2025-04-01T01:00:00Z",
            "1",
            "DE",
        ),
        ("a", None, None, None, 1, april_date(28), "junk", None, None),
    ]
    check(star.best_view_per_day, expected, raw_events=events)


def test_fact_upsert_updates_only_when_watched_percent_increases(check):
    stored = [
        fact("a", "equal", 1, 0.5),
        fact("a", "equal", 1, 0.1),
        fact("a", "null", 1),
        fact("a", None, None, 0.2),
    ]
    stored += [fact("stranger", "v", 1, 0.1)]
    events = [
        make_event("a", "equal", 1, 0.5),
        make_event("a", "null", 1, -1.0),
        make_event("a", None, "junk", 0.3),
    ]
    events += [make_event("a", "new"), make_event("stranger", "v", 1, 1.0)]
    expected = [
        ("a", "equal", april_date(1), 0.5, "unchanged"),
        ("a", "null", april_date(1), -1.0, "updated"),
        ("a", None, None, 0.3, "updated"),
        ("a", "new", april_date(1), None, "inserted"),
        ("stranger", "v", april_date(1), 0.1, "unchanged"),
    ]
    check(star.fact_upsert, expected, raw_events=events, stored_engagement=stored)


def test_visitor_upsert_overwrites_with_latest_event_including_nulls(check):
    stored = [
        make_visitor("twice", "1", "US"),
        make_visitor("twice", "2"),
        make_visitor("wiped", "1", "US"),
        make_visitor(None, "1"),
    ]
    events = [
        make_event("a", "wiped"),
        make_event("a", None, ip="1"),
        make_event("a", "tied", "junk", ip="9", country="ZZ"),
    ]
    events += [
        make_event("b", "tied", ip=ip, country=country)
        for ip, country in [("10", "US"), ("2", "DE"), ("2", None)]
    ]
    expected = [
        ("twice", "2", None, "unchanged"),
        ("wiped", None, None, "updated"),
        (None, "1", None, "unchanged"),
        ("tied", "2", "DE", "inserted"),
    ]
    check(star.dim_visitor_upsert, expected, raw_events=events, stored_visitors=stored)


def test_media_history_adds_version_when_title_reverts(check):
    snapshots = [
        make_snapshot("a", day, day, title=title)
        for day, title in [(1, None), (4, None), (5, ""), (7, None)]
    ]
    expected = [
        ("a", 1, "social", None, None, april_date(1), april_date(5), 2),
        ("a", 2, "social", "", None, april_date(5), april_date(7), 1),
        ("a", 3, "social", None, None, april_date(7), None, 1),
    ]
    check(
        star.dim_media_history,
        expected,
        media_snapshots=[*snapshots, make_snapshot("stranger", 1)],
    )


def test_visitor_history_breaks_timestamp_ties_by_max_country(check):
    views = [
        (1, "DE"),
        ("2025-04-01T14:00:00+02:00", "US"),
        (2, None),
        (3, "US"),
        (4, ""),
        (5, "US"),
        ("junk", "FR"),
    ]
    expected = [
        ("v", 1, "US", april_timestamp(1, 12), april_timestamp(4, 12)),
        ("v", 2, "", april_timestamp(4, 12), april_timestamp(5, 12)),
        ("v", 3, "US", april_timestamp(5, 12), None),
    ]
    check(
        star.dim_visitor_history,
        expected,
        raw_events=[
            make_event("a", "v", event_time, country=country)
            for event_time, country in views
        ],
    )


def test_as_of_join_uses_latest_snapshot_on_or_before_fact_date(check):
    snapshots = [
        make_snapshot("a", 2, 10, "old", play_rate=0.5),
        make_snapshot("a", 5, None, "new"),
        make_snapshot("b", 1, 99),
    ]
    expected = [
        ("a", "v", april_date(1), 0.5, None, None, None, None),
        ("a", "v", april_date(2), 0.5, april_date(2), "old", 10, 0.5),
        ("a", "v", april_date(4), 0.5, april_date(2), "old", 10, 0.5),
        ("a", "v", april_date(5), 0.5, april_date(5), "new", None, None),
        ("a", "v", april_date(30), 0.5, april_date(5), "new", None, None),
    ]
    events = [make_event("a", "v", day, 0.5) for day in (1, 2, 4, 5, 30)]
    check(
        star.fact_with_media_as_of,
        expected,
        raw_events=events,
        media_snapshots=snapshots,
    )


def test_play_growth_skips_missing_counts_and_keeps_negative_deltas(check):
    snapshots = [
        make_snapshot("a", day, plays)
        for day, plays in [(1, 10), (2, 0), (3, None), (5, 20), (6, 17)]
    ]
    expected = [
        ("a", april_date(1), 10, None, None, None),
        ("a", april_date(5), 20, 4, 10, 2.5),
        ("a", april_date(6), 17, 1, -3, -3.0),
    ]
    check(star.daily_play_growth, expected, media_snapshots=snapshots)
