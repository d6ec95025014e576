from datetime import date

from tests.worked.rows import (
    NEXT_RUN_AT,
    RUN_AT,
    april_date,
    make_event,
    fact,
    with_request_ids,
    make_page_response,
    registry,
    make_snapshot,
    make_visitor,
)
from viewmart.queries import quality


def test_duplicate_key_report_distinguishes_exact_duplicates_from_conflicts(check):
    expected = [
        ("stored_media", "a", None, None, 3, 2),
        ("stored_visitors", None, None, None, 2, 1),
        ("stored_engagement", "a", "v", None, 2, 2),
    ]
    check(
        quality.duplicate_key_report,
        expected,
        stored_media=[
            {"media_id": "a"},
            {"media_id": "a"},
            {"media_id": "a", "title": ""},
            {"media_id": "A"},
        ],
        stored_visitors=[make_visitor(None), make_visitor(None), make_visitor("")],
        stored_engagement=[
            fact("a", "v", None),
            fact("a", "v", None, 0.5),
            fact("a", "v", 1),
        ],
    )


def test_orphan_key_report_checks_both_directions_and_ignores_nulls(check):
    expected = [
        ("media", "A", "missing_in_dimension", 2),
        ("media", "b", "unused", 2),
        ("visitor", "", "unused", 1),
    ]
    check(
        quality.orphan_key_report,
        expected,
        stored_media=[{"media_id": media_id} for media_id in ("a", "b", "b", None)],
        stored_visitors=[make_visitor("v"), make_visitor("")],
        stored_engagement=[fact("a", "v", 1), fact("A", "v", 1), fact("A", None, 1)],
    )


def test_media_freshness_allows_30_days_and_excludes_future_events(check):
    events = [
        make_event("a", "v", "2025-03-30T00:30:00+02:00"),
        make_event("b", "v", "2025-03-29T23:30:00-02:00"),
    ]
    events += [
        make_event("b", "v", 30),
        make_event("b", "v", 30),
        make_event("c", None, 29),
    ]
    expected = [
        ("a", date(2025, 3, 30), 0, None, 30, True),
        ("b", date(2025, 3, 29), 2, None, 31, False),
        ("c", april_date(29), 0, None, 0, True),
        ("d", None, 0, april_date(3), None, False),
    ]
    snapshots = [make_snapshot("d", 3), make_snapshot("d", 1)]
    media_registry = registry(**dict.fromkeys("abcd", "social"))
    check(
        quality.media_freshness,
        expected,
        raw_events=events,
        media_snapshots=snapshots,
        media_registry=media_registry,
    )


def test_fetch_audit_sums_backoff_and_stops_at_first_missing_page(check):
    # The third attempt's body is intentionally truncated.
    failures = [
        make_page_response("a", 1, {}, 1, 429),
        make_page_response("a", 1, [], 2, None),
        make_page_response("a", 1, "[{", 3),
        make_page_response("a", 1, [], 4, 500),
    ]
    successes = [
        make_page_response("a", 1, [{}, {}], 5),
        make_page_response("a", 1, [{}], 6),
        make_page_response("a", 2, []),
        make_page_response("a", 3, [{}]),
    ]
    incomplete_fetch = [
        make_page_response("stranger", 1, [{}]),
        make_page_response("stranger", 3, []),
    ]
    expected = [
        ("a", RUN_AT, 8, 1, 3, 60 + 2 + 4 + 1, True, 2, 2),
        ("stranger", RUN_AT, 2, 0, 0, 0, False, 2, 1),
    ]
    check(
        quality.fetch_audit,
        expected,
        event_pages=with_request_ids(*failures, *successes, *incomplete_fetch),
    )


def test_field_drift_distinguishes_missing_from_null_and_ignores_nested_keys(check):
    first_response = make_page_response(
        "a", 1, [{"x": 1, "X": {"inner": 1}}, {"x": None}, {"x": 2.5}, {}]
    )
    second_response = make_page_response(
        "stranger", 1, [{"x": 3, "y": []}, {"x": "3", "y": True}], run_at=NEXT_RUN_AT
    )
    day, next_day = RUN_AT.date(), NEXT_RUN_AT.date()
    expected = [
        (day, "x", "number", 2, 0.5, day),
        (day, "x", "null", 1, 0.25, day),
        (day, "X", "object", 1, 0.25, day),
        (next_day, "x", "number", 1, 0.5, day),
        (next_day, "x", "string", 1, 0.5, next_day),
        (next_day, "y", "array", 1, 0.5, next_day),
        (next_day, "y", "boolean", 1, 0.5, next_day),
    ]
    check(
        quality.payload_field_drift,
        expected,
        event_pages=with_request_ids(first_response, second_response),
    )


def test_snapshot_gaps_extend_to_global_max_date(check):
    snapshot_keys = [("a", 1), ("a", 2), ("a", 5), ("b", 6), ("b", 8), ("stranger", 9)]
    expected = [
        ("a", april_date(3), april_date(4), 2, False),
        ("a", april_date(6), april_date(9), 4, True),
        ("b", april_date(7), april_date(7), 1, False),
        ("b", april_date(9), april_date(9), 1, True),
    ]
    check(
        quality.snapshot_gaps,
        expected,
        media_snapshots=[make_snapshot(*key) for key in snapshot_keys],
    )


def test_view_is_late_when_ingest_lag_is_at_least_two_days(check):
    views = [
        ("raised", None, 11),
        ("raised", 0.0, 12),
        ("again", 0.5, 9),
        ("again", 0.5, 28),
        ("late", 1.0, 12),
    ]
    events = [
        make_event("a", visitor_key, 10, depth, landed=ingest_day)
        for visitor_key, depth, ingest_day in views
    ]
    check(
        quality.late_data_restatement,
        [("a", april_date(10), 3, 2, 1, 2)],
        raw_events=events,
    )


def test_reconciliation_counts_views_first_ingested_between_snapshots(check):
    play_counts = [
        ("a", 1, 0),
        ("a", 2, 10),
        ("a", 5, 14),
        ("b", 1, 9),
        ("b", 2, 7),
        ("c", 1, 5),
        ("c", 2, None),
    ]
    views = [
        ("before", 2),
        ("before", 3),
        (None, 3),
        (None, 4),
        ("last", 5),
        ("after", 6),
    ]
    expected = [
        ("a", april_date(2), april_date(5), 4, 2, 2, 0.5),
        ("b", april_date(1), april_date(2), -2, 0, -2, None),
    ]
    events = [
        make_event("a", visitor_key, "junk", landed=ingest_day)
        for visitor_key, ingest_day in views
    ]
    check(
        quality.stats_reconciliation,
        expected,
        raw_events=events,
        media_snapshots=[make_snapshot(*row) for row in play_counts],
    )


def test_volume_anomalies_use_zero_filled_14_day_baseline(check):
    events = [
        make_event("a", visitor_key, day, landed=1)
        for day in range(1, 8)
        for visitor_key in "wxyz"
    ]
    events += [
        make_event("b", visitor_key, day, landed=15)
        for day in (15, 16)
        for visitor_key in "xxyz"
    ]
    expected = [
        ("a", april_date(15), 0, 2.0, 2.0, -1.0),
        ("b", april_date(15), 3, 0.0, 0.0, 3.0),
        ("c", april_date(15), 0, 0.0, 0.0, 0.0),
    ]
    check(quality.daily_volume_anomalies, expected, raw_events=events)


def test_rebuild_diff_counts_key_with_conflicting_rows_as_changed(check):
    stored = [fact("a", "same", 1, 0.5)] * 2 + [
        fact("a", "torn", 1, 0.5),
        fact("a", "torn", 1),
        fact("a", "gone", 1),
    ]
    expected = [
        ("dim_media", 1, 0, 0, 0),
        ("dim_visitor", 2, 0, 1, 0),
        ("fact_media_engagement", 1, 1, 1, 1),
    ]
    check(
        quality.star_rebuild_diff,
        expected,
        raw_events=[
            make_event("a", visitor_key, 1, 0.5)
            for visitor_key in ("same", "torn", None)
        ],
        media_snapshots=[make_snapshot("a", 1), make_snapshot("stranger", 1)],
        stored_visitors=[make_visitor(None, "1")],
        stored_engagement=stored,
    )


def test_required_look_back_is_rounded_up_to_whole_hours(check):
    events = [
        make_event("a", "cursor", 5, landed=5),
        make_event("a", "future", 30, landed=5),
        make_event("a", "cursor", 5),
    ]
    event_times = [5, "2025-04-05T11:00:00Z", "2025-04-05T10:59:59.999999Z"]
    events += [
        make_event("a", "late", event_time, landed=6) for event_time in event_times
    ]
    check(
        quality.look_back_coverage,
        [(0, 3, 0.6), (1, 1, 0.8), (2, 1, 1.0)],
        raw_events=events,
    )
