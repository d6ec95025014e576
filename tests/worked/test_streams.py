from datetime import date

from tests.worked.rows import (
    NEXT_RUN_AT,
    RUN_AT,
    april_date,
    april_timestamp,
    make_event,
    with_request_ids,
    make_page_response,
    make_response,
)
from viewmart.queries import streams


def test_ingests_only_complete_fetches_using_first_successful_responses(check):
    record_v = {"visitor_key": "v"}
    record_w = {"visitor_key": "w"}
    anonymous_record = {}
    complete_fetch = [
        make_page_response("a", 3, []),
        make_page_response("a", 2, [record_v]),
        make_page_response("a", 1, [record_w], 1, 500),
        make_page_response("a", 1, [record_v, anonymous_record], 2),
    ]
    ignored_pages = [
        make_page_response("a", 2, [record_w], 2),
        make_page_response("a", 4, [record_w]),
        make_page_response("b", 1, [record_v]),
        make_page_response("b", 3, []),
        make_page_response("c", 1, []),
    ]
    check(
        streams.stream_page_landing,
        [("a", RUN_AT, april_date(30), 2, 3, 1)],
        event_pages=with_request_ids(*complete_fetch, *ignored_pages),
    )


def test_details_join_only_to_stats_from_same_run(check):
    stats = with_request_ids(
        make_response("a", {"play_count": 2, "play_rate": None}, run_at=NEXT_RUN_AT),
        make_response("a", {"play_count": 1}),
        make_response("b", {"visitors": 5}),
        make_response("b", {}, run_at=NEXT_RUN_AT),
        make_response("c", {"play_count": 1}, 500),
    )
    details = with_request_ids(
        *(make_response(media_id, {"name": "Intro", "url": None}) for media_id in "abc")
    )
    expected = [
        ("a", NEXT_RUN_AT, "social", "", "", "", "", 2, None, 0.0, 0.0, 0),
        ("b", RUN_AT, "social", "Intro", None, "", "", 0, 0.0, 0.0, 0.0, 5),
    ]
    check(
        streams.stream_media_dimension,
        expected,
        stats_responses=stats,
        details_responses=details,
    )


def test_visitor_state_uses_event_time_not_arrival_order(check):
    events = [
        make_event("a", "v", 9, ip="2", landed=9),
        make_event("a", "v", 9, 0.5, ip="10", country="US", landed=15),
    ]
    events += [
        make_event("b", "v", 1, 0.25, ip="9", country="ZZ"),
        make_event("c", "v", "junk", 1.0),
        make_event("a", None),
    ]
    check(
        streams.stream_visitor_state,
        [("v", april_timestamp(1, 12), april_timestamp(9, 12), "2", None, 2, 0.5)],
        raw_events=events,
    )


def test_redelivered_view_updates_watch_depth_without_double_counting(check):
    events = [
        make_event("a", "v", 1, 0.25, landed=1),
        make_event("a", "v", 1, 1.0),
        make_event("b", "v", 1, 0.5, landed=10),
    ]
    events += [make_event("a", "w"), make_event("c", "v")]
    expected = [
        (april_date(1), "social", 3, 2, 0.75),
        (april_date(1), "video", 1, 1, None),
    ]
    check(streams.stream_channel_dashboard, expected, raw_events=events)


def test_hourly_views_deduplicate_timestamps_and_keep_rows_after_future_event(check):
    events = [make_event("a", "v", 30, landed=1), make_event("a", None, 1, landed=2)]
    events += [
        make_event("a", None, "2025-04-01T17:30:00+05:30"),
        make_event("a", "v", "2025-04-01T11:59:59.999999Z"),
    ]
    expected = [
        ("a", april_timestamp(30, 12), 1),
        ("a", april_timestamp(1, 12), 1),
        ("a", april_timestamp(1, 11), 1),
    ]
    check(streams.stream_hourly_views, expected, raw_events=events)


def test_quality_monitor_passes_valid_batches_up_to_30_days_old(check):
    events = [make_event("a", "", "2025-03-02T00:00:00Z", landed=day) for day in (1, 2)]
    events += [
        make_event("b", None, 30),
        make_event("c", "v", None),
        *[make_event("stranger", "v", 30)] * 2,
    ]
    expected = [
        ("a", april_date(1), 1, 0, 0, date(2025, 3, 2), True),
        ("a", april_date(2), 1, 0, 0, date(2025, 3, 2), False),
        ("b", april_date(28), 1, 1, 0, april_date(30), False),
        ("c", april_date(28), 1, 0, 1, None, False),
        ("stranger", april_date(28), 2, 0, 0, april_date(30), True),
    ]
    check(streams.stream_quality_monitor, expected, raw_events=events)
