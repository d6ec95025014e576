from tests.worked.rows import april_date, make_event, registry
from viewmart.queries import audience, estimates


def test_reprocess_uses_only_top_level_platform_field(check):
    phone_json = '{"platform": "phone"}'
    events = [
        make_event("a", "v", 1, 0.25, extra=phone_json),
        make_event("a", "v", 1, 0.5, extra=phone_json),
    ]
    events += [
        make_event("b", "v", 1, 1.0, extra=phone_json),
        make_event("a", None, 1, 0.0, extra=phone_json),
    ]
    events += [
        make_event("a", "v", extra='{"player": {"platform": "tv"}}'),
        make_event("a", "w", extra='{"platform": null}'),
    ]
    expected = [("social", "phone", 2, 1, 0.75), ("social", None, 2, 2, None)]
    check(audience.reprocess_by_platform, expected, raw_events=events)


def test_cube_distinguishes_subtotals_from_null_country(check):
    events = [
        make_event("a", "v", 7, 0.25, country="DE"),
        make_event("b", "v", 13, 0.75, country="US"),
        make_event("a", "w", 8),
    ]
    expected = [
        (
            channel_bit + country_bit + week_bit,
            channel,
            country,
            april_date(7) if not week_bit else None,
            *metrics,
        )
        for channel_bit, channel in [(0, "social"), (4, None)]
        for country_bit, country, *metrics in [
            (0, "US", 2, 1, 0.5),
            (0, None, 1, 1, None),
            (2, None, 3, 2, 0.5),
        ]
        for week_bit in (0, 1)
    ]
    check(audience.engagement_cube, expected, raw_events=events)


def test_top_media_per_country_breaks_ties_by_lowest_media_id(check):
    views = [
        ("c", "v"),
        ("c", "w"),
        ("b", "v"),
        ("b", "v"),
        ("a", "x"),
        ("Z", "y"),
        ("b", None),
    ]
    events = [make_event(*view, country="") for view in views] + [
        make_event("b", "v", "junk", country="NA"),
        make_event("b", "z"),
    ]
    expected = [
        ("", 1, "c", 2, 0.5),
        ("", 2, "Z", 1, 0.25),
        ("", 3, "a", 1, 0.25),
        ("NA", 1, "b", 1, 1.0),
    ]
    media_registry = registry(**dict.fromkeys("abcZ", "social"))
    check(
        audience.top_media_per_country,
        expected,
        raw_events=events,
        media_registry=media_registry,
    )


def test_watch_depth_thresholds_are_inclusive(check):
    events = [
        make_event("a", visitor_key, 1, depth)
        for visitor_key, depth in zip("vwxyz", [-0.1, 0.15, 0.35, 45.0, None])
    ]
    view_counts = [3] * 3 + [2] * 4 + [1] * 13
    expected = [
        ("a", threshold, count, count / 4)
        for threshold, count in zip(range(5, 101, 5), view_counts, strict=True)
    ]
    check(
        audience.watch_depth_curve, expected, raw_events=[*events, make_event("b", "v")]
    )


def test_trending_media_compares_with_previous_calendar_week(check):
    daily_visitors = [
        ("a", 13, "v"),
        ("a", 14, "vw"),
        ("a", 28, "v"),
        ("b", 7, "vw"),
        ("b", 20, "xy"),
        ("b", 28, "z"),
    ]
    expected = [
        ("social", april_date(7), 1, "b", 2, 0, 2),
        ("social", april_date(7), 2, "a", 1, 0, 1),
        ("social", april_date(14), 1, "a", 2, 1, 1),
        ("social", april_date(28), 1, "a", 1, 0, 1),
        ("social", april_date(28), 2, "b", 1, 0, 1),
    ]
    events = [
        make_event(media_id, visitor_key, day)
        for media_id, day, visitor_keys in daily_visitors
        for visitor_key in visitor_keys
    ]
    check(audience.trending_media, expected, raw_events=events)


def test_visitor_counts_as_new_in_every_channel_on_first_day(check):
    views = [
        ("a", "v", 2),
        ("b", "v", 2),
        ("c", "v", 2),
        ("c", "v", 3),
        ("c", "w", 3),
        ("stranger", "w", 1),
    ]
    expected = [
        (april_date(2), "social", 1, 1, 0),
        (april_date(2), "video", 1, 1, 0),
        (april_date(3), "video", 2, 1, 1),
    ]
    check(
        audience.new_and_returning_visitors,
        expected,
        raw_events=[make_event(*view) for view in views],
    )


def test_cohort_retention_is_attributed_to_acquisition_channel(check):
    views = [
        ("c", "v", 7),
        ("a", "v", 7),
        ("a", "w", 13),
        ("c", "w", 21),
        ("c", "x", 8),
        ("a", "x", 9),
        ("a", "x", 14),
    ]
    expected = [
        ("social", april_date(7), 0, 2, 2, 1.0),
        ("social", april_date(7), 2, 1, 2, 0.5),
        ("video", april_date(7), 0, 1, 1, 1.0),
        ("video", april_date(7), 1, 1, 1, 1.0),
    ]
    check(
        audience.weekly_cohort_retention,
        expected,
        raw_events=[make_event(*view) for view in views],
    )


def test_visitors_expire_from_rolling_windows_after_7_and_28_days(check):
    views = [("v", 1), ("w", 7), ("w", 8), ("x", 28), ("x", 29)]
    expected = [
        ("social", april_date(1), 1, 1, 1, 1.0),
        ("social", april_date(7), 1, 2, 2, 0.5),
        ("social", april_date(8), 1, 1, 2, 0.5),
        ("social", april_date(28), 1, 1, 3, 1 / 3),
        ("social", april_date(29), 1, 1, 2, 0.5),
    ]
    check(
        audience.rolling_active_visitors,
        expected,
        raw_events=[make_event("a", *view) for view in views],
    )


def test_audience_overlap_includes_channels_without_visitors(check):
    events = [
        make_event("a", "v"),
        make_event("a", "w", "junk"),
        make_event("a", None),
        make_event("b", "v"),
        make_event("b", "v", 2),
    ]
    expected = [
        ("A", "B", 1, 1, 0, 0.5),
        *[("A", empty_channel, 0, 2, 0, 0.0) for empty_channel in "ab"],
        *[("B", empty_channel, 0, 1, 0, 0.0) for empty_channel in "ab"],
        ("a", "b", 0, 0, 0, None),
    ]
    media_registry = registry(a="A", b="B", c="a", d="b")
    check(
        audience.channel_audience_overlap,
        expected,
        raw_events=events,
        media_registry=media_registry,
    )


def test_heavy_hitters_include_frequent_values_and_exclude_nulls(check):
    events = [
        make_event("stranger", "kiosk" if i < 4 else f"v{i}") for i in range(2000)
    ]
    expected = [("media_id", "stranger", 2000), ("visitor_key", "kiosk", 4)]
    check(estimates.approx_heavy_hitters, expected, raw_events=events)


def test_embed_site_is_lowercase_host_without_userinfo_or_port(check):
    urls = {
        "v": "https://a.example/x?y",
        "w": "HTTP://me@A.example:8080",
        "x": "about:blank",
    }
    events = [
        make_event("a", visitor_key, 1, 0.5, extra=f'{{"embed_url": "{url}"}}')
        for visitor_key, url in urls.items()
    ]
    check(
        audience.engagement_by_embed_site,
        [("a.example", 2, 2, 0.5), (None, 1, 1, 0.5)],
        raw_events=events,
    )
