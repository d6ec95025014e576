"""Test the star schema and dashboard metrics against hand-computed results."""

import pytest

from tests import samples
from tests.samples import MARCH_16, MARCH_17, bag, make_df
from viewmart.operators import dashboard
from viewmart.operators.star import build_star
from viewmart.schemas import FACT


@pytest.fixture(scope="module")
def star(spark):
    return samples.star(spark)


def test_fact_keeps_max_watched_percent_per_recorded_date(star):
    assert bag(star.fact) == bag(
        [
            ("m1", "v1", MARCH_16, 0.8),
            ("m1", "v1", MARCH_17, 0.15),
            ("m1", "v3", MARCH_17, None),
            ("m1", "v4", MARCH_16, 0.0),
            ("m2", "v1", MARCH_16, 1.0),
            ("m2", "v2", MARCH_17, 0.5),
            ("m3", "v5", MARCH_17, 0.4),
        ]
    )


def test_dimensions_keep_latest_values(star):
    expected_countries = [
        ("v1", "CA"),
        ("v2", "DE"),
        ("v3", None),
        ("v4", "DE"),
        ("v5", "US"),
    ]
    assert bag(star.dim_visitor.drop("ip_address")) == bag(expected_countries)
    assert bag(star.dim_media) == bag(
        (media_id, *rest) for media_id, _, *rest in samples.SNAPSHOTS[1:]
    )


def test_star_is_unaffected_by_duplicate_or_reordered_events(spark, star):
    rebuilt_star = build_star(
        samples.events(spark, samples.EVENTS[::-1] * 3).repartition(5),
        samples.snapshots(spark),
    )
    assert list(map(bag, rebuilt_star)) == list(map(bag, star))


def test_daily_trend_is_ordered_and_keeps_videos_without_channel(star):
    assert dashboard.daily_trend(star.fact, star.dim_media).collect() == [
        (MARCH_16, "m1", 2, "social"),
        (MARCH_16, "m2", 1, "video"),
        (MARCH_17, "m1", 2, "social"),
        (MARCH_17, "m2", 1, "video"),
        (MARCH_17, "m3", 1, None),
    ]


def test_channel_performance_top_countries_and_kpis(star):
    expected_channels = [
        ("social", 1, 12, 0.6, 2.25, 0.6),
        ("video", 1, 5, 0.25, 1.5, 0.4),
    ]
    assert bag(dashboard.channel_performance(star.dim_media)) == bag(expected_channels)
    assert dashboard.top_countries(star.dim_visitor, k=2).collect() == [
        (1, "DE", 2),
        (2, "CA", 1),
    ]
    assert dashboard.compute_kpis(star).collect() == [(17, 5, 3, 7, 3)]


def test_histogram_last_bin_includes_upper_bound(star):
    expected_bins = [
        ("m1", 0, 1),
        ("m1", 3, 1),
        ("m1", 16, 1),
        ("m2", 10, 1),
        ("m2", 19, 1),
        ("m3", 8, 1),
    ]
    assert bag(
        dashboard.watch_histogram(star.fact).select("media_id", "bin", "n")
    ) == bag(expected_bins)


def test_histogram_of_equal_values_has_one_bin(spark):
    fact = make_df(
        spark, [("m1", "v1", MARCH_16, 0.4), ("m1", "v2", MARCH_16, 0.4)], FACT
    )
    assert dashboard.watch_histogram(fact).collect() == [("m1", 0, 0.4, 0.4, 2)]
