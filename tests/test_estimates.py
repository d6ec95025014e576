"""Test sketches and sampling against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tests.samples import bag
from tests.sql_check import known_fact
from viewmart.operators.sketches import QUANTILES, sample_by_visitor
from viewmart.queries import estimates
from viewmart.sources.tables import Tables


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_reach_is_close_to_exact_distinct_count(spark, data_dir):
    groups = defaultdict(list)
    for row in known_fact(data_dir):
        for key in [
            (row.channel, row.week),
            (row.channel, None),
            (None, row.week),
            (None, None),
        ]:
            groups[key].append(row.visitor_id)
    result = estimates.approx_reach_rollup(spark, data_dir).collect()
    assert bag(row[:3] for row in result) == bag(
        (*key, len(visitors)) for key, visitors in groups.items()
    )
    for row in result:
        assert row.visitors == pytest.approx(
            len(set(groups[row.channel, row.week])), rel=0.03
        )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in known_fact(data_dir):
        if row.watched_percent is not None:
            groups[row.media_id].append(row.watched_percent)
            groups[None].append(row.watched_percent)
    result = estimates.approx_watch_quantiles(spark, data_dir).collect()
    assert bag(row[:2] for row in result) == bag(
        (media_id, len(depths)) for media_id, depths in groups.items()
    )
    for row in result:
        depths = sorted(groups[row.media_id])
        for name, quantile in QUANTILES.items():
            lower_rank = bisect_left(depths, row[name])
            upper_rank = bisect_right(depths, row[name])
            assert lower_rank < upper_rank
            assert (
                lower_rank / row.n <= quantile + 0.01
                and upper_rank / row.n >= quantile - 0.01
            )


def test_panel_samples_ten_percent_of_visitors_with_all_their_rows(spark, data_dir):
    fact = known_fact(data_dir)
    panel = estimates.visitor_panel_sample(spark, data_dir).collect()
    sampled_ids = {row.visitor_id for row in panel}
    assert bag(panel) == bag(row[:4] for row in fact if row.visitor_id in sampled_ids)
    for channel in {None, *(row.channel for row in fact)}:
        visitors = {row.visitor_id for row in fact if channel in (None, row.channel)}
        assert abs(len(visitors & sampled_ids) - len(visitors) / 10) <= 1.5 * math.sqrt(
            len(visitors)
        )


def test_panel_is_stable_when_events_are_added(spark, medium_dir):
    fact = Tables(spark, medium_dir).known_fact()
    date_filter = "date < '2025-04-01'"
    assert bag(
        sample_by_visitor(fact.filter(date_filter).repartition(5), "visitor_id")
    ) == bag(sample_by_visitor(fact, "visitor_id").filter(date_filter))
