"""Test time-sliced operators and global ranking against the equivalent standard window functions."""

import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lead

from tests import samples
from tests.samples import bag, make_df, view
from tests.sql_check import assert_matches_sql
from viewmart.operators import activity
from viewmart.operators.ranking import with_rank
from viewmart.operators.timeline import (
    SLICE_SECONDS,
    with_adjacent_value,
    with_running_total,
)
from viewmart.queries.audience import VIEWING_SESSIONS_SQL
from viewmart.sources.tables import Tables


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(3)
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    timestamps = [
        epoch + timedelta(seconds=rng.randint(-90, 90) * SLICE_SECONDS / 6)
        for _ in range(200)
    ]
    records = [
        (rng.choice("aaaaaaaabc"), ts, n, rng.choice([None, -1, 2]))
        for n, ts in enumerate(timestamps)
    ]
    return make_df(
        spark,
        [*records, ("alone", epoch, 200, 1)],
        "key string, at timestamp, n int, value int",
    )


@pytest.mark.parametrize("step", [-1, 1])
def test_adjacent_value_matches_lag_and_lead_across_slices(rows, step):
    expected_df = rows.withColumn(
        "other", lead("value", step).over(Window.partitionBy("key").orderBy("at", "n"))
    )
    assert bag(
        with_adjacent_value(rows, "key", ["at", "n"], "value", "other", step)
    ) == bag(expected_df)


def test_running_total_matches_window_sum_across_slices(rows):
    expected_df = rows.withColumn(
        "total", F.sum("n").over(Window.partitionBy("key").orderBy("at"))
    )
    assert bag(with_running_total(rows, "key", "at", "n", "total")) == bag(expected_df)


def test_rank_is_global_across_range_partitions(rows):
    ranked_df = with_rank(rows, [desc("n")], "rank", ranges=7)
    assert bag(ranked_df.select("n", "rank")) == bag((n, 201 - n) for n in range(201))


@pytest.mark.parametrize("busy_views", [0, 15])
def test_sessions_match_reference_sql_for_high_volume_visitors(
    spark, awkward_dir, busy_views
):
    sessions = activity.sessionize(
        Tables(spark, awkward_dir).tracked("raw_events"), busy_views=busy_views
    )
    assert_matches_sql(sessions, awkward_dir, VIEWING_SESSIONS_SQL)


@pytest.mark.parametrize("busy_views", [0, 100])
def test_gap_of_exactly_thirty_minutes_continues_session(spark, busy_views):
    views = [
        view("b", "v", 0),
        view("a", "v", 0),
        view("c", "v", 1800),
        view("c", "v", 3600.000001),
    ]
    sessions = activity.sessionize(samples.events(spark, views), busy_views=busy_views)
    assert bag(sessions.select("views", "media", "entry_media_id")) == bag(
        [(3, 3, "a"), (1, 1, "c")]
    )


def test_ip_burst_window_excludes_lower_bound(spark):
    end_offsets = {"inside": 3599.999999, "outside": 3600}
    events = samples.events(
        spark,
        [
            view("m1", "v", seconds, ip)
            for ip in end_offsets
            for seconds in (0, 5, end_offsets[ip])
        ]
        * 2,
    )
    assert [
        row.ip for row in activity.detect_ip_bursts(events, min_views=3).collect()
    ] == ["inside"]
