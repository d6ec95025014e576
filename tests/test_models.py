"""Test the trained models for accuracy on the holdout period and for data leakage."""

import json
from collections import Counter, defaultdict
from datetime import timedelta

import numpy
import pytest
from pyspark.sql.functions import col, when

from tests.samples import bag, make_df
from tests.sql_check import known_fact, sql_rows
from viewmart.functions.time_text import written_day
from viewmart.models import forecast, propensity, recommendations
from viewmart.models.recommendations import Recommender
from viewmart.queries import models
from viewmart.queries.models import CUTOFF, HISTORY_START
from viewmart.schemas import FACT
from viewmart.sources.tables import Tables


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def area_under_roc(rows, label_col):
    positives, negatives = (
        numpy.array([row.probability for row in rows if row[label_col] == label])
        for label in (True, False)
    )
    return (numpy.sign(positives[:, None] - negatives).mean() + 1) / 2


def assert_same_predictions(left, right, prediction_col):
    left, right = sorted(left.collect()), sorted(right.collect())
    assert left
    assert [row[prediction_col] for row in left] == pytest.approx(
        [row[prediction_col] for row in right], abs=1e-9
    )


def test_completion_model(spark, data_dir, medium_dir):
    fact = [row for row in known_fact(data_dir) if row.watched_percent is not None]
    predictions = models.completion_model(spark, data_dir)
    rows = predictions.collect()
    assert bag(row[:4] for row in rows) == bag(
        (*row[:3], row[3] >= 0.9) for row in fact if row.date >= CUTOFF
    )
    assert all(0 <= row.probability <= 1 for row in rows)
    if data_dir == medium_dir:
        base_rate = numpy.mean(
            [row.watched_percent >= 0.9 for row in fact if row.date < CUTOFF]
        )
        brier_score = numpy.mean(
            [(row.probability - row.completed) ** 2 for row in rows]
        )
        assert brier_score < numpy.mean(
            [(base_rate - row.completed) ** 2 for row in rows]
        )
        assert area_under_roc(rows, "completed") > 0.75
        metrics = propensity.evaluate_predictions(predictions, "completed")
        assert metrics[3:] == pytest.approx(
            (brier_score, area_under_roc(rows, "completed")), abs=1e-3
        )


def test_holdout_labels_do_not_leak_into_completion_predictions(spark, small_dir):
    events = Tables(spark, small_dir).tracked("raw_events")
    depth = col("percent_viewed")
    is_holdout = written_day("received_at") >= CUTOFF
    flipped_df = events.withColumn(
        "percent_viewed", when(is_holdout, 1 - depth).otherwise(depth)
    )
    assert_same_predictions(
        *(propensity.predict_completion(df, CUTOFF) for df in (events, flipped_df)),
        "probability"
    )


def test_return_model(spark, data_dir, medium_dir):
    active_days, returned = defaultdict(set), set()
    for row in known_fact(data_dir):
        if row.date < CUTOFF:
            active_days[row.visitor_id].add(row.date)
        elif row.date < CUTOFF + timedelta(days=14):
            returned.add(row.visitor_id)
    rows = models.visitor_return_model(spark, data_dir).collect()
    assert bag(row[:3] for row in rows) == bag(
        (key, len(days), key in returned) for key, days in active_days.items()
    )
    assert all(0 <= row.probability <= 1 for row in rows)
    if data_dir == medium_dir:
        assert area_under_roc(rows, "returned") > 0.8
        assert abs(numpy.mean([row.probability - row.returned for row in rows])) < 0.02


def test_holdout_events_do_not_leak_into_return_predictions_or_forecasts(
    spark, small_dir
):
    tables = Tables(spark, small_dir)
    facts = [tables.known_fact(), tables.known_fact().filter(col("date") < CUTOFF)]
    assert_same_predictions(
        *(propensity.predict_return(fact, CUTOFF) for fact in facts), "probability"
    )
    forecasts = (
        forecast.forecast_engagement(fact, tables.registry, HISTORY_START, CUTOFF)
        for fact in facts
    )
    assert_same_predictions(*forecasts, "forecast")


def test_single_class_training_data_predicts_smoothed_base_rate(spark):
    train_df = make_df(spark, [(1.0, True), (2.0, True)], "x double, outcome boolean")
    assert (
        train_df.select(
            propensity.fit_logistic(train_df, [col("x")], "outcome")
        ).first()[0]
        == 0.75
    )


def test_recommendations(spark, data_dir, medium_dir, tmp_path):
    watched = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(dict)
    for row in known_fact(data_dir):
        (watched if row.date < CUTOFF else holdout)[row.visitor_id].add(row.media_id)
    audience_sizes = Counter(
        media_id for videos in watched.values() for media_id in videos
    )
    popular = sorted(
        audience_sizes, key=lambda media_id: (-audience_sizes[media_id], media_id)
    )

    recommendations_df = models.media_recommendations(
        spark, data_dir, reports=str(tmp_path)
    )
    for row in recommendations_df.collect():
        recommended[row.visitor_id][row.media_id] = row.place
    assert set(recommended) <= set(watched)
    test_visitors = hits = baseline_hits = 0
    for visitor, videos in watched.items():
        unwatched = [media_id for media_id in popular if media_id not in videos]
        assert set(recommended[visitor]) <= set(unwatched)
        assert sorted(recommended[visitor].values()) == list(
            range(1, min(5, len(unwatched)) + 1)
        )
        test_visitors += bool(holdout[visitor] - videos)
        hits += bool(holdout[visitor] & set(recommended[visitor]))
        baseline_hits += bool(holdout[visitor] & set(unwatched[:5]))

    report = json.loads((tmp_path / "recommendations.json").read_text())
    assert report == {
        "test_visitors": test_visitors,
        "hits": hits,
        "baseline_hits": baseline_hits,
    }
    if data_dir == medium_dir:
        assert hits > 1.2 * baseline_hits


def test_recommendations_are_independent_of_block_size(spark, small_dir, monkeypatch):
    recommender = Recommender(Tables(spark, small_dir).tracked("raw_events"))
    expected = bag(recommender.offers())
    monkeypatch.setattr(recommendations, "_BLOCK_SIZE", 2)
    assert bag(recommender.offers()) == expected


def test_recommendations_match_brute_force(spark, medium_dir):
    recommender = Recommender(Tables(spark, medium_dir).tracked("raw_events"))
    popular = [row.media_id for row in recommender.ranking.orderBy("rank").collect()]
    link_scores = defaultdict(Counter)
    watched = defaultdict(set)
    for row in recommender.links.collect():
        link_scores[row.media_id][popular[row.rank - 1]] = row.score
    for row in recommender.watched.collect():
        watched[row.visitor_id].add(row.media_id)
    expected = []
    for visitor, videos in watched.items():
        scores = sum((link_scores[video] for video in videos), Counter())
        ranked = sorted(
            (video for video in popular if video not in videos),
            key=lambda video: -scores[video],
        )
        expected += [(visitor, rank, video) for rank, video in enumerate(ranked[:5], 1)]
    assert max(map(len, link_scores.values())) > 30
    assert bag(recommender.offers(depth=6)) == bag(expected)


def test_segments(spark, data_dir, medium_dir):
    views = defaultdict(list)
    for row in known_fact(data_dir):
        if row.watched_percent is not None and 0 <= row.watched_percent <= 1:
            views[row.visitor_id].append(row)
    rows = models.visitor_segments(spark, data_dir).collect()
    assert sorted(row.visitor_id for row in rows) == sorted(views)
    for row in rows:
        media_ids, _, days, depths, *_ = zip(*views[row.visitor_id], strict=True)
        assert row[1:4] == pytest.approx(
            (len(set(days)), len(set(media_ids)), numpy.mean(depths))
        )

    points = numpy.array(
        [
            (numpy.log(row.active_days), numpy.log(row.media), row.mean_watched)
            for row in rows
        ]
    )
    points, segments = (points - points.mean(axis=0)) / points.std(axis=0), numpy.array(
        [row.segment for row in rows]
    )
    assert set(segments) == set(range(5))
    distances = numpy.array(
        [
            ((points - points[segments == n].mean(axis=0)) ** 2).sum(axis=1)
            for n in range(5)
        ]
    )
    if data_dir == medium_dir:
        assert (distances.argmin(axis=0) == segments).mean() > 0.98
        assert distances[segments, range(len(rows))].sum() < 0.3 * (points**2).sum()


def test_forecast(spark, data_dir, medium_dir):
    counts = Counter(
        (row.channel, (row.date - CUTOFF).days) for row in known_fact(data_dir)
    )
    channels = {row.channel for row in sql_rows(data_dir, "FROM media_registry")}
    rows = models.daily_engagement_forecast(spark, data_dir).collect()
    expected = [
        (channel, CUTOFF + timedelta(days=day), counts[channel, day])
        for channel in channels
        for day in range(7)
    ]
    assert bag(row[:3] for row in rows) == bag(expected)
    assert all(row.forecast >= 0 for row in rows)
    if data_dir == medium_dir:
        baseline = {
            channel: sum(counts[channel, day] for day in range(-28, 0)) / 28
            for channel in channels
        }
        errors = numpy.abs(
            [
                (row.forecast - row.actual, baseline[row.channel] - row.actual)
                for row in rows
            ]
        ).sum(axis=0)
        assert errors[0] < 0.8 * errors[1]
