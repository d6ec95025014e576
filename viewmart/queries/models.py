"""Graph analytics, effect estimation and predictive models.

The predictive queries also save their holdout evaluation metrics as JSON in the ``reports`` directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from viewmart.functions.time_text import written_day
from viewmart.models import effects, forecast, networks, propensity
from viewmart.models.recommendations import Recommender
from viewmart.models.segments import segment_visitors
from viewmart.sources.lake import save_metrics
from viewmart.sources.tables import Tables
from viewmart.workspace import materialize

HISTORY_START = date(2025, 3, 3)
CUTOFF = date(2025, 4, 14)


def visitor_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group visitor keys linked by shared IP addresses to assess how much key churn may inflate visitor counts."""
    return networks.identity_groups(Tables(spark, data_dir).tracked("raw_events"))


def media_journey_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank videos by centrality in the graph of visitors' video-to-video transitions."""
    tables = Tables(spark, data_dir)
    return networks.journey_rank(tables.tracked("raw_events"), tables.registry)


def media_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of co-viewed videos and return each video's community and channel."""
    tables = Tables(spark, data_dir)
    return networks.media_communities(tables.tracked("raw_events"), tables.registry)


def audience_adjusted_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each video's watch depth, controlling for visitor effects."""
    return effects.adjusted_depth(Tables(spark, data_dir).known_fact())


def completion_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    reports: str | None = None,
) -> DataFrame:
    """Predict the completion probability of each view on or after the cutoff, training on earlier views."""
    predictions = materialize(
        propensity.predict_completion(
            Tables(spark, data_dir).tracked("raw_events"), cutoff
        )
    )
    save_metrics(
        spark,
        reports,
        "completion_model",
        propensity.evaluate_predictions(predictions, "completed")._asdict(),
    )
    return predictions


def visitor_return_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    reports: str | None = None,
) -> DataFrame:
    """Predict the probability that each visitor seen before the cutoff returns within two weeks."""
    predictions = materialize(
        propensity.predict_return(Tables(spark, data_dir).known_fact(), cutoff)
    )
    save_metrics(
        spark,
        reports,
        "return_model",
        propensity.evaluate_predictions(predictions, "returned")._asdict(),
    )
    return predictions


def media_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    reports: str | None = None,
) -> DataFrame:
    """Recommend five unwatched videos to each visitor, training on views before the cutoff."""
    events = Tables(spark, data_dir).tracked("raw_events")
    is_train = written_day("received_at") < cutoff
    model = Recommender(events.filter(is_train))
    recommendations = materialize(model.offers())
    save_metrics(
        spark,
        reports,
        "recommendations",
        model.hit_rates(recommendations, events.filter(~is_train))._asdict(),
    )
    return recommendations


def visitor_segments(
    spark: SparkSession, data_dir: str, reports: str | None = None
) -> DataFrame:
    """Cluster visitors into five segments by viewing frequency, breadth and depth, and save sizes and centroids."""
    segmentation = segment_visitors(Tables(spark, data_dir).known_fact())
    save_metrics(
        spark,
        reports,
        "segments",
        [segment.asDict() for segment in segmentation.segments],
    )
    return segmentation.visitors


def daily_engagement_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HISTORY_START,
    cutoff: date = CUTOFF,
    reports: str | None = None,
) -> DataFrame:
    """Return forecast and actual engagement per channel for the week starting at the cutoff."""
    tables = Tables(spark, data_dir)
    forecasts = materialize(
        forecast.forecast_engagement(
            tables.known_fact(), tables.registry, first_day, cutoff
        )
    )
    save_metrics(spark, reports, "forecast_errors", forecast.absolute_errors(forecasts))
    return forecasts.drop("baseline")
