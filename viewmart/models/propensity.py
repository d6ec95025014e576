"""Logistic regression models for view completion and visitor return propensity.

Both models train on data before a ``cutoff`` date and predict from that date on, so they can be evaluated on
held-out outcomes.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    try_divide,
    when,
    xxhash64,
)

from viewmart.functions.json_text import parse_object_fields
from viewmart.operators.keyed import look_up
from viewmart.operators.star import to_engagement, filter_non_null_keys
from viewmart.schemas import FACT_KEY, TEXT, schema
from viewmart.workspace import materialize, materialize_with_metrics

COMPLETED_DEPTH = 0.9
RETURN_DAYS = 14

# Columns to target-encode by watch depth, each with its smoothing weight (a pseudo-count of average views).
_TARGET_ENCODING_SMOOTHING = {"media_id": 10, "platform": 50, "visitor_id": 3}
_HALF_LIVES_DAYS = (7, 21)
_MAX_RECENCY_DAYS = 90
_SCORE_BINS = 10_000


class ClassificationMetrics(NamedTuple):
    """Evaluation metrics for predicted probabilities. A metric is None if it is undefined for the input."""

    rows: int
    outcome_share: float | None
    mean_probability: float | None
    mean_squared_error: float | None
    area_under_roc: float | None


def fit_logistic(
    examples: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Fit a logistic regression and return the predicted probability as a column expression over ``features``.

    Falls back to the Laplace-smoothed positive rate if the examples do not contain both classes.
    """
    train_df, metrics = materialize_with_metrics(
        examples.select(
            array(*features).alias("features"),
            col(label_col).cast("double").alias("label"),
        ),
        rows=count("*"),
        positive=count_if(col("label") == 1),
    )
    if metrics["positive"] in (0, metrics["rows"]):
        return lit((metrics["positive"] + 1) / (metrics["rows"] + 2))
    estimator = LogisticRegression(regParam=1 / metrics["rows"], tol=1e-5)
    model = estimator.fit(train_df.withColumn("features", array_to_vector("features")))
    weights = model.coefficients.toArray().tolist()
    logit = model.intercept + sum(
        feature * weight for feature, weight in zip(features, weights, strict=True)
    )
    return 1 / (1 + exp(-logit))


def evaluate_predictions(
    predictions: DataFrame, label_col: str
) -> ClassificationMetrics:
    """Evaluate the ``probability`` column against the boolean ``label_col``.

    ROC AUC is computed over a fixed number of probability bins to avoid a global sort.
    """
    probability = col("probability")
    label = col(label_col).cast("double")
    bins = predictions.groupBy(floor(probability * _SCORE_BINS).alias("bin")).agg(
        F.sum(label).alias("yes"),
        F.sum(1 - label).alias("no"),
        F.sum(probability).alias("predicted"),
        F.sum((probability - label) ** 2).alias("squared_error"),
    )
    negatives_below = F.sum("no").over(Window.orderBy("bin")) - col("no") / 2
    row_count = F.sum("yes") + F.sum("no")
    metrics = bins.withColumn("outranked", negatives_below).agg(
        coalesce(row_count, lit(0)).cast("long"),
        *(
            try_divide(F.sum(name), row_count)
            for name in ("yes", "predicted", "squared_error")
        ),
        try_divide(F.sum(col("yes") * col("outranked")), F.sum("yes") * F.sum("no")),
    )
    return ClassificationMetrics(*metrics.first())


def predict_completion(
    events: DataFrame, cutoff: date, completed_depth: float = COMPLETED_DEPTH
) -> DataFrame:
    """Return the ``completed`` label and its predicted ``probability`` for each fact row on or after ``cutoff``.

    The features are target encodings of the video, platform and visitor: the smoothed mean residual watch depth over
    earlier days. To prevent leakage, depths on or after the cutoff are masked before any encoding is computed.
    """
    platform = parse_object_fields("extra", schema(platform=TEXT))["platform"]
    depth = col("watched_percent")
    fact, train_metrics = materialize_with_metrics(
        filter_non_null_keys(to_engagement(events, "extra"))
        .groupBy(*FACT_KEY)
        .agg(
            F.max(depth).alias("watched_percent"),
            F.max(xxhash64(platform)).alias("platform"),
        )
        .filter(depth.isNotNull())
        .select(
            *FACT_KEY,
            "platform",
            (depth >= completed_depth).alias("completed"),
            when(
                col("date") < cutoff, least(greatest(depth, lit(0.0)), lit(1.0))
            ).alias("known_depth"),
        ),
        mean=avg("known_depth"),
    )
    residual = col("known_depth") - (train_metrics["mean"] or 0.0)
    features = []
    for key, smoothing in _TARGET_ENCODING_SMOOTHING.items():
        prior_days = (
            Window.partitionBy(key)
            .orderBy("date")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        encoding = F.sum("surplus").over(prior_days) / (
            F.sum("views").over(prior_days) + smoothing
        )
        daily = fact.groupBy(key, "date").agg(
            F.sum(residual).alias("surplus"), count(residual).alias("views")
        )
        encodings = daily.select(
            key, "date", coalesce(encoding, lit(0.0)).alias(f"{key}_record")
        )
        fact = look_up(fact, materialize(encodings), [key, "date"])
        features.append(col(f"{key}_record"))
        residual -= features[-1]
    probability = fit_logistic(fact.filter(col("date") < cutoff), features, "completed")
    return fact.filter(col("date") >= cutoff).select(
        *FACT_KEY, "completed", probability.alias("probability")
    )


def _build_visitor_features(
    daily: DataFrame, as_of: date, horizon_days: int
) -> DataFrame:
    """Aggregate each visitor's activity before ``as_of`` and label whether they ``returned`` within the horizon."""
    age = datediff(lit(as_of), "date")

    def past_only(value: Column) -> Column:
        return when(age > 0, value)

    return (
        daily.groupBy("visitor_id")
        .agg(
            count(past_only(age)).alias("active_days"),
            F.min(past_only(age)).alias("recency"),
            F.max(past_only(age)).alias("tenure"),
            avg(past_only(col("videos"))).alias("videos_per_day"),
            avg(past_only(col("depth"))).alias("depth"),
            *(
                F.sum(past_only(F.pow(0.5, age / days))).alias(f"activity_{days}")
                for days in _HALF_LIVES_DAYS
            ),
            bool_or(age.between(1 - horizon_days, 0)).alias("returned"),
        )
        .filter(col("active_days") > 0)
    )


def predict_return(
    fact: DataFrame, cutoff: date, horizon_days: int = RETURN_DAYS
) -> DataFrame:
    """Return the ``returned`` label and its predicted ``probability`` for each visitor seen before ``cutoff``.

    The model is trained on a snapshot taken one horizon earlier, so all training labels precede the cutoff. Recency
    and time-decayed activity remain comparable as history grows, which keeps the probabilities calibrated.
    """
    depth = col("watched_percent")
    daily = materialize(
        fact.groupBy("visitor_id", "date").agg(
            count("*").alias("videos"),
            avg(when(depth.between(0, 1), depth)).alias("depth"),
        )
    )
    features = [
        log("active_days"),
        log("videos_per_day"),
        coalesce("depth", lit(0.5)),
        # Use a saturating log transform so that views dated decades ago do not dominate the fit.
        *(
            log(name) - log1p(col(name) / _MAX_RECENCY_DAYS)
            for name in ("recency", "tenure")
        ),
        *(log1p(f"activity_{half_life}") for half_life in _HALF_LIVES_DAYS),
    ]
    probability = fit_logistic(
        _build_visitor_features(
            daily, cutoff - timedelta(days=horizon_days), horizon_days
        ),
        features,
        "returned",
    )
    return _build_visitor_features(daily, cutoff, horizon_days).select(
        "visitor_id", "active_days", "returned", probability.alias("probability")
    )
