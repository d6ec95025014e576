"""Forecast daily engagement per channel."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    explode,
    lit,
    sequence,
    try_divide,
    weekday,
    when,
)

from viewmart.operators.star import with_channel
from viewmart.workspace import materialize

HORIZON_DAYS = 7
HALF_LIFE_DAYS = 7.0
BASELINE_DAYS = 28

# Fact rows per weekday at which a channel's own weekly seasonality has the same weight as the global prior.
_PRIOR_ROWS = 300


def forecast_engagement(
    fact: DataFrame,
    registry: DataFrame,
    first_day: date,
    cutoff: date,
    horizon_days: int = HORIZON_DAYS,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Return each channel's ``actual`` and ``forecast`` daily fact row counts, starting at ``cutoff``.

    The model is trained on the days from ``first_day`` until just before ``cutoff``. A forecast is the channel's level
    times a day-of-week seasonal factor. Factors are estimated per channel and shrunk toward the global factors when
    data is sparse. The level is an exponentially weighted mean with a half-life of ``half_life_days``. ``baseline`` is
    the unweighted mean of the last four weeks, for comparison.
    """
    last_day = cutoff + timedelta(days=horizon_days - 1)
    media_counts = (
        fact.filter(col("date").between(first_day, last_day))
        .groupBy("media_id", "date")
        .count()
    )
    channel_counts = (
        with_channel(media_counts, registry)
        .groupBy("channel", "date")
        .agg(F.sum("count").alias("actual"))
    )
    age_days = datediff(lit(cutoff), "date")
    series = materialize(
        registry.select("channel")
        .distinct()
        .withColumn("date", explode(sequence(lit(first_day), lit(last_day))))
        .join(channel_counts, ["channel", "date"], "left")
        .fillna({"actual": 0})
        .withColumns(
            {"known": when(age_days > 0, col("actual")), "weekday": weekday("date")}
        )
    )
    global_factor = try_divide("typical", series.agg(avg("known")).scalar())
    global_seasonality = (
        series.groupBy("weekday")
        .agg(avg("known").alias("typical"))
        .select("weekday", coalesce(global_factor, lit(1.0)).alias("shared_factor"))
    )

    channel_window = Window.partitionBy("channel")
    weekday_window = Window.partitionBy("channel", "weekday")
    nonseasonal_total = avg("known").over(channel_window) * count("known").over(
        weekday_window
    )
    factor = (
        F.sum("known").over(weekday_window) + _PRIOR_ROWS * col("shared_factor")
    ) / (nonseasonal_total + _PRIOR_ROWS)
    weight = when(age_days > 0, F.pow(0.5, age_days / half_life_days))
    level = try_divide(
        F.sum(weight * col("known")).over(channel_window),
        F.sum(weight * col("factor")).over(channel_window),
    )
    return (
        series.join(global_seasonality, "weekday")
        .withColumn("factor", coalesce(factor, lit(1.0)))
        .select(
            "channel",
            "date",
            "actual",
            coalesce(level * col("factor"), lit(0.0)).alias("forecast"),
            avg(when(age_days <= BASELINE_DAYS, col("known")))
            .over(channel_window)
            .alias("baseline"),
        )
        .filter(col("date") >= cutoff)
    )


def absolute_errors(forecasts: DataFrame) -> dict[str, float | None]:
    """Return the total absolute error of ``forecast`` and of ``baseline``."""
    errors = (
        F.sum(F.abs(col(name) - col("actual"))).alias(name)
        for name in ("forecast", "baseline")
    )
    return forecasts.agg(*errors).first().asDict()
