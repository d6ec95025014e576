"""Dashboard metrics: six chart datasets and five KPIs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    desc,
    floor,
    least,
    lit,
    row_number,
    try_divide,
)

from viewmart.operators.keyed import aggregate_by_key, union_by_name
from viewmart.operators.star import Star
from viewmart.schemas import DATE, DOUBLE, INT, TEXT, schema

TOP_COUNTRIES = 10
HISTOGRAM_BINS = 20

KPI_NAMES = (
    "total_plays",
    "unique_visitors",
    "hours_watched",
    "engagement_events",
    "countries_reached",
)
EXPORT_SCHEMA = schema(
    dataset=TEXT, label=TEXT, channel=TEXT, date=DATE, bin=INT, value=DOUBLE
)


def channel_performance(dim_media: DataFrame) -> DataFrame:
    """Return video count, plays, unweighted mean play rate, hours watched and share of total hours per channel."""
    media_with_channel = dim_media.filter(col("channel").isNotNull())
    channel_metrics = aggregate_by_key(
        media_with_channel,
        ["channel"],
        media="count(*)",
        play_count="coalesce(sum(play_count), 0)",
        play_rate="avg(play_rate)",
        hours_watched="coalesce(sum(hours_watched), 0)",
    )
    total_hours = media_with_channel.agg(F.sum("hours_watched")).scalar()
    return channel_metrics.withColumn(
        "hours_share", try_divide("hours_watched", total_hours)
    )


def visitors_by_country(dim_visitor: DataFrame) -> DataFrame:
    """Count ``visitors`` per non-null country."""
    return aggregate_by_key(
        dim_visitor.filter("country IS NOT NULL"), ["country"], visitors="count(*)"
    )


def top_countries(dim_visitor: DataFrame, k: int = TOP_COUNTRIES) -> DataFrame:
    """Return the top ``k`` countries by visitor count, breaking ties by name in ascending order."""
    order_by = [desc("visitors"), asc("country")]
    top_k = visitors_by_country(dim_visitor).orderBy(*order_by).limit(k)
    return top_k.select(
        row_number().over(Window.orderBy(*order_by)).alias("place"),
        "country",
        "visitors",
    )


def daily_counts(fact: DataFrame, dim_media: DataFrame) -> DataFrame:
    """Count fact rows (``events``) per day and video, and add the channel (null if missing from the dimension)."""
    daily = aggregate_by_key(
        fact.filter("date IS NOT NULL AND media_id IS NOT NULL"),
        ["date", "media_id"],
        events="count(*)",
    )
    channels = dim_media.select("media_id", "channel").distinct()
    return daily.join(channels, "media_id", "left").select(
        "date", "media_id", "events", "channel"
    )


def daily_trend(fact: DataFrame, dim_media: DataFrame) -> DataFrame:
    """Return :func:`daily_counts` sorted by date and video for a line chart."""
    return daily_counts(fact, dim_media).orderBy("date", "media_id")


def watch_histogram(
    fact: DataFrame,
    bins: int = HISTOGRAM_BINS,
    bounds: tuple[float, float] | None = None,
) -> DataFrame:
    """Count fact rows (``n``) per video and equal-width bin of ``watched_percent``, omitting empty bins.

    All videos share the same bins, and the last bin includes its upper edge. Values outside ``bounds`` are excluded.
    Bounds default to the data's minimum and maximum; if those are equal, all rows fall into bin 0.
    """
    value = col("watched_percent")
    if bounds is None:
        value_range = fact.agg(array(F.min(value), F.max(value))).scalar()
    else:
        value_range = lit([float(bound) for bound in bounds])
    low, high = col("low"), col("high")
    bin_index = coalesce(floor(try_divide(value - low, high - low) * bins), lit(0))
    counts = (
        fact.withColumns({"low": value_range[0], "high": value_range[1]})
        .filter(value.between(low, high))
        .groupBy(
            "media_id",
            "low",
            "high",
            least(bin_index, lit(bins - 1)).cast("int").alias("bin"),
        )
        .agg(count("*").alias("n"))
    )

    def get_bin_edge(index: Column) -> Column:
        return low + (high - low) * index / bins

    return counts.select(
        "media_id",
        "bin",
        get_bin_edge(col("bin")).alias("bin_lo"),
        get_bin_edge(col("bin") + 1).alias("bin_hi"),
        "n",
    )


def compute_kpis(star: Star) -> DataFrame:
    """Return the five KPIs in a single row, with zeros for empty tables. Hours are summed, then truncated."""
    table_kpis = [
        aggregate_by_key(
            star.dim_media,
            [],
            total_plays="sum(play_count)",
            hours_watched="bigint(sum(hours_watched))",
        ),
        aggregate_by_key(
            star.dim_visitor,
            [],
            unique_visitors="count(*)",
            countries_reached="count(DISTINCT country)",
        ),
        aggregate_by_key(star.fact, [], engagement_events="count(*)"),
    ]
    return aggregate_by_key(
        union_by_name(table_kpis),
        [],
        **{name: f"coalesce(max({name}), 0)" for name in KPI_NAMES},
    )


def build_export(star: Star) -> DataFrame:
    """Combine all dashboard metrics into one long-format table (``EXPORT_SCHEMA``), dropping rows with a null label."""
    channel_metrics = channel_performance(star.dim_media).select(
        col("channel").alias("label"),
        col("play_count").cast("double").alias("plays"),
        "play_rate",
        "hours_share",
    )

    def format_dataset(
        name: str, df: DataFrame, label_col: str, value_col: str, *extra_cols: str
    ) -> DataFrame:
        return df.select(
            lit(name).alias("dataset"),
            col(label_col).alias("label"),
            col(value_col).cast("double").alias("value"),
            *extra_cols,
        )

    datasets = [
        channel_metrics.unpivot(
            "label", ["plays", "play_rate", "hours_share"], "dataset", "value"
        ),
        format_dataset(
            "top_countries", top_countries(star.dim_visitor), "country", "visitors"
        ),
        format_dataset(
            "daily",
            daily_counts(star.fact, star.dim_media),
            "media_id",
            "events",
            "channel",
            "date",
        ),
        format_dataset("histogram", watch_histogram(star.fact), "media_id", "n", "bin"),
        format_dataset(
            "kpi",
            compute_kpis(star).unpivot([], list(KPI_NAMES), "name", "figure"),
            "name",
            "figure",
        ),
    ]
    return (
        union_by_name(datasets)
        .filter(col("label").isNotNull())
        .select(*EXPORT_SCHEMA.names)
    )
