"""Channel audience metrics: new and returning visitors, cohort retention, rolling active visitors and overlap.

Operators that take a ``fact`` expect non-null keys. They first deduplicate it to one row per visitor, channel and
day, so the window partition of even the most active visitor is bounded by the date range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    inline,
    lead,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    try_divide,
)

from viewmart.functions.dates import week_start
from viewmart.operators.keyed import look_up
from viewmart.operators.ranking import with_rank
from viewmart.operators.star import with_channel
from viewmart.workspace import materialize

ROLLING_DAYS = (1, 7, 28)


def _daily_channel_visitors(fact: DataFrame, registry: DataFrame) -> DataFrame:
    return (
        with_channel(fact, registry).select("visitor_id", "channel", "date").distinct()
    )


def new_and_returning(fact: DataFrame, registry: DataFrame) -> DataFrame:
    """Count daily new and returning visitors per channel. A visitor is new on their first day across all channels."""
    first_day = F.min("date").over(Window.partitionBy("visitor_id"))
    return (
        _daily_channel_visitors(fact, registry)
        .withColumn("is_new", col("date") == first_day)
        .groupBy("date", "channel")
        .agg(
            count("*").alias("visitors"),
            count_if("is_new").alias("new_visitors"),
            count_if(~col("is_new")).alias("returning_visitors"),
        )
    )


def cohort_retention(fact: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by the week and channel of each visitor's first visit."""
    weekly_activity = (
        with_channel(fact, registry)
        .groupBy("visitor_id", "channel", week_start("date").alias("week"))
        .agg(F.min("date").alias("date"))
    )
    first_visit = F.min(struct("date", "channel", "week")).over(
        Window.partitionBy("visitor_id")
    )
    member_weeks = weekly_activity.withColumn("arrival", first_visit).select(
        "visitor_id",
        col("arrival.channel").alias("first_channel"),
        col("arrival.week").alias("cohort_week"),
        (datediff("week", "arrival.week") / 7).cast("int").alias("weeks_since"),
    )
    cohort_key = ["first_channel", "cohort_week"]
    # Every member is active in the cohort's first week, so the maximum count is the cohort size.
    return (
        member_weeks.distinct()
        .groupBy(*cohort_key, "weeks_since")
        .agg(count("*").alias("active"))
        .withColumn(
            "cohort_size", F.max("active").over(Window.partitionBy(*cohort_key))
        )
        .withColumn("retention", col("active") / col("cohort_size"))
    )


def rolling_active(
    fact: DataFrame, registry: DataFrame, window_days: tuple[int, ...] = ROLLING_DAYS
) -> DataFrame:
    """Count exact distinct visitors per channel over each rolling window, for every day with visitors.

    ``stickiness`` is the shortest window's count divided by the longest's. Instead of exploding each visit into every
    window that contains it, a visit emits +1 on its date and -1 when it leaves the window or is superseded by the
    visitor's next visit. The running sum of these deltas is the distinct count.
    """
    count_cols = {days: f"visitors_{days}d" for days in window_days}

    def build_delta(day: Column, visits: int, amounts: dict[int, int]) -> Column:
        counts = (
            lit(amounts.get(days, 0)).alias(name) for days, name in count_cols.items()
        )
        return struct(day.alias("date"), lit(visits).alias("visits"), *counts)

    deltas = array(
        build_delta(col("date"), 1, dict.fromkeys(window_days, 1)),
        *(
            build_delta(least(date_add("date", days), "next_visit"), 0, {days: -1})
            for days in window_days
        ),
    )
    next_visit = lead("date").over(
        Window.partitionBy("visitor_id", "channel").orderBy("date")
    )
    daily_deltas = (
        _daily_channel_visitors(fact, registry)
        .withColumn("next_visit", next_visit)
        .select("channel", inline(deltas))
        .groupBy("channel", "date")
        .agg(*(F.sum(name).alias(name) for name in ["visits", *count_cols.values()]))
    )
    running_window = Window.partitionBy("channel").orderBy("date")
    return (
        daily_deltas.withColumns(
            {name: F.sum(name).over(running_window) for name in count_cols.values()}
        )
        .filter(col("visits") > 0)
        .drop("visits")
        .withColumn(
            "stickiness",
            try_divide(count_cols[min(window_days)], count_cols[max(window_days)]),
        )
    )


def channel_overlap(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the shared and exclusive visitor counts and the Jaccard index for every pair of channels.

    Visitors are pre-aggregated by channel combination, so pairs are generated per combination, not per visitor.
    """
    channels = with_rank(registry.select("channel").distinct(), ["channel"], "number")
    combinations = materialize(
        events.filter(col("visitor_key").isNotNull())
        .transform(look_up, look_up(registry, channels, "channel"), "media_id")
        .select("visitor_key", "number")
        .distinct()
        .groupBy("visitor_key")
        .agg(sort_array(collect_list("number")).alias("numbers"))
        .groupBy("numbers")
        .agg(count("*").alias("visitors"))
    )
    members = combinations.select(
        "numbers", "visitors", explode("numbers").alias("number")
    )
    shared_counts = (
        members.select(
            col("number").alias("number_a"),
            explode("numbers").alias("number_b"),
            "visitors",
        )
        .groupBy("number_a", "number_b")
        .agg(F.sum("visitors").alias("shared"))
    )
    sizes = channels.join(
        members.groupBy("number").agg(F.sum("visitors").alias("size")), "number", "left"
    )
    side_a, side_b = (
        sizes.toDF(*(f"{name}_{side}" for name in sizes.columns)) for side in "ab"
    )
    # Emit a row for every pair, including those with no shared visitors.
    preceding_numbers = explode(sequence(lit(1), col("number_b") - 1))
    pairs = (
        side_b.filter(col("number_b") > 1)
        .withColumn("number_a", preceding_numbers)
        .join(side_a, "number_a")
    )
    overlap = col("shared")
    size_a = col("size_a")
    size_b = col("size_b")
    return (
        pairs.join(shared_counts, ["number_a", "number_b"], "left")
        .fillna(0)
        .select(
            "channel_a",
            "channel_b",
            overlap,
            (size_a - overlap).alias("only_a"),
            (size_b - overlap).alias("only_b"),
            try_divide(overlap, size_a + size_b - overlap).alias("jaccard"),
        )
    )
