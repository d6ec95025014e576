"""Video engagement metrics: watch depth and audience breakdowns.

Operators that take a ``fact`` expect non-null keys, as in ``filter_non_null_keys(build_fact(events))``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    grouping,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
    try_divide,
    unix_date,
)

from viewmart.functions.dates import week_start
from viewmart.functions.json_text import parse_object_fields
from viewmart.operators.keyed import top_per_group
from viewmart.operators.star import (
    to_engagement,
    aggregate_max_watched,
    filter_non_null_keys,
    tracked,
    with_channel,
)
from viewmart.schemas import TEXT, schema
from viewmart.workspace import materialize

DEPTH_THRESHOLDS = tuple(range(5, 101, 5))

# More lenient than parse_url, which rejects the entire URL if its path contains an unescaped space.
_HOST_PATTERN = r"^\w+://(?:[^/?#]*@)?([^/?#:]+)"


def summarize_engagement(fact: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``fact_rows``, exact distinct ``visitors`` and ``mean_watched`` per group."""
    return fact.groupBy(*group_cols).agg(
        count("*").alias("fact_rows"),
        count_distinct("visitor_id").alias("visitors"),
        avg("watched_percent").alias("mean_watched"),
    )


def engagement_by_payload_field(
    events: DataFrame, registry: DataFrame, field: str, payload_col: str = "extra"
) -> DataFrame:
    """Summarize engagement by channel and a top-level ``field`` found only in the raw JSON in ``payload_col``."""
    tagged_events = events.withColumn(
        "tag", parse_object_fields(payload_col, schema(**{field: TEXT}))[field]
    )
    fact = with_channel(
        aggregate_max_watched(
            filter_non_null_keys(to_engagement(tagged_events, "tag")), "tag"
        ),
        registry,
    )
    return summarize_engagement(fact, "channel", "tag").withColumnRenamed("tag", field)


def by_embed_site(
    events: DataFrame, registry: DataFrame, payload_col: str = "extra"
) -> DataFrame:
    """Summarize engagement for registered videos by ``site``, the embed URL's host (null if unavailable)."""
    url = parse_object_fields(payload_col, schema(embed_url=TEXT))["embed_url"]
    site_events = events.withColumn(
        "site", lower(nullif(regexp_extract(url, _HOST_PATTERN, 1), lit("")))
    )
    return summarize_engagement(
        tracked(
            aggregate_max_watched(
                filter_non_null_keys(to_engagement(site_events, "site")), "site"
            ),
            registry,
        ),
        "site",
    )


def cube(fact: DataFrame, dim_visitor: DataFrame, registry: DataFrame) -> DataFrame:
    """Aggregate engagement by channel, country and week, with all subtotals and exact distinct visitor counts.

    ``level`` is a grouping bitmask (channel = 4, country = 2, week = 1) that distinguishes totals from null countries.

    Each visitor has one country, so distinct visitor counts are additive across countries. Only the four grouping
    sets of channel and week need a pass at visitor grain; totals across countries are summed from that small result.
    """
    sum_cols = ["fact_rows", "watched_total", "watched_rows"]
    weekly = (
        with_channel(fact, registry)
        .groupBy("visitor_id", "channel", week_start("date").alias("week"))
        .agg(
            count("*").alias("fact_rows"),
            F.sum("watched_percent").alias("watched_total"),
            count("watched_percent").alias("watched_rows"),
        )
        .join(dim_visitor.select("visitor_id", "country"), "visitor_id", "left")
    )
    visitor_cols = ["visitor_id", "country"]
    grouping_sets = [
        visitor_cols + dims for dims in (["channel", "week"], ["channel"], ["week"], [])
    ]
    per_visitor = weekly.groupingSets(
        grouping_sets, *visitor_cols, "channel", "week"
    ).agg(
        (grouping("channel") * 4 + grouping("week")).alias("totalled"),
        *(F.sum(name).alias(name) for name in sum_cols),
    )
    group_cols = ["totalled", "channel", "week"]
    per_country = per_visitor.groupBy(*group_cols, "country").agg(
        count("*").alias("visitors"), *(F.sum(name).alias(name) for name in sum_cols)
    )
    cube_cells = per_country.groupingSets(
        [[*group_cols, "country"], group_cols], *group_cols, "country"
    ).agg(
        grouping("country").alias("all_countries"),
        *(F.sum(name).alias(name) for name in ["visitors", *sum_cols]),
    )
    return cube_cells.select(
        (col("totalled") + col("all_countries") * 2).cast("int").alias("level"),
        "channel",
        "country",
        "week",
        "fact_rows",
        "visitors",
        try_divide("watched_total", "watched_rows").alias("mean_watched"),
    )


def depth_curve(
    fact: DataFrame, thresholds: tuple[int, ...] = DEPTH_THRESHOLDS
) -> DataFrame:
    """Compute each video's drop-off curve: the count and ``share`` of fact rows reaching each percentage threshold."""
    points = [
        expr(
            f"struct({pct} AS mark, count_if(watched_percent >= {pct} / 100) AS reached)"
        )
        for pct in thresholds
    ]
    return (
        fact.filter("watched_percent IS NOT NULL")
        .groupBy("media_id")
        .agg(count("*").alias("fact_rows"), array(*points).alias("curve"))
        .select("media_id", "fact_rows", inline("curve"))
        .selectExpr("media_id", "mark", "reached", "reached / fact_rows AS share")
    )


def top_media_per_country(events: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` videos by visitor count per event country, with their share of that country's visitors."""
    distinct_views = materialize(
        events.select("country", "media_id", "visitor_key").dropna().distinct()
    )
    visitor_counts = distinct_views.groupBy("country", "media_id").agg(
        count("*").alias("visitors")
    )
    country_totals = distinct_views.groupBy("country").agg(
        count_distinct("visitor_key").alias("total")
    )
    top_k = top_per_group(
        visitor_counts, ["country"], [desc("visitors"), "media_id"], k
    )
    return top_k.join(country_totals, "country").select(
        "country",
        "place",
        "media_id",
        "visitors",
        (col("visitors") / col("total")).alias("share"),
    )


def trending(fact: DataFrame, registry: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` videos per channel and week by visitors gained over the previous calendar week."""
    weekly = fact.groupBy("media_id", week_start("date").alias("week")).agg(
        count_distinct("visitor_id").alias("visitors")
    )
    prev_week_window = (
        Window.partitionBy("media_id").orderBy(unix_date("week")).rangeBetween(-7, -7)
    )
    with_previous = weekly.withColumn(
        "previous_visitors", coalesce(F.max("visitors").over(prev_week_window), lit(0))
    )
    gains = with_previous.withColumn(
        "gain", col("visitors") - col("previous_visitors")
    ).filter(col("gain") > 0)
    top_k = top_per_group(
        with_channel(gains, registry),
        ["channel", "week"],
        [desc("gain"), "media_id"],
        k,
    )
    return top_k.select(
        "channel", "week", "place", "media_id", "visitors", "previous_visitors", "gain"
    )
