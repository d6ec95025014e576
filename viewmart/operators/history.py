"""Change history and point-in-time lookups for videos and visitors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lag,
    lead,
    lit,
    struct,
    try_divide,
)

from viewmart.operators.keyed import look_up, union_by_name
from viewmart.operators.star import filter_attributable_events
from viewmart.operators.timeline import with_adjacent_value, with_running_total
from viewmart.workspace import materialize

MEDIA_VERSION_COLUMNS = ("channel", "title", "url")
AS_OF_COLUMNS = ("channel", "play_count", "play_rate")


def _snapshot_window() -> Window:
    """Return a per-video window ordered by ingest date. Partition size is bounded at one snapshot per day."""
    return Window.partitionBy("media_id").orderBy("ingest_date")


def media_versions(
    snapshots: DataFrame, columns: tuple[str, ...] = MEDIA_VERSION_COLUMNS
) -> DataFrame:
    """Build SCD Type 2 history per video, with a new version whenever ``columns`` change. ``valid_to`` is exclusive."""
    window = _snapshot_window()
    values = struct(*columns)
    with_change_flag = snapshots.withColumn(
        "changed", ~values.eqNullSafe(lag(values).over(window))
    )
    versions = (
        with_change_flag.withColumn(
            "version", count_if("changed").over(window).cast("int")
        )
        .groupBy("media_id", "version", *columns)
        .agg(F.min("ingest_date").alias("valid_from"), count("*").alias("snapshots"))
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy("media_id").orderBy("version")
    )
    return versions.select(
        "media_id",
        "version",
        *columns,
        "valid_from",
        valid_to.alias("valid_to"),
        "snapshots"
    )


def visitor_country_versions(events: DataFrame) -> DataFrame:
    """Build SCD Type 2 history of each visitor's country. ``valid_to`` is exclusive.

    Events with a null country are ignored. Timestamp ties are resolved by taking the maximum country value.
    """
    observations = (
        filter_attributable_events(events.filter(col("country").isNotNull()))
        .groupBy(col("visitor_key").alias("visitor_id"), col("at").alias("valid_from"))
        .agg(F.max("country").alias("country"))
    )
    with_previous = with_adjacent_value(
        observations, "visitor_id", ["valid_from"], "country", "before", step=-1
    )
    changes = materialize(
        with_previous.filter(~col("country").eqNullSafe(col("before"))).drop("before")
    )
    versions = with_running_total(
        changes.withColumn("one", lit(1)), "visitor_id", "valid_from", "one", "version"
    )
    with_valid_to = with_adjacent_value(
        versions, "visitor_id", ["valid_from"], "valid_from", "valid_to", step=1
    )
    return with_valid_to.select(
        "visitor_id", col("version").cast("int"), "country", "valid_from", "valid_to"
    )


def with_media_as_of(
    fact: DataFrame, snapshots: DataFrame, columns: tuple[str, ...] = AS_OF_COLUMNS
) -> DataFrame:
    """Add ``snapshot_date`` and ``columns`` from the video's latest snapshot on or before each fact row's date.

    The as-of lookup runs on distinct dates per video, so ``fact`` only needs an equi-join on video and date.
    ``fact`` is read twice, so it should be materialized or cheap to recompute.
    """
    snapshot = struct(col("ingest_date").alias("snapshot_date"), *columns)
    media_dates = union_by_name(
        [
            fact.select("media_id", "date").distinct().withColumn("wanted", lit(True)),
            snapshots.select(
                "media_id", col("ingest_date").alias("date"), snapshot.alias("snapshot")
            ),
        ]
    )
    latest_snapshot = F.max("snapshot").over(
        Window.partitionBy("media_id").orderBy("date")
    )
    lookup = (
        media_dates.withColumn("snapshot", latest_snapshot)
        .filter("wanted")
        .select("media_id", "date", "snapshot.*")
    )
    return look_up(fact, lookup, ["media_id", "date"], "left").select(
        *fact.columns, "snapshot_date", *columns
    )


def play_totals(snapshots: DataFrame) -> DataFrame:
    """Return the snapshots' positive cumulative play counts. Zero is excluded because it can mean a missing value."""
    return snapshots.filter(col("play_count") > 0).select(
        "media_id", "ingest_date", "play_count"
    )


def play_growth(snapshots: DataFrame) -> DataFrame:
    """Compute deltas between consecutive valid play totals. Downward corrections by the API give negative deltas."""
    window = _snapshot_window()
    deltas = play_totals(snapshots).withColumns(
        {
            "days_since": datediff("ingest_date", lag("ingest_date").over(window)),
            "plays_gained": col("play_count") - lag("play_count").over(window),
        }
    )
    return deltas.withColumn("plays_per_day", try_divide("plays_gained", "days_since"))


def delivery_history(events: DataFrame) -> DataFrame:
    """Deduplicate events, adding each event's first and last ingest dates and number of ``deliveries``."""
    return events.groupBy(
        *(name for name in events.columns if name != "ingest_date")
    ).agg(
        F.min("ingest_date").alias("first_ingest_date"),
        F.max("ingest_date").alias("last_ingest_date"),
        count("*").alias("deliveries"),
    )
