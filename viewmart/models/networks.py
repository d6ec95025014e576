"""Graph models of viewing data: visitor keys linked by IP address, and videos linked by viewing transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from viewmart.models import graph
from viewmart.operators.activity import extract_transitions, count_transitions
from viewmart.operators.keyed import aggregate_by_key, look_up, union_by_name
from viewmart.workspace import materialize


def _with_group_id_and_size(
    labels: DataFrame, member_column: str, prefix: str
) -> DataFrame:
    """Return each node with its group's smallest member (``<prefix>_id``) and member count (``<prefix>_size``)."""
    labels = materialize(labels)
    groups = labels.groupBy("label").agg(
        F.min("node").alias(f"{prefix}_id"), count("*").alias(f"{prefix}_size")
    )
    return look_up(labels, groups, "label").select(
        col("node").alias(member_column), f"{prefix}_id", f"{prefix}_size"
    )


def identity_groups(events: DataFrame) -> DataFrame:
    """Group visitor keys that are transitively connected by shared IP addresses. Null or empty IPs create no edges."""
    visitor_ips = materialize(
        events.select(col("visitor_key").alias("node"), "ip")
        .dropna(subset="node")
        .distinct()
    )
    valid_ips = visitor_ips.filter(col("ip") != "")
    # Linking an IP's visitors to one representative gives the same components as linking every pair.
    representatives = valid_ips.groupBy("ip").agg(
        F.min("node").alias("target"), count("*").alias("visitors")
    )
    edges = look_up(valid_ips, representatives.filter("visitors > 1"), "ip").select(
        col("node").alias("source"), "target"
    )
    return _with_group_id_and_size(
        graph.connected_components(visitor_ips.select("node").distinct(), edges),
        "visitor_id",
        "group",
    )


def journey_rank(
    events: DataFrame, registry: DataFrame, damping: float = graph.DAMPING
) -> DataFrame:
    """Score the registered videos by PageRank over video-to-video transitions.

    ``events`` must contain only registered videos.
    """
    edges = materialize(count_transitions(events))
    metric_dfs = [
        graph.page_rank(registry.select(col("media_id").alias("node")), edges, damping),
        edges.select(col("target").alias("node"), col("weight").alias("moves_in")),
        edges.select(col("source").alias("node"), col("weight").alias("moves_out")),
    ]
    totals = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("moves_in", "moves_out", "score")
    ]
    return union_by_name(metric_dfs).groupBy(col("node").alias("media_id")).agg(*totals)


def media_communities(
    events: DataFrame, registry: DataFrame, resolution: float = 1.0
) -> DataFrame:
    """Cluster the registered videos into co-viewing communities, returned alongside their manually mapped channel.

    An edge is added each time a visitor watches two videos consecutively. Each visitor's edge weights sum to the
    square root of their transition count, so a high-volume visitor such as a kiosk does not dominate. A video with no
    edges forms its own community. ``events`` must contain only registered videos.
    """
    transitions = materialize(extract_transitions(events))
    edges = look_up(
        transitions,
        aggregate_by_key(transitions, ["visitor_id"], weight="1 / sqrt(count(*))"),
        "visitor_id",
    )
    labels = graph.detect_communities(
        registry.selectExpr("media_id AS node"), edges, resolution
    )
    return registry.join(
        _with_group_id_and_size(labels, "media_id", "community"), "media_id"
    )
