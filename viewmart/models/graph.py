"""Graph algorithms on edge DataFrames (``source``, ``target`` and, for weighted algorithms, ``weight``).

Neighbors are always aggregated rather than collected, so the cost of a high-degree node is linear in its edge count.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, when

from viewmart.operators.keyed import aggregate_by_key, look_up, union_by_name
from viewmart.workspace import (
    delete_materialized,
    materialize,
    materialize_with_metrics,
)

DAMPING = 0.85

_STEPS_PER_WRITE = 5
_LEVELS_PER_WRITE = 8


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse."""
    other_columns = (name for name in edges.columns if name not in ("source", "target"))
    return edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)", *other_columns
    )


def _join_node_column(edges: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Join a column of ``nodes`` onto both endpoints of each edge, as ``source_<column>`` and ``target_<column>``."""
    for endpoint in ("source", "target"):
        edges = look_up(
            edges,
            nodes.selectExpr(f"node AS {endpoint}", f"{column} AS {endpoint}_{column}"),
            endpoint,
        )
    return edges


def _aggregate_out_edges(edges: DataFrame, **aggregations: str) -> DataFrame:
    """Aggregate the outgoing edges of each ``node``."""
    return aggregate_by_key(edges, ["source"], **aggregations).withColumnRenamed(
        "source", "node"
    )


def _contract(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their ``label``."""
    labeled_edges = _join_node_column(edges, labels, "label").drop("source", "target")
    return labeled_edges.withColumnsRenamed(
        {"source_label": "source", "target_label": "target"}
    )


def _resolve_final_labels(nodes: DataFrame, levels: Sequence[DataFrame]) -> DataFrame:
    """Resolve each node's final label by composing the contraction levels, starting from the smallest."""

    def compose(resolved: DataFrame, level: DataFrame) -> DataFrame:
        final_labels = resolved.selectExpr("node AS label", "label AS final")
        return look_up(level, final_labels, "label", "left").selectExpr(
            "node", "coalesce(final, label) AS label"
        )

    return reduce(
        compose, reversed([nodes.selectExpr("node", "node AS label"), *levels])
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``label`` that identifies its connected component.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each node is relabeled to its neighbor with the
    smallest hash, which shrinks any graph, including a long path, by a constant factor per iteration. On alternate
    iterations a node cannot select itself, so all leaves of a hub merge at once instead of half at a time.
    """
    levels = []
    while True:
        non_loop_edges = edges.filter("source <> target")
        canonical_edges = non_loop_edges.selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        edges, metrics = materialize_with_metrics(
            canonical_edges.distinct(), edges=count("*")
        )
        if not metrics["edges"]:
            return _resolve_final_labels(nodes, levels)
        source_key, target_key = (
            f"struct(xxhash64({len(levels)}, {endpoint}) AS hash, {endpoint} AS node)"
            for endpoint in ("source", "target")
        )
        candidate_expr = (
            f"least({source_key}, {target_key})" if len(levels) % 2 else target_key
        )
        levels.append(
            _aggregate_out_edges(
                symmetrize_edges(edges), label=f"min({candidate_expr}).node"
            )
        )
        edges = _contract(edges, levels[-1])


def _to_undirected(edges: DataFrame) -> DataFrame:
    """Return one edge per pair of adjacent nodes, summing ``weight`` over both directions."""
    endpoints = (
        "if(source > target, target, source) AS source",
        "if(source > target, source, target) AS target",
    )
    return aggregate_by_key(
        edges.selectExpr(*endpoints, "weight"),
        ["source", "target"],
        weight="double(sum(weight))",
    )


def _merge_step(
    edges: DataFrame, strengths: DataFrame, total_weight: float, resolution: float
) -> DataFrame:
    """Run one merge iteration and return each ``node``'s new ``label``, ``strength`` and ``surplus``.

    ``surplus`` is the node's contribution to the unnormalized modularity gain. Nodes with no edge above its expected
    weight are dropped: gains are additive, so merging other nodes can never give them such an edge.
    """
    # Both endpoints rank an edge identically. Break ties by hash so a chain of equal edges does not merge one by one.
    best_edge_expr = """
        max(struct(
            (weight - by_chance) / sqrt(by_chance) AS significance,
            xxhash64(least(source, target), greatest(source, target)) AS hash,
            target AS pick,
            weight - by_chance AS surplus,
            if((source_strength, source) > (target_strength, target), source, target) AS stronger,
            weight > source_strength / 2 AS dependent
        ))"""
    expected_weight = expr("source_strength * target_strength") * (
        resolution / total_weight
    )
    scored_edges = _join_node_column(
        symmetrize_edges(edges), strengths, "strength"
    ).withColumn("by_chance", expected_weight)
    candidate_edges = scored_edges.filter("source <> target AND weight > by_chance")
    best_edges = _aggregate_out_edges(
        candidate_edges, best=best_edge_expr, strength="max(source_strength)"
    ).selectExpr(
        "*",
        "best.*",
        "count(*) OVER (PARTITION BY least(node, best.pick), greatest(node, best.pick)) = 2 AS mutual",
    )
    return best_edges.selectExpr(
        "node",
        "strength",
        "if(mutual OR dependent, stronger, node) AS label",
        "CASE WHEN mutual THEN surplus WHEN dependent AND stronger = pick THEN 2 * surplus ELSE 0 END AS surplus",
    )


def detect_communities(
    nodes: DataFrame, edges: DataFrame, resolution: float = 1.0
) -> DataFrame:
    """Assign a community ``label`` to each ``node`` of a weighted graph, treating edges as undirected.

    Each community selects the neighbor whose edge weight most significantly exceeds the weight expected from their
    strengths (weighted degrees). Mutual selections merge. A community with most of its weight on the selected edge
    also merges into a stronger neighbor without a mutual match, so a hub absorbs all its leaves at once. Iteration
    stops when no merge increases modularity. A higher ``resolution`` gives smaller communities.
    """
    edges, totals = materialize_with_metrics(
        _to_undirected(edges), weight=2 * F.sum("weight")
    )
    strengths = materialize(
        _aggregate_out_edges(symmetrize_edges(edges), strength="sum(weight)")
    )
    levels = []
    while totals["weight"]:
        assignments = _merge_step(edges, strengths, totals["weight"], resolution)
        level, metrics = materialize_with_metrics(assignments, surplus=F.sum("surplus"))
        levels.append(level.select("node", "label"))
        if not metrics["surplus"]:
            break
        # A community's strength is the sum of its members' strengths, so intra-community edges can be dropped.
        strengths = aggregate_by_key(
            level, ["label"], strength="sum(strength)"
        ).withColumnRenamed("label", "node")
        previous_edges = edges
        edges = materialize(
            _to_undirected(_contract(edges, level).filter("source <> target"))
        )
        delete_materialized(previous_edges)
        if len(levels) == _LEVELS_PER_WRITE:
            levels = [materialize(_resolve_final_labels(levels[0], levels))]
    delete_materialized(edges)
    return _resolve_final_labels(nodes, levels)


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Compute each ``node``'s weighted PageRank ``score`` to within the relative ``tolerance``.

    With probability ``damping`` the random walk follows an edge chosen by weight; otherwise it teleports to a random
    node. Dangling nodes always teleport. Scores are proportional to the solution of ``mass = 1 + damping * inflow``.
    If one iteration changes no mass by more than ``e``, the relative error of every mass is at most ``e``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    probability = col("weight") / col("outflow") * damping
    transitions = materialize(
        look_up(edges, out_weights, "source").select(
            "source", "target", probability.alias("share")
        )
    )
    initial_ranks = nodes.join(
        out_weights, col("node") == col("source"), "left"
    ).select(
        "node",
        lit(1.0).alias("mass"),
        when(isnull("outflow"), 1.0).otherwise(1 - damping).alias("jumps"),
    )
    initial_ranks, totals = materialize_with_metrics(
        initial_ranks, nodes=count("*"), jumping=F.sum("jumps")
    )
    if not totals["nodes"]:
        return initial_ranks.select("node", col("mass").alias("score"))

    def propagate_ranks(ranks: DataFrame, *extra_dfs: DataFrame) -> DataFrame:
        contributions = look_up(
            transitions, ranks.selectExpr("node AS source", "mass"), "source"
        )
        combined = union_by_name(
            [
                initial_ranks,
                contributions.selectExpr("target AS node", "mass * share AS mass"),
                *extra_dfs,
            ]
        )
        return aggregate_by_key(
            combined,
            ["node"],
            **{name: f"sum({name})" for name in combined.columns if name != "node"},
        )

    ranks, teleport_mass = initial_ranks, totals["jumping"]
    while True:
        # At convergence the teleport mass equals the node count. Rescaling to match removes the slowest-decaying error.
        ranks = ranks.withColumn(
            "mass", col("mass") * (totals["nodes"] / teleport_mass)
        )
        for _ in range(_STEPS_PER_WRITE - 1):
            ranks = propagate_ranks(ranks)
        delta = F.abs(col("mass") - col("before"))
        ranks, metrics = materialize_with_metrics(
            propagate_ranks(ranks, ranks.select("node", col("mass").alias("before"))),
            # Ignore floating-point noise in very large masses, which further iterations cannot remove.
            change=F.max(delta - col("mass") * 1e-12),
            jumping=F.sum(col("mass") * col("jumps")),
            total=F.sum("mass"),
        )
        if metrics["change"] <= tolerance / 2:
            return ranks.select("node", (col("mass") / metrics["total"]).alias("score"))
        teleport_mass = metrics["jumping"]
