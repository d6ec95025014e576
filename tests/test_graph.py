"""Test the iterative algorithms against reference solutions."""

import random
from itertools import combinations, pairwise

import numpy
import pytest

from tests import samples
from tests.samples import MARCH_16, bag, make_df, view
from tests.sql_check import known_fact, sql_rows
from viewmart.models import effects, graph, networks
from viewmart.queries import models
from viewmart.queries.shared_sql import EVENTS
from viewmart.schemas import FACT


def reference_identity_groups(visitor_ips):
    """Compute the identity groups (connected components) of (visitor, IP) pairs by merging sets."""
    groups = {visitor: {visitor} for visitor, _ in visitor_ips}
    first_visitor_by_ip = {}
    for visitor, ip in visitor_ips:
        linked_visitor = first_visitor_by_ip.setdefault(ip, visitor) if ip else visitor
        merged = groups[visitor] | groups[linked_visitor]
        groups.update(dict.fromkeys(merged, merged))
    return [(visitor, min(group), len(group)) for visitor, group in groups.items()]


def test_identity_groups_handle_long_chains_and_high_degree_ips(spark):
    chain = [(f"c{i + offset:03}", f"link{i}") for i in range(150) for offset in (0, 1)]
    shared_ip_pairs = [(f"g{i}", "gateway") for i in range(60)]
    edge_cases = [
        ("", "gateway"),
        ("a", ""),
        ("b", ""),
        ("d", None),
        ("e", None),
        ("f", "own"),
    ]
    visitor_ips = chain + shared_ip_pairs + edge_cases
    views = [
        view("m1", visitor, ip=ip)
        for visitor, ip in [
            *visitor_ips,
            *shared_ip_pairs,
            (None, "own"),
            (None, "gateway"),
        ]
    ]
    assert bag(networks.identity_groups(samples.events(spark, views))) == bag(
        reference_identity_groups(visitor_ips)
    )


def test_identity_groups_query_matches_reference(spark, small_dir):
    visitor_ips = sql_rows(
        small_dir,
        f"WITH {EVENTS} SELECT visitor_key, ip FROM tracked WHERE visitor_key IS NOT NULL",
    )
    assert bag(models.visitor_identity_groups(spark, small_dir)) == bag(
        reference_identity_groups(visitor_ips)
    )


def stationary_distribution(weights):
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = numpy.where(
        out_weights > 0, weights / numpy.maximum(out_weights, 1), 1 / len(weights)
    )
    return numpy.linalg.matrix_power(
        0.85 * transition_matrix + 0.15 / len(weights), 1024
    )[0]


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir"])
def test_journey_rank_query_matches_stationary_distribution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    media_ids = sorted(
        row.media_id for row in sql_rows(data_dir, "FROM media_registry")
    )
    views = sorted(
        sql_rows(
            data_dir,
            f"WITH {EVENTS} SELECT DISTINCT visitor_key, instant, media_id FROM known",
        )
    )
    weights = numpy.zeros((len(media_ids), len(media_ids)))
    for prev_view, next_view in pairwise(views):
        if (
            prev_view.visitor_key == next_view.visitor_key
            and prev_view.media_id != next_view.media_id
        ):
            weights[
                media_ids.index(prev_view.media_id), media_ids.index(next_view.media_id)
            ] += 1

    result = sorted(models.media_journey_rank(spark, data_dir).collect())
    assert [row[:3] for row in result] == list(
        zip(media_ids, weights.sum(axis=0), weights.sum(axis=1), strict=True)
    )
    assert [row.score for row in result] == pytest.approx(
        stationary_distribution(weights), rel=1e-3
    )
    assert sum(row.score for row in result) == pytest.approx(1)


def test_page_rank_converges_with_rank_sink_dangling_node_and_isolated_node(spark):
    edges = [(0, 1, 9), (1, 2, 1), (2, 1, 1), (0, 3, 1), (4, 0, 1)]
    weights = numpy.zeros((6, 6))
    for source, target, weight in edges:
        weights[source, target] = weight
    nodes = spark.range(6).toDF("node")
    scores = sorted(
        graph.page_rank(
            nodes, make_df(spark, edges, "source long, target long, weight long")
        ).collect()
    )
    assert [row.score for row in scores] == pytest.approx(
        stationary_distribution(weights), rel=1e-3
    )


def test_communities_recover_ground_truth_topics_despite_kiosk_traffic(spark):
    rng = random.Random(5)
    topics = [[f"{topic}{i}" for i in range(5)] for topic in "abcd"]
    media_ids = [media_id for topic in topics for media_id in topic]
    kiosk_journey = rng.choices(media_ids + ["a0"] * 10, k=3000)
    journeys = [kiosk_journey, *(rng.sample(rng.choice(topics), 3) for _ in range(160))]
    views = [
        view(media_id, f"v{n}", pos)
        for n, journey in enumerate(journeys)
        for pos, media_id in enumerate(journey)
    ]
    registry = samples.registry(
        spark, [(media_id, "video") for media_id in [*media_ids, "unwatched"]]
    )

    result = networks.media_communities(
        samples.events(spark, [*views, view("a0", None)]), registry
    ).drop("channel")
    expected = [(media_id, topic[0], 5) for topic in topics for media_id in topic]
    assert bag(result) == bag([*expected, ("unwatched", "unwatched", 1)])


def test_each_star_graph_forms_one_community(spark):
    edges = spark.range(2, 6000).selectExpr(
        "id % 2 AS source", "id AS target", "1 AS weight"
    )
    labels = graph.detect_communities(spark.range(6000).toDF("node"), edges)
    assert bag(labels) == bag((node, node % 2) for node in range(6000))


def test_audience_overlap_is_higher_within_communities_than_channels(spark, medium_dir):
    result = models.media_communities(spark, medium_dir).collect()
    audiences = {}
    for row in known_fact(medium_dir):
        audiences.setdefault(row.media_id, set()).add(row.visitor_id)

    def mean_overlap(column):
        same_group_pairs = [
            (a.media_id, b.media_id)
            for a, b in combinations(result, 2)
            if a[column] == b[column]
        ]
        return numpy.mean(
            [
                len(audiences.get(a, set()) & audiences.get(b, set()))
                for a, b in same_group_pairs
            ]
        )

    assert bag(row[:2] for row in result) == bag(
        sql_rows(medium_dir, "FROM media_registry")
    )
    assert mean_overlap("community_id") > 1.5 * mean_overlap("channel")


def assert_matches_ridge_solution(result, fact):
    rows = [row for row in fact if row[3] is not None and 0 <= row[3] <= 1]
    media_ids, media_idx = numpy.unique([row[0] for row in rows], return_inverse=True)
    visitor_ids, visitor_idx = numpy.unique(
        [row[1] for row in rows], return_inverse=True
    )
    design_matrix = numpy.hstack(
        [numpy.eye(len(media_ids))[media_idx], numpy.eye(len(visitor_ids))[visitor_idx]]
    )
    depths = numpy.array([row[3] for row in rows])
    regularized_gram = design_matrix.T @ design_matrix + 5 * numpy.eye(
        design_matrix.shape[1]
    )
    coefs = numpy.linalg.solve(
        regularized_gram, design_matrix.T @ (depths - depths.mean())
    )
    counts = numpy.bincount(media_idx)

    result = sorted(result.collect())
    assert [row[:2] for row in result] == list(zip(media_ids, counts, strict=True))
    assert [row.raw_depth for row in result] == pytest.approx(
        numpy.bincount(media_idx, depths) / counts
    )
    assert [row.adjusted_depth for row in result] == pytest.approx(
        depths.mean() + coefs[: len(media_ids)], rel=1e-3
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir"])
def test_adjusted_depth_query_matches_ridge_solution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_ridge_solution(
        models.audience_adjusted_depth(spark, data_dir), known_fact(data_dir)
    )


def test_adjusted_depth_converges_with_visitor_skew(spark):
    counts = {
        ("a", "kiosk", 0.9): 400,
        ("b", "robot", 0.1): 300,
        ("c", "kiosk", 0.5): 20,
        ("c", "robot", 0.3): 5,
    }
    fact = [
        (video, visitor, MARCH_16, depth)
        for (video, visitor, depth), n in counts.items()
        for _ in range(n)
    ]
    assert_matches_ridge_solution(
        effects.adjusted_depth(make_df(spark, fact, FACT), max_steps=20), fact
    )
