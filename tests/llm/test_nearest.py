import numpy as np
import pytest
from pyspark.sql.functions import lit

from viewmart.llm.kd_tree import LOWEST, KdTree, TopKMatches
from viewmart.llm.nearest import quantize, top_inner_products

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, vectors, k):
    matches = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        matches += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(matches)


def search(spark, queries, vectors, k=5, **options):
    queries_df = (
        spark.createDataFrame(queries, VECTORS_SCHEMA)
        .toDF("query_id", "vector")
        .withColumn("shard", lit("x"))
    )
    vectors_df = spark.createDataFrame(vectors, VECTORS_SCHEMA).withColumn(
        "score", lit("x")
    )
    return sorted(
        map(tuple, top_inner_products(queries_df, vectors_df, k, **options).collect())
    )


@pytest.mark.parametrize(
    "width, reach", [(1, 3), (3, 2), (3, 500), (16, 100), (2, 2**30)]
)
def test_tree_matches_brute_force(width, reach):
    rng = np.random.default_rng(width)
    ids = rng.permutation(400) - 200
    vectors = rng.integers(-reach, reach, (400, width))
    vectors[::3] = vectors[0]
    top_k = KdTree(ids, vectors, leaf_size=4).search(
        ids[:40], vectors[:40], np.full(40, LOWEST), 5
    )
    actual = [
        (ids[n], rank + 1, top_k.ids[n, rank], top_k.scores[n, rank])
        for n in range(40)
        for rank in range(5)
    ]
    rows = list(zip(ids.tolist(), vectors.tolist()))
    assert sorted(actual) == brute_force_top_k(rows[:40], rows, 5)


def test_bounding_boxes_and_min_score_prune_most_leaves(monkeypatch):
    leaf_visits = []
    original_admit = TopKMatches.admit
    monkeypatch.setattr(
        TopKMatches,
        "admit",
        lambda *args: (leaf_visits.append(1), original_admit(*args)),
    )
    tree = KdTree(
        np.arange(8192),
        np.random.default_rng(0).integers(-999, 999, (8192, 3)),
        leaf_size=8,
    )
    tree.search(np.array([-1]), np.array([[5, -3, 2]]), np.array([LOWEST]), 5)
    assert 0 < len(leaf_visits) < 30
    leaf_visits.clear()
    assert (
        not tree.search(
            np.array([-1]), np.array([[5, -3, 2]]), np.array([10_000]), 5
        ).taken.any()
        and not leaf_visits
    )


@pytest.mark.parametrize(
    "options", [{}, {"shard_rows": 70, "block_rows": 4}, {"shard_rows": 4}]
)
def test_search_matches_brute_force_with_ties_and_duplicates(spark, options):
    rng = np.random.default_rng(1)
    rows = [
        (n - 100, [1, 2, 3] if n % 3 == 0 else rng.integers(-4, 4, 3).tolist())
        for n in range(400)
    ]
    assert search(spark, rows[::20], rows, **options) == brute_force_top_k(
        rows[::20], rows, 5
    )


def test_ignores_invalid_rows_and_duplicate_ids(spark):
    valid_rows = [(1, [2, 1]), (2, [-3]), (3, []), (4, [1, 1, 9])]
    ignored_rows = [
        (4, [1, 1, 9]),
        (4, [0]),
        (5, None),
        (6, [1, None]),
        (None, [9, 9]),
        (7, [2**40]),
    ]
    assert search(
        spark, valid_rows + ignored_rows, valid_rows + ignored_rows
    ) == brute_force_top_k(valid_rows, valid_rows, 5)


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    values = [-0.001, 0.999, 1.0, None, float("nan"), float("inf"), -float("inf")]
    df = spark.createDataFrame([(values,)], "vector array<float>")
    assert df.select(quantize("vector")).first()[0] == [
        -1,
        255,
        256,
        None,
        None,
        None,
        None,
    ]


def test_handles_empty_input(spark):
    assert search(spark, [], [(1, [1])]) == search(spark, [(1, [1])], []) == []
