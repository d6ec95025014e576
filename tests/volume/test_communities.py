from itertools import combinations

from tests.samples import make_df
from viewmart import workspace
from viewmart.models import graph


def test_edges_are_materialized_without_duplicates_and_only_while_needed(
    spark, monkeypatch
):
    internal_edges = [
        (8 * community + a, 8 * community + b, 5)
        for community in range(4)
        for a, b in combinations(range(8), 2)
    ]
    edges = internal_edges + [(8 * a, 8 * b, 1) for b, a in combinations(range(4), 2)]
    edge_counts = []

    def materialize_spy(df, materialize=workspace.materialize):
        materialized_df = materialize(df)
        if "target" in df.columns:
            edge_counts.append(materialized_df.count())
        return materialized_df

    for module in (workspace, graph):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    edges_df = make_df(spark, edges, "source long, target long, weight int")
    labels = dict(
        graph.detect_communities(spark.range(33).toDF("node"), edges_df).collect()
    )
    communities = sorted(
        [node for node in range(33) if labels[node] == label]
        for label in set(labels.values())
    )
    assert communities == [
        *(list(range(start, start + 8)) for start in range(0, 32, 8)),
        [32],
    ]
    assert max(edge_counts) == len(edges) and edge_counts[-1] <= 6
