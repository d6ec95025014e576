"""Exact top-k search by inner product, with a KD-tree per shard.

Vectors are hash-partitioned by id into shards, and queries into blocks, so the work per task is bounded regardless of
how the vectors cluster. Each query first searches a single shard. Its k-th score there becomes the minimum score for
all other shards, which prune subtrees that cannot reach it and return only the matches that do.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    sequence,
    size,
    transform,
    when,
)

from viewmart.functions.barrier import pushdown_barrier
from viewmart.llm.kd_tree import LOWEST, KdTree
from viewmart.llm.runtime import prepare_session
from viewmart.operators.keyed import aggregate_by_key, top_per_group
from viewmart.workspace import materialize, materialize_with_metrics

_MATCHES_SCHEMA = "query_id long, vec_id long, score long"


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` for each component, or null where ``x`` is null or not finite."""
    return transform(
        vector, lambda x: when(F.abs(x) < float("inf"), floor(x.cast("double") * scale))
    )


def _prepare_vectors(df: DataFrame, key: str) -> tuple[DataFrame, int, int]:
    """Drop invalid vectors and deduplicate by id. Return the vectors, the row count and the maximum dimension."""
    # A null component makes the sum null. Below this norm, every inner product fits in a long.
    norm_filter = (
        "aggregate(vector, 0D, (total, x) -> total + double(x) * x) < pow(2, 62)"
    )
    typed = df.select(
        col(key).cast("long"),
        pushdown_barrier(col("vector").cast("array<long>")).alias("vector"),
    )
    deduplicated = aggregate_by_key(
        typed.filter(f"{key} IS NOT NULL AND {norm_filter}"),
        [key],
        vector="max(vector)",
    )
    materialized, metrics = materialize_with_metrics(
        deduplicated, rows=count("*"), width=F.max(size("vector"))
    )
    return materialized, metrics["rows"], metrics["width"] or 1


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    lists = vectors.combine_chunks()
    matrix = np.zeros((len(lists), width), np.int64)
    matrix[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = (
        lists.flatten().to_numpy()
    )
    return matrix


def _search_shards(
    queries: DataFrame, shards: DataFrame, width: int, k: int, num_blocks: int
) -> DataFrame:
    """Find each query's top ``k`` matches in its assigned ``shard``, using ``num_blocks`` query blocks per shard."""

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(block) or not len(shard):
            return pa.table(
                dict.fromkeys(["query_id", "vec_id", "score"], np.zeros(0, np.int64))
            )
        tree = KdTree(shard["vec_id"].to_numpy(), _to_matrix(shard["vector"], width))
        query_ids = block["query_id"].to_numpy()
        top_k = tree.search(
            query_ids,
            _to_matrix(block["vector"], width),
            block["floor"].fill_null(LOWEST).to_numpy(),
            k,
        )
        match_query_ids = np.repeat(query_ids, top_k.taken.sum(axis=1))
        return pa.table(
            {
                "query_id": match_query_ids,
                "vec_id": top_k.ids[top_k.taken],
                "score": top_k.scores[top_k.taken],
            }
        )

    query_blocks = queries.selectExpr(
        "*", f"pmod(xxhash64('block', query_id), {num_blocks}) AS block"
    )
    replicated_shards = shards.selectExpr(
        "*", f"explode(sequence(0L, {num_blocks - 1}L)) AS block"
    )
    cogrouped = query_blocks.groupBy("shard", "block").cogroup(
        replicated_shards.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(search_shard, _MATCHES_SCHEMA)


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    shard_rows: int = 16_384,
    block_rows: int = 4_096,
) -> DataFrame:
    """Find the ``k`` ``vectors`` (``vec_id``, ``vector``) with the highest inner product for each query.

    Queries have ``query_id`` and ``vector``; components are integers (see :func:`quantize`). Returns ``query_id``,
    ``rank`` (1-based), ``vec_id`` and ``score``. Ties go to the smaller ``vec_id``, and a query never matches the
    vector with the same id.

    A row is dropped if its id, its vector or any component is null, or if its scores could overflow a long (a norm of
    2 ** 31 or more). Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the greatest vector.
    Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    prepare_session(vectors.sparkSession)
    queries, num_queries, query_width = _prepare_vectors(queries, "query_id")
    vectors, num_vectors, vector_width = _prepare_vectors(vectors, "vec_id")
    width = max(query_width, vector_width)
    num_shards = 1 + num_vectors // shard_rows
    shards = vectors.selectExpr("*", f"pmod(xxhash64(vec_id), {num_shards}) AS shard")
    sharded_queries = queries.selectExpr(
        "*", f"pmod(xxhash64(query_id), {num_shards}) AS shard"
    )

    initial_queries = sharded_queries.withColumn("floor", lit(None).cast("long"))
    matches = _search_shards(
        initial_queries, shards, width, k, 1 + num_queries // (num_shards * block_rows)
    )
    if num_shards > 1:
        matches = materialize(matches)
        min_scores = aggregate_by_key(
            matches, ["query_id"], floor=f"if(count(*) = {k}, min(score), NULL)"
        )
        fanout_queries = (
            sharded_queries.join(min_scores, "query_id", "left")
            .withColumn("step", explode(sequence(lit(1), lit(num_shards - 1))))
            .selectExpr(
                "query_id", "vector", f"(shard + step) % {num_shards} AS shard", "floor"
            )
        )
        matches = matches.unionByName(
            _search_shards(
                fanout_queries, shards, width, k, 1 + num_queries // block_rows
            )
        )
    ranked = top_per_group(matches, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked.select("query_id", col("place").alias("rank"), "vec_id", "score")
