"""Decompose watch depth into video effects and visitor effects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    try_divide,
    when,
)

from viewmart.operators.keyed import look_up
from viewmart.workspace import materialize, materialize_with_metrics

PENALTY = 5.0

_SMALLEST_DEPTH = 1e-6


def adjusted_depth(
    fact: DataFrame,
    penalty: float = PENALTY,
    tolerance: float = 5e-4,
    max_steps: int = 1000,
) -> DataFrame:
    """Compute each video's mean watch depth (``raw_depth``) and its expected depth for an average visitor.

    Fits ``watched_percent = mean + video effect + visitor effect`` by ridge regression, with an L2 ``penalty`` on the
    effects, using the fact rows whose ``watched_percent`` is between 0 and 1.

    Visitor effects have a closed form given the video effects, which leaves one linear equation per video. The system
    is solved with the conjugate gradient method, because alternating least squares converges slowly on videos
    dominated by a single visitor, such as a kiosk. Each iteration is one pass over the video-visitor pairs. The error
    is bounded by the largest ratio of a residual to its equation's diagonal dominance ``margin``, so
    ``adjusted_depth`` is within the relative ``tolerance``.
    """
    pairs, global_stats = materialize_with_metrics(
        fact.filter(col("watched_percent").between(0, 1))
        .groupBy("media_id", "visitor_id")
        .agg(count("*").alias("rows"), F.sum("watched_percent").alias("depth")),
        mean=try_divide(F.sum("depth"), F.sum("rows")),
    )
    mean = global_stats["mean"] or 0.0
    row_count = col("rows")
    weight = F.sum(row_count) + penalty
    centered_depth = col("depth") - row_count * mean

    # Shuffle numeric surrogate keys instead of ids. Single-video visitors do not couple videos, so they need no key.
    surrogate_key = monotonically_increasing_id()
    videos = materialize(
        pairs.select("media_id").distinct().withColumn("video", surrogate_key)
    )
    visitors = materialize(
        pairs.groupBy("visitor_id")
        .agg(
            (F.sum(centered_depth) / weight).alias("patience"),
            (penalty / weight).alias("inertia"),
            count("*").alias("n"),
        )
        .select(
            "visitor_id",
            "patience",
            "inertia",
            when(col("n") > 1, surrogate_key).alias("visitor"),
        )
    )
    keyed_pairs = look_up(look_up(pairs, videos, "media_id"), visitors, "visitor_id")
    keyed_pairs = materialize(keyed_pairs.drop("media_id", "visitor_id"))
    coupled_pairs = keyed_pairs.filter("visitor IS NOT NULL").select(
        "video", "visitor", "rows"
    )
    state = materialize(
        keyed_pairs.groupBy("video").agg(
            F.sum(row_count).alias("fact_rows"),
            (F.sum("depth") / F.sum(row_count)).alias("raw_depth"),
            lit(mean).alias("adjusted_depth"),
            F.sum(centered_depth - row_count * col("patience")).alias("residual"),
            (F.sum(row_count * col("inertia")) + penalty).alias("margin"),
            F.sum(
                when(isnull("visitor"), row_count * (1 - col("inertia"))).otherwise(0.0)
            ).alias("own_echo"),
            lit(0.0).alias("direction"),
            lit(0.0).alias("response"),
        )
    )

    preconditioner = col("fact_rows") + penalty
    residual = col("residual")
    direction = col("direction")
    matvec = col("response")
    visitor_term = (F.sum(row_count * direction) / weight).alias("reaction")
    coupling_term = F.sum(row_count * col("reaction")).alias("echo")
    step_size = beta = 0.0
    for _ in range(max_steps):
        updated_state = state.withColumns(
            {
                "adjusted_depth": col("adjusted_depth") + direction * step_size,
                "residual": residual - matvec * step_size,
            }
        ).withColumn("direction", residual / preconditioner + direction * beta)
        visitor_terms = (
            look_up(coupled_pairs, updated_state, "video")
            .groupBy("visitor")
            .agg(visitor_term)
        )
        coupling_terms = (
            look_up(coupled_pairs, visitor_terms, "visitor")
            .groupBy("video")
            .agg(coupling_term)
        )
        next_matvec = (preconditioner - col("own_echo")) * direction - coalesce(
            "echo", lit(0.0)
        )
        state, metrics = materialize_with_metrics(
            updated_state.join(coupling_terms, "video", "left")
            .withColumn("response", next_matvec)
            .drop("echo"),
            error=F.max(F.abs(residual) / col("margin")),
            smallest=F.min(F.abs("adjusted_depth")),
            energy=F.sum(residual**2 / preconditioner),
            curvature=F.sum(direction * matvec),
            overlap=F.sum(residual * matvec / preconditioner),
            response_energy=F.sum(matvec**2 / preconditioner),
        )
        if metrics["error"] is None or metrics["error"] <= tolerance * max(
            metrics["smallest"], _SMALLEST_DEPTH
        ):
            return state.join(videos, "video").select(
                "media_id", "fact_rows", "raw_depth", "adjusted_depth"
            )
        # Derive the next squared preconditioned residual norm from the metrics above to avoid a second pass.
        step_size = metrics["energy"] / metrics["curvature"]
        next_norm_sq = (
            metrics["energy"]
            - 2 * step_size * metrics["overlap"]
            + step_size**2 * metrics["response_energy"]
        )
        beta = max(next_norm_sq, 0.0) / metrics["energy"]
    raise ArithmeticError(f"the effects did not converge in {max_steps} steps")
