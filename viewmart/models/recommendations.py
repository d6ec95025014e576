"""Item-to-item recommendations of videos that a visitor has not watched yet."""

from functools import partial
from typing import NamedTuple

import numpy
import pyarrow
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from viewmart.models.graph import symmetrize_edges
from viewmart.operators.activity import count_transitions
from viewmart.operators.keyed import (
    aggregate_by_key,
    look_up,
    top_per_group,
    union_by_name,
)
from viewmart.operators.ranking import with_rank
from viewmart.operators.star import to_engagement, filter_non_null_keys
from viewmart.session import run_concurrently
from viewmart.workspace import (
    delete_materialized,
    materialize,
    materialize_with_metrics,
)

OFFERS = 5
FIRST_DEPTH = 16

_WATCHED = ["visitor_id", "media_id"]
_PRIOR_MOVES = 20
_BLOCK_SIZE = 1000
_WIDENING = 32
_GROUP_BALLOTS = 250_000
# Scores are fixed-point integers with this scale factor, so sums do not depend on summation order.
_SCORE_UNITS = 1 << 36


class HitRates(NamedTuple):
    """Counts of known visitors who later watched a video new to them, and of those who watched a recommended one."""

    test_visitors: int
    hits: int
    baseline_hits: int


def _distinct_interactions(events: DataFrame) -> DataFrame:
    return filter_non_null_keys(to_engagement(events)).select(*_WATCHED).distinct()


def _build_transition_edges(events: DataFrame) -> DataFrame:
    return (
        symmetrize_edges(count_transitions(events))
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"))
    )


def _generate_candidates(top_links: DataFrame, k: int, num_groups: int) -> DataFrame:
    """Return the top-``k`` candidates per ``visitor``, or a single null ``rank`` if ``top_links`` is inconclusive.

    ``top_links`` has one row per visitor and watched video (``source``), with that video's strongest links in ``head``
    and the score and rank of the next link. A video's lower bound is the sum of its scores in these lists. Its upper
    bound adds the next link's score for each list that omits it. ``place`` is set only if the scores of all of a
    visitor's candidates are exact.
    """

    def select_candidates(table: pyarrow.Table) -> pyarrow.Table:
        source, next_score, next_rank = (
            table[name].to_numpy() for name in ("source", "next_score", "next_rank")
        )
        visitors, row_visitor, breadth = numpy.unique(
            table["visitor"].to_numpy(), return_inverse=True, return_counts=True
        )
        visitor_range = numpy.arange(len(visitors))
        head = table["head"].combine_chunks()
        link_row = head.value_parent_indices().to_numpy()
        link_ranks, link_scores = (
            field.to_numpy() for field in head.flatten().flatten()
        )

        fallback_visitor = numpy.repeat(visitor_range, breadth + k)
        fallback_ranks = (
            numpy.arange(len(fallback_visitor))
            - numpy.searchsorted(fallback_visitor, visitor_range)[fallback_visitor]
            + 1
        )
        ranks = numpy.concatenate([link_ranks, fallback_ranks, source])
        stride = ranks.max() + 1
        keys, key_idx = numpy.unique(
            numpy.concatenate([row_visitor[link_row], fallback_visitor, row_visitor])
            * stride
            + ranks,
            return_inverse=True,
        )
        visitor_idx, rank = numpy.divmod(keys, stride)
        # These sums stay far below 2 ** 53, so they are exact as floats.
        lower, covered = (
            numpy.bincount(key_idx[: len(link_row)], weights, len(keys))
            for weights in (link_scores, next_score[link_row])
        )
        threshold = numpy.bincount(row_visitor, next_score)
        threshold_rank = numpy.zeros_like(visitors)
        numpy.maximum.at(threshold_rank, row_visitor, next_rank)
        upper = lower + threshold[visitor_idx] - covered

        unwatched = numpy.delete(numpy.arange(len(keys)), key_idx[-len(source) :])
        order = unwatched[numpy.lexsort((-lower[unwatched], visitor_idx[unwatched]))]
        visitor_idx = visitor_idx[order]
        rank = rank[order]
        lower = lower[order]
        upper = upper[order]
        place = (
            numpy.arange(len(visitor_idx))
            - numpy.searchsorted(visitor_idx, visitor_range)[visitor_idx]
            + 1
        )
        kth_score = lower[place == k]
        kth_rank = rank[place == k]
        is_resolved = (
            (threshold == 0)
            | (kth_score > threshold)
            | (kth_score == threshold) & (kth_rank < threshold_rank)
        )[visitor_idx]
        is_candidate = (upper > kth_score[visitor_idx]) | (
            upper == kth_score[visitor_idx]
        ) & (rank <= kth_rank[visitor_idx])
        needs_rescoring = (
            numpy.bincount(visitor_idx, is_candidate & (upper > lower))[visitor_idx] > 0
        )
        rank = pyarrow.array(rank, mask=~is_resolved)
        place = pyarrow.array(
            place, pyarrow.int32(), mask=needs_rescoring | ~is_resolved
        )
        rows = pyarrow.table(
            {"visitor": visitors[visitor_idx], "rank": rank, "place": place}
        )
        return rows.filter(
            numpy.where(
                is_resolved, is_candidate, numpy.diff(visitor_idx, prepend=-1) > 0
            )
        )

    grouped = top_links.withColumn(
        "group", pmod(xxhash64("visitor"), lit(num_groups))
    ).groupBy("group")
    return grouped.applyInArrow(select_candidates, "visitor long, rank long, place int")


class Recommender:
    """An item-to-item neighbourhood model, trained on the events in ``history``.

    The model stores the transition probability of each video's neighbours, counting transitions in both directions.
    Videos are recommended by their probability summed over all links from the visitor's watched videos. Unlinked
    videos rank last and ties are broken by visitor count, so recommendations only run out when the catalogue does.

    Internally, a video is identified by its popularity ``rank`` and a ``visitor`` by a numeric surrogate key.
    """

    def __init__(self, history: DataFrame):
        spark = history.sparkSession
        self.watched, links = run_concurrently(
            spark,
            *(
                partial(materialize, build(history))
                for build in (_distinct_interactions, _build_transition_edges)
            ),
        )
        audience_sizes = self.watched.groupBy("media_id").count()
        self.ranking = with_rank(
            audience_sizes, [desc("count"), "media_id"], "rank"
        ).drop("count")
        totals = aggregate_by_key(
            links, ["source"], total=f"sum(weight) + {_PRIOR_MOVES}", degree="count(*)"
        )
        ranked_links = look_up(
            links, self.ranking.withColumnRenamed("media_id", "target"), "target"
        )
        scored_links = look_up(ranked_links, totals, "source").selectExpr(
            "source AS media_id",
            "rank",
            f"ceil(weight / total * {_SCORE_UNITS}) AS score",
            "row_number() OVER (PARTITION BY source ORDER BY weight DESC, rank) AS depth",
        )
        with_degree = look_up(
            self.watched,
            totals.withColumnRenamed("source", "media_id"),
            "media_id",
            "left",
        )
        breadths = aggregate_by_key(
            with_degree,
            ["visitor_id"],
            breadth="count(*)",
            links="coalesce(sum(degree), 0)",
        )
        model_dfs = self._with_source(scored_links), breadths.withColumn(
            "visitor", monotonically_increasing_id()
        )
        self.links, self.breadths = run_concurrently(
            spark, *(partial(materialize, df) for df in model_dfs)
        )

    def offers(self, k: int = OFFERS, depth: int = FIRST_DEPTH) -> DataFrame:
        """Return the top ``k`` unwatched videos for every visitor in the history, numbered from 1 in ``place``.

        Joining all links of a popular video to each of its visitors would approach a cross join, so candidate
        generation uses only the ``depth`` strongest links per video. No other video can score more than the sum of the
        next links, which usually leaves few candidates to score exactly (Fagin's threshold algorithm). Unresolved
        visitors are retried at a greater depth. ``depth`` never changes the result.
        """
        results = [
            self.watched.selectExpr("visitor_id", "0L AS rank", "0 AS place").limit(0)
        ]
        visitors = self.breadths
        while k > 0:
            # A hot visitor (e.g. a kiosk) would skew its group, so score all its links across many tasks instead.
            estimated_rows = expr(
                f"least(links, double(breadth) * {depth}) + 2 * breadth + {k}"
            )
            is_hot = (col("breadth") > _BLOCK_SIZE) | (estimated_rows > _GROUP_BALLOTS)
            hot_count, total_rows = visitors.agg(
                count_if(is_hot), F.sum(when(~is_hot, estimated_rows))
            ).first()
            if hot_count:
                hot_watched = look_up(
                    self.watched, visitors.filter(is_hot), "visitor_id", "left_semi"
                )
                results.append(
                    self._leaders(
                        hot_watched,
                        visitors.filter(is_hot),
                        k,
                        look_up(hot_watched, self.links, "media_id"),
                    )
                )

            indexed = look_up(
                self._with_source(self.watched), visitors.filter(~is_hot), "visitor_id"
            )
            watched = materialize(indexed.select("visitor", "source"))
            candidates, metrics = materialize_with_metrics(
                _generate_candidates(
                    self._heads(watched, depth),
                    k,
                    int(total_rows or 0) // _GROUP_BALLOTS + 1,
                ),
                doubtful=count_if(isnull("rank")),
            )
            scored = materialize(
                self._placed(
                    candidates.filter("place IS NULL AND rank IS NOT NULL"), watched, k
                )
            )
            delete_materialized(watched)
            top_k = candidates.filter("place IS NOT NULL").unionByName(scored)
            results.append(
                look_up(top_k, visitors.select("visitor", "visitor_id"), "visitor")
            )
            if not metrics["doubtful"]:
                break
            visitors = materialize(
                visitors.join(candidates.filter("rank IS NULL"), "visitor", "left_semi")
            )
            depth *= _WIDENING
        return self._named(union_by_name(results))

    def hit_rates(
        self, recommendations: DataFrame, test_events: DataFrame, k: int = OFFERS
    ) -> HitRates:
        """Evaluate ``recommendations`` on ``test_events`` against a top-``k`` most popular unwatched baseline."""
        returning = look_up(
            _distinct_interactions(test_events), self.breadths, "visitor_id"
        )
        new_interactions = materialize(
            returning.join(self.watched, _WATCHED, "left_anti")
        )
        test_visitors = new_interactions.select("visitor_id", "breadth").distinct()
        baseline = self._named(
            self._leaders(
                look_up(self.watched, test_visitors, "visitor_id", "left_semi"),
                test_visitors,
                k,
            )
        )
        visitors = (
            new_interactions.join(recommendations, _WATCHED, "left")
            .join(
                baseline.withColumnRenamed("place", "baseline_place"), _WATCHED, "left"
            )
            .groupBy("visitor_id")
            .agg(
                F.min("place").alias("place"),
                F.min("baseline_place").alias("baseline_place"),
            )
        )
        return HitRates(
            *visitors.agg(count("*"), count("place"), count("baseline_place")).first()
        )

    def _with_source(self, rows: DataFrame) -> DataFrame:
        return look_up(
            rows, self.ranking.withColumnRenamed("rank", "source"), "media_id"
        )

    def _heads(self, watched: DataFrame, depth: int) -> DataFrame:
        """Join each watched video to an array of its ``depth`` strongest links and the next link's score and rank."""
        top_links = aggregate_by_key(
            look_up(
                self.links.filter(f"depth <= {depth + 1}"),
                watched.select("source").distinct(),
                "source",
            ),
            ["source"],
            head=f"collect_list(struct(rank, score)) FILTER (WHERE depth <= {depth})",
            next_score=f"max(score) FILTER (WHERE depth > {depth})",
            next_rank=f"max(rank) FILTER (WHERE depth > {depth})",
        )
        return look_up(watched, top_links, "source", "left").fillna(
            0, ["next_score", "next_rank"]
        )

    def _placed(self, candidates: DataFrame, watched: DataFrame, k: int) -> DataFrame:
        """Return each visitor's top ``k`` ``candidates``, scored over the links from all their watched videos."""
        link_scores = look_up(
            candidates.join(watched, "visitor"), self.links, ["source", "rank"]
        )
        totals = aggregate_by_key(
            link_scores.repartition("visitor"), ["visitor", "rank"], score="sum(score)"
        )
        return top_per_group(totals, ["visitor"], [desc("score"), "rank"], k).drop(
            "score"
        )

    def _leaders(
        self, watched: DataFrame, visitors: DataFrame, k: int, *link_scores: DataFrame
    ) -> DataFrame:
        """Return each visitor's top ``k`` unwatched videos, ordered by summed ``link_scores``, then popularity."""
        # For a visitor who watched n videos, the k most popular unwatched ones are within the top n + k.
        blocks = visitors.selectExpr(
            "*", f"explode(sequence(1L, breadth + {k}, {_BLOCK_SIZE}L)) AS first"
        )
        ranks = f"explode(sequence(first, least(first + {_BLOCK_SIZE - 1}, breadth + {k}))) AS rank"
        popular = blocks.selectExpr("visitor_id", ranks, "0L AS score")
        seen = look_up(watched, self.ranking, "media_id").withColumn("seen", lit(True))
        candidates = union_by_name([*link_scores, popular, seen])
        totals = aggregate_by_key(
            candidates, ["visitor_id", "rank"], score="sum(score)", seen="count(seen)"
        )
        return top_per_group(
            totals.filter("seen = 0"), ["visitor_id"], [desc("score"), "rank"], k
        )

    def _named(self, top_k: DataFrame) -> DataFrame:
        return look_up(top_k, self.ranking, "rank").select(
            "visitor_id", "place", "media_id"
        )
