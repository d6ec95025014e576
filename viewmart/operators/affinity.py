"""Audience overlap between videos.

A self-join on visitor is quadratic in the catalogue size once a single hot visitor, such as a kiosk, has watched most
of it. Both operators are exact and avoid this with prefix filtering (Bayardo, Ma and Srikant, 2007): two videos that
share at least ``n`` visitors still share one after any ``n - 1`` are excluded. The visitors with the highest
``breadth`` (number of videos watched) can therefore be skipped during *candidate generation* and counted afterwards
for the few candidate pairs.

Overlaps are counted with bitmasks. Each visitor is assigned a bit position (``seat``) in descending order of breadth,
so hot visitors share a 64-bit word and one ``bit_count`` covers them all. The first word is also joined to each video
during candidate generation, which prunes most pairs linked only by hot visitors before they are shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from viewmart.operators.keyed import (
    aggregate_by_key,
    look_up,
    top_per_group,
    union_by_name,
)
from viewmart.session import run_concurrently
from viewmart.workspace import materialize, materialize_with_metrics

HEAD_SIZE = 64
SIMILARITY_THRESHOLD = 0.1

_PAIR = ["media_id", "other_media_id"]
_BLOCK_SIZE = 1000
_SLACK = 1e-9
_BIT = "shiftleft(1L, int(seat % 64))"


def _audience_memberships(events: DataFrame) -> DataFrame:
    """Return one row per video and visitor, with the visitor's ``breadth`` and, if that exceeds 1, their ``seat``."""
    interactions = materialize(
        events.select("media_id", "visitor_key").dropna().distinct()
    )
    breadths = aggregate_by_key(
        interactions, ["visitor_key"], breadth="count(*)"
    ).filter("breadth > 1")
    indexed = breadths.orderBy(desc("breadth"), "visitor_key").withColumn(
        "seat", monotonically_increasing_id()
    )
    return materialize(
        look_up(interactions, materialize(indexed), "visitor_key", "left").fillna(
            {"breadth": 1}
        )
    )


def _build_bitmasks(members: DataFrame, counted: str = "true") -> DataFrame:
    """Build two masks per video and ``word``: the full audience (``bits``) and the members matching ``counted``."""
    indexed = members.filter("seat IS NOT NULL").withColumn("word", expr("seat DIV 64"))
    mask_exprs = {
        "bits": f"bit_or({_BIT})",
        "counted": f"bit_or(if({counted}, {_BIT}, 0))",
    }
    return materialize(aggregate_by_key(indexed, ["media_id", "word"], **mask_exprs))


def _summarize_bitmasks(masks: DataFrame) -> DataFrame:
    """Return each video's number of ``words``, first word (``broadest``) and bit count of the rest (``beyond``)."""
    return aggregate_by_key(
        masks,
        ["media_id"],
        words="count(*)",
        broadest="bit_or(if(word = 0, bits, 0))",
        beyond="sum(if(word = 0, 0, bit_count(bits)))",
    )


def _overlap_upper_bound() -> Column:
    """Return an upper bound on the number of visitors two videos share, based on their bitmask summaries."""
    return expr("bit_count(broadest & other_broadest) + least(beyond, other_beyond)")


def _with_other_prefix(per_media: DataFrame) -> DataFrame:
    return per_media.toDF(*(f"other_{name}" for name in per_media.columns))


def _join_pair_attributes(pairs: DataFrame, per_media: DataFrame) -> DataFrame:
    """Join ``per_media`` to both videos of each pair, prefixing the second video's columns with ``other_``."""
    return look_up(
        look_up(pairs, per_media, "media_id"),
        _with_other_prefix(per_media),
        "other_media_id",
    )


def _jaccard(shared: Column) -> Column:
    return try_divide(shared, col("size") + col("other_size") - shared)


def _breadth_tiers(members: DataFrame) -> DataFrame:
    """Return, per video and breadth, the audience ``size`` and the count of visitors with ``at_least`` that breadth."""
    media_window = Window.partitionBy("media_id")
    return (
        members.groupBy("media_id", "breadth")
        .count()
        .select(
            "media_id",
            "breadth",
            F.sum("count")
            .over(media_window.orderBy(desc("breadth")))
            .alias("at_least"),
            F.sum("count").over(media_window).alias("size"),
        )
    )


def _max_search_breadth(min_overlap: Column) -> Column:
    """Aggregate a video's tiers to the maximum breadth to search for pairs sharing ``min_overlap`` visitors."""
    return F.max(when(col("at_least") >= min_overlap - _SLACK, col("breadth")))


def _candidate_pairs(
    probe_df: DataFrame, index_df: DataFrame, condition: Column
) -> DataFrame:
    """Return the pairs of different videos that share a visitor and satisfy ``condition``, once per such visitor.

    In ``condition``, the columns of ``index_df`` are prefixed with ``other_``. Hot visitors are salted into blocks.
    """
    num_blocks = ceil(col("breadth") / _BLOCK_SIZE)
    left = probe_df.withColumn("block", pmod(xxhash64("media_id"), num_blocks))
    right = _with_other_prefix(
        index_df.withColumn("block", explode(sequence(lit(0), num_blocks - 1)))
    )
    join_condition = expr(
        "visitor_key = other_visitor_key AND block = other_block AND media_id <> other_media_id"
    )
    return left.join(right, join_condition & condition)


def _count_shared_visitors(pairs: DataFrame, masks: DataFrame) -> DataFrame:
    """Count, per pair and word, the first video's visitors that are in the other video's ``counted`` mask.

    ``pairs`` must include both videos' number of ``words``; the video with fewer words drives the join.
    """
    oriented = pairs.selectExpr(
        *_PAIR,
        "if(words <= other_words, media_id, other_media_id) AS smaller",
        "if(words <= other_words, other_media_id, media_id) AS larger",
    )
    smaller, larger = (
        masks.toDF(side, "word", f"{side}_bits", f"{side}_counted")
        for side in ("smaller", "larger")
    )
    intersection = "if(smaller = media_id, smaller_bits & larger_counted, larger_bits & smaller_counted)"
    joined = look_up(oriented.join(smaller, "smaller"), larger, ["larger", "word"])
    return joined.selectExpr(*_PAIR, f"bigint(bit_count({intersection})) AS shared")


def find_similar_audiences(
    events: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return every pair of videos whose audiences have a Jaccard ``similarity`` of at least ``threshold``."""
    members = _audience_memberships(events)
    masks = _build_bitmasks(members)
    size = col("size")
    # A similar pair's overlap is at least the threshold fraction of the larger audience, and nearly twice that
    # fraction of the smaller.
    limits = materialize(
        _breadth_tiers(members)
        .groupBy("media_id", "size")
        .agg(
            _max_search_breadth(size * threshold).alias("as_larger"),
            _max_search_breadth(size * (2 * threshold / (1 + threshold))).alias(
                "as_smaller"
            ),
        )
        .join(_summarize_bitmasks(masks), "media_id")
    )
    with_limits = look_up(members.filter(col("breadth") > 1), limits, "media_id")
    probe_df, index_df = (
        with_limits.filter(col("breadth") <= col(limit))
        for limit in ("as_smaller", "as_larger")
    )
    is_ordered = (size < col("other_size")) | (
        (size == col("other_size")) & expr("media_id < other_media_id")
    )
    matches = _candidate_pairs(
        probe_df, index_df, is_ordered & (_jaccard(_overlap_upper_bound()) >= threshold)
    )
    suffix_bound = greatest(
        size * (2 * threshold / (1 + threshold)), col("other_size") * threshold
    )
    max_overlap = least(col("count") + ceil(suffix_bound - _SLACK) - 1, size)
    candidates = matches.groupBy(
        *_PAIR, "size", "other_size", "words", "other_words"
    ).count()
    shared = aggregate_by_key(
        _count_shared_visitors(
            candidates.filter(_jaccard(max_overlap) >= threshold), masks
        ),
        _PAIR,
        shared="sum(shared)",
    )
    return (
        _join_pair_attributes(shared, limits.select("media_id", "size"))
        .select(
            least(*_PAIR).alias("media_a"),
            greatest(*_PAIR).alias("media_b"),
            _jaccard(col("shared")).alias("similarity"),
        )
        .filter(col("similarity") >= threshold)
    )


def top_co_viewed(
    events: DataFrame, k: int = 5, head_size: int = HEAD_SIZE
) -> DataFrame:
    """Return, for each video, the ``k`` other videos that share the most visitors with it. No visitor is excluded.

    A visitor's *head* is their ``head_size`` videos with the lowest IDs, which for most visitors is all they watched;
    the rest is their *tail*. Each of a visitor's videos is paired with the head only, which is linear in the input.
    Exact tail counts are then added, both for pairs that could still reach the top ``k`` and for pairs that occur only
    in tails. ``head_size`` shifts work between these steps and never changes the result.
    """
    if head_size <= k:
        raise ValueError("head_size must exceed k")
    members = _audience_memberships(events)
    heads = materialize(
        top_per_group(
            members.filter(col("breadth") > 1), ["visitor_key"], ["media_id"], head_size
        )
        .groupBy("visitor_key")
        .agg(
            collect_list("media_id").alias("head"), F.max("media_id").alias("head_end")
        )
    )
    head_pairs = (
        look_up(members, heads, "visitor_key")
        .select("media_id", explode("head").alias("other_media_id"))
        .filter(col("media_id") != col("other_media_id"))
        .groupBy(*_PAIR)
        .agg(count("*").alias("shared"))
    )
    with_tails = look_up(
        members.filter(col("breadth") > head_size), heads.drop("head"), "visitor_key"
    )
    head_counts, (hot_members, metrics) = run_concurrently(
        events.sparkSession,
        lambda: materialize(head_pairs),
        lambda: materialize_with_metrics(with_tails, rows=count("*")),
    )
    exact_counts = (
        _add_tail_counts(head_counts, hot_members, k)
        if metrics["rows"]
        else head_counts
    )
    sizes = members.groupBy("media_id").agg(count("*").alias("size"))
    return _join_pair_attributes(_leaders(exact_counts, k), sizes).select(
        "media_id",
        "place",
        "other_media_id",
        "shared",
        _jaccard(col("shared")).alias("jaccard"),
    )


def _leaders(pairs: DataFrame, k: int) -> DataFrame:
    return top_per_group(pairs, ["media_id"], [desc("shared"), "other_media_id"], k)


def _add_tail_counts(counted: DataFrame, hot_members: DataFrame, k: int) -> DataFrame:
    """Return exact ``shared`` counts for a superset of every video's top ``k`` pairs.

    ``counted`` holds the counts within heads, and ``hot_members`` the memberships of visitors who have a tail.
    """
    in_tail = "media_id > head_end"
    masks = _build_bitmasks(hot_members, counted=in_tail)
    summaries = materialize(_summarize_bitmasks(masks))
    tail_bounds = summaries.selectExpr(
        "media_id", "bit_count(broadest) + beyond AS broad"
    )

    def with_exact_counts(pairs: DataFrame) -> DataFrame:
        tail_counts = _count_shared_visitors(
            _join_pair_attributes(pairs, summaries), masks
        )
        return (
            union_by_name([pairs, tail_counts])
            .groupBy(*_PAIR)
            .agg(F.sum("shared").alias("shared"))
        )

    # Tails can only increase counts, so prune pairs whose upper bound is below the k-th count.
    kth_counts = (
        _leaders(counted, k)
        .filter(col("place") == k)
        .select("media_id", col("shared").alias("floor"))
    )
    candidates = (
        look_up(
            counted,
            kth_counts.join(tail_bounds, "media_id", "left"),
            "media_id",
            "left",
        )
        .fillna(0)
        .filter(col("shared") + col("broad") >= col("floor"))
    )
    top_k = materialize(
        _leaders(with_exact_counts(materialize(candidates.select(*counted.columns))), k)
    )

    # A video not paired yet has an ID past the end of some head. It must beat the k-th count, or tie and sort first.
    min_head_ends = hot_members.groupBy("media_id").agg(
        F.min("head_end").alias("head_end")
    )
    min_overlap = col("shared") + (col("other_media_id") <= col("head_end")).cast("int")
    limits = (
        _breadth_tiers(hot_members)
        .join(
            top_k.filter(col("place") == k).join(min_head_ends, "media_id"), "media_id"
        )
        .groupBy("media_id")
        .agg(
            _max_search_breadth(min_overlap).alias("limit"),
            F.min(min_overlap).alias("needed"),
        )
        .join(summaries, "media_id")
    )
    probe_df, metrics = materialize_with_metrics(
        look_up(hot_members, limits, "media_id").filter(col("breadth") <= col("limit")),
        rows=count("*"),
    )
    if not metrics["rows"]:
        return top_k.drop("place")
    index_df = look_up(hot_members.filter(in_tail), summaries, "media_id")
    tail_pairs = (
        _candidate_pairs(probe_df, index_df, _overlap_upper_bound() >= col("needed"))
        .select(*_PAIR)
        .distinct()
    )
    return top_k.drop("place").unionByName(
        with_exact_counts(materialize(tail_pairs.join(counted, _PAIR, "left_anti")))
    )
