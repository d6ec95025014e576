"""An exact Jaccard similarity join on word shingles, using prefix filtering under multiple global orderings.

Two sets that meet the similarity threshold have overlapping prefixes under *any* global ordering of the shingles
(Rong et al., 2013). Three orderings are used. Each puts the shingles unique to one document first. For most documents
these fill the entire prefix, so those documents are pruned immediately. Shared shingles follow, ordered by

1. ascending document frequency, which generates the candidates and keeps boilerplate out of the prefixes,
2. hash, and
3. descending document frequency.

A pair is verified only if its prefixes overlap under all three. Shingles are compared by 64-bit hashes.
"""

from collections.abc import Mapping
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, col, count, expr

from viewmart.functions.barrier import pushdown_barrier
from viewmart.llm.arrays import lengths_to_offsets, run_starts
from viewmart.llm.blocks import BLOCK_BYTES, DocumentBlocks, DocumentFrequencyCounter
from viewmart.llm.runtime import freeing_shuffles
from viewmart.llm.words import Words, gram_hashes
from viewmart.models.graph import symmetrize_edges, connected_components
from viewmart.operators.keyed import aggregate_by_key, look_up, union_by_name
from viewmart.workspace import (
    materialize,
    materialize_with_metrics,
    materialize_with_cleanup,
)

_SHINGLE_SETS_SCHEMA = "doc_id long, n_shingles long, digest binary, shared array<long>"
_ALTERNATE_ORDERINGS = {"by_hash": "sort_array(shared)", "commonest": "reverse(shared)"}
_PIVOT_GROWTH = 64
_PACK_SHINGLES = 1 << 15


def _hash_shingles(block: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted shingle hashes, deduplicated per document, and the row index of each."""
    words = Words(block["text"], lower=True)
    # Pad so that a text with fewer than ``size`` words yields one shingle.
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], size - 1), 0)
    short_doc_starts = words.bounds[:-1][(words.counts > 0) & (words.counts < size)]
    starts = np.concatenate([words.window_starts(size), short_doc_starts])
    rows = words.owners[starts]
    hashes = gram_hashes(padded, size)[starts + rows.astype(np.int64) * (size - 1)]
    sort_indices = np.argsort(hashes, kind="stable")
    distinct_indices = sort_indices[
        run_starts(hashes[sort_indices], rows[sort_indices])
    ]
    return hashes[distinct_indices], rows[distinct_indices]


def _build_shingle_sets(
    block: pa.Table,
    answers: pa.Table,
    census: DocumentFrequencyCounter,
    size: int,
    threshold: Fraction,
) -> Mapping:
    """Return each document's shingle count and, if it can meet the threshold, its shared shingles, rarest first."""
    hashes, rows = _hash_shingles(block, size)
    shared = census.read(answers, hashes)
    set_sizes, shared_counts = (
        np.bincount(indices, minlength=len(block))
        for indices in (rows, rows[shared.found])
    )
    eligible = (set_sizes > 0) & (
        shared_counts * threshold.denominator >= set_sizes * threshold.numerator
    )
    eligible &= block["doc_id"].is_valid().to_numpy()
    eligible &= np.isin(
        np.arange(len(block)), np.unique(block["key"].to_numpy(), return_index=True)[1]
    )

    keep_mask = eligible[rows[shared.found]]
    shared_indices = shared.found[keep_mask]
    ranked = hashes[
        shared_indices[np.lexsort((shared.holders[keep_mask], rows[shared_indices]))]
    ].view(np.int64)
    offsets = lengths_to_offsets(shared_counts * eligible)
    # A set with a unique shingle cannot be an exact duplicate, so it needs no digest.
    digest_spans = zip(
        (eligible & (shared_counts == set_sizes)).tolist(),
        offsets.tolist(),
        offsets[1:].tolist(),
    )
    return {
        "doc_id": block["doc_id"],
        "n_shingles": set_sizes,
        "digest": [
            xxhash.xxh3_128_digest(ranked[start:end]) if needed else None
            for needed, start, end in digest_spans
        ],
        "shared": pa.ListArray.from_arrays(offsets, ranked, mask=pa.array(~eligible)),
    }


class _SimilarityJoin:
    """A self-join over shingle ``sets``, with exact duplicates in ``copies`` and the rest indexed by ``prefixes``."""

    def __init__(
        self, docs: DataFrame, shingle_words: int, threshold: float, block_bytes: int
    ):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "a shingle needs at least one word, and the threshold must be above 0 and at most 1"
            )
        threshold_ratio = Fraction(threshold).limit_denominator(1_000_000)
        self._above, self._below = threshold_ratio.as_integer_ratio()
        blocks = DocumentBlocks(docs.select("doc_id", "text"), block_bytes)
        counter = DocumentFrequencyCounter(blocks.count)
        doc_frequencies = counter.take(
            blocks, partial(_hash_shingles, size=shingle_words)
        )
        build_sets = partial(
            _build_shingle_sets,
            census=counter,
            size=shingle_words,
            threshold=threshold_ratio,
        )
        self.sets = materialize(
            blocks.apply_with(doc_frequencies, build_sets, _SHINGLE_SETS_SCHEMA)
        )

        digests = self.sets.filter("digest IS NOT NULL").select(
            "digest", col("doc_id").alias("target")
        )
        with_canonical_id = look_up(
            digests,
            aggregate_by_key(digests, ["digest"], source="min(target)"),
            "digest",
        )
        self.copies = materialize(with_canonical_id.filter("source <> target"))

        min_overlap = (
            f"(n_shingles * {self._above} + {self._below - 1}) DIV {self._below}"
        )
        self._able = self.sets.filter("shared IS NOT NULL").selectExpr(
            "*", f"int(size(shared) - {min_overlap} + 1) AS prefix_length"
        )
        doc_prefixes = self._able.selectExpr(
            "doc_id",
            "digest",
            "n_shingles",
            "size(shared) AS n_shared",
            "slice(shared, 1, prefix_length) AS prefix",
        )
        duplicates = self.copies.selectExpr("target AS doc_id", "digest")
        self.prefixes = (
            doc_prefixes.join(duplicates, ["doc_id", "digest"], "left_anti")
            .selectExpr(
                "doc_id",
                "n_shingles",
                "n_shared",
                "posexplode(prefix) AS (place, shingle)",
            )
            .selectExpr(
                "shingle",
                "doc_id",
                "n_shingles",
                "n_shared",
                "bigint(n_shared - place) AS rest",
            )
        )

    def candidates(self, postings: DataFrame) -> DataFrame:
        """Pair documents with pivots of another ``class`` on a prefix shingle, then apply the positional filter."""
        columns = ("doc_id", "class", "n_shingles", "rest")
        pivots = postings.filter("pivot").selectExpr(
            "shingle",
            "min(pack) OVER (PARTITION BY doc_id) AS pack",
            *(f"{name} AS pivot_{name}" for name in columns),
        )
        positional_filter = f"least(rest, pivot_rest) * {self._above + self._below} >= (n_shingles + pivot_n_shingles) * {self._above}"
        pairs = look_up(postings.drop("pack"), pivots, "shingle").filter(
            f"class <> pivot_class AND (NOT pivot OR doc_id > pivot_doc_id) AND {positional_filter}"
        )
        return materialize(
            aggregate_by_key(
                pairs, ["doc_id", "pack"], pivots="collect_set(pivot_doc_id)"
            )
        )

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Return the pairs that pass the remaining prefix filters and meet the threshold, with their ``similarity``.

        Similar pivots are batched into a bounded ``pack``, so a set is shuffled once per pack, not once per pair.
        """
        prefixes = ", ".join(
            f"slice({order}, 1, prefix_length) AS {name}"
            for name, order in _ALTERNATE_ORDERINGS.items()
        )
        # Force a sort-merge join: sets are much larger in memory, so their size on disk must not trigger a broadcast.
        sets = self._able.selectExpr(
            "doc_id", f"struct(doc_id, n_shingles, shared, {prefixes}) AS one"
        ).hint("merge")
        pack_pivots = candidates.selectExpr(
            "pack", "explode(pivots) AS doc_id"
        ).distinct()
        with_sets = materialize(
            look_up(union_by_name([candidates, pack_pivots]), sets, "doc_id")
        )
        packs = aggregate_by_key(
            with_sets.filter("pivots IS NULL"), ["pack"], packed="collect_list(one)"
        )
        pairs = look_up(
            with_sets.filter("pivots IS NOT NULL"), packs.hint("merge"), "pack"
        ).selectExpr(
            "one",
            "explode(filter(packed, other -> array_contains(pivots, other.doc_id))) AS other",
        )
        filtered = pairs.filter(
            " AND ".join(
                f"arrays_overlap(one.{name}, other.{name})"
                for name in _ALTERNATE_ORDERINGS
            )
        )
        return (
            filtered.withColumn(
                "overlap",
                pushdown_barrier(F.size(array_intersect("one.shared", "other.shared"))),
            )
            .withColumn("united", expr("one.n_shingles + other.n_shingles - overlap"))
            .filter(f"bigint(overlap) * {self._below} >= united * {self._above}")
            .selectExpr(
                "least(one.doc_id, other.doc_id) AS source",
                "greatest(one.doc_id, other.doc_id) AS target",
                "overlap / united AS similarity",
            )
        )

    def spanning_links(self) -> DataFrame:
        """Return enough edges to preserve the connected components, without comparing all pairs of near-duplicates.

        The documents whose prefix contains a shingle form its posting list. Each pass compares some *pivots* from
        every list with the members not yet connected to them, then removes the pivots from the list. A list is
        resolved once all its members are connected, so no required edge is missed. The first pivot is the member with
        the lowest fraction of unique shingles, which usually connects the whole list; later passes sample increasingly
        many pivots from outside the list's largest component.
        """
        edges = [self.copies.select("source", "target")]
        postings = self.prefixes.withColumn("class", col("doc_id"))
        num_pivots = 1
        while True:
            flagged, metrics = materialize_with_metrics(
                _with_pivots(postings, num_pivots),
                members=count("*"),
                waiting=expr("count_if(outside AND NOT pivot)"),
            )
            if metrics["members"] and num_pivots > 1:
                # Few documents remain after the first pass. Prune the sets so later passes only process those.
                active_ids = materialize(flagged.select("doc_id").distinct())
                self._able = materialize(
                    self._able.join(active_ids, "doc_id", "left_semi")
                )
            if metrics["members"]:
                edges.append(
                    materialize(
                        self.verified(self.candidates(flagged)).drop("similarity")
                    )
                )
            if not metrics["waiting"]:
                return union_by_name(edges)
            remaining = flagged.filter("NOT pivot").select(*self.prefixes.columns)
            postings = look_up(
                remaining, _component_labels(union_by_name(edges[1:])), "doc_id", "left"
            ).selectExpr(*self.prefixes.columns, "coalesce(label, doc_id) AS class")
            num_pivots *= _PIVOT_GROWTH


def _pivot_pack_sql(pivot_count_sql: str) -> str:
    """Build SQL that hash-partitions a posting list's pivots into packs, given an expression for the pivot count."""
    return f"xxhash64(shingle, pmod(xxhash64(doc_id), ceil({pivot_count_sql} * n_shared / {_PACK_SHINGLES}))) AS pack"


def _with_pivots(postings: DataFrame, num_pivots: int) -> DataFrame:
    """Return the rows of unresolved posting lists, flagging about ``num_pivots`` per list as pivots."""
    centrality = "struct(n_shared / n_shingles, doc_id)"
    components = aggregate_by_key(
        postings, ["shingle", "class"], size="count(*)", central=f"max({centrality})"
    )
    shingle_stats = aggregate_by_key(
        components,
        ["shingle"],
        largest="max(struct(size, class)).class",
        outsiders="sum(size) - max(size)",
        central="max(central).doc_id",
    )
    is_sampled = f"class <> largest AND pmod(xxhash64({num_pivots}L, doc_id), ceil(outsiders / {num_pivots})) = 0"
    return look_up(
        postings, shingle_stats.filter("outsiders > 0"), "shingle"
    ).selectExpr(
        *postings.columns,
        "class <> largest AS outside",
        f"{'doc_id = central' if num_pivots == 1 else is_sampled} AS pivot",
        _pivot_pack_sql(f"least(outsiders, {num_pivots})"),
    )


def _component_labels(edges: DataFrame) -> DataFrame:
    """Map each ``doc_id`` in ``edges`` to a representative document id (``label``) for its connected component."""
    nodes = symmetrize_edges(edges).selectExpr("source AS node").distinct()
    return materialize_with_cleanup(
        lambda: connected_components(nodes, edges).withColumnRenamed("node", "doc_id")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    A document's shingle set is its distinct n-grams of ``shingle_words`` words, after lowercasing A-Z and splitting on
    ASCII whitespace; a shorter text is one shingle. Two documents share an edge if the Jaccard similarity of their
    sets is at least ``threshold``. A null or blank text has no shingles and no edges. A row with a null ``doc_id`` has
    no edges and a null component. Rows with the same ``doc_id`` share their edges. Other columns are ignored.
    """

    def build_groups() -> DataFrame:
        join = _SimilarityJoin(docs, shingle_words, threshold, block_bytes)
        labels = _component_labels(join.spanning_links())
        min_ids = look_up(
            labels, aggregate_by_key(labels, ["label"], least="min(doc_id)"), "label"
        )
        return look_up(join.sets, min_ids, "doc_id", "left").selectExpr(
            "doc_id", "n_shingles", "coalesce(least, doc_id) AS component_id"
        )

    with freeing_shuffles(docs.sparkSession):
        return materialize_with_cleanup(build_groups)


def similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the edges behind :func:`near_duplicate_groups`, as ``source`` < ``target`` with their ``similarity``.

    Among documents with identical sets, the smallest id is canonical: it is paired with each duplicate, and only it
    has edges to different sets. Output is quadratic in the size of a near-duplicate group, so prefer the groups when
    they are sufficient.
    """

    def build_pairs() -> DataFrame:
        join = _SimilarityJoin(docs, shingle_words, threshold, block_bytes)
        prefixes = materialize(join.prefixes)
        postings = look_up(
            prefixes,
            aggregate_by_key(prefixes, ["shingle"], listed="count(*)"),
            "shingle",
        ).selectExpr("*", "doc_id AS class", "true AS pivot", _pivot_pack_sql("listed"))
        exact_duplicates = join.copies.selectExpr(
            "source", "target", "1D AS similarity"
        )
        return join.verified(join.candidates(postings)).unionByName(exact_duplicates)

    with freeing_shuffles(docs.sparkSession):
        return materialize_with_cleanup(build_pairs)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return, unchanged, the rows whose ``doc_id`` is null or the minimum of its near-duplicate group."""
    groups = near_duplicate_groups(docs, shingle_words, threshold)
    # Materialize the ids so Spark knows their size and, if it is small, can avoid shuffling the documents again.
    duplicate_ids = materialize(
        groups.filter("doc_id <> component_id").select("doc_id")
    )
    return look_up(docs, duplicate_ids, "doc_id", "left_anti")
