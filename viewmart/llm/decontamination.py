"""Detect benchmark contamination in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The k-gram with the minimum hash in each window of words is selected as a fingerprint. A window shared by a document
and a benchmark item yields the same fingerprint in both, so joining on fingerprints finds every shared window. Each
candidate match is then extended word by word in both directions to determine the exact overlap.

Each fingerprint includes a few words of context, so full documents are never shuffled.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    inline,
    struct,
    xxhash64,
)

from viewmart.functions.barrier import pushdown_barrier
from viewmart.llm.arrays import lengths_to_offsets, concat_ranges, run_starts
from viewmart.llm.runtime import with_computed_columns
from viewmart.llm.words import (
    NOT_ALPHANUMERIC,
    Words,
    gram_hashes,
    mix,
    sliding_window_argmin,
)
from viewmart.operators.keyed import aggregate_by_key, look_up
from viewmart.workspace import materialize, materialize_with_metrics

_GRAM_WORDS = 8
_FINGERPRINT_FIELDS = "fingerprint: long, length: int, place: long, before: array<binary>, onward: array<binary>"
_WINNOWED_SCHEMA = f"n_words long, prints array<struct<{_FINGERPRINT_FIELDS}>>"
_ROW_KEY = ["doc_id", "text_hash"]

# The benchmark fingerprint bitmap is capped at 32 MiB. A denser bitmap only passes more false positives to the join.
_BITS_PER_PRINT, _MAX_BITS = 4096, 1 << 28


def _winnow(
    hashes: np.ndarray, window_starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprint positions and values for the windows of ``length`` words at ``window_starts``."""
    ngram_size = min(length, _GRAM_WORDS)
    ngrams = gram_hashes(hashes, ngram_size)
    positions = sliding_window_argmin(ngrams, length - ngram_size + 1)[window_starts]
    positions = positions[run_starts(positions)]
    return positions, mix(ngrams[positions] + np.uint64(length))


def _fingerprints_with_context(
    words: Words, groups: Iterator[tuple[int, np.ndarray, np.ndarray]]
) -> tuple[np.ndarray, pa.Array]:
    """Return each text's word count and fingerprints, with enough context to cover each fingerprint's windows."""
    empty_group = (0, np.zeros(0, np.int64), np.zeros(0, np.uint64))
    parts = [
        (np.full(len(positions), length, np.int32), positions, values)
        for length, positions, values in (empty_group, *groups)
    ]
    lengths, positions, values = map(np.concatenate, zip(*parts))
    order = np.argsort(positions, kind="stable")
    lengths, positions, values = lengths[order], positions[order], values[order]

    row_indices = np.searchsorted(words.bounds, positions, "right") - 1
    word_values = words.values()

    def extract_context(starts: np.ndarray, counts: np.ndarray, step: int) -> pa.Array:
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts),
            word_values.take(concat_ranges(starts, counts, step)).cast(pa.binary()),
        )

    word_offsets = positions - words.bounds[row_indices]
    left_context = extract_context(
        positions - 1, np.clip(lengths - _GRAM_WORDS, 0, word_offsets), -1
    )
    right_context = extract_context(
        positions, np.minimum(lengths, words.counts[row_indices] - word_offsets), 1
    )
    columns = [
        values.view(np.int64),
        lengths,
        word_offsets,
        left_context,
        right_context,
    ]
    fingerprints = pa.StructArray.from_arrays(
        columns, ["fingerprint", "length", "place", "before", "onward"]
    )
    return words.counts, pa.ListArray.from_arrays(
        np.searchsorted(positions, words.bounds), fingerprints
    )


def _item_fingerprints(benchmark: DataFrame, window: int) -> DataFrame:
    def fingerprint_batch(texts: pa.Array) -> Sequence:
        words = Words(texts, NOT_ALPHANUMERIC, lower=True)
        hashes = words.hashes()
        window_lengths = np.minimum(words.counts, window)[words.owners]

        def iter_fingerprints() -> Iterator[tuple]:
            for length in np.unique(window_lengths).tolist():
                window_starts = words.window_starts(length)
                yield length, *_winnow(
                    hashes,
                    window_starts[window_lengths[window_starts] == length],
                    length,
                )

        return _fingerprints_with_context(words, iter_fingerprints())

    items = benchmark.selectExpr("item_id", "string(text) AS text")
    fingerprints = with_computed_columns(
        items, col("text"), lambda: fingerprint_batch, _WINNOWED_SCHEMA
    )
    return fingerprints.select("item_id", inline("prints")).drop("place").distinct()


def _build_bitmap(fingerprints: DataFrame, num_fingerprints: int) -> np.ndarray:
    """Build a bitmap with one bit set per fingerprint, indexed by the fingerprint's low bits."""
    num_bits = min(
        _MAX_BITS, 1 << ((num_fingerprints + 1) * _BITS_PER_PRINT).bit_length()
    )
    positions = fingerprints.selectExpr(
        f"shiftright(fingerprint & {num_bits - 1}, 6) AS cell",
        "int(fingerprint & 63) AS bit",
    )
    nonzero_cells = aggregate_by_key(
        positions, ["cell"], content="bit_or(shiftleft(1L, bit))"
    ).toArrow()
    cells = np.zeros(num_bits // 64, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["content"].to_numpy()
    return cells.view(np.uint64)


def _document_fingerprints(
    docs: DataFrame, window_lengths: Sequence[int], bitmap: np.ndarray
) -> DataFrame:
    bitmap_broadcast = docs.sparkSession.sparkContext.broadcast(bitmap)

    def init_task() -> Callable[[pa.Array], Sequence]:
        cells = bitmap_broadcast.value

        def fingerprint_batch(texts: pa.Array) -> Sequence:
            words = Words(texts, NOT_ALPHANUMERIC, lower=True)
            hashes = words.hashes()

            def iter_fingerprints() -> Iterator[tuple]:
                for length in window_lengths:
                    positions, values = _winnow(
                        hashes, words.window_starts(length), length
                    )
                    candidates = np.flatnonzero(
                        cells[values >> 6 & len(cells) - 1] >> (values & 63) & 1
                    )
                    yield length, positions[candidates], values[candidates]

            return _fingerprints_with_context(words, iter_fingerprints())

        return fingerprint_batch

    keyed_docs = docs.selectExpr(
        "doc_id", "string(text) AS text", "xxhash64(text) AS text_hash"
    )
    return with_computed_columns(
        keyed_docs, col("text"), init_task, _WINNOWED_SCHEMA
    ).drop("text")


def _match_length_sql(context_col: str) -> str:
    """Build SQL that counts the consecutive words matching between document and item on one side of a fingerprint."""
    word_matches_sql = f"zip_with({context_col}, item_{context_col}, (ours, theirs) -> ours <=> theirs)"
    return f"array_position(array_append({word_matches_sql}, false), false) - 1"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Find the words in each row of ``docs`` that overlap a ``benchmark`` item (``item_id``, ``text``).

    Words are runs of digits, case-insensitive ASCII letters and non-ASCII characters. A window is ``window``
    consecutive words of an item, or the whole item if it is shorter. Every word in a matching window is a hit.

    Returns ``doc_id``, ``n_words``, ``n_hit``, the sorted ``hit_words`` (zero-based positions) and ``items``, and
    ``contaminated``: true if there is a hit and hits cover at least ``min_percent`` of the words. Null and empty texts
    have no words. Each document row is evaluated on its own text, even if its id is null or duplicated. Benchmark rows
    with the same id count as one item; items with a null id produce hits but are not listed. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    item_fingerprints, metrics = materialize_with_metrics(
        _item_fingerprints(benchmark, window),
        prints=count("*"),
        lengths=collect_set("length"),
    )
    doc_fingerprints = materialize(
        _document_fingerprints(
            docs,
            sorted(metrics["lengths"]),
            _build_bitmap(item_fingerprints, metrics["prints"]),
        )
    )

    item_lookup = item_fingerprints.withColumnsRenamed(
        {"before": "item_before", "onward": "item_onward"}
    )
    match_span = expr(
        f"struct(place - ({_match_length_sql('before')}) AS start, place + {_match_length_sql('onward')} AS end)"
    )
    spans = (
        look_up(
            doc_fingerprints.select(*_ROW_KEY, inline("prints")),
            item_lookup,
            ["fingerprint", "length"],
        )
        .withColumn("span", pushdown_barrier(match_span))
        .filter("span.end - span.start >= length")
    )
    positions_sql = "flatten(transform(collect_set(span), span -> sequence(span.start, span.end - 1)))"
    hits = aggregate_by_key(
        spans,
        _ROW_KEY,
        hit_words=f"sort_array(array_distinct({positions_sql}))",
        items="sort_array(collect_set(item_id))",
    )
    return (
        look_up(doc_fingerprints.drop("prints"), hits, _ROW_KEY, "left")
        .withColumns({name: coalesce(name, array()) for name in ("hit_words", "items")})
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(hit_words)) AS n_hit",
            "hit_words",
            "items",
        )
        .withColumn(
            "contaminated",
            expr(f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by :func:`find_contamination`, leaving the other rows unchanged."""
    row_key = struct("doc_id", xxhash64("text").alias("text_hash"))
    results = find_contamination(
        docs.select(row_key.alias("doc_id"), "text"), benchmark, window, min_percent
    )
    contaminated = materialize(results.filter("contaminated").select("doc_id.*"))
    join_condition = docs["doc_id"].eqNullSafe(contaminated["doc_id"]) & (
        xxhash64(docs["text"]) == contaminated["text_hash"]
    )
    return docs.join(contaminated, join_condition, "left_anti")
