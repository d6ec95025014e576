"""Remove passages duplicated from earlier documents, using one FM-index per shard.

Querying every shard's index with every document would be quadratic, so text is sharded by content to co-locate
identical word windows:

1. A window's *anchor* is its minimizer, the smallest hash among its shorter n-grams. Identical windows share an
   anchor, so a window whose anchor appears in no other document is unique and is not sent to a shard.
2. One occurrence of each anchor is its *canonical location*, which determines the shard. A copied passage's anchors
   have nearby canonical locations, so it is shuffled as one chunk; the more copies there are, the shorter the chunks.
3. An anchor that occurs in too many documents for one shard is a *hot key*. Each block first deduplicates its hot-key
   passages locally, then shuffles only the windows that are new within the block, partitioned by window hash.

Hashes are used only for partitioning. Each shard indexes the actual words of its passages and queries the index with
those passages, so the result is exact.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from viewmart.llm.arrays import lengths_to_offsets, concat_ranges, run_starts
from viewmart.llm.blocks import BLOCK_BYTES, DocumentBlocks, DocumentFrequencyCounter
from viewmart.llm.fm_index import FmIndex
from viewmart.llm.words import Words, gram_hashes, mix, sliding_window_argmin

_PASSAGES_SCHEMA = (
    "shard long, key long, doc_id long, start long, end long, text binary"
)
_REPEATS_SCHEMA = "bucket long, key long, start long, end long"
_ADDED_COLUMNS_SCHEMA = (
    "n_words long, n_removed long, removed array<struct<start: long, end: long>>"
)

# A location encodes a document segment of 2 ** 10 words and an offset within it. Chunks have at least 2 ** 4 windows.
_LONGEST_PIECE_BITS, _SHORTEST_PIECE_BITS = 10, 4
_BYTES_PER_ROUTED_WORD = 16
_HOT_KEY_MARKER = -1
_MAX_DOC_ID = np.iinfo(np.int64).max


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any interval."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def _find_runs(
    positions: np.ndarray, *labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive ``positions`` with equal ``labels``."""
    run_offsets = run_starts(positions - np.arange(len(positions)), *labels)
    return run_offsets, np.diff(run_offsets, append=len(positions))


def _merge_intervals(
    words: Words, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent word intervals within each text."""
    covered = np.flatnonzero(_coverage_mask(starts, ends, len(words)))
    run_offsets, lengths = _find_runs(covered, words.owners[covered])
    return covered[run_offsets], covered[run_offsets] + lengths


def _extract_passages(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    spans = zip(words.starts[starts].tolist(), words.ends[ends - 1].tolist())
    return pa.array([words.data[start:end] for start, end in spans], pa.binary())


@dataclass(frozen=True)
class _DuplicateSpanSearch:
    """Steps of the duplicate search, each run on one block or shard. The shard count equals the block count."""

    window: int
    shards: int
    route_words: int

    def _anchors(
        self, words: Words
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return window starts, plus the length, anchor position and anchor hash of each run sharing an anchor."""
        size = min(self.window, (self.window + 3) // 2)
        hashes = gram_hashes(words.hashes(), size)
        windows = words.window_starts(self.window)
        positions = sliding_window_argmin(hashes, self.window - size + 1)[windows]
        offsets = run_starts(positions)
        return (
            windows,
            np.diff(offsets, append=len(windows)),
            positions[offsets],
            mix(hashes[positions[offsets]]),
        )

    def offer_homes(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each anchor's hash, row and encoded location. Its smallest location in the corpus is canonical."""
        words = Words(block["text"])
        _, _, positions, hashes = self._anchors(words)
        rows = words.owners[positions]
        segments, offsets = np.divmod(
            (positions - words.bounds[rows]).view(np.uint64), 1 << _LONGEST_PIECE_BITS
        )
        segment_hashes = (
            mix(block["key"].to_numpy().view(np.uint64)[rows] + segments) >> 34
        )
        return hashes, rows, segment_hashes << _LONGEST_PIECE_BITS | offsets

    def _routes(
        self, words: Words, responses: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and shard of the passages covering all windows with a shared anchor."""
        windows, counts, _, hashes = self._anchors(words)
        doc_freqs = DocumentFrequencyCounter(self.shards).read(
            responses, hashes, labels=1
        )
        chunk_bits = np.clip(
            np.log2(self.route_words / doc_freqs.holders), 0, _LONGEST_PIECE_BITS
        ).astype(np.uint64)
        shards = (mix(doc_freqs.labels[0] >> chunk_bits) % self.shards).astype(np.int64)
        shards[chunk_bits < _SHORTEST_PIECE_BITS] = _HOT_KEY_MARKER
        windows = windows[
            concat_ranges(
                lengths_to_offsets(counts)[doc_freqs.found], counts[doc_freqs.found]
            )
        ]
        shards = np.repeat(shards, counts[doc_freqs.found])
        run_offsets, lengths = _find_runs(windows, shards, words.owners[windows])
        return (
            windows[run_offsets],
            windows[run_offsets] + lengths + self.window - 1,
            shards[run_offsets],
        )

    def _matches(
        self, passages: pa.Array, doc_ids: np.ndarray
    ) -> tuple[Words, np.ndarray, np.ndarray]:
        """Return the passages' words and the spans of at least ``window`` words also found under a smaller ID."""
        words = Words(passages)
        symbols = words.values().dictionary_encode().indices.to_numpy()
        doc_ranks = np.unique(doc_ids, return_inverse=True)[1]
        # Deduplicate identical passages, indexing only the earliest.
        passage_codes = passages.dictionary_encode().indices.to_numpy()
        order = np.lexsort((doc_ranks, passage_codes))
        unique_rows = order[run_starts(passage_codes[order])]
        lengths = words.counts[unique_rows]
        index = FmIndex(
            symbols[concat_ranges(words.bounds[unique_rows], lengths)],
            lengths,
            doc_ranks[unique_rows],
        )
        return words, *index.earlier_matches(
            symbols, words.counts, doc_ranks, self.window
        )

    def send_passages(self, block: pa.Table, responses: pa.Table) -> Mapping:
        """Return a block's passages with their target shards. A null ``text`` marks a confirmed duplicate."""
        words = Words(block["text"])
        doc_ids = block["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()
        starts, ends, shards = self._routes(words, responses)
        is_hot_key = shards == _HOT_KEY_MARKER

        hot_starts = starts[is_hot_key]
        hot_ends = ends[is_hot_key]
        hot_words, match_starts, match_ends = self._matches(
            _extract_passages(words, hot_starts, hot_ends),
            doc_ids[words.owners[hot_starts]],
        )
        block_positions = concat_ranges(hot_starts, hot_ends - hot_starts)
        windows = hot_words.window_starts(self.window)
        unmatched = windows[
            ~_coverage_mask(match_starts, match_ends - self.window + 1, len(hot_words))[
                windows
            ]
        ]
        unmatched_shards = (
            gram_hashes(hot_words.hashes(), self.window)[unmatched] % self.shards
        ).astype(np.int64)
        dup_starts, dup_ends = _merge_intervals(
            words, block_positions[match_starts], block_positions[match_ends - 1] + 1
        )

        starts = np.concatenate([starts[~is_hot_key], block_positions[unmatched]])
        ends = np.concatenate(
            [ends[~is_hot_key], block_positions[unmatched] + self.window]
        )
        texts = pa.concat_arrays(
            [
                _extract_passages(words, starts, ends),
                pa.nulls(len(dup_starts), pa.binary()),
            ]
        )
        starts = np.concatenate([starts, dup_starts])
        ends = np.concatenate([ends, dup_ends])
        rows = words.owners[starts]
        local_shard = np.full(len(dup_starts), block["block"][0].as_py())
        return {
            "shard": np.concatenate(
                [shards[~is_hot_key], unmatched_shards, local_shard]
            ),
            "key": block["key"].to_numpy()[rows],
            "doc_id": doc_ids[rows],
            "start": starts - words.bounds[rows],
            "end": ends - words.bounds[rows],
            "text": texts,
        }

    def search_shard(self, passages: pa.Table) -> pa.Table:
        """Return the duplicate spans in a shard's passages, bucketed by their document's block."""
        confirmed = passages.filter(passages["text"].is_null())
        candidates = passages.drop_null()
        words, *intervals = self._matches(
            candidates["text"].combine_chunks(), candidates["doc_id"].to_numpy()
        )
        starts, ends = _merge_intervals(words, *intervals)
        rows = words.owners[starts]
        offsets = candidates["start"].to_numpy()[rows] - words.bounds[rows]
        matches = {
            "key": candidates["key"].to_numpy()[rows],
            "start": starts + offsets,
            "end": ends + offsets,
        }
        repeats = {
            name: np.concatenate([values, confirmed[name].to_numpy()])
            for name, values in matches.items()
        }
        return pa.table({"bucket": repeats["key"] % self.shards, **repeats})


def _remove_spans(block: pa.Table, repeats: pa.Table) -> Mapping:
    """Remove the duplicate spans from a block's texts."""
    words, keys, repeats = (
        Words(block["text"]),
        block["key"].to_numpy(),
        repeats.sort_by("key"),
    )
    left, right = (
        np.searchsorted(repeats["key"].to_numpy(), keys, side)
        for side in ("left", "right")
    )
    indices = concat_ranges(left, right - left)
    offsets = np.repeat(words.bounds[:-1], right - left)
    starts, ends = _merge_intervals(
        words,
        *(offsets + repeats[name].to_numpy()[indices] for name in ("start", "end")),
    )
    rows = words.owners[starts]

    # A removed span extends to the next retained word or the end of its text.
    text_ends = words.text_starts[1:] - 1
    byte_starts = words.starts[starts].tolist()
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], text_ends[rows]
    ).tolist()
    span_offsets = np.searchsorted(rows, np.arange(len(keys) + 1))
    texts = block["text"].cast(pa.binary()).to_pylist()
    for row in np.flatnonzero(np.diff(span_offsets)).tolist():
        row_spans = slice(span_offsets[row], span_offsets[row + 1])
        retained = zip(
            [words.text_starts[row], *byte_ends[row_spans]],
            [*byte_starts[row_spans], text_ends[row]],
        )
        texts[row] = b"".join(words.data[start:end] for start, end in retained)

    spans = pa.StructArray.from_arrays(
        [starts - words.bounds[rows], ends - words.bounds[rows]], ["start", "end"]
    )
    return {
        "text": pa.array(texts, pa.binary()).view(pa.string()),
        "n_words": words.counts,
        "n_removed": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
        "removed": pa.ListArray.from_arrays(span_offsets, spans),
    }


def remove_duplicate_spans(
    docs: DataFrame, window: int = 13, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove from ``text`` every span of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the original input, so the
    first occurrence is always kept, as are repeats within a single document. Each removed word's trailing whitespace
    is removed with it; the rest of the text is unchanged.

    Returns every row with its updated ``text`` plus ``n_words``, ``n_removed`` and ``removed`` (zero-based, half-open
    word index ranges), replacing any columns with those names. Null and empty texts are unchanged. Rows with the same
    ``doc_id`` are not deduplicated against each other, and a null ``doc_id`` sorts last.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    blocks = DocumentBlocks(docs, block_bytes)
    search = _DuplicateSpanSearch(
        window, blocks.count, max(1, block_bytes // _BYTES_PER_ROUTED_WORD)
    )
    canonical_locations = DocumentFrequencyCounter(blocks.count).take(
        blocks, search.offer_homes
    )
    passages = blocks.apply_with(
        canonical_locations, search.send_passages, _PASSAGES_SCHEMA
    )
    repeats = passages.groupBy("shard").applyInArrow(
        lambda shard: search.search_shard(shard), _REPEATS_SCHEMA
    )
    return blocks.annotate(repeats, _remove_spans, _ADDED_COLUMNS_SCHEMA)
