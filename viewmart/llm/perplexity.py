"""Score texts with a stored Kneser-Ney model (see ``ngram_model``).

If the model directory is mounted and the model fits in a machine's page cache, every worker memory-maps the arrays
and scoring needs no shuffle. For a larger or remote model, document blocks shuffle their distinct n-grams to the
tasks that open the corresponding shards. Both strategies produce the same scores.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from viewmart.llm import files
from viewmart.llm.arrays import find_in_sorted, run_starts
from viewmart.llm.blocks import DocumentBlocks
from viewmart.llm.exchange import PACKETS_SCHEMA, BucketShuffle, unpack_packets
from viewmart.llm.hash_arrays import HashArray
from viewmart.llm.ngram_model import (
    GRAM_COUNTS,
    OCCURRENCES,
    NgramModel,
    hash_gram,
    tokenize,
)
from viewmart.llm.runtime import BATCH_BYTES, BatchFn, with_computed_columns

MAX_MAPPED_BYTES = 8 << 30

_SCORES_SCHEMA = "n_tokens long, n_known long, base_score double, score double"

# Maps a table ID and the shards and hashes of the lookup keys to one row of counts per key.
LookupFn = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


def _iter_lookup_keys(
    model: NgramModel, sequence: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each table's ID with the shard and hash of the n-gram ending at each position in the sequence."""
    hashes = hash_gram([sequence])
    yield OCCURRENCES, model.shard_of(hashes), hashes
    ngram = [model.ids(sequence)]
    for size in range(1, model.order + 1):
        hashes = hash_gram(ngram)
        yield size, model.shard_of(hashes, ngram), hashes
        ngram.insert(0, np.roll(ngram[0], 1))


def _score_texts(
    model: NgramModel, texts: pa.Array | pa.ChunkedArray, lookup_fn: LookupFn
) -> dict[str, np.ndarray]:
    sequence, positions, lengths = tokenize(texts, model.order)
    tables = (
        lookup_fn(*lookup_keys) for lookup_keys in _iter_lookup_keys(model, sequence)
    )
    occurrences = next(tables)[positions, 0]

    # Unigrams are interpolated with a uniform distribution over the vocabulary plus one out-of-vocabulary token.
    probabilities = np.full(len(positions), 1 / (model.distinct_tokens + 1))
    contexts = np.array([model.root])
    for table, discounts in zip(tables, map(np.array, model.discounts)):
        counts = table[positions, 0]
        totals = contexts[:, 1]
        backoff_mass = contexts[:, 2:] @ discounts[1:]
        interpolated = (
            counts - discounts[np.minimum(counts, 3)] + backoff_mass * probabilities
        )
        probabilities = np.where(
            totals > 0, interpolated / np.maximum(totals, 1), probabilities
        )
        contexts = table.take(positions - 1, axis=0)

    baseline_probs = (occurrences + 0.5) / (
        model.tokens + 0.5 * (model.distinct_tokens + 1)
    )
    text_offsets = np.cumsum(lengths) - lengths
    return {
        "n_tokens": lengths,
        "n_known": np.add.reduceat(occurrences > 0, text_offsets, dtype=np.int64),
        "base_score": np.add.reduceat(np.log10(baseline_probs), text_offsets),
        "score": np.add.reduceat(np.log10(probabilities), text_offsets),
    }


def _deduplicate_keys(
    shards: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shards and hashes of the distinct keys, and the index of each input key among them."""
    encoded = pa.array(hashes).dictionary_encode()
    inverse_indices = encoded.indices.to_numpy()
    key_shards = np.empty(len(encoded.dictionary), np.uint64)
    key_shards[inverse_indices] = shards
    return key_shards, encoded.dictionary.to_numpy(), inverse_indices


def _score_with_mmap(docs: DataFrame, shared: Broadcast) -> DataFrame:
    def init_task() -> BatchFn:
        model = shared.value
        open_shard = cache(
            lambda table_id, shard: HashArray.open(model.file(table_id, shard))
        )

        def lookup_counts(
            table_id: int, shards: np.ndarray, hashes: np.ndarray
        ) -> np.ndarray:
            shards, hashes, inverse_indices = _deduplicate_keys(shards, hashes)
            order = np.argsort(
                shards.astype(np.min_scalar_type(model.shards)), kind="stable"
            )
            groups = np.split(order, run_starts(shards[order])[1:])
            counts = np.concatenate(
                [
                    open_shard(table_id, int(shards[idx[0]])).look_up(hashes[idx])
                    for idx in groups
                ]
            )
            positions = np.empty_like(order)
            positions[order] = np.arange(len(order))
            return counts.take(positions[inverse_indices], axis=0)

        return lambda texts: list(_score_texts(model, texts, lookup_counts).values())

    return with_computed_columns(
        docs, col("text").cast("string"), init_task, _SCORES_SCHEMA
    )


def _score_with_shuffle(docs: DataFrame, shared: Broadcast) -> DataFrame:
    blocks = DocumentBlocks(docs, BATCH_BYTES)
    to_shards = BucketShuffle((shared.value.order + 1) * shared.value.shards)
    to_blocks = BucketShuffle(blocks.count)

    def build_requests(block: pa.Table) -> pa.Table:
        model, packets = shared.value, []
        for table_id, *lookup_keys in _iter_lookup_keys(
            model, tokenize(block["text"], model.order)[0]
        ):
            shards, hashes, _ = _deduplicate_keys(*lookup_keys)
            block_ids = np.full(len(hashes), block["block"][0].as_py())
            packets.append(
                to_shards.send(table_id * model.shards + shards, [hashes, block_ids])
            )
        return pa.Table.from_batches(packets)

    def process_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        current_shard = None
        hash_array = None
        for batch in batches:
            buckets = batch["bucket"].to_numpy()
            bucket_starts = run_starts(buckets).tolist()
            for start, end in zip(
                bucket_starts, chain(bucket_starts[1:], [len(buckets)])
            ):
                table_id, shard = divmod(int(buckets[start]), model.shards)
                if current_shard != (table_id, shard):
                    current_shard = (table_id, shard)
                    hash_array = HashArray.open(model.file(table_id, shard))
                hashes, block_ids = unpack_packets(batch["parcel"][start:end])
                counts = hash_array.look_up(hashes)
                found = np.flatnonzero(counts.any(axis=1))
                padded = np.pad(
                    counts[found], ((0, 0), (0, GRAM_COUNTS - counts.shape[1]))
                )
                yield to_blocks.send(
                    block_ids[found],
                    [hashes[found], np.full(len(found), table_id), *padded.T],
                )

    def score_block(block: pa.Table, responses: pa.Table) -> Mapping:
        response_hashes, table_ids, *counts = unpack_packets(
            responses["parcel"], 2 + GRAM_COUNTS
        )

        def lookup_counts(
            table_id: int, _shards: np.ndarray, hashes: np.ndarray
        ) -> np.ndarray:
            table_rows = np.flatnonzero(table_ids == table_id)
            table_rows = table_rows[np.argsort(response_hashes[table_rows])]
            found, positions = find_in_sorted(response_hashes[table_rows], hashes)
            rows = np.zeros((len(hashes), GRAM_COUNTS), np.int64)
            rows[found] = np.stack(
                [column[table_rows[positions]] for column in counts], axis=1
            )
            return rows

        return _score_texts(shared.value, block["text"], lookup_counts)

    # Rebalancing spreads one shard's lookups over several tasks when the corpus is much larger than the model.
    requests_df = to_shards.delivered(
        blocks.apply(build_requests, PACKETS_SCHEMA)
    ).hint("rebalance", "bucket")
    responses_df = requests_df.sortWithinPartitions("bucket").mapInArrow(
        process_requests, PACKETS_SCHEMA
    )
    return blocks.annotate(
        to_blocks.delivered(responses_df), score_block, _SCORES_SCHEMA
    )


def score(
    docs: DataFrame, model: NgramModel, max_mapped_bytes: int = MAX_MAPPED_BYTES
) -> DataFrame:
    """Score each full ``text`` in ``docs``, which must also have a ``doc_id``. Adds or replaces these columns:

    ``n_tokens``    the number of words plus the end-of-text token
    ``n_known``     the number of those tokens seen in training
    ``score``       the log10 probability of the text under the model
    ``perplexity``  ``10 ** (-score / n_tokens)``
    ``base_score``  the log10 probability under a unigram baseline with add-0.5 smoothing

    Rows are scored independently, regardless of ID. A null or empty text consists of only the end-of-text token.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    can_mmap = files.is_mounted(model.folder) and model.size_bytes <= max_mapped_bytes
    scored_df = (
        _score_with_mmap(docs, shared)
        if can_mmap
        else _score_with_shuffle(docs, shared)
    )
    return scored_df.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))
