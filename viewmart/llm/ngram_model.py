"""Train an interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) in Spark.

Text is tokenized by lowercasing A-Z, splitting on ASCII whitespace and appending an end token. Start tokens pad the
context of the first words. Nothing is pruned.

A model is a folder of sorted hash arrays, organized into tables that are each partitioned into bounded-size shards:

table 0  the frequency of each token
table n  for each n-gram, its *count* (the raw count at the highest order, otherwise the number of distinct preceding
         tokens); and, as a context, the *total* of its extensions' counts and how many of those are 1, 2, and 3 or more

Probabilities are computed from these counts at scoring time. Each table is therefore a simple aggregation of the next
higher order: no join is needed, and each task pre-aggregates frequent n-grams before the shuffle.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from viewmart.llm import files
from viewmart.llm.arrays import lengths_to_offsets, concat_ranges, run_starts
from viewmart.llm.blocks import estimate_text_bytes
from viewmart.llm.exchange import PACKETS_SCHEMA, BucketShuffle, unpack_packets
from viewmart.llm.hash_arrays import HashArray, read_summary
from viewmart.llm.runtime import freeing_shuffles, prepare_session, slice_by_bytes
from viewmart.llm.words import Words, combine, mix
from viewmart.sources.filesystem import Folder
from viewmart.workspace import new_scratch_path

SHARD_BYTES = 6 << 20
OCCURRENCES = 0
START, END = 0, 1
GRAM_COUNTS = 5

# Maximum number of frequent words. They are broadcast and identified by vocabulary index instead of by hash.
_MAX_FREQUENT = 1 << 23
_WORD_BIT = np.uint64(1 << 63)
_ANCHORS_PER_SHARD = 4
_FALLBACK_DISCOUNTS = [0.0, 0.5, 1.0, 1.5]
_COMBINE_RECORDS = 1 << 20
_METADATA_FILE = "model.arrow"


@dataclass(frozen=True)
class NgramModel:
    """The location and summary statistics of a stored model.

    ``discounts`` holds, for each order starting at 1, the discounts for counts of 0, 1, 2, and 3 or more. ``root`` is
    the table row for the empty context. ``frequent`` lists the most frequent words, and ``spreads`` the number of
    shards that each word's n-grams are salted across.
    """

    folder: str
    order: int
    shards: int
    tokens: int = 0
    distinct_tokens: int = 0
    size_bytes: int = 0
    discounts: Sequence[Sequence[float]] = ()
    root: Sequence[int] = ()
    frequent: np.ndarray = field(
        default_factory=partial(np.zeros, 0, np.uint64), repr=False
    )
    spreads: np.ndarray = field(
        default_factory=partial(np.zeros, 0, np.uint64), repr=False
    )

    @cached_property
    def _numbering(self) -> tuple[pd.Index, np.ndarray]:
        return pd.Index(self.frequent), np.append(self.spreads, np.uint64(1))

    def file(self, table: int, shard: int) -> str:
        return f"{self.folder}/table-{table}-{shard:08d}.arrow"

    def ids(self, tokens: np.ndarray) -> np.ndarray:
        """Encode frequent tokens as small ids to reduce shuffle size. Other tokens keep their hashes."""
        indices = self._numbering[0].get_indexer(tokens)
        return np.where(indices < 0, tokens, indices.view(np.uint64))

    def shard_of(
        self, hashes: np.ndarray, gram: Sequence[np.ndarray] = ()
    ) -> np.ndarray:
        """Return the shard for each entry in ``hashes``. ``gram`` holds the entries' token id columns.

        N-grams are partitioned by their second-to-last word, so those with the same context or suffix are colocated
        and can be pre-aggregated before the next shuffle. Frequent words are salted across shards to limit skew.
        """
        if len(gram) < 2:
            return hashes % self.shards
        salt_counts = self._numbering[1]
        return (
            mix(gram[-2])
            + hashes % salt_counts[np.minimum(gram[-2], len(salt_counts) - 1)]
        ) % self.shards

    def save(self) -> None:
        metadata = asdict(self)
        arrays = {name: metadata.pop(name) for name in ("frequent", "spreads")}
        batch = pa.record_batch(arrays, metadata={"figures": json.dumps(metadata)})
        with files.create(f"{self.folder}/{_METADATA_FILE}") as output, pa.ipc.new_file(
            output, batch.schema
        ) as writer:
            writer.write_batch(batch)


def load(spark: SparkSession, folder: str) -> NgramModel:
    """Load the model that a completed :func:`train` run saved in ``folder``."""
    root = Folder(spark, folder).uri()
    with files.open_mapped(f"{root}/{_METADATA_FILE}") as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    arrays = {name: batch[name].to_numpy().copy() for name in batch.schema.names}
    return NgramModel(
        **json.loads(batch.schema.metadata[b"figures"]) | arrays | {"folder": root}
    )


def tokenize(
    texts: pa.Array | pa.ChunkedArray, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a flat sequence of word hashes and start/end tokens, the non-start positions, and their count per text."""
    words = Words(texts, lower=True)
    offsets = lengths_to_offsets(words.counts + order)
    sequence = np.full(offsets[-1], START, np.uint64)
    sequence[concat_ranges(offsets[:-1] + order - 1, words.counts)] = (
        words.hashes() | _WORD_BIT
    )
    sequence[offsets[1:] - 1] = END
    return (
        sequence,
        concat_ranges(offsets[:-1] + order - 1, words.counts + 1),
        words.counts + 1,
    )


def hash_gram(gram: Sequence[np.ndarray]) -> np.ndarray:
    """Hash each n-gram from its token id columns."""
    hashes = mix(gram[0])
    for ids in gram[1:]:
        combine(hashes, ids)
        hashes = mix(hashes)
    return hashes


def _sum_by_key(
    records: Sequence[np.ndarray], size: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Group by the first ``size`` columns and sum the rest. Return the key hashes and records, sorted by hash."""
    hashes = hash_gram(records[:size])
    sort_indices = np.argsort(hashes)
    group_starts = run_starts(hashes[sort_indices])
    first_rows = sort_indices[group_starts]
    sums = [
        np.add.reduceat(counts[sort_indices], group_starts, dtype=np.uint64)
        for counts in records[size:]
    ]
    return hashes[first_rows], [*(ids[first_rows] for ids in records[:size]), *sums]


def _aggregate_packets(
    batches: Iterator[pa.Array], size: int, width: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Apply :func:`_sum_by_key` to a shard's packets incrementally, so duplicate keys do not accumulate in memory."""

    def flush_buffer() -> tuple[np.ndarray, list[np.ndarray]]:
        records = [
            np.concatenate([chunk.pop(0) for chunk in buffer])
            for _ in range(size + width)
        ]
        buffer.clear()
        return _sum_by_key(records, size)

    buffer = [unpack_packets([], size + width)]
    pending_rows = 0
    for packets in batches:
        buffer.append(unpack_packets(packets, size + width))
        pending_rows += len(buffer[-1][0])
        if pending_rows > _COMBINE_RECORDS:
            buffer.append(flush_buffer()[1])
            pending_rows = 0
    return flush_buffer()


def _text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    return (
        batch["text"][row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    )


def _count_tokens(texts: DataFrame, model: NgramModel, min_frequent: int) -> NgramModel:
    """Write table 0 (token frequencies) and return the model with its frequent words and their salt counts."""
    shuffle = BucketShuffle(model.shards)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _text_batches(batches):
            tokens = np.sort(tokenize(batch, 1)[0])
            starts = run_starts(tokens)
            distinct = tokens[starts]
            yield shuffle.send(
                model.shard_of(hash_gram([distinct])),
                [distinct, np.diff(starts, append=len(tokens))],
            )

    def write_shard(
        shard: int, batches: Iterator[pa.Array]
    ) -> Iterator[pa.RecordBatch]:
        hashes, (tokens, counts) = _aggregate_packets(batches, 1, 1)
        HashArray.build(hashes, counts[None], exact=True).save(
            model.file(OCCURRENCES, shard), _summarize_counts(counts)
        )
        keep_mask = (counts >= min_frequent) | (tokens == END)
        yield pa.record_batch(
            {
                "token": tokens[keep_mask].view(np.int64),
                "count": counts[keep_mask].view(np.int64),
            }
        )

    token_counts = shuffle.reduce(
        texts.mapInArrow(count_partition, PACKETS_SCHEMA),
        write_shard,
        "token long, count long",
    ).toArrow()
    tokens, counts = (
        column.to_numpy().view(np.uint64) for column in token_counts.columns
    )
    word_indices = np.flatnonzero(tokens != END)
    num_docs = counts[tokens == END].sum()
    word_indices = word_indices[
        np.lexsort((tokens[word_indices], ~counts[word_indices]))
    ]
    counts = np.concatenate([[num_docs, num_docs], counts[word_indices]])
    tokens_per_salt = 1 + int(counts.sum()) // (model.shards * _ANCHORS_PER_SHARD)
    frequent = np.concatenate([np.array([START, END], np.uint64), tokens[word_indices]])
    return replace(
        model,
        frequent=frequent,
        spreads=np.minimum(1 + counts // tokens_per_salt, model.shards),
    )


def _summarize_counts(counts: np.ndarray) -> list[int]:
    """Return the sum of the counts, followed by the counts of counts for 1, 2, 3, 4, and 5 or more."""
    return [
        int(counts.sum()),
        *np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:].tolist(),
    ]


def _pack_counts(
    model: NgramModel,
    gram: Sequence[np.ndarray],
    counts: dict[int, np.ndarray],
    width: int,
) -> pa.RecordBatch:
    """Sum ``counts`` per n-gram into shuffle packets. Its keys are column indices in a table of ``width`` columns."""
    hashes, records = _sum_by_key([*gram, *counts.values()], len(gram))
    gram, sums = records[: len(gram)], dict(zip(counts, records[len(gram) :]))
    zeros = np.zeros(len(hashes), np.uint64)
    columns = [*gram, *(sums.get(column, zeros) for column in range(width))]
    return BucketShuffle(model.shards).send(model.shard_of(hashes, gram), columns)


def _emit_highest_order_counts(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    model = shared.value
    for batch in _text_batches(batches):
        sequence, positions, _ = tokenize(batch, model.order)
        ids = model.ids(sequence)
        gram = [ids[positions - lag] for lag in reversed(range(model.order))]
        yield _pack_counts(model, gram, {0: np.ones(len(positions), bool)}, 1)


def _store_table(
    shard: int, batches: Iterator[pa.Array], shared: Broadcast, size: int
) -> Iterator[pa.RecordBatch]:
    """Write one shard of a table and emit its partial counts for the next lower order."""
    model = shared.value
    hashes, records = _aggregate_packets(
        batches, size, 1 if size == model.order else GRAM_COUNTS
    )
    HashArray.build(hashes, np.stack(records[size:])).save(
        model.file(size, shard), _summarize_counts(records[size])
    )
    if size > 1:
        is_observed = records[size] > 0
        *gram, counts = (column[is_observed] for column in records[: size + 1])
        del hashes, records
        yield _pack_counts(
            model, gram[1:], {0: np.ones(len(counts), bool)}, GRAM_COUNTS
        )
        yield _pack_counts(
            model,
            gram[:-1],
            {1: counts, 2: counts == 1, 3: counts == 2, 4: counts > 2},
            GRAM_COUNTS,
        )


def _estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """Estimate Chen and Goodman's discounts from counts of counts, using defaults for a small or degenerate corpus."""
    if min(n1, n2, n3) == 0:
        return _FALLBACK_DISCOUNTS
    scale = n1 / (n1 + 2 * n2)
    counts_of_counts = (0, n1, n2, n3, n4)
    estimates = [
        count
        - (count + 1) * scale * counts_of_counts[count + 1] / counts_of_counts[count]
        for count in (1, 2, 3)
    ]
    return [0.0, *estimates] if min(estimates) > 0 else _FALLBACK_DISCOUNTS


def _with_statistics(spark: SparkSession, model: NgramModel) -> NgramModel:
    """Return the model with statistics aggregated from all its shard summaries."""
    layout = NgramModel(model.folder, model.order, model.shards)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tables, shards = range(layout.order + 1), batch["id"].to_pylist()
            sums = np.sum(
                [
                    [read_summary(layout.file(table, shard)) for table in tables]
                    for shard in shards
                ],
                axis=0,
            )
            yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    shards = spark.range(model.shards, numPartitions=1 + model.shards // 256)
    cells = (
        shards.mapInArrow(summarize, "cell long, value long")
        .groupBy("cell")
        .sum("value")
        .collect()
    )
    stats = np.reshape([value for _, value in sorted(cells)], (model.order + 1, -1))
    sizes = stats[:, 0].tolist()
    totals = stats[:, 1].tolist()
    counts_of_counts = stats[:, 2:].tolist()
    return replace(
        model,
        tokens=totals[OCCURRENCES],
        distinct_tokens=sum(counts_of_counts[OCCURRENCES]),
        size_bytes=sum(sizes),
        discounts=[_estimate_discounts(*counts[:4]) for counts in counts_of_counts[1:]],
        root=[0, totals[1], *counts_of_counts[1][:2], sum(counts_of_counts[1][2:])],
    )


def train(
    docs: DataFrame,
    order: int = 3,
    folder: str | None = None,
    shard_bytes: int = SHARD_BYTES,
) -> NgramModel:
    """Train a model on the ``text`` column of ``docs`` and save it to an empty ``folder`` (a scratch path by default).

    Each table gets one shard per ``shard_bytes`` of text. All rows are counted, including duplicates; a null or empty
    text yields only an end token. Empty input produces an empty vocabulary. Other columns are ignored.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = prepare_session(docs.sparkSession)
    texts = docs.selectExpr("string(text) AS text")
    target = Folder(spark, folder or new_scratch_path(spark, "model"))
    if target.has_data():
        raise FileExistsError(f"{target.path} is not empty")
    target.create()

    text_bytes = estimate_text_bytes(texts)
    model = NgramModel(target.uri(), order, shards=1 + text_bytes // shard_bytes)
    with freeing_shuffles(spark):
        model = _count_tokens(
            texts, model, min_frequent=2 + text_bytes // 2 // _MAX_FREQUENT
        )
        broadcast_model = spark.sparkContext.broadcast(model)
        packets = texts.mapInArrow(
            partial(_emit_highest_order_counts, shared=broadcast_model), PACKETS_SCHEMA
        )
        for length in range(order, 0, -1):
            packets = BucketShuffle(model.shards).reduce(
                packets,
                partial(_store_table, shared=broadcast_model, size=length),
                PACKETS_SCHEMA,
            )
        packets.count()
    model = _with_statistics(spark, model)
    model.save()
    return model
