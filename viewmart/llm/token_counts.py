"""Count BPE tokens without materialising them: a piece's token count is its symbol count minus its merge count."""

from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from viewmart.llm.arrays import lengths_to_offsets
from viewmart.llm.runtime import BatchFn, with_computed_columns
from viewmart.llm.vocabulary import (
    BoundedCache,
    Vocabulary,
    BatchWordCache,
    broadcast_tokenizer,
)


def count_piece(vocabulary: Vocabulary, piece: str) -> int:
    """Return the number of tokens in one piece.

    Symbols are stored in a linked list, and adjacent pairs in a min-heap ordered by rank, then position. Each merge
    unlinks the right symbol and pushes the two new pairs; stale pairs are skipped when popped.
    """
    get_rank = vocabulary.ranks.get
    merged_ids = vocabulary.merged
    size = len(piece)
    # The trailing None is a sentinel that acts as the neighbour of both the last and the first symbol.
    symbols = [
        *map(vocabulary.inner_ids.get, piece[:-1]),
        vocabulary.final_ids[piece[-1]],
        None,
    ]
    prev_links = list(range(-1, size))
    next_links = list(range(1, size + 1))
    heap = [
        (rank, left)
        for left, rank in enumerate(map(get_rank, pairwise(symbols)))
        if rank is not None
    ]
    heapify(heap)
    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_links[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        num_merges += 1
        symbol = symbols[left] = merged_ids[rank]
        symbols[right] = None
        prev_idx = prev_links[left]
        next_idx = next_links[right]
        next_links[left], prev_links[next_idx] = next_idx, left
        if (rank := get_rank((symbols[prev_idx], symbol))) is not None:
            heappush(heap, (rank, prev_idx))
        if (rank := get_rank((symbol, symbols[next_idx]))) is not None:
            heappush(heap, (rank, left))
    return size - num_merges


@lru_cache(maxsize=1)
def _get_token_counter(content: str) -> BatchFn:
    """Return a token counter, cached per worker so that tasks reuse the word cache built by earlier tasks."""
    vocabulary = Vocabulary(content)
    piece_cache = BoundedCache(partial(count_piece, vocabulary))

    def count_chunk(chunk: str) -> int:
        return sum(
            [
                piece_cache[piece] if isinstance(piece, str) else 1
                for piece in vocabulary.pieces(chunk)
            ]
        )

    chunk_cache = BatchWordCache(count_chunk, pa.int64())

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        chunks = vocabulary.chunks(texts)
        counts = chunk_cache.results(chunks.distinct).to_numpy()
        return [np.diff(lengths_to_offsets(counts[chunks.uses])[chunks.bounds])]

    return count_batch


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``n_tokens``, the token count of each full ``text``, using the tokenizer file at ``tokenizer_path``.

    No BOS or EOS tokens are added, and a special token's string within a text counts as one token. Null and empty
    texts have zero tokens. Rows are counted independently, and an existing ``n_tokens`` column is replaced.
    """
    content = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    return with_computed_columns(
        docs,
        make_valid_utf8("text"),
        lambda: _get_token_counter(content.value),
        "n_tokens long",
    )
