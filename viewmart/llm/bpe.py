"""Byte-pair encoding (BPE) and decoding. The encoder uses dynamic programming over prefixes.

A token sequence is the encoding of its text if and only if every adjacent pair is *compatible*: encoding the pair's
concatenated text returns the same two tokens (Berglund and van der Merwe, 2023). Each prefix of a piece therefore has
exactly one possible last token. An Aho-Corasick automaton lists the tokens that are suffixes of the prefix, and the
encoder picks the one compatible with the last token of the preceding text. Backtracking from the end yields the token
ids in linear time.
"""

from array import array
from collections.abc import Callable, Sequence
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from viewmart.llm.arrays import lengths_to_offsets
from viewmart.llm.runtime import BatchFn, with_computed_columns
from viewmart.llm.vocabulary import (
    BoundedCache,
    Vocabulary,
    BatchWordCache,
    char_to_byte_map,
    broadcast_tokenizer,
)

_ID_BYTES = 4
_NO_MERGE_RANK = 1 << 62

# Code point offset added to a word's last byte, so the automaton treats it as a distinct character.
_FINAL_SHIFT = 0x200


class Codec:
    """BPE encoder and decoder built from the content of a tokenizer file."""

    def __init__(self, content: str):
        self.vocabulary = vocabulary = Vocabulary(content)
        self._final_shift = _FINAL_SHIFT if vocabulary.word_end else 0
        patterns = {token_id: char for char, token_id in vocabulary.inner_ids.items()}
        patterns |= {
            token_id: chr(ord(char) + self._final_shift)
            for char, token_id in vocabulary.final_ids.items()
        }
        # Map each token to the (rank, left, right) of the merge that produces it. Tokens that are unreachable
        # because an earlier merge always takes precedence are omitted.
        self._origins = dict.fromkeys(patterns, (-1, None, None))
        for (left, right), rank in sorted(
            vocabulary.ranks.items(), key=lambda merge: merge[1]
        ):
            if (
                left in patterns
                and right in patterns
                and self._stay_apart(left, right, rank)
            ):
                patterns[vocabulary.merged[rank]] = patterns[left] + patterns[right]
                self._origins[vocabulary.merged[rank]] = (rank, left, right)
        self._suffixes = ahocorasick.Automaton()
        for token_id, pattern in patterns.items():
            self._suffixes.add_word(pattern, (token_id, len(pattern)))
        self._suffixes.make_automaton()

    def _stay_apart(
        self, left: int, right: int, rank_limit: int = _NO_MERGE_RANK
    ) -> bool:
        """Return whether two tokens can be built without a merge ranked below ``rank_limit`` crossing their boundary.

        Undoes their merges in reverse order. At each step, the pair at the boundary must not take precedence over the
        merge that consumed one of its tokens.
        """
        get_rank = self.vocabulary.ranks.get
        token_merges = self._origins
        while get_rank((left, right), _NO_MERGE_RANK) >= rank_limit:
            left_rank, _, left_tail = token_merges[left]
            right_rank, right_head, _ = token_merges[right]
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank >= 0:
                # Merges of equal rank apply from left to right.
                right, rank_limit = right_head, right_rank + 1
            else:
                return True
        return False

    def encoder(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that encodes texts as packed 32-bit token ids, caching results per word."""
        is_compatible = BoundedCache(
            lambda pair: self._stay_apart(*pair), max_entries=40_000
        )

        def encode_piece(piece: str) -> bytes:
            last_tokens = [None] * len(piece)
            for end, match in self._suffixes.iter(
                piece[:-1] + chr(ord(piece[-1]) + self._final_shift)
            ):
                if last_tokens[end] is None:
                    token, length = match
                    if (
                        length > end
                        or is_compatible[last_tokens[end - length][0], token]
                    ):
                        last_tokens[end] = match
            ids, end = array("I"), len(piece) - 1
            while end >= 0:
                token, length = last_tokens[end]
                ids.append(token)
                end -= length
            ids.reverse()
            return ids.tobytes()

        piece_cache = BoundedCache(encode_piece)
        special_tokens = {
            token_id: array("I", [token_id]).tobytes()
            for token_id in self.vocabulary.special_ids.values()
        }

        def encode_chunk(chunk: str) -> bytes:
            return b"".join(
                [
                    special_tokens.get(piece) or piece_cache[piece]
                    for piece in self.vocabulary.pieces(chunk)
                ]
            )

        chunk_cache = BatchWordCache(encode_chunk, pa.binary())

        def encode_texts(texts: pa.Array) -> pa.Array:
            chunks = self.vocabulary.chunks(texts)
            encoded = chunk_cache.results(chunks.distinct)
            return pc.binary_join(
                pa.ListArray.from_arrays(chunks.bounds, encoded.take(chunks.uses)), b""
            )

        return encode_texts

    def decoder(self, readable: bool = False) -> Callable[[pa.ListArray], pa.Array]:
        """Return a function that decodes lists of token ids to bytes."""
        vocabulary = self.vocabulary
        if vocabulary.decoder not in (None, "ByteLevel"):
            raise ValueError(f"the decoder {vocabulary.decoder} is not supported")
        as_bytes = readable or vocabulary.decoder is not None
        char_to_byte = char_to_byte_map().get

        def decode_token(token: str | None) -> bytes | None:
            if token is None or not as_bytes or token in vocabulary.special_ids:
                return token and token.encode()
            stem = token.removesuffix(vocabulary.word_end) if readable else token
            return bytes(map(char_to_byte, stem)) + (b" " if stem != token else b"")

        token_bytes = pa.array(
            [
                decode_token(vocabulary.tokens.get(n))
                for n in range(max(vocabulary.tokens) + 2)
            ],
            pa.binary(),
        )
        in_vocabulary = token_bytes.is_valid().to_numpy(zero_copy_only=False)

        def decode_ids(id_lists: pa.ListArray) -> pa.Array:
            ids = np.clip(
                id_lists.flatten().fill_null(-1).to_numpy(), -1, len(token_bytes) - 1
            )
            offsets = lengths_to_offsets(
                pc.list_value_length(id_lists).fill_null(0).to_numpy()
            )
            if not (is_valid := in_vocabulary[ids]).all():
                ids = ids[is_valid]
                offsets = lengths_to_offsets(is_valid)[offsets]
            return pc.binary_join(
                pa.ListArray.from_arrays(offsets, token_bytes.take(ids)),
                b"" if as_bytes else b" ",
            )

        return decode_ids


@lru_cache(maxsize=1)
def _get_codec(content: str) -> Codec:
    return Codec(content)


@lru_cache(maxsize=1)
def _get_encoder(content: str) -> Callable[[pa.Array], pa.Array]:
    """Return this worker's cached encoder, so tasks reuse the word cache of earlier tasks."""
    return _get_codec(content).encoder()


def _unpack_token_ids(packed: pa.Array) -> pa.ListArray:
    offsets = lengths_to_offsets(pc.binary_length(packed).to_numpy()) // _ID_BYTES
    return pa.ListArray.from_arrays(
        offsets, np.frombuffer(b"".join(packed.to_pylist()), np.int32)
    )


def _cast_decoded_to_string(df: DataFrame) -> DataFrame:
    return df.withColumn("decoded", make_valid_utf8(col("decoded").cast("string")))


def encode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenize each row's full ``text`` with the ``tokenizer`` file and add the token ids as ``ids``.

    No start or end tokens are added, and special token strings in the text are encoded as those tokens. Null and empty
    texts produce an empty list. Rows are encoded independently, and an existing ``ids`` column is replaced.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer)

    def init_task() -> BatchFn:
        encode_texts = _get_encoder(tokenizer_broadcast.value)
        return lambda texts: [_unpack_token_ids(encode_texts(texts))]

    return with_computed_columns(
        docs, make_valid_utf8("text"), init_task, "ids array<int>"
    )


def decode(
    df: DataFrame, tokenizer: str | None = None, readable: bool = False
) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, and add or replace the ``decoded`` column.

    Uses the decoder specified in the tokenizer file. If there is none, the raw vocabulary tokens are joined with
    spaces; ``readable`` decodes them to bytes instead, with a space after each word. Null and unknown ids are skipped,
    a null list produces an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """
    tokenizer_broadcast = broadcast_tokenizer(df.sparkSession, tokenizer)

    def init_task() -> BatchFn:
        decode_ids = _get_codec(tokenizer_broadcast.value).decoder(readable)
        return lambda id_lists: [decode_ids(id_lists)]

    return _cast_decoded_to_string(
        with_computed_columns(
            df, col("ids").try_cast("array<int>"), init_task, "decoded binary"
        )
    )


def round_trip(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one pass, to audit how a tokenizer changes a corpus.

    Adds ``decoded`` and ``packed_ids``: the ids in the training file format, little-endian unsigned 32-bit integers.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer)

    def init_task() -> BatchFn:
        encode_texts = _get_encoder(tokenizer_broadcast.value)
        decode_ids = _get_codec(tokenizer_broadcast.value).decoder()

        def round_trip_batch(texts: pa.Array) -> Sequence:
            packed = encode_texts(texts)
            return packed, decode_ids(_unpack_token_ids(packed))

        return round_trip_batch

    return _cast_decoded_to_string(
        with_computed_columns(
            docs,
            make_valid_utf8("text"),
            init_task,
            "packed_ids binary, decoded binary",
        )
    )
