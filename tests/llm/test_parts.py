"""Tests for the utilities shared by the operators."""

import random
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, split_words
from viewmart.llm.exchange import PACKETS_SCHEMA, BucketShuffle, unpack_packets
from viewmart.llm.hash_arrays import HashArray, read_summary
from viewmart.llm.runtime import prepare_session, slice_by_bytes
from viewmart.llm.words import Words, mix, sliding_window_argmin


def test_words_are_split_on_ascii_whitespace_only():
    words = Words(pa.array(["skipped", *EDGE_CASE_TEXTS])[1:], lower=True)
    decoded_words = [word.decode() for word in words.values().to_pylist()]
    actual = [
        decoded_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ]
    assert actual == [split_words(text, lower=True) for text in EDGE_CASE_TEXTS]


def test_word_hashes_are_consistent_and_collision_free():
    words = [
        "a" * pos + char + "a" * (size - pos)
        for size in range(45)
        for pos in range(size + 1)
        for char in "ab\0"
    ]
    hashes = Words(pa.array([" ".join(words)])).hashes().tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_sliding_window_argmin_returns_first_index_on_ties():
    hashes = mix(np.random.default_rng(1).integers(0, 5, 200).astype(np.uint64))
    assert sliding_window_argmin(hashes, 6).tolist() == [
        start + hashes[start : start + 6].argmin() for start in range(200)
    ]


def test_slice_by_bytes_covers_input_without_splitting_values():
    texts = pa.array(["a" * 10, None, "b" * 500, "", "c" * 60, "d" * 60])
    chunks = [texts[row_slice].to_pylist() for row_slice in slice_by_bytes(texts, 100)]
    assert len(chunks) > 2 and list(chain.from_iterable(chunks)) == texts.to_pylist()


@pytest.mark.parametrize("fan_out", [3, 2048])
def test_shuffle_routes_every_record_to_its_bucket(spark, fan_out):
    rng = random.Random(2)
    shuffle = BucketShuffle(20, fan_out)
    values = [0, 1, 2**24 - 2, 2**24 - 1, 2**24, -1, -(2**63)]
    records = [
        (rng.randrange(19), rng.choice(values), rng.getrandbits(rng.randrange(63)))
        for _ in range(3000)
    ]

    def pack_batches(batches):
        for batch in batches:
            yield shuffle.send(
                batch[0].to_numpy(), [batch[1].to_numpy(), batch[2].to_numpy()]
            )

    def unpack_bucket(bucket, batches):
        first, second = (
            column.view(np.int64)
            for column in unpack_packets(chain.from_iterable(batches), 2)
        )
        yield pa.record_batch(
            {"bucket": np.full(len(first), bucket), "first": first, "second": second}
        )

    schema = "bucket long, first long, second long"
    packets_df = (
        prepare_session(spark)
        .createDataFrame(records, schema)
        .mapInArrow(pack_batches, PACKETS_SCHEMA)
    )
    assert Counter(
        map(tuple, shuffle.reduce(packets_df, unpack_bucket, schema).collect())
    ) == Counter(records)


@pytest.mark.parametrize("exact", [False, True])
@pytest.mark.parametrize("size", [0, 1, 7, 70_000])
def test_hash_array_lookup_matches_only_stored_keys(tmp_path, size, exact):
    hashes = np.sort(mix(np.arange(size, dtype=np.uint64)))
    values = np.stack([hashes % 300 + 1, hashes % 7])
    uri = (tmp_path / "array").as_uri()
    HashArray.build(hashes, values, exact).save(uri, [4, 2])
    array = HashArray.open(uri)
    assert not array.remainders.flags.owndata and read_summary(uri)[1:] == [4, 2]
    assert (array.look_up(hashes) == values.T).all()
    assert not array.look_up(mix(np.arange(size, size + 5000, dtype=np.uint64))).any()
