"""Test token counting, encoding and decoding against the ``tokenizers`` reference implementation."""

import json
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_with_conflicting_columns,
)
from viewmart.llm import bpe
from viewmart.llm.token_counts import count_piece, count_tokens
from viewmart.llm.vocabulary import BoundedCache, Vocabulary, BatchWordCache

FRAGMENTS = [
    *"aaaeeinst  \n\t\r'!.-_09",
    *[
        "'s",
        "'LL",
        "the",
        "ing",
        "haha",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|end",
    ],
    *[
        "é",
        "é",
        "́",
        "ß",
        "İ",
        "Σ",
        "漢",
        "😀",
        "½",
        " ",
        " ",
        "　",
        "\x85",
        "\x1c",
        "\x00",
        "—",
    ],
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    mixed_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(60))) for _ in range(1500)
    ]
    unicode_texts = [
        "".join(chr(rng.randrange(rng.choice([0x250, 0xD800]))) for _ in range(30))
        for _ in range(300)
    ]
    repeated_texts = [
        pattern * count
        for pattern in ("a", "!", "ab", "ha", " ", "0")
        for count in range(1, 40)
    ]
    return list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *mixed_texts,
                *unicode_texts,
                *repeated_texts,
                "".join(rng.choices("etaoin", k=100_000)),
            ]
        )
    )


def test_counts_ids_and_decoded_text_match_reference(spark, tokenizer, rows):
    reference = Tokenizer.from_file(tokenizer)
    docs = spark.createDataFrame(rows, DOCS_SCHEMA).coalesce(2)
    stepwise = collect_by_id(
        bpe.decode(bpe.encode(count_tokens(docs, tokenizer), tokenizer), tokenizer)
    )
    round_tripped = collect_by_id(bpe.round_trip(docs, tokenizer))
    for doc_id, text in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        assert stepwise[doc_id] == (doc_id, text, len(ids), ids, decoded)
        assert round_tripped[doc_id] == (
            doc_id,
            text,
            b"".join(token_id.to_bytes(4, "little") for token_id in ids),
            decoded,
        )


def test_bpe_merges_match_reference_for_single_and_concatenated_tokens(tokenizer):
    reference = Tokenizer.from_file(tokenizer)
    codec = bpe.Codec(Path(tokenizer).read_text())
    stems = [
        token.removesuffix("</w>").lstrip("Ġ")
        for token in sorted(reference.get_vocab())
    ]
    stems = [stem for stem in stems if stem.isascii() and stem.isalpha()]
    rng = random.Random(8)
    words = stems + ["".join(rng.choices(stems, k=3)) for _ in range(10_000)]
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(words, add_special_tokens=False)
    ]
    assert [
        memoryview(ids).cast("I").tolist()
        for ids in codec.encoder()(pa.array(words)).to_pylist()
    ] == expected
    assert [
        count_piece(codec.vocabulary, *codec.vocabulary.pieces(word)) for word in words
    ] == list(map(len, expected))


def test_latin_and_cyrillic_pre_tokenization_matches_reference(tokenizer):
    reference = Tokenizer.from_file(tokenizer)
    vocabulary = Vocabulary(Path(tokenizer).read_text())
    normalize = reference.normalizer.normalize_str if reference.normalizer else str
    rng = random.Random(9)
    characters = [*map(chr, range(0x250)), *map(chr, range(0x400, 0x460))]
    words = [
        template.format(char)
        for char in characters
        for template in ("{0}", "A{0}{0}b", "1{0}!", "'{0}'S")
    ]
    for word in words + ["".join(rng.choices(characters, k=5)) for _ in range(20_000)]:
        expected = [
            piece
            for piece, _ in reference.pre_tokenizer.pre_tokenize_str(normalize(word))
        ]
        assert vocabulary.pieces(word) == expected


def test_readable_decoding_skips_null_and_out_of_range_ids(spark):
    ids = (
        bpe.encode(spark.createDataFrame([(1, "Héllo,\n World")], DOCS_SCHEMA))
        .first()
        .ids
    )
    ids_df = spark.createDataFrame(
        [(1, [None, -5, *ids, 10**6]), (2, None), (3, [])],
        "doc_id long, ids array<int>",
    )
    actual = collect_by_id(bpe.decode(ids_df.coalesce(1), readable=True))
    assert [actual[n].decoded for n in (1, 2, 3)] == ["héllo , world ", "", ""]


def test_preserves_duplicate_rows_null_ids_and_extra_columns(spark):
    docs = make_docs_with_conflicting_columns(
        spark, [(None, "a b"), (None, "a b")]
    ).coalesce(1)
    expected = docs.first().asDict() | {"n_tokens": 2, "ids": [320, 321]}
    assert [row.asDict() for row in bpe.encode(count_tokens(docs)).collect()] == [
        expected,
        expected,
    ]


def test_empty_input(spark):
    docs = spark.createDataFrame([], DOCS_SCHEMA).coalesce(1)
    assert count_tokens(docs).collect() == bpe.decode(bpe.encode(docs)).collect() == []


def test_rejects_unsupported_tokenizer_config(tokenizer):
    config = json.loads(Path(tokenizer).read_text())
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        Vocabulary(json.dumps(config))


def test_bounded_cache_respects_limits():
    cache = BoundedCache(len, max_entries=3, max_length=5)
    assert [cache["x" * size] for size in range(9)] == list(range(9))
    assert len(cache) <= 3 and max(map(len, cache)) <= 5


def test_word_cache_stays_bounded_and_correct_under_eviction():
    cache = BatchWordCache(str.upper, pa.string(), max_entries=9, max_bytes=5)
    rng = random.Random(10)
    for _ in range(200):
        words = rng.sample(
            [letter * size for letter in "abc" for size in range(1, 9)],
            rng.randrange(20),
        )
        assert cache.results(pa.array(words, pa.large_string())).to_pylist() == [
            word.upper() for word in words
        ]
        assert len(cache) <= 9


def test_word_cache_computes_short_words_once():
    calls = []
    cache = BatchWordCache(
        lambda word: calls.append(word) or len(word), pa.int64(), max_bytes=3
    )
    for words in (["a", "long"], ["long", "bc", "a"]):
        cache.results(pa.array(words, pa.large_string()))
    assert calls == ["a", "long", "long", "bc"]
