import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    DOCS_SCHEMA,
    collect_by_id,
    make_docs_with_conflicting_columns,
    apply_random_edits,
    random_words,
    generate_overlapping_docs,
    split_words,
)
from viewmart.llm.fm_index import FmIndex, WaveletTree, suffix_array
from viewmart.llm.substrings import remove_duplicate_spans


def expected_removed_positions(sequences, window):
    """For each ``(id, words)``, return the positions covered by n-grams that also occur under a smaller id."""
    ngrams = [
        [tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)]
        for _, words in sequences
    ]
    min_doc_id = {}
    for (doc_id, _), doc_ngrams in zip(sequences, ngrams):
        for ngram in doc_ngrams:
            min_doc_id[ngram] = min(doc_id, min_doc_id.get(ngram, doc_id))
    return [
        {
            pos + offset
            for pos, ngram in enumerate(doc_ngrams)
            if min_doc_id[ngram] < doc_id
            for offset in range(window)
        }
        for (doc_id, _), doc_ngrams in zip(sequences, ngrams)
    ]


def assert_matches_brute_force(spark, rows, window, **options):
    actual = collect_by_id(
        remove_duplicate_spans(
            spark.createDataFrame(rows, DOCS_SCHEMA), window, **options
        )
    )
    expected = expected_removed_positions(
        [(doc_id, split_words(text)) for doc_id, text in rows], window
    )
    assert len(actual) == len(rows) and any(expected)
    for (doc_id, text), positions in zip(rows, expected):
        row, words = actual[doc_id], split_words(text)
        assert {pos for span in row.removed for pos in range(*span)} == positions
        assert (row.n_words, row.n_removed) == (len(words), len(positions))
        assert split_words(row.text) == [
            word for pos, word in enumerate(words) if pos not in positions
        ]
        assert positions or row.text == text


def test_suffix_array_and_wavelet_ranks():
    text = np.append(np.random.default_rng(0).integers(1, 6, 127), 0)
    assert suffix_array(text).tolist() == sorted(
        range(128), key=lambda pos: text[pos:].tolist()
    )
    symbols, positions = (grid.ravel() for grid in np.meshgrid(range(7), range(129)))
    expected = [
        (text < symbol).sum() + (text[:pos] == symbol).sum()
        for symbol, pos in zip(symbols, positions)
    ]
    assert WaveletTree(text).sorted_positions(symbols, positions).tolist() == expected


@pytest.mark.parametrize("size", [0, 1, 2, 32, 33, 200])
@pytest.mark.parametrize("skew", [0.05, 0.5, 1])
def test_wavelet_ranks_with_variable_length_codes_and_missing_symbols(size, skew):
    text = np.random.default_rng(size).geometric(skew, size) - 1
    symbols, positions = (
        grid.ravel()
        for grid in np.meshgrid(range(text.max(initial=0) + 3), range(size + 1))
    )
    expected = [
        (text < symbol).sum() + (text[:pos] == symbol).sum()
        for symbol, pos in zip(symbols, positions)
    ]
    assert WaveletTree(text).sorted_positions(symbols, positions).tolist() == expected


def test_wavelet_tree_size_is_within_one_bit_per_symbol_of_entropy():
    counts = 20_000 // np.arange(1, 5001)
    text = np.random.default_rng(1).permutation(np.repeat(np.arange(5000), counts))
    entropy = counts @ np.log2(len(text) / counts) / len(text)
    assert entropy <= WaveletTree(text).bits / len(text) < entropy + 1 < np.log2(5000)


def test_unknown_symbol_terminates_match():
    index = FmIndex(np.array([4, 4, 0, 2]), np.array([4]), np.array([0]))
    matches = index.earlier_matches(
        np.array([4, 4, 9, 0, 2, 1, 4, 0]), np.array([8]), np.array([1]), threshold=2
    )
    assert sorted(zip(*matches)) == [(0, 2), (3, 5), (6, 8)]


@pytest.mark.parametrize("seed", range(40))
def test_fm_index_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(0, 130, 9)
    doc_ids = rng.integers(0, 5, 9)
    threshold = int(rng.integers(1, 12))
    symbols = rng.integers(0, rng.integers(1, 5), lengths.sum())
    starts, ends = FmIndex(symbols, lengths, doc_ids).earlier_matches(
        symbols, lengths, doc_ids, threshold
    )
    offsets = np.cumsum(lengths) - lengths
    expected = expected_removed_positions(
        list(zip(doc_ids, map(list, np.split(symbols, offsets[1:])))), threshold
    )
    assert (ends - starts >= threshold).all()
    assert {pos for span in zip(starts, ends) for pos in range(*span)} == {
        offset + pos
        for offset, positions in zip(offsets, expected)
        for pos in positions
    }


@pytest.mark.parametrize(
    "window, vocabulary, block_bytes",
    [
        (13, 5000, 1 << 22),
        (13, 5000, 4000),
        (13, 4, 2000),
        (1, 5000, 9000),
        (50, 9, 700),
    ],
)
def test_removal_matches_brute_force(spark, window, vocabulary, block_bytes):
    assert_matches_brute_force(
        spark,
        generate_overlapping_docs(window, vocabulary=vocabulary),
        window,
        block_bytes=block_bytes,
    )


def test_deduplicates_passage_too_frequent_for_one_shard(spark):
    rng = random.Random(3)
    passage = random_words(rng, 70)
    line = random_words(rng, 10)
    texts = [
        [
            passage,
            apply_random_edits(rng, passage, 2),
            random_words(rng, 9) + line + random_words(rng, 9),
        ][n % 3]
        for n in range(1500)
    ]
    assert_matches_brute_force(
        spark,
        [(-n, " ".join(words)) for n, words in enumerate(texts)],
        13,
        block_bytes=20_000,
    )


def test_keeps_12_word_span_and_removes_13_word_span_with_trailing_whitespace(spark):
    words = [f"w{n}" for n in range(13)]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:12])),
        (3, "start\n" + "  ".join(words) + "\t\tend "),
    ]
    actual = collect_by_id(
        remove_duplicate_spans(spark.createDataFrame(rows, DOCS_SCHEMA))
    )
    assert [actual[n].text for n in (1, 2, 3)] == [
        rows[0][1],
        rows[1][1],
        "start\nend ",
    ]


def test_duplicate_and_null_ids(spark):
    rows = [(5, "a b"), (5, "a b"), (5, "a b c"), (7, "a b z"), (7, "a b z")]
    rows += [(None, "b c y"), (None, "c y"), (None, None)]
    result_df = remove_duplicate_spans(
        spark.createDataFrame(rows, DOCS_SCHEMA), window=2
    ).select("doc_id", "text")
    assert Counter(map(tuple, result_df.collect())) == Counter(
        [*rows[:3], (7, "z"), (7, "z"), (None, "y"), *rows[6:]]
    )


def test_extra_columns_pass_through(spark):
    docs = make_docs_with_conflicting_columns(spark, [(1, "a b"), (2, "a b c")])
    result_df = remove_duplicate_spans(docs, window=2)
    assert result_df.columns == [*docs.columns, "removed"]
    updated_fields = {"text": "c", "n_words": 3, "n_removed": 2, "removed": [(0, 2)]}
    assert (
        collect_by_id(result_df)[2].asDict()
        == collect_by_id(docs)[2].asDict() | updated_fields
    )


def test_empty_input(spark):
    assert (
        remove_duplicate_spans(spark.createDataFrame([], DOCS_SCHEMA)).collect() == []
    )
