import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_docs_with_conflicting_columns,
    apply_random_edits,
    random_words,
    generate_overlapping_docs,
    split_words,
)
from viewmart.llm.jaccard import near_duplicate_groups, similar_pairs


def shingle_sets(rows, size):
    words_by_id = {doc_id: split_words(text, lower=True) for doc_id, text in rows}
    return {
        doc_id: {
            tuple(words[pos : pos + size])
            for pos in range(max(len(words) - size + 1, bool(words)))
        }
        for doc_id, words in words_by_id.items()
    }


def brute_force_similar_pairs(shingles, threshold):
    pairs = (
        (a, b)
        for a, b in combinations(sorted(shingles), 2)
        if shingles[a] and shingles[b]
    )
    scored_pairs = (
        (a, b, Fraction(len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b])))
        for a, b in pairs
    )
    return {
        (a, b): float(similarity)
        for a, b, similarity in scored_pairs
        if similarity >= Fraction(str(threshold))
    }


def assert_matches_brute_force(spark, rows, size, threshold, **options):
    shingles = shingle_sets(rows, size)
    component_ids = {doc_id: doc_id for doc_id in shingles}
    for a, b in brute_force_similar_pairs(shingles, threshold):
        low, high = sorted([component_ids[a], component_ids[b]])
        if low != high:
            component_ids = {
                doc_id: low if label == high else label
                for doc_id, label in component_ids.items()
            }
    groups_df = near_duplicate_groups(
        spark.createDataFrame(rows, DOCS_SCHEMA), size, threshold, **options
    )
    assert sorted(map(tuple, groups_df.collect())) == sorted(
        (doc_id, len(shingles[doc_id]), component_ids[doc_id]) for doc_id in shingles
    )
    return component_ids


@pytest.mark.parametrize("size, threshold, vocabulary", [(4, 0.85, 5000), (1, 0.7, 30)])
def test_groups_match_brute_force(spark, size, threshold, vocabulary):
    assert_matches_brute_force(
        spark,
        generate_overlapping_docs(size, 250, vocabulary),
        size,
        threshold,
        block_bytes=50_000,
    )


def test_groups_large_cluster_of_transitive_near_duplicates(spark):
    rng = random.Random(5)
    variants = [random_words(rng, 150)]
    for _ in range(300):
        variants.append(
            apply_random_edits(rng, rng.choice(variants[:40]), rng.randint(2, 6))
        )
    component_ids = assert_matches_brute_force(
        spark, [(-n, " ".join(words)) for n, words in enumerate(variants)], 5, 0.8
    )
    assert 10 < len(set(component_ids.values())) < 250


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(200)]
    parts = [words[:20], words[:17], words[100:200], words[100:184]]
    component_ids = assert_matches_brute_force(
        spark, [(n, " ".join(part)) for n, part in enumerate(parts)], 1, 0.85
    )
    assert component_ids == {0: 0, 1: 0, 2: 2, 3: 3}


def test_similar_pairs_finds_all_matches_between_distinct_shingle_sets(spark):
    rows = generate_overlapping_docs(6, 250)
    shingles = shingle_sets(rows, 5)
    canonical_ids = {
        doc_id: min(
            other_id for other_id in shingles if shingles[other_id] == shingles[doc_id]
        )
        for doc_id in shingles
    }
    expected = {
        (a, b): similarity
        for (a, b), similarity in brute_force_similar_pairs(shingles, 0.8).items()
        if canonical_ids[a] == a and canonical_ids[b] in (a, b)
    }
    actual = similar_pairs(spark.createDataFrame(rows, DOCS_SCHEMA)).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (*pair, similarity) for pair, similarity in expected.items()
    )
    assert min(expected.values()) < 1


def test_handles_duplicate_ids_null_ids_and_extra_columns(spark):
    rows = [
        (3, "a"),
        (3, "a"),
        (3, "b"),
        (4, "B"),
        (2, "A"),
        (None, "a"),
        (None, "a"),
        (8, ""),
        (9, ""),
        (10, None),
    ]
    actual = near_duplicate_groups(
        make_docs_with_conflicting_columns(spark, rows)
    ).collect()
    expected = [
        *[(3, 1, 2)] * 3,
        (4, 1, 2),
        (2, 1, 2),
        *[(None, 1, None)] * 2,
        (8, 0, 8),
        (9, 0, 9),
        (10, 0, 10),
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_handles_empty_input(spark):
    assert near_duplicate_groups(spark.createDataFrame([], DOCS_SCHEMA)).collect() == []
