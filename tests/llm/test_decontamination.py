import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_with_conflicting_columns,
    apply_random_edits,
    generate_overlapping_docs,
    split_words,
)
from viewmart.llm.decontamination import drop_contaminated, find_contamination

ITEMS_SCHEMA = "item_id long, text string"


def normalized_words(text):
    return split_words(text, lower=True, pattern=r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.mark.parametrize(
    "window, vocabulary", [(13, 5000), (13, 3), (5, 5000), (30, 5000)]
)
def test_hits_match_brute_force(spark, window, vocabulary):
    rng = random.Random(window)
    rows = generate_overlapping_docs(window, 80, vocabulary)
    items = list(enumerate(EDGE_CASE_TEXTS, 1000))
    for i in range(90):
        words = split_words(rng.choice(rows)[1])
        start = rng.randrange(len(words) + 1)
        items.append(
            (
                i,
                ", ".join(
                    apply_random_edits(rng, words[start : start + 1 + i // 2], i % 2)
                ).upper(),
            )
        )
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = normalized_words(text)
        for pos in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram.setdefault(tuple(words[pos : pos + window]), set()).add(
                item_id
            )

    docs = spark.createDataFrame(rows, DOCS_SCHEMA)
    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA)
    actual = collect_by_id(find_contamination(docs, benchmark, window))
    for doc_id, text in rows:
        words = normalized_words(text)
        spans = [
            (pos, pos + size)
            for size in set(map(len, item_ids_by_ngram))
            for pos in range(len(words) - size + 1)
        ]
        hits = {
            span: item_ids
            for span in spans
            if (item_ids := item_ids_by_ngram.get(tuple(words[slice(*span)])))
        }
        hit_positions, item_ids = sorted(
            {pos for span in hits for pos in range(*span)}
        ), sorted(set().union(*hits.values()))
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        assert actual[doc_id] == (
            doc_id,
            len(words),
            len(hit_positions),
            hit_positions,
            item_ids,
            contaminated,
        )


def test_five_percent_threshold_is_inclusive(spark):
    docs = spark.createDataFrame(
        [(19, "hit" + " x" * 19), (20, "hit" + " x" * 20)], DOCS_SCHEMA
    )
    actual = collect_by_id(
        find_contamination(docs, spark.createDataFrame([(1, "Hit!")], ITEMS_SCHEMA))
    )
    assert (actual[19].contaminated, actual[20].contaminated) == (True, False)


def test_handles_duplicate_ids_null_ids_and_extra_columns(spark):
    docs = make_docs_with_conflicting_columns(
        spark, [(1, "a b"), (1, "a b"), (1, "clean"), (None, "c"), (None, None)]
    )
    benchmark = spark.createDataFrame(
        [(7, "a"), (7, "a"), (7, "b"), (None, "c"), (8, None)], ITEMS_SCHEMA
    )
    actual = Counter(
        (row.doc_id, row.n_hit, *row.items)
        for row in find_contamination(docs, benchmark).collect()
    )
    assert actual == Counter([(1, 2, 7), (1, 2, 7), (1, 0), (None, 1), (None, 0)])
    clean_rows = [row for row in docs.collect() if row.text in ("clean", None)]
    assert Counter(drop_contaminated(docs, benchmark).collect()) == Counter(clean_rows)


def test_handles_empty_input(spark):
    docs = spark.createDataFrame([(1, "a")], DOCS_SCHEMA)
    benchmark = spark.createDataFrame([(1, "a")], ITEMS_SCHEMA)
    assert find_contamination(docs.limit(0), benchmark).collect() == []
    assert find_contamination(docs, benchmark.limit(0)).collect() == [
        (1, 1, 0, [], [], False)
    ]
