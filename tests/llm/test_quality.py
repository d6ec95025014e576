import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_with_conflicting_columns,
)
from viewmart.llm import quality

LABELS_SCHEMA = "doc_id long, label int"


def generate_text_for_label(rng, label):
    """Generate random words that are not shared between texts, so only their suffixes predict the label."""
    suffixes = ["ment", "ción", "heit"] if label else ["zzq", "xx9", "qöq"]
    return " ".join(
        "".join(rng.choices("abcdefgh", k=9)) + rng.choice(suffixes)
        for _ in range(rng.randint(3, 60))
    )


@pytest.fixture(scope="module")
def network():
    rng = random.Random(1)
    return quality.fit(
        pa.array([generate_text_for_label(rng, n % 2) for n in range(200)]),
        [n % 2 for n in range(200)],
    )


def test_classifies_held_out_texts_by_subword_features(spark):
    rng = random.Random(2)
    docs = spark.createDataFrame(
        [(n, generate_text_for_label(rng, n % 2)) for n in range(400)]
        + [(None, "x"), (0, None)],
        DOCS_SCHEMA,
    )
    labels = [(n, n % 2) for n in range(200)] + [
        (None, 1),
        (1, None),
        (3, 7),
        (5, 1),
        (999, 1),
    ]
    classifier = quality.train(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    predictions = collect_by_id(
        quality.classify(docs.filter("doc_id >= 200"), classifier)
    )
    assert all(row.predicted == doc_id % 2 for doc_id, row in predictions.items())


def test_score_is_softmax_of_mean_embedding_over_full_text(spark, network):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text_for_label(rng, 1),
        generate_text_for_label(rng, 1)
        + " "
        + " ".join(generate_text_for_label(rng, 0) for _ in range(2000)),
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA).coalesce(1)
    predictions = collect_by_id(quality.classify(docs, network.classifier()))
    for doc_id, text in enumerate(texts):
        buckets = np.concatenate(
            [
                buckets
                for _, buckets in quality._extract_features(
                    pa.array([text], pa.string())
                )
            ]
        )
        mean_embedding = network.embeddings[buckets].sum(axis=0, dtype=float) / max(
            len(buckets), 1
        )
        exp_logits = np.exp(network.weights @ mean_embedding + network.biases)
        assert predictions[doc_id].score == pytest.approx(
            exp_logits[1] / exp_logits.sum(), abs=1e-5
        )
    assert [
        predictions[doc_id].predicted for doc_id in (len(texts) - 2, len(texts) - 1)
    ] == [1, 0]


def test_character_ngrams_do_not_cross_word_boundaries():
    counts = [
        len(buckets)
        for _, buckets in quality._extract_features(pa.array(["añb  c", None]))
    ]
    assert counts == [
        2,
        1,
        len([" añ", "añb", "ñb ", " c "]),
        len([" añb", "añb "]),
        len([" añb "]),
    ]


@pytest.mark.parametrize("bound", [{"max_documents": 7}, {"max_bytes": 75}])
def test_sample_is_bounded_and_independent_of_partitioning(spark, bound):
    docs = spark.createDataFrame(
        [(n, f"text {n:04d}") for n in range(100)], DOCS_SCHEMA
    )
    labels = docs.selectExpr("doc_id", "1 AS label")
    first_sample, second_sample = (
        quality.draw_sample(
            docs.repartition(n), labels, quality.TrainingConfig(**bound)
        )
        for n in (1, 5)
    )
    assert (
        collect_by_id(first_sample) == collect_by_id(second_sample)
        and first_sample.count() == 7
    )


def test_handles_duplicate_ids_null_ids_and_extra_columns(spark, network):
    docs = make_docs_with_conflicting_columns(
        spark, [(None, "abcment"), (None, "abcment")]
    )
    first, second = quality.classify(docs, network.classifier()).collect()
    assert first == second and first.asDict() == docs.first().asDict() | {
        "score": first.score,
        "predicted": 1,
    }


def test_scores_default_to_one_half_without_labels(spark):
    docs = spark.createDataFrame([(1, "text"), (2, None)], DOCS_SCHEMA)
    untrained_classifier = quality.train(docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert (
        quality.classify(docs, untrained_classifier)
        .select("score", "predicted")
        .collect()
        == [(0.5, 1)] * 2
    )
    assert quality.classify(docs.limit(0), untrained_classifier).collect() == []
