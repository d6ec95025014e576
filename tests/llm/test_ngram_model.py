import math
import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    DOCS_SCHEMA,
    collect_by_id,
    make_docs_with_conflicting_columns,
    random_words,
    generate_overlapping_docs,
    split_words,
)
from viewmart.llm import ngram_model
from viewmart.llm.perplexity import score

START, END = object(), object()


class ReferenceKneserNey:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.occurrences = Counter(ngram[-1] for ngram in counts.elements())
        self.after, self.discounts = defaultdict(dict), {}
        for size in range(order, 0, -1):
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            estimates = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
                if n[1] and n[k]
            ]
            self.discounts[size] = (
                [0, *estimates]
                if len(estimates) == 3 and min(estimates) > 0
                else [0, 0.5, 1, 1.5]
            )
            counts = Counter(ngram[1:] for ngram in counts)
        self.weights = {
            context: (
                sum(next_token_counts.values()),
                sum(
                    self.discounts[len(context) + 1][min(c, 3)]
                    for c in next_token_counts.values()
                ),
            )
            for context, next_token_counts in self.after.items()
        }

    def grams(self, text):
        tokens = [*[START] * (self.order - 1), *split_words(text, lower=True), END]
        return [
            tuple(tokens[pos : pos + self.order])
            for pos in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.occurrences) + 1)
        if ngram[:-1] not in self.weights:
            return self.probability(ngram[1:])
        (total, discount_mass), count = self.weights[ngram[:-1]], self.after[
            ngram[:-1]
        ].get(ngram[-1], 0)
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + discount_mass * self.probability(ngram[1:])
        ) / total

    def scores(self, text):
        ngrams = self.grams(text)
        smoothed_total = self.occurrences.total() + 0.5 * (len(self.occurrences) + 1)
        counts = [self.occurrences[ngram[-1]] for ngram in ngrams]
        unigram_log_prob = sum(
            math.log10((count + 0.5) / smoothed_total) for count in counts
        )
        log_prob = sum(math.log10(self.probability(ngram)) for ngram in ngrams)
        return (
            len(ngrams),
            sum(map(bool, counts)),
            unigram_log_prob,
            log_prob,
            10 ** (-log_prob / len(ngrams)),
        )


@pytest.mark.parametrize(
    "order, shard_bytes", [(1, 1 << 20), (2, 50_000), (3, 9_000), (5, 50_000)]
)
def test_memory_mapped_and_shuffle_scoring_match_reference(
    spark, tmp_path, order, shard_bytes
):
    rng = random.Random(order)
    rows = generate_overlapping_docs(order, 60) + [
        (10_000 + n, " ".join(random_words(rng, 300))) for n in range(100)
    ]
    train_rows = rows[::2]
    docs = spark.createDataFrame(rows, DOCS_SCHEMA)
    ngram_model.train(
        spark.createDataFrame(train_rows, DOCS_SCHEMA),
        order,
        str(tmp_path),
        shard_bytes,
    )
    model = ngram_model.load(spark, str(tmp_path))
    reference = ReferenceKneserNey([text for _, text in train_rows], order)
    assert (model.tokens, model.distinct_tokens) == (
        reference.occurrences.total(),
        len(reference.occurrences),
    )
    mmap_scores, shuffle_scores = (
        collect_by_id(score(docs, model, max_mapped_bytes))
        for max_mapped_bytes in (1 << 30, 0)
    )
    for doc_id, text in rows:
        assert mmap_scores[doc_id][2:] == pytest.approx(
            reference.scores(text), rel=1e-9
        )
        assert shuffle_scores[doc_id][2:] == pytest.approx(
            mmap_scores[doc_id][2:], rel=1e-12
        )


def test_reference_probabilities_sum_to_one():
    reference = ReferenceKneserNey(
        [" ".join(random_words(random.Random(n), 200, 40)) for n in range(9)], 3
    )
    for context in [(START, START), ("w1", "w2"), ("w39", "w1"), ("unseen", "unseen")]:
        tokens = [*reference.occurrences, "unseen"]
        assert sum(
            reference.probability((*context, token)) for token in tokens
        ) == pytest.approx(1)


@pytest.mark.parametrize("max_mapped_bytes", [1 << 30, 0])
def test_score_depends_on_word_order_and_preserves_extra_columns(
    spark, max_mapped_bytes
):
    docs = make_docs_with_conflicting_columns(
        spark, [(None, "a b c d"), (None, "a b c d"), (1, "d c b a")]
    )
    model = ngram_model.train(docs.filter("doc_id IS NULL"))
    worst, middle, best = sorted(
        score(docs, model, max_mapped_bytes).collect(), key=lambda row: row.score
    )
    assert (
        model.tokens == 10
        and middle == best
        and (best.block, best["a.b`c"]) == ("block", "a.b`c")
    )
    assert (
        worst.score < worst.base_score == pytest.approx(best.base_score)
        and best.base_score < best.score
    )


def test_handles_empty_input(spark):
    docs = spark.createDataFrame([(1, "a b")], DOCS_SCHEMA)
    model = ngram_model.train(docs.limit(0))
    assert score(docs, model).collect() == [(1, "a b", 3, 0, 0.0, 0.0, 1.0)]
    assert (
        score(docs.limit(0), model).collect()
        == score(docs.limit(0), model, 0).collect()
        == []
    )
