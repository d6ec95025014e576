"""A supervised text classifier over subword embeddings (Joulin et al., 2017; Bojanowski et al., 2017).

Words, word pairs and the character n-grams inside words are hashed into a table of learned vectors. A text is the
mean of its features' vectors, and a softmax layer turns that into a probability per label. The model is fitted on a
bounded sample by stochastic gradient descent; it has a fixed size and is broadcast to score all texts, whole.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, make_valid_utf8, xxhash64

from viewmart.llm.arrays import run_starts
from viewmart.llm.runtime import prepare_session, slice_by_bytes, with_computed_columns
from viewmart.llm.words import WHITE_SPACE, Words, gram_hashes
from viewmart.operators.keyed import aggregate_by_key

_BUCKET_BITS = 20
_CHAR_NGRAM_SIZES = (3, 4, 5)
_CHAR_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_WHITESPACE_TO_SPACE = bytes.maketrans(WHITE_SPACE, b" " * len(WHITE_SPACE))
_SLICE_BYTES = 256 << 10
_NUM_LABELS = 2


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind of feature: the text and the bucket of all its occurrences."""
    words, shift = Words(texts), 64 - _BUCKET_BITS
    hashes = words.hashes()
    pairs = words.window_starts(2)
    yield words.owners, (hashes >> shift).astype(np.int32)
    # Pairs that say one word twice share a vector, which lets what is learned carry over to words never seen.
    paired = np.where(
        hashes[pairs] == hashes[pairs + 1], 0, gram_hashes(hashes, 2)[pairs] >> shift
    )
    yield words.owners[pairs], paired.astype(np.int32)

    letters = np.frombuffer(
        words.data.translate(_WHITESPACE_TO_SPACE).decode().encode("utf-32-le"), "<u4"
    )
    continuing = np.flatnonzero(np.frombuffer(words.data, np.uint8) >> 6 == 2)
    text_starts = words.text_starts - np.searchsorted(continuing, words.text_starts)
    owners = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(text_starts))
    # A space may stand at either end of an n-gram, where it marks the word's start or end, but not inside it.
    grams = letters[: len(owners)] * _CHAR_HASH_MULTIPLIER
    in_word = np.ones(len(owners), bool)
    for size in range(2, max(_CHAR_NGRAM_SIZES) + 1):
        last = letters[size - 1 :][: len(owners)]
        grams = (grams ^ grams >> 15 ^ last) * _CHAR_HASH_MULTIPLIER
        if size in _CHAR_NGRAM_SIZES:
            yield owners[in_word], (grams[in_word] >> 32 - _BUCKET_BITS).view(np.int32)
        in_word &= last != ord(" ")


def _feature_bags(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text: its distinct buckets, and the share of its features that falls in each."""
    for part in slice_by_bytes(texts, _SLICE_BYTES):
        found = [
            owners.astype(np.int64) << _BUCKET_BITS | buckets
            for owners, buckets in _extract_features(texts[part])
        ]
        keys = np.sort(np.concatenate(found))
        firsts = run_starts(keys)
        counts = np.diff(firsts, append=len(keys)).astype(np.float32)
        owners, buckets = np.divmod(keys[firsts], 1 << _BUCKET_BITS)
        cuts = np.searchsorted(owners, np.arange(1, len(texts[part])))
        for own_buckets, own_counts in zip(
            np.split(buckets.astype(np.int32), cuts), np.split(counts, cuts)
        ):
            yield own_buckets, own_counts / max(own_counts.sum(), 1)


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=0))
    return powers / powers.sum(axis=0)


@dataclass(frozen=True)
class TrainingConfig:
    """How the classifier is fitted.

    The sample is drawn by a hash of the ids. It has at most ``max_documents`` documents and ``max_bytes`` of text,
    which bounds the memory that fitting takes at about ten times ``max_bytes``.
    """

    max_documents: int = 20_000
    max_bytes: int = 12 << 20
    dimensions: int = 8
    epochs: int = 5
    min_steps: int = 5_000
    learning_rate: float = 0.1
    seed: int = 0


class Classifier(NamedTuple):
    """All that scoring needs: by how much each bucket's logit for label 1 exceeds that for label 0, and the biases."""

    leanings: np.ndarray
    biases: np.ndarray


class Network(NamedTuple):
    """A vector per feature bucket, and the weights and biases of the softmax layer."""

    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def classifier(self) -> Classifier:
        """The layer is linear, so it can be applied to the table once rather than to every text's mean."""
        return Classifier(
            self.embeddings @ (self.weights[1] - self.weights[0]), self.biases
        )


def fit(
    texts: pa.Array, labels: Sequence[int], training: TrainingConfig = TrainingConfig()
) -> Network:
    """Minimise the cross-entropy, one text at a time, with a learning rate that falls to zero."""
    random = np.random.default_rng(training.seed)
    embeddings = np.zeros((1 << _BUCKET_BITS, training.dimensions), np.float32)
    weights = random.normal(
        0, training.dimensions**-0.5, (_NUM_LABELS, training.dimensions)
    ).astype(np.float32)
    # The biases stay at the labels' frequencies, so that a text which gives no evidence gets the commoner label.
    biases = np.log1p(
        np.bincount(np.array(labels, np.int64), minlength=_NUM_LABELS)
    ).astype(np.float32)
    bags = list(_feature_bags(texts))
    epochs = max(training.epochs, -(-training.min_steps // len(bags))) if bags else 0
    visits = [
        number
        for _ in range(epochs)
        for number in random.permutation(len(bags)).tolist()
    ]
    whole_rows = embeddings.view(f"V{embeddings.strides[0]}").ravel()
    for step, number in enumerate(visits):
        buckets, shares = bags[number]
        vectors = embeddings.take(buckets, axis=0)
        mean = shares @ vectors
        error = _softmax(weights @ mean + biases)
        error[labels[number]] -= 1
        error *= training.learning_rate * (1 - step / len(visits))
        if len(buckets):
            # Scaled so that the mean moves equally far however many features it is taken over.
            vectors -= (shares / (shares @ shares))[:, None] @ (error @ weights)[
                None, :
            ]
            whole_rows[buckets] = vectors.view(whole_rows.dtype).ravel()
        weights -= np.outer(error, mean)
    return Network(embeddings, weights, biases)


def draw_sample(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of a bounded sample of the ``docs`` that ``labels`` marks 0 or 1.

    Other labels and null ids are ignored. An id with both labels counts as 0, and all rows of an id are drawn together.
    """
    texts = docs.selectExpr("doc_id", "coalesce(make_valid_utf8(text), '') AS text")
    known = aggregate_by_key(
        labels.filter("label IN (0, 1)"), ["doc_id"], label="int(min(label))"
    )
    sizes = aggregate_by_key(
        texts, ["doc_id"], size="sum(octet_length(text) + 1)"
    ).filter(f"size <= {training.max_bytes}")
    order = [xxhash64(lit(training.seed), "doc_id"), "doc_id"]
    drawn = sizes.join(known, "doc_id").orderBy(*order).limit(training.max_documents)
    chosen = drawn.withColumn(
        "size", F.sum("size").over(Window.orderBy(*order))
    ).filter(f"size <= {training.max_bytes}")
    return texts.join(broadcast(chosen.drop("size")), "doc_id")


def train(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> Classifier:
    """Fit a classifier on :func:`draw_sample`, in a task. Without any labelled document, every text scores 0.5."""
    prepare_session(docs.sparkSession)

    def fit_sample(sample: pa.Table) -> pa.Table:
        ordered = sample.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        fitted = fit(
            ordered["text"].combine_chunks(), ordered["label"].to_pylist(), training
        ).classifier()
        return pa.table(
            {name: [part.tobytes()] for name, part in fitted._asdict().items()}
        )

    schema = ", ".join(f"{name} binary" for name in Classifier._fields)
    fitted = (
        draw_sample(docs, labels, training)
        .groupBy()
        .applyInArrow(fit_sample, schema)
        .toArrow()
    )
    if not len(fitted):
        return fit(pa.array([], pa.string()), [], training).classifier()
    return Classifier(
        *(np.frombuffer(part[0].as_py(), np.float32) for part in fitted.columns)
    )


def _predict_probabilities(
    texts: pa.Array, leanings: np.ndarray, biases: np.ndarray
) -> np.ndarray:
    sums = np.zeros((_NUM_LABELS, len(texts)))
    counts = np.zeros(len(texts))
    for owners, buckets in _extract_features(texts):
        firsts = run_starts(owners)
        counts[owners[firsts]] += np.diff(firsts, append=len(owners))
        sums[1, owners[firsts]] += np.add.reduceat(leanings.take(buckets), firsts)
    return _softmax(sums / np.maximum(counts, 1) + biases[:, None])


def classify(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Add ``score``, the probability of label 1 given the whole ``text``, and ``predicted``: 1 from 0.5 upwards.

    A null or empty text has no features and is scored by the biases alone. Every row is scored by itself, and existing
    columns of the two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(classifier))

    def score(texts: pa.Array) -> list[np.ndarray]:
        return [
            np.concatenate(
                [
                    _predict_probabilities(texts[part], *shared.value)[1]
                    for part in slice_by_bytes(texts, _SLICE_BYTES)
                ]
            )
        ]

    scored = with_computed_columns(
        docs, make_valid_utf8("text"), lambda: score, "score double"
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
