"""A text classifier based on supervised subword embeddings (Joulin et al., 2017; Bojanowski et al., 2017).

Words, word bigrams and character n-grams are hashed into a shared embedding table. A document vector
is the mean of its embeddings, and a softmax layer maps it to the probabilities of labels 0 and 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logloom.llm.arrays import (
    hash_strings,
    mix64,
    offsets_to_parent_indices,
    struct_array,
)
from logloom.llm.corpus import (
    collect_labelled_sample,
    sanitized_text,
    with_struct_fields,
)
from logloom.llm.tasks import apply_arrow_udf, slice_bounds
from logloom.llm.weights import load_arrays, save_arrays
from logloom.llm.words import (
    Features,
    hash_to_bucket,
    character_ngrams,
    dictionary_encode_words,
)

_BUCKET_BITS = 19
_NGRAM_SIZES = range(3, 5)

# All bigrams of two identical words share one bucket, so the model can learn word repetition in general.
_REPEAT_BUCKET = 0

# See _learning_rate_scales. _MAX_GAIN caps the combined effect of the scales on a document vector's update.
_EMBEDDING_LEARNING_RATE = 1.0
_RARE_SHARE = 1e-4
_FEW_DOCUMENTS = 20
_MAX_GAIN = 5

_TRAINING_SLICE_BYTES = 512 << 10


class _FeatureBags(NamedTuple):
    """Hashed features for a batch of texts. Tokens have equal weight, split evenly across word, bigram and n-grams."""

    texts: np.ndarray
    token_weights: np.ndarray
    codes: np.ndarray
    word_buckets: np.ndarray
    pair_buckets: np.ndarray
    ngrams: Features
    ngram_counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _FeatureBags:
        words = dictionary_encode_words(texts)
        text_indices = offsets_to_parent_indices(words.offsets)
        n_words = np.diff(words.offsets)
        hashes = hash_strings(words.distinct)[words.codes]
        prev_hashes = np.roll(hashes, 1)
        prev_hashes[words.offsets[:-1][n_words > 0]] = 0
        bigrams = np.where(
            prev_hashes == hashes,
            _REPEAT_BUCKET,
            hash_to_bucket(mix64(prev_hashes + 1) ^ hashes, _BUCKET_BITS),
        )

        chunks = [
            (word_ids, hash_to_bucket(grams, _BUCKET_BITS))
            for word_ids, grams in character_ngrams(words.distinct, _NGRAM_SIZES)
        ]
        ngrams = Features(*map(np.concatenate, zip(*chunks)), len(words.distinct))
        weights = 1 / (3 * n_words[text_indices])
        counts = np.bincount(ngrams.owners)
        return cls(
            text_indices,
            weights,
            words.codes,
            hash_to_bucket(hashes, _BUCKET_BITS),
            bigrams,
            ngrams,
            counts,
        )

    def averages(self, table: np.ndarray, n_texts: int) -> np.ndarray:
        """Return the weighted mean of each row of ``table`` over each text's features."""
        subwords = self.ngrams.summed(table).T / self.ngram_counts
        token_values = (
            table[:, self.word_buckets]
            + table[:, self.pair_buckets]
            + subwords[:, self.codes]
        )
        return np.stack(
            [
                np.bincount(self.texts, row * self.token_weights, n_texts)
                for row in token_values
            ],
            axis=1,
        )

    def shares(self, n_texts: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct buckets and their weights in its mean embedding."""
        ngrams = self.ngrams.by_word().of(self.codes)
        text_indices = np.concatenate(
            [self.texts, self.texts, self.texts[ngrams.owners]]
        )
        buckets = np.concatenate([self.word_buckets, self.pair_buckets, ngrams.buckets])
        ngram_weights = (self.token_weights / self.ngram_counts[self.codes])[
            ngrams.owners
        ]
        packed_keys, inverse = np.unique(
            text_indices << _BUCKET_BITS | buckets, return_inverse=True
        )
        weights = np.bincount(
            inverse,
            np.concatenate([self.token_weights, self.token_weights, ngram_weights]),
        )
        buckets = (packed_keys % (1 << _BUCKET_BITS)).astype(np.int32)
        weights = weights.astype(np.float32)
        for start, end in pairwise(
            np.searchsorted(packed_keys >> _BUCKET_BITS, np.arange(n_texts + 1))
        ):
            yield buckets[start:end], weights[start:end]


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class SubwordClassifier:
    """Model parameters: ``embeddings`` (one row per bucket) and the softmax layer's ``outputs`` and ``biases``."""

    embeddings: np.ndarray
    outputs: np.ndarray
    biases: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SubwordClassifier:
        """Load a saved model from ``path``."""
        return cls(**load_arrays(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path`` so that new data can be scored without retraining."""
        save_arrays(spark, path, vars(self))

    def step(
        self,
        buckets: np.ndarray,
        weights: np.ndarray,
        scales: np.ndarray,
        label: int,
        lr: float,
    ) -> None:
        """Apply one SGD step to a document's cross-entropy loss, scaling the learning rate per embedding."""
        vectors = self.embeddings.take(buckets, axis=0)
        doc_vector = weights @ vectors
        error = -lr * _softmax(self.outputs @ doc_vector + self.biases)
        error[label] += lr
        step_sizes = weights * scales
        step_sizes /= max(1, step_sizes @ weights / _MAX_GAIN)
        self.embeddings[buckets] = vectors + np.outer(step_sizes, error @ self.outputs)
        self.outputs[:] += np.outer(error, doc_vector)
        self.biases[:] += error


def _learning_rate_scales(examples: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Return each bucket's learning rate multiplier, relative to the output layer.

    Mean pooling gives rare features very small gradients, which the multiplier compensates for.
    Features that occur in only a few documents are damped to prevent overfitting.
    """
    mean_weights, doc_counts = np.zeros((2, 1 << _BUCKET_BITS), np.float32)
    for buckets, weights in examples:
        mean_weights[buckets] += weights / len(examples)
        doc_counts[buckets] += 1
    return (
        _EMBEDDING_LEARNING_RATE
        / (mean_weights + _RARE_SHARE)
        * doc_counts
        / (doc_counts + _FEW_DOCUMENTS)
    )


def train(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_bytes: int = 12 << 20,
    embedding_dim: int = 16,
    steps: int = 10_000,
    lr: float = 0.1,
) -> SubwordClassifier:
    """Train a binary classifier with SGD on ``label_col`` of ``labels``, joined to ``docs`` on ``doc_id``.

    Training uses a sample of whole documents, up to ``sample_bytes``. Each of the ``steps`` draws one
    document, weighted to match the corpus label distribution, while the learning rate ``lr`` decays
    linearly to 0. Null ids and labels other than 0 or 1 are ignored, and a document with both labels
    counts towards both classes. With no training data, every text scores 0.5.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).filter(col("label").isin(0, 1))
    sample = collect_labelled_sample(docs, "label", sample_bytes, valid_labels)
    rng = np.random.default_rng(0)
    # Initialize embeddings to zero so that features unseen in training contribute nothing.
    model = SubwordClassifier(
        np.zeros((1 << _BUCKET_BITS, embedding_dim), np.float32),
        rng.normal(0, embedding_dim**-0.5, (2, embedding_dim)).astype(np.float32),
        np.zeros(2, np.float32),
    )
    if not sample.num_rows:
        return model

    texts = sample["text"].combine_chunks()
    targets = sample["label"].to_pylist()
    weights = sample["weight"].to_numpy()
    examples = [
        example
        for start, end in slice_bounds(texts, _TRAINING_SLICE_BYTES)
        for example in _FeatureBags.of(texts[start:end]).shares(end - start)
    ]
    scales = _learning_rate_scales(examples)
    for step, index in enumerate(
        rng.choice(len(examples), steps, p=weights / weights.sum())
    ):
        buckets, feature_weights = examples[index]
        model.step(
            buckets,
            feature_weights,
            scales[buckets],
            targets[index],
            lr * (1 - step / steps),
        )
    return model


def classify(docs: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Add ``score``, the probability of label 1 given only the text, and ``predicted``, 1 if ``score`` >= 0.5.

    Null texts and texts without words map to the zero vector, so their score depends only on the biases.
    Long texts are not truncated, and duplicate rows get the same score. Existing columns with these
    two names are overwritten and all others are preserved. Empty input produces empty output.
    """
    # Mean pooling is linear, so per-bucket logits can be precomputed. Only 4 MiB is sent to the executors.
    logits = model.outputs @ model.embeddings.T
    biases = model.biases

    def score_texts(texts: pa.Array) -> pa.Array:
        scores = _softmax(
            _FeatureBags.of(texts).averages(logits, len(texts)) + biases.astype(float)
        )[:, 1]
        return struct_array(score=scores, predicted=(scores >= 0.5).astype(np.int32))

    return with_struct_fields(
        docs,
        apply_arrow_udf(score_texts, "score double, predicted int", sanitized_text()),
    )
