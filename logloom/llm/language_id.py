"""Word-level language identification with support for code-switched text.

A linear-chain conditional random field (CRF) scores each word by its affixes, character n-grams and
lexicon membership. Learned transition weights resolve ambiguous words from their neighbours.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from logloom.llm import crf
from logloom.llm.arrays import (
    hash_strings,
    list_array,
    offsets_to_parent_indices,
    ranges,
    run_offsets,
    struct_array,
)
from logloom.llm.corpus import (
    collect_labelled_sample,
    sanitized_text,
    with_struct_fields,
)
from logloom.llm.tasks import SLICE_BYTES, apply_arrow_udf
from logloom.llm.weights import load_arrays, save_arrays
from logloom.llm.words import (
    Features,
    hash_to_bucket,
    character_ngrams,
    dictionary_encode_words,
)

UNDETERMINED = "und"

_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<lang: string, first_word: long, n_words: long>>"
_FEATURE_BITS = 18
_LEXICON_WORDS = 500

# All n-grams of these sizes are features. Longer n-grams are used only as prefixes and suffixes.
_NGRAM_SIZES = range(2, 4)
_AFFIX_SIZES = range(4, 6)

# Training text is built from monolingual runs of this mean length, and split into fixed-length CRF chains.
_MEAN_RUN_WORDS = 24
_CHAIN_WORDS = 48
_CHAINS_PER_STEP = 128

# Inference memory scales with words times languages, so slices shrink for models with more languages than this.
_LANGUAGES_PER_SLICE = 8


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _normalise_words(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.utf8_trim(words, string.punctuation))


def _extract_features(words: pa.Array, lexicons: list[pa.Array]) -> Features:
    """Extract hashed features from normalised words. The first buckets indicate membership in each lexicon."""
    parts = [
        (np.arange(len(words)), hash_to_bucket(hash_strings(words), _FEATURE_BITS))
    ]
    sizes = range(_NGRAM_SIZES.start, _AFFIX_SIZES.stop)
    for size, (word_idx, hashes) in zip(sizes, character_ngrams(words, sizes)):
        if size in _AFFIX_SIZES:
            offsets = run_offsets(word_idx)
            affix_idx = np.concatenate([offsets[:-1], offsets[1:] - 1])
            word_idx = word_idx[affix_idx]
            hashes = hashes[affix_idx]
        parts.append((word_idx, hash_to_bucket(hashes, _FEATURE_BITS)))
    for lang_idx, lexicon in enumerate(lexicons):
        matches = np.flatnonzero(
            pc.is_in(words, value_set=lexicon).to_numpy(zero_copy_only=False)
        )
        parts.append((matches, np.full(len(matches), lang_idx, np.int32)))
    word_idx, buckets = map(np.concatenate, zip(*parts))
    return Features(word_idx, buckets, len(words))


@dataclass(frozen=True)
class LanguageModel:
    """A language identification CRF. Its weights take 1 MiB per language, regardless of corpus size."""

    languages: list[str]
    lexicons: list[pa.Array]
    feature_weights: np.ndarray
    transition_weights: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a saved model."""
        arrays = load_arrays(spark, path)
        languages = arrays["languages"].tolist()
        lexicons = [
            pa.array(arrays[f"lexicon {name}"].tolist(), pa.string())
            for name in languages
        ]
        return cls(languages, lexicons, arrays["features"], arrays["transitions"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model so that new data can be labelled without retraining."""
        lexicons = {
            f"lexicon {name}": words.to_pylist()
            for name, words in zip(self.languages, self.lexicons)
        }
        arrays = {
            name: np.array(values, str)
            for name, values in {"languages": self.languages, **lexicons}.items()
        }
        save_arrays(
            spark,
            path,
            {
                "features": self.feature_weights,
                "transitions": self.transition_weights,
                **arrays,
            },
        )

    def label(self, texts: pa.Array) -> pa.Array:
        """Return a struct per text with the fields described in :func:`identify_languages`."""
        if not self.languages:
            span_type = pa.struct(
                {"lang": pa.string(), "first_word": pa.int64(), "n_words": pa.int64()}
            )
            empty_spans = list_array(
                pa.array([], span_type), np.zeros(len(texts) + 1, np.int64)
            )
            return struct_array(
                lang_pred=[UNDETERMINED] * len(texts),
                score=np.zeros(len(texts)),
                spans=empty_spans,
            )

        words = dictionary_encode_words(texts)
        # Words without letters get uniform emissions, so their neighbours determine their language.
        has_letter = _has_letter(words.distinct)
        scores = _extract_features(
            _normalise_words(words.distinct), self.lexicons
        ).summed(self.feature_weights)
        emissions = crf.potentials(scores * has_letter[:, None]).take(
            words.codes, axis=0
        )
        marginals = crf.forward_backward(
            emissions, np.exp(self.transition_weights), words.offsets
        ).marginals()

        text_idx = offsets_to_parent_indices(words.offsets)
        letter_mask = has_letter[words.codes]
        expected_counts = np.stack(
            [
                np.bincount(text_idx, column * letter_mask, len(texts))
                for column in marginals.T
            ]
        )
        totals = expected_counts.sum(axis=0)
        names = pa.array([*self.languages, UNDETERMINED])

        labels = marginals.argmax(axis=1)
        runs = run_offsets(text_idx, labels)
        starts = runs[:-1]
        spans = struct_array(
            lang=names.take(labels[starts]),
            first_word=starts - words.offsets[text_idx[starts]],
            n_words=np.diff(runs),
        )
        return struct_array(
            lang_pred=names.take(
                np.where(
                    totals > 0, expected_counts.argmax(axis=0), len(self.languages)
                )
            ),
            score=expected_counts.max(axis=0) / np.where(totals > 0, totals, 1),
            spans=list_array(spans, np.searchsorted(starts, words.offsets)),
        )


def _code_switched_order(offsets: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return word indices shuffled in random-length runs, to simulate code-switched text with word-level labels."""
    segment_ids = np.cumsum(rng.random(offsets[-1]) < 1 / _MEAN_RUN_WORDS)
    runs = run_offsets(offsets_to_parent_indices(offsets), segment_ids)
    permutation = rng.permutation(len(runs) - 1)
    return ranges(runs[permutation], np.diff(runs)[permutation])


def _gradients(
    model: LanguageModel, features: Features, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood gradients (observed minus expected counts) for feature and transition weights."""
    n_labels = len(model.languages)
    positions = np.arange(len(labels))
    emissions = crf.potentials(features.summed(model.feature_weights))
    transitions = np.exp(model.transition_weights)
    messages = crf.forward_backward(
        emissions, transitions, np.append(positions[::_CHAIN_WORDS], len(labels))
    )

    residuals = np.eye(n_labels)[labels] - messages.marginals()
    feature_grads = [
        np.bincount(features.buckets, col[features.owners], 1 << _FEATURE_BITS)
        for col in residuals.T
    ]
    to_idx = np.flatnonzero(positions % _CHAIN_WORDS)
    observed = np.bincount(
        labels[to_idx - 1] * n_labels + labels[to_idx], minlength=n_labels**2
    ).reshape(n_labels, -1)
    return np.array(feature_grads, np.float32), observed - messages.expected_moves(
        emissions, transitions, to_idx
    )


def train(
    docs: DataFrame,
    sample_bytes: int = 4 << 20,
    steps: int = 100,
    lr: float = 0.15,
    max_languages: int = 128,
) -> LanguageModel:
    """Train on ``text`` and non-null ``lang`` with ``steps`` AdaGrad updates on the conditional log-likelihood.

    The sample contains up to ``sample_bytes`` of whole documents, split evenly across the ``max_languages``
    most frequent values of ``lang``. This also bounds the size of the model, which every task holds in
    memory, even if the column has many noisy values. Without labelled words, the model has no languages.
    """
    sample = collect_labelled_sample(
        docs, "lang", sample_bytes, max_labels=max_languages
    )
    words = dictionary_encode_words(sample["text"].combine_chunks())
    languages = sorted(set(sample["label"].to_pylist())) if len(words.codes) else []
    weights = np.zeros((len(languages), 1 << _FEATURE_BITS), np.float32), np.zeros(
        (len(languages),) * 2, np.float32
    )
    if not languages:
        return LanguageModel([], [], *weights)

    normalised = _normalise_words(words.distinct).dictionary_encode()
    codes = normalised.indices.to_numpy()[words.codes]
    labels = pc.index_in(sample["label"], pa.array(languages)).to_numpy()[
        offsets_to_parent_indices(words.offsets)
    ]
    lexicons = []
    for lang_idx in range(len(languages)):
        unique_codes, counts = np.unique(codes[labels == lang_idx], return_counts=True)
        top_idx = np.argsort(-counts, kind="stable")[
            : min(_LEXICON_WORDS, np.count_nonzero(counts > 1))
        ]
        lexicons.append(normalised.dictionary.take(unique_codes[top_idx]))
    model = LanguageModel(languages, lexicons, *weights)

    features = _extract_features(normalised.dictionary, lexicons).by_word()
    rng = np.random.default_rng(0)
    remaining = np.zeros(0, np.int64)
    sq_sums = [np.ones_like(param) for param in weights]
    for _ in range(steps):
        if not len(remaining):
            remaining = _code_switched_order(words.offsets, rng)
        batch, remaining = np.split(remaining, [_CHAIN_WORDS * _CHAINS_PER_STEP])
        for param, sq_sum, grad in zip(
            weights,
            sq_sums,
            _gradients(model, features.of(codes[batch]), labels[batch]),
        ):
            sq_sum += grad**2
            param += lr * grad / np.sqrt(sq_sum)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` columns, computed from the text alone.

    ``lang_pred`` is the language with the largest expected share of the words that contain a letter, with
    ties broken alphabetically, and ``score`` is that share. They are ``und`` and 0 if the text is null or
    has no letters, or if the model has no languages. ``spans`` lists the runs of consecutive words with
    the same predicted language, as (``lang``, ``first_word``, ``n_words``).

    Long texts are not truncated, and duplicate rows get identical results. Existing columns with these
    three names are overwritten and all others pass through. Empty input gives empty output.
    """
    slice_bytes = (
        SLICE_BYTES
        * _LANGUAGES_PER_SLICE
        // max(len(model.languages), _LANGUAGES_PER_SLICE)
    )
    return with_struct_fields(
        docs,
        apply_arrow_udf(
            model.label, _RESULT_SCHEMA, sanitized_text(), max_bytes=slice_bytes
        ),
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Filter to rows whose predicted language scores at least ``min_score``, leaving their columns unchanged.

    The default threshold retains bilingual texts. A model with no languages drops only texts without letters.
    """
    if not model.languages:
        return docs.filter(sanitized_text().rlike(r"\p{L}"))
    predictions = identify_languages(
        docs.select(struct("*").alias("row"), "text"), model
    )
    return predictions.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("row.*")
