"""Tests for language identification and the quality classifier, using brute-force results and held-out texts."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from logloom.llm import crf, language_id, quality_classifier, queries
from logloom.llm.corpus import collect_labelled_sample
from tests.llm.support import (
    SYLLABLES,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    load_sample_rows_by_id,
)
from tests.support import compute_roc_auc, collect_row_counts


@pytest.fixture(scope="module")
def languages(spark):
    rows = [
        (n, generate_text(n, 80, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    return language_id.train(documents(spark, rows))


def junk(seed: int) -> str:
    """Generate synthetic low-quality text with all caps, extra symbols or repeated words."""
    corrupt_word = [
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word}###",
        lambda word: f"{word} " * 9,
    ][seed % 3]
    return " ".join(map(corrupt_word, generate_text(seed, 40).split()))


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 3, 3, 4, 9])
    emissions = rng.uniform(0.1, 2, (9, 3))
    transitions = rng.uniform(0.1, 2, (3, 3))
    marginals = np.zeros((9, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(np.unique(offsets)):
        paths = np.array(list(product(range(3), repeat=end - start)))
        weights = emissions[np.arange(start, end), paths].prod(1) * transitions[
            paths[:, :-1], paths[:, 1:]
        ].prod(1)
        for path, weight in zip(paths, weights / weights.sum()):
            marginals[np.arange(start, end), path] += weight
            np.add.at(transition_counts, (path[:-1], path[1:]), weight)

    messages = crf.forward_backward(emissions, transitions, offsets)
    np.testing.assert_allclose(messages.marginals(), marginals)
    np.testing.assert_allclose(
        messages.expected_moves(
            emissions, transitions, np.setdiff1d(range(9), offsets)
        ),
        transition_counts,
    )


def test_code_switched_text_is_split_at_language_boundaries(spark, languages):
    text = f"{generate_text(100, 30, 'bb')} {generate_text(101, 10, 'cc')} 2024 {generate_text(102, 9, 'cc')} {generate_text(103, 10, 'aa')}"
    row = language_id.identify_languages(documents(spark, [text]), languages).first()
    assert list(map(tuple, row.spans)) == [
        ("bb", 0, 30),
        ("cc", 30, 20),
        ("aa", 50, 10),
    ]
    assert (row.lang_pred, row.score) == ("bb", pytest.approx(30 / 59, abs=0.02))


def test_reloaded_language_model_predicts_same_labels(spark, languages, tmp_path):
    languages.save(spark, str(tmp_path))
    texts = pa.array([f"{generate_text(0, 3, 'aa')} {generate_text(0, 3, 'cc')}"])
    assert language_id.LanguageModel.load(spark, str(tmp_path)).label(
        texts
    ) == languages.label(texts)


def test_same_language_transitions_have_highest_weight(languages):
    assert (languages.transition_weights.argmax(axis=1) == range(3)).all()


def test_language_id_handles_edge_case_rows(spark, languages):
    docs = make_edge_case_documents(spark)
    rows = language_id.identify_languages(docs, language_id.train(docs)).collect()
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert Counter(row.doc_id for row in rows if row.lang_pred == "und") == Counter(
        [1, 2, 3, 4, None]
    )
    assert (
        language_id.identify_languages(docs.filter("doc_id = 7"), languages)
        .first()
        .score
        > 0.99
    )


def test_language_filter_drops_non_alphabetic_and_heavily_mixed_texts(spark, languages):
    parts = [generate_text(200, 40, lang) for lang in SYLLABLES]
    docs = documents(
        spark, [parts[0], " ".join(parts[:2]), " ".join(parts), "1 2 3", None]
    )
    assert collect_row_counts(
        language_id.drop_unidentified(docs, languages)
    ) == collect_row_counts(docs.filter("doc_id < 2"))


def test_language_is_undetermined_without_training_labels(spark):
    docs = documents(spark, ["some words", "42"])
    for model in (language_id.train(docs), language_id.train(documents(spark, []))):
        assert collect_row_counts(
            language_id.identify_languages(docs, model), "lang_pred", "score"
        ) == {("und", 0.0): 2}
        assert collect_row_counts(
            language_id.drop_unidentified(docs, model), "doc_id"
        ) == {(0,): 1}
        assert (
            language_id.identify_languages(documents(spark, []), model).collect() == []
        )


def test_language_id_accuracy_on_sample_corpus(spark, site_data):
    ground_truth = load_sample_rows_by_id(site_data)
    rows = queries.languages(spark, site_data).collect()
    assert sorted(row.doc_id for row in rows) == sorted(ground_truth)
    assert (
        np.mean(
            [
                row.lang_pred == ground_truth[row.doc_id]["lang"]
                for row in rows
                if row.held_out
            ]
        )
        >= 0.98
    )


def test_sample_respects_max_bytes_and_is_independent_of_partitioning(spark):
    rows = [(n, generate_text(n, 30), "aa" if n % 10 else "bb") for n in range(600)] + [
        (600, generate_text(0, 9000), "bb")
    ]
    sample = collect_labelled_sample(documents(spark, rows), "lang", max_bytes=20_000)
    assert (
        10_000
        < sum(len(text.encode()) for text in sample["text"].to_pylist())
        <= 20_000
    )
    assert min(Counter(sample["label"].to_pylist()).values()) > 0.4 * sample.num_rows
    assert sum(sample["weight"].to_pylist()) == pytest.approx(601)
    assert sample == collect_labelled_sample(
        documents(spark, rows[::-1]).repartition(7), "lang", max_bytes=20_000
    )


def test_sampling_handles_null_doc_ids(spark):
    sample = collect_labelled_sample(
        documents(spark, [(None, generate_text(n, 30), "aa") for n in range(600)]),
        "lang",
        20_000,
    )
    assert (
        10_000
        < sum(len(text.encode()) for text in sample["text"].to_pylist())
        <= 20_000
    )


@pytest.mark.parametrize("max_languages", [3, 20])
def test_language_model_respects_max_languages_with_noisy_labels(spark, max_languages):
    rows = [
        (n, generate_text(n, 80, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    noisy_rows = [(n, "word", f"stray {n}") for n in range(1000, 4000)]
    model = language_id.train(
        documents(spark, rows + noisy_rows), steps=20, max_languages=max_languages
    )
    assert (
        model.languages
        == [*SYLLABLES, *(lang for *_, lang in noisy_rows)][:max_languages]
    )
    assert all(
        row.lang_pred == row.lang
        for row in language_id.identify_languages(
            documents(spark, rows), model
        ).collect()
    )


def test_reloaded_quality_classifier_labels_held_out_texts_correctly(spark, tmp_path):
    docs = documents(
        spark, [generate_text(n, 60) if n % 4 else junk(n) for n in range(240)]
    )
    labels = docs.filter("doc_id < 160").select(
        "doc_id", (col("doc_id") % 4 > 0).alias("quality")
    )
    quality_classifier.train(docs, labels).save(spark, str(tmp_path))
    model = quality_classifier.SubwordClassifier.load(spark, str(tmp_path))
    scored = quality_classifier.classify(docs.filter("doc_id >= 160"), model)
    assert all(row.predicted == (row.doc_id % 4 > 0) for row in scored.collect())


def test_classifier_learns_single_discriminative_word_in_long_texts(spark):
    docs = documents(
        spark,
        [generate_text(n, 300) + (" spamword" if n % 2 else "") for n in range(400)],
    )
    labels = docs.filter("doc_id < 300").select(
        "doc_id", (col("doc_id") % 2).alias("spam")
    )
    scored = quality_classifier.classify(
        docs.filter("doc_id >= 300"), quality_classifier.train(docs, labels, "spam")
    )
    rows = scored.collect()
    assert (
        compute_roc_auc(
            *[
                [row.score for row in rows if row.doc_id % 2 == label]
                for label in (1, 0)
            ]
        )
        >= 0.95
    )


def test_scores_match_softmax_of_mean_pooled_embeddings(spark):
    rng = np.random.default_rng(0)
    texts = ["a", "é é word", "", generate_text(0, 50)]
    shapes = [(1 << quality_classifier._BUCKET_BITS, 3), (2, 3), 2]
    model = quality_classifier.SubwordClassifier(
        *[rng.normal(0, 2, shape) for shape in shapes]
    )
    bags = list(quality_classifier._FeatureBags.of(pa.array(texts)).shares(len(texts)))
    assert [weights.sum() for _, weights in bags] == pytest.approx([1, 1, 0, 1])

    exp_logits = [
        np.exp(model.outputs @ (weights @ model.embeddings[buckets]) + model.biases)
        for buckets, weights in bags
    ]
    scored = (
        quality_classifier.classify(documents(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in scored] == pytest.approx(
        [pos / (neg + pos) for neg, pos in exp_logits], abs=1e-6
    )


def test_quality_classifier_handles_edge_case_rows_and_labels(spark):
    docs = make_edge_case_documents(spark)
    labels = [
        (1, 0),
        (2, 0),
        (7, 1),
        (8, 1),
        (8, 1),
        (9, 0),
        (9, 1),
        (10, None),
        (None, 1),
        (5, 7),
        (404, 1),
    ]
    model = quality_classifier.train(
        docs, spark.createDataFrame(labels, "doc_id long, quality int"), steps=500
    )
    rows = quality_classifier.classify(docs, model).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert len({row.score for row in rows if not (row.text or "").strip()}) == 1


def test_quality_score_is_one_half_without_training_labels(spark):
    model = quality_classifier.train(
        documents(spark, []), spark.createDataFrame([], "doc_id long, quality int")
    )
    assert collect_row_counts(
        quality_classifier.classify(documents(spark, ["a b", None]), model), "score"
    ) == {(0.5,): 2}
    assert quality_classifier.classify(documents(spark, []), model).collect() == []


def test_quality_classifier_accuracy_and_auc_on_sample_corpus(spark, site_data):
    labels = load_sample_rows_by_id(site_data, "labels")
    rows = queries.quality_scores(spark, site_data).collect()
    held_out = [
        (row, labels[row.doc_id]["quality"])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert len(rows) == len(load_sample_rows_by_id(site_data))
    assert np.mean([row.predicted == y_true for row, y_true in held_out]) >= 0.97
    assert (
        compute_roc_auc(
            *[
                [row.score for row, y_true in held_out if y_true == label]
                for label in (1, 0)
            ]
        )
        >= 0.98
    )
