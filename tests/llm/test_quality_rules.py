"""Test text metrics against a reference implementation, and robust estimates against exhaustive subset search."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from logloom.llm import quality_rules, queries, robust_covariance
from logloom.llm.robust_covariance import (
    CohortEstimator,
    chi_squared_cdf,
    chi_squared_quantile,
)
from logloom.workspace import scratch_tables
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    load_sample_rows_by_id,
    split_words,
)
from tests.support import collect_row_counts

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_base_metrics(doc_id: int | None, text: str | None, *_) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_chi_squared_quantiles_match_published_values():
    assert chi_squared_quantile(0.95, 1) == pytest.approx(3.8415, abs=1e-4)
    assert chi_squared_quantile(0.999, 6) == pytest.approx(22.4577, abs=1e-4)


def test_base_metrics_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "b ",
        "a\n",
        "😀|",
        "\r\n",
        "\n",
        "\x0b",
        "\u00a0",
        "\u2028",
        "a b a b a ",
        "<é>",
        "\x85\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)]
    distinct_words = [f"w{n}" for n in range(45)]
    texts += [
        " ".join(distinct_words[:n] + distinct_words[:5]) for n in (4, 5, 44, 45)
    ] + [" ".join(distinct_words[:n]) for n in (9, 10)]
    quality_df = quality_rules.evaluate_quality(documents(spark, texts))
    assert collect_row_counts(quality_df, *BASE_COLUMNS) == Counter(
        reference_base_metrics(*row) for row in enumerate(texts)
    )


def test_estimate_matches_minimum_covariance_determinant_subset(spark):
    rng = np.random.default_rng(3)
    points = rng.multivariate_normal([5, -2], [[1, 0.8], [0.8, 1]], 12)
    points = np.vstack([points, rng.normal([8, -7], 0.7, (4, 2))])
    rows = [
        (cohort, (point * cohort).tolist(), n)
        for cohort in (1, 2)
        for n, point in enumerate(points)
    ]
    points_df = spark.createDataFrame(
        rows, "cohort long, point array<double>, salt_key long"
    )
    with scratch_tables(spark) as materialize:
        estimates = (
            CohortEstimator(points_df, 2, [1e-4, 1e-4], support=0.75)
            .raw_estimates(materialize)
            .collect()
        )

    best_subset = np.array(
        min(
            combinations(points, 12),
            key=lambda subset: np.linalg.det(np.cov(np.transpose(subset))),
        )
    )
    covariance = (
        np.cov(best_subset.T, bias=True)
        * 0.75
        / chi_squared_cdf(chi_squared_quantile(0.75, 2), 4)
    )
    assert len(estimates) == 2
    for row in estimates:
        np.testing.assert_allclose(row.center, best_subset.mean(axis=0) * row.cohort)
        np.testing.assert_allclose(
            row.precision, np.linalg.inv(covariance * row.cohort**2).ravel(), rtol=1e-5
        )


@pytest.mark.parametrize("broadcast_cohorts", [0, 100])
def test_outliers_are_detected_per_source(spark, monkeypatch, broadcast_cohorts):
    monkeypatch.setattr(robust_covariance, "_BROADCAST_COHORTS", broadcast_cohorts)

    def make_text(seed: int, is_table: bool) -> str:
        return generate_text(seed, 100 + seed % 90).replace(
            " ", " | " if is_table else " "
        )

    # Each large source has 20% outliers, enough to mask them under a non-robust covariance estimate.
    rows = [(n, make_text(n, n % 5 == 0), "aa", "news") for n in range(300)]
    rows += [(n, make_text(n, n % 5 != 0), "bb", "tables") for n in range(300, 400)]
    rows += [
        (400, make_text(400, True), "aa", "tiny"),
        (401, make_text(401, False), "aa", None),
    ]
    quality_df = quality_rules.evaluate_quality(documents(spark, rows))
    assert collect_row_counts(quality_df, "doc_id", "kept") == Counter(
        (n, n % 5 != 0) for n in range(402)
    )


def test_distances_do_not_depend_on_partitioning(spark):
    docs_df = documents(spark, [generate_text(n, 20 + n % 150) for n in range(300)])
    single_partition, multi_partition = (
        dict(
            quality_rules.evaluate_quality(docs_df.repartition(n))
            .select("doc_id", "distance")
            .collect()
        )
        for n in (1, 7)
    )
    assert single_partition == pytest.approx(multi_partition)


def test_handles_edge_case_rows(spark):
    quality_df = quality_rules.evaluate_quality(make_edge_case_documents(spark))
    assert collect_row_counts(quality_df, *BASE_COLUMNS) == Counter(
        reference_base_metrics(*row) for row in make_edge_case_rows()
    )
    for row in quality_df.collect():
        assert row.kept in ((False,) if row.base_failed else (False, True))
        assert (row.distance is None) == row.base_failed


def test_keeps_identical_texts_and_handles_empty_input(spark):
    assert collect_row_counts(
        quality_rules.evaluate_quality(documents(spark, [generate_text(0, 40)] * 70)),
        "kept",
    ) == {(True,): 70}
    assert quality_rules.evaluate_quality(documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference_and_labels(spark, site_data):
    quality_df = queries.quality_rule_results(spark, site_data)
    labels = load_sample_rows_by_id(site_data, "labels")
    docs_by_id = load_sample_rows_by_id(site_data)
    assert collect_row_counts(quality_df, *BASE_COLUMNS) == Counter(
        reference_base_metrics(doc_id, row["text"])
        for doc_id, row in docs_by_id.items()
    )
    kept_by_id = {row.doc_id: row.kept for row in quality_df.collect()}
    low_quality_kept, high_quality_kept = (
        [
            kept_by_id[doc_id]
            for doc_id, row in labels.items()
            if row["quality"] == label
        ]
        for label in (0, 1)
    )
    assert np.mean(high_quality_kept) >= 0.9 and np.mean(low_quality_kept) <= 0.05
