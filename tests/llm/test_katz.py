"""Test the Katz backoff model against a dictionary-based reference implementation."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from logloom.llm import blocks, katz, queries
from tests.llm.support import (
    documents,
    split_lowercase_words,
    make_edge_case_documents,
    make_edge_case_rows,
    load_sample_rows_by_id,
)

START, END = " start", " end"


class ReferenceKatzModel:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, word in self.ngrams(text):
                for start in range(order):
                    self.followers[context[start:]][word] += 1
        self.factors = [
            self._factors(context_length) for context_length in range(order)
        ]
        self.weights = cache(self._weights)

    def ngrams(self, text: str | None) -> list[tuple[tuple, str]]:
        tokens = [START] * (self.order - 1) + split_lowercase_words(text) + [END]
        return [
            (tuple(tokens[i - self.order + 1 : i]), tokens[i])
            for i in range(self.order - 1, len(tokens))
        ]

    def _factors(self, context_length: int) -> dict[int, float]:
        count_of_counts = Counter(
            c
            for context, counts in self.followers.items()
            if len(context) == context_length
            for c in counts.values()
        )
        return dict(enumerate(katz.good_turing_discounts(count_of_counts, 5), 1))

    def _weights(self, context: tuple) -> tuple[dict[str, float], float]:
        counts = self.followers[context]
        discounted = {
            word: count * self.factors[len(context)].get(count, 1)
            for word, count in counts.items()
        }
        total = counts.total() + (discounted == counts)
        leftover_mass = 1 - math.fsum(discounted.values()) / total
        lower_order_mass = (
            1 - math.fsum(self.probability(context[1:], word) for word in counts)
            if context
            else 1
        )
        return {
            word: count / total for word, count in discounted.items()
        }, leftover_mass / lower_order_mass

    def probability(self, context: tuple, word: str) -> float:
        observed_probs, backoff = self.weights(context)
        return observed_probs.get(word) or backoff * (
            self.probability(context[1:], word) if context else 1
        )

    def row(self, text: str | None) -> tuple:
        counts = self.followers[()]
        ngrams = self.ngrams(text)
        smoothed_total = counts.total() + len(counts) + 1
        base_score = sum(
            math.log10((counts[word] + 1) / smoothed_total) for _, word in ngrams
        )
        score = sum(math.log10(self.probability(*ngram)) for ngram in ngrams)
        return len(ngrams), sum(word in counts for _, word in ngrams), base_score, score


def generate_zipf_texts(seed: int, count: int, n_words: int = 5000) -> list[str]:
    """Generate Zipf-distributed texts in which one word makes up a third of the tokens and many are rare."""
    rng = random.Random(seed)
    words = [f"W{rank}" for rank in range(n_words)]
    weights = [(rank + 1) ** -1.4 for rank in range(n_words)]
    return [
        " ".join(rng.choices(words, weights, k=rng.randrange(30))) for _ in range(count)
    ]


def assert_scores(scored_df, rows: list[tuple], reference: ReferenceKatzModel) -> None:
    actual = sorted((repr(row[0]), *row[1:]) for row in scored_df.collect())
    expected = sorted((repr(doc_id), *reference.row(text)) for doc_id, text, *_ in rows)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    np.testing.assert_allclose(
        [row[3:] for row in actual], [row[3:] for row in expected], rtol=1e-9
    )


@given(st.lists(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300))))
def test_blocks_round_trip(lists):
    values = np.array(sum(lists, []), np.int64)
    packed = blocks.pack(values, np.cumsum([0, *map(len, lists)]))
    assert [
        blocks.unpack(packed[i : i + 1]).tolist() for i in range(len(lists))
    ] == lists
    assert blocks.unpack(packed).tolist() == values.tolist()


def test_discounted_mass_equals_singleton_mass():
    count_of_counts = {1: 1000, 2: 300, 3: 150, 4: 90, 5: 60, 6: 40}
    factors = katz.good_turing_discounts(count_of_counts, 5)
    assert factors[:2] == pytest.approx([(0.6 - 0.24) / 0.76, (0.75 - 0.24) / 0.76])
    assert sum(
        (1 - factor) * count * count_of_counts[count]
        for count, factor in enumerate(factors, 1)
    ) == pytest.approx(count_of_counts[1])


def test_discount_cutoff_is_lowered_for_irregular_counts():
    assert (
        len(
            katz.good_turing_discounts(
                {1: 1000, 2: 300, 3: 150, 4: 90, 5: 200, 6: 40}, 5
            )
        )
        == 3
    )
    assert katz.good_turing_discounts({2: 50, 4: 10}, 5) == []


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_match_reference_model(spark, tmp_path, order):
    train_texts = generate_zipf_texts(0, 300)
    test_texts = generate_zipf_texts(1, 60, n_words=9000)
    katz.train(documents(spark, train_texts), str(tmp_path), order, shard_tokens=200)
    model = katz.KatzModel.load(spark, str(tmp_path))
    reference = ReferenceKatzModel(train_texts, order)
    assert all(reference.factors) and all(
        len(layout.spread[0]) for layout in model.layouts.values()
    )

    rows = list(enumerate([*test_texts, *train_texts[:20], "w0 never-met " * 150_000]))
    assert_scores(model.score(documents(spark, rows)), rows, reference)


def test_hot_key_limit_does_not_affect_scores(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(katz, "MAX_HOT_KEYS", 5)
    train_texts = generate_zipf_texts(4, 300)
    model = katz.train(
        documents(spark, train_texts), str(tmp_path), order=3, shard_tokens=100
    )
    assert all(0 < len(layout.spread[0]) <= 5 for layout in model.layouts.values())

    rows = list(enumerate([*generate_zipf_texts(5, 40), "w0 w1 " * 150_000]))
    assert_scores(
        model.score(documents(spark, rows)), rows, ReferenceKatzModel(train_texts, 3)
    )


def test_stored_probabilities_sum_to_one_for_each_context(spark, tmp_path):
    model = katz.train(
        documents(spark, generate_zipf_texts(2, 200) + ["always together"] * 9),
        str(tmp_path),
        order=3,
    )
    rows_by_context = defaultdict(list)
    for table in model.tables.values():
        for row in table.collect():
            rows_by_context[tuple(row.context)].append(row)

    def compute_distribution(context: tuple) -> np.ndarray:
        if not context:
            return model.unigrams.probabilities(
                np.arange(model.vocabulary.classes.n_words + 1)
            )
        probs = compute_distribution(context[1:]) * rows_by_context[context][0].backoff
        for row in rows_by_context[context]:
            probs[row.words] = np.array(row.discounted_counts) / row.total
        return probs

    assert max(map(len, rows_by_context.values())) > 1
    np.testing.assert_allclose(
        [compute_distribution(context).sum() for context in [(), *rows_by_context]],
        1,
        rtol=1e-12,
    )


def test_handles_edge_case_rows(spark, tmp_path):
    docs_df = make_edge_case_documents(spark)
    reference = ReferenceKatzModel([row[1] for row in make_edge_case_rows()], 2)
    assert_scores(
        katz.train(docs_df, str(tmp_path)).score(docs_df),
        make_edge_case_rows(),
        reference,
    )


def test_handles_empty_input(spark, tmp_path):
    model = katz.train(documents(spark, []), str(tmp_path), order=3)
    assert model.score(documents(spark, [])).count() == 0
    assert tuple(model.score(documents(spark, ["two words"])).first()) == (
        0,
        3,
        0,
        0.0,
        0.0,
    )


@pytest.mark.parametrize("learned", [0, 1])
def test_handles_batches_and_shards_without_training_data(spark, tmp_path, learned):
    rows = list(enumerate(["a b a", *generate_zipf_texts(3, 20)]))
    _, scored_df = katz.train_and_score(
        documents(spark, rows), col("doc_id") < learned, str(tmp_path)
    )
    assert_scores(scored_df, rows, ReferenceKatzModel(["a b a"][:learned], 2))


def test_sample_corpus_matches_reference(spark, site_data):
    texts = {
        doc_id: row["text"] for doc_id, row in load_sample_rows_by_id(site_data).items()
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceKatzModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids], 2
    )
    scored_df = queries.katz_scores(spark, site_data)

    assert_scores(
        scored_df.drop("held_out", "train_tokens"), list(texts.items()), reference
    )
    held_out_rows = scored_df.filter("held_out").collect()
    assert {row.doc_id for row in held_out_rows} == held_out_ids
    assert held_out_rows[0].train_tokens == reference.followers[()].total()
    assert sum(row.score for row in held_out_rows) > sum(
        row.base_score for row in held_out_rows
    )
