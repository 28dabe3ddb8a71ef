"""An n-gram language model with Katz backoff (Katz, 1987), with sharded training, storage and scoring.

The probability of a word observed after a context is its Good-Turing discounted count divided by the
context's total count. For any other word, it is the context's backoff weight times the word's
lower-order probability. The weight redistributes exactly the mass reserved by discounting, so each
context's probabilities sum to 1 over the vocabulary plus a single out-of-vocabulary class.

N-grams are sharded by context, except that hot contexts are spread across all shards to avoid skew.
Tokens are shuffled to the highest-order shards first, and lookup misses back off to the next lower
order. Nothing is pruned. Only the lists of hot contexts and hot shards are broadcast, and
:data:`MAX_HOT_KEYS` bounds them regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from logloom.llm.arrays import (
    binary_array,
    list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
)
from logloom.llm.blocks import pack_by_route, pack, unpack
from logloom.llm.tasks import (
    Batches,
    slice_batches,
    salted_key,
    map_batches,
    map_groups,
    map_cogroups,
)
from logloom.llm.vocabulary import (
    FrequencyClasses,
    Vocabulary,
    count_words,
    tokenize_corpus,
    merge_counts,
)
from logloom.session import get_shuffle_partitions
from logloom.sources import storage
from logloom.workspace import Materializer, checkpoint, materializing, scratch_tables

SHARD_TOKENS = 1 << 20

# A hot context or shard must hold more than 1 / MAX_HOT_KEYS of all tokens, which caps the number of hot keys.
MAX_HOT_KEYS = 1 << 20

# Approximate slice size for unpacking blocks, measured on the last-word column.
_SLICE_BYTES = 2 << 20

# Columns of word ids, in text order.
NGrams = list[np.ndarray]


def good_turing_discounts(
    counts_of_counts: Mapping[int, int], limit: int
) -> list[float]:
    """Return the Katz discount factors for counts 1, 2 and so on. Counts beyond the list are not discounted.

    Small or repetitive corpora produce factors outside (0, 1], so ``limit`` is lowered until all are in range.
    """
    n = [counts_of_counts.get(count, 0) for count in range(limit + 2)]
    for cutoff in range(limit, 1, -1):
        if (
            all(n[1 : cutoff + 1])
            and (correction := (cutoff + 1) * n[cutoff + 1] / n[1]) < 1
        ):
            ratios = [
                (count + 1) * n[count + 1] / (count * n[count])
                for count in range(1, cutoff + 1)
            ]
            factors = [(ratio - correction) / (1 - correction) for ratio in ratios]
            if all(0 < factor <= 1 for factor in factors):
                return factors
    return []


class _Unigrams(NamedTuple):
    """Unigram probabilities by frequency class, the base case of the backoff recursion."""

    classes: FrequencyClasses
    by_class: np.ndarray

    @classmethod
    def of(cls, classes: FrequencyClasses, discount_limit: int) -> _Unigrams:
        counts = classes.counts[:-1]
        sizes = np.diff(classes.first_ids)
        factors = np.array(
            [
                *good_turing_discounts(
                    dict(zip(counts.tolist(), sizes.tolist())), discount_limit
                ),
                1.0,
            ]
        )
        discounted = counts * factors[np.minimum(counts, len(factors)) - 1]
        reserved_mass = float((counts - discounted) @ sizes)
        return cls(
            classes,
            np.append(discounted, reserved_mass or 1.0)
            / (classes.n_tokens + (reserved_mass == 0)),
        )

    def probabilities(self, ids: np.ndarray) -> np.ndarray:
        return self.by_class[self.classes.of(ids)]


def _ngram_column_names(order: int) -> list[str]:
    """Return the n-gram column names, numbered back from the last word so that backing off just drops the first."""
    return [f"word_{lag}" for lag in reversed(range(order))]


def _block_schema(*names: str) -> str:
    return ", ".join(["route long", "size long", *(f"{name} binary" for name in names)])


def _composite_keys(columns: NGrams) -> pa.Array:
    """Combine the columns into one collision-free key per row."""
    if len(columns) == 1:
        return pa.array(columns[0])
    return binary_array(
        np.column_stack(columns).ravel(), np.arange(len(columns[0]) + 1) * len(columns)
    )


def _find(queries: NGrams, candidates: NGrams) -> np.ndarray:
    """Return the index of each query row in ``candidates``, or -1 if it is missing."""
    return (
        pc.index_in(_composite_keys(queries), value_set=_composite_keys(candidates))
        .fill_null(-1)
        .to_numpy()
    )


def _context_columns(contexts: pa.ChunkedArray, order: int) -> NGrams:
    return list(pc.list_flatten(contexts).to_numpy().reshape(-1, order - 1).T)


class _ShardLayout(NamedTuple):
    """Hash partitioning for one n-gram order. Hot contexts, listed in ``spread``, are salted with the next word."""

    order: int
    n_shards: int
    spread: NGrams
    spread_backoffs: np.ndarray | None = None

    def shards_of(self, ngrams: NGrams) -> np.ndarray:
        *context, word = ngrams[-self.order :]
        hashes = np.zeros(len(word), np.uint64)
        for column in (*context, word * (_find(context, self.spread) >= 0)):
            hashes = mix64(hashes + column.view(np.uint64) + 1)
        return (hashes % self.n_shards).view(np.int64)


class _Shard:
    """An in-memory lookup table for one shard of one n-gram order."""

    def __init__(self, rows: pa.Table, layout: _ShardLayout, n_words: int):
        self._layout, self._radix = layout, n_words + 1
        row_idx = offsets_to_parent_indices(
            lengths_to_offsets(pc.list_value_length(rows["words"]).to_numpy())
        )
        self._grams = row_idx * self._radix + pc.list_flatten(rows["words"]).to_numpy()
        self._probabilities = (
            pc.list_flatten(rows["discounted_counts"]).to_numpy()
            / rows["total"].to_numpy()[row_idx]
        )
        # A hot context may have no n-grams in this shard, and an unseen context has a backoff weight of 1.
        local_contexts = _context_columns(rows["context"], layout.order)
        self._contexts = [
            np.concatenate(parts) for parts in zip(local_contexts, layout.spread)
        ]
        self._backoffs = np.concatenate(
            [rows["backoff"].to_numpy(), layout.spread_backoffs, [1.0]]
        )

    def look_up(self, ngrams: NGrams) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's probability (its context's backoff weight on a miss) and the indices of the misses."""
        *context, word = ngrams[-self._layout.order :]
        context_idx = _find(context, self._contexts).astype(np.int64)
        ngram_idx = _find([context_idx * self._radix + word], [self._grams])
        factors = self._backoffs[context_idx]
        hits = np.flatnonzero(ngram_idx >= 0)
        factors[hits] = self._probabilities[ngram_idx[hits]]
        return factors, np.flatnonzero(ngram_idx < 0)


def _map_ngram_blocks(
    encoded: DataFrame,
    order: int,
    func: Callable[[NGrams, np.ndarray], dict],
    schema: str,
    only_counted: bool = False,
) -> DataFrame:
    """Build blocks by calling ``func`` with each batch's n-grams and the index of each n-gram's text."""

    def build_blocks(batches: Batches) -> Iterator[dict]:
        for row in (
            batch[i : i + 1] for batch in batches for i in range(batch.num_rows)
        ):
            ngrams, offsets = [unpack(row["tokens"])], lengths_to_offsets(
                unpack(row["lengths"])
            )
            # The end-of-text token is also used as left padding.
            while len(ngrams) < order:
                ngrams.insert(0, np.roll(ngrams[0], 1))
                ngrams[0][offsets[:-1]] = ngrams[-1][-1]
            text_idx = offsets_to_parent_indices(offsets)
            selection = (
                (unpack(row["counted"]) > 0)[text_idx] if only_counted else slice(None)
            )
            blocks = func([column[selection] for column in ngrams], text_idx[selection])
            yield {
                "batch": np.repeat(row["batch"].to_numpy(), len(blocks["route"])),
                **blocks,
            }

    return map_batches(encoded.drop("doc_ids"), build_blocks, f"batch long, {schema}")


def _find_hot_shards(requests: DataFrame, tokens_per_salt: int) -> DataFrame:
    """Return each hot ``route`` with over ``tokens_per_salt`` lookups, and its number of salt buckets as ``lanes``."""
    sizes = checkpoint(requests.groupBy("route").agg(F.sum("size").alias("size")))
    limit = max(
        tokens_per_salt, (sizes.agg(F.sum("size")).first()[0] or 0) / MAX_HOT_KEYS
    )
    return sizes.filter(col("size") > limit).select(
        "route", ceil(col("size") / tokens_per_salt).alias("lanes")
    )


@dataclass(frozen=True)
class KatzModel:
    """A persisted Katz backoff model. ``tables`` holds orders 2 and above, with one row per context and shard.

    Each row has the ``context``, its ``backoff`` weight and ``total`` count, and its continuations in that
    shard as ``words`` and ``discounted_counts``.
    """

    vocabulary: Vocabulary
    unigrams: _Unigrams
    tables: dict[int, DataFrame]
    layouts: dict[int, _ShardLayout]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KatzModel:
        """Load a model saved by :func:`train`."""
        settings = storage.read_table(spark, f"{path}/settings").first()
        vocabulary = Vocabulary.of(
            storage.read_table(spark, f"{path}/vocabulary"), settings.word_shards
        )
        model = cls(
            vocabulary,
            _Unigrams.of(vocabulary.classes, settings.discount_limit),
            {},
            {},
        )
        for order in range(2, settings.order + 1):
            model = model._with_table(
                storage.read_table(spark, f"{path}/order_{order}"), settings.gram_shards
            )
        return model

    @property
    def order(self) -> int:
        return len(self.tables) + 1

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        A text's tokens are its words plus an end-of-text token, so a null or empty text has one. ``score`` is
        the text's log10 probability, and ``base_score`` is an add-one smoothed unigram baseline.
        Out-of-vocabulary words share one probability, so interpret the score alongside ``n_known``. A model
        trained on no rows has an empty vocabulary and scores every text 0. Long texts are not truncated, and rows
        with null or duplicate ids are scored normally. Other columns are ignored. Empty input gives empty output.
        """
        with scratch_tables(docs.sparkSession) as keep:
            corpus = tokenize_corpus(docs, lit(False), self.vocabulary.n_shards, keep)
            encoded = keep(self.vocabulary.encode(corpus))
            keep.release(corpus.table)
            return self._score_encoded(encoded, keep)

    def _score_encoded(self, encoded: DataFrame, keep: Materializer) -> DataFrame:
        layout = self.layouts[self.order]
        names = _ngram_column_names(self.order)

        def route_tokens(ngrams: NGrams, text_idx: np.ndarray) -> dict:
            return pack_by_route(
                layout.shards_of(ngrams), {**dict(zip(names, ngrams)), "text": text_idx}
            )

        tokens = _map_ngram_blocks(
            encoded, self.order, route_tokens, _block_schema(*names, "text")
        )
        return checkpoint(
            self._text_scores(encoded, self._log_factors(tokens, self.order, keep))
        )

    def _with_table(self, table: DataFrame, n_shards: int) -> KatzModel:
        order = self.order + 1
        hot = (
            table.filter("is_spread").select("context", "backoff").distinct().toArrow()
        )
        layout = _ShardLayout(
            order,
            n_shards,
            _context_columns(hot["context"], order),
            hot["backoff"].to_numpy(),
        )
        return KatzModel(
            self.vocabulary,
            self.unigrams,
            self.tables | {order: table},
            self.layouts | {order: layout},
        )

    def _ask(
        self,
        order: int,
        requests: DataFrame,
        func: Callable[[_Shard, pa.RecordBatch], Iterator[dict]],
        schema: str,
    ) -> DataFrame:
        """Cogroup n-gram blocks with their shards and apply ``func``. Hot shards are replicated across salt buckets."""
        layout = self.layouts[order]
        n_words = self.vocabulary.classes.n_words

        def process_requests(rows: pa.Table, batches: Batches) -> Iterator[dict]:
            shard = _Shard(rows, layout, n_words)
            for batch in slice_batches(batches, "word_0", _SLICE_BYTES):
                yield from func(shard, batch)

        def salt_routes(df: DataFrame, salt: Column) -> DataFrame:
            salted = df.join(broadcast(hot_shards), "route", "left").withColumn(
                "lane", salt
            )
            route = salted_key(df, "route", layout.n_shards, col("lane"))
            return salted.withColumn("route", route).drop("lanes", "lane")

        tokens_per_salt = 2 * max(
            self.vocabulary.classes.n_tokens // layout.n_shards, SHARD_TOKENS // 16
        )
        hot_shards = _find_hot_shards(requests, tokens_per_salt)
        n_salts = coalesce("lanes", lit(1))
        table = salt_routes(
            self.tables[order].drop("is_spread"), explode(sequence(lit(0), n_salts - 1))
        )
        requests = salt_routes(requests, pmod(xxhash64("batch"), n_salts))
        return map_cogroups(table, requests, "route", process_requests, schema)

    def _log_factors(
        self, tokens: DataFrame, order: int, keep: Materializer
    ) -> DataFrame:
        """Return partial ``sums`` of token log10 probabilities. Each row covers some ``texts`` of one ``batch``."""
        unigrams = self.unigrams
        lower_layout = self.layouts.get(order - 1)
        names = _ngram_column_names(order)

        def score_batch(shard: _Shard, batch: pa.RecordBatch) -> Iterator[dict]:
            ngrams = [unpack(batch[name]) for name in names]
            text_idx = unpack(batch["text"])
            block_idx = offsets_to_parent_indices(
                lengths_to_offsets(batch["size"].to_numpy())
            )
            factors, misses = shard.look_up(ngrams)
            lower_ngrams = [column[misses] for column in ngrams[1:]]
            if lower_layout is None:
                factors[misses] *= unigrams.probabilities(lower_ngrams[0])
            else:
                routes = block_idx[
                    misses
                ] * lower_layout.n_shards + lower_layout.shards_of(lower_ngrams)
                backoff_blocks = pack_by_route(
                    routes,
                    {**dict(zip(names[1:], lower_ngrams)), "text": text_idx[misses]},
                )
                source_block, route = np.divmod(
                    backoff_blocks["route"], lower_layout.n_shards
                )
                yield {
                    **backoff_blocks,
                    "route": route,
                    "batch": batch["batch"].take(source_block),
                }

            group_keys = pa.array(block_idx << 32 | text_idx).dictionary_encode()
            source_block, source_text = np.divmod(
                group_keys.dictionary.to_numpy(), 1 << 32
            )
            sums = np.bincount(group_keys.indices.to_numpy(), np.log10(factors))
            offsets = run_offsets(source_block)
            yield {
                "batch": batch["batch"],
                "texts": pack(source_text, offsets),
                "sums": list_array(sums, offsets),
            }

        schema = f"batch long, texts binary, sums array<double>, {_block_schema(*names[1:], 'text')}"
        results = keep(self._ask(order, tokens, score_batch, schema))
        sums = results.filter(col("route").isNull()).select("batch", "texts", "sums")
        if lower_layout is None:
            return sums
        backoff_requests = results.filter(col("route").isNotNull()).drop(
            "texts", "sums"
        )
        return sums.union(self._log_factors(backoff_requests, order - 1, keep))

    def _text_scores(self, encoded: DataFrame, log_factors: DataFrame) -> DataFrame:
        classes = self.vocabulary.classes
        base_log_probs = np.log10(
            (classes.counts + 1) / (classes.n_tokens + classes.n_words + 1)
        )

        def aggregate_scores(batch: pa.Table, partials: Batches) -> Iterator[dict]:
            ids = unpack(batch["tokens"])
            lengths = unpack(batch["lengths"])
            starts = lengths_to_offsets(lengths)[:-1]
            scores = np.zeros(len(lengths))
            for partial in partials:
                scores += np.bincount(
                    unpack(partial["texts"]),
                    partial["sums"].flatten().to_numpy(),
                    len(lengths),
                )
            yield {
                "doc_id": pc.list_flatten(batch["doc_ids"]).combine_chunks(),
                "n_tokens": lengths,
                "n_known": np.add.reduceat(
                    ids < classes.n_words, starts, dtype=np.int64
                ),
                "base_score": np.add.reduceat(base_log_probs[classes.of(ids)], starts),
                "score": scores,
            }

        schema = (
            "doc_id long, n_tokens long, n_known long, base_score double, score double"
        )
        return map_cogroups(encoded, log_factors, "batch", aggregate_scores, schema)

    def _frequent_contexts(self, n_shards: int) -> NGrams:
        """Return the next order's hot contexts: those over a quarter of a shard, plus the start-of-text context."""
        classes = self.vocabulary.classes
        threshold = max(classes.n_tokens / min(4 * n_shards, MAX_HOT_KEYS), 16)
        if self.order == 1:
            return [
                np.arange(
                    classes.first_ids[np.count_nonzero(classes.counts > threshold)]
                )
            ]
        hot_contexts = (
            self.tables[self.order]
            .filter(col("total") > threshold)
            .select("context", inline(arrays_zip("words", "discounted_counts")))
            .filter(col("discounted_counts") > threshold)
            .select(array_append("context", col("words")).alias("context"))
        )
        columns = _context_columns(hot_contexts.toArrow()["context"], self.order + 1)
        return [np.append(column, self.vocabulary.end_id()) for column in columns]

    def _count_next_order(self, encoded: DataFrame, n_shards: int) -> DataFrame:
        """Return the next ``words``, their ``counts`` and ``lower_mass`` under this model, per context and shard."""
        layout = _ShardLayout(
            self.order + 1, n_shards, self._frequent_contexts(n_shards)
        )
        unigrams = self.unigrams
        lower_layout = self.layouts.get(self.order)
        names = _ngram_column_names(layout.order)

        def route_counts(ngrams: NGrams, _: np.ndarray) -> dict:
            counts = merge_counts(
                [
                    {
                        **dict(zip(names, ngrams)),
                        "count": np.ones(len(ngrams[0]), np.int64),
                    }
                ]
            )
            columns = {name: counts[name].to_numpy() for name in counts.column_names}
            return pack_by_route(
                (lower_layout or layout).shards_of([columns[name] for name in names]),
                columns,
            )

        def add_lower_probability(
            shard: _Shard, batch: pa.RecordBatch
        ) -> Iterator[dict]:
            columns = {name: unpack(batch[name]) for name in (*names, "count")}
            ngrams = [columns[name] for name in names]
            yield pack_by_route(
                layout.shards_of(ngrams),
                {**columns, "lower": shard.look_up(ngrams)[0].view(np.int64)},
            )

        block_cols = [*names, "count"]
        blocks = _map_ngram_blocks(
            encoded,
            layout.order,
            route_counts,
            _block_schema(*block_cols),
            only_counted=True,
        )
        if lower_layout is not None:
            block_cols.append("lower")
            blocks = self._ask(
                self.order, blocks, add_lower_probability, _block_schema(*block_cols)
            )

        def count_shard(batches: Batches) -> Iterator[dict]:
            slices = slice_batches(batches, "word_0", _SLICE_BYTES)
            ngrams = merge_counts(
                {name: unpack(batch[name]) for name in block_cols} for batch in slices
            )
            ngrams = ngrams.sort_by([(name, "ascending") for name in names])
            *context, ids, counts = (
                ngrams[name].to_numpy() for name in (*names, "count")
            )
            probs = (
                unigrams.probabilities(ids)
                if lower_layout is None
                else ngrams["lower"].to_numpy().view(np.float64)
            )
            offsets = run_offsets(*context)
            context = [column[offsets[:-1]] for column in context]
            yield {
                "route": layout.shards_of([*context, ids[offsets[:-1]]]),
                "context": list_array(
                    np.column_stack(context).ravel(),
                    np.arange(len(offsets)) * len(context),
                ),
                "is_spread": _find(context, layout.spread) >= 0,
                "total": np.add.reduceat(counts, offsets[:-1]),
                "lower_mass": np.add.reduceat(probs, offsets[:-1]),
                "words": list_array(ids, offsets),
                "counts": list_array(counts, offsets),
            }

        schema = "route long, context array<long>, is_spread boolean, total long, lower_mass double"
        return map_groups(
            blocks.drop("batch"),
            "route",
            count_shard,
            f"{schema}, words array<long>, counts array<long>",
        )


def _apply_discounts(counted: DataFrame, discount_limit: int) -> DataFrame:
    """Discount one order's counts and compute the backoff weight that normalises each context."""
    low_counts = counted.select(explode("counts").alias("seen")).filter(
        col("seen") <= discount_limit + 1
    )
    factors = good_turing_discounts(
        dict(low_counts.groupBy("seen").count().collect()), discount_limit
    )

    def discount(count: Column) -> Column:
        return count * lit([*factors, 1.0])[least(count - 1, lit(len(factors)))]

    reserved_mass = aggregate(
        "counts", lit(0.0), lambda acc, count: acc + (count - discount(count))
    )
    partials = counted.withColumn("freed", reserved_mass)
    sum_cols = ("total", "freed", "lower_mass")
    hot_totals = (
        partials.filter("is_spread")
        .groupBy("context")
        .agg(*[F.sum(c).alias(f"all_{c}") for c in sum_cols])
    )
    joined = partials.join(broadcast(hot_totals), "context", "left")
    total, reserved_mass, lower_mass = (coalesce(f"all_{c}", c) for c in sum_cols)
    # If nothing was discounted, add a pseudocount to reserve mass for unseen words.
    pseudocount = (reserved_mass == 0).cast("int")
    return joined.select(
        "route",
        "context",
        "is_spread",
        (
            (reserved_mass + pseudocount) / (total + pseudocount) / (1 - lower_mass)
        ).alias("backoff"),
        (total + pseudocount).alias("total"),
        "words",
        transform("counts", discount).alias("discounted_counts"),
    )


def _fit(
    docs: DataFrame,
    is_train: Column,
    path: str,
    order: int,
    discount_limit: int,
    shard_tokens: int,
    keep: Materializer,
) -> tuple[KatzModel, DataFrame]:
    """Fit and save a model, and return it along with all documents encoded with its vocabulary."""
    if order < 2:
        raise ValueError("a backoff model needs an order of at least 2")
    spark = docs.sparkSession
    word_shards = get_shuffle_partitions(spark)
    with materializing(spark):
        corpus = tokenize_corpus(docs, is_train, word_shards, keep)
        vocabulary = Vocabulary.of(
            storage.store(count_words(corpus, keep), f"{path}/vocabulary"), word_shards
        )
        encoded = keep(vocabulary.encode(corpus))
        keep.release(corpus.table)

        model = KatzModel(
            vocabulary, _Unigrams.of(vocabulary.classes, discount_limit), {}, {}
        )
        ngram_shards = max(word_shards, vocabulary.classes.n_tokens // shard_tokens + 1)
        while model.order < order:
            ngram_counts = keep(model._count_next_order(encoded, ngram_shards))
            table = storage.store(
                _apply_discounts(ngram_counts, discount_limit),
                f"{path}/order_{model.order + 1}",
            )
            model = model._with_table(table, ngram_shards)
            keep.release(ngram_counts)

    settings = dict(
        order=order,
        discount_limit=discount_limit,
        word_shards=word_shards,
        gram_shards=ngram_shards,
    )
    settings_df = spark.range(1).select(
        *[lit(value).alias(name) for name, value in settings.items()]
    )
    storage.write_table(settings_df, f"{path}/settings")
    return model, encoded


def train(
    docs: DataFrame,
    path: str,
    order: int = 2,
    discount_limit: int = 5,
    shard_tokens: int = SHARD_TOKENS,
) -> KatzModel:
    """Count n-grams of up to ``order`` tokens in all texts, including duplicates, and save the model to ``path``.

    Counts up to ``discount_limit`` are discounted. A shard holds the n-grams of about ``shard_tokens`` tokens.
    """
    with scratch_tables(docs.sparkSession) as keep:
        return _fit(docs, lit(True), path, order, discount_limit, shard_tokens, keep)[0]


def train_and_score(
    docs: DataFrame,
    is_train: Column,
    path: str,
    order: int = 2,
    discount_limit: int = 5,
    shard_tokens: int = SHARD_TOKENS,
) -> tuple[KatzModel, DataFrame]:
    """:func:`train` on the rows matching ``is_train`` and score all rows, reading the texts only once."""
    with scratch_tables(docs.sparkSession) as keep:
        model, encoded = _fit(
            docs, is_train, path, order, discount_limit, shard_tokens, keep
        )
        return model, model._score_encoded(encoded, keep)
