"""Quality rules: two fixed thresholds, plus outlier detection per language and source.

Each text is represented by a feature vector of statistics. The mean and covariance are estimated
robustly per cohort, so that low-quality texts cannot mask themselves by shifting the mean, and
outliers are rejected by Mahalanobis distance. Everything runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    explode,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    min_by,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from logloom.llm.corpus import document_id, join_salted, sanitized_text
from logloom.llm.robust_covariance import CohortEstimator, chi_squared_quantile
from logloom.workspace import checkpoint, scratch_tables

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5

_WORD = r"[^\x20\x09-\x0D]+"

# Feature expressions, each with a minimum standard deviation that applies even in a uniform cohort.
# Log and square root transforms bring counts and ratios closer to a normal distribution.
FEATURE_MIN_STDDEVS = {
    "ln(n_words)": 0.5,
    "ln(word_chars / n_words)": 0.1,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_capitals / word_chars)": 0.06,
    "sqrt(n_dup_lines / n_lines)": 0.2,
    "sqrt(n_repeat_words / n_words)": 0.15,
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, no matter how often the lambdas in ``body`` reference it."""
    return transform(array(value), body)[0]


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the given sorted start positions."""
    increments = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS))
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by windows that occur more than once.

    Most texts have no duplicate window hashes and are skipped. For the rest, windows are sorted by
    hash and then by their words, so that duplicates are adjacent.
    """

    def slice_window(start: Column) -> Column:
        return F.slice(words, start, WINDOW_WORDS)

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            neighbours = [get(sorted_windows, i + offset) for offset in (-1, 1)]
            matches_prev, matches_next = [
                (other["hash"] == window["hash"]) & (other["words"] == window["words"])
                for other in neighbours
            ]
            return matches_prev | matches_next

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_from_hashes(hashes: Column) -> Column:
        windows = transform(
            hashes,
            lambda h, i: struct(
                h.alias("hash"), slice_window(i + 1).alias("words"), i.alias("start")
            ),
        )
        n_repeated = _let(
            _let(sort_array(windows), find_duplicate_starts), _count_covered_words
        )
        return when(_count_duplicates(hashes) > 0, n_repeated).otherwise(0)

    starts = sequence(lit(1), size(words) - (WINDOW_WORDS - 1))
    hashes = transform(starts, lambda start: xxhash64(slice_window(start)))
    return when(size(words) > WINDOW_WORDS, _let(hashes, count_from_hashes)).otherwise(
        0
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of text statistics. Words are runs of characters other than ASCII whitespace.

    ``word_chars`` counts the code points in words, ``n_symbols`` those in :data:`SYMBOLS` and ``n_capitals``
    the uppercase letters. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate
    an earlier line. ``n_repeat_words`` counts the words in five-word windows that occur more than once.
    """

    def build_struct(text: Column, words: Column, lines: Column) -> Column:
        fields = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(f"[{SYMBOLS}]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_lines": size(lines),
            "n_dup_lines": _count_duplicates(lines),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in fields.items()]
        )

    def split_and_count(text: Column) -> Column:
        words = regexp_extract_all(text, lit(_WORD), 0)
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))
        return _let(
            words,
            lambda words: _let(lines, lambda lines: build_struct(text, words, lines)),
        )

    return _let(text, split_and_count)


def _cohort_keys() -> Column:
    """Return a document's cohort keys, most specific first: language and source, language, whole corpus."""
    levels = (["lang", "source"], ["lang"], [])
    return array(
        *[xxhash64(to_json(struct(lit(len(columns)), *columns))) for columns in levels]
    )


def _select_reference_cohorts(points: DataFrame, min_cohort_size: int) -> DataFrame:
    """Map each ``home`` (language and source) to its most specific ``cohort`` of sufficient size, or to the corpus."""
    counts = points.groupBy("cohorts").count()
    levels = counts.select(
        col("cohorts")[0].alias("home"),
        "count",
        posexplode("cohorts").alias("level", "cohort"),
    )
    sizes = levels.groupBy("cohort").agg(F.sum("count").alias("size"))
    levels = join_salted(levels, sizes, "cohort", spread_by="home")
    eligible = levels.filter((col("size") >= min_cohort_size) | (col("level") == 2))
    return eligible.groupBy("home").agg(min_by("cohort", "level").alias("cohort"))


def evaluate_quality(
    docs: DataFrame,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    support: float = 0.75,
    quantile: float = 0.999,
    min_cohort_size: int = 50,
) -> DataFrame:
    """Return ``doc_id``, the :func:`text_statistics`, ``base_failed``, ``distance`` and ``kept`` for each row.

    A text fails the base rules if it has fewer than ``min_words`` words (including null and empty texts)
    or more than ``max_repeat_percent`` of its words are in repeated windows. Its distance is then null.
    Other texts are kept if their distance is at or below the ``quantile`` expected for normal data.

    Each ``lang`` and ``source`` combination, with null treated as a value, has its own estimate, which
    tolerates an outlier fraction of up to ``1 - support``. Cohorts with fewer than ``min_cohort_size``
    texts fall back to the estimate for their language or, if that is also too small, for the corpus.

    Long texts are not truncated. Duplicate rows are each counted and evaluated, null ids are preserved,
    and other columns are ignored. Empty input produces empty output.
    """
    n_words = col("n_words")
    base_failed = (n_words < max(min_words, 1)) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    doc_stats = checkpoint(
        docs.select(
            document_id(),
            _cohort_keys().alias("cohorts"),
            inline(array(text_statistics(sanitized_text()))),
        )
    )
    output_cols = [name for name in doc_stats.columns if name != "cohorts"]
    doc_stats = doc_stats.withColumns(
        {
            "base_failed": base_failed,
            "point": when(~base_failed, array(*map(expr, FEATURE_MIN_STDDEVS))),
            "salt_key": xxhash64(*output_cols),
        }
    )

    with scratch_tables(docs.sparkSession) as materialize:
        valid_docs = doc_stats.filter(~col("base_failed"))
        cohort_mapping = materialize(
            _select_reference_cohorts(valid_docs, min_cohort_size)
        )
        members = valid_docs.select(
            explode("cohorts").alias("cohort"), "point", "salt_key"
        )
        reference_cohorts = materialize(cohort_mapping.select("cohort").distinct())
        points = materialize(
            members.join(reference_cohorts, "cohort", "left_semi").hint("rebalance")
        )
        estimator = CohortEstimator(
            points, cohort_mapping.count(), list(FEATURE_MIN_STDDEVS.values()), support
        )
        estimates = materialize(
            estimator.reweighted(estimator.raw_estimates(materialize))
        )
        estimates = checkpoint(
            cohort_mapping.join(estimates, "cohort").selectExpr(
                "home AS cohort", "center", "precision"
            )
        )

    scored = estimator.with_estimates(
        doc_stats.withColumn("cohort", col("cohorts")[0]), estimates
    )
    scored = scored.select(
        *output_cols,
        "base_failed",
        sqrt(F.abs(estimator.squared_distance())).alias("distance"),
    )
    threshold = chi_squared_quantile(quantile, len(FEATURE_MIN_STDDEVS)) ** 0.5
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("distance") <= threshold)
    )
