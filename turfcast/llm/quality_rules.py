"""Quality rules: two fixed thresholds, plus robust outlier detection per language and source.

Text statistics vary by source, so each document is compared with its own group. The comparison
uses a minimum covariance determinant (MCD) estimate, which is robust to low-quality outliers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turfcast.llm.expressions import (
    NON_WHITESPACE_PATTERN,
    bind_once,
    extract_matches,
    null_to_empty,
    index_range,
    with_struct_fields,
)
from turfcast.llm.lookups import join_lookup
from turfcast.llm.robust_covariance import (
    chi_square_quantile,
    fit_mcd,
    squared_mahalanobis_distance,
)
from turfcast.session import staged

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 5

# Outlier detection features. Log and arcsine square root transforms make sizes and proportions roughly
# normal. Each maps to a minimum spread, which applies even when a source has zero variance.
OUTLIER_FEATURE_FLOORS = {
    "ln(n_words)": 0.5,
    "ln(word_chars / n_words)": 0.08,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_capitals / word_chars))": 0.08,
    "asin(sqrt(n_dup_lines / n_lines))": 0.15,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
}


@dataclass(frozen=True)
class RuleSettings:
    """Fixed thresholds and outlier detection settings.

    ``support`` is the fraction of a group used for its MCD estimate; the rest may be arbitrary outliers.
    ``false_alarm_rate`` is the fraction of a normally distributed group that would be rejected.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    support: float = 0.6
    false_alarm_rate: float = 1e-4
    min_group_rows: int = 30

    def __post_init__(self) -> None:
        if (
            self.min_words < 1
            or not 0.5 <= self.support <= 1
            or not 0 < self.false_alarm_rate < 1
        ):
            raise ValueError(
                "min_words must be positive, support in [0.5, 1] and false_alarm_rate in (0, 1)"
            )


def apply_quality_rules(
    docs: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Return one row per input row with ``doc_id``, its :func:`text_statistics` and the rule results.

    ``base_failed`` flags texts that are too short or too repetitive, including null and empty ones.
    These are excluded from fitting. Other rows get the Mahalanobis ``distance`` from their ``lang`` and
    ``source`` group, falling back to the language if the group has fewer than ``min_group_rows`` valid rows,
    then to the whole corpus, regardless of size, if the language also has too few. ``kept`` is true for rows
    that pass both the thresholds and the distance check. A null language or source forms its own group,
    duplicate rows are each counted, and other columns are ignored.
    """
    texts = docs.select(
        "doc_id", "text", F.col("lang").cast("string"), F.col("source").cast("string")
    )
    too_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > settings.max_repeat_percent * F.col("n_words")
    doc_stats = staged(
        with_struct_fields(texts, text_statistics(null_to_empty("text")))
        .withColumn(
            "base_failed", (F.col("n_words") < settings.min_words) | too_repetitive
        )
        .drop("text")
    )
    doc_features = doc_stats.withColumn(
        "vector",
        F.when(~F.col("base_failed"), F.array(*map(F.expr, OUTLIER_FEATURE_FLOORS))),
    )
    corpus_key = F.lit("corpus")
    population_keys = {
        "in_source": _population_key("lang", "source"),
        "in_language": _population_key("lang"),
        "in_corpus": corpus_key,
    }
    points = doc_features.filter(~F.col("base_failed")).select(
        F.explode(F.array(*population_keys.values())).alias("population"), "vector"
    )
    min_rows = F.when(F.col("population") == corpus_key, 1).otherwise(
        settings.min_group_rows
    )
    mcd_estimates = fit_mcd(
        points, list(OUTLIER_FEATURE_FLOORS.values()), settings.support, min_rows
    )

    for name, population_key in population_keys.items():
        joined = join_lookup(
            doc_features.withColumn("population", population_key),
            mcd_estimates,
            "population",
            "n_rows",
            "left",
        )
        doc_features = joined.select(
            *doc_features.columns,
            squared_mahalanobis_distance(len(OUTLIER_FEATURE_FLOORS)).alias(name),
        )
    squared_distance = F.coalesce(*population_keys)
    is_inlier = squared_distance <= chi_square_quantile(
        1 - settings.false_alarm_rate, len(OUTLIER_FEATURE_FLOORS)
    )
    return doc_features.select(
        *doc_stats.drop("lang", "source").columns,
        (~F.col("base_failed") & is_inlier).alias("kept"),
        F.round(F.sqrt(squared_distance), 6).alias("distance"),
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for the full text, with words split on ASCII whitespace.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (non-blank lines that duplicate an earlier line), ``n_repeat_words`` (words covered by 5-grams that
    occur more than once), ``n_lines`` (non-blank lines) and ``n_capitals``.
    """

    def build_stats(words: Column, lines: Column) -> Column:
        stats = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": bind_once(
                _word_ngrams(words), _count_words_in_repeated_ngrams
            ),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in stats.items())
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
    )
    return bind_once(
        extract_matches(text, NON_WHITESPACE_PATTERN),
        lambda words: bind_once(
            non_blank_lines, lambda lines: build_stats(words, lines)
        ),
    )


def _word_ngrams(words: Column) -> Column:
    starts = index_range(F.size(words) - (REPEAT_NGRAM_SIZE - 1))
    return F.transform(
        starts,
        lambda start: F.concat_ws(
            " ", *(words[start + k] for k in range(REPEAT_NGRAM_SIZE))
        ),
    )


def _count_words_in_repeated_ngrams(ngrams: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes duplicates adjacent, keeping this O(n log n) on long texts."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_ngrams, i - 1)["window"],
                F.get(sorted_ngrams, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                F.lit(REPEAT_NGRAM_SIZE), start - F.get(starts, i - 1)
            ),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)

    indexed_ngrams = F.transform(
        ngrams,
        lambda ngram, start: F.struct(ngram.alias("window"), start.alias("start")),
    )
    all_distinct = F.size(F.array_distinct(ngrams)) == F.size(ngrams)
    return F.when(all_distinct, 0).otherwise(
        bind_once(
            bind_once(F.sort_array(indexed_ngrams), find_duplicate_starts),
            count_covered_words,
        )
    )


def _population_key(*columns: str) -> Column:
    """Hash the columns into a fixed-width key that distinguishes null from any string."""
    return F.md5(F.to_json(F.array(*columns)))
