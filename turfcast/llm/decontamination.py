"""Detect benchmark contamination in training data and remove the matched spans or documents.

The benchmark's word n-grams are broadcast as a hash table. Each document n-gram is hashed and
looked up map-side, and matches are compared word for word to rule out hash collisions. Only the
matches and one narrow row per document are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turfcast.llm.expressions import (
    WORD_PATTERN,
    SEPARATORS,
    bind_once,
    document_key,
    extract_matches,
    null_to_empty,
    extract_normalised_words,
    index_range,
    unique_column_name,
)
from turfcast.operators.reshape import union_all
from turfcast.session import broadcast_if_small, staged

# Estimated size of a broadcast table row, excluding its words and item ids.
ROW_OVERHEAD_BYTES = 80


@dataclass(frozen=True)
class ContaminationSettings:
    """N-gram size, contamination threshold (percentage of words matched) and broadcast size limit.

    A benchmark larger than ``max_broadcast_bytes`` is split into chunks, with one document scan per chunk.
    """

    window_words: int = 13
    min_hit_percent: int = 5
    max_broadcast_bytes: int = 128 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Return one row per document describing its overlap with ``benchmark`` (``item_id``, ``text``).

    Matching ignores ASCII case and punctuation. An item shorter than ``window_words`` is treated as a
    single n-gram. The result has ``doc_id``, ``n_words``, ``n_hit`` (words covered by any matched
    n-gram), the sorted ``item_ids`` as strings, the ``spans`` of matched words (zero-based ``start``,
    exclusive ``end``), ``contaminated``, and ``document``, the join key used by the removal functions.

    Null texts have no words. Rows with the same id and text count as one document, and a null id is
    treated like any other id. Items with a null id still match but are not listed. Other columns are ignored.
    """
    ngrams = staged(_build_benchmark_ngrams(benchmark, settings.window_words))
    row_bytes = (
        F.octet_length("passage")
        + F.coalesce(F.octet_length("item_id"), F.lit(0))
        + ROW_OVERHEAD_BYTES
    )
    n_bytes, lengths = ngrams.agg(
        F.sum(row_bytes), F.sort_array(F.collect_set("length"))
    ).first()
    n_chunks = max(1, math.ceil((n_bytes or 0) / settings.max_broadcast_bytes))
    chunk_id = F.pmod(F.xxhash64("hash", "item_id"), F.lit(n_chunks))
    chunk_matches = [
        _find_ngram_matches(docs, ngrams.filter(chunk_id == i), lengths or [1])
        for i in range(n_chunks)
    ]
    # Materialise the chunks sequentially so that only one broadcast is in memory at a time.
    matches = union_all([*map(staged, chunk_matches[:-1]), chunk_matches[-1]])

    hit_positions = F.flatten(
        F.transform(
            F.collect_set("place"), lambda span: F.sequence(span["first"], span["last"])
        )
    )
    matches_by_doc = matches.groupBy("document", "n_words").agg(
        F.sort_array(F.array_distinct(hit_positions)).alias("hit_words"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
    )
    n_hit = F.size("hit_words").cast("long")
    return matches_by_doc.select(
        "document.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        "item_ids",
        _to_consecutive_ranges(F.col("hit_words")).alias("spans"),
        (
            (n_hit > 0) & (100 * n_hit >= settings.min_hit_percent * F.col("n_words"))
        ).alias("contaminated"),
        "document",
    )


def drop_contaminated(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Drop the documents that :func:`find_contamination` flagged as contaminated. Other rows are unchanged."""
    join_key = unique_column_name(docs, "document")
    contaminated_keys = broadcast_if_small(
        findings.filter("contaminated").select(F.col("document").alias(join_key))
    )
    return (
        docs.withColumn(join_key, document_key())
        .join(contaminated_keys, join_key, "left_anti")
        .drop(join_key)
    )


def remove_contaminated_spans(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Replace each matched span and its trailing punctuation with a newline, keeping all rows of ``docs``."""
    join_key = unique_column_name(docs, "document")
    spans_col = unique_column_name(docs, "spans")
    doc_spans = broadcast_if_small(
        findings.filter(F.col("n_hit") > 0)
        .select("document", "spans")
        .toDF(join_key, spans_col)
    )
    text = null_to_empty("text")
    spans = F.col(spans_col)

    def replace_spans(tokens: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.size(tokens))
        segments = F.zip_with(
            starts,
            ends,
            lambda start, end: F.array_join(
                F.slice(tokens, start + 1, end - start), ""
            ),
        )
        return F.concat(
            F.regexp_extract(text, f"^[{SEPARATORS}]*", 0), F.array_join(segments, "\n")
        )

    cleaned = bind_once(
        extract_matches(text, f"{WORD_PATTERN}[{SEPARATORS}]*"), replace_spans
    )
    joined = docs.withColumn(join_key, document_key()).join(doc_spans, join_key, "left")
    return joined.withColumn(
        "text", F.when(spans.isNull(), F.col("text")).otherwise(cleaned)
    ).drop(join_key, spans_col)


def _build_benchmark_ngrams(benchmark: DataFrame, window_words: int) -> DataFrame:
    def build_ngrams(words: Column) -> Column:
        length = F.least(F.size(words), F.lit(window_words))
        return F.transform(
            index_range(F.size(words) - length + 1),
            lambda start: F.slice(words, start + 1, length),
        )

    ngram = F.explode(
        bind_once(extract_normalised_words(null_to_empty("text")), build_ngrams)
    )
    return (
        benchmark.select(F.col("item_id").cast("string"), ngram.alias("words"))
        .filter(F.size("words") > 0)
        .select(
            F.xxhash64("words").alias("hash"),
            F.array_join("words", " ").alias("passage"),
            F.size("words").alias("length"),
            "item_id",
        )
    )


def _find_ngram_matches(
    docs: DataFrame, ngrams: DataFrame, lengths: Sequence[int]
) -> DataFrame:
    """Return verified matches, plus a row for each document's first position to retain unmatched documents.

    The query compiles to a single loop per document, in which all positions share the same word array.
    """
    lookup = ngrams.groupBy("hash", "passage").agg(
        F.collect_set("item_id").alias("item_ids")
    )
    start = F.col("start")
    length = F.col("length")
    n_words = F.size("words")
    ngram = F.slice("words", start + 1, length)
    is_exact = (start + length <= n_words) & (
        F.array_join(ngram, " ") == F.col("passage")
    )
    is_hit = F.col("passage").isNotNull()
    return (
        docs.select(
            document_key().alias("document"),
            extract_normalised_words(null_to_empty("text")).alias("words"),
        )
        .withColumn("length", F.explode(F.lit(list(lengths))))
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(0), F.greatest(n_words - length, F.lit(0)))),
        )
        .join(
            F.broadcast(lookup),
            (F.xxhash64(ngram) == F.col("hash")) & F.coalesce(is_exact, F.lit(False)),
            "left",
        )
        .filter(is_hit | (start == 0))
        .select(
            "document",
            n_words.cast("long").alias("n_words"),
            F.when(
                is_hit,
                F.struct(start.alias("first"), (start + length - 1).alias("last")),
            ).alias("place"),
            "item_ids",
        )
    )


def _to_consecutive_ranges(numbers: Column) -> Column:
    """Collapse sorted, distinct integers into half-open ranges of consecutive values."""
    run_starts = F.filter(
        numbers, lambda number, i: ~F.get(numbers, i - 1).eqNullSafe(number - 1)
    )
    run_ends = F.filter(
        numbers, lambda number, i: ~F.get(numbers, i + 1).eqNullSafe(number + 1)
    )
    return F.zip_with(
        run_starts,
        run_ends,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
