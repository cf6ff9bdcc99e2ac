"""Tests for contamination detection against a brute-force search, and for document and span removal."""

import duckdb
import pytest

from tests.compare import assert_same_rows
from tests.llm import corpus
from turfcast.llm.decontamination import (
    ContaminationSettings,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from turfcast.llm.definitions import BENCHMARK_CONTAMINATION_SQL
from turfcast.llm.jobs import benchmark_contamination

BENCHMARK_SCHEMA = "item_id bigint, text string"
LONG = corpus.generate_prose(100, 20, "bb")
EXACT = corpus.generate_prose(101, 13, "bb")
BENCHMARK_ITEMS = [
    (9, LONG),
    (10, LONG),
    (10, LONG),
    (2, EXACT),
    (3, "Two É-words"),
    (4, None),
    (5, "?!"),
    (None, "no id"),
]
TEXTS = [
    *corpus.EDGE_CASE_TEXTS,
    LONG,
    f"({corpus.generate_prose(1, 5)} {EXACT.replace(' ', ' , ')} And on.",
    f"{EXACT} {corpus.generate_prose(2, 247)}",
    f"{EXACT} {corpus.generate_prose(2, 248)}",
    " ".join(LONG.split()[:12]),
    "TWO É words two É WORDS two é words, no id",
    f"{corpus.generate_prose(3, 150_000)} {LONG}",
]


def expected_contamination(text):
    words = corpus.extract_normalised_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = corpus.extract_normalised_words(item_text)
        ngram_size = min(13, len(item_words))
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
            if ngram_size
        }
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                item_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(map(str, item_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.fixture(scope="module")
def benchmark(spark):
    return corpus.create_df(
        spark,
        ({"item_id": item_id, "text": text} for item_id, text in BENCHMARK_ITEMS),
        BENCHMARK_SCHEMA,
    )


@pytest.fixture(scope="module")
def docs(spark):
    return corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, TEXTS), "document spans words hash start"
    )


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 3000])
def test_hits_match_brute_force_regardless_of_broadcast_limit(
    docs, benchmark, max_broadcast_bytes
):
    contamination_df = find_contamination(
        docs, benchmark, ContaminationSettings(max_broadcast_bytes=max_broadcast_bytes)
    )
    assert not corpus.uses_python_udf(contamination_df)
    for row, text in zip(sorted(contamination_df.collect()), TEXTS, strict=True):
        hit_positions = [position for span in row.spans for position in range(*span)]
        assert (
            row.n_words,
            hit_positions,
            row.item_ids,
            row.contaminated,
        ) == expected_contamination(text)
        assert row.n_hit == len(hit_positions)


def test_drops_only_contaminated_rows_including_duplicates_and_null_ids(
    spark, benchmark
):
    rows = [
        corpus.make_document(*row)
        for row in [(1, LONG), (1, LONG), (1, "clean"), (None, LONG), (None, None)]
    ]
    docs = corpus.with_conflicting_columns(corpus.create_df(spark, rows), "document")
    filtered_df = drop_contaminated(docs, find_contamination(docs, benchmark))
    assert_same_rows(filtered_df, docs.filter("text IS NULL OR text = 'clean'"))


def test_span_removal_deletes_exactly_the_matched_words(docs, benchmark):
    cleaned_df = remove_contaminated_spans(docs, find_contamination(docs, benchmark))
    assert cleaned_df.columns == docs.columns
    for row, text in zip(sorted(cleaned_df.collect()), TEXTS, strict=True):
        hit_positions = set(expected_contamination(text)[1])
        assert corpus.extract_normalised_words(row.text) == [
            word
            for i, word in enumerate(corpus.extract_normalised_words(text))
            if i not in hit_positions
        ]
        assert hit_positions or row.text == text


def test_handles_empty_corpus_and_empty_benchmark(spark, benchmark):
    assert find_contamination(corpus.create_df(spark, []), benchmark).collect() == []
    (row,) = find_contamination(
        corpus.create_documents_df(spark, [LONG]), benchmark.limit(0)
    ).collect()
    assert (row.n_words, row.n_hit, row.contaminated) == (20, 0, False)


def test_job_matches_reference_sql(spark, data_root):
    sf_dir = data_root / "sf0.01"
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{sf_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(BENCHMARK_CONTAMINATION_SQL).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_contamination(spark, str(sf_dir)), expected)
