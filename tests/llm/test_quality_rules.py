"""Tests for text statistics against a Python reference, and for robust estimates against known distributions."""

import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from tests.llm import corpus
from turfcast.llm.quality_rules import apply_quality_rules
from turfcast.llm.robust_covariance import chi_square_quantile, fit_mcd

REPETITIVE_TEXTS = [
    "a b c d e x a b c d e " + corpus.generate_prose(1, 39),
    "a b c d e x a b c d e " + corpus.generate_prose(1, 38),
    "a a a a a a",
    "one\n\none\n \n \none \none\r\n<#>",
    corpus.generate_prose(2, 40_000) + " " + corpus.generate_prose(2, 900),
]


def expected_counts(text):
    words = corpus.split_on_whitespace(text)
    lines = [
        line for line in (text or "").split("\n") if corpus.split_on_whitespace(line)
    ]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + k
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 10 or 100 * n_repeat_words > 20 * len(words),
    }


@pytest.fixture(scope="module")
def rows():
    """Build a corpus with a 25% low-quality source, a tabular source, a tiny source, rare languages and edge cases."""
    web_rows = [
        corpus.make_document(
            i,
            (
                corpus.generate_prose(i, 60 + 3 * i)
                if i % 4
                else corpus.generate_low_quality_text(i)
            ),
        )
        for i in range(120)
    ]
    tabular_rows = [
        corpus.make_document(
            200 + i, corpus.generate_low_quality_text(3 * i), source="tables"
        )
        for i in range(32)
    ]
    small_source_rows = [
        corpus.make_document(300 + i, text, source=None)
        for i, text in enumerate(
            [corpus.generate_prose(0), corpus.generate_low_quality_text(1)]
        )
    ]
    edge_case_rows = [
        corpus.make_document(400 + i, text, lang=None)
        for i, text in enumerate(corpus.EDGE_CASE_TEXTS + REPETITIVE_TEXTS)
    ]
    # The low-quality texts are synthetic.
    lang_text_pairs = product(
        ["cc", None],
        [
            corpus.generate_prose(5, lang="cc"),
            *(corpus.generate_low_quality_text(i, "cc") for i in (1, 2, 4)),
        ],
    )
    rare_lang_rows = [
        corpus.make_document(500 + i, text, lang)
        for i, (lang, text) in enumerate(lang_text_pairs)
    ]
    return [
        *web_rows,
        *tabular_rows,
        *small_source_rows,
        *edge_case_rows,
        *rare_lang_rows,
        web_rows[1],
        corpus.make_document(None, corpus.generate_prose(7)),
    ]


@pytest.fixture(scope="module")
def judged(spark, rows):
    result_df = apply_quality_rules(
        corpus.with_conflicting_columns(
            corpus.create_df(spark, rows), "kept vector population n_words"
        )
    )
    assert not corpus.uses_python_udf(result_df)
    return result_df.collect()


def test_full_text_counts_match_reference_for_every_row(rows, judged):
    text_by_id = {row["doc_id"]: row["text"] for row in rows}
    assert Counter(row.doc_id for row in judged) == Counter(
        row["doc_id"] for row in rows
    )
    for row in judged:
        expected = expected_counts(text_by_id[row.doc_id])
        assert {name: row[name] for name in expected} == expected
        assert not (row.base_failed and row.kept)


def test_detects_outliers_per_source_with_language_fallback(judged):
    kept_by_id = {row.doc_id: row.kept for row in judged}
    assert [kept_by_id[i] for i in range(120)] == [i % 4 > 0 for i in range(120)]
    assert all(kept_by_id[200 + i] for i in range(32))
    assert (kept_by_id[300], kept_by_id[301], kept_by_id[None]) == (True, False, True)


def test_distance_is_computed_for_all_rows_passing_base_rules(judged):
    assert all(
        (row.distance is None) == row.base_failed and row.kept is not None
        for row in judged
    )


def test_rare_or_null_language_falls_back_to_corpus_statistics(judged):
    kept_by_id = {row.doc_id: row.kept for row in judged}
    assert [kept_by_id[500 + i] for i in range(8)] == [True, False, False, False] * 2


@pytest.mark.parametrize(("n_clean", "n_junk"), [(1, 0), (10, 2)])
def test_handles_small_corpora(spark, n_clean, n_junk):
    # The low-quality texts are synthetic.
    texts = [
        *map(corpus.generate_prose, range(n_clean)),
        *map(corpus.generate_low_quality_text, range(n_junk)),
    ]
    actual = sorted(
        apply_quality_rules(corpus.create_documents_df(spark, texts)).collect()
    )
    assert [row.kept for row in actual] == [True] * n_clean + [False] * n_junk
    assert all(row.distance is not None for row in actual)


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(corpus.create_df(spark, [])).collect() == []


def test_mcd_is_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.8, 0], [0.8, 2, -0.5], [0, -0.5, 1]])
    inliers = rng.multivariate_normal([1, 2, 3], covariance, 2000)
    points = [
        {"population": "p", "vector": list(x)}
        for x in np.vstack([inliers, rng.normal(12, 1, (1000, 3))])
    ]
    points_df = corpus.create_df(
        spark, points, "population string, vector array<double>"
    )
    (fit,) = fit_mcd(points_df, floors=[0.05] * 3, support=0.6, min_rows=9).collect()
    np.testing.assert_allclose(fit.centre, [1, 2, 3], atol=0.1)
    estimated_covariance = np.linalg.inv(np.reshape(fit.precision, (3, 3)))
    np.testing.assert_allclose(estimated_covariance, covariance, atol=0.25)
    assert fit.log_det == pytest.approx(np.linalg.slogdet(estimated_covariance)[1])


@pytest.mark.parametrize(
    ("level", "degrees", "tabulated"),
    [(0.95, 1, 3.841), (0.975, 6, 14.449), (0.5, 3, 2.366)],
)
def test_chi_square_quantiles(level, degrees, tabulated):
    assert chi_square_quantile(level, degrees) == pytest.approx(tabulated, abs=1e-3)
