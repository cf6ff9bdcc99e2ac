"""Tests for the pipeline on a synthetic corpus with an injected case for each stage."""

import pytest

import corpus_pipeline
from tests.llm import corpus

LANGUAGES = list(corpus.SYLLABLES)


def write_tables(spark, output_dir, docs, labels, benchmark):
    docs.write.parquet(f"{output_dir}/documents.parquet")
    corpus.create_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    corpus.create_df(spark, benchmark, "item_id bigint, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


def test_stages_drop_bad_rows_and_preserve_clean_rows(spark, tmp_path):
    clean_rows = [
        corpus.make_document(
            i, corpus.generate_prose(i, 150, LANGUAGES[i % 3]), LANGUAGES[i % 3]
        )
        for i in range(60)
    ]
    clean_rows += [
        corpus.make_document(60, corpus.generate_prose(60, 3000)),
        corpus.make_document(None, corpus.generate_prose(61), None, None),
    ]
    low_quality_rows = [
        corpus.make_document(100 + i, corpus.generate_low_quality_text(i))
        for i in range(30)
    ]
    benchmark_text = corpus.generate_prose(999, 30)
    injected_texts = {
        200: clean_rows[60]["text"] + " ka",
        201: clean_rows[1]["text"],
        202: f"{corpus.generate_prose(202)} {benchmark_text}",
    }
    injected_texts |= {203: None, 204: "1 2"}
    rows = [
        *clean_rows,
        *low_quality_rows,
        clean_rows[2],
        *(corpus.make_document(*row) for row in injected_texts.items()),
    ]
    labels = [
        {"doc_id": i, "quality": int(i < 100)} for i in [*range(40), *range(100, 124)]
    ]
    docs = corpus.with_conflicting_columns(
        corpus.create_df(spark, rows), "row score predicted lang_pred document decoded"
    )

    result_df = corpus_pipeline.run(
        spark,
        write_tables(
            spark, tmp_path, docs, labels, [{"item_id": 1, "text": benchmark_text}]
        ),
    )
    assert result_df.columns == [*docs.columns, "ids", "n_tokens", "round_trips"]
    actual = result_df.collect()
    assert {row[:-3] for row in actual} == {
        (*row.values(), *["mine"] * 6) for row in clean_rows
    }
    assert len(actual) == len(clean_rows)
    assert all(row.round_trips and row.n_tokens == len(row.ids) > 100 for row in actual)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(spark, tmp_path, corpus.create_df(spark, []), [], [])
        ).collect()
        == []
    )


@pytest.mark.parametrize("languages", [["aa"], ["aa", "bb"]])
def test_drops_foreign_scripts_even_with_few_languages(spark, languages):
    clean_rows = [
        corpus.make_document(i, corpus.generate_prose(i, 3 + 4 * i, lang), lang)
        for i, lang in enumerate(languages * 30)
    ]
    # Synthetic data: Cyrillic prose with no language label, and Greek letters with an incorrect label.
    foreign_rows = [
        corpus.make_document(100, corpus.generate_prose(0, lang="cc"), None),
        corpus.make_document(101, "λομι ναρα τοβε " * 20),
    ]
    filtered_df = corpus_pipeline.filter_by_language(
        spark, corpus.create_df(spark, clean_rows + foreign_rows), ""
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(len(clean_rows))
    )


def test_drops_only_texts_without_letters_when_no_language_is_declared(spark):
    docs = corpus.create_df(
        spark,
        (
            corpus.make_document(i, text, lang=None)
            for i, text in enumerate(["ka", "1", None])
        ),
    )
    assert [
        row.text
        for row in corpus_pipeline.filter_by_language(spark, docs, "").collect()
    ] == ["ka"]
