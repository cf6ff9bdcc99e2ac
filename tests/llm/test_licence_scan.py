"""Tests for licence notice detection against a brute-force phrase search."""

import pytest

from tests.llm import corpus
from turfcast.llm.jobs import licence_findings
from turfcast.llm.licence_scan import build_index_entry, scan_licences
from turfcast.llm.licence_templates import TEMPLATES, LicenceTemplate

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def test_finds_all_licence_mention_positions(spark, tmp_path):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "CC BY-NC",
        "nc cc by nc cc by nc by cc",
        "Under the MIT\nlicense; apache-license (version 2.0), under the mit licence, under the mit",
        "license mit the under écc by nc, apache license version 20",
        f"{corpus.generate_prose(0, 100_000)} {'cc by nc ' * 5000}",
    ]
    corpus.create_documents_df(spark, texts).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    findings_df = licence_findings(spark, str(tmp_path))
    assert not corpus.uses_python_udf(findings_df)
    for row, text in zip(sorted(findings_df.collect()), texts, strict=True):
        words = corpus.extract_normalised_words(text)
        labels_by_position = {
            start: label
            for phrase, label in PHRASES.items()
            for start in range(len(words))
            if " ".join(words[start : start + phrase.count(" ") + 1]) == phrase
        }
        labels = ",".join(sorted(set(labels_by_position.values())))
        position_bounds = (
            min(labels_by_position, default=None),
            max(labels_by_position, default=None),
        )
        assert row[1:] == (
            len(words),
            len(labels_by_position),
            *position_bounds,
            labels,
            labels,
            float(bool(labels_by_position)),
        )


def test_matching_tolerates_small_edits_but_requires_key_phrases(spark):
    exact_notices = {
        template.wording.replace("[", "").replace("]", ""): [template.label]
        for template in TEMPLATES
    }
    cases = exact_notices | {
        "Permission is hereby granted, free of charge, to anyone who is obtaining a copy of this software": [
            "mit"
        ],
        "Permission is hereby granted, free of charge, to any person obtaining a ticket": [],
        "GNU General Public License as published by the Free Software Foundation, either version 9": [],
        f"under the GNU General Public License {corpus.generate_prose(0, 30)} version 3": [],
    }
    docs = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, cases), "labels score fields"
    )
    actual = scan_licences(docs.union(docs)).collect()
    assert len(actual) == 2 * len(cases)
    assert all(row.labels == cases[row.text] and row.fields == "mine" for row in actual)
    assert all(row.score == 1 for row in actual if row.text in exact_notices)


def test_anchors_are_rarest_words_plus_one_from_first_key_phrase():
    idf = {"rare": 9, "the": 1, "common": 2, "odd": 5, "of": 3}
    anchors = build_index_entry(
        LicenceTemplate("x", "rare [the common] odd of"), idf, 3
    )["anchors"]
    assert [(anchor["word"], anchor["offset"]) for anchor in anchors] == [
        ("common", 1),
        ("rare", -1),
        ("odd", 2),
    ]
    with pytest.raises(ValueError, match="no key phrase"):
        build_index_entry(LicenceTemplate("x", "..."), {}, 3)


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(corpus.create_df(spark, [])).collect() == []
