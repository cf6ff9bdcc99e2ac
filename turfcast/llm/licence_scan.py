"""Detect licence notices using a positional index of their rarest words.

The first pass computes the document frequency of each template word. The words with the highest inverse
document frequency become each template's anchors, and the index maps an anchor to its templates and
offsets. The second pass starts from each template's lead anchor, the rarest word of its first key phrase:
every occurrence gives a candidate start position. Each candidate is intersected with the template's
other postings, and its key phrases are verified. Every notice contains its lead anchor, so none is
missed, and common words generate no candidates. Texts are never shuffled.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turfcast.llm.expressions import (
    WORD_PATTERN,
    bind_once,
    null_to_empty,
    extract_normalised_words,
    index_range,
    with_struct_fields,
)
from turfcast.llm.licence_templates import TEMPLATES, LicenceTemplate
from turfcast.operators.reshape import struct_array_literal

_TEMPLATE_FIELDS = (
    "label string, anchors array<struct<word string, offset int, weight double>>, "
    "phrases array<struct<words array<string>, offset int>>"
)


@dataclass(frozen=True)
class ScanSettings:
    """Number of anchors per template and match tolerances.

    An anchor or key phrase may be up to ``slack`` words from its expected position, which allows for small
    insertions and deletions. A notice must match at least ``min_score`` of its anchors' total IDF.
    """

    anchors: int = 6
    slack: int = 3
    min_score: float = 0.5


def scan_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = TEMPLATES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Add ``n_words``, the ``notices`` in the whole ``text``, their sorted distinct ``labels``, and the best ``score``.

    Each notice has the ``start`` of its first key phrase (a zero-based word offset), its ``template`` index,
    its ``label`` and a ``score`` of at most 1. Notices are in text order and may overlap. Texts with no
    notices, including null or empty texts, get empty arrays and a score of 0. Duplicate rows get identical
    results. Existing columns with the four output names are replaced and all others are preserved.
    """
    if not templates:
        raise ValueError("there are no templates to look for")
    idf = inverse_document_frequencies(
        docs,
        {word for template in templates for word in _extract_words(template.wording)},
    )
    entries = [
        build_index_entry(template, idf, settings.anchors) for template in templates
    ]
    postings = defaultdict(list)
    for template_id, entry in enumerate(entries):
        lead_anchor = entry["anchors"][0]
        postings[lead_anchor["word"]].append(
            {"template": template_id, "offset": lead_anchor["offset"]}
        )
    index_rows = (
        {"word": word, "postings": posting_list}
        for word, posting_list in postings.items()
    )
    index = F.map_from_entries(
        struct_array_literal(
            index_rows, "word string, postings array<struct<template int, offset int>>"
        )
    )
    template_array = struct_array_literal(entries, _TEMPLATE_FIELDS)

    def find_notices(words: Column) -> Column:
        def get_candidates(pos: Column) -> Column:
            def to_candidate(posting: Column) -> Column:
                return F.struct(
                    (pos - posting["offset"]).alias("start"),
                    posting["template"].alias("template"),
                )

            return F.transform(index[words[pos]], to_candidate)

        def summarise_notices(notices: Column) -> Column:
            return F.struct(
                F.size(words).cast("long").alias("n_words"),
                notices.alias("notices"),
                F.sort_array(F.array_distinct(notices["label"])).alias("labels"),
                F.coalesce(F.array_max(notices["score"]), F.lit(0.0)).alias("score"),
            )

        anchor_positions = F.filter(
            index_range(F.size(words)), lambda pos: words[pos].isin(list(postings))
        )
        candidates = F.sort_array(
            F.flatten(F.transform(anchor_positions, get_candidates))
        )
        matches = F.transform(
            candidates,
            lambda candidate: _match_notice(words, candidate, template_array, settings),
        )
        return bind_once(
            F.filter(matches, lambda notice: notice.isNotNull()), summarise_notices
        )

    return with_struct_fields(
        docs, bind_once(extract_normalised_words(null_to_empty("text")), find_notices)
    )


def inverse_document_frequencies(
    docs: DataFrame, vocabulary: set[str]
) -> dict[str, float]:
    """Compute smoothed IDF over all documents. An empty-string sentinel added to each gives the document count."""
    doc_terms = F.array_distinct(
        F.filter(
            extract_normalised_words(null_to_empty("text")),
            lambda word: word.isin(sorted(vocabulary)),
        )
    )
    counts = dict(
        docs.select(F.explode(F.array_append(doc_terms, "")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: 1 + math.log((1 + counts.get("", 0)) / (1 + counts.get(word, 0)))
        for word in vocabulary
    }


def build_index_entry(
    template: LicenceTemplate, idf: Mapping[str, float], n_anchors: int
) -> dict:
    """Return a template's anchors and key phrases, with offsets relative to the start of its first key phrase.

    That phrase's rarest word is always the first anchor, so every occurrence of the phrase becomes a candidate.
    """
    wording = template.wording if "[" in template.wording else f"[{template.wording}]"
    words, phrases = [], []
    for i, segment in enumerate(map(_extract_words, re.split(r"[\[\]]", wording))):
        if i % 2 and segment:
            phrases.append(range(len(words), len(words) + len(segment)))
        words += segment
    if not phrases:
        raise ValueError(f"a template for {template.label} has no key phrase")
    positions_by_idf = sorted(range(len(words)), key=lambda pos: -idf[words[pos]])
    lead_pos = next(pos for pos in positions_by_idf if pos in phrases[0])
    anchors = [lead_pos, *(pos for pos in positions_by_idf if pos != lead_pos)][
        :n_anchors
    ]
    origin = phrases[0].start
    total_idf = sum(idf[words[pos]] for pos in anchors)
    return {
        "label": template.label,
        "anchors": [
            {
                "word": words[pos],
                "offset": pos - origin,
                "weight": idf[words[pos]] / total_idf,
            }
            for pos in anchors
        ],
        "phrases": [
            {"words": words[span.start : span.stop], "offset": span.start - origin}
            for span in phrases
        ],
    }


def _match_notice(
    words: Column, candidate: Column, template_array: Column, settings: ScanSettings
) -> Column:
    """Return the notice at a candidate position, or null if the score is too low or a key phrase is missing."""
    start = candidate["start"]
    template = template_array[candidate["template"]]

    def get_positions(element: Column) -> Column:
        return F.sequence(
            start + element["offset"] - settings.slack,
            start + element["offset"] + settings.slack,
        )

    def add_if_present(acc: Column, anchor: Column) -> Column:
        is_present = F.exists(
            get_positions(anchor), lambda pos: F.get(words, pos) == anchor["word"]
        )
        return F.when(is_present, acc + anchor["weight"]).otherwise(acc)

    def matches_at(phrase: Column, pos: Column) -> Column:
        return F.when(
            pos >= 0,
            F.slice(words, pos + 1, F.size(phrase["words"])) == phrase["words"],
        ).otherwise(False)

    def verify_candidate(score: Column) -> Column:
        has_all_phrases = F.forall(
            template["phrases"],
            lambda phrase: F.exists(
                get_positions(phrase), lambda pos: matches_at(phrase, pos)
            ),
        )
        fields = {
            "start": start,
            "template": candidate["template"],
            "label": template["label"],
            "score": score,
        }
        return F.when(
            (score >= settings.min_score)
            & matches_at(template["phrases"][0], start)
            & has_all_phrases,
            F.struct(*(value.alias(name) for name, value in fields.items())),
        )

    return bind_once(
        F.round(F.aggregate(template["anchors"], F.lit(0.0), add_if_present), 6),
        verify_candidate,
    )


def _extract_words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())
