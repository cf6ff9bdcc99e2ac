"""Score how well a text matches the character n-gram profiles of the trained languages.

A classifier's probabilities sum to one over its known languages, so they cannot flag text in an unknown
language. Each profile describes one language independently of the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turfcast.llm.batches import limit_arrow_batch_size, segment_sums
from turfcast.llm.expressions import null_to_empty
from turfcast.llm.language_id import (
    LanguageModel,
    LanguageSettings,
    has_letter,
    count_ngrams,
)
from turfcast.llm.messages import group_indices_by_label
from turfcast.session import cached

# An n-gram is common in a language if it occurs in at least this fraction of its texts, and in at least two
# (unless the language has only one). A single occurrence is not enough: a mislabelled text would match its
# own n-grams, and a large corpus fills every hash slot.
COMMON_NGRAM_THRESHOLD = 0.02


def fit_profiles(docs: DataFrame, model: LanguageModel) -> np.ndarray:
    """Build an (n_slots, n_languages) profile matrix for ``model`` from all rows eligible for training.

    A language's common n-grams are weighted by the inverse of their combined share of its n-gram
    occurrences. All other n-grams have zero weight.
    """
    limit_arrow_batch_size(docs.sparkSession)
    settings = model.settings
    n_slots = len(model.weights)

    def count_ngrams_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Count documents and occurrences per language and slot. An extra trailing slot holds the totals."""
        for batch in batches:
            for label, row_indices in group_indices_by_label(batch["label"].to_numpy()):
                n_docs, n_occurrences = np.zeros((2, n_slots + 1), np.int64)
                for counts in count_ngrams(batch["text"].take(row_indices), settings):
                    np.add.at(n_docs, counts.indices, 1)
                    np.add.at(n_occurrences, counts.indices, counts.values)
                n_docs[n_slots], n_occurrences[n_slots] = (
                    len(row_indices),
                    n_occurrences.sum(),
                )
                slots = np.flatnonzero(n_docs)
                columns = [
                    np.full(len(slots), label),
                    slots,
                    n_docs[slots],
                    n_occurrences[slots],
                ]
                yield pa.record_batch(columns, ["label", "slot", "n_docs", "n_uses"])

    lang_position = F.array_position(
        F.lit(list(model.languages)), F.col("lang").cast("string")
    )
    labelled = docs.filter(
        F.col("doc_id").isNotNull() & (lang_position > 0) & has_letter()
    )
    slot_counts = (
        labelled.select(
            (lang_position - 1).alias("label"), null_to_empty("text").alias("text")
        )
        .mapInArrow(
            count_ngrams_by_language, "label long, slot long, n_docs long, n_uses long"
        )
        .groupBy("label", "slot")
        .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_uses").alias("n_uses"))
    )
    with cached(slot_counts):
        totals = slot_counts.filter(F.col("slot") == n_slots).selectExpr(
            "label", "n_docs AS all_docs", "n_uses AS all_uses"
        )
        min_docs = F.greatest(
            COMMON_NGRAM_THRESHOLD * F.col("all_docs"), F.least(F.lit(2), "all_docs")
        )
        common = (
            slot_counts.filter(F.col("slot") < n_slots)
            .join(F.broadcast(totals), "label")
            .filter(F.col("n_docs") >= min_docs)
        )
        frequency_table = common.select(
            "label", "slot", F.col("n_uses") / F.col("all_uses")
        ).toArrow()
    labels, slots, frequencies = (
        column.to_numpy() for column in frequency_table.columns
    )
    profiles = np.zeros_like(model.weights)
    profiles[slots, labels] = 1 / np.bincount(labels, frequencies)[labels]
    return profiles


def profile_match_score(profiles: np.ndarray, settings: LanguageSettings) -> Column:
    """Score ``text`` against its best-matching language profile.

    The score is the fraction of the text's n-grams that are common in the language, divided by the same
    fraction for the language's training texts. Typical texts score about 1, and texts in another script nearly 0.
    """

    @F.arrow_udf("double")
    def score_best_match(texts: pa.Array) -> pa.Array:
        slices = count_ngrams(texts, settings)
        scores = [
            counts.times(profiles).max(axis=1)
            / segment_sums(counts.values, counts.lengths)
            for counts in slices
        ]
        return pa.array(np.concatenate(scores))

    return score_best_match(null_to_empty("text"))
