"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

The weights are trained with follow-the-regularised-leader (FTRL) and L1 and L2 penalties (McMahan et al.,
2013), which leaves most of them exactly zero. Temperature scaling, fitted on a held-out calibration
set, then converts the logits into calibrated probabilities (Guo et al., 2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turfcast.llm.batches import (
    limit_arrow_batch_size,
    to_list_array,
    segment_sums,
    iter_batch_slices,
)
from turfcast.llm.expressions import null_to_empty, with_struct_fields
from turfcast.llm.training import (
    SPARSE_ROW_SCHEMA,
    SparseRows,
    deterministic_uniform,
    train,
)
from turfcast.session import cached

UNDETERMINED = "und"
MAX_LANGUAGES = 256
SLICE_BYTES = 1 << 18
BAND_ROWS = 256

# The row index within a slice and the n-gram's hash slot are packed into one 32-bit sort key.
MAX_HASH_BITS = 20
SLICE_ROWS = 1 << (32 - MAX_HASH_BITS)
HASH_MULTIPLIER = np.uint32(0x9E3779B1)

TEMPERATURES = np.geomspace(0.05, 20, 121)


@dataclass(frozen=True)
class LanguageSettings:
    """Settings for n-gram features, regularisation and training sample size.

    Document frequencies are computed over all labelled documents. The weights and temperature are fitted
    on at most ``max_training_rows`` of them, sampled by id with an equal quota per language.
    ``calibration_share`` is the fraction of that sample held out for temperature scaling.
    """

    max_ngram: int = 3
    hash_bits: int = 17
    max_training_rows: int = 20_000
    calibration_share: float = 0.15
    epochs: int = 3
    learning_rate: float = 2.0
    l1: float = 0.02
    l2: float = 0.1
    seed: int = 42

    def __post_init__(self) -> None:
        if self.max_ngram < 1 or not 1 <= self.hash_bits <= MAX_HASH_BITS:
            raise ValueError(
                f"max_ngram must be positive, and hash_bits between 1 and {MAX_HASH_BITS}"
            )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. ``idf`` has shape (n_slots,) and ``weights`` (n_slots, n_languages)."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float
    settings: LanguageSettings


def fit_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Fit a model that predicts ``lang`` from ``text``, ignoring rows with no id, no language or no letters.

    The sample is deduplicated by id. With no training data, the model predicts ``und`` for every text.
    Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages.
    """
    limit_arrow_batch_size(docs.sparkSession)
    labelled = docs.select(
        "doc_id", F.col("lang").cast("string"), null_to_empty("text").alias("text")
    )
    labelled = labelled.dropna().filter(has_letter())
    with cached(
        labelled.groupBy("doc_id").agg(F.min("lang").alias("lang"))
    ) as doc_langs:
        lang_counts = dict(
            doc_langs.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
        )
        if len(lang_counts) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        weights = np.zeros((1 << settings.hash_bits, len(lang_counts)), np.float32)
        if not lang_counts:
            return LanguageModel(
                (), np.ones(len(weights), np.float32), weights, 1.0, settings
            )
        idf = _inverse_document_frequencies(labelled, settings)

        @F.arrow_udf(SPARSE_ROW_SCHEMA)
        def extract_features(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    tf_idf(counts, idf).to_arrow()
                    for counts in count_ngrams(texts, settings)
                ]
            )

        label = F.array_position(F.lit(list(lang_counts)), F.col("lang")) - 1
        examples = (
            labelled.join(
                F.broadcast(_balanced_sample(doc_langs, lang_counts, settings)),
                ["doc_id", "lang"],
            )
            .groupBy("doc_id", "lang", "calibrates")
            .agg(F.min("text").alias("text"))
            .select(
                "doc_id",
                "calibrates",
                label.alias("label"),
                extract_features("text").alias("features"),
            )
        )
        with cached(examples):
            state, step = np.stack([weights, weights]), partial(
                ftrl_step, settings=settings
            )
            state = train(
                examples.filter(~F.col("calibrates")),
                state,
                step,
                settings.epochs,
                settings.seed,
            )
            weights = ftrl_weights(state, settings)
            temperature = _fit_temperature(examples.filter("calibrates"), weights)
    return LanguageModel(tuple(lang_counts), idf, weights, temperature, settings)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the whole ``text``, and ``score``, its probability.

    Texts that are null or have no letters get ``und`` and 0. Ties go to the language that sorts first.
    Rows are scored independently without a shuffle, so duplicates get identical results. Existing
    columns with these two names are replaced and all others are preserved.
    """
    limit_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        logits = [
            tf_idf(counts, model.idf).times(model.weights)
            for counts in count_ngrams(texts, model.settings)
        ]
        probs = np.exp(
            _log_softmax(np.concatenate(logits).astype(np.float64) / model.temperature)
        )
        languages = pa.array(model.languages).take(probs.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [languages, pa.array(probs.max(axis=1))], ["lang_pred", "score"]
        )

    prediction = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    if model.languages:
        prediction = F.when(
            has_letter(), predict_language(null_to_empty("text"))
        ).otherwise(prediction)
    return with_struct_fields(docs, prediction)


def has_letter() -> Column:
    """Return whether ``text`` contains a letter in any script. Text without letters has no language."""
    return null_to_empty("text").rlike(r"\p{L}")


def count_ngrams(texts: pa.Array, settings: LanguageSettings) -> Iterator[SparseRows]:
    """Yield the hashed n-gram counts of each text, one batch slice at a time.

    Each text is lowercased and padded with spaces. One n-gram of each length starts at the
    leading space and at each character of the text.
    """
    bits = settings.hash_bits
    padding = " " * (settings.max_ngram - 1)
    for batch_slice in iter_batch_slices(texts, SLICE_BYTES, SLICE_ROWS):
        padded = [
            f" {text}{padding}"
            for text in pc.utf8_lower(texts[batch_slice]).to_pylist()
        ]
        lengths = np.array([len(text) for text in padded])
        code_points = np.frombuffer(
            ("".join(padded) + padding).encode("utf-32-le"), np.uint32
        )
        start_mask = np.ones(lengths.sum(), bool)
        start_mask[
            (np.cumsum(lengths)[:, None] - np.arange(1, settings.max_ngram)).ravel()
        ] = False
        row_keys = np.arange(len(padded), dtype=np.uint32) << bits
        rows = np.repeat(row_keys, lengths)
        hashes = np.ones(len(start_mask), np.uint32)
        keys = []
        for offset in range(settings.max_ngram):
            hashes = (
                (hashes ^ (hashes >> 15))
                + code_points[offset : offset + len(start_mask)]
            ) * HASH_MULTIPLIER
            keys.append((rows | (hashes >> (32 - bits)))[start_mask])
        unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        yield SparseRows(
            np.diff(np.searchsorted(unique_keys, row_keys), append=len(unique_keys)),
            unique_keys % (1 << bits),
            counts,
        )


def tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Compute TF-IDF with sublinear (logarithmic) term frequency and L2-normalise each row."""
    values = (1 + np.log(counts.values, dtype=np.float32)) * idf.take(counts.indices)
    norms = np.sqrt(segment_sums(np.square(values), counts.lengths))
    return SparseRows(counts.lengths, counts.indices, values / counts.per_entry(norms))


def ftrl_weights(state: np.ndarray, settings: LanguageSettings) -> np.ndarray:
    """Return the weights that minimise the regularised FTRL objective. ``state`` holds the z and n accumulators."""
    z, n = state
    thresholded_z = np.sign(z) * np.maximum(np.abs(z) - settings.l1, 0)
    return -thresholded_z / ((1 + np.sqrt(n)) / settings.learning_rate + settings.l2)


def ftrl_step(
    state: np.ndarray, rows: SparseRows, labels: np.ndarray, settings: LanguageSettings
) -> None:
    """Update ``state`` in place with the cross-entropy gradient of a mini-batch."""
    active_slots, rows = rows.compact()
    weights = ftrl_weights(state[:, active_slots], settings)
    n = state[1, active_slots]
    errors = np.exp(_log_softmax(rows.times(weights)))
    errors[np.arange(len(labels)), labels] -= 1
    gradient = rows.column_sums(rows.per_entry(errors) * rows.values[:, None])
    new_n = n + np.square(gradient)
    state[0, active_slots] += (
        gradient - (np.sqrt(new_n) - np.sqrt(n)) / settings.learning_rate * weights
    )
    state[1, active_slots] = new_n


def find_best_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature with the lowest cross-entropy.

    The targets use label smoothing equivalent to one pseudo-error. Otherwise a perfectly classified
    sample would drive the temperature to zero.
    """
    smoothing = 1 / (len(labels) + 2)
    targets = np.full(logits.shape, smoothing / logits.shape[1])
    targets[np.arange(len(labels)), labels] += 1 - smoothing
    return float(
        max(
            TEMPERATURES,
            key=lambda temperature: (
                targets * _log_softmax(logits / temperature)
            ).sum(),
        )
    )


def _fit_temperature(examples: DataFrame, weights: np.ndarray) -> float:
    @F.arrow_udf("array<float>")
    def compute_logits(features: pa.Array) -> pa.Array:
        logits = [
            SparseRows.from_arrow(features.slice(i, 1)).times(weights)
            for i in range(len(features))
        ]
        return to_list_array(
            np.full(len(logits), weights.shape[1]), np.concatenate(logits).ravel()
        )

    calibration_rows = examples.select(compute_logits("features"), "label").collect()
    return (
        find_best_temperature(*map(np.array, zip(*calibration_rows)))
        if calibration_rows
        else 1.0
    )


def _inverse_document_frequencies(
    labelled: DataFrame, settings: LanguageSettings
) -> np.ndarray:
    """Compute the smoothed IDF per hash slot. An extra trailing slot accumulates the total document count."""
    n_slots = 1 << settings.hash_bits

    def count_docs_per_slot(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_docs = np.zeros(n_slots + 1, np.int64)
        for batch in batches:
            n_docs[n_slots] += batch.num_rows
            for counts in count_ngrams(batch["text"], settings):
                np.add.at(n_docs, counts.indices, 1)
        yield pa.record_batch(
            {"slot": np.flatnonzero(n_docs), "n_docs": n_docs[n_docs > 0]}
        )

    totals = (
        labelled.select("text")
        .mapInArrow(count_docs_per_slot, "slot long, n_docs long")
        .groupBy("slot")
        .sum("n_docs")
    )
    slots, doc_counts = (column.to_numpy() for column in totals.toArrow().columns)
    frequencies = np.bincount(slots, doc_counts, n_slots + 1)
    return (
        1 + np.log((1 + frequencies[n_slots]) / (1 + frequencies[:n_slots]))
    ).astype(np.float32)


def _balanced_sample(
    doc_langs: DataFrame, lang_counts: dict[str, int], settings: LanguageSettings
) -> DataFrame:
    """Draw a stratified sample, filling each language's quota with the ids that have the lowest random keys.

    Rows are ranked within narrow key ranges (bands) and offset by the row counts of the preceding bands,
    so that no single task has to process an entire language.
    """
    quota = max(1, settings.max_training_rows // len(lang_counts))
    n_docs = F.create_map(
        *(F.lit(value) for entry in lang_counts.items() for value in entry)
    )[F.col("lang")]
    rand_key = deterministic_uniform("sample", settings.seed)
    rank = F.col("rank")
    fraction = settings.calibration_share
    banded = doc_langs.filter(rand_key * n_docs < 2 * quota + 100).withColumn(
        "band", F.floor(rand_key * n_docs / BAND_ROWS)
    )
    band_offset = F.sum("count").over(
        Window.partitionBy("lang").orderBy("band")
    ) - F.col("count")
    bands = (
        banded.groupBy("lang", "band")
        .count()
        .select("lang", "band", band_offset.alias("earlier"))
    )
    rank_in_band = F.row_number().over(
        Window.partitionBy("lang", "band").orderBy(rand_key, "doc_id")
    )
    return (
        banded.join(F.broadcast(bands), ["lang", "band"])
        .withColumn("rank", F.col("earlier") + rank_in_band)
        .filter(rank <= quota)
        .select(
            "doc_id",
            "lang",
            (F.floor(rank * fraction) > F.floor((rank - 1) * fraction)).alias(
                "calibrates"
            ),
        )
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
