"""Document quality classifier using a factorisation machine (Rendle, 2010) on word, structure and metadata features.

Each feature has a weight and a short vector of latent factors, and two features interact through the dot
product of their factors. The sum over all pairs is half of (the squared sum minus the sum of
squares), so scoring a document is linear in its number of features.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turfcast.llm.batches import (
    limit_arrow_batch_size,
    segment_sums,
    iter_batch_slices,
    split_on_whitespace,
)
from turfcast.llm.expressions import bind_once, null_to_empty, with_struct_fields
from turfcast.llm.training import (
    SPARSE_ROW_SCHEMA,
    SparseRows,
    deterministic_uniform,
    train,
)
from turfcast.session import cached

SLICE_BYTES = 1 << 20

# Word shapes whose frequencies are used as features: alphabetic, all caps, with a digit, with a symbol, sentence-final.
WORD_SHAPE_PATTERNS = (
    r"^\pL+[.,;:]?$",
    r"^[^\p{Ll}]*\p{Lu}{2}[^\p{Ll}]*$",
    r"\pN",
    r"[^\pL\pN.,;:'\"()?!-]",
    r"[.?!]$",
)

# A bias term, three length features, three repetition features and one feature per word shape.
N_STRUCTURE_FEATURES = 7 + len(WORD_SHAPE_PATTERNS)


@dataclass(frozen=True)
class QualitySettings:
    """Model size and training hyperparameters.

    ``metadata`` lists extra feature columns. Numeric columns are bucketed by order of magnitude, others are
    categorical, and null is its own category. Words and metadata each get ``2 ** hash_bits`` hash buckets.
    Training uses at most ``max_training_rows`` labelled documents, sampled deterministically by id.
    """

    metadata: tuple[str, ...] = ()
    hash_bits: int = 15
    rank: int = 8
    max_training_rows: int = 20_000
    epochs: int = 5
    learning_rate: float = 0.2
    l2: float = 1e-3
    threshold: float = 0.5
    seed: int = 42


@dataclass(frozen=True)
class QualityModel:
    """A fitted model. ``parameters`` has one row per feature: its weight followed by its latent factors."""

    parameters: np.ndarray
    settings: QualitySettings


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (1 good, 0 bad) from ``docs``, joined on ``doc_id``.

    Null ids and other label values are ignored. Rows are deduplicated by id, using the mean label and the
    first text in sort order. With no training examples, the model scores every text 0.5.
    """
    limit_arrow_batch_size(docs.sparkSession)
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    matched_labels = mean_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(
        deterministic_uniform("sample", settings.seed), "doc_id"
    ).limit(settings.max_training_rows)

    @F.arrow_udf(SPARSE_ROW_SCHEMA)
    def featurise(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        slices = iter_batch_slices(texts, SLICE_BYTES)
        return pa.concat_arrays(
            [
                extract_features(
                    texts[batch_slice], metadata[batch_slice], settings
                ).to_arrow()
                for batch_slice in slices
            ]
        )

    inputs = F.struct(
        null_to_empty("text").alias("text"),
        _hash_metadata_features(docs, settings).alias("metadata"),
    )
    examples = (
        docs.select("doc_id", inputs.alias("inputs"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("inputs").alias("inputs"))
        .select(
            "doc_id",
            "label",
            featurise("inputs.text", "inputs.metadata").alias("features"),
        )
    )
    with cached(examples):
        state = np.zeros(
            (2, N_STRUCTURE_FEATURES + (2 << settings.hash_bits), 1 + settings.rank),
            np.float32,
        )
        if examples.count():
            state[0, :, 1:] = np.random.default_rng(settings.seed).normal(
                0, 0.01, state[0, :, 1:].shape
            )
        state = train(
            examples,
            state,
            partial(adagrad_step, settings=settings),
            settings.epochs,
            settings.seed,
        )
    return QualityModel(state[0], settings)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (the probability that the full ``text`` is good) and ``predicted`` (1 at or above the threshold).

    Rows are scored independently without a shuffle, so duplicates get identical scores. Null text is treated
    as empty. Existing ``score`` and ``predicted`` columns are overwritten; all others are preserved.
    """
    limit_arrow_batch_size(docs.sparkSession)
    settings = model.settings

    @F.arrow_udf("double")
    def predict_probability(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        feature_batches = (
            extract_features(texts[batch_slice], metadata[batch_slice], settings)
            for batch_slice in iter_batch_slices(texts, SLICE_BYTES)
        )
        return pa.array(
            _sigmoid(
                np.concatenate(
                    [log_odds(model.parameters, rows)[0] for rows in feature_batches]
                )
            )
        )

    def build_prediction(score: Column) -> Column:
        return F.struct(
            score.alias("score"),
            (score >= settings.threshold).cast("int").alias("predicted"),
        )

    return with_struct_fields(
        docs,
        bind_once(
            predict_probability(
                null_to_empty("text"), _hash_metadata_features(docs, settings)
            ),
            build_prediction,
        ),
    )


def log_odds(parameters: np.ndarray, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's log odds and the sum of its latent factors weighted by feature value."""
    terms = parameters.take(rows.indices, axis=0) * rows.values[:, None]
    sums = segment_sums(terms, rows.lengths).astype(np.float64)
    sum_of_squares = segment_sums(
        np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), rows.lengths
    )
    return (
        sums[:, 0] + (np.square(sums[:, 1:]).sum(axis=1) - sum_of_squares) / 2,
        sums[:, 1:],
    )


def adagrad_step(
    state: np.ndarray, rows: SparseRows, labels: np.ndarray, settings: QualitySettings
) -> None:
    """Apply one in-place AdaGrad update for log loss. ``state`` holds the parameters and accumulated squared gradients."""
    active_features, rows = rows.compact()
    parameters = state[0, active_features]
    margins, factor_sums = log_odds(parameters, rows)
    weight_gradients = (rows.per_entry(_sigmoid(margins) - labels) * rows.values)[
        :, None
    ]
    other_factor_sums = (
        rows.per_entry(factor_sums)
        - parameters[rows.indices, 1:] * rows.values[:, None]
    )
    gradient = (
        rows.column_sums(
            np.hstack([weight_gradients, weight_gradients * other_factor_sums])
        )
        + settings.l2 * parameters
    )
    state[1, active_features] += np.square(gradient)
    # The 0.1 offset keeps a word seen only once from getting as large an update as a frequent feature.
    state[0, active_features] -= (
        settings.learning_rate * gradient / np.sqrt(0.1 + state[1, active_features])
    )


def extract_features(
    texts: pa.Array, metadata: pa.ListArray, settings: QualitySettings
) -> SparseRows:
    """Build sparse rows of structure features, square roots of hashed term frequencies and one-hot hashed metadata."""
    n_rows = len(texts)
    n_buckets = 1 << settings.hash_bits
    words, word_rows = split_on_whitespace(texts)
    words = words.dictionary_encode()
    vocabulary = (
        pc.utf8_lower(words.dictionary)
        .cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
    )
    word_buckets = (
        np.fromiter(map(crc32, vocabulary), np.int64, len(vocabulary)) % n_buckets
    )
    row_bucket_keys, counts = np.unique(
        word_rows * n_buckets + word_buckets[words.indices.to_numpy()],
        return_counts=True,
    )
    term_frequencies = (
        counts / np.bincount(word_rows, minlength=n_rows)[row_bucket_keys // n_buckets]
    )
    structure_features = _extract_structure_features(texts, words, word_rows).ravel()
    metadata_buckets = metadata.flatten().to_numpy()
    blocks = [
        (
            *np.divmod(np.arange(len(structure_features)), N_STRUCTURE_FEATURES),
            structure_features,
        ),
        (
            row_bucket_keys // n_buckets,
            N_STRUCTURE_FEATURES + row_bucket_keys % n_buckets,
            np.sqrt(term_frequencies),
        ),
        (
            np.repeat(np.arange(n_rows), len(settings.metadata)),
            N_STRUCTURE_FEATURES + n_buckets + metadata_buckets,
            np.ones(len(metadata_buckets)),
        ),
    ]
    rows, indices, values = (np.concatenate(parts) for parts in zip(*blocks))
    order = np.argsort(rows, kind="stable")
    return SparseRows(
        np.bincount(rows, minlength=n_rows),
        indices[order],
        values[order].astype(np.float32),
    )


def _extract_structure_features(
    texts: pa.Array, words: pa.DictionaryArray, word_rows: np.ndarray
) -> np.ndarray:
    """Compute ``N_STRUCTURE_FEATURES`` features per text, each scaled to roughly [0, 1]."""
    n_rows = len(texts)
    word_ids = words.indices.to_numpy()
    n_words = np.bincount(word_rows, minlength=n_rows)
    lines = pc.split_pattern(texts, "\n")
    is_non_empty = pc.greater(pc.binary_length(lines.flatten()), 0)
    line_rows = pc.list_parent_indices(lines).filter(is_non_empty).to_numpy()
    line_ids = (
        lines.flatten().filter(is_non_empty).dictionary_encode().indices.to_numpy()
    )

    def average_word_values(word_values: np.ndarray) -> np.ndarray:
        return segment_sums(word_values.astype(np.int64), n_words) / np.maximum(
            n_words, 1
        )

    def average_vocab_values(vocab_values: pa.Array) -> np.ndarray:
        return average_word_values(
            vocab_values.to_numpy(zero_copy_only=False)[word_ids]
        )

    def compute_duplicate_ratio(rows: np.ndarray, ids: np.ndarray) -> np.ndarray:
        keys = np.sort(rows << 32 | ids)
        n_duplicates = np.bincount(rows, np.diff(keys, prepend=-1) == 0, n_rows)
        return n_duplicates / np.maximum(np.bincount(rows, minlength=n_rows), 1)

    return np.column_stack(
        [
            np.ones(n_rows),
            np.log1p(n_words) / 10,
            np.log1p(average_vocab_values(pc.utf8_length(words.dictionary))) / 3,
            np.log1p(n_words / np.maximum(np.bincount(line_rows, minlength=n_rows), 1))
            / 6,
            compute_duplicate_ratio(word_rows, word_ids),
            compute_duplicate_ratio(line_rows, line_ids),
            average_word_values(np.diff(word_rows << 32 | word_ids, prepend=-1) == 0),
            *(
                average_vocab_values(
                    pc.match_substring_regex(words.dictionary, pattern)
                )
                for pattern in WORD_SHAPE_PATTERNS
            ),
        ]
    )


def _hash_metadata_features(docs: DataFrame, settings: QualitySettings) -> Column:
    def hash_column(name: str, dtype: str) -> Column:
        value = F.col(name)
        if dtype.startswith(
            ("tinyint", "smallint", "int", "bigint", "float", "double", "decimal")
        ):
            value = F.signum(value) * F.floor(F.log2(1 + F.abs(value.cast("double"))))
        return F.pmod(F.xxhash64(F.lit(name), value), F.lit(1 << settings.hash_bits))

    return F.array(
        *(
            hash_column(name, dtype)
            for name, dtype in docs.select(*settings.metadata).dtypes
        )
    ).cast("array<int>")


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
