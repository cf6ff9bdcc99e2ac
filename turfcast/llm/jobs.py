"""Jobs that apply each text operator to a full table. Every job takes ``(spark, data_dir)``.

The data directory contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``conversations`` as
``<table>.parquet``. Jobs that train a model exclude some documents from training and flag them as
``held_out``, so that their results can be used for evaluation.
"""

from __future__ import annotations

import os
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turfcast.llm.batches import limit_arrow_batch_size
from turfcast.llm.chat_rotation import rotate_perspectives
from turfcast.llm.decontamination import find_contamination
from turfcast.llm.expressions import null_to_empty, with_struct_fields
from turfcast.llm.language_id import fit_language_model, identify_language
from turfcast.llm.licence_scan import scan_licences
from turfcast.llm.licence_templates import MENTIONS, NOTICES
from turfcast.llm.pitman_yor import score_with_pitman_yor
from turfcast.llm.quality_classifier import (
    QualitySettings,
    fit_quality_model,
    score_quality,
)
from turfcast.llm.quality_rules import apply_quality_rules
from turfcast.llm.sentence_pieces import load_piece_model, encode_and_decode
from turfcast.llm.simhash import find_near_duplicates
from turfcast.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_url_rules,
    filter_urls,
    fit_url_model,
)
from turfcast.sources.tables import table_path

# Holdout split for each model, as (number of folds, held-out fold).
QUALITY_HOLDOUT = (3, 1)
LANGUAGE_HOLDOUT = (4, 2)
PERPLEXITY_HOLDOUT = (7, 2)

QUALITY_SETTINGS = QualitySettings(metadata=("n_chars",))

PIECE_MODEL_FILE = "piece_bpe_32k.model"

URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a text table from the data directory without transforming it."""
    return spark.read.parquet(table_path(data_dir, table))


def held_out(n_folds: int, fold: int) -> Column:
    """Return whether a row is in ``fold``, based on the CRC-32 of ``doc_id`` as a string. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def get_piece_model_path(tokenizer_dir: str | None = None) -> str:
    """Return the SentencePiece model path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the fixed thresholds and outlier test."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = apply_quality_rules(read_corpus_table(spark, data_dir, "documents"))
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a factorisation machine on the labels and predict each document's probability of being high quality."""
    docs, labels = (
        read_corpus_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    is_held_out = held_out(*QUALITY_HOLDOUT)
    model = fit_quality_model(docs, labels.filter(~is_held_out), QUALITY_SETTINGS)
    return score_quality(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents' declared languages."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = held_out(*LANGUAGE_HOLDOUT)
    model = fit_language_model(docs.filter(~is_held_out))
    return identify_language(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences in each document. The ``base`` columns and word positions cover short mentions only."""
    scanned = scan_licences(
        read_corpus_table(spark, data_dir, "documents"), MENTIONS + NOTICES
    )
    mentions = F.filter("notices", lambda notice: notice["template"] < len(MENTIONS))
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(mentions).cast("long").alias("n_base"),
        F.array_min(mentions["start"]).cast("long").alias("first_word"),
        F.array_max(mentions["start"]).cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(mentions["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability and perplexity under a Pitman-Yor model of the corpus."""
    scored = score_with_pitman_yor(
        read_corpus_table(spark, data_dir, "documents"), ~held_out(*PERPLEXITY_HOLDOUT)
    )
    return scored.withColumn("learned", ~F.col("learned")).withColumnRenamed(
        "learned", "held_out"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def rotated_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every conversation into a chat example from each participant's perspective, with loss spans."""
    return rotate_perspectives(read_corpus_table(spark, data_dir, "conversations"))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its token ids and decoded text."""

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def compute_digests(encoded: pa.Array) -> pa.Array:
        token_ids, texts = (
            field.to_numpy(zero_copy_only=False) for field in encoded.flatten()
        )
        columns = {
            "n_tokens": [len(ids) for ids in token_ids],
            "ids_sha256": [sha256(ids.astype("<u4")).hexdigest() for ids in token_ids],
            "decoded_sha256": [sha256(text.encode()).hexdigest() for text in texts],
        }
        return pa.record_batch(columns).to_struct_array()

    limit_arrow_batch_size(spark)
    docs = read_corpus_table(spark, data_dir, "documents")
    model = load_piece_model(get_piece_model_path(tokenizer_dir))
    return with_struct_fields(
        docs.select("doc_id", "text"),
        compute_digests(encode_and_decode(null_to_empty("text"), model)),
    ).drop("text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to its similarity to the rule-labelled URLs."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    model = fit_url_model(apply_url_rules(pages, URL_RULES))
    return filter_urls(pages, URL_RULES, model).drop("url")
