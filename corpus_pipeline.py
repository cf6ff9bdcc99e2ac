"""Convert raw documents to token ids: filter by quality and language, deduplicate, decontaminate, tokenise.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the ``labels`` and ``benchmark`` tables,
and processes the full output of the previous stage. Filter stages return the retained rows unchanged
and preserve the input columns. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turfcast.llm import jobs
from turfcast.llm.batches import limit_arrow_batch_size
from turfcast.llm.decontamination import drop_contaminated, find_contamination
from turfcast.llm.expressions import bind_once, null_to_empty, with_struct_fields
from turfcast.llm.language_id import fit_language_model, has_letter, identify_language
from turfcast.llm.language_profiles import profile_match_score, fit_profiles
from turfcast.llm.quality_classifier import fit_quality_model, score_quality
from turfcast.llm.sentence_pieces import load_piece_model, encode_and_decode
from turfcast.llm.simhash import drop_near_duplicates, find_near_duplicates
from turfcast.session import scratch_tables, staged

MIN_LANGUAGE_SCORE = 0.5
MIN_FAMILIARITY = 0.25


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels and drop the documents it rejects.

    Null text is scored as an empty string. If there are no labels, all rows are kept.
    """
    labels = jobs.read_corpus_table(spark, sf_dir, "labels").filter(
        ~jobs.held_out(*jobs.QUALITY_HOLDOUT)
    )
    model = fit_quality_model(docs, labels, jobs.QUALITY_SETTINGS)
    scored_df = score_quality(
        _with_row_struct(docs, "text", *model.settings.metadata), model
    )
    return scored_df.filter(F.col("predicted") == 1).select("row.*")


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or do not confidently match a language declared in ``docs``.

    With only one or two languages the top score is always high, so a text must also match the n-gram profile.
    If there are no languages to train on, every text containing a letter is kept.
    """
    train_df = docs.filter(~jobs.held_out(*jobs.LANGUAGE_HOLDOUT))
    model = fit_language_model(train_df)
    if not model.languages:
        return docs.filter(has_letter())
    predictions_df = identify_language(_with_row_struct(docs, "text"), model)
    matches_profile = (
        profile_match_score(fit_profiles(train_df, model), model.settings)
        >= MIN_FAMILIARITY
    )
    return predictions_df.filter(
        (F.col("score") >= MIN_LANGUAGE_SCORE) & matches_profile
    ).select("row.*")


def deduplicate_by_simhash(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group, choosing the smallest id. Null and empty texts form a single group."""
    return drop_near_duplicates(docs, find_near_duplicates(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark. Null and empty texts are kept."""
    return drop_contaminated(
        docs,
        find_contamination(docs, jobs.read_corpus_table(spark, sf_dir, "benchmark")),
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``ids``, ``n_tokens`` and ``round_trips``, replacing any existing columns with those names.

    ``round_trips`` is true if decoding the ids reproduces the text. Null text is encoded as an empty string.
    """
    limit_arrow_batch_size(spark)
    text = null_to_empty("text")
    model = load_piece_model(jobs.get_piece_model_path())

    def build_token_struct(encoded: Column) -> Column:
        n_tokens = F.size(encoded["ids"]).cast("long")
        round_trips = encoded["decoded"] == text
        return F.struct(
            encoded["ids"].alias("ids"),
            n_tokens.alias("n_tokens"),
            round_trips.alias("round_trips"),
        )

    return with_struct_fields(
        docs, bind_once(encode_and_decode(text, model), build_token_struct)
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("language_id", filter_by_language),
    ("simhash_near_dedup", deduplicate_by_simhash),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet in the shared folder."""
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with scratch_tables(spark) as materialise:
        for stage in filter_stages:
            docs = materialise(stage(spark, docs, sf_dir))
        return staged(final_stage(spark, docs, sf_dir))


def _with_row_struct(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``input_cols`` plus a ``row`` struct that protects the original columns from being overwritten."""
    return docs.select(F.struct("*").alias("row"), *input_cols)
