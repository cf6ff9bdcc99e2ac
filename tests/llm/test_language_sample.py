"""Tests for the language model's balanced training sample against a per-language ranking in plain Python."""

import math

from pyspark.sql import functions as F

from turfcast.llm.language_id import LanguageSettings, _balanced_sample
from turfcast.llm.training import deterministic_uniform


def test_samples_lowest_random_values_per_language_across_bands(spark):
    settings = LanguageSettings(max_training_rows=1400)
    language_counts = {"aa": 4900, "bb": 100}
    quota = 700
    docs = spark.range(5000).select(
        F.col("id").alias("doc_id"), F.expr("if(id < 100, 'bb', 'aa')").alias("lang")
    )
    ranked_rows = sorted(
        docs.select(
            deterministic_uniform("sample", settings.seed), "doc_id", "lang"
        ).collect()
    )
    calibration_share = settings.calibration_share
    expected = [
        (
            row.doc_id,
            lang,
            math.floor((rank + 1) * calibration_share)
            > math.floor(rank * calibration_share),
        )
        for lang in language_counts
        for rank, row in enumerate(
            [row for row in ranked_rows if row.lang == lang][:quota]
        )
    ]
    assert len(expected) == 800
    assert sorted(
        _balanced_sample(docs, language_counts, settings).collect()
    ) == sorted(expected)
