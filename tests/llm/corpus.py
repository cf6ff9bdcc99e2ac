"""Helpers for building small test corpora. All texts, including the low-quality ones, are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turfcast.operators.reshape import create_literal_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "aa": "ka ki ku ta ti na ni mo ro shi".split(),
    "bb": "sch ung ein ber lich keit ach pf ü st".split(),
    "cc": "ло ми на ра то ве ску пре да ни".split(),
}

# Edge cases that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "123 456",
    "Émile É İ 😀 a\x00b\x0bc",
    "same " * 3,
]


def generate_prose(seed: int, n_words: int = 120, lang: str = "aa") -> str:
    """Generate sentences of synthetic words, with a few sentences per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    sentences = (
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def generate_low_quality_text(seed: int, lang: str = "aa") -> str:
    """Generate prose corrupted with one of three noise patterns, selected by ``seed``."""
    words = generate_prose(seed, lang=lang).split()
    return [" | ".join(words), "### ".join(words), "!! ".join(words).upper()][seed % 3]


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "aa",
    source: str | None = "web",
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": len(text) if text else None,
    }


def create_df(
    spark: SparkSession, rows: Iterable[dict], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame, checkpointed to keep the literal rows out of query plans."""
    return create_literal_df(spark, rows, schema).repartition(3).checkpoint()


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(
        spark, (make_document(doc_id, text) for doc_id, text in enumerate(texts))
    )


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add placeholder columns whose names collide with those an operator uses."""
    return df.withColumns({name: F.lit("mine") for name in column_names.split()})


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def extract_normalised_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
