"""Tests for encoding and decoding against the sentencepiece library."""

import random
import struct
import tracemalloc
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm import corpus
from turfcast.llm.jobs import get_piece_model_path, token_digests
from turfcast.llm.sentence_pieces import (
    decode,
    decode_texts,
    encode,
    encode_texts,
    load_piece_model,
    encode_and_decode,
)

EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from([*" ▁\n\tatheé=-0😀𓀀\x00", "   ", "<s>", "ing", "the"]), max_size=60
).map("".join)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=get_piece_model_path(), add_bos=True, add_eos=True
    )


@pytest.fixture(scope="module")
def model():
    return load_piece_model(get_piece_model_path())


@settings(deadline=None, max_examples=200)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(), min_size=1, max_size=6))
def test_encode_and_decode_match_library_for_arbitrary_text(library, model, texts):
    ids = encode(pa.array(texts), model)
    assert ids.to_pylist() == library.encode(texts)
    assert decode(ids, model).to_pylist() == library.decode(library.encode(texts))


def test_merges_match_library_for_very_long_words(library, model):
    long_word = "".join(random.Random(0).choices("etaoinshr", k=20_000))
    texts = [
        long_word,
        "a" * 9999,
        " " * 5001 + "x",
        "=" * 255,
        "=" * 256,
        "日本語𓀀" * 500,
        f"short {long_word[:700]} end",
    ]
    assert encode(pa.array(texts), model).to_pylist() == library.encode(texts)


@settings(deadline=None)
@given(st.lists(st.integers(3, 300) | st.integers(3, 31_999) | st.just(0), max_size=12))
def test_decode_matches_library_for_arbitrary_ids(library, model, ids):
    assert decode(pa.array([[1, *ids, 2]]), model).to_pylist() == [
        library.decode([1, *ids, 2])
    ]


def test_decode_handles_missing_ids_and_rejects_out_of_range_ids(model):
    assert decode(pa.array([None, []], pa.list_(pa.int32())), model).to_pylist() == [
        "",
        "",
    ]
    with pytest.raises(ValueError, match="between 0 and 31999"):
        decode(pa.array([[32_000]]), model)


def test_dataframe_encode_decode_round_trip(spark, model):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "twice",
        "twice",
        corpus.generate_prose(0, 100_000),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, texts), "ids decoded"
    )
    assert [
        row.decoded
        for row in sorted(decode_texts(encode_texts(docs, model), model).collect())
    ] == ["", *texts[1:]]
    assert (
        decode_texts(encode_texts(corpus.create_df(spark, []), model), model).collect()
        == []
    )


def test_job_digests_match_library_output(spark, data_root, library):
    expected = []
    for doc in pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pylist():
        ids = library.encode(doc["text"] or "")
        packed = struct.pack(f"<{len(ids)}I", *ids)
        decoded = library.decode(ids).encode()
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                sha256(packed).hexdigest(),
                sha256(decoded).hexdigest(),
            )
        )
    assert sorted(token_digests(spark, str(data_root / "sf0.01")).collect()) == sorted(
        expected
    )


def test_round_trip_peak_memory_is_bounded(model, monkeypatch):
    monkeypatch.setattr(F, "arrow_udf", lambda return_type: lambda func: func)
    texts = pa.array(["1 2 3 4 5 " * 400] * 1000)
    tracemalloc.start()
    try:
        result, (_, peak_bytes) = (
            encode_and_decode(texts, model),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert result.field("decoded") == texts
    assert peak_bytes < 5 * texts.nbytes
