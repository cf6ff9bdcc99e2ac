"""Tests for SimHash fingerprints and near-duplicate groups against an all-pairs Python reference."""

import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm import corpus
from turfcast import session
from turfcast.llm.expressions import document_key
from turfcast.llm.jobs import near_duplicate_groups
from turfcast.llm.lookups import BROADCAST_ROWS_SETTING
from turfcast.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)


def reference_fingerprint(text):
    words = corpus.split_on_whitespace(corpus.ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def distance(a, b):
    return ((a ^ b) % (1 << 64)).bit_count()


def test_job_matches_all_pairs_reference(spark, tmp_path):
    base_text = corpus.generate_prose(0, 400)
    texts = [*corpus.EDGE_CASE_TEXTS, "A b", "a  B", corpus.generate_prose(1, 40_000)]
    texts += [f"{base_text} {corpus.generate_prose(i, i)}" for i in range(30)]
    corpus.create_documents_df(spark, texts).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    fingerprints = [reference_fingerprint(text) for text in texts]
    ids = range(len(texts))
    expected = reference_connected_components(
        ids,
        (
            (a, b)
            for a in ids
            for b in ids
            if distance(fingerprints[a], fingerprints[b]) <= 3
        ),
    )
    assert len(set(expected.values())) < len(set(fingerprints))
    actual = sorted(near_duplicate_groups(spark, str(tmp_path)).collect())
    assert actual == [(i, f"{fingerprints[i]:016x}", expected[i]) for i in ids]


@pytest.mark.parametrize(("max_distance", "max_bucket"), [(3, 1024), (3, 6), (2, 40)])
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, max_distance, max_bucket
):
    rng, fingerprints = random.Random(0), set()
    for n_bits in (8, 16, 40, 64):
        centre = rng.getrandbits(64)
        fingerprints |= {
            centre
            ^ sum(1 << bit for bit in rng.sample(range(n_bits), rng.randint(1, 5)))
            for _ in range(120)
        }
    fingerprints = [value - (1 << 63) for value in fingerprints]
    fingerprints_df = corpus.create_df(
        spark, ({"fingerprint": value} for value in fingerprints), "fingerprint bigint"
    )
    edges = link_fingerprints(
        fingerprints_df,
        SimHashSettings(max_distance=max_distance, max_bucket=max_bucket),
    ).collect()
    expected = reference_connected_components(
        fingerprints,
        (
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if distance(a, b) <= max_distance
        ),
    )
    assert reference_connected_components(fingerprints, edges) == expected


def test_keeps_one_row_per_group_with_and_without_broadcast(
    spark, configure, monkeypatch
):
    configure(BROADCAST_ROWS_SETTING, 2)
    duplicates = [(i, "the much copied text") for i in [None, *range(10, 40), 10]]
    rows = [*duplicates, (1, None), (2, ""), (None, "has no id")]
    rows += [(3, "one of two"), (3, "with the same id"), (4, "ONE of two")]
    docs = corpus.create_df(spark, (corpus.make_document(*row) for row in rows))
    docs = corpus.with_conflicting_columns(docs, "document fingerprint first")
    groups_df = find_near_duplicates(docs)
    group_sizes = Counter(
        (row.component_id, row.group_rows) for row in groups_df.collect()
    )
    assert group_sizes == {(10, 32): 32, (1, 2): 2, (None, 1): 1, (3, 2): 2, (3, 1): 1}
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    for max_rows in (session.MAX_BROADCAST_ROWS, 0):
        monkeypatch.setattr(session, "MAX_BROADCAST_ROWS", max_rows)
        deduplicated_df = drop_near_duplicates(docs, groups_df)
        assert deduplicated_df.columns == docs.columns
        assert Counter(row.doc_id for row in deduplicated_df.collect()) == {
            10: 1,
            1: 1,
            None: 1,
            3: 2,
        }


def test_dropping_few_duplicates_avoids_shuffle(spark):
    docs = corpus.create_documents_df(spark, ["twice", "twice", "once"])
    group_size = F.when(F.col("doc_id") < 2, 2).otherwise(1)
    is_first = F.col("doc_id") != 1
    groups_df = docs.select(document_key(), group_size, is_first).toDF(
        "document", "group_rows", "is_first"
    )
    deduplicated_df = drop_near_duplicates(docs, groups_df)
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 2]
    assert (
        "Exchange hashpartitioning"
        not in deduplicated_df._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(corpus.create_df(spark, [])).collect() == []
