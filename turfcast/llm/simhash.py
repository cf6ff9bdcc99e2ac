"""Near-duplicate detection using SimHash (Charikar, 2002) and multi-index hashing (Norouzi et al., 2012).

Two fingerprints within Hamming distance k differ by at most k // 2 bits in one of their halves. Each half
keys a hash table, and a fingerprint probes the buckets within a small Hamming radius of its own. Candidates
in a bucket are verified on the full distance, and only enough edges are kept to connect the matches.

Identical fingerprints are indexed once. Buckets skewed by near-duplicates are split recursively in the
same way, on the halves of the remaining free bits, until every bucket is small. Splitting loses no matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from turfcast.llm.batches import limit_arrow_batch_size
from turfcast.llm.expressions import document_key, null_to_empty, unique_column_name
from turfcast.llm.lookups import join_lookup
from turfcast.operators.components import connected_components
from turfcast.operators.reshape import union_all
from turfcast.session import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    scratch_tables,
    repartition_fixed,
    staged,
)

FINGERPRINT_BITS = 64
BUCKET_KEYS = ["free_from", "key"]

# Number of hashes unpacked into bits at a time, regardless of text length.
VOTE_BLOCK_SIZE = 1 << 15


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for shingling, the maximum Hamming distance of a match, and the bucket split threshold.

    ``max_bucket`` controls how the work is distributed and has no effect on the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    max_bucket: int = 1024

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance <= 7:
            raise ValueError(
                "shingle_words must be positive, and max_distance between 0 and 7"
            )


def find_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return one row per input row with its near-duplicate group (a connected component of matches).

    The result has ``doc_id``, the ``fingerprint`` of the full ``text`` as a signed integer,
    ``component_id`` (the group's smallest id), ``group_rows``, ``is_first`` (whether this is the group's
    canonical document), and ``document``, the join key used by :func:`drop_near_duplicates`.

    Null texts and texts without words have fingerprint zero and so form one group. A null id is the
    ``component_id`` only if the group has no other id. Duplicate rows get identical results, and other
    columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(text.as_py(), settings) for text in texts], pa.int64()
        )

    fingerprint_col = fingerprint_udf(null_to_empty("text").cast("binary")).alias(
        "fingerprint"
    )
    doc_fingerprints = staged(
        docs.select(document_key().alias("document"), fingerprint_col)
    )
    with scratch_tables(docs.sparkSession) as materialise:
        distinct_fingerprints = materialise(
            doc_fingerprints.groupBy("fingerprint").agg(
                F.min("document").alias("first"), F.count("*").alias("copies")
            )
        )
        labels = connected_components(
            link_fingerprints(distinct_fingerprints, settings)
        ).toDF("fingerprint", "label")
        labelled = materialise(distinct_fingerprints.join(labels, "fingerprint"))
        groups = materialise(
            labelled.groupBy("label").agg(
                F.min("first").alias("first"), F.sum("copies").alias("group_rows")
            )
        )
        near_duplicates = join_lookup(
            labelled.drop("first"), groups, "label", "group_rows"
        ).drop("label")
        exact_duplicates = distinct_fingerprints.filter(F.col("copies") > 1).join(
            labels, "fingerprint", "left_anti"
        )
        group_lookup = staged(
            near_duplicates.unionByName(
                exact_duplicates.withColumn("group_rows", F.col("copies"))
            )
        )

    canonical_key = F.coalesce("first", "document")
    return join_lookup(
        doc_fingerprints, group_lookup, "fingerprint", "copies", "left"
    ).select(
        "document.doc_id",
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        F.coalesce("group_rows", F.lit(1)).alias("group_rows"),
        (canonical_key == F.col("document")).alias("is_first"),
        "document",
    )


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Deduplicate ``docs``, keeping one row per group found by :func:`find_near_duplicates`.

    Only the keys of duplicate rows are joined to the texts, which avoids shuffling the texts if those keys
    can be broadcast. If several rows share the canonical document's id and text, one is kept.
    """
    join_key = unique_column_name(docs, "document")
    key_counts = (
        groups.filter(F.col("group_rows") > 1)
        .groupBy(F.col("document").alias(join_key), "is_first")
        .count()
    )
    duplicate_keys = broadcast_if_small(
        key_counts.filter(~F.col("is_first") | (F.col("count") > 1))
    )
    keyed_docs = docs.withColumn(join_key, document_key())
    repeated_canonical_keys = duplicate_keys.filter("is_first")
    deduplicated = keyed_docs.join(duplicate_keys, join_key, "left_anti")
    if not repeated_canonical_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            keyed_docs.join(
                repeated_canonical_keys, join_key, "left_semi"
            ).dropDuplicates([join_key])
        )
    return deduplicated.drop(join_key)


def compute_fingerprint(
    text: bytes, settings: SimHashSettings = SimHashSettings()
) -> int:
    """Compute the SimHash of a UTF-8 text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on ASCII
    whitespace, and only A to Z are lower-cased. A text shorter than a shingle is treated as one shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(settings.shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(settings.seed)), ">u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), VOTE_BLOCK_SIZE):
        bits = np.unpackbits(hashes[start : start + VOTE_BLOCK_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def link_fingerprints(
    distinct_fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return edges (``node``, ``neighbour``) with the same connected components as all matching ``fingerprint`` pairs."""
    # Each fingerprint explodes into dozens of entries, so partitions sized for the input would be far too large.
    fingerprints = repartition_fixed(
        distinct_fingerprints.select("fingerprint"), "fingerprint"
    )
    entries = fingerprints.selectExpr(
        "fingerprint", "0 AS free_from", "0L AS key", "0 AS flips"
    )
    small_buckets, n_free_bits = [], FINGERPRINT_BITS
    while n_free_bits > 1:
        entries = _probe_halves(entries, n_free_bits, settings.max_distance)
        n_free_bits = n_free_bits // 2
        skewed_keys = staged(
            entries.groupBy(BUCKET_KEYS)
            .count()
            .filter(F.col("count") > settings.max_bucket)
            .select(BUCKET_KEYS)
        )
        if not (n_skewed := skewed_keys.count()):
            break
        skewed_keys = (
            F.broadcast(skewed_keys) if n_skewed <= MAX_BROADCAST_ROWS else skewed_keys
        )
        small_buckets.append(entries.join(skewed_keys, BUCKET_KEYS, "left_anti"))
        entries = staged(entries.join(skewed_keys, BUCKET_KEYS, "left_semi"))

    is_exact_key = F.col("flips") == 0
    buckets = (
        union_all([*small_buckets, entries])
        .groupBy("n_free", *BUCKET_KEYS)
        .agg(
            F.count_if(is_exact_key).alias("n_residents"),
            F.collect_list(F.struct("flips", "fingerprint")).alias("all"),
        )
        .filter((F.col("n_residents") > 0) & (F.size("all") > 1))
        .select("n_residents", F.sort_array("all")["fingerprint"].alias("members"))
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = zip(
                batch["members"].to_numpy(zero_copy_only=False),
                batch["n_residents"].to_pylist(),
            )
            nodes, neighbours = np.hstack(
                [_spanning_links(*bucket, settings.max_distance) for bucket in buckets]
            )
            yield pa.record_batch({"node": nodes, "neighbour": neighbours})

    return buckets.mapInArrow(verify_candidates, "node long, neighbour long")


def _probe_halves(entries: DataFrame, n_free_bits: int, max_distance: int) -> DataFrame:
    """Explode each entry into probes on both halves of its free bits, within its remaining Hamming distance budget.

    An entry is a fingerprint in a bucket: ``key`` holds the bucket's fixed bits, of which ``flips`` differ
    from the fingerprint's own. When two fingerprints both match a bucket's key exactly, only the one with
    the larger segment probes the other's sub-bucket.
    """
    half_bits = n_free_bits // 2
    flip_positions = (
        bits
        for radius in range(max_distance // 2 + 1)
        for bits in combinations(range(half_bits), radius)
    )
    probe_masks = F.lit(
        [sum(1 << bit for bit in bits) for bits in flip_positions]
    ).cast("array<long>")
    return (
        entries.withColumn("side", F.explode(F.lit([0, half_bits])))
        .withColumn("mask", F.explode(probe_masks))
        .withColumn(
            "segment",
            F.expr(
                f"shiftrightunsigned(fingerprint, free_from + side) & {(1 << half_bits) - 1}L"
            ),
        )
        .filter(
            f"2 * bit_count(mask) <= {max_distance} - flips AND (flips > 0 OR (segment ^ mask) <= segment)"
        )
        .selectExpr(
            "fingerprint",
            f"{half_bits} AS n_free",
            f"free_from + {half_bits} - side AS free_from",
            "key | shiftleft(segment ^ mask, free_from + side) AS key",
            "flips + bit_count(mask) AS flips",
        )
    )


def _spanning_links(members: np.ndarray, n_exact: int, max_distance: int) -> np.ndarray:
    """Return edges from each bucket member to the first member of its connected component.

    The ``n_exact`` members that match the bucket key exactly must come first.
    """
    distances = np.bitwise_count(
        members.view(np.uint64)[:n_exact, None] ^ members.view(np.uint64)
    )
    src, dst = np.nonzero(distances <= max_distance)
    roots = np.arange(len(members))
    while (roots[src] != roots[dst]).any():
        min_roots = np.minimum(roots[src], roots[dst])
        np.minimum.at(roots, src, min_roots)
        np.minimum.at(roots, dst, min_roots)
        roots = roots[roots]
    return np.stack([members, members[roots]])[:, roots != np.arange(len(members))]
