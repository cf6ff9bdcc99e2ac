"""Score texts with a hierarchical Pitman-Yor bigram model (Teh, 2006) trained on the same corpus.

In the Chinese restaurant process representation, each context word has a restaurant whose customers are
the tokens that follow it, and each table serves one target word. Each table adds one customer to a
shared parent restaurant, whose base distribution is uniform over the vocabulary plus one unknown word.
Table counts at both levels are sampled by blocked Gibbs sweeps, and a token's probability is its mean
predictive probability over the sweeps after burn-in.

The model is not pruned, so it grows with the corpus and stays distributed over three kinds of group:

- a *chunk* is a few megabytes of text, and emits each of its distinct bigrams with a count;
- a *cell* is a hash partition of the bigrams, and stores their table counts;
- a *shard* (or *ledger*) is a hash partition of the context or target words, and stores their totals.

In each sweep the shards sample a mass per context and a weight per target. Bigrams are conditionally
independent given these, so the cells resample table counts in parallel and send them back to the shards.
To avoid data skew, chunks pre-aggregate their counts and a frequent word's bigrams span many cells.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turfcast.llm.batches import (
    BATCH_BYTES,
    limit_arrow_batch_size,
    iter_batch_slices,
    split_on_whitespace,
)
from turfcast.llm.expressions import null_to_empty
from turfcast.llm.messages import (
    MESSAGE_SCHEMA,
    dispatch_messages,
    concat_parts,
    make_message,
    filter_by_kind,
    messages_to_arrow,
    unpack_messages,
    group_indices_by_label,
    make_subtotal_message,
    totals,
)
from turfcast.llm.seating import sample_table_counts
from turfcast.operators.reshape import union_all
from turfcast.session import (
    cached,
    checkpointed,
    rolling_checkpoint,
    repartition_fixed,
    staged,
)

_DOCUMENT_SUMS_SCHEMA = "doc_id long, learned boolean, n_tokens long, n_known long, log_counts double, score double"

# End-of-text token, also used as the context of the first word. Words are never empty, so it cannot collide.
BOUNDARY_TOKEN = b""

CELLS_PER_SHARD = 6

# Each word's bigrams are spread over 1 / ZONES of the cells. That is enough to avoid skew from the most
# frequent word, while each cell reports far fewer distinct words than with uniform hash partitioning.
ZONES = 8


@dataclass(frozen=True)
class PitmanYorSettings:
    """Discount and strength parameters for the context and parent levels, and the Gibbs chain length.

    ``cell_bytes`` is the amount of input text per cell, which determines the memory needed per task.
    """

    discount: float = 0.8
    strength: float = 10.0
    parent_discount: float = 0.7
    parent_strength: float = 10.0
    burn_in: int = 5
    samples: int = 3
    cell_bytes: int = 8 << 20
    seed: int = 42

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and 0 < self.parent_discount < 1):
            raise ValueError("discounts must lie in (0, 1)")
        if (
            min(self.strength, self.parent_strength, self.samples, self.cell_bytes) <= 0
            or self.burn_in < 0
        ):
            raise ValueError(
                "strengths, samples and cell_bytes must be positive, and burn_in not negative"
            )


def score_with_pitman_yor(
    docs: DataFrame,
    train_condition: Column,
    settings: PitmanYorSettings = PitmanYorSettings(),
) -> DataFrame:
    """Train on the rows matching ``train_condition``, then score the full ``text`` of every row.

    Text is split on ASCII whitespace, A to Z are lower-cased, and an end token is appended; null or
    empty text has only the end token. Returns one row per input row with an integer ``doc_id`` (nulls
    are preserved), ``learned`` (used for training), ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under a unigram baseline with add-one
    smoothing), ``score`` (log10 probability under this model) and ``perplexity``.

    Duplicate rows are each counted, and identical texts get identical scores. With no training rows,
    every token is the unknown word and has probability 1. Other columns are ignored.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    is_training = F.coalesce(train_condition, F.lit(False))
    texts = docs.select(
        F.col("doc_id").cast("long"),
        is_training.alias("learned"),
        null_to_empty("text").alias("text"),
    )
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    sampler = _Sampler(settings, math.ceil(n_bytes / settings.cell_bytes))
    # Responses are matched to requests by position, so a retried task must produce the same chunks.
    sorted_texts = texts.sortWithinPartitions("doc_id", "learned", F.xxhash64("text"))

    with ExitStack() as stack:
        # Partitions that do not fit in memory are re-read from the shuffle files, avoiding a second copy on disk.
        chunk_messages = repartition_fixed(
            sorted_texts.mapInArrow(sampler.read_chunks, MESSAGE_SCHEMA), "to"
        )
        requests = filter_by_kind(
            stack.enter_context(cached(chunk_messages, StorageLevel.MEMORY_ONLY)),
            "pairs",
        )
        count_messages = stack.enter_context(
            cached(dispatch_messages(sampler.count_pairs, requests))
        )
        cells = stack.enter_context(
            cached(repartition_fixed(filter_by_kind(count_messages, "repeats"), "to"))
        )
        initial_shards = dispatch_messages(
            sampler.open_ledger, filter_by_kind(count_messages, "words")
        )
        shards = stack.enter_context(cached(repartition_fixed(initial_shards, "to")))
        corpus_totals = totals(shards)
        n_train = int(corpus_totals["tokens"])
        n_types = int(corpus_totals["types"])
        chain = _run_chain(sampler, cells, shards, n_types)

        word_stats = dispatch_messages(
            sampler.report_words, shards, union_all(sweep.ledgers for sweep in chain)
        )
        model_state = union_all([word_stats, *(sweep.cells for sweep in chain)])
        responses = dispatch_messages(
            partial(sampler.answer, [sweep.parent for sweep in chain], n_types),
            requests,
            model_state,
        )
        chunks = (
            filter_by_kind(chunk_messages, "manifest")
            .groupBy("to")
            .cogroup(responses.groupBy("to"))
        )
        doc_sums = staged(chunks.applyInArrow(_sum_by_document, _DOCUMENT_SUMS_SCHEMA))

    return doc_sums.select(
        "doc_id",
        "learned",
        "n_tokens",
        "n_known",
        F.lit(n_train).cast("long").alias("train_tokens"),
        (
            F.col("log_counts") - F.col("n_tokens") * math.log10(n_train + n_types + 1)
        ).alias("base_score"),
        "score",
        F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


class _SweepState(NamedTuple):
    """State after one Gibbs sweep: the cell and shard table counts, and the parent restaurant's totals."""

    cells: DataFrame
    ledgers: DataFrame
    parent: dict[str, float]


def _run_chain(
    sampler: _Sampler, cells: DataFrame, shards: DataFrame, n_types: int
) -> list[_SweepState]:
    """Run the Gibbs chain from one table per bigram and per target word, and return the samples after burn-in."""
    settings, samples = sampler.settings, []
    cell_updates = None
    parent_totals = {"tables": n_types}
    with rolling_checkpoint(cells.sparkSession) as advance_checkpoint:
        for sweep in count():
            checkpoint = (
                advance_checkpoint if sweep < settings.burn_in else checkpointed
            )
            rng = sampler.random(sweep, "parent")
            mass = _sample_auxiliary_mass(
                settings.parent_strength,
                settings.parent_discount,
                parent_totals["tables"],
                rng,
            )
            base_odds = mass / (n_types + 1)
            extra_tables = (
                filter_by_kind(cell_updates, "extra tables") if sweep else None
            )
            shard_updates = checkpoint(
                dispatch_messages(
                    partial(sampler.draw_weights, sweep, base_odds),
                    shards,
                    extra_tables,
                )
            )
            parent_totals = totals(shard_updates)
            if sweep > settings.burn_in:
                samples.append(
                    _SweepState(
                        filter_by_kind(cell_updates, "seating"),
                        filter_by_kind(shard_updates, "seating"),
                        parent_totals,
                    )
                )
            if len(samples) == settings.samples:
                return samples
            # The unknown word is not in any shard, so add its base distribution weight to the total.
            resample_tables = partial(
                sampler.reseat_pairs, sweep, parent_totals["weight"] + base_odds
            )
            cell_updates = checkpoint(
                dispatch_messages(
                    resample_tables, cells, filter_by_kind(shard_updates, "weights")
                )
            )


class _CellBigrams(NamedTuple):
    """A cell's distinct bigrams. ``words`` lists contexts then targets; ``ends`` holds each bigram's two indices into it."""

    words: pa.Array
    ledger_of_word: np.ndarray
    ends: np.ndarray
    counts: np.ndarray
    asked_by: dict[int, np.ndarray]


@dataclass(frozen=True)
class _Sampler:
    """Message handlers for chunks, cells and shards. All handlers run on the executors."""

    settings: PitmanYorSettings
    n_cells: int

    @property
    def n_ledgers(self) -> int:
        """The number of context shards. An equal number of target shards is numbered after them."""
        return math.ceil(self.n_cells / CELLS_PER_SHARD)

    def read_chunks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[batch_slice]
            for batch in batches
            for batch_slice in iter_batch_slices(
                batch["text"], BATCH_BYTES, batch.num_rows
            )
        )
        for chunk_id, docs in enumerate(
            chunks, start=TaskContext.get().partitionId() << 32
        ):
            yield from messages_to_arrow(self._send_pairs(chunk_id, docs)).to_batches()

    def _send_pairs(self, chunk_id: int, docs: pa.RecordBatch) -> Iterator[dict]:
        """Send each distinct bigram to its cell, and emit a manifest mapping bigrams to documents in send order."""
        vocabulary, tokens, token_rows = _tokenise(docs["text"])
        # Every text ends with the boundary token, so np.roll makes it the context of the next text's first word.
        keys, bigram_ids = np.unique(
            np.roll(tokens, 1) * len(vocabulary) + tokens, return_inverse=True
        )
        contexts, targets = np.divmod(keys, len(vocabulary))
        is_training = docs["learned"].to_numpy(zero_copy_only=False)
        counts = np.bincount(bigram_ids[is_training[token_rows]], minlength=len(keys))
        hashes = _hash_words(vocabulary)
        n_sent = 0
        send_positions = np.empty(len(keys), np.int64)
        for cell_id, indices in group_indices_by_label(
            self._cell_of(hashes[contexts], hashes[targets])
        ):
            yield make_message(
                cell_id,
                chunk_id,
                "pairs",
                vocabulary.take(contexts[indices]),
                vocabulary.take(targets[indices]),
                counts[indices],
            )
            send_positions[indices] = np.arange(n_sent, n_sent + len(indices))
            n_sent += len(indices)
        sorted_positions, doc_indices = np.divmod(
            np.sort(send_positions[bigram_ids] * docs.num_rows + token_rows),
            docs.num_rows,
        )
        doc_ids = docs["doc_id"].fill_null(0).to_numpy()
        is_null_id = docs["doc_id"].is_null().to_numpy(zero_copy_only=False)
        yield make_message(
            chunk_id,
            chunk_id,
            "manifest",
            doc_ids,
            is_null_id,
            is_training,
            np.bincount(sorted_positions),
            doc_indices,
        )

    def count_pairs(self, cell_id: int, inbox: pa.Table) -> Iterator[dict]:
        """Send per-word subtotals to the shards and retain repeated bigrams, since only their table counts can vary."""
        bigrams = self._merge_requests(inbox)
        token_counts = _sum_by_word(bigrams.ends, bigrams.counts, len(bigrams.words))
        n_bigrams = _sum_by_word(bigrams.ends, bigrams.counts > 0, len(bigrams.words))
        is_repeated = bigrams.counts > 1
        in_repeated_bigram = (
            _sum_by_word(bigrams.ends, is_repeated, len(bigrams.words)) > 0
        )
        for shard_id, indices in group_indices_by_label(bigrams.ledger_of_word):
            yield make_message(
                shard_id,
                cell_id,
                "words",
                bigrams.words.take(indices),
                token_counts[indices],
                n_bigrams[indices],
                in_repeated_bigram[indices],
            )
        word_indices = (np.cumsum(in_repeated_bigram) - 1)[bigrams.ends[:, is_repeated]]
        yield make_message(
            cell_id,
            cell_id,
            "repeats",
            bigrams.ledger_of_word[in_repeated_bigram],
            *word_indices,
            bigrams.counts[is_repeated],
        )

    def open_ledger(self, shard_id: int, inbox: pa.Table) -> Iterator[dict]:
        """Initialise a shard: assign word ids, aggregate their counts and record which words each cell requested."""
        word_stats = unpack_messages(inbox, "words")
        _, word_ids = _dictionary_encode(concat_parts(word_stats, 0))
        token_counts, n_bigrams = (
            np.bincount(word_ids, concat_parts(word_stats, part_index)).astype(np.int64)
            for part_index in (1, 2)
        )
        yield make_message(shard_id, shard_id, "totals", token_counts, n_bigrams)
        for cell_id, requested_ids in _split_by_sender(word_ids, word_stats).items():
            yield make_message(shard_id, cell_id, "asked", requested_ids)
            yield make_message(
                shard_id, cell_id, "varying", requested_ids[word_stats[cell_id][3]]
            )
        if shard_id >= self.n_ledgers:
            yield make_subtotal_message(shard_id, "tokens", token_counts.sum())
            yield make_subtotal_message(
                shard_id, "types", np.count_nonzero(token_counts)
            )

    def draw_weights(
        self, sweep: int, base_odds: float, shard_id: int, inbox: pa.Table
    ) -> Iterator[dict]:
        """Sample each word's auxiliary mass (context shards), or its parent table count and weight (target shards)."""
        settings = self.settings
        rng = self.random(sweep, "ledger", shard_id)
        _, tables = unpack_messages(inbox, "totals")[shard_id]
        varying_words = unpack_messages(inbox, "varying")
        for cell_id, (extra_tables,) in unpack_messages(inbox, "extra tables").items():
            tables[varying_words[cell_id][0]] += extra_tables
        if shard_id < self.n_ledgers:
            parent_tables = np.zeros_like(tables)
            weights = _sample_auxiliary_mass(
                settings.strength, settings.discount, tables, rng
            )
        else:
            parent_tables = sample_table_counts(
                tables, np.full(len(tables), base_odds), settings.parent_discount, rng
            )
            # Once normalised, these are a Dirichlet sample centred on the parent's predictive distribution.
            weights = rng.gamma(
                tables
                - settings.parent_discount * parent_tables
                + base_odds * (tables > 0)
            )
            for kind, amounts in {
                "customers": tables,
                "tables": parent_tables,
                "weight": weights,
            }.items():
                yield make_subtotal_message(shard_id, kind, amounts.sum())
        yield make_message(shard_id, sweep, "seating", tables, parent_tables)
        for cell_id, (word_ids,) in varying_words.items():
            yield make_message(
                cell_id, shard_id, "weights", weights[word_ids].astype(np.float32)
            )

    def reseat_pairs(
        self, sweep: int, total_weight: float, cell_id: int, inbox: pa.Table
    ) -> Iterator[dict]:
        """Resample table counts for repeated bigrams, and send the shards the counts in excess of one per bigram."""
        word_shard_ids, contexts, targets, counts = unpack_messages(inbox, "repeats")[
            cell_id
        ]
        weights = concat_parts(unpack_messages(inbox, "weights"), 0).astype(np.float64)
        odds = weights[contexts] * weights[targets] / total_weight
        tables = sample_table_counts(
            counts, odds, self.settings.discount, self.random(sweep, "cell", cell_id)
        )
        yield make_message(cell_id, sweep, "seating", tables)
        extra_tables = _sum_by_word((contexts, targets), tables - 1, len(weights))
        for shard_id, indices in group_indices_by_label(word_shard_ids):
            yield make_message(shard_id, cell_id, "extra tables", extra_tables[indices])

    def report_words(self, shard_id: int, inbox: pa.Table) -> Iterator[dict]:
        """Send each cell its words' token counts, followed by their table and parent table counts per retained sweep."""
        token_counts, _ = unpack_messages(inbox, "totals")[shard_id]
        columns = [
            token_counts,
            *(
                part
                for sample in unpack_messages(inbox, "seating").values()
                for part in sample
            ),
        ]
        for cell_id, (word_ids,) in unpack_messages(inbox, "asked").items():
            yield make_message(
                cell_id, shard_id, "report", *(column[word_ids] for column in columns)
            )

    def answer(
        self,
        parent_samples: Sequence[dict[str, float]],
        n_types: int,
        cell_id: int,
        inbox: pa.Table,
    ) -> Iterator[dict]:
        """Send each chunk the log10 mean predictive probability and target word count of each requested bigram."""
        settings = self.settings
        bigrams = self._merge_requests(inbox)
        word_stats = unpack_messages(inbox, "report")
        (contexts, targets), token_counts = bigrams.ends, concat_parts(word_stats, 0)
        numerator_sum = np.zeros(len(contexts))
        bigram_tables = np.minimum(bigrams.counts, 1)
        for i, (parent_totals, (sampled_tables,)) in enumerate(
            zip(parent_samples, unpack_messages(inbox, "seating").values(), strict=True)
        ):
            bigram_tables[bigrams.counts > 1] = sampled_tables
            tables = concat_parts(word_stats, 1 + 2 * i)
            parent_tables = concat_parts(word_stats, 2 + 2 * i)
            base_mass = (
                settings.parent_strength
                + settings.parent_discount * parent_totals["tables"]
            ) / (n_types + 1)
            parent_probs = tables - settings.parent_discount * parent_tables + base_mass
            parent_probs /= settings.parent_strength + parent_totals["customers"]
            backoff_mass = (settings.strength + settings.discount * tables)[
                contexts
            ] * parent_probs[targets]
            numerator_sum += (
                bigrams.counts - settings.discount * bigram_tables + backoff_mass
            )
        scores = np.log10(
            numerator_sum
            / len(parent_samples)
            / (settings.strength + token_counts[contexts])
        ).astype(np.float32)
        for chunk_id, requested_ids in bigrams.asked_by.items():
            yield make_message(
                chunk_id,
                cell_id,
                "answer",
                scores[requested_ids],
                token_counts[targets[requested_ids]],
            )

    def random(self, sweep: int, kind: str, group_id: int = 0) -> np.random.Generator:
        """Return a random generator seeded per group and sweep, so that task retries are deterministic."""
        return np.random.default_rng(
            [self.settings.seed, sweep, crc32(kind.encode()), group_id]
        )

    def _cell_of(
        self, context_hashes: np.ndarray, target_hashes: np.ndarray
    ) -> np.ndarray:
        """Assign bigrams to cells. The two word hashes select a zone, and their combined hash selects a cell in it."""
        zone = context_hashes % ZONES * ZONES + target_hashes % ZONES
        zone_offset = (
            (context_hashes * 0x2545F491 + target_hashes) % (1 << 32) / (1 << 32)
        )
        return ((zone + zone_offset) / ZONES**2 * self.n_cells).astype(np.int64)

    def _merge_requests(self, inbox: pa.Table) -> _CellBigrams:
        """Aggregate bigram requests. Words are sorted by shard, then by value, so the result is independent of chunking."""
        requests = unpack_messages(inbox, "pairs")
        words = []
        shard_ids_by_role = []
        word_indices = []
        for role in (0, 1):
            vocabulary, word_ids = _dictionary_encode(concat_parts(requests, role))
            shard_ids = (
                role * self.n_ledgers
                + _hash_words(vocabulary) // ZONES % self.n_ledgers
            )
            order = np.argsort(shard_ids, kind="stable")
            word_indices.append(sum(map(len, words)) + np.argsort(order)[word_ids])
            words.append(vocabulary.take(order))
            shard_ids_by_role.append(shard_ids[order])
        words = pa.concat_arrays(words)
        keys, bigram_ids = np.unique(
            word_indices[0] * len(words) + word_indices[1], return_inverse=True
        )
        counts = np.bincount(bigram_ids, concat_parts(requests, 2)).astype(np.int64)
        word_indices = np.stack(np.divmod(keys, len(words)))
        return _CellBigrams(
            words,
            np.concatenate(shard_ids_by_role),
            word_indices,
            counts,
            _split_by_sender(bigram_ids, requests),
        )


def _sum_by_document(manifest: pa.Table, responses: pa.Table) -> pa.Table:
    """Aggregate a chunk's bigram scores and token counts by document."""
    [(doc_ids, is_null_id, is_training, occurrences, doc_indices)] = unpack_messages(
        manifest, "manifest"
    ).values()
    responses_by_cell = unpack_messages(responses, "answer")
    scores = concat_parts(responses_by_cell, 0)
    counts = concat_parts(responses_by_cell, 1)

    def sum_per_doc(bigram_values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, np.repeat(bigram_values, occurrences))

    return pa.table(
        {
            "doc_id": pa.array(doc_ids, mask=is_null_id),
            "learned": is_training,
            "n_tokens": np.bincount(doc_indices),
            "n_known": sum_per_doc(counts > 0).astype(np.int64),
            "log_counts": sum_per_doc(np.log10(counts + 1)),
            "score": sum_per_doc(scores),
        }
    )


def _sample_auxiliary_mass(
    strength: float,
    discount: float,
    tables: np.ndarray | float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the auxiliary variable that makes a restaurant's targets conditionally independent. Its mean is the new-table weight."""
    return discount * rng.gamma(strength / discount + tables)


def _tokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the sorted vocabulary, each token's vocabulary index and each token's row index."""
    words, word_rows = split_on_whitespace(pc.ascii_lower(texts))
    vocabulary, word_ids = _dictionary_encode(
        pa.concat_arrays([pa.array([BOUNDARY_TOKEN]), words.cast(pa.binary())])
    )
    n_words = np.bincount(word_rows, minlength=len(texts))
    return (
        vocabulary,
        np.insert(word_ids[1:], np.cumsum(n_words), word_ids[0]),
        np.repeat(np.arange(len(texts)), n_words + 1),
    )


def _dictionary_encode(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted distinct words and each input word's index into them."""
    encoded = words.dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    return encoded.dictionary.take(order), np.argsort(order)[encoded.indices.to_numpy()]


def _hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(crc32, words.to_numpy(zero_copy_only=False)), np.int64, len(words)
    )


def _sum_by_word(
    word_indices: Sequence[np.ndarray], bigram_values: np.ndarray, n_words: int
) -> np.ndarray:
    """Sum bigram values by word, adding each value to both its context and its target."""
    return sum(
        np.bincount(indices, bigram_values, n_words) for indices in word_indices
    ).astype(np.int64)


def _split_by_sender(
    values: np.ndarray, messages: dict[int, list]
) -> dict[int, np.ndarray]:
    """Split values aligned with the concatenated messages into one array per sender."""
    return dict(
        zip(
            messages,
            np.split(values, np.cumsum([len(parts[0]) for parts in messages.values()])),
        )
    )
