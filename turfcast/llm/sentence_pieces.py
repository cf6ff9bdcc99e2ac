"""SentencePiece BPE encoding and decoding using vectorised merge rounds.

The distinct words in a slice of texts are concatenated into one symbol array. Each round finds every
word's best-ranked, leftmost pair with a segmented minimum, merges all those pairs at once, and compacts
the array, until no mergeable pair remains. The token ids exactly match those of the ``sentencepiece``
library, which is used only to load and validate the model.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from turfcast.llm.batches import (
    limit_arrow_batch_size,
    to_list_array,
    lengths_to_offsets,
    segment_sums,
    iter_batch_slices,
)
from turfcast.llm.expressions import null_to_empty, with_struct_fields

SPACE_MARK = "▁"
SLICE_BYTES = 1 << 18
N_VALIDATION_TEXTS = 2_000
N_CODE_POINTS = 0x110000

# Each round applies one merge per word, so the cost is quadratic in word length. Longer words use a heap.
MAX_VECTORISED_WORD_LENGTH = 256

# Sentinel index in the pair table for pairs that have no merge rule.
NO_PAIR = 0

# Each invalid UTF-8 byte decodes to one replacement character.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


@dataclass(frozen=True)
class PieceModel:
    """A BPE model stored as lookup arrays.

    A symbol is a piece id, or ``~code point`` for an out-of-vocabulary character. ``pair_keys`` is sorted,
    and ``pair_ranks`` and ``pair_ids`` hold each pair's merge priority (lowest first) and merged piece id.
    ``surfaces`` holds the bytes of every id, followed by the start-of-text form of every id.
    """

    symbol_of_point: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    pair_ids: np.ndarray
    byte_ids: np.ndarray
    surfaces: pa.Array
    begin_id: int
    end_id: int

    def pair_entries(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each symbol pair's index in the pair table, or ``NO_PAIR`` if it is absent."""
        keys = left.astype(np.int64) << 32 | right
        entries = np.searchsorted(self.pair_keys, keys, side="right") - 1
        return np.where(self.pair_keys[entries] == keys, entries, NO_PAIR)


def load_piece_model(path: str) -> PieceModel:
    """Load a SentencePiece model from a local file on the machine that submits the job.

    It must be a BPE model with byte fallback and no text normalisation. This is validated by encoding
    the whole vocabulary with both this module and the library; any mismatch raises ``ValueError``.
    """
    processor = SentencePieceProcessor(model_file=str(path))
    ids = range(processor.get_piece_size())
    pieces = [processor.id_to_piece(i).replace(SPACE_MARK, " ") for i in ids]
    id_to_byte = {
        i: bytes([int(pieces[i][1:-1], 16)]) for i in ids if processor.is_byte(i)
    }
    vocab = {
        pieces[i]: i
        for i in ids
        if not (processor.is_control(i) or processor.is_unknown(i) or i in id_to_byte)
    }
    symbol_of_point = ~np.arange(N_CODE_POINTS, dtype=np.int32)
    merge_rules = [(np.iinfo(np.int64).min, np.inf, 0)]
    for piece, i in vocab.items():
        if len(piece) == 1:
            symbol_of_point[ord(piece)] = i
        pairs = (
            (vocab.get(piece[:split]), vocab.get(piece[split:]))
            for split in range(1, len(piece))
        )
        merge_rules += [
            (pair[0] << 32 | pair[1], -processor.get_score(i), i)
            for pair in pairs
            if None not in pair
        ]
    keys, costs, merged_ids = map(np.array, zip(*sorted(merge_rules)))
    start_surfaces = [id_to_byte.get(i) or processor.decode([i]).encode() for i in ids]
    inner_surfaces = [
        pieces[i].encode() if vocab.get(pieces[i]) == i else start_surfaces[i]
        for i in ids
    ]
    model = PieceModel(
        symbol_of_point,
        keys,
        np.unique(costs, return_inverse=True)[1],
        merged_ids.astype(np.int32),
        np.array(sorted(id_to_byte, key=id_to_byte.get), np.int32),
        pa.array(inner_surfaces + start_surfaces),
        processor.bos_id(),
        processor.eos_id(),
    )
    validation_texts = [*vocab, *(f"x{piece}x" for piece in vocab), "  Ａ é \t\n"]
    batches = (
        validation_texts[start : start + N_VALIDATION_TEXTS]
        for start in range(0, len(validation_texts), N_VALIDATION_TEXTS)
    )
    matches = (
        encode(pa.array(batch), model, False).to_pylist()
        == processor.encode(batch, num_threads=1)
        for batch in batches
    )
    if len(id_to_byte) != 256 or not all(matches):
        raise ValueError(
            f"{path} is not a BPE model with byte fallback and without normalisation"
        )
    return model


def encode_texts(
    docs: DataFrame, model: PieceModel, add_bos_eos: bool = True
) -> DataFrame:
    """Add ``ids``, the token ids of the full ``text``, wrapped in BOS and EOS ids if ``add_bos_eos``.

    Null text is encoded as an empty string. Rank ties merge the leftmost pair first. Rows are encoded
    without a shuffle, and duplicates get identical ids. An existing ``ids`` column is replaced; other
    columns are preserved.
    """
    limit_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf("array<int>")
    def encode_udf(texts: pa.Array) -> pa.Array:
        return encode(texts, model, add_bos_eos)

    # With a plain column, Spark would re-evaluate the UDF for each downstream function that reads the ids.
    return with_struct_fields(
        docs, F.struct(encode_udf(null_to_empty("text")).alias("ids"))
    )


def decode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add or replace ``decoded``, the text decoded from ``ids``. Other columns are preserved.

    A null or empty array decodes to an empty string. A null or out-of-vocabulary id fails the job.
    """
    limit_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return decode(ids, model)

    return docs.withColumn("decoded", decode_udf("ids"))


def encode_and_decode(text: Column, model: PieceModel) -> Column:
    """Return a struct of the token ``ids`` and their ``decoded`` text, computed in a single UDF call."""

    @F.arrow_udf("ids array<int>, decoded string")
    def round_trip_udf(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        encoded_slices = (
            _encode_slice(texts[batch_slice], model, True)
            for batch_slice in iter_batch_slices(texts, SLICE_BYTES)
        )
        results = [
            pa.StructArray.from_arrays([ids, decode(ids, model)], ["ids", "decoded"])
            for ids in encoded_slices
        ]
        return pa.concat_arrays(results)

    return round_trip_udf(text)


def encode(
    texts: pa.Array, model: PieceModel, add_bos_eos: bool = True
) -> pa.ListArray:
    """Encode non-null texts to token ids. Each distinct word is encoded once per slice."""
    return pa.concat_arrays(
        [
            _encode_slice(texts[batch_slice], model, add_bos_eos)
            for batch_slice in iter_batch_slices(texts, SLICE_BYTES)
        ]
    )


def decode(id_lists: pa.ListArray, model: PieceModel) -> pa.Array:
    """Decode lists of token ids to text, stripping the dummy prefix space from each list's first non-empty piece."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    lengths = id_lists.value_lengths().fill_null(0).to_numpy()
    vocab_size = len(model.surfaces) // 2
    offsets = lengths_to_offsets(lengths)
    if len(ids) and not 0 <= ids.min() <= ids.max() < vocab_size:
        raise ValueError(f"ids must lie between 0 and {vocab_size - 1}")
    non_empty_positions = np.append(
        np.flatnonzero(pc.binary_length(model.surfaces).to_numpy()[ids]), len(ids)
    )
    first_positions = non_empty_positions[
        np.searchsorted(non_empty_positions, offsets[:-1])
    ]
    surface_indices = ids.copy()
    surface_indices[first_positions[first_positions < offsets[1:]]] += vocab_size
    joined = pc.binary_join(
        to_list_array(lengths, model.surfaces.take(surface_indices)), b""
    )
    try:
        return joined.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [
                text.decode(errors="surrogateescape").translate(
                    _INVALID_BYTE_REPLACEMENTS
                )
                for text in joined.to_pylist()
            ]
        )


def _encode_slice(
    texts: pa.Array, model: PieceModel, add_bos_eos: bool
) -> pa.ListArray:
    words, n_words = _split_words(texts)
    words = words.dictionary_encode()
    encoded_words = _encode_words(words.dictionary, model).take(words.indices)
    ids = encoded_words.flatten().to_numpy()
    n_ids = segment_sums(encoded_words.value_lengths().to_numpy(), n_words)
    if not add_bos_eos:
        return to_list_array(n_ids, ids)
    boundaries = np.repeat(lengths_to_offsets(n_ids), 2)[1:-1]
    return to_list_array(
        n_ids + 2,
        np.insert(ids, boundaries, np.tile([model.begin_id, model.end_id], len(texts))),
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words and the word count per text. Words include their leading spaces; no piece spans two words."""
    text_bytes = pc.replace_substring(texts, SPACE_MARK, " ").cast(pa.binary())
    prefixed = [b" " + text if text else b"" for text in text_bytes.to_pylist()]
    data = b"".join(prefixed)
    text_offsets = lengths_to_offsets([len(text) for text in prefixed])
    is_space = np.frombuffer(data + b" ", np.uint8) == ord(" ")
    is_word_start = np.concatenate([[True], is_space[1:] & ~is_space[:-1]])
    is_word_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words, np.diff(np.searchsorted(word_offsets, text_offsets))


def _encode_words(words: pa.Array, model: PieceModel) -> pa.ListArray:
    lengths = pc.utf8_length(words).to_numpy()
    chars = pc.binary_join(
        to_list_array(np.array([len(words)]), words), pa.scalar("", words.type)
    )[0].as_py()
    symbols = model.symbol_of_point[np.frombuffer(chars.encode("utf-32-le"), np.uint32)]
    is_short = lengths <= MAX_VECTORISED_WORD_LENGTH
    offsets = lengths_to_offsets(lengths)
    short_word_symbols = symbols[is_short.repeat(lengths)]
    word_indices, merged = _merge_in_rounds(
        np.flatnonzero(is_short), lengths[is_short], short_word_symbols, model
    )
    for index in np.flatnonzero(~is_short):
        word_indices.append([index])
        merged.append(
            pa.array(
                [_merge_from_heap(symbols[offsets[index] : offsets[index + 1]], model)]
            )
        )
    return _with_byte_fallback(
        pa.concat_arrays(merged).take(np.argsort(np.concatenate(word_indices))), model
    )


def _merge_in_rounds(
    word_indices: np.ndarray,
    lengths: np.ndarray,
    symbols: np.ndarray,
    model: PieceModel,
) -> tuple[list[np.ndarray], list[pa.ListArray]]:
    """Apply vectorised BPE merges, returning the indices and symbols of the words finished in each round."""
    entries = model.pair_entries(symbols, np.roll(symbols, -1))
    entries[np.cumsum(lengths) - 1] = NO_PAIR
    finished_indices = [word_indices[:0]]
    finished_symbols = [to_list_array(lengths[:0], symbols[:0])]
    while len(word_indices):
        offsets = lengths_to_offsets(lengths)
        best_positions = (
            np.minimum.reduceat(
                model.pair_ranks[entries] << 32 | np.arange(len(entries)), offsets[:-1]
            )
            & 0xFFFFFFFF
        )
        can_merge = entries[best_positions] != NO_PAIR
        is_active = np.repeat(can_merge, lengths)
        positions = best_positions[can_merge]
        finished_indices.append(word_indices[~can_merge])
        finished_symbols.append(to_list_array(lengths[~can_merge], symbols[~is_active]))

        symbols[positions], entries[positions], is_active[positions + 1] = (
            model.pair_ids[entries[positions]],
            NO_PAIR,
            False,
        )
        left_pairs = positions[positions > offsets[:-1][can_merge]] - 1
        right_pairs = positions[positions + 2 < offsets[1:][can_merge]]
        entries[left_pairs] = model.pair_entries(
            symbols[left_pairs], symbols[left_pairs + 1]
        )
        entries[right_pairs] = model.pair_entries(
            symbols[right_pairs], symbols[right_pairs + 2]
        )
        word_indices = word_indices[can_merge]
        lengths = lengths[can_merge] - 1
        symbols = symbols[is_active]
        entries = entries[is_active]
    return finished_indices, finished_symbols


def _merge_from_heap(symbols: np.ndarray, model: PieceModel) -> np.ndarray:
    """Apply BPE merges to one long word in O(n log n), in the same order as :func:`_merge_in_rounds`."""
    symbols = np.concatenate([[-1], symbols, [-1]], dtype=np.int32)
    next_pos = np.arange(1, len(symbols) + 1)
    prev_pos = np.arange(-1, len(symbols) - 1)
    entries = model.pair_entries(symbols, np.roll(symbols, -1))
    is_active = np.ones(len(symbols), bool)
    heap = sorted(
        (model.pair_ranks[entries] << 32 | np.arange(len(entries)))[
            entries != NO_PAIR
        ].tolist()
    )
    while heap:
        rank, pos = divmod(heapq.heappop(heap), 1 << 32)
        if is_active[pos] and model.pair_ranks[entries[pos]] == rank:
            symbols[pos], is_active[next_pos[pos]] = model.pair_ids[entries[pos]], False
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            changed = np.array([prev_pos[pos], pos])
            entries[changed] = model.pair_entries(
                symbols[changed], symbols[next_pos[changed]]
            )
            for changed_pos in changed[entries[changed] != NO_PAIR]:
                heapq.heappush(
                    heap,
                    int(model.pair_ranks[entries[changed_pos]] << 32 | changed_pos),
                )
    return symbols[is_active][1:-1]


def _with_byte_fallback(words: pa.ListArray, model: PieceModel) -> pa.ListArray:
    """Replace each out-of-vocabulary character with the token ids of its UTF-8 bytes."""
    symbols = words.flatten().to_numpy()
    code_points = ~symbols[symbols < 0]
    ids_per_symbol = np.ones(len(symbols), np.int64)
    ids_per_symbol[symbols < 0] = 1 + np.searchsorted(
        [0x80, 0x800, 0x10000], code_points, side="right"
    )
    ids = np.repeat(symbols, ids_per_symbol)
    ids[ids < 0] = model.byte_ids[
        np.frombuffer(
            code_points.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8
        )
    ]
    return to_list_array(
        segment_sums(ids_per_symbol, words.value_lengths().to_numpy()), ids
    )
