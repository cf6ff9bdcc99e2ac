"""Array-based message passing between Spark groups, for data where one row per record is too expensive to shuffle.

Each message is a row with a recipient key, a sender, a kind and a few compressed arrays. Spark shuffles
messages by recipient, and a handler transforms each recipient's messages into new messages.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MESSAGE_SCHEMA = "to long, sender long, kind string, parts array<binary>, amount double"
_ARROW_MESSAGE_SCHEMA = pa.schema(
    dict(
        to=pa.int64(),
        sender=pa.int64(),
        kind=pa.string(),
        parts=pa.list_(pa.binary()),
        amount=pa.float64(),
    )
)
_WORDS_TYPE_CODE = "w"

# A NumPy vector or an Arrow array of words. Words must not contain newlines.
MessagePart = np.ndarray | pa.Array


def make_message(recipient: int, sender: int, kind: str, *parts: MessagePart) -> dict:
    """Build a message row with the serialised arrays as its payload."""
    return {
        "to": recipient,
        "sender": sender,
        "kind": kind,
        "parts": [_serialise_part(part) for part in parts],
    }


def make_subtotal_message(sender: int, kind: str, amount: float) -> dict:
    """Build a message row with a subtotal to be aggregated by :func:`totals`."""
    return {"to": sender, "sender": sender, "kind": kind, "amount": float(amount)}


def messages_to_arrow(messages: Iterable[dict]) -> pa.Table:
    """Convert messages to an Arrow table matching ``MESSAGE_SCHEMA``."""
    return pa.Table.from_pylist(list(messages), _ARROW_MESSAGE_SCHEMA)


def unpack_messages(inbox: pa.Table, kind: str) -> dict[int, list[MessagePart]]:
    """Deserialise the arrays of each message of the given kind, keyed by sender in ascending order."""
    rows = inbox.filter(pc.equal(inbox["kind"], kind)).sort_by("sender").to_pylist()
    return {
        row["sender"]: [_deserialise_part(part) for part in row["parts"]]
        for row in rows
    }


def concat_parts(
    messages: dict[int, list[MessagePart]], part_index: int
) -> MessagePart:
    """Concatenate the array at ``part_index`` across all messages."""
    parts = [arrays[part_index] for arrays in messages.values()]
    return (
        pa.concat_arrays(parts)
        if isinstance(parts[0], pa.Array)
        else np.concatenate(parts)
    )


def group_indices_by_label(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct label with its indices, both in ascending order. Labels must be non-negative."""
    order = np.argsort(
        labels.astype(np.min_scalar_type(labels.max(initial=0))), kind="stable"
    )
    group_starts = np.flatnonzero(np.diff(labels[order], prepend=-1))
    return zip(labels[order[group_starts]].tolist(), np.split(order, group_starts[1:]))


def filter_by_kind(messages: DataFrame, *kinds: str) -> DataFrame:
    """Return the messages of the given kinds."""
    return messages.filter(F.col("kind").isin(*kinds))


def totals(messages: DataFrame) -> dict[str, float]:
    """Sum the subtotals by kind. Kinds with no subtotals default to zero."""
    return defaultdict(
        float,
        messages.filter(F.col("amount").isNotNull())
        .groupBy("kind")
        .sum("amount")
        .collect(),
    )


def dispatch_messages(
    handler: Callable[[int, pa.Table], Iterable[dict]],
    messages: DataFrame,
    extra_messages: DataFrame | None = None,
) -> DataFrame:
    """Call ``handler`` with each recipient and its inbox. ``messages`` is not shuffled if already partitioned by ``to``."""
    if extra_messages is None:
        return messages.groupBy("to").applyInArrow(
            lambda key, inbox: messages_to_arrow(handler(key[0].as_py(), inbox)),
            MESSAGE_SCHEMA,
        )
    cogrouped = messages.groupBy("to").cogroup(extra_messages.groupBy("to"))
    return cogrouped.applyInArrow(
        lambda key, left, right: messages_to_arrow(
            handler(key[0].as_py(), pa.concat_tables([left, right]))
        ),
        MESSAGE_SCHEMA,
    )


def _serialise_part(part: MessagePart) -> bytes:
    """Encode an array as a type code, uncompressed size and zstd payload. Numbers are byte-shuffled to compress better."""
    if isinstance(part, pa.Array):
        type_code = _WORDS_TYPE_CODE
        raw_bytes = pc.binary_join(
            pa.ListArray.from_arrays([0, len(part)], part), b"\n"
        )[0].as_py()
    else:
        if part.dtype.kind == "i" and part.min(initial=0) >= 0:
            part = part.astype(np.min_scalar_type(part.max(initial=0)))
        byte_planes = (
            np.ascontiguousarray(part).view(np.uint8).reshape(-1, part.itemsize).T
        )
        type_code = part.dtype.char
        raw_bytes = byte_planes.tobytes()
    return (
        type_code.encode()
        + len(raw_bytes).to_bytes(4, "little")
        + pa.Codec("zstd", 3).compress(raw_bytes, asbytes=True)
    )


def _deserialise_part(serialised: bytes) -> MessagePart:
    """Decode the output of :func:`_serialise_part`. Non-negative integer arrays are returned as int64."""
    type_code = chr(serialised[0])
    raw_size = int.from_bytes(serialised[1:5], "little")
    raw_bytes = pa.decompress(serialised[5:], raw_size, "zstd", asbytes=True)
    if type_code == _WORDS_TYPE_CODE:
        return pc.split_pattern(pa.array([raw_bytes]), b"\n").flatten()
    dtype = np.dtype(type_code)
    values = (
        np.frombuffer(raw_bytes, np.uint8)
        .reshape(dtype.itemsize, -1)
        .T.copy()
        .view(dtype)
        .ravel()
    )
    return values.astype(np.int64) if dtype.kind == "u" else values
