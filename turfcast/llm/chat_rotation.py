"""Convert multi-party conversations into one chat training example per participant.

In each example, one participant takes the assistant role and the others become named users. Only the
assistant's text contributes to the loss.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turfcast.llm.expressions import bind_once, null_to_empty, with_struct_fields
from turfcast.operators.groups import ChunkedWindow, group_size, running_aggregate
from turfcast.session import broadcast_if_small

UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatFormat:
    """Chat template settings, defaulting to ChatML.

    A turn is rendered as ``begin``, the role, a newline, the text, ``end`` and a newline.
    Turns from ``system_role`` keep the system role in every perspective. Conversations longer than
    ``part_turns`` turns are split into consecutive parts to bound row size and task memory.
    """

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>"
    system_role: str = "system"
    part_turns: int = 512

    def __post_init__(self) -> None:
        if min(len(self.begin), len(self.end)) < 2 or self.part_turns < 1:
            raise ValueError(
                "markers need two characters or more, and part_turns must be positive"
            )


def rotate_perspectives(
    turns_df: DataFrame,
    chat_format: ChatFormat = ChatFormat(),
    speaker_col: str = "role",
) -> DataFrame:
    """Render each conversation once per participant from the ``conv_id``, ``turn``, ``speaker_col`` and ``text`` columns.

    Returns one row per ``conv_id``, ``perspective`` and ``part`` (zero-based, out of ``n_parts``), with
    ``n_turns``, the rendered ``text`` and ``loss_spans``. The spans are zero-based, end-exclusive code point
    ranges covering the assistant's texts and their end markers. Everything else is masked.

    Turns are ordered by ``turn`` with nulls last, breaking ties by speaker and text hash. Duplicate rows are
    dropped. Null text is treated as empty, and markers inside texts or names are escaped by inserting a
    space. A null speaker is rendered as a user named ``unknown``. Null and system speakers get no
    perspective, so a conversation with no other speakers produces no rows. Rows with a null ``conv_id``
    form one conversation. Other columns are ignored.
    """
    normalised_df = turns_df.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.col(speaker_col).cast("string").alias("speaker"),
        F.xxhash64(null_to_empty("text")).alias("text_hash"),
        null_to_empty("text").alias("text"),
    )
    window = ChunkedWindow.measure(
        normalised_df, ["conversation"], ["unnumbered", "turn", "speaker", "text_hash"]
    )
    numbered_df = window.annotate(
        window.distinct(normalised_df),
        number=running_aggregate(F.sum, F.lit(1)),
        last_number=group_size(),
    )
    parts_df = numbered_df.groupBy(
        "conversation",
        _part_index("number", chat_format).alias("part"),
        (_part_index("last_number", chat_format) + 1).alias("n_parts"),
    ).agg(
        F.sort_array(F.collect_list(F.struct("number", "speaker", "text"))).alias(
            "turns"
        )
    )

    part_speakers = F.array_distinct(
        F.filter(F.col("turns.speaker"), lambda name: name != chat_format.system_role)
    )
    participants = F.when(F.col("listed").isNull(), part_speakers).otherwise(
        F.array("listed")
    )
    perspectives_df = parts_df.join(
        _get_long_conversation_participants(normalised_df, chat_format),
        ["conversation", "part"],
        "left",
    ).select(
        "conversation.conv_id",
        F.explode(participants).alias("perspective"),
        "part",
        "n_parts",
        "turns",
    )
    return with_struct_fields(
        perspectives_df,
        _render_conversation(F.col("turns"), F.col("perspective"), chat_format),
    ).drop("turns")


def _part_index(turn_number_col: str, chat_format: ChatFormat) -> Column:
    return F.floor((F.col(turn_number_col) - 1) / chat_format.part_turns)


def _get_long_conversation_participants(
    turns_df: DataFrame, chat_format: ChatFormat
) -> DataFrame:
    """Return a row per participant and possible part of each long conversation, as not everyone speaks in every part."""
    speaker_counts_df = turns_df.groupBy("conversation", "speaker").count()
    long_conversations_df = (
        speaker_counts_df.groupBy("conversation")
        .agg(F.sum("count").alias("n_rows"))
        .filter(F.col("n_rows") > chat_format.part_turns)
    )
    participants_df = speaker_counts_df.filter(
        F.col("speaker") != chat_format.system_role
    ).join(long_conversations_df, "conversation")
    part_index = F.explode(F.sequence(F.lit(0), _part_index("n_rows", chat_format)))
    return broadcast_if_small(
        participants_df.select(
            "conversation", part_index.alias("part"), F.col("speaker").alias("listed")
        )
    )


def _render_conversation(
    turns: Column, perspective: Column, chat_format: ChatFormat
) -> Column:
    def escape_markers(text: Column) -> Column:
        for marker in (chat_format.begin, chat_format.end):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text

    def render_turn(turn: Column) -> Column:
        is_assistant = turn["speaker"].eqNullSafe(perspective)
        name = escape_markers(
            F.regexp_replace(
                F.coalesce(turn["speaker"], F.lit(UNKNOWN_SPEAKER)), r"\s", " "
            )
        )
        role = (
            F.when(is_assistant, "assistant")
            .when(turn["speaker"] == chat_format.system_role, "system")
            .otherwise(F.concat(F.lit("user name="), name))
        )
        return F.struct(
            F.concat(F.lit(chat_format.begin), role, F.lit("\n")).alias("header"),
            F.concat(escape_markers(turn["text"]), F.lit(chat_format.end)).alias(
                "body"
            ),
            is_assistant.alias("trained"),
        )

    def accumulate_loss_spans(acc: Column, segment: Column) -> Column:
        start = acc["offset"] + F.length(segment["header"])
        end = start + F.length(segment["body"])
        appended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(segment["trained"], appended_spans).otherwise(acc["spans"])
        return F.struct((end + 1).alias("offset"), spans.alias("spans"))

    def build_example(segments: Column) -> Column:
        empty_spans = F.array().cast("array<struct<start: int, end: int>>")
        turn_texts = F.transform(
            segments,
            lambda segment: F.concat(segment["header"], segment["body"], F.lit("\n")),
        )
        span_state = F.aggregate(
            segments,
            F.struct(F.lit(0).alias("offset"), empty_spans.alias("spans")),
            accumulate_loss_spans,
        )
        return F.struct(
            F.size(segments).alias("n_turns"),
            F.array_join(turn_texts, "").alias("text"),
            span_state["spans"].alias("loss_spans"),
        )

    return bind_once(F.transform(turns, render_turn), build_example)
