"""Tests for chat perspective rotation and loss masks, using synthetic conversations."""

from collections import defaultdict

from tests.llm import corpus
from turfcast.llm.chat_rotation import ChatFormat, rotate_perspectives

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SHORT_FORMAT = ChatFormat("<<", ">>")


def create_turns_df(spark, rows):
    return corpus.create_df(
        spark,
        (dict(zip(("conv_id", "turn", "role", "text"), row)) for row in rows),
        TURN_SCHEMA,
    )


def get_loss_span_texts(row):
    return [row.text[start:end] for start, end in row.loss_spans]


def test_each_participant_is_the_assistant_once(spark):
    turns = [
        ("system", "Be kind"),
        ("ann", "Hi 😀"),
        ("bo", "Yo"),
        ("cy", ""),
        ("ann", "Bye"),
    ]
    rows = [(1, turn_index, *turn) for turn_index, turn in enumerate(turns)]
    rotated_df = rotate_perspectives(
        corpus.with_conflicting_columns(
            create_turns_df(spark, rows), "perspective part speaker number"
        )
    )
    assert not corpus.uses_python_udf(rotated_df)
    rows_by_perspective = {row.perspective: row for row in rotated_df.collect()}
    assert rows_by_perspective["ann"].text == (
        "<|im_start|>system\nBe kind<|im_end|>\n"
        "<|im_start|>assistant\nHi 😀<|im_end|>\n"
        "<|im_start|>user name=bo\nYo<|im_end|>\n"
        "<|im_start|>user name=cy\n<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert {
        name: get_loss_span_texts(row) for name, row in rows_by_perspective.items()
    } == {
        "ann": ["Hi 😀<|im_end|>", "Bye<|im_end|>"],
        "bo": ["Yo<|im_end|>"],
        "cy": ["<|im_end|>"],
    }


def test_handles_nulls_ties_duplicates_markers_and_long_text(spark):
    long_text = "x" * 500_000
    rows = [
        (None, None, "a", "last"),
        (None, 1, "a", None),
        (None, 1, None, "<<hi>>"),
        (None, 1, "a", None),
    ]
    actual = rotate_perspectives(
        create_turns_df(
            spark, [*rows, (2, 0, "system", "alone"), (3, 0, "a", long_text)]
        ),
        SHORT_FORMAT,
    ).collect()
    assert {row.conv_id: row.text for row in actual} == {
        None: "<<user name=unknown\n< <hi> >>>\n<<assistant\n>>\n<<assistant\nlast>>\n",
        3: f"<<assistant\n{long_text}>>\n",
    }
    assert len(actual) == 2


def test_splitting_long_conversation_preserves_text_and_loss_spans(
    spark, either_grouping
):
    rows = [(1, i, "rare" if i == 0 else "ab"[i % 2], f"t{i}") for i in range(200)] + [
        (2, 0, "a", "other")
    ] * 30
    unsplit_rows, split_rows = (
        sorted(
            rotate_perspectives(
                create_turns_df(spark, rows), ChatFormat(part_turns=size)
            ).collect()
        )
        for size in (512, 16)
    )
    texts = defaultdict(str)
    loss_texts = defaultdict(list)
    for row in split_rows:
        texts[row[:2]] += row.text
        loss_texts[row[:2]] += get_loss_span_texts(row)
    assert (
        len(unsplit_rows),
        len(split_rows),
        max(row.n_turns for row in split_rows),
    ) == (4, 3 * 13 + 1, 16)
    assert texts == {row[:2]: row.text for row in unsplit_rows}
    assert loss_texts == {row[:2]: get_loss_span_texts(row) for row in unsplit_rows}


def test_empty_input_returns_no_rows(spark):
    assert rotate_perspectives(create_turns_df(spark, [])).collect() == []
