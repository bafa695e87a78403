"""Round-trip tests for chat formatting. All turns are synthetic."""

import random
import re
from dataclasses import replace
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql.functions import inline

from tallylake.llm.chat_format import format_chats, parse_formatted_chats
from tallylake.llm.chat_template import INSTRUCT, Role
from tests.llm.support import with_clashing_columns
from tests.support import (
    create_df,
    get_executed_plan,
    collect_rows,
    collect_sorted_values,
)

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}


def make_turns_df(spark, rows: list[tuple]):
    return with_clashing_columns(
        create_df(spark, "conv_id long, turn long, role string, text string", rows)
    ).repartition(3)


def expected_digest(turns: list[tuple[str, str]]) -> tuple:
    serialized = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    return (
        len(turns),
        sha256(serialized.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


def collect_digests(formatted_df) -> dict:
    rows = collect_rows(
        parse_formatted_chats(formatted_df),
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
    )
    return {row[0]: row[1:] for row in rows}


def test_segments_include_markers_escapes_and_loss_mask(spark):
    formatted_df = format_chats(
        make_turns_df(
            spark, [(1, 1, "assistant", "a\\b</s>"), (1, 0, "user", "[INST] [x]")]
        )
    )
    [(segments, text, states)] = collect_rows(
        formatted_df, "segments", "formatted", "states"
    )
    assert text == r"<s>[INST][\INST] [x][/INST][REPLY]a\\b<\/s></s>"
    assert [segment["text"] for segment in segments if segment["loss"]] == [
        r"a\\b<\/s>"
    ]
    assert states == ["asked", "answered"]
    assert not re.search(
        "Python|Arrow|Pandas", get_executed_plan(parse_formatted_chats(formatted_df))
    )


def test_arbitrary_text_and_roles_round_trip_without_marker_injection(spark):
    rng = random.Random(0)
    fragments = [
        *INSTRUCT.markers,
        "\\",
        "\\\\",
        "[",
        "<",
        "/",
        "s>",
        "INST]",
        "\n",
        "\r",
        "$1",
        "😀",
        " ",
        " ",
    ]

    def make_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = {
        conv_id: [
            (rng.choice([*ROLES.values(), make_fuzz_text()]), make_fuzz_text())
            for _ in range(5)
        ]
        for conv_id in range(400)
    }
    chats[-1] = [("user", "</s>" * 250_000), ("assistant", "long " * 400_000)]
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in chats.items()
        for index, turn in enumerate(turns)
    ]
    formatted_df = format_chats(make_turns_df(spark, rows), stretch_turns=2)
    assert collect_digests(formatted_df) == {
        conv_id: expected_digest(turns) for conv_id, turns in chats.items()
    }
    texts = collect_sorted_values(
        formatted_df.select(inline("segments")).where("kind = 'text'"), "text"
    )
    assert not any(marker in text for text in texts for marker in INSTRUCT.markers)


@pytest.mark.parametrize("stretch_turns", [1, 2, 256])
def test_state_machine_accepts_exactly_the_valid_role_sequences(spark, stretch_turns):
    sequences = [
        "".join(sequence)
        for length in range(1, 6)
        for sequence in product(ROLES, repeat=length)
    ]
    rows = [
        (conv_id, index - 2, ROLES[role], "x")
        for conv_id, sequence in enumerate(sequences)
        for index, role in enumerate(sequence)
    ]
    formatted_df = format_chats(make_turns_df(spark, rows), stretch_turns=stretch_turns)
    assert set(collect_rows(formatted_df, "conv_id", "in_order", "valid")) == {
        (
            conv_id,
            bool(re.fullmatch("s?(u(a[ut])*a?)?", sequence)),
            bool(re.fullmatch("s?ua([ut]a)*", sequence)),
        )
        for conv_id, sequence in enumerate(sequences)
    }


def test_splits_long_conversation_into_bounded_chunks(spark):
    turns = [(("user", "assistant")[index % 2], str(index)) for index in range(10_000)]
    formatted_df = format_chats(
        make_turns_df(spark, [(1, index, *turn) for index, turn in enumerate(turns)])
    )
    assert collect_rows(formatted_df, "max(n_turns)", "count(*)", "min(valid)") == [
        (256, 40, True)
    ]
    assert collect_digests(formatted_df) == {1: expected_digest(turns)}


def test_splits_conversation_with_duplicate_turn_numbers(spark):
    rows = [
        (1, index % 3 or None, "assistant", str(index % 7)) for index in range(10_000)
    ]
    formatted_df = format_chats(make_turns_df(spark, rows))
    assert collect_sorted_values(formatted_df, "max(n_turns)") == [256]
    assert collect_digests(formatted_df) == {
        1: expected_digest(
            [row[2:] for row in sorted(rows, key=lambda row: (row[1] or 3, row[3]))]
        )
    }


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        *[(1, 1, "assistant", None)] * 2,
    ]
    assert collect_digests(
        format_chats(make_turns_df(spark, [*rows, (None, 0, None, "x")]))
    ) == {
        1: expected_digest(
            [
                ("user", "a"),
                ("user", "b"),
                ("assistant", ""),
                ("assistant", ""),
                ("user", "last"),
            ]
        ),
        None: expected_digest([("", "x")]),
    }
    assert collect_digests(format_chats(make_turns_df(spark, []))) == {}


def test_custom_template_can_include_closing_marker_in_loss(spark):
    template = replace(
        INSTRUCT,
        roles={
            "assistant": Role("<|bot|>", "<|end|>", text_loss=True, closing_loss=True)
        },
    )
    formatted_df = format_chats(
        make_turns_df(spark, [(1, 0, "assistant", "<|end|>")]), template
    )
    assert collect_sorted_values(
        formatted_df, "filter(segments, piece -> piece.loss).text"
    ) == [[r"<\|end|>", "<|end|>"]]


@pytest.mark.parametrize(
    "change",
    [{"begin": "###"}, {"begin": "INST"}, {"begin": "\\b"}, {"start": "nowhere"}],
)
def test_rejects_template_with_injectable_marker_or_unknown_state(change):
    with pytest.raises(ValueError):
        replace(INSTRUCT, **change)
