"""Test that the rated turns stream reads each micro-batch once. All turns and ratings are synthetic."""

import pytest

from tallylake.operators.joins import match
from tallylake.streaming.chat import stream_rated_turns
from tests.support import (
    collect_row_counts,
    is_fully_cached,
    make_log_row,
    get_executed_plan,
)

pytestmark = pytest.mark.usefixtures("no_broadcasts")


def make_answer_rows(
    *message_ids: str | None, time: str = "2025-12-01 12:00"
) -> list[dict]:
    return [
        make_log_row(time, system_message_id=message_id) for message_id in message_ids
    ]


def test_batch_is_cached_before_join(spark, make_lake, monkeypatch):
    cache_states = []

    def match_spy(turns_df, *args, **kwargs):
        cache_states.append(is_fully_cached(turns_df))
        return match(turns_df, *args, **kwargs)

    monkeypatch.setattr("tallylake.streaming.chat.match", match_spy)
    turns = make_answer_rows(None, "", "twice", "twice", "unrated", "far")
    ratings = make_answer_rows(None, "", "twice", "twice", "stray") + make_answer_rows(
        "far", time="2025-12-08 12:00:01"
    )
    rated_turns_df = stream_rated_turns(
        spark, make_lake(chat_logs=turns, feedback_logs=ratings).root
    )
    assert collect_row_counts(rated_turns_df, "system_message_id") == {
        ("",): 1,
        ("twice",): 4,
    }
    # The first join has empty input and is only used to derive the output schema.
    assert cache_states == [False, True]


@pytest.mark.parametrize("repeats", [1, 3_000])
def test_hot_keys_are_computed_once_before_join(spark, make_lake, monkeypatch, repeats):
    plans = []

    def match_spy(*args, **kwargs):
        plans.append(get_executed_plan(joined_df := match(*args, **kwargs)))
        return joined_df

    monkeypatch.setattr("tallylake.streaming.chat.match", match_spy)
    lake = make_lake(
        chat_logs=make_answer_rows("a", None) * repeats + make_answer_rows("b"),
        feedback_logs=make_answer_rows("a", "a", "b", None),
    )
    assert collect_row_counts(
        stream_rated_turns(spark, lake.root), "system_message_id"
    ) == {("a",): 2 * repeats, ("b",): 1}
    assert "Aggregate" not in plans[-1]
    assert ("Generate" in plans[-1]) == (repeats > 1)
