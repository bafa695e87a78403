"""Test that log ingestion reads each micro-batch once. All lines, including corrupted ones, are synthetic."""

from datetime import date
from pathlib import Path
from unittest.mock import patch

from tallylake.sources.log_files import classify_lines
from tallylake.sources.table import Quarantine
from tallylake.streaming.logs import stream_log_ingest
from tests.support import (
    parse_timestamp,
    collect_row_counts,
    is_fully_cached,
    make_log_line,
    get_executed_plan,
)


def make_archived_lines(object_key: str | None, *lines: str | None) -> list[dict]:
    return [
        {
            "line_id": 1,
            "object_key": object_key,
            "line": line,
            "delivered_at": parse_timestamp("2026-01-06"),
        }
        for line in lines
    ]


def test_only_first_write_of_batch_reads_source_files(spark, make_lake, monkeypatch):
    cache_states = []

    def classify_spy(lines_df, *args):
        cache_states.append(is_fully_cached(lines_df))
        return classify_lines(lines_df, *args)

    monkeypatch.setattr("tallylake.jobs.log_load.classify_lines", classify_spy)
    lines = make_archived_lines(
        "dlp_logs/a", make_log_line(), make_log_line(), None, "", "{"
    ) + make_archived_lines(None, make_log_line())
    counts_df = stream_log_ingest(spark, make_lake(log_lines=lines).root)
    assert collect_row_counts(counts_df) == {
        ("dlp_logs", date(2026, 1, 5), 2): 1,
        ("dlp_logs", None, 3): 1,
    }
    assert cache_states == [False] + [True] * 6


def test_invalid_lines_from_all_logs_are_quarantined_in_one_scan(
    spark, make_lake, target
):
    lines = make_archived_lines(
        "chat_logs/dlp_logs/a", "{", "{", None
    ) + make_archived_lines("dlp_logs/b", "{}", make_log_line())
    with (
        patch.object(type(spark.range(0)), "isEmpty", side_effect=AssertionError),
        patch.object(
            Quarantine, "stage", autospec=True, side_effect=Quarantine.stage
        ) as stage_spy,
    ):
        stream_log_ingest(spark, make_lake(log_lines=lines).root, target)
    assert get_executed_plan(stage_spy.call_args.args[1]).count("FileScan") == 1
    assert collect_row_counts(
        spark.read.parquet(f"{target}/quarantine/log_lines.parquet"),
        "log_table",
        "outcome",
        "line",
    ) == {
        ("chat_logs", "malformed", "{"): 2,
        ("chat_logs", "malformed", None): 1,
        ("dlp_logs", "incomplete", "{}"): 1,
    }


def test_valid_batch_creates_no_quarantine_directory(spark, make_lake, target):
    stream_log_ingest(
        spark,
        make_lake(log_lines=make_archived_lines("chat_logs/a", make_log_line())).root,
        target,
    )
    assert not Path(target, "quarantine").exists()
