"""Test state table upserts and full refreshes of dataset extracts."""

import pytest

from tallylake import Settings
from tallylake.jobs.extracts import dataset_extract_refresh
from tallylake.jobs.state_tables import chat_activity_upsert, kb_document_state
from tests.support import (
    parse_timestamp,
    collect_row_counts,
    list_data_files,
    make_log_row,
    collect_rows,
)

LATER = parse_timestamp("2026-01-01")


def test_upsert_reports_merge_actions_and_is_idempotent(spark, make_lake, target):
    lake = make_lake(
        chat_logs=[
            make_log_row(system_message_id="untouched"),
            make_log_row(system_message_id="rated later"),
            make_log_row(system_message_id="rated first", delivered_at=LATER),
        ],
        feedback_logs=[
            make_log_row(
                system_message_id="rated later",
                feedback_type="Useful",
                delivered_at=LATER,
            ),
            make_log_row(system_message_id="rated first", feedback_type="Not Useful"),
            make_log_row(system_message_id="never asked", feedback_type="Useful"),
        ],
    )
    merged_df = chat_activity_upsert(spark, lake.root, target)
    assert sorted(
        collect_rows(merged_df, "system_message_id", "feedback_type", "merge_action")
    ) == [
        ("rated first", "Not Useful", "inserted"),
        ("rated later", "Useful", "updated"),
        ("untouched", "Not rated", "unchanged"),
    ]
    rerun_df = chat_activity_upsert(spark, lake.root, target)
    assert collect_row_counts(rerun_df.drop("merge_action")) == collect_row_counts(
        merged_df.drop("merge_action")
    )
    assert collect_row_counts(rerun_df, "merge_action") == {("unchanged",): 3}


def test_late_arriving_event_does_not_overwrite_newer_state(spark, make_lake, target):
    document_key = {"knowledge_base_id": "kb", "document_id": "doc"}
    newer_event = make_log_row("2025-12-02", sync_result="UNAVAILABLE", **document_key)
    older_event = make_log_row(
        "2025-12-01", sync_result="AVAILABLE", delivered_at=LATER, **document_key
    )
    kb_document_state(spark, make_lake(kb_file_sync_logs=[newer_event]).root, target)
    state_df = kb_document_state(
        spark, make_lake(kb_file_sync_logs=[older_event]).root, target, LATER
    )
    assert collect_rows(state_df, "searchable", "event_time") == [
        (False, parse_timestamp("2025-12-02"))
    ]
    assert collect_rows(state_df, "last_available_at") == [
        (parse_timestamp("2025-12-01"),)
    ]


def test_refresh_overwrites_extracts_of_available_datasets(spark, make_lake, target):
    for row_count in (3, 2):
        lake = make_lake(
            agent_hours_logs=[make_log_row()] * row_count, chat_logs=[make_log_row()]
        )
        summary_df = dataset_extract_refresh(spark, lake.root, target)
        assert collect_rows(summary_df, "dataset", "row_count") == [
            ("agent_hours", row_count)
        ]
    assert (
        "Billable Overage Hours"
        in spark.read.parquet(str(list_data_files(target)[-1])).columns
    )


def test_refresh_fails_when_no_dataset_is_available(spark, make_lake):
    lake = make_lake(
        Settings(log_types=("dlp_logs",), audit_source="none"),
        dlp_logs=[],
        api_events=[],
    )
    with pytest.raises(ValueError, match="No dataset"):
        dataset_extract_refresh(spark, lake.root)
