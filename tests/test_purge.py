"""Test purging sensitive content from stored logs. All messages are synthetic."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tallylake import Lake, Settings
from tallylake.jobs.log_load import log_delivery_load
from tallylake.jobs.purge import sensitive_content_purge
from tallylake.schemas.logs import LOG_SCHEMAS
from tallylake.sources.table import Table
from tests.support import (
    collect_row_counts,
    list_data_files,
    write_source_file,
    make_log_line,
    make_log_row,
    collect_rows,
)

CHAT_ONLY_SETTINGS = Settings(log_types=("chat_logs",))


def test_counts_rows_with_content_and_bytes_removed(spark, make_lake):
    turns = [make_log_row(user_message="é", system_text_message=" ")] * 2 + [
        make_log_row(user_message=""),
        make_log_row("2025-12-02"),
    ]
    daily_stats_df = sensitive_content_purge(
        spark, make_lake(CHAT_ONLY_SETTINGS, chat_logs=turns).root
    )
    assert collect_row_counts(daily_stats_df) == {
        ("chat_logs", date(2025, 12, 1), 3, 2, 6): 1,
        ("chat_logs", date(2025, 12, 2), 1, 0, 0): 1,
    }


def test_purge_is_idempotent_and_preserves_non_sensitive_columns(
    spark, odd_lake, tmp_path
):
    first_target = str(tmp_path / "once")
    second_target = str(tmp_path / "twice")
    for _ in range(2):
        sensitive_content_purge(spark, odd_lake, first_target)
    assert set(
        collect_row_counts(
            sensitive_content_purge(spark, first_target, second_target),
            "rows_with_content",
            "bytes_removed",
        )
    ) == {(0, 0)}
    for log in (log for log in LOG_SCHEMAS.values() if log.sensitive_columns):
        before_df, after_df = (
            Lake(spark, root).table(log.name).drop(*log.sensitive_columns)
            for root in (odd_lake, second_target)
        )
        assert collect_row_counts(after_df) == collect_row_counts(before_df)
        for path in list_data_files(f"{first_target}/{log.name}.parquet"):
            assert not set(pq.read_schema(path).names) & set(log.sensitive_columns)


def test_purge_preserves_source_object_key(spark, make_lake, tmp_path, target):
    write_source_file(
        tmp_path / "chat_logs/a.log", make_log_line(user_message="a made-up question")
    )
    lake = make_lake(
        CHAT_ONLY_SETTINGS.override(delivery_dir=str(tmp_path), include_sensitive=True)
    )
    log_delivery_load(spark, lake.root, lake.root)
    sensitive_content_purge(spark, lake.root, target)
    assert collect_rows(
        spark.read.parquet(f"{target}/chat_logs.parquet"), "object_key"
    ) == [("chat_logs/a.log",)]


def test_table_is_not_published_on_row_count_mismatch(
    spark, make_lake, target, monkeypatch
):
    original_stage = Table.stage
    monkeypatch.setattr(
        Table, "stage", lambda table, df: original_stage(table, df.limit(1))
    )
    with pytest.raises(RuntimeError, match="had 2 rows on 2025-12-01, but 1"):
        sensitive_content_purge(
            spark,
            make_lake(CHAT_ONLY_SETTINGS, chat_logs=[make_log_row()] * 2).root,
            target,
        )
    assert Lake(spark, target).table("chat_logs").count() == 0


def test_rejects_in_place_purge(spark, odd_lake):
    with pytest.raises(ValueError, match="another target"):
        sensitive_content_purge(spark, odd_lake, odd_lake)
