"""Test the audit jobs: scheduled filter, backfill, merge and compaction."""

import re
import shutil
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallylake import Lake, Period, Settings
from tallylake.health.audit import audit_gap_check, bus_coverage
from tallylake.health.trail import (
    lookback_loss,
    trail_delivery_lag,
    trail_file_check,
    trail_scan_preview,
    trail_service_mix,
)
from tallylake.jobs.audit_filter import (
    Schedule,
    audit_backfill,
    audit_hourly_run,
    audit_schedule_restart,
    trail_files_to_audit,
)
from tallylake.jobs.audit_upkeep import audit_compaction, audit_merge
from tallylake.reports.api import asset_access
from tallylake.schemas.api import AUDIT_COLUMNS
from tallylake.sources.audit_table import AuditTable
from tallylake.sources.trail import trail_file_read, trail_files
from tests.support import (
    OWN_TRAIL_PREFIX,
    SERVICE,
    parse_timestamp,
    collect_row_counts,
    list_data_files,
    write_source_file,
    collect_rows,
    make_api_event,
    make_trail_body,
    make_trail_record,
    collect_sorted_values,
    write_rows,
)


@pytest.fixture
def trail(tmp_path) -> Path:
    """Write synthetic gzip trail files under a key prefix. Most days have no folder, and some files are deliberately corrupt."""
    root = tmp_path / "trail/org/main"
    other_service_call = {
        "eventID": "foreign",
        "eventTime": "2026-01-11T22:00:00Z",
        "eventSource": "keys.cloud.example",
    }
    recent_body = make_trail_body(
        ("recent", "2026-01-11T22:00:00Z"), ("undated", "soon"), other_service_call
    )
    account_dir = root / OWN_TRAIL_PREFIX
    write_source_file(
        account_dir / "2026/01/11/recent.json.gz",
        recent_body,
        delivered="2026-01-11 22:03",
    )
    write_source_file(
        account_dir / "2026/01/12/late.json.gz",
        make_trail_body(("late", "2026-01-11T23:59:00Z")),
        delivered="2026-01-12 00:02",
    )
    write_source_file(
        account_dir / "2025/12/13/first.json.gz",
        make_trail_body(("first", "2025-12-12T23:59:00Z")).replace(",", ",\n"),
    )
    write_source_file(
        account_dir / "2025/12/12/old.json.gz",
        make_trail_body(("old", "2025-12-12T08:00:00Z")),
    )
    write_source_file(account_dir / "2025/12/12/old-and-cut.json.gz", recent_body[:-2])
    write_source_file(account_dir / "2025/12/20/cut.json.gz", recent_body[:-2])
    (account_dir / "2025/12/20/no-gzip.json.gz").write_text(recent_body)
    (account_dir / "2025/12/20/half-a-gzip.json.gz").write_bytes(
        (account_dir / "2026/01/11/recent.json.gz").read_bytes()[:60]
    )
    write_source_file(
        root / "AWSLogs/9/CloudTrail/us-east-1/2026/01/11/x.json.gz",
        make_trail_body(("other", "2026-01-11T22:00:00Z")),
    )
    write_source_file(
        root
        / "AWSLogs/000011112222/CloudTrail-Digest/us-east-1/2026/01/11/digest.json.gz",
        recent_body,
    )
    return tmp_path / "trail"


@pytest.fixture
def lake(make_lake, trail) -> Lake:
    return make_lake(Settings(trail_dir=str(trail), trail_prefix="org/main/"))


def read_malformed_file_names(spark, target: str) -> list[str]:
    keys = collect_sorted_values(
        spark.read.parquet(f"{target}/quarantine/broken_trail_files.parquet"),
        "object_key",
    )
    return sorted(Path(key).name.removesuffix(".json.gz") for key in keys)


def read_event_ids(spark, target: str) -> list[str]:
    return collect_sorted_values(Lake(spark, target).table("api_events"), "event_id")


def test_hourly_run_writes_only_delivered_events_within_lookback(spark, lake, target):
    assert collect_sorted_values(
        audit_hourly_run(spark, lake.root, target), "event_id"
    ) == ["recent"]
    [output_file] = list_data_files(f"{target}/api_events.parquet")
    assert output_file.parent.name == "event_date=2026-01-11"
    assert tuple(pq.read_schema(output_file).names) == AUDIT_COLUMNS
    assert pq.read_metadata(output_file).row_group(0).column(0).compression == "SNAPPY"
    invalid_df = spark.read.parquet(f"{target}/quarantine/invalid_calls.parquet")
    assert collect_rows(invalid_df, "event_id", "eventtime", "reason") == [
        ("undated", "soon", "invalid time")
    ]


def test_hourly_run_includes_event_timestamped_after_file_delivery(spark, lake, trail):
    early_file = trail / "org/main" / OWN_TRAIL_PREFIX / "2026/01/11/early.json.gz"
    write_source_file(
        early_file,
        make_trail_body(("skewed", "2026-01-11T21:00:30Z")),
        delivered="2026-01-11 20:59:50",
    )
    assert collect_sorted_values(audit_hourly_run(spark, lake.root), "event_id") == [
        "recent",
        "skewed",
    ]


def test_hourly_run_lists_only_its_partitions_and_skips_empty_quarantine(
    spark, make_lake, target
):
    lake = make_lake(
        trail_records=[
            make_trail_record("a", "2026-01-11T23:00:00Z", "2026-01-11 23:03")
        ]
    )
    write_source_file(
        Path(target, "api_events.parquet/event_date=2020-01-01/stray.json"), "{}"
    )
    assert collect_sorted_values(
        audit_hourly_run(spark, lake.root, target), "event_id"
    ) == ["a"]
    assert not Path(target, "quarantine").exists()
    write_source_file(
        Path(target, "api_events.parquet/event_date=2026-01-11/stray.json"), "{}"
    )
    with pytest.raises(ValueError, match="only .parquet files"):
        audit_hourly_run(spark, lake.root, target)


@pytest.mark.parametrize(
    "reader",
    [
        audit_merge,
        audit_gap_check,
        bus_coverage,
        asset_access,
        trail_service_mix,
        trail_delivery_lag,
        lookback_loss,
    ],
)
def test_readers_log_malformed_files_within_period(
    spark, make_lake, lake, caplog, reader
):
    root = make_lake(lake.settings, api_events=[], bus_events=[]).root
    reader(spark, root, period=Period(date(2025, 12, 13), date(2026, 1, 11))).collect()
    assert re.findall(r"([\w-]+)\.json\.gz", caplog.text) == [
        "cut",
        "half-a-gzip",
        "no-gzip",
    ]


def test_reader_propagates_storage_errors(spark, lake, trail):
    bodies_df = trail_files(lake).bodies
    (trail / "org/main" / OWN_TRAIL_PREFIX / "2026/01/11/recent.json.gz").unlink()
    with pytest.raises(Exception, match="recent.json.gz"):
        bodies_df.collect()


def test_file_check_reports_daily_counts_for_period_or_full_trail(
    spark, lake, trail, target
):
    day_dir = trail / "org/main" / OWN_TRAIL_PREFIX / "2026/01/11"
    write_source_file(day_dir / "empty.json.gz", make_trail_body())
    redelivered_body = make_trail_body(
        ("recent", "2026-01-11T22:00:00Z"), ("in time", "2026-01-11T22:00:01Z")
    )
    write_source_file(
        day_dir / "again.json.gz", redelivered_body, delivered="2026-01-11 23:00:01"
    )
    days = sorted(
        collect_rows(
            trail_file_check(
                spark, lake.root, Period(date(2026, 1, 10), date(2026, 1, 11))
            )
        )
    )
    assert days == [
        (date(2026, 1, 10), 0, 0, 0, 0, 0, 0, 0),
        (date(2026, 1, 11), 3, 0, 5, 4, 3, 1, 1),
    ]
    all_days = collect_rows(trail_file_check(spark, lake.root, target=target))
    assert len(all_days) == 32 and {
        *days,
        (date(2025, 12, 20), 3, 3, 0, 0, 0, 0, 0),
    } <= set(all_days)
    assert read_malformed_file_names(spark, target) == [
        "cut",
        "half-a-gzip",
        "no-gzip",
        "old-and-cut",
    ]


def test_hourly_run_filters_by_custom_service(spark, lake):
    assert collect_sorted_values(
        audit_hourly_run(spark, lake.root, service="keys.cloud.example"), "event_id"
    ) == ["foreign"]


def test_backfill_reads_only_its_date_range_and_quarantines_malformed_files(
    spark, lake, target
):
    assert collect_sorted_values(
        audit_backfill(spark, lake.root, target), "event_id"
    ) == ["first", "late", "recent"]
    assert read_malformed_file_names(spark, target) == ["cut", "half-a-gzip", "no-gzip"]


def test_backfill_rerun_appends_duplicates_but_no_new_events(spark, lake, target):
    initial_counts = collect_row_counts(trail_files_to_audit(spark, lake.root, target))
    assert audit_backfill(spark, lake.root, target).count() == 3
    assert (
        collect_row_counts(trail_files_to_audit(spark, lake.root, target))
        == initial_counts
    )
    assert len(read_event_ids(spark, target)) == 9


def test_dry_run_writes_nothing(spark, lake, target):
    assert audit_backfill(spark, lake.root, target, days=31, dry_run=True).count() == 4
    assert not Path(target).exists()


def test_backfill_returns_no_rows_for_period_without_partitions(spark, lake, target):
    assert (
        audit_backfill(
            spark, lake.root, target, as_of=parse_timestamp("2027-01-01")
        ).count()
        == 0
    )


def test_full_trail_read_includes_all_accounts_and_excludes_digests(
    spark, lake, target
):
    records_df = trail_file_read(spark, lake.root, target)
    assert collect_row_counts(records_df, "account") == {
        ("000011112222",): 6,
        ("9",): 1,
    }
    assert collect_rows(
        records_df.where("eventid = 'foreign'"), "position", "string(folder_date)"
    ) == [(3, "2026-01-11")]
    assert read_malformed_file_names(spark, target) == [
        "cut",
        "half-a-gzip",
        "no-gzip",
        "old-and-cut",
    ]


def test_health_checks_read_only_the_configured_account(spark, lake):
    service_mix_df = trail_service_mix(spark, lake.root)
    assert dict(collect_rows(service_mix_df, "eventsource", "records")) == {
        SERVICE: 5,
        "keys.cloud.example": 1,
    }


def test_scan_preview_counts_files_and_warns_when_none_found(
    spark, lake, trail, caplog
):
    preview_df = trail_scan_preview(spark, lake.root, days=1)
    sizes = {
        folder: (file_count, size)
        for folder, file_count, size in collect_rows(
            preview_df, "folder", "files", "bytes"
        )
    }
    assert (
        sizes
        == {
            folder: (1, list_data_files(trail / folder)[0].stat().st_size)
            for folder in sizes
        }
        and len(sizes) == 2
    )
    assert not caplog.text
    assert set(
        collect_sorted_values(
            trail_scan_preview(spark, lake.root, prefix="elsewhere"), "files"
        )
    ) == {0}
    assert "No trail files" in caplog.text


def test_missing_trail_directory_raises(spark, make_lake, target):
    with pytest.raises(FileNotFoundError, match="cannot be read"):
        trail_scan_preview(spark, make_lake(Settings(trail_dir=target)).root)


def test_rejects_invalid_arguments(spark, lake, make_lake):
    with pytest.raises(ValueError, match="needs a lookback of 4:00:00"):
        Schedule(interval=timedelta(hours=2), lookback=timedelta(hours=3))
    with pytest.raises(ValueError, match="positive number of days"):
        audit_backfill(spark, lake.root, days=0)
    with pytest.raises(ValueError, match="the audit source is 'bus'"):
        audit_backfill(spark, make_lake(Settings(audit_source="bus")).root)


@pytest.mark.parametrize("job", [audit_hourly_run, audit_compaction, audit_merge])
def test_rejects_non_parquet_target(spark, odd_lake, target, job):
    write_source_file(Path(target, "api_events.parquet/2026/01/events.json.gz"), "{}")
    with pytest.raises(ValueError, match="only .parquet files"):
        job(spark, odd_lake, target)


def test_rejects_target_not_partitioned_by_date(spark, odd_lake, target):
    write_rows(
        Path(target, "api_events.parquet/old.parquet"),
        "api_events",
        [make_api_event("a")],
    )
    with pytest.raises(ValueError, match="not kept by day"):
        audit_hourly_run(spark, odd_lake, target)


def test_long_lookback_reads_older_partitions(spark, make_lake):
    lake = make_lake(
        trail_records=[
            make_trail_record("a", "2026-01-06T01:00:00Z", "2026-01-06 01:03")
        ]
    )
    every_third_day = Schedule(interval=timedelta(days=3), lookback=timedelta(days=6))
    assert audit_hourly_run(spark, lake.root, schedule=every_third_day).count() == 1


def test_lookback_recovers_two_missed_runs_but_not_three(spark, make_lake):
    lake = make_lake(
        trail_records=[
            make_trail_record("a", "2026-01-11T19:10:00Z", "2026-01-11 19:13")
        ]
    )
    for restart_time, expected_count in (("22:00", 1), ("23:00", 0)):
        run_times = [
            parse_timestamp("2026-01-11 19:00"),
            parse_timestamp(f"2026-01-11 {restart_time}"),
        ]
        assert (
            audit_schedule_restart(spark, lake.root, run_times=run_times).count()
            == expected_count
        )


@pytest.fixture
def storage_faults(monkeypatch) -> list[Exception]:
    """Patch ``AuditTable.append`` to raise one error per call from the returned list until it is empty."""
    faults, original_append = [], AuditTable.append

    def faulty_append(table, events_df, days):
        if faults:
            raise faults.pop()
        return original_append(table, events_df, days)

    monkeypatch.setattr(AuditTable, "append", faulty_append)
    return faults


def test_hourly_run_retries_at_most_twice(spark, make_lake, storage_faults):
    lake = make_lake(
        trail_records=[
            make_trail_record("a", "2026-01-11T23:00:00Z", "2026-01-11 23:03")
        ]
    )
    storage_faults += [OSError("unreachable")] * 2
    assert audit_hourly_run(spark, lake.root).count() == 1
    storage_faults += [OSError("unreachable")] * 4
    with pytest.raises(OSError, match="unreachable"):
        audit_hourly_run(spark, lake.root)
    assert len(storage_faults) == 1


@pytest.fixture
def stalled(make_lake) -> Lake:
    return make_lake(
        api_events=[make_api_event("a", event_name="Stored")] * 3
        + [make_api_event("b", "2025-12-02 00:00")] * 2,
        trail_records=[
            make_trail_record("a", "2025-12-01T12:00:00Z", "2025-12-01 12:03"),
            make_trail_record(
                "c", "2025-12-03T12:00:00Z", "2025-12-04 00:00", eventname="Second"
            ),
            make_trail_record(
                "c", "2025-12-03T12:00:00Z", "2025-12-03 12:03", eventname="First"
            ),
        ],
    )


def test_merge_is_idempotent(spark, stalled, target):
    merged = sorted(
        collect_rows(
            audit_merge(spark, stalled.root, target), "event_id", "event_name", "origin"
        )
    )
    assert merged == [
        ("a", "Stored", "stored"),
        ("b", "GetX", "stored"),
        ("c", "First", "inserted"),
    ]
    assert (
        collect_sorted_values(audit_merge(spark, stalled.root, target), "origin")
        == ["stored"] * 3
    )
    assert stalled.table("api_events").count() == 5


@pytest.mark.parametrize(
    ("job", "ids"), [(audit_compaction, ["a", "b"]), (audit_merge, ["a", "b", "c"])]
)
def test_rerun_recovers_from_interrupted_commit(
    spark, stalled, tmp_path, target, job, ids
):
    audit_compaction(spark, stalled.root, str(tmp_path / "whole"))
    committed, staged = sorted(
        (tmp_path / "whole/api_events.parquet").glob("event_date=*")
    )
    shutil.copytree(committed, Path(target, "api_events.parquet", committed.name))
    shutil.copytree(
        staged,
        Path(target, "api_events.parquet/_temporary/0/task_0001_m_000000", staged.name),
    )
    job(spark, stalled.root, target)
    assert read_event_ids(spark, target) == ids


def test_compaction_deduplicates_and_writes_one_file_per_partition(
    spark, stalled, target
):
    stats_df = audit_compaction(spark, stalled.root, target)
    assert sorted(collect_rows(stats_df, "rows_before", "rows_after")) == [
        (2, 1),
        (3, 1),
    ]
    assert [path.parent.name for path in list_data_files(target)] == [
        "event_date=2025-12-01",
        "event_date=2025-12-02",
    ]
    assert (
        collect_rows(audit_compaction(spark, target), "rows_before", "rows_after")
        == [(1, 1)] * 2
    )


def test_compaction_runs_incrementally_by_period(spark, stalled, target):
    for end_date, ids in ((date(2025, 12, 1), ["a"]), (date(2025, 12, 2), ["a", "b"])):
        assert audit_compaction(
            spark, stalled.root, target, Period.ending(end_date, 2)
        ).count() == len(ids)
        assert read_event_ids(spark, target) == ids


@pytest.mark.parametrize("job", [audit_compaction, audit_merge])
def test_rejects_in_place_rewrite_of_audit_table(spark, stalled, job):
    with pytest.raises(ValueError, match="into itself"):
        job(spark, stalled.root, f"file:{stalled.root}/")
