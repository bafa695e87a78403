"""Test that streams match batch results regardless of micro-batch boundaries or restarts. All input is synthetic."""

import gzip
import json
import os
import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallylake import Lake, Settings
from tallylake.jobs.log_load import compact_logs, log_delivery_load
from tallylake.reports.adoption import daily_adoption
from tallylake.schemas.tables import TABLE_SCHEMAS
from tallylake.sources.table import Batch, Table
from tallylake.streaming.api_calls import stream_audit_filter, stream_bus_delivery
from tallylake.streaming.chat import stream_daily_adoption, stream_rated_turns
from tallylake.streaming.index_state import stream_index_state
from tallylake.streaming.logs import stream_log_ingest
from tallylake.streaming.runner import Pace
from tests.odd_rows import odd_tables
from tests.support import (
    OWN_TRAIL_PREFIX,
    assert_matches_duckdb,
    parse_timestamp,
    collect_row_counts,
    list_data_files,
    write_source_file,
    make_log_line,
    collect_rows,
    make_trail_body,
    make_trail_record,
    collect_sorted_values,
    write_rows,
)

ONE_FILE_PER_BATCH = Pace(max_bytes=1)
NUM_PARTS = 3
JOB_INPUT_TABLES = {
    stream_log_ingest: ["log_lines"],
    stream_audit_filter: ["trail_records"],
    stream_bus_delivery: ["bus_events"],
    stream_daily_adoption: ["chat_logs"],
    stream_rated_turns: ["chat_logs", "feedback_logs"],
    stream_index_state: ["index_usage_logs"],
}


def write_input_part(root: Path, job, part: int) -> None:
    """Write one part of each edge-case table that the job reads. Parts are not ordered by delivery time."""
    for table in JOB_INPUT_TABLES[job]:
        rows = odd_tables()[table]
        path = root / f"{table}.parquet/{part}.parquet"
        write_rows(
            path,
            table,
            rows[part * len(rows) // NUM_PARTS : (part + 1) * len(rows) // NUM_PARTS],
        )
        os.utime(path, (1_800_000_000 + part,) * 2)


def assert_equals_batch(spark, job, result_df, odd_lake: str) -> None:
    if job is stream_daily_adoption:
        assert collect_row_counts(
            result_df, "day", "turns", "users", "failures"
        ) == collect_row_counts(daily_adoption(spark, odd_lake))
    else:
        assert_matches_duckdb(result_df, job.__name__, odd_lake)


def test_chained_streams_produce_correct_metrics_across_compaction(
    spark, make_lake, tmp_path
):
    lake = make_lake(Settings(log_types=("chat_logs",), delivery_dir=str(tmp_path)))
    for file_index, delivery_date in enumerate(
        ["2026-01-05", "2026-01-06", "2025-01-01"]
    ):
        write_source_file(
            tmp_path / f"chat_logs/2026/{file_index}/turns.log.gz",
            make_log_line(),
            "{",
            delivered=delivery_date,
        )
        stream_log_ingest(spark, lake.root, lake.root)
        assert len(compact_logs(lake)) == 2 * file_index
        assert collect_sorted_values(
            stream_daily_adoption(spark, lake.root, lake.root), "turns"
        ) == [file_index + 1]


def load_part(lake: Lake, job, part: int) -> list[Table]:
    """Append one part of each input table, simulating a loader that crashes after staging its files and retries."""
    tables = [lake.store(name, TABLE_SCHEMAS[name]) for name in JOB_INPUT_TABLES[job]]
    write_input_part(Path(lake.root, "landed"), job, part)
    for name, table in zip(JOB_INPUT_TABLES[job], tables):
        df = lake.spark.read.schema(table.schema).parquet(
            f"{lake.root}/landed/{name}.parquet/{part}.parquet"
        )
        table.stage(df)
        table.append(df, Batch("loader", part))
    return tables


def test_existing_stream_rejects_reloaded_table(spark, odd_lake, target):
    log_delivery_load(spark, odd_lake, target, log_types=["chat_logs"])
    expected = collect_row_counts(stream_daily_adoption(spark, target, target))
    log_delivery_load(spark, odd_lake, target, log_types=["chat_logs"])
    with pytest.raises(StreamingQueryException, match="see its rows twice"):
        stream_daily_adoption(spark, target, target)
    assert collect_row_counts(stream_daily_adoption(spark, target)) == expected
    with pytest.raises(ValueError, match="would load again"):
        stream_log_ingest(spark, odd_lake, target)


def test_audit_stream_ingests_trail_files_incrementally(spark, make_lake, tmp_path):
    lake = make_lake(Settings(trail_dir=str(tmp_path)))
    day_dir = tmp_path / OWN_TRAIL_PREFIX / "2026/01/11"
    first_event = ("first", "2026-01-11T10:00:00Z")
    write_source_file(
        day_dir / "1.json.gz",
        make_trail_body(first_event, ("undated", "")),
        delivered="2026-01-11 10:03",
    )
    stream_audit_filter(spark, lake.root, lake.root)
    second_body = make_trail_body(
        first_event,
        ("in time", "2026-01-11T09:00:00Z"),
        ("late", "2026-01-11T08:59:59Z"),
    )
    write_source_file(day_dir / "2.json.gz", second_body, delivered="2026-01-11 12:00")
    # Add deliberately corrupted synthetic files.
    write_source_file(day_dir / "3.json.gz", second_body[:-1])
    (day_dir / "4.json.gz").write_text("not gzip")

    assert collect_sorted_values(
        stream_audit_filter(spark, lake.root, lake.root), "event_id"
    ) == ["first", "in time"]
    assert lake.table("api_events").count() == 2
    quarantined_df = spark.read.parquet(lake.path("quarantine/invalid_calls"))
    assert dict(collect_rows(quarantined_df, "event_id", "reason")) == {
        "undated": "invalid time",
        "late": "late",
    }
    corrupt_files_df = spark.read.parquet(lake.path("quarantine/broken_trail_files"))
    assert collect_sorted_values(corrupt_files_df, "right(object_key, 9)") == [
        "3.json.gz",
        "4.json.gz",
    ]


@pytest.mark.parametrize("pace", [Pace(), ONE_FILE_PER_BATCH])
@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_keeps_earliest_delivery_regardless_of_file_discovery_order(
    spark, make_lake, order, pace
):
    lake = make_lake()
    for arrival_index, file_index in enumerate(order):
        day = f"2026-01-{1 + 10 * file_index:02}"
        path = Path(lake.path("trail_records"), f"{file_index}.parquet")
        conflicting_record = make_trail_record(
            "a", f"{day}T00:00:00Z", day, eventname=f"Call{file_index}"
        )
        duplicate_record = make_trail_record(
            "b", "2026-01-01T00:00:00Z", f"2026-01-01 0{file_index}:00"
        )
        write_rows(
            path,
            "trail_records",
            [conflicting_record, conflicting_record, duplicate_record],
        )
        os.utime(path, (1_800_000_000 + arrival_index,) * 2)
    result_df = stream_audit_filter(spark, lake.root, lake.root, pace)
    assert collect_row_counts(result_df, "event_name", "event_time") == {
        ("Call0", parse_timestamp("2026-01-01")): 1,
        ("GetX", parse_timestamp("2026-01-01")): 1,
    }
    was_corrected = pace == ONE_FILE_PER_BATCH and order[0] > 0
    assert collect_row_counts(lake.table("api_events"), "event_id") == {
        ("a",): 1 + was_corrected,
        ("b",): 1,
    }


def test_output_envelopes_match_source_format(spark, make_lake, tmp_path, target):
    call = {
        "sourceIPAddress": "192.0.2.1",
        "readOnly": False,
        "userIdentity": {"userName": "ann"},
    }
    envelope = {
        "id": "1",
        "detail-type": "API Call via Trail",
        "source": "cloud.workspace",
        "detail": call,
    }
    write_source_file(
        tmp_path / "in/bus_events/1.log",
        json.dumps(envelope),
        json.dumps({**envelope, "source": "cloud.other"}),
    )
    stream_bus_delivery(
        spark, make_lake(Settings(delivery_dir=str(tmp_path / "in"))).root, target
    )
    [output_file] = [
        path
        for path in list_data_files(f"{target}/bus_events")
        if path.name.endswith(".json.gz")
    ]
    assert json.loads(gzip.decompress(output_file.read_bytes())) == envelope


def test_bus_delivery_rejects_audit_table_as_target(spark, odd_lake):
    with pytest.raises(ValueError, match="unreadable"):
        stream_bus_delivery(spark, odd_lake, f"{odd_lake}/api_events.parquet")
