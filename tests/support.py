"""Helpers for building small lakes and source files and comparing results. All data is synthetic."""

import gzip
import json
import os
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallylake import Settings, cross_check
from tallylake.schemas.tables import TABLE_SCHEMAS

SERVICE = Settings().service
OWN_TRAIL_PREFIX = "AWSLogs/000011112222/CloudTrail/us-east-1"


def parse_timestamp(text: str) -> datetime:
    """Parse a UTC timestamp as a naive datetime, the form used to compare results."""
    return datetime.fromisoformat(text)


def to_epoch_millis(text: str) -> int:
    return round(parse_timestamp(text).replace(tzinfo=UTC).timestamp() * 1000)


def make_log_row(time: str = "2025-12-01 12:00", **fields: object) -> dict:
    """Build a usage log row with no delivery lag."""
    return {
        "resource_arn": "account/1",
        "event_timestamp": to_epoch_millis(time),
        "delivered_at": parse_timestamp(time),
        **fields,
    }


def make_trail_record(
    event_id: str, time: str | None, delivered: str, **fields: object
) -> dict:
    """Build a ``trail_records`` row, defaulting to a workspace read call."""
    year, month, day = delivered[:10].split("-")
    delivery_fields = {
        "region": "us-east-1",
        "year": year,
        "month": month,
        "day": day,
        "delivered_at": parse_timestamp(delivered),
    }
    return {
        "eventid": event_id,
        "eventtime": time,
        "eventsource": SERVICE,
        "eventname": "GetX",
        **delivery_fields,
        **fields,
    }


def make_api_event(
    event_id: str, time: str = "2025-12-01 12:00", **fields: object
) -> dict:
    """Build an ``api_events`` row, defaulting to a successful read call."""
    return {
        "event_id": event_id,
        "event_time": parse_timestamp(time),
        "event_name": "GetX",
        "event_source": SERVICE,
        **dict.fromkeys(("actor", "actor_type", "source_ip", "user_agent"), "unknown"),
        **dict.fromkeys(("error_code", "error_message"), "None"),
        "is_read_only": "Yes",
        "operation_kind": "Read",
        **fields,
    }


def make_log_line(time: str = "2026-01-05 12:00", **fields: object) -> str:
    return json.dumps(
        {
            "resource_arn": "account/1",
            "event_timestamp": to_epoch_millis(time),
            **fields,
        },
        ensure_ascii=False,
    )


def make_trail_body(*records: tuple[str, str] | dict) -> str:
    """Build the JSON body of a trail file, expanding each (id, time) pair into a workspace API call."""
    expanded_records = [
        (
            {"eventID": record[0], "eventTime": record[1], "eventSource": SERVICE}
            if isinstance(record, tuple)
            else record
        )
        for record in records
    ]
    return json.dumps({"Records": expanded_records})


def write_source_file(path: Path, *lines: str, delivered: str | None = None) -> None:
    """Write lines to a file, gzip-compressed if the path ends in ``.gz``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "\n".join(lines).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    if delivered:
        os.utime(path, (to_epoch_millis(delivered) / 1000,) * 2)


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name])), path
    )


def write_lake(root: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        write_rows(root / f"{name}.parquet", name, rows)
    return str(root)


def create_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timestamps to naive UTC."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    return [
        tuple(
            (
                value.astimezone(UTC).replace(tzinfo=None)
                if isinstance(value, datetime)
                else value
            )
            for value in row
        )
        for row in zip(*[column.to_pylist() for column in table.columns], strict=True)
    ]


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(collect_rows(df, *columns))


def collect_sorted_values(df: DataFrame, column: str) -> list:
    return sorted(value for (value,) in collect_rows(df, column))


def list_data_files(folder: str | Path) -> list[Path]:
    return sorted(
        path
        for path in Path(folder).rglob("[!._]*")
        if path.is_file() and path.parent.name != "_log"
    )


def connect_duckdb(lake_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each of the lake's input tables."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{lake_dir}/{name}.parquet'")
    return connection


def assert_matches_duckdb(df: DataFrame, query_name: str, lake_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB reference query, ignoring row order."""
    reference = connect_duckdb(lake_dir).sql(cross_check.build_query_sql(query_name))
    assert df.columns == reference.columns
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(reference.fetchall(), key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row == tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )


def _sort_key(row: tuple) -> str:
    return repr(
        [f"{value:.6g}" if isinstance(value, float) else value for value in row]
    )


def is_fully_cached(df: DataFrame) -> bool:
    """Return whether the DataFrame reads from a cache with all partitions materialized."""
    leaf_node = df._jdf.queryExecution().withCachedData().collectLeaves().head()
    return (
        leaf_node.nodeName() == "InMemoryRelation"
        and leaf_node.cacheBuilder().isCachedColumnBuffersLoaded()
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
