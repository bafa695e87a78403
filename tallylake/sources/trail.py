"""Read raw CloudTrail logs: gzip files of ``{"Records": [...]}``, in one folder per account, region and day.

A trail contains the API calls of every service, so it is read-only and never registered as a view. Files are
read as bytes and decompressed in a separate step. A storage error therefore fails the task, which Spark retries,
while a corrupt file becomes a flagged row. Every reader reports corrupt files.
"""

from __future__ import annotations

import gzip
import logging
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, octet_length, substring
from pyspark.sql.streaming import DataStreamReader

from tallylake.functions import json_text
from tallylake.operators.audit_rows import CALL_FIELDS, extract_valid_trail_calls
from tallylake.operators.sizing import repartition_for_parsing
from tallylake.periods import Period
from tallylake.schemas.api import TRAIL_RECORD, TRAIL_RECORD_JSON, sql_type
from tallylake.scratch import materialise
from tallylake.settings import Settings
from tallylake.sources import files
from tallylake.sources.lake import Lake
from tallylake.sources.table import Batch

logger = logging.getLogger(__name__)

# Matches any account or region.
WILDCARD = "*"

# The standard CloudTrail layout. Digest files have a different third path segment, so they never match.
_REGION_FOLDER = "AWSLogs/{account}/CloudTrail/{region}/"
_DAY_FOLDER_GLOB = "[0-9][0-9][0-9][0-9]/[0-9][0-9]/[0-9][0-9]"
_KEY_SEGMENT_POSITIONS = {"account": 2, "region": 4, "year": 5, "month": 6, "day": 7}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
# Maximum number of corrupt file keys to log. The quarantine table records all of them.
_MAX_LOGGED_FILES = 100


def region_folder(settings: Settings) -> str:
    """Return the key prefix of the day folders for the configured account and region."""
    return _prefix(settings) + _REGION_FOLDER.format(
        account=settings.account, region=settings.region
    )


def folder_date() -> Column:
    return expr("try_cast(concat(year, '-', month, '-', day) as date)")


def in_day_folders(period: Period) -> Column:
    """Build a predicate matching folder dates in ``period`` that allows partition and row group pruning."""

    def build_bound_filter(bound: date, operator: str) -> Column:
        year, month, day = (f"'{part}'" for part in bound.isoformat().split("-"))
        return expr(
            f"year {operator} {year} or year = {year} and (month {operator} {month} or month = {month} and day {operator}= {day})"
        )

    return build_bound_filter(period.first, ">") & build_bound_filter(period.last, "<")


@dataclass(frozen=True)
class TrailFiles:
    """A set of trail files. Both DataFrames have each file's key, account, region, year, month, day and delivery time.

    Attributes:
        listing: one row per file with its stored size in ``bytes``. Does not read file contents.
        bodies: one row per file with its ``body``, which is null if decompression fails.
    """

    listing: DataFrame
    bodies: DataFrame


def trail_file_read(
    spark: SparkSession,
    lake_dir: str,
    target: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Read the main record fields for all accounts, regions and services, for analysis beyond the workspace.

    Digest files are skipped. Corrupt file keys are written to the ``broken_trail_files`` quarantine in ``target``.
    """
    lake = Lake(spark, lake_dir).override(account=WILDCARD, region=WILDCARD)
    bodies_df = trail_files(lake, period).bodies.withColumn(
        "folder_date", folder_date()
    )
    output_columns = [
        "account",
        "region",
        "folder_date",
        "eventid",
        "eventtime",
        "eventsource",
        "eventname",
        "errorcode",
        "useridentity.type as identity_type",
        "useridentity.sessioncontext.sessionissuer.username as issuer",
        "get(resources, 0).arn as first_resource_arn",
        "readonly",
    ]
    return drop_placeholder_rows(
        materialise_records(
            parse_bodies(bodies_df), output_columns, lake.output(target)
        )
    )


def trail_files(lake: Lake, period: Period | None = None) -> TrailFiles:
    """Load the files for the configured account and region, optionally limited to the day folders in ``period``.

    Files are read from the lake's ``trail_dir`` if set, and otherwise from the ``trail_files`` archive table.
    """
    location = lake.settings.trail_dir or lake.path("trail_files")
    if not files.exists(lake.spark, location):
        raise FileNotFoundError(f"The trail cannot be read: {location} does not exist.")
    return (_read_from_folders if lake.settings.trail_dir else _read_from_archive)(
        lake, period
    )


def trail_records(
    lake: Lake,
    columns: Sequence[str],
    period: Period | None = None,
    target: str | None = None,
    own: bool = False,
) -> DataFrame:
    """Read ``columns`` of the account's records from ``trail_dir`` if set, or from the ``trail_records`` table.

    ``period`` filters by folder date. If ``own`` is set, records from other regions and services may be omitted.
    Corrupt file keys are logged and written to the ``broken_trail_files`` quarantine in ``target``.
    """
    if lake.settings.trail_dir is None:
        records_df = lake.table("trail_records")
        return (
            records_df.where(in_day_folders(period)) if period else records_df
        ).select(*columns)
    bodies_df = trail_files(
        lake if own else lake.override(region=WILDCARD), period
    ).bodies
    parsed_df = parse_bodies(bodies_df, lake.settings.service if own else None)
    return drop_placeholder_rows(
        materialise_records(parsed_df, columns, lake.output(target))
    ).select(*columns)


def read_trail_calls(
    lake: Lake,
    *extra_columns: str,
    period: Period | None = None,
    target: str | None = None,
) -> DataFrame:
    """Read the workspace's valid calls as audit rows plus ``extra_columns``, including duplicate deliveries."""
    records_df = trail_records(
        lake,
        list(dict.fromkeys([*CALL_FIELDS, *extra_columns])),
        period,
        target,
        own=True,
    )
    return extract_valid_trail_calls(records_df, lake.settings, *extra_columns)


def materialise_records(
    parsed_df: DataFrame, columns: Sequence[str], output_lake: Lake
) -> DataFrame:
    """Materialise ``columns`` of ``explode_records`` and report corrupt files, scanning the source only once."""
    records_df = materialise(
        explode_records(parsed_df).selectExpr(
            "object_key", "is_whole", "position", *columns
        )
    )
    report_broken_files(records_df, output_lake)
    return records_df


def report_broken_files(
    df: DataFrame, output_lake: Lake | None, batch: Batch | None = None
) -> None:
    """Log the keys of corrupt files and, if ``output_lake`` is given, write them to its quarantine."""
    corrupt_df = df.where("not is_whole").select("object_key")
    if keys := [
        row.object_key
        for row in corrupt_df.orderBy("object_key").limit(_MAX_LOGGED_FILES).collect()
    ]:
        logger.warning(
            "Broken trail files, whose records are left out: %s", ", ".join(keys)
        )
        if output_lake:
            output_lake.set_aside("broken_trail_files", corrupt_df, batch)


def open_files(
    lake: Lake, reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> TrailFiles:
    """Recursively load the files under ``paths``, which must be inside the lake's ``trail_dir``."""
    raw_df = reader.load(
        paths, format="binaryFile", schema=_BINARY_FILE_SCHEMA, recursiveFileLookup=True
    ).select(
        files.object_key(lake.spark, lake.settings.trail_dir).alias("object_key"),
        expr("length as bytes"),
        expr("modificationTime as delivered_at"),
        "content",
    )
    files_df = _with_key_segments(raw_df, lake.settings)
    body = _decompress("content", col("object_key").endswith(".gz"))
    return TrailFiles(
        files_df.drop("content"),
        files_df.withColumn("body", body).drop("content", "bytes"),
    )


def parse_bodies(bodies_df: DataFrame, service: str | None = None) -> DataFrame:
    """Replace each ``body`` with its parsed ``records``, optionally filtered to one service.

    If the body is not a single JSON object with a records array, ``is_whole`` is false and ``records`` is null.
    """
    raw_records = json_text.parse_json_array(
        "body", sql_type(TRAIL_RECORD_JSON), under="Records"
    )
    if service is not None:
        raw_records = F.filter(
            raw_records, lambda record: record["eventSource"] == service
        )
    records = json_text.evaluate_once(
        raw_records.cast(f"array<{sql_type(TRAIL_RECORD)}>")
    )
    return (
        bodies_df.withColumn("records", records)
        .withColumn("is_whole", expr("records is not null"))
        .drop("body")
    )


def explode_records(parsed_df: DataFrame) -> DataFrame:
    """Explode ``records`` into one row per record, with its file's columns and a 1-based ``position``.

    A file with no records yields one placeholder row with null record fields.
    """
    file_columns = [column for column in parsed_df.columns if column != "records"]
    exploded_df = parsed_df.selectExpr(
        *file_columns, "posexplode_outer(records) as (offset, record)"
    )
    return exploded_df.selectExpr("record.*", *file_columns, "offset + 1 as position")


def drop_placeholder_rows(exploded_df: DataFrame) -> DataFrame:
    return exploded_df.where("position is not null").drop("is_whole")


def _decompress(content_column: str, is_gzip_column: Column) -> Column:
    """Decompress and decode file contents with an Arrow UDF, since Spark SQL has no gunzip function.

    The helpers are nested so that they are pickled by value when sent to the executors.
    """

    def decode_file(data: bytes, is_gzip: bool) -> str | None:
        try:
            return (gzip.decompress(data) if is_gzip else data).decode(errors="replace")
        except (gzip.BadGzipFile, EOFError, zlib.error):
            return None

    def decode_batch(contents: pa.Array, gzip_flags: pa.Array) -> pa.Array:
        return pa.array(
            map(decode_file, contents.to_pylist(), gzip_flags.to_pylist()), pa.string()
        )

    return arrow_udf(decode_batch, "string")(content_column, is_gzip_column)


def _prefix(settings: Settings) -> str:
    prefix = settings.trail_prefix.strip("/")
    return f"{prefix}/" if prefix else ""


def _key_segment(settings: Settings, position: int) -> Column:
    return expr(
        f"split_part(object_key, '/', {position + _prefix(settings).count('/')})"
    )


def _with_key_segments(df: DataFrame, settings: Settings) -> DataFrame:
    return df.withColumns(
        {
            name: _key_segment(settings, position)
            for name, position in _KEY_SEGMENT_POSITIONS.items()
        }
    )


def _day_folder(day: date) -> str:
    return day.isoformat().replace("-", "/")


def _read_from_folders(lake: Lake, period: Period | None) -> TrailFiles:
    """Read from ``trail_dir``, pruning day folders manually because partition discovery needs key=value names."""
    folders = files.glob(
        lake.spark,
        lake.settings.trail_dir,
        region_folder(lake.settings) + _DAY_FOLDER_GLOB,
    )
    if period:
        first = _day_folder(period.first)
        last = _day_folder(period.last)
        folders = [
            folder for folder in folders if first <= folder[-len(first) :] <= last
        ]
    return open_files(lake, lake.spark.read, folders)


def _read_from_archive(lake: Lake, period: Period | None) -> TrailFiles:
    settings, key = lake.settings, col("object_key")
    archive_df = _with_key_segments(lake.table("trail_files"), settings)
    if WILDCARD in (settings.account, settings.region):
        conditions = [_key_segment(settings, 3) == _REGION_FOLDER.split("/")[2]]
        scope = {"account": settings.account, "region": settings.region}
        conditions += [
            col(name) == value for name, value in scope.items() if value != WILDCARD
        ]
        conditions += [in_day_folders(period)] if period else []
    else:
        # Within one region folder, a date range is a contiguous key range, which lets Parquet skip row groups.
        folder = region_folder(settings)
        conditions = [
            key.startswith(folder),
            substring(key, len(folder) + 1, 11).rlike(r"\d{4}/\d\d/\d\d/"),
        ]
        if period:
            conditions += [
                key >= folder + _day_folder(period.first),
                key < f"{folder}{_day_folder(period.last)}0",
            ]
    for condition in conditions:
        archive_df = archive_df.where(condition)
    return TrailFiles(
        archive_df.withColumn("bytes", octet_length("body")).drop("body"),
        repartition_for_parsing(archive_df, "object_key"),
    )
