"""Copy the workspace's API calls from the raw trail into the audit table.

Runs are stateless and never read the table. Their windows overlap instead, so the next run covers a missed
one and any run can be repeated. The trade-off is duplicate rows, which are deduplicated on read.
"""

import logging
import math
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from tallylake import defaults
from tallylake.datasets.api_audit import deduplicate_calls
from tallylake.functions.times import utc_day
from tallylake.operators.audit_rows import (
    CALL_FIELDS,
    CALL_SUMMARY_COLUMNS,
    extract_trail_calls,
    rejection_reason,
    is_valid_call,
)
from tallylake.operators.frames import persisted
from tallylake.periods import Period, as_utc
from tallylake.schemas.api import AUDIT_COLUMNS
from tallylake.sources.lake import Lake
from tallylake.sources.trail import (
    in_day_folders,
    parse_bodies,
    materialise_records,
    report_broken_files,
    trail_files,
    explode_records,
)

logger = logging.getLogger(__name__)

BACKFILL_DAYS = 30
MAX_RETRIES = 2


@dataclass(frozen=True)
class Schedule:
    """The run interval and lookback window of the audit filter.

    A lookback that is too long only adds duplicates. One that is too short causes silent, permanent data
    loss, so it must be at least twice the interval to allow for late-arriving data.
    """

    interval: timedelta = timedelta(hours=1)
    lookback: timedelta = timedelta(hours=3)

    def __post_init__(self) -> None:
        if self.interval <= timedelta(0):
            raise ValueError(
                f"The schedule interval must be positive, not {self.interval}."
            )
        if self.lookback < 2 * self.interval:
            raise ValueError(
                f"A run every {self.interval} needs a lookback of {2 * self.interval}, not {self.lookback}."
            )

    def first_folder_day(self, run_at: datetime) -> date:
        """Return the earliest date partition to read, covering the lookback plus a one-day margin."""
        return run_at.date() - timedelta(
            days=math.ceil(self.lookback / timedelta(days=1)) + 1
        )


HOURLY = Schedule()


class _RunWindow(NamedTuple):
    """The bounds of a scheduled run: calls made since ``start`` and delivered by ``end``."""

    start: datetime
    end: datetime


def backfill_start(days: int, as_of: datetime) -> date:
    """Return the earliest date partition to read for a backfill of ``days`` days."""
    if not days > 0:
        raise ValueError(f"A backfill needs a positive number of days, not {days}.")
    return as_utc(as_of).date() - timedelta(days=days)


def audit_hourly_run(
    spark: SparkSession,
    lake_dir: str,
    target: str | None = None,
    run_at: datetime = defaults.AS_OF,
    schedule: Schedule = HOURLY,
    service: str | None = None,
    region: str | None = None,
) -> DataFrame:
    """Append and return the calls in one run's lookback window that were delivered by ``run_at``."""
    lake = Lake(spark, lake_dir).override(service=service, region=region)
    return run_scheduled_filter(lake, lake.output(target), run_at, schedule)


def audit_schedule_restart(
    spark: SparkSession,
    lake_dir: str,
    target: str | None = None,
    run_times: Sequence[datetime] = defaults.OUTAGE_DRILL_RUNS,
    schedule: Schedule = HOURLY,
) -> DataFrame:
    """Run the filter at each of ``run_times``, allowing gaps and repeats, and count the stored rows per call.

    Use this to catch up on missed runs or to verify that the lookback covers an outage. The default sequence
    skips two hours and then repeats one run.
    """
    lake = Lake(spark, lake_dir)
    output = lake.output(target)
    for run_at in run_times:
        run_scheduled_filter(lake, output, run_at, schedule)
    api_events = output.table("api_events")
    return api_events.groupBy("event_id").agg(
        F.min("event_time").alias("event_time"), count("*").alias("copies")
    )


def audit_backfill(
    spark: SparkSession,
    lake_dir: str,
    target: str | None = None,
    days: int = BACKFILL_DAYS,
    as_of: datetime = defaults.AS_OF,
    dry_run: bool = False,
) -> DataFrame:
    """Append and return all calls in the partitions of the last ``days`` days. A dry run writes nothing.

    Calls are transformed as in a scheduled run. A rerun only adds duplicates, which are dropped on read.
    """
    lake = Lake(spark, lake_dir)
    first_day = backfill_start(days, as_of)
    return _copy_trail(lake, None if dry_run else lake.output(target), first_day)


def trail_files_to_audit(
    spark: SparkSession,
    lake_dir: str,
    target: str | None = None,
    days: int = BACKFILL_DAYS,
    as_of: datetime = defaults.AS_OF,
) -> DataFrame:
    """Backfill directly from the raw trail files, then return the audit table's deduplicated calls."""
    lake = Lake(spark, lake_dir)
    lake.settings.require_trail()
    output = lake.output(target)
    _copy_trail_files(lake, output, backfill_start(days, as_of))
    return deduplicate_calls(output.table("api_events")).select(*CALL_SUMMARY_COLUMNS)


def run_scheduled_filter(
    lake: Lake, output: Lake, run_at: datetime, schedule: Schedule
) -> DataFrame:
    """Execute the run scheduled for ``run_at``, retrying on failure."""
    run_at = as_utc(run_at)
    window = _RunWindow(run_at - schedule.lookback, run_at)
    return _with_retries(
        partial(_copy_trail, lake, output, schedule.first_folder_day(run_at), window)
    )


def _with_retries(run: Callable[[], DataFrame]) -> DataFrame:
    """Call ``run``, retrying on cluster or storage errors. Argument validation errors are not retried."""
    for attempt in range(1, MAX_RETRIES + 1):
        try:
            return run()
        except (Py4JJavaError, PySparkException, OSError) as error:
            logger.warning(
                "Attempt %d of the audit run failed, trying again: %s", attempt, error
            )
    return run()


def _copy_trail(
    lake: Lake, output: Lake | None, first_day: date, window: _RunWindow | None = None
) -> DataFrame:
    """Copy calls from partitions since ``first_day``, within ``window`` if given. ``output=None`` is a dry run."""
    lake.settings.require_trail()
    if lake.settings.trail_dir:
        return _copy_trail_files(lake, output, first_day, window)
    calls = _extract_calls(
        lake,
        lake.table("trail_records").where(in_day_folders(Period.since(first_day))),
        window,
    )
    # A window is small enough to be worth caching for the two writes. Full partitions are cheaper to rescan.
    with nullcontext() if window is None else persisted(calls):
        return _append_calls(calls, output)


def _copy_trail_files(
    lake: Lake, output: Lake | None, first_day: date, window: _RunWindow | None = None
) -> DataFrame:
    bodies = trail_files(lake, Period.since(first_day)).bodies
    if window:
        # No lower bound on delivery time: with clock skew, a call's timestamp can be later than its file's delivery.
        bodies = bodies.where(col("delivered_at") <= window.end)
    parsed = parse_bodies(bodies, lake.settings.service)
    if output is None:
        report_broken_files(parsed, None)
    records = (
        materialise_records(parsed, [*CALL_FIELDS, "delivered_at"], output)
        if output
        else explode_records(parsed)
    )
    return _append_calls(_extract_calls(lake, records, window), output)


def _extract_calls(
    lake: Lake, records: DataFrame, window: _RunWindow | None
) -> DataFrame:
    calls = extract_trail_calls(records, lake.settings, "eventtime", "delivered_at")
    if window is None:
        return calls
    # Fall back to delivery time when the event time is invalid, so that only a few runs quarantine the record.
    effective_time = coalesce("event_time", "delivered_at")
    return calls.where(
        (effective_time >= window.start) & (col("delivered_at") <= window.end)
    )


def _append_calls(calls: DataFrame, output: Lake | None) -> DataFrame:
    """Append valid calls and quarantine the rest. Read the appended rows back to avoid rescanning the trail."""
    valid_calls = calls.where(is_valid_call()).selectExpr(*AUDIT_COLUMNS)
    if output is None:
        return valid_calls
    table = output.audit_table()
    days = {
        day
        for (day,) in calls.select(when(is_valid_call(), utc_day("event_time")))
        .distinct()
        .collect()
    }
    # Append last, so that retrying after an earlier failure does not add duplicates.
    if None in days:
        output.set_aside(
            "invalid_calls",
            calls.where(~is_valid_call()).withColumn("reason", rejection_reason()),
        )
    days = sorted(days - {None})
    return table.read(run=table.append(valid_calls, days), days=days)
