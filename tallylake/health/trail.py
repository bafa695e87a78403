"""Volume and delivery lag checks on the raw trail, used to size backfills and the lookback window.

``period`` selects the trail's daily partitions, which are keyed by delivery date. None selects all partitions.
"""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from tallylake import defaults
from tallylake.functions.times import parse_iso_timestamp
from tallylake.functions.usage import total
from tallylake.jobs.audit_filter import BACKFILL_DAYS, backfill_start
from tallylake.operators.daily import daily_totals
from tallylake.operators.frames import with_share
from tallylake.operators.quantiles import exact_quantiles, value_counts
from tallylake.periods import Period, as_utc
from tallylake.scratch import materialise
from tallylake.sources.lake import Lake
from tallylake.sources.trail import (
    folder_date,
    parse_bodies,
    materialise_records,
    region_folder,
    read_trail_calls,
    trail_files,
    trail_records,
)

logger = logging.getLogger(__name__)

LAG_BUDGET_SECONDS = 3_600
_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = 3_600 * _MICROS_PER_SECOND


def trail_scan_preview(
    spark: SparkSession,
    lake_dir: str,
    days: int = BACKFILL_DAYS,
    as_of: datetime = defaults.AS_OF,
    prefix: str | None = None,
    account: str | None = None,
    region: str | None = None,
) -> DataFrame:
    """List the daily partitions a backfill would read, with file counts and sizes. Nothing is written."""
    lake = Lake(spark, lake_dir).override(
        trail_prefix=prefix, account=account, region=region
    )
    period = Period(backfill_start(days, as_of), as_utc(as_of).date())
    region_path = region_folder(lake.settings)
    files_df = trail_files(lake, period).listing
    if files_df.isEmpty():
        logger.warning(
            "No trail files since %s under %s: check prefix, account, region.",
            period.first,
            region_path,
        )

    sizes_df = files_df.select(
        folder_date().alias("day"), lit(1).alias("files"), "bytes"
    )
    return daily_totals(sizes_df, period, ["files", "bytes"]).select(
        col("day").alias("folder_date"),
        concat(lit(region_path), F.expr("replace(string(day), '-', '/') || '/'")).alias(
            "folder"
        ),
        "files",
        "bytes",
    )


def trail_period_check(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Run ``trail_file_check`` over the default three-week check period."""
    return trail_file_check(spark, lake_dir, defaults.TRAIL_CHECK_PERIOD)


def trail_file_check(
    spark: SparkSession,
    lake_dir: str,
    period: Period | None = None,
    account: str | None = None,
    region: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Count files, malformed files and records per daily partition.

    Also counts the workspace's records, distinct calls, invalid timestamps and late-arriving records.
    Days without files are zero-filled. Malformed file names are logged and written to the
    ``broken_trail_files`` quarantine under ``target``.
    """
    lake = Lake(spark, lake_dir).override(account=account, region=region)
    bodies_df = trail_files(lake, period).bodies.withColumn(
        "folder_date", folder_date()
    )
    required_cols = [
        "folder_date",
        "eventsource",
        "eventid",
        "eventtime",
        "delivered_at",
    ]
    df = materialise_records(
        parse_bodies(bodies_df), required_cols, lake.output(target)
    )

    is_workspace = col("eventsource") == lake.settings.service
    metrics = {
        "files": F.expr("count_if(coalesce(position, 1) = 1)"),
        "broken_files": count_if(~col("is_whole")),
        "records": count("position"),
        "workspace_records": count_if(is_workspace),
        "workspace_events": count_distinct(when(is_workspace, col("eventid"))),
        "invalid_times": count_if(is_workspace & _lag_micros().isNull()),
        "late_records": count_if(
            is_workspace & (_lag_micros() > LAG_BUDGET_SECONDS * _MICROS_PER_SECOND)
        ),
    }
    daily_df = df.groupBy(col("folder_date").alias("day")).agg(
        *[expr.alias(name) for name, expr in metrics.items()]
    )
    first_day, last_day = (
        (period.first, period.last)
        if period
        else daily_df.agg(F.min("day"), F.max("day")).first()
    )
    zero_filled_df = (
        daily_totals(daily_df, Period(first_day, last_day), list(metrics))
        if first_day
        else daily_df
    )
    return zero_filled_df.withColumnRenamed("day", "folder_date")


def trail_service_mix(
    spark: SparkSession, lake_dir: str, period: Period | None = None
) -> DataFrame:
    """Report each service's record count, distinct event count and share of the raw trail."""
    records_df = trail_records(
        Lake(spark, lake_dir), ["eventsource", "eventid"], period
    )
    services_df = records_df.groupBy("eventsource").agg(
        count("*").alias("records"), count_distinct("eventid").alias("events")
    )
    return with_share(materialise(services_df), "records")


def trail_delivery_lag(
    spark: SparkSession, lake_dir: str, period: Period | None = None
) -> DataFrame:
    """Compute the exact median, 95th percentile and maximum delivery lag per region.

    ``over_budget`` counts records whose lag exceeds the one hour that the lookback window allows for delivery.
    """
    records_df = trail_records(
        Lake(spark, lake_dir), ["region", "eventtime", "delivered_at"], period
    )
    lags_df = records_df.withColumn("lag", _lag_micros())
    lag_counts_df = materialise(value_counts(lags_df, "region", "lag"))
    is_over_budget = col("value") > LAG_BUDGET_SECONDS * _MICROS_PER_SECOND
    totals_df = lag_counts_df.groupBy("region").agg(
        F.sum("occurrences").alias("records"),
        F.max("value").alias("max"),
        F.sum(when(is_over_budget, col("occurrences")).otherwise(0)).alias(
            "over_budget"
        ),
    )
    return totals_df.join(
        exact_quantiles(lag_counts_df, "region", {"median": 0.5, "p95": 0.95}), "region"
    ).selectExpr(
        "region",
        "records",
        *[
            f"{name} / {_MICROS_PER_SECOND} as {name}_seconds"
            for name in ("median", "p95", "max")
        ],
        "over_budget",
    )


def lookback_loss(
    spark: SparkSession,
    lake_dir: str,
    lookback_hours: Sequence[int] = (2, 3, 6),
    period: Period | None = None,
) -> DataFrame:
    """For each lookback window, count the calls hourly runs would permanently miss and the rows they would store.

    The counts are calculated without replaying any runs: a record is stored by every run from the first after
    its delivery to the last whose lookback window includes its event time.
    """
    calls_df = read_trail_calls(Lake(spark, lake_dir), "delivered_at", period=period)
    first_run_hour = (
        f"(unix_micros(delivered_at) + {_MICROS_PER_HOUR - 1}) div {_MICROS_PER_HOUR}"
    )
    lags_df = calls_df.withColumn(
        "hours_late",
        F.expr(f"{first_run_hour} - unix_micros(event_time) div {_MICROS_PER_HOUR}"),
    )
    count_cols = {
        hours: f"copies_{hours}" for hours in sorted(map(int, lookback_hours))
    }
    events_df = lags_df.groupBy("event_id").agg(
        *[
            F.expr(f"sum(greatest({hours} + 1 - hours_late, 0)) as {column}")
            for hours, column in count_cols.items()
        ]
    )
    lookback_stats = [
        struct(
            lit(hours).alias("lookback_hours"),
            count("*").alias("events"),
            total(column).alias("stored_rows"),
            count_if(col(column) == 0).alias("lost_events"),
        )
        for hours, column in count_cols.items()
    ]
    return events_df.agg(array(*lookback_stats).alias("outcomes")).select(
        inline("outcomes")
    )


def _lag_micros() -> Column:
    """Return the delivery lag in microseconds, or null if the event time is invalid."""
    return unix_micros("delivered_at") - unix_micros(parse_iso_timestamp("eventtime"))
