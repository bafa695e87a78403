"""Checks that the configured tables exist, contain data and are fresh."""

from datetime import datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, datediff, expr, lag, lit

from tallylake import defaults
from tallylake.datasets.registry import DASHBOARD_DATASETS
from tallylake.datasets.spec import Dataset
from tallylake.functions.times import utc_day
from tallylake.health.verdict import CheckResult
from tallylake.operators.frames import run_concurrently, union_all
from tallylake.periods import as_utc
from tallylake.sources.lake import Lake


def table_health(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Count events per configured table, as a quick check of which tables are receiving data."""
    lake = Lake(spark, lake_dir)
    counts_df = union_all(
        lake.table(name).selectExpr(
            f"'{name}' as source_table", f"{_event_count_sql(name)} as row_count"
        )
        for name in lake.settings.tables
    )
    return counts_df.orderBy("source_table")


def table_freshness(
    spark: SparkSession, lake_dir: str, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Report each configured table's latest event time and its lag behind ``as_of`` in seconds."""
    lake = Lake(spark, lake_dir)
    latest_df = union_all(
        lake.event_times(name).selectExpr(
            f"'{name}' as table_name", "unix_seconds(max(event_time)) as seconds"
        )
        for name in lake.settings.tables
    )
    return latest_df.selectExpr(
        "table_name",
        "timestamp_seconds(seconds) as last_event_time",
        f"{int(as_utc(as_of).timestamp())} - seconds as seconds_behind",
    )


def log_coverage(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Report the date range of each non-empty table and the gaps within it.

    Logging is not retroactive, so this distinguishes days with no activity from days when logging was off.
    """
    lake = Lake(spark, lake_dir)
    times_df = union_all(
        lake.event_times(name).withColumn("table_name", lit(name))
        for name in lake.settings.tables
    )
    days_df = times_df.select(
        "table_name", utc_day("event_time").alias("day")
    ).distinct()
    prev_day = lag("day").over(Window.partitionBy("table_name").orderBy("day"))
    gaps_df = days_df.withColumn(
        "silence", coalesce(datediff("day", prev_day).cast("long") - 1, lit(0))
    )
    return gaps_df.groupBy("table_name").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        count("*").alias("active_days"),
        F.sum("silence").alias("silent_days"),
        F.max("silence").alias("longest_silence_days"),
    )


def deployment_verify(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Report each expected table's status (ok, empty or missing), row count and distinct event count."""
    return verify(Lake(spark, lake_dir)).reported()


def verify(lake: Lake) -> CheckResult:
    """Fail if a table is missing or unreadable, or if a dataset cannot be built.

    Empty tables pass, because an unused feature produces no logs.
    """
    expected_tables = lake.settings.tables
    errors = run_concurrently(
        lake.spark, [partial(_get_read_error, lake, name) for name in expected_tables]
    )
    readable_tables = {
        name
        for name, error in zip(expected_tables, errors, strict=True)
        if error is None
    }
    errors += [
        _get_build_error(lake, d)
        for d in DASHBOARD_DATASETS
        if readable_tables.issuperset(d.tables_in(lake))
    ]

    def get_table_counts(name: str) -> DataFrame:
        if name in readable_tables:
            counts_df = lake.table(name).selectExpr(
                "count(*) as row_count", f"{_event_count_sql(name)} as event_count"
            )
        else:
            counts_df = lake.spark.sql(
                "select bigint(null) as row_count, bigint(null) as event_count"
            )
        return counts_df.selectExpr(f"'{name}' as table_name", "*")

    status = expr(
        "case when row_count is null then 'missing' when row_count = 0 then 'empty' else 'ok' end"
    )
    status_df = union_all(
        get_table_counts(name) for name in expected_tables
    ).withColumn("status", status)
    return CheckResult(status_df, [error for error in errors if error])


def _event_count_sql(table: str) -> str:
    """Build SQL that counts a table's events. Only the audit table stores duplicates by design."""
    return "count(distinct event_id)" if table == "api_events" else "count(*)"


def _get_read_error(lake: Lake, name: str) -> str | None:
    """Return an error message if the table is unreadable, or None otherwise.

    Opens every file and decodes the first rows using the declared schema.
    """
    try:
        df = lake.table(name)
        df.select().write.format("noop").mode("append").save()
        df.first()
    except (PySparkException, Py4JJavaError) as error:
        return f"{name} cannot be read: {_summarize_error(error)}"
    return None


def _get_build_error(lake: Lake, dataset: Dataset) -> str | None:
    try:
        dataset.open(lake)
    except (PySparkException, ValueError) as error:
        return f"{dataset.name} cannot be built: {_summarize_error(error)}"
    return None


def _summarize_error(error: Exception) -> str:
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]
