"""Detect days on which a caller's API activity deviates from its own baseline.

Three signals are monitored: failed calls, calls to an operation that the caller has never used before,
and calls from an IP address it has never used before. Each is compared with the caller's own historical
rate, so an automation that routinely has some failures, or a person who travels often, is not flagged.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr

from tallylake.datasets.api_audit import read_audit_calls, deduplicate_calls
from tallylake.functions.calls import call_failed
from tallylake.functions.times import utc_day
from tallylake.schemas.api import AUDIT_ROW
from tallylake.sources.lake import Lake
from tallylake.sources.table import read_parquet

MIN_HISTORY_DAYS = 5
# Log-likelihood ratio threshold (natural log): at most one day in e^8, about 3,000, reaches it by chance.
MIN_SURPRISE = 8.0
# A few calls from one new address are not independent events, however rare a new address is.
MIN_CALLS = 5


def unusual_api_activity(
    spark: SparkSession,
    lake_dir: str,
    min_surprise: float = MIN_SURPRISE,
    min_history_days: int = MIN_HISTORY_DAYS,
) -> DataFrame:
    """Return days on which a caller's denied calls, new operations or new addresses far exceed its baseline.

    Of the day's ``calls``, ``observed`` is the number with the ``signal`` and ``expected`` is the baseline estimate.
    """
    return _detect_anomalous_days(
        read_audit_calls(Lake(spark, lake_dir)), min_surprise, min_history_days
    )


def unusual_branch_api_activity(
    spark: SparkSession,
    lake_dir: str,
    table: str = "branch_api_events",
    min_surprise: float = MIN_SURPRISE,
    min_history_days: int = MIN_HISTORY_DAYS,
) -> DataFrame:
    """Run the ``unusual_api_activity`` check on another deployment's audit ``table`` stored in this lake.

    Baselines use only that deployment's history, even if this deployment has a caller with the same name.
    """
    raw_calls = read_parquet(spark, Lake(spark, lake_dir).path(table), AUDIT_ROW)
    return _detect_anomalous_days(
        deduplicate_calls(raw_calls), min_surprise, min_history_days
    )


def _detect_anomalous_days(
    calls: DataFrame, min_surprise: float, min_history_days: int
) -> DataFrame:
    scored_df = score_days(calls).where(
        (col("history_days") >= min_history_days) & (col("observed") >= MIN_CALLS)
    )
    return scored_df.where(col("surprise") >= min_surprise).orderBy(
        desc("surprise"), "actor", "day", "signal"
    )


def score_days(calls: DataFrame) -> DataFrame:
    """Score each (caller, day, signal) against that caller's prior days only.

    A caller's first day has no baseline, so ``expected`` is null and ``surprise`` is 0.
    """
    # The windows run on pre-aggregated data: one row per day and key, regardless of call volume.
    prior_days = (
        Window.partitionBy("actor", "signal")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    baseline_rate = (F.sum("precedents").over(prior_days) + 0.5) / (
        F.sum("calls").over(prior_days) + 1
    )
    daily_df = _aggregate_daily_signals(calls).withColumns(
        {
            "history_days": count("*").over(prior_days),
            "expected": col("calls") * baseline_rate,
        }
    )
    log_likelihood_ratio = (
        "observed * ln(observed / expected)"
        " + if(observed < calls, (calls - observed) * ln((calls - observed) / (calls - expected)), 0)"
    )
    return daily_df.selectExpr(
        "actor",
        "day",
        "signal",
        "calls",
        "observed",
        "expected",
        f"if(observed > expected, {log_likelihood_ratio}, 0) as surprise",
        "history_days",
    )


def _aggregate_daily_signals(calls: DataFrame) -> DataFrame:
    """Count all calls, calls with the signal, and baseline events (``precedents``) per caller, signal and day.

    A new operation or address counts once towards the baseline however often it is used. Otherwise a caller's
    first day, on which everything is new, would permanently inflate the baseline rate.
    """
    unpivoted_df = calls.select(
        "actor",
        utc_day("event_time").alias("day"),
        call_failed().alias("failed"),
        expr(
            "stack(3, 'denied_calls', '', 'new_operations', event_name, 'new_addresses', source_ip)"
            " as (signal, value)"
        ),
    )
    daily_counts = (
        unpivoted_df.where("day is not null and value != 'unknown'")
        .groupBy("actor", "signal", "value", "day")
        .agg(count("*").alias("calls"), count_if("failed").alias("failures"))
        .withColumn(
            "is_new",
            col("day")
            == F.min("day").over(Window.partitionBy("actor", "signal", "value")),
        )
    )
    return daily_counts.groupBy("actor", "signal", "day").agg(
        F.sum("calls").alias("calls"),
        expr(
            "sum(if(signal = 'denied_calls', failures, if(is_new, calls, 0))) as observed"
        ),
        expr("sum(if(signal = 'denied_calls', failures, int(is_new))) as precedents"),
    )
