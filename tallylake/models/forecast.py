"""Forecast agent hours per surface and day.

Weekly seasonality and a trend are fitted on the account's daily totals, excluding outliers such as holidays
and spikes. Each surface is then forecast as a share of that curve. A surface's per-weekday shares are shrunk
towards its overall share, more strongly the fewer records it has.
"""

import json

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    expr,
    from_json,
    greatest,
    lit,
)

from tallylake import defaults
from tallylake.functions.times import event_day
from tallylake.functions.usage import total
from tallylake.periods import Period
from tallylake.scratch import materialise
from tallylake.sources.lake import Lake

DAYS_PER_WEEK = 7
# A day is an outlier if it is more than this many robust standard deviations from its weekday's median.
OUTLIER_DEVIATIONS = 3.0
# Record count at which a surface's per-weekday shares and its overall share are weighted equally.
CREDIBLE_RECORDS = 5_000
_MAD_SCALE_FACTOR = 1.4826


def agent_hours_forecast(
    spark: SparkSession,
    lake_dir: str,
    period: Period = defaults.FORECAST_HISTORY,
    horizon_days: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Forecast daily agent hours per surface for ``horizon_days`` after ``period``, using only that period's data."""
    if period.days < 2 * DAYS_PER_WEEK or horizon_days < 1:
        raise ValueError(
            "A forecast needs two weeks of history and at least one day to forecast."
        )
    records = (
        Lake(spark, lake_dir)
        .table("agent_hours_logs", period)
        .dropna(subset="reporting_service")
    )
    offset = datediff(event_day(), lit(period.first)).alias("offset")
    daily_df = materialise(
        records.groupBy("reporting_service", offset).agg(
            total("usage_hours").alias("hours"), count("*").alias("records")
        )
    )

    totals = np.zeros(period.days)
    # Collects at most one row per day of the period, regardless of the size of the log.
    for day, hours in daily_df.groupBy("offset").sum("hours").collect():
        totals[day] = hours
    inlier_mask = flag_inlier_days(totals)
    curve = fit_seasonal_trend(totals, inlier_mask, period.days + horizon_days)

    shares = _compute_weekday_shares(daily_df, inlier_mask, curve[: period.days])
    horizon_df = shares.withColumn(
        "offset", expr(f"explode(sequence({period.days}, {len(curve) - 1}))")
    )
    hours = _array_literal(curve)[col("offset")] * expr(
        f"shares[offset % {DAYS_PER_WEEK}]"
    )
    return horizon_df.select(
        "reporting_service",
        date_add(lit(period.first), "offset").alias("day"),
        greatest(hours, lit(0.0)).alias("forecast_hours"),
    )


def flag_inlier_days(totals: np.ndarray) -> np.ndarray:
    """Return a mask of the days close to their weekday's median. If a weekday has no inliers, keep all its days."""
    weekday = np.arange(len(totals)) % DAYS_PER_WEEK
    medians = _aggregate_by_weekday(np.median, totals)[weekday]
    deviation = np.abs(
        np.divide(totals, medians, out=np.ones_like(totals), where=medians > 0) - 1
    )
    inlier_mask = deviation <= OUTLIER_DEVIATIONS * _MAD_SCALE_FACTOR * np.median(
        deviation
    )
    return inlier_mask | ~_aggregate_by_weekday(np.any, inlier_mask)[weekday]


def fit_seasonal_trend(
    totals: np.ndarray, inlier_mask: np.ndarray, num_days: int
) -> np.ndarray:
    """Fit a weekday level times linear growth on the inlier days, and extrapolate it to ``num_days`` days in total."""
    weekday = np.arange(num_days) % DAYS_PER_WEEK
    inliers = np.flatnonzero(inlier_mask)
    counts = np.bincount(weekday[inliers])
    level = (np.bincount(weekday[inliers], totals[inliers]) / counts)[weekday]
    # Centre time on each weekday's own history, where the fitted value equals that weekday's mean.
    centred_days = (
        np.arange(num_days) - (np.bincount(weekday[inliers], inliers) / counts)[weekday]
    )
    sum_of_squares = np.sum(level[inliers] * centred_days[inliers] ** 2)
    growth = (
        np.sum(totals[inliers] * centred_days[inliers]) / sum_of_squares
        if sum_of_squares > 0
        else 0.0
    )
    return np.maximum(level * (1 + growth * centred_days), 0)


def _aggregate_by_weekday(agg_func, values: np.ndarray) -> np.ndarray:
    return np.array(
        [agg_func(values[weekday::DAYS_PER_WEEK]) for weekday in range(DAYS_PER_WEEK)]
    )


def _array_literal(values: np.ndarray) -> Column:
    return from_json(lit(json.dumps(values.astype(float).tolist())), "array<double>")


def _compute_weekday_shares(
    daily_df: DataFrame, inlier_mask: np.ndarray, curve: np.ndarray
) -> DataFrame:
    """Compute each surface's share of the curve on inlier days, as a ``shares`` array indexed by weekday."""
    fitted_totals = _aggregate_by_weekday(np.sum, curve * inlier_mask)
    credibility = expr(f"sum(records) / (sum(records) + {CREDIBLE_RECORDS})")

    def compute_share(hours_sql: str, expected: float) -> Column:
        return expr(f"coalesce(try_divide(sum({hours_sql}), {expected:.17g}d), 0)")

    overall_term = (1 - credibility) * compute_share("hours", fitted_totals.sum())
    shares = [
        overall_term
        + credibility
        * compute_share(f"if(offset % {DAYS_PER_WEEK} = {weekday}, hours, 0)", expected)
        for weekday, expected in enumerate(fitted_totals)
    ]
    masked_df = daily_df.withColumn(
        "hours", col("hours") * _array_literal(inlier_mask)[col("offset")]
    )
    return masked_df.groupBy("reporting_service").agg(array(*shares).alias("shares"))
