"""Gap-filled daily time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, sequence

from tallylake.functions.usage import total
from tallylake.operators.frames import union_all
from tallylake.periods import Period


def build_date_spine(spark: SparkSession, period: Period) -> DataFrame:
    """Return one row per day of the period, with a single ``day`` column."""
    offsets = spark.range(period.days, numPartitions=1)
    return offsets.selectExpr(f"date_add(date'{period.first}', int(id)) as day")


def daily_totals(df: DataFrame, period: Period, value_cols: Sequence[str]) -> DataFrame:
    """Sum ``value_cols`` per ``day`` of the period, filling missing days with 0."""
    period_df = df.where(col("day").between(period.first, period.last))
    padded_df = union_all([period_df, build_date_spine(df.sparkSession, period)])
    return padded_df.groupBy("day").agg(
        *[total(column).alias(column) for column in value_cols]
    )


def running_totals(
    deltas: DataFrame, period: Period, value_cols: Sequence[str]
) -> DataFrame:
    """Return the cumulative sum of ``deltas`` for each day of the period, including deltas from before the period.

    Deltas are pre-aggregated to one row per day before being exploded over the remaining days, so the cost
    of that step does not depend on the input size.
    """
    daily_deltas = (
        deltas.where(col("day") <= period.last)
        .groupBy(greatest("day", lit(period.first)).alias("day"))
        .agg(*[F.sum(column).alias(column) for column in value_cols])
    )
    exploded_df = daily_deltas.withColumn(
        "day", explode(sequence("day", lit(period.last)))
    )
    return daily_totals(exploded_df, period, value_cols)
