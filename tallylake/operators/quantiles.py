"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. This module builds hierarchical
histograms instead, and narrows each target rank from the coarsest histogram down to a single value.
No bucket has more than 2^22 sub-buckets, which bounds the rows per join key and window partition.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftright

from tallylake.operators.frames import count_by

_BITS_PER_LEVEL = 22
_LEVELS = 3


def value_counts(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Count the occurrences of each non-null integer per group, as (``group_col``, value, occurrences)."""
    non_null_df = df.where(col(value_col).isNotNull())
    return count_by(
        non_null_df,
        group_col,
        col(value_col).cast("long").alias("value"),
        name="occurrences",
    )


def exact_quantiles(
    counts: DataFrame, group_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per non-null group in the output of ``value_counts``, with a column for each named quantile.

    Quantile p of n values lies at position p * (n - 1), interpolated linearly between its neighbours.
    """
    histograms = [counts.selectExpr(group_col, "value as bucket", "occurrences")]
    parent_bucket = shiftright("bucket", _BITS_PER_LEVEL)
    occurrences = F.sum("occurrences").alias("occurrences")
    for _ in range(_LEVELS - 1):
        histograms.append(
            histograms[-1]
            .groupBy(group_col, parent_bucket.alias("bucket"))
            .agg(occurrences)
        )

    rank_buckets = _find_rank_buckets(
        _with_target_ranks(histograms.pop(), group_col, quantiles), group_col
    )
    for histogram in reversed(histograms):
        candidates = rank_buckets.withColumnRenamed("bucket", "parent").join(
            histogram.withColumn("parent", parent_bucket), [group_col, "parent"]
        )
        rank_buckets = _find_rank_buckets(candidates, group_col)

    def build_interpolation_sql(name: str) -> str:
        low, high, weight = (
            f"{aggregate} filter (where quantile = '{name}')"
            for aggregate in (
                "min(double(bucket))",
                "max(double(bucket))",
                "max(weight)",
            )
        )
        return f"{low} + ({high} - {low}) * {weight} as {name}"

    return rank_buckets.groupBy(group_col).agg(
        *[expr(build_interpolation_sql(name)) for name in quantiles]
    )


def _with_target_ranks(
    histogram: DataFrame, group_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Pair every bucket with the floor and ceiling ranks of each quantile."""
    rank_structs = ", ".join(
        f"struct('{name}' as quantile, '{side}' as side, {side}({probability}d * last_rank) as rank,"
        f" {probability}d * last_rank - floor({probability}d * last_rank) as weight)"
        for name, probability in quantiles.items()
        for side in ("floor", "ceil")
    )
    last_rank = F.sum("occurrences").over(Window.partitionBy(group_col)) - 1
    return histogram.withColumn("last_rank", last_rank).selectExpr(
        "*", f"inline(array({rank_structs}))"
    )


def _find_rank_buckets(candidates: DataFrame, group_col: str) -> DataFrame:
    """Keep the bucket that contains each rank, and make the rank relative to the start of that bucket."""
    window = Window.partitionBy(group_col, "quantile", "side").orderBy("bucket")
    preceding_count = F.sum("occurrences").over(window) - col("occurrences")
    return (
        candidates.withColumn("rank", col("rank") - preceding_count)
        .where("rank >= 0 and rank < occurrences")
        .select(group_col, "quantile", "side", "weight", "bucket", "rank")
    )
