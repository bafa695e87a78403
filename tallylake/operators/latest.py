"""Deduplicate to one row per key. Each input partition shuffles only one row per key, regardless of skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, row_number, struct, xxhash64


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the maximum row per key, comparing ``order_cols`` lexicographically with nulls lowest.

    The result contains the keys, ``order_cols`` and any ``extra_aggs``. Every column of the selected row is
    part of the comparison, so duplicates and input order do not affect the selection.
    """
    # Spark uses a sort aggregate here, which is slow for keys with a common prefix such as ARNs, so lead with a hash.
    grouped = df.groupBy(xxhash64(*keys).alias("_sort_key"), *keys)
    max_rows = grouped.agg(F.max(struct(*order_cols)).alias("_greatest"), *extra_aggs)
    return max_rows.selectExpr(
        *[
            "_greatest.*" if name == "_greatest" else name
            for name in max_rows.columns[1:]
        ]
    )


def deduplicate_keep_first(df: DataFrame, key: str, by: str) -> DataFrame:
    """Keep the first row per key, ordered by ``by`` ascending with nulls last. Ties are assumed to be duplicates.

    Spark optimises the rank filter into a window group limit, which it applies before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(key).orderBy(asc_nulls_last(by)))
    return df.withColumn("_rank", rank).where("_rank = 1").drop("_rank")
