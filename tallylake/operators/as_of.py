"""An as-of join that tolerates heavy key skew on either side."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from tallylake.operators.frames import union_all

HOUR_MILLIS = 3_600_000


def as_of_join(
    df: DataFrame,
    changes: DataFrame,
    key: str,
    time_col: str,
    bucket_size: int = HOUR_MILLIS,
) -> DataFrame:
    """Add ``in_force`` to each row: the latest change for its key at or before its time, however old, or null.

    ``time_col`` is an integer column on both sides. ``in_force`` is a struct of ``time_col`` and the change's
    other non-key columns. Timestamp ties resolve to the greatest change by those columns, with nulls lowest.
    Null keys never match.

    Time is bucketed, and rows are sorted only with the changes for the same key and bucket. The state at the
    start of each bucket is forward-filled over one row per key and bucket.
    """
    change_struct = struct(
        time_col,
        *[column for column in changes.columns if column not in (key, time_col)],
    )
    time_bucket = expr(f"{time_col} div {bucket_size}").alias("_slice")
    timeline = union_all(
        [
            df.select("*", time_bucket, lit(True).alias("_is_row")),
            changes.dropna(subset=[key, time_col]).select(
                key, time_col, time_bucket, change_struct.alias("in_force")
            ),
        ]
    )
    prior_buckets = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_states = (
        timeline.groupBy(key, "_slice")
        .agg(F.max("in_force").alias("in_force"))
        .withColumn("in_force", F.max("in_force").over(prior_buckets))
        .dropna(subset="in_force")
    )
    # Nulls sort first, so each bucket starts with its initial state and changes precede rows with the same timestamp.
    window = (
        Window.partitionBy(key, "_slice")
        .orderBy(time_col, "_is_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_df = union_all([timeline, initial_states]).withColumn(
        "in_force", F.max("in_force").over(window)
    )
    return filled_df.where("_is_row").drop("_slice", "_is_row")
