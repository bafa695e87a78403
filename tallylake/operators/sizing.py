"""Broadcast and partitioning decisions based on DataFrame size estimates. None of them triggers a Spark job."""

from pyspark.sql import DataFrame

# Compressed text below this size is faster to parse than to shuffle.
_MIN_BYTES_PER_TASK = 512 << 10


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimiser's size estimate, which for file sources is based on their size on disk."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``, so that a join broadcasts them."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def repartition_for_parsing(text_df: DataFrame, unique_col: str) -> DataFrame:
    """Repartition text that is expensive to parse if its files are too small to give every core an input split."""
    spark = text_df.sparkSession
    size_bytes = estimated_bytes(text_df)
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    if (
        num_partitions > 1
        and size_bytes < num_cores * spark._jconf.filesOpenCostInBytes()
    ):
        return text_df.repartition(num_partitions, unique_col)
    return text_df
