"""Small helpers for combining and reusing DataFrames."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, desc, try_divide

T = TypeVar("T")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def count_by(rows: DataFrame, *keys: Column | str, name: str) -> DataFrame:
    return rows.groupBy(*keys).agg(count("*").alias(name))


def rank_by_frequency(rows: DataFrame, *keys: Column | str, name: str) -> DataFrame:
    """Count rows per key and sort by descending count. Ties are broken by key to keep top-N results deterministic."""
    counts = count_by(rows, *keys, name=name)
    return counts.orderBy(
        desc(name), *[asc_nulls_last(key) for key in counts.columns[:-1]]
    )


def with_share(df: DataFrame, value_col: str) -> DataFrame:
    """Add ``share``, each row's fraction of the ``value_col`` total, without moving all rows to one partition."""
    return df.withColumn(
        "share", try_divide(value_col, df.agg(F.sum(value_col)).scalar())
    )


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame while several outputs are written from it. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    changed_keys = [key for key in settings if original_conf[key] != settings[key]]
    try:
        for key in changed_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in changed_keys:
            if original_conf[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_conf[key])


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that small jobs can use the cores that large jobs leave idle."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
