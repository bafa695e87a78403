"""Scratch directories that are accessible to all executors and survive executor loss."""

import itertools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tallylake.operators.frames import configured
from tallylake.sources import files

Materialiser = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def new_scratch_path(spark: SparkSession) -> str:
    """An unused path under ``spark.checkpoint.dir``. Only a local session may go without that setting."""
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        base_dir = _local_scratch_dir()
    return f"{base_dir.rstrip('/')}/tallylake-{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage to truncate its lineage and give the planner accurate size statistics."""
    return _materialise(rows, new_scratch_path(rows.sparkSession))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materialiser]:
    """Yield a job-scoped version of ``materialise`` whose intermediate tables are deleted on exit."""
    scratch_dir = new_scratch_path(spark)
    table_ids = itertools.count()
    try:
        yield lambda rows: _materialise(rows, f"{scratch_dir}/{next(table_ids)}")
    finally:
        files.remove_own_folder(spark, scratch_dir)


def _materialise(rows: DataFrame, path: str) -> DataFrame:
    """Write to Parquet and read it back. Upstream shuffle files are never reused, so Spark is set to delete them."""
    spark = rows.sparkSession
    with configured(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@cache
def _local_scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="tallylake-")
