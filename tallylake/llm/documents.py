"""Helpers for document tables: keys, shard sizing, and adding result columns regardless of the input schema."""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, row_number, xxhash64

from tallylake.llm.arrays import chunk_slices

# Documents are keyed by id and text hash. Duplicate rows therefore count as one document, while
# different texts with the same id get separate results.
KEY = ("doc_id", "version")

_MANY_SHARDS = 4_096
# Per-row overhead, so that empty texts also count towards shard size.
_ROW_BYTES = 16


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only (doc_id, version, text)."""
    return docs.select(
        *(key_struct()[name].alias(name) for name in KEY),
        col("text").cast("string").alias("text"),
    )


def key_struct() -> Column:
    """Return a row's KEY as a struct, which makes id comparisons null-safe."""
    return F.struct(
        col("doc_id").cast("long").alias("doc_id"),
        F.hash(col("text").cast("string")).alias("version"),
    )


def join_by_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join the columns of ``results``, which must have at most one row per KEY. Unmatched rows get nulls."""
    temp_col = unused_column_name(docs, results)
    value_cols = [column for column in results.columns if column not in KEY]
    packed = results.select(
        F.struct(F.struct(*KEY).alias(temp_col), *value_cols).alias(temp_col)
    )
    joined = docs.join(
        with_hash_join_hint(packed), key_struct() == col(temp_col)[temp_col], "left"
    )
    return joined.withColumns(
        {column: col(temp_col)[column] for column in value_cols}
    ).drop(temp_col)


def exclude_by_key(
    docs: DataFrame, excluded: DataFrame, distinct: bool = False
) -> DataFrame:
    """Return the rows whose KEY is not in ``excluded``. If ``distinct`` is set, also deduplicate by KEY."""
    key_col = unused_column_name(docs)
    keys = excluded.select(F.struct(*KEY).alias(key_col))
    remaining = docs.withColumn(key_col, key_struct()).join(
        with_hash_join_hint(keys), key_col, "left_anti"
    )
    if distinct:
        row_num_col = unused_column_name(remaining)
        row_num = row_number().over(
            Window.partitionBy(key_col).orderBy(xxhash64(F.struct("*").cast("string")))
        )
        remaining = (
            remaining.withColumn(row_num_col, row_num)
            .where(col(row_num_col) == 1)
            .drop(row_num_col)
        )
    return remaining.drop(key_col)


def with_hash_join_hint(results: DataFrame) -> DataFrame:
    """Mark per-document rows as the build side of a shuffle hash join.

    They grow with the corpus, which rules out a broadcast, and a hash join avoids sorting the texts.
    """
    return results.hint("shuffle_hash")


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    temp_col = unused_column_name(df)
    packed = df.withColumn(temp_col, struct)
    return packed.withColumns(
        {
            field: col(temp_col)[field]
            for field in packed.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def unused_column_name(*dfs: DataFrame) -> str:
    existing_names = {column.lower() for df in dfs for column in df.columns}
    name = "_result"
    while name in existing_names:
        name += "_"
    return name


def make_text_udf(compute: Callable[..., dict], fields: str) -> Callable[..., Column]:
    """Wrap ``compute``, which maps Arrow arrays to a dict of arrays, as an Arrow UDF that returns a struct.

    The first argument must be a text column, which is passed to ``compute`` in chunks of bounded size.
    """

    def compute_in_chunks(*columns: pa.Array) -> pa.Array:
        results = (
            compute(*(column[row_slice] for column in columns))
            for row_slice in chunk_slices(columns[0])
        )
        return pa.concat_arrays(
            [pa.record_batch(result).to_struct_array() for result in results]
        )

    # The UDF is deterministic. Marking it otherwise only stops the optimiser from re-evaluating it for a filter.
    return arrow_udf(compute_in_chunks, f"struct<{fields}>").asNondeterministic()


def prepare_for_sharding(texts: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Return keyed texts ready to partition by KEY, and the number of shards of about ``shard_bytes`` each.

    All rows of a document go to the same shard. If one document's duplicates would overflow a shard, the texts are
    deduplicated first, using map-side partial aggregation. Otherwise deduplication is left to each shard.

    There are enough shards to use every core. Shards exchange data with each other, so once there are many, their
    size grows up to fourfold before their number increases further.
    """
    doc_sizes = texts.groupBy(
        *KEY, expr(f"coalesce(octet_length(text), 0) + {_ROW_BYTES}L as bytes")
    ).count()
    totals = doc_sizes.selectExpr(
        "sum(bytes * count)", "sum(bytes)", "max(bytes * (count - 1))"
    ).first()
    total_bytes, distinct_bytes, max_duplicate_bytes = (value or 0 for value in totals)
    if max_duplicate_bytes > shard_bytes:
        texts = texts.distinct()
        total_bytes = distinct_bytes
    shards_by_size = total_bytes / shard_bytes
    cores = texts.sparkSession.sparkContext.defaultParallelism
    return texts, math.ceil(
        max(min(shards_by_size, _MANY_SHARDS), shards_by_size / 4, 2 * cores)
    )
