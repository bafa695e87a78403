"""Equi-joins that tolerate heavy key skew.

Adaptive query execution splits a skewed partition only on the preserved side of an outer join, and not at all if
the other side was just aggregated on the join key. These joins have neither limitation. If a side is small enough
to broadcast, nothing is shuffled. Otherwise the rows of each hot key are salted into buckets and their matching rows
are replicated to every bucket, while all other keys join as usual. The result always equals that of a plain join.

``salt`` is a SQL expression that distinguishes rows with the same key. It must be deterministic, never random,
so that a retried task produces the same values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, lit, xxhash64

from tallylake.operators.frames import union_all
from tallylake.operators.sizing import fits_broadcast

# The salt for rows read directly from Parquet. It distinguishes even exact duplicates.
FILE_POSITION = "struct(_metadata.file_path, _metadata.row_index)"

# A salt bucket holds 1 / MAX_SALT_BUCKETS of the rows, so at most this many keys can be hot. That bounds broadcasts.
MAX_SALT_BUCKETS = 4_096
MIN_SLICE_ROWS = 1_000
# When exact key counts are available, smaller salt buckets add no detection cost.
COUNTED_ROWS_PER_SALT_BUCKET = 64
# A power of two, large enough that an average hash bucket stays well below the hot key threshold.
_HASH_BUCKETS = 4 * MAX_SALT_BUCKETS

# About 160 MB as a broadcast table of 64-bit hashes.
MAX_BROADCAST_HASHES = 4_000_000


def salted_lookup_join(
    rows: DataFrame,
    values: DataFrame,
    key: str,
    how: str = "left",
    salt: str = FILE_POSITION,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to the lookup table ``values``, which has few rows per key. ``how`` is left or inner.

    If the row count of each key is already known, pass (key, count) as ``counts`` to skip the scan
    for hot keys.
    """
    _check_join_type(how)
    salted_df = _with_salt(rows, salt)
    if fits_broadcast(values):
        return rows.join(values, key, how)
    hot_keys = (
        _find_hot_keys(key, _slices=rows)
        if counts is None
        else _most_frequent_keys(counts, key)
    )
    left = salted_df.join(hot_keys, key, "left").withColumn(
        "_slice", _assign_salt_bucket(key, "_slices")
    )
    right = (
        _drop_null_keys(values, key)
        .join(hot_keys, key, "left")
        .withColumn("_slice", _explode_salt_buckets("_slices"))
    )
    return left.join(right, [key, "_slice"], how).drop("_salt", "_slice", "_slices")


def match(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    salt: str = FILE_POSITION,
    eager: bool = False,
) -> DataFrame:
    """Join two DataFrames that may both have hot keys. ``how`` is left or inner.

    Each hot key is salted over a 2D grid. Each left row is replicated across one grid row and each right row
    across one grid column, so every pair joins in exactly one cell.

    Spark does not reuse stages that scan a cache, so hot key detection would run three times on cached inputs.
    With ``eager`` it runs once, during this call.
    """
    _check_join_type(how)
    salted_left = _with_salt(left, salt)
    salted_right = _with_salt(right, salt)
    if fits_broadcast(right) or (how == "inner" and fits_broadcast(left)):
        return left.join(right, key, how)
    hot_keys = _find_hot_keys(key, eager, _rows=left, _columns=right)
    # A left join preserves rows with null keys, so it still needs salting to distribute them.
    if eager and how == "inner" and hot_keys.isEmpty():
        return left.join(right, key, how)
    replicated_left = (
        salted_left.join(hot_keys, key, "left")
        .withColumns(
            {
                "_row": _assign_salt_bucket(key, "_rows"),
                "_copied": expr("coalesce(_columns, 1) > 1"),
            }
        )
        .withColumn("_column", _explode_salt_buckets("_columns"))
    )
    replicated_right = (
        _drop_null_keys(salted_right, key)
        .join(hot_keys, key, "left")
        .withColumns(
            {"_column": _assign_salt_bucket(key, "_columns"), "_found": lit(True)}
        )
        .withColumn("_row", _explode_salt_buckets("_rows"))
    )
    # A left row is replicated only if its key has matches, so replicas in empty cells are not truly unmatched.
    return (
        replicated_left.join(replicated_right, [key, "_row", "_column"], how)
        .where("_found or not _copied")
        .drop("_salt", "_row", "_rows", "_column", "_columns", "_copied", "_found")
    )


def prefilter_by_batch_keys(
    history: DataFrame, batch: DataFrame, key: str
) -> DataFrame:
    """Return a superset of the ``history`` rows whose key occurs in ``batch``.

    A broadcast semi-join on key hashes drops the other rows during the scan, so the downstream join does not
    shuffle the full history. Filtering is skipped if the batch is too large or the history can be broadcast.
    """
    if fits_broadcast(history) or batch.count() > MAX_BROADCAST_HASHES:
        return history
    batch_key_hashes = broadcast(
        batch.select(xxhash64(key).alias("_wanted")).distinct()
    )
    return history.join(batch_key_hashes, xxhash64(key) == col("_wanted"), "left_semi")


def _check_join_type(how: str) -> None:
    if how not in ("left", "inner"):
        raise ValueError(f"Only left and inner joins can be sliced, not {how!r}.")


def _drop_null_keys(rows: DataFrame, key: str) -> DataFrame:
    return rows.where(f"{key} is not null")


def _with_salt(rows: DataFrame, salt: str) -> DataFrame:
    """Add the ``_salt`` column. Also called for small inputs, so that an invalid salt fails at any input size."""
    return rows.withColumn("_salt", expr(f"xxhash64({salt})"))


def _find_hot_keys(key: str, eager: bool = False, **sides: DataFrame) -> DataFrame:
    """Return the keys that exceed one salt bucket, with the number of buckets that each named side needs.

    Counting every key would shuffle as many rows as the join itself, so this counts hash buckets first and
    then only the keys in skewed ones. If none is skewed, Spark skips the second pass.
    """
    keys = union_all(
        _drop_null_keys(df, key).selectExpr(
            key, f"xxhash64({key}) & {_HASH_BUCKETS - 1} as _bucket", f"1 as {side}"
        )
        for side, df in sides.items()
    )
    counts = (
        _keys_in_skewed_buckets(keys, eager)
        .groupBy(key, "_slice_rows")
        .agg(*[expr(f"count({side}) as {side}") for side in sides])
    )
    num_buckets_exprs = [
        f"int(greatest(ceil({side} / _slice_rows), 1)) as {side}" for side in sides
    ]
    hot_keys = counts.where(f"{' + '.join(sides)} > _slice_rows").selectExpr(
        key, *num_buckets_exprs
    )
    return broadcast(
        hot_keys.sparkSession.createDataFrame(hot_keys.toArrow(), hot_keys.schema)
        if eager
        else hot_keys
    )


def _keys_in_skewed_buckets(keys: DataFrame, eager: bool) -> DataFrame:
    """Return the keys in hash buckets with more than ``_slice_rows`` rows. If ``eager``, collect the bucket counts."""
    bucket_counts = keys.groupBy("_bucket").count()
    if eager:
        bucket_sizes = dict(bucket_counts.collect())
        threshold = max(
            sum(bucket_sizes.values()) // MAX_SALT_BUCKETS + 1, MIN_SLICE_ROWS
        )
        skewed_buckets = [
            bucket for bucket, size in bucket_sizes.items() if size > threshold
        ]
        return keys.where(col("_bucket").isin(skewed_buckets)).withColumn(
            "_slice_rows", lit(threshold)
        )
    threshold = bucket_counts.selectExpr(
        f"greatest(sum(count) div {MAX_SALT_BUCKETS} + 1, {MIN_SLICE_ROWS})"
    ).scalar()
    skewed_buckets = bucket_counts.withColumn("_slice_rows", threshold).where(
        "count > _slice_rows"
    )
    return keys.join(broadcast(skewed_buckets), "_bucket")


def _most_frequent_keys(counts: DataFrame, key: str) -> DataFrame:
    """Return the top keys and their bucket counts. A key past the limit has at most 1 / MAX_SALT_BUCKETS of rows."""
    top_keys = (
        counts.where(f"count > {COUNTED_ROWS_PER_SALT_BUCKET}")
        .orderBy(desc("count"), key)
        .limit(MAX_SALT_BUCKETS)
    )
    num_buckets_expr = f"int(least(ceil(count / {COUNTED_ROWS_PER_SALT_BUCKET}), {MAX_SALT_BUCKETS})) as _slices"
    return broadcast(top_keys.selectExpr(key, num_buckets_expr))


def _assign_salt_bucket(key: str, num_buckets_col: str) -> Column:
    """Assign a row to a bucket by its salt. Null keys never match, so they are spread across all buckets."""
    return expr(
        f"int(pmod(_salt, if({key} is null, {MAX_SALT_BUCKETS}, coalesce({num_buckets_col}, 1))))"
    )


def _explode_salt_buckets(num_buckets_col: str) -> Column:
    return expr(f"explode(sequence(0, coalesce({num_buckets_col}, 1) - 1))")
