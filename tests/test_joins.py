"""Tests that salted joins match plain joins and keep partitions balanced when one key has a third of the rows."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tallylake.operators import joins
from tallylake.scratch import materialise
from tests.support import (
    collect_row_counts,
    create_df,
    get_executed_plan,
    collect_rows,
    collect_sorted_values,
)


def make_skewed_rows(seed: int, **hot_key_counts: int) -> list[tuple]:
    rng = random.Random(seed)
    uniform_rows = [
        (rng.choice([None, "", *"abcdefghijklmnopqrstuvwxyz"]), i) for i in range(40)
    ]
    # Use few distinct values per hot key so that many rows are exact duplicates.
    return uniform_rows + [
        (key, i % 3) for key, count in hot_key_counts.items() for i in range(count)
    ]


def nested_loop_join(left: list[tuple], right: list[tuple], how: str) -> Counter:
    row_counts = Counter()
    for key, left_value in left:
        matches = [
            right_value
            for right_key, right_value in right
            if key is not None and key == right_key
        ]
        row_counts.update(
            (key, left_value, right_value)
            for right_value in matches or ([None] if how == "left" else [])
        )
    return row_counts


@pytest.fixture
def tiny_slices(no_broadcasts, monkeypatch):
    monkeypatch.setattr(joins, "MIN_SLICE_ROWS", 4)


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("eager", [False, True])
def test_match_equals_nested_loop_join(spark, how, eager):
    left = make_skewed_rows(1, both=30, mostly_left=30, mostly_right=1, only_left=30)
    right = make_skewed_rows(2, both=25, mostly_left=1, mostly_right=40, only_right=30)
    input_dfs = [
        materialise(create_df(spark, f"k string, {name} int", rows))
        for name, rows in (("a", left), ("b", right))
    ]
    assert collect_row_counts(
        joins.match(*input_dfs, "k", how, eager=eager)
    ) == nested_loop_join(left, right, how)


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_equals_nested_loop_join(spark, how):
    rows = make_skewed_rows(1, found=50, absent=50)
    lookup_rows = list(dict(make_skewed_rows(2, found=1)).items())
    skewed_df = materialise(create_df(spark, "k string, a int", rows))
    joined_df = joins.salted_lookup_join(
        skewed_df, create_df(spark, "k string, b int", lookup_rows), "k", how
    )
    assert collect_row_counts(joined_df) == nested_loop_join(rows, lookup_rows, how)


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_with_precomputed_counts_equals_nested_loop_join(spark, how):
    rows = make_skewed_rows(1, found=500, absent=500)
    lookup_rows = list(dict(make_skewed_rows(2, found=1)).items())
    skewed_df = materialise(create_df(spark, "k string, a int", rows))
    joined_df = joins.salted_lookup_join(
        skewed_df,
        create_df(spark, "k string, b int", lookup_rows),
        "k",
        how,
        counts=skewed_df.groupBy("k").count(),
    )
    assert collect_row_counts(joined_df) == nested_loop_join(rows, lookup_rows, how)


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("hot_key", ["1", "null"])
def test_duplicate_hot_key_rows_are_spread_across_partitions(spark, configure, hot_key):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 16)
    skewed_df = materialise(
        spark.range(300_000, numPartitions=1).selectExpr(
            f"if(id % 3 = 0, {hot_key}, id) as k"
        )
    )
    unique_df = materialise(spark.range(300_000).selectExpr("id as k", "id as v"))
    right_skew_joins = [
        joins.match(unique_df, skewed_df, "k", "left", eager=eager)
        for eager in (False, True)
    ]
    for joined_df in (
        joins.salted_lookup_join(skewed_df, unique_df, "k"),
        joins.match(skewed_df, unique_df, "k", "left", eager=True),
        *right_skew_joins,
    ):
        partition_sizes = collect_sorted_values(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )
        assert max(partition_sizes) < sum(partition_sizes) / 8


@pytest.mark.usefixtures("no_broadcasts")
def test_salting_is_deterministic_for_task_retries(spark):
    df = materialise(spark.range(10))
    for joined_df in (
        joins.salted_lookup_join(df, spark.range(5), "id"),
        joins.match(df, df, "id"),
    ):
        assert joined_df._jdf.queryExecution().optimizedPlan().deterministic()


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("keys", [[], [None, None], [None, "", "a", "a"]])
def test_eager_match_skips_salting_without_hot_keys(spark, keys):
    rows = [(key, 1) for key in keys]
    input_dfs = [
        materialise(create_df(spark, f"k string, {name} int", rows)) for name in "ab"
    ]
    joined_df = joins.match(*input_dfs, "k", eager=True)
    assert "Generate" not in get_executed_plan(joined_df)
    assert collect_row_counts(joined_df) == nested_loop_join(rows, rows, "inner")


def test_small_lookup_table_uses_broadcast_join(spark):
    df = materialise(spark.range(10))
    plan = get_executed_plan(joins.salted_lookup_join(df, spark.range(5), "id"))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_match_rejects_unsupported_join_type(spark):
    with pytest.raises(ValueError, match="left and inner"):
        joins.match(spark.range(1), spark.range(1), "id", "full")


@pytest.mark.usefixtures("no_broadcasts")
def test_prefilters_history_only_when_batch_is_within_broadcast_limit(
    spark, monkeypatch
):
    history_df = spark.range(100)
    batch_df = spark.range(98, 103)
    assert sorted(
        collect_rows(joins.prefilter_by_batch_keys(history_df, batch_df, "id"))
    ) == [(98,), (99,)]
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", 4)
    assert joins.prefilter_by_batch_keys(history_df, batch_df, "id") is history_df
