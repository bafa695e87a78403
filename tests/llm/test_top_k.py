"""Test the top-k Voronoi join against brute-force scoring of all pairs."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallylake.llm import top_k
from tallylake.llm.top_k import quantise_vector, top_k_inner_products
from tests.llm.support import with_clashing_columns
from tests.support import create_df, collect_rows


def brute_force_top_k(queries: list[tuple], data: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return sorted(results)


def search(
    spark, queries: list[tuple], data: list[tuple], k: int, **options: int
) -> list[tuple]:
    input_dfs = [
        with_clashing_columns(create_df(spark, "vec_id long, vector array<long>", rows))
        for rows in (queries, data)
    ]
    return sorted(collect_rows(top_k_inner_products(*input_dfs, k, **options)))


def make_clustered_vectors(count: int) -> list[tuple]:
    rng = np.random.default_rng(1)
    centres = 1_000 * np.r_[np.eye(8, dtype=int), -np.eye(8, dtype=int)]
    return list(
        enumerate(
            (
                centres[np.arange(count) % 16] + rng.integers(-20, 21, (count, 8))
            ).tolist()
        )
    )


@pytest.mark.parametrize(
    "options", [{}, {"pivots": 9, "tile_queries": 3, "tile_data": 50}]
)
def test_handles_ties_zero_vectors_duplicates_and_mixed_dimensions(spark, options):
    rng = np.random.default_rng(0)
    vectors = (rng.integers(-2, 3, (300, 4)) * rng.integers(1, 9, (300, 1))).tolist()
    data = list(
        enumerate(
            [[0, 0, 0, 0], [], [5], [1, 1, 1, 1, 90], *[[9, 9, 9, 9]] * 150, *vectors],
            -20,
        )
    )
    queries = data[:4] + data[4::15] + [(999, [-70, 0, 3])]
    assert search(spark, queries, data, 7, **options) == brute_force_top_k(
        queries, data, 7
    )


def test_clustered_data_is_replicated_to_few_groups(spark, monkeypatch):
    row_counts, original_tiles = [], top_k._tiles
    monkeypatch.setattr(
        top_k,
        "_tiles",
        lambda *args: row_counts.append(args[0].count()) or original_tiles(*args),
    )
    data = make_clustered_vectors(1_600)
    assert search(spark, data[::7], data, 5) == brute_force_top_k(data[::7], data, 5)
    assert max(row_counts) < 2 * len(data)


def test_scores_are_exact_beyond_double_precision_and_overflow_raises(spark):
    data = [(1, [2**30, 1]), (2, [2**30, 0]), (3, [2**30, 2])]
    assert search(spark, data[:1], data, 1) == [(1, 1, 3, 2**60 + 2)]
    with pytest.raises(ValueError, match="exceed 64 bits"):
        search(spark, [(1, [2**40])], data, 1)


def test_handles_nulls_duplicates_and_fewer_than_k_rows(spark):
    data = [
        (1, [1]),
        (1, [1]),
        (2, [2]),
        (2, [3]),
        (3, None),
        (4, [1, None]),
        (None, [9]),
    ]
    assert search(spark, data, data, 20) == [(1, 1, 2, 3), (2, 1, 1, 3)]


@pytest.mark.parametrize(
    ("queries", "data"), [([], [(1, [1])]), ([(1, [1])], []), ([(1, [])], [(1, [])])]
)
def test_empty_inputs_return_no_matches(spark, queries, data):
    assert search(spark, queries, data, 3) == []


def test_quantise_vector_rounds_down_and_maps_invalid_values_to_null(spark):
    vectors_df = create_df(
        spark,
        "v array<float>",
        [([0.5, -0.001, None, float("nan"), float("-inf"), 1e30],), (None,)],
    )
    assert collect_rows(vectors_df.select(quantise_vector(col("v")))) == [
        ([32, -1, None, None, None, None],),
        (None,),
    ]
