"""Test the remaining operators against brute-force reference implementations."""

import random
from collections import Counter
from datetime import date

import numpy as np
import pytest

from tallylake import Period
from tallylake.operators import sizing
from tallylake.operators.as_of import as_of_join
from tallylake.operators.components import connected_components
from tallylake.operators.daily import running_totals
from tallylake.operators.latest import deduplicate_keep_first, max_row_per_key
from tallylake.operators.quantiles import exact_quantiles, value_counts
from tallylake.scratch import materialise
from tests.support import collect_row_counts, create_df, get_executed_plan, collect_rows


def find_connected_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    labels = {node: node for edge in edges for node in edge}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return {node: component for node, component in labels.items() if node != component}


@pytest.mark.parametrize("slice_length", [1, 7, 1000])
def test_as_of_join_matches_brute_force_lookup(spark, slice_length):
    rng = random.Random(4)
    rows = [(rng.choice(["a", "b", "c", None]), rng.randrange(100)) for _ in range(300)]
    changes = [
        (rng.choice(["a", "b", None]), rng.randrange(20, 60), rng.randrange(3))
        for _ in range(40)
    ]
    joined_df = as_of_join(
        create_df(spark, "k string, t long", rows),
        create_df(spark, "k string, t long, v int", changes),
        "k",
        "t",
        slice_length,
    )

    def get_latest_change(key: str | None, time: int) -> tuple:
        return max(
            [(t, v) for k, t, v in changes if key and k == key and t <= time],
            default=(None, None),
        )

    assert collect_row_counts(
        joined_df, "k", "t", "in_force.t", "in_force.v"
    ) == Counter((*row, *get_latest_change(*row)) for row in rows)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(500, leaf) for leaf in range(400, 600)],
        (900, 900),
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ] * 2
    components_df = connected_components(create_df(spark, "a int, b int", edges))
    assert sorted(collect_rows(components_df)) == sorted(
        find_connected_components(edges).items()
    )


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(5)
    groups = {
        "wide": [rng.randrange(-(10**15), 10**15) for _ in range(501)],
        "one value in a third": [180] * 200
        + [rng.randrange(10**8) for _ in range(400)],
        "across buckets": [-1, 0, 2**22 - 1, 2**22],
        "single": [7],
    }
    df = create_df(
        spark,
        "g string, v long",
        [(g, v) for g, values in groups.items() for v in [*values, None]],
    )
    probabilities = {"least": 0.0, "median": 0.5, "p95": 0.95, "greatest": 1.0}
    actual = {
        group: quantiles
        for group, *quantiles in collect_rows(
            exact_quantiles(value_counts(df, "g", "v"), "g", probabilities)
        )
    }
    assert actual == {
        g: pytest.approx(np.quantile(v, list(probabilities.values())), rel=1e-12)
        for g, v in groups.items()
    }


def test_max_row_per_key_returns_entire_row(spark):
    df = create_df(
        spark,
        "k string, t int, v string",
        [("a", 1, "z"), ("a", 2, None), (None, 1, None), (None, 1, "")],
    )
    assert set(collect_rows(max_row_per_key(df, ["k"], ["t", "v"]))) == {
        ("a", 2, None),
        (None, 1, ""),
    }


def test_duplicates_are_dropped_before_shuffle(spark):
    df = create_df(
        spark,
        "k string, t int",
        [("a", None), ("a", 2), ("a", 1), ("a", 1), ("b", None)],
    )
    deduplicated_df = deduplicate_keep_first(materialise(df), "k", by="t")
    assert "Partial" in get_executed_plan(deduplicated_df).partition("Exchange")[2]
    assert sorted(collect_rows(deduplicated_df)) == [("a", 1), ("b", None)]


def test_running_totals_include_prior_changes_and_fill_gaps(spark):
    changes = [
        (date(2020, 1, 1), 5),
        (date(2026, 1, 2), -2),
        (date(2026, 1, 2), None),
        (date(2026, 1, 4), 100),
    ]
    totals_df = running_totals(
        create_df(spark, "day date, n long", changes),
        Period.ending(date(2026, 1, 3), 3),
        ["n"],
    )
    assert [n for _, n in sorted(collect_rows(totals_df))] == [5, 3, 3]


@pytest.mark.parametrize(
    ("size", "is_spread"), [(100_000, False), (5_000_000, True), (10**12, False)]
)
def test_repartitions_only_input_with_too_few_splits(
    spark, monkeypatch, size, is_spread
):
    monkeypatch.setattr(sizing, "estimated_bytes", lambda df: size)
    assert (
        "Exchange"
        in get_executed_plan(
            sizing.repartition_for_parsing(materialise(spark.range(10)), "id")
        )
    ) == is_spread
