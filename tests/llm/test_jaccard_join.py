"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tallylake.llm import corpus_counts, jaccard_join
from tallylake.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_components,
    similar_pairs,
)
from tallylake.llm.shingle_sets import SimilarityConfig, build_shingle_sets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    ascii_lower,
    assert_clashing_columns_preserved,
    make_corpus,
    make_random_text,
    split_words,
    with_clashing_columns,
)
from tests.support import collect_row_counts, collect_rows


def shingles(text: str | None, size: int) -> frozenset:
    words = split_words(ascii_lower(text))
    return frozenset(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def find_similar_pairs(
    shingle_sets: dict[int, frozenset], threshold_pct: int
) -> list[tuple[int, int]]:
    pairs = combinations(sorted(shingle_sets, reverse=True), 2)
    return [
        (a, b)
        for a, b in pairs
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_pct * len(shingle_sets[a] | shingle_sets[b])
    ]


def brute_force(rows: list[tuple], similarity: SimilarityConfig) -> list[tuple]:
    shingle_sets = {
        doc_id: shingles(text, similarity.shingle_words) for doc_id, text in rows
    }
    edges = find_similar_pairs(shingle_sets, similarity.percent)
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    )


def compute_components(
    spark, rows: list[tuple], similarity: SimilarityConfig = SimilarityConfig()
) -> list[tuple]:
    components_df = near_duplicate_components(make_corpus(spark, rows), similarity)
    return sorted(collect_rows(components_df, "doc_id", "n_shingles", "component_id"))


def make_edge_case_rows() -> list[tuple]:
    """Build near-duplicate groups with no original, a chain of overlapping texts, tiny-vocabulary texts and edge cases."""
    texts = [
        apply_random_edits(make_random_text(i % 4, 80), i, 1 + i % 3)
        for i in range(120)
    ]
    chain_words = make_random_text("chain", 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [
        make_random_text(i, 3 + i % 9, vocabulary=2) for i in range(80)
    ] + EDGE_CASE_TEXTS * 2
    return [(i * 7919 % 1009 - 500, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(2, 50, orders=1),
        SimilarityConfig(1, 100, orders=5),
    ],
)
def test_components_match_brute_force(spark, similarity):
    assert compute_components(spark, make_edge_case_rows(), similarity) == brute_force(
        make_edge_case_rows(), similarity
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_returns_all_similar_pairs_of_distinct_sets_and_one_pair_per_duplicate(spark):
    shingle_sets = {
        doc_id: shingles(text, 5)
        for doc_id, text in sorted(make_edge_case_rows(), reverse=True)
    }
    min_id_by_set = {tokens: doc_id for doc_id, tokens in shingle_sets.items()}
    duplicate_pairs = [
        (doc_id, min_id_by_set[tokens])
        for doc_id, tokens in shingle_sets.items()
        if tokens and min_id_by_set[tokens] != doc_id
    ]
    pairs = duplicate_pairs + find_similar_pairs(
        {doc_id: tokens for tokens, doc_id in min_id_by_set.items()}, 80
    )
    expected = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in pairs
    ]
    assert sorted(
        collect_rows(similar_pairs(make_corpus(spark, make_edge_case_rows())))
    ) == sorted(expected)


def test_additional_leaders_do_not_change_components(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_PAIRS_PER_POSTING", 0)
    assert compute_components(spark, make_edge_case_rows()) == brute_force(
        make_edge_case_rows(), SimilarityConfig()
    )


@pytest.mark.parametrize("fan_out", [2, 3])
def test_fan_out_limit_does_not_change_shingle_sets(spark, monkeypatch, fan_out):
    def collect_shingle_sets() -> list[tuple]:
        return sorted(
            collect_rows(
                build_shingle_sets(
                    make_corpus(spark, make_edge_case_rows()), SimilarityConfig()
                )
            )
        )

    expected = collect_shingle_sets()
    monkeypatch.setattr(corpus_counts, "MAX_FAN_OUT", fan_out)
    assert collect_shingle_sets() == expected


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(104)]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:84]).upper()),
        (3, " ".join(words[21:])),
    ]
    assert compute_components(spark, rows) == [(1, 100, 1), (2, 80, 1), (3, 79, 3)]


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(("edits", "largest"), [(2, 1_000), (6, 1)])
def test_large_group_above_or_below_threshold_avoids_pair_explosion(
    spark, monkeypatch, edits, largest
):
    def make_edited_text(seed: int) -> str:
        edited_positions = random.Random(seed).sample(range(4, 896, 5), 3 * edits)
        return " ".join(
            f"own{seed}" if position in edited_positions else f"w{position}"
            for position in range(900)
        )

    candidate_counts = []
    original_verify = jaccard_join._verified
    monkeypatch.setattr(
        jaccard_join,
        "_verified",
        lambda *args: candidate_counts.append(args[0].count())
        or original_verify(*args),
    )
    component_sizes = Counter(
        component
        for _, _, component in compute_components(
            spark, [(i, make_edited_text(i)) for i in range(1_000)]
        )
    )
    assert max(component_sizes.values()) == largest and sum(candidate_counts) < 2_000


def test_compares_very_long_texts_without_truncation(spark):
    prefix = make_random_text("start", 100_000)
    suffix = make_random_text("rest", 200_000)
    rows = [
        (1, f"{prefix} {suffix}"),
        (2, f"{prefix} {make_random_text('other', 200_000)}"),
        (3, f"new {prefix} {suffix}"),
    ]
    assert [component for _, _, component in compute_components(spark, rows)] == [
        1,
        2,
        1,
    ]


def test_handles_duplicate_rows_duplicate_ids_and_nulls(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "A"),
        (2, "b"),
        (3, "b"),
        (None, "a"),
        (4, None),
        (5, None),
    ]
    docs_df = with_clashing_columns(make_corpus(spark, rows))
    expected = {(1, 1): 1, (2, 1): 2, (3, 1): 1, (None, None): 1, (4, 4): 1, (5, 5): 1}
    assert (
        collect_row_counts(near_duplicate_components(docs_df), "doc_id", "component_id")
        == expected
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_row_counts(deduplicated_df, "doc_id") == {
        (1,): 1,
        (None,): 1,
        (4,): 1,
        (5,): 1,
    }
    assert_clashing_columns_preserved(deduplicated_df)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_corpus_without_shingles(spark, rows):
    assert compute_components(spark, rows) == brute_force(rows, SimilarityConfig())
