"""Test repeated passage removal against a brute-force reference that indexes every window."""

import numpy as np
import pyarrow as pa
import pytest

from tallylake.llm import substring_dedup
from tallylake.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    assert_clashing_columns_preserved,
    make_corpus,
    make_random_text,
    split_words,
    with_clashing_columns,
)
from tests.support import collect_row_counts, collect_rows


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    first_doc_ids, results = {}, []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words = split_words(text)
        starts = range(len(words) - window + 1)
        duplicate_starts = [
            start
            for start in starts
            if first_doc_ids.setdefault(tuple(words[start : start + window]), doc_id)
            < doc_id
        ]
        removed = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        results.append(
            (
                doc_id,
                len(words),
                len(removed),
                [
                    word
                    for position, word in enumerate(words)
                    if position not in removed
                ],
            )
        )
    return sorted(results)


def run_substring_dedup(spark, rows: list[tuple], **options: int) -> list[tuple]:
    result = collect_rows(
        remove_repeated_passages(make_corpus(spark, rows), **options),
        "doc_id",
        "n_words",
        "n_removed",
        "text",
    )
    return sorted((*counts, split_words(text)) for *counts, text in result)


@pytest.mark.parametrize(("window", "minimiser"), [(13, 5), (4, 4), (3, 1), (1, 1)])
def test_matches_brute_force_across_window_and_minimiser_sizes(
    spark, window, minimiser
):
    texts = [
        apply_random_edits(make_random_text(i % 7, 120), i, i % 5) for i in range(60)
    ]
    texts += (
        [make_random_text(i, i, vocabulary=2) for i in range(40)]
        + EDGE_CASE_TEXTS * 2
        + ["a " * 500] * 2
    )
    rows = [(i * 7919 % 1009 - 500, text) for i, text in enumerate(texts)]
    assert run_substring_dedup(
        spark, rows, window=window, minimiser=minimiser, block_bytes=2_000
    ) == brute_force(rows, window)


def test_finds_duplicate_at_end_of_long_text(spark):
    suffix = make_random_text("ending", 13)
    rows = [(1, suffix), (2, f"{make_random_text('long', 500_000)} {suffix}")]
    assert run_substring_dedup(spark, rows) == brute_force(rows, 13)


def test_frequent_phrase_is_deduplicated_exactly_without_bucket_skew(spark):
    phrase = make_random_text("stock", 11)
    rows = [
        (
            i,
            f"{make_random_text(i % 900, 8)} {phrase} {make_random_text(-(i % 900), 8)}",
        )
        for i in range(1_000)
    ]
    assert run_substring_dedup(spark, rows) == brute_force(rows, 13)

    block = pa.table(
        {
            "doc_id": range(1_000),
            "version": [0] * 1_000,
            "text": [text for _, text in rows],
        }
    )
    minimisers, windows = substring_dedup._compute_minimisers(13, 5, block["text"])
    _, inverse, counts = np.unique(minimisers, return_inverse=True, return_counts=True)
    super_kmers = substring_dedup._build_super_kmers(
        13, 20, block, windows, counts[inverse]
    )
    bucket_loads = np.bincount(super_kmers["bucket"], super_kmers["windows"])
    assert bucket_loads.max() < 1.5 * bucket_loads.mean()


def test_hash_collisions_are_resolved_by_comparing_words():
    tokens = substring_dedup.TokenizedTexts(pa.array(["a b", "a c", "a b"]))
    is_duplicate = substring_dedup._flag_duplicate_windows(
        tokens.ids, np.array([0, 2, 4]), np.zeros(3, np.uint64), np.arange(3), 2
    )
    assert is_duplicate.tolist() == [False, False, True]


def test_preserves_remaining_whitespace_and_merges_removed_spans(spark):
    result = remove_repeated_passages(
        make_corpus(spark, [(1, "b c d"), (2, "a\n\nb  c\td e\n")]),
        window=2,
        minimiser=1,
    )
    assert collect_rows(result.where("doc_id = 2"), "text", "removed_spans") == [
        ("a\n\ne\n", [{"start": 1, "end": 4}])
    ]


def test_handles_duplicate_rows_duplicate_ids_and_nulls(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "a b c"),
        (2, "x y z"),
        (None, "a b"),
        (3, None),
    ]
    result = remove_repeated_passages(
        with_clashing_columns(make_corpus(spark, rows)), window=2, minimiser=1
    )
    expected = {
        (1, "a b"): 2,
        (2, "c"): 1,
        (2, "x y z"): 1,
        (None, "a b"): 1,
        (3, None): 1,
    }
    assert collect_row_counts(result, "doc_id", "text") == expected
    assert_clashing_columns_preserved(result)


def test_returns_every_duplicate_row_when_duplicates_exceed_block_size(spark):
    rows = [
        (1, make_random_text("first", 30)),
        *[(2, f"{make_random_text('first', 20)} {make_random_text('second', 20)}")]
        * 100,
    ]
    rows.append((3, make_random_text("second", 30)))
    assert run_substring_dedup(spark, rows, block_bytes=2_000) == brute_force(rows, 13)


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "too short"), (2, "too short")]]
)
def test_handles_corpus_with_no_windows(spark, rows):
    assert run_substring_dedup(spark, rows) == brute_force(rows, 13)
