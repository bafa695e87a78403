"""Test decontamination against a brute-force reference that checks every n-gram at every position."""

import re

import pytest

from tallylake.llm import decontamination
from tallylake.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    ascii_lower,
    assert_clashing_columns_preserved,
    make_corpus,
    make_random_text,
    with_clashing_columns,
)
from tests.support import collect_row_counts, create_df, collect_rows


def tokenise(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def brute_force(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    ngrams = [
        (item_id, words[start : start + 13])
        for item_id, text in items
        if (words := tokenise(text))
        for start in range(max(len(words) - 12, 1))
    ]
    results = []
    for doc_id, text in rows:
        words, matched_positions, matched_item_ids = tokenise(text), set(), set()
        for item_id, ngram in ngrams:
            for start in (
                index
                for index in range(len(words))
                if words[index : index + len(ngram)] == ngram
            ):
                matched_positions.update(range(start, start + len(ngram)))
                matched_item_ids.add(item_id)
        sorted_item_ids = sorted(map(str, matched_item_ids - {None}))
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted_item_ids,
                bool(matched_positions) and 20 * len(matched_positions) >= len(words),
            )
        )
    return sorted(results)


def make_benchmark_df(spark, items: list[tuple]):
    return create_df(spark, "item_id long, text string", items)


def run_decontamination(
    spark, rows: list[tuple], items: list[tuple], **options: int
) -> list[tuple]:
    result_df = find_contamination(
        make_corpus(spark, rows), make_benchmark_df(spark, items), **options
    )
    return sorted(
        collect_rows(
            result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
        )
    )


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    ("shingle_words", "filter_bytes"), [(5, 1 << 20), (1, 1 << 20), (13, 8)]
)
def test_finds_all_matches_for_any_shingle_and_filter_size(
    spark, monkeypatch, shingle_words, filter_bytes
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BYTES", filter_bytes)
    items = [
        (size, make_random_text(size, size)) for size in (1, 2, 4, 5, 12, 13, 14, 40)
    ]
    items += [
        (100, items[-1][1]),
        items[-1],
        (None, "w1 w0 w1"),
        (7, make_random_text(7, 30, 2)),
        (8, None),
        (9, "?!"),
        (3, "É"),
    ]
    texts = [
        f"{make_random_text(n, n % 9 * 30)} {apply_random_edits(items[n % 8][1], n, n % 2)},{make_random_text(-n, n % 4)}"
        for n in range(80)
    ]
    texts += (
        [text.upper().replace(" ", "_-") for text in texts[:16]]
        + [make_random_text(7, 200, 2)]
        + EDGE_CASE_TEXTS
        + ["É", "é"]
    )
    rows = list(enumerate(texts))
    assert run_decontamination(
        spark, rows, items, shingle_words=shingle_words
    ) == brute_force(rows, items)


def test_contamination_threshold_is_five_percent_of_words(spark):
    item_text = make_random_text("item", 13)
    rows = [
        (num_words, f"{make_random_text(num_words, num_words - 13)} {item_text}")
        for num_words in (260, 261, 500_000)
    ]
    assert run_decontamination(spark, rows, [(1, item_text)]) == [
        (num_words, num_words, 13, ["1"], num_words == 260) for num_words, _ in rows
    ]


def test_handles_duplicate_rows_duplicate_ids_and_nulls(spark):
    rows = [
        (1, "leak"),
        (1, "leak"),
        (2, "leak"),
        (2, "fine"),
        (None, "leak"),
        (None, "fine"),
        *[(3, None)] * 2,
    ]
    docs_df = with_clashing_columns(make_corpus(spark, rows))
    clean_df = drop_contaminated(
        docs_df, with_clashing_columns(make_benchmark_df(spark, [(1, "Leak!")]))
    )
    assert clean_df.columns == docs_df.columns
    assert collect_row_counts(clean_df, "doc_id", "text") == {
        (2, "fine"): 1,
        (None, "fine"): 1,
        (3, None): 2,
    }
    assert_clashing_columns_preserved(clean_df)


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, None)])]
)
def test_handles_empty_corpus_or_benchmark(spark, rows, items):
    assert run_decontamination(spark, rows, items) == brute_force(rows, items)
