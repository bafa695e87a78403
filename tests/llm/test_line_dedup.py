"""Tests for near-duplicate line removal against brute-force all-pairs edit distance."""

import random
import re

import pytest

from tallylake.llm.line_dedup import (
    drop_repeated_lines,
    remove_repeated_lines,
    find_repeated_lines,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    make_corpus,
    make_random_text,
    split_words,
    with_clashing_columns,
)
from tests.support import collect_row_counts, get_executed_plan, collect_rows


def edit_distance(left: list[str], right: list[str]) -> int:
    row = list(range(len(right) + 1))
    for i, left_token in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_token in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_token != right_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def brute_force(
    rows: list[tuple], max_edits: int, unit: str, min_tokens: int
) -> dict[int, str | None]:
    seen_lines, results = [], {}
    for doc_id, text in sorted(rows):
        retained_lines = []
        for line in (text or "").split("\n"):
            tokens = (
                split_words(line)
                if unit == "word"
                else list(" ".join(split_words(line)))
            )
            candidates = [
                (other, max_edits * (min(len(tokens), len(other)) >= min_tokens))
                for other in seen_lines
            ]
            if not tokens or all(
                edit_distance(tokens, other) > threshold
                for other, threshold in candidates
            ):
                retained_lines.append(line)
            seen_lines.append(tokens)
        results[doc_id] = None if text is None else "\n".join(retained_lines)
    return results


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    ("max_edits", "unit", "min_tokens"),
    [(1, "word", 5), (0, "word", 1), (2, "word", 3), (1, "character", 2)],
)
def test_line_deduplication_matches_brute_force(spark, max_edits, unit, min_tokens):
    rng = random.Random(max_edits)

    def make_random_line() -> str:
        return rng.choice([" ", "  ", "\t"]).join(
            rng.choices(["a", "b", "é", "😀"], k=rng.randrange(11))
        )

    texts = [
        "\n".join(make_random_line() for _ in range(rng.randint(1, 7)))
        for _ in range(80)
    ] + EDGE_CASE_TEXTS
    rows = [(i * 37 % 101 - 50, text) for i, text in enumerate(texts)]
    result_df = remove_repeated_lines(
        make_corpus(spark, rows), max_edits, unit, min_tokens
    )
    assert dict(collect_rows(result_df, "doc_id", "text")) == brute_force(
        rows, max_edits, unit, min_tokens
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_template_line_in_every_document_yields_one_pair_per_duplicate(spark):
    rows = [
        (i, f"posted by user{i} on our site\n{make_random_text(i, 9)}")
        for i in range(2_000)
    ]
    assert collect_row_counts(
        find_repeated_lines(make_corpus(spark, rows)), "line", "earlier.doc_id", "edits"
    ) == {(0, 0, 1): 1_999}


def test_compares_very_long_lines_without_truncation(spark):
    long_line = make_random_text("long", 60_000)
    result_df = remove_repeated_lines(
        make_corpus(
            spark,
            [(1, long_line), (2, f"{long_line} one"), (3, f"two {long_line} more")],
        )
    )
    assert dict(collect_rows(result_df, "doc_id", "removed_lines")) == {
        1: [],
        2: [0],
        3: [],
    }


def test_handles_duplicate_rows_duplicate_ids_and_nulls(spark):
    rows = [
        (1, "a\n\na"),
        (1, "a\n\na"),
        (2, "b\na"),
        (2, "c"),
        (None, "a"),
        (3, None),
        (4, " a "),
    ]
    docs_df = with_clashing_columns(make_corpus(spark, rows))
    result_df = remove_repeated_lines(docs_df)
    expected = {
        (1, "a\n", 3): 2,
        (2, "b", 2): 1,
        (2, "c", 1): 1,
        (None, "a", 1): 1,
        (3, None, 0): 1,
        (4, "", 1): 1,
    }
    assert collect_row_counts(result_df, "doc_id", "text", "n_lines") == expected
    assert_clashing_columns_preserved(result_df)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))

    deduplicated_df = drop_repeated_lines(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_row_counts(deduplicated_df, "doc_id") == {
        (1,): 2,
        (2,): 2,
        (None,): 1,
        (3,): 1,
    }


def test_handles_empty_corpus_and_rejects_invalid_options(spark):
    assert remove_repeated_lines(make_corpus(spark, [])).count() == 0
    with pytest.raises(ValueError, match="max_edits < min_tokens"):
        remove_repeated_lines(make_corpus(spark, []), max_edits=5)
