"""Tests for cross-parsing against a naive substring search, and for language identification on held-out texts."""

import random

import pytest

from tallylake.llm import language_id
from tallylake.llm.language_id import (
    fit_languages,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.support import (
    assert_clashing_columns_preserved,
    make_corpus,
    make_synthetic_text,
    with_clashing_columns,
)
from tests.support import (
    collect_row_counts,
    create_df,
    collect_rows,
    collect_sorted_values,
)

LANGUAGES = ("de", "en", "fr")


def make_labelled_df(spark, rows: list[tuple]):
    return create_df(spark, "text string, lang string", rows)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (make_synthetic_text(lang, i, 40), lang)
        for lang, count in zip(LANGUAGES, (30, 400, 90))
        for i in range(count)
    ]
    return fit_languages(
        make_labelled_df(
            spark, [*rows, *rows[:5] * 200, (None, "xx"), ("123", "xx"), ("text", None)]
        )
    )


def count_greedy_phrases(text: bytes, reference: bytes) -> int:
    phrase_count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        phrase_count, start = phrase_count + 1, end
    return phrase_count


@pytest.mark.parametrize("seed", range(10))
def test_automaton_splits_text_into_longest_matches(seed):
    rng = random.Random(seed)
    reference = bytes(rng.choices(b"aab c\xff", k=rng.randint(1, 400)))
    texts = [
        bytes(rng.choices(b"aab cz", k=size))
        for size in (0, 1, 5, 511, 512, 513, 2_000, 20_000)
    ]
    counts = language_id.count_phrases(
        texts, [language_id.build_phrase_automaton(reference)]
    )
    assert counts.ravel().tolist() == [
        count_greedy_phrases(text, reference) for text in texts
    ]


def test_phrase_counts_are_exact_for_long_phrases_and_periodic_text():
    passage = make_synthetic_text("en", "quoted", 400).encode()
    reference = passage + b"\xffzzzzzzz"
    texts = [passage, b"z" * 7_168, passage[100:] * 3]
    assert language_id.count_phrases(
        texts, [language_id.build_phrase_automaton(reference)]
    ).ravel().tolist() == [1, 1_024, 3]


def test_identifies_language_of_unseen_texts_despite_class_imbalance(spark, model):
    rows = [(i, make_synthetic_text(LANGUAGES[i % 3], -i, 6 + i)) for i in range(1, 91)]
    for doc_id, lang, score in collect_rows(
        identify_languages(make_corpus(spark, rows), model),
        "doc_id",
        "lang_pred",
        "score",
    ):
        assert lang == LANGUAGES[doc_id % 3] and 0.99 < score <= 1


def test_classifies_long_text_without_truncation(spark, model):
    text = f"{make_synthetic_text('en', 'start', 100_000)} {make_synthetic_text('de', 'rest', 400_000)}"
    assert collect_sorted_values(
        identify_languages(make_corpus(spark, [(1, text)]), model), "lang_pred"
    ) == ["de"]


def test_rejects_texts_without_letters_or_in_unseen_script(spark, model):
    valid_text = make_synthetic_text("fr", "good", 20)
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! 😀"),
        (4, "これは日本語の文です"),
        (5, valid_text),
        (5, valid_text),
        (None, valid_text.upper()),
    ]
    docs_df = with_clashing_columns(make_corpus(spark, rows))
    predictions_df = identify_languages(docs_df, model)
    assert collect_row_counts(
        predictions_df.where("doc_id < 4"), "lang_pred", "score"
    ) == {("und", 0.0): 3}
    assert collect_sorted_values(
        predictions_df.where("doc_id = 4"), "lang_pred != 'und' and score < 0.01"
    ) == [True]
    assert_clashing_columns_preserved(predictions_df)
    filtered_df = filter_by_language_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns and collect_row_counts(
        filtered_df, "doc_id"
    ) == {(5,): 2, (None,): 1}


def test_breaks_ties_alphabetically_by_language(spark):
    tied_model = fit_languages(
        make_labelled_df(spark, [("same words here", "b"), ("same words here", "a")])
    )
    [(lang, score)] = collect_rows(
        identify_languages(make_corpus(spark, [(1, "same words")]), tied_model),
        "lang_pred",
        "score",
    )
    assert (lang, score) == ("a", pytest.approx(0.5))


def test_handles_empty_corpus_and_empty_training_set(spark, model):
    assert identify_languages(make_corpus(spark, []), model).count() == 0
    predictions_df = identify_languages(
        make_corpus(spark, [(1, "words")]), fit_languages(make_labelled_df(spark, []))
    )
    assert collect_rows(predictions_df, "lang_pred", "score") == [("und", 0.0)]
