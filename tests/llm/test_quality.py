"""Tests for Bradley-Terry quality scoring on held-out texts. Low-quality texts are deliberately corrupted synthetic prose."""

import numpy as np
import pytest

from tallylake.llm import quality
from tallylake.llm.quality import (
    fit_quality,
    preferences_from_labels,
    rank_quality,
    score_quality,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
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


def make_sample_text(seed: int) -> str:
    """Generate a synthetic text, corrupted in one of three ways for every fifth seed."""
    text = make_synthetic_text(("en", "de")[seed % 2], seed, 40 + seed % 200)
    corrupted_texts = [
        text.replace(" ", " | "),
        text.upper().replace(" ", "!! "),
        " ".join(text.split()[:3] * 30),
    ]
    return text if seed % 5 else corrupted_texts[seed % 3]


def labels(spark, rows: list[tuple]):
    return create_df(spark, "doc_id long, quality int", rows)


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_corpus(
        spark, [(i, make_sample_text(i)) for i in [*range(300), *range(20)]]
    )
    label_rows = [(i, int(i % 5 > 0)) for i in range(320)]
    return fit_quality(
        with_clashing_columns(docs_df),
        preferences_from_labels(labels(spark, label_rows)),
    )


def test_held_out_corrupted_texts_score_low_and_fall_below_quantile(spark, model):
    ranked_df = rank_quality(
        make_corpus(spark, [(i, make_sample_text(i)) for i in range(1_000, 1_200)]),
        model,
        0.2,
    )
    assert collect_row_counts(ranked_df, "doc_id % 5 > 0", "score >= 0.3", "kept") == {
        (True, True, True): 160,
        (False, False, False): 40,
    }


def test_spam_at_end_of_very_long_text_lowers_strength(spark, model):
    clean_text = make_synthetic_text("en", "start", 100_000)
    scored_df = score_quality(
        make_corpus(spark, [(1, clean_text), (2, clean_text + " SPAM!!" * 400_000)]),
        model,
    )
    strengths = dict(collect_rows(scored_df, "doc_id", "strength"))
    assert strengths[2] < strengths[1]


def test_scores_edge_case_texts_and_treats_null_as_empty(spark, model):
    scored_df = score_quality(
        with_clashing_columns(make_corpus(spark, list(enumerate(EDGE_CASE_TEXTS)))),
        model,
    )
    scores = dict(collect_rows(scored_df, "doc_id", "score"))
    assert len(scores) == len(EDGE_CASE_TEXTS) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[0] == scores[1]
    assert_clashing_columns_preserved(scored_df)


def test_keeps_ties_at_quantile_cutoff(spark, model):
    docs_df = make_corpus(
        spark,
        [
            (1, make_sample_text(0)),
            *[(2, make_sample_text(1))] * 5,
            (None, make_sample_text(1)),
        ],
    )
    assert collect_row_counts(rank_quality(docs_df, model, 0.5), "doc_id", "kept") == {
        (1, False): 1,
        (2, True): 5,
        (None, True): 1,
    }
    assert rank_quality(make_corpus(spark, []), model).count() == 0


def test_preference_pairs_scale_with_labels_and_respect_max_labels(spark):
    labels_df = labels(
        spark, [(i, int(i >= 10)) for i in range(100)] * 2 + [(None, 0), (200, None)]
    )
    pairs = collect_rows(preferences_from_labels(labels_df, rivals=3))
    assert len(set(pairs)) == len(pairs) == 270 and all(
        winner >= 10 > loser for winner, loser in pairs
    )
    assert (
        len(
            {
                doc_id
                for pair in collect_rows(
                    preferences_from_labels(labels_df, max_labels=50)
                )
                for doc_id in pair
            }
        )
        == 50
    )


@pytest.mark.parametrize("known", [[], [(1, 1)], [(7, 1), (8, 0)]])
def test_scores_are_equal_without_valid_training_pairs(spark, known):
    docs_df = make_corpus(spark, [(1, "a"), (2, None)])
    untrained_model = fit_quality(
        docs_df, preferences_from_labels(labels(spark, known))
    )
    assert (
        collect_sorted_values(rank_quality(docs_df, untrained_model), "score")
        == [0.5] * 2
    )


def test_recovers_coefficients_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_coefs = np.array([2.0, -1.0, 0.0])
    feature_diffs = rng.normal(size=(20_000, 3))
    first_wins = rng.random(20_000) < 1 / (1 + np.exp(-feature_diffs @ true_coefs))
    fitted_coefs = quality._fit_logistic_regression(
        feature_diffs * np.where(first_wins, 1, -1)[:, None], np.ones(20_000), 0.01
    )
    assert fitted_coefs == pytest.approx(true_coefs, abs=0.08)
