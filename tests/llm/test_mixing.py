"""Tests for mixing rates against their targets and a NumPy reference implementation of the same projected descent."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallylake.llm.mixing import fit_rates, resample_corpus, with_mixing_rates
from tallylake.llm.queries import compute_language_sampling_rates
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


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (make_synthetic_text(domain, i, 80), domain)
        for domain in ("de", "en", "fr")
        for i in range(30)
    ]
    return create_df(
        spark, "text string, domain string", [*rows, (None, "es"), ("words", None)]
    )


def fit_and_collect_rates(
    spark,
    token_counts: np.ndarray,
    memberships: np.ndarray,
    weights: list[float],
    **options: float,
):
    rows = zip(range(len(token_counts)), token_counts.tolist(), memberships.tolist())
    classified_df = create_df(
        spark, "id long, n_tokens long, membership array<double>", rows
    )
    mixture = fit_rates(classified_df, weights, **options)
    return (
        mixture,
        np.array(
            collect_rows(
                classified_df.orderBy("id").select(mixture.rate(col("membership")))
            )
        ).ravel(),
    )


def test_soft_memberships_meet_targets_with_clipped_rates(spark):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(1, 500, 400)
    memberships = rng.dirichlet([1.5, 0.5, 0.3], 400)
    mixture, rates = fit_and_collect_rates(
        spark, token_counts, memberships, [1, 1, 1], epochs=0.6, tolerance=1e-5
    )
    assert rates.min() == 0 and rates.max() <= 4
    assert (rates * token_counts) @ memberships == pytest.approx(
        [0.2 * token_counts.sum()] * 3, rel=1e-3
    )

    expected_rates = np.full(400, 0.6)
    gram = memberships.T * token_counts @ memberships
    for _ in mixture.steps:
        residual = (
            0.2 * token_counts.sum() - (expected_rates * token_counts) @ memberships
        )
        expected_rates = np.clip(
            expected_rates + memberships @ np.linalg.solve(gram, residual), 0, 4
        )
    assert rates == pytest.approx(expected_rates, abs=1e-3)


def test_caps_rate_for_infeasible_target_and_meets_other_targets(spark):
    mixture, rates = fit_and_collect_rates(
        spark, np.array([990, 10]), np.eye(2), [1, 1]
    )
    assert rates == pytest.approx([500 / 990, 4], rel=1e-3)
    assert (mixture.wanted, mixture.expected) == (
        (500, 500),
        pytest.approx((500, 40), rel=1e-3),
    )


def test_upsamples_rare_language_to_target_weight(spark, caplog):
    languages = ["en"] * 490 + ["de"] * 10
    rows = [
        (i, make_synthetic_text(lang, i, 80), lang) for i, lang in enumerate(languages)
    ]
    resampled_df = resample_corpus(
        compute_language_sampling_rates(
            create_df(spark, "doc_id long, text string, lang string", rows)
        )
    )
    sampled_languages = collect_sorted_values(resampled_df, "lang")
    assert sampled_languages.count("de") / len(sampled_languages) == pytest.approx(
        15 / 70, abs=0.015
    )
    assert "Missed target" not in caplog.text


def test_logs_target_missed_due_to_max_rate(spark, labelled, caplog):
    docs_df = make_corpus(
        spark,
        [
            (1, make_synthetic_text("en", "much", 950)),
            (2, make_synthetic_text("de", "little", 50)),
        ],
    )
    with_mixing_rates(docs_df, labelled, {"en": 1, "de": 1}, max_rate=4)
    assert caplog.messages == ["Missed target for de: 500 tokens wanted, 200 expected"]


def test_resampled_unseen_texts_match_target_weights(spark, labelled):
    domains = ["en"] * 7 + ["de"] * 2 + ["fr"]
    docs_df = make_corpus(
        spark, [(i, make_synthetic_text(domains[i % 10], -i, 30)) for i in range(3_000)]
    )
    resampled_df = resample_corpus(
        with_mixing_rates(docs_df, labelled, {"en": 1, "de": 2, "fr": 1, "es": 5})
    )
    sampled_domains = [
        domains[doc_id % 10] for doc_id in collect_sorted_values(resampled_df, "doc_id")
    ]
    assert [
        sampled_domains.count(domain) for domain in ("en", "de", "fr")
    ] == pytest.approx([750, 1_500, 750], rel=0.07)
    assert set(collect_row_counts(resampled_df, "doc_id", "copy").values()) == {1}


def test_handles_edge_case_and_duplicate_rows(spark, labelled):
    long_text = f"{make_synthetic_text('en', 'start', 100_000)} {make_synthetic_text('de', 'rest', 400_000)}"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        *[(None, make_synthetic_text("en", "twice", 50))] * 2,
    ]
    rates_df = with_mixing_rates(
        with_clashing_columns(make_corpus(spark, rows)), labelled, {"en": 1, "de": 1}
    )
    assert collect_row_counts(
        rates_df.where("doc_id < 3"), "n_tokens", "rate", "copies"
    ) == {(0, 0.0, 0): 3}
    assert collect_row_counts(rates_df.where("doc_id is null"), "rate", "copies") == {
        (4.0, 4): 2
    }
    assert collect_rows(rates_df.where("doc_id = 20"), "n_tokens", "membership.de") == [
        (500_000, 1.0)
    ]
    assert collect_sorted_values(rates_df.where("doc_id = 5"), "membership.de") == [
        0.333
    ]
    assert_clashing_columns_preserved(rates_df)


def test_handles_empty_inputs_and_no_weighted_domains(spark, labelled):
    assert with_mixing_rates(make_corpus(spark, []), labelled, {"en": 1}).count() == 0
    for train_df, weights in (
        (labelled.limit(0), {"en": 1}),
        (labelled, {}),
        (labelled, {"en": 0}),
    ):
        assert collect_rows(
            with_mixing_rates(make_corpus(spark, [(1, "a")]), train_df, weights),
            "rate",
            "copies",
        ) == [(1.0, 1)]


def test_excludes_domain_without_weight(spark, labelled):
    docs_df = make_corpus(
        spark,
        [
            (1, make_synthetic_text("en", "kept", 50)),
            (2, make_synthetic_text("fr", "dropped", 50)),
        ],
    )
    assert collect_sorted_values(
        resample_corpus(with_mixing_rates(docs_df, labelled, {"en": 1})), "doc_id"
    ) == [1, 1]
