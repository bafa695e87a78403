"""Document quality scoring from pairwise preferences, using the Bradley-Terry model.

A text's strength is linear in its features, and the log odds that one text is preferred to another are the
difference of their strengths. Fitting is therefore logistic regression on feature differences. Training uses a
bounded sample of pairs, while scoring and the quantile threshold for filtering the corpus cover every
document.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from tallylake.llm import arrays, documents
from tallylake.llm.quality_features import extract_text_features
from tallylake.scratch import materialise

# Features are clipped to this many standard deviations from the training mean.
_MAX_Z_SCORE = 8.0
# Strengths are clipped to this range and rounded to this precision, which caps their histogram at 200,001 rows.
_MAX_STRENGTH, _DIGITS = 100.0, 3


@dataclass(frozen=True)
class QualityModel:
    """Weights on standardised features, and the ``slope`` and ``shift`` that convert a strength to log odds."""

    means: np.ndarray
    scales: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def standardised(self, features: np.ndarray) -> np.ndarray:
        return np.clip(
            (features - self.means) / self.scales, -_MAX_Z_SCORE, _MAX_Z_SCORE
        )

    def strengths(self, features: np.ndarray) -> np.ndarray:
        return np.clip(
            self.standardised(features) @ self.weights, -_MAX_STRENGTH, _MAX_STRENGTH
        ).round(_DIGITS)


def preferences_from_labels(
    labels: DataFrame, max_labels: int = 40_000, rivals: int = 4
) -> DataFrame:
    """Build (winner_id, loser_id) pairs from (doc_id, quality), preferring documents labelled 1 to those labelled 0.

    At most ``max_labels`` labels are sampled by a hash of the id. Each majority-class document is paired
    round-robin with ``rivals`` minority-class documents, so the pair count grows linearly rather than
    quadratically. Labels are deduplicated, and nulls and other values are ignored.
    """
    valid_labels = (
        labels.where("doc_id is not null and quality in (0, 1)")
        .selectExpr("bigint(doc_id)", "quality")
        .distinct()
    )
    sample = (
        valid_labels.orderBy(xxhash64("doc_id"), "doc_id", "quality")
        .limit(max_labels)
        .toArrow()
    )
    ids = sample["doc_id"].to_numpy()
    is_positive = sample["quality"].to_numpy() == 1
    winners = ids[is_positive]
    losers = ids[~is_positive]
    n_majority, n_minority = sorted([len(winners), len(losers)], reverse=True)
    round_idx, majority_idx = np.divmod(
        np.arange(n_majority * min(rivals, n_minority)), max(n_majority, 1)
    )
    minority_idx = (majority_idx + round_idx) % max(n_minority, 1)
    winner_idx, loser_idx = (
        (majority_idx, minority_idx)
        if len(winners) == n_majority
        else (minority_idx, majority_idx)
    )
    return labels.sparkSession.createDataFrame(
        pa.table({"winner_id": winners[winner_idx], "loser_id": losers[loser_idx]})
    )


def fit_quality(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 160_000,
    ridge: float = 0.003,
) -> QualityModel:
    """Fit a model on (doc_id, text) and at most ``max_pairs`` (winner_id, loser_id) pairs, sampled by hash.

    Pairs with an unknown or null id are skipped. If an id has several different texts, one is chosen by hash.
    With no valid pairs, all texts have equal strength and score 0.5. ``ridge`` is the L2 penalty per pair.
    """
    id_cols = ("winner_id", "loser_id")
    valid_pairs = preferences.select(
        *(col(id_col).cast("long") for id_col in id_cols)
    ).where("winner_id != loser_id")
    pairs = valid_pairs.orderBy(xxhash64(*id_cols), *id_cols).limit(max_pairs).toArrow()
    winners, losers = (pairs[id_col].to_numpy() for id_col in id_cols)
    ids, features = _features_by_id(docs, np.union1d(winners, losers))
    has_features = np.isin(winners, ids) & np.isin(losers, ids)
    if not has_features.any():
        n_features = extract_text_features(pa.array([""])).shape[1]
        return QualityModel(
            np.zeros(n_features), np.ones(n_features), np.zeros(n_features)
        )

    winners, losers = np.searchsorted(ids, winners[has_features]), np.searchsorted(
        ids, losers[has_features]
    )
    means = features.mean(axis=0)
    scales = features.std(axis=0) + 0.01
    z_scores = QualityModel(means, scales, np.zeros_like(means)).standardised(features)
    differences = z_scores[winners] - z_scores[losers]
    weights = _fit_logistic_regression(
        differences, np.ones(len(differences)), ridge * len(differences)
    )

    # Pairwise differences do not determine an intercept, so calibrate the scores to each text's win rate.
    wins, losses = (
        np.bincount(indices, minlength=len(ids)) for indices in (winners, losers)
    )
    was_compared = wins + losses > 0
    strengths = QualityModel(means, scales, weights).strengths(features[was_compared])
    win_rates = wins[was_compared] / (wins + losses)[was_compared]
    slope, intercept = _fit_logistic_regression(
        np.c_[strengths, np.ones(len(strengths))], win_rates, penalty=0.1
    )
    return QualityModel(
        means, scales, weights, max(float(slope), 0.0), float(intercept)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``strength`` and a ``score`` from 0 to 1, computed on the full ``text``. Null texts are scored as empty."""

    def predict(texts: pa.Array) -> dict:
        strengths = model.strengths(extract_text_features(texts))
        return {
            "strength": strengths,
            "score": _sigmoid(model.slope * strengths + model.shift),
        }

    score_udf = documents.make_text_udf(predict, "strength double, score double")
    return documents.with_struct_fields(docs, score_udf(col("text").cast("string")))


def rank_quality(
    docs: DataFrame, model: QualityModel, drop_fraction: float = 0.1
) -> DataFrame:
    """Return doc_id, ``strength``, ``score`` and ``kept`` for each input row.

    The threshold is the exact ``drop_fraction`` quantile of all strengths. Ties at the threshold are kept, so at
    most that fraction is rejected. Duplicate rows are each counted.
    """
    if not 0 <= drop_fraction < 1:
        raise ValueError("The share to drop is at least 0 and below 1.")
    scores = materialise(
        score_quality(docs.select("doc_id", "text"), model).drop("text")
    )
    histogram = scores.groupBy("strength").count().toArrow().sort_by("strength")
    cum_counts = np.cumsum(histogram["count"].to_numpy())
    threshold = (
        histogram["strength"][
            np.searchsorted(cum_counts, drop_fraction * cum_counts[-1], "right")
        ].as_py()
        if len(cum_counts)
        else 0.0
    )
    return scores.withColumn("kept", col("strength") >= threshold)


def _features_by_id(docs: DataFrame, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted ids found in ``docs`` and their features. The pair sample bounds the number of ids."""
    requested_ids = broadcast(
        docs.sparkSession.createDataFrame(pa.table({"doc_id": ids}))
    )
    features_udf = documents.make_text_udf(
        lambda texts: {
            "features": arrays.matrix_to_list_array(
                extract_text_features(texts).astype(np.float32)
            )
        },
        "features array<float>",
    )
    texts = documents.select_keyed_texts(docs).join(
        requested_ids, "doc_id", "left_semi"
    )
    rows = (
        documents.with_struct_fields(texts, features_udf("text")).drop("text").toArrow()
    )
    rows = rows.sort_by([(name, "ascending") for name in documents.KEY])
    found_ids, first_indices = np.unique(rows["doc_id"].to_numpy(), return_index=True)
    return found_ids, arrays.flatten_to_numpy(
        rows["features"].take(first_indices)
    ).astype(float).reshape(len(found_ids), -1 if len(found_ids) else 0)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise the L2-regularised logistic loss with Newton's method, halving any step that would increase it."""

    def compute_loss(weights: np.ndarray) -> float:
        margins = features @ weights
        return (
            np.logaddexp(0, margins) - targets * margins
        ).sum() + penalty / 2 * weights @ weights

    weights = np.zeros(features.shape[1])
    for _ in range(100):
        probabilities = _sigmoid(features @ weights)
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (probabilities - targets) + penalty * weights
        )
        if np.abs(step).max() < 1e-6:
            break
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights
