"""Resample a corpus to target domain weights when documents have soft domain memberships.

Document i has t_i tokens, a posterior p_i over the domains and a sampling rate r_i, its expected number of
copies. The rates minimise the squared distance between the expected totals, sum r_i t_i p_i, and the targets,
subject to 0 <= r_i <= max_rate. Projected gradient descent starts from uniform rates. Each step aggregates the
totals once, then updates every rate by p_i times the residual and clips it.

The squared error is weighted by the inverse of the Gram matrix sum t_i p_i p_i'. This makes a unit step size safe
however much the domains overlap or differ in size. A rate can be recomputed from its posterior and the steps, so
only the steps are stored and no table of rates has to be joined to the corpus.
"""

import json
import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    expr,
    floor,
    from_json,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
    zip_with,
)

from tallylake.llm import arrays
from tallylake.llm.domain_classifier import fit_domains, with_memberships
from tallylake.scratch import working_tables

logger = logging.getLogger(__name__)

# Ridge term, as a fraction of total tokens. Keeps the weights finite if two domains are indistinguishable.
_RIDGE = 1e-6
# Log a warning when a domain misses its target by more than this fraction of the mix.
_DEVIATION_WARNING_THRESHOLD = 1e-3


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the target (``wanted``) and ``expected`` token counts per domain."""

    first_rate: float
    max_rate: float
    wanted: tuple[float, ...]
    expected: tuple[float, ...]
    steps: tuple[tuple[float, ...], ...] = ()

    def rate(self, membership: Column) -> Column:
        """Compute a document's sampling rate by replaying the gradient descent steps."""

        def apply_step(rate: Column, step: Column) -> Column:
            updated_rate = aggregate(
                zip_with(membership, step, lambda p, s: p * s),
                rate,
                lambda acc, x: acc + x,
            )
            return least(greatest(updated_rate, lit(0.0)), lit(self.max_rate))

        steps = from_json(lit(json.dumps(self.steps)), "array<array<double>>")
        return aggregate(steps, lit(self.first_rate), apply_step)


def with_mixing_rates(
    docs: DataFrame,
    labelled: DataFrame,
    weights: Mapping[str, float],
    epochs: float = 1.0,
    max_rate: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Add ``n_tokens``, ``membership`` (by domain), ``rate`` and ``copies`` to every row of (doc_id, text).

    The classifier is trained on ``labelled`` (text, domain). The mix targets ``epochs`` times the corpus's token
    count, split according to ``weights``. Labelled domains missing from ``weights`` get weight 0, and the weight
    of a domain with no labelled words is redistributed. ``max_rate`` may be infinite. Targets made infeasible by
    ``max_rate`` or domain overlap are approximated, and a warning logs their target and expected token counts.

    ``copies`` is the rate after unbiased stochastic rounding, driven by a hash of id, text and ``seed``. Duplicate
    rows are each counted and get the same result. Texts that are null or have no words get rate 0. If all domain
    weights are zero, all other texts get the same rate.
    """
    if min(weights.values(), default=0) < 0 or epochs < 0 or max_rate <= 0:
        raise ValueError(
            "Weights and epochs cannot be negative, and max_rate is positive."
        )
    model = fit_domains(labelled)
    classified = with_memberships(docs, model)
    mixture = fit_rates(
        classified,
        [weights.get(domain, 0) for domain in model.domains],
        epochs,
        max_rate,
    )
    _log_target_deviations(model.domains, mixture)
    uniform_draw = pmod(xxhash64("doc_id", "text", lit(seed)), lit(1 << 32)) / (1 << 32)
    return classified.withColumn(
        "rate",
        when(col("n_tokens") > 0, mixture.rate(col("membership"))).otherwise(0.0),
    ).withColumns(
        {
            "membership": map_from_arrays(
                lit(list(model.domains)).cast("array<string>"), "membership"
            ),
            "copies": floor(col("rate") + uniform_draw).cast("int"),
        }
    )


def resample_corpus(docs_with_rates: DataFrame) -> DataFrame:
    """Repeat each row from ``with_mixing_rates`` ``copies`` times, adding a zero-based ``copy`` index."""
    return docs_with_rates.where("copies > 0").withColumn(
        "copy", explode(sequence(lit(0), col("copies") - 1))
    )


def fit_rates(
    classified: DataFrame,
    weights: list[float],
    epochs: float = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    max_steps: int = 100,
) -> Mixture:
    """Fit sampling rates to rows of (n_tokens, membership), given one weight per element of the membership vector.

    Gradient descent converges once the totals are within ``tolerance`` of the targets or a step changes them by
    less than that, both measured as a fraction of total tokens.
    """
    zeros = (0.0,) * len(weights)
    mixture = Mixture(float(min(epochs, max_rate)), float(max_rate), zeros, zeros)
    with working_tables(classified.sparkSession) as store:
        tokens_by_membership = store(
            classified.groupBy("membership").agg(F.sum("n_tokens").alias("tokens"))
        )
        total_tokens = tokens_by_membership.agg(F.sum("tokens")).first()[0]
        if not total_tokens or not sum(weights):
            return mixture
        targets = epochs * total_tokens * np.array(weights) / sum(weights)
        gram = _gram_matrix(
            tokens_by_membership, len(weights)
        ) + _RIDGE * total_tokens * np.eye(len(weights))
        mixture = replace(mixture, wanted=tuple(targets.tolist()))
        while True:
            previous, expected = np.array(mixture.expected), _expected_tokens(
                tokens_by_membership, mixture
            )
            mixture = replace(mixture, expected=tuple(expected.tolist()))
            distance = min(
                np.abs(expected - targets).max(), np.abs(expected - previous).max()
            )
            if distance <= tolerance * total_tokens or len(mixture.steps) == max_steps:
                return mixture
            # Round so that the rates do not depend on the order in which partial sums are added.
            step = np.linalg.solve(gram, targets - expected).round(8)
            mixture = replace(mixture, steps=(*mixture.steps, tuple(step.tolist())))


def _log_target_deviations(domains: Sequence[str], mixture: Mixture) -> None:
    for domain, target, expected in zip(domains, mixture.wanted, mixture.expected):
        if abs(expected - target) > _DEVIATION_WARNING_THRESHOLD * sum(mixture.wanted):
            logger.warning(
                "Missed target for %s: %.0f tokens wanted, %.0f expected",
                domain,
                target,
                expected,
            )


def _expected_tokens(tokens_by_membership: DataFrame, mixture: Mixture) -> np.ndarray:
    weighted = tokens_by_membership.withColumn(
        "tokens", col("tokens") * mixture.rate(col("membership"))
    )
    domain_shares = weighted.select(
        "tokens", posexplode("membership").alias("domain", "share")
    )
    return np.array(
        [
            row[1]
            for row in sorted(
                domain_shares.groupBy("domain")
                .agg(expr("sum(tokens * share)"))
                .collect()
            )
        ]
    )


def _gram_matrix(tokens_by_membership: DataFrame, n_domains: int) -> np.ndarray:
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((n_domains, n_domains))
        for batch in batches:
            memberships = arrays.flatten_to_numpy(batch["membership"]).reshape(
                -1, n_domains
            )
            gram += memberships.T * batch["tokens"].to_numpy() @ memberships
        yield pa.record_batch({"entry": np.arange(gram.size), "value": gram.ravel()})

    entries = (
        tokens_by_membership.mapInArrow(
            compute_partial_sums, "entry long, value double"
        )
        .groupBy("entry")
        .sum("value")
        .collect()
    )
    return np.array([row[1] for row in sorted(entries)]).reshape(n_domains, n_domains)
