"""A naive Bayes classifier over hashed word features that assigns soft domain memberships to each text."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallylake.llm import arrays, documents

# With at most MAX_DOMAINS domains, the broadcast model is no larger than 32 MB.
NUM_FEATURES = 1 << 16
MAX_DOMAINS = 128

# Memberships are rounded so that documents with equal memberships can be grouped and counted.
_DIGITS = 3


@dataclass(frozen=True)
class DomainModel:
    """Fitted naive Bayes parameters. ``log_likelihoods`` has one row per domain and one column per word feature."""

    domains: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray


def fit_domains(labelled: DataFrame) -> DomainModel:
    """Fit a model on the word counts of (text, domain) rows, skipping null domains and domains with no words."""
    training_df = labelled.select(
        col("text").cast("string"), col("domain").cast("string")
    ).dropna(subset="domain")
    if training_df.select("domain").distinct().count() > MAX_DOMAINS:
        raise ValueError(f"A model has at most {MAX_DOMAINS} domains.")
    partial_counts = training_df.mapInArrow(
        _count_words_by_domain, "domain string, feature long, n long"
    )
    totals = (
        partial_counts.groupBy("domain", "feature").agg(F.sum("n").alias("n")).toArrow()
    )
    domains = sorted(totals["domain"].unique().to_pylist())
    counts = np.zeros((len(domains), NUM_FEATURES))
    counts[
        pc.index_in(totals["domain"], pa.array(domains, pa.string())), totals["feature"]
    ] = totals["n"]
    n_words = counts.sum(axis=1, keepdims=True)
    # Smooth every domain towards the uniform distribution, so unseen words favour no domain regardless of its size.
    likelihoods = 0.9 * counts / n_words + 0.1 / NUM_FEATURES
    return DomainModel(
        tuple(domains),
        np.log(n_words.ravel() / n_words.sum()),
        np.log(likelihoods).astype(np.float32),
    )


def with_memberships(
    docs: DataFrame, model: DomainModel, evidence_words: int = 16
) -> DataFrame:
    """Add ``n_tokens`` (the word count of ``text``) and ``membership`` (its posterior over the model's domains).

    All words are scored, but because they are not independent, their mean log-likelihood is weighted as at most
    ``evidence_words`` words. This keeps the posterior of mixed-domain text from collapsing onto one domain.
    Text that is null or has no words gets the priors.
    """
    likelihoods = docs.sparkSession.sparkContext.broadcast(model.log_likelihoods)
    priors = model.log_priors

    def predict(texts: pa.Array) -> dict:
        words = arrays.TokenizedTexts(pc.ascii_lower(texts))
        features = _hash_features(words)
        weights = np.minimum(evidence_words / np.maximum(words.counts, 1), 1)
        scores = np.tile(priors, (len(texts), 1))
        for domain_index, row in enumerate(likelihoods.value):
            scores[:, domain_index] += weights * np.bincount(
                words.owners, row[features], len(texts)
            )
        posteriors = np.exp(scores - np.logaddexp.reduce(scores, axis=1, keepdims=True))
        return {
            "n_tokens": words.counts,
            "membership": arrays.matrix_to_list_array(posteriors.round(_DIGITS)),
        }

    classify = documents.make_text_udf(
        predict, "n_tokens long, membership array<double>"
    )
    return documents.with_struct_fields(docs, classify(col("text").cast("string")))


def _hash_features(words: arrays.TokenizedTexts) -> np.ndarray:
    return (words.hashes() % np.uint64(NUM_FEATURES)).astype(np.int64)


def _count_words_by_domain(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(NUM_FEATURES, np.int64))
    for chunk in arrays.iter_chunks(batches):
        words = arrays.TokenizedTexts(pc.ascii_lower(chunk["text"]))
        labels = chunk["domain"].dictionary_encode()
        features = _hash_features(words)
        word_labels = labels.indices.to_numpy()[words.owners]
        for index, domain in enumerate(labels.dictionary.to_pylist()):
            totals[domain] += np.bincount(
                features[word_labels == index], minlength=NUM_FEATURES
            )
    for domain, counts in totals.items():
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "domain": pa.repeat(domain, len(nonzero)),
                "feature": nonzero,
                "n": counts[nonzero],
            }
        )
