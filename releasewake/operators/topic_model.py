"""Latent Dirichlet allocation by batch variational inference (Blei, Ng and Jordan, 2003).

Each pass reads every document once, unlike Spark's online optimizer, which samples them. Terms are
hashed into a fixed number of features, so the model size does not depend on the vocabulary.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_FEATURES = 2**18
N_PASSES = 12

_DOCUMENT_ITERATIONS = 20
_DOCUMENT_BATCH_SIZE = 256


def hash_term(term: Column | str) -> Column:
    """Hash a term to its feature index."""
    return F.pmod(F.hash(term), F.lit(N_FEATURES))


@dataclass(frozen=True)
class TopicModel:
    """An LDA model: sorted observed ``features`` and expected counts (``uses``), a row per topic."""

    features: np.ndarray
    uses: np.ndarray

    @property
    def n_topics(self) -> int:
        """The number of topics."""
        return len(self.uses)

    def mixture(self, words: Column | str) -> Column:
        """Infer the topic distribution of a document from the training corpus."""

        def infer_distribution(documents: pa.Array) -> pa.Array:
            weights = np.hstack([weights for weights, _, _ in self._infer(documents)])
            return _normalize_columns(weights)

        return F.arrow_udf(infer_distribution, "array<double>")(words)

    def topic_shares(self, feature: Column) -> Column:
        """Return each topic's share of the expected count of a feature seen in training."""

        def compute_shares(features: pa.Array) -> pa.Array:
            return _normalize_columns(
                self.uses[:, np.searchsorted(self.features, features)]
            )

        return F.arrow_udf(compute_shares, "array<double>")(feature)

    def _infer(
        self, documents: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield, per batch, document-topic weights and each word's column index and topic counts."""
        prior = 1 / self.n_topics
        smoothed_counts = self.uses + prior
        topic_totals = smoothed_counts.sum(axis=1, keepdims=True) + prior
        term_weights = _exp_digamma(smoothed_counts) / _exp_digamma(topic_totals)
        for start in range(0, len(documents), _DOCUMENT_BATCH_SIZE):
            batch = documents[start : start + _DOCUMENT_BATCH_SIZE]
            lengths = batch.value_lengths().fill_null(0).to_numpy()
            features, counts = (field.to_numpy() for field in batch.flatten().flatten())
            columns = np.searchsorted(self.features, features)
            has_words = lengths > 0
            likelihood = term_weights[:, columns]
            offsets = (np.cumsum(lengths) - lengths)[has_words]
            weights = np.full((self.n_topics, len(batch)), prior)
            for _ in range(_DOCUMENT_ITERATIONS):
                assignments = likelihood * np.repeat(
                    _exp_digamma(weights), lengths, axis=1
                )
                assignments *= counts / assignments.sum(axis=0)
                weights[:, has_words] = prior + np.add.reduceat(
                    assignments, offsets, axis=1
                )
            yield weights, columns, assignments

    def _count_uses(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros_like(self.uses)
        for batch in batches:
            for _, columns, assignments in self._infer(batch["words"]):
                for topic_counts, topic_assignments in zip(counts, assignments):
                    np.add.at(topic_counts, columns, topic_assignments)
        columns = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            [columns, *counts[:, columns]],
            ["column", *_topic_column_names(self.n_topics)],
        )


def fit_topics(
    documents: DataFrame, n_topics: int, n_passes: int = N_PASSES, seed: int = 0
) -> TopicModel:
    """Fit an LDA model to ``words``: arrays of ``(feature, count)``, null for empty documents."""
    corpus = documents.select("words")
    topic_columns = _topic_column_names(n_topics)
    distinct_features = corpus.select(F.explode("words.feature")).distinct()
    features = np.sort(distinct_features.toArrow().column(0).to_numpy())
    initial_counts = np.random.default_rng(seed).gamma(
        4, 1 / 4, (n_topics, len(features))
    )
    model = TopicModel(features, initial_counts)
    schema = ", ".join(["column bigint", *(f"{name} double" for name in topic_columns)])
    for _ in range(n_passes if len(features) else 0):
        totals = (
            corpus.mapInArrow(model._count_uses, schema)
            .groupBy("column")
            .sum(*topic_columns)
        )
        _, *counts = totals.toArrow().sort_by("column").columns
        model = TopicModel(
            features, np.stack([topic_counts.to_numpy() for topic_counts in counts])
        )
    return model


def _topic_column_names(n_topics: int) -> list[str]:
    return [f"topic_{index}" for index in range(n_topics)]


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(x)) to about five digits with the recurrence and asymptotic series."""
    shifted = x + 3.5
    return (shifted + 1 / (24 * shifted)) * np.exp(
        -sum(1 / (x + step) for step in range(4))
    )


def _normalize_columns(weights: np.ndarray) -> pa.Array:
    normalized = (weights / weights.sum(axis=0)).T.ravel()
    return pa.FixedSizeListArray.from_arrays(normalized, len(weights)).cast(
        pa.list_(pa.float64())
    )
