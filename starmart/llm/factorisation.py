"""A second-order factorisation machine (Rendle, 2010) for binary classification on sparse features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starmart.llm import spans


@dataclass(frozen=True)
class SparseRows:
    """Sparse rows as flat arrays of feature indices and values. Rows must be non-empty, with no duplicate features."""

    counts: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def of_lists(cls, features: pa.ListArray, values: pa.ListArray) -> SparseRows:
        """Build sparse rows from per-row lists of feature indices and values."""
        counts = features.value_lengths().to_numpy()
        return cls(
            counts,
            features.flatten().to_numpy().astype(np.intp),
            values.flatten().to_numpy(),
        )

    def as_lists(self) -> tuple[pa.ListArray, pa.ListArray]:
        """Return per-row lists of feature indices and values; the inverse of :meth:`of_lists`."""
        offsets = spans.group_offsets(self.counts)
        features = pa.ListArray.from_arrays(offsets, self.features.astype(np.int32))
        return features, pa.ListArray.from_arrays(offsets, self.values)

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` by row, given one term per stored feature."""
        return np.add.reduceat(terms, spans.group_offsets(self.counts)[:-1])


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for AdaGrad on log loss: ``steps`` mini-batches of ``batch_rows`` rows sampled with a fixed ``seed``."""

    rank: int = 8
    steps: int = 500
    batch_rows: int = 64
    learning_rate: float = 0.1
    penalty: float = 1e-4
    seed: int = 0


# Start the squared-gradient accumulator above zero so a rare word's first, tiny gradient does not cause a full step.
_INITIAL_ADAGRAD_ACCUMULATOR = 1e-4
_INITIAL_FACTOR_SCALE = 0.01


@dataclass(frozen=True)
class FactorisationMachine:
    """A model with a weight and a latent vector per feature. Pairwise interactions are dot products of the vectors."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    """Latent factor matrix with one row per latent dimension."""

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the probability of class 1 for each row."""
        return _sigmoid(self.logits(rows)[0])

    def logits(self, rows: SparseRows) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each row's logit and per-dimension factor sums, in time linear in the number of features.

        Uses the identity that the sum of all pairwise products equals ``0.5 * (sum(x) ** 2 - sum(x ** 2))``.
        """
        logits = self.bias + rows.sums(
            self.weights.take(rows.features) * rows.values
        ).astype(np.float64)
        factor_sums = []
        for factor in self.factors:
            terms = factor.take(rows.features) * rows.values
            factor_sums.append(rows.sums(terms))
            logits += 0.5 * (factor_sums[-1] ** 2 - rows.sums(terms * terms))
        return logits, factor_sums

    @classmethod
    def fit(
        cls, examples: pa.RecordBatch, feature_count: int, config: TrainingConfig
    ) -> FactorisationMachine:
        """Train on rows of ``features``, ``values`` and a 0/1 ``label``. With no rows, the model predicts 0.5."""
        # Row 0 holds the linear weights; the remaining rows hold the latent factors.
        parameters = np.zeros((1 + config.rank, feature_count), np.float32)
        labels = examples["label"].to_numpy()
        positives = labels.sum()
        model = cls(
            float(np.log((positives + 1) / (len(labels) - positives + 1))),
            parameters[0],
            parameters[1:],
        )
        if not len(labels):
            return model
        rng = np.random.default_rng(config.seed)
        seen_features = np.unique(examples["features"].flatten().to_numpy())
        parameters[1:, seen_features] = rng.normal(
            0, _INITIAL_FACTOR_SCALE, (config.rank, len(seen_features))
        )
        accumulator = np.full_like(parameters, _INITIAL_ADAGRAD_ACCUMULATOR)
        for batch_indices in rng.integers(
            len(labels), size=(config.steps, config.batch_rows)
        ):
            rows = SparseRows.of_lists(
                examples["features"].take(batch_indices),
                examples["values"].take(batch_indices),
            )
            gradient = (
                model.gradient(rows, labels[batch_indices])
                + np.float32(config.penalty) * parameters
            )
            accumulator += gradient * gradient
            parameters -= (
                np.float32(config.learning_rate) * gradient / np.sqrt(accumulator)
            )
        return model

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean log loss: one row for the weights, then one per latent dimension."""
        logits, factor_sums = self.logits(rows)
        row_indices = spans.group_indices(rows.counts)
        errors = ((_sigmoid(logits) - labels) / len(labels))[row_indices] * rows.values

        def sum_by_feature(terms: np.ndarray) -> np.ndarray:
            return np.bincount(rows.features, terms, len(self.weights)).astype(
                np.float32
            )

        all_pairs_grad = np.array(
            [sum_by_feature(errors * total[row_indices]) for total in factor_sums]
        ).reshape(self.factors.shape)
        return np.vstack(
            [
                sum_by_feature(errors),
                all_pairs_grad - self.factors * sum_by_feature(errors * rows.values),
            ]
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
