"""A second-order factorization machine for binary features and labels (Rendle, 2010)."""

from dataclasses import dataclass

import numpy as np

_MINIBATCH_SIZE = 2048
_LEARNING_RATE = 0.2
_ADAM_BETAS = 0.9, 0.99


@dataclass(frozen=True)
class FactorizationMachine:
    """A fitted model. The logit sums a bias, the active features' weights and their pairwise factor dot products."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(
        self, row_indices: np.ndarray, feature_indices: np.ndarray, num_rows: int
    ) -> np.ndarray:
        """Predict the probability of label 1 for ``num_rows`` rows, given as distinct (row, feature) index pairs."""
        linear_terms = self.weights - 0.5 * (self.factors**2).sum(axis=1)
        logits = self.bias + np.bincount(
            row_indices, linear_terms[feature_indices], num_rows
        )
        for factor in self.factors.T:
            logits += (
                0.5 * np.bincount(row_indices, factor[feature_indices], num_rows) ** 2
            )
        return _logistic(logits)


def fit_factorization_machine(
    feature_sets: list[np.ndarray],
    total_counts: np.ndarray,
    positive_counts: np.ndarray,
    l1_penalties: np.ndarray,
    l2_penalty: float,
    rank: int,
    num_steps: int,
) -> FactorizationMachine:
    """Minimise the logistic loss using Adam, with L1 regularisation on the weights and L2 on the factors.

    Args:
        feature_sets: Distinct training rows, each an array of active feature indices.
        total_counts: Number of occurrences of each row.
        positive_counts: Number of occurrences of each row with label 1.
        l1_penalties: L1 regularisation strength for each feature.
    """
    rng = np.random.default_rng(0)
    num_features = len(l1_penalties)
    parameters = rng.normal(0, 0.02, (num_features + 1, rank + 1)).astype(np.float32)
    parameters[:, 0] = 0
    parameters[-1, 0] = np.log(
        (positive_counts.sum() + 0.5) / ((total_counts - positive_counts).sum() + 1.5)
    )
    weights = parameters[:-1, 0]
    factors = parameters[:-1, 1:]
    first_moment, second_moment, gradient = np.zeros(
        (3, *parameters.shape), dtype=np.float32
    )
    lengths = np.array([len(feature_set) for feature_set in feature_sets])
    for step in range(1, num_steps + 1 if num_features else 0):
        batch, sample_weights = _sample_minibatch(total_counts, rng)
        row_indices = np.repeat(np.arange(len(batch)), lengths[batch])
        feature_indices = np.concatenate(
            [feature_sets[row] for row in batch], dtype=np.intp
        )
        factor_sums = _scatter_add(factors, feature_indices, row_indices, len(batch))
        linear_terms = np.bincount(
            row_indices,
            (weights - 0.5 * (factors**2).sum(axis=1))[feature_indices],
            len(batch),
        )
        logits = parameters[-1, 0] + linear_terms + 0.5 * (factor_sums**2).sum(axis=1)
        errors = (
            sample_weights
            * (total_counts[batch] * _logistic(logits) - positive_counts[batch])
        ).astype(np.float32)
        weight_grad = np.bincount(feature_indices, errors[row_indices], num_features)
        factor_grad = _scatter_add(
            errors[:, None] * factor_sums, row_indices, feature_indices, num_features
        )
        gradient[-1, 0] = errors.sum()
        gradient[:-1, 0] = weight_grad + l1_penalties * np.sign(weights)
        gradient[:-1, 1:] = (
            factor_grad + (2 * l2_penalty - weight_grad[:, None]) * factors
        )
        first_moment += (1 - _ADAM_BETAS[0]) * (gradient - first_moment)
        second_moment += (1 - _ADAM_BETAS[1]) * (gradient**2 - second_moment)
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / num_steps)
            * np.sqrt(1 - _ADAM_BETAS[1] ** step)
            / (1 - _ADAM_BETAS[0] ** step)
        )
        update = step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
        update[:, 1:] /= max(rank, 1)
        parameters -= update
    return FactorizationMachine(
        float(parameters[-1, 0]), weights.astype(float), factors.astype(float)
    )


def _scatter_add(
    values: np.ndarray, sources: np.ndarray, targets: np.ndarray, num_rows: int
) -> np.ndarray:
    """Accumulate each ``values[sources[i]]`` into row ``targets[i]`` of the result."""
    sums = np.zeros((values.shape[1], num_rows))
    for total, column in zip(sums, values.T.astype(float, order="C")):
        total += np.bincount(targets, column[sources], num_rows)
    return sums.T


def _sample_minibatch(
    total_counts: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample row indices, favouring frequent rows, with inverse-probability weights that keep sums unbiased."""
    inclusion_probs = np.minimum(
        1,
        _MINIBATCH_SIZE
        * np.maximum(total_counts / total_counts.sum(), 1 / len(total_counts)),
    )
    batch = (rng.random(len(total_counts)) < inclusion_probs).nonzero()[0]
    return batch, 1 / inclusion_probs[batch]


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
