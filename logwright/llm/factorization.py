"""A second-order factorization machine for sparse binary features (Rendle, 2010)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from logwright.llm.arrays import (
    list_sums,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
)

_BATCH_SIZE = 256
_INITIAL_SPREAD = 0.05
_INIT_SCALE = -0.01
_VALIDATION_FOLDS = 5
_MOMENTUM, _MEMORY = 0.9, 0.99


def logistic(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0.0, -margins))


@dataclass(frozen=True)
class Examples:
    """Flattened `features` delimited by `offsets`, with 0/1 `labels` and sample weights in `importance`."""

    features: np.ndarray
    offsets: np.ndarray
    labels: np.ndarray
    importance: np.ndarray

    def __len__(self) -> int:
        return len(self.labels)

    def take(self, rows: np.ndarray) -> "Examples":
        """Return the examples at the given row indices."""
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        features = self.features[ranges(self.offsets[rows], lengths)]
        return Examples(
            features,
            lengths_to_offsets(lengths),
            self.labels[rows],
            self.importance[rows],
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters: factor rank, number of steps, learning rates and L1 penalties.

    The gradient vanishes for factors near 0. Interactions between individually uninformative features are therefore
    learned only if the factor penalty is disabled for the first `exploration` fraction of the steps, at the cost of
    more overfitting.
    """

    rank: int = 8
    steps: int = 400
    learning_rate: float = 0.3
    factor_learning_rate: float = 0.08
    weight_penalty: float = 0.03
    factor_penalty: float = 0.02
    exploration: float = 0.0
    seed: int = 1


CAUTIOUS = TrainingConfig()
EXPLORING = TrainingConfig(factor_learning_rate=0.3, exploration=0.4)


class _Adam:
    """Adam optimizer that tracks the gradient moments of one parameter (Kingma and Ba, 2015)."""

    def __init__(self):
        self._mean = self._square = 0.0
        self._steps = 0

    def step(
        self, params: np.ndarray, gradient: np.ndarray, lr: float, penalty: float
    ) -> None:
        """Apply an Adam update in place, followed by soft thresholding for the L1 penalty."""
        self._steps += 1
        self._mean = _MOMENTUM * self._mean + (1 - _MOMENTUM) * gradient
        self._square = _MEMORY * self._square + (1 - _MEMORY) * gradient**2
        step_size = lr / (
            np.sqrt(self._square / (1 - _MEMORY**self._steps)) + penalty + 1e-8
        )
        params -= step_size * self._mean / (1 - _MOMENTUM**self._steps)
        params -= np.clip(params, -step_size * penalty, step_size * penalty)


@dataclass(frozen=True)
class FactorizationMachine:
    """Models log odds as `bias` plus the active features' `weights` and the pairwise dot products of their `factors`."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log odds of each example."""
        return self._forward(features, offsets)[0].astype(np.float64)

    def _forward(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the margin and factor sum of each example.

        Pairwise interactions are computed in linear time as 0.5 * (square of the sum - sum of the squares).
        """
        sums = list_sums(self.factors.take(features, axis=0), offsets)
        unary_terms = self.weights - 0.5 * (self.factors**2).sum(axis=1)
        return (
            self.bias
            + list_sums(unary_terms[features], offsets)
            + 0.5 * (sums**2).sum(axis=1),
            sums,
        )

    @classmethod
    def fit(
        cls, examples: Examples, scales: np.ndarray, config: TrainingConfig = CAUTIOUS
    ) -> "FactorizationMachine":
        """Fit a model by minimising the logistic loss in mini-batches.

        An active feature takes its value from `scales`. The L1 penalty is uniform, so features with a smaller scale
        are regularised more strongly. Unneeded features shrink to 0 and cannot accumulate in large feature sets. The
        scales are folded into the returned parameters. With no examples, the model predicts just under 0.5.
        """
        rng = np.random.default_rng(config.seed)
        n_examples = len(examples)
        scales = scales.astype(np.float32)
        weights = np.zeros(len(scales), np.float32)
        factors = rng.normal(0, _INITIAL_SPREAD, (len(scales), config.rank)).astype(
            np.float32
        )
        if not n_examples:
            return cls(_INIT_SCALE, weights, 0 * factors)
        positive_weight = examples.importance @ examples.labels
        bias = np.log(
            [
                (positive_weight + 0.5)
                / (examples.importance.sum() - positive_weight + 0.5)
            ]
        )
        bias_optimizer = _Adam()
        weight_optimizer = _Adam()
        factor_optimizer = _Adam()

        for progress in np.arange(config.steps) / config.steps:
            batch = examples.take(
                rng.choice(n_examples, min(n_examples, _BATCH_SIZE), replace=False)
            )
            model = cls(bias[0], weights * scales, factors * scales[:, None])
            bias_grad, weight_grad, factor_grad = model._gradients(batch)
            lr = (1 - progress) * config.learning_rate
            factor_lr = (1 - progress) * config.factor_learning_rate
            factor_penalty = config.factor_penalty * (progress >= config.exploration)
            bias_optimizer.step(bias, bias_grad, lr, 0.0)
            weight_optimizer.step(
                weights, weight_grad * scales, lr, config.weight_penalty / n_examples
            )
            factor_optimizer.step(
                factors,
                factor_grad * scales[:, None],
                factor_lr,
                factor_penalty / n_examples,
            )
        return cls(float(bias[0]), weights * scales, factors * scales[:, None])

    def _gradients(self, batch: Examples) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the gradients of the mean batch loss with respect to the bias, weights and factors."""
        features = batch.features.astype(np.intp)
        example_indices = lengths_to_parent_indices(np.diff(batch.offsets))
        margins, sums = self._forward(features, batch.offsets)
        errors = (
            batch.importance
            * (logistic(margins) - batch.labels)
            / batch.importance.sum()
        )
        weight_grad = np.bincount(features, errors[example_indices], len(self.weights))
        factor_grad = -self.factors * weight_grad[:, None]
        for column, weighted_sums in enumerate(sums.T * errors):
            factor_grad[:, column] += np.bincount(
                features, weighted_sums[example_indices], len(self.weights)
            )
        return errors.sum(), weight_grad, factor_grad


def select_training_config(
    examples: Examples, scales: np.ndarray, configs: Sequence[TrainingConfig]
) -> TrainingConfig:
    """Return the first config whose error on a 20% validation split is within two standard errors of the lowest."""
    is_validation = np.arange(len(examples)) % _VALIDATION_FOLDS == 0
    if len(configs) == 1 or is_validation.all():
        return configs[0]
    np.random.default_rng(configs[0].seed).shuffle(is_validation)
    train = examples.take(np.flatnonzero(~is_validation))
    validation = examples.take(np.flatnonzero(is_validation))
    models = (FactorizationMachine.fit(train, scales, config) for config in configs)
    predictions = [
        model.margins(validation.features, validation.offsets) >= 0 for model in models
    ]
    errors = np.sum(predictions != validation.labels, axis=1)
    return configs[
        np.argmax(errors - errors.min() <= 2 * np.sqrt(errors + errors.min()))
    ]
