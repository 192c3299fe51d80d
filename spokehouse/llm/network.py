"""A two-layer binary classifier, calibrated by temperature scaling (Guo et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32

_TRAINING_STEPS = 4000
_BATCH_SIZE = 128
_LEARNING_RATE = 0.005
_WEIGHT_DECAY = 0.05
_CALIBRATION_STRIDE = 8
_TEMPERATURE_GRID = np.geomspace(0.25, 16, 121)
_MAX_Z_SCORE = 8


@dataclass(frozen=True)
class Network:
    """A network that maps standardised features through one ReLU layer to a single logit."""

    centre: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self._layers(features)[-1]

    def gradients(
        self, features: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the gradient of the mean cross-entropy with respect to each of ``weights``."""
        inputs, hidden, logits = self._layers(features)
        d_logits = (_sigmoid(logits) - labels) / len(labels)
        d_hidden = np.outer(d_logits, self.weights[2]) * (hidden > 0)
        return (
            inputs.T @ d_hidden,
            d_hidden.sum(axis=0),
            hidden.T @ d_logits,
            d_logits.sum(keepdims=True),
        )

    def _layers(self, features: np.ndarray) -> tuple[np.ndarray, ...]:
        w1, b1, w2, b2 = self.weights
        inputs = np.clip(
            (features - self.centre) / self.scale, -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        hidden = np.maximum(inputs @ w1 + b1, 0)
        return inputs, hidden, hidden @ w2 + b2


def fit_network(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """Train with Adam, holding out one eighth of the rows to calibrate the temperature."""
    rng, (n_rows, n_features) = np.random.default_rng(seed), features.shape
    w1 = rng.normal(0, 0.5 / np.sqrt(n_features), (n_features, HIDDEN_UNITS))
    weights = w1, np.zeros(HIDDEN_UNITS), np.zeros(HIDDEN_UNITS), np.zeros(1)
    if not n_rows:
        return Network(np.zeros(n_features), np.ones(n_features), weights)

    network = Network(features.mean(axis=0), features.std(axis=0) + 1e-4, weights)
    holdout_idx, train_idx = np.split(
        rng.permutation(n_rows), [n_rows // _CALIBRATION_STRIDE]
    )
    moments = [np.zeros((2, *weight.shape)) for weight in weights]
    for step in range(1, _TRAINING_STEPS + 1):
        batch_idx = rng.choice(train_idx, _BATCH_SIZE)
        learning_rate = _LEARNING_RATE * (1 - step / _TRAINING_STEPS)
        gradients = network.gradients(features[batch_idx], labels[batch_idx])
        for weight, gradient, (exp_avg, exp_avg_sq) in zip(weights, gradients, moments):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
            update = (
                exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.999**step)) + 1e-8)
            )
            weight -= learning_rate * (update + _WEIGHT_DECAY * weight)
    temperature = calibrate_temperature(
        network.logits(features[holdout_idx]), labels[holdout_idx]
    )
    return replace(network, temperature=temperature)


def calibrate_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises cross-entropy, or 1 if there are no labels.

    Labels are smoothed as in Platt scaling so that a few easy rows cannot cause overconfidence.
    """
    if not len(labels):
        return 1.0
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    targets = labels * (n_positive + 1) / (n_positive + 2) + (1 - labels) / (
        n_negative + 2
    )
    scaled = logits / _TEMPERATURE_GRID[:, None]
    return float(
        _TEMPERATURE_GRID[
            (np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
