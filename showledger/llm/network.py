"""A two-layer neural network classifier with temperature scaling, and the Adam optimizer used to train it."""

from dataclasses import dataclass, replace

import numpy as np

_HIDDEN_UNITS = 48
_STEPS = 1500
_BATCH_ROWS = 256
_WEIGHT_DECAY = 1e-3
# Hold out every fifth example from training to calibrate the temperature.
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.5, 8, 81)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) with in-place updates and linear learning rate decay to 0 over `steps`."""

    def __init__(self, parameters: list[np.ndarray], rate: float, steps: int):
        self._parameters = parameters
        self._rate = rate
        self._steps = steps
        self._taken = 0
        self._means = [np.zeros_like(parameter) for parameter in parameters]
        self._squares = [np.zeros_like(parameter) for parameter in parameters]

    def step(self, gradients: list[np.ndarray]) -> None:
        lr = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        for parameter, gradient, mean, mean_sq in zip(
            self._parameters, gradients, self._means, self._squares
        ):
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.01 * (gradient**2 - mean_sq)
            parameter -= (
                lr
                * mean
                / (1 - 0.9**self._taken)
                / (np.sqrt(mean_sq / (1 - 0.99**self._taken)) + 1e-8)
            )


@dataclass(frozen=True)
class Network:
    """A binary classifier with standardized inputs, one ReLU hidden layer and temperature-scaled logits."""

    center: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a forward pass and return the standardized inputs, hidden activations and uncalibrated logits."""
        inputs = (features - self.center) / self.spread
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.layers(features)[2] / self.temperature)


def fit_network(features: np.ndarray, labels: np.ndarray) -> Network:
    """Train and calibrate a network on 0/1 labels.

    If either class is missing, the network always predicts the smoothed positive rate, or 0.5 with no examples.
    """
    rng = np.random.default_rng(0)
    n_features = features.shape[1]
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    network = Network(
        center=np.zeros(n_features),
        spread=np.ones(n_features),
        hidden_weights=rng.normal(
            0, 0.3 / np.sqrt(n_features), (n_features, _HIDDEN_UNITS)
        ),
        hidden_bias=np.zeros(_HIDDEN_UNITS),
        output_weights=np.zeros(_HIDDEN_UNITS),
        output_bias=np.log([(n_positive + 1) / (n_negative + 1)]),
    )
    if not n_positive or not n_negative:
        return network
    network = replace(
        network, center=features.mean(axis=0), spread=features.std(axis=0) + 1e-3
    )
    held_out = np.arange(1, len(labels) + 1) % _CALIBRATION_STRIDE == 0
    _train(network, features[~held_out], labels[~held_out], rng)
    return replace(
        network,
        temperature=fit_temperature(
            network.layers(features[held_out])[2], labels[held_out]
        ),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimizes log loss. A weak prior favours 1 when the data is uninformative."""
    neg_margins = np.where(labels == 1, -logits, logits)
    losses = (
        np.logaddexp(0, neg_margins / _TEMPERATURES[:, None]).sum(axis=1)
        + np.log(_TEMPERATURES) ** 2
    )
    return float(_TEMPERATURES[losses.argmin()])


def _train(
    network: Network, features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> None:
    parameters = [
        network.hidden_weights,
        network.hidden_bias,
        network.output_weights,
        network.output_bias,
    ]
    optimizer = Adam(parameters, rate=0.01, steps=_STEPS)
    weight_decay = _WEIGHT_DECAY + 2 / len(labels)
    for _ in range(_STEPS):
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        inputs, hidden, logits = network.layers(features[batch_indices])
        grad_logits = (sigmoid(logits) - labels[batch_indices]) / _BATCH_ROWS
        grad_hidden = np.outer(grad_logits, network.output_weights) * (hidden > 0)
        optimizer.step(
            [
                inputs.T @ grad_hidden + weight_decay * network.hidden_weights,
                grad_hidden.sum(axis=0),
                hidden.T @ grad_logits + weight_decay * network.output_weights,
                grad_logits.sum(),
            ]
        )
