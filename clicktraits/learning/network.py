"""Forward and backward passes of a small classifier: optional convolution and hidden layers, one softmax per target."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from numpy.random import Generator

from clicktraits.schema import TARGETS

# Sentinel ``held_out`` value for a model trained on all folds.
NO_FOLD = -1


class Examples(NamedTuple):
    """Dense ``inputs`` and ``labels`` per user. User ``i``'s clicks are ``lengths[i]`` rows from ``starts[i]``."""

    inputs: np.ndarray
    labels: dict[str, np.ndarray]
    clicks: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def take(self, indices: np.ndarray) -> "Examples":
        labels = {target: values[indices] for target, values in self.labels.items()}
        return Examples(
            self.inputs[indices],
            labels,
            self.clicks,
            self.starts[indices],
            self.lengths[indices],
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a flattened sliding window of ``width`` rows starting at each click, and the window count per user.

        Windows are zero-padded past the end of a user's history. A user with no clicks gets one all-zero window.
        """
        counts = np.maximum(self.lengths, 1)
        user_idx = np.repeat(np.arange(len(counts)), counts)
        position = np.arange(len(user_idx)) - (np.cumsum(counts) - counts)[user_idx]
        padded_idx = np.arange(len(user_idx)) + user_idx * (width - 1)
        is_click = position < self.lengths[user_idx]
        padded = np.zeros(
            (len(user_idx) + len(counts) * (width - 1), self.clicks.shape[1]),
            self.inputs.dtype,
        )
        padded[padded_idx[is_click]] = self.clicks[
            (self.starts[user_idx] + position)[is_click]
        ]
        return (
            sliding_window_view(padded.ravel(), width * padded.shape[1])[
                padded_idx * padded.shape[1]
            ],
            counts,
        )


@dataclass(frozen=True)
class Network:
    """A classifier architecture. Parameters are one flat vector: each layer's weights followed by its bias row.

    The network reads the dense input columns ``inputs[0]:inputs[1]``. Each entry of ``filter_widths`` adds ``filters``
    convolutions over that many consecutive clicks of ``click_width`` values, followed by max and mean pooling.
    With no convolutions or ``hidden`` layers, it is a linear softmax classifier.

    Networks without convolutions also accept a parameter matrix with one row per model, and return results per model.
    """

    targets: tuple[str, ...]
    inputs: tuple[int, int]
    hidden: tuple[int, ...] = ()
    dropout: float = 0.0
    filter_widths: tuple[int, ...] = ()
    filters: int = 0
    click_width: int = 0

    @property
    def _shapes(self) -> list[tuple[int, int]]:
        num_features = (
            self.inputs[1] - self.inputs[0] + 2 * self.filters * len(self.filter_widths)
        )
        dense_shapes = pairwise(
            [
                num_features,
                *self.hidden,
                sum(TARGETS[target] for target in self.targets),
            ]
        )
        conv_shapes = [
            (width * self.click_width, self.filters) for width in self.filter_widths
        ]
        return [
            (fan_in + 1, fan_out) for fan_in, fan_out in [*conv_shapes, *dense_shapes]
        ]

    @property
    def size(self) -> int:
        return sum(rows * columns for rows, columns in self._shapes)

    @property
    def learning_rate(self) -> float:
        """Initial Adam learning rate, scaled down by the first layer's fan-in and for multi-layer networks."""
        (fan_in, _), *later_shapes = self._shapes
        return (0.2 if later_shapes else 0.6) / fan_in**0.5

    @property
    def outputs(self) -> dict[str, slice]:
        """Mapping from each target to its slice of the logits."""
        bounds = accumulate((TARGETS[target] for target in self.targets), initial=0)
        return {
            target: slice(*span)
            for target, span in zip(self.targets, pairwise(bounds), strict=True)
        }

    def layers(self, parameters: np.ndarray) -> list[np.ndarray]:
        """Return writable views of ``parameters``, one matrix per layer."""
        shapes = self._shapes
        bounds = pairwise(
            accumulate((rows * columns for rows, columns in shapes), initial=0)
        )
        layout = zip(bounds, shapes, strict=True)
        return [
            parameters[..., start:end].reshape(parameters.shape[:-1] + shape)
            for (start, end), shape in layout
        ]

    def initial(self, seed: int) -> np.ndarray:
        """Return seeded parameters with He initialization (He et al., 2015). Biases and the last layer are zero."""
        parameters = np.zeros(self.size)
        rng = np.random.default_rng(seed)
        for layer in self.layers(parameters)[:-1]:
            layer[:-1] = rng.normal(0, (2 / len(layer)) ** 0.5, layer[:-1].shape)
        return parameters

    def weight_mask(self) -> np.ndarray:
        """Return the weight decay mask: true for weights, false for biases."""
        mask = np.ones(self.size, bool)
        for layer in self.layers(mask):
            layer[-1] = False
        return mask

    def logits(
        self, parameters: np.ndarray, examples: Examples, rng: Generator | None = None
    ) -> np.ndarray:
        """Compute the raw class scores. Dropout is applied only when ``rng`` is provided."""
        return self._forward(parameters, examples, rng)[0]

    def losses_and_gradient(
        self, parameters: np.ndarray, examples: Examples, rng: Generator | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean cross-entropy loss per target and the gradient of their sum."""
        logits, backward = self._forward(parameters, examples, rng)
        logits_grad = np.empty_like(logits)
        rows = np.arange(logits.shape[-2])
        losses = []
        for target, classes in self.outputs.items():
            shifted = logits[..., classes] - logits[..., classes].max(
                axis=-1, keepdims=True
            )
            exp_sums = (exp_logits := np.exp(shifted)).sum(axis=-1)
            losses.append(
                np.mean(
                    np.log(exp_sums) - shifted[..., rows, examples.labels[target]],
                    axis=-1,
                )
            )
            logits_grad[..., classes] = exp_logits / exp_sums[..., None]
            logits_grad[..., rows, classes.start + examples.labels[target]] -= 1
        return np.array(losses, np.float64).T, backward(logits_grad / len(rows))

    def _forward(
        self, parameters: np.ndarray, examples: Examples, rng: Generator | None
    ) -> tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]:
        """Return the logits and a function that backpropagates their gradient to the parameters."""
        layers = self.layers(parameters)
        num_convs = len(self.filter_widths)
        windows = examples.windows(max(self.filter_widths)) if num_convs else None
        convolved = [_convolve(layer, *windows) for layer in layers[:num_convs]]
        x = np.hstack(
            [
                *(pooled for pooled, _ in convolved),
                examples.inputs[:, slice(*self.inputs)],
            ]
        )

        tape = []
        for depth, layer in enumerate(layers[num_convs:]):
            mask = (x > 0).astype(x.dtype) if depth else x.dtype.type(1)
            if rng is not None and self.dropout:
                mask = (
                    mask
                    * (rng.random(x.shape[-2:], np.float32) >= self.dropout)
                    / (1 - self.dropout)
                )
            tape.append((layer, x * mask, mask))
            x = tape[-1][1] @ layer[..., :-1, :] + layer[..., -1:, :]

        def backward(grad: np.ndarray) -> np.ndarray:
            dense_grads = []
            for layer, layer_input, mask in reversed(tape):
                dense_grads = [layer_input.mT @ grad, grad.sum(axis=-2), *dense_grads]
                grad = grad @ layer[..., :-1, :].mT * mask
            width = 2 * self.filters
            conv_grads = [
                grad_fn(grad[:, i * width : (i + 1) * width])
                for i, (_, grad_fn) in enumerate(convolved)
            ]
            return np.concatenate(
                [
                    g.reshape(*parameters.shape[:-1], -1)
                    for g in [*conv_grads, *dense_grads]
                ],
                axis=-1,
            )

        return x, backward


@dataclass(frozen=True, eq=False)
class Model:
    """A network and its parameters after ``epoch`` epochs of training on all folds except ``held_out``.

    If ``step`` is set, the parameters are from that step of the epoch. Per-model ``learning_rate`` and ``weight_decay``
    overrides let models with different hyperparameters share the same passes over the data.
    """

    network: Network
    parameters: np.ndarray
    held_out: int = NO_FOLD
    epoch: int = 0
    step: int | None = None
    learning_rate: float | None = None
    weight_decay: float | None = None

    @classmethod
    def untrained(cls, network: Network, held_out: int, seed: int) -> "Model":
        return cls(network, network.initial(seed), held_out)


def _convolve(
    layer: np.ndarray, windows: np.ndarray, window_counts: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]:
    """Return max- and mean-pooled ReLU activations per user and filter, and a function for the filter gradients."""
    windows, starts = (
        windows[:, : len(layer) - 1],
        np.cumsum(window_counts) - window_counts,
    )
    pool_sizes = window_counts[:, None].astype(windows.dtype)
    activations = np.maximum(windows @ layer[:-1] + layer[-1], 0)
    max_pooled = np.maximum.reduceat(activations, starts)

    def backward(pooled_grad: np.ndarray) -> np.ndarray:
        max_grad, mean_grad = np.hsplit(pooled_grad, 2)
        max_mask = (activations == np.repeat(max_pooled, window_counts, axis=0)).astype(
            activations.dtype
        )
        grad = max_mask * np.repeat(
            max_grad / np.add.reduceat(max_mask, starts), window_counts, axis=0
        )
        grad = (grad + np.repeat(mean_grad / pool_sizes, window_counts, axis=0)) * (
            activations > 0
        )
        return np.vstack([windows.T @ grad, grad.sum(axis=0)])

    return (
        np.hstack([max_pooled, np.add.reduceat(activations, starts) / pool_sizes]),
        backward,
    )
