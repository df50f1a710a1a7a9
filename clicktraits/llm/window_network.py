"""A small neural network that predicts a token from its surrounding context window.

The concatenated context embeddings feed one hidden layer. The output is a softmax over token classes followed by a
softmax within the class (Goodman, 2001). In a large class, the second softmax selects a range of tokens, and a binary
tree selects the token within it (hierarchical softmax; Morin and Bengio, 2005). Classes have roughly equal probability
mass, so a frequent token has its own class and needs only the first softmax, and only rare tokens traverse a tree.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np

# Initial AdaGrad accumulator value, which damps the updates from a token's first few occurrences.
_STEP_FLOOR = 3.0
_WIDEST_SOFTMAX = 128


def _scatter_add_rows(layer: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add ``values`` to the given ``rows`` of ``layer`` in place, accumulating over duplicate indices."""
    if layer.shape[1] % 2 == 0:
        # Indexing dominates the cost, so view each pair of values as one complex number to halve the lookups.
        layer, values = (
            array.view(np.result_type(layer, 1j)) for array in (layer, values)
        )
    rows = rows.ravel().astype(np.intp)
    for column, updates in zip(
        layer.T, values.reshape(-1, layer.shape[1]).T, strict=True
    ):
        np.add.at(column, rows, updates)


def _assign_rows(layer: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Set ``layer[rows] = values``, copying each row as a single element."""
    row_dtype = np.dtype((np.void, layer.strides[0]))
    layer.view(row_dtype).put(rows, values.view(row_dtype))


def _log_softmax(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the log-probability of the target row in each column. Overwrites ``logits``."""
    logits -= logits.max(axis=0)
    target_logits = logits.take(
        targets.astype(np.intp) * len(targets) + np.arange(len(targets))
    )
    return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))


def _softmax_gradient(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the gradient of the cross-entropy loss (negative ``_log_softmax``). Overwrites ``logits``."""
    logits -= logits.max(axis=0)
    logits *= 1 / np.exp(logits, out=logits).sum(axis=0)
    logits[targets, np.arange(len(targets))] -= 1
    return logits


@dataclass(frozen=True)
class WindowNetwork:
    """The architecture of a network whose parameters are stored in one flat array.

    Token ids are ordered by descending frequency, and ``class_starts`` gives the class boundaries. ``edge``, the id
    after the last token, is the padding id for positions outside a document.
    """

    class_starts: tuple[int, ...]
    radius: int
    width: int
    hidden: int

    @classmethod
    def for_counts(
        cls, counts: np.ndarray, classes: int, radius: int, width: int, hidden: int
    ) -> "WindowNetwork":
        """Create a network whose classes have roughly equal total frequency."""
        cumulative_counts = np.append(0, np.cumsum(counts))
        starts = np.searchsorted(
            cumulative_counts, cumulative_counts[-1] * np.arange(classes) / classes
        )
        return cls(
            tuple(np.union1d(starts, [len(counts)]).tolist()), radius, width, hidden
        )

    @property
    def edge(self) -> int:
        return self.class_starts[-1]

    @cached_property
    def depths(self) -> list[int]:
        """The depth of the binary trees below each class's softmax, non-decreasing across classes.

        A token range uses the output row of its first token. A tree node uses that of its upper half's first token.
        """
        min_depths = (
            ((size - 1) // _WIDEST_SOFTMAX).bit_length()
            for size in np.diff(self.class_starts).tolist()
        )
        return list(accumulate(min_depths, max))

    @property
    def shapes(self) -> list[tuple[int, int]]:
        """Shapes of the embedding, hidden, class output and token output layers. Outputs end with a bias column."""
        output_shapes = [
            (num_rows, self.hidden + 1)
            for num_rows in (len(self.class_starts) - 1, self.edge)
        ]
        return [
            (self.edge + 1, self.width),
            (2 * self.radius * self.width, self.hidden),
            *output_shapes,
        ]

    def layers(self, parameters: np.ndarray) -> list[np.ndarray]:
        parts = np.split(
            parameters, np.cumsum([math.prod(shape) for shape in self.shapes[:-1]])
        )
        return [
            part.reshape(shape) for part, shape in zip(parts, self.shapes, strict=True)
        ]

    def initial_parameters(self, counts: np.ndarray, seed: int) -> np.ndarray:
        """Return initial parameters that predict the unigram distribution regardless of context."""
        parameters = np.zeros(sum(map(math.prod, self.shapes)), np.float32)
        rng = np.random.default_rng(seed)
        embeddings, hidden_weights, class_outputs, token_outputs = self.layers(
            parameters
        )
        embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
        hidden_weights[:] = rng.normal(
            0, math.sqrt(2 / len(hidden_weights)), hidden_weights.shape
        )
        class_outputs[:, -1] = np.log(np.add.reduceat(counts, self.class_starts[:-1]))
        for start, stop, depth in zip(
            self.class_starts, self.class_starts[1:], self.depths
        ):
            node_counts = counts[start:stop]
            biases = token_outputs[start:stop, -1]
            for _ in range(depth):
                biases[1::2] = np.log(node_counts[1::2] / node_counts[:-1:2])
                node_counts = np.add.reduceat(
                    node_counts, np.arange(0, len(node_counts), 2)
                )
                biases = biases[::2]
            biases[:] = np.log(node_counts)
        return parameters

    def _encode(
        self, layers: list[np.ndarray], tokens: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the context token ids, their embeddings, and the hidden activations with a constant 1 appended."""
        offsets = (offset for offset in range(-self.radius, self.radius + 1) if offset)
        context_ids = np.stack(
            [tokens.take(positions + offset) for offset in offsets], axis=1
        )
        inputs = layers[0].take(context_ids, axis=0).reshape(len(positions), -1)
        activations = np.maximum(inputs @ np.pad(layers[1], [(0, 0), (0, 1)]), 0)
        activations[:, -1] = 1
        return context_ids, inputs, activations

    def _choices(
        self, targets: np.ndarray
    ) -> Iterator[tuple[int, slice, slice, np.ndarray]]:
        """Yield the layer index, weight rows, example slice and labels of each softmax for the sorted ``targets``."""
        starts = self.class_starts
        offsets = np.searchsorted(targets, self.class_starts).tolist()
        yield 2, slice(None), slice(None), np.repeat(
            np.arange(len(starts) - 1), np.diff(offsets)
        )
        for start, stop, lo, hi, depth in zip(
            starts, starts[1:], offsets, offsets[1:], self.depths
        ):
            if hi > lo and stop - start > 1:
                yield 3, slice(start, stop, 1 << depth), slice(lo, hi), (
                    targets[lo:hi] - start
                ) >> depth

    def _forks(
        self, targets: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the example slice, weight rows and branch signs of each tree level for the sorted ``targets``.

        The sign is 1 for the upper half, -1 for the lower half, and 0 if the node has no upper half to branch to.
        """
        offsets = np.searchsorted(targets, self.class_starts)
        start, stop = (
            np.repeat(bounds, np.diff(offsets))
            for bounds in (self.class_starts[:-1], self.class_starts[1:])
        )
        for level in range(self.depths[-1]):
            examples = slice(offsets[bisect_right(self.depths, level)], None)
            subtree_ids = (targets[examples] - start[examples]) >> level
            rows = start[examples] + ((subtree_ids | 1) << level)
            has_sibling = rows < stop[examples]
            yield examples, rows * has_sibling, (
                (2 * (subtree_ids & 1) - 1) * has_sibling
            ).astype(np.float32)

    def log_probabilities(
        self, parameters: np.ndarray, tokens: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of the token at each position given its context, which excludes that position."""
        layers = self.layers(parameters)
        order = np.argsort(tokens[positions], kind="stable")
        _, _, activations = self._encode(layers, tokens, positions[order])
        targets = tokens[positions[order]]
        log_probs = np.zeros(len(positions))
        result = np.empty(len(positions))
        for layer, rows, examples, labels in self._choices(targets):
            log_probs[examples] += _log_softmax(
                layers[layer][rows] @ activations[examples].T, labels
            )
        for node_examples, rows, signs in self._forks(targets):
            margins = signs * np.einsum(
                "ij,ij->i", layers[3].take(rows, axis=0), activations[node_examples]
            )
            log_probs[node_examples] += np.minimum(margins, 0) - np.abs(signs) * np.log(
                1 + np.exp(-np.abs(margins))
            )
        result[order] = log_probs
        return result

    def _fill_slopes(
        self,
        layers: list[np.ndarray],
        grads: list[np.ndarray],
        tokens: np.ndarray,
        positions: np.ndarray,
    ) -> list[np.ndarray]:
        """Backpropagate into ``grads``, which must be zeroed, and return the affected row indices of each layer."""
        positions = positions[np.argsort(tokens[positions], kind="stable")]
        context_ids, inputs, activations = self._encode(layers, tokens, positions)
        targets, hidden_grad, (embedding_mask, output_mask) = (
            tokens[positions],
            np.zeros_like(activations),
            np.zeros((2, self.edge + 1), bool),
        )
        for layer, rows, examples, labels in self._choices(targets):
            weights = np.ascontiguousarray(layers[layer][rows])
            errors = _softmax_gradient(weights @ activations[examples].T, labels)
            grads[layer][rows] = errors @ activations[examples]
            hidden_grad[examples] += errors.T @ weights
            if layer == 3:
                output_mask[rows] = True
        for node_examples, rows, signs in self._forks(targets):
            weights = layers[3].take(rows, axis=0)
            errors = (
                0.5
                * signs
                * (
                    np.tanh(
                        0.5
                        * signs
                        * np.einsum("ij,ij->i", weights, activations[node_examples])
                    )
                    - 1
                )
            )
            errors = np.repeat(errors, activations.shape[1]).reshape(weights.shape)
            hidden_grad[node_examples] += np.multiply(weights, errors, out=weights)
            _scatter_add_rows(
                grads[3],
                rows,
                np.multiply(errors, activations[node_examples], out=errors),
            )
            output_mask[rows] = True
        hidden_grad = (hidden_grad * (activations > 0))[:, :-1]
        grads[1][:] = inputs.T @ hidden_grad
        _scatter_add_rows(grads[0], context_ids, hidden_grad @ layers[1].T)
        embedding_mask[context_ids] = True
        return [
            np.flatnonzero(embedding_mask),
            np.arange(len(layers[1])),
            np.arange(len(layers[2])),
            np.flatnonzero(output_mask),
        ]

    def gradient(
        self, parameters: np.ndarray, tokens: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the negative log-likelihood, summed over ``positions``."""
        result = np.zeros_like(parameters)
        self._fill_slopes(
            self.layers(parameters), self.layers(result), tokens, positions
        )
        return result

    def descend(
        self,
        parameters: np.ndarray,
        tokens: np.ndarray,
        batches: list[np.ndarray],
        lr: float,
    ) -> np.ndarray:
        """Return new parameters after one sparse AdaGrad update per batch of positions."""
        parameters = parameters.copy()
        layers = self.layers(parameters)
        grads = self.layers(np.zeros_like(parameters))
        accumulators = self.layers(np.full_like(parameters, _STEP_FLOOR))
        for positions in batches:
            for layer, rows in enumerate(
                self._fill_slopes(layers, grads, tokens, positions)
            ):
                grad = grads[layer].take(rows, axis=0)
                _assign_rows(
                    accumulators[layer],
                    rows,
                    sum_sq := accumulators[layer].take(rows, axis=0) + grad * grad,
                )
                _assign_rows(
                    layers[layer],
                    rows,
                    layers[layer].take(rows, axis=0) - lr * grad / np.sqrt(sum_sq),
                )
                _assign_rows(grads[layer], rows, np.zeros_like(grad))
        return parameters
